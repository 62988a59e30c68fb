"""Streaming jobs for new bank accounts and transactions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, isnull, to_date
from pyspark.sql.streaming import DataStreamWriter

from tallyhouse.functions.dates import month_start
from tallyhouse.functions.money import money_total
from tallyhouse.model.bank import ACTIVE, BANK_ACCOUNTS, BANK_TRANSACTIONS
from tallyhouse.model.spec import BIGINT, DATE, MONEY_TOTAL, TEXT, TableSpec, fields
from tallyhouse.operators.joins import lookup_join, prefilter_by_keys
from tallyhouse.plans.bank.accounts import welcome_transactions
from tallyhouse.plans.bank.conversion import to_base_currency
from tallyhouse.plans.bank.rates import RATE_KEY, daily_rates, exact_rates
from tallyhouse.sources.bank import Bank
from tallyhouse.sources.batches import BatchedTable
from tallyhouse.sources.targets import Source, writes_to_target
from tallyhouse.streaming.changelog import add_to_totals, read_totals
from tallyhouse.streaming.feeds import (
    DEFAULT_BATCH_MB,
    DEFAULT_BATCHES,
    run_available_now,
    read_table_stream,
)
from tallyhouse.streaming.redeliveries import deduplicating_batch_writer

WELCOME_TRANSACTIONS = TableSpec(
    "welcome_transactions",
    "The welcome transaction of each account that has arrived.",
    BANK_TRANSACTIONS.fields[1:],
    key=("account_id",),
)

DAILY_TURNOVER = TableSpec(
    "daily_turnover",
    "Each branch's transactions and their value in BGN per day, in one folder per month.",
    fields(
        bank_code=TEXT,
        turnover_date=DATE,
        transaction_count=BIGINT,
        unpriced_count=BIGINT,
        total_bgn=MONEY_TOTAL,
        month=DATE,
    ),
    key=("month", "bank_code", "turnover_date"),
    partition_by=("month",),
)


def welcome_writer(accounts: DataFrame, target: str) -> DataStreamWriter:
    """Return a writer that appends one row per distinct account to ``welcome_transactions``."""
    transactions = welcome_transactions(accounts)
    name = WELCOME_TRANSACTIONS.name
    table = BatchedTable(accounts.sparkSession, WELCOME_TRANSACTIONS, target)
    return deduplicating_batch_writer(
        transactions, "account_id", "created_on", target, name, table.write
    )


def compute_branch_turnover(
    transactions: DataFrame, accounts: DataFrame, rates: DataFrame
) -> DataFrame:
    """Sum deduplicated, dated transactions of active accounts per branch and day, in BGN."""
    branch_lookup = accounts.filter(col("state") == ACTIVE).select(
        "account_id", "bank_code"
    )
    branch_lookup = prefilter_by_keys(
        branch_lookup, transactions.select("account_id")
    ).distinct()
    with_date_df = transactions.withColumn("exchange_date", to_date("created_on"))
    with_branch_df = lookup_join(with_date_df, branch_lookup, "account_id")
    with_rates_df = lookup_join(
        with_branch_df, exact_rates(rates), RATE_KEY, "left", profile=with_date_df
    )
    return (
        with_rates_df.withColumn("value", to_base_currency("amount"))
        .groupBy("bank_code", col("exchange_date").alias("turnover_date"))
        .agg(
            count("*").alias("transaction_count"),
            count_if(isnull("value")).alias("unpriced_count"),
            money_total("value").alias("total_bgn"),
        )
        .withColumn("month", month_start("turnover_date"))
    )


def daily_turnover_writer(
    transactions: DataFrame, accounts: DataFrame, rates: DataFrame, target: str
) -> DataStreamWriter:
    """Return a writer that incrementally updates the ``daily_turnover`` table in ``target``."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        add_to_totals(
            compute_branch_turnover(batch_df, accounts, rates),
            DAILY_TURNOVER,
            target,
            batch_id,
        )

    valid_df = transactions.filter("amount IS NOT NULL").drop("receiver_iban", "state")
    return deduplicating_batch_writer(
        valid_df,
        "transaction_id",
        "created_on",
        target,
        DAILY_TURNOVER.name,
        process_batch,
    )


@writes_to_target
def stream_welcome_transactions(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    batches: int = DEFAULT_BATCHES,
    batch_mb: float = DEFAULT_BATCH_MB,
) -> DataFrame:
    """Emit exactly one welcome transaction per account, despite late or duplicate deliveries."""
    bank = Bank(spark, source)
    run_available_now(
        welcome_writer(
            read_table_stream(bank, BANK_ACCOUNTS, target, batches, batch_mb), target
        )
    )
    return BatchedTable(spark, WELCOME_TRANSACTIONS, target).read().drop("batch")


@writes_to_target
def stream_daily_turnover(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    batches: int = DEFAULT_BATCHES,
    batch_mb: float = DEFAULT_BATCH_MB,
) -> DataFrame:
    """Incrementally update each branch's daily turnover in BGN as transactions arrive.

    Transactions of active accounts are counted on their event date, however late they arrive. A
    transaction with no sell rate for that date is excluded from the total and counted as unpriced.
    """
    bank = Bank(spark, source)
    transactions = read_table_stream(bank, BANK_TRANSACTIONS, target, batches, batch_mb)
    run_available_now(
        daily_turnover_writer(
            transactions, bank[BANK_ACCOUNTS], daily_rates(bank), target
        )
    )
    return read_totals(spark, DAILY_TURNOVER, target)
