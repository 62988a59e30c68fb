"""Statements for active accounts. Transactions are included regardless of their own state."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from tallyhouse.functions.dates import month_start
from tallyhouse.functions.money import money_total
from tallyhouse.model.bank import (
    ACTIVE,
    BANK_ACCOUNTS,
    BANK_TRANSACTIONS,
    BASE_CURRENCY,
)
from tallyhouse.model.spec import DATE, TEXT, Field, TableSpec
from tallyhouse.operators.joins import lookup_join
from tallyhouse.plans.bank.conversion import BUY, convert_amount
from tallyhouse.plans.bank.rates import daily_rates
from tallyhouse.sources import files
from tallyhouse.sources.bank import Bank
from tallyhouse.sources.partitions import PartitionedTable
from tallyhouse.sources.tables import refresh_partitions, scan_table, table_path
from tallyhouse.sources.targets import Source, writes_to_target

_LINE_FIELDS = (
    *BANK_TRANSACTIONS.pick("transaction_id", "account_id"),
    Field("sender_iban", TEXT),
    *BANK_TRANSACTIONS.pick("receiver_iban", "amount", "currency_code", "created_on"),
)

STATEMENT_LINES = TableSpec(
    "statement_lines",
    "The published lines of the monthly statements, in one folder per month.",
    (*_LINE_FIELDS, Field("statement_month", DATE)),
    key=("transaction_id",),
    partition_by=("statement_month",),
    sort_by=("account_id", "created_on"),
)


def get_account_transactions(
    transactions: DataFrame,
    accounts: DataFrame,
    account_ids: Sequence[int] | None = None,
) -> DataFrame:
    """Return the transactions of all or selected active accounts, with the sender's IBAN."""
    active_accounts = accounts.filter(col("state") == ACTIVE)
    senders = active_accounts.selectExpr("account_id", "iban AS sender_iban")
    if account_ids is not None:
        account_filter = col("account_id").isin(list(account_ids))
        transactions = transactions.filter(account_filter)
        senders = senders.filter(account_filter)
    lines = transactions.drop("state").distinct()
    lines = lookup_join(lines, senders.distinct(), "account_id", profile=transactions)
    return lines.select(*(field.name for field in _LINE_FIELDS))


def get_converted_account_transactions(
    transactions: DataFrame,
    accounts: DataFrame,
    rates: DataFrame,
    account_ids: Sequence[int] | None = None,
    base_currency: str = BASE_CURRENCY,
    action: int = BUY,
) -> DataFrame:
    """Return :func:`get_account_transactions`, converting amounts not in ``base_currency``."""
    lines = get_account_transactions(transactions, accounts, account_ids)
    amount = col("amount")
    currency = col("currency_code")
    converted = convert_amount(
        lines, rates, amount, currency, col("created_on"), action
    )
    base_amount = when(currency == base_currency, amount).otherwise(col("converted"))
    return converted.withColumn("amount", base_amount).drop(
        "currency_code", "rate_found", "converted"
    )


def account_statements(
    spark: SparkSession, source: Source, account_ids: Sequence[int] | None = None
) -> DataFrame:
    """List the transactions of all or selected active accounts in their original currencies."""
    bank = Bank(spark, source)
    lines = get_account_transactions(
        bank[BANK_TRANSACTIONS], bank[BANK_ACCOUNTS], account_ids
    )
    return lines.drop("currency_code")


def account_statements_bgn(
    spark: SparkSession,
    source: Source,
    account_ids: Sequence[int] | None = None,
    action: int = BUY,
) -> DataFrame:
    """List the transactions of active accounts, converting foreign amounts at that date's rate.

    The bank's statements use the buy rate (action 1), although it is quoted in units per BGN;
    action 0 uses the sell rate and gives the actual BGN value. A missing rate gives 0; see
    ``rate_gaps``.
    """
    bank = Bank(spark, source)
    return get_converted_account_transactions(
        bank[BANK_TRANSACTIONS],
        bank[BANK_ACCOUNTS],
        daily_rates(bank),
        account_ids,
        action=action,
    )


@writes_to_target
def monthly_statements(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Publish statement lines by month, and return totals per account, currency and month.

    Overwrites the target partition for every month with a source transaction, even if no lines
    remain after filtering. Other partitions are preserved, and ``running_amount`` covers all
    published months. No currency conversion is applied.
    """
    bank = Bank(spark, source)
    dated_transactions = bank[BANK_TRANSACTIONS].filter("created_on IS NOT NULL")
    lines = get_account_transactions(dated_transactions, bank[BANK_ACCOUNTS])
    month = month_start("created_on").alias("statement_month")
    if files.exists(spark, table_path(target, STATEMENT_LINES)):
        empty_months = (
            dated_transactions.select(month)
            .distinct()
            .subtract(lines.select(month).distinct())
        )
        target_table = PartitionedTable(spark, STATEMENT_LINES, target)
        target_table.clear([row.statement_month for row in empty_months.collect()])
    refresh_partitions(lines.select("*", month), STATEMENT_LINES, target)

    monthly_totals = (
        scan_table(spark, STATEMENT_LINES, target)
        .groupBy("account_id", "currency_code", "statement_month", "sender_iban")
        .agg(
            count("*").alias("line_count"),
            money_total("amount").alias("total_amount"),
            F.max("amount").alias("largest_amount"),
        )
    )
    running_window = Window.partitionBy("account_id", "currency_code").orderBy(
        "statement_month"
    )
    return monthly_totals.withColumn(
        "running_amount", F.sum("total_amount").over(running_window)
    )
