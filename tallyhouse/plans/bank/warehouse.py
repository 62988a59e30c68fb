"""Loading the bank's star schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

from tallyhouse.functions.dates import date_key, date_from_key
from tallyhouse.functions.text import folded
from tallyhouse.model.bank import BANK_ACCOUNTS, BANK_TRANSACTIONS
from tallyhouse.model.bank_warehouse import (
    BANK_DIMENSIONS,
    DIM_BANK_DATE,
    DIM_CURRENCY,
    FACT_TRANSACTION,
)
from tallyhouse.model.spec import Tables, TableSpec
from tallyhouse.operators.joins import HotKeyProfile, lookup_join
from tallyhouse.operators.numbering import assign_sequential_ids
from tallyhouse.operators.sets import union_by_name
from tallyhouse.parallel import run_in_parallel
from tallyhouse.plans.bank.conversion import convert_at_latest_rate
from tallyhouse.plans.bank.rates import daily_rates
from tallyhouse.plans.warehouse.dimensions import build_date_dimension_from_bounds
from tallyhouse.sources.bank import Bank
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.tables import overwrite_table, overwrite_tables
from tallyhouse.sources.targets import Source, writes_to_target


def build_bank_dimension(dimension: TableSpec, source_df: DataFrame) -> DataFrame:
    """Build a dimension with one row per natural key and surrogate keys starting at 1.

    Each member's attributes come from the row with the lowest ``account_id``.
    """
    surrogate_key, natural_key, *attribute_cols = dimension.columns
    grouped = source_df.dropna(subset=natural_key).groupBy(natural_key)
    members = grouped.agg(F.min(struct("account_id", *attribute_cols)).alias("first"))
    members = materialize(
        members.select(natural_key, *(f"first.{name}" for name in attribute_cols))
    )
    return assign_sequential_ids(members, surrogate_key, [natural_key])


def build_transaction_fact(
    transactions: DataFrame, accounts: DataFrame, rates: DataFrame, dims: Tables
) -> DataFrame:
    """Resolve dimension keys for the transactions of ``accounts`` and convert amounts to BGN.

    ``accounts`` must be deduplicated. Its four surrogate keys are resolved first, so transactions
    need only one join to get all of them.
    """
    key_lookups = {dim: dims[dim].select(*dim.columns[:2]) for dim in BANK_DIMENSIONS}
    currencies = key_lookups.pop(DIM_CURRENCY)
    keyed_accounts = accounts
    profile = HotKeyProfile(accounts, *(dim.columns[1] for dim in key_lookups))
    for dim, key_lookup in key_lookups.items():
        keyed_accounts = lookup_join(
            keyed_accounts, key_lookup, dim.columns[1], profile=profile
        )
    iban = folded("iban").alias("iban")
    keyed_accounts = materialize(
        keyed_accounts.select("account_id", iban, *(dim.key[0] for dim in key_lookups))
    )
    senders = keyed_accounts.drop("iban").withColumnRenamed("account_key", "sender_key")
    receivers = keyed_accounts.groupBy("iban").agg(
        F.min("account_key").alias("receiver_key")
    )

    payments = transactions.withColumn("iban", folded("receiver_iban"))
    profile = HotKeyProfile(payments, "account_id", "iban", "currency_code")
    fact = convert_at_latest_rate(payments, rates, "account_id", "iban", "state")
    fact = lookup_join(fact, senders, "account_id", profile=profile)
    fact = lookup_join(fact, receivers, "iban", "left", profile)
    fact = lookup_join(fact, currencies, "currency_code", "left", profile)
    return fact.withColumn("date_key", date_key("exchange_date"))


@writes_to_target
def bank_warehouse_load(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Rebuild the bank's six dimensions and transaction fact table, and return the fact table.

    Transactions are converted at the latest sell rate as of their date. Those with a null or
    unknown account are quarantined. The date dimension covers the fact table's date range.
    """
    bank = Bank(spark, source)
    accounts = materialize(bank[BANK_ACCOUNTS].distinct())
    transactions = bank[BANK_TRANSACTIONS]

    def write_dimension(dim: TableSpec) -> DataFrame:
        extra_sources = (
            [transactions.select("currency_code")] if dim is DIM_CURRENCY else []
        )
        return overwrite_table(
            build_bank_dimension(dim, union_by_name([accounts, *extra_sources])),
            dim,
            target,
        )

    dims = run_in_parallel(spark, BANK_DIMENSIONS, write_dimension)
    orphan_transactions = lookup_join(
        transactions, accounts.select("account_id"), "account_id", "left_anti"
    )
    reason_expr = (
        "if(account_id IS NULL, 'missing_account', 'unknown_account') AS reason"
    )
    tables = {
        FACT_TRANSACTION: build_transaction_fact(
            transactions, accounts, daily_rates(bank), dims
        ),
        BANK_TRANSACTIONS.quarantine(): orphan_transactions.distinct().selectExpr(
            "*", reason_expr
        ),
    }
    fact = overwrite_tables(tables, target)[FACT_TRANSACTION]
    start_date, end_date = (
        date_from_key(agg_fn("date_key")) for agg_fn in (F.min, F.max)
    )
    overwrite_table(
        build_date_dimension_from_bounds(fact, start_date, end_date),
        DIM_BANK_DATE,
        target,
    )
    return fact
