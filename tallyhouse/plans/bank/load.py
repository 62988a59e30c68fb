"""Loading the bank's export into normalized, validated tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, map_from_arrays, min_by, struct

from tallyhouse.functions.text import folded
from tallyhouse.model.bank import (
    ACCOUNT_TYPES,
    ACCOUNTS,
    BANK,
    BANK_ACCOUNTS,
    BANK_CARDS,
    BANK_TRANSACTIONS,
    BANKS,
    CARDS,
    CLIENTS,
    CURRENCIES,
    CURRENCY_NAMES,
    HOLDERS,
    TRANSACTIONS,
)
from tallyhouse.model.spec import Tables, TableSpec
from tallyhouse.operators.inserts import with_defaults
from tallyhouse.operators.integrity import accepted, get_rejected_rows, validate_rows
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.loading import build_load_report
from tallyhouse.operators.numbering import assign_sequential_ids
from tallyhouse.operators.sets import union_by_name
from tallyhouse.parallel import run_in_parallel
from tallyhouse.sources.bank import Bank
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.tables import overwrite_table, overwrite_tables
from tallyhouse.sources.targets import Source, writes_to_target

_QUARANTINE_TABLES = {
    CARDS: BANK_CARDS.quarantine(),
    ACCOUNTS: BANK_ACCOUNTS.quarantine(),
    TRANSACTIONS: BANK_TRANSACTIONS.quarantine(),
}


def extract_lookup_table(source_df: DataFrame, table: TableSpec) -> DataFrame:
    """Deduplicate ``source_df`` on the table's natural key and assign sequential IDs.

    Case and trailing spaces are ignored. The row with the lowest ``account_id`` (nulls last)
    provides the key's spelling and the other columns.
    """
    (natural_key,), (surrogate_key,) = table.unique, table.key
    source_cols = [name for name in table.columns if name in source_df.columns]
    precedence = struct(
        isnull("account_id").alias("unowned"), "account_id", *source_cols
    )
    first_rows = source_df.groupBy(folded(natural_key).alias("text_key")).agg(
        F.min(precedence).alias("first")
    )
    lookup_df = materialize(
        first_rows.select("text_key", *(f"first.{name}" for name in source_cols))
    )
    return with_defaults(
        assign_sequential_ids(lookup_df, surrogate_key, ["text_key"]), table
    )


def resolve_lookup_ids(df: DataFrame, lookups: Tables, *tables: TableSpec) -> DataFrame:
    """Replace each lookup table's natural key in ``df`` with its surrogate key."""
    normalized = df.withColumns(
        {table.unique[0]: folded(table.unique[0]) for table in tables}
    )
    resolved = normalized
    for table in tables:
        (natural_key,) = table.unique
        ids = lookups[table].select(folded(natural_key).alias(natural_key), *table.key)
        resolved = lookup_join(resolved, ids, natural_key, profile=normalized).drop(
            natural_key
        )
    return resolved


@writes_to_target
def bank_load(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Load the export into the eight bank tables, quarantining rows that fail validation.

    A card, account or transaction is rejected for violating a not-null, length or foreign key
    constraint. Branches, account types, holders, clients and currencies are derived from the loaded
    rows, which then reference them by ID. Returns the loaded and rejected row counts per table.
    """
    validated = _validate_export(Bank(spark, source))
    cards, accounts, transactions = map(accepted, validated.values())
    lookups = _write_lookup_tables(accounts, transactions, target)

    national_id = min_by("national_id", "account_id").alias("national_id")
    tables = {
        CARDS: cards,
        CLIENTS: resolve_lookup_ids(
            accounts.groupBy("client_id").agg(national_id), lookups, HOLDERS
        ),
        ACCOUNTS: resolve_lookup_ids(
            accounts, lookups, BANKS, ACCOUNT_TYPES, CURRENCIES
        ),
        TRANSACTIONS: resolve_lookup_ids(transactions, lookups, CURRENCIES),
    }
    quarantined = {
        _QUARANTINE_TABLES[table]: get_rejected_rows(df)
        for table, df in validated.items()
    }
    written = overwrite_tables(tables | quarantined, target)
    return build_load_report(
        spark,
        {table: written[table] for table in BANK},
        {
            table: written[quarantine]
            for table, quarantine in _QUARANTINE_TABLES.items()
        },
        loaded_rows="outcome = 'loaded'",
        rejected_rows="outcome <> 'loaded'",
    )


def _validate_export(export: Tables) -> dict[TableSpec, DataFrame]:
    """Validate the three export files, checking foreign keys against accepted parent rows."""
    cards = validate_rows(export[BANK_CARDS], BANK_CARDS, parents={})
    accounts = validate_rows(
        export[BANK_ACCOUNTS], BANK_ACCOUNTS, {BANK_CARDS: accepted(cards)}
    )
    accounts = materialize(accounts)
    parents = {BANK_ACCOUNTS: accepted(accounts)}
    transactions = materialize(
        validate_rows(export[BANK_TRANSACTIONS], BANK_TRANSACTIONS, parents)
    )
    return {CARDS: cards, ACCOUNTS: accounts, TRANSACTIONS: transactions}


def _write_lookup_tables(
    accounts: DataFrame, transactions: DataFrame, target: str
) -> Tables:
    """Write the branch, account type, holder and currency tables derived from the loaded rows."""
    currency_rows = union_by_name(
        [accounts, transactions.select("currency_code").distinct()]
    )
    names_by_code = map_from_arrays(
        lit(list(CURRENCY_NAMES)), lit(list(CURRENCY_NAMES.values()))
    )
    source_dfs = {
        BANKS: accounts,
        ACCOUNT_TYPES: accounts,
        HOLDERS: accounts.drop("state"),
        CURRENCIES: currency_rows.withColumn(
            "currency_name", names_by_code[col("currency_code")]
        ),
    }

    def write_lookup(table: TableSpec) -> DataFrame:
        return overwrite_table(
            extract_lookup_table(source_dfs[table], table), table, target
        )

    return run_in_parallel(accounts.sparkSession, source_dfs, write_lookup)
