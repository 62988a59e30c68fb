"""Deleting accounts, clients, users and currencies that are no longer referenced.

Users and currencies are keyed by normalized national ID and currency code. Child tables are
processed first, so a row deleted in the same run no longer blocks its parent. Deletes do not
cascade.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from tallyhouse.functions.text import folded, format_key
from tallyhouse.model.bank import (
    BANK_ACCOUNTS,
    BANK_TRANSACTIONS,
    CLOSED,
    EXCHANGE_RATES,
)
from tallyhouse.model.spec import BIGINT, TEXT, Tables, TableSpec, fields
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.sets import create_literal_df, union_by_name
from tallyhouse.sources.bank import Bank
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.tables import overwrite_tables
from tallyhouse.sources.targets import Source, writes_to_target

BANK_CLIENTS = TableSpec(
    "bank_clients",
    "The clients, each with the folded national id of its first account.",
    fields(client_id=BIGINT, national_id=TEXT),
    key=("client_id",),
)

BANK_USERS = TableSpec(
    "bank_users",
    "The persons, by folded national id.",
    fields(national_id=TEXT),
    key=("national_id",),
)

BANK_CURRENCIES = TableSpec(
    "bank_currencies",
    "The currencies, by folded code.",
    fields(currency_code=TEXT),
    key=("currency_code",),
)

BANK_DELETE_BLOCKERS = TableSpec(
    "bank_delete_blockers",
    "For each row that was not deleted, every row that refers to it.",
    fields(table_name=TEXT, row_key=TEXT, blocker_table=TEXT, blocker_key=TEXT),
)

# Report name for each table, in deletion order.
_REPORT_NAMES = {
    BANK_ACCOUNTS: "accounts",
    BANK_CLIENTS: "clients",
    BANK_USERS: "users",
    BANK_CURRENCIES: "currencies",
}

# Child tables by parent. Each foreign key column has the same name as the parent's key.
_CHILD_TABLES = {
    BANK_ACCOUNTS: (BANK_TRANSACTIONS,),
    BANK_CLIENTS: (BANK_ACCOUNTS,),
    BANK_USERS: (BANK_CLIENTS,),
    BANK_CURRENCIES: (BANK_ACCOUNTS, BANK_TRANSACTIONS, EXCHANGE_RATES),
}


def delete_unreferenced(tables: Tables, requests: Tables) -> tuple[Tables, DataFrame]:
    """Delete each requested key independently if unreferenced, ignoring null and unknown keys.

    Returns:
        The four updated tables plus the blockers table, and the outcome for each key.
    """
    remaining = dict(tables)
    outcomes = []
    blockers = []
    for table, report_name in _REPORT_NAMES.items():
        (key,) = table.key
        label_cols = (
            lit(report_name).alias("table_name"),
            format_key(key).alias("row_key"),
        )
        requested_keys = requests[table].select(_normalized_key(table)).distinct()
        requested_keys = materialize(
            requested_keys.join(remaining[table], key, "left_semi")
        )
        children = _CHILD_TABLES[table]
        referencing_dfs = (
            _find_referencing_rows(remaining[child], child, table, requested_keys)
            for child in children
        )
        blocking_rows = materialize(union_by_name(referencing_dfs))

        key_outcomes = requested_keys.join(
            blocking_rows.groupBy(key).count(), key, "left"
        ).fillna(0, "count")
        key_outcomes = materialize(
            key_outcomes.selectExpr(key, "count AS blockers", "count = 0 AS deleted")
        )
        remaining[table] = remaining[table].join(
            key_outcomes.filter("deleted"), key, "left_anti"
        )
        outcomes.append(key_outcomes.select(*label_cols, "blockers", "deleted"))
        blockers.append(
            blocking_rows.select(*label_cols, "blocker_table", "blocker_key")
        )
    outputs = {table: remaining[table] for table in _REPORT_NAMES}
    return outputs | {BANK_DELETE_BLOCKERS: union_by_name(blockers)}, union_by_name(
        outcomes
    )


@writes_to_target
def delete_bank_rows_guarded(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    accounts: Sequence[int] | None = None,
    clients: Sequence[int] | None = None,
    users: Sequence[str] | None = None,
    currencies: Sequence[str] | None = None,
) -> DataFrame:
    """Delete closed accounts, then their clients, users and currencies, unless still referenced.

    If ``accounts``, ``clients``, ``users`` or ``currencies`` is given, only those keys are
    considered. Writes the remaining rows and ``bank_delete_blockers``. Returns each requested row
    with its ``blockers`` count and ``deleted`` flag.
    """
    tables = _with_parent_tables(Bank(spark, source))
    keys_by_table = dict(zip(_REPORT_NAMES, (accounts, clients, users, currencies)))
    if all(keys is None for keys in keys_by_table.values()):
        requests = _build_closed_account_requests(tables)
    else:
        requests = _build_delete_requests(spark, keys_by_table)
    outputs, outcomes = delete_unreferenced(tables, requests)
    overwrite_tables(outputs, target)
    return outcomes


def _with_parent_tables(bank: Bank) -> Tables:
    """Add client, user and currency tables derived from the source and any prior run's output."""
    accounts = materialize(bank[BANK_ACCOUNTS].distinct())
    tables = {table: bank[table] for table in (BANK_TRANSACTIONS, EXCHANGE_RATES)}
    tables[BANK_ACCOUNTS] = accounts

    def get_distinct_keys(table: TableSpec, *dfs: DataFrame) -> DataFrame:
        keys = (
            df.select(_normalized_key(table)) for df in (bank.or_empty(table), *dfs)
        )
        return union_by_name(keys).distinct()

    client_accounts = accounts.select(
        "client_id", _normalized_key(BANK_USERS), "account_id"
    )
    national_id = F.min(struct("account_id", "national_id"))["national_id"].alias(
        "national_id"
    )
    clients = (
        union_by_name([bank.or_empty(BANK_CLIENTS), client_accounts])
        .groupBy("client_id")
        .agg(national_id)
    )
    return tables | {
        BANK_CLIENTS: materialize(clients),
        BANK_USERS: get_distinct_keys(BANK_USERS, accounts),
        BANK_CURRENCIES: materialize(
            get_distinct_keys(BANK_CURRENCIES, *tables.values())
        ),
    }


def _build_closed_account_requests(tables: Tables) -> Tables:
    closed_accounts = tables[BANK_ACCOUNTS].filter(col("state") == CLOSED)
    clients = tables[BANK_CLIENTS].join(
        closed_accounts.select("client_id").distinct(), "client_id"
    )
    return dict.fromkeys(_REPORT_NAMES, closed_accounts) | {BANK_USERS: clients}


def _build_delete_requests(
    spark: SparkSession, keys_by_table: Mapping[TableSpec, Sequence | None]
) -> Tables:
    def build_request(table: TableSpec) -> DataFrame:
        (key,) = table.pick(*table.key)
        return create_literal_df(
            spark,
            zip(keys_by_table[table] or ()),
            **{key.name: key.type.simpleString()},
        )

    return {table: build_request(table) for table in keys_by_table}


def _normalized_key(table: TableSpec) -> Column:
    (key,) = table.pick(*table.key)
    return (folded(key.name) if key.type == TEXT else col(key.name)).alias(key.name)


def _find_referencing_rows(
    child_df: DataFrame, child: TableSpec, parent: TableSpec, parent_keys: DataFrame
) -> DataFrame:
    """Find rows that reference ``parent_keys``. Rates have no key, so all columns are reported."""
    blocker_key = format_key(*(child.key or child.columns)).alias("blocker_key")
    references = child_df.select(
        _normalized_key(parent), lit(child.name).alias("blocker_table"), blocker_key
    )
    matched = lookup_join(references, parent_keys, parent.key, "left_semi")
    return matched.distinct() if child.redelivered else matched
