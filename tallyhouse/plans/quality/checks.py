"""One data quality job per constraint type. Checks return violations; valid input gives no rows."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, isnotnull, lit, to_date

from tallyhouse.functions.dates import parse_dotted_date
from tallyhouse.functions.text import folded, format_key
from tallyhouse.model.bank import (
    BANK_ACCOUNTS,
    BANK_CARDS,
    BANK_TRANSACTIONS,
    CURRENCY_NAMES,
    EXCHANGE_RATES,
)
from tallyhouse.model.forum import (
    CALLS,
    COMMUNITIES,
    FLAIRS,
    FORUM,
    POSTS,
    USERS,
    VOTES,
)
from tallyhouse.model.spec import Tables, TableSpec
from tallyhouse.operators import integrity
from tallyhouse.operators.sets import count_table_rows, union_by_name
from tallyhouse.plans.forum.calls import required_argument_conditions
from tallyhouse.sources.bank import Bank
from tallyhouse.sources.forum import Forum, get_export_name
from tallyhouse.sources.targets import Source

_BANK_FILES = (BANK_CARDS, BANK_ACCOUNTS, BANK_TRANSACTIONS)


def check_not_null(spark: SparkSession, source: Source) -> DataFrame:
    """Find nulls in required columns of incoming calls and transactions before they are applied.

    All transaction columns are required; a call's required columns depend on its ``op``.
    """
    required_conditions = required_argument_conditions()
    transactions = Bank(spark, source)[BANK_TRANSACTIONS]
    violations = {
        CALLS: integrity.check_not_null(
            Forum(spark, source)[CALLS],
            list(required_conditions),
            only_if=required_conditions,
        ),
        BANK_TRANSACTIONS: integrity.check_not_null(
            transactions, BANK_TRANSACTIONS.required
        ),
    }
    return union_by_name(
        df.select(_table_name(table), col(*table.key).alias("row_id"), "column_name")
        for table, df in violations.items()
    ).distinct()


def check_unique(spark: SparkSession, source: Source) -> DataFrame:
    """Find duplicate names, redelivered accounts and transactions, and duplicate post votes.

    Name comparison ignores case and trailing spaces, matching the source databases' collation.
    """
    forum = Forum(spark, source)
    bank = Bank(spark, source)
    post_votes = (
        forum[CALLS].filter("op = 'vote' AND seq IS NULL").select("user_id", "post_id")
    )
    keys_by_rule = {
        "forum_users.username": forum[USERS].select(*USERS.unique),
        "communities.name": forum[COMMUNITIES].select(*COMMUNITIES.unique),
        "bank_accounts.account_id": bank[BANK_ACCOUNTS].select(*BANK_ACCOUNTS.key),
        "bank_transactions.transaction_id": bank[BANK_TRANSACTIONS].select(
            *BANK_TRANSACTIONS.key
        ),
        "forum_calls.post_vote": post_votes.dropna(),
    }
    return union_by_name(
        integrity.check_unique(keys, keys.columns).select(
            lit(rule).alias("rule"),
            format_key(*keys.columns).alias("key_value"),
            "row_count",
        )
        for rule, keys in keys_by_rule.items()
    )


def check_foreign_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Find forum and bank rows whose foreign keys reference a missing parent row.

    Tables are exported at different times, so some orphans are expected. A missing comment is
    reported under the column ``seq``.
    """
    forum = Forum(spark, source)
    bank = Bank(spark, source)
    return union_by_name(
        [*_find_orphan_rows(forum, FORUM), *_find_orphan_rows(bank, _BANK_FILES)]
    )


def check_currency_references(
    spark: SparkSession,
    source: Source,
    registered: Sequence[str] = tuple(CURRENCY_NAMES),
) -> DataFrame:
    """Find rates, accounts and transactions whose currency code is not in ``registered``.

    Codes are compared and returned case-folded, without trailing spaces; null codes are ignored.
    Returns the ``orphan_rows`` count and date range per table and code.
    """
    bank = Bank(spark, source)
    valid_codes = [folded(lit(code)) for code in registered]
    code = folded("currency_code").alias("currency_code")
    date_cols = {
        EXCHANGE_RATES: parse_dotted_date("exchange_date"),
        BANK_ACCOUNTS: to_date("opened_at"),
        BANK_TRANSACTIONS: to_date("created_on"),
    }

    def find_orphans(table: TableSpec) -> DataFrame:
        df = bank[table].select(
            _table_name(table), *table.key, code, date_cols[table].alias("day")
        )
        df = df.filter(
            isnotnull("currency_code") & ~col("currency_code").isin(valid_codes)
        )
        return df.distinct() if table.redelivered else df

    aggregations = (
        "count(*) AS orphan_rows",
        "min(day) AS first_day",
        "max(day) AS last_day",
    )
    by_code = union_by_name(map(find_orphans, date_cols)).groupBy(
        "table_name", "currency_code"
    )
    return by_code.agg(*map(expr, aggregations))


def check_domains(spark: SparkSession, source: Source) -> DataFrame:
    """Find vote values other than -1 and 1, and strings that exceed their column's maximum length.

    ``found`` is the invalid value, or the string length in code points excluding trailing spaces.
    """
    forum = Forum(spark, source)
    bank = Bank(spark, source)
    tables = {
        table: forum[table]
        for table in (VOTES, CALLS, USERS, COMMUNITIES, FLAIRS, POSTS)
    }
    tables |= {table: bank[table] for table in _BANK_FILES}
    return union_by_name(
        integrity.check_domain(df, table).select(
            *_row_identifier_columns(table), "column_name", "found"
        )
        for table, df in tables.items()
    ).distinct()


def check_chronology(spark: SparkSession, source: Source) -> DataFrame:
    """Find rows timestamped before their parent row, such as a vote that predates its post.

    No declared constraint forbids this, but first-day counts and retention reports omit such rows.
    """
    forum = Forum(spark, source)
    bank = Bank(spark, source)
    return union_by_name(
        [
            *_find_timestamp_violations(forum, FORUM),
            *_find_timestamp_violations(bank, _BANK_FILES),
        ]
    )


def export_row_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Count the raw rows in every forum and bank table, as a sanity check on a new export."""
    forum = Forum(spark, source)
    bank = Bank(spark, source)
    tables = {table.name: forum[table] for table in (*FORUM, CALLS)}
    tables |= {table.name: bank[table] for table in (*_BANK_FILES, EXCHANGE_RATES)}
    return count_table_rows(tables)


def _find_timestamp_violations(
    tables: Tables, table_specs: tuple[TableSpec, ...]
) -> Iterator[DataFrame]:
    for table in filter(integrity.timed_links, table_specs):
        violations = integrity.check_parent_timestamps(
            _select_key_columns(tables, table, table.inserted_at), table, tables
        )
        row_time = col(table.inserted_at).alias("row_time")
        yield violations.select(
            *_row_identifier_columns(table), "column_name", row_time, "parent_time"
        )


def _find_orphan_rows(
    tables: Tables, table_specs: tuple[TableSpec, ...]
) -> Iterator[DataFrame]:
    for table in filter(integrity.checked_links, table_specs):
        violations = integrity.check_all_foreign_keys(
            _select_key_columns(tables, table), table, tables
        )
        yield violations.select(
            *_row_identifier_columns(table), "column_name", "missing_id"
        )


def _select_key_columns(
    tables: Tables, table: TableSpec, *extra_cols: str
) -> DataFrame:
    """Select a table's primary key and foreign key columns, plus ``extra_cols``."""
    foreign_key_cols = (
        name for foreign_key in table.foreign_keys for name in foreign_key.columns
    )
    return tables[table].select(
        *dict.fromkeys([*table.key, *foreign_key_cols, *extra_cols])
    )


def _table_name(table: TableSpec) -> Column:
    return lit(get_export_name(table)).alias("table_name")


def _row_identifier_columns(table: TableSpec) -> tuple[Column, Column]:
    return _table_name(table), format_key(*table.key).alias("row_key")
