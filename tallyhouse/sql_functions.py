"""Temporary views and SQL UDFs for querying the forum and bank data from Spark SQL.

The functions are defined in SQL, so Spark inlines them. Calling one for every row of a table is
planned as a join rather than a query per row.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.model.bank import (
    BANK_ACCOUNTS,
    BANK_CARDS,
    BANK_TRANSACTIONS,
    DAILY_RATES,
)
from tallyhouse.model.forum import FORUM
from tallyhouse.plans import bank
from tallyhouse.plans.bank.accounts import ACCOUNT_DETAIL_COLUMNS
from tallyhouse.plans.bank.conversion import DEFAULT_CURRENCY, SELL
from tallyhouse.plans.bank.rates import daily_rates, exact_rates
from tallyhouse.sources.bank import Bank
from tallyhouse.sources.forum import Forum
from tallyhouse.sources.targets import Source

_FORUM_FUNCTIONS = (
    """post_count(author BIGINT) RETURNS BIGINT
       RETURN SELECT count(*) FROM posts WHERE user_id = author""",
    """avg_post_score(community BIGINT) RETURNS DOUBLE
       RETURN SELECT avg(score) FROM posts WHERE community_id = community""",
)

_BANK_FUNCTIONS = (
    """times_rate(amount DECIMAL(19, 4), rate DECIMAL(38, 8)) RETURNS DECIMAL(19, 4)
       RETURN try_cast(
           try_multiply(amount, CAST(rate - rate % 1 AS DECIMAL(30, 0)))
           + round(amount * CAST(rate % 1 AS DECIMAL(8, 8)), 4) AS DECIMAL(19, 4)
       )""",
    """daily_rate(currency STRING, day DATE)
       RETURN SELECT max(struct(sell, buy)) FROM daily_rates
       WHERE currency_code = currency AND exchange_date = day""",
    f"""convert_amount(
            amount DECIMAL(19, 4),
            currency STRING DEFAULT '{DEFAULT_CURRENCY}',
            day DATE DEFAULT current_date(),
            action INT DEFAULT {SELL}
        ) RETURNS DECIMAL(19, 4)
        RETURN CASE
            WHEN daily_rate(currency, day) IS NULL THEN 0
            WHEN action = {SELL} THEN times_rate(amount, daily_rate(currency, day).sell)
            ELSE times_rate(amount, daily_rate(currency, day).buy)
        END""",
    """account_statement(account BIGINT) RETURNS TABLE
       RETURN SELECT * FROM account_statements WHERE account_id = account""",
    """account_statement_bgn(account BIGINT) RETURNS TABLE
       RETURN SELECT * FROM account_statements_bgn WHERE account_id = account""",
    f"""account_info(first STRING, last STRING) RETURNS TABLE
        RETURN SELECT {", ".join(ACCOUNT_DETAIL_COLUMNS)} FROM bank_accounts
        WHERE lower(rtrim(first_name)) = lower(rtrim(first))
          AND lower(rtrim(last_name)) = lower(rtrim(last))""",
)


def register_forum(spark: SparkSession, source: Source) -> None:
    """Register the eight forum views, ``post_count(user)`` and ``avg_post_score(community)``."""
    tables = Forum(spark, source)
    _register_views_and_functions(
        spark, {table.name: tables[table] for table in FORUM}, _FORUM_FUNCTIONS
    )


def register_bank(spark: SparkSession, source: Source) -> None:
    """Register the deduplicated bank tables, the statement and card views, and the SQL functions.

    ``daily_rate(currency, day)`` and ``convert_amount(amount, currency, day, action)`` are scalar
    functions. ``account_statement(id)``, ``account_statement_bgn(id)`` and
    ``account_info(first, last)`` are table-valued functions.
    """
    tables = Bank(spark, source)
    views = {
        BANK_CARDS.name: tables[BANK_CARDS],
        BANK_ACCOUNTS.name: tables[BANK_ACCOUNTS].distinct(),
        BANK_TRANSACTIONS.name: tables[BANK_TRANSACTIONS].distinct(),
        DAILY_RATES.name: exact_rates(daily_rates(tables)),
    }
    for job in (
        bank.account_statements,
        bank.account_statements_bgn,
        bank.active_cards,
    ):
        views[job.__name__] = job(spark, source)
    _register_views_and_functions(spark, views, _BANK_FUNCTIONS)


def _register_views_and_functions(
    spark: SparkSession,
    views: Mapping[str, DataFrame],
    function_definitions: Iterable[str],
) -> None:
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    for definition in function_definitions:
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {definition}")
