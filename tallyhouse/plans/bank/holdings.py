"""Active account balances, converted to BGN at the latest sell rates as of a given date.

An account whose currency has no rate adds nothing to the totals and is counted as unpriced.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    expr,
    isnull,
    max_by,
)

from tallyhouse.functions.money import money_total
from tallyhouse.model.bank import ACTIVE, BANK_ACCOUNTS, CLOSING_DAY
from tallyhouse.operators.joins import lookup_join
from tallyhouse.plans.bank.conversion import to_base_currency
from tallyhouse.plans.bank.rates import daily_rates, exact_rates
from tallyhouse.sources.bank import Bank
from tallyhouse.sources.targets import Source


def get_converted_balances(
    accounts: DataFrame, rates: DataFrame, as_of_date: date, *extra_cols: str
) -> DataFrame:
    """Return deduplicated active accounts with ``extra_cols`` and the BGN balance as ``value``."""
    active_accounts = accounts.filter(col("state") == ACTIVE)
    balances = active_accounts.select(
        "account_id", "balance", "currency_code", *extra_cols
    ).distinct()
    rate_history = exact_rates(rates).filter(col("exchange_date") <= as_of_date)
    latest_rates = rate_history.groupBy("currency_code").agg(
        max_by("sell", "exchange_date").alias("sell")
    )
    with_rates = lookup_join(
        balances, latest_rates, "currency_code", "left", profile=active_accounts
    )
    return with_rates.withColumn("value", to_base_currency("balance"))


def client_holdings(
    spark: SparkSession, source: Source, today: date = CLOSING_DAY
) -> DataFrame:
    """Sum each client's active account balances in BGN across all currencies."""
    bank = Bank(spark, source)
    balances = get_converted_balances(
        bank[BANK_ACCOUNTS], daily_rates(bank), today, "client_id"
    )
    return balances.groupBy("client_id").agg(*_holdings_aggregates())


def branch_assets(
    spark: SparkSession, source: Source, today: date = CLOSING_DAY
) -> DataFrame:
    """Sum client balances and overdrafts in BGN for each branch.

    ``overdrawn_bgn`` sums the negative balances, which are also included in ``total_bgn``.
    """
    bank = Bank(spark, source)
    accounts = bank[BANK_ACCOUNTS]
    rates = daily_rates(bank)
    return (
        get_converted_balances(accounts, rates, today, "bank_code", "client_id")
        .withColumn("overdraft", expr("if(value < 0, value, NULL)"))
        .groupBy("bank_code")
        .agg(
            count_distinct("client_id").alias("clients"),
            *_holdings_aggregates(),
            money_total("overdraft").alias("overdrawn_bgn"),
        )
    )


def _holdings_aggregates() -> list[Column]:
    return [
        count("*").alias("accounts"),
        count_if(isnull("value")).alias("unpriced_accounts"),
        money_total("value").alias("total_bgn"),
    ]
