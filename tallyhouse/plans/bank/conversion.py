"""Converting amounts between currencies.

``sell`` is the price of one unit in BGN and ``buy`` is its reciprocal. Products are exact decimals,
rounded to four places, half away from zero. A converted amount that overflows its column is null,
which distinguishes it from the 0 returned for a missing rate.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, current_date, isnotnull, lit, when

from tallyhouse.functions.money import money_total, narrow_times_rate, wide_times_rate
from tallyhouse.model.bank import BANK_TRANSACTIONS, BASE_CURRENCY
from tallyhouse.model.spec import MONEY
from tallyhouse.operators.joins import lookup_join
from tallyhouse.plans.bank.rates import (
    RATE_KEY,
    TRANSACTION_RATE_KEY,
    daily_rates,
    exact_rates,
    with_latest_quote,
)
from tallyhouse.sources.bank import Bank
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.targets import Source

SELL, BUY = 0, 1
DEFAULT_CURRENCY = "EUR"

Multiply = Callable[[Column, Column], Column]


def convert_amount(
    df: DataFrame,
    rates: DataFrame,
    amount: Column,
    currency: Column | str = DEFAULT_CURRENCY,
    rate_date: Column | date | None = None,
    action: Column | int | None = SELL,
) -> DataFrame:
    """Add ``converted``: the amount multiplied by its currency's rate on exactly ``rate_date``.

    A missing rate gives 0, even for a null amount; ``rate_found`` distinguishes it from a true
    zero. ``currency``, ``rate_date`` and ``action`` are columns or literals. The date defaults to
    today, and any action other than ``SELL`` uses the buy rate.
    """
    rate_date = current_date() if rate_date is None else lit(rate_date).cast("date")
    join_keys = {"_currency": lit(currency), "_day": rate_date}
    quotes = exact_rates(rates).toDF(*join_keys, "_sell", "_buy")
    rate = when(lit(action) == SELL, col("_sell")).otherwise(col("_buy"))
    return lookup_join(df.withColumns(join_keys), quotes, join_keys, "left").select(
        *df.columns,
        rate.isNotNull().alias("rate_found"),
        _convert_or_zero(amount, rate).alias("converted"),
    )


def to_base_currency(amount_col: str, multiply: Multiply = wide_times_rate) -> Column:
    """Convert an amount to BGN using ``currency_code`` and ``sell``; a missing rate gives null."""
    converted = multiply(col(amount_col), col("sell"))
    return when(col("currency_code") == BASE_CURRENCY, col(amount_col)).otherwise(
        converted
    )


def get_transaction_amounts(transactions: DataFrame, *extra_cols: str) -> DataFrame:
    """Return deduplicated transactions with their ID, amount, rate join key and ``extra_cols``."""
    select_exprs = ("transaction_id", "amount", *TRANSACTION_RATE_KEY, *extra_cols)
    return transactions.selectExpr(*select_exprs).distinct()


def convert_at_latest_rate(
    transactions: DataFrame,
    rates: DataFrame,
    *extra_cols: str,
    multiply: Multiply = wide_times_rate,
) -> DataFrame:
    """Return :func:`get_transaction_amounts` with ``amount_bgn`` and the ``rate_date`` used.

    The as-of lookup runs once per distinct currency and date, and the result is equi-joined back.
    """
    rate_keys = transactions.selectExpr(*TRANSACTION_RATE_KEY)
    quotes = materialize(with_latest_quote(rate_keys.distinct(), rates))
    quotes = quotes.filter(col("currency_code") != BASE_CURRENCY)
    with_rates = lookup_join(
        get_transaction_amounts(transactions, *extra_cols),
        quotes,
        RATE_KEY,
        "left",
        profile=rate_keys,
    )
    return with_rates.withColumn(
        "amount_bgn", to_base_currency("amount", multiply)
    ).drop("sell")


def convert_amounts(spark: SparkSession, source: Source) -> DataFrame:
    """Convert every transaction at both the sell and the buy rate for its exact date.

    There is no fallback to another date. Amounts without a rate, including BGN, convert to 0.
    """
    bank = Bank(spark, source)
    rates = exact_rates(daily_rates(bank))
    with_rates = lookup_join(
        get_transaction_amounts(bank[BANK_TRANSACTIONS]), rates, RATE_KEY, "left"
    )
    return with_rates.select(
        "transaction_id",
        isnotnull("sell").alias("rate_found"),
        _convert_or_zero(col("amount"), col("sell")).alias("sell_amount"),
        _convert_or_zero(col("amount"), col("buy")).alias("buy_amount"),
    )


def convert_amounts_asof(spark: SparkSession, source: Source) -> DataFrame:
    """Convert every transaction to BGN at the latest sell rate as of its date.

    Rates are forward-filled with no age limit. If there is no earlier quote, the result is null.
    """
    bank = Bank(spark, source)
    converted = convert_at_latest_rate(
        bank[BANK_TRANSACTIONS], daily_rates(bank), multiply=narrow_times_rate
    )
    return converted.select("transaction_id", "rate_date", "amount_bgn")


def rate_gaps(spark: SparkSession, source: Source) -> DataFrame:
    """Find the currencies and dates whose transactions convert to 0 because of a missing rate.

    Reports the affected transaction count and total, and when the currency was ``last_quoted``.
    """
    bank = Bank(spark, source)
    foreign_transactions = bank[BANK_TRANSACTIONS].filter(
        col("currency_code") != BASE_CURRENCY
    )
    aggregates = (
        count("*").alias("transaction_count"),
        money_total("amount").alias("total_amount"),
    )
    daily_totals = (
        get_transaction_amounts(foreign_transactions)
        .groupBy(*RATE_KEY)
        .agg(*aggregates)
    )
    with_rates = with_latest_quote(daily_totals, daily_rates(bank))
    return with_rates.filter("rate_date IS DISTINCT FROM exchange_date").selectExpr(
        "currency_code",
        "exchange_date AS gap_date",
        "transaction_count",
        "total_amount",
        "rate_date AS last_quoted",
    )


def _convert_or_zero(amount: Column, rate: Column) -> Column:
    return when(rate.isNull(), 0).otherwise(narrow_times_rate(amount, rate)).cast(MONEY)
