"""Transaction anomaly scoring based on each account's history.

Each feature is scored by its negative log-likelihood given the account's other transactions.
Statistics are leave-one-out, so an outlier cannot mask itself. Accounts with little history are
scored mostly against a bank-wide prior.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    isnotnull,
    lit,
    log,
    log1p,
    when,
    xxhash64,
)

from tallyhouse.functions.text import folded
from tallyhouse.functions.values import first_matching_label
from tallyhouse.model.bank import ACTIVE, BANK_ACCOUNTS, BANK_TRANSACTIONS
from tallyhouse.operators.joins import flag_matches, lookup_join
from tallyhouse.plans.bank.conversion import convert_at_latest_rate
from tallyhouse.plans.bank.rates import daily_rates
from tallyhouse.sources.bank import Bank
from tallyhouse.sources.scratch import materialize, materialize_measuring
from tallyhouse.sources.targets import Source

PRIOR_TRANSACTIONS = 5.0
"""Weight of the bank-wide prior, as a pseudo-count of transactions per account."""

TAIL_DEGREES_OF_FREEDOM = 30.0
"""Degrees of freedom of the Student's t-distribution used to model log amounts."""

HOURS_PER_PERIOD = 4

# Low-cardinality features. Statistics are aggregated per combination of their values.
_CATEGORICAL_FEATURES = ("sign", "currency", "time")


def score_transactions(
    transactions: DataFrame, accounts: DataFrame, rates: DataFrame
) -> DataFrame:
    """Return five feature scores, their sum and the ``main_reason`` per distinct transaction.

    Amounts are compared in BGN; an amount that can't be converted scores 0. A null sign, currency,
    time, receiver or account is treated as a separate category.
    """
    stats_expr = F.expr(
        "struct(count(*) AS total, avg(size) AS mean, var_pop(size) AS variance)"
    )
    features, global_stats = materialize_measuring(
        _extract_features(transactions, rates), stats_expr
    )
    one_off_pairs = (
        features.groupBy("payer", "receiver").count().filter("count = 1").drop("count")
    )
    one_off_pairs, global_one_off_count = materialize_measuring(
        one_off_pairs, count("*")
    )

    active_payers = (
        accounts.filter(col("state") == ACTIVE).select(_payer_hash()).distinct()
    )
    payer_one_off_counts = one_off_pairs.groupBy("payer").agg(
        count("*").alias("own_one_offs")
    )
    feature_stats = _compute_payer_feature_stats(features).join(
        payer_one_off_counts, "payer", "left"
    )
    feature_stats = feature_stats.join(
        active_payers.withColumn("active", lit(True)), "payer", "left"
    )
    feature_stats = lookup_join(
        feature_stats,
        materialize(_compute_global_feature_stats(features)),
        _CATEGORICAL_FEATURES,
        profile=features,
    )
    enriched = flag_matches(features, one_off_pairs, "one_off")
    enriched = lookup_join(
        enriched, feature_stats, ["payer", *_CATEGORICAL_FEATURES], profile=features
    )

    total = max(global_stats.total, 1)
    scores = {
        "amount": _amount_anomaly_score(
            global_stats.mean or 0.0, global_stats.variance or 1.0
        )
    }
    for feature in _CATEGORICAL_FEATURES:
        scores[feature] = _rarity_score(
            f"own_{feature}", col(f"common_{feature}") / total
        )
    # Any individual IBAN is rare, so only score whether the account has paid it exactly once.
    novelty_score = _rarity_score("own_one_offs", lit(global_one_off_count / total))
    scores["receiver"] = when(col("one_off"), novelty_score).otherwise(0.0)
    return _with_total_score_and_reason(enriched, scores)


def unusual_transactions(spark: SparkSession, source: Source) -> DataFrame:
    """Score every transaction for anomalies in amount, sign, currency, time and receiver.

    Review the results in descending order of ``unusualness``. ``main_reason`` is the top-scoring
    feature, and ``account_active`` is false for a closed, frozen or unknown account.
    """
    bank = Bank(spark, source)
    return score_transactions(
        bank[BANK_TRANSACTIONS], bank[BANK_ACCOUNTS], daily_rates(bank)
    )


def _payer_hash() -> Column:
    return xxhash64("account_id").alias("payer")


def _extract_features(transactions: DataFrame, rates: DataFrame) -> DataFrame:
    """Encode each transaction as numeric features. Those used as join keys are never null."""
    return convert_at_latest_rate(
        transactions, rates, "account_id", "created_on", "receiver_iban"
    ).select(
        "transaction_id",
        "account_id",
        "amount_bgn",
        _payer_hash(),
        F.expr("log1p(abs(double(amount_bgn))) AS size"),
        F.expr("coalesce(int(signum(amount)), 2) AS sign"),
        xxhash64("currency_code").alias("currency"),
        F.expr(f"coalesce(hour(created_on) div {HOURS_PER_PERIOD}, -1) AS time"),
        xxhash64(folded("receiver_iban")).alias("receiver"),
    )


def _compute_payer_feature_stats(features: DataFrame) -> DataFrame:
    """Return payer statistics per categorical feature combination; even busy payers have few."""
    aggregations = {
        "history": count("*"),
        "sizes": count("size"),
        "size_sum": F.sum("size"),
        "size_squares": F.expr("sum(size * size)"),
    }

    def sum_over_payer(column: str, *partition_cols: str) -> Column:
        return F.sum(column).over(Window.partitionBy("payer", *partition_cols))

    return (
        features.groupBy("payer", *_CATEGORICAL_FEATURES)
        .agg(*(expr.alias(name) for name, expr in aggregations.items()))
        .repartition("payer")
        .withColumns(
            {
                f"own_{feature}": sum_over_payer("history", feature)
                for feature in _CATEGORICAL_FEATURES
            }
        )
        .withColumns({name: sum_over_payer(name) for name in aggregations})
    )


def _compute_global_feature_stats(features: DataFrame) -> DataFrame:
    """Return the bank-wide count of each value in every categorical feature combination."""
    counts = {
        f"common_{name}": F.sum("count").over(Window.partitionBy(name))
        for name in _CATEGORICAL_FEATURES
    }
    return (
        features.groupBy(*_CATEGORICAL_FEATURES)
        .count()
        .withColumns(counts)
        .drop("count")
    )


def _amount_anomaly_score(global_mean: float, global_variance: float) -> Column:
    """Score a log amount against the account's prior-smoothed, leave-one-out mean and variance."""
    log_amount = col("size")
    weight = col("sizes") - 1 + PRIOR_TRANSACTIONS
    mean = (col("size_sum") - log_amount + PRIOR_TRANSACTIONS * global_mean) / weight
    prior_sum_squares = PRIOR_TRANSACTIONS * (global_variance + global_mean**2)
    variance = (
        col("size_squares") - log_amount * log_amount + prior_sum_squares
    ) / weight - mean * mean
    z_squared = (log_amount - mean) ** 2 / greatest(variance, lit(1e-6))
    return coalesce(
        (TAIL_DEGREES_OF_FREEDOM + 1) / 2 * log1p(z_squared / TAIL_DEGREES_OF_FREEDOM),
        lit(0.0),
    )


def _rarity_score(payer_count_col: str, global_frequency: Column) -> Column:
    """Return the negative log of a value's prior-smoothed, leave-one-out frequency per account."""
    smoothed_total = col("history") - 1 + PRIOR_TRANSACTIONS
    return log(
        smoothed_total
        / (col(payer_count_col) - 1 + PRIOR_TRANSACTIONS * global_frequency)
    )


def _with_total_score_and_reason(df: DataFrame, scores: dict[str, Column]) -> DataFrame:
    """Return the feature scores, their sum and the name of the top-scoring feature."""
    scored = df.withColumns(
        {f"{feature}_surprise": score for feature, score in scores.items()}
    )
    score_cols = {feature: col(f"{feature}_surprise") for feature in scores}
    max_score = greatest(*score_cols.values())
    reason = first_matching_label(
        {feature: score == max_score for feature, score in score_cols.items()}
    )
    return scored.select(
        "transaction_id",
        "account_id",
        "amount_bgn",
        *score_cols.values(),
        sum(score_cols.values()).alias("unusualness"),
        reason.alias("main_reason"),
        isnotnull("active").alias("account_active"),
    )
