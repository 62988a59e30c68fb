"""Approximate aggregations that use mergeable sketches to avoid shuffling every row."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    lit,
    percentile_approx,
    posexplode,
    when,
)

from tallyhouse.functions.dates import month_key
from tallyhouse.model.bank import BANK_TRANSACTIONS
from tallyhouse.model.forum import POSTS, VOTES
from tallyhouse.operators.joins import lookup_join
from tallyhouse.sources.bank import Bank
from tallyhouse.sources.forum import Forum
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.targets import Source

VOTER_SKETCH_LG_K = 13
"""A HyperLogLog sketch with 2**13 registers has a standard error of about 1.2%."""

PERCENTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}

PERCENTILE_ACCURACY = 10_000
"""An estimate's rank error is at most the group size divided by this value."""


def estimate_amount_percentiles(amounts: DataFrame, group_cols: list[str]) -> DataFrame:
    """Return each group's ``transaction_count`` and ``PERCENTILES``, which are observed amounts.

    The sketch stores doubles, which lose decimal precision, so it estimates only the integer part.
    A second pass counts the amounts with that integer part (at most 10,000 distinct values,
    regardless of group size) and selects the one at the percentile's rank.
    """
    integer_part = floor("amount").cast("long")
    quantiles = list(PERCENTILES.values())
    estimates = amounts.groupBy(*group_cols).agg(
        count("*").alias("transaction_count"),
        percentile_approx(integer_part, quantiles, PERCENTILE_ACCURACY).alias(
            "estimates"
        ),
    )
    with_estimates = lookup_join(amounts, materialize(estimates), group_cols)
    with_estimates = with_estimates.select(
        "*", posexplode("estimates").alias("percentile", "estimate")
    )
    candidate = when(integer_part == col("estimate"), col("amount")).alias("candidate")
    counts = with_estimates.filter(integer_part <= col("estimate"))
    counts = counts.groupBy(
        *group_cols, "transaction_count", "percentile", candidate
    ).count()

    cumulative_count = F.sum("count").over(
        Window.partitionBy(*group_cols, "percentile").orderBy("candidate")
    )
    target_rank = lit(quantiles)[col("percentile")] * col("transaction_count")
    percentile_exprs = (
        f"coalesce(min(candidate) FILTER (WHERE percentile = {index} AND reached),"
        f" max(candidate) FILTER (WHERE percentile = {index})) AS {name}"
        for index, name in enumerate(PERCENTILES)
    )
    flagged = counts.withColumn("reached", cumulative_count >= target_rank)
    return flagged.groupBy(*group_cols, "transaction_count").agg(
        *map(expr, percentile_exprs)
    )


def approx_amount_percentiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the median, 95th and 99th percentile transaction amounts per currency and month."""
    month = month_key("created_on").alias("month_key")
    transactions = Bank(spark, source)[BANK_TRANSACTIONS]
    amounts = transactions.select(
        "transaction_id", "currency_code", month, "amount"
    ).dropna()
    return estimate_amount_percentiles(
        materialize(amounts.distinct()), ["currency_code", "month_key"]
    )


def approx_monthly_voters(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate each community's distinct voters per month and over all time (``month_key`` 0).

    The all-time estimate merges the monthly sketches, so votes are scanned only once. The
    ``votes`` count is exact.
    """
    forum = Forum(spark, source)
    dated_votes = forum[VOTES].filter("voted_at IS NOT NULL")
    votes = dated_votes.select(*VOTES.key, month_key("voted_at").alias("month"))
    posts = forum[POSTS].selectExpr("id AS post_id", "community_id")
    voter_sketch = hll_sketch_agg("user_id", VOTER_SKETCH_LG_K).alias("seen")
    return (
        lookup_join(votes, posts, "post_id")
        .groupBy("community_id", "month")
        .agg(count("*").alias("votes"), voter_sketch)
        .selectExpr("*", "explode(array(month, 0)) AS month_key")
        .groupBy("community_id", "month_key")
        .agg(
            F.sum("votes").alias("votes"),
            least(hll_sketch_estimate(hll_union_agg("seen")), F.sum("votes")).alias(
                "voters"
            ),
        )
    )


def approx_busiest_posts(
    spark: SparkSession, source: Source, one_in: int = 10_000
) -> DataFrame:
    """Find posts that receive at least ``1 / one_in`` of all votes, including comment votes.

    Partial aggregation before the shuffle makes exact counts cheap enough to use here.
    """
    votes = Forum(spark, source)[VOTES]
    counts = votes.groupBy("post_id").agg(count("*").alias("estimated_votes"))
    return counts.filter(
        col("estimated_votes") * one_in >= votes.agg(count("*")).scalar()
    )
