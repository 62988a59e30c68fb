"""Community recommendations based on clustering users by their subscriptions.

The model is a mixture of multinomials, fitted by classification EM (Celeux and Govaert, 1992): each
cluster (``taste``) is a distribution over communities, and each user is assigned to the most likely
cluster given their subscriptions. Fitting needs only counts and sums, so very popular communities
cost no more than others. Communities are ranked once per cluster rather than once per user.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    isnull,
    lit,
    log,
    pmod,
    posexplode,
    transform,
    xxhash64,
    zip_with,
)

from tallyhouse.functions.dates import timestamp_ntz_literal
from tallyhouse.functions.values import to_fixed_point
from tallyhouse.model.forum import COMMUNITIES, SUBSCRIPTIONS
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.numbering import assign_sequential_ids
from tallyhouse.operators.sets import top_n_per_group
from tallyhouse.sizes import choose_num_partitions
from tallyhouse.sources.forum import Forum
from tallyhouse.sources.scratch import cached, materialize, materialize_measuring
from tallyhouse.sources.targets import Source

TRAIN_BEFORE = date(2025, 11, 1)

NUM_CLUSTERS = 24
NUM_ITERATIONS = 6

PRIOR_SUBSCRIPTIONS = 100
"""Pseudo-count that smooths each cluster towards the overall subscription distribution."""


def fit_user_clusters(
    subscriptions: DataFrame,
    tastes: int = NUM_CLUSTERS,
    iterations: int = NUM_ITERATIONS,
) -> tuple[DataFrame, DataFrame]:
    """Fit on distinct ``user_id, community_id`` pairs; the community count bounds rows per user.

    Returns:
        The cluster (``taste``) and subscription count (``follow``) of each ``user_id``, and the
        per-cluster probabilities (``shares``) of each ``community_id`` that has subscribers.
    """
    if min(tastes, iterations) < 1:
        raise ValueError("The model needs at least one taste and one iteration.")
    by_user = subscriptions.repartition(choose_num_partitions(subscriptions), "user_id")
    with cached(by_user.sortWithinPartitions("user_id")) as cached_subscriptions:
        # Users who share a community are more likely to start in the same cluster.
        initial_cluster = pmod(F.min(xxhash64("community_id")), lit(tastes))
        assignments = cached_subscriptions.groupBy("user_id").agg(
            initial_cluster.alias("taste")
        )
        for _ in range(iterations):
            # Both sides are already partitioned by user, so a sort-merge join needs no shuffle.
            profiles, cluster_sizes = _compute_cluster_profiles(
                cached_subscriptions.join(assignments.hint("merge"), "user_id"), tastes
            )
            assignments = _assign_clusters(
                cached_subscriptions, profiles, cluster_sizes, tastes
            )
        return materialize(assignments), profiles


def suggest_communities(
    subscriptions: DataFrame,
    communities: DataFrame,
    places: int,
    tastes: int = NUM_CLUSTERS,
    iterations: int = NUM_ITERATIONS,
) -> DataFrame:
    """Return the top ``places`` public communities that each subscriber doesn't follow yet.

    ``affinity`` is the community's smoothed share of the subscriptions in the user's cluster.
    """
    communities = communities.selectExpr("id AS community_id", "is_private")
    valid_subscriptions = lookup_join(
        subscriptions, communities, "community_id", "left_semi"
    )
    valid_subscriptions = materialize(
        valid_subscriptions.select("user_id", "community_id")
    )
    assignments, profiles = fit_user_clusters(valid_subscriptions, tastes, iterations)

    shares = coalesce("shares", _per_cluster_array("0D", tastes))
    candidates = communities.filter("is_private IS NOT TRUE").join(
        profiles, "community_id", "left"
    )
    candidates = candidates.select(
        "community_id", posexplode(shares).alias("taste", "affinity")
    )
    candidates = materialize(candidates.withColumn("aversion", 0 - col("affinity")))
    candidates = assign_sequential_ids(
        candidates, "rank", ["aversion", "community_id"], within=["taste"]
    )

    # At most `follow` candidates are excluded per user, so the top `follow + places` are enough.
    required_ranks = assignments.selectExpr(
        "*", f"explode(sequence(1, follow + {places})) AS rank"
    )
    user_candidates = lookup_join(
        required_ranks, materialize(candidates), ["taste", "rank"]
    )
    new_candidates = user_candidates.join(
        valid_subscriptions, ["user_id", "community_id"], "left_anti"
    )
    recommendations = top_n_per_group(new_candidates, ["user_id"], ["rank"], places)
    return recommendations.select("user_id", "place", "community_id", "affinity")


def recommend_communities(
    spark: SparkSession,
    source: Source,
    train_before: date = TRAIN_BEFORE,
    places: int = 5,
    tastes: int = NUM_CLUSTERS,
    iterations: int = NUM_ITERATIONS,
) -> DataFrame:
    """Recommend public communities to each user, based on the subscriptions of all users.

    Subscriptions made on or after ``train_before`` are held out for evaluation.
    Users are grouped into ``tastes`` clusters, which are refined ``iterations`` times.
    """
    forum = Forum(spark, source)
    is_training = isnull("since") | (col("since") < timestamp_ntz_literal(train_before))
    train_subscriptions = forum[SUBSCRIPTIONS].filter(is_training)
    return suggest_communities(
        train_subscriptions, forum[COMMUNITIES], places, tastes, iterations
    )


def _compute_cluster_profiles(
    subscriptions: DataFrame, tastes: int
) -> tuple[DataFrame, Column]:
    """Return each community's smoothed per-cluster ``shares`` and an array of cluster sizes."""
    counts = subscriptions.groupBy("community_id").agg(
        _per_cluster_array("count_if(taste = {})", tastes).alias("counts"),
        F.count("*").alias("followers"),
    )
    totals_expr = _per_cluster_array("coalesce(sum(counts[{}]), 0)", tastes)
    counts, totals = materialize_measuring(counts, totals_expr)
    prior = PRIOR_SUBSCRIPTIONS * col("followers") / max(sum(totals), 1)
    cluster_sizes = lit([total + PRIOR_SUBSCRIPTIONS for total in totals])
    shares = zip_with(
        "counts", cluster_sizes, lambda count, size: (count + prior) / size
    )
    return counts.select("community_id", shares.alias("shares")), cluster_sizes


def _assign_clusters(
    subscriptions: DataFrame, profiles: DataFrame, cluster_sizes: Column, tastes: int
) -> DataFrame:
    """Assign each user to the most likely cluster, using cluster size as the prior."""
    log_shares = transform("shares", lambda share: to_fixed_point(log(share))).alias(
        "logs"
    )
    log_likelihoods = _per_cluster_array("sum(logs[{}])", tastes)
    scores = zip_with(
        log_likelihoods,
        cluster_sizes,
        lambda log_likelihood, size: log_likelihood + to_fixed_point(log(size)),
    )
    return (
        lookup_join(
            subscriptions, profiles.select("community_id", log_shares), "community_id"
        )
        .groupBy("user_id")
        .agg(scores.alias("fit"), F.count("*").alias("follow"))
        .selectExpr(
            "user_id", "follow", "array_position(fit, array_max(fit)) - 1 AS taste"
        )
    )


def _per_cluster_array(sql_template: str, tastes: int) -> Column:
    """Build an array column by substituting each cluster index for ``{}`` in the SQL template."""
    return expr(
        f"array({', '.join(sql_template.format(cluster) for cluster in range(tastes))})"
    )
