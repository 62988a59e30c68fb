"""Graph analytics on bank transfers and forum upvotes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, greatest, least

from tallyhouse.model.bank import BANK_ACCOUNTS, BANK_TRANSACTIONS, FROZEN
from tallyhouse.model.forum import POST_VOTES, POSTS, USERS
from tallyhouse.model.spec import Tables
from tallyhouse.operators.graphs import connected_components, nearest_sources, page_rank
from tallyhouse.operators.joins import lookup_join
from tallyhouse.plans.bank.transfers import booked, with_parties
from tallyhouse.plans.reports.counted import filter_known_users
from tallyhouse.sources.bank import Bank
from tallyhouse.sources.forum import Forum
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.targets import Source


def build_transfer_edges(bank: Tables) -> DataFrame:
    """Return booked transfers as edges from sending account ``src`` to receiving ``dst``."""
    payments = booked(bank[BANK_TRANSACTIONS]).select("account_id", "receiver_iban")
    transfers = with_parties(payments, bank[BANK_ACCOUNTS]).filter(
        "receiver_id IS NOT NULL"
    )
    return transfers.selectExpr("account_id AS src", "receiver_id AS dst")


def build_upvote_edges(forum: Tables) -> DataFrame:
    """Return a voter-to-author edge per post upvote, excluding self-votes and unknown users."""
    upvotes = forum[POST_VOTES].filter("value = 1").select("user_id", "post_id")
    authors = filter_known_users(
        forum[POSTS].selectExpr("id AS post_id", "user_id"), forum
    )
    authors = authors.withColumnRenamed("user_id", "dst")
    edges = lookup_join(
        filter_known_users(upvotes, forum), authors, "post_id", profile=upvotes
    )
    return edges.selectExpr("user_id AS src", "dst").filter("src <> dst")


def transfer_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Group accounts into connected components of the transfer graph, ignoring edge direction.

    ``group_id`` is the lowest account id in the group; an account with no transfers is a singleton.
    """
    bank = Bank(spark, source)
    accounts = bank[BANK_ACCOUNTS].selectExpr("account_id AS node").distinct()
    components = materialize(connected_components(accounts, build_transfer_edges(bank)))
    component_stats = components.groupBy("component").agg(
        F.min("node").alias("group_id"), count("*").alias("group_size")
    )
    return lookup_join(components, component_stats, "component").selectExpr(
        "node AS account_id", "group_id", "group_size"
    )


def transfer_trace(
    spark: SparkSession, source: Source, from_state: int = FROZEN
) -> DataFrame:
    """Find all accounts reachable by transfers from accounts in ``from_state`` (default: frozen).

    Returns each account with its minimum ``hops`` and nearest source, breaking ties by lowest id.
    """
    bank = Bank(spark, source)
    source_accounts = bank[BANK_ACCOUNTS].filter(col("state") == from_state)
    reachable = nearest_sources(
        source_accounts.selectExpr("account_id AS node"), build_transfer_edges(bank)
    )
    return reachable.selectExpr("node AS account_id", "hops", "source AS source_id")


def author_influence(
    spark: SparkSession, source: Source, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Score users by PageRank over the upvotes on their posts; the scores sum to 1.

    Upvotes carry more weight from voters who rank higher and cast fewer upvotes, which makes the
    score harder to inflate than karma.
    """
    forum = Forum(spark, source)
    users = forum[USERS].selectExpr("id AS node")
    return page_rank(users, build_upvote_edges(forum), iterations, damping).toDF(
        "user_id", "influence"
    )


def mutual_upvoters(
    spark: SparkSession, source: Source, at_least: int = 1
) -> DataFrame:
    """Find pairs of users who each upvoted ``at_least`` or more of the other's posts.

    ``mutuality`` is the smaller of the fractions of each user's upvotes that went to the other.
    Values near 1 indicate a voting ring; users who simply vote a lot stay near 0.
    """
    edge_counts = materialize(
        build_upvote_edges(Forum(spark, source)).groupBy("src", "dst").count()
    )
    voter_totals = edge_counts.groupBy("src").agg(F.sum("count").alias("total"))
    return (
        lookup_join(edge_counts.filter(col("count") >= at_least), voter_totals, "src")
        .groupBy(
            least("src", "dst").alias("user_a"), greatest("src", "dst").alias("user_b")
        )
        .agg(
            expr("sum(count) FILTER (WHERE src < dst) AS upvotes_by_a"),
            expr("sum(count) FILTER (WHERE src > dst) AS upvotes_by_b"),
            expr("min(count / total) AS mutuality"),
        )
        .dropna()
    )
