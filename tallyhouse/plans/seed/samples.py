"""Jobs that generate sample data scaled to the source forum's user count."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.model.forum import (
    COMMENT_VOTES,
    COMMENTS,
    COMMUNITIES,
    FLAIRS,
    POST_VOTES,
    POSTS,
    SUBSCRIPTIONS,
    USERS,
)
from tallyhouse.model.spec import Tables
from tallyhouse.model.warehouse import FACT_POST_DAILY, FACT_POST_VOTE
from tallyhouse.operators.inserts import with_defaults
from tallyhouse.operators.sets import count_table_rows, union_and_sum
from tallyhouse.parallel import run_in_parallel
from tallyhouse.plans.forum.calls import SUBJECTS
from tallyhouse.plans.forum.votes import VOTE_KINDS, aggregate_votes
from tallyhouse.plans.seed.generators import (
    DEFAULT_SEED,
    KeyPool,
    generate_comment_votes,
    generate_comments,
    generate_communities,
    generate_flairs,
    generate_post_votes,
    generate_posts,
    generate_subscriptions,
    generate_users,
)
from tallyhouse.plans.warehouse.load import count_warehouse_rows, load_warehouse
from tallyhouse.sources.forum import Forum
from tallyhouse.sources.tables import overwrite_tables
from tallyhouse.sources.targets import Source, writes_to_target

SAMPLE_TIME = datetime(2025, 6, 1)
MIN_USERS = 4


@dataclass(frozen=True)
class SampleSizes:
    """Row counts for a sample forum. The defaults are small enough to inspect manually."""

    users: int = 30
    communities: int = 8
    posts: int = 120
    comments_per_post: int = 2
    subscriptions: int = 100
    post_votes: int = 400
    comment_votes: int = 300

    @classmethod
    def for_users(cls, user_count: int) -> SampleSizes:
        """Scale the default sizes to ``user_count`` users, keeping the community count fixed."""
        scaled_fields = ("posts", "subscriptions", "post_votes", "comment_votes")
        return cls(
            user_count,
            **{
                name: getattr(cls, name) * user_count // cls.users
                for name in scaled_fields
            },
        )


def write_sample_forum(
    spark: SparkSession,
    target: str,
    sizes: SampleSizes = SampleSizes(),
    seed: int = DEFAULT_SEED,
    now: datetime = SAMPLE_TIME,
) -> Tables:
    """Overwrite the eight forum tables in ``target`` with sample data and return them as written.

    Ids start at 1, every row is timestamped ``now``, and scores equal the sums of the votes. The
    output is deterministic for the same sizes and seed.
    """

    def write_with_defaults(tables: Tables) -> Tables:
        populated = {
            table: with_defaults(df, table, now) for table, df in tables.items()
        }
        return overwrite_tables(populated, target)

    per_post = sizes.comments_per_post
    users = KeyPool.of_ids(spark, "user_id", sizes.users)
    communities = KeyPool.of_ids(spark, "community_id", sizes.communities)
    posts = KeyPool.of_ids(
        spark, "post_id", sizes.posts if users.size and communities.size else 0
    )
    comment_key = (
        f"rank div {per_post} + 1 AS post_id",
        f"rank % {per_post} + 1 AS seq",
    )
    comments = KeyPool.computed(spark, posts.size * per_post, *comment_key)

    written = write_with_defaults(
        {
            USERS: generate_users(spark, sizes.users),
            COMMUNITIES: generate_communities(spark, sizes.communities),
            FLAIRS: generate_flairs(communities),
            SUBSCRIPTIONS: generate_subscriptions(
                users, communities, sizes.subscriptions
            ),
            POST_VOTES: generate_post_votes(users, posts, sizes.post_votes, seed),
            COMMENT_VOTES: generate_comment_votes(
                users, comments, sizes.comment_votes, seed
            ),
        }
    )
    content_tables = {
        POSTS: generate_posts(users, communities, written[FLAIRS], posts.size),
        COMMENTS: generate_comments(posts, users, per_post),
    }
    for kind in VOTE_KINDS:
        unscored = with_defaults(content_tables[kind.rated], kind.rated, now)
        content_tables[kind.rated] = kind.set_scores(
            unscored, aggregate_votes(written[kind.votes], kind)
        )
    return write_with_defaults(content_tables)


@writes_to_target
def forum_seed(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    sizes: SampleSizes | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Overwrite the target forum with sample data and return one row of counts and totals.

    Unless ``sizes`` are given, the sample has as many users as the source forum.
    """
    source_forum = Forum(spark, source)
    sample = write_sample_forum(
        spark, target, sizes or _infer_sample_sizes(source_forum), seed
    )
    tables_by_name = {
        "users": USERS,
        "communities": COMMUNITIES,
        "flairs": FLAIRS,
        "posts": POSTS,
        "comments": COMMENTS,
        "subscriptions": SUBSCRIPTIONS,
        "post_votes": POST_VOTES,
        "comment_votes": COMMENT_VOTES,
    }
    return union_and_sum(
        [
            count_table_rows(
                {name: sample[table] for name, table in tables_by_name.items()}
            ),
            sample[USERS].selectExpr("int(status = 'suspended') AS suspended_users"),
            sample[POSTS].selectExpr("score AS post_score_sum"),
            sample[COMMENTS].selectExpr("score AS comment_score_sum"),
        ]
    )


@writes_to_target
def seed_to_warehouse(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    sizes: SampleSizes | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Write a sample forum, load the warehouse from it, and return one row of audit metrics.

    All seventeen tables are written to the target. The metrics depend only on the sizes, which
    makes this an end-to-end check of a new cluster.
    """
    source_forum = Forum(spark, source)
    sample = write_sample_forum(
        spark, target, sizes or _infer_sample_sizes(source_forum), seed
    )
    warehouse = load_warehouse(spark, sample, target)
    return union_and_sum(
        [
            count_warehouse_rows(warehouse),
            warehouse[FACT_POST_VOTE].selectExpr("vote_value AS vote_value_sum"),
            warehouse[FACT_POST_DAILY].selectExpr(
                "post_score AS post_score_sum",
                "comment_count AS first_day_comments",
                "vote_count AS first_day_votes",
            ),
        ]
    )


def seed_posts(spark: SparkSession, source: Source) -> DataFrame:
    """Generate four posts per user, assigned round-robin to existing users and communities."""
    forum = Forum(spark, source)
    users, communities = _build_key_pools(forum, "user", "community")
    count = SampleSizes.for_users(users.size).posts
    posts = generate_posts(users, communities, forum[FLAIRS], count)
    return with_defaults(posts, POSTS).drop("created_at")


def seed_comments(spark: SparkSession, source: Source) -> DataFrame:
    """Generate two comments per existing post, distributed across existing users."""
    posts, users = _build_key_pools(Forum(spark, source), "post", "user")
    return with_defaults(generate_comments(posts, users), COMMENTS).drop("created_at")


def seed_subscriptions(spark: SparkSession, source: Source) -> DataFrame:
    """Generate subscriptions for the first pairs of existing users and communities in key order."""
    users, communities = _build_key_pools(Forum(spark, source), "user", "community")
    count = SampleSizes.for_users(users.size).subscriptions
    return generate_subscriptions(users, communities, count)


def seed_post_votes(
    spark: SparkSession, source: Source, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate votes for distinct random pairs of existing users and posts."""
    users, posts = _build_key_pools(Forum(spark, source), "user", "post")
    return generate_post_votes(
        users, posts, SampleSizes.for_users(users.size).post_votes, seed
    )


def seed_comment_votes(
    spark: SparkSession, source: Source, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate votes for distinct random pairs of existing users and comments."""
    users, comments = _build_key_pools(Forum(spark, source), "user", "comment")
    count = SampleSizes.for_users(users.size).comment_votes
    return generate_comment_votes(users, comments, count, seed)


def _infer_sample_sizes(forum: Tables) -> SampleSizes:
    return SampleSizes.for_users(max(forum[USERS].count(), MIN_USERS))


def _build_key_pools(forum: Forum, *subjects: str) -> list[KeyPool]:
    foreign_keys = [SUBJECTS[subject] for subject in subjects]
    pools = run_in_parallel(
        forum.spark, foreign_keys, lambda fk: KeyPool.of(fk.keys_in(forum[fk.parent]))
    )
    return list(pools.values())
