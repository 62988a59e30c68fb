"""Sample data for each forum table, generated on the executors from a numeric range.

Foreign keys are distributed evenly by computing a rank from each row's number and joining on the
parent's rank. This allows gaps in ids and avoids cross joins. The generators return only the
columns they populate; the others take their declared defaults when the rows are written.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, least, lit, pmod, posexplode, xxhash64

from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.numbering import assign_sequential_ids

DEFAULT_SEED = 42

# The text and color of the flairs created for every sample community.
SAMPLE_FLAIRS = (("Discussion", "blue"), ("Question", "green"))


@dataclass(frozen=True)
class KeyPool:
    """Keys to assign to rows, each with a ``rank`` from 0 to ``size - 1`` in ascending key order.

    Contiguous keys also have ``formulas`` that compute them from the rank, which avoids the join.
    """

    keys: DataFrame
    size: int
    formulas: tuple[str, ...] = ()

    @classmethod
    def of(cls, keys: DataFrame) -> KeyPool:
        """Build a pool by ranking distinct keys, whose column names must match the new rows."""
        return cls(
            assign_sequential_ids(keys, "rank", keys.columns, start=0), keys.count()
        )

    @classmethod
    def computed(cls, spark: SparkSession, size: int, *formulas: str) -> KeyPool:
        """Return a pool whose key columns are the given SQL expressions of ``rank``."""
        return cls(
            spark.range(size).toDF("rank").selectExpr(*formulas, "rank"), size, formulas
        )

    @classmethod
    def of_ids(cls, spark: SparkSession, id_col: str, size: int) -> KeyPool:
        """Return a pool of the ids from 1 to ``size``."""
        return cls.computed(spark, size, f"rank + 1 AS {id_col}")

    def deal(self, df: DataFrame, position: Column) -> DataFrame:
        """Assign each row the key at ``position`` modulo the pool size."""
        ranked = df.withColumn("rank", pmod(position, lit(max(self.size, 1))))
        if self.formulas and self.size:
            return ranked.selectExpr(*df.columns, *self.formulas)
        return ranked.join(self.keys, "rank").drop("rank")


def generate_id_range(spark: SparkSession, count: int = 500) -> DataFrame:
    """Return the numbers from 1 to ``count`` as ``id``."""
    return spark.range(1, count + 1)


def generate_users(spark: SparkSession, count: int = 30) -> DataFrame:
    """Generate users with sequential ids; every twentieth is suspended."""
    return generate_id_range(spark, count).selectExpr(
        "id",
        "concat('user', id) AS username",
        "concat('user', id, '@mail.com') AS email",
        "concat('hash', id) AS password_hash",
        "if(id % 20 = 0, 'suspended', 'active') AS status",
    )


def generate_communities(spark: SparkSession, count: int = 8) -> DataFrame:
    """Generate communities with sequential ids; every eighth is private."""
    return generate_id_range(spark, count).selectExpr(
        "id",
        "concat('sub', id) AS name",
        "concat('Community #', id) AS description",
        "id % 8 = 0 AS is_private",
    )


def generate_flairs(
    communities: KeyPool, flairs: Sequence[tuple[str, str]] = SAMPLE_FLAIRS
) -> DataFrame:
    """Generate the same flairs for every community, numbered from 1 in community order."""
    exploded = posexplode(lit([list(flair) for flair in flairs])).alias(
        "position", "flair"
    )
    return communities.keys.select("*", exploded).selectExpr(
        f"rank * {len(flairs)} + position + 1 AS id",
        "community_id",
        "flair[0] AS text",
        "flair[1] AS color",
    )


def generate_posts(
    users: KeyPool, communities: KeyPool, flairs: DataFrame, count: int = 120
) -> DataFrame:
    """Generate posts with sequential ids, assigned round-robin to users and communities.

    Each post gets its community's first flair. Of every ten posts, two are images, two are links
    and the rest are text.
    """
    index = col("id") - 1
    posts = users.deal(
        communities.deal(generate_id_range(flairs.sparkSession, count), index), index
    )
    first_flairs = flairs.groupBy("community_id").agg(F.min("id").alias("flair_id"))
    return lookup_join(posts, first_flairs, "community_id", "left").selectExpr(
        "id",
        "user_id",
        "community_id",
        "flair_id",
        "concat('Post ', id) AS title",
        "concat('Body of post ', id) AS content",
        "CASE id % 10 div 2 WHEN 0 THEN 'image' WHEN 1 THEN 'link' ELSE 'text' END AS type",
    )


def generate_comments(posts: KeyPool, users: KeyPool, per_post: int = 2) -> DataFrame:
    """Generate ``per_post`` comments for every post, authored by consecutive users in id order."""
    comments = posts.keys.selectExpr(
        "post_id",
        "rank + 1 AS post_number",
        f"explode(slice(sequence(1L, {per_post}), 1, {per_post})) AS seq",
    )
    return users.deal(comments, expr("post_number + seq")).selectExpr(
        "post_id", "seq", "user_id", "concat('Comment ', post_id, '-', seq) AS content"
    )


def generate_subscriptions(
    users: KeyPool, communities: KeyPool, count: int = 100
) -> DataFrame:
    """Generate the first ``count`` (user, community) pairs in key order, or all if fewer exist."""
    pairs = users.keys.sparkSession.range(min(count, users.size * communities.size))
    pairs = communities.deal(pairs, col("id"))
    pairs = users.deal(pairs, expr(f"id div {max(communities.size, 1)}"))
    return pairs.select("user_id", "community_id")


def generate_post_votes(
    users: KeyPool, posts: KeyPool, count: int = 400, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate numbered votes for distinct random (user, post) pairs; every third is a downvote."""
    value = expr("if(vote_no % 3 = 0, -1S, 1S)")
    return sample_random_pairs(users, posts, count, seed).withColumn("value", value)


def generate_comment_votes(
    users: KeyPool, comments: KeyPool, count: int = 300, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate numbered votes for distinct random (user, comment) pairs; half are downvotes."""
    value = expr("if(vote_no % 4 < 2, 1S, -1S)")
    return sample_random_pairs(users, comments, count, seed).withColumn("value", value)


def sample_random_pairs(
    users: KeyPool, items: KeyPool, count: int, seed: int
) -> DataFrame:
    """Sample ``count`` distinct (user, item) pairs, or all if fewer exist, numbered by ``vote_no``.

    Sampling iterates over the users in rounds, each from a random offset. The items are split into
    as many strata as there are rounds, and in each round a user gets a random item from a stratum
    not yet sampled for them. This keeps pairs unique and covers users and items roughly evenly.
    """
    count = min(count, users.size * items.size)
    user_count = max(users.size, 1)
    round_count = max(-(-count // user_count), 1)
    base_size, remainder = divmod(max(items.size, 1), round_count)

    def hash_bucket(bucket_count: Column | int, *columns: str) -> Column:
        return pmod(xxhash64(lit(seed), *columns), lit(bucket_count))

    stratum = col("stratum")
    stratum_start = stratum * base_size + least(stratum, lit(remainder))
    stratum_size = base_size + (stratum < remainder).cast("long")
    samples = (
        users.keys.sparkSession.range(count)
        .selectExpr("id + 1 AS vote_no", f"id div {user_count} AS lap")
        .withColumn(
            "voter", (col("vote_no") + hash_bucket(user_count, "lap")) % user_count
        )
        .withColumn(
            "stratum", (col("lap") + hash_bucket(round_count, "voter")) % round_count
        )
        .withColumn(
            "item", stratum_start + hash_bucket(stratum_size, "voter", "stratum")
        )
        .select("vote_no", "voter", "item")
    )
    pairs = items.deal(users.deal(samples, col("voter")), col("item"))
    return pairs.drop("voter", "item")
