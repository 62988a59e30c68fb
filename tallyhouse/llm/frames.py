"""DataFrame helpers shared by the corpus operators.

The operators work on narrow rows to avoid shuffling document text. Results are joined back on
:func:`document_key`, so they match the right row even if ids are duplicated or null.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    explode,
    least,
    lit,
    pmod,
    sequence,
    struct,
    to_json,
    xxhash64,
)

from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.sets import top_n_per_group
from tallyhouse.session import get_shuffle_partitions
from tallyhouse.sources.scratch import materialize

KEY_TYPE = "struct<doc_id: bigint, text_hash: bigint>"

REPEATS_PER_TASK = 4096
"""Rows with a repeat count above this limit are expanded across multiple tasks."""

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def document_key() -> Column:
    """Return a non-null composite key of ``doc_id`` and the hash of ``text``."""
    doc_id = col("doc_id").cast("long").alias("doc_id")
    return struct(doc_id, xxhash64("text").alias("text_hash"))


def select_keyed_texts(documents: DataFrame) -> DataFrame:
    """Return only each row's ``key`` and ``text``."""
    return documents.select(document_key().alias("key"), col("text").cast("string"))


def pack_rows(df: DataFrame, key: Column) -> DataFrame:
    """Return ``key`` and a ``row`` struct that nests all columns to avoid name collisions."""
    return df.select(key.alias("key"), struct("*").alias("row"))


def deduplicate_by_key(df: DataFrame, key: Column) -> DataFrame:
    """Pack the rows and keep the first per key, ordered by the JSON of the non-``text`` columns."""
    other_cols = [
        df[f"`{name.replace('`', '``')}`"] for name in df.columns if name != "text"
    ]
    tiebreaker = to_json(struct(*other_cols)).alias("rest")
    packed = df.select(key.alias("key"), struct("*").alias("row"), tiebreaker)
    return top_n_per_group(packed, ["key"], ["rest"], 1).select("key", "row")


def repeat_rows(df: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row by its value in ``count_col``, adding a zero-based ``repeat`` index."""

    def explode_range(start: Column, stop: Column, step: int = 1) -> Column:
        return explode(sequence(start.cast("long"), stop - 1, lit(step)))

    total, zero = col(count_col), lit(0)
    single_chunk = df.filter(total.between(1, REPEATS_PER_TASK)).withColumn(
        "_from", zero
    )
    multi_chunk = df.filter(total > REPEATS_PER_TASK)
    multi_chunk = multi_chunk.withColumn(
        "_from", explode_range(zero, total, REPEATS_PER_TASK)
    )
    chunks = single_chunk.unionByName(
        multi_chunk.repartition(
            get_shuffle_partitions(df.sparkSession), "_from", count_col
        )
    )
    stop = least(total, col("_from") + REPEATS_PER_TASK)
    return chunks.withColumn("repeat", explode_range(col("_from"), stop)).drop("_from")


def build_tiles(
    df: DataFrame, group_cols: list[str], member: Column, salt: Column, tile_size: int
) -> DataFrame:
    """Split each group by ``salt`` into ``members`` arrays of up to roughly ``tile_size`` elements.

    Each group yields ``n_tiles`` rows with a zero-based ``tile`` index. Every input row belongs to
    exactly one tile.
    """
    counts = df.groupBy(*group_cols).agg(ceil(count("*") / tile_size).alias("n_tiles"))
    joined = lookup_join(
        df, stage(counts.filter("n_tiles > 1")), group_cols, "left"
    ).fillna({"n_tiles": 1})
    tile = pmod(salt, col("n_tiles")).alias("tile")
    return joined.groupBy(*group_cols, "n_tiles", tile).agg(
        collect_list(member).alias("members")
    )


def group_round_robin(df: DataFrame, group_col: str) -> GroupedData:
    """Group by a mostly contiguous integer column, assigning groups to partitions round-robin.

    With a few large groups, hash partitioning would give some tasks several groups and others none.
    """
    n_partitions = get_shuffle_partitions(df.sparkSession)
    df = df.withColumn("task", pmod(group_col, lit(n_partitions)).cast("int"))
    return df.repartitionById(n_partitions, "task").groupBy("task", group_col)


def stage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared scratch directory and clean up its shuffle files."""
    with freeing_shuffles(df.sparkSession):
        return materialize(df)


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete shuffle files after each action rather than at garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        if previous_value != "true":
            spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
