"""Many-to-one joins that handle data skew by salting hot keys.

Spark broadcasts a lookup table under the session's broadcast threshold, which avoids a shuffle.
Above that threshold both sides are shuffled, so the left side is sampled to detect hot keys. Their
rows are salted across many tasks, and the few matching lookup rows are replicated for each salt.
Sampling affects only partitioning, never the join result.

The salt is a hash of the row, so it is deterministic across task retries. Identical rows therefore
land in the same partition: keep a column that distinguishes them, or aggregate them first.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    expr,
    getbit,
    isnotnull,
    lit,
    pmod,
    posexplode,
    sequence,
    shiftright,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import DoubleType, FloatType, MapType

from tallyhouse.session import get_shuffle_partitions
from tallyhouse.sizes import (
    max_broadcast_words,
    fits_broadcast,
    is_small_input,
    choose_num_partitions,
)
from tallyhouse.sources.scratch import cached, materialize

SAMPLE_FRACTION = 0.02

HOT_TASK_SHARE = 0.5
"""A key is salted if its row count exceeds this fraction of the average rows per task."""

SALTS_PER_TASK = 16
"""Number of salt buckets for each task's worth of rows in a hot key."""

RUN_BITS = 4
"""Integer keys that differ only in this many low-order bits are matched in the same partition."""

KEYS_PER_WORD = 6
"""Keys per 64-bit word of the Bloom filter, for a false positive rate of about 10%."""

MAX_BLOOM_WORDS = 2**20

_SALT = "_salt"
_RUN = "_run"
_IS_AFTER = "_is_after"
_JOIN_TYPES = ("inner", "left", "left_semi", "left_anti")

# Excluded from the salt hash: a recomputed floating-point sum can differ in its last digit, and map
# entries have no guaranteed order.
_UNSTABLE_TYPES = (FloatType, DoubleType, MapType)


class HotKeyProfile:
    """Hot values for several join keys of a DataFrame, sampled lazily in a single pass."""

    def __init__(self, rows: DataFrame, *keys: str | Iterable[str]):
        self._rows = rows
        self._keys = [_as_column_list(key) for key in keys]

    def tasks_filled(self, key: list[str]) -> dict[int, float]:
        """Map the hash of each hot value of ``key`` to the number of tasks its rows would fill."""
        key_index = self._keys.index(key)
        num_partitions = get_shuffle_partitions(self._rows.sparkSession)
        sample_size = max((count for *_, count in self._commonest), default=1)
        task_shares = {
            key_hash: n / sample_size * num_partitions
            for pos, key_hash, n in self._commonest
            if pos == key_index
        }
        return {
            key_hash: share
            for key_hash, share in task_shares.items()
            if share > HOT_TASK_SHARE
        }

    @cached_property
    def _commonest(self) -> list[Row]:
        """Collect enough top values to cover all hot keys. An extra constant key gives the sample size."""
        hashes = array(*(xxhash64(*key) for key in self._keys), lit(0))
        sample_df = self._rows.sample(fraction=SAMPLE_FRACTION, seed=0)
        counts_df = sample_df.select(posexplode(hashes)).groupBy("pos", "col").count()
        max_hot_per_key = math.ceil(
            get_shuffle_partitions(self._rows.sparkSession) / HOT_TASK_SHARE
        )
        return counts_df.orderBy(desc("count")).take(
            max_hot_per_key * len(self._keys) + 1
        )


def lookup_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    on: str | Iterable[str],
    how: str = "inner",
    profile: DataFrame | HotKeyProfile | None = None,
    may_broadcast: bool = True,
) -> DataFrame:
    """Join ``rows`` to a lookup table with one or a few rows per key, like ``DataFrame.join``.

    Args:
        profile: A DataFrame with a similar key distribution, sampled instead of ``rows`` when that
            is expensive to compute, or a :class:`HotKeyProfile` shared by several lookups. Affects
            performance only.
        may_broadcast: Set to False if ``lookup_df`` has about as many rows as ``rows``. Broadcasting
            it would save little, and its hash table is many times larger than its files.
    """
    if how not in _JOIN_TYPES:
        raise ValueError(f"A lookup is one of {', '.join(_JOIN_TYPES)}, not {how}.")
    keys = _as_column_list(on)
    if not may_broadcast:
        lookup_df = lookup_df.hint("merge")
    if is_small_input(rows) or (may_broadcast and fits_broadcast(lookup_df)):
        return rows.join(lookup_df, keys, how)
    salting = _SaltingPlan.fit(rows, keys, rows if profile is None else profile)
    return salting.join(salting.deal(rows), lookup_df, how)


def flag_matches(
    rows: DataFrame,
    keys: DataFrame,
    flag_col: str,
    profile: DataFrame | HotKeyProfile | None = None,
) -> DataFrame:
    """Add a non-null boolean column marking the rows that match ``keys``, which must be distinct."""
    joined_df = lookup_join(
        rows, keys.withColumn(flag_col, lit(True)), keys.columns, "left", profile
    )
    return joined_df.select(*rows.columns, isnotnull(flag_col).alias(flag_col))


def prefilter_by_keys(lookup_df: DataFrame, keys: DataFrame) -> DataFrame:
    """Filter a large lookup table to a small set of ``keys``, such as those of a micro-batch.

    A broadcast semi join avoids shuffling the unmatched rows. The table is returned unchanged if it
    is small enough to broadcast, or if the keys are too large to broadcast.
    """
    if fits_broadcast(lookup_df) or not fits_broadcast(keys):
        return lookup_df
    return lookup_df.join(keys.distinct(), keys.columns, "left_semi")


def join_with_bitmap_filter(
    rows: DataFrame,
    lookup_df: DataFrame,
    on: str | Iterable[str],
    join_fn: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply ``join_fn``, a left or anti join that affects only rows with a key in ``lookup_df``.

    If the lookup table is too large to broadcast, a size-capped Bloom filter of its keys is
    broadcast instead. Rows that cannot match bypass the join and its shuffle, and get nulls in any
    added columns. The filter affects only performance, never the join result.
    """
    max_words = min(max_broadcast_words(rows), MAX_BLOOM_WORDS)
    if not max_words or is_small_input(rows) or fits_broadcast(lookup_df):
        return join_fn(rows)
    keys = lookup_df.select(*_as_column_list(on))
    num_words = min(keys.count() // KEYS_PER_WORD + 1, max_words)
    key_hash = xxhash64(*_align_key_types(rows, keys.columns))
    word_index = pmod(shiftright(key_hash, 6), lit(num_words))
    bit_index = key_hash.bitwiseAND(63).cast("int")
    bits = bit_or(call_function("shiftleft", lit(1).cast("long"), bit_index))
    bitmap_df = materialize(
        keys.groupBy(word_index.alias("_word")).agg(bits.alias("_bits"))
    )

    probed_df = rows.join(broadcast(bitmap_df), word_index == col("_word"), "left")
    may_match = getbit("_bits", bit_index).eqNullSafe(1)
    candidates_df, unmatched_df = (
        probed_df.filter(condition).drop(*bitmap_df.columns)
        for condition in (may_match, ~may_match)
    )
    return join_fn(candidates_df).unionByName(unmatched_df, allowMissingColumns=True)


def join_table_versions(
    before_df: DataFrame, after_df: DataFrame, on: str | Iterable[str]
) -> DataFrame:
    """Match two versions of a table on a non-null key, with full outer join semantics.

    Returns the non-key columns as the structs ``before`` and ``after``, null where a row is absent.

    A regular join would partition by the full key. This partitions by only the last key column, an
    integer, so similar rows, such as the votes on one post, stay adjacent and the shuffle
    compresses well. Hot values are salted by the full key, which is the same in both versions.
    """
    keys = _as_column_list(on)
    rows = before_df.withColumn(_IS_AFTER, lit(False))
    rows = rows.unionByName(after_df.withColumn(_IS_AFTER, lit(True)))
    rows = rows.withColumn(_RUN, shiftright(keys[-1], RUN_BITS))
    partition_cols = [_RUN]
    if (
        not is_small_input(rows)
        and (num_salts := _SaltingPlan.fit(rows, partition_cols, rows).salts)
        is not None
    ):
        rows = rows.withColumn(_SALT, pmod(F.hash(*keys), num_salts))
        partition_cols = [_RUN, _SALT]

    values = struct(*(name for name in before_df.columns if name not in keys))
    is_after = col(_IS_AFTER)
    key_window = Window.partitionBy(*partition_cols, *keys)
    version_cols = {"before": when(~is_after, values), "after": when(is_after, values)}
    rows = rows.repartition(choose_num_partitions(rows), *partition_cols).withColumns(
        version_cols
    )
    rows = rows.select(
        *version_cols,
        collect_list("before").over(key_window).alias("earlier"),
        F.count("after").over(key_window).alias("later"),
    )
    return rows.filter("after IS NOT NULL OR later = 0").selectExpr(
        "explode_outer(if(after IS NULL, array(before), earlier)) AS before", "after"
    )


@contextmanager
def repeated_lookup(
    rows: DataFrame, on: str
) -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """Salt, shuffle and sort ``rows`` once, and yield a join function taking ``(lookup_df, how)``.

    Use this in loops that join the same large DataFrame to a new lookup table in every iteration.
    """
    if is_small_input(rows):
        yield lambda lookup_df, how: rows.join(lookup_df, on, how)
        return
    salting = _SaltingPlan.fit(rows, [on], rows)
    num_partitions = get_shuffle_partitions(rows.sparkSession)
    keys = salting.join_keys
    with cached(
        salting.deal(rows)
        .repartition(num_partitions, *keys)
        .sortWithinPartitions(*keys)
    ) as salted_df:
        yield lambda lookup_df, how: salting.join(salted_df, lookup_df, how)


@dataclass(frozen=True)
class _SaltingPlan:
    """Salting plan for a join. ``salts`` is the salt count for a row's key, or None if no key is hot."""

    keys: list[str]
    salts: Column | None

    @classmethod
    def fit(
        cls, rows: DataFrame, keys: list[str], profile: DataFrame | HotKeyProfile
    ) -> _SaltingPlan:
        typed_keys = _align_key_types(rows, keys)
        if isinstance(profile, DataFrame):
            profile = HotKeyProfile(profile.select(*typed_keys).toDF(*keys), keys)
        key_hash = xxhash64(*typed_keys)
        hot_keys = profile.tasks_filled(keys)
        if not hot_keys:
            return cls(keys, None)
        pairs = (
            f"{value}L, {math.ceil(tasks * SALTS_PER_TASK)}"
            for value, tasks in hot_keys.items()
        )
        num_salts = expr(f"map({', '.join(pairs)})")[key_hash]
        return cls(keys, when(key_hash.isin(*hot_keys), num_salts).otherwise(1))

    @property
    def join_keys(self) -> list[str]:
        return self.keys if self.salts is None else [*self.keys, _SALT]

    def deal(self, rows: DataFrame) -> DataFrame:
        if self.salts is None:
            return rows
        stable_cols = (
            field.name
            for field in rows.schema
            if not isinstance(field.dataType, _UNSTABLE_TYPES)
        )
        salt = when(self.salts > 1, pmod(F.hash(*self.keys, *stable_cols), self.salts))
        return rows.withColumn(_SALT, coalesce(salt, lit(0)))

    def join(self, salted_df: DataFrame, lookup_df: DataFrame, how: str) -> DataFrame:
        replicated_df = lookup_df
        if self.salts is not None:
            replicated_df = lookup_df.withColumn(
                _SALT, explode(sequence(lit(0), self.salts - 1))
            )
        return salted_df.join(replicated_df, self.join_keys, how).drop(_SALT)


def _align_key_types(rows: DataFrame, keys: list[str]) -> list[Column]:
    """Cast join keys so that equal values hash the same, even if one side has a narrower type."""
    schema = rows.schema.toNullable()
    return [col(key).try_cast(schema[key].dataType) for key in keys]


def _as_column_list(key: str | Iterable[str]) -> list[str]:
    return [key] if isinstance(key, str) else list(key)
