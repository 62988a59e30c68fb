"""A reproducible shuffle into shards by a Feistel permutation of global row numbers.

Rows are numbered by their content, so partitioning and file order play no part. A keyed
permutation maps each number to a position, from which shard and slot follow by division. Only
built-in expressions are used.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    call_function,
    col,
    count,
    expr,
    lit,
    pmod,
    sequence,
    sha2,
    struct,
    substring,
    to_json,
    when,
    xxhash64,
)

from tallyhouse.functions.values import total
from tallyhouse.llm.frames import pack_rows, repeat_rows, stage
from tallyhouse.operators.numbering import with_running_total
from tallyhouse.operators.sets import top_n_per_group
from tallyhouse.sources.scratch import materialize_measuring, release

FEISTEL_ROUNDS = 8

_TIMESTAMP_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def assign_shards(documents: DataFrame, shards: int = 8, seed: int = 0) -> DataFrame:
    """Return every row with a ``shard`` from 0 and a gapless ``slot`` from 0 within it.

    The shards' row counts are at most one apart. Rows are numbered by ``doc_id``, null first, and
    then by a digest of all their columns, any of which may be null or very long. Repeated rows
    each get a place of their own. Columns already named ``shard`` or ``slot`` are replaced, and
    no rows give no rows.
    """
    if shards < 1:
        raise ValueError("There must be at least one shard.")
    documents = documents.drop("shard", "slot")
    digest = substring(sha2(to_json(struct("*"), _TIMESTAMP_OPTIONS), 256), 1, 32)
    rows = pack_rows(documents, struct("doc_id", digest.alias("digest")))

    # Equal rows are numbered and moved as one, so that any number of them can't overfill a task.
    counts = rows.groupBy("key").agg(count("*").alias("copies")).select("*", "key.*")
    counts, size = materialize_measuring(counts, total("copies"))
    numbers = with_running_total(counts, "stop", col("copies"), ["doc_id", "digest"])
    numbers = stage(
        numbers.select("key", "copies", expr("stop - copies").alias("first"))
    )
    release(counts)

    numbered = repeat_rows(
        top_n_per_group(rows, ["key"], ["key"], 1).join(numbers, "key"), "copies"
    )
    position = feistel_permute(col("first") + col("repeat"), size, seed)
    return numbered.select("row", position.alias("position")).select(
        "row.*",
        (col("position") % shards).cast("int").alias("shard"),
        _integer_divide(col("position"), shards).alias("slot"),
    )


def feistel_permute(number: Column, size: int, seed: int = 0) -> Column:
    """Map the numbers below ``size`` one to one onto themselves, in an order set by ``seed``.

    The Feistel network works on a rectangle just large enough for ``size`` (Black and Rogaway,
    2002). A result beyond ``size`` is encrypted again until it falls inside. Such a walk visits
    each spare value once at most, and there are fewer than sqrt(size) of them, so it always ends.
    """
    height = math.isqrt(max(size - 1, 0)) + 1
    width = max(-(-size // height), 1)

    def feistel_round(value: Column, index: Column) -> Column:
        left = _integer_divide(value, width)
        right = value % width
        offset = pmod(xxhash64(lit(str(seed)), index, right), lit(height))
        return right * height + (left + offset) % height

    def encrypt(value: Column) -> Column:
        return aggregate(sequence(lit(1), lit(FEISTEL_ROUNDS)), value, feistel_round)

    def walk(value: Column, _: Column) -> Column:
        return when(value < size, value).otherwise(encrypt(value))

    first = encrypt(number.cast("long"))
    spare_values = array_repeat(lit(0), height * width - size)
    return when(first < size, first).otherwise(aggregate(spare_values, first, walk))


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write a new folder with ``shard=N`` for each shard, whose files by name are in slot order."""
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(path)


def _integer_divide(value: Column, divisor: int) -> Column:
    return call_function("div", value, lit(divisor).cast("long"))
