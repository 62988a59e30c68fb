"""Job entry points, one per operator. Each reads a corpus folder and returns per-row results.

A corpus folder contains the Parquet tables ``documents`` (doc_id, text, lang, source),
``benchmark`` (item_id, text) and ``embeddings`` (vec_id, embedding, label). See each operator's
docstring for how it handles null, empty and duplicate rows.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    concat,
    crc32,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
    sort_array,
)

from tallyhouse.llm.decontamination import find_contamination
from tallyhouse.llm.embedding_dedup import link_embeddings
from tallyhouse.llm.language import fit_language_model, predict_language
from tallyhouse.llm.license_rules import PLAIN_PHRASE_RULES, RULES
from tallyhouse.llm.licenses import scan_licenses
from tallyhouse.llm.lines import dedup_lines
from tallyhouse.llm.lm_scoring import score_texts
from tallyhouse.llm.mixing import plan_mix
from tallyhouse.llm.sharding import assign_shards
from tallyhouse.llm.simhash import simhash_groups
from tallyhouse.llm.tokens import count_tokens

TOKENIZER = "piece_bpe_32k.model"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a Parquet table from a corpus folder."""
    return spark.read.parquet(f"{str(folder).rstrip('/')}/{name}.parquet")


def in_fold(fold: int, n_folds: int) -> Column:
    """Return whether the CRC-32 of ``doc_id`` assigns a row to ``fold``; false for null ids."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def language_id(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, holding out one of five folds to measure accuracy."""
    documents = read_table(spark, folder, "documents")
    held_out = in_fold(0, 5)
    prediction = predict_language(
        col("text"), fit_language_model(documents.filter(~held_out))
    )
    scored = documents.select(
        "doc_id", held_out.alias("held_out"), prediction.alias("predicted")
    )
    return scored.selectExpr(
        "doc_id", "held_out", "predicted.lang AS lang_pred", "predicted.score"
    )


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Label each document's licenses and count plain-phrase matches, including suppressed ones."""
    plain_rule_ids = [RULES.index(rule) for rule in PLAIN_PHRASE_RULES]
    plain_matches = F.filter(
        "detections", lambda detection: detection["rule"].isin(plain_rule_ids)
    )
    scanned = scan_licenses(read_table(spark, folder, "documents")).withColumn(
        "plain", plain_matches
    )
    return scanned.select(
        "doc_id",
        "n_words",
        size("plain").cast("long").alias("n_base"),
        array_min("plain.first_word").alias("first_word"),
        array_max("plain.first_word").alias("last_word"),
        _join_distinct(col("plain.label")).alias("base_labels"),
        _join_distinct(concat("plain.label", "labels")).alias("labels"),
        "score",
    )


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, and hash the matched item ids."""
    tables = (read_table(spark, folder, name) for name in ("documents", "benchmark"))
    return find_contamination(*tables).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(_join_distinct(col("item_ids").cast("array<string>")), 256).alias(
            "items_sha256"
        ),
        (col("n_hit") > 0).alias("contaminated"),
    )


def token_counts(
    spark: SparkSession,
    folder: str,
    tokenizer_file: Path | None = None,
    limit: int = 4096,
) -> DataFrame:
    """Count each document's tokens, using the tokenizer model in ``$TOKENIZER_DIR`` by default."""
    if tokenizer_file is None and "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            f"Name a tokenizer file, or set TOKENIZER_DIR to where {TOKENIZER} is."
        )
    path = tokenizer_file or Path(os.environ["TOKENIZER_DIR"], TOKENIZER)
    counts = count_tokens(read_table(spark, folder, "documents"), path)
    return counts.withColumn("over_limit", col("n_tokens") > limit)


def embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster the vectors within each label, linking pairs with cosine similarity >= 0.93."""
    return link_embeddings(read_table(spark, folder, "embeddings"))


def simhash_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster documents, linking SimHash fingerprints within a Hamming distance of 3."""
    groups = simhash_groups(read_table(spark, folder, "documents"))
    fingerprint_hex = lpad(lower(F.hex("fingerprint")), 16, "0")
    return groups.select(
        "doc_id", fingerprint_hex.alias("fingerprint"), "component_id", "kept"
    )


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove from each document the lines within edit distance 1 of an earlier line."""
    return dedup_lines(read_table(spark, folder, "documents")).drop("removed_lines")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Plan a data mix with a 150% word budget, source weights 5, 2, 1 and at most two epochs."""
    return plan_mix(read_table(spark, folder, "documents"))


def lm_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document with a trigram model of the corpus, holding out one of seven folds."""
    scores = score_texts(
        read_table(spark, folder, "documents"), training=~in_fold(2, 7)
    )
    count_cols = ("n_tokens", "n_known", "train_tokens")
    metric_cols = ("unigram_score AS base_score", "score", "perplexity")
    return scores.selectExpr(
        "doc_id", "NOT in_training AS held_out", *count_cols, *metric_cols
    )


def shard_manifest(spark: SparkSession, folder: str, shards: int = 8) -> DataFrame:
    """List each document's shard and slot, with a size and checksum for verifying the shards.

    Shards are balanced by row count, so assignments are not stable when a shard is added and
    ``grown_shard`` is always null. Sizes and checksums are computed first to avoid shuffling the
    text. The size includes one separator byte, and null text is treated as empty.
    """
    text = coalesce(col("text").cast("string"), lit(""))
    entries = read_table(spark, folder, "documents").select(
        "doc_id",
        (octet_length(text).cast("long") + 1).alias("size"),
        crc32(text).alias("text_crc32"),
        lit("rows").alias("law"),
    )
    return assign_shards(entries, shards).withColumn(
        "grown_shard", lit(None).cast("int")
    )


JOBS = {
    job.__name__: job
    for job in (
        language_id,
        license_scan,
        benchmark_overlap,
        token_counts,
        embedding_duplicates,
        simhash_duplicates,
        line_dedup,
        source_mix,
        lm_scores,
        shard_manifest,
    )
}


def _join_distinct(values: Column) -> Column:
    return array_join(sort_array(array_distinct(values)), ",")
