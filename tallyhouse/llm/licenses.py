"""License detection with prioritized signature rules, using only built-in Spark expressions.

A keyword prefilter selects the candidate rules for each text, and only those rules are evaluated.
Texts are never shuffled: the scan emits one narrow row per text, or one per detection. Overlaps are
then resolved with running min/max windows over each document, avoiding pairwise comparisons.
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_join,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    desc,
    explode_outer,
    flatten,
    from_json,
    isnotnull,
    lit,
    map_keys,
    octet_length,
    posexplode_outer,
    regexp_extract_all,
    replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from tallyhouse.llm.frames import select_keyed_texts, repeat_rows, stage
from tallyhouse.llm.license_rules import CONFIDENCE, RULES, Priority, Rule
from tallyhouse.llm.words import ALPHANUMERIC_SPLITTER


def scan_licenses(documents: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Find all rule matches and label each document with the licenses of its unsuppressed matches.

    A detection is suppressed if it overlaps a higher-priority detection or is contained in one of
    equal priority. Ties on span and priority are broken in favor of the earlier rule.

    Returns one row per input row with ``doc_id``, ``n_words``, the sorted ``labels``, their highest
    ``score`` (0 if none), and all ``detections`` in text order. Each detection has zero-based
    ``first_word`` and ``last_word``, a ``rule`` index, a ``label``, and a ``suppressed`` flag.

    A null text has zero words. Each row is scanned independently, even if its id is null or
    duplicated. Other columns are ignored, and empty input produces empty output.
    """
    detections = _resolve_overlaps(_find_detections(documents, rules), rules)
    label = _json_literal([rule.label for rule in rules], "array<string>")[col("rule")]
    score = _json_literal(
        [CONFIDENCE[rule.priority] for rule in rules], "array<double>"
    )[col("rule")]
    detection = struct(
        "first_word", "last_word", "rule", label.alias("label"), "suppressed"
    )
    is_match = isnotnull("first_word")
    is_unsuppressed = is_match & ~col("suppressed")
    scanned = detections.groupBy("key", "n_words", "copies").agg(
        sort_array(collect_set(when(is_unsuppressed, label))).alias("labels"),
        F.max(when(is_unsuppressed, score).otherwise(0.0)).alias("score"),
        sort_array(collect_list(when(is_match, detection))).alias("detections"),
    )
    scanned = repeat_rows(stage(scanned), "copies")
    return scanned.select("key.doc_id", "n_words", "labels", "score", "detections")


def _find_detections(documents: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return one row per match, or a row with a null span for a document with no matches."""
    rule_indices = defaultdict(list)
    for index, rule in enumerate(rules):
        rule_indices[rule.keyword].append(index)
    rules_by_keyword = _json_literal(rule_indices, "map<string, array<int>>")
    # The lookahead means only the leading space is consumed, so overlapping matches are found too.
    patterns = _json_literal(
        [f" (?=((?:{rule.pattern})) )" for rule in rules], "array<string>"
    )

    texts = select_keyed_texts(documents).select(
        "key", ALPHANUMERIC_SPLITTER.extract(col("text")).alias("words")
    )
    texts = texts.withColumn(
        "keywords", array_intersect("words", map_keys(rules_by_keyword))
    )
    padded_text = concat(lit(" "), array_join("words", " "), lit(" "))
    texts = texts.select(
        "key",
        size("words").cast("long").alias("n_words"),
        when(size("keywords") > 0, padded_text).alias("spaced"),
        flatten(transform("keywords", lambda keyword: rules_by_keyword[keyword])).alias(
            "rules"
        ),
    )
    candidates = texts.select(
        "key", "n_words", "spaced", explode_outer("rules").alias("rule")
    )

    pattern = patterns[col("rule")]
    candidates = candidates.withColumn(
        "match", regexp_extract_all("spaced", pattern, 1)
    )
    preceding_text = F.slice(split("spaced", pattern), 1, size("match")).alias("before")
    matches = when(size("match") > 0, arrays_zip("match", preceding_text))
    offsets = candidates.select(
        "key", "n_words", "rule", posexplode_outer(matches)
    ).select(
        "key",
        "n_words",
        when(isnotnull("pos"), col("rule")).alias("rule"),
        col("rule").alias("tried"),
        "pos",
        (_count_spaces("col.before") + 1).alias("step"),
        _count_spaces("col.match").alias("extent"),
    )

    # Collapse duplicate rows into a count before the shuffle so they are resolved only once.
    offsets = (
        offsets.groupBy(*offsets.columns)
        .agg(count("*").alias("copies"))
        .repartition("key")
    )
    first_word = (
        F.sum("step").over(Window.partitionBy("key", "rule").orderBy("pos")) - 1
    )
    return offsets.withColumns(
        {"first_word": first_word, "last_word": first_word + col("extent")}
    )


def _resolve_overlaps(detections: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add a ``suppressed`` flag to each detection."""
    priorities = _json_literal([rule.priority for rule in rules], "array<int>")
    detections = detections.withColumn("priority", priorities[col("rule")])
    first = col("first_word")
    last = col("last_word")
    priority = col("priority")
    preceding_rows = Window.partitionBy("key").rowsBetween(
        Window.unboundedPreceding, -1
    )
    forward_window = preceding_rows.orderBy(first, last.desc(), "rule")
    reverse_window = preceding_rows.orderBy(first.desc(), last, desc("rule"))

    def is_suppressed(level: int) -> Column:
        is_contained = F.max(when(priority == level, last)).over(forward_window) >= last
        overlaps_earlier = (
            F.max(when(priority < level, last)).over(forward_window) >= first
        )
        overlaps_later = (
            F.min(when(priority < level, first)).over(reverse_window) <= last
        )
        return when(priority == level, is_contained | overlaps_earlier | overlaps_later)

    suppression_flags = (is_suppressed(int(level)) for level in Priority)
    return detections.withColumn("suppressed", coalesce(*suppression_flags, lit(False)))


def _count_spaces(col_name: str) -> Column:
    return octet_length(col_name) - octet_length(replace(col_name, lit(" "), lit("")))


def _json_literal(value: list | dict, data_type: str) -> Column:
    """Build a literal from a single JSON string, which the optimizer constant-folds."""
    return from_json(lit(json.dumps(value)), data_type)
