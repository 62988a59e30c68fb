"""Load the forum export into validated tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.model.forum import FORUM
from tallyhouse.operators.loading import validate_and_load, build_load_report
from tallyhouse.sources.forum import Forum
from tallyhouse.sources.targets import Source, writes_to_target


@writes_to_target
def forum_load(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Load the export into the eight forum tables, rejecting rows that violate a constraint.

    Parent tables load first, so descendants of a rejected row are rejected as orphans, preserving
    referential integrity. Rejected rows are written to ``<table>_rejected`` with the reason.
    Returns per-table counts of rows read, loaded and rejected by each rule. A null in a required
    column counts as a domain violation.
    """
    loaded, rejected = validate_and_load(spark, Forum(spark, source), FORUM, target)
    return build_load_report(
        spark,
        loaded,
        rejected,
        read_rows="outcome IS NOT NULL",
        loaded_rows="outcome = 'loaded'",
        bad_domain_rows="outcome IN ('missing_value', 'bad_domain')",
        duplicate_rows="outcome = 'duplicate'",
        orphan_rows="outcome = 'orphan'",
    )
