"""Star schema queries and the four-chart dashboard built from them."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, lit

from tallyhouse.functions.values import total
from tallyhouse.model.forum import POST_VOTES, VOTES
from tallyhouse.model.spec import BIGINT, TEXT, Tables, TableSpec, fields
from tallyhouse.model.warehouse import (
    DIM_DATE,
    DIM_FLAIR,
    DIM_POST,
    DIM_SUB,
    FACT_POST_VOTE,
)
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.sets import union_by_name, union_and_sum
from tallyhouse.plans.warehouse.load import is_partitioned, load_warehouse
from tallyhouse.sources.forum import Forum
from tallyhouse.sources.tables import overwrite_tables
from tallyhouse.sources.targets import Source, writes_to_target

VOTE_MEASURES = {"net_score": "vote_value", "votes": "vote_count"}


@dataclass(frozen=True)
class Chart:
    """A chart of post votes per dimension ``member``, with a ``label`` and optional ``top`` limit."""

    name: str
    dimension: TableSpec
    member: str
    label: str
    top: int | None = None

    @property
    def table(self) -> TableSpec:
        return TableSpec(
            f"chart_{self.name}",
            f"Post votes and their net score by {self.member}, for the dashboard.",
            fields(member=BIGINT, label=TEXT, votes=BIGINT, net_score=BIGINT),
            key=("member",),
        )


CHARTS = (
    Chart("day", DIM_DATE, "date_key", "date_value"),
    Chart("community", DIM_SUB, "sub_id", "name"),
    Chart("flair", DIM_FLAIR, "flair_id", "text"),
    Chart("top_post", DIM_POST, "post_id", "title", top=100),
)


def query_star_schema(
    warehouse: Tables,
    fact: TableSpec,
    group_by: Mapping[TableSpec, Sequence[str]],
    measures: Mapping[str, str],
    top_n: int | None = None,
) -> DataFrame:
    """Sum a fact table's measures, grouped by dimension attributes.

    The fact is pre-aggregated by its surrogate keys, so the joins process one row per combination.
    Fact rows whose key is null or missing from the dimension are excluded.

    Args:
        group_by: Maps each dimension to the attributes to group by.
        measures: Maps each output column to the fact column to sum.
        top_n: Maximum number of rows to return, ordered by the first measure descending, with
            ties broken by the attributes ascending.
    """
    keys = [key for dimension in group_by for key in dimension.key]
    attributes = [attribute for columns in group_by.values() for attribute in columns]
    agg_exprs = (total(column).alias(name) for name, column in measures.items())
    totals = warehouse[fact].groupBy(*keys).agg(*agg_exprs)
    for dimension, columns in group_by.items():
        dimension_df = warehouse[dimension].select(
            *dict.fromkeys([*dimension.key, *columns])
        )
        totals = lookup_join(
            totals, dimension_df, dimension.key, profile=warehouse[fact]
        )
    report = union_and_sum([totals.select(*attributes, *measures)], by=attributes)
    if top_n is None:
        return report
    return report.orderBy(desc(next(iter(measures))), *attributes).limit(top_n)


def refresh_charts(
    warehouse: Tables, target: str, charts: Sequence[Chart] = CHARTS
) -> DataFrame:
    """Overwrite each chart's table in ``target`` and return their union, labeled by ``chart``."""
    reports = {}
    for chart in charts:
        group_by = {chart.dimension: [chart.member, chart.label]}
        report = query_star_schema(
            warehouse, FACT_POST_VOTE, group_by, VOTE_MEASURES, chart.top
        )
        reports[chart.table] = report.toDF("member", "label", *VOTE_MEASURES)
    written = overwrite_tables(reports, target)
    return union_by_name(
        written[chart.table].select(lit(chart.name).alias("chart"), "*")
        for chart in charts
    )


@writes_to_target
def dashboard_refresh(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Load the post-vote fact with its dimensions, then write the dashboard's four charts.

    The charts show votes and net score per calendar day, per community, per flair and for the top
    100 posts. If the source's latest vote data is an already loaded warehouse, it is used as is.
    A warehouse in the target is reloaded with all its facts to keep their keys consistent.
    """
    forum = Forum(spark, source)
    if forum.newest(FACT_POST_VOTE, POST_VOTES, VOTES) is FACT_POST_VOTE:
        return refresh_charts(forum, target)
    updatable = is_partitioned(spark, FACT_POST_VOTE, target)
    warehouse = load_warehouse(
        spark, forum, target, facts=[FACT_POST_VOTE], updatable=updatable
    )
    return refresh_charts(warehouse, target)
