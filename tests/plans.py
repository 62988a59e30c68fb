"""Record the physical plan of every DataFrame a job writes or collects, including intermediates."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable

import pytest
from pyspark.sql import DataFrameWriter, SparkSession
from pyspark.sql.classic.dataframe import DataFrame

PYTHON_UDF_PATTERN = re.compile(r"EvalPython|InArrow|InPandas")

# Cartesian products, nested loop joins and unpartitioned windows.
UNSCALABLE_PLAN_PATTERN = re.compile(
    r"CartesianProduct|BroadcastNestedLoopJoin|windowspecdefinition\(\S+ (?:ASC|DESC)"
)

_TEST_CASE_PROPERTY = "test.case"


class PlanRecorder:
    """Records plans per job, identifying concurrent jobs by a property their threads inherit."""

    def __init__(self, patch: pytest.MonkeyPatch):
        self._plans: dict[str, list[str]] = defaultdict(list)
        original_write = DataFrameWriter.parquet
        original_collect = DataFrame.collect

        def write_spy(writer, *args, **options):
            self._record(writer._df)
            return original_write(writer, *args, **options)

        def collect_spy(df):
            self._record(df)
            return original_collect(df)

        patch.setattr(DataFrameWriter, "parquet", write_spy)
        patch.setattr(DataFrame, "collect", collect_spy)

    def run(
        self, job: Callable, spark: SparkSession, folder: str
    ) -> tuple[list, list, str]:
        """Run a job and return its columns, its rows and all its physical plans."""
        case_id = f"{job.__name__} on {folder}"
        spark.sparkContext.setLocalProperty(_TEST_CASE_PROPERTY, case_id)
        result_df = job(spark, folder)
        return (
            result_df.columns,
            result_df.collect(),
            "\n".join(self._plans.pop(case_id)),
        )

    def _record(self, df: DataFrame) -> None:
        case_id = df.sparkSession.sparkContext.getLocalProperty(_TEST_CASE_PROPERTY)
        self._plans[case_id].append(df._jdf.queryExecution().executedPlan().toString())
