"""Test all jobs on empty input, the query plans of UDF-free jobs, and the CLI."""

import pytest

import corpus_pipeline
from tallyhouse.cli import main
from tallyhouse.llm.jobs import JOBS
from tallyhouse.parallel import run_in_parallel
from tests.plans import PYTHON_UDF_PATTERN, UNSCALABLE_PLAN_PATTERN, PlanRecorder
from tests.support import read_sorted_rows


def test_empty_input_produces_empty_output(spark, empty_corpus):
    jobs = [*JOBS.values(), corpus_pipeline.run]
    results = run_in_parallel(
        spark, jobs, lambda job: job(spark, empty_corpus).collect()
    )
    assert list(results.values()) == [[]] * len(jobs)


@pytest.mark.parametrize("name", ["license_scan", "source_mix", "shard_manifest"])
def test_job_plan_has_no_python_udfs_or_broadcasts(
    shuffling_spark, corpus, monkeypatch, name
):
    _, _, plans = PlanRecorder(monkeypatch).run(JOBS[name], shuffling_spark, corpus)
    assert (
        PYTHON_UDF_PATTERN.findall(plans) + UNSCALABLE_PLAN_PATTERN.findall(plans) == []
    )
    assert "BroadcastExchange" not in plans


def test_job_runs_from_cli(spark, corpus, documents, tmp_path):
    arguments = (
        f"token_counts --folder {corpus} --limit 0 --result {tmp_path}/counts.parquet"
    )
    assert main(arguments.split(), JOBS) == 0
    over_limit = [
        flag for (flag,) in read_sorted_rows(tmp_path, "counts", "over_limit")
    ]
    assert over_limit == sorted(bool(row["text"]) for row in documents)
