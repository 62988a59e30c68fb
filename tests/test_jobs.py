"""Test every job on typical, edge-case and empty tables for SQL parity and scalable query plans."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

import pytest

from tallyhouse.jobs import JOBS
from tallyhouse.model.warehouse import WAREHOUSE
from tallyhouse.sql_text import get_job_sql
from tests.plans import PYTHON_UDF_PATTERN, UNSCALABLE_PLAN_PATTERN, PlanRecorder
from tests.support import create_duckdb_connection, sort_rows

# No row in the "usual" dataset predates its parent rows.
_EXPECTED_EMPTY_CASES = {("check_chronology", "usual")}


@dataclass
class JobResult:
    """A job's output and physical plans for one input folder."""

    folder: str
    columns: list[str]
    rows: list[tuple]
    plans: str


@pytest.fixture(scope="module")
def outcomes(request, spark, shuffling_spark, data_root, odd_folder, empty_folder):
    """Run the selected test cases concurrently, since no single case saturates the machine."""
    inputs = {
        "usual": (spark, str(data_root / "sf0.01")),
        "odd": (shuffling_spark, odd_folder),
        "empty": (spark, empty_folder),
    }

    def run_job(job_name: str, dataset: str) -> JobResult:
        session, folder = inputs[dataset]
        columns, rows, plans = recorder.run(JOBS[job_name], session, folder)
        return JobResult(folder, columns, sort_rows(rows), plans)

    selected = (item for item in request.session.items if item.module is request.module)
    cases = {
        (item.callspec.params["name"], item.callspec.params["tables"])
        for item in selected
    }
    with pytest.MonkeyPatch.context() as patch:
        recorder = PlanRecorder(patch)
        pool = ThreadPoolExecutor(6)
        yield {case: pool.submit(run_job, *case) for case in sorted(cases)}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["usual", "odd", "empty"])
@pytest.mark.parametrize(
    "name", [name for name, job in JOBS.items() if get_job_sql(job)]
)
def test_job_matches_reference_sql(outcomes, name, tables):
    actual = outcomes[name, tables].result()
    expected = create_duckdb_connection(actual.folder).sql(get_job_sql(JOBS[name]))
    assert actual.columns == expected.columns
    assert actual.rows == [
        tuple(map(_approx_if_float, row)) for row in sort_rows(expected.fetchall())
    ]


@pytest.mark.parametrize("tables", ["empty"])
@pytest.mark.parametrize(
    "name", [name for name, job in JOBS.items() if not get_job_sql(job)]
)
def test_job_without_sql_handles_empty_input(outcomes, name, tables):
    rows = outcomes[name, tables].result().rows
    assert len(rows) == (len(WAREHOUSE) if name == "warehouse_sync" else 0)


@pytest.mark.parametrize("tables", ["usual", "odd"])
@pytest.mark.parametrize("name", JOBS)
def test_job_returns_rows_with_scalable_plan(outcomes, name, tables):
    actual = outcomes[name, tables].result()
    assert (actual.rows == []) == ((name, tables) in _EXPECTED_EMPTY_CASES)
    assert (
        UNSCALABLE_PLAN_PATTERN.findall(actual.plans)
        + PYTHON_UDF_PATTERN.findall(actual.plans)
        == []
    )


@pytest.mark.parametrize("tables", ["odd"])
@pytest.mark.parametrize("name", JOBS)
def test_job_respects_broadcast_threshold(outcomes, name, tables):
    assert "BroadcastExchange" not in outcomes[name, tables].result().plans


@pytest.mark.parametrize("tables", ["odd"])
@pytest.mark.parametrize(
    "name",
    ["check_foreign_keys", "check_chronology", "warehouse_reconcile", "calendar_gaps"],
)
def test_audit_scans_each_vote_kind_at_most_twice(outcomes, name, tables):
    scans = [
        line
        for line in outcomes[name, tables].result().plans.splitlines()
        if "Scan" in line
    ]
    vote_scans = [scan for scan in scans if "user_id#" in scan and "(seq#" in scan]
    for predicate in ("isnull(seq#", "isnotnull(seq#"):
        assert 1 <= sum(predicate in scan for scan in vote_scans) <= 2


def _approx_if_float(value):
    return pytest.approx(value, rel=1e-9) if isinstance(value, float) else value
