"""Access to the reference SQL queries that define each job's expected result.

A job whose result can be expressed in plain SQL has a file ``sql/<job>.sql`` in its package. The
queries use the DuckDB dialect and read the exported tables as views; the tests compare each job's
output with that of its query.
"""

from __future__ import annotations

from collections.abc import Callable
from importlib import resources


def get_job_sql(job: Callable) -> str | None:
    """Return the reference SQL for ``job``, or None if it has none."""
    package = job.__module__.rpartition(".")[0]
    if not package:
        return None
    sql_file = resources.files(package) / "sql" / f"{job.__name__}.sql"
    return sql_file.read_text(encoding="utf-8") if sql_file.is_file() else None
