"""Registry of jobs by name, used by the CLI and schedulers."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from tallyhouse import streaming
from tallyhouse.plans import bank, forum, insights, quality, reports, seed, warehouse

JOB_MODULES = (forum, warehouse, reports, quality, seed, bank, streaming, insights)
"""The packages that export jobs."""

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: getattr(module, name) for module in JOB_MODULES for name in module.__all__
}
