"""Read-only data quality checks of the forum and bank exports against declared constraints."""

from tallyhouse.plans.quality.checks import (
    check_chronology,
    check_currency_references,
    check_domains,
    check_foreign_keys,
    check_not_null,
    check_unique,
    export_row_counts,
)
from tallyhouse.plans.quality.dependencies import profile_dependencies

__all__ = [
    "check_chronology",
    "check_currency_references",
    "check_domains",
    "check_foreign_keys",
    "check_not_null",
    "check_unique",
    "export_row_counts",
    "profile_dependencies",
]
