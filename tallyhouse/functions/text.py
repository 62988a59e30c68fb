"""String expressions that match the source databases' collation and length semantics."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import concat_ws, length, lower, rtrim


def folded(text: Column | str) -> Column:
    """Normalize text for comparison by lowercasing it and trimming trailing spaces."""
    return lower(rtrim(text))


def rtrimmed_length(text: Column | str) -> Column:
    """Return the length excluding trailing spaces, which don't count towards a column's limit."""
    return length(rtrim(text))


def format_key(*columns: Column | str) -> Column:
    """Concatenate key columns with colons, skipping nulls."""
    return concat_ws(":", *columns)
