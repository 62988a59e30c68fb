"""Filtering the call log and validating call arguments against the stored forum tables."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from tallyhouse.functions.values import first_matching_label
from tallyhouse.model.forum import (
    CALLS,
    COMMENTS,
    COMMUNITIES,
    FLAIRS,
    POSTS,
    REQUIRED_ARGUMENTS,
    USERS,
    VOTE_VALUES,
)
from tallyhouse.model.spec import ForeignKey, Tables
from tallyhouse.operators.joins import HotKeyProfile, flag_matches, prefilter_by_keys

REJECTED_CALLS = CALLS.quarantine()

SUBJECTS = {
    "user": ForeignKey(("user_id",), USERS),
    "community": ForeignKey(("community_id",), COMMUNITIES),
    "flair": ForeignKey(("flair_id",), FLAIRS),
    "post": ForeignKey(("post_id",), POSTS),
    "comment": ForeignKey(("post_id", "seq"), COMMENTS),
}
"""The foreign key for each entity that a call can reference."""

BAD_VOTE_VALUE = f"op = 'vote' AND value IS NOT NULL AND value NOT IN {VOTE_VALUES}"


def filter_calls_by_op(calls: DataFrame, *ops: str) -> DataFrame:
    """Filter calls to the given operations without deduplicating redeliveries."""
    return calls.filter(col("op").isin(*ops))


def required_argument_conditions() -> dict[str, Column]:
    """Map each argument to the condition under which it is required."""
    return {
        argument: expr(condition)
        for argument, condition in _required_argument_sql().items()
    }


def malformed_call_conditions() -> dict[str, Column]:
    """Return the conditions that identify a malformed call, keyed by rejection reason."""
    null_checks = (
        f"{condition} AND {argument} IS NULL"
        for argument, condition in _required_argument_sql().items()
    )
    return {
        "missing_argument": expr(" OR ".join(null_checks)),
        "bad_value": expr(BAD_VOTE_VALUE),
    }


def validate_calls(calls: DataFrame, forum: Tables, *subjects: str) -> DataFrame:
    """Deduplicate calls, adding a ``reason`` if one is malformed or references an unknown entity.

    The reasons are ``missing_argument``, ``bad_value`` and ``unknown_<subject>``, such as
    ``unknown_user``.
    """
    reject_conditions = malformed_call_conditions()
    flagged_calls = calls.distinct()
    profile = HotKeyProfile(calls, *(SUBJECTS[subject].columns for subject in subjects))
    for subject in subjects:
        foreign_key = SUBJECTS[subject]
        flag_col = f"_has_{subject}"
        parent_keys = prefilter_by_keys(
            foreign_key.keys_in(forum[foreign_key.parent]),
            calls.select(*foreign_key.columns),
        )
        flagged_calls = flag_matches(flagged_calls, parent_keys, flag_col, profile)
        reject_conditions[f"unknown_{subject}"] = ~col(flag_col)
    return flagged_calls.select(
        *calls.columns, first_matching_label(reject_conditions).alias("reason")
    )


def _required_argument_sql() -> dict[str, str]:
    ops_by_argument = defaultdict(list)
    for op, arguments in REQUIRED_ARGUMENTS.items():
        for argument in arguments:
            ops_by_argument[argument].append(f"'{op}'")
    return {
        argument: f"op IN ({', '.join(ops)})"
        for argument, ops in ops_by_argument.items()
    }
