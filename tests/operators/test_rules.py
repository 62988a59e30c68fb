"""Tests for inserts, validation and deletes under the declared constraints."""

import pytest

from tallyhouse.model.bank import BANK
from tallyhouse.model.forum import COMMENTS, COMMUNITIES, FLAIRS, FORUM, POSTS, USERS
from tallyhouse.operators.deletes import DeleteRestrictedError, delete_restrict
from tallyhouse.operators.integrity import validate_rows
from tallyhouse.sources.forum import Forum
from tests.support import (
    make_comment,
    community,
    make_flair,
    post,
    collect_sorted_rows,
    user,
)

FOREIGN_KEYS = [(table, fk) for table in (*FORUM, *BANK) for fk in table.foreign_keys]


def keys(spark, *values):
    return spark.createDataFrame(zip(values), "key long")


def test_rejection_reason_is_first_violated_constraint(spark, export):
    users = [
        user(1, username="Ann", email="x" * 101),
        user(2, username="ann"),
        user(3, username="ANN" + " " * 60),
        user(4, username=None, status="x" * 21),
        user(5, username=" ann"),
    ]
    validated_df = validate_rows(
        Forum(spark, export(forum_users=users))[USERS], USERS, parents={}
    )
    reasons = [
        reason for _, reason in collect_sorted_rows(validated_df, "id", "reason")
    ]
    assert reasons == ["bad_domain", None, "duplicate", "missing_value", None]


def test_child_row_removed_by_same_delete_does_not_block_it(spark, export):
    source = export(
        forum_users=[user(1), user(2)],
        communities=[community(1), community(2)],
        flairs=[make_flair(3, 2)],
        posts=[post(1), post(2, user_id=2, community_id=2, flair_id=3)],
        post_comments=[make_comment(2, 1, user_id=2)],
    )
    forum = Forum(spark, source)
    delete_keys = {USERS: keys(spark, 2, 2, None, 9), COMMUNITIES: keys(spark, 2)}
    with pytest.raises(DeleteRestrictedError) as exc_info:
        delete_restrict(forum, FORUM, delete_keys)
    assert collect_sorted_rows(exc_info.value.blockers[FLAIRS], "id") == [(3,)]

    remaining = delete_restrict(
        forum, FORUM, delete_keys | {FLAIRS: keys(spark, 3)}
    ).remaining
    assert (
        collect_sorted_rows(remaining[USERS], "id")
        == collect_sorted_rows(remaining[POSTS], "id")
        == [(1,)]
    )
    assert remaining[COMMENTS].isEmpty()
