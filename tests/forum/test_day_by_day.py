"""Tests for incremental runs on a small forum, where each job reads the earlier jobs' output."""

import pytest

from tallyhouse.model.forum import CALLS
from tallyhouse.plans import forum
from tests.support import (
    make_call,
    community,
    make_flair,
    post,
    collect_sorted_rows,
    user,
    write_rows,
)


@pytest.fixture
def folders(export):
    return [
        export(
            forum_users=[user(1), user(2)],
            communities=[community(1), community(2)],
            flairs=[make_flair(1, 1), make_flair(2, 1), make_flair(3, 2)],
            posts=[
                post(1, 1, 1, flair_id=1, score=0),
                post(2, 2, 2, flair_id=3, score=0),
            ],
        )
    ]


@pytest.fixture
def apply(spark, folders, tmp_path_factory):
    """Return a function that runs a job on given calls and prepends its target to ``folders``."""

    def run_job(job, *calls):
        calls_dir = tmp_path_factory.mktemp("inbox")
        target = tmp_path_factory.mktemp("target")
        write_rows(calls_dir / "forum_calls.parquet", CALLS, calls)
        result = collect_sorted_rows(job(spark, [calls_dir, *folders], target))
        folders.insert(0, target)
        return result

    return run_job


def test_score_is_updated_after_each_vote_batch(spark, apply, folders):
    def make_vote_calls(base_event_id, op, values_by_user):
        return [
            make_call(
                base_event_id + user_id, op, user_id=user_id, post_id=1, value=value
            )
            for user_id, value in values_by_user.items()
        ]

    assert apply(forum.cast_post_votes, *make_vote_calls(10, "vote", {1: 1, 2: 1}))[
        0
    ] == (1, True, 2, 2)
    assert apply(forum.cast_post_votes, *make_vote_calls(20, "vote", {2: -1}))[0] == (
        1,
        True,
        0,
        2,
    )
    assert apply(forum.cast_post_votes, *make_vote_calls(30, "vote", {1: None}))[0] == (
        1,
        True,
        -1,
        2,
    )
    assert collect_sorted_rows(forum.avg_post_score(spark, folders)) == [
        (1, -1.0),
        (2, 0.0),
    ]
    assert apply(forum.cast_post_votes, *make_vote_calls(40, "unvote", {1: 0, 2: 0}))[
        0
    ] == (1, True, 0, 0)
    redelivered_calls = make_vote_calls(10, "vote", {1: 1})
    assert apply(forum.cast_post_votes, *redelivered_calls)[0] == (1, True, 0, 0)


def test_community_delete_succeeds_after_its_flair_is_deleted(spark, apply, folders):
    delete_call = make_call(1, "delete_community", community_id=2)
    assert apply(forum.delete_communities_cascade, delete_call)[0][1] == "blocked"
    post_flairs = apply(
        forum.delete_flairs_set_null, make_call(2, "delete_flair", flair_id=3)
    )
    assert post_flairs == [(1, 1, 1, False), (2, 2, None, True)]
    assert apply(forum.delete_communities_cascade, delete_call)[0][1] == "deleted"
    assert collect_sorted_rows(forum.post_count_per_user(spark, folders)) == [
        (1, 1),
        (2, 0),
    ]
