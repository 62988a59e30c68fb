"""Tests for the output and idempotency of the jobs that each process one call type."""

import pytest

from tallyhouse.plans import forum
from tests.support import (
    at,
    make_call,
    make_comment,
    community,
    make_flair,
    post,
    collect_sorted_rows,
    read_sorted_rows,
    make_subscription,
    list_table_names,
    user,
    make_vote,
)


@pytest.fixture
def with_calls(export):
    """Return a function that exports a small forum with stale scores and the given calls."""
    return lambda *calls: export(
        forum_users=[user(1, karma=99), user(2), user(3)],
        communities=[community(1), community(2)],
        flairs=[make_flair(1, 1), make_flair(2, 2)],
        posts=[
            post(1, flair_id=2, score=50, title="Hi"),
            post(5, 1, 2, flair_id=1, score=60),
        ],
        post_comments=[make_comment(1, 4, score=70), make_comment(5, 1, score=80)],
        subscriptions=[make_subscription(2, 1, since=at(-9)), make_subscription(3, 2)],
        votes=[
            make_vote(2, 1, voted_at=at(10)),
            make_vote(3, 1),
            make_vote(2, 1, seq=4, voted_at=at(10)),
            make_vote(3, 1, seq=4),
            make_vote(3, 5, -1, seq=1),
        ],
        forum_calls=calls,
    )


def test_add_posts_is_idempotent(spark, with_calls, target, next_target):
    valid_call = make_call(2, "add_post", user_id=2, community_id=1, title="🙂" * 300)
    unknown_user_call = make_call(1, "add_post", user_id=9, community_id=1)
    source = with_calls(
        valid_call, valid_call, unknown_user_call, make_call(3, "add_post", user_id=1)
    )
    forum.add_posts(spark, source, target)
    assert forum.add_posts(spark, [target, source], next_target).isEmpty()

    for folder in (target, next_target):
        assert read_sorted_rows(folder, "posts", "id", "title") == [
            (1, "Hi"),
            (5, None),
            (6, "🙂" * 255),
        ]
        assert read_sorted_rows(
            folder, "forum_calls_rejected", "event_id", "reason"
        ) == [
            (1, "unknown_user"),
            (3, "missing_argument"),
        ]


def test_add_comments_is_idempotent(spark, with_calls, target, next_target):
    source = with_calls(
        make_call(1, "add_comment", at(9), user_id=2, post_id=1),
        make_call(2, "add_comment", user_id=3, post_id=1, seq=1),
        make_call(3, "add_comment", user_id=2, post_id=7),
    )
    assert collect_sorted_rows(
        forum.add_comments(spark, source, target), "event_id", "seq"
    ) == [(1, 6), (2, 5)]
    assert forum.add_comments(spark, [target, source], next_target).isEmpty()
    keys = read_sorted_rows(next_target, "post_comments", "post_id", "seq")
    assert keys == [(1, 4), (1, 5), (1, 6), (5, 1)]
    assert read_sorted_rows(target, "forum_calls_rejected", "reason") == [
        ("unknown_post",)
    ]


@pytest.mark.parametrize(
    "job, seq, votes, rated, scores",
    [
        (forum.cast_post_votes, None, "post_votes", "posts", [(1,), (60,)]),
        (forum.cast_comment_votes, 4, "comment_votes", "post_comments", [(1,), (80,)]),
    ],
)
def test_last_write_wins_and_only_affected_scores_are_updated(
    spark, with_calls, target, next_target, job, seq, votes, rated, scores
):
    source = with_calls(
        make_call(1, "vote", user_id=2, post_id=1, seq=seq, value=-1),
        make_call(2, "unvote", user_id=3, post_id=1, seq=seq),
        make_call(4, "vote", at(0), user_id=1, post_id=1, seq=seq, value=None),
        make_call(3, "vote", at(0), user_id=1, post_id=1, seq=seq, value=1),
        make_call(5, "vote", user_id=1, post_id=1, seq=seq, value=0),
    )
    job(spark, source, target)
    job(spark, [target, source], next_target)

    for folder in (target, next_target):
        current_votes = read_sorted_rows(
            folder, votes, "post_id", "user_id", "value", "voted_at"
        )
        assert current_votes[:2] == [(1, 1, None, at(0)), (1, 2, 1, at(10))]
        assert all(post_id == 5 for post_id, *_ in current_votes[2:])
        assert read_sorted_rows(folder, rated, "score") == scores
        assert read_sorted_rows(
            folder, "forum_calls_rejected", "event_id", "reason"
        ) == [(5, "bad_value")]


def test_merge_preserves_start_date_of_retained_subscription(spark, with_calls, target):
    source = with_calls(
        make_call(1, "unsubscribe", user_id=2, community_id=1),
        make_call(2, "subscribe", user_id=2, community_id=1),
        make_call(3, "subscribe", user_id=1, community_id=1),
        make_call(4, "unsubscribe", user_id=3, community_id=2),
        make_call(5, "subscribe", user_id=3, community_id=9),
    )
    forum.merge_subscriptions(spark, source, target)
    assert read_sorted_rows(target, "subscriptions") == [(1, 1, at(3)), (2, 1, at(-9))]
    assert read_sorted_rows(target, "communities", "id", "subscribers_count") == [
        (1, 2),
        (2, 0),
    ]
    assert read_sorted_rows(target, "forum_calls_rejected", "reason") == [
        ("unknown_community",)
    ]


def test_deleting_posts_and_comments_leaves_no_orphans(spark, with_calls, target):
    source = with_calls(
        make_call(1, "delete_post", post_id=5),
        make_call(2, "delete_comment", post_id=1, seq=4),
    )
    assert forum.delete_posts_cascade(spark, source, target).count() == 6
    assert read_sorted_rows(target, "posts", "id", "score") == [(1, 50)]
    assert read_sorted_rows(target, "post_votes", "user_id") == [(2,), (3,)]
    assert (
        read_sorted_rows(target, "post_comments")
        == read_sorted_rows(target, "comment_votes")
        == []
    )
    assert forum.delete_posts_cascade(spark, [target, source]).isEmpty()


def test_deleting_flair_sets_post_flair_id_to_null(spark, with_calls, target):
    forum.delete_flairs_set_null(
        spark, with_calls(make_call(1, "delete_flair", flair_id=2)), target
    )
    assert read_sorted_rows(target, "flairs", "id") == [(1,)]
    assert read_sorted_rows(target, "posts", "id", "flair_id", "title") == [
        (1, None, "Hi"),
        (5, 1, None),
    ]


def test_only_communities_without_flairs_are_deleted(spark, with_calls, target):
    source = with_calls(
        make_call(1, "delete_community", community_id=1),
        make_call(2, "delete_community", community_id=2),
        make_call(3, "delete_flair", flair_id=2),
    )
    assert collect_sorted_rows(
        forum.delete_communities_cascade(spark, source, target)
    ) == [
        (1, "blocked", 1, 0, 0, 0, 0, 0),
        (2, "deleted", 0, 1, 1, 1, 0, 1),
    ]
    assert (
        read_sorted_rows(target, "communities", "id")
        == read_sorted_rows(target, "flairs", "id")
        == [(1,)]
    )
    assert read_sorted_rows(target, "subscriptions", "community_id") == [(1,)]
    assert read_sorted_rows(target, "posts", "id", "flair_id") == [(1, None)]
    assert read_sorted_rows(target, "comment_votes", "post_id") == [(1,), (1,)]


def test_cascade_user_delete_recomputes_scores_and_retains_authors(
    spark, with_calls, target
):
    source = with_calls(
        make_call(1, "delete_user", user_id=1), make_call(2, "delete_user", user_id=2)
    )
    forum.delete_users_cascade(spark, source, target)
    assert read_sorted_rows(target, "refused_user_deletes") == [(1, 2, 2)]
    assert read_sorted_rows(target, "forum_users", "id") == [(1,), (3,)]
    assert read_sorted_rows(target, "subscriptions", "user_id") == [(3,)]
    assert read_sorted_rows(target, "posts", "id", "score") == [(1, 1), (5, 60)]
    assert read_sorted_rows(target, "post_comments", "post_id", "score") == [
        (1, 1),
        (5, 80),
    ]


def test_restrict_user_delete_rejects_batch_containing_an_author(
    spark, with_calls, target
):
    voter_call = make_call(1, "delete_user", user_id=2)
    author_call = make_call(2, "delete_user", user_id=1)
    assert (
        forum.delete_users_restrict(
            spark, with_calls(voter_call, author_call), target
        ).count()
        == 4
    )
    assert list_table_names(target) == {"user_delete_blockers"}
    assert forum.delete_users_restrict(spark, with_calls(voter_call), target).isEmpty()
    assert read_sorted_rows(target, "forum_users", "id") == [(1,), (3,)]

    source = with_calls(voter_call, author_call)
    forum.delete_users_restrict(spark, source, target)
    users = collect_sorted_rows(
        forum.post_count_per_user(spark, [target, source]), "user_id"
    )
    assert users == [(1,), (2,), (3,)]


def test_score_drift_repair_is_idempotent(spark, with_calls, target):
    source = with_calls()
    assert forum.score_drift_repair(spark, source, target).count() == 4
    assert read_sorted_rows(target, "posts", "id", "title", "score") == [
        (1, "Hi", 2),
        (5, None, 0),
    ]
    assert read_sorted_rows(target, "post_comments", "post_id", "score") == [
        (1, 2),
        (5, -1),
    ]
    assert forum.score_drift_repair(spark, [target, source]).isEmpty()


def test_karma_rebuild_updates_users_table(spark, with_calls, target):
    forum.karma_rebuild(spark, with_calls(), target)
    karma = read_sorted_rows(target, "forum_users", "username", "karma")
    assert karma == [("member1", 3), ("member2", 0), ("member3", 0)]
