"""Tests for loading the forum export."""

from tallyhouse.model.forum import FORUM
from tallyhouse.plans.forum import forum_load
from tests.support import (
    make_comment,
    community,
    post,
    collect_sorted_rows,
    read_sorted_rows,
    list_table_names,
    user,
    make_vote,
)


def test_rejections_cascade_and_rerun_overwrites_all_tables(spark, export, target):
    forum_load(spark, export(forum_users=[user(8), user(9, status="x" * 21)]), target)
    source = export(
        forum_users=[user(1, username="Ann"), user(2, username="ann ")],
        communities=[community(1)],
        posts=[post(1), post(2, user_id=2)],
        post_comments=[make_comment(1, 1), make_comment(2, 1)],
        votes=[
            make_vote(1, 1, None),
            make_vote(1, 2, 0),
            make_vote(1, 1, seq=1),
            make_vote(1, 2, seq=1),
        ],
    )
    forum_load(spark, source, target)

    table_names = {table.name for table in FORUM}
    assert list_table_names(target) == table_names | {
        f"{name}_rejected" for name in table_names
    }
    assert read_sorted_rows(target, "forum_users", "id", "username") == [(1, "Ann")]
    assert read_sorted_rows(target, "forum_users_rejected", "id", "reason") == [
        (2, "duplicate")
    ]
    assert read_sorted_rows(target, "posts_rejected", "id", "reason") == [(2, "orphan")]
    assert read_sorted_rows(target, "post_votes_rejected", "post_id", "reason") == [
        (2, "bad_domain")
    ]
    assert read_sorted_rows(target, "comment_votes_rejected", "post_id", "reason") == [
        (2, "orphan")
    ]
    assert read_sorted_rows(target, "comment_votes", "post_id", "seq") == [(1, 1)]


def test_loaded_tables_satisfy_all_constraints(spark, odd_folder, target):
    initial_counts = collect_sorted_rows(
        forum_load(spark, odd_folder, target), "table_name", "loaded_rows"
    )
    reload_df = forum_load(spark, target)
    assert (
        collect_sorted_rows(
            reload_df.filter("read_rows = loaded_rows"), "table_name", "loaded_rows"
        )
        == initial_counts
    )


def test_report_counts_rejected_rows_without_rescanning_tables(spark, export, target):
    source = export(
        forum_users=[
            user(1),
            user(2, username=None),
            user(3, username="A"),
            user(4, username="a"),
        ],
        communities=[community(1)],
        posts=[post(1), post(2, user_id=None), post(3, user_id=4), post(4), post(4)],
        votes=[
            make_vote(1, 1, None),
            make_vote(None, 1),
            make_vote(1, 3),
            make_vote(3, 1, 0),
            make_vote(1, 1, seq=1),
        ],
    )
    report_df = forum_load(spark, source, target)

    assert collect_sorted_rows(report_df) == [
        ("comment_votes", 1, 0, 0, 0, 1),
        ("communities", 1, 1, 0, 0, 0),
        ("flairs", 0, 0, 0, 0, 0),
        ("forum_users", 4, 2, 1, 1, 0),
        ("post_comments", 0, 0, 0, 0, 0),
        ("post_votes", 4, 1, 2, 0, 1),
        ("posts", 5, 3, 1, 0, 1),
        ("subscriptions", 0, 0, 0, 0, 0),
    ]
    for name, read_rows, loaded_rows, *_ in report_df.collect():
        assert len(read_sorted_rows(target, name)) == loaded_rows
        assert (
            len(read_sorted_rows(target, f"{name}_rejected")) == read_rows - loaded_rows
        )
    assert report_df.inputFiles() == []
