"""Tests for full and incremental warehouse loads and the reports built on them."""

from datetime import date, datetime
from pathlib import Path

import pytest

from tallyhouse.model.forum import CALLS
from tallyhouse.model.warehouse import (
    DIM_COMMENT,
    DIM_POST,
    DIM_SUB,
    FACT_POST_VOTE,
    WAREHOUSE,
)
from tallyhouse.plans import warehouse
from tallyhouse.plans.forum import cast_post_votes
from tallyhouse.plans.reports import dashboard_refresh
from tallyhouse.plans.reports.dashboard import query_star_schema
from tallyhouse.plans.warehouse import load
from tallyhouse.sources.batches import BatchedTable
from tallyhouse.sources.snapshot import Snapshot
from tallyhouse.sql_text import get_job_sql
from tests.support import (
    make_call,
    make_comment,
    community,
    create_duckdb_connection,
    sort_rows,
    post,
    read_export,
    collect_sorted_rows,
    read_sorted_rows,
    list_table_names,
    user,
    make_vote,
    write_rows,
)


@pytest.fixture
def small_forum(export):
    return export(
        forum_users=[user(10), user(20), user(30)],
        communities=[community(4)],
        posts=[post(7, 10, 4, title="Seven", type="link"), post(9, 10, 4, type="link")],
        votes=[
            make_vote(10, 7, voted_at=datetime(2025, 1, 1)),
            make_vote(20, 7, voted_at=datetime(2025, 1, 2)),
            make_vote(30, 9, -1),
        ],
        forum_calls=[
            make_call(1, "vote", user_id=20, post_id=7, value=-1),
            make_call(2, "unvote", user_id=30, post_id=9),
        ],
    )


def test_full_load_after_interruption_leaves_no_stale_rows(
    spark, small_forum, odd_folder, target, monkeypatch
):
    warehouse.warehouse_load(spark, small_forum, target, updatable=True)

    def simulate_failure(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(load, "build_fact", simulate_failure)
        warehouse.warehouse_load(spark, odd_folder, target)
    warehouse.warehouse_load(
        spark, odd_folder, target, date(2024, 2, 29), date(2024, 3, 1)
    )

    assert list_table_names(target) == {table.name for table in WAREHOUSE}
    assert read_sorted_rows(target, "dim_date") == [
        (20240229, date(2024, 2, 29), 2024, 2, 29),
        (20240301, date(2024, 3, 1), 2024, 3, 1),
    ]
    for table in WAREHOUSE[1:]:
        expected = create_duckdb_connection(odd_folder).sql(
            get_job_sql(getattr(warehouse, table.name))
        )
        assert read_sorted_rows(target, table.name) == sort_rows(
            expected.fetchall()
        ), table.name


def test_incremental_load_is_idempotent_and_matches_full_rebuild(
    spark, odd_folder, target, next_target
):
    cast_post_votes(spark, odd_folder, next_target)
    rebuilt_rows = collect_sorted_rows(
        warehouse.fact_post_vote(spark, [next_target, odd_folder])
    )
    for _ in range(2):
        warehouse.warehouse_incremental_votes(spark, odd_folder, target)
        assert (
            collect_sorted_rows(
                Snapshot(spark, target)[FACT_POST_VOTE], *FACT_POST_VOTE.columns
            )
            == rebuilt_rows
        )


def test_new_log_entries_replace_rows_from_previous_update(
    spark, small_forum, tmp_path, target
):
    warehouse.warehouse_incremental_votes(spark, small_forum, target)
    next_day_call = make_call(
        3, "vote", datetime(2025, 12, 21), user_id=20, post_id=7, value=1
    )
    call_log = [*read_export(small_forum)["forum_calls"], next_day_call]
    write_rows(tmp_path / "forum_calls.parquet", CALLS, call_log)
    warehouse.warehouse_incremental_votes(spark, [tmp_path, small_forum], target)
    fact_df = Snapshot(spark, target)[FACT_POST_VOTE]
    assert collect_sorted_rows(fact_df, "date_key", "user_key") == [
        (20250101, 1),
        (20251221, 2),
    ]


def test_daily_incremental_batches_match_full_rebuild(
    spark, small_forum, export, target, monkeypatch
):
    def make_dated_call(day, event_id, op, user_id, post_id, value=None):
        arguments = {"user_id": user_id, "post_id": post_id, "value": value}
        return make_call(event_id, op, datetime(2025, 12, day), **arguments)

    def load_batch(calls, **overrides):
        source = export(**read_export(small_forum) | overrides | {"forum_calls": calls})
        warehouse.warehouse_incremental_votes(spark, source, target)
        fact_df = Snapshot(spark, target)[FACT_POST_VOTE]
        return collect_sorted_rows(
            fact_df, "user_key", "post_key", "date_key", "vote_value"
        )

    first_vote = (1, 1, 20250101, 1)
    undated_vote = (3, 2, None, -1)
    assert load_batch([make_dated_call(20, 1, "vote", 20, 7, -1)]) == [
        first_vote,
        (2, 1, 20251220, -1),
        undated_vote,
    ]
    day2_calls = [
        make_dated_call(21, 3, "vote", 20, 7, 1),
        make_dated_call(21, 4, "unvote", 30, 9),
    ]
    assert load_batch(day2_calls) == [first_vote, (2, 1, 20251221, 1)]

    # Post 8 is new and already has a vote in the source. Call 2 arrives late; post 66 is unknown.
    tables = read_export(small_forum)
    overrides = {
        "posts": [*tables["posts"], post(8, 10, 4)],
        "votes": [*tables["votes"], make_vote(30, 8)],
    }
    day3_calls = [
        make_dated_call(22, 5, "unvote", 20, 7),
        make_dated_call(20, 2, "vote", 30, 9, 1),
    ]
    day3_calls += [
        make_dated_call(22, 6, "vote", 10, 8, 1),
        make_dated_call(22, 7, "vote", 10, 66, 1),
    ]

    def simulate_failure(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(BatchedTable, "write", simulate_failure)
        load_batch(day3_calls, **overrides)
    assert load_batch(day3_calls, **overrides) == [
        first_vote,
        (1, 3, 20251222, 1),
        (3, 3, None, 1),
    ]
    assert read_sorted_rows(target, "dim_post", "post_key", "post_id") == [
        (1, 7),
        (2, 9),
        (3, 8),
    ]
    assert read_sorted_rows(target, "forum_calls_rejected", "event_id", "reason") == [
        (7, "unknown_post")
    ]


def test_incremental_load_does_not_rewrite_unaffected_partitions(
    spark, small_forum, target
):
    def get_file_mtimes():
        folders = ("fact_post_vote.parquet/date_key=20250101", "dim_user.parquet")
        paths = (path for folder in folders for path in Path(target, folder).iterdir())
        return {path: path.stat().st_mtime_ns for path in paths}

    warehouse.warehouse_load(spark, small_forum, target, updatable=True)
    mtimes_before = get_file_mtimes()
    assert collect_sorted_rows(
        warehouse.warehouse_incremental_votes(spark, small_forum, target)
    ) == [
        (None, 1, 0, 0, 0),
        (20250101, 0, 0, 1, 1),
        (20250102, 1, 0, 0, 0),
        (20251220, 0, 1, 1, -1),
    ]
    assert get_file_mtimes() == mtimes_before


def test_appended_comments_continue_surrogate_key_sequence(spark, export, target):
    comments = [make_comment(5, 1, created_at=datetime(2025, 1, 1)), make_comment(2, 1)]
    for batch in (comments, comments, [*comments, make_comment(1, 1)]):
        dimension_df = warehouse.dim_comment_append(
            spark, export(post_comments=batch), target
        )
    loaded_rows = collect_sorted_rows(dimension_df, "comment_key", "post_id", "load_no")
    assert loaded_rows == [(1, 5, 1), (2, 2, 2), (3, 1, 3)]


def test_comment_append_requires_updatable_warehouse(spark, export, target):
    initial_source = export(post_comments=[make_comment(5, 1)])
    updated_source = export(post_comments=[make_comment(2, 1), make_comment(5, 1)])
    warehouse.warehouse_load(spark, initial_source, target)
    with pytest.raises(ValueError, match="updatable"):
        warehouse.dim_comment_append(spark, updated_source, target)
    warehouse.warehouse_load(spark, initial_source, target, updatable=True)
    warehouse.dim_comment_append(spark, updated_source, target)
    keys = collect_sorted_rows(
        Snapshot(spark, target)[DIM_COMMENT], "comment_key", "post_id"
    )
    assert keys == [(1, 5), (2, 2)]


def test_dashboard_refresh_writes_charts_and_queryable_star_schema(
    spark, small_forum, target
):
    charts = collect_sorted_rows(dashboard_refresh(spark, small_forum, target))
    assert collect_sorted_rows(dashboard_refresh(spark, target)) == charts
    assert read_sorted_rows(target, "chart_day", "label") == [
        ("2025-01-01",),
        ("2025-01-02",),
    ]
    assert read_sorted_rows(target, "chart_community") == [(4, "section4", 3, 1)]
    assert read_sorted_rows(target, "chart_flair") == []
    assert read_sorted_rows(target, "chart_top_post") == [
        (7, "Seven", 2, 2),
        (9, None, 1, -1),
    ]

    group_by = {DIM_SUB: ["name"], DIM_POST: ["type"]}
    report_df = query_star_schema(
        Snapshot(spark, target), FACT_POST_VOTE, group_by, {"votes": "vote_count"}
    )
    assert collect_sorted_rows(report_df) == [("section4", "link", 3)]


def test_dashboard_refresh_keeps_fact_keys_consistent_with_dimensions(
    spark, export, target
):
    tables = {
        "communities": [community(1)],
        "posts": [post(1, 20)],
        "post_comments": [make_comment(1, 1, 20)],
        "votes": [make_vote(20, 1, seq=1)],
    }
    warehouse.warehouse_load(spark, export(forum_users=[user(20)], **tables), target)
    dashboard_refresh(spark, export(forum_users=[user(10), user(20)], **tables), target)
    assert read_sorted_rows(target, "dim_user", "user_key", "user_id") == [
        (1, 10),
        (2, 20),
    ]
    for fact_name in ("fact_comment_vote", "fact_post_daily"):
        assert read_sorted_rows(target, fact_name, "user_key") == [(2,)]
