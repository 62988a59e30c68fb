"""Tests that a sync matches a full load of the updated forum but preserves surrogate keys."""

import re
from operator import itemgetter
from pathlib import Path

import pytest

from tallyhouse.model.warehouse import DIM_DATE, DIMENSIONS, FACT_POST_VOTE, WAREHOUSE
from tallyhouse.plans import warehouse
from tallyhouse.plans.warehouse import sync
from tallyhouse.plans.warehouse.dimensions import get_natural_key
from tallyhouse.sources.forum import Forum
from tallyhouse.sql_text import get_job_sql
from tests.forum.one_by_one import InMemoryForum
from tests.plans import PlanRecorder
from tests.support import (
    at,
    community,
    create_duckdb_connection,
    post,
    read_export,
    collect_sorted_rows,
    read_sorted_rows,
    user,
    make_vote,
)


def index_by_natural_key(tables):
    """Return each table's rows by key, with natural keys in place of all surrogate keys."""
    rows_by_table = {
        table: [dict(zip(table.columns, row)) for row in tables[table]]
        for table in tables
    }
    natural_keys = {
        (*dim.key, row[dim.key[0]]): tuple(map(row.get, get_natural_key(dim)))
        for dim in DIMENSIONS[1:]
        for row in rows_by_table[dim]
    }

    def index_table(table):
        resolved_rows = (
            {
                name: natural_keys.get((name, value), value)
                for name, value in row.items()
            }
            for row in rows_by_table[table]
        )
        return {tuple(map(row.get, table.key)): row for row in resolved_rows}

    return {table: index_table(table) for table in tables}


def compute_expected_full_load(folder):
    statements = {
        table: get_job_sql(getattr(warehouse, table.name)) for table in WAREHOUSE[1:]
    }
    return {
        table: create_duckdb_connection(folder).sql(sql).fetchall()
        for table, sql in statements.items()
    }


def test_sync_propagates_calls_and_user_changes_to_all_tables(
    spark, odd_folder, export, target
):
    report_df = warehouse.warehouse_sync(spark, odd_folder, target)
    report = {name: metrics for name, *metrics in report_df.collect()}

    tables = read_export(odd_folder)
    forum = InMemoryForum(tables)
    forum.replay(tables["forum_calls"])
    updated_tables = {name: list(rows.values()) for name, rows in forum.tables.items()}
    updated_tables["votes"] = updated_tables.pop("post_votes") + updated_tables.pop(
        "comment_votes"
    )
    for change in sorted(
        tables["user_changes"], key=itemgetter("changed_at", "change_id")
    ):
        updates = {
            name: change[name]
            for name in ("username", "status")
            if change[name] is not None
        }
        for user_row in (
            row
            for row in updated_tables["forum_users"]
            if row["id"] == change["user_id"]
        ):
            user_row |= updates

    before, after = (
        index_by_natural_key(compute_expected_full_load(folder))
        for folder in (odd_folder, export(**updated_tables))
    )
    assert (
        index_by_natural_key(
            {table: read_sorted_rows(target, table.name) for table in after}
        )
        == after
    )
    assert report[DIM_DATE.name] == [0, 0, 0, 365, None]
    for table in after:
        old_rows, new_rows = before[table], after[table]
        unchanged_flags = [
            old_rows[key] == new_rows[key] for key in old_rows.keys() & new_rows.keys()
        ]
        expected_counts = [
            len(new_rows) - len(unchanged_flags),
            len(old_rows) - len(unchanged_flags),
            unchanged_flags.count(False),
            unchanged_flags.count(True),
        ]
        assert report[table.name][:4] == expected_counts, table.name


def test_surrogate_keys_are_stable_after_failure_and_not_reused(
    spark, export, target, monkeypatch
):
    def export_forum(*user_ids):
        votes = [
            make_vote(user_id, 1, voted_at=at(user_id * 1440)) for user_id in user_ids
        ]
        other_tables = {"communities": [community(1)], "posts": [post(1, 5)]}
        return export(forum_users=map(user, user_ids), votes=votes, **other_tables)

    def run_sync(*user_ids):
        return collect_sorted_rows(
            sync.sync_warehouse(spark, Forum(spark, export_forum(*user_ids)), target)
        )

    def truncate_table_and_fail(df, table, folder, original_write=sync.write_table):
        original_write(df.limit(0), table, folder)
        raise InterruptedError

    def get_file_mtimes(pattern):
        return {path: path.stat().st_mtime_ns for path in Path(target).glob(pattern)}

    warehouse.warehouse_load(spark, export_forum(5, 6), target, updatable=True)
    partition_mtimes = get_file_mtimes("fact_post_vote.parquet/date_key=20251225/*")
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(sync, "write_table", truncate_table_and_fail)
        run_sync(5)
    assert ("dim_user", 1, 0, 0, 1, 3) in run_sync(1, 5)
    assert read_sorted_rows(target, "dim_user", "user_key", "user_id") == [
        (1, 5),
        (3, 1),
    ]
    fact_df = Forum(spark, target)[FACT_POST_VOTE]
    assert collect_sorted_rows(fact_df, "user_key", "date_key") == [
        (1, 20251225),
        (3, 20251221),
    ]
    assert (
        get_file_mtimes("fact_post_vote.parquet/date_key=20251225/*")
        == partition_mtimes
        != {}
    )

    all_mtimes = get_file_mtimes("*.parquet/**/*")
    assert all(row[1:4] == (0, 0, 0) for row in run_sync(1, 5))
    assert get_file_mtimes("*.parquet/**/*") == all_mtimes


def test_sync_joins_dimension_once_and_avoids_surrogate_key_joins(
    spark, export, target, monkeypatch
):
    def run_sync(spark, folder):
        return sync.sync_warehouse(spark, Forum(spark, folder), target)

    other_tables = {
        "communities": [community(1)],
        "posts": [post(1)],
        "votes": [make_vote(1, 1), make_vote(2, 1)],
    }
    warehouse.warehouse_load(
        spark, export(forum_users=[user(1)], **other_tables), target
    )
    updated_source = export(forum_users=[user(1), user(2)], **other_tables)
    _, report, plans = PlanRecorder(monkeypatch).run(run_sync, spark, updated_source)
    assert {("dim_user", 1, 0, 0, 1, 2), ("fact_post_vote", 1, 0, 0, 1, None)} <= set(
        report
    )
    assert len(re.findall(r"FileScan parquet \[id#\w+,username#", plans)) == 1
    assert not re.search(r"Join \[\w+_key#", plans)
