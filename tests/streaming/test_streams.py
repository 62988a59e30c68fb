"""Tests that streams process records exactly once, regardless of arrival order or failure point."""

import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tallyhouse import streaming
from tallyhouse.model.bank import BANK_ACCOUNTS, BANK_TRANSACTIONS
from tallyhouse.model.forum import CALLS, POST_VOTES
from tallyhouse.plans.forum.votes import POST_VOTE_KIND
from tallyhouse.sources.batches import BatchedTable
from tallyhouse.sources.snapshot import Snapshot
from tallyhouse.streaming import changelog
from tallyhouse.streaming.feeds import (
    run_available_now,
    foreach_batch_writer,
    read_table_stream,
)
from tallyhouse.streaming.redeliveries import DeduplicationState
from tallyhouse.streaming.scores import StreamingVoteTables
from tests.support import (
    account,
    at,
    make_call,
    post,
    read_export,
    collect_sorted_rows,
    user,
    make_vote,
    write_rows,
)

STREAM_SOURCES = {
    streaming.stream_post_scores: CALLS,
    streaming.stream_comment_scores: CALLS,
    streaming.stream_hourly_votes: CALLS,
    streaming.stream_user_sessions: CALLS,
    streaming.stream_daily_turnover: BANK_TRANSACTIONS,
    streaming.stream_welcome_transactions: BANK_ACCOUNTS,
}


def write_stream_input(input_dir: Path, table, rows) -> Path:
    folder = input_dir / f"{table.name}.parquet"
    file = folder / f"{len(list(folder.glob('*')))}.parquet"
    write_rows(file, table, rows)
    return file


@pytest.fixture(scope="module")
def resumed(spark, odd_folder, tmp_path_factory):
    """Run each stream on one input file, inject a failure on a second, then restart to catch up."""
    failing_targets = set()
    original_write = BatchedTable.write

    def write_then_fail(table, df, batch_id):
        original_write(table, df, batch_id)
        if (
            table.folder.startswith(tuple(failing_targets))
            and "rejected" not in table.table.name
        ):
            raise InterruptedError("stopped after the write and before the commit")

    def run_with_restart(job, folder):
        table = STREAM_SOURCES[job]
        input_dir = folder / "inbox"
        target = str(folder / "target")
        rows = read_export(odd_folder)[table.name]
        write_stream_input(input_dir, table, rows[0::3])
        job(spark, [input_dir, odd_folder], target, batches=1)
        write_stream_input(input_dir, table, rows[1::3])
        failing_targets.add(target)
        with pytest.raises(StreamingQueryException, match="before the commit"):
            job(spark, [input_dir, odd_folder], target, batches=1)
        failing_targets.remove(target)
        write_stream_input(input_dir, table, rows[2::3] + rows[:50])
        return collect_sorted_rows(
            job(spark, [input_dir, odd_folder], target, batches=1)
        )

    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(
        len(STREAM_SOURCES)
    ) as pool:
        patch.setattr(BatchedTable, "write", write_then_fail)
        patch.setattr(changelog, "SNAPSHOT_EVERY", 2)
        return {
            job: pool.submit(run_with_restart, job, tmp_path_factory.mktemp("stream"))
            for job in STREAM_SOURCES
        }


def test_scores_update_after_each_batch_and_ignore_stale_votes(
    spark, export, tmp_path, target
):
    initial_votes = [make_vote(2, 1, voted_at=at(0))]
    source = [
        tmp_path,
        export(forum_users=[user(1), user(2)], posts=[post(1)], votes=initial_votes),
    ]
    vote_tables = StreamingVoteTables(spark, POST_VOTE_KIND, target)
    for event, score, vote_count in (
        (make_call(5, "unvote", user_id=1, post_id=1), 1, 1),
        (make_call(4, "vote", user_id=1, post_id=1, value=1), 1, 1),
        (make_call(6, "vote", at(0), user_id=2, post_id=1, value=-1), -1, 1),
    ):
        write_stream_input(
            tmp_path, CALLS, [event, make_call(9, "vote", user_id=3, post_id=1)]
        )
        assert collect_sorted_rows(
            streaming.stream_post_scores(spark, source, target)
        ) == [(1, score, vote_count)]
    assert collect_sorted_rows(vote_tables.votes()) == [(2, 1, -1, at(0))]
    assert collect_sorted_rows(vote_tables.rejected_calls(), "event_id", "reason") == [
        (9, "unknown_user")
    ]


def test_replayed_batch_is_not_deduplicated_against_itself(spark, target):
    def create_batch(*event_ids):
        return spark.createDataFrame(
            [(id, at(id)) for id in event_ids], "id long, time timestamp_ntz"
        )

    state = DeduplicationState(target, "id", "time")
    last_month, now = -50_000, 0
    for _ in range(2):
        new_df = state.new_in(create_batch(last_month, now, now), batch_id=0)
        assert collect_sorted_rows(new_df, "id") == [(last_month,), (now,)]
        state.add(new_df, batch_id=0)
    assert collect_sorted_rows(
        state.new_in(create_batch(last_month, now, 1), batch_id=1), "id"
    ) == [(1,)]
    assert all(
        "month=202512" in file
        for file in state.new_in(create_batch(now), 1).inputFiles()
    )


def test_late_event_merges_two_sessions(spark, tmp_path, target):
    write_stream_input(
        tmp_path,
        CALLS,
        [make_call(minute, "vote", user_id=1) for minute in (0, 60, 91)],
    )
    assert streaming.stream_user_sessions(spark, tmp_path, target).count() == 3
    old_file_times = (10**9, 10**9)
    os.utime(
        write_stream_input(tmp_path, CALLS, [make_call(30, "subscribe", user_id=1)]),
        old_file_times,
    )
    sessions = collect_sorted_rows(
        streaming.stream_user_sessions(spark, tmp_path, target)
    )
    assert sessions == [(1, at(0), at(60), 3, 2), (1, at(91), at(91), 1, 1)]


def test_single_file_is_split_into_batches_and_processed_once(
    spark, odd_folder, target
):
    results = [
        collect_sorted_rows(
            streaming.stream_welcome_transactions(spark, odd_folder, target, batches=4)
        )
        for _ in range(2)
    ]
    commits = Path(target, "_checkpoints", "welcome_transactions", "commits").glob(
        "[0-9]"
    )
    assert len(list(commits)) == 4
    assert results[0] == results[1]


def test_batch_size_adapts_to_available_input_and_respects_byte_limit(
    spark, tmp_path, target
):
    input_dir = tmp_path / "in box"

    def collect_batch_sizes(**options):
        sizes = []
        stream = read_table_stream(
            Snapshot(spark, input_dir), BANK_ACCOUNTS, target, **options
        )
        run_available_now(
            foreach_batch_writer(
                stream,
                target,
                "sizes",
                lambda batch_df, _: sizes.append(batch_df.count()),
            )
        )
        return sizes

    write_stream_input(input_dir, BANK_ACCOUNTS, map(account, range(90)))
    assert collect_batch_sizes() == [30, 30, 30]
    for _ in range(4):
        file = write_stream_input(input_dir, BANK_ACCOUNTS, [account(1)] * 5)
    assert collect_batch_sizes(
        batches=1, batch_mb=2.5 * file.stat().st_size / 2**20
    ) == [10, 10]


def test_batch_reads_and_compacts_only_affected_partition(spark, target, monkeypatch):
    monkeypatch.setattr(changelog, "SNAPSHOT_EVERY", 2)
    partitions_read = []
    original_read_folders = BatchedTable.read_folders

    def read_folders_spy(table, folders):
        folders = list(folders)
        partitions_read.extend(
            Path(folder).name for folder in folders if "live_post_votes" in folder
        )
        return original_read_folders(table, folders)

    vote_tables = StreamingVoteTables(spark, POST_VOTE_KIND, target)
    vote_tables.start_from(
        spark.createDataFrame(
            [make_vote(1, id) for id in range(100)], POST_VOTES.schema
        )
    )
    with monkeypatch.context() as patch:
        patch.setattr(BatchedTable, "read_folders", read_folders_spy)
        for batch_id in range(3):
            event = make_call(
                batch_id, "vote", user_id=2 + batch_id, post_id=7, value=1
            )
            vote_tables.apply(
                spark.createDataFrame([event], CALLS.quarantine().schema), batch_id
            )

    (partition,) = set(partitions_read)
    folders = list(Path(target, "live_post_votes.parquet").glob("*/part=*"))
    assert {path.parent.name for path in folders if path.name == partition} == {
        "version=2",
        "version=3",
    }
    assert {path.parent.name for path in folders if path.name != partition} == {
        "version=0"
    }
    assert vote_tables.votes().count() == 103
    assert collect_sorted_rows(vote_tables.scores().filter("touched")) == [
        (7, 4, 4, True)
    ]
