"""Tests for reading and writing tables defined by a TableSpec."""

from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace

import pytest

from tallyhouse.model.forum import COMMENT_VOTES, POST_VOTES, POSTS, USERS, VOTES
from tallyhouse.model.spec import BIGINT, INT, TableSpec, fields
from tallyhouse.sources import partitions
from tallyhouse.sources.batches import BatchedTable
from tallyhouse.sources.catalog import register_tables
from tallyhouse.sources.forum import Forum
from tallyhouse.sources.partitions import PartitionedTable
from tallyhouse.sources.scratch import materialize, release, get_shared_folder
from tallyhouse.sources.tables import MissingColumnsError, load_table, overwrite_table
from tallyhouse.sources.targets import UnfinishedTargetError, writes_to_target
from tests.support import post, collect_sorted_rows, user, make_vote, write_rows

ITEMS = TableSpec("items", "Some items.", fields(id=BIGINT, day=INT), key=("id",))
ITEMS_BY_DAY = replace(ITEMS, partition_by=("day",))


def items(spark, *rows):
    return spark.createDataFrame(rows, ITEMS.schema)


def test_load_resolves_columns_by_name_and_widens_numeric_types(spark, tmp_path):
    file_spec = replace(ITEMS, fields=fields(day=INT, extra=INT, id=INT))
    write_rows(tmp_path / "items.parquet", file_spec, [{"id": 1, "day": 2, "extra": 3}])
    assert collect_sorted_rows(load_table(spark, ITEMS, tmp_path)) == [(1, 2)]


def test_load_raises_on_missing_column(spark, tmp_path):
    write_rows(
        tmp_path / "items.parquet", replace(ITEMS, fields=ITEMS.pick("id")), [{"id": 1}]
    )
    with pytest.raises(MissingColumnsError, match="day"):
        load_table(spark, ITEMS, tmp_path)


def test_overwrite_replaces_rows_and_preserves_description(spark, target):
    overwrite_table(items(spark, (1, 1), (2, 1)), ITEMS, target)
    assert collect_sorted_rows(
        overwrite_table(items(spark, (3, 1)), ITEMS, target)
    ) == [(3, 1)]
    assert Path(target, "items.parquet", "_DESCRIPTION").read_text() == "Some items.\n"


def test_each_table_is_read_from_newest_folder_containing_it(spark, export, target):
    source = export(
        forum_users=[user(1)],
        posts=[post(1)],
        votes=[make_vote(1, 1), make_vote(1, 1, seq=4)],
    )
    overwrite_table(
        Forum(spark, source)[POST_VOTES].replace(1, 2, "post_id"), POST_VOTES, target
    )
    forum = Forum(spark, [target, source])
    assert collect_sorted_rows(forum[USERS], "id") == [(1,)]
    assert collect_sorted_rows(forum[COMMENT_VOTES], "post_id", "seq") == [(1, 4)]
    assert collect_sorted_rows(forum[VOTES], "post_id", "seq") == [(1, 4), (2, None)]
    with pytest.raises(FileNotFoundError, match="posts"):
        Forum(spark, target)[POSTS]


@writes_to_target
def copy_users(spark, source, target=None, fail=False):
    users_df = overwrite_table(Forum(spark, source)[USERS], USERS, target)
    if fail:
        raise InterruptedError
    return users_df


def test_source_data_is_rejected_as_target(spark, export):
    source = export()
    with pytest.raises(ValueError, match="also a source"):
        copy_users(spark, source, f"file:{source}/")
    with pytest.raises(ValueError, match="no job wrote"):
        copy_users(spark, source, export())


def test_failed_job_output_is_rejected_as_source_until_rerun(spark, export, target):
    source = export(forum_users=[user(1)])
    with pytest.raises(InterruptedError):
        copy_users(spark, source, target, fail=True)
    with pytest.raises(UnfinishedTargetError, match="copy_users"):
        Forum(spark, [target, source])
    copy_users(spark, source, target)
    assert collect_sorted_rows(Forum(spark, target)[USERS], "id") == [(1,)]


def test_incomplete_batches_are_ignored(spark, target):
    table = BatchedTable(spark, ITEMS, target)
    table.write(items(spark, (1, 1)), 0)
    table.write(items(spark, (2, 1)), 1)
    Path(target, "items.parquet", "batch=2").mkdir()
    assert table.finished() == range(2)
    table.write(items(spark, (3, 1)), 1)
    assert collect_sorted_rows(table.read(), "batch", "id") == [(0, 1), (1, 3)]


def test_update_can_empty_partitions_and_preserves_others(spark, target):
    overwrite_table(
        items(spark, (1, 1), (2, 2), (3, None), (4, 4)), ITEMS_BY_DAY, target
    )
    table = PartitionedTable(spark, ITEMS_BY_DAY, target)
    table.update(
        table.read().filter(table.within([1])).union(items(spark, (5, 1))), [1, 2, None]
    )
    assert collect_sorted_rows(table.read()) == [(1, 1), (4, 4), (5, 1)]


def test_interrupted_partition_update_is_recoverable(spark, target, monkeypatch):
    overwrite_table(items(spark, (1, 1), (2, 2)), ITEMS_BY_DAY, target)
    table = PartitionedTable(spark, ITEMS_BY_DAY, target)

    def truncate_partition_and_fail(*_):
        items(spark).drop("day").write.mode("overwrite").parquet(
            f"{target}/items.parquet/day=1"
        )
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(partitions, "refresh_partitions", truncate_partition_and_fail)
        table.update(
            table.read().filter(table.within([1])).union(items(spark, (3, 1))), [1]
        )
    table.finish_interrupted_update()
    assert collect_sorted_rows(table.read()) == [(1, 1), (2, 2), (3, 1)]


def test_registered_tables_are_queryable_and_reflect_reloads(
    spark, target, next_target
):
    for rows in ([(1, 1)], [(2, 2), (3, 3)]):
        overwrite_table(items(spark, *rows), ITEMS_BY_DAY, target)
        register_tables(spark, [ITEMS], target, "shop")
        assert collect_sorted_rows(spark.sql("SELECT id, day FROM shop.items")) == rows
    assert spark.catalog.getTable("shop.items").description == ITEMS.description
    with pytest.raises(ValueError, match="already registered"):
        register_tables(spark, [ITEMS], next_target, "shop")


def test_materialize_writes_to_checkpoint_dir(spark):
    (file,) = materialize(spark.range(3).coalesce(1)).inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in file


def test_release_deletes_only_materialized_results(spark, target):
    table_df = overwrite_table(items(spark, (1, 1)), ITEMS, target)
    materialized_df = materialize(table_df)
    folder = Path(materialized_df.inputFiles()[0].removeprefix("file://")).parent
    release(table_df, materialized_df.select("id"))
    assert collect_sorted_rows(materialized_df) == [(1, 1)]
    release(materialized_df)
    assert collect_sorted_rows(table_df) == [(1, 1)] and not folder.exists()


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
