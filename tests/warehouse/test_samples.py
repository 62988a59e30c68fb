"""Tests for generating sample forum data."""

from collections import Counter
from pathlib import Path

import pytest

from tallyhouse.model.forum import FORUM
from tallyhouse.model.warehouse import WAREHOUSE
from tallyhouse.plans import seed
from tallyhouse.plans.forum import forum_load, score_drift_repair
from tallyhouse.plans.seed.generators import KeyPool, sample_random_pairs
from tallyhouse.plans.seed.samples import SampleSizes
from tests.support import read_export, collect_sorted_rows, read_sorted_rows


@pytest.fixture(scope="module")
def sample(spark, empty_folder, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("sample"))
    totals_df = seed.forum_seed(spark, empty_folder, folder, SampleSizes())
    assert collect_sorted_rows(totals_df) == [
        (30, 8, 16, 120, 240, 100, 400, 300, 1, 134, 0)
    ]
    return folder


def count_values(rows):
    return Counter(value for (value,) in rows)


def test_default_sample_is_evenly_distributed(sample):
    assert ("user20", "suspended") in read_sorted_rows(
        sample, "forum_users", "username", "status"
    )
    assert read_sorted_rows(sample, "communities", "is_private", "name")[-2:] == [
        (0, "sub7"),
        (1, "sub8"),
    ]
    flairs = read_sorted_rows(sample, "flairs")
    assert flairs[:2] == [(1, 1, "Discussion", "blue"), (2, 1, "Question", "green")]
    assert count_values(read_sorted_rows(sample, "posts", "type")) == {
        "image": 24,
        "link": 24,
        "text": 72,
    }
    assert count_values(read_sorted_rows(sample, "posts", "user_id")) == dict.fromkeys(
        range(1, 31), 4
    )
    assert count_values(read_sorted_rows(sample, "posts", "flair_id")) == dict.fromkeys(
        range(1, 16, 2), 15
    )
    assert read_sorted_rows(sample, "post_comments")[0][:4] == (1, 1, 3, "Comment 1-1")
    assert read_sorted_rows(sample, "subscriptions", "user_id", "community_id")[-1] == (
        13,
        4,
    )


def test_sample_passes_integrity_checks(spark, sample):
    assert forum_load(spark, sample).filter("loaded_rows < read_rows").isEmpty()
    assert score_drift_repair(spark, sample).isEmpty()
    for table in FORUM:
        assert (
            max(Counter(read_sorted_rows(sample, table.name, *table.key)).values()) == 1
        )


@pytest.mark.parametrize(
    "users, items, count", [(4, 4, 99), (7, 13, 90), (500, 3, 700), (3, 900, 40)]
)
def test_random_pairs_are_distinct_and_evenly_distributed(spark, users, items, count):
    pools = KeyPool.of_ids(spark, "user_id", users), KeyPool.of_ids(
        spark, "post_id", items
    )
    sampled_rows = collect_sorted_rows(
        sample_random_pairs(*pools, count, seed=1), "vote_no", "user_id", "post_id"
    )
    vote_numbers, user_ids, post_ids = zip(*sampled_rows)
    assert list(vote_numbers) == list(range(1, min(count, users * items) + 1))
    assert len(set(zip(user_ids, post_ids))) == len(sampled_rows)
    for sampled_ids, pool_size in ((user_ids, users), (post_ids, items)):
        assert set(sampled_ids) <= set(range(1, pool_size + 1))
        assert (
            max(Counter(sampled_ids).values()) <= 20 + 3 * len(sampled_rows) / pool_size
        )


def test_sample_votes_depend_on_seed_but_not_row_order(spark, odd_folder, export):
    tables = read_export(odd_folder)
    reversed_source = export(**{name: rows[::-1] for name, rows in tables.items()})
    user_ids = {row["id"] for row in tables["forum_users"]}

    post_votes = collect_sorted_rows(seed.seed_post_votes(spark, odd_folder))
    assert post_votes == collect_sorted_rows(
        seed.seed_post_votes(spark, reversed_source)
    )
    assert post_votes != collect_sorted_rows(
        seed.seed_post_votes(spark, odd_folder, seed=7)
    )
    assert [vote[-1] for vote in post_votes] == ([1, 1, -1] * 134)[:400]
    assert {vote[2] for vote in post_votes} <= {row["id"] for row in tables["posts"]}

    comment_votes = collect_sorted_rows(seed.seed_comment_votes(spark, odd_folder))
    comment_keys = {(row["post_id"], row["seq"]) for row in tables["post_comments"]}
    assert [vote[-1] for vote in comment_votes] == [1, -1, -1, 1] * 75
    assert len({vote[1:4] for vote in comment_votes}) == 300
    assert {vote[2:4] for vote in comment_votes} <= comment_keys
    assert {vote[1] for vote in post_votes + comment_votes} == user_ids


def test_seed_to_warehouse_is_idempotent(spark, empty_folder, target):
    def read_tables():
        return {
            table.name: read_sorted_rows(target, table.name)
            for table in (*FORUM, *WAREHOUSE)
        }

    seed.seed_to_warehouse(spark, empty_folder, target)
    first_run_tables = read_tables()
    # Simulate a corrupt file left behind by an interrupted run.
    Path(target, "posts.parquet", "part-99999.parquet").write_bytes(
        b"a half-written file"
    )
    seed.seed_to_warehouse(spark, empty_folder, target)
    assert read_tables() == first_run_tables
