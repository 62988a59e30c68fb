"""Tests that bulk replay matches applying the calls sequentially."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tallyhouse.model.forum import FORUM
from tallyhouse.plans.forum import add_posts, forum_replay_calls
from tests.forum.one_by_one import InMemoryForum
from tests.odd_rows import generate_edge_case_export
from tests.support import (
    make_call,
    community,
    make_flair,
    sort_rows,
    post,
    read_export,
    read_sorted_rows,
    user,
    write_export,
)

# Each outcome depends on earlier calls, and some also depend on the IDs those calls were assigned.
CHAINED_CALLS = [
    make_call(1, "delete_user", user_id=2),
    make_call(2, "add_post", user_id=2, community_id=1),
    make_call(3, "add_post", user_id=3, community_id=1),
    make_call(4, "add_comment", user_id=4, post_id=2),
    make_call(5, "delete_user", user_id=4),
    make_call(6, "delete_post", post_id=2),
    make_call(7, "delete_user", user_id=4),
    make_call(8, "add_post", user_id=4, community_id=1),
    make_call(9, "add_post", user_id=3, community_id=2),
    make_call(10, "vote", user_id=1, post_id=3, value=1),
    make_call(11, "delete_community", community_id=1),
    make_call(12, "delete_flair", flair_id=1),
    make_call(13, "delete_community", community_id=1),
    make_call(14, "delete_user", user_id=1),
]


@pytest.fixture(scope="module")
def replayed(spark, shuffling_spark, data_root, tmp_path_factory):
    """Replay four call logs concurrently and return a future of (source, target) for each."""
    make_temp_dir = tmp_path_factory.mktemp
    chained_source = write_export(
        make_temp_dir("export"),
        forum_users=[user(id) for id in range(1, 5)],
        communities=[community(1), community(2)],
        flairs=[make_flair(1, 1)],
        posts=[post(1)],
        forum_calls=CHAINED_CALLS[::-1] + CHAINED_CALLS,
    )
    scenarios = {
        "usual": (spark, str(data_root / "sf0.01")),
        "odd": (
            spark,
            write_export(make_temp_dir("export"), **generate_edge_case_export(2)),
        ),
        "odd_shuffled": (
            shuffling_spark,
            write_export(make_temp_dir("export"), **generate_edge_case_export(3)),
        ),
        "chained": (spark, chained_source),
    }

    def replay(session, source, target):
        forum_replay_calls(session, source, target)
        return source, target

    with ThreadPoolExecutor(len(scenarios)) as pool:
        return {
            name: pool.submit(replay, *args, make_temp_dir(name))
            for name, args in scenarios.items()
        }


@pytest.mark.parametrize("log", ["usual", "odd", "odd_shuffled", "chained"])
def test_outcomes_and_tables_match_sequential_replay(replayed, log):
    source, target = replayed[log].result()
    tables = read_export(source)
    expected = InMemoryForum(tables)
    outcomes = expected.replay(tables["forum_calls"])
    assert {"accepted", "blocked", "unknown_user"} <= set(outcomes.values())
    assert ("bad_value" in outcomes.values()) == (log != "chained")
    assert read_sorted_rows(target, "call_journal", "event_id", "outcome") == sorted(
        outcomes.items()
    )
    for table in FORUM:
        rows = (
            map(row.get, table.columns) for row in expected.tables[table.name].values()
        )
        assert read_sorted_rows(target, table.name) == sort_rows(rows), table.name


def test_each_call_sees_effects_of_earlier_calls(replayed):
    _, target = replayed["chained"].result()
    outcomes = read_sorted_rows(target, "call_journal", "event_id", "outcome")
    rejected = {
        event_id: outcome for event_id, outcome in outcomes if outcome != "accepted"
    }
    assert rejected == {
        2: "unknown_user",
        5: "blocked",
        8: "unknown_user",
        11: "blocked",
    }


def test_journaled_calls_are_not_replayed(spark, replayed, next_target):
    source, target = replayed["chained"].result()
    assert forum_replay_calls(spark, [target, source], next_target).count() == len(
        CHAINED_CALLS
    )
    assert read_sorted_rows(next_target, "posts", "id", "user_id", "score") == [
        (3, 3, 0)
    ]
    assert add_posts(spark, [target, source]).isEmpty()
