"""Tests for the command-line interface."""

from datetime import date

import pytest

from tallyhouse.cli import EXIT_ROWS_FOUND, build_parser, main
from tallyhouse.jobs import JOBS
from tallyhouse.plans.seed.samples import SampleSizes
from tests.support import make_card, post, read_sorted_rows, list_table_names, user


@pytest.mark.parametrize(
    "arguments, option, value",
    [
        ("warehouse_load --start 2024-02-29", "start", date(2024, 2, 29)),
        ("warehouse_load --updatable", "updatable", True),
        ("account_statements --account-ids 4 5", "account_ids", [4, 5]),
        ("forum_seed --sizes users=9,posts=3", "sizes", SampleSizes(users=9, posts=3)),
        ("report_top_posts", "places", 10),
    ],
)
def test_job_parameters_are_exposed_as_cli_options(arguments, option, value):
    options = build_parser().parse_args([*arguments.split(), "--source", "new", "old"])
    assert options.source == ["new", "old"]
    assert getattr(options, option) == value


def test_help_lists_every_job():
    help_tokens = set(build_parser().format_help().split())
    assert set(JOBS) <= help_tokens


def test_job_writes_output_tables_and_result(spark, export, target, tmp_path, capsys):
    source = export(bank_cards=[make_card(1, "2020-01-31"), make_card(2, "2022-01-31")])
    options = f"--source {source} --target {target} --today 2021-01-01"
    assert (
        main(f"purge_expired_cards {options} --result {tmp_path}/kept.parquet".split())
        == 0
    )
    assert list_table_names(target) == {"bank_cards"}
    assert read_sorted_rows(tmp_path, "kept", "card_id", "kept_because") == [
        (2, "still_valid")
    ]
    assert "still_valid" in capsys.readouterr().out


@pytest.mark.parametrize(
    "arguments, complaint",
    [
        ("report_votes_per_day --end 2024-01-01", "before its start"),
        ("stream_hourly_votes --batches 0", "at least one batch"),
        ("approx_community_overlap --threshold 0", "above 0"),
    ],
)
def test_rejects_invalid_options(spark, empty_folder, arguments, complaint):
    with pytest.raises(ValueError, match=complaint):
        main([*arguments.split(), "--source", empty_folder])


def test_expect_empty_exits_nonzero_when_check_finds_rows(spark, export):
    check_args = "check_domains --expect-empty --show 0 --source".split()
    assert main([*check_args, export(forum_users=[user(1)])]) == 0
    assert (
        main([*check_args, export(posts=[post(1, title="x" * 256)])]) == EXIT_ROWS_FOUND
    )
