"""Tests that approximate results are within their documented error bounds."""

from bisect import bisect_left, bisect_right
from decimal import Decimal
from itertools import combinations

import pytest

from tallyhouse.plans import insights
from tallyhouse.plans.insights.estimates import PERCENTILES, estimate_amount_percentiles
from tallyhouse.plans.insights.overlap import (
    find_candidate_pairs,
    find_similar_communities,
)
from tests.support import create_duckdb_connection, make_payment, collect_sorted_rows


@pytest.fixture(params=["usual", "odd"])
def folder(request, data_root, odd_folder):
    return odd_folder if request.param == "odd" else str(data_root / "sf0.1")


def test_approx_voter_counts_are_within_tolerance(spark, folder):
    exact = create_duckdb_connection(folder).sql(
        """SELECT community_id, coalesce(month, 0), count(*), count(DISTINCT v.user_id)
           FROM (SELECT *, strftime(voted_at, '%Y%m')::INT AS month FROM votes) v
           JOIN posts ON id = post_id
           WHERE month IS NOT NULL GROUP BY community_id, ROLLUP (month) ORDER BY ALL"""
    )
    estimated = collect_sorted_rows(insights.approx_monthly_voters(spark, folder))
    assert estimated == [
        (*row, pytest.approx(voter_count, rel=0.05, abs=2))
        for *row, voter_count in exact.fetchall()
    ]


def test_percentiles_are_observed_amounts_within_rank_error(spark, folder):
    groups = create_duckdb_connection(folder).sql(
        """SELECT currency_code, strftime(created_on, '%Y%m')::INT, list(amount ORDER BY amount)
           FROM (SELECT DISTINCT * FROM bank_transactions)
           WHERE COLUMNS('amount|currency_code|created_on') IS NOT NULL GROUP BY ALL"""
    )
    estimated = collect_sorted_rows(insights.approx_amount_percentiles(spark, folder))
    for (currency, month, amounts), row in zip(
        sorted(groups.fetchall()), estimated, strict=True
    ):
        count = len(amounts)
        assert row[:3] == (currency, month, count)
        for quantile, value in zip(PERCENTILES.values(), row[3:]):
            ranks = range(
                bisect_left(amounts, value) + 1, bisect_right(amounts, value) + 1
            )
            assert (
                min(abs(rank - quantile * count) for rank in ranks) <= count / 1000 + 1
            )


def test_percentiles_preserve_digits_beyond_double_precision(spark, export):
    amounts = [f"99999999999999.999{digit}" for digit in (1, 2, 3)]
    source = export(
        bank_transactions=[
            make_payment(id, 1, amount) for id, amount in enumerate(amounts)
        ]
    )
    percentiles = collect_sorted_rows(
        insights.approx_amount_percentiles(spark, source), "p50", "p99"
    )
    assert percentiles == [(Decimal(amounts[1]), Decimal(amounts[2]))]


def test_community_overlap_finds_only_pairs_with_high_jaccard_similarity(spark, folder):
    voters = create_duckdb_connection(folder).sql(
        """SELECT community_id, list(votes.user_id) FROM votes JOIN posts ON id = post_id
           WHERE community_id IN (SELECT id FROM communities) GROUP BY 1 ORDER BY 1"""
    )
    voter_sets = {
        community_id: set(user_ids) for community_id, user_ids in voters.fetchall()
    }
    exact = {
        (a, b): len(voter_sets[a] & voter_sets[b]) / len(voter_sets[a] | voter_sets[b])
        for a, b in combinations(voter_sets, 2)
    }
    estimated = {
        (a, b): s
        for a, b, s in insights.approx_community_overlap(spark, folder).collect()
    }
    assert estimated.keys() >= {
        pair for pair, similarity in exact.items() if similarity >= 0.15
    }
    assert estimated == {
        pair: pytest.approx(exact[pair], abs=0.05) for pair in estimated
    }
    assert min(exact[pair] for pair in estimated) >= 0.05


def test_finds_large_communities_at_similarity_threshold(spark):
    # Each community shares 6,000 of its 23,000 voters with the next, and one voter with all.
    voters_expr = (
        "explode(array_append(sequence(id * 17000, id * 17000 + 22999), -1)) AS user_id"
    )
    pairs_df = find_similar_communities(
        spark.range(20).selectExpr("id AS community_id", voters_expr), 0.15
    )
    assert collect_sorted_rows(pairs_df) == [
        (a, a + 1, pytest.approx(0.15, abs=0.02)) for a in range(19)
    ]


def test_percentiles_of_large_mostly_identical_amounts(spark):
    amount_expr = "CAST(if(id < 180000, 0, id - 179999) / 10000BD + 900000000000000 AS DECIMAL(19, 4))"
    amounts_df = spark.range(200_000).selectExpr(
        "'all' AS group", f"{amount_expr} AS amount"
    )
    ((_, count, *percentiles),) = estimate_amount_percentiles(
        amounts_df, ["group"]
    ).collect()
    assert count == 200_000
    assert [float(value - 9 * 10**14) for value in percentiles] == pytest.approx(
        [0, 1, 1.8], abs=0.02
    )


def test_single_voter_shared_by_all_communities_adds_no_candidate_pairs(spark):
    # Only communities 0 and 1 overlap beyond the single shared voter.
    base_voters_expr = "sequence(greatest(id, 1) * 100, greatest(id, 1) * 100 + 10)"
    voters_expr = f"explode({base_voters_expr} || array(-1L)) AS user_id"
    voters_df = spark.range(2000).selectExpr("id AS community_id", voters_expr)
    assert collect_sorted_rows(find_candidate_pairs(voters_df, 0.15)) == [(0, 1)]
