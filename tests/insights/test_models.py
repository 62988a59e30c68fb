"""Learned models beat their baselines on held-out rows, and never look at those."""

from datetime import datetime
from itertools import product

import numpy as np
import pytest

from tallyhouse.parallel import run_in_parallel
from tallyhouse.plans import insights
from tests.support import (
    account,
    at,
    create_duckdb_connection,
    make_payment,
    make_exchange_rate,
    read_export,
    collect_sorted_rows,
)


@pytest.fixture(params=["sf0.01", "sf0.1"])
def either_size(request, data_root):
    return str(data_root / request.param)


def make_sql_runner(result, folder):
    """Return a function that runs SQL over an export and a job's ``result``."""
    connection = create_duckdb_connection(folder)
    connection.register("result", result.toArrow())
    return lambda sql: connection.sql(sql).fetchall()


CANDIDATES_SQL = """
    WITH followed AS (
        SELECT *, coalesce(since < '2025-11-01', true) AS early FROM subscriptions
        WHERE community_id IN (SELECT id FROM communities)
    ),
    offers AS (
        SELECT id AS community_id, count(user_id) AS followers
        FROM communities LEFT JOIN followed ON early AND community_id = id
        WHERE is_private IS NOT TRUE GROUP BY id
    ),
    candidates AS (
        FROM (FROM (SELECT DISTINCT user_id FROM followed WHERE early), offers)
        ANTI JOIN (FROM followed WHERE early) USING (user_id, community_id)
    ),
    popular AS (
        SELECT *, row_number() OVER (
            PARTITION BY user_id ORDER BY followers DESC, community_id
        ) AS place
        FROM candidates QUALIFY place <= 5
    )
"""


def test_recommendations_beat_the_most_popular_communities(spark, data_root):
    usual = str(data_root / "sf0.1")
    query = make_sql_runner(insights.recommend_communities(spark, usual), usual)
    hits = "(SELECT count(*) FROM followed JOIN {} USING (user_id, community_id))"
    both = f"{CANDIDATES_SQL} SELECT {hits.format('result')}, {hits.format('popular')}"
    [(learned, baseline)] = query(both)
    assert learned >= 1.5 * baseline


def test_every_subscriber_gets_candidates_in_order(spark, odd_folder):
    result = insights.recommend_communities(spark, odd_folder)
    query = make_sql_runner(result, odd_folder)
    places = query(f"{CANDIDATES_SQL} SELECT user_id, place FROM popular ORDER BY ALL")
    assert collect_sorted_rows(result, "user_id", "place") == places
    strays = "FROM result ANTI JOIN candidates USING (user_id, community_id)"
    assert query(f"{CANDIDATES_SQL} {strays}") == []
    by_affinity = query("FROM result ORDER BY user_id, affinity DESC, community_id")
    assert by_affinity == collect_sorted_rows(result)


def test_flair_suggestions_beat_the_commonest_flair(spark, either_size):
    query = make_sql_runner(insights.suggest_flairs(spark, either_size), either_size)
    [(learned, baseline)] = query(
        """WITH labelled AS (
               SELECT p.* FROM posts p
               JOIN flairs f ON f.id = p.flair_id AND f.community_id = p.community_id
           ),
           commonest AS (
               SELECT DISTINCT ON (f.community_id) f.community_id, f.id AS guess FROM flairs f
               LEFT JOIN labelled p ON p.flair_id = f.id AND created_at < '2025-10-01'
               GROUP BY ALL ORDER BY count(p.id) DESC, guess
           )
           SELECT avg((suggested_flair_id = flair_id)::INT), avg((guess = flair_id)::INT)
           FROM labelled JOIN result ON post_id = id JOIN commonest USING (community_id)"""
    )
    assert learned >= baseline + 0.1


def test_every_other_post_gets_a_flair_of_its_own_community(spark, odd_folder):
    query = make_sql_runner(insights.suggest_flairs(spark, odd_folder), odd_folder)
    suggested = """SELECT post_id, community_id FROM result JOIN flairs ON id = suggested_flair_id
                   WHERE confidence BETWEEN 0 AND 1 ORDER BY ALL"""
    assert query(suggested) == query(
        """SELECT p.id, community_id FROM posts p JOIN flairs f USING (community_id) GROUP BY ALL
           HAVING bool_or(f.id = flair_id AND created_at < '2025-10-01') IS NOT TRUE ORDER BY ALL"""
    )


def test_vote_predictions_discriminate_and_are_calibrated(spark, either_size):
    votes = insights.predict_vote_direction(spark, either_size).toArrow().to_pandas()
    up = votes.value == 1
    area = (votes.up_probability.rank()[up].mean() - (up.sum() + 1) / 2) / (~up).sum()
    assert area >= 0.6
    assert votes.up_probability.mean() == pytest.approx(up.mean(), abs=0.05)


def test_every_later_vote_is_predicted(spark, odd_folder):
    query = make_sql_runner(
        insights.predict_vote_direction(spark, odd_folder), odd_folder
    )
    predicted = "SELECT * EXCLUDE up_probability FROM result WHERE up_probability BETWEEN 0 AND 1"
    assert sorted(query(predicted)) == query(
        """SELECT user_id, post_id, value FROM votes SEMI JOIN posts ON id = post_id
           WHERE seq IS NULL AND value IN (-1, 1) AND voted_at >= '2025-11-01' ORDER BY ALL"""
    )


def test_held_out_rows_do_not_affect_the_results(spark, odd_folder, export):
    def late(time):
        return time is not None and time >= datetime(2025, 11, 1)

    tables = read_export(odd_folder)
    tables["subscriptions"] = [
        row for row in tables["subscriptions"] if not late(row["since"])
    ]
    for row in tables["votes"]:
        if late(row["voted_at"]) and row["value"]:
            row["value"] *= -1
    for row in tables["posts"]:
        row.update(score=0, title=row["title"] and row["title"].upper())
        if late(row["created_at"]):
            row["flair_id"] = None
    altered = export(**tables)

    jobs = (
        insights.recommend_communities,
        insights.suggest_flairs,
        insights.predict_vote_direction,
    )
    runs = product(jobs, (odd_folder, altered))
    results = run_in_parallel(
        spark,
        runs,
        lambda run: collect_sorted_rows(run[0](spark, run[1]).drop("value")),
    )
    for job in jobs:
        before = [
            (*row[:-1], pytest.approx(row[-1])) for row in results[job, odd_folder]
        ]
        assert results[job, altered] == before, job.__name__


def test_segments_explain_most_of_the_variance(spark, either_size):
    accounts = insights.segment_accounts(spark, either_size).toArrow().to_pandas()
    points = np.log1p(accounts[["payments", "payees", "idle_days"]])
    points = (points - points.mean()) / points.std(ddof=0)
    residuals = points - points.groupby(accounts.segment).transform("mean")
    assert set(accounts.segment) == set(range(5))
    assert (residuals**2).to_numpy().mean() <= 0.3


def test_accounts_with_equal_habits_share_a_segment(spark, odd_folder):
    query = make_sql_runner(insights.segment_accounts(spark, odd_folder), odd_folder)
    assert query("SELECT * EXCLUDE segment FROM result ORDER BY ALL") == query(
        """SELECT account_id, count(DISTINCT transaction_id),
                  count(DISTINCT lower(rtrim(receiver_iban))),
                  greatest(DATE '2025-12-31' - max(created_on)::DATE, 0)
           FROM bank_transactions SEMI JOIN bank_accounts USING (account_id)
           WHERE state = 1 AND created_on IS NOT NULL GROUP BY 1 ORDER BY 1"""
    )
    labels = "SELECT count(DISTINCT segment) FROM result GROUP BY payments, payees, idle_days"
    assert set(query(labels)) == {(1,)}


def test_planted_oddities_rank_first_and_name_their_reason(spark, export):
    usual = [
        make_payment(
            id,
            id % 2,
            f"{10 ** (id % 2 * 4) * (20 + id % 7)}",
            receiver_iban=f"SHOP{id % 6}",
        )
        for id in range(200)
    ]
    planted = {
        "amount": usual[0] | {"amount": usual[1]["amount"]},
        "sign": usual[0] | {"amount": -usual[0]["amount"]},
        "currency": usual[0] | {"currency_code": "USD"},
        "time": usual[0] | {"created_on": at(13 * 60)},
        "receiver": usual[0] | {"receiver_iban": "STRANGER"},
    }
    strange = [
        row | {"transaction_id": id} for id, row in enumerate(planted.values(), 200)
    ]
    source = export(
        bank_accounts=[account(0), account(1, state=2)],
        bank_transactions=usual + strange * 30,
        exchange_rates=[make_exchange_rate("USD", "01.01.2025", 1.1, 0.9)],
    )
    scored = insights.unusual_transactions(spark, source).toArrow().to_pandas()
    first = scored.nlargest(len(planted), "unusualness").sort_values("transaction_id")
    assert list(zip(first.transaction_id, first.main_reason)) == list(
        enumerate(planted, 200)
    )
    assert (scored.account_active == (scored.account_id == 0)).all()


def test_outsize_payments_are_not_drowned_by_new_receivers(spark, data_root):
    usual = str(data_root / "sf0.1")
    [(typical_rank,)] = make_sql_runner(
        insights.unusual_transactions(spark, usual), usual
    )(
        """SELECT median(rank) FROM (
               SELECT percent_rank() OVER (ORDER BY unusualness) AS rank FROM result
               WINDOW own AS (PARTITION BY account_id)
               QUALIFY count(*) OVER own >= 5 AND amount_bgn > 50 * median(amount_bgn) OVER own
           )"""
    )
    assert typical_rank > 0.98


def test_every_transaction_gets_one_finite_score(spark, odd_folder):
    query = make_sql_runner(
        insights.unusual_transactions(spark, odd_folder), odd_folder
    )
    scored = query(
        "SELECT transaction_id FROM result WHERE isfinite(unusualness) ORDER BY 1"
    )
    assert scored == query(
        "SELECT DISTINCT transaction_id FROM bank_transactions ORDER BY 1"
    )
