"""Tests that the SQL functions return the same results as the corresponding jobs."""

from decimal import Decimal

import pytest

from tallyhouse.plans import bank, forum
from tallyhouse.sql_functions import register_bank, register_forum
from tests.support import collect_sorted_rows


@pytest.fixture(scope="module")
def session(spark, odd_folder):
    session = spark.newSession()
    register_forum(session, odd_folder)
    register_bank(session, odd_folder)
    return session


@pytest.mark.parametrize(
    "job, sql",
    [
        (forum.post_count_per_user, "SELECT id, post_count(id) FROM forum_users"),
        (forum.avg_post_score, "SELECT id, avg_post_score(id) FROM communities"),
        (bank.active_cards, "SELECT * FROM active_cards"),
        (
            bank.account_info_by_name,
            "SELECT * FROM account_info('VELMIRA', 'dostravek ')",
        ),
    ],
)
def test_sql_function_matches_job_output(session, odd_folder, job, sql):
    assert collect_sorted_rows(session.sql(sql)) == collect_sorted_rows(
        job(session, odd_folder)
    )


def test_convert_amount_converts_each_row(session, odd_folder):
    arguments = "amount, currency_code, date(created_on)"
    converted_df = session.table("bank_transactions").selectExpr(
        "transaction_id",
        f"convert_amount({arguments})",
        f"convert_amount({arguments}, 1)",
    )
    expected_df = bank.convert_amounts(session, odd_folder).drop("rate_found")
    assert collect_sorted_rows(converted_df) == collect_sorted_rows(expected_df)
    assert collect_sorted_rows(session.sql("SELECT convert_amount(100, 'XTS')")) == [
        (Decimal(0),)
    ]


@pytest.mark.parametrize(
    "job, function",
    [
        (bank.account_statements, "account_statement"),
        (bank.account_statements_bgn, "account_statement_bgn"),
    ],
)
def test_account_statement_table_function_matches_job_output(
    session, odd_folder, job, function
):
    account_id = session.table("account_statements").first().account_id
    statement_df = session.sql(f"SELECT * FROM {function}({account_id})")
    assert collect_sorted_rows(statement_df) == collect_sorted_rows(
        job(session, odd_folder, [account_id])
    )
