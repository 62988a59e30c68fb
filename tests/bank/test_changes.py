"""Tests for the output and rerun behavior of the bank jobs."""

from datetime import date, datetime
from pathlib import Path

import pytest

from tallyhouse.model.bank import BANK
from tallyhouse.operators.deletes import DeleteRestrictedError
from tallyhouse.plans import bank
from tallyhouse.plans.bank.cards import delete_expired_cards
from tallyhouse.sources.bank import Bank
from tests.support import (
    START_TIME,
    account,
    make_card,
    make_payment,
    make_exchange_rate,
    collect_sorted_rows,
    read_sorted_rows,
)


@pytest.fixture
def three_cards(export):
    """An export with three cards: valid and assigned, expired and unassigned, expired and assigned."""
    return export(
        bank_cards=[
            make_card(1, "2031-12-31"),
            make_card(2, "2020-12-31"),
            make_card(3, "2021-12-31"),
        ],
        bank_accounts=[account(1), account(2, card_id=3)],
    )


def test_bank_load_writes_no_duplicate_keys_or_orphans(spark, odd_folder, target):
    bank.bank_load(spark, odd_folder, target)
    for table in BANK:
        keys = read_sorted_rows(target, table.name, *table.key)
        assert 0 < len(keys) == len(set(keys))
        assert Path(target, f"{table.name}.parquet", "_DESCRIPTION").read_text().strip()
        for foreign_key in table.foreign_keys:
            parent_keys = read_sorted_rows(
                target, foreign_key.parent.name, *foreign_key.parent.key
            )
            assert set(
                read_sorted_rows(target, table.name, *foreign_key.columns)
            ) <= set(parent_keys)
    reasons = set(read_sorted_rows(target, "bank_transactions_rejected", "reason"))
    assert reasons == {("missing_value",), ("bad_domain",), ("orphan",)}


def test_jobs_accept_normalized_tables(spark, export, target):
    source = export(
        bank_cards=[make_card(1)],
        bank_accounts=[
            account(2, bank_code="branch1 ", branch_name="Renamed"),
            account(1, "12.5"),
            account(3, card_id=9),
        ],
        bank_transactions=[
            make_payment(1, 2, "3", currency_code="USD"),
            make_payment(2, 3, "4"),
        ],
    )
    bank.bank_load(spark, source, target)
    assert read_sorted_rows(target, "banks", "bank_code", "branch_name") == [
        ("BRANCH1", "Head office")
    ]
    assert read_sorted_rows(target, "currencies") == [
        (1, "BGN", "lev", False),
        (2, "USD", "dollar", False),
    ]
    assert collect_sorted_rows(bank.active_cards(spark, target)) == collect_sorted_rows(
        bank.active_cards(spark, source)
    )
    assert collect_sorted_rows(
        bank.account_statements(spark, target), "sender_iban", "amount"
    ) == [("XX2", 3)]


def test_open_accounts_writes_welcome_transaction_once(
    spark, export, target, next_target
):
    new_account = account(2, "7", opened_at=START_TIME, currency_code="EUR")
    source = export(
        bank_cards=[make_card(1)],
        bank_accounts=[
            account(1, card_id=9),
            new_account,
            new_account,
            account(3, opened_at=START_TIME, card_id=9),
        ],
        bank_transactions=[make_payment(40, 1, "1")] * 2,
    )
    bank.open_accounts(spark, source, target)
    assert read_sorted_rows(
        target, "bank_accounts_rejected", "account_id", "reason"
    ) == [(3, "unknown_card")]
    assert bank.open_accounts(spark, [target, source], next_target).isEmpty()
    for output_dir in (target, next_target):
        assert read_sorted_rows(
            output_dir, "bank_accounts", "account_id", "balance"
        ) == [(1, 0), (2, 7)]
        transactions = read_sorted_rows(
            output_dir, "bank_transactions", "transaction_id", "amount", "currency_code"
        )
        assert transactions == [(40, 1, "BGN"), (41, 5, "EUR")]


def test_monthly_statements_rerun_overwrites_only_affected_month(spark, export, target):
    may, june = ({"created_on": datetime(2025, month, 9)} for month in (5, 6))
    initial_payments = [
        make_payment(1, 1, "1", **may),
        make_payment(2, 1, "2", **june),
        make_payment(3, 1, "4", **june),
    ]
    for payments in (initial_payments, [make_payment(2, 1, "2", **june)]):
        source = export(bank_accounts=[account(1)], bank_transactions=payments)
        totals_df = bank.monthly_statements(spark, source, target)
    months = read_sorted_rows(
        target, "statement_lines", "transaction_id", "statement_month"
    )
    assert months == [(1, "2025-05-01"), (2, "2025-06-01")]
    assert collect_sorted_rows(totals_df, "running_amount") == [(1,), (3,)]

    closed_account_source = export(
        bank_accounts=[account(1, state=0)], bank_transactions=payments
    )
    assert collect_sorted_rows(
        bank.monthly_statements(spark, closed_account_source, target), "total_amount"
    ) == [(1,)]


def test_delete_cards_by_id_is_atomic_per_request(spark, export, target):
    source = export(
        bank_cards=[
            make_card(1, "2020-01-31"),
            make_card(2, "2020-01-31"),
            make_card(3),
        ]
    )
    requests = [(7, 1), (7, 1), (7, 99), (7, None), (8, 2), (8, 3)]
    result_df = bank.delete_cards_by_id(spark, source, target, requests)
    outcomes = collect_sorted_rows(result_df, "card_id", "outcome")
    assert outcomes == [(1, "deleted"), (2, "still_valid"), (3, "still_valid")]
    assert read_sorted_rows(target, "bank_cards", "card_id") == [(2,), (3,)]


def test_guarded_delete_removes_only_unreferenced_rows(spark, export, target):
    payments = [make_payment(5, 1, "1")] * 2
    source = export(bank_accounts=[account(1), account(2)], bank_transactions=payments)
    result_df = bank.delete_bank_rows_guarded(
        spark, source, target, [1, 2, 3], users=["ID2 "]
    )
    assert collect_sorted_rows(result_df) == [
        ("accounts", "1", 1, False),
        ("accounts", "2", 0, True),
        ("users", "id2", 1, False),
    ]
    assert read_sorted_rows(target, "bank_delete_blockers") == [
        ("accounts", "1", "bank_transactions", "5"),
        ("users", "id2", "bank_clients", "2"),
    ]
    assert read_sorted_rows(target, "bank_accounts", "account_id") == [(1,)]
    assert read_sorted_rows(target, "bank_clients") == [(1, "id1"), (2, "id2")]


@pytest.mark.parametrize(
    "ids, today, why",
    [
        ([1, 2], date(2025, 1, 1), "not all cards have expired"),
        ([2], date(2020, 12, 31), "not all cards have expired"),
        ([2, 3], date(2025, 1, 1), "bank_accounts depend"),
    ],
)
def test_delete_raises_if_any_card_is_unexpired_or_referenced(
    spark, three_cards, ids, today, why
):
    with pytest.raises(DeleteRestrictedError, match=why):
        delete_expired_cards(
            Bank(spark, three_cards), spark.createDataFrame(zip(ids)), today
        )


def test_deletes_expired_unreferenced_card(spark, three_cards):
    remaining_df = delete_expired_cards(
        Bank(spark, three_cards), spark.range(2, 3), date(2021, 1, 1)
    )
    assert collect_sorted_rows(remaining_df, "card_id") == [(1,), (3,)]


@pytest.mark.parametrize("job", [bank.delete_cards_guarded, bank.purge_expired_cards])
def test_card_is_deletable_from_day_after_expiry(spark, three_cards, target, job):
    job(spark, three_cards, target, today=date(2020, 12, 31))
    assert read_sorted_rows(target, "bank_cards") == read_sorted_rows(
        three_cards, "bank_cards"
    )
    job(spark, three_cards, target, today=date(2021, 1, 1))
    assert read_sorted_rows(target, "bank_cards", "card_id") == [(1,), (3,)]


def test_active_cards_can_be_queried_as_a_view(spark, three_cards):
    bank.active_cards(spark, three_cards, view="cards_in_use")
    assert collect_sorted_rows(spark.sql("SELECT account_id FROM cards_in_use")) == [
        (1,),
        (2,),
    ]


def test_name_lookup_is_case_insensitive_and_safe_from_sql_injection(spark, export):
    source = export(
        bank_accounts=[account(1, first_name="Zoë ", last_name="O'Test"), account(2)]
    )
    matched_df = bank.account_info_by_name(spark, source, "ZOË", "o'test")
    assert collect_sorted_rows(matched_df, "account_id", "first_name") == [(1, "Zoë ")]
    assert bank.account_info_by_name(spark, source, "Zoe", "O'Test").isEmpty()
