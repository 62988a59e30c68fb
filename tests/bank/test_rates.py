"""Tests for exchange rate loading and currency conversion."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from tallyhouse.jobs import JOBS
from tallyhouse.parallel import run_in_parallel
from tallyhouse.plans import bank
from tallyhouse.plans.bank.conversion import BUY, SELL
from tests.support import account, make_payment, make_exchange_rate, collect_sorted_rows

QUOTE_DATE = date(2024, 9, 2)
GBP_RATE = make_exchange_rate("GBP", "02.09.2024", 2.32234, 0.4306)


def test_statements_push_down_account_id_filter(spark, export):
    gbp_fields = {"currency_code": "GBP", "created_on": datetime(2024, 9, 2)}
    source = export(
        bank_accounts=[account(1), account(2), account(3, state=2)],
        bank_transactions=[
            make_payment(id, id, "100", **gbp_fields) for id in (1, 2, 3)
        ],
        exchange_rates=[GBP_RATE],
    )
    statements_df = bank.account_statements(spark, source, account_ids=[2, 3])
    assert collect_sorted_rows(statements_df, "sender_iban", "amount") == [("XX2", 100)]
    assert (
        "In(account_id, [2,3])"
        in statements_df._jdf.queryExecution().executedPlan().toString()
    )
    assert bank.account_statements(spark, source, account_ids=[]).isEmpty()

    for action, expected_amount in ((BUY, "43.06"), (SELL, "232.234")):
        converted_df = bank.account_statements_bgn(spark, source, [1], action)
        assert collect_sorted_rows(converted_df, "amount") == [
            (Decimal(expected_amount),)
        ]


def test_unused_oversized_rate_does_not_affect_results(spark, export):
    tables = {
        "bank_accounts": [account(1, "5", currency_code="GBP")],
        "bank_transactions": [
            make_payment(
                1, 1, "8", currency_code="GBP", created_on=datetime(2024, 9, 2)
            )
        ],
    }
    baseline_source = export(**tables, exchange_rates=[GBP_RATE])
    oversized_source = export(
        **tables,
        exchange_rates=[GBP_RATE, make_exchange_rate("XTS", "02.09.2024", 1e300, 1e11)]
    )
    job_names = """convert_amounts account_statements_bgn settle_transfers convert_amounts_asof
        client_holdings branch_assets account_ledger unusual_transactions stream_daily_turnover"""
    cases = [
        (name, source)
        for name in job_names.split()
        for source in (baseline_source, oversized_source)
    ]
    results = run_in_parallel(
        spark, cases, lambda case: collect_sorted_rows(JOBS[case[0]](spark, case[1]))
    )
    assert all(
        results[name, oversized_source] == results[name, baseline_source]
        for name in job_names.split()
    )


def test_oversized_rate_converts_exactly_unless_result_overflows(spark, export):
    amounts = ["0.0003", "-0.0001", "0", "10000"]
    source = export(
        bank_transactions=[
            make_payment(id, 1, amounts[id], currency_code="XTS") for id in range(4)
        ],
        exchange_rates=[make_exchange_rate("XTS", "20.12.2025", 123456789012.5, 1e300)],
    )
    assert collect_sorted_rows(bank.convert_amounts(spark, source)) == [
        (0, True, Decimal("37037036.7038"), None),
        (1, True, Decimal("-12345678.9013"), None),
        (2, True, 0, 0),
        (3, True, None, None),
    ]
