"""Tests for data mart parameters, using datasets small enough to verify by hand."""

import pytest

from tallyhouse.plans.marts import balances, turnover
from tallyhouse.plans.marts.accounts import build_chart_of_accounts
from tallyhouse.sources.inputs import ANALYTIC_ACCOUNTS, POSTINGS, SYNTHETIC_ACCOUNTS
from tests.support import make_account, day, create_source_df, listed, posting


@pytest.fixture
def books(spark):
    postings_df = create_source_df(
        spark,
        POSTINGS,
        posting(1, "2023-12-31", 100),
        posting(2, "2024-02-28", 30, transaction_type="Fee"),
        posting(3, "2024-03-01", -10, transaction_type="fee"),
        posting(4, "2024-03-02", 5, transaction_type="refund"),
        posting(5, "2024-02-28", 999, account="UNKNOWN"),
    )
    return postings_df, create_source_df(
        spark, ANALYTIC_ACCOUNTS, make_account("A"), make_account("IDLE")
    )


def test_daily_balances_include_prior_postings_and_forward_fill_inactive_days(books):
    daily_df = balances.daily_balances(*books, day("2024-02-28"), day("2024-03-01"))
    assert [row[2:] for row in listed(daily_df)] == [
        (-30, 70),
        (0, 70),
        (10, 80),
        (0, 0),
        (0, 0),
        (0, 0),
    ]


def test_daily_balances_reject_reversed_date_range(books):
    with pytest.raises(ValueError, match="ends before"):
        balances.daily_balances(*books, day("2024-03-01"), day("2024-02-01"))


def test_turnover_uses_custom_period_and_outflow_types(books):
    yearly_df = turnover.account_turnover(
        *books, period="year", outflow_types=["refund"]
    )
    assert listed(yearly_df) == [
        ("A", day("2023-01-01"), 100, 0, 100, 1),
        ("A", day("2024-01-01"), 20, 5, 15, 3),
    ]


def test_trial_balance_fills_inactive_months(books):
    balance_rows = listed(
        balances.trial_balance(*books),
        "period_start",
        "opening_balance",
        "closing_balance",
    )
    assert [row[1:] for row in balance_rows] == [
        (0, 100),
        (100, 100),
        (100, 70),
        (70, 85),
    ]


def test_yearly_totals_group_by_any_account_attribute(spark, books):
    postings_df, accounts_df = books
    chart_df = build_chart_of_accounts(
        accounts_df, create_source_df(spark, SYNTHETIC_ACCOUNTS)
    )
    totals_df = turnover.compute_yearly_totals(
        postings_df, chart_df, ["synthetic_account_number"]
    )
    assert listed(totals_df) == [("10", 2023, 100, 1, 1), ("10", 2024, 25, 3, 1)]
