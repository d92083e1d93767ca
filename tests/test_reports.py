"""Test reports against hand-calculated results on small datasets."""

from decimal import Decimal

import pytest

from tallyhouse.plans.extracts.conversions import cast_to_ledger_types
from tallyhouse.plans.history import audit
from tallyhouse.plans.lending.repayment import summarize_repayments
from tallyhouse.plans.marts import balances, turnover
from tallyhouse.plans.marts.accounts import build_chart_of_accounts
from tallyhouse.plans.quality.timeliness import find_missed_versions
from tallyhouse.plans.replica.comparison import find_mismatches
from tallyhouse.schemas import TEXT, create_local_df, build_schema
from tallyhouse.sources.inputs import (
    ANALYTIC_ACCOUNTS,
    LOAN_CLOSED,
    LOANS,
    PAYMENTS,
    POSTINGS,
    SYNTHETIC_ACCOUNTS,
)
from tests.support import (
    make_account,
    at,
    day,
    create_source_df,
    listed,
    make_loan,
    payment,
    posting,
    make_row,
)

TODAY = day("2025-04-01")


@pytest.fixture
def books(spark):
    postings = [
        posting(1, "2024-01-10", 100),
        posting(2, "2024-01-20", 30, transaction_type="fee"),
        posting(3, "2024-03-01", -20),
        posting(4, "2024-01-10", 50, account="B"),
        posting(5, "2024-01-10", 999, account="UNKNOWN"),
    ]
    accounts = [
        make_account("A", "2024-02-01", balance=70),
        make_account("B", "2024-02-01", balance=45, synthetic_account_number="20"),
        make_account("C", balance=None, owner=2),
    ]
    return create_source_df(spark, POSTINGS, *postings), create_source_df(
        spark, ANALYTIC_ACCOUNTS, *accounts
    )


def test_reconciliation_uses_postings_up_to_balance_timestamp(books):
    assert listed(balances.reconcile_balances(*books)) == [
        ("A", 70, 70, 0, "match"),
        ("B", 45, 50, -5, "differs"),
        ("C", None, 0, None, "no_balance"),
    ]


def test_rollup_distinguishes_subtotals_from_null_account_types(spark, books):
    postings_df, accounts_df = books
    asset_account = make_row(
        SYNTHETIC_ACCOUNTS, synthetic_account_number="10", account_type="asset"
    )
    chart_df = build_chart_of_accounts(
        accounts_df, create_source_df(spark, SYNTHETIC_ACCOUNTS, asset_account)
    )
    assert listed(turnover.compute_chart_rollup(postings_df, chart_df)) == [
        (0, None, None, None, 160, 4),
        (1, None, None, None, 50, 1),
        (1, "asset", None, None, 110, 3),
        (2, None, "20", None, 50, 1),
        (2, "asset", "10", None, 110, 3),
        (3, None, "20", "B", 50, 1),
        (3, "asset", "10", "A", 110, 3),
    ]


def test_top_accounts_include_reversals_and_report_share_of_total_turnover(books):
    assert listed(turnover.get_top_accounts(*books, places=1)) == [
        (1, 1, "A", 150, 0.75)
    ]


@pytest.fixture
def corrected(spark):
    return create_source_df(
        spark,
        POSTINGS,
        posting(1, "2024-01-10", 100),
        posting(1, "2024-01-10", 100),
        posting(1, "2024-01-15", 120, transaction_date="2024-01-10"),
        posting(1, "2024-02-05", 120, account="B"),
        posting(2, "2024-01-31 23:00", 7, arrived_at="2024-02-01 07:00"),
        posting(
            1,
            "2024-01-10",
            100,
            created_at=None,
            updated_at=None,
            arrived_at="2024-01-09",
        ),
    )


def test_audit_lists_changed_columns_per_version(corrected):
    assert listed(
        audit.find_amendments(corrected),
        "version_no",
        "old_amount",
        "new_amount",
        "changed_columns",
    ) == [
        (2, 100, 100, ""),
        (3, 100, 120, "amount"),
        (4, 120, 120, "analytic_account_number,transaction_date"),
    ]


def test_monthly_restatement_reflects_late_and_redated_postings(corrected):
    assert listed(audit.compute_restatements(corrected)) == [
        (day("2024-01-01"), 1, 120, 1, 7, -113),
        (day("2024-02-01"), 1, 120, 1, 120, 0),
    ]


def test_finds_versions_missed_by_watermark(corrected):
    missed = listed(
        find_missed_versions(corrected),
        "transaction_id",
        "reason",
        "overlap_seconds",
        "posting_lost",
    )
    assert missed == [(1, "no_time", None, False), (2, "late", 7 * 3600, True)]


def test_replica_mismatches_are_classified_by_expected_sync_outcome(spark):
    source_df = create_source_df(
        spark,
        PAYMENTS,
        payment(1),
        payment(2),
        payment(3, amount=11, loan_id=2),
        payment(4, "2024-01-01"),
    )
    replica_df = create_source_df(
        spark, PAYMENTS, payment(1), payment(3, loan_id=2), payment(5)
    )
    assert listed(
        find_mismatches(
            source_df,
            replica_df,
            create_source_df(spark, LOANS, make_loan(1), make_loan(2, LOAN_CLOSED)),
            TODAY,
        )
    ) == [
        (2, "missing", 10, None, "next_upsert"),
        (3, "different", 11, 10, "loan_not_open"),
        (4, "missing", 10, None, "outside_window"),
        (5, "extra", None, 10, "deleted_at_source"),
    ]


def test_repayment_summary_excludes_future_payments(spark):
    loans_df = create_source_df(
        spark,
        LOANS,
        make_loan(1, amount=100),
        make_loan(1, amount=100),
        make_loan(2, start_date="2025-03-01"),
    )
    payments_df = create_source_df(
        spark,
        PAYMENTS,
        *(
            payment(0, date)
            for date in ("2025-01-01", "2025-01-11", "2025-03-01", "2025-04-02")
        )
    )
    assert listed(
        summarize_repayments(loans_df, payments_df, TODAY).drop("status")
    ) == [
        (1, 100, 3, 30, day("2025-03-01"), 31, 49),
        (2, None, 0, 0, None, 31, None),
    ]


def test_casts_string_payment_columns_to_ledger_types(spark):
    # The second row is intentionally malformed.
    raw_rows = [
        ("1", "007", "2024-02-29", "1.005", "2024-03-10 02:30:00", None),
        ("x", "3000000000", *"?!-z"),
    ]
    raw_df = create_local_df(
        spark, raw_rows, build_schema(**dict.fromkeys(PAYMENTS.columns, TEXT))
    )
    assert listed(cast_to_ledger_types(raw_df)) == [
        (None, "3000000000", *[None] * 6),
        (
            1,
            "007",
            at("2024-02-29"),
            Decimal("1.01"),
            day("2024-03-10"),
            7,
            day("2024-02-01"),
            at("1970-01-01"),
        ),
    ]
