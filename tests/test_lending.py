from datetime import timedelta

import pandas as pd
import pytest
from pyspark.sql.functions import col

from tallyhouse.plans.lending import overdue_risk, queries
from tallyhouse.plans.lending.repayment import compute_effective_rates
from tallyhouse.sources.inputs import (
    LOAN_CLOSED,
    LOAN_OVERDUE,
    LOANS,
    PAYMENTS,
    read_sources,
)
from tests.support import day, create_source_df, listed, make_loan, payment

START_DATE = day("2021-01-01")


def solve_factor_by_bisection(principal, cash_flows):
    def compute_npv(factor):
        return sum(amount * factor**-years for years, amount in cash_flows) - principal

    low, high = 0.01, 100.0
    if not cash_flows or compute_npv(low) < 0 or compute_npv(high) > 0:
        return None
    for _ in range(80):
        middle = (low + high) / 2
        low, high = (middle, high) if compute_npv(middle) > 0 else (low, middle)
    return pytest.approx(low, rel=1e-9)


def assert_rates_match_bisection(loans, payments):
    valid_payments = [
        row
        for row in payments.collect()
        if row.payment_date and row.amount and row.amount > 0
    ]
    expected = []
    for row in sorted(LOANS.latest(loans).collect()):
        if (
            row.status == LOAN_CLOSED
            and row.start_date
            and row.amount
            and row.amount > 0
        ):
            loan_payments = [
                p
                for p in valid_payments
                if p.loan_id == row.loan_id and p.payment_date > row.start_date
            ]
            cash_flows = [
                ((p.payment_date - row.start_date).days / 365, float(p.amount))
                for p in loan_payments
            ]
            expected.append(
                (
                    row.loan_id,
                    len(loan_payments),
                    solve_factor_by_bisection(float(row.amount), cash_flows),
                )
            )
    assert listed(compute_effective_rates(loans, payments)) == expected


def test_effective_rates_match_bisection_for_sample_loans(spark, data_root):
    assert_rates_match_bisection(
        *read_sources(spark, f"{data_root}/sf0.01", LOANS, PAYMENTS)
    )


def test_effective_rates_match_bisection_for_extreme_schedules(spark):
    schedules = [
        [],
        [(365, 110)],
        [(1, 100)],
        [(1, 200)],
        [(30, 1)],
        [(0, 500), (-5, 500), (10, -3), (10, None), (365, 60), (365, 60)],
        [(1, 99), (36_500, 10**12)],
        [(1, "0.000001"), (20_000, "0.000000001")],
        [(days, "0.1") for days in range(1, 1500)],
    ]
    loans = [
        make_loan(loan_id, LOAN_CLOSED, amount=100, start_date=START_DATE)
        for loan_id in range(len(schedules))
    ]
    payments = [
        payment(0, START_DATE + timedelta(days), amount, loan_id)
        for loan_id, schedule in enumerate(schedules)
        for days, amount in schedule
    ]
    assert_rates_match_bisection(
        create_source_df(spark, LOANS, *loans),
        create_source_df(spark, PAYMENTS, *payments),
    )


def compute_roc_auc(scores, labels):
    positives = labels.sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * (~labels).sum()
    )


def test_risk_model_outperforms_product_baseline_on_holdout(spark, data_root):
    data_dir = f"{data_root}/sf0.1"
    loans = (
        LOANS.latest(LOANS.read(spark, data_dir))
        .dropna(subset="start_date")
        .toArrow()
        .to_pandas()
    )
    train = loans[loans.start_date < queries.TRAINING_CUTOFF]
    train_labels = train.status == LOAN_OVERDUE
    scored = pd.merge(
        queries.loan_overdue_risk(spark, data_dir).toArrow().to_pandas(), loans
    )
    assert len(scored) == len(loans) - len(train)
    assert scored.risk.between(0, 1).all()
    mature = scored[scored.start_date < queries.MATURITY_CUTOFF]
    baseline_risk = mature.product_id.map(
        train_labels.groupby(train.product_id).mean()
    ).fillna(train_labels.mean())
    assert (
        compute_roc_auc(mature.risk, mature.is_overdue)
        > compute_roc_auc(baseline_risk, mature.is_overdue) + 0.05
    )


def test_features_do_not_leak_status_or_future_payments(spark):
    loans_df = create_source_df(
        spark,
        LOANS,
        *(
            make_loan(n, s, amount=100, start_date=START_DATE)
            for n, s in [(1, None), (2, LOAN_OVERDUE)]
        ),
    )
    payments = [
        payment(1, "2021-02-01"),
        payment(2, "2021-02-01", loan_id=2),
        payment(3, "2021-05-02", loan_id=2),
    ]
    features_df = overdue_risk.build_loan_features(
        loans_df, create_source_df(spark, PAYMENTS, *payments)
    )
    assert features_df.drop("loan_id", "is_overdue").distinct().count() == 1
    assert listed(features_df.where(col("is_overdue")), "loan_id") == [(2,)]
