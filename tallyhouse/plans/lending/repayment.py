"""Repayment progress and realized return per loan.

Payments are pre-aggregated by loan and day. Even the highest-volume loan then has at most one row
per calendar day, so per-loan windows and arrays stay small.
"""

import math
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    coalesce,
    col,
    collect_list,
    count,
    datediff,
    exp,
    greatest,
    lag,
    lit,
    log,
    sequence,
    sort_array,
    struct,
    transform,
    when,
)

from tallyhouse.schemas import DOUBLE, EXACT_AMOUNT
from tallyhouse.sources.inputs import LOAN_CLOSED, LOANS

FACTOR_RANGE = (0.01, 100.0)

_DAYS_PER_YEAR = 365
_MAX_ITERATIONS = 50
_TOLERANCE = 1e-12


def _aggregate_daily_payments(payments: DataFrame) -> DataFrame:
    grouped = payments.groupBy(LOANS.key, "payment_date")
    return grouped.agg(count("*").alias("payments"), F.sum("amount").alias("paid"))


def summarize_repayments(
    loans: DataFrame, payments: DataFrame, as_of_date: date
) -> DataFrame:
    """Compute each loan's total paid, idle days and longest gap between payments up to ``as_of_date``."""
    daily = _aggregate_daily_payments(
        payments.where(col("amount").isNotNull() & (col("payment_date") <= as_of_date))
    )
    previous_date = lag("payment_date").over(
        Window.partitionBy(LOANS.key).orderBy("payment_date")
    )
    gap_days = coalesce(
        datediff("payment_date", previous_date), when(col("payments") > 1, 0)
    )
    payment_stats = (
        daily.withColumn("gap", gap_days)
        .groupBy(LOANS.key)
        .agg(
            F.sum("payments").alias("payments"),
            F.sum("paid").alias("paid"),
            F.max("payment_date").alias("last_payment_date"),
            F.max("gap").alias("longest_gap_days"),
        )
    )
    return (
        LOANS.latest(loans)
        .join(payment_stats, LOANS.key, "left")
        .select(
            LOANS.key,
            "status",
            col("amount").alias("principal"),
            coalesce("payments", lit(0)).alias("payment_count"),
            coalesce("paid", lit(0).cast(EXACT_AMOUNT)).alias("paid_total"),
            "last_payment_date",
            datediff(
                lit(as_of_date), coalesce("last_payment_date", "start_date")
            ).alias("idle_days"),
            "longest_gap_days",
        )
    )


def compute_effective_rates(loans: DataFrame, payments: DataFrame) -> DataFrame:
    """Compute the annual growth factor (1 + IRR) that discounts each closed loan's payments to its principal.

    The factor is null if the loan has no payments, or if it lies outside ``FACTOR_RANGE``.
    """
    started_loans = LOANS.latest(loans).dropna(subset="start_date")
    closed_loans = started_loans.where(
        (col("status") == LOAN_CLOSED) & (col("amount") > 0)
    )
    payment_history = (
        _aggregate_daily_payments(payments.where(col("amount") > 0))
        .groupBy(LOANS.key)
        .agg(
            sort_array(collect_list(struct("payment_date", "payments", "paid"))).alias(
                "days"
            )
        )
    )
    cash_flows = transform(
        F.filter("days", lambda day: day["payment_date"] > col("start_date")),
        lambda day: struct(
            day["payments"].alias("payments"),
            (datediff(day["payment_date"], "start_date") / _DAYS_PER_YEAR).alias("age"),
            (day["paid"].cast(DOUBLE) / col("amount").cast(DOUBLE)).alias("share"),
        ),
    )
    flows = col("flows")
    payment_count = aggregate(
        flows, lit(0).cast("long"), lambda acc, flow: acc + flow["payments"]
    )
    return (
        closed_loans.join(payment_history, LOANS.key, "left")
        .withColumn("flows", cash_flows)
        .select(
            LOANS.key,
            coalesce(payment_count, lit(0)).alias("payment_count"),
            _solve_annual_factor(flows).alias("annual_factor"),
        )
    )


def _solve_annual_factor(flows: Column) -> Column:
    """Solve for the continuous rate by Newton's method on the log present value, and return ``exp(rate)``.

    The log present value is convex and decreasing in the rate, so iterations that start below the root
    converge to it without overshooting.
    """
    min_rate, max_rate = (lit(math.log(bound)) for bound in FACTOR_RANGE)

    def present_value(rate: Column, age_weighted: bool = False) -> Column:
        return aggregate(
            flows,
            lit(0.0),
            lambda acc, flow: acc
            + flow["share"]
            * exp(-rate * flow["age"])
            * (flow["age"] if age_weighted else 1),
        )

    def newton_step(state: Column, _: Column) -> Column:
        rate = state["rate"]
        next_rate = rate + log(present_value(rate)) * present_value(
            rate
        ) / present_value(rate, age_weighted=True)
        has_converged = F.abs(rate - state["previous"]) < _TOLERANCE
        return when(has_converged, state).otherwise(
            struct(next_rate.alias("rate"), rate.alias("previous"))
        )

    # No single payment's present value can exceed the principal, which gives a lower bound on the root and
    # keeps every exponential finite.
    initial_rate = greatest(
        min_rate,
        array_max(transform(flows, lambda flow: log(flow["share"]) / flow["age"])),
    )
    initial_state = struct(initial_rate.alias("rate"), lit(math.inf).alias("previous"))
    final_state = aggregate(
        sequence(lit(1), lit(_MAX_ITERATIONS)), initial_state, newton_step
    )
    has_root = (present_value(min_rate) >= 1 - _TOLERANCE) & (
        present_value(max_rate) <= 1 + _TOLERANCE
    )
    return when(has_root, exp(final_state["rate"]))
