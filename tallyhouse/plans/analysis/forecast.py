"""Monthly turnover forecasts per ledger account.

A single mistyped amount can double a month's turnover, whereas posting counts are stable. Seasonality
and growth are therefore estimated from the ledger-wide posting count, and each account contributes only
its median ratio of turnover to that count over the last twelve months.
"""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    coalesce,
    col,
    count,
    explode,
    lit,
    median,
)

from tallyhouse.functions.columns import clamp
from tallyhouse.functions.money import cast_to_total, share, total
from tallyhouse.functions.times import truncate_to_month, month_sequence
from tallyhouse.plans.ledger import ACCOUNT, LEDGER_ACCOUNT, join_booked_postings
from tallyhouse.schemas import DOUBLE
from tallyhouse.sources.inputs import ANALYTIC_ACCOUNTS

GROWTH_RANGE = (0.5, 1.5)

_MONTHS_PER_YEAR = 12


def compute_monthly_turnover(postings: DataFrame, accounts: DataFrame) -> DataFrame:
    """Sum absolute amounts and count postings per ledger account and month. Months without postings are omitted."""
    account_mapping = (
        ANALYTIC_ACCOUNTS.latest(accounts).select(ACCOUNT, LEDGER_ACCOUNT).dropna()
    )
    return (
        join_booked_postings(postings, account_mapping)
        .groupBy(LEDGER_ACCOUNT, truncate_to_month("transaction_date").alias("month"))
        .agg(total(F.abs("amount")).alias("turnover"), count("*").alias("postings"))
    )


def forecast_turnover(
    monthly_turnover: DataFrame, first_month: date, months: int = 3
) -> DataFrame:
    """Forecast up to twelve ``months`` from the turnover before ``first_month``, with actuals for comparison.

    ``baseline_turnover`` is the naive benchmark: the average monthly turnover over the preceding twelve months.
    """
    if not 1 <= months <= _MONTHS_PER_YEAR:
        raise ValueError("the forecast reaches from one to twelve months ahead")

    def get_month(offset: int) -> Column:
        return add_months(truncate_to_month(lit(first_month)), offset)

    history = monthly_turnover.where(col("month") < get_month(0))
    activity = history.groupBy("month").agg(F.sum("postings").alias("activity"))
    trailing_year = (
        history.select(LEDGER_ACCOUNT)
        .distinct()
        .withColumn(
            "month",
            explode(month_sequence(get_month(-_MONTHS_PER_YEAR), get_month(-1))),
        )
        .join(history, [LEDGER_ACCOUNT, "month"], "left")
        .join(activity, "month", "left")
    )
    account_stats = trailing_year.groupBy(LEDGER_ACCOUNT).agg(
        median(share(cast_to_total("turnover"), "activity")).alias("per_posting"),
        avg("activity").alias("usual_activity"),
        (total("turnover").cast(DOUBLE) / _MONTHS_PER_YEAR).alias("baseline_turnover"),
    )

    prior_year = activity.select(
        add_months("month", _MONTHS_PER_YEAR).alias("month"),
        col("activity").alias("a_year_ago"),
    )
    year_over_year = activity.where(col("month") >= get_month(-_MONTHS_PER_YEAR)).join(
        prior_year, "month"
    )
    growth = coalesce(
        year_over_year.agg(median(share("activity", "a_year_ago"))).scalar(), lit(1.0)
    )
    expected_activity = coalesce(
        col("a_year_ago") * clamp(growth, *GROWTH_RANGE), "usual_activity"
    )
    return (
        account_stats.withColumn(
            "month", explode(month_sequence(get_month(0), get_month(months - 1)))
        )
        .join(prior_year, "month", "left")
        .join(monthly_turnover, [LEDGER_ACCOUNT, "month"], "left")
        .select(
            LEDGER_ACCOUNT,
            col("month").alias("forecast_month"),
            cast_to_total("turnover").alias("actual_turnover"),
            coalesce(col("per_posting") * expected_activity, lit(0.0)).alias(
                "forecast_turnover"
            ),
            "baseline_turnover",
        )
    )


@dataclass(frozen=True)
class ForecastErrors:
    """Absolute errors summed over all ledger accounts and months."""

    forecast: float
    baseline: float


def compute_forecast_errors(forecast: DataFrame) -> ForecastErrors:
    """Score the forecast and the baseline against the actual turnover."""
    errors = (
        F.abs(col(name) - col("actual_turnover"))
        for name in ("forecast_turnover", "baseline_turnover")
    )
    return ForecastErrors(
        *forecast.agg(*(coalesce(F.sum(error), lit(0.0)) for error in errors)).first()
    )
