"""Time-based filter predicates for loads.

Lower bounds are inclusive and null timestamps never match. Bounds are literals to allow predicate pushdown.
"""

from collections.abc import Iterable
from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import col

from tallyhouse.functions.columns import any_of
from tallyhouse.functions.times import add_years, timestamp_literal

CHANGE_TIMESTAMP_COLUMNS = ("created_at", "updated_at")
LOOKBACK_DAYS = 14


def since(column: str, start_time: date | datetime) -> Column:
    """Match rows where ``column`` is at or after ``start_time``."""
    return col(column) >= timestamp_literal(start_time)


def any_since(columns: Iterable[str], start_time: date | datetime) -> Column:
    """Match rows where any of ``columns`` is at or after ``start_time``."""
    return any_of(since(column, start_time) for column in columns)


def arrived_before(run_at: datetime) -> Column:
    """Match row versions that arrived before ``run_at`` and are therefore visible to that run."""
    return col("arrived_at") < timestamp_literal(run_at)


def changed_since(watermark: date | datetime) -> Column:
    """Match rows created or updated at or after the watermark."""
    return any_since(CHANGE_TIMESTAMP_COLUMNS, watermark)


def within_lookback(today: date, days: int = LOOKBACK_DAYS) -> Column:
    """Match payments dated or updated no earlier than ``days`` days before ``today``, with no upper bound."""
    start_date = today - timedelta(days=days)
    return (col("payment_date") >= start_date) | since("updated_at", start_date)


def within_trailing_years(today: date, years: int) -> Column:
    """Match postings dated at or after midnight ``years`` calendar years before ``today``."""
    return col("transaction_date") >= add_years(timestamp_literal(today), -years)
