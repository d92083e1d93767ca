"""Analyze late-arriving postings and their effect on load windows and watermarks."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, coalesce, col, count, floor, greatest, lit, when

from tallyhouse.functions.columns import holds
from tallyhouse.functions.times import (
    LOAD_INTERVAL_HOURS,
    truncate_to_date,
    truncate_to_load_window,
    truncate_to_month,
    add_years,
    seconds_between,
)
from tallyhouse.operators.joins import Salting, lookup_join
from tallyhouse.operators.quantiles import percentile_of, value_distribution
from tallyhouse.plans.ledger import POSTING_ID
from tallyhouse.schemas import BIGINT
from tallyhouse.sources.inputs import POSTINGS

_SECONDS_PER_DAY = 86_400


def summarize_first_window(postings: DataFrame, years: int = 2) -> DataFrame:
    """Return the date range and count of postings within ``years`` of the earliest one."""
    dates = POSTINGS.latest(postings).select("transaction_date")
    window_end = dates.agg(add_years(F.min("transaction_date"), years)).scalar()
    return dates.where(col("transaction_date") <= window_end).agg(
        truncate_to_date(F.min("transaction_date")).alias("first_date"),
        truncate_to_date(F.max("transaction_date")).alias("last_date"),
        count("*").alias("posting_count"),
    )


def find_missed_versions(
    postings: DataFrame, load_interval_hours: int = LOAD_INTERVAL_HOURS
) -> DataFrame:
    """Find versions that incremental loads miss because their change time is null or behind the watermark.

    ``overlap_seconds`` is the lookback that would have been needed to load the version. ``posting_lost`` is
    true if no version of the posting is ever loaded.
    """
    watermark = truncate_to_load_window("arrived_at", load_interval_hours)
    changed_at = greatest("created_at", "updated_at")
    versions = postings.select(
        POSTING_ID,
        "arrived_at",
        watermark.alias("watermark"),
        changed_at.alias("changed_at"),
    )
    is_loaded = holds(col("changed_at") >= col("watermark"))
    loaded_ids = (
        versions.where(is_loaded)
        .select(POSTING_ID)
        .distinct()
        .withColumn("taken", lit(True))
    )
    missed = versions.where(~is_loaded)
    return lookup_join(
        missed.distinct(), loaded_ids, POSTING_ID, salting=Salting(missed, "arrived_at")
    ).select(
        POSTING_ID,
        "arrived_at",
        "watermark",
        when(col("changed_at").isNull(), "no_time").otherwise("late").alias("reason"),
        ceil(seconds_between("changed_at", "watermark"))
        .cast(BIGINT)
        .alias("overlap_seconds"),
        col("taken").isNull().alias("posting_lost"),
    )


def profile_delays(postings: DataFrame, lookback_days: int = 14) -> DataFrame:
    """Compute exact monthly percentiles of the delay between a posting's transaction date and its last update."""

    def compute_delays(df: DataFrame) -> DataFrame:
        delay = floor(
            seconds_between("transaction_date", coalesce("updated_at", "created_at"))
        )
        month = truncate_to_month("transaction_date")
        return df.select(
            month.alias("transaction_month"), delay.cast(BIGINT).alias("delay")
        ).dropna()

    distribution = value_distribution(
        compute_delays(POSTINGS.latest(postings)),
        ["transaction_month"],
        "delay",
        like=compute_delays(postings),
    )
    exceeds_lookback = col("delay") > lookback_days * _SECONDS_PER_DAY
    return distribution.groupBy("transaction_month").agg(
        F.sum("frequency").alias("posting_count"),
        percentile_of("delay", 50).alias("median_seconds"),
        percentile_of("delay", 99).alias("p99_seconds"),
        F.max("delay").alias("max_seconds"),
        F.sum(when(exceeds_lookback, col("frequency")).otherwise(0)).alias(
            f"over_{lookback_days}_days"
        ),
    )
