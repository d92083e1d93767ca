"""Approximate statistics from mergeable sketches. Only sketches are shuffled, so they are cheap to run on each load."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    count_if,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    map_from_arrays,
    percentile_approx,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from tallyhouse.functions.times import truncate_to_date
from tallyhouse.plans.ledger import ACCOUNT
from tallyhouse.schemas import TEXT, create_local_df, build_schema
from tallyhouse.sources.inputs import POSTINGS

# 2**14 HyperLogLog registers give a standard error of 0.8%.
_SKETCH_BITS = 14
_SKETCH_MERGE_BUCKETS = 256
# The relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 5000


def _distinct_sketch(column: str) -> Column:
    """Build an HLL sketch. Values are hashed first because the sketch supports few types and ignores empty strings."""
    return hll_sketch_agg(when(col(column).isNotNull(), xxhash64(column)), _SKETCH_BITS)


def distinct_estimates(df: DataFrame, table_name: str) -> DataFrame:
    """Compute exact row and null counts and an approximate distinct count for every column in one scan.

    Partial sketches are merged in two stages so that no single task has to merge them all.
    """
    column_stats = (
        struct(
            lit(name).alias("column_name"),
            count("*").alias("rows"),
            count_if(col(name).isNull()).alias("nulls"),
            _distinct_sketch(name).alias("sketch"),
        )
        for name in df.columns
    )
    bucketed = df.withColumn("_lane", pmod(spark_partition_id(), _SKETCH_MERGE_BUCKETS))
    partials = (
        bucketed.groupBy("_lane")
        .agg(array(*column_stats).alias("columns"))
        .select(inline("columns"))
    )
    all_columns = create_local_df(
        df.sparkSession,
        [(name,) for name in df.columns],
        build_schema(column_name=TEXT),
    )
    merged = (
        partials.unionByName(all_columns, allowMissingColumns=True)
        .groupBy(lit(table_name).alias("table_name"), "column_name")
        .agg(
            F.sum("rows").alias("row_count"),
            F.sum("nulls").alias("null_count"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("distinct_estimate"),
        )
    )
    return merged.fillna(0)


def estimate_amount_quantiles(
    postings: DataFrame, percentiles: Sequence[int] = (1, 25, 50, 75, 95, 99)
) -> DataFrame:
    """Estimate percentiles of the latest amounts per posting type. Estimates are observed values, not interpolated."""
    estimates = percentile_approx(
        "amount", [percent / 100 for percent in percentiles], _QUANTILE_ACCURACY
    )
    by_type = (
        POSTINGS.latest(postings)
        .groupBy("transaction_type")
        .agg(
            count("*").alias("posting_count"),
            map_from_arrays(lit(list(percentiles)), estimates).alias("at"),
        )
    )
    exploded = by_type.select("*", explode("at").alias("percentile", "amount_estimate"))
    return exploded.select(
        "transaction_type", "percentile", "posting_count", "amount_estimate"
    )


def find_frequent_values(
    df: DataFrame, table_name: str, column: str, min_support: float = 0.004
) -> DataFrame:
    """Return values that make up at least ``min_support`` of a column's non-null rows, with their row counts.

    A fixed-size frequent-items sketch finds candidates with no false negatives. A second scan counts only
    those candidates, so the long tail of rare values is never shuffled.
    """
    values = df.select(col(column).alias("value")).dropna()
    candidates = values.freqItems(["value"], min_support / 2).select(
        explode("value_freqItems").alias("value")
    )
    counts = (
        values.join(broadcast(candidates), "value", "left_semi")
        .groupBy("value")
        .count()
    )
    return counts.where(
        col("count") >= min_support * values.agg(count("*")).scalar()
    ).select(
        lit(table_name).alias("table_name"),
        lit(column).alias("column_name"),
        col("value").cast(TEXT).alias("key_value"),
        col("count").alias("row_estimate"),
    )


def estimate_active_accounts(postings: DataFrame, window_days: int = 30) -> DataFrame:
    """Estimate daily and trailing ``window_days`` active accounts for each day with postings.

    Each day is sketched once. Rolling windows merge the daily sketches instead of reaggregating the rows.
    """
    daily_sketches = (
        POSTINGS.latest(postings)
        .dropna(subset=[ACCOUNT, "transaction_date"])
        .groupBy(truncate_to_date("transaction_date").alias("day"))
        .agg(count("*").alias("postings"), _distinct_sketch(ACCOUNT).alias("accounts"))
    )
    is_activity_date = col("day") == col("activity_date")
    return (
        daily_sketches.withColumn(
            "activity_date", explode(sequence("day", date_add("day", window_days - 1)))
        )
        .groupBy("activity_date")
        .agg(
            F.max(when(is_activity_date, col("postings"))).alias("posting_count"),
            F.max(when(is_activity_date, hll_sketch_estimate("accounts"))).alias(
                "accounts_day"
            ),
            hll_sketch_estimate(hll_union_agg("accounts")).alias(
                f"accounts_{window_days}_days"
            ),
        )
        .dropna(subset="posting_count")
    )
