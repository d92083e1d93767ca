"""Exact column profiles and key skew statistics."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    lit,
    stddev_pop,
    try_divide,
    when,
)
from pyspark.sql.types import StructField

from tallyhouse.functions.columns import portable_hash
from tallyhouse.functions.times import format_timestamp
from tallyhouse.operators.rows import union_by_name
from tallyhouse.schemas import INT, TEXT, TIMESTAMP


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute row, null and distinct counts, min and max values, and max string length for every column.

    Each column is scanned and aggregated separately. Multiple distinct counts in one aggregation would
    duplicate every row, at full width, once per column.
    """
    return union_by_name(_profile_column(df, field) for field in df.schema)


def _profile_column(df: DataFrame, field: StructField) -> DataFrame:
    def format_value(value: Column) -> Column:
        return (
            format_timestamp(value)
            if field.dataType == TIMESTAMP
            else value.try_cast(TEXT)
        )

    length = F.length("value") if field.dataType == TEXT else lit(None).cast(INT)
    frequencies = df.groupBy(col(field.name).alias("value")).count()
    return frequencies.agg(
        lit(field.name).alias("column_name"),
        coalesce(F.sum("count"), lit(0)).alias("row_count"),
        coalesce(F.sum(when(col("value").isNull(), col("count"))), lit(0)).alias(
            "null_count"
        ),
        count("value").alias("distinct_count"),
        format_value(F.min("value")).alias("min_value"),
        format_value(F.max("value")).alias("max_value"),
        F.max(length).alias("max_length"),
    )


def measure_key_skew(
    df: DataFrame, table_name: str, column: str, num_segments: int
) -> DataFrame:
    """Measure the skew from hash partitioning on ``column`` into ``num_segments`` segments, including empty ones.

    ``skew_coefficient`` is the standard deviation of segment sizes as a percentage of the mean. ``idle_fraction``
    is the fraction of time that segments would spend waiting for the largest one to finish.
    """
    segment_id = coalesce(portable_hash(col(column).cast(TEXT)) % num_segments, lit(0))
    assignments = df.select(segment_id.alias("id"), lit(1).alias("rows"))
    all_segments = df.sparkSession.range(0, num_segments, numPartitions=1).withColumn(
        "rows", lit(0)
    )
    segment_sizes = (
        assignments.unionByName(all_segments)
        .groupBy("id")
        .agg(F.sum("rows").alias("rows"))
    )
    mean_rows, max_rows = avg("rows"), F.max("rows")
    return segment_sizes.agg(
        lit(table_name).alias("table_name"),
        lit(column).alias("column_name"),
        F.min("rows").alias("min_rows"),
        max_rows.alias("max_rows"),
        try_divide(100 * stddev_pop("rows"), mean_rows).alias("skew_coefficient"),
        try_divide(max_rows - mean_rows, max_rows).alias("idle_fraction"),
    )
