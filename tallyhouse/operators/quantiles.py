"""Exact quantiles for groups too large for a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, lit, when

from tallyhouse.operators.ordered import (
    OrderedGroups,
    group_sum,
    running_count,
    running_sum,
)


def value_distribution(
    df: DataFrame, key: Sequence[str], value_column: str, like: DataFrame | None = None
) -> DataFrame:
    """Return the ``frequency``, cumulative count (``at_or_below``) and ``group_size`` per key and distinct value.

    Spark's exact ``percentile`` holds a group's distinct values in one task's memory. This counts each value
    first, then accumulates the counts across slices. See :class:`OrderedGroups` for ``like``.
    """
    frequencies = df.groupBy(*key, value_column).agg(count("*").alias("frequency"))
    return OrderedGroups(df if like is None else like, key, [value_column]).annotate(
        frequencies,
        at_or_below=running_sum("frequency"),
        group_size=group_sum("frequency"),
    )


def percentile_of(value_column: str, percent: int) -> Column:
    """Return the nearest-rank percentile as an aggregate over the output of :func:`value_distribution`."""
    return F.min(
        when(100 * col("at_or_below") >= percent * col("group_size"), col(value_column))
    )


def compute_lower_medians(
    df: DataFrame, key: Sequence[str], value_column: str, row_id: str
) -> DataFrame:
    """Return the ``median`` and ``group_size`` per key, using the lower middle value for even-sized groups.

    This ranks the rows directly, which is cheaper than building a distribution when most values are distinct.
    ``row_id`` breaks ties, so that even a group of identical values is split across tasks.
    """
    ranked = OrderedGroups(df, key, [value_column, row_id]).annotate(
        df.select(*key, value_column, row_id),
        rank=running_count(),
        group_size=group_sum(lit(1)),
    )
    median_rows = ranked.where(col("rank") == ceil(col("group_size") / 2))
    return median_rows.select(*key, col(value_column).alias("median"), "group_size")
