"""Row selection, deduplication, unions and schema alignment."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, desc_nulls_last, lit
from pyspark.sql.types import StructType


def get_top_n_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[Column], n: int
) -> DataFrame:
    """Return the first ``n`` rows per key, with their 1-based row number in ``place``.

    Spark applies the limit within each input partition before the shuffle, so a hot key shuffles at
    most ``n`` rows per partition.
    """
    row_number = F.row_number().over(Window.partitionBy(*key).orderBy(*order_by))
    return df.withColumn("place", row_number).where(col("place") <= n)


def get_latest_rows(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row per key, ranked by ``order_by`` descending with nulls last."""
    return get_top_n_per_key(
        df, key, [desc_nulls_last(name) for name in order_by], 1
    ).drop("place")


def limit_deterministically(df: DataFrame, n: int) -> DataFrame:
    """Return the first ``n`` rows, sorting by all columns with nulls last to make the result deterministic."""
    return df.orderBy(*(asc_nulls_last(name) for name in df.columns)).limit(n)


def get_distinct_new_rows(df: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the distinct rows of ``df`` that are not in ``existing``, using null-safe equality.

    A single aggregation replaces an anti join and a distinct, and deduplicates map-side before the shuffle.
    """
    flagged = df.withColumn("_known", lit(False)).unionByName(
        existing.withColumn("_known", lit(True))
    )
    grouped = flagged.groupBy(*df.columns).agg(F.max("_known").alias("_known"))
    return grouped.where(~col("_known")).drop("_known")


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames, matching columns by name."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def align_to_schema(
    df: DataFrame, schema: StructType, defaults: Mapping[str, Column]
) -> DataFrame:
    """Align a batch to the target schema, like an ``INSERT`` with a column list.

    Missing columns get their default, or null if they have none. Explicit nulls are preserved, and
    columns that are not in the schema raise ``ValueError``.
    """
    if extra_columns := [name for name in df.columns if name not in schema.names]:
        raise ValueError(f"the target has no column named {', '.join(extra_columns)}")
    missing_columns = {
        name: defaults.get(name, lit(None))
        for name in schema.names
        if name not in df.columns
    }
    return df.select(
        "*", *(value.alias(name) for name, value in missing_columns.items())
    ).to(schema)
