"""Bounded writes and storage statistics for tables partitioned by month."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tallyhouse.functions.columns import holds
from tallyhouse.functions.money import share
from tallyhouse.reports import RowCounts, log_outcome
from tallyhouse.schemas import BIGINT, DATE, TEXT, create_local_df, build_schema
from tallyhouse.session import cached
from tallyhouse.sources.partitioning import MONTH_PARTITION_COLUMN
from tallyhouse.sources.table import Table


def write_within_bounds(
    table: Table, rejects: Table, df: DataFrame, start: date, end: date
) -> RowCounts:
    """Overwrite ``table`` with the rows dated in ``[start, end)``, and ``rejects`` with all other rows."""
    date_col = col(table.by_month_of)
    in_bounds = holds((date_col >= start) & (date_col < end))
    with cached(df):
        inserted = table.replace(df.where(in_bounds))
        skipped = rejects.replace(df.where(~in_bounds))
    return log_outcome(table.path, RowCounts(inserted=inserted, skipped=skipped))


def compute_partition_stats(table: Table) -> DataFrame:
    """Compute row count, row share, file count and bytes per monthly partition without reading data columns."""
    partition_stats = (
        _count_rows_per_file(table)
        .groupBy(MONTH_PARTITION_COLUMN)
        .agg(
            F.sum("count").alias("row_count"),
            count("*").alias("file_count"),
            F.sum("file_size").alias("stored_bytes"),
        )
    )
    row_share = share(
        "row_count", partition_stats.agg(F.sum("row_count")).scalar()
    ).alias("row_share")
    return partition_stats.select(
        MONTH_PARTITION_COLUMN, "row_count", row_share, "file_count", "stored_bytes"
    )


def _count_rows_per_file(table: Table) -> DataFrame:
    if table.is_empty:
        return create_local_df(
            table.spark,
            [],
            build_schema(
                **{MONTH_PARTITION_COLUMN: DATE},
                file_path=TEXT,
                file_size=BIGINT,
                count=BIGINT
            ),
        )
    return (
        table.read(with_partition=True)
        .groupBy(MONTH_PARTITION_COLUMN, "_metadata.file_path", "_metadata.file_size")
        .count()
    )
