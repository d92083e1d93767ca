"""Load watermarks: the start time of each table's last completed load."""

from collections.abc import Collection
from datetime import datetime
from threading import Lock

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest

from tallyhouse.functions.times import EPOCH, timestamp_literal
from tallyhouse.schemas import create_local_df
from tallyhouse.sources.inputs import LOAD_WATERMARKS
from tallyhouse.sources.table import Table

# Concurrent loads in a job share one watermark table, which supports only one writer at a time.
_watermark_lock = Lock()


def get_watermark(watermarks_df: DataFrame, table_name: str) -> datetime:
    """Return a table's watermark. If it is missing or null, return the epoch so that all rows are loaded."""
    row = watermarks_df.where(col("table_name") == table_name).first()
    return (row and row["last_load_date"]) or EPOCH


def max_audit_timestamp() -> Column:
    """Return an aggregate of the latest audit timestamp as ``high_water_mark``, defaulting to the epoch."""
    max_timestamp = F.max(greatest("created_at", "updated_at"))
    return coalesce(max_timestamp, timestamp_literal(EPOCH)).alias("high_water_mark")


class WatermarkStore:
    """Stores one watermark per target table. Advance a watermark only after the load has committed."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = Table(
            spark, path, LOAD_WATERMARKS.schema, primary_key=["table_name"]
        )

    def get(self, table_name: str) -> datetime:
        """Return a table's watermark; see :func:`get_watermark`."""
        return get_watermark(self.table.read(), table_name)

    def advance(
        self, table_names: Collection[str], run_at: datetime, *, rewind: bool = False
    ) -> None:
        """Upsert the run's start time as the watermark of each given table.

        Using the start time ensures that rows changed during the load are picked up by the next one. A later
        watermark, as when rerunning an older run, is moved backward only if ``rewind`` is set.
        """
        updates_df = create_local_df(
            self.table.spark,
            [(name, run_at) for name in table_names],
            LOAD_WATERMARKS.schema,
        )
        with _watermark_lock:
            watermarks_df = self.table.read()
            if rewind:
                watermarks_df = watermarks_df.where(
                    ~col("table_name").isin(*table_names)
                )
            by_table = (
                watermarks_df.unionByName(updates_df).coalesce(1).groupBy("table_name")
            )
            self.table.replace(
                by_table.agg(F.max("last_load_date").alias("last_load_date"))
            )
