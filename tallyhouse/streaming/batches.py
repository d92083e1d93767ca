"""File stream sources and exactly-once micro-batch writes to tables."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.functions.times import timestamp_literal
from tallyhouse.sources.files import FILE_AGE_OPTIONS
from tallyhouse.sources.inputs import Source
from tallyhouse.sources.table import Notes, Table


def read_stream(
    spark: SparkSession,
    source: Source,
    path: str,
    max_bytes_per_batch: int = 64 * 2**30,
) -> DataFrame:
    """Stream the Parquet files under ``path``, regardless of file age, using the source's declared schema."""
    reader = spark.readStream.schema(source.schema).options(
        maxBytesPerTrigger=max_bytes_per_batch, **FILE_AGE_OPTIONS
    )
    return reader.parquet(path, recursiveFileLookup=True)


@dataclass(frozen=True)
class MicroBatch:
    """A micro-batch with helpers for idempotent writes.

    Spark reprocesses a batch that was interrupted before it was checkpointed. Each table commits the batch ID
    atomically with the rows, so a retry skips the tables that were already written.
    """

    rows: DataFrame
    stream_id: str
    number: int

    @property
    def notes(self) -> Notes:
        """The metadata that must be committed with any rows written from this batch."""
        return {self.stream_id: self.number}

    def is_due(self, table: Table) -> bool:
        """Return whether this batch has yet to be committed to ``table``."""
        return table.notes.get(self.stream_id, -1) < self.number

    def contemporaries_in(self, table: Table) -> DataFrame:
        """Return the rows of ``table`` within this batch's ``arrived_at`` range.

        A redelivered row keeps its ``arrived_at``, so duplicates can only be in this range and other files are skipped.
        """
        start_time, end_time = self.rows.agg(
            F.min("arrived_at"), F.max("arrived_at")
        ).first()
        if start_time is None:
            return table.read().limit(0)
        return table.read_since(start_time, "arrived_at").where(
            col("arrived_at") <= timestamp_literal(end_time)
        )

    def append_to(self, table: Table, df: DataFrame) -> int:
        """Append ``df`` unless this batch has already been committed to ``table``."""
        return table.append(df, self.notes) if self.is_due(table) else 0


@dataclass(frozen=True)
class StreamRun:
    """The checkpoint location and trigger of a streaming query."""

    checkpoint: str
    every: str | None = None
    """A processing-time interval such as ``"5 minutes"``. By default, the query processes available data and stops."""

    def start(
        self, stream_df: DataFrame, process_batch: Callable[[MicroBatch], object]
    ) -> StreamingQuery:
        """Run ``process_batch`` on each micro-batch. Spark does not prune batch columns, so select them beforehand."""

        def on_batch(batch_df: DataFrame, batch_id: int) -> None:
            query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
                "sql.streaming.queryId"
            )
            process_batch(
                MicroBatch(batch_df, f"stream:{query_id or self.checkpoint}", batch_id)
            )

        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        writer = stream_df.writeStream.foreachBatch(on_batch).trigger(**trigger)
        return writer.start(checkpointLocation=self.checkpoint)
