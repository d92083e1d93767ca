"""Monitor posting volume and late arrivals per load window."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, make_dt_interval, when
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.functions.money import total
from tallyhouse.functions.times import truncate_to_load_window
from tallyhouse.plans.ledger import POSTING_ID
from tallyhouse.schemas import BIGINT, MONEY_TOTAL, TIMESTAMP, build_schema
from tallyhouse.sources.merge import merge_totals
from tallyhouse.sources.table import Table
from tallyhouse.streaming.batches import MicroBatch, StreamRun

LATE_AFTER_HOURS = 24


def get_arrivals_table(spark: SparkSession, path: str) -> Table:
    """Return the metrics table, with one row per load window that has arrivals, including the open window."""
    schema = build_schema(
        window_start=TIMESTAMP,
        delivered_rows=BIGINT,
        version_count=BIGINT,
        total_amount=MONEY_TOTAL,
        late_versions=BIGINT,
    )
    return Table(spark, path, schema)


def get_counted_versions_table(spark: SparkSession, path: str) -> Table:
    """Return the state table of versions already counted, used to deduplicate across micro-batches."""
    schema = build_schema(transaction_id=BIGINT, arrived_at=TIMESTAMP)
    return Table(
        spark, path, schema, by_month_of="arrived_at", searched_times=["arrived_at"]
    )


def monitor_arrivals(
    postings: DataFrame, counted: Table, windows: Table, run: StreamRun
) -> StreamingQuery:
    """Start a stream that merges each micro-batch into the per-window metrics.

    Deduplicating in the state store with a watermark would drop rows whenever a file backlog is split
    into out-of-order batches, and would shuffle all duplicates of a row to one task.
    """

    def process_batch(batch: MicroBatch) -> None:
        if batch.is_due(windows):
            metrics_df = compute_window_metrics(
                batch.rows, batch.contemporaries_in(counted)
            )
            merge_totals(windows, metrics_df, ["window_start"], batch.notes)
        batch.append_to(counted, batch.rows)

    return run.start(
        postings.select(*counted.schema.names, "amount", "transaction_date"),
        process_batch,
    )


def compute_window_metrics(batch_df: DataFrame, counted: DataFrame) -> DataFrame:
    """Compute per-window deltas. Row counts include duplicates; other metrics cover versions not in ``counted``."""
    version_key = [POSTING_ID, "arrived_at"]
    is_late = col("arrived_at") - col("transaction_date") > make_dt_interval(
        hours=lit(LATE_AFTER_HOURS)
    )
    incoming_df = batch_df.select(
        *version_key, lit(1).alias("copies"), "amount", is_late.alias("is_late")
    )
    versions_df = (
        incoming_df.unionByName(counted.select(*version_key), allowMissingColumns=True)
        .groupBy(*version_key)
        .agg(
            count("copies").alias("copies"),
            (count("copies") == count("*")).alias("is_new"),
            F.max("amount").alias("amount"),
            F.max("is_late").alias("is_late"),
        )
    )
    is_new = col("is_new")
    return versions_df.groupBy(
        truncate_to_load_window("arrived_at").alias("window_start")
    ).agg(
        F.sum("copies").alias("delivered_rows"),
        count_if(is_new).alias("version_count"),
        total(when(is_new, col("amount"))).alias("total_amount"),
        count_if(is_new & col("is_late")).alias("late_versions"),
    )
