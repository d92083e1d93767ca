"""Named streaming queries.

Each query replays a full table in three batches. After each batch, the stream resumes from its checkpoint,
processes the available data and stops, as a scheduled job would.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.business_calendar import RUN_TIMES
from tallyhouse.plans.history.accounts import get_account_history_table
from tallyhouse.plans.history.corrections import get_corrected_fact_table
from tallyhouse.plans.landing.loading import LandingTables
from tallyhouse.plans.replica.sync import get_replica_table
from tallyhouse.plans.warehouse.model import Warehouse
from tallyhouse.sources.inputs import (
    ANALYTIC_ACCOUNTS,
    LANDING_LINES,
    LOANS,
    ORGANIZATIONS,
    PAYMENTS,
    PAYMENTS_REPLICA,
    POSTINGS,
    Source,
)
from tallyhouse.sources.seen import get_seen_versions_table
from tallyhouse.sources.table import Table
from tallyhouse.sources.workspace import new_work_path
from tallyhouse.streaming import arrivals, loads, totals
from tallyhouse.streaming.batches import StreamRun, read_stream
from tallyhouse.streaming.replay import get_inbox_path, replay_files, replay_rows


def _replay_sources(
    spark: SparkSession,
    data_dir: str,
    sources: list[Source],
    start_query: Callable[..., StreamingQuery],
) -> None:
    """After each replayed batch, call ``start_query`` with the source streams and config, and await termination."""
    config = StreamRun(new_work_path(spark, "progress"))
    roots = [new_work_path(spark, source.name) for source in sources]
    replays = (
        replay_rows(
            source.read(spark, data_dir),
            _get_arrival_time_column(source),
            RUN_TIMES[:-1],
            root,
        )
        for source, root in zip(sources, roots)
    )
    for _ in zip(*replays):
        streams = (
            read_stream(spark, source, get_inbox_path(root))
            for source, root in zip(sources, roots)
        )
        start_query(*streams, run=config).awaitTermination()


def _get_arrival_time_column(source: Source) -> str:
    return "arrived_at" if "arrived_at" in source.columns else "created_at"


def _create_seen_versions_table(spark: SparkSession, source: Source) -> Table:
    return get_seen_versions_table(
        spark, source, new_work_path(spark, f"seen_{source.name}")
    )


def stream_staging_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream postings into a staging table and return the deduplicated versions."""
    staging = Warehouse(spark, new_work_path(spark, "warehouse")).staging(POSTINGS)
    _replay_sources(
        spark, data_dir, [POSTINGS], partial(loads.stage_versions, staging=staging)
    )
    return staging.read().drop("staged_at")


def stream_fact_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact table built from the posting and account streams."""
    fact = get_corrected_fact_table(spark, new_work_path(spark, "corrected_fact"))
    _replay_sources(
        spark,
        data_dir,
        [POSTINGS, ANALYTIC_ACCOUNTS],
        partial(loads.maintain_fact, fact=fact),
    )
    return fact.read().drop("merged_at")


def stream_monthly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return totals per account and month, aggregated incrementally from a stream of postings."""
    seen = _create_seen_versions_table(spark, POSTINGS)
    mart = totals.get_monthly_totals_table(
        spark, new_work_path(spark, "monthly_totals")
    )
    _replay_sources(
        spark,
        data_dir,
        [POSTINGS],
        partial(totals.maintain_monthly_totals, seen=seen, totals=mart),
    )
    return mart.read()


def stream_organization_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the account count and total balance per organization, aggregated from a stream of account versions."""
    seen = _create_seen_versions_table(spark, ANALYTIC_ACCOUNTS)
    mart = totals.get_organization_totals_table(
        spark, new_work_path(spark, "organization_totals")
    )
    _replay_sources(
        spark,
        data_dir,
        [ANALYTIC_ACCOUNTS],
        partial(totals.maintain_organization_totals, seen=seen, totals=mart),
    )
    return totals.organization_balances(mart, ORGANIZATIONS.read(spark, data_dir))


def stream_account_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SCD Type 2 account history built from a stream of account versions."""
    seen = _create_seen_versions_table(spark, ANALYTIC_ACCOUNTS)
    history = get_account_history_table(spark, new_work_path(spark, "account_history"))
    _replay_sources(
        spark,
        data_dir,
        [ANALYTIC_ACCOUNTS],
        partial(loads.maintain_account_history, seen=seen, history=history),
    )
    return history.read()


def stream_payments_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the replica after upserting a stream of all source payments on open loans."""
    replica = get_replica_table(spark, new_work_path(spark, "replica"))
    replica.append(PAYMENTS_REPLICA.read(spark, data_dir))
    loans = LOANS.read(spark, data_dir)
    _replay_sources(
        spark,
        data_dir,
        [PAYMENTS],
        partial(loads.maintain_replica, loans=loans, replica=replica),
    )
    return replica.read()


def stream_six_hour_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return posting volume and late-arrival metrics for each six-hour load window."""
    counted = arrivals.get_counted_versions_table(
        spark, new_work_path(spark, "counted_versions")
    )
    windows = arrivals.get_arrivals_table(spark, new_work_path(spark, "arrivals"))
    _replay_sources(
        spark,
        data_dir,
        [POSTINGS],
        partial(arrivals.monitor_arrivals, counted=counted, windows=windows),
    )
    return windows.read()


def stream_landing_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest landing files as they arrive and return the valid lines. The final run finds no new files."""
    tables = LandingTables(spark, new_work_path(spark, "landed"))
    config = StreamRun(new_work_path(spark, "progress"))
    root = new_work_path(spark, "landing")
    start_query = partial(loads.ingest_deliveries, get_inbox_path(root), tables, config)
    for _ in replay_files(LANDING_LINES.read(spark, data_dir), len(RUN_TIMES), root):
        start_query().awaitTermination()
    start_query().awaitTermination()
    return tables.rows.read()
