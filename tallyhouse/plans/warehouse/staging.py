"""Incremental staging loads: append changed source rows without transformation and retain every version."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tallyhouse.functions.times import timestamp_literal
from tallyhouse.operators.filters import arrived_before, changed_since, since
from tallyhouse.operators.rows import get_distinct_new_rows
from tallyhouse.plans.warehouse.model import STAGING, Warehouse
from tallyhouse.reports import RowCounts, log_outcome, timed
from tallyhouse.session import run_concurrently
from tallyhouse.sources import versions
from tallyhouse.sources.inputs import ACCOUNTING_SOURCES, POSTINGS
from tallyhouse.sources.table import Table

STAGED_SOURCES = {source.name: source for source in ACCOUNTING_SOURCES}


@dataclass(frozen=True)
class StagingReport:
    """Load metrics for one staging table in a single run."""

    run_at: datetime
    table_name: str
    watermark_used: datetime
    rows_inserted: int
    rows_staged: int
    seconds: float

    def __str__(self) -> str:
        return f"Incremental load for table {self.table_name} completed. Rows inserted: {self.rows_inserted}"


def load_staging(
    warehouse: Warehouse,
    source_dir: str,
    run_at: datetime,
    table_names: Sequence[str] = tuple(STAGED_SOURCES),
) -> list[StagingReport]:
    """Stage rows from the given source tables that changed since each table's watermark.

    Watermarks are advanced last and already staged rows are skipped, so a run interrupted at any point is safe
    to retry. A source with missing columns is rejected. Only ``arrived_at`` is optional: if the column is missing,
    it defaults to one microsecond before ``run_at``.
    """
    if unknown_tables := [name for name in table_names if name not in STAGED_SOURCES]:
        raise ValueError(
            f"cannot stage {', '.join(unknown_tables)}; the sources are {', '.join(STAGED_SOURCES)}"
        )
    watermarks = warehouse.watermarks(STAGING)

    def stage_table(table_name: str) -> StagingReport:
        source = STAGED_SOURCES[table_name]
        staging = warehouse.staging(source)
        watermark = watermarks.get(table_name)
        source_df = source.read_checked(
            warehouse.spark, source_dir, optional=["arrived_at"]
        )
        inserted, seconds = timed(
            lambda: staging.append(
                _get_unstaged_rows(source_df, staging, watermark, run_at)
            )
        )
        report = StagingReport(
            run_at, table_name, watermark, inserted, staging.row_count, seconds
        )
        return log_outcome(f"{staging.path}, {seconds:.1f} s", report)

    reports = run_concurrently(warehouse.spark, stage_table, table_names)
    watermarks.advance(table_names, run_at)
    return reports


def _get_unstaged_rows(
    source_df: DataFrame, staging: Table, watermark: datetime, run_at: datetime
) -> DataFrame:
    audit_columns = {"staged_at": timestamp_literal(run_at)}
    if "arrived_at" in source_df.columns:
        source_df = versions.filter_visible_versions(source_df, run_at)
    else:
        audit_columns["arrived_at"] = timestamp_literal(run_at - datetime.resolution)
    # Any staged copy of a changed row matches the same watermark filter, so a full scan of staging is unnecessary.
    staged_df = versions.changes(staging, watermark, datetime.max).select(
        *source_df.columns
    )
    return get_distinct_new_rows(
        source_df.where(changed_since(watermark)), staged_df
    ).withColumns(audit_columns)


def compact_postings(staging: Table, keep_since: datetime) -> RowCounts:
    """Deduplicate staged postings and drop superseded versions that arrived before ``keep_since``."""
    staged_df = staging.read()
    row_count = staging.row_count
    first_staged_at = F.min("staged_at").alias("staged_at")
    recent_df = (
        staged_df.where(since("arrived_at", keep_since))
        .groupBy(*POSTINGS.columns)
        .agg(first_staged_at)
    )
    latest_before_cutoff_df = POSTINGS.latest(staged_df).where(
        arrived_before(keep_since)
    )
    retained_count = staging.replace(recent_df.unionByName(latest_before_cutoff_df))
    return log_outcome(staging.path, RowCounts(deleted=row_count - retained_count))


def flag_latest(compacted_df: DataFrame, keep_since: datetime) -> DataFrame:
    """Add ``is_latest`` to compacted postings. Only rows that arrived since ``keep_since`` can be superseded."""
    is_recent = since("arrived_at", keep_since)
    version_key = [POSTINGS.key, "arrived_at"]
    latest_df = (
        POSTINGS.latest(compacted_df)
        .where(is_recent)
        .select(*version_key, lit(True).alias("is_latest"))
    )
    recent_df = (
        compacted_df.where(is_recent)
        .join(latest_df, version_key, "left")
        .fillna({"is_latest": False})
    )
    return (
        compacted_df.where(~is_recent)
        .withColumn("is_latest", lit(True))
        .unionByName(recent_df)
    )
