"""Named warehouse queries. Each replays past runs into a fresh warehouse and returns the resulting data."""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import astuple, replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, struct, when

from tallyhouse.business_calendar import RUN_TIMES, TODAY
from tallyhouse.functions.times import EPOCH, timestamp_literal
from tallyhouse.operators.rows import union_by_name
from tallyhouse.plans.extracts.queries import newest_changes
from tallyhouse.plans.warehouse import (
    dimensions,
    facts,
    marts,
    quarantine,
    staging,
    star,
)
from tallyhouse.plans.warehouse.model import (
    ACCOUNT_DIMENSION,
    LEDGER_DIMENSION,
    ORGANIZATION_DIMENSION,
    STAGING,
    TYPE_DIMENSION,
    Dimension,
    Warehouse,
)
from tallyhouse.plans.warehouse.refresh import compute_control_totals, refresh_warehouse
from tallyhouse.schemas import (
    BIGINT,
    DOUBLE,
    TEXT,
    TIMESTAMP,
    create_local_df,
    build_schema,
)
from tallyhouse.session import run_concurrently
from tallyhouse.sources import versions
from tallyhouse.sources.inputs import (
    ACCOUNTING_SOURCES,
    ANALYTIC_ACCOUNTS,
    LOAD_WATERMARKS,
    POSTINGS,
    read_sources,
)
from tallyhouse.sources.workspace import new_work_path

HISTORY_RUN_TIMES = (
    RUN_TIMES[0],
    datetime(2024, 12, 31, 12),
    datetime(2024, 12, 31, 18),
    RUN_TIMES[-1],
)
KEEP_VERSIONS_SINCE = datetime(2025, 1, 1)
BUCKETS = 9
REPORT_GROUP_COLUMNS = (
    "organization_id",
    "account_type",
    "transaction_type",
    "transaction_month",
    "organization_name",
)

_FACT_SOURCES = (POSTINGS.name, ANALYTIC_ACCOUNTS.name)
_SKIPPED_POSTING_COLUMNS = (
    "transaction_id",
    "analytic_account_number",
    "amount",
    "transaction_date",
    "transaction_type",
)

type _Runs = Iterator[tuple[str, datetime, DataFrame]]
"""Yields the load name, run start time and stored quarantine rows after each validated run."""


def _create_warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse(spark, new_work_path(spark, "warehouse"))


def _run_refreshes(
    warehouse: Warehouse,
    data_dir: str,
    source_names: Sequence[str] = tuple(staging.STAGED_SOURCES),
) -> Warehouse:
    for run_at in RUN_TIMES:
        refresh_warehouse(warehouse, data_dir, run_at, source_names)
    return warehouse


def warehouse_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and monetary total of every warehouse table after three refresh cycles."""
    return compute_control_totals(_run_refreshes(_create_warehouse(spark), data_dir))


def warehouse_run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return insert and update counts and load durations per table for each of three refresh cycles."""
    return _run_refreshes(_create_warehouse(spark), data_dir).run_reports.read()


def warehouse_star_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate postings by month, organization, ledger account type and posting type from the stored star schema."""
    return star.publish_star_report(
        _run_refreshes(_create_warehouse(spark), data_dir),
        "monthly",
        REPORT_GROUP_COLUMNS,
    ).read()


def warehouse_source_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the postings that are missing or stale in the fact table, with the layer where each one stopped."""
    warehouse = _run_refreshes(_create_warehouse(spark), data_dir, _FACT_SOURCES)
    return star.reconcile_with_source(warehouse, POSTINGS.read(spark, data_dir))


def warehouse_key_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bucket and row count of every distribution key after three refreshes of a nine-bucket warehouse."""
    warehouse = Warehouse.with_buckets(
        spark, new_work_path(spark, "warehouse"), BUCKETS
    )
    return star.compute_bucket_distribution(
        _run_refreshes(warehouse, data_dir, _FACT_SOURCES)
    )


def staging_incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staging load reports from three runs over the four accounting sources."""
    warehouse = _create_warehouse(spark)
    reports = [
        report
        for run_at in RUN_TIMES
        for report in staging.load_staging(warehouse, data_dir, run_at)
    ]
    schema = build_schema(
        run_at=TIMESTAMP,
        table_name=TEXT,
        watermark_used=TIMESTAMP,
        rows_inserted=BIGINT,
        rows_staged=BIGINT,
        seconds=DOUBLE,
        message=TEXT,
    )
    return create_local_df(
        spark, [(*astuple(report), str(report)) for report in reports], schema
    ).drop("seconds")


def staging_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged postings after removing duplicates and versions superseded before 2025."""
    table = _create_warehouse(spark).staging(POSTINGS)
    table.append(
        POSTINGS.read(spark, data_dir).withColumn("staged_at", timestamp_literal(TODAY))
    )
    staging.compact_postings(table, KEEP_VERSIONS_SINCE)
    return staging.flag_latest(table.read().drop("staged_at"), KEEP_VERSIONS_SINCE)


def watermark_advance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the watermark table after a load of the accounting sources, with each source's high-water mark."""
    watermarks = _create_warehouse(spark).watermarks(STAGING)
    watermarks.table.append(LOAD_WATERMARKS.read(spark, data_dir))
    previous_marks = watermarks.table.read().select(
        "table_name", struct("last_load_date").alias("before")
    )
    watermarks.advance(
        [source.name for source in ACCOUNTING_SOURCES], RUN_TIMES[-1], rewind=True
    )

    high_water_marks = newest_changes(spark, data_dir)
    action = (
        when(col("high_water_mark").isNull(), "kept")
        .when(col("before").isNull(), "inserted")
        .otherwise("updated")
    )
    joined = (
        watermarks.table.read()
        .join(previous_marks, "table_name", "left")
        .join(high_water_marks, "table_name", "left")
    )
    return joined.select(
        "table_name",
        "last_load_date",
        action.alias("action"),
        coalesce("before.last_load_date", timestamp_literal(EPOCH)).alias(
            "previous_mark"
        ),
        "high_water_mark",
    )


def _replay_dimension(
    spark: SparkSession, data_dir: str, dimension: Dimension, overwrite: bool
) -> DataFrame:
    warehouse = _create_warehouse(spark)
    staged = dimension.source.read(spark, data_dir)
    for run_at in RUN_TIMES:
        dimensions.load_dimension(
            warehouse, dimension, staged, run_at, overwrite=overwrite
        )
    members = warehouse.dimension(dimension).read()
    return members if overwrite else members.drop("changed_at")


def dim_synthetic_accounts_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ledger account dimension after three insert-only loads."""
    return _replay_dimension(spark, data_dir, LEDGER_DIMENSION, overwrite=False)


def dim_organizations_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the organization dimension after three insert-only loads."""
    return _replay_dimension(spark, data_dir, ORGANIZATION_DIMENSION, overwrite=False)


def dim_transaction_types_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the posting type dimension after three insert-only loads."""
    return _replay_dimension(spark, data_dir, TYPE_DIMENSION, overwrite=False)


def dim_analytic_accounts_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the account dimension after three insert-only loads."""
    return _replay_dimension(spark, data_dir, ACCOUNT_DIMENSION, overwrite=False)


def dim_accounts_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the account dimension after three upserts that preserve surrogate keys (SCD Type 1)."""
    return _replay_dimension(spark, data_dir, ACCOUNT_DIMENSION, overwrite=True)


def load_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inserted, updated and skipped (missing key) row counts for each account dimension upsert."""
    warehouse = _create_warehouse(spark)
    staged = ANALYTIC_ACCOUNTS.read(spark, data_dir)
    rows = []
    for run_at in RUN_TIMES:
        counts = dimensions.load_dimension(
            warehouse, ACCOUNT_DIMENSION, staged, run_at, overwrite=True
        )
        rows.append((run_at, counts.inserted, counts.updated, counts.skipped))
    schema = build_schema(
        run_at=TIMESTAMP, rows_inserted=BIGINT, rows_updated=BIGINT, rows_skipped=BIGINT
    )
    return create_local_df(spark, rows, schema)


def assign_surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign consecutive surrogate keys to all account numbers in accounts or postings, over three runs."""
    key_map = dimensions.get_account_key_map(_create_warehouse(spark))
    postings, accounts = read_sources(spark, data_dir, POSTINGS, ANALYTIC_ACCOUNTS)
    for run_at in RUN_TIMES:
        dimensions.assign_account_keys(key_map, postings, accounts, run_at)
    return key_map.read()


def fact_initial_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact table after an initial load of the trailing two years."""
    warehouse = _create_warehouse(spark)
    facts.load_initial_facts(
        warehouse, *read_sources(spark, data_dir, POSTINGS, ANALYTIC_ACCOUNTS), TODAY
    )
    return warehouse.fact_transactions.read().drop("loaded_at")


def fact_incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact table after three incremental loads of the postings changed since its watermark."""
    warehouse = _create_warehouse(spark)
    postings, accounts = read_sources(spark, data_dir, POSTINGS, ANALYTIC_ACCOUNTS)
    for run_at in RUN_TIMES:
        facts.load_fact_dimensions(warehouse, postings, accounts, run_at)
        facts.load_changed_facts(warehouse, postings, run_at)
    return warehouse.fact_transactions.read()


def fact_new_ids_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact table after three loads of all missing postings, including previously skipped ones."""
    warehouse = _create_warehouse(spark)
    postings, accounts = read_sources(spark, data_dir, POSTINGS, ANALYTIC_ACCOUNTS)
    for run_at in RUN_TIMES:
        facts.load_fact_dimensions(warehouse, postings, accounts, run_at)
        facts.load_missing_facts(warehouse, postings, run_at)
    return warehouse.fact_transactions.read()


def fact_skipped_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quarantined postings and their skip reasons after each run of the three fact load strategies."""
    postings, accounts = read_sources(spark, data_dir, POSTINGS, ANALYTIC_ACCOUNTS)

    def run_incremental_loads(warehouse: Warehouse) -> _Runs:
        watermark_warehouse = replace(_create_warehouse(spark), dimensions_of=warehouse)
        for run_at in RUN_TIMES:
            facts.load_fact_dimensions(warehouse, postings, accounts, run_at)
            facts.load_missing_facts(warehouse, postings, run_at)
            quarantined = quarantine.get_quarantined_postings(warehouse, run_at)
            quarantine.validate_loaded_or_quarantined(
                warehouse,
                versions.filter_visible_versions(postings, run_at),
                quarantined,
            )
            yield "new_ids", run_at, quarantined
            facts.load_changed_facts(
                watermark_warehouse, postings, run_at, validate=True
            )
            yield "incremental", run_at, quarantine.get_skipped_postings(
                watermark_warehouse, run_at
            )

    def run_initial_load(warehouse: Warehouse) -> _Runs:
        facts.load_initial_facts(warehouse, postings, accounts, TODAY, validate=True)
        yield "initial", RUN_TIMES[-1], quarantine.get_skipped_postings(
            warehouse, RUN_TIMES[-1]
        )

    def replay_loads(run_loads: Callable[[Warehouse], _Runs]) -> DataFrame:
        snapshots = []
        for load_name, run_at, quarantined in run_loads(_create_warehouse(spark)):
            run_columns = lit(load_name).alias("load_name"), timestamp_literal(
                run_at
            ).alias("run_at")
            snapshots.append(
                quarantined.select(
                    *run_columns,
                    *_SKIPPED_POSTING_COLUMNS,
                    col("skip_reason").alias("reason"),
                )
            )
        return union_by_name(snapshots)

    return union_by_name(
        run_concurrently(spark, replay_loads, [run_incremental_loads, run_initial_load])
    )


def star_key_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every posting with its current surrogate keys, or the reason it cannot be loaded."""
    warehouse = _create_warehouse(spark)
    postings, accounts = read_sources(spark, data_dir, POSTINGS, ANALYTIC_ACCOUNTS)
    facts.fill_fact_dimensions(warehouse, postings, accounts, RUN_TIMES[-1])
    resolved = facts.resolve_keys(warehouse, POSTINGS.latest(postings), postings)
    return resolved.select(
        "transaction_id", "analytic_account_key", "transaction_type_key", "skip_reason"
    )


def mart_organization_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each organization's total balance after three runs that recompute only those with changed accounts."""
    warehouse = _create_warehouse(spark)

    def upsert_dimension(load_args: tuple[Dimension, datetime]) -> None:
        dimension, run_at = load_args
        staged = dimension.source.read(spark, data_dir)
        dimensions.load_dimension(warehouse, dimension, staged, run_at, overwrite=True)

    for run_at in RUN_TIMES:
        run_concurrently(
            spark,
            upsert_dimension,
            [(ACCOUNT_DIMENSION, run_at), (ORGANIZATION_DIMENSION, run_at)],
        )
        marts.update_organization_balances(warehouse, run_at)
    return warehouse.organization_balances.read()


def mart_transactions_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return postings by load date after four runs, two of them on the same day."""
    warehouse = _create_warehouse(spark)
    postings, accounts = read_sources(spark, data_dir, POSTINGS, ANALYTIC_ACCOUNTS)
    for run_at in HISTORY_RUN_TIMES:
        facts.load_fact_dimensions(warehouse, postings, accounts, run_at)
        marts.update_transactions_history(warehouse, postings, run_at)
    return warehouse.transactions_history.read()


def mart_monthly_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total amount and posting count per account and month, updated incrementally over three runs."""
    warehouse = _create_warehouse(spark)
    postings, accounts = read_sources(spark, data_dir, POSTINGS, ANALYTIC_ACCOUNTS)
    for run_at in RUN_TIMES:
        facts.load_fact_dimensions(warehouse, postings, accounts, run_at)
        facts.load_missing_facts(warehouse, postings, run_at)
        marts.update_monthly_transactions(warehouse)
    return warehouse.monthly_transactions.read()
