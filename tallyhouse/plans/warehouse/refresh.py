"""End-to-end warehouse refresh, intended to run four times a day."""

from collections.abc import Callable, Mapping, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from tallyhouse.operators.rows import union_by_name
from tallyhouse.plans.warehouse.dimensions import load_dimension
from tallyhouse.plans.warehouse.facts import load_missing_facts
from tallyhouse.plans.warehouse.marts import (
    update_organization_balances,
    update_transactions_history,
)
from tallyhouse.plans.warehouse.model import CORE, DIMENSIONS, MART, STAGING, Warehouse
from tallyhouse.plans.warehouse.staging import STAGED_SOURCES, load_staging
from tallyhouse.reports import RowCounts, timed
from tallyhouse.schemas import MONEY_TOTAL, create_local_df
from tallyhouse.session import run_concurrently
from tallyhouse.sources.inputs import (
    ACCOUNTING_SOURCES,
    ANALYTIC_ACCOUNTS,
    ORGANIZATIONS,
    POSTINGS,
)
from tallyhouse.sources.merge import get_total_rows_updated
from tallyhouse.sources.table import Table

type TableName = tuple[str, str]
type RunReport = dict[TableName, RowCounts]

_RUN_OPENED_KEY = "opened"
_MONEY_COLUMNS = ("amount", "balance", "total_balance")


def refresh_warehouse(
    warehouse: Warehouse,
    sources: str,
    run_at: datetime,
    table_names: Sequence[str] = tuple(STAGED_SOURCES),
) -> RunReport:
    """Load changes to the given source tables as of ``run_at`` into the staging, dimension, fact and mart tables.

    Each table tracks its own progress and commits atomically, so an interrupted run can be resumed by rerunning it.
    Returns the counts of rows changed by this call, keyed by layer and table. A completed run is recorded once in
    ``run_reports``, with row counts across all attempts and durations from the last attempt.
    """
    reports = warehouse.run_reports
    is_unreported = reports.awaits(run_at)
    if is_unreported and reports.notes.get(_RUN_OPENED_KEY) != run_at.isoformat():
        baseline = {
            "/".join(name): _get_table_counts(table)
            for name, table in get_refreshed_tables(warehouse).items()
        }
        reports.note({_RUN_OPENED_KEY: run_at.isoformat(), **baseline})
    results = _load_layers(warehouse, sources, run_at, table_names)
    if is_unreported:
        _record_run(
            warehouse, run_at, {name: seconds for name, (_, seconds) in results.items()}
        )
    return {name: counts for name, (counts, _) in results.items()}


def _load_layers(
    warehouse: Warehouse, sources: str, run_at: datetime, table_names: Sequence[str]
) -> dict[TableName, tuple[RowCounts, float]]:
    staging_loads = load_staging(warehouse, sources, run_at, table_names)
    results = {
        (STAGING, load.table_name): (
            RowCounts(inserted=load.rows_inserted),
            load.seconds,
        )
        for load in staging_loads
    }
    postings = warehouse.staging(POSTINGS)
    upsert_dimension = partial(load_dimension, warehouse, run_at=run_at, overwrite=True)
    dimension_loads = {
        (CORE, dimension.name): partial(
            upsert_dimension, dimension, warehouse.staging(dimension.source)
        )
        for dimension in DIMENSIONS
        if dimension.source.name in table_names
    }
    # Load the history after the fact table because both resolve keys against the same dimensions; see resolve_keys.
    posting_loads, balance_loads = {}, {}
    if POSTINGS.name in table_names:
        posting_loads[CORE, "fact_transactions"] = partial(
            load_missing_facts, warehouse, postings, run_at
        )
        posting_loads[MART, "transactions_history"] = partial(
            update_transactions_history, warehouse, postings, run_at
        )
    if ANALYTIC_ACCOUNTS.name in table_names and ORGANIZATIONS.name in table_names:
        balance_loads[MART, "organization_balances"] = partial(
            update_organization_balances, warehouse, run_at
        )
    results.update(
        zip(
            dimension_loads,
            run_concurrently(warehouse.spark, timed, dimension_loads.values()),
        )
    )
    for group_results in run_concurrently(
        warehouse.spark, _run_sequentially, [posting_loads, balance_loads]
    ):
        results.update(group_results)
    return results


def _run_sequentially(
    loads: Mapping[TableName, Callable[[], RowCounts]],
) -> dict[TableName, tuple[RowCounts, float]]:
    return {name: timed(load) for name, load in loads.items()}


def _get_table_counts(table: Table) -> tuple[int, int]:
    return table.row_count, get_total_rows_updated(table)


def _record_run(
    warehouse: Warehouse, run_at: datetime, seconds: dict[TableName, float]
) -> None:
    """Append one report row per table, counting all changes committed since the run's first attempt started."""
    reports = warehouse.run_reports
    tables = get_refreshed_tables(warehouse)
    rows = []
    baseline = reports.notes
    for name, duration in seconds.items():
        (rows_before, updated_before), (row_count, updated) = baseline[
            "/".join(name)
        ], _get_table_counts(tables[name])
        rows.append(
            (
                run_at,
                *name,
                row_count - rows_before,
                updated - updated_before,
                row_count,
                duration,
            )
        )
    reports.append(
        create_local_df(warehouse.spark, rows, reports.schema).coalesce(1),
        reports.run_note(run_at),
    )


def get_refreshed_tables(warehouse: Warehouse) -> dict[TableName, Table]:
    """Return the tables loaded by a refresh, keyed by layer and name."""
    return {
        **{
            (STAGING, source.name): warehouse.staging(source)
            for source in ACCOUNTING_SOURCES
        },
        **{
            (CORE, dimension.name): warehouse.dimension(dimension)
            for dimension in DIMENSIONS
        },
        (CORE, "fact_transactions"): warehouse.fact_transactions,
        (MART, "organization_balances"): warehouse.organization_balances,
        (MART, "transactions_history"): warehouse.transactions_history,
    }


def compute_control_totals(warehouse: Warehouse) -> DataFrame:
    """Return each refreshed table's row count and monetary total for reconciliation across layers."""
    return union_by_name(
        _compute_control_total(layer, name, table)
        for (layer, name), table in get_refreshed_tables(warehouse).items()
    )


def _compute_control_total(layer: str, name: str, table: Table) -> DataFrame:
    total_expr = next(
        (F.sum(column) for column in _MONEY_COLUMNS if column in table.schema.names),
        lit(None),
    )
    return table.read().agg(
        lit(layer).alias("layer"),
        lit(name).alias("table_name"),
        count("*").alias("row_count"),
        total_expr.cast(MONEY_TOTAL).alias("total"),
    )
