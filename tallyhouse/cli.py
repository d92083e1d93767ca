"""Command-line interface with one subcommand per schedulable job.

Each command is a function that takes a Spark session followed by its options, which become the subcommand's flags.
"""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime
from pathlib import Path
from typing import get_args, get_origin

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.catalog import get_all_queries
from tallyhouse.operators.filters import LOOKBACK_DAYS
from tallyhouse.plans.history import accounts, corrections
from tallyhouse.plans.landing import generated, loading
from tallyhouse.plans.replica import remote, sync
from tallyhouse.plans.warehouse import facts, marts, staging, star
from tallyhouse.plans.warehouse.model import Warehouse
from tallyhouse.plans.warehouse.refresh import refresh_warehouse, get_refreshed_tables
from tallyhouse.reports import logger, log_outcome
from tallyhouse.session import build_session
from tallyhouse.sources.inputs import (
    ANALYTIC_ACCOUNTS,
    LOANS,
    PAYMENTS,
    POSTINGS,
    Source,
)
from tallyhouse.sources.jdbc import Database
from tallyhouse.sources.table import Table
from tallyhouse.streaming.batches import StreamRun
from tallyhouse.streaming.loads import ingest_deliveries


def _read(spark: SparkSession, source_dir: str, *sources: Source) -> list[DataFrame]:
    """Read source tables, failing on missing columns instead of silently reading them as nulls."""
    return [source.read_checked(spark, source_dir) for source in sources]


def create_warehouse(spark: SparkSession, warehouse: str, buckets: int) -> None:
    """Create a warehouse with its large tables bucketed by key. Without this step, tables are not bucketed."""
    Warehouse.with_buckets(spark, warehouse, buckets)


def refresh(
    spark: SparkSession, sources: str, warehouse: str, run_at: datetime
) -> None:
    """Run one complete refresh cycle: staging, dimensions, fact table and marts."""
    refresh_warehouse(Warehouse(spark, warehouse), sources, run_at)


def stage(
    spark: SparkSession,
    sources: str,
    warehouse: str,
    run_at: datetime,
    tables: list[str],
) -> None:
    """Append changed rows from the given source tables to staging."""
    staging.load_staging(Warehouse(spark, warehouse), sources, run_at, tables)


def compact_staging(spark: SparkSession, warehouse: str, keep_since: datetime) -> None:
    """Drop duplicate rows and old superseded versions from the staged postings."""
    staging.compact_postings(Warehouse(spark, warehouse).staging(POSTINGS), keep_since)


def compact_files(spark: SparkSession, warehouse: str, max_loads: int = 30) -> None:
    """Compact staging, core and mart partitions that appends have fragmented across many directories."""
    target = Warehouse(spark, warehouse)
    extra_tables = (
        target.skipped_postings,
        target.monthly_transactions,
        target.run_reports,
    )
    for table in (*get_refreshed_tables(target).values(), *extra_tables):
        log_outcome(table.path, f"{table.compact(max_loads)} rows rewritten")


def initial_facts(
    spark: SparkSession, sources: str, warehouse: str, today: date, years: int = 2
) -> None:
    """Overwrite the fact table with source postings from the last YEARS years."""
    ledger_dfs = _read(spark, sources, POSTINGS, ANALYTIC_ACCOUNTS)
    facts.load_initial_facts(Warehouse(spark, warehouse), *ledger_dfs, today, years)


def changed_facts(
    spark: SparkSession, sources: str, warehouse: str, run_at: datetime
) -> None:
    """Append source postings changed since the fact table's watermark, bypassing staging."""
    target = Warehouse(spark, warehouse)
    postings, account_versions = _read(spark, sources, POSTINGS, ANALYTIC_ACCOUNTS)
    facts.load_fact_dimensions(target, postings, account_versions, run_at)
    facts.load_changed_facts(target, postings, run_at)


def monthly_mart(spark: SparkSession, warehouse: str) -> None:
    """Update the monthly totals per account from the fact table."""
    marts.update_monthly_transactions(Warehouse(spark, warehouse))


def star_report(spark: SparkSession, warehouse: str, name: str, by: list[str]) -> None:
    """Aggregate the fact table by dimension attributes and write the result to the mart reports/NAME."""
    table = star.publish_star_report(Warehouse(spark, warehouse), name, by)
    log_outcome(table.path, f"{table.row_count} rows")


def audit_warehouse(
    spark: SparkSession, sources: str, warehouse: str, output: str
) -> None:
    """Write postings that are missing or stale in the fact table, with the cause, to a new directory."""
    star.reconcile_with_source(
        Warehouse(spark, warehouse), *_read(spark, sources, POSTINGS)
    ).write.parquet(output)


def account_history(
    spark: SparkSession, sources: str, history: str, run_at: datetime
) -> None:
    """Merge new account versions into the account history table (SCD Type 2)."""
    table = accounts.get_account_history_table(spark, history)
    accounts.load_account_history(
        table, *_read(spark, sources, ANALYTIC_ACCOUNTS), run_at
    )


def merge_corrections(
    spark: SparkSession, sources: str, fact: str, run_at: datetime
) -> None:
    """Merge posting corrections into the corrected fact table."""
    ledger_dfs = _read(spark, sources, POSTINGS, ANALYTIC_ACCOUNTS)
    corrections.load_corrections(
        corrections.get_corrected_fact_table(spark, fact), *ledger_dfs, run_at
    )


def reload_months(
    spark: SparkSession, sources: str, fact: str, run_at: datetime, months: list[date]
) -> None:
    """Fully reload the given months of the corrected fact table."""
    ledger_dfs = _read(spark, sources, POSTINGS, ANALYTIC_ACCOUNTS)
    corrections.reload_months(
        corrections.get_corrected_fact_table(spark, fact), *ledger_dfs, months, run_at
    )


def upsert_replica(
    spark: SparkSession,
    sources: str,
    replica: str,
    log: str,
    today: date,
    days: int = LOOKBACK_DAYS,
) -> None:
    """Upsert recent payments on open loans into the replica."""
    tables = sync.get_replica_table(spark, replica), sync.get_change_log_table(
        spark, log
    )
    sync.rolling_upsert(*tables, *_read(spark, sources, PAYMENTS, LOANS), today, days)


def pull_replica(
    spark: SparkSession,
    database: str,
    sources: str,
    replica: str,
    log: str,
    today: date,
    days: int = LOOKBACK_DAYS,
) -> None:
    """Like upsert-replica, but read payments from the source database over JDBC."""
    recent_payments = remote.recent_payments(
        _connect(spark, database), PAYMENTS.name, today, days
    )
    tables = sync.get_replica_table(spark, replica), sync.get_change_log_table(
        spark, log
    )
    sync.rolling_upsert(
        *tables, recent_payments, *_read(spark, sources, LOANS), today, days
    )


def copy_payments(
    spark: SparkSession, database: str, query: str, view: str, root: str
) -> None:
    """Copy payments from the source database into a bucketed table exposed through a catalog view."""
    remote.copy_payments(_connect(spark, database), query, view, root)


def copy_loans(spark: SparkSession, database: str, query: str, root: str) -> None:
    """Copy loans from the source database and derive the working table from them."""
    tables = (
        Table(spark, f"{root}/{name}", LOANS.schema)
        for name in ("loans", "working_loans")
    )
    remote.copy_loans(_connect(spark, database), query, *tables)


def _connect(spark: SparkSession, config_path: str) -> Database:
    """Build a ``Database`` from a JSON file of ``url`` and JDBC properties, to keep passwords off the command line."""
    properties = json.loads(Path(config_path).read_text(encoding="utf-8"))
    return Database(spark, properties.pop("url"), properties)


def sync_replica(
    spark: SparkSession, sources: str, replica: str, log: str, today: date
) -> None:
    """Fully sync the replica with the source, including deletes."""
    tables = sync.get_replica_table(spark, replica), sync.get_change_log_table(
        spark, log
    )
    sync.full_sync(*tables, *_read(spark, sources, PAYMENTS), today)


def load_files(spark: SparkSession, landing: str, target: str) -> None:
    """Load CSV files from the landing directory, accepting or rejecting each file as a whole."""
    loading.load_whole_files(loading.LandingTables(spark, target), landing)


def ingest_files(
    spark: SparkSession, landing: str, target: str, checkpoint: str
) -> None:
    """Ingest CSV files delivered since the last run, loading valid rows and quarantining invalid ones."""
    ingest_deliveries(
        landing, loading.LandingTables(spark, target), StreamRun(checkpoint)
    ).awaitTermination()


def daily_feed(
    spark: SparkSession,
    exchange: str,
    target: str,
    day: date,
    seed: int,
    rows: int = 100,
) -> None:
    """Generate one day of test data and load it via CSV."""
    generated.load_day(
        generated.get_feed_table(spark, target), exchange, day, seed, rows
    )


def query(spark: SparkSession, name: str, sources: str, output: str = "") -> None:
    """Run a named query and write the result as Parquet to a new output directory, or show its first rows."""
    queries = get_all_queries()
    if name not in queries:
        raise SystemExit(f"no query is named {name}; the list command shows them all")
    result = queries[name](spark, sources)
    if output:
        result.write.parquet(output)
    else:
        result.show(truncate=False)


COMMANDS = (
    create_warehouse,
    refresh,
    stage,
    compact_staging,
    compact_files,
    initial_facts,
    changed_facts,
    monthly_mart,
    star_report,
    audit_warehouse,
    account_history,
    merge_corrections,
    reload_months,
    upsert_replica,
    pull_replica,
    copy_payments,
    copy_loans,
    sync_replica,
    load_files,
    ingest_files,
    daily_feed,
    query,
)


def _add_flags(parser: argparse.ArgumentParser, command: Callable[..., None]) -> None:
    _, *options = inspect.signature(command).parameters.values()
    for option in options:
        is_list = get_origin(option.annotation) is list
        arg_type = get_args(option.annotation)[0] if is_list else option.annotation
        parser.add_argument(
            f"--{option.name.replace('_', '-')}",
            type=getattr(arg_type, "fromisoformat", arg_type),
            nargs="+" if is_list else None,
            required=option.default is option.empty,
            default=option.default,
        )


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tallyhouse", description="Dates and times are in ISO format."
    )
    subcommands = parser.add_subparsers(required=True, metavar="COMMAND")
    subcommands.add_parser("list", help="List the named queries.").set_defaults(
        command=None
    )
    for command in COMMANDS:
        summary = command.__doc__
        subparser = subcommands.add_parser(
            command.__name__.replace("_", "-"), help=summary, description=summary
        )
        subparser.set_defaults(command=command)
        _add_flags(subparser, command)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command. Jobs log the changes they make."""
    options = vars(_parser().parse_args(argv))
    command = options.pop("command")
    if command is None:
        for name, function in get_all_queries().items():
            print(f"{name:32} {function.__doc__}")
        return
    logging.basicConfig(format="%(asctime)s %(message)s")
    logger.setLevel(logging.INFO)
    command(build_session(), **options)
