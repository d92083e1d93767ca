"""Sync strategies for the payments replica, from low-cost incremental upserts to a full sync."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, struct, when

from tallyhouse.functions.columns import differs
from tallyhouse.functions.times import timestamp_literal
from tallyhouse.operators.changes import INSERT, pair_rows, diff_rows, build_updates
from tallyhouse.operators.constraints import ConstraintViolation, require_primary_key
from tallyhouse.operators.filters import LOOKBACK_DAYS, within_lookback
from tallyhouse.operators.joins import Salting, semi_join
from tallyhouse.operators.rows import align_to_schema
from tallyhouse.reports import RowCounts, log_outcome
from tallyhouse.schemas import DATE, TEXT, build_schema
from tallyhouse.session import cached
from tallyhouse.sources.inputs import LOAN_OPEN, LOANS, PAYMENTS
from tallyhouse.sources.merge import apply_changes
from tallyhouse.sources.partitioning import RangePartitioner
from tallyhouse.sources.table import Table
from tallyhouse.sources.workspace import snapshot


def get_replica_table(
    spark: SparkSession,
    path: str,
    partitioner: RangePartitioner = RangePartitioner(PAYMENTS.key),
) -> Table:
    """Return the replica table, partitioned by month and id range. Writes with duplicate or null ids are rejected."""
    key = [PAYMENTS.key]
    return Table(
        spark,
        path,
        PAYMENTS.schema,
        "payment_date",
        partitioner,
        sorted_by=key,
        primary_key=key,
    )


def get_change_log_table(spark: SparkSession, path: str) -> Table:
    """Return the change log table, which records each applied payment with its ``action`` and ``run_date``."""
    schema = build_schema(*PAYMENTS.schema, action=TEXT, run_date=DATE)
    return Table(spark, path, schema, by_month_of="run_date", regroup=False)


def _append_to_write_ahead_log(
    log: Table, entries: DataFrame, run_date: date, dedup_keys: Sequence[str]
) -> None:
    """Log changes before they are applied. Skip entries already logged for ``run_date`` so retries are idempotent."""
    dated = entries.withColumns(
        {"run_date": lit(run_date), "_entry": struct(*dedup_keys)}
    )
    logged_keys = log.read_between(run_date, run_date + date.resolution).select(
        struct(*dedup_keys).alias("_entry")
    )
    log.append(dated.join(logged_keys, "_entry", "left_anti"))


def filter_open_loans(loans: DataFrame) -> DataFrame:
    """Return loan rows whose status exactly matches ``LOAN_OPEN``."""
    return loans.where(col("status") == LOAN_OPEN)


def filter_open_loan_payments(payments: DataFrame, loans: DataFrame) -> DataFrame:
    """Return payments whose loan has at least one row with an open status."""
    return semi_join(
        payments, filter_open_loans(loans), LOANS.key, Salting(payments, PAYMENTS.key)
    )


def rolling_upsert(
    replica: Table,
    log: Table,
    source: DataFrame,
    loans: DataFrame,
    run_date: date,
    lookback_days: int = LOOKBACK_DAYS,
) -> RowCounts:
    """Upsert open-loan payments dated or updated within the last ``lookback_days`` days.

    The batch is materialized once and both phases of the upsert read that snapshot, so they stay
    consistent if the source changes mid-run. Deletes at the source are not propagated.
    """
    key = [PAYMENTS.key]
    with (
        snapshot(
            filter_open_loan_payments(
                source.where(within_lookback(run_date, lookback_days)), loans
            ),
            "payments",
        ) as batch,
        cached(pair_rows(replica.fetch(batch, PAYMENTS.key), batch, key)) as pairs,
    ):
        require_primary_key(batch, key, replica.path)
        action = when(col("action") == INSERT, "inserted").otherwise("replaced")
        _append_to_write_ahead_log(
            log,
            pairs.select("new.*", action.alias("action")),
            run_date,
            PAYMENTS.columns,
        )
        counts = apply_changes(replica, pairs.where(differs("old", "new")), key)
    return log_outcome(replica.path, counts)


@dataclass(frozen=True)
class UpdateReport:
    """The number of replica rows that matched a source row, and the number that changed."""

    matched: int
    changed: int


def update_amounts(
    replica: Table, source: DataFrame, period_start: date
) -> UpdateReport:
    """Update ``amount`` and ``updated_at`` from the source for replica payments in the open accounting period."""
    open_period = replica.read_between(period_start, date.max)
    with cached(
        build_updates(open_period, source, PAYMENTS.key, ["amount", "updated_at"])
    ) as matched:
        matched_count = matched.count()
        counts = apply_changes(
            replica, matched.where(differs("old", "new")), [PAYMENTS.key]
        )
    return log_outcome(replica.path, UpdateReport(matched_count, counts.updated))


def full_sync(
    replica: Table, log: Table, source: DataFrame, run_date: date
) -> RowCounts:
    """Sync the replica to a snapshot of the source, log each change, and verify that they match."""

    def compute_diff() -> DataFrame:
        return diff_rows(replica.read(), source, [PAYMENTS.key], deletes=True)

    with cached(compute_diff()) as changes:
        require_primary_key(changes, [PAYMENTS.key], replica.path)
        entries = changes.select(coalesce("new", "old").alias("row"), "action").select(
            "row.*", "action"
        )
        _append_to_write_ahead_log(log, entries, run_date, entries.columns)
        counts = apply_changes(replica, changes, [PAYMENTS.key])
    if not compute_diff().isEmpty():
        raise ConstraintViolation(f"{replica.path} still differs from its source")
    return log_outcome(replica.path, counts)


def append_batch(table: Table, batch: DataFrame, load_time: datetime) -> RowCounts:
    """Append a batch, matching columns by name. Missing audit columns default to ``load_time``."""
    defaults = dict.fromkeys(("created_at", "updated_at"), timestamp_literal(load_time))
    return log_outcome(
        table.path,
        RowCounts(
            inserted=table.append(align_to_schema(batch, table.schema, defaults))
        ),
    )
