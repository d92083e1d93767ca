"""Streaming loads for the staging, fact, account history, replica and landing tables."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import struct
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.functions.times import timestamp_literal
from tallyhouse.operators.changes import new_is_not_older, diff_rows
from tallyhouse.operators.rows import get_distinct_new_rows
from tallyhouse.plans.history.accounts import merge_account_history
from tallyhouse.plans.history.corrections import merge_corrections
from tallyhouse.plans.landing.deliveries import parsed_deliveries, scan_lines
from tallyhouse.plans.landing.loading import (
    LandingTables,
    bad_lines,
    filter_valid_lines,
)
from tallyhouse.plans.ledger import ACCOUNT
from tallyhouse.plans.replica.sync import filter_open_loan_payments
from tallyhouse.reports import RowCounts, log_outcome
from tallyhouse.sources.inputs import PAYMENTS
from tallyhouse.sources.merge import apply_changes
from tallyhouse.sources.seen import record_seen_versions
from tallyhouse.sources.table import Table
from tallyhouse.streaming.batches import MicroBatch, StreamRun


def _utc_now() -> datetime:
    return datetime.now(UTC).replace(tzinfo=None)


def stage_versions(
    versions: DataFrame, staging: Table, run: StreamRun
) -> StreamingQuery:
    """Append new versions to staging, dropping duplicates however late they are redelivered."""

    def process_batch(batch: MicroBatch) -> None:
        staged_df = batch.contemporaries_in(staging).select(*versions.columns)
        new_df = get_distinct_new_rows(batch.rows, staged_df).withColumn(
            "staged_at", timestamp_literal(_utc_now())
        )
        log_outcome(staging.path, RowCounts(inserted=batch.append_to(staging, new_df)))

    return run.start(versions, process_batch)


def maintain_fact(
    postings: DataFrame, accounts: DataFrame, fact: Table, run: StreamRun
) -> StreamingQuery:
    """Merge booked postings into the fact table from the posting and account streams, in any arrival order.

    A posting with an unknown account is deferred until the batch in which that account arrives.
    """
    nested_postings = postings.drop("description").select(struct("*").alias("posting"))

    def process_batch(batch: MicroBatch) -> None:
        if batch.is_due(fact):
            new_postings = batch.rows.dropna(subset="posting").select("posting.*")
            merge_corrections(
                fact, new_postings, batch.rows.select(ACCOUNT), _utc_now(), batch.notes
            )

    return run.start(
        nested_postings.unionByName(accounts.select(ACCOUNT), allowMissingColumns=True),
        process_batch,
    )


def maintain_account_history(
    accounts: DataFrame, seen: Table, history: Table, run: StreamRun
) -> StreamingQuery:
    """Maintain the SCD Type 2 account history from versions that may arrive out of order."""

    def process_batch(batch: MicroBatch) -> None:
        if batch.is_due(history):
            merge_account_history(
                history, batch.rows, seen.fetch(batch.rows, ACCOUNT), batch.notes
            )
        if batch.is_due(seen):
            record_seen_versions(
                seen, batch.rows, lambda versions: versions.distinct(), batch.notes
            )

    return run.start(accounts, process_batch)


def maintain_replica(
    payments: DataFrame, loans: DataFrame, replica: Table, run: StreamRun
) -> StreamingQuery:
    """Upsert payments on open loans into the replica, unless the existing row was updated more recently."""

    def process_batch(batch: MicroBatch) -> None:
        if batch.is_due(replica):
            incoming_df = PAYMENTS.latest(filter_open_loan_payments(batch.rows, loans))
            changes_df = diff_rows(
                replica.fetch(batch.rows, PAYMENTS.key), incoming_df, [PAYMENTS.key]
            )
            counts = apply_changes(
                replica,
                changes_df.where(new_is_not_older()),
                [PAYMENTS.key],
                batch.notes,
            )
            log_outcome(replica.path, counts)

    return run.start(payments, process_batch)


def ingest_deliveries(
    folder: str, tables: LandingTables, run: StreamRun
) -> StreamingQuery:
    """Ingest new files from the landing directory, loading valid lines and quarantining invalid ones.

    Each path is read only once. A feed that reuses a file name must write to a new subdirectory each time.
    """

    def process_batch(batch: MicroBatch) -> None:
        with parsed_deliveries(batch.rows, folder) as parsed_df:
            inserted = batch.append_to(tables.rows, filter_valid_lines(parsed_df))
            skipped = batch.append_to(tables.quarantine, bad_lines(parsed_df))
        log_outcome(tables.rows.path, RowCounts(inserted=inserted, skipped=skipped))

    return run.start(scan_lines(tables.spark.readStream, folder), process_batch)
