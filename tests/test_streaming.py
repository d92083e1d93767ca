"""Test that streams produce the same tables despite out-of-order input and failures between writes."""

import os
import random
import time
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tallyhouse.plans.history.accounts import get_account_history_table
from tallyhouse.plans.history.corrections import get_corrected_fact_table
from tallyhouse.plans.landing.loading import LandingTables
from tallyhouse.plans.replica.sync import get_replica_table
from tallyhouse.sources import seen
from tallyhouse.sources.inputs import (
    ANALYTIC_ACCOUNTS,
    LOANS,
    ORGANIZATIONS,
    PAYMENTS,
    PAYMENTS_REPLICA,
    POSTINGS,
)
from tallyhouse.sources.seen import get_seen_versions_table
from tallyhouse.sources.table import Table
from tallyhouse.sql import load_sql
from tallyhouse.streaming import arrivals, loads, totals
from tallyhouse.streaming.batches import StreamRun, read_stream
from tests.support import assert_same_rows, listed, run_sql, stop_publishing


def backdate_file(path):
    a_year_ago = time.time() - 366 * 86_400
    os.utime(path, (a_year_ago, a_year_ago))


class StreamRestartHarness:
    """Stream the edge-case tables in two halves, backdating the second by a year and injecting one failure in it."""

    def __init__(self, spark, data_dir, work_dir):
        self.spark = spark
        self.data_dir = data_dir
        self.folder = work_dir

    def path(self, name):
        return str(self.folder / name)

    def seen(self, source):
        return get_seen_versions_table(
            self.spark, source, self.path(f"seen_{source.name}")
        )

    def play(self, start_query, sources, stop_at, order_by=None):
        def run_stream():
            streams = (
                read_stream(self.spark, source, self.path(f"inbox/{source.name}"))
                for source in sources
            )
            start_query(
                *streams, run=StreamRun(self.path("progress"))
            ).awaitTermination()

        self.deliver(sources, 0, order_by)
        run_stream()
        self.deliver(sources, 1, order_by)
        with stop_publishing(stop_at), pytest.raises(
            StreamingQueryException, match="Stopped"
        ):
            run_stream()
        run_stream()

    def deliver(self, sources, batch_index, order_by=None):
        for source in sources:
            table = pq.read_table(f"{self.data_dir}/{source.name}.parquet")
            shuffled_indices = random.Random(3).sample(range(len(table)), len(table))
            table = (
                table.sort_by(order_by) if order_by else table.take(shuffled_indices)
            )
            input_dir = self.folder / "inbox" / source.name
            input_dir.mkdir(parents=True, exist_ok=True)
            middle = len(table) // 2
            pq.write_table(
                table[middle:] if batch_index else table[:middle],
                self.folder / "writing",
            )
            if batch_index:
                backdate_file(self.folder / "writing")
            (self.folder / "writing").rename(input_dir / f"{batch_index}.parquet")

    def check(self, df, query_name):
        assert_same_rows(
            df.toArrow(), run_sql(load_sql("streaming", query_name), self.data_dir)
        )


@pytest.fixture
def rehearsal(spark, awkward_dir, tmp_path):
    return StreamRestartHarness(spark, awkward_dir, tmp_path)


def test_redelivered_versions_are_staged_once(spark, rehearsal):
    staging = Table(spark, rehearsal.path("staging"), POSTINGS.schema)
    rehearsal.play(
        partial(loads.stage_versions, staging=staging), [POSTINGS], "staging"
    )
    rehearsal.check(staging.read(), "stream_staging_load")


@pytest.mark.parametrize("stop_at", ["memory/waiting", "fact"])
def test_fact_upsert_matches_sql_after_restart(spark, rehearsal, stop_at):
    fact = get_corrected_fact_table(spark, rehearsal.path("fact"))
    rehearsal.play(
        partial(loads.maintain_fact, fact=fact), [POSTINGS, ANALYTIC_ACCOUNTS], stop_at
    )
    rehearsal.check(fact.read().drop("merged_at"), "stream_fact_upsert")


def test_monthly_totals_match_sql_after_restart(spark, rehearsal, monkeypatch):
    monkeypatch.setattr(seen, "MAX_LOADS_PER_SLICE", 1)
    mart = totals.get_monthly_totals_table(spark, rehearsal.path("mart"))
    start_query = partial(
        totals.maintain_monthly_totals, seen=rehearsal.seen(POSTINGS), totals=mart
    )
    rehearsal.play(start_query, [POSTINGS], "seen_postings")
    rehearsal.check(mart.read(), "stream_monthly_totals")
    seen_versions = rehearsal.seen(POSTINGS)
    assert (
        seen_versions.row_count
        == seen_versions.read().select("transaction_id").distinct().count()
    )


def test_organization_balances_match_sql_after_restart(spark, rehearsal):
    mart = totals.get_organization_totals_table(spark, rehearsal.path("mart"))
    start_query = partial(
        totals.maintain_organization_totals,
        seen=rehearsal.seen(ANALYTIC_ACCOUNTS),
        totals=mart,
    )
    rehearsal.play(start_query, [ANALYTIC_ACCOUNTS], "seen_analytic_accounts")
    balances_df = totals.organization_balances(
        mart, ORGANIZATIONS.read(spark, rehearsal.data_dir)
    )
    rehearsal.check(balances_df, "stream_organization_balances")


def test_account_history_matches_sql_after_restart(spark, rehearsal):
    history = get_account_history_table(spark, rehearsal.path("history"))
    start_query = partial(
        loads.maintain_account_history,
        seen=rehearsal.seen(ANALYTIC_ACCOUNTS),
        history=history,
    )
    rehearsal.play(start_query, [ANALYTIC_ACCOUNTS], "seen_analytic_accounts")
    rehearsal.check(history.read(), "stream_account_history")


def test_replica_matches_sql_after_restart(spark, rehearsal):
    replica = get_replica_table(spark, rehearsal.path("replica"))
    replica.append(PAYMENTS_REPLICA.read(spark, rehearsal.data_dir))
    start_query = partial(
        loads.maintain_replica,
        loans=LOANS.read(spark, rehearsal.data_dir),
        replica=replica,
    )
    rehearsal.play(start_query, [PAYMENTS], "replica")
    rehearsal.check(replica.read(), "stream_payments_upsert")


@pytest.mark.parametrize("order_by", ["arrived_at", None])
def test_arrival_windows_span_batches(spark, rehearsal, order_by):
    counted_versions = arrivals.get_counted_versions_table(
        spark, rehearsal.path("counted")
    )
    windows = arrivals.get_arrivals_table(spark, rehearsal.path("windows"))
    start_query = partial(
        arrivals.monitor_arrivals, counted=counted_versions, windows=windows
    )
    rehearsal.play(start_query, [POSTINGS], "counted", order_by)
    rehearsal.check(windows.read(), "stream_six_hour_arrivals")


def test_files_are_ingested_exactly_once_regardless_of_age(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    tables = LandingTables(spark, str(tmp_path / "tables"))
    landing_dir.mkdir()

    def run_stream():
        loads.ingest_deliveries(
            str(landing_dir), tables, StreamRun(str(tmp_path / "progress"))
        ).awaitTermination()

    # The malformed line is synthetic test data.
    (landing_dir / "a.csv").write_text("id,value\n1,x\nbroken\n")
    with stop_publishing("quarantine"), pytest.raises(StreamingQueryException):
        run_stream()
    (landing_dir / "b.csv").write_text("id,value\n1,x\n")
    backdate_file(landing_dir / "b.csv")
    run_stream()
    run_stream()
    assert listed(tables.rows.read()) == [("a.csv", 1, "x"), ("b.csv", 1, "x")]
    assert listed(tables.quarantine.read()) == [("a.csv", "bad_shape", "broken")]


def test_running_stream_picks_up_new_files(spark, rehearsal):
    staging = Table(
        spark, rehearsal.path("staging"), POSTINGS.schema, searched_times=["arrived_at"]
    )
    rehearsal.deliver([POSTINGS], 0)
    config = StreamRun(rehearsal.path("progress"), every="100 milliseconds")
    query = loads.stage_versions(
        read_stream(spark, POSTINGS, rehearsal.path("inbox")), staging, config
    )
    try:
        query.processAllAvailable()
        rehearsal.deliver([POSTINGS], 1)
        query.processAllAvailable()
    finally:
        query.stop()
    rehearsal.check(staging.read(), "stream_staging_load")


def test_micro_batches_enable_adaptive_execution_and_expose_stream_id(spark, rehearsal):
    recorded = []

    def record_batch(batch):
        recorded.append(
            (
                batch.rows.sparkSession.conf.get("spark.sql.adaptive.enabled"),
                batch.stream_id,
            )
        )

    rehearsal.deliver([PAYMENTS], 0)
    query = StreamRun(rehearsal.path("progress")).start(
        read_stream(spark, PAYMENTS, rehearsal.path("inbox")), record_batch
    )
    query.awaitTermination()
    assert recorded == [("true", f"stream:{query.id}")]
