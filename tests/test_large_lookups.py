"""Tests that loads and reports avoid broadcasting large account lookups."""

import pytest
from pyspark.sql.functions import col, isnull, lit, md5, xxhash64

from tallyhouse.functions.times import timestamp_literal
from tallyhouse.operators.changes import diff_rows
from tallyhouse.plans.history import corrections
from tallyhouse.plans.ledger import ACCOUNT, POSTING_ID
from tallyhouse.plans.warehouse import dimensions, facts, quarantine, star
from tallyhouse.plans.warehouse.model import ACCOUNT_DIMENSION, Warehouse
from tallyhouse.reports import RowCounts
from tallyhouse.sources.inputs import ANALYTIC_ACCOUNTS, POSTINGS
from tallyhouse.sources.merge import apply_changes
from tallyhouse.sources.table import create_table
from tests.support import (
    make_account,
    at,
    create_source_df,
    listed,
    repeat_row,
    posting,
    work_done,
)

FIRST, SECOND = at("2024-02-01"), at("2024-03-01")
NUM_ACCOUNTS = 200_000
# A broadcast needs more than 16 bytes per account, so it would exceed this limit.
SMALL_SIZE_BYTES = 10 * NUM_ACCOUNTS


@pytest.fixture(scope="module")
def accounts(spark):
    accounts_df = repeat_row(
        spark, ANALYTIC_ACCOUNTS, make_account("0"), range(NUM_ACCOUNTS)
    )
    return accounts_df.withColumn(ACCOUNT, col(ACCOUNT).cast("string"))


@pytest.fixture(scope="module")
def postings(spark):
    return create_source_df(
        spark, POSTINGS, posting(1, account="7"), posting(2, account="unknown")
    )


@pytest.fixture(scope="module")
def warehouse(spark, tmp_path_factory, postings, accounts):
    loaded_warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("warehouse")))
    facts.load_initial_facts(loaded_warehouse, postings, accounts, FIRST.date())
    return loaded_warehouse


def test_dimension_load_does_not_broadcast_existing_members(spark, warehouse):
    incoming_df = create_source_df(
        spark,
        ANALYTIC_ACCOUNTS,
        make_account("7", "2024-02-10"),
        make_account("new", "2024-02-10"),
    )
    with work_done(spark) as metrics:
        assert dimensions.load_dimension(
            warehouse, ACCOUNT_DIMENSION, incoming_df, SECOND
        ) == RowCounts(inserted=1)
    assert metrics.sent < SMALL_SIZE_BYTES


def test_key_resolution_does_not_broadcast_accounts(spark, warehouse, postings):
    with work_done(spark) as metrics:
        resolved_df = facts.resolve_keys(warehouse, postings, postings)
        assert listed(resolved_df, POSTING_ID, "skip_reason") == [
            (1, None),
            (2, "unknown_account"),
        ]
    assert metrics.sent < SMALL_SIZE_BYTES


def test_report_does_not_broadcast_accounts(spark, warehouse):
    with work_done(spark) as metrics:
        assert listed(
            star.compute_star_totals(warehouse, ["organization_id", "account_type"])
        ) == [(1, None, 10, 1, 1)]
    assert metrics.sent < SMALL_SIZE_BYTES


def test_merge_does_not_broadcast_known_accounts(spark, tmp_path, postings, accounts):
    fact = corrections.get_corrected_fact_table(spark, str(tmp_path))
    with work_done(spark) as metrics:
        assert corrections.load_corrections(
            fact, postings, accounts, FIRST
        ) == RowCounts(inserted=1)
    assert metrics.sent < SMALL_SIZE_BYTES


def test_reconciliation_does_not_broadcast_accounts(spark, warehouse, postings):
    with work_done(spark) as metrics:
        assert listed(
            star.reconcile_with_source(warehouse, postings), POSTING_ID, "kind"
        ) == [(2, "missing")]
    assert metrics.sent < SMALL_SIZE_BYTES


def test_quarantine_release_does_not_broadcast_skipped_postings(spark):
    def make_quarantine_df(ids_df):
        reason = lit("unknown_account").alias("skip_reason")
        return ids_df.select(
            xxhash64("id").alias(POSTING_ID),
            "id",
            reason,
            timestamp_literal(FIRST).alias("tried_at"),
        )

    with work_done(spark) as metrics:
        entries_df = quarantine.with_release_entries(
            make_quarantine_df(spark.range(NUM_ACCOUNTS)),
            make_quarantine_df(spark.range(-1, 2)),
            SECOND,
        )
        assert listed(entries_df.where(isnull("skip_reason")), "id", "tried_at") == [
            (-1, SECOND)
        ]
    assert metrics.sent < NUM_ACCOUNTS


def test_merge_does_not_broadcast_redelivered_accounts(spark, tmp_path, accounts):
    merge_state = corrections.MergeState(
        corrections.get_corrected_fact_table(spark, str(tmp_path))
    )
    account_numbers_df = accounts.select(md5(ACCOUNT).substr(1, 20).alias(ACCOUNT))
    merge_state.accounts.append(account_numbers_df.withColumn("merge", lit(1)))
    with work_done(spark) as metrics:
        assert corrections._release_pending_postings(
            merge_state, account_numbers_df, 2
        ).isEmpty()
    assert merge_state.accounts.row_count == NUM_ACCOUNTS
    assert metrics.sent < SMALL_SIZE_BYTES


def test_bulk_update_of_totals_does_not_broadcast_keys(spark, tmp_path, accounts):
    initial_df = accounts.select(
        md5(ACCOUNT).substr(1, 20).alias(ACCOUNT), lit(0).alias("total")
    )
    totals = create_table(initial_df, str(tmp_path))
    changes = diff_rows(
        totals.read(), initial_df.withColumn("total", lit(1)), [ACCOUNT], deletes=True
    )
    with work_done(spark) as metrics:
        assert apply_changes(totals, changes, [ACCOUNT]) == RowCounts(
            updated=NUM_ACCOUNTS
        )
    assert listed(totals.read().groupBy("total").count()) == [(1, NUM_ACCOUNTS)]
    assert metrics.sent < SMALL_SIZE_BYTES
