"""Tests for input scan counts and edge-case row handling in warehouse loads."""

from unittest.mock import patch

import pytest

from tallyhouse.business_calendar import RUN_TIMES
from tallyhouse.functions.times import EPOCH
from tallyhouse.operators.constraints import ConstraintViolation
from tallyhouse.operators.filters import changed_since
from tallyhouse.plans.warehouse import dimensions, facts, marts, queries, refresh
from tallyhouse.plans.warehouse.model import CORE, TYPE_DIMENSION, Warehouse
from tallyhouse.reports import RowCounts
from tallyhouse.sources import versions
from tallyhouse.sources.inputs import ANALYTIC_ACCOUNTS, POSTINGS
from tests.support import (
    make_account,
    create_source_df,
    listed,
    posting,
    work_done,
    write_tables,
)

FIRST, SECOND, THIRD = RUN_TIMES
ROWS_PER_RUN = 2_000
TOTAL_ROWS = 3 * ROWS_PER_RUN

# Synthetic data: duplicates, null keys and timestamps, and versions that take precedence over a newly created one.
EDGE_CASE_ROWS = [
    posting(None),
    posting(1),
    posting(1),
    posting(1, "2024-08-01", amount=15),
    posting(2, created_at=None, updated_at=None),
    posting(3, updated_at=None),
    posting(3, "2024-01-11", created_at=None, updated_at=None),
    posting(4, updated_at=None),
    posting(4, "1960-01-01"),
    posting(5),
    posting(5, "2024-08-01", updated_at=None),
    posting(6, "2024-08-01", updated_at=None, transaction_type=""),
    posting(7, account=None, transaction_type=None),
    posting(7, account=None, transaction_type=None),
]


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture(scope="module")
def sources(tmp_path_factory):
    """Write equal-sized posting batches, one per run, with a null type in row 1 and a null updated_at in row 2."""
    rows = []
    for start_id, timestamp in zip(
        range(0, TOTAL_ROWS, ROWS_PER_RUN),
        ("2024-06-10", "2024-12-10", "2025-03-10"),
        strict=True,
    ):
        rows += [
            posting(start_id, timestamp, transaction_type=None),
            posting(start_id + 1, timestamp, updated_at=None),
        ]
        rows += [
            posting(transaction_id, timestamp)
            for transaction_id in range(start_id + 2, start_id + ROWS_PER_RUN)
        ]
    return write_tables(
        tmp_path_factory.mktemp("sources"),
        postings=rows,
        analytic_accounts=[make_account("A")],
    )


def test_all_three_fact_loads_scan_each_batch_once(spark, sources):
    with work_done(spark) as metrics:
        skipped_rows = listed(
            queries.fact_skipped_postings(spark, sources), "load_name", "transaction_id"
        )
    assert skipped_rows == [
        *(
            (load_name, start_id)
            for load_name in ("incremental", "initial")
            for start_id in (0, ROWS_PER_RUN, 2 * ROWS_PER_RUN)
        ),
        *(
            ("new_ids", start_id)
            for start_id in (0, 0, 0, ROWS_PER_RUN, ROWS_PER_RUN, 2 * ROWS_PER_RUN)
        ),
    ]
    assert metrics.read < 25 * TOTAL_ROWS


def test_type_dimension_loads_types_and_counts_nulls_in_single_scan(
    spark, warehouse, sources
):
    with work_done(spark) as metrics:
        counts = dimensions.load_dimension(
            warehouse, TYPE_DIMENSION, POSTINGS.read(spark, sources), THIRD
        )
    assert counts == RowCounts(inserted=1, skipped=3)
    assert metrics.read < 1.5 * TOTAL_ROWS


@pytest.mark.parametrize(
    ("rows", "counts"),
    [(EDGE_CASE_ROWS, RowCounts(inserted=2, skipped=2)), ([], RowCounts())],
)
def test_type_dimension_accepts_empty_string_and_counts_every_null_as_skipped(
    spark, warehouse, rows, counts
):
    assert (
        dimensions.load_dimension(
            warehouse, TYPE_DIMENSION, create_source_df(spark, POSTINGS, *rows), SECOND
        )
        == counts
    )


@pytest.mark.parametrize(("watermark", "ids"), [(EPOCH, [1, 5, 6, 7]), (FIRST, [1, 6])])
def test_first_and_subsequent_loads_select_only_postings_whose_latest_version_changed(
    spark, watermark, ids
):
    postings_df = create_source_df(spark, POSTINGS, *EDGE_CASE_ROWS)
    expected_df = POSTINGS.latest(
        versions.filter_visible_versions(postings_df, SECOND)
    ).where(changed_since(watermark))
    assert listed(expected_df, "transaction_id") == [
        (transaction_id,) for transaction_id in ids
    ]
    assert listed(
        facts.get_latest_changed_since(postings_df, watermark, SECOND)
    ) == listed(expected_df)
    with facts.get_changed_versions(postings_df, watermark, SECOND) as batch_df:
        actual_df = facts.get_latest_changed_since(
            postings_df, watermark, SECOND, batch_df
        )
        assert listed(actual_df) == listed(expected_df.drop("description"))
    assert not batch_df.is_cached


@pytest.mark.parametrize("is_initial", [True, False])
def test_dropped_posting_fails_validation_and_does_not_advance_watermark(
    spark, warehouse, is_initial
):
    postings_df = create_source_df(spark, POSTINGS, posting(1))
    accounts_df = create_source_df(spark, ANALYTIC_ACCOUNTS, make_account("B"))
    original_skipped_rows = facts._skipped_rows
    with (
        patch.object(
            facts,
            "_skipped_rows",
            lambda *args: original_skipped_rows(*args).where("transaction_id != 1"),
        ),
        pytest.raises(
            ConstraintViolation, match="posting 1 is loaded or quarantined 0 times"
        ),
    ):
        if is_initial:
            facts.load_initial_facts(
                warehouse, postings_df, accounts_df, FIRST.date(), validate=True
            )
        else:
            facts.load_changed_facts(warehouse, postings_df, FIRST, validate=True)
    assert warehouse.watermarks(CORE).get(facts.FACT_WATERMARK) == EPOCH


def test_incremental_history_load_scans_changes_once(spark, warehouse, sources):
    postings_df = POSTINGS.read(spark, sources)
    facts.load_fact_dimensions(
        warehouse, postings_df, ANALYTIC_ACCOUNTS.read(spark, sources), THIRD
    )
    marts.update_transactions_history(warehouse, postings_df, FIRST)
    with work_done(spark) as metrics:
        assert marts.update_transactions_history(
            warehouse, postings_df, SECOND
        ) == RowCounts(inserted=ROWS_PER_RUN - 1)
    # Allow one scan each for the changes, the versions that may supersede them, and the mart's latest month.
    assert metrics.read < 3 * TOTAL_ROWS


def test_history_deduplicates_and_excludes_null_key_or_unchanged_postings(
    spark, warehouse
):
    postings_df = create_source_df(spark, POSTINGS, *EDGE_CASE_ROWS)
    facts.load_fact_dimensions(
        warehouse,
        postings_df,
        create_source_df(spark, ANALYTIC_ACCOUNTS, make_account("A")),
        THIRD,
    )
    inserted_counts = [
        marts.update_transactions_history(warehouse, postings_df, run_at).inserted
        for run_at in RUN_TIMES
    ]
    assert inserted_counts == [2, 2, 0]
    history_rows = listed(
        warehouse.transactions_history.read(), "transaction_id", "amount"
    )
    assert history_rows == [(1, 10), (1, 15), (5, 10), (6, 10)]


def test_refresh_plans_history_update_only_after_fact_load_completes(
    warehouse, sources
):
    quarantine_counts = []

    def update_history_spy(*args):
        quarantine_counts.append(warehouse.skipped_postings.row_count)
        return marts.update_transactions_history(*args)

    with patch.object(refresh, "update_transactions_history", update_history_spy):
        report = refresh.refresh_warehouse(
            warehouse, sources, FIRST, ["postings", "analytic_accounts"]
        )
    # The fact load commits the quarantine table last.
    assert quarantine_counts == [1]
    assert report["mart", "transactions_history"] == RowCounts(
        inserted=ROWS_PER_RUN - 1
    )
