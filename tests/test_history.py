import pytest

from tallyhouse.plans.history import accounts, corrections
from tallyhouse.reports import RowCounts
from tallyhouse.sources.inputs import ANALYTIC_ACCOUNTS, ORGANIZATIONS, POSTINGS
from tallyhouse.sources.partitioning import RangePartitioner
from tests.support import (
    Stopped,
    make_account,
    at,
    day,
    create_source_df,
    listed,
    repeat_row,
    make_organization,
    posting,
    stop_publishing,
    work_done,
)

FIRST, SECOND = at("2024-06-01"), at("2024-07-01")


def test_late_arriving_version_restores_version_skipped_as_unchanged(spark, tmp_path):
    history = accounts.get_account_history_table(spark, str(tmp_path))
    versions_df = create_source_df(
        spark,
        ANALYTIC_ACCOUNTS,
        make_account("A", "2024-01-01", balance=1),
        make_account("A", "2024-03-01", balance=1),
        make_account("A", "2024-02-01", balance=2, arrived_at="2024-06-15"),
    )
    counts = [
        accounts.load_account_history(history, versions_df, run_at)
        for run_at in (FIRST, SECOND, SECOND)
    ]
    assert counts == [RowCounts(1), RowCounts(2, updated=1), RowCounts()]
    assert listed(history.read(), "valid_from", "valid_to", "balance") == [
        (at("2024-01-01"), at("2024-02-01"), 1),
        (at("2024-02-01"), at("2024-03-01"), 2),
        (at("2024-03-01"), None, 1),
    ]


def test_timeline_merges_null_name_intervals_and_splits_on_renames(spark):
    accounts_df = create_source_df(
        spark,
        ANALYTIC_ACCOUNTS,
        make_account("A", "2024-01-01"),
        make_account("A", "2024-04-01", owner=2),
    )
    organizations_df = create_source_df(
        spark,
        ORGANIZATIONS,
        make_organization(1, None, "2024-02-01"),
        make_organization(1, "Old", "2024-03-01"),
        make_organization(1, "Too late", "2024-04-01"),
        make_organization(2, "New", "2024-04-01"),
        make_organization(2, None, "2024-05-01"),
    )
    assert listed(
        accounts.build_ownership_timeline(accounts_df, organizations_df),
        "valid_from",
        "valid_to",
        "organization_name",
    ) == [
        (at("2024-01-01"), at("2024-03-01"), None),
        (at("2024-03-01"), at("2024-04-01"), "Old"),
        (at("2024-04-01"), at("2024-05-01"), "New"),
        (at("2024-05-01"), None, None),
    ]


@pytest.fixture
def staged(spark):
    postings_df = create_source_df(
        spark,
        POSTINGS,
        posting(1, "2024-01-10"),
        posting(1, "2024-06-10", transaction_date="2024-02-10"),
        posting(2, "2024-03-10"),
        posting(2, "2024-06-10", transaction_type=None),
        posting(3, "2024-04-10"),
        posting(
            3, "2024-06-10", transaction_date="2024-04-10 12:00", description="same day"
        ),
        posting(4, "2024-05-10", account="LATE"),
    )
    return postings_df, create_source_df(
        spark, ANALYTIC_ACCOUNTS, make_account("A"), make_account("LATE", "2024-06-10")
    )


@pytest.fixture
def fact(spark, tmp_path, staged):
    table = corrections.get_corrected_fact_table(spark, str(tmp_path / "fact"))
    corrections.load_corrections(table, *staged, FIRST)
    return table


def test_corrections_update_delete_and_release_pending_postings(fact, staged):
    april_files = fact.read([day("2024-04-01")]).inputFiles()
    with stop_publishing("fact"), pytest.raises(Stopped):
        corrections.load_corrections(fact, *staged, SECOND)
    assert corrections.load_corrections(fact, *staged, SECOND) == RowCounts(
        inserted=1, updated=1, deleted=1
    )
    assert listed(fact.read(), "transaction_id", "merged_at") == [
        (1, SECOND),
        (3, FIRST),
        (4, SECOND),
    ]
    assert fact.read([day("2024-04-01")]).inputFiles() == april_files


def test_reload_drops_empty_partitions_and_relocates_redated_postings(fact, staged):
    months = [day("2024-02-15"), day("2024-03-01")]
    counts = [
        corrections.reload_months(fact, *staged, months, SECOND) for _ in range(2)
    ]
    assert counts == [RowCounts(updated=1, deleted=1), RowCounts()]
    assert fact.months == {day("2024-02-01"), day("2024-04-01")}


def test_correcting_one_old_posting_prunes_unaffected_id_ranges(
    spark, tmp_path, as_if_large
):
    fact = corrections.get_corrected_fact_table(
        spark, str(tmp_path), RangePartitioner("transaction_id", bits=10)
    )
    accounts_df = create_source_df(
        spark, ANALYTIC_ACCOUNTS, make_account("A"), make_account("NEW", "2024-06-10")
    )
    corrections.load_corrections(
        fact,
        repeat_row(spark, POSTINGS, posting(0), range(40 * 1024)),
        accounts_df,
        FIRST,
    )
    batch_df = create_source_df(
        spark, POSTINGS, posting(5, "2024-06-10"), posting(50_000, "2024-06-10")
    )
    with work_done(spark) as metrics:
        assert corrections.load_corrections(
            fact, batch_df, accounts_df, SECOND
        ) == RowCounts(inserted=1, updated=1)
    # Allow a few scans of one of the 40 ID ranges, across the merge state and the fact table.
    assert metrics.read < 6 * 1024 and metrics.wrote < 1100
