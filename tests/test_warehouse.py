"""Tests for warehouse load idempotency, failure recovery and options."""

import pyarrow.parquet as pq
import pytest

from tallyhouse.functions.times import EPOCH, timestamp_literal
from tallyhouse.operators.constraints import ConstraintViolation
from tallyhouse.plans.warehouse import (
    dimensions,
    facts,
    marts,
    quarantine,
    queries,
    staging,
    star,
)
from tallyhouse.plans.warehouse.model import (
    ACCOUNT_DIMENSION,
    DIMENSIONS,
    ORGANIZATION_DIMENSION,
    STAGING,
    Warehouse,
)
from tallyhouse.plans.warehouse.refresh import refresh_warehouse
from tallyhouse.reports import RowCounts
from tallyhouse.sources.inputs import (
    ACCOUNTING_SOURCES,
    ANALYTIC_ACCOUNTS,
    ORGANIZATIONS,
    POSTINGS,
)
from tests.support import (
    Stopped,
    make_account,
    at,
    create_source_df,
    listed,
    repeat_row,
    make_organization,
    posting,
    stop_publishing,
    work_done,
    write_tables,
)

FIRST = at("2024-02-01")
SECOND = at("2024-03-01")
THIRD = at("2024-04-01")

POSTING_ROWS = [
    posting(1, amount=10),
    posting(1, amount=10),
    posting(1, "2024-02-10", amount=15),
    posting(2, account="LATE"),
    posting(3, transaction_date=None),
    posting(4, transaction_type=None),
    posting(5, "2024-02-11", transaction_type="cashback"),
]
ACCOUNT_ROWS = [
    make_account("A", balance=100),
    make_account("B", balance=50),
    make_account("B", "2024-02-05", balance=70),
    make_account("LATE", "2024-02-06", balance=None, owner=2),
    make_account(None),
]


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture(scope="module")
def sources(tmp_path_factory):
    source_dir = tmp_path_factory.mktemp("sources")
    organization_rows = [make_organization(1), make_organization(2)]
    return write_tables(
        source_dir,
        postings=POSTING_ROWS,
        analytic_accounts=ACCOUNT_ROWS,
        organizations=organization_rows,
    )


@pytest.fixture
def postings(spark):
    return create_source_df(spark, POSTINGS, *POSTING_ROWS)


@pytest.fixture
def accounts(spark):
    return create_source_df(spark, ANALYTIC_ACCOUNTS, *ACCOUNT_ROWS)


def collect_warehouse_rows(warehouse):
    tables = [
        *map(warehouse.staging, ACCOUNTING_SOURCES),
        *map(warehouse.dimension, DIMENSIONS),
        warehouse.fact_transactions,
        warehouse.skipped_postings,
        warehouse.organization_balances,
        warehouse.transactions_history,
        warehouse.run_reports,
    ]
    return [listed(table.read().drop("execution_seconds")) for table in tables]


@pytest.fixture(scope="module")
def undisturbed(spark, sources, tmp_path_factory):
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("undisturbed")))
    return warehouse, [
        refresh_warehouse(warehouse, sources, run_at) for run_at in (FIRST, SECOND)
    ]


def test_refresh_propagates_changes_through_all_layers(undisturbed):
    warehouse, (_, second_report) = undisturbed
    fact_rows = listed(
        warehouse.fact_transactions.read(), "transaction_id", "amount", "loaded_at"
    )
    assert fact_rows == [(1, 10, FIRST), (2, 10, SECOND), (5, 10, SECOND)]
    quarantined_rows = listed(
        quarantine.get_quarantined_postings(warehouse), "transaction_id", "skip_reason"
    )
    assert quarantined_rows == [(3, "no_date"), (4, "no_type")]
    assert listed(
        warehouse.transactions_history.read(), "transaction_id", "amount"
    ) == [(1, 10), (1, 15), (5, 10)]
    assert listed(
        warehouse.organization_balances.read(), "organization_id", "total_balance"
    ) == [(1, 170), (2, None)]
    assert second_report["core", "analytic_accounts"] == RowCounts(
        inserted=1, updated=1
    )
    assert second_report["core", "fact_transactions"] == RowCounts(
        inserted=2, skipped=2
    )
    assert second_report["mart", "organization_balances"] == RowCounts(
        inserted=1, updated=1
    )


def test_refresh_after_repeated_failures_matches_uninterrupted_run(
    warehouse, sources, undisturbed
):
    refresh_warehouse(warehouse, sources, FIRST)
    for table in (
        "staging/watermarks",
        "core/transaction_types",
        "core/skipped_postings",
        "mart/watermarks",
    ):
        with stop_publishing(table), pytest.raises(Stopped):
            refresh_warehouse(warehouse, sources, SECOND)
    recovery_report, rerun_report = (
        refresh_warehouse(warehouse, sources, SECOND) for _ in range(2)
    )
    assert collect_warehouse_rows(warehouse) == collect_warehouse_rows(undisturbed[0])
    assert not any(
        counts.inserted or counts.updated
        for counts in (*recovery_report.values(), *rerun_report.values())
    )


@pytest.mark.parametrize("table", ["staging/postings", "staging/watermarks"])
def test_failed_staging_run_does_not_advance_watermark(warehouse, sources, table):
    with stop_publishing(table), pytest.raises(Stopped):
        staging.load_staging(warehouse, sources, FIRST, ["postings"])
    assert warehouse.watermarks(STAGING).get("postings") == EPOCH
    (report,) = staging.load_staging(warehouse, sources, FIRST, ["postings"])
    assert (report.rows_staged, warehouse.watermarks(STAGING).get("postings")) == (
        4,
        FIRST,
    )


def test_compaction_is_idempotent(warehouse, postings):
    table = warehouse.staging(POSTINGS)
    table.append(postings.withColumn("staged_at", timestamp_literal(THIRD)))
    assert [staging.compact_postings(table, FIRST).deleted for _ in range(2)] == [2, 0]


@pytest.mark.parametrize(("overwrite", "balance"), [(False, 50), (True, 70)])
def test_dimension_surrogate_keys_are_stable(
    spark, warehouse, accounts, overwrite, balance
):
    late_arriving_df = create_source_df(
        spark,
        ANALYTIC_ACCOUNTS,
        make_account("B", "2024-01-20", balance=1, arrived_at="2024-03-05"),
    )
    staged_df = accounts.unionByName(late_arriving_df)
    counts = [
        dimensions.load_dimension(
            warehouse, ACCOUNT_DIMENSION, staged_df, run_at, overwrite=overwrite
        )
        for run_at in (FIRST, SECOND, SECOND, THIRD)
    ]
    assert counts == [
        RowCounts(2, skipped=1),
        RowCounts(1, updated=int(overwrite)),
        RowCounts(),
        RowCounts(),
    ]
    dimension_df = warehouse.dimension(ACCOUNT_DIMENSION).read()
    assert listed(dimension_df, "analytic_account_key", "balance") == [
        (1, 100),
        (2, balance),
        (3, None),
    ]


def test_account_key_assignment_is_idempotent(warehouse, postings, accounts):
    key_map = dimensions.get_account_key_map(warehouse)
    assert [
        dimensions.assign_account_keys(key_map, postings, accounts, FIRST).inserted
        for _ in range(2)
    ] == [3, 0]


def test_initial_load_overwrites_fact_table(warehouse, postings, accounts):
    for _ in range(2):
        assert facts.load_initial_facts(
            warehouse, postings, accounts, THIRD.date()
        ) == RowCounts(3, skipped=2)
    assert warehouse.fact_transactions.read().count() == 3


def test_incremental_load_does_not_backfill_rows_excluded_from_initial_load(
    warehouse, postings, accounts
):
    assert (
        facts.load_initial_facts(
            warehouse, postings, accounts, at("2026-02-11").date()
        ).inserted
        == 1
    )
    assert (
        facts.load_changed_facts(warehouse, postings, at("2026-02-12")) == RowCounts()
    )


def test_unknown_table_is_rejected_before_staging_starts(warehouse, sources):
    with pytest.raises(ValueError, match="nothing"):
        staging.load_staging(warehouse, sources, FIRST, ["postings", "nothing"])
    assert warehouse.staging(POSTINGS).is_empty


@pytest.mark.parametrize(("only_new", "amounts"), [(True, [10]), (False, [10, 15])])
def test_retried_incremental_load_creates_no_duplicates(
    warehouse, postings, accounts, only_new, amounts
):
    facts.load_fact_dimensions(warehouse, postings, accounts, FIRST)
    with stop_publishing("core/watermarks"), pytest.raises(Stopped):
        facts.load_changed_facts(warehouse, postings, FIRST, only_new=only_new)
    for run_at in (FIRST, SECOND):
        facts.load_changed_facts(warehouse, postings, run_at, only_new=only_new)
    assert listed(warehouse.fact_transactions.read(), "transaction_id", "amount") == [
        (1, amount) for amount in amounts
    ]
    expected_reasons = ["no_date", "no_type", "unknown_account", "unknown_type"]
    assert listed(warehouse.skipped_postings.read(), "skip_reason") == [
        (reason,) for reason in expected_reasons
    ]


def test_balances_can_be_limited_to_changed_accounts(spark, warehouse, accounts):
    dimensions.load_dimension(
        warehouse,
        ORGANIZATION_DIMENSION,
        create_source_df(spark, ORGANIZATIONS, make_organization(1)),
        FIRST,
    )
    for run_at in (FIRST, SECOND):
        dimensions.load_dimension(
            warehouse, ACCOUNT_DIMENSION, accounts, run_at, overwrite=True
        )
        marts.update_organization_balances(
            warehouse, run_at, changed_accounts_only=True
        )
    assert listed(warehouse.organization_balances.read(), "total_balance") == [(70,)]


@pytest.mark.parametrize(
    ("replace_today", "amounts"), [(True, [(15,)]), (False, [(10,), (15,)])]
)
def test_same_day_history_loads_respect_replace_today(
    spark, warehouse, accounts, replace_today, amounts
):
    staged_df = create_source_df(
        spark,
        POSTINGS,
        posting(1, "2024-02-01 05:00", 10),
        posting(1, "2024-02-01 07:00", 15),
    )
    facts.load_fact_dimensions(warehouse, staged_df, accounts, SECOND)
    for run_at in ("2024-02-01 06:00", "2024-02-01 12:00"):
        marts.update_transactions_history(
            warehouse, staged_df, at(run_at), replace_today=replace_today
        )
    assert listed(warehouse.transactions_history.read(), "amount") == amounts


def test_monthly_mart_aggregates_each_fact_once(undisturbed):
    warehouse, _ = undisturbed
    assert [marts.update_monthly_transactions(warehouse) for _ in range(2)] == [
        RowCounts(3),
        RowCounts(),
    ]
    assert listed(warehouse.monthly_transactions.read().groupBy().sum()) == [(30, 3)]


def get_mart_and_fact_totals(warehouse):
    marts.update_monthly_transactions(warehouse)
    fact_df = warehouse.fact_transactions.read().select("amount", "transaction_count")
    return [
        tuple(df.groupBy().sum().first())
        for df in (warehouse.monthly_transactions.read(), fact_df)
    ]


def test_monthly_mart_stays_in_sync_after_fact_table_overwrite(
    warehouse, postings, accounts
):
    for run_date, expected_totals in (
        ("2024-04-01", (35, 3)),
        ("2024-04-02", (35, 3)),
        ("2026-02-11", (10, 1)),
    ):
        facts.load_initial_facts(warehouse, postings, accounts, at(run_date).date())
        assert get_mart_and_fact_totals(warehouse) == [expected_totals] * 2


def test_monthly_mart_includes_facts_from_load_retried_after_mart_update(
    warehouse, postings, accounts
):
    facts.load_fact_dimensions(warehouse, postings, accounts, FIRST)
    with stop_publishing("fact_transactions"), pytest.raises(Stopped):
        facts.load_missing_facts(warehouse, postings, FIRST)
    assert get_mart_and_fact_totals(warehouse) == [(None, None)] * 2
    facts.load_missing_facts(warehouse, postings, FIRST)
    assert get_mart_and_fact_totals(warehouse) == [(10, 1)] * 2


def test_run_report_records_row_counts_per_run(undisturbed):
    reports_df = undisturbed[0].run_reports.read()
    assert reports_df.where("execution_seconds > 0").count() == 2 * 11
    account_reports_df = reports_df.where("table_name = 'analytic_accounts'").drop(
        "table_name", "execution_seconds"
    )
    assert listed(account_reports_df) == [
        (FIRST, "core", 2, 0, 2),
        (FIRST, "staging", 3, 0, 3),
        (SECOND, "core", 1, 1, 3),
        (SECOND, "staging", 2, 0, 5),
    ]


def test_quarantine_can_be_read_and_validated_as_of_past_run(undisturbed, postings):
    warehouse, _ = undisturbed
    past_quarantine_df = quarantine.get_quarantined_postings(warehouse, FIRST)
    assert listed(past_quarantine_df, "transaction_id", "skip_reason") == [
        (2, "unknown_account"),
        (3, "no_date"),
        (4, "no_type"),
    ]
    quarantine.validate_loaded_or_quarantined(
        warehouse, postings, quarantine.get_quarantined_postings(warehouse)
    )
    with pytest.raises(
        ConstraintViolation, match="posting 2 is loaded or quarantined 2 times"
    ):
        quarantine.validate_loaded_or_quarantined(
            warehouse, postings, past_quarantine_df
        )


def test_star_totals_group_by_any_dimension(undisturbed):
    warehouse, _ = undisturbed
    totals_by_id_df = star.compute_star_totals(
        warehouse, ["organization_id", "account_type", "transaction_type"]
    )
    assert listed(totals_by_id_df) == [
        (1, None, "cashback", 10, 1, 1),
        (1, None, "deposit", 10, 1, 1),
        (2, None, "deposit", 10, 1, 1),
    ]
    totals_by_name_df = star.compute_star_totals(
        warehouse, ["organization_name", "transaction_year"]
    )
    assert listed(totals_by_name_df) == [("Company", 2024, 30, 3, 2)]


def test_reconciliation_identifies_layer_causing_each_discrepancy(
    spark, undisturbed, postings
):
    source_df = postings.unionByName(
        create_source_df(spark, POSTINGS, posting(6, amount=7, arrived_at="2024-02-20"))
    )
    assert listed(star.reconcile_with_source(undisturbed[0], source_df)) == [
        (1, "outdated", "corrected_after_load", 15, 10, 5),
        (3, "missing", "skipped", 10, None, 10),
        (4, "missing", "skipped", 10, None, 10),
        (6, "missing", "not_staged", 7, None, 7),
    ]


def test_subsequent_loads_preserve_initial_bucketing(spark, tmp_path):
    rows = [
        posting(transaction_id, timestamp)
        for transaction_id in range(600)
        for timestamp in ("2024-01-10", "2024-02-10")
    ]
    sources = write_tables(tmp_path, postings=rows, analytic_accounts=ACCOUNT_ROWS)
    root = str(tmp_path / "warehouse")
    Warehouse.with_buckets(spark, root, 3)
    for run_at in (FIRST, SECOND):
        refresh_warehouse(
            Warehouse(spark, root), sources, run_at, ["postings", "analytic_accounts"]
        )
    distribution_df = star.compute_bucket_distribution(Warehouse(spark, root)).where(
        "table_name != 'fact_transactions'"
    )
    bucket_assignments = listed(
        distribution_df.select("key_value", "bucket", "row_count").distinct()
    )
    assert len(bucket_assignments) == 600 and {
        row_count for *_, row_count in bucket_assignments
    } == {2}
    assert all(
        160 < sum(bucket == bucket_id for _, bucket, _ in bucket_assignments) < 240
        for bucket_id in range(3)
    )
    with pytest.raises(ValueError, match="still empty"):
        Warehouse.with_buckets(spark, root, 4)


def write_without_columns(source_dir, rows, *columns):
    path = f"{write_tables(source_dir, postings=rows)}/postings.parquet"
    pq.write_table(pq.read_table(path).drop_columns(list(columns)), path)
    return str(source_dir)


def test_source_without_arrived_at_loads_into_fact_table_in_same_run(
    warehouse, tmp_path, accounts
):
    facts.load_fact_dimensions(
        warehouse,
        create_source_df(warehouse.spark, POSTINGS),
        accounts,
        at("2024-01-02"),
    )
    source_dir = write_without_columns(
        tmp_path, [posting(1), posting(2, updated_at="2030-01-01")], "arrived_at"
    )
    reports = [
        refresh_warehouse(warehouse, source_dir, run_at, ["postings"])
        for run_at in (FIRST, SECOND)
    ]
    assert [report["staging", "postings"].inserted for report in reports] == [2, 0]
    assert listed(
        warehouse.staging(POSTINGS).read(), "transaction_id", "staged_at"
    ) == [(1, FIRST), (2, FIRST)]
    assert listed(
        warehouse.fact_transactions.read(), "transaction_id", "loaded_at"
    ) == [(1, FIRST), (2, FIRST)]


def test_source_missing_required_column_is_rejected(warehouse, tmp_path):
    with pytest.raises(ValueError, match="lacks updated_at"):
        staging.load_staging(
            warehouse,
            write_without_columns(tmp_path, POSTING_ROWS, "updated_at"),
            FIRST,
            ["postings"],
        )
    assert warehouse.watermarks(STAGING).get("postings") == EPOCH


def test_replaying_older_run_does_not_rewind_watermark(warehouse, sources):
    run_reports = [
        staging.load_staging(warehouse, sources, run_at, ["postings"])
        for run_at in (SECOND, FIRST)
    ]
    inserted_counts = [report.rows_inserted for (report,) in run_reports]
    assert (inserted_counts, warehouse.watermarks(STAGING).get("postings")) == (
        [6, 0],
        SECOND,
    )


def test_incremental_refresh_io_scales_with_batch_size(
    spark, warehouse, tmp_path, as_if_large
):
    history_size = 200_000
    valid_row = posting(0)
    invalid_row = posting(0, transaction_type=None)
    history_df = repeat_row(
        spark, POSTINGS, valid_row, range(0, history_size, 2)
    ).union(repeat_row(spark, POSTINGS, invalid_row, range(1, history_size, 2)))
    history_df.write.parquet(str(tmp_path / "old" / "postings.parquet"))
    create_source_df(spark, ANALYTIC_ACCOUNTS, make_account("A")).write.parquet(
        str(tmp_path / "old" / "analytic_accounts.parquet")
    )
    refresh_warehouse(
        warehouse, str(tmp_path / "old"), FIRST, ["postings", "analytic_accounts"]
    )
    new_rows = [
        posting(history_size + 1, "2024-02-10"),
        posting(history_size + 2, "2024-03-10"),
        posting(1, "2024-03-10"),
    ]
    refresh_warehouse(
        warehouse,
        write_tables(tmp_path / "new", postings=new_rows),
        SECOND,
        ["postings"],
    )
    with work_done(spark) as metrics:
        third_report = refresh_warehouse(
            warehouse, str(tmp_path / "new"), THIRD, ["postings"]
        )
    assert third_report["core", "fact_transactions"] == RowCounts(
        inserted=2, skipped=history_size // 2 - 1
    )
    assert metrics.shuffled < 200 and metrics.wrote < 50
    # Looking up the existing ID reads one page each from the quarantine and fact tables.
    assert metrics.read < history_size / 4


def test_key_lookup_resolves_late_arriving_dimension_members(spark, tmp_path):
    source_dir = write_tables(
        tmp_path,
        postings=[posting(1, "2030-01-01")],
        analytic_accounts=[make_account("A", "2030-01-01")],
    )
    assert listed(queries.star_key_lookup(spark, source_dir)) == [(1, 1, 1, None)]
