import pytest

from tallyhouse.operators.constraints import ConstraintViolation
from tallyhouse.plans.replica import comparison, sync
from tallyhouse.reports import RowCounts
from tallyhouse.session import session_settings
from tallyhouse.sources.inputs import LOAN_CLOSED, LOANS, PAYMENTS
from tallyhouse.sources.partitioning import RangePartitioner
from tests.support import (
    Stopped,
    at,
    day,
    create_source_df,
    listed,
    make_loan,
    repeat_row,
    payment,
    stop_publishing,
    work_done,
)

TODAY = day("2025-04-01")
REPLICA_ROWS = [payment(1, "2023-01-01"), payment(2, loan_id=2), payment(3), payment(4)]
SOURCE_ROWS = [
    payment(1, "2023-01-01", None, updated_at="2025-03-31"),
    payment(2, amount=99, loan_id=2),
    payment(4),
    payment(5),
]


@pytest.fixture
def replica(spark, tmp_path):
    table = sync.get_replica_table(spark, str(tmp_path / "replica"))
    table.append(create_source_df(spark, PAYMENTS, *REPLICA_ROWS))
    return table


@pytest.fixture
def log(spark, tmp_path):
    return sync.get_change_log_table(spark, str(tmp_path / "log"))


@pytest.fixture
def source(spark):
    return create_source_df(spark, PAYMENTS, *SOURCE_ROWS)


@pytest.mark.parametrize("stop_at", ["log", "replica"])
def test_rolling_upsert_is_atomic_and_idempotent(spark, replica, log, source, stop_at):
    loans_df = create_source_df(
        spark, LOANS, make_loan(1), make_loan(1), make_loan(2, LOAN_CLOSED)
    )
    with stop_publishing(stop_at), pytest.raises(Stopped):
        sync.rolling_upsert(replica, log, source, loans_df, TODAY)
    assert listed(replica.read()) == REPLICA_ROWS
    counts = [
        sync.rolling_upsert(replica, log, source, loans_df, TODAY) for _ in range(2)
    ]
    assert counts == [RowCounts(inserted=1, updated=1), RowCounts()]
    assert listed(replica.read()) == [SOURCE_ROWS[0], *REPLICA_ROWS[1:], SOURCE_ROWS[3]]
    assert listed(log.read(), "payment_id", "action") == [
        (1, "replaced"),
        (4, "replaced"),
        (5, "inserted"),
    ]


def test_change_log_retains_entries_for_each_run_date(spark, replica, log, source):
    for run_date in (TODAY, day("2025-04-02")):
        sync.rolling_upsert(
            replica,
            log,
            source.where("payment_id = 5"),
            create_source_df(spark, LOANS, make_loan(1)),
            run_date,
        )
    assert listed(log.read(), "run_date", "action") == [
        (TODAY, "inserted"),
        (day("2025-04-02"), "replaced"),
    ]


def test_rolling_upsert_rejects_duplicate_ids(spark, replica, log):
    duplicates_df = create_source_df(spark, PAYMENTS, payment(9), payment(9, amount=11))
    with pytest.raises(ConstraintViolation):
        sync.rolling_upsert(
            replica,
            log,
            duplicates_df,
            create_source_df(spark, LOANS, make_loan(1)),
            TODAY,
        )
    assert listed(replica.read()) == REPLICA_ROWS and log.is_empty


def test_small_batch_rewrites_and_validates_only_affected_partitions(
    spark, tmp_path, log, as_if_large
):
    replica = sync.get_replica_table(
        spark, str(tmp_path / "large"), RangePartitioner("payment_id", bits=10)
    )
    replica.append(repeat_row(spark, PAYMENTS, payment(0), range(40 * 1024)))
    batch_df = create_source_df(spark, PAYMENTS, payment(5, amount=11), payment(50_000))
    with work_done(spark) as metrics:
        assert sync.rolling_upsert(
            replica, log, batch_df, create_source_df(spark, LOANS, make_loan(1)), TODAY
        ) == RowCounts(1, 1)
    assert (
        metrics.wrote < 1100 and metrics.shuffled < 3 * 1024 and metrics.read < 5 * 1024
    )
    assert replica.row_count == 40 * 1024 + 1


def test_amount_updates_are_limited_to_open_period(replica, source):
    reports = [
        sync.update_amounts(replica, source, day("2024-01-01")) for _ in range(2)
    ]
    assert reports == [
        sync.UpdateReport(matched=2, changed=1),
        sync.UpdateReport(matched=2, changed=0),
    ]
    assert listed(replica.read(), "payment_id", "amount") == [
        (1, 10),
        (2, 99),
        (3, 10),
        (4, 10),
    ]


def test_full_sync_recovers_from_failed_commit(replica, log, source):
    with stop_publishing("replica"), pytest.raises(Stopped):
        sync.full_sync(replica, log, source, TODAY)
    assert [sync.full_sync(replica, log, source, TODAY) for _ in range(2)] == [
        RowCounts(1, 2, 1),
        RowCounts(),
    ]
    assert listed(replica.read()) == SOURCE_ROWS
    assert listed(log.read(), "payment_id", "action") == [
        (1, "update"),
        (2, "update"),
        (3, "delete"),
        (5, "insert"),
    ]


def test_missing_audit_columns_default_to_load_time(spark, replica):
    sync.append_batch(
        replica,
        create_source_df(spark, PAYMENTS, payment(9)).drop("created_at"),
        at("2025-04-01"),
    )
    assert listed(
        replica.read().where("payment_id = 9"), "created_at", "updated_at"
    ) == [(at("2025-04-01"), None)]


def test_fingerprints_are_independent_of_ansi_mode(spark):
    def compute_fingerprints(ansi_enabled):
        with session_settings(spark, {"spark.sql.ansi.enabled": ansi_enabled}):
            df = create_source_df(
                spark, PAYMENTS, payment(1, amount=0), payment(2, amount="0.000000001")
            )
            return listed(df, comparison.payment_fingerprint())

    assert compute_fingerprints("true") == compute_fingerprints("false")
