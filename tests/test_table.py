from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col, raise_error, when

from tallyhouse.functions.times import EPOCH
from tallyhouse.operators.changes import diff_rows
from tallyhouse.operators.constraints import ConstraintViolation
from tallyhouse.operators.filters import CHANGE_TIMESTAMP_COLUMNS
from tallyhouse.reports import RowCounts
from tallyhouse.sources import workspace
from tallyhouse.sources.inputs import PAYMENTS
from tallyhouse.sources.merge import apply_changes
from tallyhouse.sources.partitioning import HashPartitioner, RangePartitioner
from tallyhouse.sources.table import Table
from tallyhouse.sources.watermarks import WatermarkStore
from tests.support import at, day, create_source_df, listed, payment

JANUARY, FEBRUARY, MARCH = (day(f"2024-0{month}-01") for month in (1, 2, 3))
EXISTING_ROWS = [
    payment(1, "2024-01-05"),
    payment(2, "2024-02-05"),
    payment(3, "2024-03-05"),
    payment(4, None),
]


@pytest.fixture
def table(spark, tmp_path):
    path = str(tmp_path / "with space=and sign")
    payments_table = Table(
        spark,
        path,
        PAYMENTS.schema,
        "payment_date",
        not_null=["amount"],
        primary_key=["payment_id"],
    )
    payments_table.append(create_source_df(spark, PAYMENTS, *EXISTING_ROWS), {"run": 1})
    return payments_table


def test_read_between_prunes_month_partitions(table):
    df = table.read_between(day("2024-02-03"), MARCH)
    assert listed(df) == [EXISTING_ROWS[1]]
    assert all("partition_month=2024-02-01" in path for path in df.inputFiles())


def test_read_since_skips_older_row_groups(spark, tmp_path):
    table = Table(
        spark, str(tmp_path), PAYMENTS.schema, searched_times=CHANGE_TIMESTAMP_COLUMNS
    )
    table.append(
        create_source_df(
            spark,
            PAYMENTS,
            *(
                payment(payment_id, created_at="2024-01-01")
                for payment_id in range(3, 99)
            ),
        )
    )
    table.append(
        create_source_df(
            spark,
            PAYMENTS,
            payment(1, created_at="2024-02-01"),
            payment(2, updated_at="2024-02-01 12:00"),
        )
    )
    recent_df = table.read_since(at("2024-02-01 12:00"), *CHANGE_TIMESTAMP_COLUMNS)
    assert [row.payment_id for row in recent_df.collect()] == [2]
    scan = recent_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() == 2


def test_replace_from_same_table_preserves_reader_snapshot(table):
    snapshot_df = table.read()
    assert table.replace(snapshot_df.where("payment_id > 2")) == 2
    assert listed(table.read()) == EXISTING_ROWS[2:]
    assert listed(snapshot_df) == EXISTING_ROWS
    assert len(table.superseded_folders()) == 4


def test_replace_months_with_empty_input_drops_partitions(spark, table):
    table.replace_months({FEBRUARY, None}, create_source_df(spark, PAYMENTS))
    assert table.months == {JANUARY, MARCH}


def test_failed_write_commits_neither_rows_nor_metadata(table):
    failing_expr = when(col("payment_id") == 3, raise_error("stopped")).otherwise(
        col("loan_id")
    )
    with pytest.raises(SparkRuntimeException):
        table.replace(table.read().withColumn("loan_id", failing_expr), {"run": 2})
    reopened_table = replace(table)
    assert (listed(reopened_table.read()), reopened_table.notes) == (
        EXISTING_ROWS,
        {"run": 1},
    )


@pytest.mark.parametrize(
    "bad", [payment(1, "2024-06-01"), payment(None), payment(9, amount=None)]
)
def test_constraint_violation_aborts_append(spark, table, bad):
    with pytest.raises(ConstraintViolation):
        table.append(create_source_df(spark, PAYMENTS, payment(8), bad))
    assert listed(table.read()) == EXISTING_ROWS


def test_merge_moves_rows_across_partitions_and_preserves_unaffected_files(
    spark, table
):
    unaffected_files = set(table.read([MARCH, None]).inputFiles())
    expected_rows = [
        payment(1, "2024-03-20"),
        *EXISTING_ROWS[2:],
        payment(5, "2024-03-21"),
    ]
    changes = diff_rows(
        table.read(),
        create_source_df(spark, PAYMENTS, *expected_rows),
        ["payment_id"],
        deletes=True,
    )
    assert apply_changes(table, changes, ["payment_id"]) == RowCounts(
        inserted=1, updated=1, deleted=1
    )
    assert listed(table.read()) == expected_rows
    assert table.months == {MARCH, None}
    assert unaffected_files < set(table.read().inputFiles())


def test_merge_of_unchanged_rows_writes_no_data_files(spark, table):
    original_files = set(table.read().inputFiles())
    changes = diff_rows(
        table.read(), create_source_df(spark, PAYMENTS, *EXISTING_ROWS), ["payment_id"]
    )
    assert apply_changes(table, changes, ["payment_id"], {"run": 2}) == RowCounts()
    assert (set(table.read().inputFiles()), table.notes) == (original_files, {"run": 2})


def test_compaction_rewrites_only_fragmented_partitions(spark, table):
    table.append(create_source_df(spark, PAYMENTS, payment(5, "2024-01-20")))
    original_rows = listed(table.read())
    assert [table.compact(max_loads=1) for _ in range(2)] == [2, 0]
    assert (listed(table.read()), len(table.read().inputFiles())) == (original_rows, 4)


def test_reads_latest_version_after_many_commits(table):
    for run in range(2, 13):
        table.note({"run": run})
    assert (table.notes, table.version, table.row_count) == (
        {"run": 12},
        12,
        len(EXISTING_ROWS),
    )


def test_watermarks_default_to_epoch_and_names_are_case_sensitive(spark, tmp_path):
    watermarks = WatermarkStore(spark, str(tmp_path))
    watermarks.advance(["a", "b"], at("2024-01-01"))
    watermarks.advance(["a"], at("2024-03-10 02:30"))
    watermarks.advance(["a"], at("2024-02-01"))
    assert [watermarks.get(name) for name in "abA"] == [
        at("2024-03-10 02:30"),
        at("2024-01-01"),
        EPOCH,
    ]


def test_snapshot_cleans_up_only_its_own_files(spark):
    materialized_df = workspace.materialize(spark.range(3), "kept")
    with workspace.snapshot(spark.range(5), "passing") as snapshot_df:
        snapshot_file = Path(snapshot_df.inputFiles()[0].removeprefix("file:"))
        assert snapshot_file.exists()
    assert not snapshot_file.exists()
    assert materialized_df.count() == 3


@pytest.mark.parametrize(
    "slices", [RangePartitioner("payment_id", bits=1), HashPartitioner("payment_id", 5)]
)
def test_fetch_prunes_partitions_by_key(spark, tmp_path, slices):
    table = Table(spark, str(tmp_path), PAYMENTS.schema, slices=slices)
    table.append(
        create_source_df(spark, PAYMENTS, *map(payment, [None, *range(-6, 6)]))
    )
    fetched_df = table.fetch(
        create_source_df(spark, PAYMENTS, payment(-3)), "payment_id"
    )
    assert (listed(fetched_df), len(fetched_df.inputFiles())) == ([payment(-3)], 1)
    with pytest.raises(ValueError, match="is stored by"):
        replace(table, slices=HashPartitioner("payment_id", 6)).read()
