"""Row builders and assertion helpers for the tests."""

from collections import Counter
from contextlib import contextmanager
from datetime import date, datetime
from decimal import Decimal
from types import SimpleNamespace
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DecimalType

from tallyhouse.operators.skew import HOT_KEY_ROWS_SETTING
from tallyhouse.schemas import DATE, TIMESTAMP, create_local_df
from tallyhouse.sources import inputs
from tallyhouse.sources.table import Table

SOURCES = (
    *inputs.ACCOUNTING_SOURCES,
    inputs.BRANCH_ORGANIZATIONS,
    inputs.LOANS,
    inputs.PAYMENTS,
    inputs.PAYMENTS_REPLICA,
    inputs.LANDING_LINES,
    inputs.LOAD_WATERMARKS,
)

# Simulate large inputs by lowering the hot key threshold and disabling automatic broadcast joins.
LARGE_DATA_SETTINGS = {
    HOT_KEY_ROWS_SETTING: "12",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}

at = datetime.fromisoformat
day = date.fromisoformat


def _coerce_value(value, data_type):
    if value is not None and isinstance(data_type, DecimalType):
        return Decimal(str(value))
    if isinstance(value, str) and data_type in (TIMESTAMP, DATE):
        return at(value) if data_type == TIMESTAMP else day(value)
    return value


def make_row(source, **values):
    """Build a row tuple for ``source``. Dates, timestamps and decimals may be strings; omitted columns are null."""
    assert values.keys() <= set(source.columns)
    return tuple(
        _coerce_value(values.get(field.name), field.dataType) for field in source.schema
    )


def _version(source, when, defaults, values):
    return make_row(
        source,
        **{
            "created_at": when,
            "updated_at": when,
            "arrived_at": when,
            **defaults,
            **values,
        },
    )


def posting(number, when="2024-01-10", amount=10, account="A", **values):
    defaults = {
        "transaction_id": number,
        "amount": amount,
        "analytic_account_number": account,
    }
    defaults |= {"transaction_date": when, "transaction_type": "deposit"}
    return _version(inputs.POSTINGS, when, defaults, values)


def make_account(number, when="2024-01-01", balance=0, owner=1, **values):
    defaults = {
        "analytic_account_number": number,
        "balance": balance,
        "organization_id": owner,
    }
    return _version(
        inputs.ANALYTIC_ACCOUNTS,
        when,
        {**defaults, "synthetic_account_number": "10"},
        values,
    )


def make_organization(number, name="Company", when="2024-01-01", **values):
    return _version(
        inputs.ORGANIZATIONS,
        when,
        {"organization_id": number, "organization_name": name},
        values,
    )


def make_loan(number, status=inputs.LOAN_OPEN, **values):
    return make_row(inputs.LOANS, loan_id=number, status=status, **values)


def payment(number, paid_on="2025-03-25", amount=10, loan_id=1, **values):
    return make_row(
        inputs.PAYMENTS,
        payment_id=number,
        payment_date=paid_on,
        amount=amount,
        loan_id=loan_id,
        **values,
    )


def create_source_df(spark, source, *rows):
    return create_local_df(spark, rows, source.schema)


def repeat_row(spark, source, row, ids):
    """Return a DataFrame with a copy of ``row`` for each key in the range ``ids``."""
    ids_df = spark.range(ids.start, ids.stop, ids.step).toDF(source.key)
    return ids_df.crossJoin(create_source_df(spark, source, row).drop(source.key))


def write_rows(path, source, rows):
    path.parent.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(source.columns, row)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, to_arrow_schema(source.schema)), path)


def write_tables(data_dir, **rows_by_table):
    """Write all source tables to ``data_dir`` as Parquet and return its path. Omitted tables are empty."""
    for source in SOURCES:
        write_rows(
            data_dir / f"{source.name}.parquet",
            source,
            rows_by_table.get(source.name, []),
        )
    return str(data_dir)


def listed(df, *columns):
    """Collect the given columns (all by default) as sorted tuples, nulls first."""
    selected_df = df.select(*columns) if columns else df
    return sorted(
        map(tuple, selected_df.collect()),
        key=lambda row: [(value is not None, value) for value in row],
    )


class Stopped(Exception):
    """Raised to simulate a killed job."""


@contextmanager
def stop_publishing(path_ending):
    """Simulate a job failure after the matching table's files are written but before they are published."""
    original_publish = Table._publish

    def publish_or_fail(table, manifest):
        if table.path.endswith(path_ending):
            raise Stopped(table.path)
        original_publish(table, manifest)

    with patch.object(Table, "_publish", publish_or_fail):
        yield


@contextmanager
def work_done(spark):
    """Yield Spark stage metrics, populated on exit. ``read``, ``shuffled`` and ``wrote`` count input, shuffle and output rows.

    ``sent`` is the total size of task results in bytes, including data collected for broadcasts.
    """
    context = spark.sparkContext._jsc.sc()
    first_job_id = context.dagScheduler().numTotalJobs()
    metrics = SimpleNamespace(read=0, shuffled=0, wrote=0, sent=0)
    yield metrics
    context.listenerBus().waitUntilEmpty()
    tracker = spark.sparkContext.statusTracker()
    jobs = map(
        tracker.getJobInfo, range(first_job_id, context.dagScheduler().numTotalJobs())
    )
    # Ignore stages with no info: Spark evicts skipped stages first, and those add nothing to the metrics.
    for stage_id in filter(
        tracker.getStageInfo, {stage_id for job in jobs for stage_id in job.stageIds}
    ):
        stage = context.statusStore().lastStageAttempt(stage_id)
        metrics.read += stage.inputRecords()
        metrics.shuffled += stage.shuffleWriteRecords()
        metrics.wrote += stage.outputRecords()
        metrics.sent += stage.resultSize()


def get_executed_plan(df):
    """Execute ``df`` and return its final physical plan, including adaptive query execution (AQE) changes."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("\n+- == Initial Plan ==")[0]
    )


def run_sql(sql, data_dir):
    with duckdb.connect() as connection:
        for source in SOURCES:
            connection.read_parquet(f"{data_dir}/{source.name}.parquet").create_view(
                source.name
            )
        return pa.table(connection.sql(sql))


def assert_same_rows(actual, expected):
    """Assert that two Arrow tables have the same column names, types and rows, ignoring row order."""

    def get_column_types(table):
        return [(field.name, field.type) for field in table.schema]

    def get_row_counts(table):
        values = (row.values() for row in table.to_pylist())
        return Counter(
            tuple(f"{v + 0:.9g}" if isinstance(v, float) else v for v in row)
            for row in values
        )

    assert get_column_types(actual) == get_column_types(expected)
    actual_counts = get_row_counts(actual)
    expected_counts = get_row_counts(expected)
    assert (actual_counts - expected_counts, expected_counts - actual_counts) == (
        Counter(),
        Counter(),
    )
