"""Named layout queries. Each writes a table in a particular layout and queries the stored copy."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tallyhouse.operators.rows import union_by_name
from tallyhouse.plans.layout import joins, partitions, trial
from tallyhouse.plans.ledger import DAILY_FACT_SCHEMA, build_daily_facts
from tallyhouse.reports import log_outcome
from tallyhouse.session import run_concurrently
from tallyhouse.sources.inputs import (
    ANALYTIC_ACCOUNTS,
    LOANS,
    PAYMENTS,
    POSTINGS,
    read_sources,
)
from tallyhouse.sources.table import Table, create_table
from tallyhouse.sources.workspace import new_work_path, new_work_table_location

SEGMENTS = 9
FACT_PARTITION_BOUNDS = (date(2024, 1, 1), date(2025, 1, 1))
LOOKUP_RANGE = (datetime(2024, 12, 1), datetime(2025, 1, 1))


def _union_with_labels(
    label_column: str, dfs_by_label: dict[str, DataFrame]
) -> DataFrame:
    return union_by_name(
        df.select(lit(label).alias(label_column), "*")
        for label, df in dfs_by_label.items()
    )


def payments_layout_trial(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark six payments table layouts, reporting size, join time and join totals."""
    return trial.run_layout_benchmark(*read_sources(spark, data_dir, PAYMENTS, LOANS))


def payments_join_small_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join all payments to a subset of 1,000 loans."""
    return joins.join_working_loans(*read_sources(spark, data_dir, PAYMENTS, LOANS))


def fact_month_partitioned_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write facts to the monthly partitions of 2024 and return each with its partition month, null if rejected."""
    fact_table = Table(
        spark,
        new_work_path(spark, "fact"),
        DAILY_FACT_SCHEMA,
        by_month_of="transaction_date",
    )
    rejects = Table(spark, new_work_path(spark, "fact_rejects"), DAILY_FACT_SCHEMA)
    facts = build_daily_facts(
        *read_sources(spark, data_dir, POSTINGS, ANALYTIC_ACCOUNTS)
    )
    partitions.write_within_bounds(fact_table, rejects, facts, *FACT_PARTITION_BOUNDS)
    return fact_table.read(with_partition=True).unionByName(
        rejects.read(), allowMissingColumns=True
    )


def partition_footprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the postings partitioned by month and return row, file and byte counts per partition."""
    postings = POSTINGS.read(spark, data_dir)
    return partitions.compute_partition_stats(
        create_table(
            postings, new_work_path(spark, "postings"), by_month_of="transaction_date"
        )
    )
