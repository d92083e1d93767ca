"""Benchmark one join across six payments table layouts, comparing size, run time and results."""

import time
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, lit

from tallyhouse.operators.rows import limit_deterministically, union_by_name
from tallyhouse.plans.layout.joins import join_broadcast, join_colocated
from tallyhouse.plans.replica.remote import WORKING_LOANS
from tallyhouse.session import run_concurrently
from tallyhouse.sources import layouts
from tallyhouse.sources.layouts import ColumnStorage, RowStorage, Storage
from tallyhouse.sources.workspace import new_work_table_location

STORAGE_FORMATS: Mapping[str, Storage] = {
    "row": RowStorage(),
    "columnar": ColumnStorage(),
}


@dataclass(frozen=True)
class BucketLayout:
    """Bucketing configuration for the payments table."""

    name: str
    key: str
    sort: bool = False


BUCKET_LAYOUTS = (
    BucketLayout("by_payment_id", "payment_id"),
    BucketLayout("by_loan_id", "loan_id"),
    BucketLayout("by_loan_id_sorted", "loan_id", sort=True),
)


@dataclass(frozen=True)
class _TableCopy:
    orientation: str
    arrangement: BucketLayout
    table_name: str
    path: str


def run_layout_benchmark(
    payments: DataFrame,
    loans: DataFrame,
    storage_formats: Mapping[str, Storage] = STORAGE_FORMATS,
) -> DataFrame:
    """Write the payments in every storage format and bucket layout, and join each copy to a subset of loans."""
    spark = payments.sparkSession
    num_buckets = layouts.bucket_count(payments)
    loan_subset = layouts.write_bucketed(
        limit_deterministically(loans, WORKING_LOANS),
        *new_work_table_location(spark, "loans"),
        "loan_id",
        num_buckets
    )

    def write_copies(format_name: str) -> list[_TableCopy]:
        copies = [
            _TableCopy(format_name, layout, *new_work_table_location(spark, "payments"))
            for layout in BUCKET_LAYOUTS
        ]
        storage = storage_formats[format_name]
        for copy in copies:
            bucket_key = copy.arrangement.key
            sort = copy.arrangement.sort
            layouts.write_bucketed(
                payments,
                copy.table_name,
                copy.path,
                bucket_key,
                num_buckets,
                storage,
                sort=sort,
            )
        return copies

    copies = [
        copy
        for written in run_concurrently(spark, write_copies, storage_formats)
        for copy in written
    ]
    run_concurrently(
        spark, lambda copy: layouts.analyze(spark, copy.table_name, "loan_id"), copies
    )
    # Run the joins sequentially so that contention for cluster resources does not distort the timings.
    return union_by_name(_benchmark_copy(copy, loan_subset) for copy in copies)


def _benchmark_copy(copy: _TableCopy, loan_subset: DataFrame) -> DataFrame:
    spark = loan_subset.sparkSession
    join_fn = join_colocated if copy.arrangement.key == "loan_id" else join_broadcast
    joined = join_fn(spark.table(copy.table_name), loan_subset)
    start_time = time.perf_counter()
    joined.write.format("noop").mode("append").save()
    elapsed_seconds = time.perf_counter() - start_time
    totals = joined.agg(
        count("*").alias("joined_rows"),
        count_distinct("loan_id").alias("loans_matched"),
        F.sum("amount").alias("payment_total"),
    )
    return totals.select(
        lit(copy.orientation).alias("orientation"),
        lit(copy.arrangement.name).alias("arrangement"),
        "*",
        layouts.stored_bytes(spark, copy.path).scalar().alias("stored_bytes"),
        lit(elapsed_seconds).alias("join_seconds"),
    )
