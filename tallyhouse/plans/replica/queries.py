"""Named replica queries. Queries that modify the replica run against a fresh copy."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct

from tallyhouse.business_calendar import TODAY
from tallyhouse.functions.columns import differs
from tallyhouse.plans.replica import comparison, sync
from tallyhouse.sources.inputs import LOANS, PAYMENTS, PAYMENTS_REPLICA, read_sources
from tallyhouse.sources.table import Table
from tallyhouse.sources.workspace import new_work_path

OPEN_PERIOD_START = date(2024, 1, 1)


def _create_replica_copy(spark: SparkSession, data_dir: str) -> Table:
    replica = sync.get_replica_table(spark, new_work_path(spark, "replica"))
    replica.append(PAYMENTS_REPLICA.read(spark, data_dir))
    return replica


def payments_rolling_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the last 14 days of open-loan payments and return the replica with each payment's action."""
    replica = _create_replica_copy(spark, data_dir)
    change_log = sync.get_change_log_table(spark, new_work_path(spark, "replica_log"))
    sync.rolling_upsert(
        replica, change_log, *read_sources(spark, data_dir, PAYMENTS, LOANS), TODAY
    )
    actions = change_log.read().select(PAYMENTS.key, "action")
    return replica.read().join(actions, PAYMENTS.key, "left").fillna({"action": "kept"})


def replica_update_from_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply source amounts to payments dated 2024 or later and return the replica with changed rows flagged."""
    replica = _create_replica_copy(spark, data_dir)
    row_struct = struct(*PAYMENTS.columns)
    before = replica.read().select(PAYMENTS.key, row_struct.alias("before"))
    sync.update_amounts(replica, PAYMENTS.read(spark, data_dir), OPEN_PERIOD_START)
    joined = replica.read().join(before, PAYMENTS.key)
    return joined.select(
        *PAYMENTS.columns, differs(row_struct, "before").alias("changed")
    )


def replica_full_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full sync of the replica and return the inserts, updates and deletes applied."""
    change_log = sync.get_change_log_table(spark, new_work_path(spark, "replica_log"))
    sync.full_sync(
        _create_replica_copy(spark, data_dir),
        change_log,
        PAYMENTS.read(spark, data_dir),
        TODAY,
    )
    return change_log.read().drop("run_date")


def replica_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return payments that differ between source and replica, and whether the next upsert will fix each one."""
    return comparison.find_mismatches(
        *read_sources(spark, data_dir, PAYMENTS, PAYMENTS_REPLICA, LOANS), TODAY
    )


def replica_month_checksums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the source and replica using monthly checksums."""
    return comparison.compute_monthly_checksums(
        *read_sources(spark, data_dir, PAYMENTS, PAYMENTS_REPLICA)
    )
