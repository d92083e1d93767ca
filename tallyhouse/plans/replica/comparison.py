"""Reconcile the replica against its source."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat_ws, count_if, lit, when

from tallyhouse.functions.columns import holds, portable_hash
from tallyhouse.functions.times import truncate_to_month, format_timestamp
from tallyhouse.operators.changes import DELETE, INSERT, diff_rows
from tallyhouse.operators.filters import LOOKBACK_DAYS, within_lookback
from tallyhouse.operators.joins import Salting, lookup_join
from tallyhouse.operators.rows import union_by_name
from tallyhouse.plans.replica.sync import filter_open_loans
from tallyhouse.schemas import TEXT, TIMESTAMP
from tallyhouse.sources.inputs import LOANS, PAYMENTS


def find_mismatches(
    source: DataFrame,
    replica: DataFrame,
    loans: DataFrame,
    run_date: date,
    lookback_days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Return each mismatched payment, its mismatch type and whether the next rolling upsert will fix it."""
    changes = diff_rows(replica, source, [PAYMENTS.key], deletes=True).select(
        PAYMENTS.key,
        "action",
        col("new.amount").alias("source_amount"),
        col("old.amount").alias("replica_amount"),
        # Deletes don't need the loan lookup, but a null join key would shuffle them all to one partition.
        when(col("action") == DELETE, col("old.loan_id"))
        .otherwise(col("new.loan_id"))
        .alias(LOANS.key),
        "new.payment_date",
        "new.updated_at",
    )
    open_loans = (
        filter_open_loans(loans)
        .select(LOANS.key, lit(True).alias("is_open"))
        .distinct()
    )
    action = col("action")
    mismatch_type = (
        when(action == INSERT, "missing")
        .when(action == DELETE, "extra")
        .otherwise("different")
    )
    repair_status = (
        when(action == DELETE, "deleted_at_source")
        .when(col("is_open").isNull(), "loan_not_open")
        .when(~holds(within_lookback(run_date, lookback_days)), "outside_window")
        .otherwise("next_upsert")
    )
    salting = Salting(source.unionByName(replica), PAYMENTS.key)
    return lookup_join(changes, open_loans, LOANS.key, salting=salting).select(
        PAYMENTS.key,
        mismatch_type.alias("kind"),
        "source_amount",
        "replica_amount",
        repair_status.alias("outlook"),
    )


def payment_fingerprint() -> Column:
    """Hash a payment's canonical string representation in a way the source database can reproduce."""
    # Unlike a plain cast, try_cast formats decimals without scientific notation in every SQL mode.
    string_columns = (
        (
            format_timestamp(field.name)
            if field.dataType == TIMESTAMP
            else col(field.name).try_cast(TEXT)
        )
        for field in PAYMENTS.schema
    )
    return portable_hash(
        concat_ws("|", *(coalesce(column, lit("")) for column in string_columns))
    )


def compute_monthly_checksums(source: DataFrame, replica: DataFrame) -> DataFrame:
    """Compare monthly row counts and checksums of the source and replica. Only partial aggregates are shuffled."""
    sides = {"source": source, "replica": replica}
    month = truncate_to_month("payment_date").alias("payment_month")
    fingerprints = union_by_name(
        df.select(
            lit(side).alias("side"), month, payment_fingerprint().alias("fingerprint")
        )
        for side, df in sides.items()
    )
    is_side = {side: col("side") == side for side in sides}
    monthly_totals = fingerprints.groupBy("payment_month").agg(
        *(count_if(is_side[side]).alias(f"{side}_rows") for side in sides),
        *(
            F.sum(when(is_side[side], col("fingerprint")).otherwise(0)).alias(
                f"{side}_checksum"
            )
            for side in sides
        ),
    )
    in_sync = (col("source_rows") == col("replica_rows")) & (
        col("source_checksum") == col("replica_checksum")
    )
    return monthly_totals.withColumn("in_sync", in_sync)
