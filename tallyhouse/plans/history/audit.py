"""Audit trail of corrections: per-posting amendments and monthly restatements."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import add_months, col, concat_ws, count_if, when

from tallyhouse.functions.columns import differs
from tallyhouse.functions.money import cast_to_total, total
from tallyhouse.functions.times import truncate_to_month
from tallyhouse.operators.ordered import (
    OrderedGroups,
    min_following,
    previous_row,
    running_count,
)
from tallyhouse.plans.ledger import ACCOUNT, POSTING_ID
from tallyhouse.schemas import INT, TIMESTAMP
from tallyhouse.sources.inputs import POSTINGS

AUDITED_COLUMNS = (
    ACCOUNT,
    "amount",
    "transaction_date",
    "transaction_type",
    "description",
)


def find_amendments(postings: DataFrame) -> DataFrame:
    """Return one row per posting version after the first, with the names of the changed columns."""
    groups = OrderedGroups(postings, [POSTING_ID], POSTINGS.recency)
    deduplicated = groups.distinct(postings.drop("created_at"))
    versions = groups.annotate(
        deduplicated, version_no=running_count(), before=previous_row(*AUDITED_COLUMNS)
    )
    changed_columns = concat_ws(
        ",", *(when(differs(name, f"before.{name}"), name) for name in AUDITED_COLUMNS)
    )
    return versions.where(col("before").isNotNull()).select(
        POSTING_ID,
        col("version_no").cast(INT),
        "updated_at",
        col("before.amount").alias("old_amount"),
        col("amount").alias("new_amount"),
        changed_columns.alias("changed_columns"),
    )


def compute_restatements(postings: DataFrame) -> DataFrame:
    """Compare each month's posting count and total as reported at month close with their current values.

    A version was reported if it arrived before the close and no superseding version did. Computing
    when each version was first superseded therefore covers all months in one pass.
    """
    month = truncate_to_month("transaction_date").alias("transaction_month")
    groups = OrderedGroups(postings, [POSTING_ID], POSTINGS.recency)
    deduplicated = groups.distinct(
        postings.select(POSTING_ID, *POSTINGS.recency, month, "amount")
    )
    versions = groups.annotate(deduplicated, outranked_at=min_following("arrived_at"))
    month_close = add_months("transaction_month", 1).cast(TIMESTAMP)
    is_current = col("outranked_at").isNull()
    was_reported = (col("arrived_at") < month_close) & (
        is_current | (col("outranked_at") >= month_close)
    )
    by_month = versions.dropna(subset="transaction_month").groupBy("transaction_month")
    return by_month.agg(
        count_if(was_reported).alias("reported_count"),
        total(when(was_reported, col("amount"))).alias("reported_amount"),
        count_if(is_current).alias("current_count"),
        total(when(is_current, col("amount"))).alias("current_amount"),
    ).withColumn(
        "difference", cast_to_total(col("current_amount") - col("reported_amount"))
    )
