"""Detection of likely duplicate postings and amount outliers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, make_dt_interval, when

from tallyhouse.functions.columns import holds
from tallyhouse.functions.money import cast_to_total
from tallyhouse.operators.joins import Salting, lookup_join
from tallyhouse.operators.ordered import OrderedGroups, last_non_null, previous_row
from tallyhouse.operators.quantiles import compute_lower_medians
from tallyhouse.plans.ledger import ACCOUNT, POSTING_ID, get_complete_postings
from tallyhouse.sources.inputs import POSTINGS
from tallyhouse.sources.workspace import materialize


def find_duplicate_postings(
    postings: DataFrame, within_seconds: int = 600
) -> DataFrame:
    """Return postings at most ``within_seconds`` after another with the same account, type and amount.

    Each posting is compared only with the previous one, not the whole group. ``original_id`` is the first
    posting in the chain of duplicates, regardless of its length.
    """
    key = [ACCOUNT, "transaction_type", "amount"]
    order_by = ["transaction_date", POSTING_ID]
    groups = OrderedGroups(postings, key, order_by)
    candidates = (
        get_complete_postings(postings).dropna(subset=ACCOUNT).select(*key, *order_by)
    )
    time_gap = col("transaction_date") - col("before.transaction_date")
    is_duplicate = holds(time_gap <= make_dt_interval(secs=lit(within_seconds)))
    with_previous = groups.annotate(
        groups.placed(candidates), before=previous_row(*order_by)
    )
    with_original = groups.annotate(
        with_previous, original_id=last_non_null(when(~is_duplicate, col(POSTING_ID)))
    )
    return with_original.where(is_duplicate).select(
        POSTING_ID,
        ACCOUNT,
        "amount",
        col(f"before.{POSTING_ID}").alias("previous_id"),
        "original_id",
    )


def find_amount_outliers(
    postings: DataFrame, min_group_size: int = 20, mad_threshold: int = 10
) -> DataFrame:
    """Return postings over ``mad_threshold`` median absolute deviations (MADs) from their account and type's median."""
    key = [ACCOUNT, "transaction_type"]

    def join_group_stats(df: DataFrame, group_stats: DataFrame) -> DataFrame:
        return lookup_join(
            df, group_stats, *key, how="inner", salting=Salting(df, POSTING_ID)
        )

    latest_postings = POSTINGS.latest(postings).dropna(subset=key)
    amounts = materialize(latest_postings.select(POSTING_ID, *key, "amount"), "amounts")

    medians = compute_lower_medians(amounts, key, "amount", POSTING_ID).where(
        col("group_size") >= min_group_size
    )
    with_median = join_group_stats(
        amounts, medians.select(*key, col("median").alias("usual_amount"))
    )
    abs_deviation = F.abs(col("amount") - col("usual_amount"))
    deviations = materialize(
        with_median.withColumn("distance", abs_deviation), "distances"
    )

    mads = compute_lower_medians(deviations, key, "distance", POSTING_ID).where(
        col("median") > 0
    )
    outliers = join_group_stats(deviations, mads).where(
        col("distance") > mad_threshold * col("median")
    )
    return outliers.select(
        POSTING_ID,
        *key,
        "amount",
        "usual_amount",
        cast_to_total("median").alias("usual_deviation"),
    )
