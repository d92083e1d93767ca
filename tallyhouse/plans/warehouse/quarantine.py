"""Quarantine for postings that could not be loaded into the fact table.

The table is append-only. A run adds an entry for each posting it skips, and a release entry (null skip reason) for
each posting that leaves the quarantine. A run therefore writes no more rows than it attempts to load, and the
quarantine can be read as of any past run.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_first, col, desc, lit

from tallyhouse.functions.times import timestamp_literal
from tallyhouse.operators.constraints import ConstraintViolation
from tallyhouse.operators.joins import (
    Salting,
    fetch_rows_by_keys,
    anti_join_deduplicated,
)
from tallyhouse.operators.rows import union_by_name, get_top_n_per_key
from tallyhouse.plans.ledger import POSTING_ID
from tallyhouse.plans.warehouse.dimensions import last_key
from tallyhouse.plans.warehouse.model import (
    ACCOUNT_DIMENSION,
    TYPE_DIMENSION,
    Warehouse,
)
from tallyhouse.sources.table import Notes

DIMENSION_BY_SKIP_REASON = {
    "unknown_account": ACCOUNT_DIMENSION,
    "unknown_type": TYPE_DIMENSION,
}
"""Skip reasons that a new dimension member can resolve. The others require a new version of the posting."""


def filter_unreleased_entries(entries: DataFrame) -> DataFrame:
    """Return the latest entry for each posting, unless it is a release entry."""
    latest_first = [desc("tried_at"), asc_nulls_first("skip_reason")]
    return (
        get_top_n_per_key(entries, [POSTING_ID], latest_first, 1)
        .drop("place")
        .dropna(subset="skip_reason")
    )


def get_quarantined_postings(
    warehouse: Warehouse, run_at: datetime = datetime.max
) -> DataFrame:
    """Return the postings in quarantine as of ``run_at`` (default: now), regardless of which run skipped them."""
    return filter_unreleased_entries(
        warehouse.skipped_postings.read().where(
            col("tried_at") <= timestamp_literal(run_at)
        )
    )


def get_skipped_postings(warehouse: Warehouse, run_at: datetime) -> DataFrame:
    """Return the postings that the given run attempted and skipped."""
    entries = warehouse.skipped_postings.read().where(
        col("tried_at") == timestamp_literal(run_at)
    )
    return entries.dropna(subset="skip_reason")


def build_members_note(warehouse: Warehouse) -> Notes:
    """Build metadata recording the highest account and type surrogate keys, so later runs can detect new members."""
    return {
        reason: last_key(warehouse.dimension(dimension))
        for reason, dimension in DIMENSION_BY_SKIP_REASON.items()
    }


def get_postings_to_retry(warehouse: Warehouse, arrivals: DataFrame) -> DataFrame:
    """Return the quarantined postings that have a new version, or whose missing account or type has been added.

    New dimension members are detected using the stored result of :func:`build_members_note`.
    """
    quarantine_table = warehouse.skipped_postings
    entries = quarantine_table.read()
    metadata = quarantine_table.notes
    if quarantine_table.is_empty:
        return entries
    retry_candidates = [arrivals]
    for reason, dimension in DIMENSION_BY_SKIP_REASON.items():
        dimension_table = warehouse.dimension(dimension)
        if last_key(dimension_table) > metadata.get(reason, 0):
            new_members = dimension_table.read().where(
                col(dimension.surrogate_key) > metadata.get(reason, 0)
            )
            unmatched = entries.where(col("skip_reason") == reason)
            retry_candidates.append(
                fetch_rows_by_keys(
                    unmatched,
                    new_members,
                    dimension.natural_key,
                    Salting(unmatched, POSTING_ID),
                )
            )
    return filter_unreleased_entries(
        quarantine_table.fetch(
            union_by_name(df.select(POSTING_ID) for df in retry_candidates), POSTING_ID
        )
    )


def with_release_entries(
    skipped: DataFrame, retried: DataFrame, run_at: datetime
) -> DataFrame:
    """Return a run's skipped postings plus a release entry for each retried posting that was not skipped again."""
    release_columns = {"skip_reason": lit(None), "tried_at": timestamp_literal(run_at)}
    # Skipped postings scale with the batch and usually outnumber retried ones, so a broadcast join would save little.
    released = anti_join_deduplicated(retried, skipped.hint("merge"), POSTING_ID)
    return skipped.select(*retried.columns).unionByName(
        released.withColumns(release_columns)
    )


def validate_loaded_or_quarantined(
    warehouse: Warehouse, attempted: DataFrame, quarantined: DataFrame
) -> None:
    """Raise :class:`ConstraintViolation` unless each attempted posting is loaded or quarantined exactly once."""
    weighted_dfs = (
        (warehouse.fact_transactions.read(), 1),
        (quarantined, 1),
        (attempted, 0),
    )
    occurrences = union_by_name(
        df.select(POSTING_ID, lit(weight).alias("places"))
        for df, weight in weighted_dfs
    )
    if (
        violation := occurrences.groupBy(POSTING_ID)
        .agg(F.sum("places").alias("places"))
        .where("places != 1")
        .first()
    ):
        raise ConstraintViolation(
            f"posting {violation[POSTING_ID]} is loaded or quarantined {violation.places} times"
        )
