"""Validity periods and temporal joins. Periods are half-open, and a null bound means unbounded."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    expr,
    greatest,
    least,
    lit,
    sequence,
    struct,
    xxhash64,
)

from tallyhouse.functions.columns import differs
from tallyhouse.functions.times import timestamp_literal
from tallyhouse.operators.joins import Salting, lookup_join
from tallyhouse.operators.ordered import (
    OrderedGroups,
    last_non_null,
    next_row,
    previous_row,
    running_count,
)
from tallyhouse.operators.rows import get_latest_rows
from tallyhouse.session import shuffle_partitions
from tallyhouse.sources.workspace import materialize


def with_effective_time(versions: DataFrame, key: str) -> DataFrame:
    """Add ``valid_from`` (``updated_at``, falling back to ``created_at``) and drop rows where it or the key is null."""
    timestamped = versions.withColumn(
        "valid_from", coalesce("updated_at", "created_at")
    )
    return timestamped.where(col(key).isNotNull() & col("valid_from").isNotNull())


def get_version_order_columns(versions: DataFrame, key: str) -> list[str]:
    """Return the version sort columns: effective time, arrival time, then the remaining columns as tiebreakers."""
    return [
        "valid_from",
        "arrived_at",
        *(name for name in versions.columns if name not in (key, "arrived_at")),
    ]


def get_effective_states(versions: DataFrame, key: str) -> DataFrame:
    """Deduplicate versions by key and ``valid_from``, keeping the latest arrival."""
    return get_latest_rows(
        with_effective_time(versions, key),
        [key, "valid_from"],
        get_version_order_columns(versions, key)[1:],
    )


def build_scd2_history(
    versions: DataFrame, key: str, tracked: Sequence[str]
) -> DataFrame:
    """Build an SCD Type 2 history, merging consecutive versions of a key whose ``tracked`` columns are unchanged."""
    groups = OrderedGroups(with_effective_time(versions, key), [key], ["valid_from"])
    states = groups.placed(
        get_effective_states(versions, key).select(key, "valid_from", *tracked)
    )
    changes = groups.annotate(states, before=previous_row(*tracked)).where(
        differs("before", struct(*tracked))
    )
    periods = groups.annotate(changes, after=next_row("valid_from"))
    return periods.select(
        key, "valid_from", col("after.valid_from").alias("valid_to"), *tracked
    )


def as_of_join(
    events: DataFrame,
    states: DataFrame,
    key: str,
    time_column: str,
    like: DataFrame | None = None,
) -> DataFrame:
    """Add a ``state`` struct to each event: its key's latest state with ``valid_from`` at or before ``time_column``.

    ``states`` must have one row per non-null key and ``valid_from``. Events and states are unioned, sorted and
    forward-filled rather than joined, so the cost scales with the sum of their row counts, not the product, even
    for a key with many of both. ``like`` is a cheaper substitute for ``events`` when sampling for hot keys.
    """
    state_struct = struct(
        *(name for name in states.columns if name not in (key, "valid_from"))
    )
    state_rows = states.select(
        key, col("valid_from").alias(time_column), state_struct.alias("_state")
    )

    def union_with_states(df: DataFrame) -> DataFrame:
        # The hash lets events with the same timestamp span slices. It is null for states, so they sort first.
        event_rows = df.withColumn("_event", xxhash64(*df.columns))
        return event_rows.unionByName(state_rows, allowMissingColumns=True)

    groups = OrderedGroups(
        union_with_states(events if like is None else like),
        [key],
        [time_column, "_event"],
    )
    filled = groups.annotate(union_with_states(events), state=last_non_null("_state"))
    return filled.where(col("_event").isNotNull()).select(*events.columns, "state")


def split_periods(periods: DataFrame, history: DataFrame, key: str) -> DataFrame:
    """Split each period at every change in its key's gap-free ``history`` and add the history's attributes.

    The attributes are null before the history starts. Each period looks up the version numbers at its
    endpoints and joins only to that range of versions, so only overlapping pairs are generated. Both
    inputs are read several times.
    """
    attribute_columns = [
        name for name in history.columns if name not in (key, "valid_from", "valid_to")
    ]
    numbered = OrderedGroups(history, [key], ["valid_from"]).annotate(
        history, _version=running_count()
    )
    initial_placeholders = history.groupBy(key).agg(
        F.min("valid_from").alias("valid_to"), lit(0).alias("_version")
    )
    versions = numbered.unionByName(initial_placeholders, allowMissingColumns=True)

    inclusive_end = coalesce(
        col("valid_to") - expr("INTERVAL 1 MICROSECOND"),
        timestamp_literal(datetime.max),
    )
    endpoints = periods.withColumn("_end", explode(array("valid_from", inclusive_end)))
    endpoint_version = coalesce("state._version", lit(0))
    ranges = (
        as_of_join(
            endpoints, numbered.select(key, "valid_from", "_version"), key, "_end"
        )
        .groupBy(*periods.columns)
        .agg(
            F.min(endpoint_version).alias("_first"),
            F.max(endpoint_version).alias("_last"),
        )
    )
    ranges = materialize(ranges, "spans").withColumn(
        "_period", xxhash64(*periods.columns)
    )
    version_column = {"_version": explode(sequence("_first", "_last"))}
    # Use a fixed partition count, because AQE would size the partitions before the explode multiplies their rows.
    exploded = ranges.repartition(
        shuffle_partitions(periods.sparkSession), "_period"
    ).withColumns(version_column)
    bound_renames = {"valid_from": "_from", "valid_to": "_to"}
    salting = Salting(ranges.withColumns(version_column), "_period")
    joined = lookup_join(
        exploded,
        versions.withColumnsRenamed(bound_renames),
        key,
        "_version",
        salting=salting,
    )
    overlap_bounds = {
        "valid_from": greatest("valid_from", "_from"),
        "valid_to": least("valid_to", "_to"),
    }
    return joined.withColumns(overlap_bounds).select(
        *periods.columns, *attribute_columns
    )
