"""State table of the versions an incremental job has processed, used to evaluate late-arriving corrections.

State never expires. The table is bucketed and sorted by key, so a batch reads only the data near its own keys. Buckets
that accumulate many appends are compacted to the versions that are still needed.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.schemas import BIGINT, drop_fields
from tallyhouse.sources.inputs import Source
from tallyhouse.sources.partitioning import HashPartitioner, RangePartitioner, Slices
from tallyhouse.sources.table import Notes, Table

MAX_LOADS_PER_SLICE = 8
_TEXT_KEY_BUCKETS = 8


def get_seen_versions_table(
    spark: SparkSession, source: Source, path: str, slices: Slices | None = None
) -> Table:
    """Return a source's state table, omitting ``description``, which dominates storage and does not affect results."""
    is_sequential = source.schema[source.key].dataType == BIGINT
    slices = slices or (
        RangePartitioner(source.key)
        if is_sequential
        else HashPartitioner(source.key, _TEXT_KEY_BUCKETS)
    )
    return Table(
        spark,
        path,
        drop_fields(source.schema, "description"),
        slices=slices,
        sorted_by=[source.key],
    )


def record_seen_versions(
    seen: Table,
    versions_df: DataFrame,
    prune_versions: Callable[[DataFrame], DataFrame],
    notes: Notes | None = None,
) -> None:
    """Append versions and compact. ``prune_versions`` reduces all versions of a set of keys to those to retain."""
    seen.append(versions_df, notes)
    seen.compact(MAX_LOADS_PER_SLICE, prune_versions)
