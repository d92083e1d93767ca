"""Merge inserts, updates and deletes into a table, rewriting only partitions with updated or deleted rows."""

from collections.abc import Collection, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count_if, when

from tallyhouse.functions.columns import any_of
from tallyhouse.operators.changes import DELETE, INSERT, UPDATE
from tallyhouse.operators.joins import with_join_hint
from tallyhouse.reports import RowCounts
from tallyhouse.session import cached
from tallyhouse.sources.partitioning import Partition
from tallyhouse.sources.table import Notes, Table

_ROWS_UPDATED_KEY = "rows_updated"


def get_total_rows_updated(table: Table) -> int:
    """Return the cumulative number of rows updated by all merges into ``table``."""
    return table.notes.get(_ROWS_UPDATED_KEY, 0)


@dataclass(frozen=True)
class PendingMerge:
    """An uncommitted merge, holding the cached output of :func:`diff_rows` and its row counts."""

    table: Table
    changes: DataFrame
    key: Sequence[str]
    counts: RowCounts
    stale: Collection[Partition]
    """The partitions containing rows to update or delete."""

    def publish(self, upserts_df: DataFrame, notes: Notes | None = None) -> RowCounts:
        """Atomically remove the updated and deleted rows and add ``upserts_df``.

        Inserts only append files. Stale partitions are rewritten, which also moves rows whose partition
        month changed. Files in all other partitions are left unchanged.
        """
        if self.counts != RowCounts():
            stale_keys_df = self.changes.where(col("action") != INSERT).select(
                *self.key
            )
            stale_keys_df = with_join_hint(
                stale_keys_df, self.counts.updated + self.counts.deleted
            )
            unchanged_df = self.table.read_partitions(self.stale).join(
                stale_keys_df, list(self.key), "left_anti"
            )
            merged_df = unchanged_df.unionByName(
                upserts_df.select(*unchanged_df.columns)
            )
            notes = {
                **(notes or {}),
                _ROWS_UPDATED_KEY: get_total_rows_updated(self.table)
                + self.counts.updated,
            }
            self.table.replace_partitions(
                self.stale, merged_df, notes, new_keys=self.changes
            )
        elif notes:
            self.table.note(notes)
        return self.counts


@contextmanager
def merging(
    table: Table, changes: DataFrame, key: Sequence[str]
) -> Iterator[PendingMerge]:
    """Yield a :class:`PendingMerge`. Use this when output rows need processing beyond unpacking the ``new`` structs."""
    with cached(changes):
        *counts, stale_partitions = changes.agg(
            *(count_if(col("action") == action) for action in (INSERT, UPDATE, DELETE)),
            collect_set(when(col("action") != INSERT, table.partition_of(col("old")))),
        ).first()
        yield PendingMerge(
            table,
            changes,
            key,
            RowCounts(*counts),
            {Partition(*row) for row in stale_partitions},
        )


def apply_changes(
    table: Table, changes: DataFrame, key: Sequence[str], notes: Notes | None = None
) -> RowCounts:
    """Merge the output of :func:`diff_rows` into ``table`` without further transformation."""
    upserts_df = changes.where(col("action") != DELETE).select("new.*")
    if table.is_empty:
        return RowCounts(inserted=table.append(upserts_df, notes))
    with merging(table, changes, key) as merge:
        return merge.publish(upserts_df, notes)


def merge_totals(
    totals: Table,
    amounts_df: DataFrame,
    group_by: Sequence[str],
    notes: Notes | None = None,
) -> None:
    """Add the signed values in ``amounts_df`` to the stored totals, dropping groups whose measures all sum to zero."""
    measures = [name for name in totals.schema.names if name not in group_by]

    def sum_measures(df: DataFrame) -> DataFrame:
        sums_df = df.groupBy(*group_by).agg(
            *(F.sum(name).alias(name) for name in measures)
        )
        return sums_df.where(any_of(col(name) != 0 for name in measures))

    if totals.is_empty:
        totals.append(sum_measures(amounts_df), notes)
        return
    with cached(sum_measures(amounts_df)) as deltas_df:
        months = totals.months_of(deltas_df)
        totals.replace_months(
            months, sum_measures(totals.read(months).unionByName(deltas_df)), notes
        )
