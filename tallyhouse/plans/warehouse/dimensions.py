"""Load dimensions from staging, with one member per natural key and stable surrogate keys."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_and, col, lit

from tallyhouse.functions.times import timestamp_literal
from tallyhouse.operators.changes import INSERT, UPDATE, new_is_not_older, diff_rows
from tallyhouse.operators.joins import anti_join_deduplicated
from tallyhouse.operators.keys import with_surrogate_keys
from tallyhouse.plans.ledger import ACCOUNT
from tallyhouse.plans.warehouse.model import CORE, Dimension, Warehouse
from tallyhouse.reports import RowCounts, log_outcome
from tallyhouse.schemas import BIGINT, BOOLEAN, TEXT, TIMESTAMP, build_schema
from tallyhouse.session import cached
from tallyhouse.sources import versions
from tallyhouse.sources.merge import merging
from tallyhouse.sources.table import Table
from tallyhouse.sources.versions import Versions

_LAST_KEY = "last_key"


def last_key(table: Table) -> int:
    """Return the highest surrogate key assigned so far, or 0 if there is none."""
    return table.notes.get(_LAST_KEY, 0)


def load_dimension(
    warehouse: Warehouse,
    dimension: Dimension,
    staged: Versions,
    run_at: datetime,
    *,
    overwrite: bool = False,
) -> RowCounts:
    """Merge the staged rows that arrived since the dimension's last run."""
    arrivals = versions.arrivals(
        staged, warehouse.dimension(dimension).last_run, run_at
    )
    return merge_members(warehouse, dimension, arrivals, run_at, overwrite=overwrite)


def merge_members(
    warehouse: Warehouse,
    dimension: Dimension,
    arrivals: DataFrame,
    run_at: datetime,
    *,
    overwrite: bool = False,
) -> RowCounts:
    """Insert new dimension members, assigning them the next surrogate keys.

    Existing members are updated only if ``overwrite`` is set (SCD Type 1). An incoming version at least as
    recent as the stored one then overwrites its attributes and keeps its surrogate key, so ties go to the
    later arrival. Rows with a null natural key are counted as skipped.
    """
    table = warehouse.dimension(dimension)
    with _prepare_members(dimension, arrivals) as (members, null_key_count):
        counts = _store_members(table, dimension, members, run_at, overwrite)
    return log_outcome(table.path, replace(counts, skipped=null_key_count))


def _store_members(
    table: Table,
    dimension: Dimension,
    members: DataFrame,
    run_at: datetime,
    overwrite: bool,
) -> RowCounts:
    key = dimension.natural_key
    surrogate_key = dimension.surrogate_key
    existing = table.read_for_lookup()
    if overwrite and dimension.attributes:
        changes = diff_rows(existing, members, [key]).where(new_is_not_older())
    else:
        changes = diff_rows(
            existing.select(key, surrogate_key, "loaded_at"), members, [key], compare=()
        )
    inserts = changes.where(col("action") == INSERT).select(
        "new.*", timestamp_literal(run_at).alias("loaded_at")
    )
    updates = changes.where(col("action") == UPDATE).select(
        "new.*", "old.loaded_at", f"old.{surrogate_key}"
    )

    max_key = last_key(table)
    with merging(table, changes, [key]) as merge:
        keyed = with_surrogate_keys(
            inserts, key, surrogate_key, max_key, merge.counts.inserted
        )
        metadata = {
            **table.run_note(run_at),
            _LAST_KEY: max_key + merge.counts.inserted,
        }
        return merge.publish(
            keyed.unionByName(updates).withColumn(
                "changed_at", timestamp_literal(run_at)
            ),
            metadata,
        )


@contextmanager
def _prepare_members(
    dimension: Dimension, arrivals: DataFrame
) -> Iterator[tuple[DataFrame, int]]:
    """Yield the deduplicated incoming members and the number of rows with a null natural key.

    Members without attributes are derived from a much larger table, so one count per key provides both results.
    """
    key = dimension.natural_key
    columns = [
        key,
        *dimension.attributes,
        *(lit(label).alias(name) for name, label in dimension.labels.items()),
    ]
    if dimension.attributes:
        yield dimension.source.latest(arrivals).select(*columns), arrivals.where(
            col(key).isNull()
        ).count()
        return
    with cached(arrivals.groupBy(key).count()) as key_counts:
        null_key_count = sum(
            row["count"] for row in key_counts.where(col(key).isNull()).collect()
        )
        yield key_counts.dropna(subset=key).select(*columns), null_key_count


def get_account_key_map(warehouse: Warehouse) -> Table:
    """Return the surrogate key mapping table populated by :func:`assign_account_keys`."""
    schema = build_schema(
        analytic_account_number=TEXT,
        analytic_account_key=BIGINT,
        assigned_at=TIMESTAMP,
        inferred=BOOLEAN,
    )
    return warehouse.table(CORE, "account_keys", schema)


def assign_account_keys(
    key_map: Table, postings: DataFrame, accounts: DataFrame, run_at: datetime
) -> RowCounts:
    """Assign surrogate keys to new account numbers, flagging those found only in postings as ``inferred``."""
    from_postings = postings.select(ACCOUNT, "arrived_at", lit(True).alias("inferred"))
    from_accounts = accounts.select(ACCOUNT, "arrived_at", lit(False).alias("inferred"))
    arrivals = versions.arrivals(
        from_postings.unionByName(from_accounts), key_map.last_run, run_at
    )
    account_numbers = (
        arrivals.dropna(subset=ACCOUNT)
        .groupBy(ACCOUNT)
        .agg(bool_and("inferred").alias("inferred"))
    )
    max_key = last_key(key_map)
    with cached(
        anti_join_deduplicated(account_numbers, key_map.read(), ACCOUNT)
    ) as new_accounts:
        insert_count = new_accounts.count()
        keyed = with_surrogate_keys(
            new_accounts, ACCOUNT, "analytic_account_key", max_key, insert_count
        )
        metadata = {**key_map.run_note(run_at), _LAST_KEY: max_key + insert_count}
        key_map.append(
            keyed.withColumn("assigned_at", timestamp_literal(run_at)), metadata
        )
    return log_outcome(key_map.path, RowCounts(inserted=insert_count))
