"""Read the row versions visible to a run from a staging table or a DataFrame.

Both return the same rows, but a table can skip files that precede the lower time bound.
"""

from datetime import datetime

from pyspark.sql import DataFrame

from tallyhouse.operators.filters import (
    CHANGE_TIMESTAMP_COLUMNS,
    any_since,
    arrived_before,
)
from tallyhouse.sources.table import Table

type Versions = DataFrame | Table


def filter_visible_versions(versions: Versions, run_at: datetime) -> DataFrame:
    """Return the versions that arrived before ``run_at``."""
    return (versions.read() if isinstance(versions, Table) else versions).where(
        arrived_before(run_at)
    )


def arrivals(
    versions: Versions, previous_run: datetime | None, run_at: datetime
) -> DataFrame:
    """Return the visible versions that arrived since the previous run, or all of them on the first run."""
    return filter_visible_versions(
        (
            _filter_since(versions, previous_run, "arrived_at")
            if previous_run
            else versions
        ),
        run_at,
    )


def changes(versions: Versions, watermark: datetime, run_at: datetime) -> DataFrame:
    """Return the visible versions created or updated since the watermark."""
    return filter_visible_versions(
        _filter_since(versions, watermark, *CHANGE_TIMESTAMP_COLUMNS), run_at
    )


def _filter_since(versions: Versions, start_time: datetime, *columns: str) -> DataFrame:
    if isinstance(versions, Table):
        return versions.read_since(start_time, *columns)
    return versions.where(any_since(columns, start_time))
