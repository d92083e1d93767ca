"""Parquet tables with atomic commits.

Spark cannot overwrite a directory that it is reading, and an interrupted overwrite leaves a partial table. Each
load is therefore written to a new directory, validated, and then committed by writing a manifest that lists the
table's directories::

    <path>/load_id=<id>/[partition_month=<month>/][key_slice=<number>/]part-*.parquet
    <path>/_published/<version>.json

Readers see the previous version until the manifest appears. Versions are consecutive from 1, and their manifests must
be retained. Superseded directories are never deleted here; see :meth:`Table.superseded_folders`. Each table supports
one writer at a time.
"""

import json
from bisect import bisect_left
from collections import Counter
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass, field, replace
from datetime import date, datetime
from functools import cached_property
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, greatest, lit, struct
from pyspark.sql.types import StructType

from tallyhouse.functions.columns import any_of
from tallyhouse.functions.times import truncate_to_date, truncate_to_month
from tallyhouse.operators.constraints import ConstraintViolation, require_primary_key
from tallyhouse.operators.filters import any_since
from tallyhouse.operators.joins import Salting, fetch_rows_by_keys, with_join_hint
from tallyhouse.schemas import DATE, INT, TEXT, create_local_df, build_schema
from tallyhouse.sources.files import HadoopDirectory
from tallyhouse.sources.partitioning import (
    MONTH_PARTITION_COLUMN,
    KEY_PARTITION_COLUMN,
    Partition,
    Slices,
)

_LOAD_ID_COLUMN = "load_id"
_MANIFEST_DIR = "_published"
_LAST_RUN_KEY = "last_run"

type Notes = Mapping[str, object]
type Months = Collection[date | None]


@dataclass(frozen=True)
class _Manifest:
    version: int = 0
    folders: Sequence[str] = ()
    notes: Notes = field(default_factory=dict)
    row_count: int = 0
    layout: str = ""


@dataclass(frozen=True)
class Table:
    """A versioned Parquet table. It reads as empty until the first write.

    Writes resolve columns by name, return the number of rows written, and accept optional ``notes``: commit metadata,
    such as the last run time or micro-batch ID, that is committed atomically with the rows.
    """

    spark: SparkSession
    path: str
    schema: StructType
    by_month_of: str | tuple[str, ...] = ()
    """The date column (or the latest of several) used to partition by month. Nulls get their own partition."""
    slices: Slices | None = None
    """Additional partitioning by key. Merges and :meth:`fetch` access only the affected key partitions."""
    sorted_by: Sequence[str] = ()
    """The sort order within each file, which enables data skipping for key lookups."""
    searched_times: Sequence[str] = ()
    """The timestamp columns that :meth:`read_since` can use for data skipping."""
    not_null: Sequence[str] = ()
    primary_key: Sequence[str] = ()
    zstd_level: int = 3
    regroup: bool = True
    """Whether to rebalance rows by partition before writing. Otherwise, each task writes a file to every partition."""

    def read(
        self, months: Months | None = None, *, with_partition: bool = False
    ) -> DataFrame:
        """Read the committed rows. If ``months`` is given, other partitions are pruned before file listing."""
        df = self._scan_where(
            lambda partition: months is None or partition.month in months
        )
        return df.select(
            *self.schema.names, *(self._partition_columns() if with_partition else ())
        )

    def read_for_lookup(self) -> DataFrame:
        """Read the table for the right side of a left join, hinted to broadcast only if it is small."""
        return with_join_hint(self.read(), self.row_count)

    def read_partitions(self, partitions: Collection[Partition]) -> DataFrame:
        """Read the committed rows in the given partitions."""
        return self._scan_where(lambda partition: partition in partitions).select(
            *self.schema.names
        )

    def read_between(self, start: date, end: date) -> DataFrame:
        """Read the rows dated in ``[start, end)``, scanning only the overlapping month partitions."""
        months = [
            month
            for month in self.months
            if month and start.replace(day=1) <= month < end
        ]
        date_col = col(self.by_month_of)
        dtype = self.schema[self.by_month_of].dataType
        return self.read(months).where(
            (date_col >= lit(start).cast(dtype)) & (date_col < lit(end).cast(dtype))
        )

    def read_since(self, start_time: datetime, *columns: str) -> DataFrame:
        """Read the rows in which any of ``columns`` is at or after ``start_time``.

        Earlier months are pruned if the table is partitioned by these columns. Spark skips Parquet row groups on dates
        but not on TIMESTAMP_NTZ, so each of ``searched_times`` is stored with a date column that is also filtered.
        """
        first_month = (
            start_time.date().replace(day=1)
            if set(columns) <= set(self._month_columns)
            else date.min
        )
        df = self._scan_where(
            lambda partition: (partition.month or date.min) >= first_month
        )
        if set(columns) <= set(self.searched_times):
            df = df.where(
                any_of(col(f"{name}_day") >= start_time.date() for name in columns)
            )
        return df.where(any_since(columns, start_time)).select(*self.schema.names)

    def read_added(
        self, from_version: int, to_version: int
    ) -> tuple[DataFrame, set[date | None]]:
        """Read the incremental changes between two table versions.

        Return all rows of the rewritten months plus the rows appended to other months, along with the set of
        rewritten months, in which rows may have been deleted.
        """
        old = set(self._listing(from_version).folders)
        new = self._listing(to_version).folders
        rewritten = {
            Partition.of_folder(folder).month for folder in old.difference(new)
        }
        to_scan = [
            folder
            for folder in new
            if folder not in old or Partition.of_folder(folder).month in rewritten
        ]
        return self._scan(to_scan).select(*self.schema.names), rewritten

    def fetch(
        self, keys_df: DataFrame, key: str, salting: Salting | None = None
    ) -> DataFrame:
        """Return the committed rows whose ``key`` occurs in ``keys_df``."""
        return self._fetch(self._listing().folders, keys_df, key, salting)

    def partition_of(self, row: Column) -> Column:
        """Return the :class:`Partition` of the struct column ``row``, also as a struct."""
        exprs = {
            MONTH_PARTITION_COLUMN: lit(None).cast(DATE),
            KEY_PARTITION_COLUMN: lit(None).cast(INT),
        } | self._partition_columns(row.getField)
        return struct(*exprs.values())

    def months_of(self, rows: DataFrame) -> set[date | None]:
        """Return the month partitions that ``rows`` would be written to."""
        if not self.by_month_of:
            return {None}
        return {
            row[0]
            for row in rows.select(self._partition_columns()[MONTH_PARTITION_COLUMN])
            .distinct()
            .collect()
        }

    @property
    def is_empty(self) -> bool:
        return not self._listing().folders

    @property
    def row_count(self) -> int:
        """The row count from the manifest, which requires no data scan."""
        return self._listing().row_count

    @property
    def version(self) -> int:
        """The latest committed version, found by exponential search to avoid listing the manifests."""

        def is_missing(version: int) -> bool:
            return not self._folder.exists(_get_manifest_path(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(range(upper_bound), True, upper_bound // 2 + 1, key=is_missing)
            - 1
        )

    @property
    def partitions(self) -> set[Partition]:
        """The non-empty partitions."""
        return set(map(Partition.of_folder, self._listing().folders))

    @property
    def months(self) -> set[date | None]:
        """The start dates of the non-empty month partitions."""
        return {partition.month for partition in self.partitions}

    @property
    def notes(self) -> Notes:
        """The latest committed value of each metadata key."""
        return self._listing().notes

    @property
    def last_run(self) -> datetime | None:
        """The run time from the latest committed :meth:`run_note`, if any."""
        timestamp = self.notes.get(_LAST_RUN_KEY)
        return datetime.fromisoformat(timestamp) if timestamp else None

    def awaits(self, run_at: datetime) -> bool:
        """Return whether the run starting at ``run_at`` has yet to be applied to the table."""
        return (self.last_run or datetime.min) < run_at

    def run_note(self, run_at: datetime) -> Notes:
        """Build commit metadata with the latest run time. Rerunning an older run does not move it backward."""
        return {_LAST_RUN_KEY: max(run_at, self.last_run or run_at).isoformat()}

    def append(self, rows: DataFrame, notes: Notes | None = None) -> int:
        """Append ``rows`` to the table."""
        return self.replace_partitions((), rows, notes)

    def replace(self, rows: DataFrame, notes: Notes | None = None) -> int:
        """Overwrite the table with ``rows``, which may be derived from the table itself."""
        return self.replace_partitions(self.partitions, rows, notes)

    def replace_months(
        self, months: Months, rows: DataFrame, notes: Notes | None = None
    ) -> int:
        """Drop ``months`` and append ``rows``. A table not partitioned by month has the single month ``None``."""
        return self.replace_partitions(
            {p for p in self.partitions if p.month in months}, rows, notes
        )

    def replace_partitions(
        self,
        partitions: Collection[Partition],
        rows: DataFrame,
        notes: Notes | None = None,
        new_keys: DataFrame | None = None,
    ) -> int:
        """Atomically drop ``partitions`` and append ``rows``, which may belong to any partition.

        If most rows are rewritten unchanged, pass ``new_keys`` to limit the primary key check to the rest.
        """
        manifest = self._listing()
        row_count, new_folders = self._write(rows)
        retained = [
            folder
            for folder in manifest.folders
            if Partition.of_folder(folder) not in partitions
        ]
        if self.primary_key and new_folders:
            self._check_primary_key(retained, new_folders, new_keys)
        total_rows = self._count_kept(manifest, retained) + row_count
        notes = {**manifest.notes, **(notes or {})}
        self._publish(
            replace(
                manifest,
                folders=retained + new_folders,
                notes=notes,
                row_count=total_rows,
            )
        )
        return row_count

    def note(self, notes: Notes) -> None:
        """Commit metadata without changing any rows."""
        manifest = self._listing()
        self._publish(replace(manifest, notes={**manifest.notes, **notes}))

    def compact(
        self,
        max_loads: int = 30,
        transform: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    ) -> int:
        """Compact partitions that span more than ``max_loads`` directories, applying ``transform`` to their rows."""
        load_counts = Counter(map(Partition.of_folder, self._listing().folders))
        fragmented = {
            partition for partition, count in load_counts.items() if count > max_loads
        }
        return (
            self.replace_partitions(
                fragmented, transform(self.read_partitions(fragmented))
            )
            if fragmented
            else 0
        )

    def superseded_folders(self) -> list[str]:
        """List directories not in the current manifest, for a retention job to delete while no load or reader runs."""
        load_dirs = [
            name
            for name in self._folder.names()
            if name.startswith(f"{_LOAD_ID_COLUMN}=")
        ]
        all_folders = {
            folder
            for load_dir in load_dirs
            for folder in self._folders_of(load_dir) or [load_dir]
        }
        return sorted(
            f"{self.path}/{folder}"
            for folder in all_folders - set(self._listing().folders)
        )

    @cached_property
    def _folder(self) -> HadoopDirectory:
        return HadoopDirectory(self.spark, self.path)

    @property
    def _month_columns(self) -> tuple[str, ...]:
        return (
            (self.by_month_of,)
            if isinstance(self.by_month_of, str)
            else self.by_month_of
        )

    @property
    def _layout(self) -> str:
        return f"months of {self._month_columns}, slices {self.slices}"

    def _partition_columns(
        self, get_column: Callable[[str], Column] = col
    ) -> dict[str, Column]:
        exprs = {}
        if date_cols := list(map(get_column, self._month_columns)):
            exprs[MONTH_PARTITION_COLUMN] = truncate_to_month(
                greatest(*date_cols) if len(date_cols) > 1 else date_cols[0]
            )
        if self.slices:
            key = self.slices.key
            exprs[KEY_PARTITION_COLUMN] = self.slices.slice_of(
                get_column(key).cast(self.schema[key].dataType)
            )
        return exprs

    def _scan_where(self, predicate: Callable[[Partition], bool]) -> DataFrame:
        return self._scan(
            [
                folder
                for folder in self._listing().folders
                if predicate(Partition.of_folder(folder))
            ]
        )

    def _scan(self, folders: Sequence[str]) -> DataFrame:
        day_fields = {f"{name}_day": DATE for name in self.searched_times}
        partition_fields = (
            {_LOAD_ID_COLUMN: TEXT}
            | ({MONTH_PARTITION_COLUMN: DATE} if self.by_month_of else {})
            | ({KEY_PARTITION_COLUMN: INT} if self.slices else {})
        )
        schema = build_schema(*self.schema, **day_fields, **partition_fields)
        if not folders:
            return create_local_df(self.spark, [], schema)
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(*(f"{self.path}/{folder}" for folder in folders))

    def _fetch(
        self,
        folders: Sequence[str],
        keys_df: DataFrame,
        key: str,
        salting: Salting | None = None,
    ) -> DataFrame:
        if folders and self.slices and self.slices.key == key:
            slice_ids = {
                row[0]
                for row in keys_df.select(
                    self._partition_columns()[KEY_PARTITION_COLUMN]
                )
                .distinct()
                .collect()
            }
            folders = [
                folder
                for folder in folders
                if Partition.of_folder(folder).slice in slice_ids
            ]
        df = self._scan(folders).select(*self.schema.names)
        return fetch_rows_by_keys(df, keys_df, key, salting) if folders else df

    def _write(self, rows: DataFrame) -> tuple[int, list[str]]:
        partition_cols = self._partition_columns()
        day_cols = {
            f"{name}_day": truncate_to_date(name) for name in self.searched_times
        }
        df = rows.select(*self.schema.names).to(self.schema)
        df = df.select(
            "*",
            *(expr.alias(name) for name, expr in (day_cols | partition_cols).items()),
        )
        if partition_cols and self.regroup:
            # Rebalancing coalesces a small partition into one file and splits a large one across tasks.
            df = df.hint("rebalance", *partition_cols)
        observation = Observation()
        required_cols = list(dict.fromkeys((*self.not_null, *self.primary_key)))
        null_counts = (
            count_if(col(name).isNull()).alias(name) for name in required_cols
        )
        df = df.observe(observation, F.count("*").alias("_rows"), *null_counts)
        if self.sorted_by:
            df = df.sortWithinPartitions(*partition_cols, *self.sorted_by)
        load_dir = f"{_LOAD_ID_COLUMN}={uuid4().hex}"
        writer = df.write.option(
            "parquet.compression.codec.zstd.level", self.zstd_level
        )
        writer.parquet(
            f"{self.path}/{load_dir}",
            partitionBy=list(partition_cols),
            compression="zstd",
        )
        metrics = observation.get
        if cols_with_nulls := [name for name in required_cols if metrics[name]]:
            raise ConstraintViolation(
                f"{self.path}: null in {', '.join(cols_with_nulls)}"
            )
        return metrics["_rows"], self._folders_of(load_dir) if metrics["_rows"] else []

    def _folders_of(self, load_dir: str) -> list[str]:
        folders = [load_dir]
        for column in self._partition_columns():
            folders = [
                f"{parent}/{name}"
                for parent in folders
                for name in self._folder.names(parent)
                if column in name
            ]
        return folders

    def _count_kept(self, manifest: _Manifest, retained: Sequence[str]) -> int:
        removed = sorted(set(manifest.folders).difference(retained))
        if not removed:
            return manifest.row_count
        return manifest.row_count - self._scan(removed).count() if retained else 0

    def _check_primary_key(
        self,
        retained: Sequence[str],
        new_folders: Sequence[str],
        new_keys: DataFrame | None,
    ) -> None:
        """Validate only the rows that share a key with a new row; the rest were validated when written."""
        if self.by_month_of in self.primary_key:
            affected_months = {
                Partition.of_folder(folder).month for folder in new_folders
            }
            retained = [
                folder
                for folder in retained
                if Partition.of_folder(folder).month in affected_months
            ]
        df = self._scan(new_folders)
        if retained or new_keys is not None:
            df = self._fetch(
                [*retained, *new_folders],
                df if new_keys is None else new_keys,
                self.primary_key[0],
            )
        require_primary_key(df, self.primary_key, self.path)

    def _listing(self, version: int | None = None) -> _Manifest:
        version = self.version if version is None else version
        manifest = (
            _Manifest(**json.loads(self._folder.read_text(_get_manifest_path(version))))
            if version
            else _Manifest()
        )
        if manifest.folders and manifest.layout != self._layout:
            raise ValueError(
                f"{self.path} is stored by {manifest.layout}, not by {self._layout}"
            )
        return manifest

    def _publish(self, updated_manifest: _Manifest) -> None:
        """Commit an updated copy of the current manifest as the next version."""
        manifest = replace(
            updated_manifest, version=updated_manifest.version + 1, layout=self._layout
        )
        temp_path = f"{_MANIFEST_DIR}/{uuid4().hex}.draft"
        self._folder.create_text(temp_path, json.dumps(vars(manifest)))
        self._folder.move(temp_path, _get_manifest_path(manifest.version))


def _get_manifest_path(version: int) -> str:
    return f"{_MANIFEST_DIR}/{version:012d}.json"


def create_table(rows: DataFrame, path: str, **layout) -> Table:
    """Create or replace the table at ``path`` with the data and schema of ``rows``."""
    schema = build_schema(**{column.name: column.dataType for column in rows.schema})
    table = Table(rows.sparkSession, path, schema, **layout)
    table.replace(rows)
    return table
