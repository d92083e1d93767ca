"""Schemas and storage layout of the warehouse tables."""

import json
from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from tallyhouse.operators.filters import CHANGE_TIMESTAMP_COLUMNS
from tallyhouse.schemas import (
    BIGINT,
    DATE,
    DOUBLE,
    INT,
    MONEY,
    MONEY_TOTAL,
    TEXT,
    TIMESTAMP,
    drop_fields,
    build_schema,
)
from tallyhouse.sources.files import HadoopDirectory
from tallyhouse.sources.inputs import (
    ANALYTIC_ACCOUNTS,
    ORGANIZATIONS,
    POSTINGS,
    SYNTHETIC_ACCOUNTS,
    Source,
)
from tallyhouse.sources.partitioning import HashPartitioner
from tallyhouse.sources.table import Table
from tallyhouse.sources.watermarks import WatermarkStore

STAGING = "staging"
CORE = "core"
MART = "mart"

_LAYOUT_FILE = "layout.json"


@dataclass(frozen=True)
class Dimension:
    """Definition of a dimension and the staged source table it is loaded from."""

    name: str
    source: Source
    natural_key: str
    surrogate_key: str
    attributes: tuple[str, ...] = ()
    """Columns taken from the member's latest version."""
    labels: Mapping[str, str] = field(default_factory=dict)
    """String columns with the same constant value for every member."""

    @classmethod
    def of(cls, source: Source, surrogate_key: str) -> "Dimension":
        """Define a dimension with one member per key of ``source`` and all of its business columns."""
        attributes = tuple(
            name for name in source.columns if name not in (source.key, "arrived_at")
        )
        return cls(source.name, source, source.key, surrogate_key, attributes)

    @property
    def schema(self) -> StructType:
        return build_schema(
            **{self.surrogate_key: BIGINT},
            **{
                name: self.source.schema[name].dataType
                for name in (self.natural_key, *self.attributes)
            },
            **dict.fromkeys(self.labels, TEXT),
            loaded_at=TIMESTAMP,
            changed_at=TIMESTAMP,
        )


ACCOUNT_DIMENSION = Dimension.of(ANALYTIC_ACCOUNTS, "analytic_account_key")
LEDGER_DIMENSION = Dimension.of(SYNTHETIC_ACCOUNTS, "synthetic_account_key")
ORGANIZATION_DIMENSION = Dimension.of(ORGANIZATIONS, "organization_key")
TYPE_DIMENSION = Dimension(
    "transaction_types",
    POSTINGS,
    natural_key="transaction_type",
    surrogate_key="transaction_type_key",
    labels={"description": "Auto-added from staging"},
)
DIMENSIONS = (
    ACCOUNT_DIMENSION,
    LEDGER_DIMENSION,
    ORGANIZATION_DIMENSION,
    TYPE_DIMENSION,
)

_KEYED_POSTING_SCHEMA = build_schema(
    transaction_id=BIGINT,
    analytic_account_key=BIGINT,
    analytic_account_number=TEXT,
    transaction_date=DATE,
    transaction_type_key=BIGINT,
    transaction_type=TEXT,
    amount=MONEY,
)


@dataclass(frozen=True)
class Warehouse:
    """The tables under one root directory, stored at ``<root>/<layer>/<table>``."""

    spark: SparkSession
    root: str
    dimensions_of: "Warehouse | None" = None
    """Another warehouse whose dimensions this one shares, so they are loaded once for both fact tables."""

    @classmethod
    def with_buckets(
        cls, spark: SparkSession, root: str, num_buckets: int
    ) -> "Warehouse":
        """Create a warehouse whose large tables are bucketed by distribution key. All later loads use this layout."""
        directory = HadoopDirectory(spark, root)
        if num_buckets < 1 or directory.names():
            raise ValueError(
                f"a positive number of buckets must be chosen while {root} is still empty"
            )
        directory.create_text(_LAYOUT_FILE, json.dumps({"buckets": num_buckets}))
        return cls(spark, root)

    @cached_property
    def buckets(self) -> int | None:
        """The bucket count passed to :meth:`with_buckets`, or ``None`` if the warehouse is not bucketed."""
        directory = HadoopDirectory(self.spark, self.root)
        return (
            json.loads(directory.read_text(_LAYOUT_FILE))["buckets"]
            if directory.exists(_LAYOUT_FILE)
            else None
        )

    def _distributed_by(self, key: str) -> HashPartitioner | None:
        return self.buckets and HashPartitioner(key, self.buckets)

    def table(self, layer: str, name: str, schema: StructType, **options) -> Table:
        """Return a table in the given layer, passing ``options`` through to :class:`Table`."""
        return Table(self.spark, f"{self.root}/{layer}/{name}", schema, **options)

    def watermarks(self, layer: str) -> WatermarkStore:
        """Return the watermark store for the given layer."""
        return WatermarkStore(self.spark, f"{self.root}/{layer}/watermarks")

    def staging(self, source: Source) -> Table:
        """Return a source's staging table: every extracted row version, unmodified, with its run's start time.

        Rows are partitioned by the month of their latest timestamp, so loads of recent rows can prune old partitions.
        """
        timestamp_columns = (*CHANGE_TIMESTAMP_COLUMNS, "arrived_at")
        return self.table(
            STAGING,
            source.name,
            build_schema(*source.schema, staged_at=TIMESTAMP),
            by_month_of=(*timestamp_columns, "staged_at"),
            slices=self._distributed_by(source.key) if source == POSTINGS else None,
            sorted_by=[source.key],
            searched_times=timestamp_columns,
            regroup=False,
        )

    def dimension(self, dimension: Dimension) -> Table:
        """Return a dimension table: one row per member, with the run times of its insert and last update."""
        return (self.dimensions_of or self).table(
            CORE, dimension.name, dimension.schema
        )

    @property
    def fact_transactions(self) -> Table:
        """One row per posting as first loaded. Natural keys are denormalized to save readers two joins."""
        schema = build_schema(
            *_KEYED_POSTING_SCHEMA,
            transaction_count=INT,
            created_at=TIMESTAMP,
            updated_at=TIMESTAMP,
            loaded_at=TIMESTAMP,
        )
        return self.table(
            CORE,
            "fact_transactions",
            schema,
            by_month_of="transaction_date",
            slices=self._distributed_by(ANALYTIC_ACCOUNTS.key),
            sorted_by=[POSTINGS.key],
            not_null=["transaction_date"],
        )

    @property
    def skipped_postings(self) -> Table:
        """One row each time a posting is quarantined (with the reason) or released. Descriptions stay in staging."""
        schema = build_schema(
            *drop_fields(POSTINGS.schema, "description"),
            skip_reason=TEXT,
            tried_at=TIMESTAMP,
        )
        return self.table(CORE, "skipped_postings", schema, sorted_by=[POSTINGS.key])

    @property
    def organization_balances(self) -> Table:
        """One row per organization, as of the last run that detected a change to one of its accounts."""
        schema = build_schema(
            organization_key=BIGINT,
            organization_id=BIGINT,
            total_balance=MONEY_TOTAL,
            last_updated=TIMESTAMP,
        )
        return self.table(MART, "organization_balances", schema)

    @property
    def transactions_history(self) -> Table:
        """One row per posting and load date. Each run writes to a single month, so no repartitioning is needed."""
        schema = build_schema(*_KEYED_POSTING_SCHEMA, load_date=DATE, update_date=DATE)
        return self.table(
            MART,
            "transactions_history",
            schema,
            by_month_of="load_date",
            slices=self._distributed_by(POSTINGS.key),
            sorted_by=[POSTINGS.key],
            not_null=schema.names,
            zstd_level=5,
            regroup=False,
        )

    @property
    def monthly_transactions(self) -> Table:
        """One row per account and month, with the dates of the first and last runs that contributed to it."""
        schema = build_schema(
            analytic_account_number=TEXT,
            transaction_month=DATE,
            total_amount=MONEY_TOTAL,
            transaction_count=BIGINT,
            load_date=DATE,
            update_date=DATE,
        )
        return self.table(
            MART,
            "monthly_transactions",
            schema,
            by_month_of="transaction_month",
            not_null=schema.names,
            primary_key=["analytic_account_number", "transaction_month"],
        )

    @property
    def run_reports(self) -> Table:
        """One row per completed refresh and table."""
        count_fields = dict.fromkeys(
            ("rows_inserted", "rows_updated", "row_count"), BIGINT
        )
        schema = build_schema(
            run_at=TIMESTAMP,
            layer=TEXT,
            table_name=TEXT,
            **count_fields,
            execution_seconds=DOUBLE,
        )
        return self.table(MART, "run_reports", schema)
