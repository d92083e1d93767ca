"""Source table definitions and their schemas."""

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from tallyhouse.operators.rows import get_latest_rows
from tallyhouse.schemas import (
    BIGINT,
    DATE,
    EXACT_AMOUNT,
    MONEY,
    TEXT,
    TIMESTAMP,
    build_schema,
)


@dataclass(frozen=True)
class Source:
    """A source table keyed by its first column. Keys may repeat because each row is one version of a record."""

    name: str
    schema: StructType
    recency: tuple[str, ...] = ("updated_at", "arrived_at")
    """The ordering columns used to select the latest version of a key."""
    ties_are_copies: bool = False
    """Whether versions that tie on ``recency`` are exact duplicates, so no tiebreaker columns are needed."""

    @property
    def key(self) -> str:
        return self.schema.names[0]

    @property
    def columns(self) -> list[str]:
        return list(self.schema.names)

    def read(self, spark: SparkSession, source_dir: str) -> DataFrame:
        """Read ``<source_dir>/<name>.parquet``, which can be a single file or a directory."""
        return spark.read.schema(self.schema).parquet(
            f"{source_dir}/{self.name}.parquet"
        )

    def read_checked(
        self, spark: SparkSession, source_dir: str, optional: Collection[str] = ()
    ) -> DataFrame:
        """Like :meth:`read`, but raise on missing required columns and omit missing ``optional`` columns."""
        actual_columns = {
            name.lower()
            for name in spark.read.parquet(f"{source_dir}/{self.name}.parquet").columns
        }
        missing_columns = [name for name in self.columns if name not in actual_columns]
        if missing_required := [
            name for name in missing_columns if name not in optional
        ]:
            raise ValueError(
                f"{self.name} in {source_dir} lacks {', '.join(missing_required)}"
            )
        return self.read(spark, source_dir).drop(*missing_columns)

    def latest(self, versions_df: DataFrame) -> DataFrame:
        """Return the latest version of each non-null key. The remaining columns break ties, in schema order."""
        tiebreakers = [
            name for name in self.columns if name not in (self.key, *self.recency)
        ]
        order_by = (
            self.recency if self.ties_are_copies else (*self.recency, *tiebreakers)
        )
        return get_latest_rows(
            versions_df.where(col(self.key).isNotNull()), [self.key], order_by
        )


_AUDIT_COLUMNS = {"created_at": TIMESTAMP, "updated_at": TIMESTAMP}
_VERSION_COLUMNS = {**_AUDIT_COLUMNS, "arrived_at": TIMESTAMP}

POSTINGS = Source(
    "postings",
    build_schema(
        transaction_id=BIGINT,
        analytic_account_number=TEXT,
        amount=MONEY,
        transaction_date=TIMESTAMP,
        transaction_type=TEXT,
        description=TEXT,
        **_VERSION_COLUMNS,
    ),
    ties_are_copies=True,
)

ANALYTIC_ACCOUNTS = Source(
    "analytic_accounts",
    build_schema(
        analytic_account_number=TEXT,
        organization_id=BIGINT,
        synthetic_account_number=TEXT,
        balance=MONEY,
        **_VERSION_COLUMNS,
    ),
)

SYNTHETIC_ACCOUNTS = Source(
    "synthetic_accounts",
    build_schema(
        synthetic_account_number=TEXT,
        description=TEXT,
        account_type=TEXT,
        **_VERSION_COLUMNS,
    ),
)

ORGANIZATIONS = Source(
    "organizations",
    build_schema(
        organization_id=BIGINT,
        organization_name=TEXT,
        registration_number=TEXT,
        address=TEXT,
        contact_info=TEXT,
        **_VERSION_COLUMNS,
    ),
)

BRANCH_ORGANIZATIONS = Source(
    "branch_organizations",
    build_schema(
        organization_id=BIGINT,
        organization_name=TEXT,
        registration_number=TEXT,
        address=TEXT,
    ),
    recency=(),
)

LOANS = Source(
    "loans",
    build_schema(
        loan_id=BIGINT,
        customer_id=BIGINT,
        product_id=BIGINT,
        amount=EXACT_AMOUNT,
        start_date=DATE,
        end_date=DATE,
        status=TEXT,
        **_AUDIT_COLUMNS,
    ),
    recency=("updated_at",),
)

PAYMENTS = Source(
    "payments",
    build_schema(
        payment_id=BIGINT,
        loan_id=BIGINT,
        payment_date=DATE,
        amount=EXACT_AMOUNT,
        **_AUDIT_COLUMNS,
    ),
    recency=("updated_at",),
)

PAYMENTS_REPLICA = Source("payments_replica", PAYMENTS.schema, PAYMENTS.recency)

LANDING_LINES = Source(
    "landing_lines",
    build_schema(file_name=TEXT, line_no=BIGINT, line_text=TEXT),
    recency=(),
)

LOAD_WATERMARKS = Source(
    "load_marks", build_schema(table_name=TEXT, last_load_date=TIMESTAMP), recency=()
)

ACCOUNTING_SOURCES = (POSTINGS, ANALYTIC_ACCOUNTS, SYNTHETIC_ACCOUNTS, ORGANIZATIONS)

# Loan status values as they appear in the lending system.
LOAN_OPEN = "Открыт"
LOAN_CLOSED = "Закрыт"
LOAN_OVERDUE = "Просрочен"


def read_sources(
    spark: SparkSession, source_dir: str, *sources: Source
) -> list[DataFrame]:
    """Read source tables from ``source_dir`` and return them in the given order."""
    return [source.read(spark, source_dir) for source in sources]
