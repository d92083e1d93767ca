"""Named extracts."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    format_string,
    lit,
    make_dt_interval,
    md5,
)

from tallyhouse.business_calendar import RUN_TIMES, TODAY
from tallyhouse.functions.columns import holds
from tallyhouse.functions.times import (
    EPOCH,
    truncate_to_date,
    add_years,
    seconds_between,
    timestamp_literal,
)
from tallyhouse.operators.filters import (
    LOOKBACK_DAYS,
    changed_since,
    since,
    within_lookback,
    within_trailing_years,
)
from tallyhouse.operators.joins import semi_join, anti_join
from tallyhouse.operators.rows import limit_deterministically, union_by_name
from tallyhouse.plans.extracts.conversions import cast_to_ledger_types
from tallyhouse.plans.ledger import ACCOUNT, ORGANIZATION, POSTING_ID
from tallyhouse.plans.replica.sync import filter_open_loan_payments, filter_open_loans
from tallyhouse.schemas import DOUBLE, TEXT
from tallyhouse.sources.inputs import (
    ACCOUNTING_SOURCES,
    ANALYTIC_ACCOUNTS,
    LOAD_WATERMARKS,
    LOANS,
    ORGANIZATIONS,
    PAYMENTS,
    PAYMENTS_REPLICA,
    POSTINGS,
    Source,
    read_sources,
)
from tallyhouse.sources.watermarks import max_audit_timestamp, get_watermark
from tallyhouse.sources.workspace import publish_work_table


def _read_stored_watermark(
    spark: SparkSession, data_dir: str, source: Source
) -> datetime:
    return get_watermark(LOAD_WATERMARKS.read(spark, data_dir), source.name)


def table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all payments with their declared schema."""
    return PAYMENTS.read(spark, data_dir)


def postings_changed_since(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return posting rows created or updated since the stored watermark, with a flag for each change type."""
    watermark = _read_stored_watermark(spark, data_dir, POSTINGS)
    changed = POSTINGS.read(spark, data_dir).where(changed_since(watermark))
    return changed.select(
        "*",
        holds(since("created_at", watermark)).alias("created_since"),
        holds(since("updated_at", watermark)).alias("updated_since"),
    )


def accounts_updated_since(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return account versions updated since the stored watermark, i.e. those that would affect the balance mart."""
    watermark = _read_stored_watermark(spark, data_dir, ANALYTIC_ACCOUNTS)
    return ANALYTIC_ACCOUNTS.read(spark, data_dir).where(since("updated_at", watermark))


def payments_in_lookback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return payments dated or corrected in the last 14 days."""
    return PAYMENTS.read(spark, data_dir).where(within_lookback(TODAY))


def postings_in_trailing_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return posting rows dated in the last two years or in the future."""
    return POSTINGS.read(spark, data_dir).where(within_trailing_years(TODAY, 2))


def open_loan_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return loan rows whose status exactly matches the open status."""
    return filter_open_loans(LOANS.read(spark, data_dir))


def open_loan_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all payments for open loans, without fan-out from duplicate loan rows."""
    return filter_open_loan_payments(*read_sources(spark, data_dir, PAYMENTS, LOANS))


def stored_upsert_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize today's rolling upsert batch as a table."""
    return publish_work_table(
        open_loan_payments(spark, data_dir).where(within_lookback(TODAY)),
        "upsert_batch",
    )


def replica_without_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return replica rows whose key is not in today's rolling upsert batch."""
    batch = open_loan_payments(spark, data_dir).where(within_lookback(TODAY))
    return anti_join(PAYMENTS_REPLICA.read(spark, data_dir), batch, PAYMENTS.key)


def payments_missing_from_replica(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return source payments whose id is not yet in the replica."""
    return anti_join(
        *read_sources(spark, data_dir, PAYMENTS, PAYMENTS_REPLICA), PAYMENTS.key
    )


def distinct_account_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate account versions, ignoring arrival time."""
    return ANALYTIC_ACCOUNTS.read(spark, data_dir).drop("arrived_at").distinct()


def current_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each posting."""
    return POSTINGS.latest(POSTINGS.read(spark, data_dir))


def organization_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute each known organization's total current balance, for reconciliation with the incremental mart."""
    accounts, organizations = read_sources(
        spark, data_dir, ANALYTIC_ACCOUNTS, ORGANIZATIONS
    )
    totals = (
        ANALYTIC_ACCOUNTS.latest(accounts)
        .groupBy(ORGANIZATION)
        .agg(F.sum("balance").alias("total_balance"))
    )
    return semi_join(totals, organizations, ORGANIZATION)


def newest_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest change timestamp for each accounting source."""
    return union_by_name(
        source.read(spark, data_dir).agg(
            lit(source.name).alias("table_name"), max_audit_timestamp()
        )
        for source in ACCOUNTING_SOURCES
    )


def fact_shaped_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each posting row to fact columns: its keys, day, amount and a count of one."""
    day = truncate_to_date("transaction_date").alias("posting_day")
    count = lit(1).alias("transaction_count")
    return POSTINGS.read(spark, data_dir).select(
        POSTING_ID, ACCOUNT, day, "amount", count
    )


def stamped_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a snapshot of current balances, with the run's date and timestamp as audit columns."""
    run_at = timestamp_literal(RUN_TIMES[-1])
    current = ANALYTIC_ACCOUNTS.latest(ANALYTIC_ACCOUNTS.read(spark, data_dir))
    return current.select(
        ACCOUNT,
        "balance",
        truncate_to_date(run_at).alias("load_date"),
        run_at.alias("last_updated"),
    )


def payments_in_ledger_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast payments to ledger types. Amounts are rounded half up to cents, and failed casts become null."""
    return cast_to_ledger_types(PAYMENTS.read(spark, data_dir))


def posting_deadlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each posting row's entry delay and when it expires from the lookback and two-year windows."""
    transaction_date = col("transaction_date")
    return POSTINGS.read(spark, data_dir).select(
        POSTING_ID,
        (transaction_date + make_dt_interval(lit(LOOKBACK_DAYS))).alias(
            "lookback_ends_at"
        ),
        add_years(transaction_date, 2).alias("window_ends_at"),
        seconds_between(transaction_date, "created_at")
        .cast(DOUBLE)
        .alias("entry_delay_seconds"),
    )


def posting_change_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each posting row's update time, falling back to its creation time and then to the epoch."""
    changed_at = coalesce("updated_at", "created_at", timestamp_literal(EPOCH)).alias(
        "changed_at"
    )
    return POSTINGS.read(spark, data_dir).select(POSTING_ID, "arrived_at", changed_at)


def daily_arrival_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format one message per source and day with the number of rows that arrived."""
    arrivals = union_by_name(
        source.read(spark, data_dir).select(
            lit(source.name).alias("table_name"),
            truncate_to_date("arrived_at").alias("day"),
        )
        for source in ACCOUNTING_SOURCES
    )
    message = format_string(
        "Table %s on %s. Rows arrived: %d",
        "table_name",
        col("day").cast(TEXT),
        F.count("*"),
    )
    return arrivals.groupBy("table_name", "day").agg(message.alias("message"))


def description_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the MD5 of each posting row's description, to compare with the source without transferring the text."""
    digest = md5("description").alias("description_md5")
    return POSTINGS.read(spark, data_dir).select(POSTING_ID, "arrived_at", digest)
