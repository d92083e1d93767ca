"""Named data quality queries."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.rows import union_by_name
from tallyhouse.plans.quality import cleansing, estimates, statistics, timeliness
from tallyhouse.session import run_concurrently
from tallyhouse.sources.inputs import (
    ANALYTIC_ACCOUNTS,
    ORGANIZATIONS,
    PAYMENTS,
    POSTINGS,
    Source,
)
from tallyhouse.sources.workspace import publish_work_table, new_work_path

SEGMENTS = 9
DISTRIBUTION_CANDIDATES = (
    (POSTINGS, "transaction_id"),
    (POSTINGS, "analytic_account_number"),
    (POSTINGS, "transaction_type"),
    (PAYMENTS, "payment_id"),
    (PAYMENTS, "loan_id"),
)
JOIN_KEYS = (
    (POSTINGS, "analytic_account_number"),
    (ANALYTIC_ACCOUNTS, "organization_id"),
    (PAYMENTS, "loan_id"),
)
LARGE_SOURCES = (POSTINGS, ANALYTIC_ACCOUNTS, PAYMENTS)


def cleanse_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all postings after cleansing, including quarantined rows with their reject reason."""
    result = cleansing.store_clean_postings(
        POSTINGS.read(spark, data_dir), new_work_path(spark, "postings")
    )
    return result.clean.read().unionByName(
        cleansing.clean_postings(result.quarantine.read())
    )


def cleanse_organizations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all organizations with an id after cleansing, flagging quarantined rows as invalid."""
    organizations = ORGANIZATIONS.read(spark, data_dir)
    result = cleansing.store_clean_organizations(
        organizations, new_work_path(spark, "organizations")
    )
    invalid = result.quarantine.read().dropna(subset=ORGANIZATIONS.key)
    return result.clean.read().unionByName(cleansing.clean_organizations(invalid))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact statistics for every column of the postings table."""
    return publish_work_table(
        statistics.profile_columns(POSTINGS.read(spark, data_dir)), "column_profile"
    )


def skew_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the skew of each candidate distribution key across nine segments."""
    return union_by_name(
        statistics.measure_key_skew(
            source.read(spark, data_dir), source.name, column, SEGMENTS
        )
        for source, column in DISTRIBUTION_CANDIDATES
    )


def approx_column_distincts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of every column in the large tables."""
    per_table = (
        estimates.distinct_estimates(source.read(spark, data_dir), source.name)
        for source in LARGE_SOURCES
    )
    return publish_work_table(union_by_name(per_table), "distinct_estimates")


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate amount percentiles for each posting type."""
    return estimates.estimate_amount_quantiles(POSTINGS.read(spark, data_dir))


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent values of each join key."""
    return union_by_name(
        estimates.find_frequent_values(
            source.read(spark, data_dir), source.name, column
        )
        for source, column in JOIN_KEYS
    )


def approx_active_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and trailing 30-day active accounts."""
    return estimates.estimate_active_accounts(POSTINGS.read(spark, data_dir))


def first_window_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date range and row count of the first two years of postings, for sizing the initial load."""
    return timeliness.summarize_first_window(POSTINGS.read(spark, data_dir))


def watermark_missed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find posting versions missed by watermark-based loads that run every six hours."""
    return timeliness.find_missed_versions(POSTINGS.read(spark, data_dir))


def posting_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the delay between each posting's transaction date and its last update, by month."""
    return timeliness.profile_delays(POSTINGS.read(spark, data_dir))
