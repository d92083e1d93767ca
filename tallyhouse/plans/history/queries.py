"""Named history queries."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyhouse.business_calendar import RUN_TIMES
from tallyhouse.functions.times import timestamp_literal
from tallyhouse.plans.history import accounts, audit, corrections
from tallyhouse.plans.ledger import DAILY_FACT_SCHEMA
from tallyhouse.sources.inputs import (
    ANALYTIC_ACCOUNTS,
    ORGANIZATIONS,
    POSTINGS,
    SYNTHETIC_ACCOUNTS,
    read_sources,
)
from tallyhouse.sources.workspace import publish_work_table, new_work_path

BALANCE_SHEET_MONTHS = (date(2022, 1, 1), date(2025, 3, 1))
RELOADED_MONTHS = (date(2024, 10, 1), date(2024, 11, 1), date(2024, 12, 1))


def scd2_accounts_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SCD2 account history after three incremental runs, with late-arriving versions in effective order."""
    history = accounts.get_account_history_table(
        spark, new_work_path(spark, "account_history")
    )
    for run_at in RUN_TIMES:
        accounts.load_account_history(
            history, ANALYTIC_ACCOUNTS.read(spark, data_dir), run_at
        )
    return history.read()


def scd2_postings_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each posting to its account's state as of the transaction time."""
    return accounts.join_account_state(
        *read_sources(spark, data_dir, POSTINGS, ANALYTIC_ACCOUNTS)
    )


def account_organization_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's owner and owner name by validity period."""
    return accounts.build_ownership_timeline(
        *read_sources(spark, data_dir, ANALYTIC_ACCOUNTS, ORGANIZATIONS)
    )


def month_end_balance_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum stored balances by ledger account at every month end from January 2022 to March 2025."""
    versions = read_sources(spark, data_dir, ANALYTIC_ACCOUNTS, SYNTHETIC_ACCOUNTS)
    return publish_work_table(
        accounts.compute_month_end_balances(*versions, *BALANCE_SHEET_MONTHS),
        "balance_sheet",
    )


def fact_corrections_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact table after merging corrections over three incremental runs."""
    fact = corrections.get_corrected_fact_table(
        spark, new_work_path(spark, "corrected_fact")
    )
    staged = read_sources(spark, data_dir, POSTINGS, ANALYTIC_ACCOUNTS)
    for run_at in RUN_TIMES:
        corrections.load_corrections(fact, *staged, run_at)
    return fact.read()


def fact_month_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the fact table as of the start of 2025, then reload the last quarter of 2024 from staging."""
    fact = corrections.get_corrected_fact_table(
        spark, new_work_path(spark, "corrected_fact")
    )
    staged = read_sources(spark, data_dir, POSTINGS, ANALYTIC_ACCOUNTS)
    *_, loaded_at, reloaded_at = RUN_TIMES
    corrections.load_corrections(fact, *staged, loaded_at)
    corrections.reload_months(fact, *staged, RELOADED_MONTHS, reloaded_at)
    return fact.read().select(
        *DAILY_FACT_SCHEMA.names,
        (col("merged_at") == timestamp_literal(reloaded_at)).alias("reloaded")
    )


def posting_amendment_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the changes made by each posting correction."""
    return audit.find_amendments(POSTINGS.read(spark, data_dir))


def monthly_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each month's total at close with its total after late-arriving postings and corrections."""
    return audit.compute_restatements(POSTINGS.read(spark, data_dir))
