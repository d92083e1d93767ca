"""Named mart queries. Queries for materialized marts write the table and read it back."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans.marts import balances, turnover
from tallyhouse.plans.marts.accounts import build_chart_of_accounts, wide_accounts
from tallyhouse.sources.inputs import (
    ANALYTIC_ACCOUNTS,
    ORGANIZATIONS,
    POSTINGS,
    SYNTHETIC_ACCOUNTS,
    read_sources,
)
from tallyhouse.sources.workspace import publish_work_table

BALANCE_QUARTER = (date(2025, 1, 1), date(2025, 3, 31))


def _read_ledger_sources(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return read_sources(spark, data_dir, POSTINGS, ANALYTIC_ACCOUNTS)


def _read_wide_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return wide_accounts(
        *read_sources(
            spark, data_dir, ANALYTIC_ACCOUNTS, SYNTHETIC_ACCOUNTS, ORGANIZATIONS
        )
    )


def accounts_denormalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish current accounts enriched with organization and ledger account attributes."""
    return publish_work_table(_read_wide_accounts(spark, data_dir), "wide_accounts")


def mart_daily_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every account's end-of-day balance for each day of Q1 2025."""
    daily = balances.daily_balances(
        *_read_ledger_sources(spark, data_dir), *BALANCE_QUARTER
    )
    return publish_work_table(
        daily, "daily_balances", by_month_of="balance_date", regroup=False
    )


def mart_trial_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the monthly trial balance per ledger account."""
    return publish_work_table(
        balances.trial_balance(*_read_ledger_sources(spark, data_dir)), "trial_balance"
    )


def account_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every account's statement lines with the running balance."""
    return balances.build_statement_lines(*_read_ledger_sources(spark, data_dir))


def balance_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile stored account balances with the balances derived from postings."""
    return balances.reconcile_balances(*_read_ledger_sources(spark, data_dir))


def mart_account_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish inflow, outflow and net turnover per account and quarter."""
    return publish_work_table(
        turnover.account_turnover(*_read_ledger_sources(spark, data_dir)),
        "account_turnover",
    )


def mart_category_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish monthly turnover broken down by posting type."""
    return publish_work_table(
        turnover.category_breakdown(*_read_ledger_sources(spark, data_dir)),
        "category_breakdown",
    )


def star_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate posting amounts and counts by organization, ledger account type and year."""
    group_columns = ["organization_id", "account_type", "organization_name"]
    totals = turnover.compute_yearly_totals(
        POSTINGS.read(spark, data_dir),
        _read_wide_accounts(spark, data_dir),
        group_columns,
    )
    return totals.select(
        "organization_id",
        "account_type",
        "posting_year",
        "organization_name",
        "total_amount",
        "posting_count",
        "account_count",
    )


def turnover_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up turnover with subtotals at each level of the chart of accounts."""
    chart = build_chart_of_accounts(
        *read_sources(spark, data_dir, ANALYTIC_ACCOUNTS, SYNTHETIC_ACCOUNTS)
    )
    return turnover.compute_chart_rollup(POSTINGS.read(spark, data_dir), chart)


def top_accounts_per_organization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three accounts by turnover in each organization."""
    return turnover.get_top_accounts(*_read_ledger_sources(spark, data_dir))
