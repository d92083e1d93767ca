"""The denormalized account dimension."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallyhouse.operators.joins import Salting, lookup_join
from tallyhouse.plans.ledger import ACCOUNT, LEDGER_ACCOUNT, ORGANIZATION
from tallyhouse.sources.inputs import (
    ANALYTIC_ACCOUNTS,
    ORGANIZATIONS,
    SYNTHETIC_ACCOUNTS,
)


def build_chart_of_accounts(
    accounts: DataFrame, ledger_accounts: DataFrame
) -> DataFrame:
    """Enrich current accounts with their ledger account's description and type, null if there is no match."""
    current_accounts = ANALYTIC_ACCOUNTS.latest(accounts).select(
        ACCOUNT, ORGANIZATION, LEDGER_ACCOUNT, "balance"
    )
    ledger_lookup = SYNTHETIC_ACCOUNTS.latest(ledger_accounts).select(
        LEDGER_ACCOUNT, col("description").alias("ledger_description"), "account_type"
    )
    return lookup_join(current_accounts, ledger_lookup, LEDGER_ACCOUNT)


def wide_accounts(
    accounts: DataFrame, ledger_accounts: DataFrame, organizations: DataFrame
) -> DataFrame:
    """Enrich the chart of accounts with organization attributes so that reports need no further joins."""
    attributes = ["organization_name", "registration_number", "address", "contact_info"]
    organization_lookup = ORGANIZATIONS.latest(organizations).select(
        ORGANIZATION, *attributes
    )
    chart = build_chart_of_accounts(accounts, ledger_accounts)
    denormalized = lookup_join(
        chart, organization_lookup, ORGANIZATION, salting=Salting(accounts, ACCOUNT)
    )
    return denormalized.select(
        ACCOUNT,
        ORGANIZATION,
        LEDGER_ACCOUNT,
        "balance",
        *attributes,
        "ledger_description",
        "account_type"
    )
