"""Rules for selecting valid postings, shared by every mart and fact table."""

from pyspark.sql import DataFrame

from tallyhouse.functions.times import truncate_to_date
from tallyhouse.operators.joins import Salting, lookup_join, semi_join
from tallyhouse.schemas import BIGINT, DATE, MONEY, TEXT, build_schema
from tallyhouse.sources.inputs import (
    ANALYTIC_ACCOUNTS,
    ORGANIZATIONS,
    POSTINGS,
    SYNTHETIC_ACCOUNTS,
)

POSTING_ID = POSTINGS.key
ACCOUNT = ANALYTIC_ACCOUNTS.key
LEDGER_ACCOUNT = SYNTHETIC_ACCOUNTS.key
ORGANIZATION = ORGANIZATIONS.key

DAILY_FACT_SCHEMA = build_schema(
    transaction_id=BIGINT,
    analytic_account_number=TEXT,
    transaction_date=DATE,
    transaction_type=TEXT,
    amount=MONEY,
)


def get_complete_postings(postings: DataFrame) -> DataFrame:
    """Return each posting's latest version if it has a date and a type, with no fallback to older versions."""
    return POSTINGS.latest(postings).dropna(
        subset=["transaction_date", "transaction_type"]
    )


def get_booked_postings(postings: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return the complete postings whose account exists in ``accounts``."""
    return semi_join(
        get_complete_postings(postings),
        accounts,
        ACCOUNT,
        Salting(postings, POSTING_ID),
    )


def join_booked_postings(postings: DataFrame, account_lookup: DataFrame) -> DataFrame:
    """Inner join the complete postings to ``account_lookup`` on the account key."""
    return lookup_join(
        get_complete_postings(postings),
        account_lookup,
        ACCOUNT,
        how="inner",
        salting=Salting(postings, POSTING_ID),
    )


def build_daily_facts(postings: DataFrame, accounts: DataFrame) -> DataFrame:
    """Build fact rows from booked postings, keeping natural keys and truncating timestamps to dates."""
    booked = get_booked_postings(postings, accounts)
    return booked.withColumn(
        "transaction_date", truncate_to_date("transaction_date")
    ).select(*DAILY_FACT_SCHEMA.names)
