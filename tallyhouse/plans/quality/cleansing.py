"""Cleanse source rows for the core layer. Rejected rows keep their original values."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from tallyhouse.functions.columns import ColumnOrName
from tallyhouse.functions.text import (
    NO_BREAK_SPACE,
    WHITESPACE,
    ascii_lower,
    normalize_code,
    null_unless_matches,
    matches,
    null_if_empty,
    collapse_whitespace,
    remove_characters,
)
from tallyhouse.plans.ledger import ACCOUNT, ORGANIZATION, POSTING_ID
from tallyhouse.reports import log_outcome
from tallyhouse.session import cached
from tallyhouse.sources.inputs import ORGANIZATIONS, POSTINGS
from tallyhouse.sources.table import Table, create_table


def _normalize_account_number() -> Column:
    return null_if_empty(remove_characters(ACCOUNT, " -"))


def posting_reject_reason() -> Column:
    """Return the reason a posting fails validation after normalization, or null if it is valid."""
    return (
        when(_normalize_account_number().isNull(), "no_account")
        .when(~matches(_normalize_account_number(), "[0-9]{20}"), "bad_account")
        .when(col("transaction_date").isNull(), "no_date")
    )


def clean_postings(postings: DataFrame) -> DataFrame:
    """Normalize the account number, type and description, and default ``updated_at`` to ``created_at``."""
    return postings.select(
        POSTING_ID,
        _normalize_account_number().alias(ACCOUNT),
        "amount",
        "transaction_date",
        coalesce(normalize_code("transaction_type"), lit("unknown")).alias(
            "transaction_type"
        ),
        collapse_whitespace("description").alias("description"),
        coalesce("updated_at", "created_at").alias("updated_at"),
        "reject_reason",
    )


def registration_number(column: ColumnOrName) -> Column:
    """Strip spaces and hyphens from a registration number. Return null unless the result is 13 digits."""
    return null_unless_matches(remove_characters(column, " -"), "[0-9]{13}")


def _normalize_whitespace(column: str) -> Column:
    return collapse_whitespace(column, WHITESPACE + NO_BREAK_SPACE)


def organization_reject_reason() -> Column:
    """Return the reason an organization's identifying fields fail validation, or null if they are valid."""
    return (
        when(col(ORGANIZATION).isNull(), "no_id")
        .when(_normalize_whitespace("organization_name").isNull(), "no_name")
        .when(
            registration_number(_normalize_whitespace("registration_number")).isNull(),
            "bad_registration_number",
        )
    )


def clean_organizations(organizations: DataFrame) -> DataFrame:
    """Normalize the name and address, and parse the registration number, email and phone (null if malformed)."""
    return organizations.withColumn(
        "contact", _normalize_whitespace("contact_info")
    ).select(
        ORGANIZATION,
        _normalize_whitespace("organization_name").alias("organization_name"),
        registration_number(_normalize_whitespace("registration_number")).alias(
            "registration_number"
        ),
        _normalize_whitespace("address").alias("address"),
        ascii_lower(null_unless_matches(col("contact"), "[^ @]+@[^ @]+")).alias(
            "email"
        ),
        null_unless_matches(remove_characters("contact", " "), r"\+[0-9]{7,15}").alias(
            "phone"
        ),
        col("reject_reason").isNull().alias("is_valid"),
    )


@dataclass(frozen=True)
class CleansingCounts:
    """Input row counts by outcome. ``duplicates`` covers both superseded and repeated versions."""

    duplicates: int
    accepted: int
    rejected: int


@dataclass(frozen=True)
class CleansingResult:
    """The clean and quarantine tables written by a cleansing job, with its row counts."""

    clean: Table
    quarantine: Table
    counts: CleansingCounts


def store_clean_postings(postings: DataFrame, root: str) -> CleansingResult:
    """Write each posting's latest version to the clean or quarantine table under ``root``."""
    return _store_clean_and_rejected(
        postings,
        POSTINGS.latest(postings),
        posting_reject_reason(),
        clean_postings,
        root,
    )


def store_clean_organizations(organizations: DataFrame, root: str) -> CleansingResult:
    """Write each organization's latest version to the clean or quarantine table. Quarantine all null-id rows."""
    latest = ORGANIZATIONS.latest(organizations).unionByName(
        organizations.where(col(ORGANIZATION).isNull())
    )
    return _store_clean_and_rejected(
        organizations, latest, organization_reject_reason(), clean_organizations, root
    )


def _store_clean_and_rejected(
    versions: DataFrame,
    latest: DataFrame,
    reason: Column,
    clean_fn: Callable[[DataFrame], DataFrame],
    root: str,
) -> CleansingResult:
    is_accepted = col("reject_reason").isNull()
    with cached(latest.withColumn("reject_reason", reason)) as validated:
        clean_table = create_table(
            clean_fn(validated.where(is_accepted)), f"{root}/clean"
        )
        quarantine_table = create_table(
            validated.where(~is_accepted), f"{root}/quarantine"
        )
    accepted_count = clean_table.read().count()
    rejected_count = quarantine_table.read().count()
    counts = CleansingCounts(
        versions.count() - accepted_count - rejected_count,
        accepted_count,
        rejected_count,
    )
    return CleansingResult(clean_table, quarantine_table, log_outcome(root, counts))
