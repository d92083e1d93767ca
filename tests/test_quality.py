"""Tests for the tables written by data quality checks and the error bounds of approximate queries."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta

import pytest

from tallyhouse.plans.quality import cleansing, queries
from tallyhouse.sources.inputs import ORGANIZATIONS, PAYMENTS, POSTINGS
from tallyhouse.sql import load_sql
from tests.support import create_source_df, listed, make_organization, posting, run_sql


def read_parquet_recursive(spark, path):
    return spark.read.option("recursiveFileLookup", True).parquet(str(path))


def test_rejected_postings_keep_their_original_values(spark, tmp_path):
    valid_posting = posting(
        1,
        account="0123456789-0123456789 ",
        transaction_type=" FEE",
        description=" a\r\n b",
    )
    postings_df = create_source_df(
        spark, POSTINGS, valid_posting, valid_posting, posting(2, account=" - ")
    )
    result = cleansing.store_clean_postings(postings_df, str(tmp_path))
    assert result.counts == cleansing.CleansingCounts(
        duplicates=1, accepted=1, rejected=1
    )
    assert listed(
        result.quarantine.read(), "analytic_account_number", "reject_reason"
    ) == [(" - ", "no_account")]
    clean_df = result.clean.read()
    assert listed(
        cleansing.clean_postings(clean_df.withColumn("created_at", clean_df.updated_at))
    ) == listed(clean_df)


def test_invalid_organizations_are_quarantined(spark, tmp_path):
    rows = [
        make_organization(None),
        make_organization(1, " "),
        make_organization(2),
        make_organization(3, registration_number="1" * 13),
    ]
    result = cleansing.store_clean_organizations(
        create_source_df(spark, ORGANIZATIONS, *rows), str(tmp_path)
    )
    expected_reasons = [(None, "no_id"), (1, "no_name"), (2, "bad_registration_number")]
    assert (
        listed(result.quarantine.read(), "organization_id", "reject_reason")
        == expected_reasons
    )


@pytest.fixture(params=["sf0.01", "awkward"])
def data_dir(request, data_root, awkward_dir):
    return awkward_dir if request.param == "awkward" else f"{data_root}/{request.param}"


def get_column_values(data_dir, table, column):
    return run_sql(f"SELECT {column} FROM {table}", data_dir)[column].to_pylist()


def current_postings(data_dir):
    return run_sql(load_sql("plans.extracts", "current_postings"), data_dir).to_pylist()


def approx_count(count):
    return pytest.approx(count, rel=0.05, abs=2)


def test_approx_distinct_counts_are_within_tolerance(spark, data_dir):
    for (
        table,
        column,
        row_count,
        null_count,
        estimate,
    ) in queries.approx_column_distincts(spark, data_dir).collect():
        values = get_column_values(data_dir, table, column)
        assert (row_count, null_count, estimate) == (
            len(values),
            values.count(None),
            approx_count(len(set(values) - {None})),
        )


def test_approx_quantiles_are_within_rank_error_bounds(spark, data_dir):
    amounts_by_type = defaultdict(list)
    for row in sorted(current_postings(data_dir), key=lambda row: row["amount"]):
        amounts_by_type[row["transaction_type"]].append(row["amount"])
    estimates = queries.approx_amount_quantiles(spark, data_dir).collect()
    assert len(estimates) == 6 * len(amounts_by_type)
    for transaction_type, percentile, row_count, estimate in estimates:
        assert row_count == len(amounts_by_type[transaction_type])
        assert estimate in amounts_by_type[transaction_type]
        assert (
            bisect_left(amounts_by_type[transaction_type], estimate)
            <= (percentile / 100 + 0.001) * row_count + 1
        )
        assert (
            bisect_right(amounts_by_type[transaction_type], estimate)
            >= (percentile / 100 - 0.001) * row_count - 1
        )


def test_approx_hot_keys_match_exact_counts(spark, data_dir):
    expected = []
    for source, column in queries.JOIN_KEYS:
        counts = Counter(
            str(value)
            for value in get_column_values(data_dir, source.name, column)
            if value is not None
        )
        expected += [
            (source.name, column, *entry)
            for entry in counts.items()
            if entry[1] >= 0.004 * counts.total()
        ]
    assert listed(queries.approx_hot_keys(spark, data_dir)) == sorted(expected)


def test_approx_active_accounts_are_within_tolerance(spark, data_dir):
    accounts_by_date = defaultdict(list)
    for row in current_postings(data_dir):
        if None not in (row["transaction_date"], row["analytic_account_number"]):
            accounts_by_date[row["transaction_date"].date()].append(
                row["analytic_account_number"]
            )
    expected = []
    for date, accounts in sorted(accounts_by_date.items()):
        active_30d = {
            account
            for lag in range(30)
            for account in accounts_by_date.get(date - timedelta(lag), [])
        }
        expected.append(
            (
                date,
                len(accounts),
                approx_count(len(set(accounts))),
                approx_count(len(active_30d)),
            )
        )
    assert listed(queries.approx_active_accounts(spark, data_dir)) == expected
