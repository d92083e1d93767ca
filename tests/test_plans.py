"""Tests for the physical plan properties that jobs rely on at scale."""

import re

import pytest

from tallyhouse.catalog import get_all_queries
from tallyhouse.session import session_settings
from tests.support import get_executed_plan

READ_ONLY_REPORTS = [
    "account_statement",
    "balance_reconciliation",
    "double_entered_postings",
    "monthly_restatement",
    "posting_delay_profile",
    "scd2_postings_as_of",
    "star_report",
    "top_accounts_per_organization",
    "turnover_rollup",
    "watermark_missed_rows",
]


@pytest.fixture
def plan_of(spark, sample_dir):
    settings = {
        "spark.sql.maxMetadataStringLength": "1000",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with session_settings(spark, settings):
        yield lambda name: get_executed_plan(get_all_queries()[name](spark, sample_dir))


@pytest.mark.parametrize("name", READ_ONLY_REPORTS)
def test_reports_run_in_parallel_in_jvm_and_prune_description_column(
    plan_of, as_if_large, name
):
    plan = plan_of(name)
    assert not re.search("SinglePartition|Cartesian|NestedLoop|Python", plan)
    assert not re.search("ReadSchema: struct<transaction_id.*description", plan)


def test_amendment_audit_shuffles_once(plan_of):
    assert plan_of("posting_amendment_audit").count("Exchange") == 1
