"""Check whether queries without reference SQL return rows on edge-case and empty inputs."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tallyhouse.catalog import QUERY_PACKAGES, get_all_queries, get_package_queries
from tallyhouse.sql import load_sql
from tests.support import LARGE_DATA_SETTINGS

# Approximate queries, models and data generators are tested separately.
QUERIES_WITHOUT_SQL = {
    "approx_active_accounts",
    "approx_amount_quantiles",
    "approx_column_distincts",
    "approx_hot_keys",
    "branch_organization_matching",
    "generated_rows_daily_load",
    "loan_effective_rate",
    "loan_overdue_risk",
    "organization_name_matching",
    "posting_type_imputation",
    "turnover_forecast",
}
MEASURED_COLUMNS = {
    "partition_footprint": ["file_count", "stored_bytes"],
    "payments_layout_trial": ["stored_bytes", "join_seconds"],
    "warehouse_key_layout": ["bucket"],
    "warehouse_run_report": ["execution_seconds"],
}
PACKAGE_BY_QUERY = {
    name: package for package in QUERY_PACKAGES for name in get_package_queries(package)
}
SETTINGS_BY_INPUT = {
    "sample_dir": {},
    "awkward_dir": LARGE_DATA_SETTINGS,
    "empty_dir": {},
}


@pytest.fixture(scope="module")
def results(request, spark):
    """Run the selected queries in a thread pool, since planning dominates their runtime on small inputs."""

    def run_query(name, data_dir, settings):
        session = spark.newSession()
        for setting, value in settings.items():
            session.conf.set(setting, value)
        return get_all_queries()[name](session, data_dir).toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(max_workers=5)
    yield {
        (case["name"], case["tables"]): pool.submit(
            run_query,
            case["name"],
            request.getfixturevalue(case["tables"]),
            SETTINGS_BY_INPUT[case["tables"]],
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["awkward_dir", "empty_dir"])
@pytest.mark.parametrize("name", sorted(QUERIES_WITHOUT_SQL))
def test_query_without_sql_returns_rows_only_for_nonempty_input(results, name, tables):
    returns_row_per_column = name == "approx_column_distincts"
    assert bool(results[name, tables].result().num_rows) == (
        tables == "awkward_dir" or returns_row_per_column
    )
