"""SCD Type 2 account history and point-in-time account state."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    explode,
    greatest,
    last_day,
    lead,
    lit,
)

from tallyhouse.functions.times import truncate_to_month, month_sequence
from tallyhouse.operators.changes import diff_rows
from tallyhouse.operators.joins import fetch_rows_by_keys
from tallyhouse.operators.rows import get_latest_rows
from tallyhouse.operators.temporal import (
    as_of_join,
    get_version_order_columns,
    get_effective_states,
    split_periods,
    build_scd2_history,
    with_effective_time,
)
from tallyhouse.plans.ledger import ACCOUNT, LEDGER_ACCOUNT, ORGANIZATION, POSTING_ID
from tallyhouse.reports import RowCounts, log_outcome
from tallyhouse.schemas import BIGINT, MONEY, MONEY_TOTAL, TEXT, TIMESTAMP, build_schema
from tallyhouse.sources.inputs import POSTINGS
from tallyhouse.sources.merge import apply_changes
from tallyhouse.sources.table import Notes, Table
from tallyhouse.sources.versions import arrivals, filter_visible_versions
from tallyhouse.sources.workspace import materialize

TRACKED_COLUMNS = (ORGANIZATION, LEDGER_ACCOUNT, "balance")


def get_account_history_table(spark: SparkSession, path: str) -> Table:
    """Return the history table, with one row per account version, partitioned by the month of ``valid_from``."""
    schema = build_schema(
        analytic_account_number=TEXT,
        valid_from=TIMESTAMP,
        valid_to=TIMESTAMP,
        organization_id=BIGINT,
        synthetic_account_number=TEXT,
        balance=MONEY,
    )
    return Table(spark, path, schema, by_month_of="valid_from")


def merge_account_history(
    history: Table, new_versions: DataFrame, prior_versions: DataFrame, notes: Notes
) -> RowCounts:
    """Rebuild the history of the accounts in ``new_versions`` and merge the changes.

    A late-arriving version can split a period or turn a previously redundant version into a real change. Each
    affected account is therefore rebuilt with all of its ``prior_versions`` rather than patched from its stored periods.
    """
    key = [ACCOUNT, "valid_from"]
    rebuilt = build_scd2_history(
        prior_versions.unionByName(new_versions), ACCOUNT, TRACKED_COLUMNS
    )
    changes = diff_rows(
        history.fetch(new_versions, ACCOUNT), rebuilt, key, deletes=True
    )
    return log_outcome(history.path, apply_changes(history, changes, key, notes))


def load_account_history(
    history: Table, accounts: DataFrame, run_at: datetime
) -> RowCounts:
    """Merge in the account versions that arrived since the history's last run."""
    last_run = history.last_run
    new_versions = arrivals(accounts, last_run, run_at)
    prior_versions = (
        fetch_rows_by_keys(
            filter_visible_versions(accounts, last_run), new_versions, ACCOUNT
        )
        if last_run
        else new_versions.limit(0)
    )
    return merge_account_history(
        history, new_versions, prior_versions, history.run_note(run_at)
    )


def join_account_state(postings: DataFrame, accounts: DataFrame) -> DataFrame:
    """Join each posting to its account's owner, ledger account and balance as of the transaction time."""
    columns = [POSTING_ID, ACCOUNT, "transaction_date", "amount"]
    states = get_effective_states(accounts, ACCOUNT).select(
        ACCOUNT, "valid_from", *TRACKED_COLUMNS
    )
    current = POSTINGS.latest(postings).select(*columns)
    joined = as_of_join(
        current, states, ACCOUNT, "transaction_date", like=postings.select(*columns)
    )
    return joined.select(
        *columns, "state.*", col("state").isNotNull().alias("state_found")
    )


def build_ownership_timeline(
    accounts: DataFrame, organizations: DataFrame
) -> DataFrame:
    """Return the maximal periods in which an account's owner and that owner's name were both unchanged."""
    ownership = materialize(
        build_scd2_history(accounts, ACCOUNT, [ORGANIZATION]), "ownership"
    )
    names = materialize(
        build_scd2_history(organizations, ORGANIZATION, ["organization_name"]), "names"
    )
    # A first version with a null name is indistinguishable from having no version yet, so it must not split a period.
    first_versions = names.groupBy(ORGANIZATION).agg(
        F.min("valid_from").alias("valid_from")
    )
    is_name_null = col("organization_name").isNull()
    later_null_names = names.where(is_name_null).join(
        first_versions, [ORGANIZATION, "valid_from"], "left_anti"
    )
    return split_periods(
        ownership,
        names.where(~is_name_null).unionByName(later_null_names),
        ORGANIZATION,
    )


def compute_month_end_balances(
    accounts: DataFrame, ledger_accounts: DataFrame, first_month: date, last_month: date
) -> DataFrame:
    """Sum stored balances by ledger account as of each month end in the range."""
    range_totals = (
        _get_month_end_states(accounts, ACCOUNT, first_month, last_month)
        .groupBy(LEDGER_ACCOUNT, "from_month", "to_month")
        .agg(count("*").alias("accounts"), F.sum("balance").alias("balance"))
    )
    exploded_month = explode(month_sequence("from_month", "to_month")).alias("month")
    totals = (
        range_totals.select("*", exploded_month)
        .groupBy("month", LEDGER_ACCOUNT)
        .agg(
            F.sum("accounts").alias("account_count"),
            F.sum("balance").cast(MONEY_TOTAL).alias("total_balance"),
        )
    )
    account_types = _get_month_end_states(
        ledger_accounts, LEDGER_ACCOUNT, first_month, last_month
    )
    joined = totals.join(
        account_types.select(LEDGER_ACCOUNT, "account_type", exploded_month),
        ["month", LEDGER_ACCOUNT],
        "left",
    )
    return joined.select(
        last_day("month").alias("month_end"),
        LEDGER_ACCOUNT,
        "account_type",
        "account_count",
        "total_balance",
    )


def _get_month_end_states(
    versions: DataFrame, key: str, first_month: date, last_month: date
) -> DataFrame:
    """Return the versions effective at any month end, each with the range of month ends it covers.

    Deduplicating to one version per key and month first bounds the size of the window partitions.
    """
    start = truncate_to_month(lit(first_month))
    end = truncate_to_month(lit(last_month))
    with_month = with_effective_time(versions, key).withColumn(
        "from_month", greatest(truncate_to_month("valid_from"), start)
    )
    latest = get_latest_rows(
        with_month.where(col("from_month") <= end),
        [key, "from_month"],
        get_version_order_columns(versions, key),
    )
    next_from_month = lead("from_month").over(
        Window.partitionBy(key).orderBy("from_month")
    )
    return latest.withColumn("to_month", coalesce(add_months(next_from_month, -1), end))
