"""Data marts that are updated incrementally on each run."""

from datetime import date, datetime, time

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tallyhouse.functions.money import total
from tallyhouse.functions.times import (
    EPOCH,
    truncate_to_date,
    truncate_to_month,
    timestamp_literal,
)
from tallyhouse.operators.changes import diff_rows
from tallyhouse.operators.filters import since
from tallyhouse.plans.ledger import ORGANIZATION, POSTING_ID
from tallyhouse.plans.warehouse.facts import (
    get_changed_versions,
    get_latest_changed_since,
    filter_loadable_postings,
    resolve_keys,
)
from tallyhouse.plans.warehouse.model import (
    ACCOUNT_DIMENSION,
    MART,
    ORGANIZATION_DIMENSION,
    Warehouse,
)
from tallyhouse.reports import RowCounts, log_outcome
from tallyhouse.session import cached
from tallyhouse.sources.merge import apply_changes
from tallyhouse.sources.table import Table
from tallyhouse.sources.versions import Versions

BALANCES_WATERMARK = "mart_organization_balances"
HISTORY_WATERMARK = "mart_transactions_history"

_FACT_VERSION_KEY = "fact_version"
_RUN_DATE_COLUMNS = ("load_date", "update_date")


def update_organization_balances(
    warehouse: Warehouse, run_at: datetime, *, changed_accounts_only: bool = False
) -> RowCounts:
    """Recompute the total balance of each known organization that has an account updated since the watermark.

    The total covers all of its accounts, or only the updated ones if ``changed_accounts_only`` is set.
    """
    mart = warehouse.organization_balances
    watermarks = warehouse.watermarks(MART)
    is_updated = since("updated_at", watermarks.get(BALANCES_WATERMARK))
    accounts = warehouse.dimension(ACCOUNT_DIMENSION).read()
    organizations = warehouse.dimension(ORGANIZATION_DIMENSION).read()
    updated_balances = (
        (accounts.where(is_updated) if changed_accounts_only else accounts)
        .groupBy(ORGANIZATION)
        .agg(
            F.sum("balance").alias("total_balance"),
            F.max("updated_at").alias("updated_at"),
        )
        .where(is_updated)
        .join(organizations.select(ORGANIZATION, "organization_key"), ORGANIZATION)
        .select(
            "organization_key",
            ORGANIZATION,
            "total_balance",
            timestamp_literal(run_at).alias("last_updated"),
        )
    )
    counts = apply_changes(
        mart, diff_rows(mart.read(), updated_balances, [ORGANIZATION]), [ORGANIZATION]
    )
    watermarks.advance([BALANCES_WATERMARK], run_at)
    return log_outcome(mart.path, counts)


def update_transactions_history(
    warehouse: Warehouse,
    staged: Versions,
    run_at: datetime,
    *,
    replace_today: bool = True
) -> RowCounts:
    """Write the postings changed since the mart's latest load date, using the run date as their load date.

    Rows from earlier days keep the amounts known at the time. A second run on the same day upserts that day's
    row for each posting, or appends another with ``replace_today=False``.
    """
    mart = warehouse.transactions_history
    run_date = run_at.date()
    watermark = datetime.combine(get_max_load_date(mart), time.min)
    with get_changed_versions(staged, watermark, run_at) as batch:
        resolved = resolve_keys(
            warehouse, get_latest_changed_since(staged, watermark, run_at, batch), batch
        )
        history_rows = filter_loadable_postings(resolved).withColumns(
            {"load_date": lit(run_date), "update_date": lit(run_date)}
        )
        if watermark.date() < run_date or not replace_today:
            counts = RowCounts(inserted=mart.append(history_rows))
        else:
            loaded_today = mart.read_between(run_date, run_date + date.resolution)
            changes = diff_rows(
                loaded_today,
                history_rows.select(*mart.schema.names),
                [POSTING_ID, "load_date"],
            )
            counts = apply_changes(mart, changes, [POSTING_ID, "load_date"])
    warehouse.watermarks(MART).advance([HISTORY_WATERMARK], run_at)
    return log_outcome(mart.path, counts)


def get_max_load_date(history: Table) -> date:
    """Return the maximum ``load_date``, or the epoch if the mart is empty. Reads only the latest month partition."""
    if history.is_empty:
        return EPOCH.date()
    return history.read([max(history.months)]).agg(F.max("load_date")).first()[0]


def update_monthly_transactions(warehouse: Warehouse) -> RowCounts:
    """Sync the totals per account and month with the current version of the fact table.

    The mart's metadata records the last fact table version processed. Rows appended since then are added to the
    totals, and months that were rewritten or deleted in the fact table are recomputed, so the two tables stay
    consistent regardless of load order or interruptions.
    """
    fact_table = warehouse.fact_transactions
    mart = warehouse.monthly_transactions
    primary_key = mart.primary_key
    metadata = {_FACT_VERSION_KEY: fact_table.version}
    added_facts, rewritten_months = fact_table.read_added(
        mart.notes.get(_FACT_VERSION_KEY, 0), metadata[_FACT_VERSION_KEY]
    )
    mart_rows = added_facts.withColumnRenamed("amount", "total_amount").withColumns(
        {"transaction_month": truncate_to_month("transaction_date")}
        | dict.fromkeys(_RUN_DATE_COLUMNS, truncate_to_date("loaded_at"))
    )

    def aggregate_totals(df: DataFrame) -> DataFrame:
        return df.groupBy(*primary_key).agg(
            total("total_amount").alias("total_amount"),
            F.sum("transaction_count").alias("transaction_count"),
            F.min("load_date").alias("load_date"),
            F.max("update_date").alias("update_date"),
        )

    with cached(aggregate_totals(mart_rows)) as added_totals:
        affected_months = mart.months_of(added_totals) | rewritten_months
        updated_totals = aggregate_totals(
            mart.read(affected_months - rewritten_months).unionByName(added_totals)
        )
        changes = diff_rows(
            mart.read(affected_months), updated_totals, primary_key, deletes=True
        )
        return log_outcome(
            mart.path, apply_changes(mart, changes, primary_key, metadata)
        )
