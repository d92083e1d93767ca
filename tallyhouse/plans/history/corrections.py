"""Incremental merges of corrections into a fact table, and reloads of selected months."""

from collections.abc import Collection
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, isnull, lit

from tallyhouse.functions.times import (
    truncate_to_date,
    truncate_to_month,
    timestamp_literal,
)
from tallyhouse.operators.changes import diff_rows
from tallyhouse.operators.joins import (
    Salting,
    fetch_rows_by_keys,
    lookup_join,
    with_join_hint,
    anti_join_deduplicated,
)
from tallyhouse.plans.ledger import (
    ACCOUNT,
    DAILY_FACT_SCHEMA,
    POSTING_ID,
    build_daily_facts,
)
from tallyhouse.reports import RowCounts, log_outcome
from tallyhouse.schemas import BIGINT, TEXT, TIMESTAMP, build_schema
from tallyhouse.session import cached
from tallyhouse.sources.inputs import POSTINGS
from tallyhouse.sources.merge import apply_changes
from tallyhouse.sources.partitioning import RangePartitioner
from tallyhouse.sources.seen import record_seen_versions, get_seen_versions_table
from tallyhouse.sources.table import Notes, Table
from tallyhouse.sources.versions import Versions, arrivals

_MERGES_KEY = "merges"


def get_corrected_fact_table(
    spark: SparkSession,
    path: str,
    partitioner: RangePartitioner = RangePartitioner(POSTING_ID),
) -> Table:
    """Return the fact table, with one row per booked posting and the time of the run that last changed it."""
    schema = build_schema(*DAILY_FACT_SCHEMA, merged_at=TIMESTAMP)
    date_column = "transaction_date"
    return Table(
        spark,
        path,
        schema,
        by_month_of=date_column,
        slices=partitioner,
        sorted_by=[POSTING_ID],
        not_null=[date_column],
    )


@dataclass(frozen=True)
class MergeState:
    """State tables stored alongside a fact table so that merges do not have to rescan earlier deliveries."""

    fact: Table

    @property
    def postings(self) -> Table:
        """The latest version of every posting, booked or not."""
        return get_seen_versions_table(
            self.fact.spark,
            POSTINGS,
            f"{self.fact.path}/memory/postings",
            self.fact.slices,
        )

    @property
    def accounts(self) -> Table:
        """The known account numbers, each with the id of the merge that first recorded it."""
        return self._by_account("accounts", merge=BIGINT)

    @property
    def waiting(self) -> Table:
        """The postings that arrived before their account."""
        return self._by_account("waiting", transaction_id=BIGINT)

    def _by_account(self, name: str, **columns) -> Table:
        schema = build_schema(analytic_account_number=TEXT, **columns)
        return Table(
            self.fact.spark,
            f"{self.fact.path}/memory/{name}",
            schema,
            sorted_by=[ACCOUNT],
        )


def merge_corrections(
    fact: Table,
    postings: DataFrame,
    accounts: DataFrame,
    merged_at: datetime,
    notes: Notes,
) -> RowCounts:
    """Merge new posting versions into the fact table, along with pending postings whose account has just arrived.

    A correction replaces its fact row, even across months, and a posting that no longer qualifies is deleted. The fact
    table is committed last and state writes are safe to repeat, so an interrupted merge can be retried.
    """
    state = MergeState(fact)
    merge_id = fact.notes.get(_MERGES_KEY, 0) + 1
    new_versions = postings.select(*state.postings.schema.names)
    with cached(
        new_versions.select(POSTING_ID).unionByName(
            _release_pending_postings(state, accounts, merge_id)
        )
    ) as affected_ids:
        versions = state.postings.fetch(affected_ids, POSTING_ID).unionByName(
            new_versions
        )
        known_accounts = state.accounts.read_for_lookup()
        salting = Salting(versions, POSTING_ID)
        with cached(
            lookup_join(
                POSTINGS.latest(versions), known_accounts, ACCOUNT, salting=salting
            )
        ) as current:
            record_seen_versions(state.postings, current, POSTINGS.latest)
            complete = current.dropna(
                subset=[ACCOUNT, "transaction_date", "transaction_type"]
            )
            state.waiting.append(complete.where(isnull("merge")))
            booked = complete.where(isnotnull("merge")).withColumn(
                "transaction_date", truncate_to_date("transaction_date")
            )
            incoming = booked.select(
                *DAILY_FACT_SCHEMA.names,
                timestamp_literal(merged_at).alias("merged_at"),
            )
            existing = fact.fetch(affected_ids, POSTING_ID)
            changes = diff_rows(
                existing,
                incoming,
                [POSTING_ID],
                compare=DAILY_FACT_SCHEMA.names,
                deletes=True,
            )
            return log_outcome(
                fact.path,
                apply_changes(
                    fact, changes, [POSTING_ID], {**notes, _MERGES_KEY: merge_id}
                ),
            )


def _release_pending_postings(
    state: MergeState, accounts: DataFrame, merge_id: int
) -> DataFrame:
    """Record new account numbers and return the ids of their pending postings."""
    known_accounts = state.accounts
    pending = state.waiting
    with cached(accounts.select(ACCOUNT).dropna().distinct()) as account_numbers:
        existing = with_join_hint(
            known_accounts.fetch(account_numbers, ACCOUNT), known_accounts.row_count
        )
        known_accounts.append(
            anti_join_deduplicated(account_numbers, existing, ACCOUNT).withColumn(
                "merge", lit(merge_id)
            )
        )
    for table in (known_accounts, pending):
        table.compact()
    new_accounts = known_accounts.read().where(col("merge") == merge_id)
    return pending.fetch(
        new_accounts, ACCOUNT, Salting(pending.read(), POSTING_ID)
    ).select(POSTING_ID)


def load_corrections(
    fact: Table, postings: Versions, accounts: Versions, run_at: datetime
) -> RowCounts:
    """Merge in the postings and accounts that arrived since the fact table's last run."""
    new_versions = (
        arrivals(versions, fact.last_run, run_at) for versions in (postings, accounts)
    )
    return merge_corrections(fact, *new_versions, run_at, fact.run_note(run_at))


def reload_months(
    fact: Table,
    postings: DataFrame,
    accounts: DataFrame,
    months: Collection[date],
    run_at: datetime,
) -> RowCounts:
    """Overwrite whole months of the fact table from staging, even if staging has no rows for them.

    A reloaded posting also replaces its existing row in any other month, so ids stay unique.
    """
    month_starts = {month.replace(day=1) for month in months}
    in_months = truncate_to_month("transaction_date").isin(*month_starts)
    candidates = fetch_rows_by_keys(postings, postings.where(in_months), POSTING_ID)
    with cached(build_daily_facts(candidates, accounts).where(in_months)) as current:
        other_month_rows = fetch_rows_by_keys(
            fact.read(fact.months - month_starts), current, POSTING_ID
        )
        existing = fact.read(month_starts).unionByName(other_month_rows)
        reloaded = current.withColumn("merged_at", timestamp_literal(run_at))
        changes = diff_rows(existing, reloaded, [POSTING_ID], deletes=True)
        return log_outcome(fact.path, apply_changes(fact, changes, [POSTING_ID]))
