"""Incremental aggregates over the latest version of each key, with retraction of superseded versions."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.functions.times import truncate_to_month
from tallyhouse.operators.joins import semi_join
from tallyhouse.plans.ledger import ACCOUNT, ORGANIZATION
from tallyhouse.schemas import BIGINT, DATE, MONEY_TOTAL, TEXT, build_schema
from tallyhouse.session import cached
from tallyhouse.sources.inputs import ANALYTIC_ACCOUNTS, POSTINGS, Source
from tallyhouse.sources.merge import merge_totals
from tallyhouse.sources.seen import record_seen_versions
from tallyhouse.sources.table import Table
from tallyhouse.streaming.batches import MicroBatch, StreamRun


def get_monthly_totals_table(spark: SparkSession, path: str) -> Table:
    """Return the monthly totals table, with one row per account and month that currently has postings."""
    schema = build_schema(
        analytic_account_number=TEXT,
        transaction_month=DATE,
        total_amount=MONEY_TOTAL,
        transaction_count=BIGINT,
    )
    return Table(spark, path, schema, by_month_of="transaction_month")


def maintain_monthly_totals(
    postings: DataFrame, seen: Table, totals: Table, run: StreamRun
) -> StreamingQuery:
    """Maintain the posting total and count per account and month, even when a correction changes either key."""

    def select_measures(latest_df: DataFrame) -> DataFrame:
        return latest_df.dropna(subset=[ACCOUNT, "transaction_date"]).select(
            ACCOUNT,
            truncate_to_month("transaction_date").alias("transaction_month"),
            col("amount").alias("total_amount"),
            lit(1).alias("transaction_count"),
        )

    return _start_incremental_aggregation(
        postings,
        POSTINGS,
        select_measures,
        [ACCOUNT, "transaction_month"],
        seen,
        totals,
        run,
    )


def get_organization_totals_table(spark: SparkSession, path: str) -> Table:
    """Return the organization totals table.

    ``balance_count`` distinguishes a zero total from all-null balances; see :func:`organization_balances`.
    """
    schema = build_schema(
        organization_id=BIGINT,
        account_count=BIGINT,
        balance_count=BIGINT,
        balance_sum=MONEY_TOTAL,
    )
    return Table(spark, path, schema)


def maintain_organization_totals(
    accounts: DataFrame, seen: Table, totals: Table, run: StreamRun
) -> StreamingQuery:
    """Maintain account counts and balances per organization, even when an account's owner changes."""

    def select_measures(latest_df: DataFrame) -> DataFrame:
        return latest_df.dropna(subset=ORGANIZATION).select(
            ORGANIZATION,
            lit(1).alias("account_count"),
            col("balance").isNotNull().cast("int").alias("balance_count"),
            coalesce("balance", lit(0)).alias("balance_sum"),
        )

    return _start_incremental_aggregation(
        accounts, ANALYTIC_ACCOUNTS, select_measures, [ORGANIZATION], seen, totals, run
    )


def organization_balances(totals: Table, organizations: DataFrame) -> DataFrame:
    """Return totals for known organizations. Filtering on read means a late-arriving organization needs no replay."""
    total_balance = when(col("balance_count") > 0, col("balance_sum")).alias(
        "total_balance"
    )
    return semi_join(totals.read(), organizations, ORGANIZATION).select(
        ORGANIZATION, "account_count", total_balance
    )


def _start_incremental_aggregation(
    stream_df: DataFrame,
    source: Source,
    select_measures: Callable[[DataFrame], DataFrame],
    group_cols: Sequence[str],
    seen: Table,
    totals: Table,
    run: StreamRun,
) -> StreamingQuery:
    """For each key in a micro-batch, retract the previous version's measures and add the latest version's."""
    measure_cols = [name for name in totals.schema.names if name not in group_cols]

    def process_batch(batch: MicroBatch) -> None:
        if batch.is_due(totals):
            with cached(
                source.latest(seen.fetch(batch.rows, source.key))
            ) as previous_df:
                retractions_df = select_measures(previous_df).withColumns(
                    {name: -col(name) for name in measure_cols}
                )
                additions_df = select_measures(
                    source.latest(previous_df.unionByName(batch.rows))
                )
                merge_totals(
                    totals,
                    additions_df.unionByName(retractions_df),
                    group_cols,
                    batch.notes,
                )
        if batch.is_due(seen):
            record_seen_versions(
                seen, source.latest(batch.rows), source.latest, batch.notes
            )

    return run.start(stream_df.select(*seen.schema.names), process_batch)
