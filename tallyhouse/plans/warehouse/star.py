"""Star schema reports and audits that query the warehouse without modifying its loaded tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnull, lit, struct, when, year

from tallyhouse.functions.columns import differs
from tallyhouse.functions.money import total
from tallyhouse.functions.times import truncate_to_date, truncate_to_month
from tallyhouse.operators.joins import Salting, lookup_join, with_join_hint
from tallyhouse.operators.rows import union_by_name
from tallyhouse.plans.ledger import ACCOUNT, POSTING_ID
from tallyhouse.plans.warehouse.model import (
    ACCOUNT_DIMENSION,
    LEDGER_DIMENSION,
    MART,
    ORGANIZATION_DIMENSION,
    TYPE_DIMENSION,
    Warehouse,
)
from tallyhouse.schemas import MONEY_TOTAL, TEXT
from tallyhouse.sources.inputs import POSTINGS
from tallyhouse.sources.partitioning import KEY_PARTITION_COLUMN
from tallyhouse.sources.table import Table, create_table

_ACCOUNT_KEY = ACCOUNT_DIMENSION.surrogate_key
_TYPE_KEY = TYPE_DIMENSION.surrogate_key
_TYPE = TYPE_DIMENSION.natural_key
_ACCOUNT_DIMENSION_ATTRIBUTES = (
    (LEDGER_DIMENSION, ("account_type", "description")),
    (ORGANIZATION_DIMENSION, ("organization_name", "registration_number", "address")),
)


def compute_star_totals(warehouse: Warehouse, group_by: Sequence[str]) -> DataFrame:
    """Return the fact table's total amount, posting count and distinct account count by dimension attributes.

    ``group_by`` accepts ``transaction_type``, ``transaction_date``, ``transaction_month``, ``transaction_year`` and
    account, organization and ledger account attributes. Unmatched organizations and ledger accounts yield nulls.
    Facts are pre-aggregated per account before any join, so high-volume accounts do not cause join skew.
    """
    date_col = col("transaction_date")
    periods = {
        "transaction_date": date_col,
        "transaction_month": truncate_to_month(date_col),
        "transaction_year": year(date_col),
    }
    grain = [expr.alias(name) for name, expr in periods.items() if name in group_by] + [
        _TYPE_KEY
    ] * (_TYPE in group_by)
    totals = warehouse.fact_transactions.read().groupBy(_ACCOUNT_KEY, *grain)
    totals = totals.agg(F.sum("amount").alias("amount"), count("*").alias("postings"))
    if _TYPE in group_by:
        types_df = warehouse.dimension(TYPE_DIMENSION).read().select(_TYPE_KEY, _TYPE)
        totals = lookup_join(
            totals,
            types_df,
            _TYPE_KEY,
            salting=Salting(warehouse.fact_transactions.read(), _ACCOUNT_KEY),
        )
    accounts_df = base_accounts_df = warehouse.dimension(ACCOUNT_DIMENSION).read()
    for dimension, columns in _ACCOUNT_DIMENSION_ATTRIBUTES:
        if not set(columns).isdisjoint(group_by):
            lookup_df = (
                warehouse.dimension(dimension)
                .read_for_lookup()
                .select(dimension.natural_key, *columns)
            )
            accounts_df = lookup_join(
                accounts_df,
                lookup_df,
                dimension.natural_key,
                salting=Salting(base_accounts_df, _ACCOUNT_KEY),
            )
    return (
        lookup_join(
            totals,
            with_join_hint(
                accounts_df, warehouse.dimension(ACCOUNT_DIMENSION).row_count
            ),
            _ACCOUNT_KEY,
        )
        .groupBy(*group_by)
        .agg(
            total("amount").alias("total_amount"),
            F.sum("postings").alias("posting_count"),
            count("*").alias("account_count"),
        )
    )


def publish_star_report(
    warehouse: Warehouse, name: str, group_by: Sequence[str]
) -> Table:
    """Write the result of :func:`compute_star_totals` to the mart table ``reports/<name>``."""
    return create_table(
        compute_star_totals(warehouse, group_by),
        f"{warehouse.root}/{MART}/reports/{name}",
    )


def reconcile_with_source(warehouse: Warehouse, postings_df: DataFrame) -> DataFrame:
    """Return postings whose latest source version is ``missing`` or ``outdated`` in the fact table.

    ``cause`` identifies the layer where that version stopped propagating. The differences sum to the source total
    minus the fact total. Accounts and types are looked up by surrogate key, so incorrect keys are also detected.
    """
    base_facts_df = facts_df = warehouse.fact_transactions.read().drop(ACCOUNT, _TYPE)
    for dimension in (ACCOUNT_DIMENSION, TYPE_DIMENSION):
        keys_df = (
            warehouse.dimension(dimension)
            .read_for_lookup()
            .select(dimension.surrogate_key, dimension.natural_key)
        )
        facts_df = lookup_join(
            facts_df,
            keys_df,
            dimension.surrogate_key,
            salting=Salting(base_facts_df, POSTING_ID),
        )
    compared_values = struct(
        ACCOUNT, truncate_to_date("transaction_date").alias("day"), _TYPE, "amount"
    )
    version_key = [POSTING_ID, "arrived_at"]
    source_df = POSTINGS.latest(postings_df).select(
        *version_key, compared_values.alias("source")
    )
    joined_df = source_df.join(
        facts_df.select(POSTING_ID, compared_values.alias("fact")), POSTING_ID, "left"
    )
    staged_df = (
        warehouse.staging(POSTINGS)
        .read()
        .select(*version_key, lit(True).alias("is_staged"))
        .distinct()
    )
    is_missing = isnull("fact")
    cause = (
        when(isnull("is_staged"), "not_staged")
        .when(is_missing, "skipped")
        .otherwise("corrected_after_load")
    )
    return (
        joined_df.where(differs("source", "fact"))
        .join(staged_df, version_key, "left")
        .select(
            POSTING_ID,
            when(is_missing, "missing").otherwise("outdated").alias("kind"),
            cause.alias("cause"),
            col("source.amount").alias("source_amount"),
            col("fact.amount").alias("fact_amount"),
            (col("source.amount") - coalesce("fact.amount", lit(0)))
            .cast(MONEY_TOTAL)
            .alias("difference"),
        )
    )


def compute_bucket_distribution(warehouse: Warehouse) -> DataFrame:
    """Return row counts by table, distribution key value and physical bucket. Requires a bucketed warehouse."""
    if not warehouse.buckets:
        raise ValueError(f"{warehouse.root} was not created with buckets")

    def count_by_key_and_bucket(table: Table) -> DataFrame:
        counts_df = (
            table.read(with_partition=True)
            .groupBy(table.slices.key, KEY_PARTITION_COLUMN)
            .count()
        )
        return counts_df.select(
            lit(table.path.rpartition("/")[2]).alias("table_name"),
            col(table.slices.key).cast(TEXT).alias("key_value"),
            col("count").alias("row_count"),
            col(KEY_PARTITION_COLUMN).alias("bucket"),
        )

    tables = (
        warehouse.staging(POSTINGS),
        warehouse.fact_transactions,
        warehouse.transactions_history,
    )
    return union_by_name(map(count_by_key_and_bucket, tables))
