"""Turnover by account, period, type and organization.

Reports based on account-level totals pre-aggregate postings by account before joining the dimensions, so
even the highest-volume account contributes only a few rows to the join.
"""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    bit_count,
    col,
    count,
    desc,
    grouping_id,
    when,
    year,
)

from tallyhouse.functions.money import (
    OUTFLOW_TYPES,
    cast_to_total,
    is_outflow,
    share,
    total,
)
from tallyhouse.functions.times import truncate_to_month, truncate_to_period
from tallyhouse.operators.joins import semi_join
from tallyhouse.operators.rows import get_top_n_per_key
from tallyhouse.plans.ledger import (
    ACCOUNT,
    LEDGER_ACCOUNT,
    ORGANIZATION,
    get_booked_postings,
    get_complete_postings,
)
from tallyhouse.sources.inputs import ANALYTIC_ACCOUNTS


def flow_aggregates(outflow_types: Collection[str] = OUTFLOW_TYPES) -> list[Column]:
    """Return the ``inflow`` and ``outflow`` aggregates. A reversal reduces the total for its own direction."""
    is_outgoing = is_outflow(outflow_types)
    amount = col("amount")
    return [
        total(when(~is_outgoing, amount)).alias("inflow"),
        total(when(is_outgoing, amount)).alias("outflow"),
    ]


def _amount_and_count_aggregates() -> list[Column]:
    return [total("amount").alias("total_amount"), count("*").alias("posting_count")]


def _rollup_aggregates() -> list[Column]:
    return [
        total("total_amount").alias("total_amount"),
        F.sum("posting_count").alias("posting_count"),
    ]


def account_turnover(
    postings: DataFrame,
    accounts: DataFrame,
    period: str = "quarter",
    outflow_types: Collection[str] = OUTFLOW_TYPES,
) -> DataFrame:
    """Compute inflow, outflow, net turnover and posting count per account and calendar period."""
    flows = (
        get_complete_postings(postings)
        .groupBy(
            ACCOUNT,
            truncate_to_period("transaction_date", period).alias("period_start"),
        )
        .agg(*flow_aggregates(outflow_types), count("*").alias("posting_count"))
    )
    net = cast_to_total(col("inflow") - col("outflow")).alias("net")
    matched_flows = semi_join(flows, accounts, ACCOUNT)
    return matched_flows.select(
        ACCOUNT, "period_start", "inflow", "outflow", net, "posting_count"
    )


def category_breakdown(postings: DataFrame, accounts: DataFrame) -> DataFrame:
    """Compute count, amount and share of the monthly total per month and posting type."""
    type_totals = (
        get_booked_postings(postings, accounts)
        .groupBy(
            truncate_to_month("transaction_date").alias("transaction_month"),
            "transaction_type",
        )
        .agg(count("*").alias("posting_count"), total("amount").alias("total_amount"))
    )
    month_total = F.sum("total_amount").over(Window.partitionBy("transaction_month"))
    return type_totals.withColumn("share", share("total_amount", month_total))


def compute_yearly_totals(
    postings: DataFrame, account_dim: DataFrame, group_columns: Sequence[str]
) -> DataFrame:
    """Compute amount, posting count and distinct account count by ``posting_year`` and the given dimension columns."""
    account_totals = (
        get_complete_postings(postings)
        .groupBy(ACCOUNT, year("transaction_date").alias("posting_year"))
        .agg(*_amount_and_count_aggregates())
    )
    return (
        account_totals.join(account_dim, ACCOUNT)
        .groupBy(*group_columns, "posting_year")
        .agg(*_rollup_aggregates(), count("*").alias("account_count"))
    )


def compute_chart_rollup(postings: DataFrame, chart: DataFrame) -> DataFrame:
    """Roll up totals at ``depth`` 0 (grand total), 1 (account type), 2 (ledger account) and 3 (account)."""
    levels = ["account_type", LEDGER_ACCOUNT, ACCOUNT]
    depth = (len(levels) - bit_count(grouping_id())).alias("depth")
    account_totals = (
        get_complete_postings(postings)
        .groupBy(ACCOUNT)
        .agg(*_amount_and_count_aggregates())
    )
    subtotals = (
        account_totals.join(chart, ACCOUNT)
        .rollup(*levels)
        .agg(depth, *_rollup_aggregates())
    )
    return subtotals.select("depth", *levels, "total_amount", "posting_count")


def get_top_accounts(
    postings: DataFrame, accounts: DataFrame, places: int = 3
) -> DataFrame:
    """Return each organization's top ``places`` accounts by absolute turnover, with their share of its total."""
    organization_lookup = (
        ANALYTIC_ACCOUNTS.latest(accounts).select(ACCOUNT, ORGANIZATION).dropna()
    )
    account_totals = (
        get_complete_postings(postings)
        .groupBy(ACCOUNT)
        .agg(total(F.abs("amount")).alias("turnover"))
    )
    joined = account_totals.join(organization_lookup, ACCOUNT)
    top_accounts = get_top_n_per_key(
        joined, [ORGANIZATION], [desc("turnover"), asc(ACCOUNT)], places
    )
    organization_totals = joined.groupBy(ORGANIZATION).agg(
        F.sum("turnover").alias("overall")
    )
    return top_accounts.join(organization_totals, ORGANIZATION).select(
        ORGANIZATION,
        "place",
        ACCOUNT,
        "turnover",
        share("turnover", "overall").alias("share"),
    )
