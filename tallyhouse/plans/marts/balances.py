"""Balances derived from postings, assuming an initial balance of zero.

Daily and monthly balances are pre-aggregated by period before window functions run, so window size is
bounded by the number of periods regardless of an account's posting volume.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    date_sub,
    explode,
    greatest,
    lead,
    lit,
    sequence,
    when,
)

from tallyhouse.functions.money import cast_to_total, signed_amount, total
from tallyhouse.functions.times import (
    truncate_to_date,
    truncate_to_month,
    month_sequence,
)
from tallyhouse.operators.ordered import OrderedGroups, running_count, running_sum
from tallyhouse.plans.ledger import (
    ACCOUNT,
    LEDGER_ACCOUNT,
    POSTING_ID,
    get_booked_postings,
    join_booked_postings,
    get_complete_postings,
)
from tallyhouse.plans.marts.turnover import flow_aggregates
from tallyhouse.schemas import MONEY_TOTAL
from tallyhouse.session import shuffle_partitions
from tallyhouse.sources.inputs import ANALYTIC_ACCOUNTS


def daily_balances(
    postings: DataFrame, accounts: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Compute every known account's net change and closing balance for each day of an inclusive date range."""
    if end_date < start_date:
        raise ValueError("the date range ends before it starts")
    posting_date = truncate_to_date("transaction_date")
    movements = (
        get_complete_postings(postings)
        .where(posting_date <= end_date)
        .select(
            ACCOUNT,
            greatest(posting_date, lit(start_date)).alias("day"),
            signed_amount().alias("to_balance"),
            when(posting_date >= start_date, signed_amount()).alias("on_day"),
        )
    )
    # Seed each known account with an empty row on the start date so that inactive accounts are included.
    seed_rows = accounts.select(
        ACCOUNT, lit(start_date).alias("day"), lit(True).alias("known")
    ).dropna()
    daily_totals = (
        movements.unionByName(seed_rows, allowMissingColumns=True)
        .groupBy(ACCOUNT, "day")
        .agg(
            F.sum("to_balance").alias("to_balance"),
            total("on_day").alias("on_day"),
            F.max("known").alias("known"),
        )
    )
    account_window = Window.partitionBy(ACCOUNT).orderBy("day")
    # Set the partition count explicitly, since AQE would size partitions from the data before the explode.
    balance_intervals = daily_totals.repartition(
        shuffle_partitions(postings.sparkSession), ACCOUNT
    ).withColumns(
        {
            "known": F.max("known").over(account_window),
            "closing_balance": cast_to_total(F.sum("to_balance").over(account_window)),
            "until": coalesce(
                date_sub(lead("day").over(account_window), 1), lit(end_date)
            ),
        }
    )
    all_days = balance_intervals.where("known").withColumn(
        "balance_date", explode(sequence("day", "until"))
    )
    net_change = cast_to_total(when(col("balance_date") == col("day"), col("on_day")))
    return all_days.select(
        ACCOUNT, "balance_date", net_change.alias("net_change"), "closing_balance"
    )


def trial_balance(postings: DataFrame, accounts: DataFrame) -> DataFrame:
    """Compute opening balance, inflow, outflow and closing balance per ledger account and month, filling gaps."""
    ledger_lookup = ANALYTIC_ACCOUNTS.latest(accounts).select(ACCOUNT, LEDGER_ACCOUNT)
    monthly_totals = (
        join_booked_postings(postings, ledger_lookup)
        .groupBy(LEDGER_ACCOUNT, truncate_to_month("transaction_date").alias("month"))
        .agg(*flow_aggregates())
    )
    ledger_window = Window.partitionBy(LEDGER_ACCOUNT).orderBy("month")
    net = col("inflow") - col("outflow")
    balance_intervals = monthly_totals.withColumns(
        {
            "closing_balance": cast_to_total(F.sum(net).over(ledger_window)),
            "until": coalesce(
                add_months(lead("month").over(ledger_window), -1), "month"
            ),
        }
    )
    is_active = col("period_start") == col("month")
    all_months = balance_intervals.withColumn(
        "period_start", explode(month_sequence("month", "until"))
    ).withColumns(
        {
            column: cast_to_total(when(is_active, col(column)))
            for column in ("inflow", "outflow")
        }
    )
    opening_balance = cast_to_total(col("closing_balance") - net).alias(
        "opening_balance"
    )
    return all_months.select(
        LEDGER_ACCOUNT,
        "period_start",
        opening_balance,
        "inflow",
        "outflow",
        "closing_balance",
    )


def build_statement_lines(postings: DataFrame, accounts: DataFrame) -> DataFrame:
    """Number each account's postings in date order and add the running balance."""
    lines = get_booked_postings(postings, accounts).select(
        POSTING_ID, ACCOUNT, "transaction_date", signed_amount().alias("signed_amount")
    )
    account_groups = OrderedGroups(
        postings, [ACCOUNT], ["transaction_date", POSTING_ID]
    )
    numbered = account_groups.annotate(
        lines, line_no=running_count(), running_balance=running_sum("signed_amount")
    )
    balance = cast_to_total("running_balance").alias("running_balance")
    return numbered.select(
        POSTING_ID, ACCOUNT, "transaction_date", "line_no", "signed_amount", balance
    )


def reconcile_balances(postings: DataFrame, accounts: DataFrame) -> DataFrame:
    """Compare each account's stored balance with the sum of its postings up to the account's ``updated_at``."""
    stored_balances = ANALYTIC_ACCOUNTS.latest(accounts).select(
        ACCOUNT,
        col("balance").alias("stored_balance"),
        col("updated_at").alias("stored_at"),
    )
    posted_balances = (
        join_booked_postings(postings, stored_balances)
        .where(
            col("stored_at").isNull() | (col("transaction_date") <= col("stored_at"))
        )
        .groupBy(ACCOUNT)
        .agg(F.sum(signed_amount()).alias("posted"))
    )
    difference = (col("stored_balance") - cast_to_total("posted")).cast(MONEY_TOTAL)
    status = (
        when(difference.isNull(), "no_balance")
        .when(difference == 0, "match")
        .otherwise("differs")
    )
    return stored_balances.join(posted_balances, ACCOUNT, "left").select(
        ACCOUNT,
        "stored_balance",
        cast_to_total("posted").alias("posted_balance"),
        difference.alias("difference"),
        status.alias("status"),
    )
