"""Broadcast and bucketed joins of payments to loans that avoid shuffling the payments."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.rows import limit_deterministically
from tallyhouse.operators.skew import find_hot_keys
from tallyhouse.plans.replica.remote import WORKING_LOANS
from tallyhouse.sources.inputs import LOANS, PAYMENTS

MAX_BROADCAST_LOANS = 100_000

_LOAN_COLUMN_RENAMES = {
    name: f"loan_{name}" for name in LOANS.columns if name in PAYMENTS.columns
}


def _join_payments_to_loans(
    payments: DataFrame, loans: DataFrame, join_hint: str
) -> DataFrame:
    """Join using ``join_hint`` and return all 15 columns, prefixing conflicting loan columns with ``loan_``."""
    return payments.join(
        loans.withColumnsRenamed(_LOAN_COLUMN_RENAMES).hint(join_hint),
        col("loan_id") == col("loan_loan_id"),
    )


def join_working_loans(payments: DataFrame, loans: DataFrame) -> DataFrame:
    """Join payments to the first 1,000 loans. The limit makes the loans safe to broadcast."""
    return _join_payments_to_loans(
        payments, limit_deterministically(loans, WORKING_LOANS), "broadcast"
    )


def join_broadcast(payments: DataFrame, loans: DataFrame) -> DataFrame:
    """Use a broadcast join if the loan count is within the threshold, else a shuffle join with hot keys salted."""
    if loans.count() <= MAX_BROADCAST_LOANS:
        return _join_payments_to_loans(payments, loans, "broadcast")
    renamed_loans = loans.withColumnsRenamed(_LOAN_COLUMN_RENAMES).withColumn(
        "loan_id", col("loan_loan_id")
    )
    return lookup_join(payments, renamed_loans, "loan_id", how="inner")


def join_colocated(payments: DataFrame, loans: DataFrame) -> DataFrame:
    """Sort-merge join two tables bucketed identically on ``loan_id``, without a shuffle.

    Each bucket runs as one task, so hot keys are joined separately to avoid skew. Their payments are read
    in regular file splits and joined to the few matching loans with :func:`join_broadcast`.
    """
    hot_keys = find_hot_keys(payments, col("loan_id"))
    if not hot_keys:
        return _join_payments_to_loans(payments, loans, "merge")
    is_hot_key = col("loan_id").isin(*hot_keys)
    non_skewed = _join_payments_to_loans(
        payments.where(~is_hot_key), loans.where(~is_hot_key), "merge"
    )
    return non_skewed.unionByName(
        join_broadcast(payments.where(is_hot_key), loans.where(is_hot_key))
    )
