"""Type conversions from source payments to the ledger schema."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, substring_index

from tallyhouse.schemas import BIGINT, DATE, INT, MONEY, TEXT, TIMESTAMP


def cast_to_ledger_types(
    payments: DataFrame, default_updated_at: str = "1970-01-01 00:00:00"
) -> DataFrame:
    """Cast payments with typed or all-string columns (as in an export) to ledger types. Failed casts become null.

    Amounts are rounded half up to cents. The ledger identifies a loan by its number as a string and by a 32-bit key
    parsed from that string, and a period by its year and month.
    """
    loan_number = col("loan_id").cast(TEXT)
    period = substring_index(col("payment_date").cast(TEXT), "-", 2)
    return payments.select(
        col("payment_id").try_cast(BIGINT).alias("payment_id"),
        loan_number.alias("loan_number"),
        col("payment_date").try_cast(TIMESTAMP).alias("paid_at"),
        col("amount").try_cast(MONEY).alias("amount"),
        col("created_at").try_cast(DATE).alias("entry_date"),
        loan_number.try_cast(INT).alias("loan_key"),
        period.try_cast(DATE).alias("period_start"),
        coalesce(col("updated_at").cast(TEXT), lit(default_updated_at))
        .try_cast(TIMESTAMP)
        .alias("changed_at"),
    )
