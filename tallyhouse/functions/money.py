"""Column expressions for posting direction and monetary totals."""

from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, try_divide, when

from tallyhouse.functions.columns import ColumnOrName, as_column, holds
from tallyhouse.functions.text import normalize_code
from tallyhouse.schemas import DOUBLE, MONEY_TOTAL

OUTFLOW_TYPES = ("withdrawal", "transfer", "fee")


def is_outflow(outflow_types: Collection[str] = OUTFLOW_TYPES) -> Column:
    """Check whether a posting's transaction type is an outflow, ignoring ASCII case and surrounding spaces."""
    return holds(
        normalize_code("transaction_type").isin(
            *(normalize_code(lit(name)) for name in outflow_types)
        )
    )


def signed_amount(outflow_types: Collection[str] = OUTFLOW_TYPES) -> Column:
    """Return the amount, negated for outflows. A reversal's sign carries through, so it offsets the original."""
    return when(is_outflow(outflow_types), -col("amount")).otherwise(col("amount"))


def cast_to_total(value: ColumnOrName) -> Column:
    """Cast an amount to the output type for totals, replacing null with 0."""
    return coalesce(as_column(value), lit(0)).cast(MONEY_TOTAL)


def total(value: ColumnOrName) -> Column:
    """Sum the amounts, returning 0 if there are none."""
    return cast_to_total(F.sum(value))


def share(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return ``numerator / denominator`` as a double, or null if the denominator is 0."""
    return try_divide(
        as_column(numerator).cast(DOUBLE), as_column(denominator).cast(DOUBLE)
    )
