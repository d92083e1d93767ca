"""Surrogate key generation."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from tallyhouse.operators.ordered import OrderedGroups, running_count


def with_surrogate_keys(
    members: DataFrame,
    natural_key: str,
    surrogate_key: str,
    last_key: int,
    row_count: int | None = None,
) -> DataFrame:
    """Assign surrogate keys to new dimension members in natural key order, starting after ``last_key``.

    The keys are consecutive and independent of partitioning and retries. A null natural key gets a null key.
    Unless ``row_count`` indicates a small input, ``members`` is read several times and should be cached.
    """
    flagged = members.withColumn("_is_keyed", col(natural_key).isNotNull())
    groups = OrderedGroups(flagged, ["_is_keyed"], [natural_key], row_count)
    key_expr = when(col("_is_keyed"), last_key + col("_number"))
    return groups.annotate(flagged, _number=running_count()).select(
        *members.columns, key_expr.alias(surrogate_key)
    )
