"""Validation of database-style constraints that Parquet does not enforce."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    isnull,
    length,
    when,
    xxhash64,
)

from tallyhouse.functions.columns import any_of, differs, holds
from tallyhouse.schemas import MONEY


class ConstraintViolation(ValueError):
    """Raised when rows violate a constraint of the target table. The rows are not published."""


def has_null(key_columns: Sequence[str]) -> Column:
    """Match rows where any key column is null."""
    return any_of(col(name).isNull() for name in key_columns)


def require_primary_key(
    df: DataFrame, key_columns: Sequence[str], table_name: str
) -> None:
    """Raise :class:`ConstraintViolation` if any key is null or duplicated."""
    violation = (
        df.groupBy(*key_columns)
        .count()
        .where(has_null(key_columns) | (col("count") > 1))
        .first()
    )
    if violation:
        raise ConstraintViolation(
            f"{table_name}: null or repeated key in {violation.asDict()}"
        )


def find_key_violations(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Return each null or duplicate key with its ``row_count`` and whether its rows differ (``conflicting``).

    Rows are compared by a 64-bit hash, so only the keys and three numbers per key are shuffled. The hash
    includes null flags because it would otherwise ignore which column a null is in.
    """
    row_hash = xxhash64(*df.columns, *(isnull(name) for name in df.columns))
    key_stats_df = (
        df.select(*key_columns, row_hash.alias("_content"))
        .groupBy(*key_columns)
        .agg(
            count("*").alias("row_count"),
            (F.min("_content") != F.max("_content")).alias("conflicting"),
        )
    )
    return key_stats_df.where(has_null(key_columns) | (col("row_count") > 1))


@dataclass(frozen=True)
class NotNull:
    """The column must not be null."""

    column: str
    name = "not_null"

    def is_broken(self) -> Column:
        return col(self.column).isNull()


@dataclass(frozen=True)
class MaxLength:
    """The string must be at most ``limit`` code points long."""

    column: str
    limit: int
    name = "max_length"

    def is_broken(self) -> Column:
        return holds(length(self.column) > self.limit)


@dataclass(frozen=True)
class FitsMoney:
    """The amount must fit ``decimal(15,2)`` without rounding or overflow."""

    column: str
    name = "money_15_2"

    def is_broken(self) -> Column:
        return differs(col(self.column).try_cast(MONEY), self.column)


type Rule = NotNull | MaxLength | FitsMoney


def rule_label(rule: Rule) -> str:
    """Return the label that identifies a rule in ``broken_rules``."""
    return f"{rule.column}:{rule.name}"


def find_rule_violations(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return the rows that violate any rule, unchanged, with the violated rules' labels in ``broken_rules``."""
    labels = array_compact(
        array(*(when(rule.is_broken(), rule_label(rule)) for rule in rules))
    )
    return df.where(any_of(rule.is_broken() for rule in rules)).withColumn(
        "broken_rules", labels
    )
