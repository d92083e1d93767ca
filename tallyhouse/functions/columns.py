"""General-purpose column expressions."""

import math
import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    conv,
    greatest,
    least,
    lit,
    md5,
    substring,
)

type ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name or expression to a ``Column``."""
    return col(value) if isinstance(value, str) else value


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR, returning false if there are none."""
    return reduce(operator.or_, conditions, lit(False))


def holds(condition: Column) -> Column:
    """Return ``condition``, treating null as false."""
    return coalesce(condition, lit(False))


def differs(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Test for null-safe inequality: two nulls are considered equal."""
    return ~as_column(left).eqNullSafe(as_column(right))


def clamp(value: Column, lower_bound: float, upper_bound: float = math.inf) -> Column:
    """Clamp ``value`` to a range, mapping null to the lower bound."""
    return least(greatest(value, lit(lower_bound)), lit(upper_bound))


def portable_hash(text: Column) -> Column:
    """Return the first eight hex digits of the MD5 hash as an unsigned integer, reproducible in any database."""
    return conv(substring(md5(text), 1, 8), 16, 10).cast("long")
