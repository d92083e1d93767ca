"""Column helpers shared by the operators that run entirely in the JVM."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, struct, transform, xxhash64


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it for every element of an array."""
    return transform(array(value), lambda bound: body(bound))[0]


def evaluate_once(value: Column) -> Column:
    """Wrap ``value`` so that the optimizer cannot inline it into downstream filters and projections."""
    return explode(array(value))


def document_key() -> Column:
    """Return a document key that tolerates null or duplicate ids. Rows with equal keys have equal results."""
    return struct(col("doc_id"), xxhash64("text").alias("text_hash"))


def pack_row(docs: DataFrame) -> Column:
    """Pack all columns into a ``row`` struct to avoid name collisions with helper columns."""
    return struct(docs["*"]).alias("row")
