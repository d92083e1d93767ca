"""Column types and helpers for declaring table schemas."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)
from pyspark.sql.pandas.types import to_arrow_schema

BIGINT = LongType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
TEXT = StringType()
TIMESTAMP = TimestampNTZType()

MONEY = DecimalType(15, 2)
MONEY_TOTAL = DecimalType(25, 2)
EXACT_AMOUNT = DecimalType(38, 18)


def build_schema(*fields: StructField, **columns: DataType) -> StructType:
    """Build a schema from existing ``fields`` followed by nullable ``columns``."""
    return StructType(
        [
            *fields,
            *(StructField(name, data_type) for name, data_type in columns.items()),
        ]
    )


def drop_fields(schema: StructType, *names: str) -> StructType:
    """Return ``schema`` without the named fields."""
    return build_schema(*(field for field in schema if field.name not in names))


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a small metadata DataFrame via Arrow, so the optimizer knows its size and no Python worker is needed."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
