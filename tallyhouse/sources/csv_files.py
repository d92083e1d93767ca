"""Lossless reading and writing of CSV files with a header row."""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "dateFormat": "yyyy-MM-dd",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def write_csv(df: DataFrame, path: str, rows_per_file: int = 1_000_000) -> None:
    """Write CSV files to a new directory. Nulls are written as empty fields and empty strings as ``""``.

    Multiline CSV files are not splittable across tasks, so ``rows_per_file`` limits their size.
    """
    df.write.options(
        **_CSV_OPTIONS, nullValue="", emptyValue='""', maxRecordsPerFile=rows_per_file
    ).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read CSV files in the dialect of :func:`write_csv`. A header mismatch or malformed value fails the job."""
    # Spark replaces empty fields with nullValue and then converts every value equal to nullValue to null.
    # A sentinel that never occurs in the data therefore preserves "" and literal strings such as NULL.
    null_sentinel = uuid4().hex
    reader = spark.read.schema(schema).options(
        **_CSV_OPTIONS, nullValue=null_sentinel, emptyValue=""
    )
    return reader.csv(path, multiLine=True, mode="FAILFAST", enforceSchema=False)
