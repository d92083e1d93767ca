"""Daily synthetic feed: generate rows, stage them as CSV, and append them to a table."""

from datetime import date
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, md5, pmod, xxhash64

from tallyhouse.reports import RowCounts, log_outcome
from tallyhouse.schemas import INT, TEXT, build_schema
from tallyhouse.sources.csv_files import read_csv, write_csv
from tallyhouse.sources.files import HadoopDirectory
from tallyhouse.sources.table import Table

_MAX_ID = 2**31 - 1


def get_feed_table(spark: SparkSession, path: str) -> Table:
    """Return the feed's target table. It has no primary key because the same ids repeat every day."""
    return Table(spark, path, build_schema(id=INT, value=TEXT), not_null=["id"])


def generate_rows(
    spark: SparkSession,
    day: date,
    seed: int,
    row_count: int = 100,
    cardinality: int = 1000,
    prefix: str = "row_",
) -> DataFrame:
    """Generate ids 1 to ``row_count``, each with the MD5 of ``prefix`` followed by a number below ``cardinality``.

    The number is a hash of seed, day and id, so it is deterministic regardless of partitioning or retries.
    """
    if row_count > _MAX_ID:
        raise ValueError(
            f"a day's ids must fit 32 bits, so it cannot hold {row_count} rows"
        )
    suffix = pmod(xxhash64(lit(seed), lit(day), "id"), cardinality)
    value = md5(concat(lit(prefix), suffix.cast(TEXT)))
    return spark.range(1, row_count + 1).select(
        col("id").cast(INT), value.alias("value")
    )


def load_day(
    target: Table, staging_path: str, day: date, seed: int, row_count: int = 100
) -> RowCounts:
    """Load one day of the feed via ``staging_path``. Idempotent: a retry resumes without duplicating rows.

    Files are written under ``outgoing`` and moved to ``processed`` only when all of them are complete.
    """
    loaded_days = target.notes.get("days", [])
    if day.isoformat() in loaded_days:
        return log_outcome(target.path, RowCounts())
    staging_dir = HadoopDirectory(target.spark, staging_path)
    processed_dir = f"processed/{day}"
    if not staging_dir.exists(processed_dir):
        outgoing_dir = f"outgoing/{day}-{uuid4().hex}"
        write_csv(
            generate_rows(target.spark, day, seed, row_count),
            f"{staging_path}/{outgoing_dir}",
        )
        staging_dir.move(outgoing_dir, processed_dir)
    df = read_csv(target.spark, f"{staging_path}/{processed_dir}", target.schema)
    return log_outcome(
        target.path,
        RowCounts(
            inserted=target.append(df, {"days": [*loaded_days, day.isoformat()]})
        ),
    )
