"""Replay a table into a file stream source in batches, for backfills or to simulate past runs."""

from collections.abc import Iterator, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, xxhash64

from tallyhouse.operators.filters import since
from tallyhouse.plans.landing.deliveries import restore_files
from tallyhouse.sources.files import HadoopDirectory


def get_inbox_path(root: str) -> str:
    """Return the stream input directory for a replay under ``root``."""
    return f"{root}/inbox"


def replay_rows(
    df: DataFrame, time_column: str, cutoffs: Sequence[datetime], root: str
) -> Iterator[None]:
    """Replay all rows in chronological batches split at ``cutoffs``, nulls first, yielding after each batch."""
    start_filters = [lit(True), *(since(time_column, cutoff) for cutoff in cutoffs)]
    end_filters = [
        *(col(time_column).isNull() | ~next_start for next_start in start_filters[1:]),
        lit(True),
    ]
    for batch_id, (start_filter, end_filter) in enumerate(
        zip(start_filters, end_filters)
    ):
        df.where(start_filter & end_filter).write.parquet(f"{root}/pending/{batch_id}")
        _move_wave_to_inbox(df.sparkSession, root, batch_id)
        yield


def replay_files(lines_df: DataFrame, num_batches: int, root: str) -> Iterator[None]:
    """Replay all archived files, assigning each whole file to a batch by name hash and yielding after each batch."""
    bucket = pmod(xxhash64("file_name"), num_batches)
    for batch_id in range(num_batches):
        restore_files(lines_df.where(bucket == batch_id), get_inbox_path(root))
        yield


def _move_wave_to_inbox(spark: SparkSession, root: str, batch_id: int) -> None:
    """Move a completed batch into the inbox so that the stream never reads a partially written file."""
    HadoopDirectory(spark, root).move(f"pending/{batch_id}", f"inbox/{batch_id}")
