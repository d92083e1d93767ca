"""Intermediate tables on the cluster's shared storage, and joins that choose a strategy from their observed size."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import count

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, lit

from tallyhouse.operators.joins import lookup_join
from tallyhouse.session import session_settings, shuffle_partitions
from tallyhouse.sources.workspace import temporary_folder, new_work_path

BROADCAST_VALUES_SETTING = "spark.tallyhouse.llm.broadcastValues"
DEFAULT_BROADCAST_VALUES = 2_000_000

_KEY_ROWS_PER_FILE = 2**18
# Once a table is written, its upstream shuffle files are never read again.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def broadcast_values(spark: SparkSession) -> int:
    """Return the maximum number of values allowed in one broadcast."""
    return int(spark.conf.get(BROADCAST_VALUES_SETTING, str(DEFAULT_BROADCAST_VALUES)))


@dataclass(frozen=True)
class Stored:
    """A materialized table and the metrics observed while writing it."""

    rows: DataFrame
    measures: dict[str, int | None]

    @property
    def count(self) -> int:
        return self.measures["count"]

    @property
    def is_small(self) -> bool:
        """Whether the table can be broadcast. A table with arrays must have been saved with a ``values`` metric."""
        n_values = self.count * len(self.rows.columns) + (
            self.measures.get("values") or 0
        )
        return n_values <= broadcast_values(self.rows.sparkSession)

    def renamed(self, **names: str) -> "Stored":
        return Stored(self.rows.withColumnsRenamed(names), self.measures)

    def onto(self, rows: DataFrame, *join_keys: str, how: str = "inner") -> DataFrame:
        """Join ``rows`` to this table: broadcast it if small, otherwise shuffle and let Spark split skewed keys."""
        if self.is_small:
            return rows.join(broadcast(self.rows), list(join_keys), how)
        return lookup_join(rows, self.rows, *join_keys, how=how)


class Scratch:
    """Writes the intermediate tables of one job. They truncate the lineage and survive executor loss."""

    def __init__(self, folder: str, max_files: int | None = None) -> None:
        self._folder = folder
        self._files = max_files
        self._numbers = count()

    def for_keys(self, row_count: int) -> "Scratch":
        """Return a nested scratch space that caps the file count for narrow tables of at most ``row_count`` rows.

        With one file per shuffle partition, creating and opening a small table's files costs more than its rows do.
        """
        return Scratch(
            f"{self._folder}/{next(self._numbers)}", row_count // _KEY_ROWS_PER_FILE + 1
        )

    def save(
        self, rows: DataFrame, compression: str = "snappy", **metrics: Column
    ) -> Stored:
        spark = rows.sparkSession
        path = f"{self._folder}/{next(self._numbers)}"
        if self._files and self._files < shuffle_partitions(spark):
            rows = rows.repartition(self._files)
        metrics = {"count": F.count(lit(1)), **metrics}
        observation = Observation()
        observed = rows.observe(
            observation, *(metric.alias(name) for name, metric in metrics.items())
        )
        with session_settings(spark, _SHUFFLE_CLEANUP_CONF):
            observed.write.parquet(path, compression=compression)
        return Stored(spark.read.schema(rows.schema).parquet(path), observation.get)


@contextmanager
def scratch_space(spark: SparkSession, purpose: str) -> Iterator[Scratch]:
    """Yield a :class:`Scratch` in a temporary directory that is deleted on exit."""
    with temporary_folder(spark, purpose) as folder:
        yield Scratch(folder)


def save_persistent(rows: DataFrame, purpose: str, **metrics: Column) -> Stored:
    """Write a table that is not cleaned up, because a returned DataFrame still reads from it."""
    return Scratch(new_work_path(rows.sparkSession, purpose)).save(rows, **metrics)
