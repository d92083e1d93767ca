"""Shared scratch storage for intermediate results."""

import tempfile
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.sources.files import HadoopDirectory
from tallyhouse.sources.table import create_table

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def _get_work_root(spark: SparkSession) -> str:
    """Return the workspace root in the checkpoint directory. Only local sessions fall back to a temporary one."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not checkpoint_dir:
        if spark.sparkContext.master.split("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tallyhouse-"))
        checkpoint_dir = spark.sparkContext.getCheckpointDir()
    return f"{checkpoint_dir.rstrip('/')}/tallyhouse"


def new_work_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the checkpoint directory, which is accessible to all executors."""
    return f"{_get_work_root(spark)}/{purpose}-{uuid4().hex}"


def new_work_table_location(spark: SparkSession, purpose: str) -> tuple[str, str]:
    """Return a unique name and path for a table that must be registered in the catalog."""
    return f"{purpose}_{uuid4().hex}", new_work_path(spark, purpose)


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Write ``rows`` to the shared workspace and read them back.

    This truncates the lineage, survives executor loss, and gives the optimizer accurate size statistics.
    """
    return _write_and_read_back(rows, new_work_path(rows.sparkSession, purpose))


def temporary_folder(spark: SparkSession, purpose: str) -> AbstractContextManager[str]:
    """Return a context manager for a temporary directory under the checkpoint directory, deleted on exit."""
    return HadoopDirectory(spark, _get_work_root(spark)).temporary_subfolder(purpose)


@contextmanager
def snapshot(rows: DataFrame, purpose: str) -> Iterator[DataFrame]:
    """Yield a copy of ``rows`` as in :func:`materialize`, and delete it on exit."""
    with temporary_folder(rows.sparkSession, purpose) as temp_dir:
        yield _write_and_read_back(rows, f"{temp_dir}/rows")


def _write_and_read_back(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def publish_work_table(rows: DataFrame, name: str, **layout) -> DataFrame:
    """Write ``rows`` to a new :class:`Table` in the shared workspace and read it back."""
    return create_table(rows, new_work_path(rows.sparkSession, name), **layout).read()
