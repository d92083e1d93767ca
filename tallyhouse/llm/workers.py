"""Helpers for running Python functions on text batches inside Spark tasks."""

import io
import zipfile
from collections.abc import Callable, Iterator, Sequence
from pathlib import Path
from weakref import WeakSet

import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

import tallyhouse
from tallyhouse.sources.files import HadoopDirectory
from tallyhouse.sources.workspace import new_work_path

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 2 * 2**20
"""Much smaller than Spark's default batch size because the operators allocate several per-character arrays."""

_prepared_contexts: WeakSet[SparkContext] = WeakSet()


def prepare_workers(spark: SparkSession) -> None:
    """Ship this package to the executors and set the Arrow batch size limit unless already configured."""
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)
    package_dir = Path(tallyhouse.__file__).parent
    if spark.sparkContext in _prepared_contexts or not package_dir.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for module in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                str(module.relative_to(package_dir.parent)), module.read_bytes()
            )
    staging_dir = HadoopDirectory(spark, new_work_path(spark, "code"))
    staging_dir.create_bytes("tallyhouse-workers.zip", zip_buffer.getvalue())
    spark.sparkContext.addPyFile(f"{staging_dir.uri}/tallyhouse-workers.zip")
    _prepared_contexts.add(spark.sparkContext)


def select_keys_and_text(
    df: DataFrame, key_columns: Sequence[str], text: str = "text"
) -> DataFrame:
    """Select ``key_columns`` followed by the text as valid UTF-8, replacing null text with an empty string."""
    prepare_workers(df.sparkSession)
    return df.select(*key_columns, make_valid_utf8(coalesce(text, lit(""))).alias(text))


def slice_batches(
    batches: Iterator[pa.RecordBatch], slice_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of roughly ``slice_bytes``, with at least one row each."""
    for batch in batches:
        rows_per_slice = max(1, len(batch) * slice_bytes // max(batch.nbytes, 1))
        yield from (
            batch.slice(offset, rows_per_slice)
            for offset in range(0, len(batch), rows_per_slice)
        )


def build_output_schema(
    df: DataFrame, key_columns: Sequence[str], result_ddl: str
) -> StructType:
    """Build a schema with the ``key_columns`` of ``df`` followed by the columns declared in ``result_ddl``."""
    return StructType(
        [
            *(StructField(key, df.schema[key].dataType) for key in key_columns),
            *StructType.fromDDL(result_ddl),
        ]
    )


def map_texts(
    df: DataFrame,
    batch_fn: Callable[[list[str]], Sequence[tuple]],
    result_ddl: str,
    key_columns: Sequence[str] = ("doc_id",),
    text: str = "text",
) -> DataFrame:
    """Apply ``batch_fn`` to text batches and return each row's ``key_columns`` and ``result_ddl`` columns."""
    schema = build_output_schema(df, key_columns, result_ddl)
    arrow_type = pa.struct(to_arrow_schema(schema[len(key_columns) :]))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            *key_arrays, texts = batch.columns
            results = pa.array(batch_fn(texts.to_pylist()), arrow_type)
            yield pa.record_batch([*key_arrays, *results.flatten()], names=schema.names)

    return select_keys_and_text(df, key_columns, text).mapInArrow(
        process_batches, schema
    )
