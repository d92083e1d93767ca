"""Read and write a corpus as entropy-coded token ids, sorted by document id.

A token directory contains two Parquet tables, so Spark can commit them on any file system:

- ``frequencies``: the rANS frequency table, computed over all documents and shared by all blocks.
- ``blocks``: one row per block of whole documents, with the corpus offset of its first token, its document ids and
  lengths, and the bytes encoded by :mod:`tallyhouse.llm.rans`. Each block can be decoded independently.
"""

from collections.abc import Iterable, Iterator
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    from_json,
    lit,
    spark_partition_id,
    xxhash64,
)

from tallyhouse.llm.arrays import from_binary, lengths_to_offsets
from tallyhouse.llm.rans import FrequencyTable, checksum, decode_block, encode_block
from tallyhouse.llm.scratch import scratch_space
from tallyhouse.llm.token_encoder import TokenEncoder, token_id_dtype, worker_encoder
from tallyhouse.llm.workers import select_keys_and_text, prepare_workers
from tallyhouse.session import session_settings

BLOCK_TOKENS = 2**20

_FREQUENCY_DDL = "token int, frequency int"
_BLOCK_DDL = "start long, doc_ids array<long>, lengths array<long>, content binary"
_BLOCK_ARROW_SCHEMA = pa.schema(
    {
        "start": pa.int64(),
        "doc_ids": pa.list_(pa.int64()),
        "lengths": pa.list_(pa.int64()),
        "content": pa.binary(),
    }
)
# Rows exceed a megabyte. Small row groups bound writer and reader memory and allow fine-grained file splits.
_LARGE_ROW_WRITE_OPTIONS = {
    "parquet.block.size": str(2**23),
    "parquet.page.size.row.check.min": "2",
}


def write_token_files(
    docs_df: DataFrame,
    output_dir: str,
    tokenizer_path: str,
    end_id: int,
    block_tokens: int = BLOCK_TOKENS,
) -> None:
    """Tokenize each row's full ``text``, append ``end_id``, and write the result to a new token directory.

    Rows are sorted by integer ``doc_id`` (nulls first), then by a hash of the text. Duplicate rows are kept, null or
    empty text produces only ``end_id``, and other columns are ignored. A block ends at the first document boundary
    where it has at least ``block_tokens`` tokens.
    """
    spark = docs_df.sparkSession
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    vocabulary_size = TokenEncoder(tokenizer_json).vocabulary_size
    if not 0 <= end_id < vocabulary_size:
        raise ValueError(f"end_id must be one of the tokenizer's {vocabulary_size} ids")
    with (
        scratch_space(spark, "token-files") as scratch,
        session_settings(spark, _LARGE_ROW_WRITE_OPTIONS),
    ):
        raw_blocks_df = scratch.save(
            _build_raw_blocks(
                _range_partition_and_sort(docs_df), tokenizer_json, end_id, block_tokens
            ),
            compression="none",
        ).rows
        frequency_table = FrequencyTable.from_counts(
            _count_ids(raw_blocks_df, vocabulary_size)
        )
        frequencies = pa.table(
            {
                "token": np.arange(vocabulary_size),
                "frequency": frequency_table.frequencies.astype(np.int32),
            }
        )
        spark.createDataFrame(frequencies, _FREQUENCY_DDL).coalesce(1).write.parquet(
            f"{output_dir}/frequencies"
        )

        def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                ids, offsets = from_binary(
                    batch["content"], token_id_dtype(vocabulary_size)
                )
                encoded = [
                    encode_block(ids[start:end], frequency_table)
                    for start, end in pairwise(offsets)
                ]
                yield batch.drop_columns("content").append_column(
                    "content", pa.array(encoded, pa.binary())
                )

        _assign_global_offsets(raw_blocks_df).mapInArrow(
            compress, _BLOCK_DDL
        ).write.parquet(f"{output_dir}/blocks", compression="none")


def read_token_files(
    spark: SparkSession, input_dir: str, with_ids: bool = True
) -> DataFrame:
    """Return one row per document: ``doc_id``, ``start`` (corpus offset), ``n_tokens``, ``ids_crc32`` and ``ids``.

    Every block is decoded and verified, even if ``with_ids=False`` omits the ids. A corrupt block fails the read.
    """
    prepare_workers(spark)
    frequencies = (
        spark.read.schema(_FREQUENCY_DDL).parquet(f"{input_dir}/frequencies").toArrow()
    )
    frequency_table = FrequencyTable(
        frequencies.sort_by("token")["frequency"].to_numpy()
    )

    def decompress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (block for batch in batches for block in batch.to_pylist()):
            ids = decode_block(block["content"], frequency_table)
            offsets = lengths_to_offsets(block["lengths"])
            documents = np.split(ids, offsets[1:-1])
            columns = {
                "doc_id": pa.array(block["doc_ids"], pa.int64()),
                "start": block["start"] + offsets[:-1],
                "n_tokens": list(map(len, documents)),
                "ids_crc32": list(map(checksum, documents)),
            }
            if with_ids:
                columns["ids"] = pa.ListArray.from_arrays(offsets, ids.view(np.int32))
            yield pa.record_batch(columns)

    schema = "doc_id long, start long, n_tokens long, ids_crc32 long" + (
        ", ids array<int>" if with_ids else ""
    )
    return (
        spark.read.schema(_BLOCK_DDL)
        .parquet(f"{input_dir}/blocks")
        .mapInArrow(decompress, schema)
    )


def _range_partition_and_sort(docs_df: DataFrame) -> DataFrame:
    """Range-partition and sort the documents. The source partition id breaks ties on id and text."""
    texts_df = select_keys_and_text(docs_df, ["doc_id"]).withColumn(
        "doc_id", col("doc_id").cast("long")
    )
    keyed_df = texts_df.withColumns(
        {"text_hash": xxhash64("text"), "origin": spark_partition_id()}
    )
    sorted_df = keyed_df.repartitionByRange(
        "doc_id", "text_hash", "origin"
    ).sortWithinPartitions("doc_id", "text_hash")
    return sorted_df.select("doc_id", "text")


def _build_raw_blocks(
    sorted_df: DataFrame, tokenizer_json: str, end_id: int, block_tokens: int
) -> DataFrame:
    """Build uncompressed token blocks, each with its partition id (``part``) and offset within it (``start``)."""
    tokenizer_broadcast = sorted_df.sparkSession.sparkContext.broadcast(tokenizer_json)

    def tokenize_documents(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[int | None, np.ndarray]]:
        for batch in batches:
            ids, offsets = worker_encoder(tokenizer_broadcast.value).encode(
                batch["text"]
            )
            ends = offsets[1:] + np.arange(1, len(offsets))
            yield from zip(
                batch["doc_id"].to_pylist(),
                np.split(np.insert(ids, offsets[1:], end_id), ends[:-1]),
            )

    def build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        start = 0
        for block in _group_into_blocks(tokenize_documents(batches), block_tokens):
            doc_ids, token_arrays = zip(*block, strict=True)
            ids = np.concatenate(token_arrays)
            yield pa.record_batch(
                [[start], [doc_ids], [list(map(len, token_arrays))], [ids.tobytes()]],
                schema=_BLOCK_ARROW_SCHEMA,
            )
            start += len(ids)

    return sorted_df.mapInArrow(build_blocks, _BLOCK_DDL).withColumn(
        "part", spark_partition_id()
    )


def _group_into_blocks[T](
    documents: Iterable[tuple[T, np.ndarray]], block_tokens: int
) -> Iterator[list[tuple[T, np.ndarray]]]:
    block, token_count = [], 0
    for doc_id, ids in documents:
        block.append((doc_id, ids))
        token_count += len(ids)
        if token_count >= block_tokens:
            yield block
            block, token_count = [], 0
    if block:
        yield block


def _count_ids(raw_blocks_df: DataFrame, vocabulary_size: int) -> np.ndarray:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(vocabulary_size, np.int64)
        for batch in batches:
            counts += np.bincount(
                from_binary(batch["content"], token_id_dtype(vocabulary_size))[0],
                minlength=len(counts),
            )
        yield pa.record_batch(
            {"token": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    partial_counts_df = raw_blocks_df.select("content").mapInArrow(
        count_partition, "token long, count long"
    )
    totals = (
        partial_counts_df.groupBy("token").agg(F.sum("count").alias("count")).toArrow()
    )
    counts = np.zeros(vocabulary_size, np.int64)
    counts[totals["token"].to_numpy()] = totals["count"].to_numpy()
    return counts


def _assign_global_offsets(raw_blocks_df: DataFrame) -> DataFrame:
    """Convert each block's ``start`` to a corpus offset. Collects one token count per partition to the driver."""
    token_count = aggregate(
        "lengths", lit(0).cast("long"), lambda acc, length: acc + length
    )
    totals = dict(raw_blocks_df.groupBy("part").agg(F.sum(token_count)).collect())
    partition_offsets = list(
        accumulate(
            (
                totals.get(partition_id, 0)
                for partition_id in range(max(totals, default=0))
            ),
            initial=0,
        )
    )
    start = from_json(lit(str(partition_offsets)), "array<long>")[col("part")] + col(
        "start"
    )
    return raw_blocks_df.select(start.alias("start"), "doc_ids", "lengths", "content")
