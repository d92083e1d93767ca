"""NumPy implementations of the two most expensive similarity graph steps, run inside Spark tasks."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import make_valid_utf8, size

from tallyhouse.llm.similarity_graph import Similarity
from tallyhouse.llm.workers import slice_batches, prepare_workers

SLICE_BYTES = 2**17
"""Bytes of text per slice, small enough for its shingle arrays to fit in the CPU cache."""


@dataclass(frozen=True)
class VectorizedSimilarity(Similarity):
    """A :class:`Similarity` between texts that needs Python on the executors, and gives the same results."""

    overlaps: Callable[[list[str], list[str]], tuple[np.ndarray, np.ndarray]]
    """Returns the intersection and union sizes of the feature sets for each pair of texts."""
    keys_per_part: int = 2**19

    def shared_buckets(self, signatures_df: DataFrame) -> DataFrame:
        """Pre-aggregate key counts per task and shuffle them as arrays into partitions of bounded size."""
        prepare_workers(signatures_df.sparkSession)
        buffer_size = self.keys_per_part
        num_partitions = (
            signatures_df.agg(F.sum(size("bands"))).first()[0] or 0
        ) // buffer_size + 1

        def count_locally(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return (
                _count_keys_by_partition(keys, num_partitions)
                for keys in _buffer_keys(batches, buffer_size)
            )

        partial_counts_df = signatures_df.select("bands").mapInArrow(
            count_locally, "part long, buckets array<long>, sizes array<int>"
        )
        return partial_counts_df.groupBy("part").applyInArrow(
            _find_duplicate_keys, "bucket long, size long"
        )

    def confirmed(self, pairs_df: DataFrame) -> DataFrame:
        (numerator, denominator), overlaps = self.ratio, self.overlaps

        def verify_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in slice_batches(batches, SLICE_BYTES):
                intersection, union = overlaps(
                    batch["content"].to_pylist(), batch["other_content"].to_pylist()
                )
                yield batch.select(["node", "other"]).filter(
                    intersection * denominator >= union * numerator
                )

        prepare_workers(pairs_df.sparkSession)
        content_columns = (
            make_valid_utf8(name).alias(name) for name in ("content", "other_content")
        )
        return pairs_df.select("node", "other", *content_columns).mapInArrow(
            verify_pairs, "node long, other long"
        )


def _buffer_keys(
    batches: Iterator[pa.RecordBatch], buffer_size: int
) -> Iterator[np.ndarray]:
    """Yield all keys in ``bands`` as arrays of roughly ``buffer_size`` elements."""
    buffer, key_count = [], 0
    for batch in batches:
        buffer.append(batch["bands"].flatten().to_numpy())
        key_count += len(buffer[-1])
        if key_count >= buffer_size:
            yield np.concatenate(buffer)
            buffer, key_count = [], 0
    if key_count:
        yield np.concatenate(buffer)


def _count_keys_by_partition(keys: np.ndarray, num_partitions: int) -> pa.RecordBatch:
    buckets, sizes = np.unique(keys.view(np.uint64), return_counts=True)
    partition_ids, starts = np.unique(
        (buckets >> np.uint64(32)) * np.uint64(num_partitions) >> np.uint64(32),
        return_index=True,
    )
    offsets = np.append(starts, len(buckets))
    list_arrays = (
        pa.ListArray.from_arrays(offsets, values)
        for values in (buckets.view(np.int64), sizes.astype(np.int32))
    )
    return pa.record_batch(
        [partition_ids.view(np.int64), *list_arrays], names=["part", "buckets", "sizes"]
    )


def _find_duplicate_keys(part: pa.Table) -> pa.Table:
    """Return total counts for duplicate keys. Most keys are unique, so sort to find the few that need aggregating."""
    buckets, sizes = (
        part[name].combine_chunks().flatten().to_numpy()
        for name in ("buckets", "sizes")
    )
    sorted_keys = np.sort(buckets)
    duplicate_keys = np.concatenate(
        [sorted_keys[1:][sorted_keys[1:] == sorted_keys[:-1]], buckets[sizes > 1]]
    )
    duplicates = pa.table({"bucket": buckets, "size": sizes}).filter(
        pc.is_in(buckets, pa.array(duplicate_keys))
    )
    totals = duplicates.group_by("bucket", use_threads=False).aggregate(
        [("size", "sum")]
    )
    return totals.rename_columns({"size_sum": "size"})
