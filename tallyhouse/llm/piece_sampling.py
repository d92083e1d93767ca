"""SentencePiece encoding and decoding, sampling multiple distinct segmentations per text for subword regularization.

Encoding and decoding each run in a single scan with no shuffle.
"""

from collections.abc import Iterator, Sequence
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, array_compact, coalesce, lit, xxhash64

from tallyhouse.llm.arrays import lengths_to_offsets
from tallyhouse.llm.gumbel_search import log_inclusion, sample_top_k_paths
from tallyhouse.llm.piece_lattice import Lattice, Vocabulary
from tallyhouse.llm.workers import (
    slice_batches,
    select_keys_and_text,
    prepare_workers,
    build_output_schema,
)

SAMPLES = 3
ALPHA = 0.5

_LATTICE_BYTES = 2**20
"""Bytes of text per lattice. A lattice uses roughly 100 times as much memory as its text."""
_SAMPLE_SCHEMA = "sample int, ids array<int>, log_probability double, log_inclusion double, decodes_exactly boolean"


def sample_segmentations(
    docs: DataFrame,
    model_path: str,
    samples: int = SAMPLES,
    alpha: float = ALPHA,
    seed: int = 0,
) -> DataFrame:
    """Sample ``samples`` distinct segmentations of each row's full text, or return all of them if there are fewer.

    Returns one row per segmentation with:

    - ``doc_id``, ``sample`` (the zero-based draw order) and the piece ``ids``, without BOS and EOS IDs.
    - ``log_probability``: log-probability of the segmentation. An ``alpha`` of 0 samples uniformly; higher values
      favour the most likely segmentations.
    - ``log_inclusion``: log-probability of inclusion in the sample. Weighting by
      ``exp(log_probability - log_inclusion)`` gives unbiased estimates over all segmentations.
    - ``decodes_exactly``: whether the IDs decode back to the original text.

    Random draws depend only on ``doc_id`` and ``seed``, so retries and duplicate rows get the same samples; use the
    epoch as the seed. Null or empty text has a single segmentation with no IDs. ``doc_id`` may be null, and other
    columns are ignored.
    """
    if samples < 1 or alpha < 0:
        raise ValueError("samples must be positive, and alpha not negative")
    model = _broadcast_model(docs.sparkSession, model_path)
    schema = build_output_schema(docs, ["doc_id"], _SAMPLE_SCHEMA)

    def sample_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = _load_vocabulary(model.value)
        for batch in slice_batches(batches, _LATTICE_BYTES):
            texts = batch["text"].to_pylist()
            lattice = Lattice(vocabulary, texts, alpha)
            paths_by_sample, thresholds = sample_top_k_paths(
                lattice, batch["seed"].to_numpy().view(np.uint64), samples
            )
            for sample_index, paths in enumerate(paths_by_sample):
                ids = lattice.pieces[paths.edges]
                decoded = zip(
                    paths.texts, vocabulary.decode(ids, paths.offsets), strict=True
                )
                columns = [
                    batch["doc_id"].take(paths.texts),
                    np.full(len(paths.texts), sample_index, np.int32),
                    pa.ListArray.from_arrays(paths.offsets, ids),
                    paths.log_probabilities,
                    log_inclusion(paths.log_probabilities, thresholds[paths.texts]),
                    [texts[text_index] == text for text_index, text in decoded],
                ]
                yield pa.record_batch(columns, names=schema.names)

    seeded_df = select_keys_and_text(docs, ["doc_id"]).withColumn(
        "seed", xxhash64(lit(seed), "doc_id")
    )
    return seeded_df.mapInArrow(sample_batches, schema)


def decode_pieces(
    df: DataFrame, model_path: str, keys: Sequence[str] = ("doc_id", "sample")
) -> DataFrame:
    """Decode piece ``ids``, returning one row per input row with its ``keys`` and the decoded ``text``.

    Null or empty ``ids`` produce an empty string, and control pieces are omitted. Out-of-vocabulary IDs raise an error.
    """
    prepare_workers(df.sparkSession)
    model = _broadcast_model(df.sparkSession, model_path)
    schema = build_output_schema(df, keys, "text string")

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            *key_cols, ids = batch.columns
            offsets = lengths_to_offsets(ids.value_lengths().to_numpy())
            texts = _load_vocabulary(model.value).decode(
                ids.flatten().to_numpy(), offsets
            )
            yield pa.record_batch(
                [*key_cols, pa.array(texts, pa.string())], names=schema.names
            )

    return df.select(*keys, array_compact(coalesce("ids", array()))).mapInArrow(
        decode_batches, schema
    )


def _broadcast_model(spark: SparkSession, path: str) -> Broadcast:
    model = Path(path).read_bytes()
    _load_vocabulary(model)
    return spark.sparkContext.broadcast(model)


@lru_cache(maxsize=1)
def _load_vocabulary(model: bytes) -> Vocabulary:
    return Vocabulary(model)
