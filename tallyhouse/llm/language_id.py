"""Language identification: train a small model on a bounded sample, then score every full text in a single scan."""

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import (
    broadcast,
    col,
    isnotnull,
    make_valid_utf8,
    octet_length,
    xxhash64,
)

from tallyhouse.llm.language_model import LanguageModel, Prediction, train
from tallyhouse.llm.scratch import scratch_space
from tallyhouse.llm.workers import map_texts

EXAMPLES_PER_LANGUAGE = 1000
MAX_EXAMPLES = 20_000
MAX_EXAMPLE_BYTES = 32 * 2**20
MAX_ERROR = 0.01

UNDETERMINED = Prediction("und", 0.0, True)
_LETTER = regex.compile(r"\p{L}")


def train_language_identifier(
    docs: DataFrame,
    examples_per_language: int = EXAMPLES_PER_LANGUAGE,
    max_examples: int = MAX_EXAMPLES,
    max_bytes: int = MAX_EXAMPLE_BYTES,
    max_error: float = MAX_ERROR,
) -> LanguageModel:
    """Train a model on a sample of ``text`` and ``lang``. Rows with a null language or no letters are ignored.

    Distinct full texts are sampled in hash order, balanced across languages: about ``examples_per_language`` each,
    capped at ``max_examples`` and ``max_bytes`` in total. The rejection threshold is the score at which the error
    rate on accepted holdout examples reaches ``max_error``.
    """
    labelled_df = docs.select("lang", "text").where(
        isnotnull("lang") & col("text").rlike(_LETTER.pattern)
    )
    keyed_df = labelled_df.withColumn("key", xxhash64("lang", "text"))
    keys, remaining_bytes = [], max_bytes
    for example in _collect_balanced_sample(
        keyed_df, examples_per_language, max_examples
    ):
        if example.bytes <= remaining_bytes:
            keys.append(example.key)
            remaining_bytes -= example.bytes
    sample_keys_df = docs.sparkSession.createDataFrame(
        pa.table({"key": pa.array(keys, pa.int64())})
    )
    sample_df = (
        keyed_df.join(broadcast(sample_keys_df), "key")
        .select("key", "lang", make_valid_utf8("text"))
        .distinct()
    )
    return train(
        [(lang, text) for _, lang, text in sorted(sample_df.collect())], max_error
    )


def _collect_balanced_sample(
    keyed_df: DataFrame, per_language: int, limit: int
) -> list[Row]:
    """Collect a balanced sample of keys. Ranks are estimated from hashes to avoid sorting a language in a single task."""
    with scratch_space(keyed_df.sparkSession, "languages") as scratch:
        sizes_df = scratch.save(
            keyed_df.select(
                "lang", "key", octet_length("text").alias("bytes")
            ).distinct()
        ).rows
        with_counts_df = scratch.save(sizes_df.groupBy("lang").count()).onto(
            sizes_df, "lang"
        )
        rank = (col("key") / 2.0**64 + 0.5) * col("count")
        return (
            with_counts_df.where(rank <= per_language).orderBy(rank, "key").take(limit)
        )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, the most likely language ``lang_pred``, its ``score`` and ``rejected`` for each input row.

    The score is a calibrated probability. ``rejected`` flags an unreliable prediction: the score is too low or the
    text is out of distribution. Text that is null or has no letters is labelled ``und`` with score 0, as is every
    text if the model has no languages. Ids may be null or duplicated; predictions depend only on ``text``.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def predict_batch(texts: list[str]) -> list[Prediction]:
        model = broadcast_model.value
        return [
            (
                model.predict(text)
                if model.languages and _LETTER.search(text)
                else UNDETERMINED
            )
            for text in texts
        ]

    return map_texts(
        docs, predict_batch, "lang_pred string, score double, rejected boolean"
    )
