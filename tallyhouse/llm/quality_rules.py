"""Quality filtering with two fixed rules and a decision list learned from labelled documents.

Statistics and rules are per-document column expressions, so evaluating a corpus is a single scan without a
shuffle. A word is a run of characters other than space, tab, line feed, vertical tab, form feed and carriage return.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    broadcast,
    coalesce,
    col,
    concat_ws,
    flatten,
    greatest,
    isnotnull,
    isnull,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from tallyhouse.llm.decision_lists import Rule, first_matching_rule, learn_rules
from tallyhouse.llm.expressions import let, evaluate_once, pack_row

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
MAX_EXAMPLES = 20_000

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_SYMBOL_PATTERN = r"[#*$%&|<>]"
_BASE_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def learn_quality_rules(
    docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> list[Rule]:
    """Learn rules that match the documents whose ``quality`` in ``labels`` is 0.

    At most ``max_examples`` labels are sampled by a hash of their id, and their documents' statistics, not their
    text, are collected to the driver. Labels with a null id or quality are ignored, and conflicting ones count as bad.
    Returns an empty list if no bad example passes the fixed rules.
    """
    doc_labels = (
        labels.select("doc_id", "quality")
        .dropna()
        .groupBy("doc_id")
        .agg((F.min("quality") == 0).alias("is_bad"))
    )
    sample = doc_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(max_examples)
    with_metrics = _add_quality_metrics(
        docs.select("doc_id", "text").join(broadcast(sample), "doc_id")
    )
    training_df = with_metrics.where(isnull("fixed_rule")).select(
        "row.doc_id", "row.is_bad", "statistics"
    )
    examples = training_df.orderBy(xxhash64("doc_id"), "statistics").take(max_examples)
    fields = [(name, float) for name in training_df.schema["statistics"].dataType.names]
    statistics = np.array([tuple(example.statistics) for example in examples], fields)
    return learn_rules(
        statistics, np.array([example.is_bad for example in examples], bool)
    )


def evaluate_quality(docs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return quality metrics and the filter result for each input row, including duplicate and null ids.

    Input columns other than ``doc_id`` and ``text`` are ignored. The output has ``doc_id`` and:

    - ``n_words``, ``word_chars`` (code points in words) and ``n_symbols`` (any of ``#*$%&|<>``).
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: words inside a word trigram that occurs more than once.
    - ``base_failed``: under 50 words, or over half of them repeated. A null text has no words, and so fails.
    - ``kept``: whether the document passes every rule.
    - ``rejected_by``: the first fixed or learned rule that matches.
    """
    return _apply_rules(docs, rules).select(
        "row.doc_id",
        *(col("counts")[name].alias(name) for name in _BASE_COUNTS),
        isnotnull("fixed_rule").alias("base_failed"),
        isnull("rejected_by").alias("kept"),
        "rejected_by",
    )


def drop_low_quality(docs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return the rows that :func:`evaluate_quality` keeps, preserving all input columns regardless of their names."""
    return _apply_rules(docs, rules).where(isnull("rejected_by")).select("row.*")


def _apply_rules(docs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    return _add_quality_metrics(docs).withColumn(
        "rejected_by",
        coalesce("fixed_rule", first_matching_rule(rules, col("statistics"))),
    )


def _add_quality_metrics(docs: DataFrame) -> DataFrame:
    with_counts = docs.select(
        pack_row(docs),
        evaluate_once(_compute_counts(coalesce("text", lit("")))).alias("counts"),
    )
    counts = col("counts")
    too_repetitive = 100 * counts.n_repeat_words > MAX_REPEATED_PERCENT * counts.n_words
    fixed_rule = when(counts.n_words < MIN_WORDS, "too few words").when(
        too_repetitive, "too many repeated words"
    )
    return with_counts.withColumns(
        {"statistics": _compute_statistics(counts), "fixed_rule": fixed_rule}
    )


def _compute_counts(text: Column) -> Column:
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(_WORD_PATTERN))

    def build_counts(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": length(array_join(words, "")),
            "n_symbols": regexp_count(text, lit(_SYMBOL_PATTERN)),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": size(lines),
            "n_distinct_words": size(array_distinct(words)),
            "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
            "n_digits": regexp_count(text, lit("[0-9]")),
            "n_non_letters": regexp_count(text, lit(r"[^\p{L}\p{M}\x20\x09-\x0D]")),
        }
        return struct(
            *(value.cast("long").alias(name) for name, value in counts.items())
        )

    parts = struct(
        regexp_extract_all(text, lit(_WORD_PATTERN), 0).alias("words"),
        lines.alias("lines"),
    )
    return let(parts, lambda split: build_counts(split.words, split.lines))


def _count_repeated_words(words: Column) -> Column:
    """Count the words in repeated trigrams. Sorting makes duplicates adjacent, so this is O(n log n), not O(n^2)."""

    def build_trigram(start: Column) -> Column:
        joined = concat_ws(" ", words[start], words[start + 1], words[start + 2])
        return struct(joined.alias("words"), start.alias("start"))

    def count_covered_words(ordered: Column) -> Column:
        indices = sequence(lit(1), size(ordered) - 1)
        repeats = F.filter(indices, lambda i: ordered[i].words == ordered[i - 1].words)
        starts = array_distinct(
            flatten(transform(repeats, lambda i: F.slice(ordered, i, 2).start))
        )
        return size(
            array_distinct(
                flatten(transform(starts, lambda start: sequence(start, start + 2)))
            )
        )

    trigrams = transform(sequence(lit(0), size(words) - 3), build_trigram)
    return when(
        size(words) > 3, let(sort_array(trigrams), count_covered_words)
    ).otherwise(0)


def _compute_statistics(counts: Column) -> Column:
    """Compute the ratios that learned rules use as features."""
    ratios = {
        "symbol_share": ("n_symbols", "word_chars"),
        "capital_share": ("n_capitals", "word_chars"),
        "digit_share": ("n_digits", "word_chars"),
        "non_letter_share": ("n_non_letters", "word_chars"),
        "mean_word_length": ("word_chars", "n_words"),
        "distinct_word_share": ("n_distinct_words", "n_words"),
        "repeated_word_share": ("n_repeat_words", "n_words"),
        "repeated_line_share": ("n_dup_lines", "n_lines"),
        "words_per_line": ("n_words", "n_lines"),
    }
    ratio_cols = {
        name: counts[num] / greatest(counts[denom], lit(1))
        for name, (num, denom) in ratios.items()
    }
    return struct(*(ratio.alias(name) for name, ratio in ratio_cols.items()))
