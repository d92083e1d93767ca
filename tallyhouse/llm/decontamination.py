"""Detect benchmark passages in a corpus using a prefix-filtered containment join.

Each benchmark item is split into sliding windows, each represented as a set of shingles with their offsets. A
document span that contains ``t`` of a window's ``n`` shingles must contain at least one of any ``n - t + 1`` of them,
so only that many are joined, choosing the rarest in the corpus. Each match determines the start of a candidate span.
If a window-sized span fits at that position, its containment is verified against the actual words.

The corpus is scanned but never shuffled: the benchmark side is broadcast, split into blocks if it is too large.
"""

import math
import string
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    asc_nulls_first,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    flatten,
    get,
    isnotnull,
    isnull,
    least,
    lit,
    md5,
    octet_length,
    pmod,
    regexp_count,
    regexp_extract_all,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    translate,
    unhex,
    when,
    xxhash64,
)

from tallyhouse.llm.expressions import document_key, evaluate_once, pack_row
from tallyhouse.llm.scratch import (
    Scratch,
    Stored,
    broadcast_values,
    save_persistent,
    scratch_space,
)
from tallyhouse.operators.joins import lookup_join

WINDOW_WORDS = 10
SHINGLE_WORDS = 3

# A word is a sequence of ASCII letters, digits and non-ASCII characters.
_WORD_PATTERN = r"[a-zA-Z0-9\x{80}-\x{10FFFF}]+"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    containment: float = 1.0,
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_hit`` and the matched ``item_ids`` (sorted strings) for each input row.

    Matching ignores ASCII case. Each item is split into sliding windows of ``window_words`` words; a shorter item
    is a single window. A window matches a span of the same length if at least the fraction ``containment`` of its
    shingles appear at the same offsets, so 1.0 requires an exact match. ``n_hit`` counts words covered by any match.

    Null and empty texts have no words, in either input. Item ids are deduplicated; an item with a null id counts
    toward ``n_hit`` but is omitted from ``item_ids``. Documents with null or duplicate ids are each evaluated on
    their own text. Other columns are ignored.
    """
    n_words = coalesce(regexp_count("text", lit(_WORD_PATTERN)), lit(0))
    word_counts = docs.select(
        document_key().alias("document"), n_words.cast("long").alias("n_words")
    )
    return (
        _find_hits(docs, benchmark, window_words, containment)
        .onto(word_counts, "document", how="left")
        .select(
            "document.doc_id",
            "n_words",
            coalesce("n_hit", lit(0)).alias("n_hit"),
            coalesce("item_ids", array()).alias("item_ids"),
        )
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    containment: float = 1.0,
) -> DataFrame:
    """Return the rows for which :func:`find_contamination` finds no match, with all columns unchanged."""
    keyed_docs = docs.select(document_key().alias("document"), pack_row(docs))
    joined = _find_hits(docs, benchmark, window_words, containment).onto(
        keyed_docs, "document", how="left"
    )
    return joined.where(isnull("n_hit")).select("row.*")


def _find_hits(
    docs: DataFrame, benchmark: DataFrame, window_words: int, containment: float
) -> Stored:
    """Compute ``n_hit`` and ``item_ids`` for each contaminated document."""
    if window_words < 1 or not 0 < containment <= 1:
        raise ValueError(
            "window_words must be positive, and containment above 0 and at most 1"
        )
    with scratch_space(docs.sparkSession, "decontamination") as scratch:
        windows = scratch.save(
            _build_benchmark_windows(benchmark, window_words),
            widths=collect_set(_shingle_width(col("window"))),
        )
        corpus = _build_corpus_shingles(
            docs, sorted(windows.measures["widths"]) or [SHINGLE_WORDS]
        )
        prefixes = _build_prefix_index(
            windows.rows.select("window_id", "window").distinct(),
            corpus,
            containment,
            scratch,
        )
        matches = _verify_candidates(
            _broadcast_join_in_blocks(
                corpus, prefixes, values_per_row=2 * window_words
            ),
            containment,
        )
        item_matches = lookup_join(
            matches,
            windows.rows.select("window_id", "item_id"),
            "window_id",
            how="inner",
        )
        doc_matches = item_matches.groupBy("document").agg(
            collect_set(struct("first", "last")).alias("stretches"),
            sort_array(collect_set("item_id")).alias("item_ids"),
        )
        hit_positions = flatten(
            transform("stretches", lambda span: sequence(span.first, span.last))
        )
        hits = doc_matches.select(
            "document",
            size(array_distinct(hit_positions)).cast("long").alias("n_hit"),
            "item_ids",
        )
        return save_persistent(
            hits,
            "contamination",
            values=F.sum(octet_length(array_join("item_ids", ","))),
        )


def _words() -> Column:
    lowercased = translate("text", string.ascii_uppercase, string.ascii_lowercase)
    return evaluate_once(regexp_extract_all(lowercased, lit(_WORD_PATTERN), 0)).alias(
        "words"
    )


def _shingle_width(window: Column) -> Column:
    return least(size(window), lit(SHINGLE_WORDS))


def _start_positions(words: Column, width: Column) -> Column:
    """Return the zero-based start positions of all spans of ``width`` words, or null if there are none."""
    return when(size(words) >= width, sequence(lit(0), size(words) - width))


def _hash_shingle(words: Column, start: Column, width: Column) -> Column:
    return xxhash64(
        *(
            when(width > offset, get(words, start + offset))
            for offset in range(SHINGLE_WORDS)
        )
    )


def _min_matching_shingles(window: Column, containment: float) -> Column:
    """Return the number of a window's shingles that must match to meet the containment threshold."""
    return ceil(
        (size(window) - _shingle_width(window) + 1)
        * lit(containment).cast("decimal(10,9)")
    )


def _build_benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    items = benchmark.select(col("item_id").cast("string"), _words()).where(
        size("words") > 0
    )
    starts = _start_positions(col("words"), least(size("words"), lit(window_words)))
    window = F.slice("words", col("start") + 1, window_words)
    window_id = unhex(md5(array_join(window, " ")))
    exploded = items.withColumn("start", explode(starts))
    return exploded.select(
        "item_id", window_id.alias("window_id"), window.alias("window")
    ).distinct()


def _build_corpus_shingles(docs: DataFrame, widths: list[int]) -> DataFrame:
    """Return one row per shingle. No shuffle follows, so rows reference the document's words without copying them."""
    words, width = col("words"), col("width")
    tokenized = docs.select(
        evaluate_once(document_key()).alias("document"), "text"
    ).select("document", _words())
    exploded = tokenized.withColumn("width", explode(lit(widths))).withColumn(
        "at", explode(_start_positions(words, width))
    )
    return exploded.select(
        "document",
        "words",
        "at",
        _hash_shingle(words, col("at"), width).alias("shingle"),
    )


def _build_prefix_index(
    windows: DataFrame, corpus: DataFrame, containment: float, scratch: Scratch
) -> Stored:
    """Index each window by its rarest shingles in the corpus, keeping enough that any match must contain one."""
    window = col("window")
    exploded = windows.withColumn(
        "offset", explode(_start_positions(window, _shingle_width(window)))
    )
    shingles = exploded.withColumn(
        "shingle", _hash_shingle(window, col("offset"), _shingle_width(window))
    )
    vocabulary = scratch.save(
        shingles.groupBy("shingle").agg(count("*").alias("in_benchmark"))
    )
    matches = _broadcast_join_in_blocks(
        corpus.select("shingle"), vocabulary, values_per_row=2
    )
    corpus_counts = matches.groupBy("shingle").agg(count("*").alias("in_corpus"))
    frequencies = vocabulary.rows.join(corpus_counts, "shingle", "left")
    by_frequency = Window.partitionBy("window_id").orderBy(
        asc_nulls_first("in_corpus"), "in_benchmark", "offset"
    )
    ranked = lookup_join(shingles, frequencies, "shingle").withColumn(
        "rank", row_number().over(by_frequency)
    )
    prefix_length = (
        size(window)
        - _shingle_width(window)
        + 2
        - _min_matching_shingles(window, containment)
    )
    prefixes = ranked.where((col("rank") <= prefix_length) & isnotnull("in_corpus"))
    return scratch.save(prefixes.select("shingle", "offset", "window_id", "window"))


def _broadcast_join_in_blocks(
    corpus: DataFrame, table: Stored, values_per_row: int
) -> DataFrame:
    """Join on ``shingle``, hash-partitioning ``table`` into blocks that are each small enough to broadcast."""
    n_blocks = max(
        1,
        math.ceil(table.count * values_per_row / broadcast_values(corpus.sparkSession)),
    )
    block_id = pmod(xxhash64(*table.rows.columns), n_blocks)
    joins = (
        corpus.join(broadcast(table.rows.where(block_id == i)), "shingle")
        for i in range(n_blocks)
    )
    return reduce(DataFrame.unionByName, joins)


def _verify_candidates(candidates: DataFrame, containment: float) -> DataFrame:
    words, window = col("words"), col("window")
    first = col("at") - col("offset")
    width = _shingle_width(window)
    last = first + size(window) - 1
    in_bounds = (first >= 0) & (last < size(words))
    if containment == 1:
        is_match = F.slice(words, first + 1, size(window)) == window
    else:
        matching_offsets = F.filter(
            _start_positions(window, width),
            lambda offset: F.slice(words, first + offset + 1, width)
            == F.slice(window, offset + 1, width),
        )
        is_match = size(matching_offsets) >= _min_matching_shingles(window, containment)
    verified = candidates.where(when(in_bounds, is_match))
    return verified.select(
        "document", "window_id", first.alias("first"), last.alias("last")
    )
