"""Corpus-wide deduplication of exact and near-duplicate lines.

Exact duplicates are collapsed first. Each distinct line gets a MinHash signature of its character shingles, candidate
pairs that share an LSH band are verified by exact Jaccard similarity, and union-find groups the matches into connected
components. Only the first line of each component, in corpus order, is retained. Two lines with similarity 0.8 share a
band with probability 0.998; at similarity 0.85 or higher, the probability exceeds 0.9999.

A single-character edit changes too many of a short line's shingles, so short lines are also matched on narrower
shingles, and a match at either width counts. Long lines are excluded from this because even unrelated ones share many
narrow shingles. Both widths use the same graph: every line has an even node ID, and a short line also has the next
odd ID.

By default, everything runs as DataFrame operations in the JVM. Each row of each band then uses its own permutation of
all shingles, so a pair missed by one band has the same chance of matching in the next, regardless of line length.
With ``LineMatchConfig(vectorized=True)``, tasks compute signatures and verify candidates in NumPy instead.
"""

import random
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_list,
    concat,
    encode,
    explode,
    expr,
    inline,
    isnull,
    least,
    length,
    lit,
    monotonically_increasing_id,
    posexplode,
    repeat,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from tallyhouse.llm.arrays import lengths_to_offsets
from tallyhouse.llm.expressions import document_key, let, evaluate_once, pack_row
from tallyhouse.llm.line_sketches import compute_band_keys, overlaps
from tallyhouse.llm.scratch import Stored, save_persistent, scratch_space
from tallyhouse.llm.similarity_graph import Similarity, find_similar_components
from tallyhouse.llm.vectorized_similarity import SLICE_BYTES, VectorizedSimilarity
from tallyhouse.llm.workers import (
    slice_batches,
    select_keys_and_text,
    build_output_schema,
)
from tallyhouse.operators.joins import lookup_join
from tallyhouse.session import session_settings

_WHITESPACE = " \t\r\x0b\x0c"
_CHARACTER_BYTES = 2
_LOW_31_BITS = 2**31 - 1
# An aggregate update costs far more than a comparison, so each update uses the minimum over this many shingles.
_BLOCK_SHINGLES = 32
_ALLOW_OVERFLOW_CONF = {"spark.sql.ansi.enabled": "false"}
# Prefix for the content of narrow-shingle (odd) nodes. No line can start with it.
_NARROW_MARKER = "\n"
# Use a shuffled hash join to avoid a sort when AQE finds that every partition of one side fits within this size.
_ADAPTIVE_HASH_JOIN_CONF = {
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m"
}


@dataclass(frozen=True)
class LineMatchConfig:
    """Similarity threshold and LSH settings for line matching. Increasing ``rows`` reduces false-positive candidates."""

    threshold: float = 0.8
    shingle_characters: int = 8
    bands: int = 16
    rows: int = 5
    vectorized: bool = False
    """Compute signatures and verify in NumPy. Reduces CPU and shuffle size, but requires Python on the executors."""
    short_shingle_characters: int = 4
    short_line_characters: int = 80
    """Lines up to this length are also matched on shingles of width ``short_shingle_characters``."""


def dedup_lines(
    docs: DataFrame, matching: LineMatchConfig = LineMatchConfig()
) -> DataFrame:
    """Remove duplicate lines across the corpus.

    Returns one row per input row with ``doc_id``, the deduplicated ``text``, the original line count ``n_lines``, and
    ``n_removed``.

    Lines are split on line feeds. For comparison, they are trimmed and then padded so that every character appears in
    the same number of shingles; characters above U+FFFF count as two. The retained line is the first when ordered by
    ``doc_id`` (nulls first), text hash and position. Blank lines are always retained and are not counted.

    Null text remains null. Rows with the same ID and text are treated as one document and get the same result. Other
    columns are ignored. Runtime is linear in line length.
    """
    return _deduplicate_texts(docs.select("doc_id", "text"), matching).select(
        "row.doc_id", "text", "n_lines", "n_removed"
    )


def drop_repeated_lines(
    docs: DataFrame, matching: LineMatchConfig = LineMatchConfig()
) -> DataFrame:
    """Deduplicate ``text`` as in :func:`dedup_lines` and drop rows whose lines were all removed.

    If present, ``n_chars`` is recomputed for rows whose text changed. All other columns pass through.
    """
    row = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        n_chars = when(
            col("n_removed") > 0, length("text").cast(docs.schema["n_chars"].dataType)
        )
        row = row.withField("n_chars", n_chars.otherwise(col("row.n_chars")))
    has_content = (col("n_removed") == 0) | (col("n_removed") < col("n_lines"))
    return (
        _deduplicate_texts(docs, matching)
        .where(has_content)
        .select(row.alias("row"))
        .select("row.*")
    )


def _deduplicate_texts(docs: DataFrame, matching: LineMatchConfig) -> DataFrame:
    keyed_df = docs.select(document_key().alias("document"), pack_row(docs))
    joined_df = lookup_join(keyed_df, _find_retained_lines(docs, matching), "document")
    retained_indices = coalesce("staying", array()).alias("staying")
    split_df = joined_df.select(
        "row", retained_indices, evaluate_once(split("row.text", "\n")).alias("lines")
    )
    blank_indices = array_compact(
        transform("lines", lambda line, index: when(_trim_line(line) == "", index))
    )
    split_df = split_df.withColumn("blanks", evaluate_once(blank_indices))
    output_lines = transform(
        sort_array(concat("staying", "blanks")), lambda index: col("lines")[index]
    )
    n_lines = coalesce(array_size("lines") - array_size("blanks"), lit(0)).cast("long")
    return split_df.select(
        "row",
        array_join(output_lines, "\n").alias("text"),
        n_lines.alias("n_lines"),
        (n_lines - size("staying")).alias("n_removed"),
    )


def _find_retained_lines(docs: DataFrame, matching: LineMatchConfig) -> DataFrame:
    """Return the indices of lines that are first in their component, by document. Documents with none are omitted."""
    keyed_df = docs.select(evaluate_once(document_key()).alias("document"), "text")
    signature_fn = (
        _compute_signatures_numpy if matching.vectorized else _compute_signatures
    )
    similarity = _build_similarity(matching)
    with scratch_space(docs.sparkSession, "line-dedup") as scratch:
        signatures_df = scratch.save(
            signature_fn(
                _explode_lines(keyed_df), matching, matching.short_line_characters
            )
        ).rows

        def fetch_lines(nodes: Stored) -> DataFrame:
            by_document = nodes.onto(signatures_df, "node").groupBy("place.document")
            requested_df = by_document.agg(
                collect_list(struct("node", "place.number")).alias("wanted")
            )
            joined_df = scratch.save(
                requested_df, values=F.sum(2 * size("wanted"))
            ).onto(keyed_df, "document")
            split_df = joined_df.select(
                "wanted", evaluate_once(split("text", "\n")).alias("lines")
            )
            prefix = when(_is_narrow(col("node")), _NARROW_MARKER).otherwise("")
            content = concat(prefix, _trim_line(col("lines")[col("number")])).alias(
                "content"
            )
            return (
                split_df.select("lines", inline("wanted"))
                .select("node", content)
                .distinct()
            )

        with session_settings(docs.sparkSession, _ADAPTIVE_HASH_JOIN_CONF):
            roots = find_similar_components(
                signatures_df,
                fetch_lines,
                similarity,
                scratch,
                screened=True,
                item=_to_line_node,
            )
        lines = signatures_df.where(~_is_narrow(col("node")))
        representatives_df = (
            roots.onto(lines, "node").groupBy("root").agg(F.min("place").alias("place"))
        )
        unmatched_df = roots.onto(lines, "node", how="left").where(isnull("root"))
        first_lines_df = representatives_df.select("place.*").unionByName(
            unmatched_df.select("place.*")
        )
        retained_df = first_lines_df.groupBy("document").agg(
            collect_list("number").alias("staying")
        )
        return save_persistent(retained_df, "staying-lines").rows


def _is_narrow(node: Column) -> Column:
    return node.bitwiseAND(1) == 1


def _to_line_node(node: Column) -> Column:
    return node.bitwiseAND(~1)


def _build_similarity(matching: LineMatchConfig) -> Similarity:
    """Build a similarity that uses narrow shingles for content prefixed with ``_NARROW_MARKER``, and wide otherwise."""
    wide_width = matching.shingle_characters
    narrow_width = matching.short_shingle_characters

    def extract_features(content: Column) -> Column:
        narrow_shingles = _build_shingles(
            btrim(content, lit(_NARROW_MARKER)), narrow_width
        )
        return when(content.startswith(_NARROW_MARKER), narrow_shingles).otherwise(
            _build_shingles(content, wide_width)
        )

    def count_overlaps(
        left: list[str], right: list[str]
    ) -> tuple[np.ndarray, np.ndarray]:
        widths = np.array(
            [
                narrow_width if content.startswith(_NARROW_MARKER) else wide_width
                for content in left
            ]
        )
        intersection_sizes, union_sizes = np.zeros((2, len(left)), np.int64)
        for width in set(widths.tolist()):
            indices = np.flatnonzero(widths == width)
            sides = (
                [side[index].removeprefix(_NARROW_MARKER) for index in indices]
                for side in (left, right)
            )
            intersection_sizes[indices], union_sizes[indices] = overlaps(*sides, width)
        return intersection_sizes, union_sizes

    if matching.vectorized:
        return VectorizedSimilarity(
            matching.threshold, extract_features, count_overlaps
        )
    return Similarity(matching.threshold, extract_features)


def _trim_line(line: Column) -> Column:
    """Trim surrounding whitespace. Trimming scans the whole line, so skip it when neither end can be whitespace."""
    end_bytes = (substring(line.cast("binary"), position, 1) for position in (1, -1))
    return when(least(*end_bytes) <= b" ", btrim(line, lit(_WHITESPACE))).otherwise(
        line
    )


def _explode_lines(keyed_df: DataFrame) -> DataFrame:
    """Return one row per non-blank, trimmed ``line``, with its document key and line index in ``place``."""
    exploded_df = keyed_df.select(
        "document", posexplode(split("text", "\n")).alias("number", "line")
    )
    trimmed_df = exploded_df.select(
        struct("document", "number").alias("place"),
        evaluate_once(_trim_line(col("line"))).alias("line"),
    )
    return trimmed_df.where(col("line") != "")


def _digest_columns() -> dict[str, Column]:
    return {"digest_a": xxhash64("line"), "digest_b": xxhash64(lit(1), "line")}


def _is_short(max_characters: int) -> Column:
    return substring("line", max_characters + 1, 1) == ""


def _generate_even_node_id() -> Column:
    return (2 * monotonically_increasing_id()).alias("node")


def _compute_signatures_numpy(
    lines: DataFrame, matching: LineMatchConfig, short_characters: int
) -> DataFrame:
    """Like :func:`_compute_signatures`, but compute signatures map-side to shuffle band keys instead of line text."""
    digest_cols = _digest_columns()
    keys = [*digest_cols, "place"]
    hashed_df = lines.withColumns(
        {**digest_cols, "is_short": _is_short(short_characters)}
    )
    texts_df = select_keys_and_text(hashed_df, [*keys, "is_short"], "line")
    schema = build_output_schema(
        texts_df, keys, "bands array<long>, short_bands array<long>"
    )

    def build_band_array(
        line_array: pa.Array, mask: np.ndarray, width: int
    ) -> pa.ListArray:
        selected_lines = line_array.filter(mask).to_pylist()
        band_keys = (
            compute_band_keys(selected_lines, width, matching.bands, matching.rows)
            if selected_lines
            else []
        )
        return pa.ListArray.from_arrays(
            lengths_to_offsets(mask * matching.bands),
            pa.array(np.ravel(band_keys), pa.int64()),
        )

    def compute_batch_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, SLICE_BYTES):
            line_array = batch["line"]
            is_short = batch["is_short"].to_numpy(zero_copy_only=False)
            bands = build_band_array(
                line_array, np.ones_like(is_short), matching.shingle_characters
            )
            short_bands = build_band_array(
                line_array, is_short, matching.short_shingle_characters
            )
            yield batch.select(keys).append_column("bands", bands).append_column(
                "short_bands", short_bands
            )

    first_occurrence = F.min(struct("place", "bands", "short_bands")).alias("first")
    distinct_df = (
        texts_df.mapInArrow(compute_batch_signatures, schema)
        .groupBy(*digest_cols)
        .agg(first_occurrence)
        .select(_generate_even_node_id(), "first.*")
    )
    exploded_df = distinct_df.select(
        "node", "place", posexplode(array("bands", "short_bands")).alias("odd", "bands")
    )
    return exploded_df.where(size("bands") > 0).select(
        (col("node") + col("odd")).alias("node"), "place", "bands"
    )


def _compute_signatures(
    lines: DataFrame, matching: LineMatchConfig, short_characters: int = 0
) -> DataFrame:
    """Return a ``node`` for each distinct line, with its first occurrence (``place``) and LSH keys (``bands``).

    Lines of at most ``short_characters`` characters get a second node for their narrow shingles.

    Both aggregations are keyed by the line's 128-bit digest, so they share one shuffle, of lines rather than shingles.
    """
    digest_cols = _digest_columns()
    node = col("node")
    width = col("width")
    distinct_df = (
        lines.withColumns(digest_cols)
        .groupBy(*digest_cols)
        .agg(F.min(struct("place", "line")).alias("first"))
    )
    flat_df = distinct_df.select(
        *digest_cols,
        _generate_even_node_id(),
        "first.place.document.*",
        "first.place.number",
        "first.line",
    )
    group_keys = flat_df.columns[:-1]
    shingle_width = when(_is_narrow(node), matching.short_shingle_characters).otherwise(
        matching.shingle_characters
    )
    blocks_df = (
        flat_df.withColumn(
            "node",
            explode(sequence(node, node + _is_short(short_characters).cast("long"))),
        )
        .withColumn("width", shingle_width)
        .withColumn("padded", evaluate_once(_pad_and_encode(col("line"), width)))
        .withColumn("last", _last_shingle_start(col("padded"), width))
        .withColumn(
            "start",
            explode(sequence(lit(1), "last", lit(_CHARACTER_BYTES * _BLOCK_SHINGLES))),
        )
    )
    # Pad the final block by repeating the last shingle, which does not affect the minima.
    starts = (
        least(col("start") + _CHARACTER_BYTES * offset, "last")
        for offset in range(_BLOCK_SHINGLES)
    )
    hash_cols = {
        f"value_{offset}": _truncate_hash(_hash_shingle(col("padded"), start, width))
        for offset, start in enumerate(starts)
    }
    with session_settings(lines.sparkSession, _ALLOW_OVERFLOW_CONF):
        signatures_df = (
            blocks_df.withColumns(hash_cols)
            .groupBy(*group_keys)
            .agg(_aggregate_band_keys(list(hash_cols), matching).alias("bands"))
        )
    position = struct(struct("doc_id", "text_hash").alias("document"), "number")
    return signatures_df.select("node", position.alias("place"), "bands")


def _truncate_hash(shingle_hash: Column) -> Column:
    """Map the low 31 bits of a shingle hash to the upper bits of a signed 32-bit integer, preserving their order."""
    return (2 * shingle_hash.bitwiseAND(_LOW_31_BITS) - 2**31).cast("int")


def _aggregate_band_keys(hash_cols: list[str], matching: LineMatchConfig) -> Column:
    """Build an aggregate expression that computes the LSH band keys from blocks of shingle hashes.

    Each MinHash permutation is a multiplication by an odd constant that wraps on overflow.
    """
    multipliers = (
        random.Random(component).getrandbits(31) | 1
        for component in range(matching.bands * matching.rows)
    )
    permuted = (
        ", ".join(f"{col_name} * {multiplier}" for col_name in hash_cols)
        for multiplier in multipliers
    )
    minima = (expr(f"min(least({products}))") for products in permuted)
    return array(
        *(
            xxhash64(lit(band), *rows)
            for band, rows in enumerate(batched(minima, matching.rows))
        )
    )


def _pad_and_encode(line: Column, width: Column) -> Column:
    """Pad the line and encode it in fixed-width units, so shingles can be sliced without scanning from the start."""
    padding = repeat(lit("\n"), width - 1)
    return encode(concat(padding, line, padding), "UTF-16LE")


def _last_shingle_start(padded: Column, width: Column) -> Column:
    return length(padded) - _CHARACTER_BYTES * width + 1


def _hash_shingle(padded: Column, start: Column, width: Column) -> Column:
    return xxhash64(substring(padded, start, _CHARACTER_BYTES * width))


def _build_shingles(line: Column, shingle_characters: int) -> Column:
    width = lit(shingle_characters)

    def hash_all_shingles(padded: Column) -> Column:
        starts = sequence(
            lit(1), _last_shingle_start(padded, width), lit(_CHARACTER_BYTES)
        )
        return transform(starts, lambda start: _hash_shingle(padded, start, width))

    return let(_pad_and_encode(line, width), hash_all_shingles)
