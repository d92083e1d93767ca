import random
from itertools import batched

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit, xxhash64

from tallyhouse.llm.expressions import document_key
from tallyhouse.llm.line_dedup import (
    LineMatchConfig,
    _explode_lines,
    _build_shingles,
    _compute_signatures,
    _truncate_hash,
)
from tallyhouse.llm.line_sketches import compute_band_keys, overlaps, compute_signatures
from tests.llm.corpus import documents, generate_text

LINES = st.text("ab \x00é😀", min_size=1, max_size=30)


def get_shingles(line, width):
    padding = "\n" * (width - 1)
    encoded = (padding + line + padding).encode("utf-16-le")
    return {
        encoded[start : start + 2 * width]
        for start in range(0, len(encoded) - 2 * width + 1, 2)
    }


def make_threshold_pairs(num_shingles, num_pairs):
    """Generate line pairs with ``num_shingles`` shingles per line; one ninth differ, giving a Jaccard similarity of exactly 0.8."""
    rng = random.Random(num_shingles)
    alphabet = [chr(code_point) for code_point in range(0x4E00, 0x9000)]
    lines = ["".join(rng.sample(alphabet, num_shingles - 7)) for _ in range(num_pairs)]
    num_changed = num_shingles // 9 - 7
    return lines, [
        "".join(chr(ord(char) - 0x4D00) for char in line[:num_changed])
        + line[num_changed:]
        for line in lines
    ]


@settings(deadline=None)
@given(st.lists(st.tuples(LINES, LINES), min_size=1, max_size=5), st.integers(1, 13))
def test_overlaps_match_shingle_intersection_and_union_sizes(pairs, width):
    shingle_sets = [
        (get_shingles(left, width), get_shingles(right, width)) for left, right in pairs
    ]
    expected = [(len(left & right), len(left | right)) for left, right in shingle_sets]
    assert list(zip(*overlaps(*zip(*pairs), width))) == expected


def test_band_keys_are_independent_of_batch():
    lines = ["a", "x" * 3000, generate_text(1, 5), "😀", generate_text(2, 2000)]
    unbatched_keys = np.concatenate(
        [compute_band_keys([line], 8, 16, 5) for line in lines]
    )
    assert np.array_equal(compute_band_keys(lines, 8, 16, 5), unbatched_keys)
    assert len(np.unique(unbatched_keys)) == unbatched_keys.size


@pytest.mark.parametrize("length", [72, 180, 900])
def test_signatures_are_unbiased_and_lsh_finds_pairs_at_threshold(length):
    lines, variants = make_threshold_pairs(length, 1000)
    intersection, union = overlaps(lines, variants, 8)
    assert np.array_equal(5 * intersection, 4 * union)
    assert np.mean(
        compute_signatures(lines, 8, 80) == compute_signatures(variants, 8, 80)
    ) == pytest.approx(0.8, abs=0.005)
    assert (
        np.mean(
            (
                compute_band_keys(lines, 8, 16, 5)
                == compute_band_keys(variants, 8, 16, 5)
            ).any(axis=1)
        )
        >= 0.995
    )


@pytest.mark.parametrize("length", [72, 180, 900])
def test_jvm_lsh_finds_pairs_at_threshold(spark, length):
    lines, variants = make_threshold_pairs(length, 1000)
    keyed_docs = documents(spark, enumerate(lines + variants)).select(
        document_key().alias("document"), "text"
    )
    signatures = (
        _compute_signatures(_explode_lines(keyed_docs), LineMatchConfig())
        .orderBy("place")
        .collect()
    )
    left_bands, right_bands = np.array([row.bands for row in signatures]).reshape(
        2, 1000, 16
    )
    assert np.mean((left_bands == right_bands).any(axis=1)) >= 0.995
    # The number of matching bands is binomial if the bands are independent; correlation increases the variance.
    assert np.var((left_bands == right_bands).sum(axis=1)) == pytest.approx(
        16 * 0.8**5 * (1 - 0.8**5), rel=0.15
    )


def test_blockwise_minhash_matches_per_shingle_minhash_at_any_length(spark):
    lines = [f"{generate_text(length, 100)[:length]}." for length in range(130)]
    docs = documents(spark, enumerate(lines))
    signatures = _compute_signatures(
        _explode_lines(docs.select(document_key().alias("document"), "text")),
        LineMatchConfig(),
    )

    def compute_minhash(hash_index):
        multiplier = random.Random(hash_index).getrandbits(31) | 1
        return F.min(_truncate_hash(col("shingle").bitwiseAND(2**31 - 1) * multiplier))

    bands = (
        xxhash64(lit(band), *map(compute_minhash, hash_indices))
        for band, hash_indices in enumerate(batched(range(80), 5))
    )
    shingles_by_doc = docs.withColumn(
        "shingle", explode(_build_shingles(col("text"), 8))
    ).groupBy("doc_id")
    assert dict(signatures.select("place.document.doc_id", "bands").collect()) == dict(
        shingles_by_doc.agg(array(*bands)).collect()
    )
