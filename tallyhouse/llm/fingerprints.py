"""Bitmap fingerprints for pruning dissimilar pairs of feature sets without reading the sets.

Every feature flips one bit, so shared features cancel out and the Hamming distance of two fingerprints is at most the size
of the sets' symmetric difference. See Sandes et al., "Bitmap Filter: Speeding up Exact Set Similarity Joins" (2020).
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    bit_count,
    bit_xor,
    call_function,
    col,
    count,
    least,
    lit,
    shiftright,
    when,
)

_BITMAP_COLUMNS = [f"bits_{index}" for index in range(16)]
FINGERPRINT_COLUMNS = ["size", *_BITMAP_COLUMNS]


def fingerprint(feature_hash: Column) -> list[Column]:
    """Return the aggregates that compute ``FINGERPRINT_COLUMNS`` from the hashes of a set's distinct features."""
    word_index = shiftright(feature_hash, 6).bitwiseAND(len(_BITMAP_COLUMNS) - 1)
    mask = call_function(
        "shiftleft", lit(1).cast("long"), feature_hash.bitwiseAND(63).cast("int")
    )
    words = (
        bit_xor(when(word_index == index, mask).otherwise(0)).alias(name)
        for index, name in enumerate(_BITMAP_COLUMNS)
    )
    return [count("*").alias("size"), *words]


def overlap_upper_bound() -> Column:
    """Return an upper bound on two sets' intersection size. The second fingerprint's columns are prefixed ``other_``."""
    hamming_distance = sum(
        bit_count(col(name).bitwiseXOR(col(f"other_{name}")))
        for name in _BITMAP_COLUMNS
    )
    return least(
        "size",
        "other_size",
        shiftright(col("size") + col("other_size") - hamming_distance, 1),
    )
