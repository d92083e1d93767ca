"""Hot key detection and range partitioning of hot keys into ordered slices.

Both steps use sampling, but only affect how work is distributed. Results are exact regardless of the sample.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    desc,
    from_json,
    get,
    lit,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from tallyhouse.session import shuffle_partitions

HOT_KEY_ROWS_SETTING = "spark.tallyhouse.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 50_000

MAX_HOT_KEYS = 4096
MAX_SLICES = 16_384
_SLICES_PER_TASK = 8
_SAMPLES_PER_SLICE = 8
_SAMPLES_PER_HOT_KEY = 200
_JSON_TIMESTAMP_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


def get_hot_key_threshold(spark: SparkSession) -> int:
    """Return the row count at which a key is considered too large for a single task."""
    return int(spark.conf.get(HOT_KEY_ROWS_SETTING, str(DEFAULT_HOT_KEY_ROWS)))


def find_hot_keys(df: DataFrame, key: Column) -> dict[int, int]:
    """Return the values of an integer key that reach the hot key threshold, with their estimated row counts.

    Only the ``MAX_HOT_KEYS`` most frequent are returned. Any beyond that cap has under ``1 / MAX_HOT_KEYS`` of the rows.
    """
    threshold = get_hot_key_threshold(df.sparkSession)
    fraction = min(1.0, _SAMPLES_PER_HOT_KEY / threshold)
    sample_counts = (
        df.select(key.alias("key"))
        .sample(fraction, seed=0)
        .dropna()
        .groupBy("key")
        .count()
    )
    hot_keys = sample_counts.where(col("count") >= threshold * fraction).orderBy(
        desc("count")
    )
    return {
        row["key"]: int(row["count"] / fraction) for row in hot_keys.take(MAX_HOT_KEYS)
    }


@dataclass(frozen=True)
class Slicing:
    """Range boundaries that split the rows of hot keys into contiguous slices of roughly equal size.

    The boundaries are literals, so task retries and all branches of a plan assign a row to the same slice.
    """

    is_hot: Column
    position: Column
    search_tree: Sequence[Column]
    """The boundaries as a binary search tree: one array per level, starting at the root."""

    @classmethod
    def find(
        cls, df: DataFrame, key: Sequence[str], order_by: Sequence[str]
    ) -> "Slicing | None":
        """Sample ``df`` for hot keys and their slice boundaries. Return None if there are no hot keys."""
        key_hash = xxhash64(*key)
        hot_keys = find_hot_keys(df, key_hash)
        if not hot_keys:
            return None
        is_hot = key_hash.isin(*hot_keys)
        sort_key = struct(key_hash.alias("key_hash"), *order_by)
        sort_keys = df.where(is_hot).select(sort_key.alias("position"))
        boundaries = _sample_slice_boundaries(sort_keys, sum(hot_keys.values()))
        array_type = ArrayType(sort_keys.schema["position"].dataType)
        strides = (
            2**height for height in reversed(range(len(boundaries).bit_length()))
        )
        levels = (
            f"[{','.join(boundaries[stride - 1 :: 2 * stride])}]" for stride in strides
        )
        return cls(
            is_hot,
            sort_key,
            [
                from_json(lit(level), array_type, _JSON_TIMESTAMP_OPTIONS)
                for level in levels
            ],
        )

    def numbered(self, df: DataFrame, slice_column: str) -> DataFrame:
        """Add each row's slice id as ``slice_column``. The id is null for keys that are not hot.

        Each tree level is a separate projection, which keeps the binary search in generated code.
        """
        node = col(slice_column)
        sliced = df.withColumn(slice_column, when(self.is_hot, 0)).withColumn(
            "_position", self.position
        )
        for level in self.search_tree:
            goes_right = when(get(level, node) <= col("_position"), 1).otherwise(0)
            sliced = sliced.withColumn(slice_column, 2 * node + goes_right)
        return sliced.drop("_position")


def _sample_slice_boundaries(sort_keys: DataFrame, row_count: int) -> list[str]:
    """Return sorted, evenly spaced ``position`` values as JSON strings, taken from a sample of bounded size."""
    spark = sort_keys.sparkSession
    num_slices = min(
        4 * row_count // get_hot_key_threshold(spark),
        _SLICES_PER_TASK * shuffle_partitions(spark),
        MAX_SLICES,
    )
    sample_size = num_slices * _SAMPLES_PER_SLICE
    sample = (
        sort_keys.sample(min(1.0, sample_size / row_count), seed=0)
        .orderBy("position")
        .limit(2 * sample_size)
    )
    json_values = [
        row[0]
        for row in sample.select(to_json("position", _JSON_TIMESTAMP_OPTIONS)).collect()
    ]
    stride = max(len(json_values) // num_slices, 1)
    return json_values[stride - 1 :: stride]
