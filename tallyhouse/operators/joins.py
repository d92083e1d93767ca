"""Skew-resistant joins.

Semi and anti joins are implemented as inner and left joins here. The optimizer pushes native semi and anti joins
below aggregations and windows, which would shuffle the rows before they have been reduced.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    call_function,
    col,
    explode,
    expr,
    isnull,
    lit,
    octet_length,
    pmod,
    sequence,
    shiftright,
    when,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from tallyhouse.operators.skew import find_hot_keys
from tallyhouse.session import shuffle_partitions

MAX_BROADCAST_KEY_BYTES = 16 * 2**20
MAX_BROADCAST_ROWS = 2**17
MAX_SALTS = 4096
_SALTS_PER_TASK = 8
_ROW_OVERHEAD_BYTES = 16
_MAX_KEY_RANGES = 32
_BLOOM_KEYS_PER_WORD = 8
_BLOOM_WORDS_PER_ROW = 32
_MIN_BLOOM_WORDS = 2**14
_MAX_BLOOM_WORDS = 2**20


@dataclass(frozen=True)
class Salting:
    """Hot key detection and salting options for :func:`lookup_join`."""

    like: DataFrame
    """The DataFrame to sample: the input itself, or a cheaper one with a similar key distribution."""
    row_id: str
    """The column hashed to derive the salt. It should vary between rows with the same key."""


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    *key: str,
    how: str = "left",
    salting: Salting | None = None,
) -> DataFrame:
    """Inner or left join possibly skewed ``rows`` to a lookup ``table`` with one or a few rows per key.

    Spark broadcasts the table if it is small. Otherwise ``salting`` distributes the rows of each hot key across
    many tasks and replicates the matching lookup rows for each salt value.

    Adaptive query execution (AQE) handles any remaining skew, but only when both sides come directly from the
    join's own shuffle and nothing downstream relies on that partitioning. A table just deduplicated on the join
    key would violate the first condition, and a subsequent ``groupBy`` the second. The join therefore uses an
    extra key column even without salting, which forces a separate partitioning.
    """
    row_salt, table_salts = _build_salt_columns(table, key, salting)
    joined = rows.withColumn("_salt", row_salt).join(
        table.withColumn("_salt", table_salts), [*key, "_salt"], how
    )
    lookup_columns = [
        name for name in joined.columns if name not in (*rows.columns, "_salt")
    ]
    return joined.select(*rows.columns, *lookup_columns)


def _build_salt_columns(
    table: DataFrame, key: Sequence[str], salting: Salting | None
) -> tuple[Column, Column]:
    key_hash = xxhash64(*key)
    may_need_salt = salting and not _will_be_broadcast(
        table.withColumn("_salt", key_hash)
    )
    hot_keys = find_hot_keys(salting.like, key_hash) if may_need_salt else {}
    if not hot_keys:
        return key_hash, key_hash
    is_hot = key_hash.isin(*hot_keys)
    num_salts = min(_SALTS_PER_TASK * shuffle_partitions(table.sparkSession), MAX_SALTS)
    row_salt = when(is_hot, pmod(F.hash(salting.row_id), num_salts)).otherwise(0)
    return row_salt, explode(sequence(lit(0), when(is_hot, num_salts - 1).otherwise(0)))


def _will_be_broadcast(table: DataFrame) -> bool:
    """Return whether the optimizer would broadcast ``table`` when joining it to a very large table on ``_salt``."""
    query = "EXPLAIN SELECT * FROM range(1000000000000) AS huge LEFT JOIN {table} AS small ON huge.id = small._salt"
    plan = table.sparkSession.sql(query, table=table).first()[0]
    outermost_join = re.search(r"\w+Join\b", plan)
    return outermost_join is None or outermost_join[0] == "BroadcastHashJoin"


def with_join_hint(table: DataFrame, row_count: int) -> DataFrame:
    """Add a sort-merge join hint to ``table`` if it has too many rows to broadcast.

    The optimizer estimates from file size, but sorted keys take far less space on disk than in memory.
    """
    return table.hint("merge") if row_count > MAX_BROADCAST_ROWS else table


def semi_join(
    rows: DataFrame, other: DataFrame, key: str, salting: Salting | None = None
) -> DataFrame:
    """Return the rows whose key is in ``other``. Duplicates in ``other`` are ignored, and null keys never match."""
    return lookup_join(
        rows, other.select(key).distinct(), key, how="inner", salting=salting
    )


def anti_join(
    rows: DataFrame, other: DataFrame, key: str, *, null_aware: bool = False
) -> DataFrame:
    """Return the rows whose key is non-null and not in ``other``.

    ``null_aware`` applies SQL ``NOT IN`` semantics: return all rows if ``other`` is empty, and none if it
    contains a null key. Spark's native ``NOT IN`` would broadcast ``other`` regardless of its size.
    """
    if null_aware:
        counts = other.agg(
            F.count("*").alias("rows"), F.count(key).alias("keys")
        ).first()
        if counts["rows"] == 0:
            return rows
        if counts["keys"] < counts["rows"]:
            return rows.limit(0)
    other_keys = other.select(key, lit(True).alias("_found")).distinct()
    return (
        lookup_join(rows.dropna(subset=key), other_keys, key)
        .where(isnull("_found"))
        .drop("_found")
    )


def anti_join_deduplicated(
    deduplicated: DataFrame, other: DataFrame, key: str
) -> DataFrame:
    """Return the rows whose key is null or not in ``other``, for input just deduplicated on ``key``.

    With one row per key the input cannot be skewed, and the join reuses its partitioning.
    """
    other_keys = other.select(key, lit(True).alias("_found"))
    return (
        deduplicated.join(other_keys, key, "left")
        .where(isnull("_found"))
        .select(*deduplicated.columns)
    )


def fetch_rows_by_keys(
    stored: DataFrame, batch: DataFrame, key: str, salting: Salting | None = None
) -> DataFrame:
    """Return the rows of a large stored table whose key is in ``batch``.

    Key statistics are computed first, and the batch's key ranges are pushed down to the scan for data skipping. If the
    keys are small enough to broadcast, no stored rows are shuffled; otherwise only those that pass a Bloom filter are.
    """
    key_stats = _Keys.of(batch, key)
    if not key_stats.fit_a_broadcast:
        # Most sequential keys in a batch are new and fall outside the stored key range, so they cannot match.
        batch = batch.where(_Keys.of(stored.where(key_stats.in_span()), key).in_span())
        key_stats = _Keys.of(batch, key)
    candidates = stored.where(key_stats.in_ranges())
    if not key_stats.fit_a_broadcast:
        return semi_join(
            _apply_bloom_filter(candidates, key_stats).hint("merge"),
            batch,
            key,
            salting,
        )
    return candidates.join(broadcast(batch.select(key)), key, "left_semi").select(
        *stored.columns
    )


@dataclass(frozen=True)
class _Keys:
    """Key statistics: min and max (as strings, to avoid Python time zone conversion), count and estimated bytes."""

    rows: DataFrame
    key: str
    least: str | None
    greatest: str | None
    count: int
    size: int

    @classmethod
    def of(cls, rows: DataFrame, key: str) -> "_Keys":
        key_bytes = octet_length(col(key).cast("string")) + _ROW_OVERHEAD_BYTES
        min_max_exprs = F.min(key).cast("string"), F.max(key).cast("string")
        *bounds, count, size_bytes = rows.agg(
            *min_max_exprs, F.count(key), F.sum(key_bytes)
        ).first()
        return cls(rows, key, *bounds, count, size_bytes or 0)

    @property
    def fit_a_broadcast(self) -> bool:
        return self.count <= MAX_BROADCAST_ROWS and self.size <= MAX_BROADCAST_KEY_BYTES

    def in_span(self) -> Column:
        key_type = self.rows.schema[self.key].dataType
        return col(self.key).between(
            lit(self.least).cast(key_type), lit(self.greatest).cast(key_type)
        )

    def in_ranges(self) -> Column:
        """Like :meth:`in_span`, but skip gaps between integer keys so that one old id does not widen the scan."""
        if self.least is None or not isinstance(
            self.rows.schema[self.key].dataType, IntegralType
        ):
            return self.in_span()
        bucket = shiftright(
            self.key,
            ((int(self.greatest) - int(self.least)) // _MAX_KEY_RANGES).bit_length(),
        )
        bounds = (
            self.rows.dropna(subset=self.key)
            .groupBy(bucket)
            .agg(F.min(self.key), F.max(self.key))
            .collect()
        )
        predicates = (
            f"`{self.key}` >= {low} AND `{self.key}` <= {high}"
            for _, low, high in sorted(bounds)
        )
        return expr(" OR ".join(predicates))


def _apply_bloom_filter(rows: DataFrame, key_stats: _Keys) -> DataFrame:
    """Filter ``rows`` with a Bloom filter of the given keys. Each key sets three bits and adds a byte, up to a cap.

    The filter's words are broadcast as arrays: with one row per word, the row overhead and key would exceed the data.
    """
    key_hash = xxhash64(col(key_stats.key).cast(rows.schema[key_stats.key].dataType))
    num_words = min(
        max(key_stats.count // _BLOOM_KEYS_PER_WORD, _MIN_BLOOM_WORDS), _MAX_BLOOM_WORDS
    )
    word_index = pmod(key_hash, num_words).cast("int").alias("_word")
    bit_offsets = (
        shiftright(key_hash, shift).bitwiseAND(63).cast("int") for shift in (40, 46, 52)
    )
    bit1, bit2, bit3 = (
        call_function("shiftleft", lit(1).cast("long"), offset)
        for offset in bit_offsets
    )
    bitmask = bit1.bitwiseOR(bit2).bitwiseOR(bit3)
    words = key_stats.rows.groupBy(word_index).agg(bit_or(bitmask).alias("_bits"))
    row_index = call_function("div", col("_word"), lit(_BLOOM_WORDS_PER_ROW)).alias(
        "_row"
    )
    slot = col("_word") % _BLOOM_WORDS_PER_ROW
    slot_exprs = (
        bit_or(when(slot == i, col("_bits")).otherwise(0))
        for i in range(_BLOOM_WORDS_PER_ROW)
    )
    bloom_filter = words.groupBy(row_index).agg(array(*slot_exprs).alias("_words"))
    joined = (
        rows.select("*", word_index)
        .select("*", row_index)
        .join(broadcast(bloom_filter), "_row")
    )
    return joined.where(col("_words")[slot].bitwiseAND(bitmask) == bitmask).select(
        *rows.columns
    )
