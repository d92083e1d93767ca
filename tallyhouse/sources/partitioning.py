"""Directory layout of stored tables: partitioned by month, then bucketed by key."""

from dataclasses import dataclass
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pmod, shiftright

MONTH_PARTITION_COLUMN = "partition_month"
KEY_PARTITION_COLUMN = "key_slice"
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class HashPartitioner:
    """Assigns rows to buckets of roughly equal size by hashing the key."""

    key: str
    count: int

    def slice_of(self, value: Column) -> Column:
        return pmod(F.hash(value), self.count)


@dataclass(frozen=True)
class RangePartitioner:
    """Assigns rows to buckets by ranges of a sequential key, so new and old rows rarely share a bucket.

    Each range covers ``2 ** bits`` values. Bucket IDs wrap around after ``count`` ranges, which bounds the number of
    directories regardless of how sparse the keys are.
    """

    key: str
    bits: int = 16
    count: int = 256

    def slice_of(self, value: Column) -> Column:
        return pmod(shiftright(value, self.bits), self.count).cast("int")


type Slices = HashPartitioner | RangePartitioner


class Partition(NamedTuple):
    """A partition's month and key bucket. Each is None if its value is null or the table is not partitioned by it."""

    month: date | None
    slice: int | None

    @classmethod
    def of_folder(cls, path: str) -> "Partition":
        values = dict(
            part.split("=")
            for part in path.split("/")
            if not part.endswith(_HIVE_DEFAULT_PARTITION)
        )
        month = values.get(MONTH_PARTITION_COLUMN)
        bucket_id = values.get(KEY_PARTITION_COLUMN)
        return cls(month and date.fromisoformat(month), bucket_id and int(bucket_id))
