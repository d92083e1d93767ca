import random
from collections import Counter

import pyarrow as pa

from tallyhouse.llm.vectorized_similarity import VectorizedSimilarity
from tests.llm.corpus import counted


def test_bucket_sizes_are_exact_across_tasks_and_partitions(spark):
    rng = random.Random(0)
    keys = [rng.getrandbits(64) - 2**63 for _ in range(2000)]
    bands = [[7, *rng.sample(keys, 3)] for _ in range(600)] + [
        [-(2**63), -1, 0, 2**63 - 1]
    ] * 2
    signatures_df = spark.createDataFrame(pa.table({"bands": bands})).repartition(3)
    shared_df = VectorizedSimilarity(
        0.8, features=None, overlaps=None, keys_per_part=10
    ).shared_buckets(signatures_df)
    bucket_sizes = Counter(key for row in bands for key in row)
    assert counted(shared_df) == Counter(
        (key, size) for key, size in bucket_sizes.items() if size > 1
    )
