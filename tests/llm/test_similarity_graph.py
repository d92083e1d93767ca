import random
from collections import Counter

import pyarrow as pa
import pytest

from tallyhouse.llm import similarity_graph
from tallyhouse.llm.line_dedup import LineMatchConfig, dedup_lines
from tallyhouse.llm.scratch import scratch_space
from tallyhouse.llm.similarity_graph import Similarity, find_similar_components
from tallyhouse.session import session_settings
from tests.llm.corpus import brute_force_components, counted, documents, generate_text
from tests.support import work_done


@pytest.mark.parametrize(
    ("strays", "pairs"),
    [(1000, 1000), (1000, 0), (10, 1000)],
    ids=["sparse", "dense", "both"],
)
def test_screening_preserves_connected_components(spark, monkeypatch, strays, pairs):
    monkeypatch.setattr(similarity_graph, "_MAX_SCREENED_STRAYS", strays)
    monkeypatch.setattr(similarity_graph, "_MAX_PAIRS_PER_MEMBER", pairs)
    rng = random.Random(0)
    buckets = [[rng.sample(range(20), rng.randint(8, 15)) for _ in range(80)]]
    for start, fifth in ((100, 1), (1000, 60), (10_000, 2000)):
        # One pair is exactly at the threshold and one is just below it. The last member is an unrelated comparison pivot.
        full_set = list(range(start, start + 5 * fifth))
        buckets.append(
            [full_set, full_set[fifth:], full_set[: 4 * fifth - 1], [-start]]
        )
    bands, sets = zip(
        *(
            ([bucket_id], features)
            for bucket_id, bucket in enumerate(buckets)
            for features in bucket
        )
    )
    nodes_df = spark.createDataFrame(
        pa.table({"node": range(len(sets)), "content": sets, "bands": bands})
    )
    similarity = Similarity(0.8, lambda content: content)
    with scratch_space(spark, "test") as scratch:
        roots = find_similar_components(
            nodes_df,
            lambda _: nodes_df.drop("bands"),
            similarity,
            scratch,
            screened=True,
        )
        root_by_node = dict(roots.rows.collect())
    assert [
        root_by_node.get(node, node) for node in range(len(sets))
    ] == brute_force_components(list(map(Counter, sets)))


def test_false_positive_candidates_do_not_write_or_shuffle_shingles(spark):
    texts = [generate_text(seed, 70) for seed in range(300)]
    approx_shingle_count = sum(map(len, texts))
    with work_done(spark) as metrics:
        # Single-row LSH bands make a few hundred unrelated lines collide, simulating millions of lines with longer bands.
        result_df = dedup_lines(
            documents(spark, enumerate(texts)), LineMatchConfig(rows=1)
        )
        assert counted(result_df, "text") == Counter((text,) for text in texts)
    assert max(metrics.wrote, metrics.shuffled) < approx_shingle_count / 4


def test_small_graph_is_written_to_single_file(spark):
    nodes_df = spark.range(200).selectExpr(
        "id AS node", "array(id div 2) AS content", "array(id div 2) AS bands"
    )
    no_coalesce_conf = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    with session_settings(spark, no_coalesce_conf), scratch_space(
        spark, "test"
    ) as scratch:
        roots = find_similar_components(
            nodes_df,
            lambda _: nodes_df.drop("bands"),
            Similarity(0.8, lambda content: content),
            scratch,
        )
        assert dict(roots.rows.collect()) == {
            node: node - node % 2 for node in range(200)
        }
        assert len(roots.rows.inputFiles()) == 1
