from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tallyhouse.llm import bag_minhash
from tallyhouse.llm.arrays import stream
from tallyhouse.llm.bag_minhash import compute_signatures
from tallyhouse.llm.near_duplicates import drop_near_duplicates, near_duplicate_classes
from tallyhouse.llm.scratch import scratch_space
from tallyhouse.llm.similarity_graph import Similarity, find_similar_components
from tests.llm.corpus import (
    brute_force_components,
    counted,
    documents,
    replace_random_words,
    make_edge_case_rows,
    generate_text,
)


def sign(*weight_vectors, size=4096, step=1):
    elements = np.concatenate(
        [stream(np.uint64(7), np.arange(len(weights))) for weights in weight_vectors]
    )
    bag_ids = np.repeat(np.arange(len(weight_vectors)), list(map(len, weight_vectors)))
    return compute_signatures(
        bag_ids,
        elements,
        np.concatenate(weight_vectors),
        len(weight_vectors),
        size,
        step,
    )


@pytest.mark.parametrize(
    ("ours", "theirs", "step"),
    [
        ([1] * 90 + [0] * 10, [0] * 10 + [1] * 90, 1),
        ([3], [7], 1),
        ([1, 20, 300, 5], [2, 11, 1000, 0], 1),
        ([1_000_000, 1], [700_000, 1], 1),
        ([0.5, 1.25], [0.75, 0.25], 0.25),
    ],
)
def test_signature_match_rate_estimates_weighted_jaccard_similarity(ours, theirs, step):
    first, second = sign(ours, theirs, step=step)
    similarity = np.minimum(ours, theirs).sum() / np.maximum(ours, theirs).sum()
    assert abs((first == second).mean() - similarity) < 4 * np.sqrt(
        similarity * (1 - similarity) / len(first)
    )


def test_signature_is_independent_of_batch_and_initial_cutoff(monkeypatch):
    expected = sign([1, 9, 2], size=64)[0]
    monkeypatch.setattr(bag_minhash, "_SAFETY", -4.0)
    assert (sign([0], [50] * 40, [1, 9, 2], size=64)[2] == expected).all()


def get_shingles(text):
    words = (text or "").lower().split()
    return Counter(
        tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
    )


def make_near_duplicate_rows():
    original = generate_text("original", 150)
    shared_prefix = generate_text("passage", 100)
    repeated_text = generate_text("refrain", 40)
    chain = [generate_text("chain", 200)]
    for step in range(12):
        chain.append(replace_random_words(chain[-1], step, 3))
    texts = [
        *(replace_random_words(original, seed, seed % 6) for seed in range(60)),
        *(
            f"{shared_prefix} {generate_text(seed, 8 + seed % 25)}"
            for seed in range(60)
        ),
        *chain[::2],
        *chain[1::2],
        original.upper(),
        # These texts have identical shingle sets but different shingle counts.
        *(" ".join([repeated_text] * repeats) for repeats in (2, 6, 7)),
    ]
    return [*enumerate(texts), *make_edge_case_rows()]


def compute_expected_clusters(rows):
    roots = brute_force_components([get_shingles(text) for _, text in rows])
    ids_by_root = {
        root: [
            row[0]
            for row, row_root in zip(rows, roots)
            if row_root == root and row[0] is not None
        ]
        for root in roots
    }
    return Counter(
        (row[0], min(ids_by_root[root], default=None), roots.count(root))
        for row, root in zip(rows, roots)
    )


def test_clusters_match_brute_force(spark, without_broadcasts):
    rows = make_near_duplicate_rows()
    clusters = near_duplicate_classes(documents(spark, rows))
    assert counted(
        clusters, "doc_id", "class_id", "class_size"
    ) == compute_expected_clusters(rows)


def test_keeps_one_row_per_cluster_and_preserves_schema(spark):
    text = generate_text(1, 120)
    other_text = generate_text(2, 120)
    rows = [
        (5, text),
        (3, replace_random_words(text, 0, 1)),
        (None, text),
        (7, other_text),
        (7, other_text),
        (8, None),
        (9, ""),
    ]
    docs = documents(spark, rows)
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.dtypes == docs.dtypes
    assert counted(deduplicated, "doc_id", "row") == Counter(
        [(3, "row"), (7, "row"), (8, "row")]
    )


def test_empty_table(no_documents):
    assert drop_near_duplicates(no_documents).isEmpty()


def test_components_match_brute_force_when_all_nodes_share_one_bucket(spark):
    rng = np.random.default_rng(0)
    sets = [
        np.flatnonzero(rng.random(24) < rng.uniform(0.3, 0.8)).tolist()
        for _ in range(200)
    ]
    sets += [[100, 101, 102, 103], [100, 101, 102, 103, 104]]
    nodes = spark.createDataFrame(
        pa.table(
            {"node": range(len(sets)), "content": sets, "bands": [[0]] * len(sets)}
        )
    )
    with scratch_space(spark, "test") as scratch:
        roots = find_similar_components(
            nodes,
            lambda _: nodes.drop("bands"),
            Similarity(0.8, lambda content: content),
            scratch,
        )
        root_by_node = dict(roots.rows.collect())
    assert [
        root_by_node.get(node, node) for node in range(len(sets))
    ] == brute_force_components(list(map(Counter, sets)))
    assert root_by_node[201] == 200 and 10 < len(root_by_node) < 190
