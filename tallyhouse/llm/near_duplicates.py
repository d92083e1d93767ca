"""Near-duplicate document clustering by the weighted Jaccard similarity of word shingles.

Each document is a multiset of shingles, weighted by occurrence count. Identical multisets are collapsed, and each
distinct one gets a BagMinHash signature. Candidate pairs that share an LSH band are verified by exact multiset overlap,
and the matches are grouped into clusters. Only signatures and the shingles of candidates are shuffled.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    coalesce,
    col,
    count,
    count_if,
    isnull,
    lit,
    min_by,
    monotonically_increasing_id,
    struct,
)
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from tallyhouse.llm.arrays import GOLDEN_GAMMA, mix64, concat_ranges, stream
from tallyhouse.llm.bag_minhash import compute_signatures
from tallyhouse.llm.expressions import document_key, pack_row
from tallyhouse.llm.scratch import Stored, save_persistent, scratch_space
from tallyhouse.llm.similarity_graph import Similarity, find_similar_components
from tallyhouse.llm.workers import map_texts


@dataclass(frozen=True)
class DocumentMatchConfig:
    """Near-duplicate matching settings. The defaults detect a pair with similarity 0.8 with probability 0.9999."""

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    rows: int = 6


def near_duplicate_classes(
    docs: DataFrame, matching: DocumentMatchConfig = DocumentMatchConfig()
) -> DataFrame:
    """Assign each document to a near-duplicate cluster.

    Returns one row per input row with ``doc_id``, ``class_id``, ``class_size`` (in rows) and ``is_first``.

    A cluster is a connected component of the similarity graph. Its first document is the one with the smallest ID
    (nulls last, ties broken by text hash), and that ID is the ``class_id``. Rows with the same ID and text are treated
    as one document.

    Text is lowercased and split on whitespace. A text with fewer words than the shingle width forms a single shingle,
    and all null and blank texts form one cluster. Other columns are ignored.
    """
    clusters_df = _find_duplicate_clusters(docs, matching).rows
    is_first = (col("document") == col("first")).alias("is_first")
    return clusters_df.select(
        "document.doc_id", col("first.doc_id").alias("class_id"), "class_size", is_first
    )


def drop_near_duplicates(
    docs: DataFrame, matching: DocumentMatchConfig = DocumentMatchConfig()
) -> DataFrame:
    """Keep exactly one row per cluster, from its first document. All columns are preserved, regardless of name.

    If that document appears in multiple rows, keep the row that sorts first when cast to a string.
    """
    duplicates_df = _find_duplicate_clusters(docs, matching).rows.where(
        col("class_size") > 1
    )
    row_counts_df = duplicates_df.groupBy(
        "document", (col("document") == col("first")).alias("is_first")
    ).count()
    has_rows_to_drop = ~col("is_first") | (col("count") > 1)
    affected_docs = save_persistent(
        row_counts_df.where(has_rows_to_drop), "copies", firsts=count_if("is_first")
    )
    joined_df = affected_docs.onto(
        docs.select(document_key().alias("document"), pack_row(docs)),
        "document",
        how="left",
    )
    retained_df = joined_df.where(isnull("is_first")).select("row")
    if affected_docs.measures["firsts"]:
        first_row = min_by("row", col("row").cast("string")).alias("row")
        retained_df = retained_df.unionByName(
            joined_df.where("is_first").groupBy("document").agg(first_row).select("row")
        )
    return retained_df.select("row.*")


def _find_duplicate_clusters(docs: DataFrame, matching: DocumentMatchConfig) -> Stored:
    """Return each input row's ``document`` key, the ``first`` document of its cluster, and the ``class_size``."""
    keyed_df = docs.select(document_key().alias("document"), "text")
    similarity = Similarity(
        matching.threshold, features=lambda occurrences: occurrences
    )
    with scratch_space(docs.sparkSession, "near-duplicates") as scratch:
        signatures_df = map_texts(
            keyed_df,
            partial(_compute_signatures, matching=matching),
            "digest binary, bands array<long>",
            ["document"],
        )
        signatures_df = scratch.save(signatures_df).rows
        sort_key = struct(isnull("document.doc_id").alias("is_unnamed"), "document")
        bags_df = signatures_df.groupBy("digest").agg(
            F.min(sort_key).alias("precedence"),
            count("*").alias("copies"),
            any_value("bands").alias("bands"),
        )
        bags_df = scratch.save(
            bags_df.withColumn("node", monotonically_increasing_id())
        ).rows

        def fetch_occurrences(nodes: Stored) -> DataFrame:
            requested_docs = scratch.save(
                nodes.onto(bags_df, "node").select("node", "precedence.document")
            )
            texts_df = (
                requested_docs.onto(keyed_df, "document")
                .select("node", "text")
                .distinct()
            )
            return map_texts(
                texts_df,
                partial(_enumerate_shingle_occurrences, matching=matching),
                "content array<long>",
                ["node"],
            )

        components_df = find_similar_components(
            bags_df, fetch_occurrences, similarity, scratch
        ).onto(bags_df, "node", how="left")
        components_df = components_df.select(
            "digest", "precedence", "copies", coalesce("root", "node").alias("root")
        )
        cluster_aggs = (
            F.min("precedence").document.alias("first"),
            F.sum("copies").alias("class_size"),
        )
        duplicate_clusters = scratch.save(
            components_df.groupBy("root")
            .agg(*cluster_aggs)
            .where(col("class_size") > 1)
        )
        members = scratch.save(
            duplicate_clusters.onto(components_df, "root").select(
                "digest", "first", "class_size"
            )
        )
        clusters_df = members.onto(signatures_df, "digest", how="left").select(
            "document",
            coalesce("first", "document").alias("first"),
            coalesce("class_size", lit(1)).alias("class_size"),
        )
        return save_persistent(clusters_df, "near-duplicate-classes")


def build_shingle_bag(text: str, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted hashes of a text's distinct word shingles and their occurrence counts."""
    word_hashes = np.fromiter(
        map(xxh3_64_intdigest, map(str.encode, text.lower().split())), np.uint64
    )
    width = max(1, min(width, len(word_hashes)))
    shingles = np.zeros(len(word_hashes) - width + 1, np.uint64)
    for offset in range(width):
        shingles = (
            shingles * GOLDEN_GAMMA + word_hashes[offset : offset + len(shingles)]
        )
    return np.unique(mix64(shingles), return_counts=True)


def _compute_signatures(
    texts: list[str], matching: DocumentMatchConfig
) -> list[tuple[bytes, np.ndarray]]:
    """Return a digest and the LSH band keys for each text. Identical shingle multisets have the same digest."""
    bags = [build_shingle_bag(text, matching.shingle_words) for text in texts]
    bag_indices = np.repeat(
        np.arange(len(bags)), [len(shingles) for shingles, _ in bags]
    )
    n_components = matching.bands * matching.rows
    signatures = compute_signatures(
        bag_indices,
        *map(np.concatenate, zip(*bags, strict=True)),
        len(bags),
        n_components
    )
    band_keys = (
        stream(signatures, np.arange(n_components))
        .reshape(-1, matching.bands, matching.rows)
        .sum(axis=2)
        .view(np.int64)
    )
    digests = (
        xxh3_128_digest(shingles.tobytes() + counts.tobytes())
        for shingles, counts in bags
    )
    return list(zip(digests, band_keys, strict=True))


def _enumerate_shingle_occurrences(
    texts: list[str], matching: DocumentMatchConfig
) -> list[tuple[np.ndarray]]:
    """Hash each shingle with its occurrence index, so that set overlap equals the original multiset overlap."""
    occurrence_hashes = []
    for text in texts:
        shingles, counts = build_shingle_bag(text, matching.shingle_words)
        occurrence_hashes.append(
            (
                stream(
                    np.repeat(shingles, counts),
                    concat_ranges(np.zeros_like(counts), counts),
                ).view(np.int64),
            )
        )
    return occurrence_hashes
