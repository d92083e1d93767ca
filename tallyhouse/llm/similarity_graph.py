"""Build connected components from MinHash bands without enumerating all pairs in a bucket.

Two nodes have an edge if they share a band and their verified Jaccard similarity meets the threshold. A pair that
is already connected needs no verification, so the components are found in two passes:

1. Each member of a bucket is compared only with the bucket's pivot, its most central member. This connects a group
   of near duplicates of any size at linear cost.
2. Buckets that still span several components are resolved exactly. A prefix filter over the rarest features of their
   members selects the candidate pairs; texts that merely share a passage produce none.

Character shingles come from a limited vocabulary. The larger the corpus, the more unrelated nodes collide in a bucket,
and the fewer features are rare. Such buckets are first screened by fingerprint, which prunes only dissimilar pairs,
so the prefix filter handles just the oversized ones.

No bucket is capped and no candidate is dropped. The module uses only the DataFrame API.
"""

from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_union,
    call_function,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    log2,
    posexplode,
    shiftleft,
    shiftrightunsigned,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tallyhouse.llm.expressions import evaluate_once
from tallyhouse.llm.fingerprints import (
    FINGERPRINT_COLUMNS,
    fingerprint,
    overlap_upper_bound,
)
from tallyhouse.llm.scratch import Scratch, Stored
from tallyhouse.operators.components import find_connected_components
from tallyhouse.operators.joins import lookup_join

_RANK_BITS = 57
# A bucket is oversized above either limit: members outside its largest component, or candidate pairs per member.
_MAX_SCREENED_STRAYS = 4096
_MAX_PAIRS_PER_MEMBER = 16


@dataclass(frozen=True)
class Similarity:
    """Match criterion: Jaccard similarity of at least ``threshold`` between the ``features`` of two contents."""

    threshold: float
    features: Callable[[Column], Column]
    """Maps a node's content to an array of integers. Duplicates count once."""

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1:
            raise ValueError("the threshold must be above 0 and at most 1")

    @property
    def ratio(self) -> tuple[int, int]:
        """The threshold as an integer ratio, so that a pair exactly at the threshold matches."""
        return Fraction(self.threshold).limit_denominator().as_integer_ratio()

    def reach(self, overlap: Column, size: Column) -> Column:
        """Return the maximum size of a set that is similar to one of ``size``, given ``overlap`` shared features."""
        num, denom = self.ratio
        return (
            call_function("div", overlap.cast("long") * (denom + num), lit(num)) - size
        )

    def shared_buckets(self, signatures: DataFrame) -> DataFrame:
        """Return each ``bucket`` that occurs more than once across all ``bands``, with its ``size``."""
        buckets = signatures.select(explode("bands").alias("bucket"))
        return (
            buckets.groupBy("bucket")
            .agg(count("*").alias("size"))
            .where(col("size") > 1)
        )

    def confirmed(self, pairs: DataFrame) -> DataFrame:
        """Return ``node`` and ``other`` for the pairs whose ``content`` and ``other_content`` are similar."""
        left = self.features(col("content"))
        right = self.features(col("other_content"))
        feature_pair = struct(left.alias("ours"), right.alias("theirs"))
        with_features = pairs.select("node", "other", inline(array(feature_pair)))
        with_union_size = with_features.withColumn(
            "union", evaluate_once(F.size(array_union("ours", "theirs")))
        )

        def is_similar(size: Column, other_size: Column) -> Column:
            return other_size <= self.reach(size + other_size - col("union"), size)

        # Counting duplicates overestimates similarity, pruning most dissimilar pairs before the costly distinct count.
        candidates = with_union_size.where(is_similar(F.size("ours"), F.size("theirs")))
        sizes = struct(
            *(F.size(array_distinct(name)).alias(name) for name in ("ours", "theirs"))
        )
        with_sizes = candidates.select("node", "other", "union", inline(array(sizes)))
        return with_sizes.where(is_similar(col("ours"), col("theirs"))).select(
            "node", "other"
        )


def find_similar_components(
    signatures: DataFrame,
    fetch_contents: Callable[[Stored], DataFrame],
    similarity: Similarity,
    scratch: Scratch,
    *,
    screened: bool = False,
    item: Callable[[Column], Column] = lambda node: node,
) -> Stored:
    """Return ``node`` and ``root`` for every node with an edge; the root is the smallest node in its component.

    ``signatures`` has a unique integer ``node`` and its ``bands``, an array of bucket keys. ``fetch_contents`` takes
    the nodes that share a bucket and returns their ``node`` and ``content``, so that no other text is shuffled.
    Use ``screened`` when most nodes have under a thousand features; larger sets saturate their fingerprints.
    If several nodes belong to one entity, ``item`` maps each to the node that represents them in the result.
    """
    memberships = signatures.select("node", explode("bands").alias("bucket"))
    shared_buckets = scratch.save(
        similarity.shared_buckets(signatures), members=F.sum("size")
    )
    key_scratch = scratch.for_keys(shared_buckets.measures["members"] or 0)
    members = scratch.save(shared_buckets.onto(memberships, "bucket")).rows
    candidates = key_scratch.save(
        members.groupBy("node").agg(F.sum("size").alias("centrality"))
    )
    contents = scratch.save(fetch_contents(candidates)).rows

    most_central = F.max(struct("centrality", "node")).node.alias("other")
    pivots = key_scratch.save(
        candidates.onto(members, "node").groupBy("bucket").agg(most_central)
    )
    pivot_pairs = pivots.onto(members, "bucket").where(col("node") != col("other"))
    roots = _merge_components(
        _verify_pairs(pivot_pairs, contents, similarity), item, key_scratch
    )

    unresolved = scratch.save(
        _find_unresolved_members(pivot_pairs, roots, item, key_scratch)
    )
    if not unresolved.count:
        return roots
    pairs = (_find_screened_pairs if screened else _find_prefix_filtered_pairs)(
        unresolved.rows, contents, similarity, scratch
    )
    new_edges = scratch.save(_verify_pairs(pairs, contents, similarity))
    if not new_edges.count:
        return roots
    edges = new_edges.rows.unionByName(roots.rows.withColumnRenamed("root", "other"))
    return _merge_components(
        edges, item, scratch.for_keys(new_edges.count + roots.count)
    )


def _verify_pairs(
    pairs: DataFrame, contents: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return the distinct pairs of ``node`` and ``other`` whose contents are similar."""
    pairs = pairs.select(
        greatest("node", "other").alias("node"), least("node", "other").alias("other")
    ).distinct()
    others = contents.select(
        col("node").alias("other"), col("content").alias("other_content")
    )
    return similarity.confirmed(
        lookup_join(
            lookup_join(pairs, contents, "node", how="inner"),
            others,
            "other",
            how="inner",
        )
    )


def _merge_components(
    pairs: DataFrame, item: Callable[[Column], Column], scratch: Scratch
) -> Stored:
    items = item(col("node")), item(col("other"))
    edges = pairs.select(greatest(*items).alias("node"), least(*items).alias("parent"))
    edges = edges.where(col("node") != col("parent"))
    forest = find_connected_components(edges, lambda df: scratch.save(df).rows)
    node_roots = forest.select(
        explode(array("node", "parent")).alias("node"), col("parent").alias("root")
    )
    return scratch.save(node_roots.distinct())


def _find_unresolved_members(
    pivot_pairs: DataFrame,
    roots: Stored,
    item: Callable[[Column], Column],
    scratch: Scratch,
) -> DataFrame:
    """Return the non-pivot members of the buckets that span multiple components."""
    with_roots = roots.renamed(node="item").onto(
        pivot_pairs.withColumn("item", item(col("node"))), "item", how="left"
    )
    with_roots = with_roots.withColumn("root", coalesce("root", "item"))
    unresolved = scratch.save(
        with_roots.groupBy("bucket")
        .agg(_spans_components())
        .where("spans")
        .select("bucket")
    )
    return unresolved.onto(with_roots, "bucket").select("bucket", "node", "root")


def _spans_components() -> Column:
    return (F.min("root") < F.max("root")).alias("spans")


def _extract_features(
    members: DataFrame, contents: DataFrame, similarity: Similarity, scratch: Scratch
) -> DataFrame:
    """Return ``node``, ``root`` and ``feature``, one row per distinct feature of each node in ``members``."""
    nodes = scratch.save(members.select("node", "root").distinct()).onto(
        contents, "node"
    )
    with_features = nodes.select(
        "node",
        "root",
        evaluate_once(similarity.features(col("content"))).alias("features"),
    )
    return with_features.select(
        "node", "root", explode(array_distinct("features")).alias("feature")
    )


def _find_screened_pairs(
    members: DataFrame, contents: DataFrame, similarity: Similarity, scratch: Scratch
) -> DataFrame:
    """Return cross-component candidate pairs, screening each bucket by fingerprint.

    A bucket's pairs are counted inside the join before any is written, so the output is linear in the members.
    """
    by_node = _extract_features(members, contents, similarity, scratch).groupBy("node")
    fingerprints = scratch.save(by_node.agg(*fingerprint(xxhash64("feature")))).rows
    component_sizes = members.groupBy("bucket", "root").agg(count("*").alias("members"))
    largest = F.max(struct("members", "root"))
    bucket_stats = component_sizes.groupBy("bucket").agg(
        largest.root.alias("main_root"),
        F.sum("members").alias("members"),
        (F.sum("members") - largest.members > _MAX_SCREENED_STRAYS).alias("crowded"),
    )
    enriched = scratch.save(bucket_stats).onto(
        lookup_join(members, fingerprints, "node", how="inner"), "bucket"
    )
    enriched = scratch.save(enriched).rows

    pair_counts = (
        _find_bucket_candidates(enriched.where(~col("crowded")), similarity)
        .groupBy("bucket", "members")
        .count()
    )
    is_sparse = col("count") <= _MAX_PAIRS_PER_MEMBER * col("members")
    sparse_flags = scratch.save(pair_counts.select("bucket", is_sparse.alias("sparse")))
    with_flags = sparse_flags.onto(enriched, "bucket", how="left")
    pairs = _find_bucket_candidates(with_flags.where("sparse"), similarity).select(
        "node", "other"
    )
    oversized = scratch.save(
        with_flags.where(col("crowded") | ~col("sparse")).select("node", "root")
    )
    if not oversized.count:
        return pairs
    return pairs.unionByName(
        _find_prefix_filtered_pairs(oversized.rows, contents, similarity, scratch)
    )


def _find_bucket_candidates(members: DataFrame, similarity: Similarity) -> DataFrame:
    """Pair each member with every potential match (``other``) in its bucket from outside the largest component."""
    in_largest = col("root") == col("main_root")
    other_cols = (
        col(name).alias(f"other_{name}") for name in ("root", *FINGERPRINT_COLUMNS)
    )
    others = members.where(~in_largest).select(
        "bucket", col("node").alias("other"), *other_cols
    )
    pairs = lookup_join(members, others, "bucket", how="inner").where(
        in_largest | (col("root") < col("other_root"))
    )
    return pairs.where(
        col("other_size") <= similarity.reach(overlap_upper_bound(), col("size"))
    )


def _find_prefix_filtered_pairs(
    members: DataFrame, contents: DataFrame, similarity: Similarity, scratch: Scratch
) -> DataFrame:
    """Return cross-component candidate pairs, using a prefix filter on their first shared feature.

    With features sorted by rarity, a pair's overlap is at most the number either node has ``left`` from that feature
    on. See Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection" (2008).
    """
    size, max_size = col("size"), col("reach")
    features = scratch.save(
        _extract_features(members, contents, similarity, scratch)
    ).rows
    ranked = _rank_features(features, scratch).withColumn(
        "reach", similarity.reach(col("left"), size)
    )
    prefixes = _filter_cross_component_prefixes(
        scratch.save(ranked.where(col("left") <= max_size).drop("left")).rows, scratch
    )

    # Index the smaller node of each pair, which needs the shorter prefix. The second join key prevents nodes in a
    # feature's largest component from being joined to each other.
    in_largest = col("root") == col("main_root")
    index = col("index")
    index_entry = struct("node", "root", "size", "reach").alias("index")
    index_side = prefixes.where(size <= max_size).select(
        "feature", in_largest.alias("to_main"), index_entry
    )
    probe_side = prefixes.withColumn(
        "to_main", explode(when(in_largest, lit([False])).otherwise(lit([False, True])))
    )
    is_candidate = (
        (index.size <= least(size, max_size))
        & (size <= index.reach)
        & (index.root != col("root"))
    )
    pairs = lookup_join(probe_side, index_side, "feature", "to_main", how="inner")
    return pairs.where(is_candidate).select("node", index.node.alias("other"))


def _filter_cross_component_prefixes(
    prefixes: DataFrame, scratch: Scratch
) -> DataFrame:
    """Keep the prefix rows whose feature spans components, adding the largest one's root as ``main_root``.

    A row from that component is dropped if its size is incompatible with every row outside it.
    """
    size = col("size")
    max_size = col("reach")
    outside_largest = col("root") != col("main_root")
    bounds = (F.min(size).alias("size"), F.max(max_size).alias("reach"))
    component_stats = scratch.save(
        prefixes.groupBy("feature", "root").agg(count("*").alias("members"), *bounds)
    ).rows
    main_root = F.max(struct("members", "root")).root.alias("main_root")
    main_roots = scratch.save(
        component_stats.groupBy("feature")
        .agg(main_root, _spans_components())
        .where("spans")
        .drop("spans")
    )
    other_bounds = (
        main_roots.onto(component_stats, "feature")
        .where(outside_largest)
        .groupBy("feature", "main_root")
    )
    other_bounds = scratch.save(
        other_bounds.agg(
            F.min(size).alias("stray_size"), F.max(max_size).alias("stray_reach")
        )
    )
    is_size_compatible = (size <= col("stray_reach")) & (col("stray_size") <= max_size)
    return other_bounds.onto(prefixes, "feature").where(
        outside_largest | is_size_compatible
    )


def _rank_features(features: DataFrame, scratch: Scratch) -> DataFrame:
    """Rank each node's features by rarity, returning its ``size`` and the number ``left`` from each feature on.

    A feature confined to one component is treated as the rarest and omitted from the output. The others store the
    log2 of their frequency in their high bits, so that sorting them numerically sorts by rarity.
    """
    magnitude = shiftleft(floor(log2(count("*"))), _RANK_BITS)
    sort_key = magnitude.bitwiseOR(
        shiftrightunsigned(xxhash64("feature"), 64 - _RANK_BITS)
    ).alias("ranked")
    shared_features = scratch.save(
        features.groupBy("feature")
        .agg(sort_key, _spans_components())
        .where("spans")
        .drop("spans")
    )
    by_node = shared_features.onto(features, "feature", how="left").groupBy(
        "node", "root"
    )
    ordered = by_node.agg(
        count("*").alias("size"), sort_array(collect_list("ranked")).alias("ranked")
    )
    exploded = ordered.select(
        "*",
        F.size("ranked").alias("listed"),
        posexplode("ranked").alias("place", "feature"),
    )
    return exploded.select(
        "feature", "node", "root", "size", (col("listed") - col("place")).alias("left")
    )
