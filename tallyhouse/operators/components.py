"""Connected components using alternating large-star and small-star steps (union-find on an edge table).

Based on Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of iterations is
logarithmic in the length of the longest chain, and the edge count never increases.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, posexplode, when

from tallyhouse.operators.joins import Salting, lookup_join
from tallyhouse.sources.workspace import materialize


def link_to_smallest(
    memberships_df: DataFrame, group_column: str, node_column: str
) -> DataFrame:
    """Build ``(node, parent)`` edges from each member to its group's minimum node: a star instead of all pairs."""
    min_nodes_df = memberships_df.groupBy(group_column).agg(
        F.min(node_column).alias("_smallest")
    )
    joined_df = lookup_join(
        memberships_df,
        min_nodes_df,
        group_column,
        how="inner",
        salting=Salting(memberships_df, node_column),
    )
    edges_df = joined_df.select(
        col(node_column).alias("node"), col("_smallest").alias("parent")
    )
    return edges_df.where(col("node") != col("parent"))


def find_connected_components(
    edges_df: DataFrame, checkpoint: Callable[[DataFrame], DataFrame] | None = None
) -> DataFrame:
    """Map each node to the minimum node in its component. Edges must satisfy ``node > parent``.

    The minimum node itself has no output row. Each step is materialized in the shared directory, or by
    ``checkpoint`` if given, so losing an executor requires recomputing at most that step.
    """
    checkpoint = checkpoint or (lambda df: materialize(df, "components"))
    edges_df = checkpoint(edges_df.distinct())
    while not _is_star_forest(edges_df):
        edges_df = checkpoint(_small_star(checkpoint(_large_star(edges_df))))
    return edges_df


def _get_min_parents(edges_df: DataFrame) -> DataFrame:
    return edges_df.groupBy("node").agg(F.min("parent").alias("least"))


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Redirect each edge to its parent's minimum parent, if there is one."""
    grandparents_df = _get_min_parents(edges_df).withColumnRenamed("node", "parent")
    joined_df = lookup_join(
        edges_df, grandparents_df, "parent", salting=Salting(edges_df, "node")
    )
    return joined_df.select(
        "node", coalesce("least", "parent").alias("parent")
    ).distinct()


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Link each node and its other parents to its minimum parent."""
    joined_df = lookup_join(
        edges_df,
        _get_min_parents(edges_df),
        "node",
        how="inner",
        salting=Salting(edges_df, "parent"),
    )
    child = when(col("parent") == col("least"), col("node")).otherwise(col("parent"))
    return joined_df.select(
        child.alias("node"), col("least").alias("parent")
    ).distinct()


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node with a parent has degree one."""
    endpoints_df = edges_df.select(
        posexplode(array("parent", "node")).alias("has_parent", "end")
    )
    degrees_df = endpoints_df.groupBy("end").agg(
        F.max("has_parent").alias("has_parent"), count("*").alias("degree")
    )
    return degrees_df.where((col("has_parent") == 1) & (col("degree") > 1)).isEmpty()
