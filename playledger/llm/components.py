"""Incremental connected components, with intermediate state materialized as tables.

A *forest* has a ``(node, root)`` row for every node except the smallest in each component. High-degree nodes
appear only in partial aggregates and joins of two scans, where adaptive query execution splits skewed partitions.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least

from playledger.sources.scratch import materialize
from playledger.sources.tables import create_empty_df


def with_component_root(
    df: DataFrame, forest: DataFrame, node_col: str, output_col: str
) -> DataFrame:
    """Set ``output_col`` to the root (smallest node) of the component containing ``node_col``."""
    roots = forest.select(col("node").alias(node_col), col("root").alias("_root"))
    return (
        df.join(roots, node_col, "left")
        .withColumn(output_col, coalesce("_root", node_col))
        .drop("_root")
    )


def _compress_paths(parents: DataFrame) -> DataFrame:
    """Point every node at its root using pointer jumping. Each iteration halves the tree depth."""
    while True:
        ancestors = materialize(
            with_component_root(parents, parents, "root", "ancestor")
        )
        parents = ancestors.select("node", col("ancestor").alias("root"))
        if ancestors.filter(col("ancestor") != col("root")).isEmpty():
            return parents


def merge_components(forest: DataFrame | None, edges: DataFrame) -> DataFrame:
    """Return the forest after adding ``edges``. If ``forest`` is given, ``left`` and ``right`` must be roots in it.

    Each root is attached to its smallest neighbor if that neighbor is smaller, and the edges are contracted,
    repeating until none remain. Every two iterations at least halve the number of roots that still have an edge.
    """
    if forest is None:
        forest = create_empty_df(edges.sparkSession, edges.toDF("node", "root").schema)
    while not (
        edges := materialize(edges.filter(col("left") != col("right")))
    ).isEmpty():
        by_larger_node = edges.groupBy(greatest("left", "right").alias("node"))
        new_roots = _compress_paths(
            materialize(by_larger_node.agg(F.min(least("left", "right")).alias("root")))
        )
        forest = with_component_root(forest, new_roots, "root", "root").unionByName(
            new_roots
        )
        edges = with_component_root(
            with_component_root(edges, new_roots, "left", "left"),
            new_roots,
            "right",
            "right",
        )
    return materialize(forest)
