"""Connected components of a graph stored as an edge DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazeline.sources.folders import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component.

    Each edge points from a ``node`` to a smaller ``parent``. Every iteration hooks a node's other
    parents to its smallest one, then repoints the node at that parent's smallest parent (pointer
    jumping). This halves path lengths until every component is a star. Both sides of each join are
    materialized, so adaptive query execution can split partitions skewed by a parent with many
    children, and losing an executor only requires recomputing part of one iteration.
    """
    while True:
        min_parents = materialize(
            edges.groupBy("node").agg(F.min("parent").alias("root"))
        )
        hooked_edges = (
            edges.join(min_parents, "node")
            .filter(F.col("parent") != F.col("root"))
            .select("parent", "root", F.lit(True))
        )
        grandparents = min_parents.select(
            F.col("node").alias("root"), F.col("root").alias("higher")
        )
        shortcut_edges = min_parents.join(grandparents, "root", "left").select(
            "node",
            F.coalesce("higher", "root").alias("parent"),
            F.col("higher").isNotNull().alias("moved"),
        )
        edges = materialize(shortcut_edges.union(hooked_edges))
        if edges.filter("moved").isEmpty():
            return min_parents
