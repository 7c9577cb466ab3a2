"""Connected components using alternating large-star and small-star steps (Kiveris et al., 2014).

Converges in few iterations on any graph.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coverpoint.llm.frames import Workspace


def connected_components(edges: DataFrame, workspace: Workspace) -> DataFrame:
    """Reduce `edges` (node, root) to one edge from each node to its component's minimum node.

    The minimum node itself has no row. No single task collects all edges of a high-degree node.
    """
    edges = _orient_edges(edges)
    while True:
        edges = workspace.store(edges.distinct())
        symmetric_edges = edges.selectExpr(
            "stack(2, node, root, root, node) AS (node, root)"
        )
        if (
            _aggregate_by_root(symmetric_edges)
            .where("lowest < root AND n_rows > 1")
            .isEmpty()
        ):
            return edges
        # Link each node's larger neighbors to its neighborhood minimum (large-star), then do the
        # same for its smaller neighbors (small-star).
        edges_with_min = workspace.join_back(
            edges, _aggregate_by_root(symmetric_edges), "root"
        )
        large_star = edges_with_min.select(
            F.col("lowest").alias("node"), F.col("node").alias("root")
        )
        large_star_with_min = workspace.join_back(
            large_star, _aggregate_by_root(large_star), "root"
        )
        edges = _orient_edges(
            large_star_with_min.selectExpr(
                "explode(array(node, root)) node", "lowest AS root"
            )
        )


def _aggregate_by_root(edges: DataFrame) -> DataFrame:
    """Return each `root`'s edge count and `lowest`, the minimum of itself and its neighbors."""
    min_node = F.least("root", F.min("node")).alias("lowest")
    return edges.groupBy("root").agg(min_node, F.count("*").alias("n_rows"))


def _orient_edges(edges: DataFrame) -> DataFrame:
    return edges.where("node != root").select(
        F.greatest("node", "root").alias("node"), F.least("node", "root").alias("root")
    )
