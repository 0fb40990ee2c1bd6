"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). A chain
of n nodes converges in about log n iterations, and the number of edges never grows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlake.operators.joins import join_lookup
from wardlake.storage.scratch import materialize, release_materialized


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Map each `node` in a two-column edge list to its `root`, the smallest node in its component.

    Root nodes do not get a row of their own.
    """
    src, dst = edges_df.columns
    edges = edges_df.select(
        F.greatest(src, dst).alias("node"), F.least(src, dst).alias("root")
    )
    edges = materialize(edges.filter("node != root").distinct())
    while not _is_star_forest(edges):
        large_star_edges = materialize(_large_star(edges))
        release_materialized(edges)
        edges = materialize(
            _small_star(large_star_edges).filter("node != root").distinct()
        )
        release_materialized(large_star_edges)
    return edges


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.expr("min(root) AS lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that node's minimum neighbour, if it is smaller."""
    lookup = _min_neighbours(edges).withColumnRenamed("node", "root")
    return join_lookup(edges, lookup, ["root"]).selectExpr(
        "node", "coalesce(lowest, root) AS root"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to its minimum neighbour."""
    joined = join_lookup(edges, _min_neighbours(edges), ["node"])
    return joined.selectExpr("IF(root = lowest, node, root) AS node", "lowest AS root")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, root, false) AS (node, points_down)"
    )
    nodes = endpoints.groupBy("node").agg(
        F.expr("bool_or(points_down) AND count(*) > 1 AS unsettled")
    )
    return nodes.filter("unsettled").isEmpty()
