"""Connected components using alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of iterations
is logarithmic in path length, the edge count never increases, and no step collects all of a node's
neighbours in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epipanel.operators.joins import lookup_join
from epipanel.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to ``root``, the minimum node in its component.

    Roots, including isolated nodes, have no row of their own in the result.
    """
    src_col, dst_col = edges.columns
    current_edges = _canonicalize_edges(
        edges.select(F.greatest(src_col, dst_col), F.least(src_col, dst_col))
    )
    while not _is_star_forest(current_edges):
        current_edges = _small_star(_large_star(current_edges))
    return current_edges


def _canonicalize_edges(pairs: DataFrame) -> DataFrame:
    """Deduplicate (larger, smaller) edges, drop self-loops and materialize to truncate lineage."""
    edges = pairs.toDF("node", "root")
    return materialize(edges.filter(F.col("node") != F.col("root")).distinct())


def _get_min_neighbours(edges: DataFrame, key: str) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("least")).toDF(key, "least")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = lookup_join(edges, _get_min_neighbours(edges, "root"), ["root"], "node")
    return _canonicalize_edges(joined.select("node", F.coalesce("least", "root")))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined = lookup_join(edges, _get_min_neighbours(edges, "node"), ["node"], "root")
    source_node = F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(
        F.col("root")
    )
    return _canonicalize_edges(joined.select(source_node, "least"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an edge to a smaller node has degree one."""
    endpoints = edges.select(
        F.posexplode(F.array("node", "root")).alias("end", "member")
    )
    degrees = endpoints.groupBy("member").agg(
        F.min("end").alias("end"), F.count("*").alias("links")
    )
    return degrees.filter((F.col("end") == 0) & (F.col("links") > 1)).isEmpty()
