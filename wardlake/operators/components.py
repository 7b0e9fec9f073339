"""Connected components of a graph given as an edge list.

Implements the alternating large-star/small-star algorithm of Kiveris et al., "Connected Components
in MapReduce and Beyond" (SoCC 2014). The edge count never exceeds that of the input, and a path of
n edges converges in about log n iterations.
"""

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, bool_or, col, count, explode, greatest, least

from wardlake.operators import skew
from wardlake.session import materialize

# A node is a hub if its degree exceeds the per-task row limit or this multiple of the mean
# partition size.
_HUB_SHARES = 2


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``component``, identified by the component's minimum node.

    ``edge_list`` has two columns and is treated as undirected. The output omits isolated nodes and
    the minimum node of each component.
    """
    edges = _materialize_edges(
        edge_list.select(greatest(*edge_list.columns), least(*edge_list.columns))
    )
    num_partitions = int(
        edge_list.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    while (stats := _compute_graph_stats(edges)).unfinished:
        has_hub = stats.max_degree > min(
            skew.ROWS_PER_TASK, _HUB_SHARES * stats.arcs / num_partitions + 100
        )
        edges = _materialize_edges(_small_star(_large_star(edges, has_hub), has_hub))
    return edges.toDF("node", "component")


def _materialize_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops, deduplicate and materialize edges directed from larger to smaller node."""
    return materialize(
        edges.toDF("node", "neighbour").filter("node != neighbour").distinct()
    )


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.union(edges.select("neighbour", "node"))


def _compute_graph_stats(edges: DataFrame) -> Row:
    """Compute degree statistics and check for convergence.

    The algorithm has converged when every node with a smaller neighbour has degree one.
    """
    nodes = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(count("*").alias("degree"), F.min("neighbour").alias("least"))
    )
    not_converged = bool_or((col("least") < col("node")) & (col("degree") > 1))
    degree_aggs = F.max("degree").alias("max_degree"), F.sum("degree").alias("arcs")
    return nodes.agg(not_converged.alias("unfinished"), *degree_aggs).first()


def _add_min_neighbour(edges: DataFrame, has_hub: bool) -> DataFrame:
    """Add the minimum of each node and its neighbours as ``least``.

    A hub would skew a window partition, so graphs with hubs use an aggregation and a join instead.
    """
    min_node = F.min(least("node", "neighbour"))
    if has_hub:
        min_per_node = materialize(edges.groupBy("node").agg(min_node.alias("least")))
        return skew.lookup_join(edges, min_per_node, ["node"])
    return edges.withColumn("least", min_node.over(Window.partitionBy("node")))


def _large_star(edges: DataFrame, has_hub: bool) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    larger_neighbours = _add_min_neighbour(_symmetrize_edges(edges), has_hub).filter(
        "neighbour > node"
    )
    new_edges = larger_neighbours.select("neighbour", "least").toDF("node", "neighbour")
    return _materialize_edges(new_edges) if has_hub else new_edges


def _small_star(edges: DataFrame, has_hub: bool) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    return _add_min_neighbour(edges, has_hub).select(
        explode(array("node", "neighbour")), "least"
    )
