"""Connected components by alternating star contraction.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). The iteration count
is logarithmic in the path length, and no step collects a node's neighbours into a single row.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
)

from tickloom.workspace import cut_lineage


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each `node` of a two-column edge list to `root`, the smallest node in its component.

    Root nodes have no row of their own.
    """
    src, dst = edge_list.columns
    edges = edge_list.select(
        greatest(src, dst).alias("node"), least(src, dst).alias("root")
    )
    while True:
        edges = cut_lineage(edges.filter(col("node") != col("root")).distinct())
        if _is_star_forest(edges):
            return edges
        edges = _small_star(_large_star(edges))


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    min_neighbours = _min_neighbours(edges).withColumnRenamed("node", "root")
    joined = edges.join(min_neighbours, "root", "left")
    return joined.select("node", coalesce("least", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    min_neighbours = _min_neighbours(edges)
    rewired_edges = edges.join(min_neighbours, "node").select("root", "least")
    return min_neighbours.union(rewired_edges).toDF("node", "root")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an edge to a smaller node appears in no other edge."""
    endpoints = edges.select(posexplode(array("node", "root")).alias("side", "name"))
    nodes = endpoints.groupBy("name").agg(
        ((F.min("side") == 0) & (count("*") > 1)).alias("tangled")
    )
    return nodes.filter("tangled").isEmpty()
