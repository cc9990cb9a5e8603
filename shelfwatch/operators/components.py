"""Connected components by alternating large-star and small-star steps.

Based on Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The edge count
never grows, the iteration count is logarithmic in practice, and no task collects an adjacency list.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.operators.skew import skew_join
from shelfwatch.sources.storage import materialize_to_parquet


def _smallest_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("smallest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    smallest = _smallest_neighbours(edges).withColumnRenamed("high", "low")
    joined = skew_join(edges, smallest, ["low"], "left")
    return joined.select("high", F.coalesce("smallest", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined = skew_join(edges, _smallest_neighbours(edges), ["high"])
    high = F.when(F.col("low") == F.col("smallest"), F.col("high")).otherwise(
        F.col("low")
    )
    return joined.select(high.alias("high"), F.col("smallest").alias("low")).distinct()


def _is_forest_of_stars(edges: DataFrame) -> bool:
    """Check for convergence: every node with an edge to a smaller node has degree 1."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("points_down", "node")
    )
    is_unconverged = (F.max("points_down") == 1) & (F.count("*") > 1)
    return (
        endpoints.groupBy("node")
        .agg(is_unconverged.alias("tangled"))
        .filter("tangled")
        .isEmpty()
    )


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Label each `node` in a two-column edge list with the smallest node of its `component`.

    The smallest node of each component has no row of its own.
    """
    oriented_edges = edge_list.select(
        F.greatest(*edge_list.columns).alias("high"),
        F.least(*edge_list.columns).alias("low"),
    )
    edges = materialize_to_parquet(
        oriented_edges.filter(F.col("high") != F.col("low")).distinct(), "edges"
    )
    while not _is_forest_of_stars(edges):
        edges = materialize_to_parquet(_small_star(_large_star(edges)), "edges")
    return edges.toDF("node", "component")
