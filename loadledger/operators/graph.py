"""Connected components using joins and aggregations.

Implements the alternating algorithm of Kiveris et al., "Connected Components in MapReduce and
Beyond" (2014). The number of iterations grows logarithmically with path length, and a node's
neighbours are never collected into a list.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, greatest, least, when

from loadledger.operators.skew import lookup_join
from loadledger.workspace import RollingCheckpoint


def find_connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its connected component.

    ``edge_list`` holds undirected edges in two columns. Roots and isolated nodes are omitted.
    """
    src, dst = edge_list.columns
    checkpoint = RollingCheckpoint()
    edges = checkpoint.replace(
        edge_list.filter(col(src) != col(dst))
        .select(greatest(src, dst).alias("high"), least(src, dst).alias("low"))
        .distinct()
    )
    while not _is_star_forest(edges):
        edges = checkpoint.replace(_small_star(_large_star(edges)).distinct())
    return edges.toDF("node", "root")


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's ``low`` endpoint with that node's minimum lower neighbour, if any."""
    min_neighbours = _find_min_neighbours(edges).withColumnRenamed("high", "low")
    new_low = coalesce("least", "low").alias("low")
    return lookup_join(edges, min_neighbours, ["low"], "left").select("high", new_low)


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its lower neighbours to its minimum neighbour."""
    new_high = when(col("low") == col("least"), col("high")).otherwise(col("low"))
    return lookup_join(edges, _find_min_neighbours(edges), ["high"]).select(
        new_high.alias("high"), col("least").alias("low")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a lower neighbour has degree 1."""
    endpoints = edges.unpivot([], ["high", "low"], "end", "node")
    return (
        endpoints.groupBy("node")
        .agg(
            bool_or(col("end") == "high").alias("points_down"),
            count("*").alias("degree"),
        )
        .filter(col("points_down") & (col("degree") > 1))
        .isEmpty()
    )
