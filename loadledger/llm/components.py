"""Connected-component helpers for clustering near duplicates."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadledger.operators.graph import find_connected_components
from loadledger.operators.skew import lookup_join
from loadledger.workspace import materialize


def spanning_forest_edges(edges: np.ndarray) -> np.ndarray:
    """Reduce ``edges`` to at most one edge per node, preserving the connected components.

    Tasks apply this to their output to avoid emitting every pair in a dense cluster.
    """
    nodes, endpoints = np.unique(edges, return_inverse=True)
    endpoints = endpoints.reshape(-1, 2)
    parent = np.arange(len(nodes))
    while len(endpoints):
        np.minimum.at(parent, endpoints.max(axis=1), endpoints.min(axis=1))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        endpoints = parent[endpoints]
        endpoints = endpoints[endpoints[:, 0] != endpoints[:, 1]]
    return np.column_stack([nodes, nodes[parent]])[parent != np.arange(len(nodes))]


def min_value_by_component(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each node with ``reachable``, the minimum value in its connected component.

    ``nodes`` has two columns, the node id and its value, and ``edges`` has two node id columns.
    Isolated nodes are omitted.
    """
    node_col, value_col = nodes.columns
    components_df = find_connected_components(edges)
    members_df = components_df.union(
        components_df.select("root", "root").distinct()
    ).toDF(node_col, "root")
    min_df = (
        nodes.join(members_df, node_col)
        .groupBy("root")
        .agg(F.min(value_col).alias("reachable"))
    )
    return materialize(
        lookup_join(members_df, materialize(min_df), ["root"]).drop("root")
    )
