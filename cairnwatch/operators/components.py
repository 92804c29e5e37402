"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020).

Each iteration rehashes the nodes and maps each one to the lowest-hash node among itself and its
neighbours. The graph shrinks by a constant factor each time, so even a long chain takes O(log n)
iterations, each cheaper than the last.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cairnwatch.sources.workspace import stage


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return each ``node`` and its ``component``, given undirected (``node``, ``neighbour``) edges.

    A component's ID is one of its node IDs. Both sides of every join are shuffled, which adaptive
    query execution (AQE) requires in order to split the skewed partitions of a giant component.
    """
    node = F.col("node")
    neighbour = F.col("neighbour")
    bidirectional_edges = F.array(
        F.struct(node, neighbour),
        F.struct(neighbour.alias("node"), node.alias("neighbour")),
    )
    graph_df = stage(edges_df.select(F.inline(bidirectional_edges)))
    mappings = []
    while not mappings or not graph_df.isEmpty():
        mappings.append(stage(_select_min_neighbours(graph_df, seed=len(mappings))))
        graph_df = _relabel_nodes(
            _relabel_nodes(graph_df, "node", mappings[-1]), "neighbour", mappings[-1]
        )
        graph_df = stage(graph_df.filter(node != neighbour).distinct())

    # Compose the mappings in reverse order to keep the early joins small.
    components_df = mappings.pop()
    while mappings:
        components_df = _relabel_nodes(mappings.pop(), "component", components_df)
    return components_df


def _select_min_neighbours(graph_df: DataFrame, seed: int) -> DataFrame:
    node_hash, neighbour_hash = (
        F.xxhash64(F.lit(seed), endpoint) for endpoint in ("node", "neighbour")
    )
    candidate = F.when(neighbour_hash < node_hash, F.col("neighbour")).otherwise(
        F.col("node")
    )
    return graph_df.groupBy("node").agg(
        F.min_by(candidate, F.least(neighbour_hash, node_hash)).alias("component")
    )


def _relabel_nodes(df: DataFrame, node_col: str, mapping_df: DataFrame) -> DataFrame:
    """Replace each node in ``node_col`` with its component, leaving unmapped nodes unchanged."""
    lookup_df = mapping_df.select(
        F.col("node").alias(node_col), F.col("component").alias("_into")
    )
    joined_df = df.join(lookup_df, node_col, "left")
    return joined_df.withColumn(node_col, F.coalesce("_into", node_col)).select(
        df.columns
    )
