"""Label each connected component of documents with its minimum id."""

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cairnwatch.llm.tasks import Batches, map_batches
from cairnwatch.operators.components import connected_components
from cairnwatch.operators.joins import salted_join
from cairnwatch.sources.workspace import stage

EDGE_SCHEMA = "doc_id long, other_id long"
EDGES_PER_TASK = 1_000_000


def find_min_reachable_ids(
    edges: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return each edge endpoint as ``doc_id``, with its minimum reachable id as ``other_id``.

    Each task first reduces a bounded partition of the edges to star graphs. If there is more than
    one partition, a distributed connected components pass then merges their results.
    """
    edges = stage(edges)
    n_partitions = max(1, ceil(edges.count() / links_per_task))
    star_edges = map_batches(
        edges.repartition(n_partitions), _reduce_partition, EDGE_SCHEMA
    )
    if n_partitions == 1:
        return stage(star_edges)
    components = stage(connected_components(star_edges.toDF("node", "neighbour")))
    min_ids = stage(
        components.groupBy("component").agg(F.min("node").alias("other_id"))
    )
    labelled = salted_join(components, min_ids, ["component"])
    return stage(labelled.select(F.col("node").alias("doc_id"), "other_id"))


def to_star_edges(src_ids: np.ndarray, dst_ids: np.ndarray) -> pa.Table:
    """Return an edge from each id to the minimum id in its component, preserving connectivity."""
    ids, endpoints = np.unique(np.stack((src_ids, dst_ids)), return_inverse=True)
    parent = np.arange(len(ids))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        endpoints = parent[endpoints]
    return pa.table({"doc_id": ids, "other_id": ids[parent]})


def _reduce_partition(batches: Batches) -> Batches:
    if batch_list := list(batches):
        edges = pa.Table.from_batches(batch_list)
        yield from to_star_edges(
            *(column.to_numpy() for column in edges.columns)
        ).to_batches()
