"""Find edges that neighbour-only comparison can miss in dense regions of an LSH forest.

Regions whose documents already form a single group are skipped. In the others, documents outside
the largest group are compared exactly against all the rest, in tiles of bounded size. Each tile
emits one edge per merged group rather than all matching pairs.
"""

from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cairnwatch.llm.linked_groups import EDGE_SCHEMA, to_star_edges
from cairnwatch.llm.shingles import are_similar, intersection_sizes, build_shingle_sets
from cairnwatch.llm.tasks import list_array, map_groups, lengths_to_offsets, with_fields
from cairnwatch.operators.joins import salted_join
from cairnwatch.sources.workspace import stage

# Target block size. Each document adds a fixed overhead to account for its comparison cost.
BLOCK_BYTES = 2**21
DOCUMENT_OVERHEAD_BYTES = 2**11


def find_cross_group_edges(
    doc_regions: DataFrame,
    groups: DataFrame,
    texts: DataFrame,
    width: int,
    threshold: Fraction,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return edges connecting the ``groups`` of all similar documents that share a region."""
    members = doc_regions.join(groups, "doc_id", "left")
    members = members.select(
        "region", "doc_id", F.coalesce("other_id", "doc_id").alias("group")
    )
    unresolved = stage(_find_unresolved_members(stage(members)).join(texts, "doc_id"))
    candidates = _find_cross_group_candidates(
        unresolved.drop("leader").dropDuplicates(["doc_id"]), width, threshold
    )
    tiles = _assign_tiles(stage(unresolved.join(candidates, "doc_id")), block_bytes)
    compare = partial(_compare_tile, width=width, threshold=threshold)
    return map_groups(tiles, ["leader", "row", "column"], compare, EDGE_SCHEMA)


def _find_unresolved_members(members: DataFrame) -> DataFrame:
    """Return members of multi-group regions, keyed by the region's largest group (``leader``).

    A near-duplicate cluster creates a dense region in every tree. Keying by leader deduplicates
    its members across trees.
    """
    group_sizes = members.groupBy("region", "group").count().groupBy("region")
    leader = F.min_by("group", F.struct(-F.col("count"), "group"))
    regions = group_sizes.agg(leader.alias("leader"), F.count("*").alias("groups"))
    multi_group_regions = stage(
        regions.filter(F.col("groups") > 1).select("region", "leader")
    )
    return (
        salted_join(members, multi_group_regions, ["region"]).drop("region").distinct()
    )


def _find_cross_group_candidates(
    docs: DataFrame, width: int, threshold: Fraction
) -> DataFrame:
    """Return ids of documents sharing enough shingles with other groups to reach ``threshold``.

    Only these documents can match outside their group. This linear-cost filter prunes documents
    that fall in a dense region only because they share a passage.
    """

    def shingle_batch(texts: pa.Array) -> list[pa.Array]:
        sets = build_shingle_sets(texts, width)
        return [
            list_array(np.concatenate(sets), lengths_to_offsets([len(s) for s in sets]))
        ]

    shingled_docs = with_fields(
        docs, shingle_batch, F.col("text"), "shingles array<long>"
    )
    shingles = stage(shingled_docs.drop("text")).select(
        "doc_id",
        "group",
        F.size("shingles").alias("size"),
        F.explode("shingles").alias("shingle"),
    )
    flagged = shingles.groupBy("shingle").agg(
        (F.min("group") < F.max("group")).alias("spread")
    )
    shared = salted_join(
        shingles, stage(flagged.filter("spread").drop("spread")), ["shingle"]
    )
    scaled_min_overlap = F.col("size").cast("long") * threshold.numerator
    meets_threshold = F.col("count") * threshold.denominator >= scaled_min_overlap
    return (
        shared.groupBy("doc_id", "size")
        .count()
        .filter(meets_threshold)
        .select("doc_id")
    )


def _assign_tiles(docs: DataFrame, block_bytes: int) -> DataFrame:
    """Replicate each document to every tile (``row``, ``column``) that it belongs to.

    For each leader, documents outside its group are hashed into the first (``outer``) blocks and
    its own members into the remaining (``inner``) blocks. A tile compares an outer block, its row,
    against the same or a later block.
    """
    is_outer = F.col("group") != F.col("leader")
    weight = (F.octet_length("text") + DOCUMENT_OVERHEAD_BYTES) / block_bytes
    block_counts = docs.groupBy("leader").agg(
        F.ceil(F.sum(F.when(is_outer, weight))).alias("outer"),
        F.ceil(F.sum(F.when(is_outer, 0).otherwise(weight))).alias("inner"),
    )
    n_outer = F.col("outer")
    n_inner = F.col("inner")
    block = F.col("block")
    bucket = F.pmod(F.xxhash64("doc_id"), F.when(is_outer, n_outer).otherwise(n_inner))
    blocks = salted_join(docs, stage(block_counts.filter(n_outer > 0)), ["leader"])
    blocks = blocks.withColumn("block", bucket + F.when(is_outer, 0).otherwise(n_outer))

    def to_tile(peer_block: Column) -> Column:
        row = F.least(block, peer_block)
        column = F.greatest(block, peer_block)
        return F.struct(row.alias("row"), column.alias("column"))

    peers = F.sequence(
        F.lit(0), F.when(is_outer, n_outer + n_inner).otherwise(n_outer) - 1
    )
    return blocks.select(
        "leader", "block", "group", "text", F.inline(F.transform(peers, to_tile))
    )


def _compare_tile(tile: pa.Table, width: int, threshold: Fraction) -> pa.Table:
    groups = tile["group"].to_numpy()
    rows = np.flatnonzero(pc.equal(tile["block"], tile["row"]))
    columns = np.flatnonzero(pc.equal(tile["block"], tile["column"]))
    if not len(rows) or not len(columns):
        return to_star_edges(groups[:0], groups[:0])
    sets = build_shingle_sets(tile["text"].combine_chunks(), width)
    sizes = np.array([len(s) for s in sets])
    overlaps = intersection_sizes(
        [sets[row] for row in rows], [sets[column] for column in columns]
    )
    left, right = np.nonzero(
        are_similar(overlaps, sizes[rows, None] + sizes[columns], threshold)
    )
    star_edges = to_star_edges(groups[rows[left]], groups[columns[right]])
    return star_edges.filter(pc.not_equal(star_edges["doc_id"], star_edges["other_id"]))
