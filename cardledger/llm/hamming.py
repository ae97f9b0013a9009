"""Link 64-bit fingerprints within a small Hamming distance using sharded BK-trees.

Probing every tree with every fingerprint would take quadratic time. By the pigeonhole principle, if the bits
are split into `radius + 1` disjoint masks, two fingerprints within the radius are equal under at least one
mask. Starting with the whole table as one bucket, each oversized bucket is therefore split into one bucket
per mask and masked value until none is oversized. No matching pair is lost, and large clusters of
near-duplicates are split like any other bucket.

Buckets are hash-partitioned into cells, and each cell is sharded into trees of bounded size. A tree is probed
only by fingerprints from the same cell.
"""

import math
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardledger.llm.bktree import FINGERPRINT_BITS, build_tree, search_tree
from cardledger.llm.tasks import map_partitions
from cardledger.operators.joins import skew_lookup_join
from cardledger.operators.sizes import can_broadcast
from cardledger.sinks.scratch import materialize

MAX_RADIUS = 7
MAX_BUCKET_SIZE = 4_096
MAX_TREE_SIZE = 1_024
MEAN_CELL_SIZE = 256


def link_near_fingerprints(fingerprints: DataFrame, radius: int) -> DataFrame:
    """Return edges (`a`, `b`) with the same connected components as the graph of all pairs within `radius`.

    The pairs found by each search are reduced to one edge per fingerprint, so a dense cluster does not
    produce a quadratic number of edges.

    Args:
        fingerprints: a materialized table with a distinct, non-null `fingerprint` column.
        radius: the maximum Hamming distance of a matching pair, up to `MAX_RADIUS`.
    """
    if not 0 <= radius <= MAX_RADIUS:
        raise ValueError(f"the radius must lie between 0 and {MAX_RADIUS}")
    trees = _build_sharded_trees(_assign_buckets(fingerprints, radius))
    probes = trees.select(
        "cell", F.col("shard").alias("own_shard"), F.col("nodes").alias("probes")
    )
    # If the trees are too large to broadcast, a sort-merge join sends each one only to the task that probes it.
    hinted_trees = F.broadcast(trees) if can_broadcast(trees) else trees.hint("merge")
    searches = probes.join(hinted_trees, "cell").filter(
        F.col("shard") <= F.col("own_shard")
    )
    search = partial(_search_trees, radius=radius)
    return map_partitions(
        searches.select("nodes", "parents", "probes"), search, "a bigint, b bigint"
    )


def _assign_buckets(fingerprints: DataFrame, radius: int) -> DataFrame:
    """Assign each fingerprint to one or more size-bounded buckets so that every pair within `radius` shares one."""
    entries = fingerprints.select(
        F.lit(0).cast("bigint").alias("bucket"), "fingerprint"
    )
    finalized = []
    varying_bits = (
        F.bit_or("fingerprint").bitwiseXOR(F.bit_and("fingerprint")).alias("varying")
    )
    while True:
        entries = materialize(entries, "buckets")
        bucket_stats = entries.groupBy("bucket").agg(
            F.count("*").alias("size"), varying_bits
        )
        oversized = bucket_stats.filter(
            (F.col("size") > MAX_BUCKET_SIZE) & (F.bit_count("varying") > radius)
        )
        masks = _split_bits_round_robin(F.col("varying"), radius + 1)
        oversized = materialize(
            oversized.select("bucket", masks.alias("masks")), "crowded"
        )
        if oversized.isEmpty():
            return reduce(DataFrame.unionByName, finalized, entries)
        with_masks = skew_lookup_join(
            entries, oversized, ["bucket"], row_id="fingerprint"
        )
        finalized.append(with_masks.filter(F.col("masks").isNull()).drop("masks"))
        sub_bucket = F.xxhash64(
            "bucket", "mask", F.col("fingerprint").bitwiseAND(F.col("mask"))
        )
        entries = with_masks.withColumn("mask", F.explode("masks")).select(
            sub_bucket.alias("bucket"), "fingerprint"
        )


def _split_bits_round_robin(bits: Column, num_masks: int) -> Column:
    """Distribute the set bits round-robin across `num_masks` bit masks."""
    positions = F.filter(
        F.sequence(F.lit(0), F.lit(FINGERPRINT_BITS - 1)),
        lambda pos: F.getbit(bits, pos) == 1,
    )
    zero, one = (F.lit(value).cast("bigint") for value in (0, 1))

    def build_mask(mask_index: Column) -> Column:
        mask_positions = F.filter(positions, lambda _, i: i % num_masks == mask_index)
        return F.aggregate(
            mask_positions,
            zero,
            lambda acc, pos: acc.bitwiseOR(F.call_function("shiftleft", one, pos)),
        )

    return F.transform(F.sequence(F.lit(0), F.lit(num_masks - 1)), build_mask)


def _build_sharded_trees(entries: DataFrame) -> DataFrame:
    cell = F.pmod("bucket", F.lit(max(math.ceil(entries.count() / MEAN_CELL_SIZE), 1)))
    cells = entries.groupBy(cell.alias("cell")).agg(
        F.sort_array(F.collect_set("fingerprint"))
    )
    trees = map_partitions(
        cells,
        _build_cell_trees,
        "cell bigint, shard int, nodes array<bigint>, parents array<int>",
    )
    return materialize(trees, "trees")


def _build_cell_trees(cells: Iterator[tuple]) -> Iterator[tuple]:
    for cell, fingerprints in cells:
        shards = np.array_split(
            np.array(fingerprints, np.int64),
            math.ceil(len(fingerprints) / MAX_TREE_SIZE),
        )
        for shard, nodes in enumerate(shards):
            yield cell, shard, nodes, build_tree(nodes)


def _search_trees(searches: Iterator[tuple], radius: int) -> Iterator[tuple]:
    for arrays in searches:
        pairs = search_tree(*(np.array(values, np.int64) for values in arrays), radius)
        yield from _to_star_edges(pairs)


def _to_star_edges(pairs: np.ndarray) -> Iterator[tuple[int, int]]:
    """Reduce pairs to star edges that link each fingerprint to the minimum of its connected component."""
    nodes, edges = np.unique(pairs.ravel(), return_inverse=True)
    edges = edges.reshape(pairs.shape)
    roots = np.arange(len(nodes))
    while (roots[edges[0]] != roots[edges[1]]).any():
        edge_roots = roots[edges]
        np.minimum.at(roots, edge_roots.max(axis=0), edge_roots.min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    is_non_root = nodes != nodes[roots]
    return zip(nodes[roots][is_non_root].tolist(), nodes[is_non_root].tolist())
