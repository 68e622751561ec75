"""Find the connected components of a graph with 64-bit node ids, using union-find within groups of bounded size.

Each iteration partitions the edges into groups by node and contracts every local component to one root. Roots that
share a node are linked in the next iteration. This converges at least as fast as merging each node into its first
neighbour, so the iteration count is logarithmic, and much lower for the dense clusters formed by near-duplicates.
"""

import math
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.llm.checkpoints import checkpoint
from shelfline.llm.hashing import mix64
from shelfline.llm.workers import prepare_workers
from shelfline.operators.skew import find_hot_keys, salted_join

EDGES_PER_GROUP = 500_000


def merge_components(
    labels: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Merge components along the given edges. `labels` maps each index to the smallest index in its component."""
    while len(left):
        left, right = labels[left], labels[right]
        roots_differ = left != right
        left = left[roots_differ]
        right = right[roots_differ]
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(labels, parent_labels := labels[labels]):
            labels = parent_labels
    return labels


def label_components(
    pairs_df: DataFrame, group_edges: int = EDGES_PER_GROUP
) -> DataFrame:
    """Return a `label` for each `node` in a two-column edge list: the representative node of its component."""
    prepare_workers(pairs_df.sparkSession)
    edges_df = pairs_df.toDF("node", "other")
    parent_dfs = []
    for iteration in count():
        edges_df = checkpoint(edges_df)
        n_groups = math.ceil(edges_df.count() / group_edges)
        roots_df = checkpoint(
            _label_local_components(edges_df, max(n_groups, 1), iteration)
        )
        if n_groups <= 1:
            break
        parent_df = checkpoint(
            roots_df.groupBy("node").agg(F.min("label").alias("leader"))
        )
        parent_dfs.append(parent_df)
        edges_df = (
            roots_df.join(parent_df, "node")
            .filter("label != leader")
            .select("label", "leader")
            .distinct()
        )
        edges_df = edges_df.toDF("node", "other")

    labels_df = roots_df
    for parent_df in reversed(parent_dfs):
        joined_df = salted_join(
            parent_df.toDF("follower", "node"), labels_df, ["node"], "left"
        )
        labels_df = checkpoint(
            joined_df.select("follower", F.coalesce("label", "node")).toDF(
                "node", "label"
            )
        )
    return labels_df


def _label_local_components(edges_df: DataFrame, n_groups: int, seed: int) -> DataFrame:
    """Return a `label` per group and `node`: the node with the lowest seeded hash in its local component."""

    def label_group(group: pa.Table) -> pa.Table:
        endpoints = np.concatenate(
            [group["node"].to_numpy(), group["other"].to_numpy()]
        )
        hashes = mix64(endpoints.view(np.uint64) + np.uint64(seed))
        _, first_indices, indices = np.unique(
            hashes, return_index=True, return_inverse=True
        )
        nodes = endpoints[first_indices]
        return pa.table(
            {
                "node": nodes,
                "label": nodes[
                    merge_components(np.arange(len(nodes)), *np.split(indices, 2))
                ],
            }
        )

    bidirectional_df = edges_df.union(edges_df.select("other", "node"))
    # Salt high-degree nodes to spread their edges across all groups, since they would not fit in one.
    if n_groups > 1 and (
        hot_keys := find_hot_keys(bidirectional_df, ["node"], n_groups)
    ):
        partition_hash = F.xxhash64(
            "node", F.when(hot_keys.matches(), F.col("other")), F.lit(seed)
        )
    else:
        partition_hash = F.xxhash64("node", F.lit(seed))
    partitioned_df = bidirectional_df.withColumn(
        "group", F.pmod(partition_hash, F.lit(n_groups))
    )
    return partitioned_df.groupBy("group").applyInArrow(
        label_group, "node bigint, label bigint"
    )
