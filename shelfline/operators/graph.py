"""Graph algorithms that handle paths of any length in a logarithmic number of iterations."""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfline.operators.skew import HotKeys, find_hot_keys, salted_join
from shelfline.sources.scratch import materialize


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Label each `node` of a two-column edge list with `group_id`, its component's minimum node, and `group_size`.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): each node merges into the first node of its
    neighbourhood in a pseudo-random order, shrinking the graph by a constant factor per iteration. The first
    iteration orders by node ID, so star graphs centred on their minimum node collapse in one step.
    """
    edges = materialize(_symmetrize_edges(edge_list.toDF("node", "other")))
    contractions: list[tuple[DataFrame, HotKeys]] = []
    for iteration in count():
        if edges.isEmpty():
            break
        representatives = materialize(_select_representatives(edges, iteration))
        hot_keys = find_hot_keys(edges, ["node"])
        contractions.append((representatives, hot_keys))
        edges = materialize(_contract_edges(edges, representatives, hot_keys))

    # Propagate labels back through the contractions. The tables shrink with each iteration, so total work is linear.
    labels = edges.toDF("node", "label")
    for representatives, hot_keys in reversed(contractions):
        members = representatives.toDF("follower", "node")
        labels = salted_join(members, labels, ["node"], "left", hot_keys).select(
            F.col("follower").alias("node"), F.coalesce("label", "node").alias("label")
        )
    labels = materialize(labels)
    components = labels.groupBy("label").agg(
        F.min("node").alias("group_id"), F.count("*").alias("group_size")
    )
    return salted_join(labels, components, ["label"]).drop("label")


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    forward = F.struct("node", "other")
    backward = F.struct(F.col("other").alias("node"), F.col("node").alias("other"))
    return (
        edges.filter("node != other")
        .select(F.inline(F.array(forward, backward)))
        .distinct()
    )


def _select_representatives(edges: DataFrame, iteration: int) -> DataFrame:
    """Map each node to the lowest-ranked of itself and its neighbours, using this iteration's ordering."""

    def rank(node: Column) -> Column:
        return F.xxhash64(node, F.lit(iteration)) if iteration else node

    node = F.col("node")
    neighbour = F.col("neighbour")
    min_neighbours = edges.groupBy(node).agg(
        F.min_by("other", rank(F.col("other"))).alias("neighbour")
    )
    return min_neighbours.select(
        node,
        F.when(rank(neighbour) < rank(node), neighbour).otherwise(node).alias("leader"),
    )


def _contract_edges(
    edges: DataFrame, representatives: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    """Replace each edge's endpoints with their representatives. Edges are symmetric, so both joins share `hot_keys`."""
    for _ in range(2):
        edges = (
            salted_join(edges, representatives, ["node"], hot=hot_keys)
            .select("other", "leader")
            .toDF("node", "other")
        )
    return edges.filter("node != other").distinct()


def resolve_chain_ends(successors: DataFrame) -> DataFrame:
    """Resolve each `node` to its chain's terminal node, `end`, and the distance to it, `n_steps`.

    Both are null if the chain leads into a cycle. The input holds (node, successor) pairs, and every non-null
    successor must also appear as a node. Uses pointer jumping: each iteration doubles the lookahead distance.
    Once an iteration resolves no further chains, all remaining chains lead into cycles.
    """
    is_terminal = F.isnull("successor")
    chains = materialize(
        successors.toDF("node", "successor").select(
            "node",
            F.coalesce("successor", "node").alias("end"),
            (~is_terminal).cast("bigint").alias("n_steps"),
            is_terminal.alias("ended"),
        )
    )
    n_pending = chains.filter("not ended").count()
    prev_n_pending = None
    while n_pending not in (0, prev_n_pending):
        next_hops = chains.toDF("end", "further", "more_steps", "ends_there")
        extended_chains = salted_join(
            chains.filter("not ended"), next_hops, ["end"]
        ).select(
            "node", "further", F.col("n_steps") + F.col("more_steps"), "ends_there"
        )
        chains = materialize(chains.filter("ended").union(extended_chains))
        n_pending, prev_n_pending = chains.filter("not ended").count(), n_pending
    return chains.select(
        "node",
        *[
            F.when(F.col("ended"), F.col(name)).alias(name)
            for name in ("end", "n_steps")
        ]
    )
