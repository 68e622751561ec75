"""Approximate nearest-neighbour search by cosine similarity, using one vantage-point tree per shard.

The index is a regular table that can be persisted and reused. Queries are partitioned into blocks, each
(shard, block) pair is searched in a task of bounded size, and the top-k results are merged. Nothing is broadcast.

Input tables have `vec_id` and `embedding`. A row is ignored if its id is null, or its vector is null, empty, zero or
has a null or non-finite component. For duplicate ids, the lexicographically smallest vector is kept. Vectors of
different dimensions are never neighbours.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfline.llm.checkpoints import checkpoint
from shelfline.llm.vp_tree import TreeSearch, build_tree
from shelfline.llm.workers import prepare_workers

SHARD_ROWS = 16_384
BLOCK_QUERIES = 16_384
# Gives over 90% recall on random vectors with 4 to 64 dimensions. Use `recall` to tune it.
RELAXATION = 2.5

_RESULT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


def _clean_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = F.forall("embedding", lambda component: F.abs(component) < math.inf)
    is_nonzero = F.exists("embedding", lambda component: component != 0)
    valid_df = vectors.filter(F.isnotnull("vec_id") & is_finite & is_nonzero)
    return valid_df.groupBy(F.col("vec_id").cast("bigint").alias("vec_id")).agg(
        F.min("embedding").alias("embedding")
    )


def _hash_partition_id(n_partitions: int) -> Column:
    return F.pmod(F.xxhash64("vec_id"), F.lit(n_partitions)).cast("int")


def _explode_partition_ids(n_partitions: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(n_partitions - 1)))


def _to_embedding_matrix(table: pa.Table) -> np.ndarray:
    return (
        table["embedding"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .astype(np.float64)
        .reshape(len(table), -1)
    )


def build_index(vectors: DataFrame, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """Return every valid vector with its `shard`, `dimension`, position in the shard's tree (`place`) and `radius`.

    Rows are hash-partitioned into shards by id, so duplicate vectors do not cause skew.
    """

    def build_shard_tree(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("vec_id")
        order, radii = build_tree(_to_embedding_matrix(shard))
        return (
            shard.take(order)
            .append_column("place", [np.arange(len(order))])
            .append_column("radius", [radii])
        )

    prepare_workers(vectors.sparkSession)
    n_shards = max(1, math.ceil(vectors.count() / shard_rows))
    sharded_df = _clean_vectors(vectors).withColumns(
        {"shard": _hash_partition_id(n_shards), "dimension": F.size("embedding")}
    )
    schema = f"{sharded_df.schema.toDDL()}, place bigint, radius double"
    return sharded_df.groupBy("shard", "dimension").applyInArrow(
        build_shard_tree, schema
    )


def search(
    index: DataFrame,
    queries: DataFrame,
    k: int,
    relaxation: float = RELAXATION,
    block_queries: int = BLOCK_QUERIES,
) -> DataFrame:
    """Return up to `k` nearest neighbours per query as `query_id`, one-based `rank`, `vec_id` and cosine `score`.

    Ties are broken by the smaller id, and self-matches are excluded. With a `relaxation` of 1 the search is exact.
    Larger values prune more, and the k-th result is at most `relaxation` times as far as the true k-th neighbour.
    """
    if relaxation < 1 or k < 1:
        raise ValueError("relaxation and k must be at least 1")

    def search_shard(shard: pa.Table, block: pa.Table) -> pa.Table:
        if not len(shard) or not len(block):
            return _RESULT_SCHEMA.empty_table()
        shard = shard.sort_by("place")
        query_ids = block["vec_id"].to_numpy()
        ids = shard["vec_id"].to_numpy()
        radii = shard["radius"].to_numpy()
        tree = TreeSearch(
            ids,
            _to_embedding_matrix(shard),
            radii,
            query_ids,
            _to_embedding_matrix(block),
            k,
        )
        tree.run(relaxation)
        hits = np.nonzero(np.isfinite(tree.best_scores))
        return pa.table(
            [query_ids[hits[0]], tree.best_ids[hits], tree.best_scores[hits]],
            schema=_RESULT_SCHEMA,
        )

    prepare_workers(index.sparkSession)
    n_shards = (index.agg(F.max("shard")).first()[0] or 0) + 1
    n_blocks = max(1, math.ceil(queries.count() / block_queries))
    blocks = _clean_vectors(queries).withColumns(
        {"block": _hash_partition_id(n_blocks), "dimension": F.size("embedding")}
    )
    cogroup_keys = ("shard", "block", "dimension")
    candidates = (
        index.withColumn("block", _explode_partition_ids(n_blocks))
        .groupBy(*cogroup_keys)
        .cogroup(
            blocks.withColumn("shard", _explode_partition_ids(n_shards)).groupBy(
                *cogroup_keys
            )
        )
        .applyInArrow(search_shard, "query_id bigint, vec_id bigint, score double")
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int, relaxation: float = RELAXATION
) -> DataFrame:
    """Build a temporary index over `vectors` and run `search` on it."""
    return search(checkpoint(build_index(vectors)), queries, k, relaxation)


def recall(approximate: DataFrame, exact: DataFrame) -> float:
    """Return the fraction of exact neighbours retrieved, or 1 if there are none. Use it to tune `relaxation`."""
    join_keys = ["query_id", "vec_id"]
    hits = exact.select(join_keys).join(
        approximate.select(*join_keys, F.lit(1).alias("hit")), join_keys, "left"
    )
    return hits.agg(F.coalesce(F.avg(F.coalesce("hit", F.lit(0))), F.lit(1.0))).first()[
        0
    ]
