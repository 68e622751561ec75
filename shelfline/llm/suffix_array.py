"""Generalized suffix array over sequences of 64-bit symbols, with the longest previous factor (LPF) of each suffix.

Uses prefix doubling (Manber and Myers, 1993): a suffix's key is doubled by appending the key that starts where it
ends. Every few doublings, the distinct keys are globally sorted and numbered to keep them short. Only suffixes that
are still tied are sorted again (Dementiev et al., 2008), so one long repeat does not force re-sorting all the others.

A suffix's rank is the array of its numbers from each sort round, zero-padded once it is resolved. Identical suffixes
share a key throughout, so a sequence with a million duplicates is sorted only once.
"""

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfline.llm.checkpoints import checkpoint
from shelfline.llm.workers import prepare_workers
from shelfline.operators.skew import HotKeys, find_hot_keys_from_counts, salted_join
from shelfline.sources.parquet import create_report_df

DOUBLINGS_PER_SORT = 3
CHUNK_ENTRIES = 100_000

_POSITION_COLUMNS = ("sequence", "position")
_CHUNKS_PER_MERGE = 256
# `monotonically_increasing_id` stores the row number in this many low bits, and the partition id above them.
_ROW_NUMBER_BITS = 33


@dataclass(frozen=True)
class SuffixArray:
    """Distributed suffix array. `suffixes` is the input plus a `rank` column that sorts in suffix order.

    `entries` has one row per distinct suffix: its `rank`, its zero-based `index`, the position of its `first`
    occurrence, and `shared`, the length of its longest common prefix (LCP) with the previous entry. `hot_ranks` holds
    the ranks of suffixes that are too frequent for a single task.
    """

    suffixes: DataFrame
    entries: DataFrame
    n_entries: int
    hot_ranks: HotKeys


def _position_struct() -> Column:
    return F.struct(*_POSITION_COLUMNS)


def build(
    symbols: DataFrame, doublings_per_sort: int = DOUBLINGS_PER_SORT
) -> SuffixArray:
    """Build a suffix array from a DataFrame with one row per `sequence`, `position` and `symbol`.

    `length` is the number of symbols from a row to the end of its sequence. Other columns are passed through. Each
    sort round also counts the rows per key, so that hot keys can be salted when joining their numbers back.
    """
    initial_columns = {
        "key": F.array("symbol"),
        "rank": F.array().cast("array<bigint>"),
        "is_tied": F.lit(True),
    }
    active = symbols.withColumns(initial_columns).drop("symbol")
    resolved = []
    rounds = []
    while not rounds or rounds[-1].filter("is_tied").count():
        span = 1 << (doublings_per_sort * len(rounds))
        keyed = checkpoint(_double_prefixes(active, span, doublings_per_sort))
        rounds.append(
            checkpoint(_rank_keys(keyed.filter("is_tied"), span << doublings_per_sort))
        )
        resolved.append(keyed.filter("not has_ties"))
        # Retain a resolved suffix while tied suffixes in the same sequence still need its rank to build their keys.
        retained = keyed.filter("has_ties and not is_tied").withColumn(
            "number", F.lit(0)
        )
        tied = keyed.filter("is_tied").drop("is_tied")
        hot_keys = find_hot_keys_from_counts(rounds[-1], ["key"])
        numbered = salted_join(
            tied,
            rounds[-1].drop("count"),
            ["key"],
            hot=hot_keys,
            spread_by=_POSITION_COLUMNS,
        ).unionByName(retained)
        rank = F.array_append("rank", F.col("number"))
        active = numbered.withColumns({"rank": rank, "key": rank}).drop("number")

    padding = F.array_repeat(F.lit(0).cast("bigint"), len(rounds) - F.size("rank"))
    suffixes = reduce(DataFrame.unionByName, resolved, active).drop(
        "key", "is_tied", "has_ties"
    )
    suffixes = suffixes.withColumn("rank", F.concat("rank", padding))
    distinct = suffixes.groupBy("rank").agg(
        F.min(_position_struct()).alias("first"), F.count("*").alias("count")
    )
    ordered = checkpoint(
        distinct.orderBy("rank").withColumn("number", F.monotonically_increasing_id())
    )
    entries, n_entries = _index(ordered)
    entries = _add_lcp_lengths(entries, rounds, doublings_per_sort)
    return SuffixArray(
        suffixes, entries, n_entries, find_hot_keys_from_counts(ordered, ["rank"])
    )


def _double_prefixes(suffixes: DataFrame, span: int, n_doublings: int) -> DataFrame:
    """Double the keys of tied suffixes `n_doublings` times. Each input key covers `span` symbols."""
    window = Window.partitionBy("sequence").orderBy("position")
    for doubling in range(n_doublings):
        next_key = F.coalesce(F.lead("key", span << doubling).over(window), F.array())
        suffixes = suffixes.withColumn("key", F.concat("key", next_key))
    has_ties = F.bool_or("is_tied").over(
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    return suffixes.withColumns(
        {"key": F.when(F.col("is_tied"), F.col("key")), "has_ties": has_ties}
    )


def _rank_keys(keyed: DataFrame, span: int) -> DataFrame:
    """Return each distinct `key` with its `count`, an order-preserving `number` and whether doubling may split it."""
    is_tied = (F.count("*") > 1) & (F.max("length") > span)
    ordered = (
        keyed.groupBy("key")
        .agg(is_tied.alias("is_tied"), F.count("*").alias("count"))
        .orderBy("key")
    )
    return ordered.withColumn("number", F.monotonically_increasing_id())


def _index(entries: DataFrame) -> tuple[DataFrame, int]:
    """Convert the increasing `number` of sorted entries to a contiguous `index`. Also return the entry count."""
    numbered = entries.withColumn("partition", F.shiftright("number", _ROW_NUMBER_BITS))
    offsets, n_entries = [], 0
    for partition, size in sorted(numbered.groupBy("partition").count().collect()):
        offsets.append((partition, n_entries - (partition << _ROW_NUMBER_BITS)))
        n_entries += size
    offsets_df = F.broadcast(
        create_report_df(
            entries.sparkSession, offsets, "partition bigint, shift bigint"
        )
    )
    return (
        numbered.join(offsets_df, "partition").selectExpr(
            "rank", "number + shift as index", "first"
        ),
        n_entries,
    )


def _add_lcp_lengths(
    entries: DataFrame, rounds: list[DataFrame], doublings_per_sort: int
) -> DataFrame:
    """Add the LCP length as `shared`. The keys of the round where two ranks diverge give their count of common ranks.

    The first mismatching ranks in those keys diverge in an earlier round, and so on down to individual symbols.
    """
    previous = entries.selectExpr("index + 1 as index", "rank as other_key")
    adjacent_pairs = entries.join(previous, "index", "left").withColumns(
        {"key": F.col("rank"), "shared": F.lit(0)}
    )
    comparisons = [_compare_keys(adjacent_pairs, n_sorts=len(rounds), span=0)]
    for level in reversed(range(len(rounds))):
        comparisons[-1] = checkpoint(comparisons[-1])
        keys = rounds[level].select("number", "key")
        pairs = reduce(DataFrame.unionByName, comparisons).filter(
            F.col("level") == level
        )
        pairs = pairs.join(keys, "number").join(
            keys.toDF("other_number", "other_key"), "other_number"
        )
        comparisons.append(
            _compare_keys(pairs, n_sorts=level, span=1 << (doublings_per_sort * level))
        )
    return (
        reduce(DataFrame.unionByName, comparisons)
        .filter(F.isnull("level"))
        .select("rank", "index", "first", "shared")
    )


def _compare_keys(pairs: DataFrame, n_sorts: int, span: int) -> DataFrame:
    """Find the first mismatch of two keys. Keys list symbols or ranks of `n_sorts` numbers, each `span` symbols long.

    `level` is the sort round of the mismatch. It is null once the LCP is final: a key ends or the symbols differ.
    """
    mismatches = F.zip_with(
        "key", "other_key", lambda left, right: ~left.eqNullSafe(right)
    )
    compared = pairs.withColumn(
        "at", F.coalesce(F.array_position(mismatches, True) - 1, F.lit(0)).cast("int")
    )
    number = F.get("key", "at")
    other_number = F.get("other_key", "at")
    rank_width = max(n_sorts, 1)
    return compared.select(
        "rank",
        "index",
        "first",
        (F.col("shared") + F.expr(f"at div {rank_width}") * span).alias("shared"),
        F.when(
            (number != other_number) & (n_sorts > 0), F.col("at") % rank_width
        ).alias("level"),
        number.alias("number"),
        other_number.alias("other_number"),
    )


def find_previous_occurrences(
    suffix_array: SuffixArray, chunk_entries: int = CHUNK_ENTRIES
) -> DataFrame:
    """Return the rows whose suffix has a prefix that also occurs earlier, with the longest such length as `n_copied`.

    Entries with a common prefix form an LCP interval of the array. A suffix's longest previous factor is the depth
    of the deepest interval in which it is not the first occurrence. Each chunk resolves the intervals it contains.
    For intervals that reach a chunk boundary, only the first occurrence is passed on to a larger chunk.
    """
    prepare_workers(suffix_array.entries.sparkSession)
    schema = StructType(
        [
            *suffix_array.entries.schema,
            *StructType.fromDDL("depth bigint, is_open boolean"),
        ]
    )
    entries = suffix_array.entries
    chunk_size = chunk_entries
    partial_scans = []
    while True:
        chunks = entries.withColumn("chunk", F.expr(f"index div {chunk_size}")).groupBy(
            "chunk"
        )
        scanned = chunks.applyInArrow(_scan_intervals, schema)
        if chunk_size >= suffix_array.n_entries:
            break
        scanned = checkpoint(scanned)
        partial_scans.append(scanned)
        entries = scanned.filter("is_open").drop("depth", "is_open")
        chunk_size = chunk_size * _CHUNKS_PER_MERGE

    all_scans = reduce(DataFrame.unionByName, partial_scans, scanned)
    max_depths = checkpoint(
        all_scans.groupBy("rank", "first").agg(F.max("depth").alias("depth"))
    )
    match_length = F.when(
        _position_struct() == F.col("first"), F.col("depth")
    ).otherwise(F.col("length"))
    suffixes = salted_join(
        suffix_array.suffixes,
        max_depths,
        ["rank"],
        hot=suffix_array.hot_ranks,
        spread_by=_POSITION_COLUMNS,
    )
    return (
        suffixes.withColumn("n_copied", match_length)
        .filter("n_copied > 0")
        .drop("rank", "first", "depth")
    )


def _scan_intervals(chunk: pa.Table) -> pa.Table:
    """Compute LCP interval depths in one stack-based pass over consecutive entries (Crochemore and Ilie, 2008)."""
    chunk = chunk.drop_columns("chunk").sort_by("index")
    lcps = chunk["shared"].to_numpy()
    depth, stack = [0] * len(chunk), []
    for i, (position_rank, lcp) in enumerate(
        zip(_rank_by_first_position(chunk).tolist(), lcps.tolist(), strict=True)
    ):
        while stack and stack[-1][0] > position_rank:
            _, popped_index, popped_lcp = stack.pop()
            depth[popped_index] = max(lcp, popped_lcp)
            lcp = min(lcp, popped_lcp)
        depth[i] = lcp if stack else 0
        stack.append((position_rank, i, depth[i]))

    left_boundary_lcps = np.minimum.accumulate(lcps)
    right_boundary_lcps = np.append(
        np.minimum.accumulate(lcps[:0:-1])[::-1], np.iinfo(np.int64).max
    )
    is_open = np.maximum(left_boundary_lcps, right_boundary_lcps) > depth
    open_lcps = np.zeros_like(lcps)
    open_lcps[is_open] = np.minimum.reduceat(
        lcps, np.append(0, np.flatnonzero(is_open)[:-1] + 1)
    )
    result_columns = {
        "shared": open_lcps,
        "depth": np.array(depth, np.int64),
        "is_open": is_open,
    }
    return pa.table(
        {name: chunk[name] for name in ("rank", "index", "first")} | result_columns
    )


def _rank_by_first_position(chunk: pa.Table) -> np.ndarray:
    """Rank the entries by the position of their first occurrence."""
    positions = chunk.select(["first"])
    while any(pa.types.is_struct(data_type) for data_type in positions.schema.types):
        positions = positions.flatten()
    order = pc.sort_indices(
        positions,
        [(name, "ascending") for name in positions.column_names],
        null_placement="at_start",
    )
    return np.argsort(order.to_numpy())
