"""Aggregate per-block counts of 64-bit keys into corpus-wide totals.

Each block range-partitions its sorted keys and sends each partition to the reducer for that range. The reducer sums
the counts and returns the totals to each sender. If there are too many blocks for one reducer, aggregation becomes
hierarchical: each reducer serves a group of blocks and forwards its merged keys to a level with narrower ranges.

At any scale, a task holds about one block's worth of keys, a message holds hundreds of keys, and a reducer's fan-in
is bounded even for a key that occurs in every block. Keys are delta-encoded and compressed for the shuffle.
"""

import math
from collections.abc import Callable
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.llm.checkpoints import checkpoint
from shelfline.llm.workers import Batches, map_batches, find_run_starts

FAN_OUT = 1_024

_REQUEST_SCHEMA = "sender bigint, keys binary, counts binary, range bigint"
_RESPONSE_SCHEMA = "sender bigint, range bigint, counts binary, n_distinct bigint"


class CountRequest(NamedTuple):
    """A request for global totals, holding the sender's sorted, distinct hash keys and their local counts."""

    sender: int
    keys: np.ndarray
    counts: np.ndarray


def pack(values: np.ndarray, kind: type = np.uint64) -> bytes:
    """Byte-shuffle and compress an array. Grouping bytes by significance makes leading zeros compress well."""
    planes = values.astype(kind).view(np.uint8).reshape(-1, np.dtype(kind).itemsize).T
    return zstandard.compress(planes.tobytes(), 1)


def unpack(packed: bytes, kind: type = np.uint64) -> np.ndarray:
    """Decode an array encoded by `pack`."""
    planes = np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(
        np.dtype(kind).itemsize, -1
    )
    return planes.T.copy().view(kind).ravel()


def pack_sorted(keys: np.ndarray) -> bytes:
    """Delta-encode sorted keys and compress them with `pack`."""
    return pack(np.diff(keys, prepend=np.uint64(0)))


def unpack_sorted(packed: bytes) -> np.ndarray:
    """Decode keys encoded by `pack_sorted`."""
    return np.cumsum(unpack(packed))


def aggregate_counts(
    blocks: DataFrame,
    to_request: Callable[[pa.RecordBatch], CountRequest],
    n_shards: int,
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Compute global totals for the request that `to_request` builds from each row of `blocks`.

    Each level is distributed over about `n_shards` reducers. Use `unpack_totals` to decode one sender's result rows.
    The `n_distinct` column sums to the number of keys with a nonzero total. Requests are built and partitioned in
    the same step, so each task needs only one Python worker.
    """
    if fan_out < 2:
        raise ValueError("fan_out must be at least 2")
    n_ranges = min(n_shards, fan_out)

    def emit(batches: Batches) -> Batches:
        return (
            _partition_request(to_request(batch.slice(i, 1)), n_ranges)
            for batch in batches
            for i in range(len(batch))
        )

    return _aggregate_level(
        map_batches(blocks, emit, _REQUEST_SCHEMA),
        n_ranges,
        math.ceil(n_shards / n_ranges),
        fan_out,
    )


def unpack_totals(answers: pa.Table) -> np.ndarray:
    """Decode one sender's responses into an array of totals, in key order."""
    return np.concatenate(
        [
            np.empty(0, np.uint64),
            *map(unpack, answers.sort_by("range")["counts"].to_pylist()),
        ]
    )


def _aggregate_level(
    messages: DataFrame, n_ranges: int, n_groups: int, fan_out: int
) -> DataFrame:
    """Recursively aggregate messages partitioned into `n_ranges` equal key ranges, with `n_groups` reducers each."""
    grouped = messages.withColumn(
        "group", F.pmod(F.xxhash64("sender"), F.lit(n_groups))
    ).groupBy("range", "group")
    if n_groups == 1:
        return grouped.applyInArrow(_answer, _RESPONSE_SCHEMA)
    n_splits = min(n_groups, fan_out)

    def merge_requests(requests: pa.Table) -> pa.Table:
        keys, sums, _ = _sum_by_key(requests)
        return pa.table(
            _partition_request(
                CountRequest(requests["group"][0].as_py(), keys, sums),
                n_ranges * n_splits,
            )
        )

    merged = grouped.applyInArrow(merge_requests, _REQUEST_SCHEMA)
    parent_totals = checkpoint(
        _aggregate_level(
            merged, n_ranges * n_splits, math.ceil(n_groups / n_splits), fan_out
        )
    )
    grouped_totals = parent_totals.withColumn(
        "wider", F.expr(f"range div {n_splits}")
    ).groupBy("wider", "sender")
    return grouped.cogroup(grouped_totals).applyInArrow(
        _propagate_totals, _RESPONSE_SCHEMA
    )


def _partition_request(request: CountRequest, n_ranges: int) -> pa.RecordBatch:
    sender, keys, counts = request
    ranges = ((keys >> 32) * n_ranges >> 32).astype(np.int64)
    starts = find_run_starts(ranges)
    partitions = [slice(*bounds) for bounds in pairwise([*starts, len(ranges)])]
    return pa.record_batch(
        {
            "sender": np.full(len(partitions), sender),
            "keys": pa.array(
                [pack_sorted(keys[partition]) for partition in partitions], pa.binary()
            ),
            "counts": pa.array(
                [pack(counts[partition]) for partition in partitions], pa.binary()
            ),
            "range": ranges[starts],
        }
    )


def _sum_by_key(messages: pa.Table) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Return the distinct keys, their summed counts, and each message's indices into the distinct keys."""
    keys = list(map(unpack_sorted, messages["keys"].to_pylist()))
    distinct_keys, key_indices = np.unique(np.concatenate(keys), return_inverse=True)
    sums = np.zeros(len(distinct_keys), np.uint64)
    np.add.at(
        sums,
        key_indices,
        np.concatenate(list(map(unpack, messages["counts"].to_pylist()))),
    )
    return (
        distinct_keys,
        sums,
        np.split(key_indices, np.cumsum(list(map(len, keys)))[:-1]),
    )


def _answer(messages: pa.Table) -> pa.Table:
    _, sums, key_indices = _sum_by_key(messages)
    return _build_responses(messages, key_indices, sums, np.count_nonzero(sums))


def _propagate_totals(messages: pa.Table, answers: pa.Table) -> pa.Table:
    _, _, key_indices = _sum_by_key(messages)
    return _build_responses(
        messages,
        key_indices,
        unpack_totals(answers),
        answers["n_distinct"].to_numpy().sum(),
    )


def _build_responses(
    messages: pa.Table,
    key_indices: list[np.ndarray],
    totals: np.ndarray,
    n_distinct: int,
) -> pa.Table:
    cols = {
        "counts": [pack(totals[idx]) for idx in key_indices],
        "n_distinct": [n_distinct] + [0] * (len(key_indices) - 1),
    }
    return pa.table({"sender": messages["sender"], "range": messages["range"], **cols})
