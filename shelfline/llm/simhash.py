"""Near-duplicate detection using SimHash fingerprints and multi-index hashing (Norouzi, Punjani and Fleet, 2012).

Two fingerprints within Hamming distance r are within r // m in at least one of their m segments. Each segment keys
a hash table. Every bucket enumerates its small Hamming ball, and its members are replicated to the existing buckets
in that ball. Candidates in the same bucket are verified on the full distance, and only a spanning forest is kept.

Exact duplicates share a fingerprint and are processed once. Oversized buckets are split on their unused bits, again
by the pigeonhole principle, so no task compares a large group pairwise and no match is missed.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfline.llm.checkpoints import checkpoint
from shelfline.llm.components import EDGES_PER_GROUP, label_components, merge_components
from shelfline.llm.documents import deduplicate_documents, document_key, text_or_empty
from shelfline.llm.workers import Batches, map_batches, find_run_starts
from shelfline.operators.skew import find_hot_keys_from_counts, salted_join

_BITS = 64
_SEED = 42
_HASHES_PER_BATCH = 32_768


@dataclass(frozen=True)
class SimHash:
    """Documents match if their fingerprints over `shingle_words`-word shingles differ in at most `max_distance` bits.

    The other fields affect performance only, never the result. Segments should have about log2(documents) bits.
    """

    shingle_words: int = 3
    max_distance: int = 3
    n_segments: int = 2
    meeting_rows: int = 2_048
    group_edges: int = EDGES_PER_GROUP


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Return the signed SimHash fingerprint: the bits set in more than half of the shingles' XXH64 hashes.

    Splits on ASCII whitespace and lowercases only A-Z. Short texts form one shingle; texts with no words return 0.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(words[shift:] for shift in range(min(shingle_words, len(words)))),
            strict=False,
        ),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), np.uint64
    )
    bit_counts = np.zeros(_BITS, np.int64)
    for start in range(0, len(hashes), _HASHES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _HASHES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, _BITS).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * bit_counts > len(hashes)).view(np.int64)[0])


def _compute_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    def fingerprint_batches(batches: Batches) -> Batches:
        for batch in batches:
            values = [
                fingerprint(text, shingle_words) for text in batch["text"].to_pylist()
            ]
            yield batch.drop_columns("text").append_column(
                "fingerprint", pa.array(values, pa.int64())
            )

    texts = docs.select(
        document_key(), text_or_empty().cast("binary").alias("text")
    ).select("doc.*", "text")
    return map_batches(
        texts, fingerprint_batches, "doc_id bigint, digest bigint, fingerprint bigint"
    )


def link_fingerprints(
    fingerprints: DataFrame, config: SimHash = SimHash()
) -> DataFrame:
    """Return enough edges between distinct `fingerprint` values to connect every pair within `max_distance`."""
    segments = fingerprints.select(
        "fingerprint",
        F.explode(_long_array(_split_bits(-1, config.n_segments))).alias("mask"),
    )
    entries = segments.selectExpr("mask", "fingerprint & mask as key", "fingerprint")
    replicated = salted_join(
        entries, _matching_buckets(entries, config), ["mask", "key"]
    )
    candidates = _split_oversized_buckets(
        replicated.select("mask", F.col("host").alias("key"), "fingerprint"), config
    )

    def verify_candidates(batches: Batches) -> Batches:
        for mask, key, values in _rebatch_by_bucket(batches):
            yield _find_spanning_edges(mask, key, values, config.max_distance)

    sorted_candidates = candidates.repartition("mask", "key").sortWithinPartitions(
        "key", "mask"
    )
    return map_batches(
        sorted_candidates, verify_candidates, "fingerprint bigint, other bigint"
    )


def _split_bits(mask: int, n_parts: int) -> list[int]:
    """Split the set bits of a mask into `n_parts` submasks of nearly equal size."""
    bits = _get_set_bits(mask)
    return [
        sum(bits[len(bits) * part // n_parts : len(bits) * (part + 1) // n_parts])
        for part in range(n_parts)
    ]


def _get_set_bits(mask: int) -> list[int]:
    """Return the signed value of each set bit in a 64-bit mask."""
    return [
        bit
        for bit in (
            *(1 << position for position in range(_BITS - 1)),
            -1 << (_BITS - 1),
        )
        if mask & bit
    ]


def _long_array(values: Sequence[int]) -> Column:
    return F.from_json(F.lit(str(list(values))), "array<bigint>")


def _lookup_by_mask(values: dict[int, list[int]]) -> Column:
    return F.map_from_arrays(
        _long_array(list(values)), F.array(*map(_long_array, values.values()))
    )[F.col("mask")]


def _matching_buckets(entries: DataFrame, config: SimHash) -> DataFrame:
    """Map each bucket (`mask`, `key`) to the target buckets (`host`) in which its members have candidate matches."""
    radius = config.max_distance // config.n_segments
    hamming_balls = {
        mask: [
            sum(flips)
            for n_flips in range(radius + 1)
            for flips in combinations(_get_set_bits(mask), n_flips)
        ]
        for mask in _split_bits(-1, config.n_segments)
    }
    buckets = entries.groupBy("mask", "key").agg((F.count("*") > 1).alias("is_shared"))
    probes = buckets.select(
        "*", F.explode(_lookup_by_mask(hamming_balls)).alias("flips")
    )
    # Probe each bucket pair only from the greater key. A target gets one probe per point of its Hamming ball.
    probes = probes.withColumn("host", F.col("key").bitwiseXOR(F.col("flips"))).filter(
        "host <= key"
    )
    targets = buckets.select("mask", F.col("key").alias("host"))
    matches = probes.filter("host != key or is_shared").join(
        targets, ["mask", "host"], "left_semi"
    )
    return matches.select(
        "mask", F.explode(F.array("key", "host")).alias("key"), "host"
    ).distinct()


def _split_oversized_buckets(candidates: DataFrame, config: SimHash) -> DataFrame:
    """Split buckets until none exceeds `meeting_rows` or too few unused bits remain, which also bounds their size.

    Fingerprints within distance r match exactly on one of r + 1 parts of the unused bits, so they share a sub-bucket.
    """
    n_parts, masks = config.max_distance + 1, _split_bits(-1, config.n_segments)
    keys = ["mask", "key"]
    completed = candidates.limit(0)
    while all(len(_get_set_bits(~mask)) >= n_parts for mask in masks):
        candidates = checkpoint(candidates)
        oversized = checkpoint(
            candidates.groupBy(keys)
            .count()
            .filter(F.col("count") > config.meeting_rows)
        )
        if not oversized.count():
            break
        joined = salted_join(
            candidates,
            oversized,
            keys,
            "left",
            find_hot_keys_from_counts(oversized, keys),
            ["fingerprint"],
        )
        completed = completed.unionByName(
            joined.filter(F.isnull("count")).drop("count")
        )
        submasks = {mask: _split_bits(~mask, n_parts) for mask in masks}
        exploded = joined.filter(F.isnotnull("count")).withColumn(
            "part", F.explode(_lookup_by_mask(submasks))
        )
        candidates = exploded.selectExpr(
            "mask | part as mask", "key | (fingerprint & part) as key", "fingerprint"
        )
        candidates = candidates.distinct()
        masks = sorted({mask | submask for mask in masks for submask in submasks[mask]})
    return completed.unionByName(candidates)


def _rebatch_by_bucket(batches: Batches) -> Iterator[np.ndarray]:
    """Realign sorted batches to bucket boundaries. Each yielded array has three rows: mask, key and fingerprint."""
    remainder = np.empty((3, 0), np.int64)
    for batch in filter(len, batches):
        buffer = np.hstack(
            [
                remainder,
                [batch[name].to_numpy() for name in ("mask", "key", "fingerprint")],
            ]
        )
        complete_buckets, remainder = np.hsplit(
            buffer, find_run_starts(buffer[0], buffer[1])[-1:]
        )
        yield complete_buckets
    yield remainder


def _find_spanning_edges(
    mask: np.ndarray, key: np.ndarray, values: np.ndarray, max_distance: int
) -> pa.RecordBatch:
    """Return a spanning forest of the matches, comparing members at offsets 1, 2, ... in all buckets at once."""
    nodes, indices = np.unique(values, return_inverse=True)
    labels = np.arange(len(nodes))
    bits = values.view(np.uint64)
    bounds = np.append(find_run_starts(mask, key), len(values))
    members = np.arange(len(values))
    bucket_end = np.repeat(bounds[1:], np.diff(bounds))
    for offset in range(1, np.diff(bounds).max(initial=0)):
        members = members[members + offset < bucket_end[members]]
        matches = members[
            np.bitwise_count(bits[members] ^ bits[members + offset]) <= max_distance
        ]
        labels = merge_components(labels, indices[matches], indices[matches + offset])
    is_non_root = nodes != nodes[labels]
    return pa.record_batch(
        {"fingerprint": nodes[is_non_root], "other": nodes[labels][is_non_root]}
    )


def _fingerprint_groups(fingerprints: DataFrame, config: SimHash) -> DataFrame:
    """Map each distinct `fingerprint` to the `first` document of its connected component. Null ids sort last."""
    sort_key = F.struct(F.isnull("doc_id").alias("is_unnamed"), "doc_id", "digest")
    distinct = checkpoint(
        fingerprints.groupBy("fingerprint").agg(F.min(sort_key).alias("own"))
    )
    labels = label_components(
        link_fingerprints(distinct, config), config.group_edges
    ).toDF("fingerprint", "label")
    labelled = checkpoint(distinct.join(labels, "fingerprint", "left"))
    connected = labelled.filter(F.isnotnull("label"))
    with_canonical = salted_join(
        connected,
        connected.groupBy("label").agg(F.min("own").alias("first")),
        ["label"],
    )
    singletons = labelled.filter(F.isnull("label")).withColumn("first", F.col("own"))
    return singletons.unionByName(with_canonical).drop("label")


def near_duplicate_groups(docs: DataFrame, config: SimHash = SimHash()) -> DataFrame:
    """Return each row's `doc_id`, signed `fingerprint` and `component_id`, the minimum id in its connected component.

    Null and empty texts have fingerprint 0 and match like any other. Duplicate rows are preserved. Rows with a null
    id are included; `component_id` is null only if every id in the component is null.
    """
    fingerprints = checkpoint(_compute_fingerprints(docs, config.shingle_words))
    groups = _fingerprint_groups(fingerprints, config).selectExpr(
        "fingerprint", "first.doc_id as component_id"
    )
    return salted_join(fingerprints.drop("digest"), groups, ["fingerprint"]).select(
        "doc_id", *groups.columns
    )


def drop_near_duplicates(docs: DataFrame, config: SimHash = SimHash()) -> DataFrame:
    """Keep exactly one unmodified row per group, the one with the minimum id, even if rows or ids are duplicated."""
    groups = _fingerprint_groups(
        _compute_fingerprints(docs, config.shingle_words), config
    )
    canonical_keys = groups.filter("own = first").select(
        F.col("own").dropFields("is_unnamed").alias("doc")
    )
    return deduplicate_documents(docs).join(canonical_keys, "doc").select("row.*")
