"""Tests for SimHash near-duplicate grouping against an all-pairs reference."""

import random
import re
from itertools import combinations

import pytest
import xxhash

from shelfline.llm import queries, simhash
from shelfline.llm.components import label_components
from shelfline.sources.parquet import create_report_df
from tests.llm.support import documents, edge_case_rows, prose, count_full_row_shuffles
from tests.support.compare import assert_same_rows
from tests.support.tables import read_rows


def reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [words[start : start + 3] for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [
        f"{xxhash.xxh64(' '.join(shingle).encode(), seed=42).intdigest():064b}"
        for shingle in shingles
    ]
    bit_counts = [column.count("1") for column in zip(*hashes, strict=True)]
    return sum(
        1 << 63 - bit for bit, n_set in enumerate(bit_counts) if n_set * 2 > len(hashes)
    )


def connected_components(edges):
    components = {}
    for left, right in edges:
        if left not in components.get(right, ()):
            merged = frozenset(
                components.get(left, {left}) | components.get(right, {right})
            )
            components |= dict.fromkeys(merged, merged)
    return components


def find_near_pairs(fingerprints, max_distance=3):
    return [
        pair
        for pair in combinations(set(fingerprints), 2)
        if ((pair[0] ^ pair[1]) % 2**64).bit_count() <= max_distance
    ]


def reference_groups(rows):
    doc_fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    groups = connected_components(
        find_near_pairs(fingerprint for _, fingerprint in doc_fingerprints)
    )

    def get_min_doc_id(fingerprint):
        group = groups.get(fingerprint, {fingerprint})
        return min(
            (
                doc_id
                for doc_id, other in doc_fingerprints
                if other in group and doc_id is not None
            ),
            default=None,
        )

    return [
        (doc_id, fingerprint, get_min_doc_id(fingerprint))
        for doc_id, fingerprint in doc_fingerprints
    ]


ROWS = [
    *edge_case_rows(),
    *[(10 + i, f"{prose(1, 3_000)} word{i}") for i in range(8)],
    *[
        (20 + i, text)
        for i, text in enumerate(["One", "one two", "ONE\tTWO", "a b c a b c a b c"])
    ],
    (None, "one two"),
]


def test_groups_match_all_pairs_comparison(spark):
    results = simhash.near_duplicate_groups(documents(spark, ROWS)).collect()
    assert_same_rows(
        [
            (doc_id, fingerprint % 2**64, group_id)
            for doc_id, fingerprint, group_id in results
        ],
        reference_groups(ROWS),
    )


def test_keeps_one_unchanged_row_per_group(spark, fixed_shuffles):
    docs_df = documents(spark, ROWS)
    deduplicated_df = simhash.drop_near_duplicates(docs_df)
    rows = deduplicated_df.collect()
    assert count_full_row_shuffles(deduplicated_df) == 1
    assert deduplicated_df.columns == docs_df.columns and set(rows) <= set(
        docs_df.collect()
    )
    assert_same_rows(
        [row[:1] for row in rows],
        zip([-903, 10, 20, 21, 23, 900, 904, 905, 906, 906, None]),
    )


@pytest.mark.parametrize(
    "method",
    [
        simhash.SimHash(),
        simhash.SimHash(meeting_rows=60),
        simhash.SimHash(max_distance=6, n_segments=3),
    ],
    ids=["default", "crowded meetings", "wider balls"],
)
def test_linking_preserves_connected_components_in_dense_clusters(
    spark, small_tasks, method
):
    rng, fingerprints = random.Random(3), set()
    for centre in (0, 2**64 - 1, rng.getrandbits(64)):
        for bits in (range(64), range(32, 64), range(0, 64, 5)):
            fingerprints |= {
                centre ^ sum(1 << bit for bit in rng.sample(bits, rng.randint(1, 7)))
                for _ in range(90)
            }
    signed_fingerprints = [
        fingerprint - (fingerprint >> 63 << 64) for fingerprint in fingerprints
    ]
    edges = simhash.link_fingerprints(
        create_report_df(spark, zip(signed_fingerprints), "fingerprint bigint"), method
    ).collect()
    assert connected_components(edges) == connected_components(
        find_near_pairs(signed_fingerprints, method.max_distance)
    )


def test_iteratively_labels_components_spanning_many_edge_groups(spark, small_tasks):
    chain = [(node, node + 1) for node in range(400)]
    star = [(-1, -node) for node in range(2, 400)]
    edges = [*chain, *star, *[(node, node + 1) for node in range(1_000, 1_100, 2)]]
    labels = label_components(
        create_report_df(spark, edges, "a bigint, b bigint"), group_edges=40
    ).collect()
    assert len(labels) == len(connected_components(edges)) and connected_components(
        labels
    ) == connected_components(edges)


def test_empty_table_has_no_groups(spark):
    assert simhash.near_duplicate_groups(documents(spark, [])).collect() == []


def test_query_matches_all_pairs_comparison(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    expected = reference_groups(
        [(doc["doc_id"], doc["text"]) for doc in read_rows(data_dir, "documents")]
    )
    expected_hex = [
        (doc_id, f"{fingerprint:016x}", group_id)
        for doc_id, fingerprint, group_id in expected
    ]
    assert_same_rows(queries.near_duplicates(spark, data_dir), expected_hex)
