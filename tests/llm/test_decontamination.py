"""Tests for benchmark leak detection against a dynamic-programming edit distance reference."""

import random

import numpy as np
import pytest

from shelfline.llm import queries
from shelfline.llm.decontamination import (
    ItemIndex,
    MatchConfig,
    drop_contaminated,
    find_leaks,
)
from shelfline.llm.edit_distance import closest_substring
from shelfline.sources.parquet import create_report_df
from tests.llm.support import documents, edge_case_rows, get_physical_plan, prose
from tests.support.compare import assert_same_rows
from tests.support.tables import read_rows

# Synthetic test data.
BENCHMARK_ITEM = "Which river flows through Zürich, and how long is it in km?"


def benchmark(spark, rows):
    return create_report_df(spark, rows, "item_id bigint, text string")


def reference_edit_distance(pattern, text):
    offsets = np.arange(len(text) + 1)
    dp_row = np.zeros(len(text) + 1, int)
    for i, pattern_char in enumerate(pattern, 1):
        mismatches = np.array([pattern_char != text_char for text_char in text], int)
        dp_row = (
            np.minimum.accumulate(
                np.append(i, np.minimum(dp_row[1:] + 1, dp_row[:-1] + mismatches))
                - offsets
            )
            + offsets
        )
    return dp_row.min()


def edited(text, n_edits, rng, letters):
    characters = list(text)
    for _ in range(n_edits):
        position = rng.randrange(len(characters))
        characters[position : position + rng.randint(0, 1)] = rng.choices(
            letters, k=rng.randint(0, 1)
        )
    return "".join(characters)


@pytest.mark.parametrize(
    ("error_rate", "letters"),
    [(0.1, "abcd"), (0.25, "ab"), (0.01, "abcé日"), (0, "ab")],
)
def test_finds_exactly_the_matches_within_edit_budget(error_rate, letters):
    rng = random.Random(4)
    config = MatchConfig(error_rate)
    items = [
        "".join(rng.choices(letters, k=length)) for length in (16, 40, 64, 65, 150)
    ]
    texts = [
        "".join(rng.choices(letters, k=rng.choice([0, 30])))
        + edited(item, rng.randint(0, 2 * config.budget(item) + 2), rng, letters)
        + "".join(rng.choices(letters, k=rng.choice([0, 30])))
        for item in items * 12
    ]
    for text, leaks in zip(
        texts, ItemIndex(list(enumerate(items)), config).search(texts), strict=True
    ):
        distances = [reference_edit_distance(item, text) for item in items]
        assert [closest_substring(item, text)[0] for item in items] == distances
        expected = [
            (item_id, distance)
            for item_id, distance in enumerate(distances)
            if distance <= config.budget(items[item_id])
        ]
        assert sorted(leak[:2] for leak in leaks) == expected
        assert all(
            reference_edit_distance(items[item_id], text[start:end]) == distance
            for item_id, distance, start, end in leaks
        )


def test_finds_leaks_despite_case_punctuation_and_edits_but_not_across_documents(spark):
    contaminated_rows = [
        (1, f"😀 Quiz:  {BENCHMARK_ITEM} Answer: 36."),
        (2, "WHICH!! RIVER!! FLOWS\nTHROUGH!! ZÜRICH AND HOW LONG IS IT IN KM"),
        (None, BENCHMARK_ITEM.replace("flows", "runs")),
        *[(4, f"{prose(4, 30_000)} {BENCHMARK_ITEM}")] * 2,
    ]
    clean_rows = [(5, BENCHMARK_ITEM[:30]), (6, BENCHMARK_ITEM[30:]), *edge_case_rows()]
    items_df = benchmark(
        spark,
        [
            (7, BENCHMARK_ITEM),
            (7, BENCHMARK_ITEM),
            (None, BENCHMARK_ITEM.upper()),
            (8, None),
            (9, ""),
            (10, "a"),
            (11, "?!"),
        ],
    )
    docs_df = documents(spark, contaminated_rows + clean_rows)
    leak_offset = len(prose(4, 30_000)) + 1
    matches = [
        (1, 0, 9, 67),
        (2, 0, 0, 63),
        (None, 4, 0, 57),
        *[(4, 0, leak_offset, leak_offset + 58)] * 2,
    ]
    expected = [
        (doc_id, item_id, *rest) for doc_id, *rest in matches for item_id in (7, None)
    ]
    for config in (MatchConfig(), MatchConfig(block_chars=60)):
        assert_same_rows(find_leaks(docs_df, items_df, config), expected)
    assert_same_rows(drop_contaminated(docs_df, items_df), documents(spark, clean_rows))
    assert "Exchange" not in get_physical_plan(drop_contaminated(docs_df, items_df))


def test_any_thirteen_consecutive_words_of_an_item_count_as_a_leak():
    item = prose(8, 48)
    words = item.split()
    index = ItemIndex([(1, item)], MatchConfig())
    excerpts = [
        " ".join(words[start : start + size])
        for size in (13, 38)
        for start in range(len(words) - size + 1)
    ]
    results = index.search([f"0000 {excerpt} 1111" for excerpt in excerpts])
    assert [[leak.item_id for leak in leaks] for leaks in results] == [[1]] * len(
        excerpts
    )
    assert index.search(excerpts) == [
        [(1, len(item) - len(excerpt), 0, len(excerpt))] for excerpt in excerpts
    ]
    assert index.search([" ".join(words[10:18])]) == [[]]


def test_finds_exactly_the_excerpts_within_their_own_edit_budget():
    rng = random.Random(9)
    config = MatchConfig()
    words = prose(9, 24, "abcd").split()
    excerpts = [" ".join(words[start : start + 13]) for start in range(12)]
    # Synthetic test data: excerpts with random typos.
    texts = [
        " ".join(edited(excerpt, rng.randint(0, 20), rng, "abcd").split())
        for excerpt in excerpts * 4
    ]
    expected = [
        any(
            reference_edit_distance(excerpt, text) <= config.budget(excerpt)
            for excerpt in excerpts
        )
        for text in texts
    ]
    assert any(expected) and not all(expected)
    assert (
        list(map(len, ItemIndex([(1, " ".join(words))], config).search(texts)))
        == expected
    )


def test_empty_tables_have_no_leaks(spark):
    docs_df = documents(spark, [(1, BENCHMARK_ITEM)])
    assert_same_rows(drop_contaminated(docs_df, benchmark(spark, [])), docs_df)
    assert (
        find_leaks(
            documents(spark, []), benchmark(spark, [(1, BENCHMARK_ITEM)])
        ).collect()
        == []
    )


def test_query_finds_sample_corpus_leaks_in_one_pass(spark, sample_dir):
    def normalize(text):
        return "".join(filter(str.isalnum, text.casefold()))

    items = [
        (item["item_id"], normalize(item["text"]))
        for item in read_rows(sample_dir, "benchmark")
    ]
    docs = [
        (doc["doc_id"], normalize(doc["text"]))
        for doc in read_rows(sample_dir, "documents")
    ]
    leaks_df = queries.benchmark_leaks(spark, sample_dir)
    expected = [
        (doc_id, item_id)
        for doc_id, text in docs
        for item_id, item in items
        if item in text
    ]
    assert expected and get_physical_plan(leaks_df).count("EvalPython") == 1
    assert_same_rows(
        leaks_df.filter("distance = 0").select("doc_id", "item_id"), expected
    )
