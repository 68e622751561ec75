"""Tests for the suffix array and line deduplication against a brute-force reference."""

import random
from collections import Counter, defaultdict
from itertools import pairwise
from os.path import commonprefix

import pytest

from shelfline.llm import line_dedup, queries, suffix_array
from shelfline.sources.parquet import create_report_df
from tests.llm.support import documents, edge_case_rows, prose, count_full_row_shuffles
from tests.support.compare import assert_same_rows
from tests.support.tables import read_rows
from tests.support.tasks import largest_task_share


def longest_previous_matches(sequences):
    previous_suffixes = defaultdict(list)
    match_lengths = {}
    for seq_id, symbols in sequences:
        for pos, symbol in enumerate(symbols):
            suffix = symbols[pos:]
            match_lengths[seq_id, pos] = max(
                (
                    len(commonprefix([suffix, previous]))
                    for previous in previous_suffixes[symbol]
                ),
                default=0,
            )
            previous_suffixes[symbol].append(suffix)
    return match_lengths


def reference_deduplicate(rows, min_chars):
    docs = {doc_id: text.split("\n") for doc_id, text in sorted(rows)}
    match_lengths = longest_previous_matches(docs.items())
    deleted = {
        (doc_id, pos)
        for (doc_id, start), length in match_lengths.items()
        if sum(map(len, docs[doc_id][start : start + length])) >= min_chars
        for pos in range(start, start + length)
    }
    counts = Counter(
        line for lines in docs.values() for line in lines if any(map(str.isalnum, line))
    )
    boilerplate = {
        line for line, count in counts.items() if (count - 1) * len(line) >= min_chars
    }
    deleted |= {
        (doc_id, pos)
        for (doc_id, pos), length in match_lengths.items()
        if length and docs[doc_id][pos] in boilerplate
    }
    return [
        (
            doc_id,
            "\n".join(
                line for pos, line in enumerate(lines) if (doc_id, pos) not in deleted
            ),
        )
        for doc_id, lines in docs.items()
    ]


@pytest.mark.parametrize("doublings_per_sort", [1, 2, 3])
def test_suffix_array_and_previous_occurrences_match_brute_force(
    spark, doublings_per_sort
):
    rng = random.Random(5)
    base = rng.choices([-1, 0, 7], k=30)
    short_sequences = [rng.choices([-1, 0, 7], k=12) for _ in range(15)]
    sequences = list(enumerate([*short_sequences, base, [7] * 20, base[3:25], base]))
    rows = [
        (seq_id, pos, symbols[pos], len(symbols) - pos)
        for seq_id, symbols in sequences
        for pos in range(len(symbols))
    ]
    symbols_df = create_report_df(
        spark, rows, "sequence int, position int, symbol bigint, length int"
    )
    suffix_index = suffix_array.build(symbols_df, doublings_per_sort)

    suffixes = sorted(
        {
            tuple(symbols[pos:])
            for _, symbols in sequences
            for pos in range(len(symbols))
        }
    )
    entries = suffix_index.entries.orderBy("index").collect()
    assert [
        tuple(sequences[row.first.sequence][1][row.first.position :]) for row in entries
    ] == suffixes
    assert [row.shared for row in entries] == [
        len(commonprefix(pair)) for pair in pairwise([(), *suffixes])
    ]

    matches_df = suffix_array.find_previous_occurrences(
        suffix_index, chunk_entries=7
    ).select("sequence", "position", "n_copied")
    match_lengths = longest_previous_matches(sequences)
    assert_same_rows(
        matches_df,
        [(*location, length) for location, length in match_lengths.items() if length],
    )


def test_deduplication_matches_brute_force(spark, fixed_shuffles):
    rng = random.Random(6)
    lines = ["", "}", "short é", "a line of some length", prose(6, 10)]
    sampled_lines = [
        rng.choices([*lines, f"only {doc_id}"], k=rng.randint(1, 25))
        for doc_id in range(40)
    ]
    rows = list(enumerate(map("\n".join, sampled_lines)))
    result_df = line_dedup.delete_repeated_runs(documents(spark, rows), min_chars=30)
    assert count_full_row_shuffles(result_df) == 1
    assert_same_rows(
        result_df.select("doc_id", "text"), reference_deduplicate(rows, 30)
    )


def test_suffix_shared_by_all_sequences_does_not_cause_task_skew(
    spark, small_tasks, fixed_shuffles
):
    symbols_df = spark.range(2_000).selectExpr(
        "id AS sequence", "0 AS position", "7L AS symbol", "1 AS length"
    )
    suffix_index = suffix_array.build(symbols_df)
    matches_df = suffix_array.find_previous_occurrences(suffix_index)
    assert largest_task_share(suffix_index.suffixes) < 0.3
    assert largest_task_share(matches_df) < 0.3
    assert_same_rows(
        matches_df.select("sequence", "n_copied"),
        [(seq_id, 1) for seq_id in range(1, 2_000)],
    )


def test_keeps_shared_passage_only_in_first_document(spark, small_tasks):
    passage = "\n".join(["the same line again"] * 10)
    rows = [
        (doc_id, f"only {doc_id}\n{passage}\nending {doc_id % 7}")
        for doc_id in range(60)
    ]
    result_df = line_dedup.delete_repeated_runs(documents(spark, rows))
    assert_same_rows(
        result_df.select("doc_id", "text"),
        reference_deduplicate(rows, line_dedup.MIN_CHARS),
    )


@pytest.mark.parametrize("line", ["Share this page with a friend.", "Menu"])
def test_keeps_short_boilerplate_line_only_in_first_document(spark, small_tasks, line):
    def make_page(doc_id, *shared_lines):
        return "\n".join([f"start {doc_id}", "", *shared_lines, "}", f"end {doc_id}"])

    rare_line_rows = [(100, "one\nYes."), (101, "two\nYes.")]
    docs_df = documents(
        spark,
        [*((doc_id, make_page(doc_id, line)) for doc_id in range(60)), *rare_line_rows],
    )
    expected = [
        (0, make_page(0, line)),
        *((doc_id, make_page(doc_id)) for doc_id in range(1, 60)),
        *rare_line_rows,
    ]
    assert_same_rows(
        line_dedup.delete_repeated_runs(docs_df).select("doc_id", "text"), expected
    )


def test_reports_full_length_of_repeated_runs(spark):
    passage = f"{'x' * 30}\n\n{'y' * 30}\n}}"
    rows = [
        (1, f"first\n{passage}"),
        (2, f"second\n{passage}\nend\n}}"),
        (3, "\n".join(["spam spam"] * 100)),
    ]
    assert_same_rows(
        line_dedup.find_repeated_runs(documents(spark, rows)),
        [(2, 1, 4, 61), (3, 1, 99, 891)],
    )


@pytest.mark.parametrize("drop_emptied", [False, True])
def test_preserves_edge_case_rows_and_removes_duplicates(spark, drop_emptied):
    duplicate_rows = [(1, prose(907, 30)), (1_000, f"own\n{prose(905, 30)}")]
    result_df = line_dedup.delete_repeated_runs(
        documents(spark, [*edge_case_rows(), *duplicate_rows]),
        drop_emptied=drop_emptied,
    )
    expected_df = documents(
        spark,
        [*set(edge_case_rows()), (1_000, "own"), *([] if drop_emptied else [(1, "")])],
    )
    assert result_df.columns == expected_df.columns
    assert_same_rows(result_df, expected_df)


def test_empty_table_stays_empty(spark):
    assert line_dedup.delete_repeated_runs(documents(spark, [])).collect() == []


def test_query_matches_brute_force(spark, sample_dir):
    rows = [(doc["doc_id"], doc["text"]) for doc in read_rows(sample_dir, "documents")]
    expected = [
        (doc_id, text, len(text))
        for doc_id, text in reference_deduplicate(rows, line_dedup.MIN_CHARS)
    ]
    assert_same_rows(
        queries.deduplicated_lines(spark, sample_dir).select(
            "doc_id", "text", "n_chars"
        ),
        expected,
    )
