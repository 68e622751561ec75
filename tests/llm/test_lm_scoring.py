"""Tests for the backoff automaton against a token-by-token evaluation of the smoothing formula."""

import math
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from shelfline.llm import queries
from shelfline.llm.backoff_automaton import Smoothing
from shelfline.llm.lm_scoring import score_documents
from tests.llm.support import documents, edge_case_rows, prose
from tests.support.compare import assert_same_rows
from tests.support.tables import read_rows


def tokens_of(text):
    return ("start", *(text or "").encode().lower().split(), "end")


class ReferenceModel:
    def __init__(self, texts, smoothing=Smoothing()):
        self.smoothing, self.counts = smoothing, Counter()
        for tokens in map(tokens_of, texts):
            for n in range(1, smoothing.order + 1):
                self.counts.update(
                    tokens[start : start + n] for start in range(len(tokens) - n + 1)
                )
        self.vocabulary = [
            ngram[0] for ngram in self.counts if len(ngram) == 1 and ngram != ("start",)
        ]
        self.n_tokens = sum(self.counts[word,] for word in self.vocabulary)

    def probability(self, history, word):
        if not history:
            return (self.counts[word,] + 1) / (self.n_tokens + len(self.vocabulary) + 1)
        backoff_prob = self.probability(history[1:], word)
        prior_mass = self.smoothing.prior_mass
        backoff_weight = self.smoothing.reserve
        smoothed_prob = (self.counts[*history, word] + prior_mass * backoff_prob) / (
            self.counts[history] + prior_mass
        )
        return (1 - backoff_weight) * smoothed_prob + backoff_weight * backoff_prob

    def measure(self, text):
        tokens = tokens_of(text)

        def compute_log_prob(order):
            positions = range(1, len(tokens))
            return sum(
                math.log10(
                    self.probability(tokens[max(0, pos - order + 1) : pos], tokens[pos])
                )
                for pos in positions
            )

        n_known = sum(self.counts[word,] > 0 for word in tokens[1:])
        return (
            len(tokens) - 1,
            n_known,
            self.n_tokens,
            compute_log_prob(1),
            compute_log_prob(self.smoothing.order),
        )


def assert_close(actual, expected):
    def sort_rows(rows):
        return sorted(
            (-math.inf if doc_id is None else doc_id, *map(float, rest))
            for doc_id, *rest in rows
        )

    assert sort_rows(actual) == [
        pytest.approx(row, rel=1e-9) for row in sort_rows(expected)
    ]


@pytest.mark.parametrize(("order", "fan_out"), [(1, 2), (2, 3), (4, 1_000)])
def test_scores_match_reference_across_blocks_shards_and_levels(spark, order, fan_out):
    rows = [
        *((doc_id, prose(doc_id % 40, 5 * doc_id, "aB")) for doc_id in range(60)),
        *edge_case_rows(),
    ]
    model = ReferenceModel(
        [text for doc_id, text in rows if doc_id and doc_id % 3], Smoothing(order)
    )
    result_df = score_documents(
        documents(spark, rows),
        F.col("doc_id") % 3 != 0,
        Smoothing(order),
        8_000,
        8_000,
        fan_out,
    )
    expected = [
        (doc_id, bool(doc_id and doc_id % 3), *model.measure(text))
        for doc_id, text in rows
    ]
    assert_close(result_df.collect(), expected)


@pytest.mark.parametrize(
    "history", [("start",), (b"a", b"b"), (b"b", b"b"), (b"new", b"a"), (b"a", b"new")]
)
def test_reference_probabilities_sum_to_one_for_any_history(history):
    model = ReferenceModel(["a b a b c", "b a", "", "a b"])
    assert sum(
        model.probability(history, word) for word in [*model.vocabulary, b"unknown"]
    ) == pytest.approx(1)


def test_scores_are_zero_without_training_rows(spark):
    result_df = score_documents(documents(spark, [(1, "a b"), (2, None)]), F.lit(False))
    assert_same_rows(result_df, [(1, False, 3, 0, 0, 0, 0), (2, False, 1, 0, 0, 0, 0)])


def test_empty_table_has_no_scores(spark):
    assert score_documents(documents(spark, []), F.lit(True)).collect() == []


def test_query_excludes_held_out_fold_from_training(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    docs = [(doc["doc_id"], doc["text"]) for doc in read_rows(data_dir, "documents")]
    held_out = {doc_id: zlib.crc32(str(doc_id).encode()) % 7 == 2 for doc_id, _ in docs}
    model = ReferenceModel([text for doc_id, text in docs if not held_out[doc_id]])
    results = (
        queries.language_model_scores(spark, data_dir).drop("perplexity").collect()
    )
    assert_close(
        results,
        [(doc_id, held_out[doc_id], *model.measure(text)) for doc_id, text in docs],
    )
