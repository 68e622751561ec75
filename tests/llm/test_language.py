"""Tests for language identification accuracy and calibration on held-out data. The toy languages are synthetic."""

import numpy as np
import pytest

from shelfline.llm import language, queries
from shelfline.sources.parquet import read_table, create_report_df
from tests.llm.support import (
    documents,
    edge_case_rows,
    get_physical_plan,
    prose,
    with_clashing_columns,
)
from tests.support.compare import assert_same_rows

# The first two alphabets overlap so that short texts are ambiguous.
ALPHABETS = {"aa": "aaabbcdefg", "bb": "abcdeffggg", "cc": "αβγδεζ"}


def make_samples(seeds):
    labels = list(ALPHABETS)
    return [
        (seed, prose(seed, 1 + seed % 4, ALPHABETS[labels[seed % 3]]), labels[seed % 3])
        for seed in seeds
    ]


def make_labelled_df(spark, rows):
    return with_clashing_columns(
        create_report_df(spark, rows, "doc_id bigint, text string, lang string")
    )


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [(None, None, "xx"), (1, "123", "xx"), (2, "abc", None)]
    return language.train(
        make_labelled_df(spark, [*make_samples(range(3_000)), *invalid_rows])
    )


def test_scores_are_calibrated_on_unseen_texts(model):
    _, texts, labels = zip(*make_samples(range(10_000, 13_000)), strict=True)
    predictions, scores = map(np.array, zip(*model.predict(texts), strict=True))
    is_correct = predictions == labels
    assert model.languages == tuple(ALPHABETS) and is_correct.mean() > 0.85
    for bin_mask in (scores < 0.8, scores >= 0.8):
        assert scores[bin_mask].mean() == pytest.approx(
            is_correct[bin_mask].mean(), abs=0.06
        )


def test_stronger_l1_penalty_gives_sparser_weights(spark, model):
    sparse_model = language.train(
        make_labelled_df(spark, make_samples(range(3_000))),
        language.TrainingConfig(l1=3.0),
    )
    assert (
        0 < np.count_nonzero(sparse_model.weights) < np.count_nonzero(model.weights) / 3
    )


def test_model_does_not_depend_on_row_order(spark):
    rows = make_samples(range(600))
    config = language.TrainingConfig(sample_rows=90)
    first_model, second_model = (
        language.train(make_labelled_df(spark, ordered_rows), config)
        for ordered_rows in (rows, rows[::-1])
    )
    assert (
        np.array_equal(first_model.weights, second_model.weights)
        and first_model.temperature == second_model.temperature
    )


def test_prediction_uses_the_full_text(model):
    ((prediction, _),) = model.predict(
        [f"{prose(1, 500, ALPHABETS['cc'][:1])} {prose(2, 50_000, ALPHABETS['aa'])}"]
    )
    assert prediction != "cc"


def test_language_is_undetermined_exactly_when_text_has_no_letters(spark, model):
    docs_df = documents(spark, [*edge_case_rows(), (1, "12 + 3 😀 ́"), (2, "ß")])
    result_df = language.identify_languages(docs_df, model)
    assert_same_rows(
        result_df.select("doc_id", "text"), docs_df.select("doc_id", "text")
    )
    for row in result_df.collect():
        has_letter = any(map(str.isalpha, row.text or ""))
        assert (row.lang_pred in ALPHABETS, 0 < row.score <= 1) == (
            has_letter,
            has_letter,
        )


def test_filter_keeps_high_confidence_rows_unchanged_in_one_pass(spark, model):
    rows = [
        (1, prose(1, 50, ALPHABETS["aa"])),
        (2, prose(2, 50, ALPHABETS["cc"])),
        (3, None),
        (4, "42"),
        (5, "日本語"),
    ]
    docs_df = documents(spark, rows)
    filtered_df = language.filter_by_language(docs_df, model)
    assert get_physical_plan(filtered_df).count(
        "EvalPython"
    ) == 1 and "Exchange" not in get_physical_plan(filtered_df)
    assert_same_rows(filtered_df, documents(spark, rows[:2]))
    assert_same_rows(
        language.filter_by_language(docs_df, model, languages=["cc"]),
        documents(spark, rows[1:2]),
    )


def test_single_label_or_empty_training_set_gives_a_valid_model(spark):
    docs_df = documents(spark, [(1, "abc"), (2, "")])
    single_label_model, empty_model = (
        language.train(make_labelled_df(spark, rows))
        for rows in ([(1, "xyz", "aa")], [])
    )
    assert_same_rows(
        language.identify_languages(docs_df, single_label_model).select(
            "lang_pred", "score"
        ),
        [("aa", 1), ("und", 0)],
    )
    assert_same_rows(
        language.identify_languages(docs_df, empty_model).select("lang_pred", "score"),
        [("und", 0)] * 2,
    )
    assert_same_rows(
        language.filter_by_language(docs_df, empty_model),
        documents(spark, [(1, "abc")]),
    )
    assert (
        language.identify_languages(documents(spark, []), single_label_model).collect()
        == []
    )


def test_query_is_accurate_on_held_out_documents(spark, sample_dir):
    predictions_df = queries.predicted_languages(spark, sample_dir).filter("held_out")
    joined_df = predictions_df.join(
        read_table(spark, sample_dir, "documents"), "doc_id"
    )
    assert joined_df.selectExpr("avg(int(lang = lang_pred))").first()[0] > 0.97
