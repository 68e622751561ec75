"""Tests for the license classifier on held-out text."""

import textwrap
from itertools import combinations

import pytest

from shelfline.llm import licenses
from shelfline.llm.license_texts import TEMPLATES
from shelfline.sources.parquet import read_table
from tests.llm.support import (
    assert_no_python_or_cross_join,
    documents,
    edge_case_rows,
    prose,
)
from tests.support.compare import assert_same_rows
from tests.support.tables import read_rows

# Synthetic test data.
HELD_OUT_TEXTS = {
    "Copyright 2020 Example Ltd. This library is released under the MIT license; see the file.": "MIT",
    'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file otherwise.': "Apache",
    "THIS!! WORK!! IS!! LICENSED!! UNDER!! THE!! GNU!! GENERAL!! PUBLIC!! LICENSE,!! VERSION!! 3.!!": "GPL",
    "The tool is licensed under the GNU General Public License, version 2 or later.": "GPL",
    "The parser is licensed under the GNU Lesser General Public License.": "LGPL",
    "Server code licensed under the GNU Affero General Public License v3.": "AGPL",
    "Photo by A. Sample, licensed under CC BY-SA 3.0.": "CC-BY-SA",
    "Map data licensed under CC BY 4.0": "CC-BY",
    f"{prose(1, 300)} Licensed under CC BY-NC 4.0. {prose(2, 300)}": "CC-BY-NC",
    "© 2021 Example Inc. All Rights Reserved": "proprietary",
    "She has a license to sell insurance in two states.": None,
    "Er kommt mit seinem Hund.": None,
    "Tables were reserved for the civil rights group.": None,
    "The Apache tribes lived in the southwest.": None,
    "Public transport is free in general, as of version 3 of the timetable.": None,
}


@pytest.fixture(scope="module")
def model(spark):
    return licenses.train(licenses.generate_training_paragraphs(spark))


def families(result_df):
    return [(row.doc_id, tuple(row.families)) for row in result_df.collect()]


def test_classifies_license_families_and_rejects_hard_negatives(spark, model):
    cases = [
        *HELD_OUT_TEXTS.items(),
        *((text, family) for family, texts in TEMPLATES.items() for text in texts),
    ]
    result_df = licenses.scan(
        documents(spark, enumerate(text for text, _ in cases)), model
    )
    families_by_text = [
        (cases[doc_id][0][:150], family_names)
        for doc_id, family_names in families(result_df)
    ]
    assert_same_rows(
        families_by_text,
        [(text[:150], (family,) if family else ()) for text, family in cases],
    )
    assert_no_python_or_cross_join(result_df)


def test_hard_wrapped_notices_are_found_once(spark, model):
    header = (
        "MIT License\n\n"
        "Permission is hereby granted, free of charge, to any person obtaining a copy\n"
        'of this software and associated documentation files (the "Software"), to deal\n'
        "in the Software without restriction, including without limitation the rights"
    )
    cases = [(header, "MIT"), (textwrap.indent(header, " * ", lambda _: True), "MIT")]
    cases += [
        (f"Hello.\n\n{textwrap.fill(TEMPLATES[family][-1], 40)}", family)
        for family in ("BSD", "ISC", "GPL", "LGPL")
    ]
    results = licenses.scan(
        documents(spark, enumerate(text for text, _ in cases)), model
    ).collect()
    notices = [
        (row.doc_id, notice.paragraph, notice.family)
        for row in results
        for notice in row.notices
    ]
    assert_same_rows(
        notices, [(doc_id, 2, family) for doc_id, (_, family) in enumerate(cases)]
    )


def test_finds_multiple_notices_on_one_line(spark, model):
    family_names = sorted(
        [
            "MIT",
            "Apache",
            "BSD",
            "ISC",
            "GPL",
            "MPL",
            "CC-BY-NC",
            "public-domain",
            "proprietary",
        ]
    )
    groups = [
        *combinations(family_names, 2),
        ("Apache", "MIT", "proprietary"),
        ("GPL", "LGPL"),
    ]
    cases = {
        " ".join(TEMPLATES[family][0] for family in group): group for group in groups
    }
    # Synthetic test data.
    cases["Released under the MIT License or the Apache License, Version 2.0."] = (
        "Apache",
        "MIT",
    )
    cases["Released under the Apache License, Version 2.0."] = ("Apache",)
    result_df = licenses.scan(documents(spark, enumerate(cases)), model)
    assert_same_rows(families(result_df), list(enumerate(cases.values())))


def test_most_weights_are_zero(model):
    weights = [weight for row in model.features.collect() for weight in row.weights]
    assert weights.count(0) > len(weights) / 2


def test_prediction_requires_a_template_match(spark, model):
    docs_df = documents(spark, [(1, "Is the GNU Affero General Public any good?")])
    assert families(
        licenses.scan(docs_df, model, min_probability=0, min_similarity=0)
    ) == [(1, ("AGPL",))]
    assert families(licenses.scan(docs_df, model, min_probability=0)) == [(1, ())]


def test_each_row_lists_its_own_notices_by_paragraph(spark, model):
    text = "Hello.\nAll rights reserved.\n\nReleased under the MIT License."
    results = licenses.scan(
        documents(spark, [*edge_case_rows(), (906, text), (906, text), (None, text)]),
        model,
    ).collect()
    notices = ((1, "proprietary", 1.0), (3, "MIT", 1.0))
    assert_same_rows(
        [
            (
                row.doc_id,
                tuple(
                    (notice.paragraph, notice.family, notice.similarity)
                    for notice in row.notices
                ),
            )
            for row in results
        ],
        [
            *((doc_id, ()) for doc_id, _ in edge_case_rows()),
            (906, notices),
            (906, notices),
            (None, notices),
        ],
    )


def test_empty_table_has_no_notices(spark, model):
    assert licenses.scan(documents(spark, []), model).collect() == []


def test_finds_exactly_the_expected_notices_in_sample_corpus(spark, sample_dir, model):
    keywords = {
        "Apache": "apache",
        "CC-BY-NC": "by-nc",
        "GPL": "general",
        "MIT": "released",
        "proprietary": "reserved",
    }
    expected = [
        (
            doc["doc_id"],
            tuple(
                family
                for family, keyword in keywords.items()
                if keyword in doc["text"].lower()
            ),
        )
        for doc in read_rows(sample_dir, "documents")
    ]
    assert_same_rows(
        families(licenses.scan(read_table(spark, sample_dir, "documents"), model)),
        expected,
    )
