"""End-to-end pipeline tests on a synthetic corpus with one case for each stage."""

import pytest

import corpus_pipeline
from shelfline.llm import bpe, queries
from shelfline.sources.parquet import create_report_df
from tests.llm.support import edge_case_rows, prose, with_clashing_columns
from tests.support.compare import assert_same_rows

ITEM = prose(1, 30)
PASSAGE = prose(2, 60)
ARTICLE = prose(3, 5_000)

CORPUS = [
    (1, f"{prose(11, 40)}\n{PASSAGE}"),
    (2, f"{PASSAGE}\n{prose(12, 40)}"),
    (3, ARTICLE),
    (4, ARTICLE),
    (5, f"{ARTICLE} appended"),
    (6, f"{prose(16, 40)} {ITEM.upper()}"),
    (7, "12345 !!!"),
    *edge_case_rows(),
]
EXPECTED_ROWS = [
    CORPUS[0],
    (2, prose(12, 40)),
    CORPUS[2],
    *{row for row in edge_case_rows() if (row[1] or "").strip()},
]


@pytest.mark.parametrize(
    ("rows", "kept"),
    [(CORPUS, EXPECTED_ROWS), ([], [])],
    ids=["planted cases", "empty"],
)
def test_each_stage_removes_only_its_target_case(spark, tmp_path, rows, kept):
    labelled_rows = [
        (doc_id, text, None if doc_id == 2 else "xx") for doc_id, text in rows
    ]
    docs_df = with_clashing_columns(
        create_report_df(
            spark, labelled_rows, "doc_id bigint, text string, lang string"
        )
    )
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    create_report_df(spark, [(1, ITEM)], "item_id bigint, text string").write.parquet(
        str(tmp_path / "benchmark.parquet")
    )

    encoded_df = corpus_pipeline.run(spark, str(tmp_path))
    assert_same_rows(
        bpe.decode(encoded_df, queries.load_tokenizer(spark)).select("doc_id", "text"),
        kept,
    )


def test_drops_contaminated_documents_even_when_leaked_lines_are_duplicates(
    spark, tmp_path
):
    item = "\n".join(prose(seed, 16) for seed in (21, 22, 23))
    rows = [
        (doc_id, f"{prose(doc_id, 40)} {item} {prose(doc_id + 50, 40)}", "xx")
        for doc_id in (31, 32)
    ]
    docs_df = create_report_df(
        spark,
        [*rows, (33, prose(33, 80), "xx")],
        "doc_id bigint, text string, lang string",
    )
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    create_report_df(spark, [(1, item)], "item_id bigint, text string").write.parquet(
        str(tmp_path / "benchmark.parquet")
    )

    assert_same_rows(
        corpus_pipeline.run(spark, str(tmp_path)).select("doc_id"), [(33,)]
    )
