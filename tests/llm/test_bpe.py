"""Test tree-concatenation BPE against the `tokenizers` library and with encode/decode round trips."""

import hashlib
import os
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from shelfline.llm import bpe, queries
from shelfline.sources.parquet import create_report_df
from tests.llm.support import documents, edge_case_rows
from tests.support.compare import assert_same_rows
from tests.support.tables import read_rows

TEXT_FRAGMENTS = [
    *"aZ9 \n\t'.=é日😀 \x1c",
    "'s",
    "'ll",
    " the",
    "\r\n",
    "<|endoftext|>",
    "<|end",
    "ab",
]
REPEATED_FRAGMENTS = st.tuples(
    st.sampled_from(TEXT_FRAGMENTS), st.sampled_from([1, 1, 1, 2, 7, 150, 900])
).map(lambda pair: pair[0] * pair[1])


@pytest.fixture(scope="module")
def folder():
    return Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture(scope="module")
def tokenizer(folder):
    return bpe.ByteBpe.from_json((folder / queries.TOKENIZER_FILE).read_text())


@pytest.fixture(scope="module")
def library_ids(folder):
    reference_tokenizer = Tokenizer.from_file(str(folder / queries.TOKENIZER_FILE))
    return lambda text: reference_tokenizer.encode(
        text or "", add_special_tokens=False
    ).ids


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(st.lists(REPEATED_FRAGMENTS, max_size=25).map("".join), st.integers(20, 600))
def test_concatenated_leaves_match_reference_for_any_split(
    tokenizer, library_ids, text, leaf_chars
):
    leaves = [tokenizer.encode_leaf(leaf) for leaf in bpe.bisect_text(text, leaf_chars)]
    assert tokenizer.concatenate(leaves).tolist() == library_ids(text)


@pytest.mark.parametrize("length", [1_024, 1_025, 1_026, 2_049, 2_400_001])
def test_encodes_long_whitespace_runs(tokenizer, library_ids, length):
    text = "\n" * length + "x"
    leaves = [
        tokenizer.encode_leaf(leaf) for leaf in bpe.bisect_text(text, bpe.LEAF_CHARS)
    ]
    assert tokenizer.concatenate(leaves).tolist() == library_ids(text)


def test_rank_based_merges_match_reference_for_every_token(tokenizer, library_ids):
    texts = [token.decode(errors="ignore") for token in tokenizer.ranks]
    assert [
        text
        for text in texts
        if tokenizer.encode_leaf(text).tolist() != library_ids(text)
    ] == []


@pytest.mark.parametrize("leaf_chars", [bpe.LEAF_CHARS, 100])
def test_encode_decode_round_trips_every_row(spark, tokenizer, library_ids, leaf_chars):
    rows = [*edge_case_rows(), (1, "a" * 70_001), (2, " " * 40_000 + "<|endoftext|>")]
    decoded_df = bpe.encode(documents(spark, rows), tokenizer, leaf_chars, decoded=True)
    assert_same_rows(
        [(doc_id, tuple(ids), text) for doc_id, ids, text in decoded_df.collect()],
        [(doc_id, tuple(library_ids(text)), text or "") for doc_id, text in rows],
    )


def test_decode_handles_null_empty_and_invalid_utf8_sequences(spark, tokenizer):
    partial_utf8_ids = [tokenizer.ranks[b"\xe6"]]
    df = create_report_df(
        spark,
        [(None, "old"), ([], "old"), (partial_utf8_ids, "old")],
        "ids array<int>, text string",
    )
    assert_same_rows(bpe.decode(df, tokenizer).select("text"), [(None,), ("",), ("�",)])


def test_empty_input_returns_no_rows(spark, tokenizer):
    assert (
        bpe.decode(bpe.encode(documents(spark, []), tokenizer), tokenizer).collect()
        == []
    )


def test_rejects_non_byte_level_tokenizer(spark, folder):
    with pytest.raises(ValueError, match="byte-level"):
        bpe.ByteBpe.load(spark, str(folder / "word_bpe_49k.json"))


def test_query_digests_match_reference(spark, sample_dir, library_ids):
    def build_expected_row(doc):
        ids = library_ids(doc["text"])
        digests = [
            hashlib.sha256(text.encode()).hexdigest()
            for text in (",".join(map(str, ids)), doc["text"])
        ]
        return doc["doc_id"], len(ids), *digests

    assert_same_rows(
        queries.token_round_trip(spark, sample_dir),
        map(build_expected_row, read_rows(sample_dir, "documents")),
    )
