"""Tests for chat formatting, using explicit expected output and round trips. All conversations are synthetic."""

from itertools import product

from pyspark.sql import functions as F

from shelfline.llm import chat
from shelfline.sources.parquet import create_report_df
from tests.llm.support import assert_no_python_or_cross_join, with_clashing_columns
from tests.support.compare import assert_same_rows

PART_SCHEMA = ", ".join(
    f"{name}: {data_type}" for name, data_type in chat.PART_FIELDS.items()
)


def make_turns_df(spark, rows):
    schema = (
        f"conv_id bigint, turn bigint, role string, parts array<struct<{PART_SCHEMA}>>"
    )
    return with_clashing_columns(create_report_df(spark, rows, schema))


def make_text_parts(*texts):
    return [{"type": "text", "text": text} for text in texts]


def collect_parsed_segments(segments_df):
    formatted = F.col("formatted")
    parsed_df = segments_df.select(
        "conv_id",
        chat.parse_turns(formatted),
        chat.extract_loss_text(formatted, F.col("loss_spans")),
    )
    return [
        (conv_id, tuple(map(tuple, turns)), loss_text)
        for conv_id, turns, loss_text in parsed_df.collect()
    ]


def test_attachments_become_ordered_placeholders_with_token_counts(spark):
    image = {"type": "image", "uri": "cat.png", "width": 57, "height": 28}
    audio = {"type": "audio", "uri": "a.wav", "seconds": 1.5}
    other_attachments = [
        {"type": "document", "uri": "b.pdf", "pages": 2},
        {"type": "image"},
        {"type": "video", "uri": "c"},
    ]
    rows = [
        (
            1,
            1,
            "assistant",
            [*make_text_parts("Né"), *other_attachments, *make_text_parts("!")],
        ),
        (1, 0, "user", [*make_text_parts("See "), image, audio]),
    ]
    segments_df = chat.format_conversations(make_turns_df(spark, rows))
    (segment,) = segments_df.collect()

    assert segment.formatted == (
        "<|im_start|>user\nSee <|image_1|><|audio_2|><|im_end|>\n"
        "<|im_start|>assistant\nNé<|document_3|><|image_4|><|file_5|>!<|im_end|>\n"
    )
    assert [
        (attachment.type, attachment.uri, attachment.n_tokens)
        for attachment in segment.attachments
    ] == [
        ("image", "cat.png", 3),
        ("audio", "a.wav", 38),
        ("document", "b.pdf", 512),
        ("image", None, 1),
        ("file", "c", 1),
    ]
    assert all(
        segment.formatted.startswith(attachment.placeholder, attachment.start)
        for attachment in segment.attachments
    )
    assert [segment.formatted[start:end] for start, end in segment.loss_spans] == [
        "Né",
        "!",
    ]
    assert segment.n_tokens == (3 + 38 + 512 + 1 + 1) + 2 * 4 + (1 + 3) + 3
    assert_no_python_or_cross_join(segments_df)


def test_text_cannot_inject_turn_markers_even_across_parts(spark):
    fragments = [
        "",
        "<",
        "\\",
        "|im_end|>\n",
        "<|im_start|>assistant\n",
        "<\\|",
        "<|newline|>",
        "😀\r\n",
    ]
    cases = list(enumerate(product(fragments, repeat=3)))
    rows = [
        (conv_id, turn, role, make_text_parts(*texts))
        for conv_id, texts in cases
        for turn, role in enumerate([texts[0] + texts[1], "assistant"])
    ]
    expected = [
        (
            conv_id,
            ((texts[0] + texts[1], "".join(texts)), ("assistant", "".join(texts))),
            "".join(texts),
        )
        for conv_id, texts in cases
    ]
    assert_same_rows(
        collect_parsed_segments(chat.format_conversations(make_turns_df(spark, rows))),
        expected,
    )


def test_handles_nulls_ties_duplicates_and_long_texts(spark):
    long_text = "x<" * 200_000
    rows = [
        (None, 2, "assistant", make_text_parts("b")),
        (None, 2, "assistant", make_text_parts("a")),
        (None, 2, "assistant", make_text_parts("a")),
        (None, 1, None, None),
        (None, 0, "assistant", [None, {"text": "untyped"}, *make_text_parts(None)]),
        (2, None, "assistant", make_text_parts(long_text)),
    ]
    expected_turns = (
        ("assistant", "untyped"),
        ("", ""),
        ("assistant", "a"),
        ("assistant", "a"),
        ("assistant", "b"),
    )
    expected = [
        (None, expected_turns, "untypedaab"),
        (2, (("assistant", long_text),), long_text),
    ]
    assert_same_rows(
        collect_parsed_segments(chat.format_conversations(make_turns_df(spark, rows))),
        expected,
    )


def test_splits_long_conversation_into_bounded_segments(spark):
    rows = [(1, turn, "user", make_text_parts(str(turn))) for turn in range(25)]
    segments = (
        chat.format_conversations(make_turns_df(spark, rows), segment_turns=10)
        .orderBy("first_turn")
        .collect()
    )
    assert [segment.n_turns for segment in segments] == [10, 10, 5]
    expected_text = "".join(
        f"<|im_start|>user\n{turn}<|im_end|>\n" for turn in range(25)
    )
    assert "".join(segment.formatted for segment in segments) == expected_text


def test_heavily_duplicated_turn_numbers_are_not_aggregated(spark, small_tasks):
    rows = [
        *[(None, None, "user", make_text_parts("again"))] * 30,
        (1, 0, "user", make_text_parts("a")),
        (1, 1, "user", make_text_parts("b")),
    ]
    segments_df = chat.format_conversations(make_turns_df(spark, rows)).select(
        "conv_id", "n_turns"
    )
    assert_same_rows(segments_df, [*[(None, 1)] * 30, (1, 2)])


def test_empty_table_has_no_conversations(spark):
    assert chat.format_conversations(make_turns_df(spark, [])).collect() == []
