"""Tests for CSV ingestion and export. The malformed files are synthetic."""

import gzip
import itertools
from collections import Counter, defaultdict
from datetime import date
from operator import itemgetter

import pytest

from shelfline.errors import LoadError
from shelfline.jobs import handoff, ingest
from shelfline.plans import feeds, streams
from shelfline.products.model import FEED_COLUMNS, run_time
from shelfline.sources import csv_text
from shelfline.sources.csv_folders import (
    csv_writer,
    malformed_files_as_load_errors,
    read_csv,
    read_typed_csv,
)
from shelfline.sources.parquet import read_table, create_report_df
from shelfline.streaming.files import ingest_files
from tests.support.by_hand import read_file, split_csv, type_record
from tests.support.compare import assert_same_rows
from tests.support.tables import make_df, read_rows

HEADER = ",".join(FEED_COLUMNS)


def all_strings(alphabet, max_length):
    return [
        "".join(chars)
        for length in range(1, max_length + 1)
        for chars in itertools.product(alphabet, repeat=length)
    ]


def test_parser_matches_reference_for_all_short_strings(spark):
    texts = ["x,y\n" + body for body in all_strings('a,"\n\r', 6)]
    expected = []
    for file_id, text in enumerate(texts):
        (_, *records), has_unclosed_quote = split_csv(text)
        if has_unclosed_quote:
            expected.append((file_id, None, csv_text.UNCLOSED_QUOTE, None, None))
            continue
        for position, record in enumerate(records, start=1):
            error = csv_text.TOO_MANY_FIELDS if len(record) > 2 else None
            expected.append(
                (
                    file_id,
                    position,
                    error,
                    *[value or None for value in [*record, ""][:2]],
                )
            )

    files_df = create_report_df(spark, enumerate(texts), "id bigint, csv_text string")
    assert_same_rows(
        csv_text.extract_records(files_df, ["x", "y"]).drop("record_text"), expected
    )


def test_large_fields_and_files_are_not_truncated(spark):
    value = 'line "one",\r\n' * 100_000
    text = 'x,y\n"' + value.replace('"', '""') + '",end\n' + "a,b\n" * 50_000
    df = csv_text.extract_records(
        create_report_df(spark, [(1, text)], "id bigint, csv_text string"), ["x", "y"]
    )
    assert_same_rows(
        df.groupBy("x", "y").count(), [(value, "end", 1), ("a", "b", 50_000)]
    )


def test_extract_matches_reference(spark, data_dir):
    expected = [
        (file["file_id"], *record.values())
        for file in read_rows(data_dir, "feed_files")
        for record in read_file(file["csv_text"]) or []
        if record
    ]
    assert_same_rows(feeds.csv_extract(spark, data_dir), expected)


def test_header_audit_matches_reference(spark, data_dir):
    expected, seen = [], set()
    for file in sorted(
        read_rows(data_dir, "feed_files"),
        key=lambda file: (file["arrived_at"], file["file_id"]),
    ):
        header = next(iter(split_csv(file["csv_text"])[0]), [])
        positions = [header.index(name) for name in FEED_COLUMNS if name in header]
        missing = ",".join(name for name in FEED_COLUMNS if name not in header)
        extra = ",".join(name for name in header if name not in FEED_COLUMNS)
        expected.append(
            (
                file["file_id"],
                len(header),
                missing,
                extra,
                positions != sorted(positions),
                file["file_name"] in seen,
            )
        )
        seen.add(file["file_name"])
    assert_same_rows(feeds.feed_header_audit(spark, data_dir), expected)


def test_reconciliation_matches_reference_counts(spark, data_dir):
    by_day = defaultdict(Counter)
    for file in read_rows(data_dir, "feed_files"):
        records = read_file(file["csv_text"])
        statuses = [
            (
                "overlong"
                if not record
                else "stored" if type_record(record) else "untypable"
            )
            for record in records or []
        ]
        by_day[file["feed_date"]].update(
            statuses, files=1, refused=int(records is None), expected=len(statuses)
        )
    get_counts = itemgetter(
        "files", "refused", "expected", "overlong", "untypable", "stored"
    )
    expected = [
        (day, *get_counts(n), not n["refused"] and n["stored"] == n["expected"])
        for day, n in by_day.items()
    ]
    assert_same_rows(feeds.load_reconcile(spark, data_dir), expected)


def test_streaming_ingest_deduplicates_files(spark, data_dir):
    distinct = {
        (file["file_name"], file["feed_date"], file["csv_text"])
        for file in read_rows(data_dir, "feed_files")
    }
    expected = [
        (name, *typed_values, run_time(day))
        for name, day, text in distinct
        for record in read_file(text) or []
        if record and (typed_values := type_record(record))
    ]
    assert_same_rows(streams.stream_feed_ingest(spark, data_dir), expected)


def test_export_round_trips_all_short_strings(spark, tmp_path):
    df = create_report_df(
        spark,
        [(text, text) for text in all_strings('a,"\n\r\\ #\0', 4)],
        "x string, y string",
    )
    csv_writer(df).save(str(tmp_path / "out"))
    assert_same_rows(read_typed_csv(spark, str(tmp_path / "out"), df.schema), df)


def test_export_avoids_scientific_notation_and_leaves_missing_values_empty(
    spark, tmp_path
):
    df = create_report_df(
        spark,
        [(4006381333931.0, float("nan"), "", None)],
        "a double, b double, c string, d string",
    )
    csv_writer(df).save(str(tmp_path / "out"))
    assert [file.read_text() for file in (tmp_path / "out").glob("*.csv")] == [
        "a,b,c,d\n4006381333931,,,\n"
    ]


def test_export_overwrites_previous_output(spark, awkward_dir, tmp_path):
    ids_df = read_table(spark, awkward_dir, "raw_products").select(
        "row_index", "product_id"
    )
    output_dir = str(tmp_path / "out")
    for df in (ids_df, ids_df.filter("product_id = 1")):
        csv_writer(df).mode("overwrite").save(output_dir)
        assert_same_rows(read_typed_csv(spark, output_dir, ids_df.schema), df)


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
@pytest.mark.parametrize("last_name", ["index", '"index"'])
def test_read_csv_maps_columns_by_name_and_preserves_quoted_newlines(
    spark, tmp_path, line_end, last_name
):
    lines = [
        f"\ufeffy,extra,{last_name}",
        '"a,\r\n""b""",0, 1 ',
        "",
        'c,0,"d\r\ne"',
        "f,0,",
        "",
    ]
    (tmp_path / "my feed.csv").write_bytes(line_end.join(lines).encode())
    expected = [(" 1 ", 'a,\r\n"b"'), ("d\r\ne", "c"), (None, "f")]
    assert_same_rows(
        read_csv(spark, str(tmp_path), ["x", "y"], aliases={"x": "index"}), expected
    )


def test_read_csv_allows_mixed_line_endings_but_rejects_mismatched_headers(
    spark, tmp_path
):
    files = {
        "a 1.csv": 'x,y\n1,"a\r\nb"\n',
        "b %.csv": 'x,y\r\n2,"c\r\nd"\r\n3,e\r\n',
        "c.csv": "x,y",
        "d.csv": "",
    }
    for name, text in files.items():
        (tmp_path / name).write_bytes(text.encode())
    assert_same_rows(
        read_csv(spark, str(tmp_path), ["x", "y"]),
        [("1", "a\r\nb"), ("2", "c\r\nd"), ("3", "e")],
    )

    (tmp_path / "b %.csv").write_bytes(b"y,x\r\n2,c\r\n")
    with pytest.raises(LoadError, match="one header"):
        read_csv(spark, str(tmp_path), ["x", "y"])


@pytest.mark.parametrize("line_end", [b"\n", b"\r\n"])
def test_read_csv_supports_gzip_with_lf_or_crlf(spark, tmp_path, line_end):
    file = tmp_path / "feed.csv.gz"
    file.write_bytes(gzip.compress(line_end.join([b"x,y", b"1,a", b""]), mtime=0))
    assert_same_rows(read_csv(spark, str(file), ["x", "y"]), [("1", "a")])


def test_read_csv_raises_on_missing_feed_or_column(spark, tmp_path):
    with pytest.raises(LoadError, match="no CSV file"):
        read_csv(spark, str(tmp_path / "absent"), ["x"])
    (tmp_path / "feed.csv").write_text("x,Y\n1,2\n")
    with pytest.raises(LoadError, match="lacks y"):
        read_csv(spark, str(tmp_path), ["x", "y"])


@pytest.mark.parametrize(
    ("text", "problem"),
    [
        ("y,x\n2,1\n", "header does not conform"),
        ("x,y\n1,2,3\n", "Malformed"),
        ('x,y\n"cut off', "Malformed"),
    ],
)
def test_malformed_file_fails_the_load_instead_of_shifting_values(
    spark, tmp_path, text, problem
):
    (tmp_path / "one.csv").write_text("x,y\n1,2\n")
    (tmp_path / "two.csv").write_text(text)
    with pytest.raises(LoadError, match=problem), malformed_files_as_load_errors():
        read_csv(spark, str(tmp_path), ["x"]).collect()


def test_export_extracts_is_idempotent_and_adds_only_late_records(spark, tmp_path):
    day = date(2024, 3, 1)
    empty_day = date(2024, 3, 2)
    first = {
        "file_name": "a.csv",
        "feed_date": day,
        "csv_text": f'{HEADER}\r\n1," u\r\nv"\r\n1," u\r\nv"\r\n',
    }
    rejected = {
        "file_name": "b.csv",
        "feed_date": empty_day,
        "csv_text": "wrong,header\n1,2",
    }
    late = {"file_name": "c.csv", "feed_date": day, "csv_text": f"{HEADER}\n2,w"}
    (tmp_path / "notes.txt").write_text("not the job's")

    for files, n_files, n_records in ([first, first, rejected], 1, 2), *[
        ([first, late, rejected], 2, 3)
    ] * 2:
        extracts = handoff.export_extracts(
            make_df(spark, "feed_files", files), str(tmp_path)
        )
        assert extracts == {day: (f"file:{tmp_path}/20240301", n_records)}
        manifest_store = handoff.open_manifest_store(spark, str(tmp_path))
        expected = [(day, "20240301", n_files, n_records), (empty_day, None, 0, 0)]
        assert_same_rows(manifest_store.read(handoff.MANIFEST_TABLE), expected)
        assert_same_rows(
            manifest_store.read(ingest.UNREADABLE_TABLE).select("file_name"),
            [("b.csv",)],
        )

    records_df = ingest.read_records(
        spark, handoff.find_extract(spark, str(tmp_path), day), day
    )
    assert_same_rows(
        records_df.select("row_index", "url"),
        [("1", " u\r\nv"), ("1", " u\r\nv"), ("2", "w")],
    )
    assert (tmp_path / "notes.txt").exists()
    with pytest.raises(LoadError, match="holds 3 records"):
        handoff.export_extracts(make_df(spark, "feed_files", [late]), str(tmp_path))
