"""Parse landed CSV files loaded as text, one file per row, each with its own header.

Spark's CSV source applies the first file's header to every file and cannot report errors per file. Feeds
are subject to schema drift, so this module splits each file into records and maps columns by that file's header,
using built-in string functions. Dialect: commas, LF or CRLF, an optional byte-order mark, and double-quoted fields
with quotes escaped by doubling. Backslashes, and quotes inside an unquoted field, are literal characters.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, DataFrameReader
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StringType

from shelfline.functions.logic import first_matching_label
from shelfline.functions.parsing import cast_to_type

TEXT_COLUMN = "csv_text"
PROBLEM_COLUMN = "problem"

EMPTY_FILE = "empty_file"
UNCLOSED_QUOTE = "unclosed_quote"
MISSING_COLUMNS = "missing_columns"
TOO_MANY_FIELDS = "too_many_fields"

# No quantifier backtracks, so matching takes linear time and constant stack space regardless of field length.
# Character runs use atomic groups because Java scans those several times faster than `[...]*+`.
_QUOTED_CONTENT = r'(?>[^"]*)(?:""[^"]*)*+'
_QUOTED_START = rf'(?:"{_QUOTED_CONTENT}"?+)?+'
_FIELD = rf"{_QUOTED_START}(?>[^,\r\n]*)(?:\r(?!\n)[^,\r\n]*)*+"
_RECORD = rf"\G(?:\A\uFEFF)?+(?:\r?\n)*+(?!\z)({_FIELD}(?:,{_FIELD})*+)"
_FIELD_AFTER_COMMA = rf",({_QUOTED_START}[^,]*)"
_ENDS_INSIDE_QUOTES = rf'\A(?:{_FIELD},)*+"{_QUOTED_CONTENT}\z'
_QUOTED_FIELD = rf'(?s)\A"({_QUOTED_CONTENT})"?+(.*)'

# Records are repartitioned in chunks of this size so that one large file does not create a straggler task.
_RECORDS_PER_CHUNK = 256


def read_landed_files(
    reader: DataFrameReader | DataStreamReader, path: str
) -> DataFrame:
    """Read a feed folder as one row per file, with `file_name`, `feed_date`, `arrived_at` and `csv_text`.

    `reader` is `spark.read` or `spark.readStream`. Each file must be under 2 GB, in a `feed_date=yyyy-MM-dd` partition.
    """
    schema = "path string, modificationTime timestamp, length bigint, content binary, feed_date date"
    return reader.load(path, format="binaryFile", schema=schema).select(
        F.substring_index("path", "/", -1).alias("file_name"),
        "feed_date",
        F.col("modificationTime").cast("timestamp_ntz").alias("arrived_at"),
        F.col("content").cast("string").alias(TEXT_COLUMN),
    )


def header_names(text: Column) -> Column:
    """Return the column names in a file's first record, or an empty array if it has no records."""
    return _parse_header(F.nullif(F.regexp_extract(text, _RECORD, 1), F.lit("")))


def extract_records(
    files_df: DataFrame,
    columns: Sequence[str],
    aliases: Mapping[str, str] | None = None,
) -> DataFrame:
    """Parse files into one row per record, passing through every column of `files_df` except the CSV text.

    Each row has `columns` as strings (null for missing values and omitted trailing fields), its
    `record_number` within the file, and its `record_text`. `problem` is null for a valid record and
    `TOO_MANY_FIELDS` for one with more fields than its header. An unparseable file produces a single row
    with `EMPTY_FILE`, `UNCLOSED_QUOTE` or `MISSING_COLUMNS` and no record. `aliases` maps a column to an
    alternative header name.
    """
    passthrough_cols = [name for name in files_df.columns if name != TEXT_COLUMN]
    accepted_names = [[name, (aliases or {}).get(name, name)] for name in columns]
    records_df = _split_into_records(files_df, accepted_names, passthrough_cols)
    chunk_id = F.floor(F.col("record_number") / _RECORDS_PER_CHUNK)
    fields_df = records_df.repartition(*passthrough_cols, chunk_id).withColumn(
        "fields", _split_raw_fields(F.col("record_text"))
    )

    size_error = F.when(F.size("fields") > F.col("header_size"), TOO_MANY_FIELDS)
    values = F.transform(
        F.transform("places", lambda index: F.get("fields", index)), _unquote
    )
    parsed_df = fields_df.withColumns(
        {PROBLEM_COLUMN: F.coalesce(PROBLEM_COLUMN, size_error), "values": values}
    ).selectExpr(
        *passthrough_cols,
        "record_number",
        "record_text",
        PROBLEM_COLUMN,
        *[f"values[{index}] AS `{name}`" for index, name in enumerate(columns)],
    )
    return parsed_df.withColumns(
        {name: cast_to_type(name, StringType()) for name in columns}
    )


def _split_into_records(
    files_df: DataFrame,
    accepted_names: list[list[str]],
    passthrough_cols: Sequence[str],
) -> DataFrame:
    """Explode files into records. `places` holds each requested column's zero-based index in the file's header."""
    records = F.col("records")
    header = F.col("header")

    def find_header_index(names: Column) -> Column:
        return (
            F.array_position(header, F.get(F.array_intersect(names, header), 0)) - 1
        ).cast("int")

    header_indices = F.transform(F.lit(accepted_names), find_header_index)
    file_error = first_matching_label(
        {
            EMPTY_FILE: F.size(records) == 0,
            UNCLOSED_QUOTE: F.try_element_at(records, F.lit(-1)).rlike(
                _ENDS_INSIDE_QUOTES
            ),
            MISSING_COLUMNS: F.exists("places", F.isnull),
        }
    )
    body = F.when(
        F.isnull(PROBLEM_COLUMN), F.slice(records, 2, F.size(records))
    ).otherwise(F.array(F.lit(None)))
    return (
        files_df.select(
            *passthrough_cols,
            F.regexp_extract_all(
                F.coalesce(TEXT_COLUMN, F.lit("")), F.lit(_RECORD)
            ).alias("records"),
        )
        .withColumn("header", _parse_header(F.get(records, 0)))
        .withColumns({"places": header_indices, "header_size": F.size(header)})
        .withColumn(PROBLEM_COLUMN, file_error)
        .select(
            *passthrough_cols,
            PROBLEM_COLUMN,
            "places",
            "header_size",
            F.posexplode(body).alias("position", "record_text"),
        )
        .withColumn(
            "record_number", F.when(F.isnull(PROBLEM_COLUMN), F.col("position") + 1)
        )
    )


def _split_raw_fields(record: Column) -> Column:
    return F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(_FIELD_AFTER_COMMA))


def _parse_header(header: Column) -> Column:
    return F.coalesce(F.transform(_split_raw_fields(header), _unquote), F.array())


def _unquote(field: Column) -> Column:
    """Strip a field's enclosing quotes and unescape doubled quotes. Text after the closing quote is preserved."""
    quote, escaped_quote = F.lit('"'), F.lit('""')
    inner = F.substring(field, 2, F.length(field) - 2)
    ends_with_closing_quote = field.endswith(quote) & ~F.replace(
        inner, escaped_quote
    ).contains(quote)
    content, trailing_text = (
        F.regexp_extract(field, _QUOTED_FIELD, group) for group in (1, 2)
    )
    return (
        F.when(~field.startswith(quote), field)
        .when(ends_with_closing_quote, F.replace(inner, escaped_quote, quote))
        .otherwise(F.concat(F.replace(content, escaped_quote, quote), trailing_text))
    )
