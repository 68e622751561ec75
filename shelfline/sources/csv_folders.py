"""Read and write folders of CSV files with headers, using Spark's built-in CSV source."""

import logging
from collections.abc import Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import partial
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from shelfline.errors import LoadError
from shelfline.sources.folders import Folder
from shelfline.sources.scratch import create_scratch_folder

# Quotes are escaped by doubling, and no other character is special. Spark's default escape is the backslash.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "encoding": "UTF-8",
}

# Multiline CSV files are not splittable, so cap the file size to limit the work per read task.
_RECORDS_PER_FILE = 50_000

_HEADER_BYTES = 8_192
_CONCURRENT_READS = 16

# Integer-valued doubles in this range are exact, but Spark would format them in scientific notation.
_LONG_CODE_RANGE = (1e7, 1e15)

_log = logging.getLogger(__name__)


def read_csv(
    spark: SparkSession,
    path: str,
    columns: Sequence[str],
    aliases: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read the given columns as strings from a CSV file or a folder of files with the same header.

    The header may list columns in any order and include extra ones. `aliases` maps a column to an alternative
    header name. Each file may use LF or CRLF line endings. Values are never misaligned: a mismatched header or
    a record with the wrong field count fails the job that reads it. Spark treats file names as glob patterns
    here, so names containing square brackets cause an error.
    """
    folder = Folder(spark, path)
    if not folder.names():
        raise LoadError(f"there is no CSV file at {path}")
    df = _read_by_line_ending(folder, path)
    header = df.columns
    column_mapping = {
        name: name if name in header else (aliases or {}).get(name) for name in columns
    }
    if missing := [
        name
        for name, source_name in column_mapping.items()
        if source_name not in header
    ]:
        raise LoadError(f"the header at {path} lacks {', '.join(missing)}")
    return df.select(*column_mapping.values()).toDF(*column_mapping)


def _read_by_line_ending(folder: Folder, path: str) -> DataFrame:
    """Read LF and CRLF files in separate scans, detecting each file's line ending from its first bytes.

    Spark's line ending auto-detection would convert CRLF inside quoted values to LF. To avoid that, split records
    on LF, skip blank CRLF lines by treating CR as the comment character, and strip the last column's trailing CR.
    """
    strict_options = {"multiLine": True, "enforceSchema": False, "mode": "FAILFAST"}
    reader = folder.spark.read.options(
        **_CSV_OPTIONS, **strict_options, lineSep="\n", comment="\r"
    )
    df = reader.csv(path)
    files = [unquote(file) for file in df.inputFiles()]
    with ThreadPoolExecutor(_CONCURRENT_READS) as pool:
        line_endings = dict(
            zip(
                files,
                pool.map(partial(_detect_line_ending, folder), files),
                strict=True,
            )
        )
    lf_files, crlf_files = (
        [file for file in files if line_endings[file] == ending]
        for ending in (b"\n", b"\r\n")
    )
    if not (lf_files and crlf_files):
        return (
            _strip_trailing_cr(df)
            if crlf_files or "".join(df.columns).endswith("\r")
            else df
        )

    lf_df = reader.csv(lf_files)
    crlf_df = _strip_trailing_cr(reader.csv(crlf_files))
    if None in line_endings.values() or lf_df.columns != crlf_df.columns:
        raise LoadError(f"the files at {path} do not share one header")
    return lf_df.union(crlf_df)


def _detect_line_ending(folder: Folder, file: str) -> bytes | None:
    """Return the header's line ending, empty bytes if there is none, or None if the first bytes are inconclusive."""
    head = folder.read_head(file, _HEADER_BYTES)
    header, line_feed, _ = head.partition(b"\n")
    if b"\0" in header or (not line_feed and len(head) == _HEADER_BYTES):
        return None
    return b"\r\n" if line_feed and header.endswith(b"\r") else line_feed


def _strip_trailing_cr(df: DataFrame) -> DataFrame:
    *other_columns, last_column = df.columns
    value = F.nullif(F.regexp_replace(df[len(other_columns)], r"\r\z", ""), F.lit(""))
    return df.select(
        *[df[index] for index in range(len(other_columns))],
        value.alias(last_column.rstrip("\r")),
    )


@contextmanager
def malformed_files_as_load_errors() -> Iterator[None]:
    """Re-raise a Spark file read failure in the block as a `LoadError` that names the file."""
    try:
        yield
    except Py4JJavaError as error:
        java_error = cause = error.java_exception
        if "FAILED_READ_FILE" not in str(java_error.getMessage()):
            raise
        while cause.getCause():
            cause = cause.getCause()
        raise LoadError(f"{java_error.getMessage()} {cause.getMessage()}") from error


def read_typed_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read `csv_writer` output and cast it to `schema`. Only empty fields are null; strings like 'NA' are kept."""
    df = read_csv(spark, path, schema.names)
    return df.select(*[df[field.name].cast(field.dataType) for field in schema])


def csv_writer(df: DataFrame) -> DataFrameWriter:
    """Return a CSV writer that preserves values, except that null, empty strings and NaN become empty fields.

    The caller sets the save mode and output path, as with `DataFrame.write`.
    """
    string_df = df.select(*[_as_text(df[field.name], field) for field in df.schema])
    return string_df.write.format("csv").options(
        **_CSV_OPTIONS,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        emptyValue="",
        maxRecordsPerFile=_RECORDS_PER_FILE,
    )


def export_csv(df: DataFrame, folder: str | None = None) -> str:
    """Write `df` as CSV to a new folder (in shared scratch space by default), then log and return its path."""
    folder = folder or (create_scratch_folder(df.sparkSession, "export") / "rows").path
    csv_writer(df).save(folder)
    _log.info("exported to %s", folder)
    return folder


def _as_text(value: Column, field: StructField) -> Column:
    text = value.cast("string")
    if field.dataType == DoubleType():
        is_long_code = F.abs(value).between(*_LONG_CODE_RANGE) & (
            value == F.rint(value)
        )
        text = F.when(is_long_code, value.try_cast("bigint").cast("string")).when(
            ~F.isnan(value), text
        )
    return text.alias(field.name)
