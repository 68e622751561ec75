"""Deduplicate repeated runs of lines using a suffix array over line ids.

Documents are ordered by id, nulls first. A run of whole lines is a duplicate if the same lines also start at an
earlier position, in the same document or another. Duplicate runs of at least `min_chars` characters are removed,
as is every duplicate of a boilerplate line, however short. A line is boilerplate if it contains a letter or digit
and its duplicates total at least `min_chars` characters. The first occurrence of every line is kept. Outside long
duplicate runs, so are infrequent short repeats, blank lines and punctuation-only lines, such as a closing brace.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfline.llm import suffix_array
from shelfline.llm.checkpoints import checkpoint
from shelfline.llm.documents import deduplicate_documents, document_key, text_or_empty
from shelfline.llm.expressions import let
from shelfline.operators.skew import find_hot_keys_from_counts, salted_join

MIN_CHARS = 50


def _find_candidate_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    """Return contiguous segments of lines that each occur more than once, as sequences of line ids.

    A duplicate run cannot span a unique line, so the suffix array needs only these segments, and only those that
    are long enough or contain boilerplate. `chars_left` counts from the start of a line to the end of its segment.
    """
    split_docs = docs.select(
        document_key(), F.split(text_or_empty(), "\n").alias("lines")
    )
    lines = split_docs.select(
        "doc", F.posexplode_outer("lines").alias("position", "line")
    )
    has_word = F.col("line").rlike(r"[\p{L}\p{N}]")
    lines = lines.withColumns(
        {
            "symbol": F.xxhash64("line"),
            "n_chars": F.length("line"),
            "has_word": has_word,
        }
    )
    lines = checkpoint(lines.drop("line").distinct())
    line_keys = ["symbol", "n_chars"]
    duplicate_counts = checkpoint(lines.groupBy(line_keys).count().filter("count > 1"))
    hot_keys = find_hot_keys_from_counts(duplicate_counts, line_keys)
    is_boilerplate = F.col("has_word") & (
        (F.col("count") - 1) * F.col("n_chars") >= min_chars
    )

    doc_window = Window.partitionBy("doc").orderBy(F.desc("position"))
    segment_window = Window.partitionBy("doc", "stretch").orderBy(F.desc("position"))
    full_segment_window = segment_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    segment_columns = {
        "length": F.row_number().over(segment_window),
        "chars_left": F.sum("n_chars").over(segment_window),
        "stretch_chars": F.sum("n_chars").over(full_segment_window),
        "has_boilerplate": F.bool_or("is_boilerplate").over(full_segment_window),
        "sequence": F.struct("doc", "stretch"),
    }
    return (
        salted_join(
            lines,
            duplicate_counts,
            line_keys,
            "inner",
            hot_keys,
            spread_by=["doc", "position"],
        )
        .select("doc", "position", *line_keys, is_boilerplate.alias("is_boilerplate"))
        .withColumn("stretch", F.col("position") + F.row_number().over(doc_window))
        .withColumns(segment_columns)
        .filter((F.col("stretch_chars") >= min_chars) | F.col("has_boilerplate"))
        .select(
            "sequence",
            "position",
            "symbol",
            "length",
            "n_chars",
            "chars_left",
            "is_boilerplate",
        )
    )


def _find_duplicate_runs(docs: DataFrame, min_chars: int) -> DataFrame:
    if min_chars < 1:
        raise ValueError("min_chars must be at least 1")
    duplicates = suffix_array.find_previous_occurrences(
        suffix_array.build(_find_candidate_lines(docs, min_chars))
    )
    # Duplicate runs ending on the same line are suffixes of the longest one, and that line itself starts a duplicate.
    endpoints = F.array(
        F.struct(
            (F.col("position") + F.col("n_copied") - 1).alias("last_line"),
            F.col("position").alias("first_line"),
            F.col("chars_left").alias("from_start"),
            F.lit(None).alias("beyond_end"),
            F.lit(None).alias("boilerplate_chars"),
        ),
        F.struct(
            F.col("position").alias("last_line"),
            F.lit(None).alias("first_line"),
            F.lit(None).alias("from_start"),
            (F.col("chars_left") - F.col("n_chars")).alias("beyond_end"),
            F.when(F.col("is_boilerplate"), F.col("n_chars")).alias(
                "boilerplate_chars"
            ),
        ),
    )
    runs = (
        duplicates.select("sequence.doc", F.inline(endpoints))
        .repartition("doc")
        .groupBy("doc", "last_line")
        .agg(
            F.min("first_line").alias("first_line"),
            (F.max("from_start") - F.max("beyond_end")).alias("n_chars"),
            F.max("boilerplate_chars").alias("boilerplate_chars"),
        )
    )
    is_long = F.col("n_chars") >= min_chars
    last_line = F.col("last_line")
    descending_window = Window.partitionBy("doc").orderBy(F.desc("last_line"))
    in_long_run = (
        F.min(F.when(is_long, F.col("first_line"))).over(descending_window) <= last_line
    )
    first_line = F.when(is_long, F.col("first_line")).otherwise(last_line)
    return (
        runs.withColumn("in_long_run", F.coalesce(in_long_run, F.lit(False)))
        .filter(is_long | (F.isnotnull("boilerplate_chars") & ~F.col("in_long_run")))
        .select(
            "doc",
            first_line.alias("first_line"),
            (last_line - first_line + 1).cast("int").alias("n_lines"),
            F.when(is_long, F.col("n_chars"))
            .otherwise(F.col("boilerplate_chars"))
            .alias("n_chars"),
        )
    )


def find_repeated_runs(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """Return maximal duplicate runs: `doc_id`, zero-based `first_line`, `n_lines` and `n_chars` (excluding newlines).

    Runs that duplicate different sources may overlap. Null and empty texts have no runs. Duplicate rows count as
    one document and are not matched against each other. A boilerplate line outside a long run forms its own run.
    """
    return _find_duplicate_runs(docs, min_chars).select(
        "doc.doc_id", "first_line", "n_lines", "n_chars"
    )


def delete_repeated_runs(
    docs: DataFrame, min_chars: int = MIN_CHARS, drop_emptied: bool = False
) -> DataFrame:
    """Remove duplicate runs from the documents, updating only `text` and, if present, `n_chars`.

    Duplicate rows are reduced to one. Null and empty texts are unchanged. A document left with only whitespace
    is kept unless `drop_emptied` is set.
    """
    runs = F.sort_array(F.collect_list(F.struct("first_line", "n_lines"))).alias("runs")
    docs_with_runs = deduplicate_documents(docs).join(
        _find_duplicate_runs(docs, min_chars).groupBy("doc").agg(runs), "doc", "left"
    )
    cleaned_docs = docs_with_runs.select(
        "row",
        F.when(
            F.isnotnull("runs"), _remove_runs(F.col("row.text"), F.col("runs"))
        ).alias("rest"),
    )

    updated_row = F.col("row").withField("text", F.col("rest"))
    if "n_chars" in docs.columns:
        updated_row = updated_row.withField(
            "n_chars", F.length("rest").try_cast(docs.schema["n_chars"].dataType)
        )
    if drop_emptied:
        updated_row = F.when(F.col("rest").rlike(r"\S"), updated_row)
    output_row = F.when(F.isnull("rest"), F.col("row")).otherwise(updated_row)
    return cleaned_docs.select(F.inline(F.array_compact(F.array(output_row))))


def _remove_runs(text: Column, runs: Column) -> Column:
    """Concatenate the lines outside `runs`. Maximal runs sorted by start are also sorted by end."""

    def slice_between_runs(lines: Column) -> Column:
        starts = F.array_prepend(
            F.transform(runs, lambda run: run["first_line"] + run["n_lines"]), 0
        )
        ends = F.array_append(runs["first_line"], F.size(lines))
        return F.zip_with(
            starts,
            ends,
            lambda start, end: F.slice(
                lines, start + 1, F.greatest(end - start, F.lit(0))
            ),
        )

    return F.array_join(F.flatten(let(F.split(text, "\n"), slice_between_runs)), "\n")
