"""Parsing and validation of the incoming feed, given as string records with a `feed_date` or whole CSV files."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfline.functions.instants import at_hour
from shelfline.functions.logic import first_matching_label
from shelfline.functions.parsing import is_castable
from shelfline.operators.coercion import (
    ORIGINAL,
    CAST_FAILED,
    coerce,
    restore_original_records,
)
from shelfline.operators.dedupe import flag_top_row
from shelfline.operators.skew import salted_join
from shelfline.products import staging
from shelfline.products.model import (
    FEED_COLUMNS,
    FEED_SCHEMA,
    KEY,
    LATEST_ORDER,
    LOAD_HOUR,
    RAW_COLUMNS,
)
from shelfline.sources.csv_text import (
    PROBLEM_COLUMN,
    TEXT_COLUMN,
    extract_records,
    header_names,
)
from shelfline.sources.scratch import materialize

ACCEPTED = "admitted"


def coerce_feed(records: DataFrame) -> DataFrame:
    """Cast records to the feed schema with `coercion.coerce` and derive `loaded_at` from `feed_date`."""
    return coerce(records, FEED_SCHEMA).withColumn(
        "loaded_at", at_hour(F.col("feed_date"), LOAD_HOUR)
    )


def with_validated_ids(coerced: DataFrame) -> DataFrame:
    """For records that failed casting, keep the product ID if it is castable and set it to null otherwise."""
    has_valid_id = ~F.col(CAST_FAILED) | is_castable(
        "_id_text", FEED_SCHEMA[KEY].dataType
    )
    with_id_text = coerced.withColumn("_id_text", F.col(ORIGINAL)[KEY])
    return with_id_text.withColumn(KEY, F.when(has_valid_id, F.col(KEY))).drop(
        "_id_text"
    )


def parse_feed_files(files: DataFrame) -> DataFrame:
    """Parse CSV files into typed records. `problem` holds the reason a file or record cannot be loaded, or null."""
    coerced = coerce_feed(extract_records(files, FEED_COLUMNS))
    problem = F.coalesce(PROBLEM_COLUMN, F.when(F.col(CAST_FAILED), CAST_FAILED))
    # The original text is only needed for rejected records.
    rejected_text = F.when(problem.isNotNull(), F.col("record_text"))
    return coerced.withColumns(
        {PROBLEM_COLUMN: problem, "record_text": rejected_text}
    ).drop(ORIGINAL, CAST_FAILED)


def audit_headers(files: DataFrame) -> DataFrame:
    """Compare each file's header with the expected feed columns and flag file names that were already delivered."""
    actual = F.col("names")
    expected = F.lit(list(FEED_COLUMNS))
    arrival = F.struct("arrived_at", "file_id")
    headers = files.select(
        "file_id",
        "file_name",
        "arrived_at",
        header_names(F.col(TEXT_COLUMN)).alias("names"),
    )
    first_arrivals = files.groupBy("file_name").agg(
        F.min(arrival).alias("first_arrival")
    )
    extra_columns = F.filter(actual, lambda name: ~F.array_contains(expected, name))
    return salted_join(headers, first_arrivals, ["file_name"]).select(
        "file_id",
        F.size(actual).alias("n_columns"),
        F.array_join(F.array_except(expected, actual), ",").alias("missing_columns"),
        F.array_join(extra_columns, ",").alias("extra_columns"),
        (
            F.array_intersect(actual, expected) != F.array_intersect(expected, actual)
        ).alias("reordered"),
        (arrival > F.col("first_arrival")).alias("resent"),
    )


def screen(records: DataFrame) -> DataFrame:
    """Assign each record a `verdict`. Only rows that can be loaded and pass the data tests are `ACCEPTED`.

    The latest valid record per product and day is accepted, and the other valid records are marked as superseded.
    Use `get_accepted_rows` and `refused_records` to split the result.
    """
    validated = materialize(
        coerce_feed(records).withColumn("verdict", _rejection_reason())
    )
    order_by = [staging.staged_value(name) for name in LATEST_ORDER]
    ranked = flag_top_row(
        validated, ["feed_date", KEY], order_by, among=F.isnull("verdict")
    )
    dedup_verdict = F.when(F.col("is_greatest"), ACCEPTED).otherwise("superseded")
    return ranked.withColumn("verdict", F.coalesce("verdict", dedup_verdict)).drop(
        "is_greatest"
    )


def get_accepted_rows(validated: DataFrame) -> DataFrame:
    """Return the accepted records in the raw table schema."""
    return validated.filter(F.col("verdict") == ACCEPTED).select(*RAW_COLUMNS)


def refused_records(validated: DataFrame) -> DataFrame:
    """Return rejected and superseded records with their original string values and `verdict`."""
    return restore_original_records(
        validated.filter(F.col("verdict") != ACCEPTED)
    ).drop("loaded_at")


def count_verdicts(validated: DataFrame) -> DataFrame:
    """Count records and distinct products by day and verdict. Product counts exclude records that failed casting."""
    return validated.groupBy("feed_date", "verdict").agg(
        F.count("*").alias("n_records"),
        F.count_distinct(F.when(~F.col(CAST_FAILED), F.col(KEY))).alias("n_products"),
    )


def _rejection_reason() -> Column:
    return first_matching_label(
        {
            CAST_FAILED: F.col(CAST_FAILED),
            "dropped": staging.reject_reason().isNotNull(),
            "zero_price": staging.staged_value("price") == 0,
            "no_timestamp": F.isnull("created_at") | F.isnull("updated_at"),
            "bad_currency": staging.has_unknown_currency(),
        }
    )
