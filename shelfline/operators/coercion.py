"""Cast string records to a schema, preserving the records that fail to cast."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from shelfline.functions.logic import any_of
from shelfline.functions.parsing import cast_to_type, is_castable
from shelfline.functions.reshape import unpivot_columns

ORIGINAL = "original"
CAST_FAILED = "untypable"


def coerce(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast the string columns named in `schema` to their target types; other columns pass through.

    Adds `original`, a struct of the raw values, and `untypable`, which is true if any non-missing value
    fails to cast. The cast values of a flagged record are not meaningful.
    """
    cast_exprs = {
        field.name: cast_to_type(field.name, field.dataType) for field in schema
    }
    cast_failed = any_of(_cast_failure_conditions(schema).values())
    return df.withColumns(
        {**cast_exprs, ORIGINAL: F.struct(*schema.names), CAST_FAILED: cast_failed}
    )


def get_castable_rows(coerced: DataFrame) -> DataFrame:
    """Return the successfully cast rows, without the columns added by `coerce`."""
    return coerced.filter(~F.col(CAST_FAILED)).drop(ORIGINAL, CAST_FAILED)


def restore_original_records(coerced: DataFrame) -> DataFrame:
    """Undo `coerce` by restoring the raw string values."""
    names = coerced.schema[ORIGINAL].dataType.names
    return coerced.withColumns({name: F.col(ORIGINAL)[name] for name in names}).drop(
        ORIGINAL, CAST_FAILED
    )


def untypable_records(coerced: DataFrame) -> DataFrame:
    """Return the records that failed to cast, with their raw values."""
    return restore_original_records(coerced.filter(CAST_FAILED))


def count_cast_failures(
    df: DataFrame, schema: StructType, by: Sequence[str]
) -> DataFrame:
    """Count cast failures as `n_records` per group, `column_name` and `bad_value`."""
    conditions = _cast_failure_conditions(schema)
    bad_values = unpivot_columns(
        conditions, bad_value=lambda name: F.when(conditions[name], df[name])
    )
    return (
        df.select(*by, bad_values)
        .filter(F.isnotnull("bad_value"))
        .groupBy(*by, "column_name", "bad_value")
        .agg(F.count("*").alias("n_records"))
    )


def _cast_failure_conditions(schema: StructType) -> dict[str, Column]:
    """Map each non-string field to a predicate that is true when its value fails to cast."""
    return {
        field.name: ~is_castable(field.name, field.dataType)
        for field in schema
        if field.dataType != StringType()
    }
