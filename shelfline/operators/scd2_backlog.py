"""Apply multiple loads to an SCD2 dimension in one pass, with the same result as applying them sequentially.

Whether a row opens a version depends on which earlier rows did, so `lag` is not sufficient. However, keys are
independent, and each has at most one row per load. Each key's rows are therefore folded with `F.aggregate` in
load order, and the dimension is read and rewritten once instead of once per load. The size of a key's
group is bounded by the number of loads in the pass, which the caller chooses.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfline.functions.logic import fields_differ
from shelfline.operators import scd2
from shelfline.operators.scd2 import NO_CHANGE, UPDATE, DimensionSpec

_OPENS_VERSION = "opens"


def plan_backlog(
    dimension_df: DataFrame, loads_df: DataFrame, spec: DimensionSpec
) -> DataFrame:
    """Build a plan like `scd2.plan_load`, for rows that are unique by key and `spec.loaded_at`."""
    pending_df = scd2.flag_collisions(
        dimension_df, _drop_leading_unchanged(dimension_df, loads_df, spec), spec
    )
    fields = [
        spec.loaded_at,
        *(
            name
            for name in pending_df.columns
            if name not in (spec.key, spec.loaded_at)
        ),
    ]
    grouped_df = pending_df.groupBy(spec.key).agg(
        F.sort_array(F.collect_list(F.struct(*fields))).alias("row")
    )
    outcome = F.col("verdict")
    candidates_df = (
        grouped_df.withColumn("verdict", _classify_rows(F.col("row"), spec))
        .select(spec.key, F.inline(F.arrays_zip("row", "verdict")))
        .filter(outcome.isNotNull())
        .select(
            spec.key,
            "row.*",
            F.nullif(outcome, F.lit(_OPENS_VERSION)).alias("withheld"),
        )
    )

    is_accepted = F.isnull("withheld")
    load_window = Window.partitionBy(spec.key, is_accepted).orderBy(spec.loaded_at)
    versions_df = scd2.open_versions(candidates_df, spec, spec.updated_at).withColumns(
        {
            "_successor": F.when(
                is_accepted, F.lead(scd2.build_successor_struct(spec)).over(load_window)
            ),
            "supersedes": is_accepted
            & (F.col("change_type") == UPDATE)
            & (F.row_number().over(load_window) == 1),
        }
    )
    return scd2.close_versions(versions_df, F.col("_successor")).select(
        *spec.columns, "withheld", "supersedes"
    )


def _drop_leading_unchanged(
    dimension_df: DataFrame, loads_df: DataFrame, spec: DimensionSpec
) -> DataFrame:
    """Drop each key's rows until one differs from the dimension. This removes most rows of full daily extracts."""
    running_window = Window.partitionBy(spec.key).orderBy(spec.loaded_at)
    compared_df = scd2.compare_with_current(dimension_df, loads_df, spec)
    change_seen = F.max(F.col("change_type") != NO_CHANGE).over(running_window)
    return (
        compared_df.withColumn("_stirred", change_seen)
        .filter("_stirred")
        .drop("_stirred")
    )


def _classify_rows(rows: Column, spec: DimensionSpec) -> Column:
    """Return an outcome for each of a key's rows: null if unchanged, else `_OPENS_VERSION` or a rejection reason."""

    def accumulate(acc: Column, row: Column) -> Column:
        opened_versions = acc["opened"]
        outcome = _classify_row(row, opened_versions, spec)
        return F.struct(
            F.when(outcome == _OPENS_VERSION, F.concat(opened_versions, F.array(row)))
            .otherwise(opened_versions)
            .alias("opened"),
            F.concat(acc["verdicts"], F.array(outcome)).alias("verdicts"),
        )

    initial_state = F.struct(
        F.slice(rows, 1, 0).alias("opened"),
        F.array().cast("array<string>").alias("verdicts"),
    )
    return F.aggregate(rows, initial_state, accumulate)["verdicts"]


def _classify_row(row: Column, opened_versions: Column, spec: DimensionSpec) -> Column:
    """Classify a row against the last version the backlog opened, or against the stored versions if there is none."""
    last_version = F.try_element_at(opened_versions, F.lit(-1))
    compare_to_stored = last_version.isNull()
    start = row[spec.updated_at]
    has_changed = F.when(compare_to_stored, row["change_type"] != NO_CHANGE).otherwise(
        fields_differ(row, last_version, spec.tracked, null_safe=spec.null_safe)
    )
    reason = scd2.get_rejection_reason(
        spec,
        start,
        collides=row["collides"]
        | F.exists(
            opened_versions, lambda version: version[spec.updated_at].eqNullSafe(start)
        ),
        is_update=~compare_to_stored | (row["change_type"] == UPDATE),
        since=F.when(compare_to_stored, row["current_since"]).otherwise(
            last_version[spec.updated_at]
        ),
    )
    return F.when(has_changed, F.coalesce(reason, F.lit(_OPENS_VERSION)))
