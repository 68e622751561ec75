"""Type 2 slowly changing dimensions (SCD2): create a new version whenever a tracked value changes.

A load is applied in two steps. `plan_load` compares it with the dimension and returns the few rows that open
a version or must be rejected. `apply_plan` closes and inserts versions accordingly. The stored dimension is not
assumed to be clean: it may contain duplicates, nulls, or keys with multiple or no current rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfline.functions.instants import instant
from shelfline.functions.keys import surrogate_key
from shelfline.functions.logic import (
    any_of,
    fields_differ,
    first_matching_label,
    is_true,
)
from shelfline.operators.skew import many_to_many_join, salted_join

INSERT = "INSERT"
UPDATE = "UPDATE"
NO_CHANGE = "NO_CHANGE"
CLOSED, NEW, CARRIED = "CLOSED", "NEW", "CARRIED"
KEY_COLLISION = "key_collision"
NOT_LATER = "not_later"


@dataclass(frozen=True)
class DimensionSpec:
    """Configuration for building an SCD2 dimension from incoming rows.

    Attributes:
        key: The natural key, required on all incoming rows.
        tracked: The columns used for change detection. Changes to other columns alone are ignored.
        columns: The stored columns, in order: incoming columns, `surrogate_key`, `valid_from`, `valid_to`
            and `is_current`.
        created_at: The column that provides `valid_from` in the initial load.
        updated_at: The column that provides `valid_from` in later loads.
        loaded_at: The column that identifies each load in a backlog.
        null_safe: Whether a tracked value changing to or from null counts as a change.
        forward_only: Whether to reject changes that do not start after the current version.
    """

    key: str
    tracked: tuple[str, ...]
    columns: tuple[str, ...]
    created_at: str = "created_at"
    updated_at: str = "updated_at"
    loaded_at: str = "loaded_at"
    null_safe: bool = False
    forward_only: bool = False

    def with_columns(
        self, added: Sequence[str] = (), removed: Sequence[str] = ()
    ) -> DimensionSpec:
        """Return a copy of this spec with stored columns added or removed."""
        return replace(
            self,
            columns=(*(name for name in self.columns if name not in removed), *added),
        )

    def bitemporal(self) -> DimensionSpec:
        """Return a copy of this spec that also stores each version's `opened_by` and `closed_by` load times."""
        return self.with_columns(added=["opened_by", "closed_by"])


def current_versions(dimension_df: DataFrame, current: bool = True) -> DataFrame:
    """Filter to current or historical rows. Rows with a null `is_current` are excluded from both."""
    return dimension_df.filter(F.col("is_current") == current)


def open_versions(df: DataFrame, spec: DimensionSpec, start_col: str) -> DataFrame:
    """Add the SCD2 columns that make each incoming row a current version, valid from `start_col`."""
    scd_columns = {
        "surrogate_key": surrogate_key(F.col(spec.key), F.col(start_col)),
        "valid_from": F.col(start_col),
        "valid_to": instant(None),
        "is_current": F.lit(True),
    }
    if "opened_by" in spec.columns:
        scd_columns |= {"opened_by": F.col(spec.loaded_at), "closed_by": instant(None)}
    return df.withColumns(scd_columns)


def close_versions(versions_df: DataFrame, successor: Column) -> DataFrame:
    """Close each version at the start of its `successor` (from `build_successor_struct`), unless that is null."""
    has_successor = successor.isNotNull()
    updates = {"valid_to": successor["valid_from"], "is_current": F.lit(False)}
    if "closed_by" in versions_df.columns:
        updates["closed_by"] = successor["opened_by"]
    return versions_df.withColumns(
        {
            name: F.when(has_successor, value).otherwise(F.col(name))
            for name, value in updates.items()
        }
    )


def build_successor_struct(spec: DimensionSpec) -> Column:
    """Build a struct of the fields a version uses to close its predecessors."""
    opened_by = F.col("opened_by") if "opened_by" in spec.columns else instant(None)
    return F.struct("valid_from", opened_by.alias("opened_by"))


def build_initial_versions(df: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Make each row of the initial load a current version, valid from its creation time. Duplicates are kept."""
    return open_versions(df, spec, spec.created_at).select(*spec.columns)


def compare_with_current(
    dimension_df: DataFrame, incoming_df: DataFrame, spec: DimensionSpec
) -> DataFrame:
    """Add `change_type` and `current_since`, the latest `valid_from` among the key's current rows.

    A row is an update if it differs from *any* current row. Equivalently, it differs from one representative value,
    or the current rows differ from each other. Each key's current rows can therefore be aggregated to one value and
    a min/max hash before the join, regardless of how many there are.
    """
    # Structs compare null fields like values, which makes min and != null-safe.
    tracked_values = {
        name: F.struct(name) if spec.null_safe else F.col(name) for name in spec.tracked
    }
    hashes = {
        name: F.when(value.isNotNull(), F.xxhash64(value))
        for name, value in tracked_values.items()
    }
    current_df = (
        current_versions(dimension_df)
        .groupBy(spec.key)
        .agg(
            F.count("*").alias("_n_current"),
            F.max("valid_from").alias("current_since"),
            *[
                F.min(value).alias(f"_least_{name}")
                for name, value in tracked_values.items()
            ],
            *[
                (F.min(value) != F.max(value)).alias(f"_varies_{name}")
                for name, value in hashes.items()
            ],
        )
    )
    has_changed = any_of(
        (value != F.col(f"_least_{name}"))
        | (value.isNotNull() & F.col(f"_varies_{name}"))
        for name, value in tracked_values.items()
    )
    change_type = first_matching_label(
        {INSERT: F.isnull("_n_current"), UPDATE: has_changed}, otherwise=NO_CHANGE
    )
    return incoming_df.join(current_df, spec.key, "left").select(
        *incoming_df.columns, change_type.alias("change_type"), "current_since"
    )


def flag_collisions(
    dimension_df: DataFrame, incoming_df: DataFrame, spec: DimensionSpec
) -> DataFrame:
    """Add `collides`: whether a stored version of the key already starts at the row's update time.

    Both would get the same surrogate key. The join is null-safe because it compares structs.
    """

    def build_version_id(start_col: str) -> Column:
        return F.struct(spec.key, F.col(start_col).alias("start")).alias("_version")

    existing_ids_df = (
        dimension_df.select(build_version_id("valid_from"))
        .distinct()
        .withColumn("collides", F.lit(True))
    )
    flagged_df = incoming_df.select("*", build_version_id(spec.updated_at)).join(
        existing_ids_df, "_version", "left"
    )
    return flagged_df.select(
        *incoming_df.columns, is_true("collides").alias("collides")
    )


def get_rejection_reason(
    spec: DimensionSpec,
    start: Column,
    collides: Column,
    is_update: Column,
    since: Column,
) -> Column:
    """Return the reason a new or changed row cannot open a version at `start`, or null if it can."""
    reasons = {KEY_COLLISION: collides}
    if spec.forward_only:
        reasons[NOT_LATER] = is_update & ~is_true(start > since)
    return first_matching_label(reasons)


def plan_load(
    dimension_df: DataFrame, latest_df: DataFrame, spec: DimensionSpec
) -> DataFrame:
    """Return the candidate versions for a load that has one row per key.

    `withheld` holds the rejection reason, or null if the version is accepted. `supersedes` is true if the version
    closes the stored current rows of its key.
    """
    changes_df = compare_with_current(dimension_df, latest_df, spec).filter(
        F.col("change_type") != NO_CHANGE
    )
    is_update = F.col("change_type") == UPDATE
    reason = get_rejection_reason(
        spec,
        F.col(spec.updated_at),
        F.col("collides"),
        is_update,
        F.col("current_since"),
    )
    return open_versions(
        flag_collisions(dimension_df, changes_df, spec), spec, spec.updated_at
    ).select(
        *spec.columns,
        reason.alias("withheld"),
        (is_update & reason.isNull()).alias("supersedes"),
    )


def get_new_versions(plan_df: DataFrame) -> DataFrame:
    """Return the versions that a plan inserts."""
    return plan_df.filter(F.isnull("withheld")).drop("withheld", "supersedes")


def withheld_versions(plan_df: DataFrame) -> DataFrame:
    """Return the versions that a plan rejects, each with its `reason`."""
    return (
        plan_df.filter(F.isnotnull("withheld"))
        .drop("supersedes")
        .withColumnRenamed("withheld", "reason")
    )


def build_change_set(
    stored_df: DataFrame, plan_df: DataFrame, spec: DimensionSpec
) -> DataFrame:
    """Return the stored rows with the plan applied, plus the inserted rows, each labeled with its `action`.

    The action is `CLOSED`, `NEW` or `CARRIED`, or null for stored rows that were not current. Columns missing
    from either the stored rows or the new rows are filled with nulls.
    """
    successors_df = plan_df.filter("supersedes").select(
        spec.key, build_successor_struct(spec).alias("_successor")
    )
    is_current = F.col("is_current")
    successor = F.when(is_current, F.col("_successor"))
    action = first_matching_label({CLOSED: successor.isNotNull(), CARRIED: is_current})
    joined_df = salted_join(stored_df, successors_df, [spec.key], "left").withColumn(
        "action", action
    )
    return (
        close_versions(joined_df, successor)
        .select("action", *stored_df.columns)
        .unionByName(
            get_new_versions(plan_df).withColumn("action", F.lit(NEW)),
            allowMissingColumns=True,
        )
    )


def apply_plan(
    stored_df: DataFrame, plan_df: DataFrame, spec: DimensionSpec
) -> DataFrame:
    """Apply a plan to the dimension, or to any subset that contains all current rows."""
    return build_change_set(stored_df, plan_df, spec).drop("action")


def classify_changes(
    dimension_df: DataFrame, incoming_df: DataFrame, spec: DimensionSpec
) -> DataFrame:
    """Preview a load without deduplicating either side, pairing each incoming row with every current row of its key.

    Adds `existing_surrogate_key`, `existing_valid_from` and `change_type`.
    """
    current_df = current_versions(dimension_df).select(
        spec.key,
        F.struct("surrogate_key", "valid_from", *spec.tracked).alias("_existing"),
    )
    existing = F.col("_existing")
    has_changed = fields_differ(
        F.struct(*spec.tracked), existing, spec.tracked, null_safe=spec.null_safe
    )
    return many_to_many_join(incoming_df, current_df, [spec.key], "left").select(
        *incoming_df.columns,
        existing["surrogate_key"].alias("existing_surrogate_key"),
        existing["valid_from"].alias("existing_valid_from"),
        first_matching_label(
            {INSERT: existing.isNull(), UPDATE: has_changed}, otherwise=NO_CHANGE
        ).alias("change_type"),
    )


def roll_back(dimension_df: DataFrame, as_of: Column) -> DataFrame:
    """Roll back to `as_of`: drop versions that started after it and reopen versions that ended after it."""
    return _roll_back_to(dimension_df, as_of, opened="valid_from", closed="valid_to")


def get_dimension_as_of_load(bitemporal_df: DataFrame, load_time: Column) -> DataFrame:
    """Return a bitemporal dimension exactly as it was stored after the given load was applied."""
    return _roll_back_to(
        bitemporal_df, load_time, opened="opened_by", closed="closed_by"
    )


def _roll_back_to(
    dimension_df: DataFrame, as_of: Column, opened: str, closed: str
) -> DataFrame:
    should_reopen = is_true(F.col(closed) > as_of)
    end_columns = {
        name: F.when(~should_reopen, F.col(name)) for name in ("valid_to", closed)
    }
    is_current = F.when(should_reopen, True).otherwise(F.col("is_current"))
    return dimension_df.filter(~is_true(F.col(opened) > as_of)).withColumns(
        {**end_columns, "is_current": is_current}
    )
