"""Timestamp snapshots: create a new version whenever the source's update time advances, regardless of other values.

Every load must be a full extract, because a key that is missing from one is closed at that load's run time.
As with dimensions, `plan_loads` returns the small set of changes and `apply_plan` applies them. Multiple
loads are planned in one pass, by folding each key's rows (one per load) in load order.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfline.functions.instants import instant, timestamp_array
from shelfline.functions.keys import surrogate_key
from shelfline.functions.logic import is_true
from shelfline.operators.dedupe import deduplicate_per_load
from shelfline.operators.skew import salted_join

_EVENTS_TYPE = "array<struct<at: timestamp_ntz, run: int>>"


@dataclass(frozen=True)
class SnapshotSpec:
    """Configuration for building a snapshot from incoming rows.

    Attributes:
        key: The natural key, required on all incoming rows.
        columns: The incoming columns stored with each version, including the key and the update time.
        updated_at: The only column used for change detection.
        loaded_at: The run time of the load that a row belongs to.
        tie_break: Tie-breakers for deduplicating a load. The latest update wins, then the highest of these.
        close_missing: Whether to close keys that are missing from a load (hard deletes).
    """

    key: str
    columns: tuple[str, ...]
    updated_at: str = "updated_at"
    loaded_at: str = "loaded_at"
    tie_break: tuple[str, ...] = ()
    close_missing: bool = True


def empty_snapshot(incoming_df: DataFrame, spec: SnapshotSpec) -> DataFrame:
    """Return an empty DataFrame with the snapshot schema for `incoming_df`."""
    return incoming_df.limit(0).select(
        *_version_columns(spec, instant(None), instant(None))
    )


def plan_loads(
    snapshot_df: DataFrame,
    loads_df: DataFrame,
    run_times: Sequence[datetime],
    spec: SnapshotSpec,
) -> DataFrame:
    """Plan the snapshot changes for the loads with the given run times.

    A run time without rows is treated as a load in which every key is missing. The plan has one row per event,
    effective at `valid_from`: a new version if `opens` is true, otherwise a hard delete. `supersedes` marks the event
    that closes the key's stored open rows.
    """
    run_times = sorted(run_times)
    incoming_df = deduplicate_per_load(
        loads_df,
        spec.key,
        spec.loaded_at,
        run_times,
        [spec.updated_at, *spec.tie_break],
    )
    rows = F.col("rows")
    events = F.col("events")
    position = F.col("position")
    runs = F.transform(
        timestamp_array(run_times),
        lambda time, index: F.struct(time.alias("time"), index.alias("number")),
    )
    initial_state = F.struct(
        is_true("is_open").alias("is_open"),
        "newest",
        "last_end",
        F.array().cast(_EVENTS_TYPE).alias("events"),
    )
    final_state = F.aggregate(
        runs,
        initial_state,
        lambda state, run: _step(state, F.get(rows, run["number"]), run, spec),
    )
    return (
        incoming_df.join(_summarize_stored_state(snapshot_df, spec), spec.key, "full")
        .select(spec.key, "is_open", rows, final_state["events"].alias("events"))
        # Use the outer variant so the optimizer does not repeat the aggregate in a filter for empty arrays.
        .select("*", F.posexplode_outer(events).alias("position", "event"))
        .filter(position.isNotNull())
        .select(
            spec.key,
            F.get(rows, F.col("event.run")).alias("_row"),
            F.col("event.at").alias("_start"),
            F.get(events, position + 1)["at"].alias("_end"),
            (is_true("is_open") & (position == 0)).alias("supersedes"),
        )
        .select("*", "_row.*")
        .select(
            *_version_columns(spec, F.col("_start"), F.col("_end")),
            F.isnotnull("_row").alias("opens"),
            "supersedes"
        )
    )


def apply_plan(
    stored_df: DataFrame, plan_df: DataFrame, spec: SnapshotSpec
) -> DataFrame:
    """Apply a plan to the snapshot, or to any subset that contains all open rows."""
    close_times_df = plan_df.filter("supersedes").select(
        spec.key, F.col("valid_from").alias("_closed_at")
    )
    updated_df = salted_join(stored_df, close_times_df, [spec.key], "left").withColumn(
        "valid_to", F.coalesce("valid_to", "_closed_at")
    )
    new_versions_df = plan_df.filter("opens").drop("opens", "supersedes")
    return updated_df.select(*stored_df.columns).unionByName(
        new_versions_df, allowMissingColumns=True
    )


def get_hard_deleted_versions(
    stored_df: DataFrame, plan_df: DataFrame, spec: SnapshotSpec
) -> DataFrame:
    """Return the stored open rows that a plan closes because their key is missing, with `valid_to` set."""
    deletes_df = plan_df.filter(F.col("supersedes") & ~F.col("opens")).select(
        spec.key, F.col("valid_from").alias("valid_to")
    )
    return salted_join(
        stored_df.filter(F.isnull("valid_to")).drop("valid_to"), deletes_df, [spec.key]
    ).select(*stored_df.columns)


def _version_columns(
    spec: SnapshotSpec, start: Column, end: Column
) -> list[Column | str]:
    return [
        *spec.columns,
        surrogate_key(F.col(spec.key), start).alias("scd_id"),
        F.col(spec.updated_at).alias("scd_updated_at"),
        start.alias("valid_from"),
        end.alias("valid_to"),
    ]


def _summarize_stored_state(snapshot_df: DataFrame, spec: SnapshotSpec) -> DataFrame:
    """Aggregate each key to `is_open`, `newest` (latest update time of its open rows) and `last_end` (max `valid_to`).

    `newest` is null if any open row has a null update time, since no incoming time compares as later than null.
    """
    is_open = F.isnull("valid_to")
    updated_at = F.col(spec.updated_at)
    return snapshot_df.groupBy(spec.key).agg(
        F.bool_or(is_open).alias("is_open"),
        F.when(
            ~F.bool_or(is_open & updated_at.isNull()),
            F.max(F.when(is_open, updated_at)),
        ).alias("newest"),
        F.max("valid_to").alias("last_end"),
    )


def _step(state: Column, row: Column, run: Column, spec: SnapshotSpec) -> Column:
    """Return a key's state after the next load. `row` is null if the key is missing from that load."""
    is_present = row.isNotNull()
    updated_at = row[spec.updated_at]
    is_open = state["is_open"]
    last_end = state["last_end"]

    # A key that reappears never starts before its last version ended, so versions cannot overlap.
    event_time = (
        F.when(~is_present, run["time"])
        .when(is_open, updated_at)
        .otherwise(F.greatest(updated_at, last_end))
    )
    next_state = F.struct(
        is_present.alias("is_open"),
        updated_at.alias("newest"),
        F.greatest(last_end, F.when(is_open, event_time)).alias("last_end"),
        F.concat(
            state["events"],
            F.array(F.struct(event_time.alias("at"), run["number"].alias("run"))),
        ).alias("events"),
    )
    has_event = F.when(is_present, ~is_open | (updated_at > state["newest"])).otherwise(
        is_open & spec.close_missing
    )
    return F.when(has_event, next_state).otherwise(state)
