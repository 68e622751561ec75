"""Build SCD Type 2 histories from a full series of observations in one batch."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.functions.logic import differs
from shelfline.functions.reshape import unpivot_columns
from shelfline.operators.dedupe import deduplicate_by_key
from shelfline.operators.timeline import SLICE, Timeline, following, previous_row


def drop_unchanged(
    df: DataFrame, timeline: Timeline, order_by: str, tracked: Sequence[str]
) -> DataFrame:
    """Keep each key's first row and every row whose tracked values differ from the previous row (null-safe)."""
    with_previous = timeline.scan(df, order_by, _before=previous_row(*tracked))
    return with_previous.filter(differs(F.struct(*tracked), F.col("_before"))).drop(
        "_before"
    )


def chain_versions(versions: DataFrame, timeline: Timeline, order_by: str) -> DataFrame:
    """Set each version's `valid_to` to the next version's `valid_from`. The last version stays open and current."""
    with_next = timeline.scan(versions, order_by, _next=following("valid_from"))
    return with_next.withColumns(
        {"valid_to": F.col("_next.valid_from"), "is_current": F.isnull("_next")}
    ).drop("_next")


def build_event_time_history(
    df: DataFrame,
    key: str,
    time: str,
    tracked: Sequence[str],
    tie_break: Sequence[str] = (),
) -> DataFrame:
    """Build versions from observations by event time, regardless of arrival order.

    Rows with a null key or time are dropped. Duplicates on key and time resolve to the highest `tie_break` values.
    Each version has the values of its first row, plus `valid_from`, `valid_to` and `is_current`.
    """
    valid_df = df.dropna(subset=[key, time])
    # Measure skew after deduplication: most keys only have duplicates, so a frequently changing key's share grows.
    timeline = Timeline.of(valid_df.select(key, time).distinct(), key, time)
    return _build_versions(
        deduplicate_by_key(valid_df, [key, time], tie_break), timeline, time, tracked
    )


def build_daily_history(
    df: DataFrame,
    key: str,
    time: str,
    tracked: Sequence[str],
    tie_break: Sequence[str] = (),
) -> DataFrame:
    """Build versions like `build_event_time_history`, using only each key's latest observation per calendar day."""
    with_day = df.dropna(subset=[key, time]).withColumn(
        "_day", F.col(time).cast("date")
    )
    latest_per_day = deduplicate_by_key(
        with_day, [key, "_day"], [time, *tie_break]
    ).drop("_day")
    # With one row per key and day there are no hot keys, so no skew handling is needed.
    return _build_versions(latest_per_day, Timeline(key), time, tracked)


def _build_versions(
    observations: DataFrame, timeline: Timeline, time: str, tracked: Sequence[str]
) -> DataFrame:
    changes = drop_unchanged(
        timeline.sliced(observations, time), timeline, time, tracked
    )
    return chain_versions(
        changes.withColumn("valid_from", F.col(time)), timeline, time
    ).drop(SLICE)


def build_change_log(
    versions: DataFrame, key: str, attributes: Sequence[str]
) -> DataFrame:
    """Return one row per attribute that changed between consecutive versions, with old and new values as strings.

    Duplicates on key and `valid_from` resolve to the highest `attributes` values, compared in the order given.
    """
    valid_df = versions.dropna(subset=[key, "valid_from"]).select(
        key, "valid_from", *attributes
    )
    deduped = deduplicate_by_key(valid_df, [key, "valid_from"], attributes)
    with_previous = Timeline.of(valid_df, key, "valid_from").scan(
        deduped, "valid_from", _old=previous_row(*attributes)
    )
    entries = unpivot_columns(
        attributes,
        old_value=lambda name: F.col("_old")[name].cast("string"),
        new_value=lambda name: F.col(name).cast("string"),
    )
    return (
        with_previous.filter(F.isnotnull("_old"))
        .select(key, F.col("valid_from").alias("changed_at"), entries)
        .filter(differs(F.col("old_value"), F.col("new_value")))
    )
