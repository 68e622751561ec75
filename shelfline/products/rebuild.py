"""Full rebuilds of the product dimension from archived loads or from a corrupted dimension."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.functions.instants import instant
from shelfline.functions.keys import surrogate_key
from shelfline.functions.logic import any_of, first_matching_label
from shelfline.operators.dedupe import flag_top_row
from shelfline.operators.history import (
    chain_versions,
    drop_unchanged,
    build_event_time_history,
)
from shelfline.operators.timeline import Timeline
from shelfline.products import staging
from shelfline.products.model import (
    CURRENCIES,
    DIMENSION,
    KEY,
    LATEST_ORDER,
    POSITIVE_PRICE,
    TRACKED_COLUMNS,
)

# A version with a null in any of these columns cannot be repaired.
_REQUIRED_COLUMNS = (KEY, "title", "category", "price", "valid_from")

# Tie-break order for versions with the same `valid_from`: a repair keeps the row that sorts highest.
_DEDUP_ORDER = (
    "is_current",
    "updated_at",
    "price",
    "title",
    "category",
    "brand",
    "description",
    "url",
    "availability",
    "currency",
    "created_at",
    "uniq_id",
    "valid_to",
    "surrogate_key",
)


def rebuild_from_loads(raw: DataFrame, load_times: Sequence[datetime]) -> DataFrame:
    """Rebuild the dimension from `raw` in load order. A value becoming null counts as a change.

    As in daily runs, versions from the first load start at `created_at` and all others at `updated_at`.
    """
    is_first_load = F.col("loaded_at") == instant(min(load_times, default=None))
    valid_from = F.when(is_first_load, F.col("created_at")).otherwise(
        F.col("updated_at")
    )
    # Deduplicating to one row per product and load leaves no hot keys.
    timeline = Timeline(KEY)
    changes = drop_unchanged(
        staging.get_latest_per_load(staging.stage(raw), load_times),
        timeline,
        "loaded_at",
        TRACKED_COLUMNS,
    )
    return _as_dimension(
        chain_versions(
            changes.withColumn("valid_from", valid_from), timeline, "loaded_at"
        )
    )


def rebuild_by_update_time(staged: DataFrame) -> DataFrame:
    """Rebuild the dimension in `updated_at` order to handle late-arriving rows and multiple changes per day."""
    return _as_dimension(
        build_event_time_history(
            staged, KEY, "updated_at", TRACKED_COLUMNS, LATEST_ORDER
        )
    )


def repair(dimension: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return a repaired dimension that passes all data tests, and the rejected rows with their `reason`.

    Keeps one valid row per product and `valid_from`, then recomputes `valid_to`, `is_current` and surrogate keys.
    """
    reject_reason = first_matching_label(
        {
            "missing_value": any_of(F.isnull(name) for name in _REQUIRED_COLUMNS),
            "price_not_positive": POSITIVE_PRICE.is_broken(),
            "bad_currency": ~F.col("currency").isin(*CURRENCIES),
        }
    )
    ranked = flag_top_row(
        dimension, [KEY, "valid_from"], _DEDUP_ORDER, among=reject_reason.isNull()
    )
    timeline = Timeline.of(dimension.filter(reject_reason.isNull()), KEY, "valid_from")
    repaired = _as_dimension(
        chain_versions(ranked.filter("is_greatest"), timeline, "valid_from")
    )
    rejected = ranked.filter("not is_greatest").select(
        *dimension.columns,
        F.coalesce(reject_reason, F.lit("same_start")).alias("reason")
    )
    return repaired, rejected


def _as_dimension(versions: DataFrame) -> DataFrame:
    keyed = versions.withColumn(
        "surrogate_key", surrogate_key(F.col(KEY), F.col("valid_from"))
    )
    return keyed.select(*DIMENSION.columns)
