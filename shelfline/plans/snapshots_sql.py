"""DuckDB SQL equivalents of the queries in `snapshots`."""

from shelfline.plans.rules_sql import (
    LATEST_LOAD,
    apply_snapshot_load_sql,
    replay_loads_sql,
)

NONEMPTY_VERSIONS = """(
    SELECT * REPLACE (coalesce(valid_to, 'infinity') AS valid_to) FROM product_snapshot
    WHERE valid_from < coalesce(valid_to, 'infinity'))"""


def backfill_snapshot_sql(snapshot: str) -> str:
    """Backfill a snapshot by replaying every load in `raw_loads`."""
    return replay_loads_sql(
        snapshot,
        1,
        apply_snapshot_load_sql("stored", "load", "(SELECT loaded_at FROM run)"),
    )


def merge_intervals_sql(versions: str, group_columns: str) -> str:
    """Merge adjacent or overlapping intervals among rows with the same values in `group_columns`."""
    window = f"PARTITION BY {group_columns} ORDER BY valid_from"
    return f"""(
        WITH marked AS (
            SELECT *, valid_from > max(valid_to) OVER ({window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                AS after_gap
            FROM {versions}),
        numbered AS (SELECT *, count(*) FILTER (after_gap) OVER ({window}) AS run FROM marked)
        SELECT {group_columns}, min(valid_from) AS valid_from, nullif(max(valid_to), 'infinity') AS valid_to,
            count(*) AS n_versions
        FROM numbered GROUP BY {group_columns}, run)"""


SNAPSHOT_TIMESTAMP = f"""
    WITH load AS {LATEST_LOAD}
    SELECT * FROM {apply_snapshot_load_sql("product_snapshot", "load", "(SELECT max(loaded_at) FROM raw_products)")}"""

SNAPSHOT_BACKFILL = f"SELECT * FROM {backfill_snapshot_sql('product_snapshot')}"

SNAPSHOT_COMPACT = "SELECT * FROM " + merge_intervals_sql(
    NONEMPTY_VERSIONS,
    "product_id, title, brand, category, price, currency, description, url, availability, uniq_id",
)
