"""DuckDB SQL equivalents of the queries in `staging`."""

from shelfline.plans.rules_sql import (
    LATEST_LOAD,
    LATEST_PER_LOAD,
    REJECT_REASON,
    STAGED_LOAD,
    staged,
    tracked_columns_differ_sql,
)

STAGE_PRODUCTS = f"SELECT * FROM {STAGED_LOAD}"

STAGE_LATEST = f"SELECT * FROM {LATEST_LOAD}"

STAGE_REJECTS = (
    f"SELECT *, {REJECT_REASON} AS reason FROM raw_loads WHERE reason IS NOT NULL"
)

SAMPLE_EXACT_N = f"SELECT * FROM {LATEST_LOAD} ORDER BY md5('42-sample-' || product_id), product_id LIMIT 20"

MERGE_UPSERT = f"SELECT * FROM {LATEST_PER_LOAD} QUALIFY loaded_at = max(loaded_at) OVER (PARTITION BY product_id)"

LATE_ARRIVALS = f"""
    WITH stamps AS (
        SELECT product_id, loaded_at, updated_at, count(*) AS n_rows FROM {staged("raw_loads")} GROUP BY ALL)
    SELECT s.product_id, s.loaded_at, s.updated_at, max(earlier.updated_at) AS newest_seen, s.n_rows
    FROM stamps s JOIN stamps earlier ON earlier.product_id = s.product_id AND earlier.loaded_at < s.loaded_at
    GROUP BY s.product_id, s.loaded_at, s.updated_at, s.n_rows HAVING s.updated_at < newest_seen"""

LOAD_DIFF = f"""
    WITH rows AS {LATEST_PER_LOAD},
    calendar AS (
        SELECT loaded_at, lag(loaded_at) OVER (ORDER BY loaded_at) AS previous_loaded_at
        FROM raw_loads GROUP BY loaded_at),
    shifted AS (
        SELECT r.* REPLACE (c.loaded_at AS loaded_at)
        FROM rows r JOIN calendar c ON c.previous_loaded_at = r.loaded_at),
    fates AS (
        SELECT loaded_at, CASE
            WHEN b.product_id IS NULL THEN 'added'
            WHEN a.product_id IS NULL THEN 'removed'
            WHEN {tracked_columns_differ_sql("a", "b")} THEN 'changed'
            WHEN a.updated_at IS DISTINCT FROM b.updated_at THEN 'restamped'
            ELSE 'same' END AS fate
        FROM rows a FULL JOIN shifted b USING (loaded_at, product_id))
    SELECT loaded_at, previous_loaded_at, count(*) FILTER (fate = 'added') AS n_added,
        count(*) FILTER (fate = 'removed') AS n_removed, count(*) FILTER (fate = 'changed') AS n_changed,
        count(*) FILTER (fate = 'restamped') AS n_restamped, count(*) FILTER (fate = 'same') AS n_same
    FROM calendar LEFT JOIN fates USING (loaded_at) GROUP BY ALL"""
