"""DuckDB SQL equivalents of the `dimension` queries."""

from shelfline.plans import rules_sql as rules
from shelfline.plans.rules_sql import (
    CURRENCIES,
    LATEST_LOAD,
    LATEST_PER_LOAD,
    STAGED_LOAD,
)

_FIRST_LOAD = "(SELECT min(loaded_at) FROM raw_loads)"
_ACCEPTED_ROWS = rules.accepted_rows_sql("dim_products", LATEST_LOAD)
_LOAD_COLUMNS = "loaded_at AS opened_by, NULL::TIMESTAMP AS closed_by"


def _drop_unchanged_sql(source: str, order_by: str) -> str:
    tracked_values = f"row({', '.join(rules.TRACKED_COLUMNS)})"
    previous_values = (
        f"lag({tracked_values}) OVER (PARTITION BY product_id ORDER BY {order_by})"
    )
    return (
        f"(FROM {source} QUALIFY {tracked_values} IS DISTINCT FROM {previous_values})"
    )


def _union_histories_sql(raw: str) -> str:
    dimension = rules.replay_loads_sql(
        "dim_products", 1, rules.apply_dimension_load_sql("stored", "load"), raw
    )
    snapshot_step = rules.apply_snapshot_load_sql(
        "stored", "load", "(SELECT loaded_at FROM run)"
    )
    columns = f"{rules.SNAPSHOT_COLUMNS}, valid_from, valid_to"
    return f"""(
        SELECT 'dim' AS history, surrogate_key AS version_key, {columns}, is_current FROM {dimension} UNION ALL
        SELECT 'snapshot', scd_id, {columns}, NULL FROM {rules.replay_loads_sql("product_snapshot", 1, snapshot_step, raw)})"""


SCD2_INITIAL = f"SELECT * FROM {rules.versions_sql(STAGED_LOAD, 'created_at')}"

SCD2_INCREMENTAL = (
    f"SELECT * FROM {rules.apply_dimension_load_sql('dim_products', LATEST_LOAD)}"
)

SCD2_NULL_SAFE = f"SELECT * FROM {rules.apply_dimension_load_sql('dim_products', LATEST_LOAD, 'IS DISTINCT FROM')}"

APPEND_NEW_COLUMNS = f"""
    WITH widened AS (SELECT *, NULL::DOUBLE AS sku, NULL::DOUBLE AS gtin13 FROM dim_products),
    opening AS (SELECT * REPLACE (NULL::VARCHAR AS url) FROM {_ACCEPTED_ROWS})
    SELECT * EXCLUDE (action) FROM {rules.merge_dimension_sql("widened", "opening", more="sku, gtin13")}"""

CHANGE_CLASSIFY = f"""
    SELECT incoming.*, stored.surrogate_key AS existing_surrogate_key, stored.valid_from AS existing_valid_from,
        if(stored.is_current, if({rules.tracked_columns_differ_sql("incoming", "stored")}, 'UPDATE', 'NO_CHANGE'), 'INSERT')
            AS change_type
    FROM {STAGED_LOAD} incoming
    LEFT JOIN dim_products stored ON stored.product_id = incoming.product_id AND stored.is_current"""

SCD2_CHANGE_SET = f"""
    WITH opening AS {_ACCEPTED_ROWS} SELECT * FROM {rules.merge_dimension_sql("dim_products", "opening")} WHERE action IS NOT NULL"""

SCD2_CONFLICTS = f"""
    WITH products AS (
        SELECT *, is_new OR is_changed AS opens FROM {rules.classify_load_sql("dim_products", LATEST_LOAD)}
        JOIN (SELECT product_id, count(*) AS n_staged FROM {STAGED_LOAD} GROUP BY product_id) USING (product_id)),
    problems AS (
        SELECT product_id, 'repeated_key' AS problem FROM products WHERE n_staged > 1
        UNION SELECT product_id, 'key_collision' FROM products WHERE opens AND collides
        UNION SELECT product_id, 'no_timestamp' FROM products WHERE opens AND updated_at IS NULL
        UNION SELECT product_id, 'backdated' FROM products p JOIN dim_products d USING (product_id)
            WHERE opens AND d.is_current AND p.updated_at < d.valid_from)
    SELECT product_id, problem, updated_at, n_staged FROM problems JOIN products USING (product_id)"""

SCD2_BACKFILL = f"SELECT * FROM {rules.replay_loads_sql('dim_products', 1, rules.apply_dimension_load_sql('stored', 'load'))}"

LATE_LOAD_REPLAY = f"""
    WITH before AS MATERIALIZED {_union_histories_sql("(FROM raw_loads WHERE loaded_at <> '2024-03-05 12:00:00')")},
    after AS MATERIALIZED {_union_histories_sql("raw_loads")}
    SELECT history, 'REMOVED' AS correction, * EXCLUDE (history) FROM (FROM before EXCEPT ALL FROM after)
    UNION ALL SELECT history, 'ADDED', * EXCLUDE (history) FROM (FROM after EXCEPT ALL FROM before)"""

SCD2_BITEMPORAL = "SELECT * FROM " + rules.replay_loads_sql(
    start=rules.versions_sql(
        f"(FROM loads WHERE loaded_at = {_FIRST_LOAD})",
        "created_at",
        more=_LOAD_COLUMNS,
    ),
    first_step=2,
    step=f"""(
        WITH opening AS MATERIALIZED {rules.accepted_rows_sql("stored", "load")}
        SELECT * EXCLUDE (action)
        FROM {rules.merge_dimension_sql("stored", "opening", more=_LOAD_COLUMNS, also_closed="o.loaded_at AS closed_by")})""",
)

SCD2_AS_STORED = f"""
    WITH earlier AS (FROM raw_loads WHERE loaded_at <= '2024-03-06')
    SELECT * FROM (WITH raw_loads AS (FROM earlier) {SCD2_BITEMPORAL})"""

SCD2_FROM_HISTORY = "SELECT * FROM " + rules.chain_versions_sql(
    _drop_unchanged_sql(LATEST_PER_LOAD, "loaded_at"),
    start=f"if(loaded_at = {_FIRST_LOAD}, created_at, updated_at)",
    order="loaded_at",
)

SCD2_EVENT_TIME = f"""
    WITH observations AS (FROM {rules.latest_records_sql("raw_loads", per="product_id, updated_at")} WHERE updated_at IS NOT NULL)
    SELECT * FROM {rules.chain_versions_sql(_drop_unchanged_sql("observations", "updated_at"), "updated_at", "updated_at")}"""

SCD2_USER_STATES = f"""
    WITH daily AS (
        FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY user_id, ts::DATE ORDER BY {rules.order_desc_sql("ts, event_id, event_type")}) = 1),
    starts AS (
        FROM daily QUALIFY [event_type] IS DISTINCT FROM lag([event_type]) OVER (PARTITION BY user_id ORDER BY ts))
    SELECT user_id, event_type, ts AS valid_from, lead(ts) OVER (PARTITION BY user_id ORDER BY ts) AS valid_to,
        valid_to IS NULL AS is_current
    FROM starts"""

SCD2_ROLLBACK = """
    SELECT * REPLACE (
        if(valid_to > '2024-02-15', NULL, valid_to) AS valid_to,
        if(valid_to > '2024-02-15', true, is_current) AS is_current)
    FROM dim_products WHERE (valid_from > '2024-02-15') IS NOT TRUE"""

_DEDUPE_ORDER = rules.order_desc_sql(
    "is_current, updated_at, price, title, category, brand, description, url, availability, currency, "
    "created_at, uniq_id"
)

SCD2_REPAIR = f"""
    WITH kept AS (
        FROM dim_products
        WHERE COLUMNS(['product_id', 'title', 'category', 'valid_from']) IS NOT NULL AND price > 0
            AND (currency IS NULL OR currency IN {CURRENCIES})
        QUALIFY row_number() OVER (PARTITION BY product_id, valid_from ORDER BY {_DEDUPE_ORDER}) = 1)
    SELECT * FROM {rules.chain_versions_sql("kept", "valid_from", "valid_from")}"""
