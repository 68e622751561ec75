"""DuckDB SQL equivalents of the `history` queries."""

from shelfline.plans.rules_sql import (
    TRACKED_COLUMNS,
    order_desc_sql,
    tracked_columns_differ_sql,
    valid_at_sql,
)
from shelfline.plans.snapshots_sql import NONEMPTY_VERSIONS, merge_intervals_sql

_LATEST_VERSION_ORDER = order_desc_sql(
    "valid_from, price, title, category, description"
)


def _state_at_boundaries_sql(table: str, columns: str) -> str:
    return f"""(
        SELECT product_id, edge, true AS is_there, {columns} FROM edges JOIN {table} USING (product_id)
        WHERE {valid_at_sql("edge")}
        QUALIFY row_number() OVER (PARTITION BY product_id, edge ORDER BY {order_desc_sql("valid_from, " + columns)}) = 1)"""


def _state_as_of_sql(timestamp: str) -> str:
    return f"""(
        FROM product_snapshot WHERE {valid_at_sql(timestamp)}
        QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY {_LATEST_VERSION_ORDER}) = 1)"""


CURRENT_ROWS = """
    SELECT *, (SELECT count(*) FROM dim_products h WHERE h.product_id = c.product_id AND NOT h.is_current)
        AS n_historical
    FROM dim_products c WHERE is_current"""

CATEGORY_SUMMARY = """
    SELECT category, currency, count(*) AS n_rows, count(DISTINCT product_id) AS n_products,
        min(price) FILTER (price > 0) AS min_price, max(price) FILTER (price > 0) AS max_price,
        avg(price) FILTER (price > 0) AS avg_price, max(valid_from) AS latest_valid_from
    FROM dim_products WHERE is_current GROUP BY category, currency"""

HISTORY_AS_OF = "SELECT * FROM product_snapshot WHERE " + valid_at_sql(
    "'2024-02-01 12:00:00'"
)

HISTORY_DIFF = f"""
    SELECT product_id,
        CASE WHEN o.product_id IS NULL THEN 'ADDED' WHEN n.product_id IS NULL THEN 'REMOVED' ELSE 'CHANGED' END
            AS change_type,
        o.title AS old_title, n.title AS new_title, o.category AS old_category, n.category AS new_category,
        o.price AS old_price, n.price AS new_price
    FROM {_state_as_of_sql("'2024-02-01'")} o FULL JOIN {_state_as_of_sql("'2024-03-01'")} n USING (product_id)
    WHERE change_type <> 'CHANGED' OR {tracked_columns_differ_sql("o", "n", "IS DISTINCT FROM")}"""

_CHANGES_BY_COLUMN = " UNION ALL ".join(
    f"""SELECT product_id, valid_from AS changed_at, '{name}' AS column_name,
            (lag({name}) OVER timeline)::VARCHAR AS old_value, {name}::VARCHAR AS new_value
        FROM kept WINDOW timeline AS (PARTITION BY product_id ORDER BY valid_from)
        QUALIFY row_number() OVER timeline > 1 AND old_value IS DISTINCT FROM new_value"""
    for name in TRACKED_COLUMNS
)

ATTRIBUTE_CHANGE_LOG = f"""
    WITH kept AS (
        FROM dim_products WHERE product_id IS NOT NULL AND valid_from IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY product_id, valid_from ORDER BY {_LATEST_VERSION_ORDER}) = 1)
    {_CHANGES_BY_COLUMN}"""

DAILY_ASSORTMENT = f"""
    SELECT midnight::DATE AS as_of_date, category, count(DISTINCT product_id) AS n_products,
        count(DISTINCT product_id) FILTER (availability = 'InStock') AS n_in_stock
    FROM generate_series(TIMESTAMP '2024-01-01', TIMESTAMP '2024-02-29', INTERVAL 1 DAY) days(midnight)
    JOIN product_snapshot ON {valid_at_sql("midnight")}
    GROUP BY ALL"""

STOCKOUT_SPELLS = f"""
    WITH used AS {NONEMPTY_VERSIONS}
    SELECT product_id, valid_from AS spell_start, valid_to AS spell_end, CASE
        WHEN valid_to IS NULL THEN 'ongoing'
        WHEN EXISTS (
            FROM used u WHERE u.product_id = s.product_id AND u.valid_from = s.valid_to AND availability = 'InStock')
            THEN 'restocked'
        ELSE 'other' END AS outcome
    FROM {merge_intervals_sql("(FROM used WHERE availability = 'OutOfStock')", "product_id")} s"""

HISTORY_TIMELINE = f"""
    WITH edges AS (
        FROM (SELECT product_id, unnest([valid_from, valid_to]) AS edge FROM dim_products
            UNION SELECT product_id, unnest([valid_from, valid_to]) FROM product_snapshot) WHERE edge IS NOT NULL),
    states AS (
        SELECT product_id, edge, struct_pack(
            coverage := CASE WHEN d.is_there AND s.is_there THEN 'both' WHEN d.is_there THEN 'only_dim'
                WHEN s.is_there THEN 'only_snapshot' END,
            surrogate_key, dim_price := d.price, scd_id, snapshot_price := s.price, availability) AS state
        FROM edges
        LEFT JOIN {_state_at_boundaries_sql("dim_products", "price, surrogate_key")} d USING (product_id, edge)
        LEFT JOIN {_state_at_boundaries_sql("product_snapshot", "price, scd_id, availability")} s USING (product_id, edge)),
    starts AS (FROM states QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY product_id ORDER BY edge)),
    stretches AS (SELECT *, lead(edge) OVER (PARTITION BY product_id ORDER BY edge) AS valid_to FROM starts)
    SELECT product_id, edge AS valid_from, valid_to, unnest(state) FROM stretches WHERE state.coverage IS NOT NULL"""
