"""DuckDB SQL equivalents of the queries in `quality`."""

from shelfline.plans.rules_sql import (
    CURRENCIES,
    LATEST_LOAD,
    STAGED_LOAD,
    gate,
    classify_load_sql,
    overlaps,
    check_suite_sql,
)

_ATTRIBUTES = (
    "title",
    "brand",
    "category",
    "price",
    "currency",
    "description",
    "url",
    "availability",
    "uniq_id",
)

CHECK_SUITE = f"SELECT * FROM {check_suite_sql('raw_products', 'dim_products')}"

DQ_GATE = f"SELECT * FROM {gate('dim_products')}"

CHECK_NOT_NULL = " UNION ALL ".join(
    f"SELECT '{name}' AS column_name, * FROM dim_products WHERE {name} IS NULL"
    for name in (
        "surrogate_key",
        "product_id",
        "title",
        "price",
        "valid_from",
        "is_current",
        "category",
    )
)

CHECK_UNIQUE = f"""
    SELECT test_name, key_value, count(*) AS n_rows
    FROM (
        SELECT 'staged.unique.product_id' AS test_name, product_id::VARCHAR AS key_value FROM {STAGED_LOAD}
        UNION ALL SELECT 'dim.unique.surrogate_key', surrogate_key FROM dim_products)
    GROUP BY ALL HAVING count(key_value) > 1"""

CHECK_ACCEPTED_VALUES = f"""
    SELECT currency, count(*) AS n_rows FROM dim_products WHERE currency NOT IN {CURRENCIES} GROUP BY currency"""

CHECK_ACCEPTED_RANGE = "SELECT * FROM dim_products WHERE price <= 0"

MULTIPLE_CURRENT = """
    SELECT product_id, count(*) FILTER (is_current) AS current_count FROM dim_products
    GROUP BY ALL HAVING current_count > 1"""

INTERVAL_OVERLAPS = f"SELECT * FROM {overlaps('dim_products')}"

HISTORY_GAPS = """
    WITH covers AS (FROM dim_products WHERE product_id IS NOT NULL AND valid_from < coalesce(valid_to, 'infinity'))
    SELECT DISTINCT product_id, valid_to AS gap_start,
        (SELECT min(valid_from) FROM covers c WHERE c.product_id = e.product_id AND c.valid_from > e.valid_to)
            AS gap_end
    FROM covers e
    WHERE valid_to IS NOT NULL AND NOT EXISTS (
        FROM covers c WHERE c.product_id = e.product_id AND c.valid_from <= e.valid_to
            AND coalesce(c.valid_to, 'infinity') > e.valid_to)"""

_DIFFERING_COLUMNS = ", ".join(
    f"CASE WHEN d.{name} IS DISTINCT FROM s.{name} THEN '{name}' END"
    for name in _ATTRIBUTES
)

DIM_SNAPSHOT_RECONCILE = f"""
    WITH sides AS (
        SELECT product_id, coalesce(n_current, 0) AS n_current, coalesce(n_open, 0) AS n_open,
            concat_ws(',', {_DIFFERING_COLUMNS}) AS differing
        FROM (SELECT product_id, count(*) AS n_current, first(t) AS d FROM dim_products t
            WHERE is_current AND product_id IS NOT NULL GROUP BY product_id)
        FULL JOIN (SELECT product_id, count(*) AS n_open, first(t) AS s FROM product_snapshot t
            WHERE valid_to IS NULL GROUP BY product_id) USING (product_id))
    SELECT product_id, CASE
            WHEN n_current = 0 THEN 'only_snapshot'
            WHEN n_open = 0 THEN 'only_dim'
            WHEN n_current > 1 OR n_open > 1 THEN 'ambiguous'
            WHEN differing <> '' THEN 'differs' END AS finding,
        n_current, n_open, CASE WHEN finding = 'differs' THEN differing END AS differing_columns
    FROM sides WHERE finding IS NOT NULL"""

_DRIFT_BY_COLUMN = " UNION ".join(
    f"""SELECT product_id, '{name}' AS column_name, d.{name} AS stored_value, u.{name} AS incoming_value
        FROM unchanged u JOIN dim_products d USING (product_id)
        WHERE d.is_current AND d.{name} IS DISTINCT FROM u.{name}"""
    for name in _ATTRIBUTES
    if name != "price"
)

UNTRACKED_DRIFT = f"""
    WITH unchanged AS (FROM {classify_load_sql("dim_products", LATEST_LOAD)} WHERE NOT is_new AND NOT is_changed)
    {_DRIFT_BY_COLUMN}"""
