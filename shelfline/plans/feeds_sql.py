"""DuckDB SQL equivalents of the `feeds` queries."""

from shelfline.plans.rules_sql import (
    FEED_COLUMNS,
    NULL_MARKERS,
    fits_no_type,
    validate_feed_sql,
    cast_feed_sql,
)

_COLUMNS = FEED_COLUMNS.split(", ")

CSV_EXPORT = """
    SELECT row_index, nullif(url, '') AS url, nullif(title, '') AS title, nullif(images, '') AS images,
        nullif(description, '') AS description, product_id, nullif(sku, 'NaN') AS sku,
        nullif(gtin13, 'NaN') AS gtin13, nullif(brand, '') AS brand, nullif(price, 'NaN') AS price,
        nullif(currency, '') AS currency, nullif(availability, '') AS availability, nullif(uniq_id, '') AS uniq_id,
        scraped_at, created_at, updated_at
    FROM raw_products"""

TYPED_PROJECTION = f"SELECT {FEED_COLUMNS}, loaded_at FROM {cast_feed_sql('product_feed')} WHERE NOT untypable"

RAW_TRUNCATE_LOAD = f"""
    WITH records AS {cast_feed_sql("product_feed")},
    good_days AS (SELECT feed_date FROM records GROUP BY feed_date HAVING NOT bool_or(untypable))
    SELECT {FEED_COLUMNS}, loaded_at FROM records WHERE feed_date = (SELECT max(feed_date) FROM good_days)
    UNION ALL
    FROM raw_products WHERE NOT EXISTS (FROM good_days)"""

FEED_TYPE_ERRORS = " UNION ALL ".join(
    f"""SELECT feed_date, '{name}' AS column_name, {name} AS bad_value, count(*) AS n_records
        FROM product_feed WHERE {fits_no_type(name)} GROUP BY ALL"""
    for name in _COLUMNS
)

FEED_SCREEN = f"""
    WITH verdicts AS (
        SELECT feed_date, if(untypable, NULL, product_id) AS product,
            row_number() OVER (PARTITION BY feed_date, product_id, fault) AS place,
            coalesce(fault, if(place = 1, 'admitted', 'superseded')) AS verdict
        FROM {validate_feed_sql("product_feed")})
    SELECT feed_date, verdict, count(*) AS n_records, count(DISTINCT product) AS n_products
    FROM verdicts GROUP BY ALL"""

PROFILE_SHAPE = f"""
    SELECT feed_date, count(*) AS n_rows, {len(_COLUMNS)} AS n_columns, '{",".join(_COLUMNS)}' AS "columns"
    FROM product_feed GROUP BY feed_date"""

PROFILE_NULLS = " UNION ALL ".join(
    f"""SELECT feed_date, '{name}' AS column_name, {position} AS column_position, count(*) AS n_rows,
            count(*) FILTER ({name} IS NULL OR {name} IN {NULL_MARKERS}) AS n_null
        FROM product_feed GROUP BY feed_date"""
    for position, name in enumerate(_COLUMNS, start=1)
)

PROFILE_DUPLICATE_KEYS = """
    WITH numbered AS (
        SELECT loaded_at, row_number() OVER (PARTITION BY loaded_at, product_id) AS of_id,
            row_number() OVER (PARTITION BY r) AS of_copies
        FROM raw_loads r)
    SELECT loaded_at, count(*) AS n_rows, count(*) FILTER (of_id > 1) AS n_duplicate_ids,
        count(*) FILTER (of_copies > 1) AS n_repeated_rows, max(of_id) AS max_rows_per_id
    FROM numbered GROUP BY loaded_at"""
