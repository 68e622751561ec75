"""DuckDB SQL equivalents of the queries in `steps`."""

from shelfline.plans import rules_sql as rules
from shelfline.plans.dimension_sql import SCD2_CHANGE_SET
from shelfline.plans.prices_sql import percent_change_sql, repriced
from shelfline.plans.rules_sql import LATEST_LOAD, REJECT_REASON, STAGED_LOAD

_REPRICED_PRODUCTS = repriced(
    f"(SELECT *, price AS old_price, title AS old_title FROM {LATEST_LOAD})"
)


def _cleaned_values_sql(column: str, cleaned_expr: str) -> str:
    return f"""
        SELECT '{column}' AS column_name, {column} AS raw_value, {cleaned_expr} AS staged_value, count(*) AS n_rows
        FROM raw_products WHERE ({REJECT_REASON}) IS NULL AND raw_value IS DISTINCT FROM staged_value GROUP BY ALL"""


def _changes_by_action_sql(action: str) -> str:
    return (
        f"SELECT * EXCLUDE (action) FROM ({SCD2_CHANGE_SET}) WHERE action = '{action}'"
    )


def _gate_check_sql(check_name: str) -> str:
    return (
        f"SELECT * FROM {rules.gate('dim_products')} WHERE check_name = '{check_name}'"
    )


TABLE_SIZES = """
    SELECT 'staging' AS layer, 'raw_products' AS table_name, 17 AS n_columns, count(*) AS n_rows FROM raw_products
    UNION ALL SELECT 'core', 'dim_products', 16, count(*) FROM dim_products
    UNION ALL SELECT 'snapshots', 'product_snapshot', 15, count(*) FROM product_snapshot"""

RELOAD_RAW_TABLE = "SELECT * FROM raw_loads QUALIFY loaded_at = max(loaded_at) OVER ()"

LOAD_STAMPS = """
    SELECT loaded_at, strftime(loaded_at, '%Y%m%d') AS backup_name, count(*) AS n_rows FROM raw_loads GROUP BY ALL"""

STAGED_ARCHIVE = f"SELECT * FROM {rules.staged('raw_loads')}"

USABLE_ROWS = f"SELECT * FROM raw_products WHERE ({REJECT_REASON}) IS NULL"

STAGING_OUTCOMES = f"""
    SELECT loaded_at, coalesce({REJECT_REASON}, 'staged') AS outcome, count(*) AS n_rows FROM raw_loads GROUP BY ALL"""

TRIMMED_VALUES = " UNION ALL ".join(
    _cleaned_values_sql(name, f"trim({name}, ' ')")
    for name in "title brand description url currency availability".split()
)
CLEANED_CURRENCIES = _cleaned_values_sql("currency", rules.CLEAN_CURRENCY)
CLEANED_BRANDS = _cleaned_values_sql("brand", rules.CLEAN_BRAND)

DEFAULTED_BRANDS = f"""
    SELECT loaded_at, count(*) AS n_rows, count(*) FILTER (brand = 'Unbranded') AS n_defaulted
    FROM {rules.staged("raw_loads")} GROUP BY loaded_at"""

DERIVED_CATEGORIES = f"""
    SELECT category, count(*) AS n_rows, count(DISTINCT product_id) AS n_products FROM {STAGED_LOAD} GROUP BY ALL"""

ROUNDED_PRICES = f"""
    SELECT product_id, price AS raw_price, {rules.ROUNDED_PRICE} AS price FROM ({USABLE_ROWS})
    WHERE price <> {rules.ROUNDED_PRICE}::VARCHAR::DOUBLE"""

CLOSED_VERSIONS = _changes_by_action_sql("CLOSED")
OPENED_VERSIONS = _changes_by_action_sql("NEW")
CARRIED_VERSIONS = _changes_by_action_sql("CARRIED")

STALE_SURROGATE_KEYS = f"""
    SELECT product_id, valid_from, surrogate_key, {rules.version_key("valid_from")} AS expected_key
    FROM dim_products WHERE surrogate_key IS DISTINCT FROM expected_key"""

VALIDITY_RANGES = """
    SELECT surrogate_key, product_id, valid_from, ifnull(valid_to, TIMESTAMP '9999-12-31') AS valid_to
    FROM dim_products"""

SNAPSHOT_INPUT = f"SELECT {rules.SNAPSHOT_COLUMNS} FROM {STAGED_LOAD}"

DELETED_PRODUCTS = f"""
    SELECT * REPLACE ((SELECT max(loaded_at) FROM raw_products) AS valid_to)
    FROM product_snapshot s ANTI JOIN {STAGED_LOAD} USING (product_id)
    WHERE s.valid_to IS NULL AND EXISTS (FROM raw_products)"""

REQUESTED_PRICES = f"SELECT product_id, old_price, price AS new_price FROM {_REPRICED_PRODUCTS} WHERE repriced"
REQUESTED_TITLES = f"SELECT product_id, old_title, title AS new_title FROM {_REPRICED_PRODUCTS} WHERE title <> old_title"
REQUESTED_PRICE_INCREASES = f"""
    SELECT {percent_change_sql("old_price", "price")} AS change_pct, count(*) AS n_products
    FROM {_REPRICED_PRODUCTS} WHERE repriced GROUP BY ALL"""

GATE_ROW_COUNT = _gate_check_sql("row_count")
GATE_CURRENT_COUNT = _gate_check_sql("current_count")
GATE_HISTORICAL_COUNT = _gate_check_sql("historical_count")
GATE_INVALID_PRICE = _gate_check_sql("invalid_price")
GATE_REQUIRED_FIELDS = _gate_check_sql("required_fields")
GATE_DUPLICATE_CURRENT = _gate_check_sql("duplicate_current")
GATE_UNCLOSED_HISTORY = _gate_check_sql("unclosed_history")
GATE_FRESHNESS = _gate_check_sql("freshness")
