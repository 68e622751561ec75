"""DuckDB SQL equivalents of the final tables produced by `streams`."""

from shelfline.plans.dimension_sql import SCD2_BITEMPORAL, SCD2_EVENT_TIME
from shelfline.plans.rules_sql import (
    CLEAN_CURRENCY,
    CURRENCIES,
    REJECT_REASON,
    latest_records_sql,
    staged,
)
from shelfline.plans.snapshots_sql import backfill_snapshot_sql

STREAM_LATEST_UPSERT = f"SELECT * FROM {latest_records_sql('raw_loads')}"

STREAM_LATE_HISTORY = SCD2_EVENT_TIME

STREAM_SCD2 = f"SELECT * EXCLUDE (opened_by, closed_by) FROM ({SCD2_BITEMPORAL})"

STREAM_SNAPSHOT = (
    f"SELECT * FROM {backfill_snapshot_sql('(FROM product_snapshot LIMIT 0)')}"
)

STREAM_QUALITY_HOURLY = f"""
    SELECT date_trunc('hour', scraped_at) AS hour_start, count(*) AS n_rows, count(reason) AS n_dropped,
        count(*) FILTER (reason IS NULL AND {CLEAN_CURRENCY} NOT IN {CURRENCIES}) AS n_bad_currency,
        count(*) FILTER (reason IS NULL AND updated_at IS NULL) AS n_no_timestamp
    FROM (SELECT *, {REJECT_REASON} AS reason FROM raw_loads) WHERE scraped_at IS NOT NULL GROUP BY hour_start"""

STREAM_PRICE_ALERTS = f"""
    SELECT DISTINCT product_id, price, current_price, if(price > current_price, 'UP', 'DOWN') AS direction
    FROM {staged("raw_loads")}
    JOIN (SELECT product_id, max(price) AS current_price FROM dim_products WHERE is_current AND price > 0 GROUP BY ALL)
        USING (product_id)
    WHERE abs(price - current_price) * 10 > current_price * 3"""
