"""DuckDB SQL equivalents of the `prices` queries."""

from shelfline.plans import rules_sql as rules
from shelfline.plans.rules_sql import LATEST_LOAD, LATEST_PER_LOAD, STAGED_LOAD
from shelfline.plans.staging_sql import SAMPLE_EXACT_N


def repriced(source: str, requests: str = "reprice_requests") -> str:
    """Return SQL that applies reprice requests to staged rows and adds a `repriced` flag."""
    return f"""(
        WITH counted AS (
            FROM {requests} WHERE factor BETWEEN 1.10 AND 1.30
            QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY requested_at DESC, request_id DESC) = 1)
        SELECT s.* REPLACE (
                if(r.retitle, 'Updated - ' || s.title, s.title) AS title,
                coalesce(round(s.price * r.factor, 2), s.price)::DECIMAL(10, 2) AS price,
                coalesce(r.requested_at, s.updated_at) AS updated_at),
            r.request_id IS NOT NULL AS repriced
        FROM {source} s
        LEFT JOIN counted r ON r.product_id = s.product_id AND round(s.price * r.factor, 2) < 100000000)"""


def percent_change_sql(old: str, new: str) -> str:
    """Return SQL for the percent change to one decimal, using integers because DuckDB divides decimals as doubles."""
    delta = f"(({new} - {old}) * 100)::BIGINT"
    base = f"nullif(({old} * 100)::BIGINT, 0)"
    pct_tenths = f"sign({delta}) * sign({base}) * ((2000 * abs({delta}) + abs({base})) // (2 * abs({base})))"
    return f"({pct_tenths} * 0.1)::DECIMAL(15, 1)"


def _seeded_hash_sql(salt: str) -> str:
    return f"('0x' || md5('42-{salt}-' || product_id)[:15])::BIGINT"


BULK_REPRICE = f"SELECT * FROM {repriced(STAGED_LOAD)}"

REPRICE_TO_HISTORY = f"""
    WITH first_run AS {rules.versions_sql(LATEST_LOAD, "created_at")}, edited AS {repriced(LATEST_LOAD)}
    SELECT * FROM {rules.apply_dimension_load_sql("first_run", "edited")}"""

REPRICE_TRIAL = f"""
    WITH chosen AS (SELECT *, price AS old_price FROM ({SAMPLE_EXACT_N})),
    requests AS (
        SELECT product_id AS request_id, product_id, 1.1 + {_seeded_hash_sql("factor")} % 2001 * 0.0001 AS factor,
            {_seeded_hash_sql("retitle")} % 2 = 1 AS retitle, loaded_at AS requested_at
        FROM chosen)
    SELECT product_id, old_price, price AS new_price, {percent_change_sql("old_price", "price")} AS change_pct,
        title, updated_at
    FROM {repriced("chosen", "requests")} WHERE price <> old_price"""

PRICE_CHANGE_REPORT = f"""
    SELECT DISTINCT product_id, d.price AS old_price, l.price AS new_price,
        {percent_change_sql("d.price", "l.price")} AS change_pct
    FROM {LATEST_LOAD} l JOIN dim_products d USING (product_id) WHERE d.is_current AND d.price <> l.price"""

TOP_PRICE_MOVES = f"""
    WITH moves AS (
        SELECT category, product_id, loaded_at, lag(price) OVER loads AS old_price, price AS new_price
        FROM {LATEST_PER_LOAD} WHERE price > 0 WINDOW loads AS (PARTITION BY product_id ORDER BY loaded_at)
        QUALIFY old_price <> new_price AND currency IS NOT DISTINCT FROM lag(currency) OVER loads),
    sized AS (
        SELECT *, (abs(new_price - old_price) * 100)::HUGEINT * {10**24} // (old_price * 100)::HUGEINT AS size
        FROM moves)
    SELECT category,
        (row_number() OVER (PARTITION BY category ORDER BY size DESC, product_id, loaded_at))::INT AS move_rank,
        product_id, loaded_at, old_price, new_price, (new_price - old_price) / old_price * 100 AS change_pct
    FROM sized QUALIFY move_rank <= 10"""

PRICE_AS_OF_LOOKUP = f"""
    SELECT lookup_id, q.product_id, as_of, count(valid_from) OVER (PARTITION BY lookup_id) AS n_matches,
        surrogate_key, valid_from, price, currency
    FROM price_lookups q LEFT JOIN dim_products d ON d.product_id = q.product_id AND {rules.valid_at_sql("as_of")}
    QUALIFY row_number() OVER (
        PARTITION BY lookup_id ORDER BY {rules.order_desc_sql("valid_from, price, surrogate_key, currency")}) = 1"""

TIME_WEIGHTED_PRICE = """
    WITH timed AS (
        SELECT *, epoch_us(coalesce(valid_to, '2024-03-01')) - epoch_us(valid_from) AS duration FROM dim_products)
    SELECT product_id, currency, count(*) AS n_versions, min(price) AS min_price, max(price) AS max_price,
        sum((price * 100)::HUGEINT * duration) / sum(duration) / 100 AS avg_price
    FROM timed WHERE product_id IS NOT NULL AND price > 0 AND duration > 0 GROUP BY product_id, currency"""
