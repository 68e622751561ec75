"""DuckDB SQL builders for rules shared across queries.

These statements favor simplicity, using self-joins and one step per load, and are meant for verifying results
on small datasets. They deliberately import nothing from the Spark code. The query builders take relation
names and return a parenthesized SELECT.
"""

FEED_COLUMNS = (
    "row_index, url, title, images, description, product_id, sku, gtin13, brand, price, currency, "
    "availability, uniq_id, scraped_at, created_at, updated_at"
)
VERSION_COLUMNS = "product_id, title, category, brand, price, description, url, availability, currency, created_at, updated_at"
SNAPSHOT_COLUMNS = "product_id, title, brand, category, price, currency, description, url, availability, updated_at, uniq_id"
TRACKED_COLUMNS = ("title", "price", "description", "category")
CURRENCIES = "('USD', 'EUR', 'GBP', 'CAD')"
NULL_MARKERS = (
    "('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', "
    "'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')"
)

# Cast to VARCHAR first to round the double's decimal representation rather than its binary value.
ROUNDED_PRICE = "TRY_CAST(price::VARCHAR AS DECIMAL(10, 2))"
CLEAN_BRAND = "CASE WHEN length(brand) > 0 THEN trim(brand, ' ') ELSE 'Unbranded' END"
CLEAN_CURRENCY = "upper(replace(trim(currency, ' '), 'ß', 'SS'))"
REJECT_REASON = f"""CASE
    WHEN product_id IS NULL THEN 'null_id'
    WHEN title IS NULL THEN 'null_title'
    WHEN price IS NULL OR isnan(price) THEN 'null_price'
    WHEN price <= 0 THEN 'price_not_positive'
    WHEN {ROUNDED_PRICE} IS NULL OR price >= 99999999.995::DOUBLE THEN 'price_too_large' END"""


def order_desc_sql(columns: str) -> str:
    """Build an ORDER BY list that sorts every column descending, with nulls last."""
    return ", ".join(f"{name} DESC NULLS LAST" for name in columns.split(", "))


LATEST_FIRST = order_desc_sql(
    "updated_at, uniq_id, sku, gtin13, title, brand, description, url, price, currency, availability, "
    "created_at, loaded_at"
)


def tracked_columns_differ_sql(left: str, right: str, operator: str = "<>") -> str:
    """Build a predicate that checks whether two rows differ in any tracked column."""
    return (
        "("
        + " OR ".join(
            f"{left}.{name} {operator} {right}.{name}" for name in TRACKED_COLUMNS
        )
        + ")"
    )


def valid_at_sql(as_of: str) -> str:
    """Build a predicate that checks whether a version is valid at the timestamp `as_of`."""
    return f"valid_from <= {as_of} AND (valid_to IS NULL OR valid_to > {as_of})"


def version_key(start: str) -> str:
    """Build the surrogate key expression, a hash of the product ID and the version's `start`."""
    return f"md5(coalesce(product_id::VARCHAR, '_null_') || '-' || coalesce(({start})::VARCHAR, '_null_'))"


def staged(raw: str) -> str:
    """Stage a raw table by dropping invalid rows and cleaning the rest."""
    return f"""(
        SELECT product_id, uniq_id, sku, gtin13, trim(title, ' ') AS title, {CLEAN_BRAND} AS brand,
            {CLEAN_BRAND} AS category, trim(description, ' ') AS description, trim(url, ' ') AS url,
            {ROUNDED_PRICE} AS price, {CLEAN_CURRENCY} AS currency, trim(availability, ' ') AS availability,
            created_at, updated_at, loaded_at
        FROM {raw} WHERE ({REJECT_REASON}) IS NULL)"""


def latest_records_sql(raw: str, per: str = "product_id") -> str:
    """Deduplicate the staged rows on the columns in `per`, keeping the latest record."""
    return f"(FROM {staged(raw)} QUALIFY row_number() OVER (PARTITION BY {per} ORDER BY {LATEST_FIRST}) = 1)"


def numbered_loads_sql(raw: str) -> str:
    """Assign each load a 1-based `step` number in load order."""
    return f"(SELECT loaded_at, row_number() OVER (ORDER BY loaded_at) AS step FROM {raw} GROUP BY loaded_at)"


STAGED_LOAD = staged("raw_products")
LATEST_LOAD = latest_records_sql("raw_products")
LATEST_PER_LOAD = latest_records_sql("raw_loads", per="product_id, loaded_at")
NUMBERED_LOADS = numbered_loads_sql("raw_loads")


def versions_sql(
    source: str,
    start: str,
    end: str = "NULL::TIMESTAMP",
    current: str = "true",
    more: str = "",
) -> str:
    """Select the source rows as dimension versions, appending `more` to the select list."""
    return f"""(
        SELECT {version_key(start)} AS surrogate_key, {VERSION_COLUMNS}, {start} AS valid_from, {end} AS valid_to,
            {current} AS is_current, uniq_id, {more}
        FROM {source})"""


def chain_versions_sql(source: str, start: str, order: str) -> str:
    """Build contiguous versions, each ending where the product's next version in `order` starts."""
    window = f"OVER (PARTITION BY product_id ORDER BY {order})"
    return versions_sql(
        source,
        start,
        end=f"lead({start}) {window}",
        current=f"lead(1) {window} IS NULL",
    )


def classify_load_sql(dimension: str, load: str, operator: str = "<>") -> str:
    """Compare a load with a dimension, adding the `is_new`, `is_changed`, `collides` and `is_later` flags."""
    existing_versions = f"SELECT 1 FROM {dimension} d WHERE d.product_id = l.product_id"
    return f"""(
        SELECT l.*,
            NOT EXISTS ({existing_versions} AND d.is_current) AS is_new,
            EXISTS ({existing_versions} AND d.is_current AND {tracked_columns_differ_sql("d", "l", operator)}) AS is_changed,
            EXISTS ({existing_versions} AND d.valid_from IS NOT DISTINCT FROM l.updated_at) AS collides,
            NOT EXISTS ({existing_versions} AND d.is_current AND (l.updated_at > d.valid_from) IS NOT TRUE) AS is_later
        FROM {load} l)"""


def accepted_rows_sql(
    dimension: str, load: str, operator: str = "<>", condition: str = "true"
) -> str:
    """Select the rows of a load that open a new version."""
    return f"(FROM {classify_load_sql(dimension, load, operator)} WHERE (is_new OR is_changed) AND NOT collides AND {condition})"


def merge_dimension_sql(
    dimension: str, updates: str, more: str = "", also_closed: str = ""
) -> str:
    """Merge `updates` into an SCD2 dimension, labeling each resulting row with its `action`."""
    is_closed = f"d.is_current AND d.product_id IN (SELECT product_id FROM {updates})"
    return f"""(
        SELECT CASE WHEN is_current THEN 'CARRIED' END AS action, d.* FROM {dimension} d WHERE ({is_closed}) IS NOT TRUE
        UNION ALL
        SELECT 'CLOSED', d.* REPLACE (o.updated_at AS valid_to, false AS is_current, {also_closed})
        FROM {dimension} d JOIN {updates} o ON o.product_id = d.product_id WHERE d.is_current
        UNION ALL
        SELECT 'NEW', * FROM {versions_sql(updates, "updated_at", more=more)})"""


def apply_dimension_load_sql(
    dimension: str, load: str, operator: str = "<>", condition: str = "true"
) -> str:
    """Apply a load with one row per product to a dimension."""
    return f"""(
        WITH opening AS MATERIALIZED {accepted_rows_sql(dimension, load, operator, condition)}
        SELECT * EXCLUDE (action) FROM {merge_dimension_sql(dimension, "opening")})"""


def apply_snapshot_load_sql(snapshot: str, load: str, run_time: str) -> str:
    """Apply a full load with one row per product to a snapshot."""
    existing_versions = f"FROM {snapshot} s WHERE s.product_id = l.product_id"
    updates = f"""(
        SELECT l.*, CASE WHEN EXISTS ({existing_versions} AND s.valid_to IS NULL) THEN l.updated_at
            ELSE greatest(l.updated_at, (SELECT max(s.valid_to) {existing_versions})) END AS opens_at
        FROM {load} l
        WHERE NOT EXISTS ({existing_versions} AND s.valid_to IS NULL AND (l.updated_at > s.updated_at) IS NOT TRUE))"""
    deleted_at = f"CASE WHEN s.product_id NOT IN (SELECT product_id FROM {load}) THEN {run_time} END"
    return f"""(
        SELECT s.* REPLACE (coalesce(s.valid_to, o.opens_at, {deleted_at}) AS valid_to)
        FROM {snapshot} s LEFT JOIN {updates} o ON o.product_id = s.product_id
        UNION ALL
        SELECT {SNAPSHOT_COLUMNS}, {version_key("opens_at")}, updated_at, opens_at, NULL FROM {updates})"""


def replay_loads_sql(
    start: str, first_step: int, step: str, raw: str = "raw_loads"
) -> str:
    """Replay the loads in `raw` onto the table `start`, applying `step` to each from number `first_step` on.

    `step` may read `stored` (the accumulated table), `load` (the load's latest rows) and `run` (its `loaded_at`).
    """
    return f"""(
        WITH RECURSIVE runs AS MATERIALIZED {numbered_loads_sql(raw)},
        loads AS MATERIALIZED {latest_records_sql(raw, per="product_id, loaded_at")},
        states AS (
            -- The row without content keeps the recursion going while the table is empty.
            (SELECT {first_step}::BIGINT AS step, s AS content FROM {start} s UNION ALL SELECT {first_step}, NULL)
            UNION ALL (
                WITH stored AS (SELECT unnest(content) FROM states WHERE content IS NOT NULL),
                run AS (FROM runs WHERE step IN (SELECT step FROM states)),
                load AS (FROM loads WHERE loaded_at IN (SELECT loaded_at FROM run))
                SELECT step + 1, content FROM run, (SELECT s AS content FROM {step} s UNION ALL SELECT NULL)))
        SELECT unnest(content) FROM states WHERE content IS NOT NULL AND step = (SELECT max(step) FROM states))"""


def gate(dimension: str) -> str:
    """Build the quality gate report for a dimension."""
    conditions = {
        "row_count": "true",
        "current_count": "is_current",
        "historical_count": "NOT is_current",
        "invalid_price": "coalesce(price, 0) <= 0",
        "required_fields": "list_count([product_id::TEXT, title, price::TEXT, valid_from::TEXT]) < 4",
        "unclosed_history": "NOT is_current AND valid_to IS NULL",
    }
    counts = " UNION ALL ".join(
        f"SELECT '{name}', count(*) FROM {dimension} WHERE {condition}"
        for name, condition in conditions.items()
    )
    return f"""(
        SELECT check_name, CASE
                WHEN check_name IN ('row_count', 'current_count') AND observed = 0 THEN 'ERROR'
                WHEN check_name = 'row_count' AND observed < 100 THEN 'WARN'
                WHEN check_name NOT LIKE '%count' AND observed > 0 THEN 'ERROR'
                ELSE 'PASS' END AS status,
            observed, NULL::TIMESTAMP AS latest_valid_from
        FROM ({counts} UNION ALL
            SELECT 'duplicate_current', count(*) FILTER (n > 1)
            FROM (SELECT count(*) FILTER (is_current) AS n FROM {dimension} GROUP BY product_id)
        ) t(check_name, observed)
        UNION ALL SELECT 'freshness', 'PASS', NULL, max(valid_from) FROM {dimension})"""


def overlaps(dimension: str) -> str:
    """Select pairs of a product's versions where the second starts within the first's validity interval."""
    first_end, second_end = (
        f"ifnull({alias}.valid_to, TIMESTAMP '9999-12-31')"
        for alias in ("earlier", "later")
    )
    return f"""(
        SELECT product_id, earlier.valid_from AS range1_start, {first_end} AS range1_end,
            later.valid_from AS range2_start, {second_end} AS range2_end
        FROM {dimension} earlier JOIN {dimension} later USING (product_id)
        WHERE range1_start < range2_start AND range2_start < range1_end)"""


def check_suite_sql(raw: str, dimension: str) -> str:
    """Report the failure count and status of every declared check."""

    def invalid_values_sql(column: str, accepted_values: str) -> str:
        return f"SELECT DISTINCT {column} FROM {dimension} WHERE {column} NOT IN {accepted_values}"

    layers = {"raw": raw, "staged": staged(raw), "dim": dimension}
    required_columns = {
        "raw": "product_id price",
        "staged": "product_id title price updated_at",
        "dim": "surrogate_key product_id title price valid_from is_current category",
    }
    violations = {
        f"{layer}.not_null.{column}": f"FROM {layers[layer]} WHERE {column} IS NULL"
        for layer, columns in required_columns.items()
        for column in columns.split()
    } | {
        "staged.unique.product_id": f"SELECT 1 FROM {staged(raw)} GROUP BY product_id HAVING count(product_id) > 1",
        "dim.unique.surrogate_key": f"SELECT 1 FROM {dimension} GROUP BY surrogate_key HAVING count(surrogate_key) > 1",
        "dim.accepted_values.is_current": invalid_values_sql(
            "is_current", "(true, false)"
        ),
        "dim.accepted_values.currency": invalid_values_sql("currency", CURRENCIES),
        "dim.accepted_range.price": f"FROM {dimension} WHERE price <= 0",
        "dim.multiple_current": f"SELECT 1 FROM {dimension} GROUP BY product_id HAVING count_if(is_current) > 1",
        "dim.interval_overlaps": f"FROM {overlaps(dimension)}",
    }
    counts = " UNION ALL ".join(
        f"SELECT '{name}', count(*) FROM ({query})"
        for name, query in violations.items()
    )
    return f"(SELECT *, if(failures = 0, 'PASS', 'FAIL') AS status FROM ({counts}) t(test_name, failures))"


def cast_column_sql(column: str) -> str:
    """Cast a string column of the feed to its target type; missing or malformed values become null."""
    trimmed = f"trim({column}, ' ')"
    is_number = f"regexp_full_match({trimmed}, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')"
    if column in ("row_index", "product_id"):
        return f"CASE WHEN {is_number} THEN TRY_CAST(trunc(TRY_CAST({trimmed} AS DECIMAL(38, 18))) AS BIGINT) END"
    if column in ("sku", "gtin13", "price"):
        return f"CASE WHEN {is_number} AND isfinite(TRY_CAST({trimmed} AS DOUBLE)) THEN TRY_CAST({trimmed} AS DOUBLE) END"
    if column.endswith("_at"):
        pattern = "[0-9]{4}-[0-9]{2}-[0-9]{2}([ T]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]([.][0-9]{1,6})?)?"
        is_timestamp = (
            f"regexp_full_match({trimmed}, '{pattern}') AND {trimmed} NOT LIKE '0000%'"
        )
        return f"CASE WHEN {is_timestamp} THEN TRY_CAST({trimmed} AS TIMESTAMP) END"
    return f"CASE WHEN {column} NOT IN {NULL_MARKERS} THEN {column} END"


def fits_no_type(column: str) -> str:
    """Build a predicate that checks whether a feed value is present but cannot be cast to its target type."""
    return f"coalesce({column} NOT IN {NULL_MARKERS} AND ({cast_column_sql(column)}) IS NULL, false)"


def cast_feed_sql(feed: str) -> str:
    """Cast all feed records to the raw schema, keeping `feed_date` and flagging cast failures as `untypable`."""
    columns = FEED_COLUMNS.split(", ")
    return f"""(
        SELECT feed_date, {" OR ".join(map(fits_no_type, columns))} AS untypable,
            {", ".join(f"{cast_column_sql(name)} AS {name}" for name in columns)}, feed_date + INTERVAL 12 HOUR AS loaded_at
        FROM {feed})"""


def validate_feed_sql(feed: str) -> str:
    """Extend `cast_feed_sql` with `fault`, the row-level reject reason, which is independent of other records."""
    return f"""(
        SELECT *, CASE
            WHEN untypable THEN 'untypable'
            WHEN ({REJECT_REASON}) IS NOT NULL THEN 'dropped'
            WHEN {ROUNDED_PRICE} = 0 THEN 'zero_price'
            WHEN created_at IS NULL OR updated_at IS NULL THEN 'no_timestamp'
            WHEN {CLEAN_CURRENCY} NOT IN {CURRENCIES} THEN 'bad_currency' END AS fault
        FROM {cast_feed_sql(feed)})"""
