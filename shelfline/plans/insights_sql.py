"""DuckDB SQL equivalents of the `insights` queries that have exact results."""

PRODUCT_IDENTITY_GROUPS = """
    WITH RECURSIVE codes AS (
        SELECT DISTINCT product_id, kind, code
        FROM (UNPIVOT raw_loads ON sku, gtin13 INTO NAME kind VALUE code)
        WHERE product_id IS NOT NULL AND code > 0 AND isfinite(code)),
    links AS (SELECT DISTINCT a.product_id AS one, b.product_id AS other FROM codes a JOIN codes b USING (kind, code)),
    reach AS (
        SELECT DISTINCT product_id, product_id AS reached FROM raw_loads WHERE product_id IS NOT NULL
        UNION SELECT product_id, other FROM reach JOIN links ON one = reached)
    SELECT product_id, min(reached) AS group_id, count(*) AS group_size FROM reach GROUP BY product_id"""

BRAND_LINEAGE = """
    WITH RECURSIVE used AS (FROM dim_products WHERE product_id IS NOT NULL AND brand IS NOT NULL),
    brands AS (SELECT brand, count(DISTINCT product_id) AS n_products FROM used GROUP BY brand),
    moves AS (
        SELECT a.brand, b.brand AS successor, count(DISTINCT a.product_id) AS n_moved
        FROM used a JOIN used b ON a.product_id = b.product_id AND a.valid_to = b.valid_from AND a.brand <> b.brand
        GROUP BY ALL),
    successors AS (
        SELECT brand, first(successor ORDER BY n_moved DESC, successor) AS successor
        FROM moves JOIN brands USING (brand) WHERE 2 * n_moved > n_products GROUP BY brand),
    ends AS (
        SELECT brand, brand AS final_brand, 0 AS n_steps FROM brands ANTI JOIN successors USING (brand)
        UNION ALL SELECT s.brand, final_brand, n_steps + 1 FROM ends e JOIN successors s ON s.successor = e.brand)
    SELECT brand, final_brand, n_steps, final_brand IS NULL AS cyclic FROM brands LEFT JOIN ends USING (brand)"""
