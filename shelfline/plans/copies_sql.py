"""DuckDB reference queries for `copies`."""

from shelfline.plans.dimension_sql import SCD2_INCREMENTAL, SCD2_REPAIR
from shelfline.plans.rules_sql import gate, valid_at_sql
from shelfline.plans.snapshots_sql import SNAPSHOT_TIMESTAMP


def _gated_backup_sql(candidate: str, dimension_table: str) -> str:
    return f"""
        SELECT '{candidate}' AS candidate, table_name, n_errors, n_warnings,
            CASE WHEN n_errors = 0 THEN (SELECT strftime(max(loaded_at), '%Y%m%d') FROM raw_products) END
                AS backup_name,
            CASE WHEN n_errors = 0 THEN size END AS n_rows
        FROM (
            SELECT count(*) FILTER (status = 'ERROR') AS n_errors, count(*) FILTER (status = 'WARN') AS n_warnings
            FROM {gate(dimension_table)}), (
            SELECT 'raw_products' AS table_name, count(*) AS size FROM raw_products
            UNION ALL SELECT 'dim_products', count(*) FROM {dimension_table}
            UNION ALL SELECT 'product_snapshot', count(*) FROM product_snapshot)"""


def _restore_diff_sql(table: str, before_table: str) -> str:
    return f"""
        SELECT '{table}' AS table_name, (SELECT count(*) FROM {before_table}) AS rows_before,
            (SELECT count(*) FROM {table}) AS rows_after,
            (SELECT count(*) FROM (FROM {before_table} EXCEPT ALL FROM {table})) AS rows_discarded,
            (SELECT count(*) FROM (FROM {table} EXCEPT ALL FROM {before_table})) AS rows_recovered"""


def _size(environment: str, layer: str, table: str, rows: str | None = None) -> str:
    return f"""
        SELECT '{environment}' AS environment, '{layer}' AS layer, '{table}' AS table_name, count(*) AS n_rows,
            count(DISTINCT product_id) AS n_products
        FROM {rows or table}"""


BACKUP_DATED = f"""
    WITH repaired AS ({SCD2_REPAIR})
    {_gated_backup_sql("stored", "dim_products")} UNION ALL {_gated_backup_sql("repaired", "repaired")}"""

BACKUP_RESTORE = f"""
    WITH merged_dimension AS ({SCD2_INCREMENTAL}), merged_snapshot AS ({SNAPSHOT_TIMESTAMP})
    {_restore_diff_sql("raw_products", "raw_products")}
    UNION ALL {_restore_diff_sql("dim_products", "merged_dimension")}
    UNION ALL {_restore_diff_sql("product_snapshot", "merged_snapshot")}"""

BACKUP_ROTATION = """
    WITH runs AS (
        SELECT loaded_at::DATE AS run_date, count(*) AS n_rows FROM raw_loads GROUP BY loaded_at
        QUALIFY loaded_at = max(loaded_at) OVER (PARTITION BY loaded_at::DATE))
    SELECT strftime(run_date, '%Y%m%d') AS backup_name, n_rows,
        (SELECT min(later.run_date) FROM runs later WHERE later.run_date >= runs.run_date + 7) AS dropped_on
    FROM runs"""

ENV_COPY = " UNION ALL ".join(
    [
        _size("prod", "staging", "raw_products"),
        _size("prod", "core", "dim_products"),
        _size("prod", "snapshots", "product_snapshot"),
        _size("dev", "staging", "raw_products"),
        _size("dev", "core", "dim_products", rows=f"({SCD2_INCREMENTAL})"),
        _size("dev", "snapshots", "product_snapshot"),
        _size("prototype", "core", "dim_products"),
    ]
)

POINT_IN_TIME_COPY = f"SELECT point_id, d.* FROM restore_points JOIN dim_products d ON {valid_at_sql('as_of')}"
