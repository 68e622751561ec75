"""Expose database tables as Spark SQL temporary views."""

from shelfline.products.model import RAW_TABLE
from shelfline.products.staging import create_staging_view
from shelfline.sources.database import Database, State

STAGED_VIEW = "staged_products"


def view_name(table: str) -> str:
    """Return a table's temporary view name: `core.dim_products` becomes `core_dim_products`."""
    return table.replace(".", "_")


def register_views(database: Database, prefix: str = "") -> None:
    """Register temporary views for all committed tables and the staged rows, prefixing their names with `prefix`.

    Each subsequent commit through this `Database` refreshes the views. Call again to pick up commits from another
    process.
    """
    views: set[str] = set()

    def refresh_views(state: State) -> None:
        tables = {prefix + view_name(table): table for table in state.names()}
        for view, table in tables.items():
            state.read(table).createOrReplaceTempView(f"`{view}`")
        for view in views - tables.keys():
            state.spark.catalog.dropTempView(view)
        views.update(tables)
        if RAW_TABLE in state:
            create_staging_view(
                state.spark, prefix + view_name(RAW_TABLE), prefix + STAGED_VIEW
            )

    refresh_views(database.state())
    database.after_commit[f"views {prefix}"] = refresh_views
