"""The built-in queries and their reference SQL."""

from importlib import import_module
from importlib.util import find_spec

from shelfline.plans.listing import all_queries

QUERIES = all_queries()


def _get_reference_sql(query) -> str | None:
    module = f"{query.__module__}_sql"
    return (
        getattr(import_module(module), query.__name__.upper(), None)
        if find_spec(module)
        else None
    )


REFERENCE_SQL = {
    name: sql for name, query in QUERIES.items() if (sql := _get_reference_sql(query))
}
