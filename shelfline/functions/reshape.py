"""Helpers for unpivoting columns into rows."""

from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def unpivot_columns(
    columns: Iterable[str], **fields: Callable[[str], Column]
) -> Column:
    """Return a generator expression with one row per column: `column_name` plus each field computed from that name."""
    structs = [
        F.struct(
            F.lit(name).alias("column_name"),
            *[compute(name).alias(field) for field, compute in fields.items()]
        )
        for name in columns
    ]
    return F.inline(F.array(*structs))
