"""Helpers for comparing query results regardless of row order."""

from collections import Counter
from collections.abc import Iterable, Mapping
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

# Double columns computed by division, where engines may differ in the last digit.
_INEXACT = ("avg_price", "change_pct")


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each Parquet table in `data_dir`."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(path.stem)
    return connection


def to_multiset(rows: DataFrame | Iterable) -> Counter:
    """Convert rows to a multiset of tuples, treating NaN values as equal."""
    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    values = (row.values() if isinstance(row, Mapping) else row for row in rows)
    return Counter(
        tuple("<NaN>" if value != value else value for value in row) for row in values
    )


def assert_same_rows(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    """Assert that rows and their counts match in any order, showing sample differences on failure."""
    actual_rows = to_multiset(actual)
    expected_rows = to_multiset(expected)
    extra = list((actual_rows - expected_rows).items())
    missing = list((expected_rows - actual_rows).items())
    assert (
        not extra and not missing
    ), f"{len(extra)} surplus: {extra[:3]}\n{len(missing)} missing: {missing[:3]}"


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that `df` has the same columns, types and rows as the DuckDB result for `sql`."""
    actual = df.toArrow()
    expected = pa.table(connect_duckdb(data_dir).sql(sql))
    assert (
        actual.schema.names == expected.schema.names
    ), f"{actual.schema.names} != {expected.schema.names}"
    assert (
        actual.schema.types == expected.schema.types
    ), f"{actual.schema.types} != {expected.schema.types}"

    approx_cols = [
        field.name
        for field in actual.schema
        if field.name in _INEXACT and field.type == pa.float64()
    ]
    assert_same_rows(
        actual.drop_columns(approx_cols).to_pylist(),
        expected.drop_columns(approx_cols).to_pylist(),
    )
    sort_keys = [
        (name, "ascending") for name in actual.schema.names if name not in approx_cols
    ]
    for name in approx_cols:
        np.testing.assert_allclose(
            actual.sort_by(sort_keys)[name],
            expected.sort_by(sort_keys)[name],
            rtol=1e-12,
        )
