"""Helpers for comparing Spark and DuckDB results, ignoring row order."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ticklake.plans.catalog import Query, get_reference_sql
from ticklake.sources.snapshot import TABLES

RELATIVE_TOLERANCE = 1e-9

# Differences and covariances can be near zero, so they get an absolute tolerance scaled by a column or constant.
ERROR_SCALES = {
    "macd": "close",
    "macd_signal": "close",
    "lower_band": "sma",
    "beta": 1e-3,
    "correlation": 1e-3,
    "slope": 1e-3,
    "intercept": 1e-6,
}


def connect_duckdb(folder: str | Path) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with the snapshot's tables registered as views."""
    connection = duckdb.connect()
    connection.sql("SET TimeZone = 'UTC'")
    for name in TABLES:
        connection.sql(f"CREATE VIEW {name} AS SELECT * FROM '{folder}/{name}.parquet'")
    return connection


def run_reference_sql(query: Query, folder: Path) -> pa.Table:
    """Run a query's reference SQL against a snapshot in DuckDB."""
    return connect_duckdb(folder).sql(get_reference_sql(query)).to_arrow_table()


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types, nulls and values match, with a tolerance for floating-point columns."""
    assert list(zip(actual.schema.names, actual.schema.types)) == list(
        zip(expected.schema.names, expected.schema.types)
    ), f"{actual.schema}\ninstead of\n{expected.schema}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    sorted_fields = sorted(
        actual.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [(field.name, "ascending") for field in sorted_fields]
    actual = actual.sort_by(sort_keys)
    expected = expected.sort_by(sort_keys)
    for field in sorted_fields:
        mismatches = np.flatnonzero(~_compare_column(field, actual, expected))
        assert not len(mismatches), (
            f"{field.name} differs in {len(mismatches)} rows:\n{actual.take(mismatches[:2]).to_pylist()}\n"
            f"instead of\n{expected.take(mismatches[:2]).to_pylist()}"
        )


def _compare_column(
    field: pa.Field, actual: pa.Table, expected: pa.Table
) -> np.ndarray:
    left = actual[field.name]
    right = expected[field.name]
    left_null = left.is_null().to_numpy()
    right_null = right.is_null().to_numpy()
    if not pa.types.is_floating(field.type):
        return (left_null & right_null) | pc.equal(left, right).fill_null(
            False
        ).to_numpy()
    scale = ERROR_SCALES.get(field.name, 0.0)
    abs_tolerance = RELATIVE_TOLERANCE * (
        expected[scale].to_numpy() if isinstance(scale, str) else scale
    )
    is_close = np.isclose(
        left.to_numpy(),
        right.to_numpy(),
        RELATIVE_TOLERANCE,
        abs_tolerance,
        equal_nan=True,
    )
    return is_close & (left_null == right_null)
