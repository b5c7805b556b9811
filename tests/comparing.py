"""Helpers for comparing Spark results with the reference SQL definitions run in DuckDB."""

import math
from collections import Counter

import duckdb

from lendfunnel.definitions import get_definition_sql
from lendfunnel.sources.tables import ALL_TABLES, get_table_path

DUCKDB_TO_SPARK_TYPES = {
    "varchar": "string",
    "integer": "int",
    "timestamp": "timestamp_ntz",
}


def connect_duckdb(source_dir):
    """Open an in-memory DuckDB connection with a view for each source table."""
    connection = duckdb.connect()
    for name in ALL_TABLES:
        connection.read_parquet(get_table_path(str(source_dir), name)).create_view(name)
    return connection


def query_definition_rows(name, source_dir, columns):
    """Run a SQL definition and return the selected columns as sorted tuples."""
    with connect_duckdb(source_dir) as connection:
        return sort_rows(
            connection.sql(
                f"SELECT {columns} FROM ({get_definition_sql(name)})"
            ).fetchall()
        )


def rows(df, *columns):
    """Collect a DataFrame as sorted tuples, optionally selecting only ``columns``."""
    selected_df = df.select(*columns) if columns else df
    return sort_rows(tuple(row) for row in selected_df.collect())


def sort_rows(tuples):
    """Sort tuples with nulls last. Floats only break ties, since they may have rounding error."""

    def sort_key(row):
        non_float_key = [
            (v is None, v) if not isinstance(v, float) else (False, 0) for v in row
        ]
        return non_float_key, [v for v in row if isinstance(v, float)]

    return sorted(tuples, key=sort_key)


def assert_same_rows(actual, expected):
    """Assert that rows are equal ignoring order, comparing floats to 11 significant digits."""
    actual = sort_rows(actual)
    expected = sort_rows(expected)
    if len(actual) == len(expected) and all(map(_rows_match, actual, expected)):
        return
    extra_rows = list(Counter(actual) - Counter(expected))
    missing_rows = list(Counter(expected) - Counter(actual))
    raise AssertionError(
        f"{len(actual)} rows, expected {len(expected)}\n"
        f"surplus ({len(extra_rows)}): {extra_rows[:3]}\nmissing ({len(missing_rows)}): {missing_rows[:3]}"
    )


def assert_matches_definition(df, name, source_dir):
    """Assert that a DataFrame has the same schema and rows as its SQL definition."""
    with connect_duckdb(source_dir) as connection:
        expected = connection.sql(get_definition_sql(name))
        duckdb_types = [str(data_type).lower() for data_type in expected.types]
        expected_dtypes = [
            (c, DUCKDB_TO_SPARK_TYPES.get(t, t))
            for c, t in zip(expected.columns, duckdb_types)
        ]
        assert df.dtypes == expected_dtypes, f"{df.dtypes} != {expected_dtypes}"
        assert_same_rows(rows(df), expected.fetchall())


def _rows_match(left, right):
    return all(
        (
            math.isclose(a, b, rel_tol=1e-11, abs_tol=1e-12)
            if isinstance(a, float) and isinstance(b, float)
            else a == b
        )
        for a, b in zip(left, right, strict=True)
    )
