"""Helpers to compare a job's output with reference results that DuckDB computes from the same files."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each dataset in ``data_dir``."""
    connection = duckdb.connect(config={"threads": 2})
    connection.execute("SET TimeZone = 'UTC'")
    for path in Path(data_dir).glob("*.parquet"):
        file_pattern = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{file_pattern}')"
        )
    return connection


def run_sql(statement: str, data_dir: str) -> pa.Table:
    with connect_duckdb(data_dir) as connection:
        return pa.table(connection.sql(statement))


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that both tables have the same rows, including duplicates, ignoring order and floating-point rounding."""
    assert (
        actual.column_names == expected.column_names
    ), f"{actual.column_names}, expected {expected.column_names}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, expected {expected.num_rows}"
    schema = pa.schema([(field.name, field.type) for field in actual.schema])
    actual, expected = _sort_rows(actual.cast(schema)), _sort_rows(
        expected.cast(schema)
    )
    for name in actual.column_names:
        (mismatch_indices,) = np.nonzero(~_values_match(actual[name], expected[name]))
        sample_indices = pa.array(mismatch_indices[:3])
        assert not len(mismatch_indices), (
            f"{name} differs in {len(mismatch_indices)} rows:\n"
            f"{actual.take(sample_indices).to_pylist()}\nexpected\n{expected.take(sample_indices).to_pylist()}"
        )


def _sort_rows(table: pa.Table) -> pa.Table:
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])


def _values_match(actual: pa.ChunkedArray, expected: pa.ChunkedArray) -> np.ndarray:
    both_null = pc.and_(actual.is_null(), expected.is_null()).to_numpy()
    if pa.types.is_floating(actual.type):
        return both_null | np.isclose(
            actual.to_numpy(), expected.to_numpy(), rtol=1e-9, atol=1e-9
        )
    return both_null | pc.equal(actual, expected).fill_null(False).to_numpy()
