"""Helpers for running a query's reference SQL in DuckDB and comparing results."""

import os
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def get_sample_folder(scale: str) -> str:
    """Return the path to the sample dataset for a scale factor, such as ``sf0.001``."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run ``sql`` in DuckDB with the Parquet tables in ``data_dir`` registered as views."""
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            # Parquet min/max statistics exclude NaN, so by default DuckDB assumes there are none.
            source = f"read_parquet('{path}', can_have_nan = true)"
            conn.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM {source}")
        return pa.table(conn.sql(sql))


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order and float summation error."""
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    actual, expected = _sort_table(actual), _sort_table(expected)
    for name in actual.column_names:
        actual_col = actual[name]
        expected_col = expected[name]
        assert pc.is_null(actual_col).equals(
            pc.is_null(expected_col)
        ), f"nulls differ in {name}"
        if pa.types.is_floating(actual_col.type):
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-12, atol=1e-9, err_msg=name
            )
        elif not actual_col.equals(expected_col):
            row_idx = pc.index(pc.equal(actual_col, expected_col), False).as_py()
            assert (
                actual.slice(row_idx, 1).to_pylist()
                == expected.slice(row_idx, 1).to_pylist()
            )


def _sort_table(table: pa.Table) -> pa.Table:
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])
