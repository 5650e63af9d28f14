"""Compare Spark results with each other and with reference SQL run on DuckDB."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from skywake.sources.dataset import TABLE_SCHEMAS


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run SQL in an in-memory DuckDB with the dataset's tables registered as views."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in TABLE_SCHEMAS:
            table_path = Path(data_dir, f"{name}.parquet")
            file_pattern = (
                table_path / "*.parquet" if table_path.is_dir() else table_path
            )
            connection.execute(f"CREATE VIEW {name} AS SELECT * FROM '{file_pattern}'")
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that schemas and rows match, ignoring row order and floating-point rounding error."""
    actual, expected = _canonicalize(actual), _canonicalize(expected)
    assert (
        actual.schema == expected.schema
    ), f"{actual.schema}\n--- instead of\n{expected.schema}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for name in actual.column_names:
        left, right = (table[name].to_numpy() for table in (actual, expected))
        left_nulls, right_nulls = (
            table[name].is_null().to_numpy() for table in (actual, expected)
        )
        is_float = pa.types.is_floating(actual[name].type)
        equal = (
            np.isclose(left, right, rtol=1e-9, atol=1e-9) if is_float else left == right
        )
        mismatches = np.flatnonzero((left_nulls != right_nulls) | ~(left_nulls | equal))
        assert not mismatches.size, (
            f"{name} differs in {mismatches.size} rows:\n{actual.take(mismatches[:3]).to_pylist()}"
            f"\n--- instead of\n{expected.take(mismatches[:3]).to_pylist()}"
        )


def _canonicalize(data: DataFrame | pa.Table) -> pa.Table:
    table = data.toArrow() if isinstance(data, DataFrame) else data
    dtypes = {
        field.name: (
            pa.timestamp("us") if pa.types.is_timestamp(field.type) else field.type
        )
        for field in table.schema
    }
    sort_cols = sorted(dtypes, key=lambda name: pa.types.is_floating(dtypes[name]))
    return table.cast(pa.schema(dtypes)).sort_by(
        [(name, "ascending") for name in sort_cols]
    )
