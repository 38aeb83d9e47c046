"""Helpers for running DuckDB SQL over a data directory and comparing tables."""

from operator import itemgetter
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Row


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run `sql` in DuckDB against the Parquet tables in `data_dir`."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
            )
        return connection.sql(sql).to_arrow_table()


def to_pandas_groups(
    table: DataFrame | pa.Table, keys: str | list[str], order_col: str
) -> dict[object, pd.DataFrame]:
    """Split a table into one pandas DataFrame per key, each sorted by `order_col`."""
    pdf = (table.toArrow() if isinstance(table, DataFrame) else table).to_pandas()
    return {
        key: group.sort_values(order_col, ignore_index=True)
        for key, group in pdf.groupby(keys)
    }


def collect_by_key(df: DataFrame, *keys: str) -> dict[object, Row]:
    """Collect rows into a dict indexed by `keys`, asserting that each key is unique."""
    rows = df.collect()
    rows_by_key = {itemgetter(*keys)(row): row for row in rows}
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def _kind(data_type: pa.DataType) -> str:
    return (
        f"list<{_kind(data_type.value_type)}>"
        if pa.types.is_list(data_type)
        else str(data_type)
    )


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that both tables have the same schema and rows, ignoring row order and floating-point rounding error."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    columns = [(field.name, _kind(field.type)) for field in expected.schema]
    assert [(field.name, _kind(field.type)) for field in actual.schema] == columns
    assert actual.num_rows == expected.num_rows
    sortable_cols = sorted(
        (column for column in columns if "list" not in column[1]),
        key=lambda c: c[1] == "double",
    )
    sort_keys = [(name, "ascending") for name, _ in sortable_cols]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name, type_name in columns:
        if type_name == "double":
            assert (
                actual[name].is_null().equals(expected[name].is_null())
            ), f"nulls differ in {name}"
            np.testing.assert_allclose(
                actual[name], expected[name], rtol=1e-9, atol=1e-9, err_msg=name
            )
        else:
            assert actual[name].equals(
                expected[name].cast(actual[name].type)
            ), f"values differ in {name}"
