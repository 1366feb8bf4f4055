"""Helpers for comparing Spark results with DuckDB results on the same tables."""

from __future__ import annotations

import os
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

TABLES = (
    "yellow_trips",
    "yellow_reissues",
    "yellow_early_trips",
    "yellow_csv_lines",
    "green_trips",
    "fhv_trips",
    "fhvhv_trips",
    "taxi_zones",
    "feed_probes",
    "documents",
)


def get_sample_archive_path(scale: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as conn:
        for name in TABLES:
            if (path := Path(data_dir) / f"{name}.parquet").exists():
                conn.read_parquet(str(path)).create_view(name)
        return conn.sql(sql).to_arrow_table()


def run_sql_to_pandas(data_dir: str, sql: str) -> pd.DataFrame:
    return run_sql(data_dir, sql).to_pandas()


def _sort_rows(table: pa.Table) -> pa.Table:
    """Sort by non-float columns first, so that rounding errors cannot change the order."""
    float_columns = [
        field.name for field in table.schema if pa.types.is_floating(field.type)
    ]
    exact_columns = [name for name in table.column_names if name not in float_columns]
    return table.sort_by(
        [(name, "ascending") for name in exact_columns + float_columns]
    )


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (field.name, str(field.type).removeprefix("large_")) for field in table.schema
    ]


def assert_same_rows(actual_df: DataFrame, expected: pa.Table) -> None:
    """Assert equal columns, types and rows, ignoring row order and float rounding errors."""
    actual = actual_df.toArrow()
    assert _get_column_types(actual) == _get_column_types(expected)
    assert actual.num_rows == expected.num_rows
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    for name in expected.column_names:
        actual_col = actual[name]
        expected_col = expected[name].cast(actual[name].type)
        if pa.types.is_floating(actual_col.type):
            assert pc.is_null(actual_col).equals(
                pc.is_null(expected_col)
            ), f"nulls differ in {name}"
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-9,
                atol=1e-12,
                err_msg=name,
            )
        else:
            assert actual_col.equals(expected_col), f"values differ in {name}"
