"""Helpers for order-insensitive result comparison, with a tolerance for floating-point sums."""

import math
from collections.abc import Iterable
from datetime import datetime, timezone

import duckdb
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coldlane.plans.sql import load_sql
from coldlane.sources.dataset import TABLES


def _normalize_value(value):
    if isinstance(value, datetime) and value.tzinfo is None:
        return value.replace(tzinfo=timezone.utc)
    return value


def records(result: DataFrame | pa.Table) -> list[dict]:
    """Collect the rows as dictionaries, with timestamps in UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return [
        {name: _normalize_value(value) for name, value in row.items()}
        for row in table.to_pylist()
    ]


def tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, optionally selecting only `columns`."""
    rows = records(df.select(*columns) if columns else df)
    return _sorted(tuple(row.values()) for row in rows)


def _sorted(rows: Iterable[tuple]) -> list[tuple]:
    """Sort by non-float values first, so that floating-point error cannot misalign rows."""

    def sort_key(row: tuple):
        exact = [
            (v is not None, v) if not isinstance(v, float) else (True, 0) for v in row
        ]
        approximate = [
            math.inf if math.isnan(v) else round(v, 6)
            for v in row
            if isinstance(v, float)
        ]
        return exact, approximate

    return sorted(rows, key=sort_key)


def _values_equal(one, other) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        both_nan = math.isnan(one) and math.isnan(other)
        return both_nan or math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-9)
    return one == other


def assert_same_rows(
    actual: DataFrame, expected: DataFrame | pa.Table | list[dict]
) -> None:
    """Assert that both have the same columns and rows, counting duplicates and ignoring order."""
    columns = actual.columns
    expected = expected if isinstance(expected, list) else records(expected)
    assert all(
        set(row) == set(columns) for row in expected[:1]
    ), f"columns are {columns}"
    actual_rows, expected_rows = (
        _sorted(tuple(row[name] for name in columns) for row in rows)
        for rows in (records(actual), expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            map(_values_equal, actual_row, expected_row)
        ), f"{columns}\n   got {actual_row}\nwanted {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def max_partition_rows(df: DataFrame) -> int:
    """Return the row count of the largest partition when all columns are evaluated."""
    partition_ids = to_pandas(df.withColumn("task", F.spark_partition_id())).task
    return partition_ids.value_counts().max()


def run_sql(name: str, data_dir: str) -> pa.Table:
    """Run a named SQL statement in DuckDB against the tables in `data_dir`."""
    with duckdb.connect() as connection:
        for table in TABLES:
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'"
            )
        return pa.table(connection.sql(load_sql(name)))


def to_pandas(df: DataFrame) -> pd.DataFrame:
    """Convert to pandas, with timezone-naive UTC timestamps to match the SQL results."""
    pdf = df.toArrow().to_pandas()
    timestamp_columns = pdf.select_dtypes("datetimetz").columns
    return pdf.assign(
        **{name: pdf[name].dt.tz_convert(None) for name in timestamp_columns}
    )


def run_sql_as_pandas(name: str, data_dir: str) -> pd.DataFrame:
    """Run a named SQL statement and return the result as a pandas DataFrame."""
    return run_sql(name, data_dir).to_pandas()
