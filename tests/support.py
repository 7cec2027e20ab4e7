"""Helpers that build small inputs and compare Spark results with expected rows."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lexmast import schemas
from lexmast.session import MAX_BROADCAST_BYTES, ROWS_PER_TASK, create_small_df

SMALL_LIMITS = {
    MAX_BROADCAST_BYTES: "0",
    ROWS_PER_TASK: "40",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def create_point_df(spark: SparkSession, positions) -> DataFrame:
    """Create a DataFrame of points (row_id, x, y), with ``row_id`` starting at 0."""
    rows = [(row_id, *position) for row_id, position in enumerate(positions)]
    return create_small_df(spark, rows, "row_id long, x double, y double")


def create_centroid_df(spark: SparkSession, seeds) -> DataFrame:
    """Create a DataFrame of centroids (id, x, y)."""
    return create_small_df(spark, seeds, "id int, x double, y double")


def create_tower_df(spark: SparkSession, towers: list[dict]) -> DataFrame:
    """Create a DataFrame of towers with ``row_id`` starting at 1; missing columns default to 1."""
    rows = [{"row_id": row_id, **tower} for row_id, tower in enumerate(towers, 1)]
    return create_df_with_defaults(
        spark, rows, StructType([*schemas.TOWER]).add("row_id", "long")
    )


def create_df_with_defaults(
    spark: SparkSession, rows: list[dict], schema: StructType
) -> DataFrame:
    """Create a DataFrame with the given schema; columns missing from a row default to 1."""
    filled_rows = [tuple(row.get(name, 1) for name in schema.names) for row in rows]
    return create_small_df(spark, filled_rows, schema.simpleString())


def read_output_lines(output_dir: Path) -> list[str]:
    """Read all lines from the part files in a Spark output directory, in filename order."""
    return [
        line
        for part_file in sorted(output_dir.glob("part-*"))
        for line in part_file.read_text().splitlines()
    ]


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run SQL in an in-memory DuckDB with a view for each Parquet table in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = f"{path}/*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')"
            )
        return pa.table(connection.sql(statement))


def collect_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples, sorted by a key that tolerates nulls, NaN and rounding errors."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=_sort_key)


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table | list[tuple]
) -> None:
    """Assert that the rows match in any order, within floating-point tolerance.

    If ``expected`` is an Arrow table, also compare column names and types.
    """
    actual = actual.toArrow() if isinstance(actual, DataFrame) else actual
    if isinstance(expected, pa.Table):
        assert _column_types(actual) == _column_types(expected), (
            actual.schema,
            expected.schema,
        )
    actual_rows = collect_sorted_rows(actual)
    expected_rows = (
        sorted(expected, key=_sort_key)
        if isinstance(expected, list)
        else collect_sorted_rows(expected)
    )
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"
    mismatches = [
        pair
        for pair in zip(actual_rows, expected_rows)
        if not all(_values_match(*values) for values in zip(*pair, strict=True))
    ]
    assert not mismatches, f"{len(mismatches)} rows differ, such as {mismatches[:3]}"


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).partition("[")[0]) for field in table.schema]


def _sort_key(row: tuple) -> tuple:
    exact_keys = [
        (value is None, str(value)) for value in row if not isinstance(value, float)
    ]
    float_keys = [f"{value + 0.0:.8e}" for value in row if isinstance(value, float)]
    return exact_keys, float_keys


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, (int, float)):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-7, abs_tol=1e-10)
    return left == right
