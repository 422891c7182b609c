"""Helpers for writing small test datasets and comparing results."""

import math
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from wayfold.schemas import CHANGE, DELIVERY, TABLES


class Crash(Exception):
    """Raised to simulate an application crash."""


def crash(*_arguments, **_options):
    raise Crash


def write_rows(path: Path, rows: list, schema) -> None:
    """Write dicts or tuples to a single Parquet file."""
    path.parent.mkdir(parents=True, exist_ok=True)
    structs = pa.array(rows, pa.struct(to_arrow_schema(schema)))
    pq.write_table(pa.Table.from_struct_array(structs), path)


def write_map(data_dir: Path, **tables: list) -> str:
    """Write all map tables to `data_dir`. Omitted tables are written empty."""
    for name, schema in (
        TABLES | {"raw_elements": DELIVERY, "raw_changes": CHANGE}
    ).items():
        write_rows(data_dir / f"{name}.parquet", tables.get(name, []), schema)
    return str(data_dir)


def write_files(output_dir: Path, files: dict[str, str | bytes]) -> str:
    output_dir.mkdir(parents=True, exist_ok=True)
    for name, content in files.items():
        (output_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (output_dir / name).write_bytes(
            content.encode() if isinstance(content, str) else content
        )
    return str(output_dir)


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in `data_dir`."""
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            file_pattern = f"{path}/*.parquet" if path.is_dir() else str(path)
            conn.read_parquet(file_pattern).create_view(path.stem)
        return conn.sql(sql).to_arrow_table()


def collect_sorted_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as a sorted list of tuples, also converting structs to tuples."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return sort_rows(
        map(_normalise_value, table.select(columns or table.column_names).to_pylist())
    )


def sort_rows(rows) -> list[tuple]:
    return sorted(rows, key=_sort_key)


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that the rows are equal as multisets, within floating-point tolerance."""
    for actual_row, expected_row in zip(
        sort_rows(actual), sort_rows(expected), strict=False
    ):
        assert _is_close(actual_row, expected_row), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> int:
    """Assert that column names and rows match the SQL result, and return the row count."""
    expected = run_sql(data_dir, sql)
    assert df.columns == expected.column_names, (df.columns, expected.column_names)
    assert_same_rows(collect_sorted_rows(df), collect_sorted_rows(expected))
    return expected.num_rows


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def get_final_plan(df: DataFrame) -> str:
    """Execute `df` and return the final physical plan after adaptive query execution (AQE)."""
    df.collect()
    return get_physical_plan(df).split("== Initial Plan ==")[0]


def collect_shuffle_metrics(df: DataFrame) -> list[tuple[set[str], int]]:
    """Execute `df` and return each shuffle's columns and bytes written. AQE must be disabled."""
    df.collect()
    shuffle_metrics = []
    stack = [df._jdf.queryExecution().executedPlan()]
    while stack:
        plan = stack.pop()
        if plan.nodeName() == "Exchange":
            bytes_written = plan.metrics().apply("shuffleBytesWritten").value()
            shuffle_metrics.append((set(plan.schema().fieldNames()), bytes_written))
        stack += [plan.children().apply(i) for i in range(plan.children().size())]
    return shuffle_metrics


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]):
    original_conf = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _normalise_value(value):
    if isinstance(value, dict):
        return tuple(map(_normalise_value, value.values()))
    return list(map(_normalise_value, value)) if isinstance(value, list) else value


def _sort_key(value):
    if isinstance(value, tuple | list):
        return 1, [_sort_key(item) for item in value]
    if isinstance(value, float):
        return (2, 0) if math.isnan(value) else (1, round(value, 6))
    return (0, 0) if value is None else (1, value)


def _is_close(a, b) -> bool:
    if isinstance(a, tuple | list) and isinstance(b, tuple | list):
        return len(a) == len(b) and all(map(_is_close, a, b))
    if isinstance(a, float) and isinstance(b, float):
        return (
            math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-7)
            or math.isnan(a)
            and math.isnan(b)
        )
    return a == b
