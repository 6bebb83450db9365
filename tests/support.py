"""Test helpers for building small tables and comparing results."""

import math
from datetime import datetime, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starsift.sources.warehouse import SCHEMAS


def parse_utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def create_arrow_table(schema: str, records) -> pa.Table:
    """Create an Arrow table from dicts or tuples, filling missing values with null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    row_dicts = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in records
    ]
    return pa.Table.from_pylist(row_dicts, arrow_schema)


def create_df(spark: SparkSession, schema: str, records) -> DataFrame:
    """Create a DataFrame, where ``schema`` is a DDL string or the name of a warehouse table."""
    return spark.createDataFrame(
        create_arrow_table(SCHEMAS.get(schema, schema), records)
    )


def write_warehouse(directory: Path, **tables) -> str:
    """Write every warehouse table as Parquet, leaving those not in ``tables`` empty."""
    directory.mkdir(parents=True, exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            create_arrow_table(schema, tables.get(name, [])),
            directory / f"{name}.parquet",
        )
    return str(directory)


def write_text(path: Path, text: str) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(text.encode())
    return str(path)


def read_output_lines(directory) -> list[str]:
    """Read the lines of a directory's part files in filename order."""
    parts = sorted(Path(directory).glob("part-*"))
    return [
        line for part in parts for line in part.read_bytes().decode().split("\n")[:-1]
    ]


def run_sql(data_dir: str, statement: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(statement).to_arrow_table()


def rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect all rows as tuples in a deterministic order."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return sorted(zip(*[column.to_pylist() for column in table.columns]), key=_sort_key)


def assert_rows_equal(
    result: DataFrame | pa.Table, expected, tolerance: float = 1e-9
) -> None:
    actual = rows(result)
    expected = sorted(map(tuple, expected), key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert all(
            _values_match(*pair, tolerance)
            for pair in zip(actual_row, expected_row, strict=True)
        ), (actual_row, expected_row)
    assert len(actual) == len(expected)


def assert_matches_sql(result: DataFrame, data_dir: str, statement: str) -> None:
    actual = result.toArrow()
    expected = run_sql(data_dir, statement)
    assert actual.column_names == expected.column_names
    assert_rows_equal(actual, rows(expected))


def get_executed_plan(df: DataFrame) -> str:
    """Run the query and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def get_broadcast_plans(df: DataFrame) -> list[str]:
    """Return the BroadcastExchange subtrees of the initial physical plan, which is based on size estimates."""

    def find_broadcasts(node) -> list[str]:
        matches = [node.toString()] if node.nodeName() == "BroadcastExchange" else []
        children = node.children()
        return matches + [
            plan
            for i in range(children.size())
            for plan in find_broadcasts(children.apply(i))
        ]

    plan = df._jdf.queryExecution().executedPlan()
    return find_broadcasts(
        plan.initialPlan() if plan.nodeName() == "AdaptiveSparkPlan" else plan
    )


def record_calls(monkeypatch, target, name: str) -> list[tuple]:
    """Spy on ``target.name`` and return a list that records the arguments of each subsequent call."""
    calls, original = [], getattr(target, name)

    def spy(*args):
        calls.append(args)
        return original(*args)

    monkeypatch.setattr(target, name, spy)
    return calls


def _sort_key(row: tuple) -> tuple[list[str], list[str]]:
    normalized_row = (
        value.timestamp() if isinstance(value, datetime) else value for value in row
    )
    exact_keys = [
        repr(normalized)
        for normalized, value in zip(normalized_row, row)
        if not isinstance(value, float)
    ]
    return exact_keys, [
        f"{value + 0.0:.6g}" for value in row if isinstance(value, float)
    ]


def _values_match(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=1e-12
        )
    return actual == expected
