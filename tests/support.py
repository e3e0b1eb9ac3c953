"""Test helpers for writing small snapshots and comparing results."""

import math
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from firmlake import specs
from firmlake.sources.scratch import stage
from firmlake.sources.snapshot import SCHEMAS

Record = dict[str, Any]


def at(seconds: float) -> datetime:
    """Return the timestamp ``seconds`` after 2024-07-01 00:00:00 UTC."""
    return datetime(2024, 7, 1, tzinfo=UTC) + timedelta(seconds=seconds)


def _arrow_schema(schema: StructType | str) -> pa.Schema:
    return to_arrow_schema(
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    )


def write_tables(snapshot_dir: Path, **tables: list[Record]) -> str:
    """Append one Parquet file to each named snapshot table, filling missing columns with nulls."""
    for table_name, records in tables.items():
        table_dir = snapshot_dir / f"{table_name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        table = pa.Table.from_pylist(records, _arrow_schema(SCHEMAS[table_name]))
        pq.write_table(
            table, table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
        )
    return str(snapshot_dir)


def read_table_records(snapshot_dir: str, table_name: str) -> list[Record]:
    """Read a snapshot table as dictionaries without using Spark."""
    return pq.read_table(f"{snapshot_dir}/{table_name}.parquet").to_pylist()


def create_dataframe(
    spark: SparkSession, schema: str, rows: Iterable[tuple]
) -> DataFrame:
    """Create a DataFrame from a DDL schema and row tuples."""
    arrow_schema = _arrow_schema(schema)
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema), schema)


def collect_records(df: DataFrame) -> list[Record]:
    """Collect the rows as dictionaries."""
    return df.toArrow().to_pylist()


def collect_sorted_tuples(df: DataFrame) -> list[tuple]:
    """Collect the rows as tuples, sorted in a deterministic order."""
    return sorted(
        (tuple(record.values()) for record in collect_records(df)), key=_sort_key
    )


def evaluate_expression(
    spark: SparkSession, expression: Column, texts: Iterable[str | None]
) -> list[Any]:
    """Evaluate an expression over a ``text`` column built from ``texts``, preserving input order."""
    df = create_dataframe(spark, "n int, text string", enumerate(texts)).repartition(2)
    return [
        value
        for _, value in collect_sorted_tuples(df.select("n", expression.alias("value")))
    ]


def run_reference_query(snapshot_dir: str, query_name: str) -> list[Record]:
    """Run the named SQL query against a snapshot in DuckDB and return its rows."""
    with duckdb.connect() as conn:
        for path in Path(snapshot_dir).glob("*.parquet"):
            conn.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        result = conn.sql(specs.load_statement(query_name))
        return [
            dict(zip(result.columns, row, strict=True)) for row in result.fetchall()
        ]


def _sort_key(value: Any) -> tuple:
    if isinstance(value, Mapping):
        value = list(value.values())
    if isinstance(value, list | tuple):
        return (2, [_sort_key(item) for item in value])
    return (0,) if value is None or value != value else (1, value)


def _values_equal(left: Any, right: Any) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-12) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def assert_same_rows(actual: DataFrame | list[Record], expected: list[Record]) -> None:
    """Assert that both inputs contain the same rows with the same duplicate counts, ignoring order."""
    actual = collect_records(actual) if isinstance(actual, DataFrame) else actual
    assert len(actual) == len(expected)
    if not expected:
        return
    columns = list(actual[0])
    assert set(columns) == set(expected[0])

    def sort_rows(rows: list[Record]) -> list[Record]:
        return sorted(rows, key=lambda row: _sort_key([row[name] for name in columns]))

    for actual_row, expected_row in zip(
        sort_rows(actual), sort_rows(expected), strict=True
    ):
        differences = {
            name: (actual_row[name], expected_row[name])
            for name in columns
            if not _values_equal(actual_row[name], expected_row[name])
        }
        assert (
            not differences
        ), f"(found, wanted) in the row with {columns[0]} = {expected_row[columns[0]]!r}"


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session configuration, restoring it on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_final_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan after adaptive query execution (AQE)."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def capture_staged_plans(monkeypatch: pytest.MonkeyPatch, module: str) -> list[str]:
    """Patch the module's ``stage`` and return a list that accumulates the final plan of each staged DataFrame."""
    plans = []

    def capture_plan_and_stage(df: DataFrame, purpose: str) -> DataFrame:
        plans.append(get_final_plan(df))
        return stage(df, purpose)

    monkeypatch.setattr(f"{module}.stage", capture_plan_and_stage)
    return plans
