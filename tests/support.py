"""Test helpers for writing small input tables and comparing results."""

import math
import os
from collections.abc import Iterable, Mapping
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, Row, SparkSession

from tripweave.plans import catalog
from tripweave.schemas import SCHEMAS

_ARROW_TYPES = {
    "string": pa.string(),
    "long": pa.int64(),
    "double": pa.float64(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<string>": pa.list_(pa.string()),
}


def create_session_with_conf(
    spark: SparkSession, conf: Mapping[str, str]
) -> SparkSession:
    """Create a new session with the given config overrides."""
    session = spark.newSession()
    for key, value in conf.items():
        session.conf.set(key, value)
    return session


def get_shared_tables_dir(scale_factor: str) -> str:
    """Return the directory of the shared test tables for a scale factor."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)


def make_arrow_table(table_name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with the named input table's schema, filling missing columns with nulls."""
    fields = (column.split() for column in SCHEMAS[table_name].split(", "))
    return pa.Table.from_pylist(
        list(rows),
        pa.schema([(column, _ARROW_TYPES[type_name]) for column, type_name in fields]),
    )


def write_tables(tables_dir: Path, tables: Mapping[str, Iterable[Mapping]]) -> str:
    """Write all input tables to a directory as Parquet. Tables not provided are written empty."""
    tables_dir.mkdir(parents=True, exist_ok=True)
    for table_name in SCHEMAS:
        pq.write_table(
            make_arrow_table(table_name, tables.get(table_name, [])),
            tables_dir / f"{table_name}.parquet",
        )
    return str(tables_dir)


def read_rows(tables_dir: str, table_name: str) -> list[dict]:
    """Read an input table as a list of dicts."""
    return pq.read_table(f"{tables_dir}/{table_name}.parquet").to_pylist()


def run_sql(tables_dir: str, sql: str) -> pa.Table:
    """Run DuckDB SQL on the input tables. Spilling is disabled so a runaway join fails instead of filling the disk."""
    with duckdb.connect(config={"temp_directory": "", "memory_limit": "6GB"}) as conn:
        for table_name in SCHEMAS:
            conn.read_parquet(f"{tables_dir}/{table_name}.parquet").create_view(
                table_name
            )
        return conn.sql(sql).to_arrow_table()


def run_reference_sql(tables_dir: str, query_name: str) -> pa.Table:
    """Run the reference SQL query for a job or step on the input tables."""
    return run_sql(tables_dir, catalog.build_reference_query(query_name))


def to_named_rows(table: pa.Table) -> list[Row]:
    """Convert an Arrow table to ``Row`` objects, whose fields are accessible by name or position."""
    return [Row(**row) for row in table.to_pylist()]


def _to_nested_tuples(value):
    if isinstance(value, dict):
        return tuple(map(_to_nested_tuples, value.values()))
    return (
        tuple(map(_to_nested_tuples, value))
        if isinstance(value, list | tuple)
        else value
    )


def _sort_key(value):
    if isinstance(value, tuple):
        return 1, tuple(map(_sort_key, value))
    if isinstance(value, float):
        return 1, round(value, 5)
    return (0,) if value is None else (1, value)


def to_sorted_tuples(result: DataFrame | pa.Table | Iterable) -> list[tuple]:
    """Return the rows as a sorted list of tuples, converting nested lists and structs to tuples too."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = result.to_pylist()
    return sorted(map(_to_nested_tuples, result), key=_sort_key)


def _is_close(left, right) -> bool:
    if isinstance(left, tuple) and isinstance(right, tuple):
        return left == right or (
            len(left) == len(right) and all(map(_is_close, left, right))
        )
    if isinstance(left, float) and right is not None:
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_same_rows(actual, expected) -> None:
    """Assert that the rows match, including duplicates, in any order and within floating-point tolerance."""
    actual = to_sorted_tuples(actual)
    expected = to_sorted_tuples(expected)
    for left, right in zip(actual, expected):
        assert _is_close(
            left, right
        ), f"{left} != {right} (of {len(actual)} and {len(expected)} rows)"
    assert len(actual) == len(expected)


def _type_name(data_type: pa.DataType):
    if pa.types.is_list(data_type):
        return [_type_name(data_type.value_type)]
    if pa.types.is_struct(data_type):
        return [(field.name, _type_name(field.type)) for field in data_type]
    return "timestamp" if pa.types.is_timestamp(data_type) else str(data_type)


def assert_matches_reference_sql(
    result: DataFrame | pa.Table, tables_dir: str, query_name: str
) -> None:
    """Assert that the result has the same schema and rows as the output of its reference SQL query."""
    actual = result.toArrow() if isinstance(result, DataFrame) else result
    expected = run_reference_sql(tables_dir, query_name)
    assert _type_name(pa.struct(actual.schema)) == _type_name(
        pa.struct(expected.schema)
    )
    assert_same_rows(actual, expected)
