"""Test helpers for building small inputs and comparing results."""

import datetime
from collections import Counter
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from domicile.catalog import load_query_sql
from domicile.sources import files
from domicile.sources.tables import ALL_TABLES, Table

OPEN_END_TS = datetime.datetime(5999, 1, 1)


def time(iso_string):
    return datetime.datetime.fromisoformat(iso_string)


def make_df(spark, schema, rows):
    """Build a DataFrame from tuples or dicts, given a DDL string or Table. Missing columns are null."""
    schema = schema.schema if isinstance(schema, Table) else StructType.fromDDL(schema)
    return spark.createDataFrame(_to_arrow_table(schema, rows), schema)


def write_table(data_dir, table, rows):
    """Append `rows` to `table` under `data_dir` as a new Parquet file and return the table's path."""
    path = Path(table.path(data_dir))
    path.mkdir(parents=True, exist_ok=True)
    part_number = len(list(path.iterdir()))
    pq.write_table(
        _to_arrow_table(table.schema, rows), path / f"part-{part_number:03d}.parquet"
    )
    return str(path)


def read_rows(data_dir, table):
    return pq.read_table(table.path(data_dir)).to_pylist()


def to_multiset(result):
    """Convert a DataFrame, Arrow table or tuples to a row Counter for order-insensitive comparison."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(*(column.to_pylist() for column in result.columns))
    return Counter(map(_to_hashable, result))


def run_sql(statement, data_dir):
    """Run a SQL statement in DuckDB against the tables in `data_dir`."""
    with duckdb.connect() as conn:
        for table in ALL_TABLES:
            path = Path(table.path(data_dir))
            if path.exists():
                source = path / "*.parquet" if path.is_dir() else path
                conn.read_parquet(str(source)).create_view(table.name)
        return conn.sql(statement).to_arrow_table()


def assert_matches_sql(result, query, data_dir):
    """Assert that `result` has the same columns and rows as the query's reference SQL on `data_dir`."""
    actual = result.toArrow() if isinstance(result, DataFrame) else result
    expected = run_sql(load_query_sql(query), data_dir)
    assert actual.column_names == expected.column_names, (
        actual.schema,
        expected.schema,
    )
    actual_rows = to_multiset(actual)
    expected_rows = to_multiset(expected)
    extra = actual_rows - expected_rows
    missing = expected_rows - actual_rows
    assert (
        not extra and not missing
    ), f"extra {list(extra)[:3]}, missing {list(missing)[:3]}"


@contextmanager
def stopped_before_commit(table_path):
    """Inject a failure between the table's data write and its commit, and assert the block raises."""
    original_create_text = files.create_text

    def fail_before_commit(spark, path, text):
        if path.startswith(table_path) and path.endswith("pending.json"):
            raise RuntimeError("stopped by the test")
        original_create_text(spark, path, text)

    with mock.patch.object(files, "create_text", fail_before_commit):
        with pytest.raises(Exception, match="stopped by the test"):
            yield


def _to_arrow_table(schema, rows):
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def _to_hashable(value):
    if isinstance(value, dict):
        return tuple((name, _to_hashable(field)) for name, field in value.items())
    if isinstance(value, list | tuple):
        return tuple(map(_to_hashable, value))
    return float(f"{value:.10g}") if isinstance(value, float) else value
