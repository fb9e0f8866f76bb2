"""Fixtures for tests with hand-computed expected results. All names and addresses are synthetic."""

import datetime

import pytest

from domicile import catalog
from domicile.sources.tables import ALL_TABLES, TIME
from tests.support import to_multiset, time, write_table


@pytest.fixture
def example(spark, tmp_path):
    """Return a function that runs a query on the given tables and asserts the expected rows.

    Each table is a list: a string of space-separated column names, followed by the rows. Omitted
    tables are empty. Dates and timestamps are strings in both the input and the expected rows,
    with the time omitted at midnight.
    """

    def normalize_value(value):
        is_temporal = isinstance(value, datetime.date)
        return str(value).removesuffix(" 00:00:00") if is_temporal else value

    def assert_query_result(query_name, expected, **tables):
        for table in ALL_TABLES:
            header, *rows = tables.pop(table.name, [""])
            records = [dict(zip(header.split(), row, strict=True)) for row in rows]
            timestamp_cols = [
                name for name in header.split() if table.schema[name].dataType == TIME
            ]
            parsed_records = [
                row | {c: row[c] and time(row[c]) for c in timestamp_cols}
                for row in records
            ]
            write_table(tmp_path, table, parsed_records)
        assert not tables
        result = catalog.queries()[query_name](spark, str(tmp_path)).collect()
        assert to_multiset(
            [tuple(map(normalize_value, row)) for row in result]
        ) == to_multiset(expected)

    return assert_query_result
