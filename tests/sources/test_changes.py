"""Tests for change data sources. JDBC tests use an in-memory Derby database in the Spark JVM."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from domicile.sources.changes import (
    NO_HIGH_WATER_MARK,
    FileSource,
    JdbcSource,
    open_source,
    split_ranges,
)
from domicile.sources.tables import ALERTS, CASES, SCN_MARKS, SYNC_TARGET, TEXT
from tests.awkward_tables import HIGH_WATER_MARK
from tests.support import to_multiset, write_table

JDBC_URL = "jdbc:derby:memory:bank;create=true"


@pytest.fixture(scope="module")
def connected(spark, awkward_dir, tmp_path_factory):
    """Load the edge-case tables into Derby, one under a custom name, and return a configured session."""
    log_path = tmp_path_factory.mktemp("derby") / "derby.log"
    spark._jvm.System.setProperty("derby.stream.error.file", str(log_path))
    for table, name in (
        (ALERTS, "alerts"),
        (CASES, "cases"),
        (SCN_MARKS, "database_state"),
    ):
        df = table.load(spark, awkward_dir).toDF(*map(str.upper, table.columns))
        varchar_cols = [
            f"{c.name.upper()} VARCHAR(99)" for c in table.schema if c.dataType == TEXT
        ]
        options = (
            {"createTableColumnTypes": ", ".join(varchar_cols)} if varchar_cols else {}
        )
        df.fillna("").coalesce(1).write.options(**options).jdbc(JDBC_URL, name)
    session = spark.newSession()
    session.conf.set("spark.domicile.jdbc.table.scn_marks", "database_state")
    session.conf.set("spark.domicile.jdbc.connections", "4")
    return session


def test_jdbc_source_reads_ranges_in_parallel_without_duplicating_rows(
    connected, awkward_dir
):
    jdbc_source = open_source(connected, JDBC_URL)
    file_source = FileSource(connected, awkward_dir)
    ranges = [(0, 100_000), (100_000, 200_000)]
    jdbc_df = jdbc_source.read(CASES, *ranges)
    assert (
        jdbc_source.high_water_mark()
        == file_source.high_water_mark()
        == HIGH_WATER_MARK
    )
    assert jdbc_df.rdd.getNumPartitions() == 4
    assert jdbc_df.schema == CASES.schema
    assert to_multiset(jdbc_df) == to_multiset(
        file_source.read(CASES, *ranges).fillna("")
    )
    assert jdbc_source.read(CASES, (5, 4)).isEmpty()


def test_source_without_scn_marks_has_no_high_water_mark(spark, tmp_path):
    write_table(tmp_path, SCN_MARKS, [])
    assert FileSource(spark, tmp_path).high_water_mark() == NO_HIGH_WATER_MARK


def test_predicates_cap_width_preserve_boundaries_and_skip_ranges_before_min_scn(spark):
    jdbc_source = JdbcSource(spark, "jdbc:unused", connections=2, max_width=100)
    base_scn = 10**13
    bounds = [(0, 99), (200, 249), (100, 199), (250, 260)]
    assert jdbc_source.predicates(
        [(0, base_scn + 249), (base_scn + 250, base_scn + 260)], oldest=base_scn + 5
    ) == [f"scn BETWEEN {base_scn + low} AND {base_scn + high}" for low, high in bounds]


@settings(deadline=None)
@given(
    st.lists(st.tuples(st.integers(0, 50), st.integers(0, 50))),
    *[st.integers(1, 9)] * 2,
)
def test_split_ranges_covers_each_scn_exactly_once(ranges, num_splits, max_width):
    expected_scns = {scn for low, high in ranges for scn in range(low, high + 1)}
    splits = split_ranges(ranges, num_splits, max_width)
    assert all(high - low < max_width for low, high in splits)
    assert [scn for low, high in splits for scn in range(low, high + 1)] == sorted(
        expected_scns
    )
