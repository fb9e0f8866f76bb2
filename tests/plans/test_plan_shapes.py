"""Test the physical plan properties that determine job performance at scale."""

import re
from collections import Counter

import pytest

from domicile.operators.skew import MIN_SLICE_ROWS_SETTING
from domicile.plans.alerts.commits import alert_case_as_of
from domicile.plans.history.changes import version_change_flags
from domicile.plans.history.nested import typed_histories
from domicile.plans.history.stages import change_feed_messages, closed_versions
from domicile.plans.history.stays import address_stays, last_known_addresses
from domicile.plans.quality.audits import party_address_join_audit, version_chain_audit
from domicile.plans.quality.coverage import address_coverage_gaps
from domicile.sources.changes import FileSource
from domicile.sources.tables import ALERTS, REGISTER, VERSIONS


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    ("query", "shuffles"),
    [
        (change_feed_messages, 2),
        (version_change_flags, 1),
        (address_stays, 1),
        (last_known_addresses, 1),
        (version_chain_audit, 1),
        (party_address_join_audit, 1),
        (address_coverage_gaps, 1),
        (alert_case_as_of, 1),
    ],
)
def test_each_input_is_shuffled_once_without_python_udfs(
    spark, sample_dir, plan_of, query, shuffles
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    plan = plan_of(query(session, sample_dir))
    assert len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE)) == shuffles
    assert not re.search("Python|Cartesian|NestedLoop|SinglePartition|Broadcast", plan)


@pytest.mark.parametrize(
    "query", [change_feed_messages, address_stays, version_change_flags]
)
def test_hot_key_does_not_cause_repeated_scans(spark, sample_dir, plan_of, query):
    session = spark.newSession()
    session.conf.set(MIN_SLICE_ROWS_SETTING, 50)
    session.conf.set("spark.sql.maxMetadataStringLength", 1000)
    plan = plan_of(query(session, sample_dir))
    scan_counts = Counter(re.findall(r"^Location: .*/(.*)]", plan, re.MULTILINE))
    assert any(name.startswith("hot-rows") for name in scan_counts)
    assert set(scan_counts.values()) == {1}
    assert len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE)) <= 5


def test_typed_histories_reuse_join_partitioning_for_nesting(
    spark, sample_dir, plan_of
):
    input_dfs = [table.load(spark, sample_dir) for table in (VERSIONS, REGISTER)]
    assert (
        len(
            re.findall(r"^\(\d+\) Exchange", plan_of(typed_histories(*input_dfs)), re.M)
        )
        == 2
    )


def test_scn_range_is_pushed_down_and_columns_are_pruned(spark, sample_dir, plan_of):
    plan = plan_of(
        FileSource(spark, sample_dir).read(ALERTS, (10, 20)).select("alert_id")
    )
    assert "GreaterThanOrEqual(scn,10), LessThanOrEqual(scn,20)" in plan
    assert "ReadSchema: struct<alert_id:bigint,scn:bigint>" in plan


def test_open_end_sentinel_filter_is_pushed_down(spark, sample_dir, plan_of):
    assert "Not(EqualTo(record_end_ts,5999-01-01" in plan_of(
        closed_versions(spark, sample_dir)
    )
