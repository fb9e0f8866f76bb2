"""Tests for failure recovery, restarts and idempotency of the SCN-based sync jobs."""

from collections import Counter

import pytest

from domicile.plans.sync.audited import audited_alert_batches, process_batches
from domicile.plans.sync.backfill import backfill_gaps
from domicile.plans.sync.extract import (
    alert_latest_state,
    balanced_scn_ranges,
    land_new_images,
    replicate_alerts,
    scn_range_extract,
)
from domicile.plans.sync.images import SOURCE_OBJECTS, MeasureTransforms, process_alerts
from domicile.plans.sync.target import (
    alert_case_sync_resume,
    sync_catalog_table,
    sync_target,
    upsert_target,
)
from domicile.sources.stored import StoredTable
from domicile.sources.tables import ALERTS, BATCH_AUDIT, CASES, SCN_MARKS, SYNC_TARGET
from tests.awkward_tables import HIGH_WATER_MARK
from tests.support import (
    assert_matches_sql,
    to_multiset,
    read_rows,
    stopped_before_commit,
    write_table,
)


@pytest.fixture
def paths(awkward_dir, at):
    return {
        "source": awkward_dir,
        "target": at("target"),
        "initial": SYNC_TARGET.path(awkward_dir),
    }


def test_sync_resumes_after_failure_between_commits(spark, awkward_dir, paths):
    batch_group_dfs = []

    def fail_on_second_call(alerts_df):
        batch_group_dfs.append(alerts_df)
        if len(batch_group_dfs) == 2:
            raise ConnectionError
        return process_alerts(alerts_df)

    with pytest.raises(ConnectionError):
        sync_target(
            spark,
            **paths,
            batches_per_commit=2,
            processing=MeasureTransforms(fail_on_second_call),
        )
    assert batch_group_dfs[0].agg({"scn": "min"}).first()[0] == 200_000
    assert_matches_sql(sync_target(spark, **paths), alert_case_sync_resume, awkward_dir)


def test_merge_into_parquet_table_raises_unsupported_feature(spark, awkward_dir):
    spark.catalog.createTable("plain_target", SYNC_TARGET.path(awkward_dir), "parquet")
    with pytest.raises(Exception, match="UNSUPPORTED_FEATURE.*MERGE INTO"):
        sync_catalog_table(spark, source=awkward_dir, table="plain_target")


def test_upsert_is_idempotent(spark, paths):
    first_run_rows = to_multiset(upsert_target(spark, **paths).drop("action"))
    assert upsert_target(spark, **paths).filter("action = 'inserted'").isEmpty()
    assert to_multiset(StoredTable(spark, paths["target"]).read()) == first_run_rows


def test_landing_rerun_does_not_duplicate_row_images(spark, awkward_dir, paths, at):
    for _ in range(2):
        land_new_images(spark, **paths, landing=at("landing"))
    assert_matches_sql(
        StoredTable(spark, at("landing")).read(), scn_range_extract, awkward_dir
    )


def test_replica_recovers_from_failure_and_never_reverts_to_older_scn(
    spark, awkward_dir, at
):
    paths = {"source": awkward_dir, "replica": at("replica")}
    replicate_alerts(spark, **paths, up_to_scn=100_000)
    with stopped_before_commit(at("replica")):
        replicate_alerts(spark, **paths)
    replicate_alerts(spark, **paths)
    replica_df = replicate_alerts(spark, **paths, up_to_scn=50)
    assert_matches_sql(replica_df, alert_latest_state, awkward_dir)


def test_audit_log_records_metrics_for_every_batch(spark, awkward_dir):
    alerts = read_rows(awkward_dir, ALERTS)
    expected = []
    for start in range(0, HIGH_WATER_MARK + 1, 100_001):
        end = min(start + 100_000, HIGH_WATER_MARK)
        batch_rows = [
            (a["scn"], a["original_column_alert"])
            for a in alerts
            if start <= a["scn"] <= end
        ]
        scns = [scn for scn, _ in batch_rows]
        doubled = [2 * value for _, value in batch_rows if value is not None]
        scn_bounds = min(scns, default=None), max(scns, default=None)
        metrics = len(batch_rows), *scn_bounds, sum(doubled) if doubled else None
        expected.append(
            ("ALERTS", start, end, *metrics, "SUCCESS" if batch_rows else "EMPTY")
        )

    audit_df = audited_alert_batches(spark, awkward_dir)
    assert to_multiset(audit_df.drop("job_id", "batch_dttm")) == to_multiset(expected)
    assert audit_df.select("job_id", "batch_dttm").distinct().dropna().count() == 1
    assert {status for *_, status in expected} == {"SUCCESS", "EMPTY"}


def test_restart_overwrites_unlogged_batches_and_preserves_audit_log(
    spark, awkward_dir, at
):
    paths = {"source": awkward_dir, "output": at("output"), "audit": at("audit")}
    paths["initial_audit"] = BATCH_AUDIT.path(awkward_dir)
    audit_table = StoredTable(spark, at("audit"), paths["initial_audit"])
    output_table = StoredTable(spark, at("output"))
    initial_audit_rows = to_multiset(audit_table.read())
    with stopped_before_commit(audit_table.path):
        process_batches(spark, **paths)
    first_attempt_rows = to_multiset(output_table.read())
    assert first_attempt_rows and to_multiset(audit_table.read()) == initial_audit_rows

    new_audit_df = process_batches(spark, **paths, job_id="restart")
    assert process_batches(spark, **paths).isEmpty()
    assert to_multiset(output_table.read()) == first_attempt_rows
    assert to_multiset(audit_table.read()) == initial_audit_rows + to_multiset(
        new_audit_df
    )
    assert output_table.read().join(new_audit_df, "batch_start_scn", "anti").isEmpty()
    with pytest.raises(ValueError, match="batches cut with"):
        process_batches(spark, **paths, batch_size=500)


@pytest.fixture
def gapped(tmp_path, at):
    """Set up cases with a high-water mark of 35, one overflowing value and only SCNs 5-9 processed."""
    values = [
        (0, 1),
        (0, 1),
        (7, 2),
        (10, None),
        (19, 2**31 - 10),
        (19, 2**31 - 11),
        (36, 3),
    ]
    write_table(
        tmp_path,
        CASES,
        [{"scn": scn, "original_column_case": value} for scn, value in values],
    )
    write_table(tmp_path, SCN_MARKS, [{"current_scn": 35}])
    attempts = [
        ("CASES", 5, 9, "SUCCESS"),
        ("CASES", 0, 4, "FAILED"),
        ("ALERTS", 0, 99, "EMPTY"),
    ]
    audit_rows = [
        ("old", name, low, high, None, None, status)
        for name, low, high, status in attempts
    ]
    paths = {name: at(name) for name in ("output", "audit")}
    initial_audit_path = write_table(tmp_path, BATCH_AUDIT, audit_rows)
    return paths | {
        "source": str(tmp_path),
        "initial_audit": initial_audit_path,
        "batch_size": 9,
    }


def test_backfill_fills_gaps_for_given_object_without_duplicating_rows(
    spark, gapped, at
):
    def run_backfill():
        return backfill_gaps(
            spark,
            **gapped,
            quarantine=at("unfit"),
            subjects=["CASES"],
            batches_per_commit=3,
        )

    with stopped_before_commit(gapped["audit"]):
        run_backfill()
    assert to_multiset(run_backfill().drop("object_name")) == to_multiset(
        [
            (0, 4, 1, 2, 2, 22, "SUCCESS"),
            (10, 19, 1, 3, 0, None, "FAILED"),
            (10, 19, 2, 3, 2, 2**31 - 1, "SUCCESS"),
            (20, 29, 1, 0, 0, None, "EMPTY"),
            (30, 35, 1, 0, 0, None, "EMPTY"),
        ]
    )
    assert run_backfill().isEmpty()
    output_df, quarantine_df = (
        spark.read.parquet(at(f"{name}/CASES")) for name in ("output", "unfit")
    )
    assert sorted(row.scn for row in output_df.collect()) == [0, 0, 10, 19]
    assert to_multiset(
        quarantine_df.select("object_name", "batch_start_scn", "scn")
    ) == to_multiset([("CASES", 10, 19)])


@pytest.mark.parametrize("job", [process_batches, backfill_gaps])
def test_failed_batches_are_logged_and_reprocessed(spark, gapped, at, job):
    def run_job(source_object, job_id):
        if job is process_batches:
            return job(spark, **gapped, subject=source_object, job_id=job_id)
        return job(
            spark,
            **gapped,
            quarantine=at("unfit"),
            subjects=[source_object],
            job_id=job_id,
        )

    cases = SOURCE_OBJECTS["CASES"]
    failing_cases = cases._replace(
        transform=lambda df: df.selectExpr("*", f"1 / scn {cases.measure}")
    )
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        run_job(failing_cases, "first")
    run_job(cases, "second")
    audit_df = spark.read.parquet(gapped["audit"])
    range_cols = ["batch_start_scn", "batch_end_scn"]
    failed_df = audit_df.filter("job_id = 'first' AND status = 'FAILED'").select(
        range_cols
    )
    reprocessed_df = audit_df.filter("job_id = 'second' AND status != 'FAILED'").select(
        range_cols
    )
    assert failed_df.count() == 4 and to_multiset(failed_df) == to_multiset(
        reprocessed_df
    )


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_scn_ranges_are_contiguous_and_balanced_with_exact_counts(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    high_water_mark = max(
        mark["current_scn"] for mark in read_rows(data_dir, SCN_MARKS)
    )
    alert_scns, case_scns = (
        [
            row["scn"]
            for row in read_rows(data_dir, table)
            if 0 <= row["scn"] <= high_water_mark
        ]
        for table in (ALERTS, CASES)
    )
    max_rows = 1.1 * len(alert_scns + case_scns) / 64 + max(
        Counter(alert_scns + case_scns).values()
    )

    ranges = sorted(balanced_scn_ranges(spark, data_dir).collect())
    assert [r.range_no for r in ranges] == list(range(1, 65))[: len(ranges)]
    assert [r.start_scn for r in ranges] + [high_water_mark + 1] == [0] + [
        r.end_scn + 1 for r in ranges
    ]
    for _, start, end, *counts in ranges:
        assert counts == [
            sum(start <= scn <= end for scn in scns) for scns in (alert_scns, case_scns)
        ]
        assert start <= end and sum(counts) <= max_rows
