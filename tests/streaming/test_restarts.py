"""Streaming jobs match their reference SQL across incremental input and a mid-batch failure.

The edge-case tables are in random order, so most rows arrive late and many are duplicates.
"""

import shutil
from pathlib import Path

import pytest

from domicile.catalog import load_query_sql
from domicile.sources.stored import StoredTable
from domicile.sources.tables import (
    ALERTS,
    CASES,
    NOTICES,
    REGISTER,
    SYNC_TARGET,
    VERSIONS,
)
from domicile.sources.topics import open_topic
from domicile.streaming import alerts, notices, versions
from domicile.streaming.deliveries import TriggerConfig
from tests.support import (
    assert_matches_sql,
    to_multiset,
    run_sql,
    stopped_before_commit,
    time,
    write_table,
)

NOTICE_SOURCES = {"notices": NOTICES}
IMAGE_SOURCES = {"alerts": ALERTS, "cases": CASES}


@pytest.fixture
def run_with_a_stop(spark, awkward_dir, at):
    """Run a job on the first file, fail before it commits the rest to `failing_table`, and restart."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 2)

    def copy_input_files(inputs, pattern):
        for name, table in inputs.items():
            Path(at(name)).mkdir(exist_ok=True)
            for file in Path(table.path(awkward_dir)).glob(pattern):
                shutil.copy(file, at(name))

    def run(job, inputs, failing_table, **job_kwargs):
        job_kwargs |= {name: at(name) for name in (*inputs, "checkpoint")}
        copy_input_files(inputs, "part-000.*")
        job(session, **job_kwargs)
        copy_input_files(inputs, "part-00[12].*")
        with stopped_before_commit(at(failing_table)):
            job(session, **job_kwargs)
        return job(session, **job_kwargs)

    return run


def test_sync_target_matches_sql_after_restart(run_with_a_stop, awkward_dir, at):
    paths = {"target": at("target"), "initial": SYNC_TARGET.path(awkward_dir)}
    target_df = run_with_a_stop(
        alerts.sync_target_continuously, IMAGE_SOURCES, "target", **paths
    )
    assert_matches_sql(target_df, alerts.stream_alert_case_sync, awkward_dir)


def test_invalid_notices_are_quarantined_exactly_once(
    spark, run_with_a_stop, awkward_dir, at
):
    paths = {"output": at("output"), "quarantine": at("quarantine")}
    current_df = run_with_a_stop(
        notices.track_current_addresses, NOTICE_SOURCES, "output", **paths
    )
    assert_matches_sql(current_df, notices.stream_current_addresses, awkward_dir)
    invalid_notices_sql = """
        SELECT DISTINCT notice_id FROM address_notices
        WHERE customer_id IS NULL OR effective_ts IS NULL
            OR coalesce(address_kind, '') NOT IN ('street_address', 'mail_address')
    """
    quarantined_df = StoredTable(spark, at("quarantine")).read().select("notice_id")
    assert to_multiset(quarantined_df) == to_multiset(
        run_sql(invalid_notices_sql, awkward_dir)
    )


def test_messages_are_published_exactly_once(spark, run_with_a_stop, awkward_dir, at):
    paths = {"destination": at("topic"), "quarantine": at("quarantine")}
    register_path = REGISTER.path(awkward_dir)
    run_with_a_stop(
        notices.publish_notices,
        NOTICE_SOURCES,
        "quarantine",
        register=register_path,
        **paths,
    )

    expected = to_multiset(
        run_sql(load_query_sql(notices.stream_address_messages), awkward_dir)
    )
    published_df = (
        open_topic(spark, at("topic")).messages().select("notice_id", "message")
    )
    quarantined_df = (
        StoredTable(spark, at("quarantine")).read().select("notice_id", "status")
    )
    assert to_multiset(published_df) == to_multiset(
        (notice_id, msg) for notice_id, _, _, msg in expected if msg
    )
    assert to_multiset(quarantined_df) == to_multiset(
        (notice_id, status) for notice_id, _, status, msg in expected if not msg
    )


def test_late_arriving_version_retracts_address_change(spark, tmp_path, at):
    def append_version(year, street_address):
        start_ts = time(f"{year}-01-01")
        row = {
            "customer_id": "1",
            "record_start_ts": start_ts,
            "street_address_1": street_address,
        }
        return write_table(tmp_path, VERSIONS, [row])

    append_version(2022, "2 Elm Rd")
    paths = {
        "versions": append_version(2020, "1 Mill St"),
        "output": at("out"),
        "checkpoint": at("state"),
    }
    changes_df = versions.track_address_changes(
        spark, **paths, pace=TriggerConfig(files_per_delivery=1)
    )
    assert to_multiset(changes_df.select("prev_street_address_1")) == to_multiset(
        [("1 Mill St",)]
    )
    append_version(2021, None)
    assert versions.track_address_changes(spark, **paths).isEmpty()


def make_customer_rows(customer_id, day):
    event_ts = time(f"2025-01-{day:02d}")
    customer = {"customer_id": str(customer_id)}
    cdc_fields = {"scn": day, "common_key_column": customer_id}
    notice_ids = [1000 * day + 2 * customer_id + offset for offset in (0, 1)]
    return {
        "versions": [
            customer
            | {"record_start_ts": event_ts, "street_address_1": f"{day} Mill St"}
        ],
        "notices": [
            customer | {"notice_id": n, "received_ts": event_ts} for n in notice_ids
        ],
        "alerts": [
            cdc_fields | {"alert_id": customer_id, "original_column_alert": day}
        ],
        "cases": [cdc_fields | {"case_id": customer_id}],
    }


@pytest.mark.parametrize(
    ("job", "inputs", "expected_rows"),
    [
        (versions.track_address_changes, {"versions": VERSIONS}, 2 * 60 + 1),
        (notices.track_notice_bursts, NOTICE_SOURCES, 3 * 60 + 1),
        (alerts.sync_target_continuously, IMAGE_SOURCES, 60),
    ],
)
def test_small_micro_batch_reads_only_affected_buckets(
    spark, tmp_path, job, inputs, expected_rows
):
    def append_and_run(customer_ids, day):
        for name, table in inputs.items():
            rows = [
                row
                for customer_id in customer_ids
                for row in make_customer_rows(customer_id, day)[name]
            ]
            write_table(tmp_path, table, rows)
        return job(spark, **job_kwargs)

    job_kwargs = {name: table.path(tmp_path) for name, table in inputs.items()}
    job_kwargs["checkpoint"] = str(tmp_path / "checkpoint")
    if inputs is IMAGE_SOURCES:
        job_kwargs["target"] = write_table(
            tmp_path, SYNC_TARGET, [(n,) for n in range(60)]
        )
    else:
        job_kwargs["output"] = str(tmp_path / "output")
    for day in (1, 2, 3):
        rows_before = to_multiset(append_and_run(range(60), day))

    key_literal = "7L" if inputs is IMAGE_SOURCES else "'7'"
    (affected_bucket,) = spark.sql(f"SELECT pmod(hash({key_literal}), 8)").first()
    data_files = tmp_path.rglob("key_bucket=*/*.parquet")
    unaffected_files = {
        path: path.read_bytes()
        for path in data_files
        if path.parent.name != f"key_bucket={affected_bucket}"
    }
    for path in unaffected_files:
        # Deliberately corrupt the other buckets so that reading any of their files fails.
        path.write_bytes(b"unreadable")
    append_and_run([7], 4)
    for path, content in unaffected_files.items():
        path.write_bytes(content)
    result_df = StoredTable(
        spark, job_kwargs.get("target") or job_kwargs["output"]
    ).read()
    assert unaffected_files and result_df.count() == expected_rows
    assert (to_multiset(result_df) - rows_before).total() == 1
