"""Tests for the current-address table: latest-notice selection and file layout.

All notices are synthetic test data.
"""

from collections import Counter
from pathlib import Path
from unittest import mock

import pytest

from domicile.sources.buckets import BucketedTable
from domicile.sources.stored import StoredTable
from domicile.sources.tables import NOTICES
from domicile.streaming.notices import track_current_addresses
from tests.support import to_multiset, time, write_table


def notice(
    notice_id, customer_id, day, address_line="1 Mill St", kind="street_address"
):
    return {
        "notice_id": notice_id,
        "customer_id": customer_id,
        "address_kind": kind,
        "address_line": address_line,
        "effective_ts": day and time(f"2025-01-{day:02d}"),
    }


def make_bulk_notices(day):
    return [
        notice(1000 * day + customer_id, str(customer_id), day)
        for customer_id in range(200)
    ]


def count_files_per_bucket(df):
    return Counter(Path(path).parent.name for path in df.inputFiles()).values()


@pytest.fixture
def deliver(spark, tmp_path, at):
    """Return a function that adds a notices file to the streaming source and runs the job."""

    def run_job(rows, output="output", session=spark):
        return track_current_addresses(
            session,
            notices=write_table(tmp_path, NOTICES, rows),
            output=at(output),
            quarantine=at(f"{output}-quarantine"),
            checkpoint=at(f"{output}-checkpoint"),
        )

    return run_job


def test_first_micro_batch_writes_one_file_per_bucket(deliver):
    assert list(count_files_per_bucket(deliver(make_bulk_notices(1)))) == [1] * 8


def test_first_micro_batch_shuffles_once_without_cache_or_state_store(
    spark, deliver, at
):
    plans, original_append = [], StoredTable.append

    def capture_plan(table, df, **options):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_append(table, df, **options)

    with mock.patch.object(StoredTable, "append", capture_plan):
        deliver([*make_bulk_notices(1), notice(1, None, 1)])
    assert len(plans) == 2
    for plan in plans:
        assert "InMemoryTableScan" not in plan and plan.count("Exchange") == 1
        assert "partial_max" in plan.partition("Exchange")[2]
    assert not list(Path(at("output-checkpoint")).glob("*/state"))
    assert spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled") == "true"


@pytest.mark.parametrize("partitions", [8, 5])
def test_updated_buckets_do_not_accumulate_small_files(spark, deliver, partitions):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", partitions)
    deliver(make_bulk_notices(1))
    for day in (2, 3):
        current_df = deliver(make_bulk_notices(day)[day - 1 :: 3], session=session)
    assert max(count_files_per_bucket(current_df)) <= 2
    assert to_multiset(current_df.select("notice_id")) == to_multiset(
        (1000 * (n % 3 + 1) + n,) for n in range(200)
    )


def test_existing_table_bucketed_by_customer_remains_compatible(spark, deliver, at):
    existing_df = deliver(make_bulk_notices(1), output="earlier")
    customer_bucketed_df = existing_df.selectExpr(
        "*", "pmod(hash(customer_id), 8) AS key_bucket"
    )
    layout = {
        "partition_by": ["key_bucket"],
        "hidden": ["key_bucket"],
        "progress": {"buckets": 8},
    }
    StoredTable(spark, at("output")).replace(customer_bucketed_df, **layout)

    table = BucketedTable(spark, at("output"), ["customer_id", "address_kind"])
    bucket_mismatch_df = customer_bucketed_df.filter(
        "key_bucket != pmod(hash(customer_id, address_kind), 8)"
    )
    lookup_df = bucket_mismatch_df.drop("key_bucket").orderBy("notice_id").limit(1)
    assert to_multiset(lookup_df) <= to_multiset(table.near(lookup_df))

    current_df = deliver([notice(1, "7", 2)]).select("customer_id", "notice_id")
    assert to_multiset(current_df) == to_multiset(
        (str(n), 1 if n == 7 else 1000 + n) for n in range(200)
    )


def test_handles_edge_case_notices_across_micro_batches(spark, deliver, at):
    assert deliver([]).isEmpty()
    first_batch = [
        notice(1, "back-dated", 5),
        notice(2, "withdrawn", 5),
        notice(3, "same time", 5),
        notice(4, "same id", 5, "2 Elm Rd"),
        notice(None, "no id", 5),
        notice(5, "", 5, ""),
        notice(6, None, 5),
        notice(7, "undated", None),
        notice(None, "no kind", 5, kind=None),
    ]
    deliver(first_batch * 2)
    second_batch = [
        notice(8, "back-dated", 4, "2 Elm Rd"),
        notice(9, "back-dated", 4, "3 Oak Ln", "mail_address"),
        notice(10, "withdrawn", 6, None),
        notice(11, "same time", 5, "2 Elm Rd"),
        notice(4, "same id", 5),
        notice(None, "no id", 5, None),
        notice(6, None, 5),
        notice(7, None, None),
    ]
    current_df = deliver(second_batch).select(
        "customer_id", "notice_id", "address_line", "withdrawn"
    )
    assert to_multiset(current_df) == to_multiset(
        [
            ("back-dated", 1, "1 Mill St", False),
            ("back-dated", 9, "3 Oak Ln", False),
            ("withdrawn", 10, None, True),
            ("same time", 11, "2 Elm Rd", False),
            ("same id", 4, "2 Elm Rd", False),
            ("no id", None, "1 Mill St", False),
            ("", 5, "", False),
        ]
    )
    quarantine_df = (
        StoredTable(spark, at("output-quarantine")).read().select("notice_id", "reason")
    )
    assert to_multiset(quarantine_df) == to_multiset(
        [(6, "no_customer"), (7, "no_effective_time"), (None, "unknown_kind")]
    )


def test_invalid_notices_with_null_id_are_compared_across_micro_batches(
    spark, deliver, at
):
    deliver([notice(None, "9", None)])
    assert deliver([notice(None, "1", None)]).isEmpty()
    quarantine_df = (
        StoredTable(spark, at("output-quarantine"))
        .read()
        .select("notice_id", "customer_id")
    )
    assert to_multiset(quarantine_df) == to_multiset([(None, "9")] * 2)
