"""Test the output, quarantined rows and idempotency of the load jobs.

The customers, addresses and malformed lines are synthetic.
"""

from pathlib import Path

import pytest

from domicile.plans.loads.notices import apply_notices
from domicile.plans.loads.register_files import (
    ingest_register_files,
    merge_register_files,
)
from domicile.plans.loads.repairs import (
    correct_state_names,
    rebuild_version_chains,
    repair_versions,
)
from domicile.plans.loads.retention import address_history_purge, purge_address_history
from domicile.plans.loads.validation import load_customer_extract, validate_periods
from domicile.sources.stored import StoredTable
from domicile.sources.tables import (
    ALERTS,
    CSV_LINES,
    CUSTOMER_EXTRACT,
    NOTICES,
    PERIODS,
    REGISTER,
    VERSIONS,
)
from tests.support import (
    OPEN_END_TS,
    assert_matches_sql,
    to_multiset,
    read_rows,
    stopped_before_commit,
    time,
    write_table,
)

JANUARY, FEBRUARY, MARCH = (time(f"2025-0{month}-01") for month in (1, 2, 3))


@pytest.fixture
def stored(spark, at):
    return lambda name: StoredTable(spark, at(name)).read()


@pytest.fixture
def outputs(at):
    return {"output": at("output"), "quarantine": at("quarantine")}


def test_reloading_raw_file_replaces_its_previous_load(spark, at, stored, outputs):
    def ingest_file(filename, *lines):
        Path(at(filename)).write_text("\n".join([",".join(REGISTER.columns), *lines]))
        ingest_register_files(spark, lines=at(filename), raw=True, **outputs)

    def make_csv_line(party_number):
        return f"{party_number},,,,,,,,,,,{JANUARY},{OPEN_END_TS}"

    ingest_file("a.csv", make_csv_line("001"), "002,cut short")
    assert to_multiset(stored("quarantine")) == to_multiset(
        [("a.csv", 3, "002,cut short", "malformed")]
    )
    ingest_file("b.csv", make_csv_line("003"))
    ingest_file("a.csv", make_csv_line("001"), make_csv_line("002"))

    loaded_df = stored("output")
    assert loaded_df.schema == REGISTER.schema
    assert to_multiset(loaded_df) == to_multiset(
        (f"00{n}", *[None] * 10, JANUARY, OPEN_END_TS) for n in (1, 2, 3)
    )
    assert stored("quarantine").isEmpty()


def test_register_merge_is_idempotent(spark, awkward_dir, at, stored):
    snapshots = []
    for _ in range(2):
        merge_register_files(
            spark,
            lines=CSV_LINES.path(awkward_dir),
            register=at("register"),
            quarantine=at("quarantine"),
            initial=REGISTER.path(awkward_dir),
        )
        snapshots.append(
            (to_multiset(stored("register")), to_multiset(stored("quarantine")))
        )
    assert snapshots[0] == snapshots[1] and all(snapshots[0])
    assert stored("register").schema == REGISTER.schema


def test_extract_is_split_into_typed_versions_and_rejects(
    spark, awkward_dir, stored, outputs
):
    validated_df = load_customer_extract(
        spark, extract=CUSTOMER_EXTRACT.path(awkward_dir), **outputs
    )
    assert stored("output").schema == VERSIONS.schema
    assert stored("output").count() == validated_df.filter("status = 'ok'").count() > 0
    rejected_df = validated_df.filter("status != 'ok'").select(
        "customer_id", "copies", "status"
    )
    assert to_multiset(
        stored("quarantine").select("party_number", "copies", "reason")
    ) == to_multiset(rejected_df)


def test_valid_and_quarantined_period_counts_sum_to_input_count(
    spark, awkward_dir, stored, outputs
):
    rejected_df = validate_periods(spark, periods=PERIODS.path(awkward_dir), **outputs)
    assert dict(stored("output").dtypes)["address_end_date"] == "date"
    assert stored("output").count() + rejected_df.count() == len(
        read_rows(awkward_dir, PERIODS)
    )


def test_notices_are_applied_exactly_once_as_full_versions(spark, tmp_path, at, stored):
    initial_version = {
        "customer_id": "1",
        "record_start_ts": JANUARY,
        "record_end_ts": OPEN_END_TS,
        "customer_type_desc": "individual",
        "street_address_1": "1 Mill St",
        "street_city_name": "Milltown",
    }
    columns = (
        "notice_id",
        "customer_id",
        "address_kind",
        "address_line",
        "effective_ts",
    )
    notices = [
        (1, "1", "mail_address", "PO Box 1", FEBRUARY, "applied"),
        (2, "1", "street_address", "2 Elm Rd", MARCH, "applied"),
        (3, "1", "street_address", "3 Oak Rd", JANUARY, "superseded"),
        (4, "1", "street_address", "4 Oak Rd", None, "no_effective_time"),
        (5, "1", None, "5 Oak Rd", MARCH, "unknown_kind"),
        (6, "2", "street_address", "6 Oak Rd", MARCH, "no_open_version"),
    ]
    paths = {
        "notices": write_table(
            tmp_path, NOTICES, [dict(zip(columns, n)) for n in notices * 2]
        ),
        "versions": at("versions"),
        "initial": write_table(tmp_path, VERSIONS, [initial_version]),
        "outcomes": at("outcomes"),
    }
    with stopped_before_commit(at("versions")):
        apply_notices(spark, **paths)
    apply_notices(spark, **paths)
    assert apply_notices(spark, **paths).filter("action != 'kept'").isEmpty()

    assert stored("versions").schema == VERSIONS.schema
    assert to_multiset(
        stored("versions").select(*initial_version, "mailing_address_1")
    ) == to_multiset(
        [
            ("1", JANUARY, FEBRUARY, "individual", "1 Mill St", "Milltown", None),
            ("1", FEBRUARY, MARCH, "individual", "1 Mill St", "Milltown", "PO Box 1"),
            ("1", MARCH, OPEN_END_TS, "individual", "2 Elm Rd", None, "PO Box 1"),
        ]
    )
    outcomes_df = stored("outcomes").select("notice_id", "outcome")
    assert to_multiset(outcomes_df) == to_multiset(
        (notice[0], notice[-1]) for notice in notices
    )


def test_repair_quarantines_conflicting_versions_but_not_exact_duplicates(
    spark, tmp_path, stored, outputs
):
    retained_version = ("1", JANUARY, OPEN_END_TS)
    latest_version = ("1", MARCH, None)
    rejected_rows = [
        ("1", JANUARY, FEBRUARY, "displaced"),
        (None, JANUARY, OPEN_END_TS, "no_customer"),
        ("1", None, OPEN_END_TS, "no_start"),
    ]
    rows = [
        retained_version,
        retained_version,
        latest_version,
        *(row[:3] for row in rejected_rows),
    ]
    repair_versions(spark, versions=write_table(tmp_path, VERSIONS, rows), **outputs)

    period_columns = VERSIONS.columns[:3]
    repaired_df = stored("output")
    assert to_multiset(repaired_df.select(*period_columns)) == to_multiset(
        [("1", JANUARY, MARCH), ("1", MARCH, OPEN_END_TS)]
    )
    assert to_multiset(
        stored("quarantine").select(*period_columns, "reason")
    ) == to_multiset(rejected_rows)
    assert to_multiset(
        rebuild_version_chains(repaired_df).select(*VERSIONS.columns)
    ) == to_multiset(repaired_df)


def test_state_name_correction_is_idempotent(spark, awkward_dir):
    corrected_df = correct_state_names(REGISTER.load(spark, awkward_dir)).drop(
        "old_state_name"
    )
    assert (
        correct_state_names(corrected_df)
        .filter("NOT state_name <=> old_state_name")
        .isEmpty()
    )


def test_purge_recovers_from_failure_and_is_idempotent(spark, sample_dir, at, stored):
    paths = {name: at(name) for name in ("versions", "register", "deletion_log")} | {
        "alerts": ALERTS.path(sample_dir),
        "initial_versions": VERSIONS.path(sample_dir),
        "initial_register": REGISTER.path(sample_dir),
    }
    with stopped_before_commit(at("register")):
        purge_address_history(spark, **paths, cut_off=time("2020-01-01"))
    for _ in range(2):
        purge_address_history(spark, **paths, cut_off=time("2020-01-01"))

    log_df = stored("deletion_log")
    assert_matches_sql(log_df.drop("purge_no"), address_history_purge, sample_dir)
    deleted_counts = dict(log_df.groupBy("table_name").sum("deleted_rows").collect())
    for name, table in (("versions", VERSIONS), ("register", REGISTER)):
        before = to_multiset(table.load(spark, sample_dir))
        after = to_multiset(stored(name))
        assert (
            after <= before
            and (before - after).total() == deleted_counts[table.name] > 0
        )
