"""Test the tables and messages the history jobs write. Customers and addresses are synthetic."""

import datetime
import json
from pathlib import Path

import pytest

from domicile.plans.history.feed import publish_change_feed
from domicile.plans.history.nested import store_outgoing_addresses
from domicile.plans.history.periods import changes_after_gap
from domicile.plans.history.refresh import refresh_closed_versions
from domicile.plans.history.snapshots import store_snapshots
from domicile.plans.history.typed import derive_address_types, store_closed_addresses
from domicile.sources.stored import StoredTable
from domicile.sources.tables import CUSTOMER_EXTRACT, PERIODS, REGISTER, VERSIONS
from domicile.sources.topics import open_topic
from tests.support import (
    OPEN_END_TS,
    to_multiset,
    make_df,
    stopped_before_commit,
    time,
    write_table,
)


def test_change_feed_publishes_csv_to_topic_idempotently(spark, at):
    lines = [
        ",".join(CUSTOMER_EXTRACT.columns).replace("mailing", "Mailing"),
        "007,individual,1 Mill St,,,,2020-01-01,2021-01-01,2021-01-01 00:00:00",
        '007,individual,"2 ""Elm"",\nRear",,,,2021-01-01,,2022-01-01 00:00:00',
        "007,individual,3 Oak Rd,,,,2022-01-01,5999-01-01,5999-01-01 00:00:00",
        "7,individual,1 Mill St,,,,2020-01-01,2021-01-01,2021-01-01 00:00:00",
        "7,individual,2 Mill St,,,,2021-01-01,2022-01-01,2022-01-01 00:00:00",
    ]
    Path(at("customers")).write_text("\n".join(lines))
    Path(at("addresses")).write_text("party_entity_number\n007\n007\n")
    paths = {name: at(name) for name in ("customers", "addresses", "destination")}
    with stopped_before_commit(at("destination")):
        publish_change_feed(spark, **paths)
    publish_change_feed(spark, **paths)
    publish_change_feed(spark, **paths)

    [(customer_id, message)] = open_topic(spark, at("destination")).messages().collect()
    expected_entry = {
        "address_type_code": "HOM",
        "address_type": "Home",
        "Address_Line_1_text": '2 "Elm",\nRear',
        "address_start_date": "2021-01-01",
        "address_end_date": None,
    }
    assert customer_id == "007"
    assert json.loads(message) == {
        "customer_id": "007",
        "address_history": [expected_entry],
    }


@pytest.mark.parametrize(
    ("spellings", "codes"), [((), ["HOM", "HOM"]), (["Individual"], ["HOM", "ROA"])]
)
def test_explicit_spellings_enable_exact_party_type_matching(
    spark, tmp_path, spellings, codes
):
    versions = [
        {
            "customer_id": "1",
            "customer_type_desc": party_type,
            "street_address_1": "1 Mill St",
        }
        for party_type in ("Individual", "INDIVIDUAL")
    ]
    typed_df = derive_address_types(
        spark,
        versions=write_table(tmp_path, VERSIONS, versions),
        register=write_table(tmp_path, REGISTER, [("1",)]),
        spellings=spellings,
    )
    assert sorted(row.address_type_code for row in typed_df.collect()) == codes


def test_unpivots_addresses_with_mixed_case_columns_and_zoned_timestamps(spark, at):
    schema = (
        "Customer_ID string, record_start_ts timestamp, record_end_ts timestamp, "
        "customer_type_desc string, street_address_1 string, Mailing_address_1 string"
    )
    start = time("2020-01-01")
    end = time("2021-01-01")
    versions = [
        ("1", start, end, "individual", "a", "b"),
        ("1", end, OPEN_END_TS, "individual", "c", "d"),
    ]
    make_df(spark, schema, versions).write.parquet(at("versions"))
    make_df(spark, "Party_Entity_Number string", [("1",)]).write.parquet(at("register"))
    paths = {name: at(name) for name in ("versions", "register", "output")}
    stored_df = store_closed_addresses(spark, **paths)
    actual_df = stored_df.select("address_type_code", "address_line_1_text")
    assert to_multiset(actual_df) == to_multiset([("HOM", "a"), ("COM", "b")])


def test_changes_after_gap_requires_new_address_and_uncovered_day(spark):
    # The end date of the first period, then the start date and address line of the second.
    histories = [
        ("2022-01-15", "2022-01-16", "new"),
        ("2022-01-15", "2022-01-17", "new"),
        ("2022-01-15", "2022-01-17", "old"),
        ("2022-01-15", "2022-01-10", "new"),
        (None, "2022-01-16", "new"),
        ("2022-01-15", "2022-02-30", "new"),
    ]
    columns = ("customer_id", "address_start_date", "address_end_date", "address1")
    periods = [
        dict(zip(columns, (customer_id, *period)))
        for customer_id, (end, start, line) in enumerate(histories)
        for period in (("2022-01-01", end, "old"), (start, "2022-12-31", line))
    ]
    changes_df = changes_after_gap(make_df(spark, PERIODS, periods))
    assert to_multiset(changes_df.select("customer_id", "address1")) == to_multiset(
        [(1, "new"), (4, "new")]
    )


def test_outgoing_addresses_are_also_published_as_records(spark, awkward_dir, at):
    versions_path = VERSIONS.path(awkward_dir)
    outgoing_df = store_outgoing_addresses(
        spark, versions=versions_path, output=at("out"), records=at("json")
    )
    records = open_topic(spark, at("json")).messages().collect()
    assert len(records) == outgoing_df.count() > 0
    assert {key: json.loads(payload) for key, payload in records} == {
        row.customer_id: row.asDict(recursive=True) for row in outgoing_df.collect()
    }


def test_snapshots_are_partitioned_by_date(spark, awkward_dir, at):
    dates = [datetime.date(2022, 6, 1), datetime.date(2024, 6, 1)]
    store_snapshots(
        spark, versions=VERSIONS.path(awkward_dir), output=at("snapshots"), dates=dates
    )
    partition_dirs = sorted(
        path.name for path in Path(at("snapshots")).iterdir() if path.is_dir()
    )
    assert partition_dirs == [f"snapshot_date={date}" for date in dates]


def test_refresh_adds_each_version_once_despite_failures_and_late_data(
    spark, tmp_path, at
):
    def write_versions(*end_times):
        rows = [{"customer_id": "1", "record_end_ts": end_ts} for end_ts in end_times]
        return write_table(tmp_path, VERSIONS, rows)

    end_times = [time("2024-01-01"), time("2024-08-01"), time("2999-01-01")]
    paths = {
        "versions": write_versions(*end_times, *end_times, OPEN_END_TS, None),
        "history": at("history"),
    }
    history = StoredTable(spark, at("history"))
    refresh_closed_versions(spark, **paths, until=time("2024-07-01"))
    with stopped_before_commit(history.path):
        refresh_closed_versions(spark, **paths)
    assert history.progress("cut_off") == "2024-07-01 00:00:00"

    refresh_closed_versions(spark, **paths)
    assert history.progress("cut_off") == "2024-08-01 00:00:00"
    late_end_ts = time("2017-07-20")
    write_versions(late_end_ts)
    assert refresh_closed_versions(spark, **paths).count() == 1
    assert to_multiset(history.read().select("record_end_ts")) == to_multiset(
        (end_ts,) for end_ts in (*end_times, late_end_ts)
    )
