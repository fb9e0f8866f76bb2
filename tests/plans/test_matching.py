"""Test address parsing, linkage and party resolution. Names, addresses and typos are synthetic."""

from domicile.plans.matching.parsing import (
    address_line_parsing,
    application_address_parts,
    changed_parts,
    with_address_parts,
)
from domicile.plans.matching.parties import (
    merge_address_histories,
    party_number_matches,
    returning_applicants,
)
from domicile.plans.matching.places import compute_alert_exposure
from domicile.sources.tables import ALERTS, APPLICATIONS, NOTICES, REGISTER, VERSIONS
from tests.support import to_multiset, make_df, run_sql, time, write_table


def street(number, name, kind, **extra_parts):
    return {
        "house_number": number,
        "street_name": name,
        "street_type": kind,
        **extra_parts,
    }


def unit(kind, number):
    return {"unit_type": kind, "unit_number": number}


MILL_STREET = street("12", "Mill", "street")

EXPECTED_PARTS = {
    "12 Mill Street": street("12", "Mill", "street"),
    " 12B,\u00a0Old  Mill\tAve. ": street("12B", "Old Mill", "avenue"),
    "3-5 \u0416\u0443\u043a RD": street("3-5", "\u0416\u0443\u043a", "road"),
    "12Mill Srteet": street("12", "Mill", "street", written_type="Srteet"),
    "12 Mill treet": street("12", "Mill", "street", written_type="treet"),
    "12 Green Bay": {"house_number": "12", "street_name": "Green Bay"},
    "3 Swan Lake": {"house_number": "3", "street_name": "Swan Lake"},
    "7 Crystal Palace": {"house_number": "7", "street_name": "Crystal Palace"},
    "Flat 4 (rear), 12 Mill St": MILL_STREET
    | unit("flat", "4")
    | {"delivery_notes": "rear"},
    "Flat 4\n12 Mill Street": MILL_STREET | unit("flat", "4"),
    "Old Forge\n12 Mill St (ring": MILL_STREET | {"delivery_notes": "ring; Old Forge"},
    "c/o Ada Fen 12 Mill St": MILL_STREET | {"care_of": "Ada Fen"},
    "c/o Ada Fen Unit 26 12 Mill St": MILL_STREET
    | unit("unit", "26")
    | {"care_of": "Ada Fen"},
    "12 Mill St Attn: Desk 9": MILL_STREET | {"care_of": "Desk 9"},
    "PO Box 5 (opposite Unit 5)": {
        "box_number": "5",
        "delivery_notes": "opposite Unit 5",
    },
    "PO Box 5\nRear entrance": {"box_number": "5", "delivery_notes": "Rear entrance"},
    "14 MillAvenue": street("14", "Mill", "avenue"),
    "9 Box Lane": street("9", "Box", "lane"),
    "8 Broadway": {"house_number": "8", "street_name": "Broadway"},
    "Flat 4, 12 Mill St": street("12", "Mill", "street", **unit("flat", "4")),
    "12 Mill St, Apt. 9A": street("12", "Mill", "street", **unit("apartment", "9A")),
    "1 Elm Way (ring; box 3)": street("1", "Elm", "way", delivery_notes="ring; box 3"),
    "1 Elm Way\r\nRear entrance": street(
        "1", "Elm", "way", delivery_notes="Rear entrance"
    ),
    "P.O. Box 105": {"box_number": "105"},
    "PO, BOX1 05": {"box_number": "105"},
    "PO Bxo 105": {"box_number": "105"},
    "Uint 7": unit("unit", "7"),
    "c/o Ada Fen, Suite 2": {"care_of": "Ada Fen", **unit("suite", "2")},
    "ATTN: Bo Fen": {"care_of": "Bo Fen"},
    " ": {},
    None: {},
}


def test_parses_address_lines_into_parts(spark):
    parsed_rows = with_address_parts(
        make_df(spark, "line string", [(line,) for line in EXPECTED_PARTS]), "line"
    ).collect()
    actual_parts = {
        line: {name: text for name, text in parts.asDict().items() if text is not None}
        for line, parts in parsed_rows
    }
    assert actual_parts == EXPECTED_PARTS


def test_delivery_notes_are_not_truncated(spark):
    notes = "leave it (if dry)  with the porter; " * 500 + "thanks"
    parsed_df = with_address_parts(
        make_df(spark, "line string", [(f"1 Elm Way ({notes})",)]), "line"
    )
    assert parsed_df.first().parts.delivery_notes == notes


def test_nearly_all_sample_streets_are_fully_parsed(spark, sample_dir):
    streets_df = address_line_parsing(spark, sample_dir).filter("line_kind = 'street'")
    complete_df = streets_df.dropna(
        subset=["house_number", "street_name", "street_type"]
    )
    assert complete_df.count() > 0.99 * streets_df.count() > 1000


def test_nearly_all_applications_parse_to_street_or_po_box(spark, sample_dir):
    applications_df = application_address_parts(spark, sample_dir).filter(
        "line_kind != 'blank'"
    )
    parsed_df = applications_df.filter(
        "box_number IS NOT NULL OR house_number || street_type IS NOT NULL"
    )
    assert parsed_df.count() > 0.98 * applications_df.count() > 1000


def test_lists_changed_address_parts(spark):
    lines = [
        "1 Caf\u00e9 St",
        "1, CAFE\u0301 Street",
        "2 Caf\u00e9 St",
        "2 Elm Rd (rear)",
    ]
    versions = [
        {
            "customer_id": "1",
            "record_start_ts": time(f"202{n}-01-01"),
            "street_address_1": line,
        }
        for n, line in enumerate(lines)
    ]
    changes_df = changed_parts(make_df(spark, VERSIONS, versions)).select(
        "new_line", "changed_parts"
    )
    expected_changes = [
        [],
        ["house_number"],
        ["street_name", "street_type", "delivery_notes"],
    ]
    assert to_multiset(changes_df) == to_multiset(zip(lines[1:], expected_changes))


def test_parties_merge_only_on_normalized_number_or_name_and_address(spark):
    canonical_id = "000000000042"
    padded_id = "000000000042 "
    alternate_id = "000000000077"
    same_address_id = "000000000088"
    same_name_id = "000000000099"
    postal_area = {"country_code": "XA", "postal_code": "1"}
    notices = [
        postal_area
        | {
            "customer_id": customer_id,
            "party_name": name,
            "address_line": line,
            "effective_ts": ts,
        }
        for customer_id, name, line, ts in (
            (canonical_id, "Ada Fen", "1 Mill St", time("2020-01-01")),
            (alternate_id, "FEN, Ada", "1  MILL ST", time("2022-01-01")),
            (same_address_id, "Bo Fen", "1 Mill St", time("2020-01-01")),
            (same_name_id, "Ada Fen", "9 Oak Rd", time("2020-01-01")),
            (None, "Ada Fen", "1 Mill St", None),
            ("n/a", None, "5 Quay", None),
            ("", None, "5 Quay", None),
        )
    ]
    version = {f"street_{name}": value for name, value in postal_area.items()} | {
        "customer_id": padded_id,
        "street_address_1": "2 Elm Rd",
        "record_start_ts": time("2021-01-01"),
    }
    register_row = postal_area | {
        "party_entity_number": "42",
        "address_line_1_text": "3 Ash Ln",
    }
    merged_df = merge_address_histories(
        make_df(spark, VERSIONS, [version, version]),
        make_df(spark, REGISTER, [register_row]),
        make_df(spark, NOTICES, notices),
    )
    assert to_multiset(
        merged_df.select(*merged_df.columns[:5], "address_line", "source_rows")
    ) == to_multiset(
        [
            (canonical_id, 4, "42", "number", 1, "3 ash ln", 1),
            (
                canonical_id,
                4,
                canonical_id,
                "number,name_and_address",
                2,
                "1 mill st",
                1,
            ),
            (canonical_id, 4, alternate_id, "name_and_address", 2, "1 mill st", 1),
            (canonical_id, 4, padded_id, "number", 3, "2 elm rd", 2),
        ]
    )
    shared_entry_df = merged_df.filter("entry_no = 2").select(
        "first_seen_ts", "last_seen_ts"
    )
    assert to_multiset(shared_entry_df) == to_multiset(
        [(time("2020-01-01"), time("2022-01-01"))] * 2
    )


def test_partial_addresses_are_kept_in_history_but_excluded_from_matching(spark):
    partial_notice = {
        "party_name": "Ada Fen",
        "address_line": "1 Mill St",
        "country_code": "XA",
    }
    notices = [
        partial_notice | {"customer_id": "42"},
        partial_notice | {"customer_id": "7"},
    ]
    notices.append({"customer_id": "042"})
    input_dfs = (
        make_df(spark, VERSIONS, []),
        make_df(spark, REGISTER, []),
        make_df(spark, NOTICES, notices),
    )
    merged_df = merge_address_histories(*input_dfs).select(
        "party_id", "customer_id", "entry_no", "address_line"
    )
    assert to_multiset(merged_df) == to_multiset(
        [("042", "42", 1, "1 mill st"), ("042", "042", None, None)]
    )


def test_matches_returning_applicant_across_address_formats(spark, tmp_path):
    applications = [
        (1, "100000000001", "Ada Fen", "12 Mill St", "AB 1", "XA"),
        (
            2,
            "100000000002",
            "FEN,  Ada",
            "c/o Bo Fen Flat 2\n12 MILL Street (rear)",
            "ab1",
            "xa",
        ),
        (3, "100000000003", "Bo Fen", "12 Mill St", "AB 1", "XA"),
        (4, "100000000004", "Ada Fen", "14 Mill St", "AB 1", "XA"),
        (5, "100000000005", "Ada Fen", "Flat 2", "AB 1", "XA"),
    ]
    write_table(tmp_path, APPLICATIONS, applications)
    matches_df = returning_applicants(spark, str(tmp_path)).select(
        "customer_id", "party_id"
    )
    assert to_multiset(matches_df) == to_multiset(
        (row[1], "100000000001") for row in applications[:2]
    )


def test_malformed_sample_party_numbers_match_their_canonical_form(spark, sample_dir):
    reference_sql = """
        WITH numbers(number) AS (
            SELECT customer_id FROM party_versions
            UNION SELECT party_entity_number FROM party_addresses
            UNION SELECT customer_id FROM address_notices
        )
        SELECT number, min(number) OVER meant FROM numbers
        WINDOW meant AS (PARTITION BY number::BIGINT)
        QUALIFY count(*) OVER meant > 1
    """
    matches_df = party_number_matches(spark, sample_dir).filter(
        "matched_by LIKE 'number%'"
    )
    expected = to_multiset(run_sql(reference_sql, sample_dir))
    assert (
        expected
        and to_multiset(matches_df.select("customer_id", "party_id")) == expected
    )


def test_exposure_propagates_through_entire_shared_address_chain(serial_spark):
    postal_area = {"street_country_code": "XA", "street_postal_code": "1"}
    versions = [
        postal_area | {"customer_id": str(n), "street_address_1": line}
        for n in (*range(500), 700, 701)
        for line in (f"{n} Mill St", f"{n + 1}  MILL ST")
    ]
    alerts = [{"customer_id": "0", "alert_status": "ESCALATED"}]
    exposure_df = compute_alert_exposure(
        make_df(serial_spark, VERSIONS, versions), make_df(serial_spark, ALERTS, alerts)
    )
    assert to_multiset(exposure_df) == to_multiset((str(n), n, "0") for n in range(500))
