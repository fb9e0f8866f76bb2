from domicile.sources.tables import REGISTER, TEXT, VERSIONS

OPEN_END_DATE = "5999-01-01"


def test_enclosing_period_covers_gap_between_nested_periods(example):
    example(
        "address_coverage_gaps",
        [(1, "2020-02-29", "2020-02-29", 1)],
        address_periods=[
            "customer_id address_start_date address_end_date",
            (1, "2020-01-01", "2020-01-31"),
            (1, "2020-01-02", "2020-01-03"),
            (1, "2020-01-20", "2020-01-21"),
            (1, "2020-02-01", "2020-02-28"),
            (1, "2020-02-29", "2020-02-30"),
            (1, "2020-03-01", OPEN_END_DATE),
            (None, "2019-01-01", "2019-01-01"),
            (None, "2021-01-01", "2021-01-01"),
        ],
    )


def test_overlaps_are_reported_only_for_distinct_addresses(example):
    example(
        "concurrent_address_spans",
        [(1, "2020-01-10", "2020-01-15", 3), (1, "2020-01-31", "2020-01-31", 2)],
        address_periods=[
            "customer_id address1 address_start_date address_end_date",
            (1, "a", "2020-01-01", "2020-01-31"),
            (1, " A", "2020-01-05", "2020-01-25"),
            (1, "b", "2020-01-10", "2020-01-12"),
            (1, "c", "2020-01-12", "2020-01-15"),
            (1, "b", "2020-01-31", OPEN_END_DATE),
            (1, " ", "2020-01-01", OPEN_END_DATE),
        ],
    )


def test_address_rules_differ_on_unknown_types_and_case_sensitivity(example):
    example(
        "address_rule_comparison",
        [
            ("any_case", "HOM", "HOM", "HOM", 2, 1),
            ("any_case", "UNKNOWN", "COM", "ROA", 1, 0),
            ("exact", "HOM", None, "ROA", 2, 1),
            ("exact", "UNKNOWN", "COM", "ROA", 1, 0),
        ],
        party_versions=[
            "customer_id customer_type_desc street_address_1 mailing_address_1",
            *[("1", "individual", "", None)] * 2,
            (None, None, "a", "b"),
        ],
    )


def test_country_mismatches_use_only_open_records(example):
    example(
        "country_mismatches",
        [
            ("1", "XA", 2, True, True, False, False),
            ("1", "XB", 2, False, False, False, True),
        ],
        party_versions=[
            "customer_id record_end_ts street_country_code mailing_country_code",
            ("1", OPEN_END_DATE, "xa ", "XA"),
            ("1", "2020-01-01", "XC", None),
            ("2", OPEN_END_DATE, "XA", ""),
            (None, OPEN_END_DATE, "XA", "XB"),
        ],
        party_addresses=[
            "party_entity_number address_end_date org_country_of_business_code",
            ("1", None, "XB"),
            ("2", "2020-01-01", "XB"),
        ],
    )


def test_join_audit_reports_unmatched_fan_out_and_null_keys(example):
    example(
        "party_address_join_audit",
        [
            ("1", 2, 3, 6, "multiplied"),
            ("3", 1, 0, 0, "no_address"),
            ("3 ", 0, 1, 0, "no_customer"),
            (None, 1, 2, 0, "null_key"),
        ],
        party_versions=["customer_id", *zip(["1", "1", "2", "3", None])],
        party_addresses=[
            "party_entity_number",
            *zip(["1", "1", "1", "2", "3 ", None, None]),
        ],
    )


def test_column_profile_distinguishes_blank_from_padded_values(example):
    null_column_profiles = [
        (table.name, column.name, row_count, row_count, 0, 0, 0, 0, None)
        for table, row_count in ((VERSIONS, 6), (REGISTER, 0))
        for column in table.schema
        if column.dataType == TEXT and column.name != "customer_id"
    ]
    example(
        "party_column_profile",
        [("party_versions", "customer_id", 6, 1, 2, 2, 1, 4, 3), *null_column_profiles],
        party_versions=["customer_id", *zip([None, "", "  ", "a ", "a ", "\t😀😀"])],
    )


def test_offices_are_reconciled_against_open_register_records(example):
    example(
        "registered_office_reconciliation",
        [
            ("1", "1 Quay", 2, "exact"),
            ("2", "1 Quay", 1, "equivalent"),
            ("3", "1 Quay", 1, "different"),
            ("4", "1 Quay", 0, "not_registered"),
            ("5", None, 1, "no_street"),
        ],
        party_versions=[
            "customer_id customer_type_desc record_end_ts street_address_1",
            *[
                (customer_id, "Organization", OPEN_END_DATE, "1 Quay")
                for customer_id in ("1", "2", "3", "4", None)
            ],
            ("5", "ORGANIZATION", OPEN_END_DATE, None),
            ("6", "Organization ", OPEN_END_DATE, "1 Quay"),
        ],
        party_addresses=[
            "party_entity_number address_end_date address_line_1_text",
            ("1", OPEN_END_DATE, "1 Quay"),
            ("1", None, "2 Quay"),
            ("2", OPEN_END_DATE, "1, QUAY."),
            ("3", OPEN_END_DATE, None),
            ("4", "2020-01-01", "1 Quay"),
            ("5", OPEN_END_DATE, "1 Quay"),
        ],
    )


def test_version_chain_audit_compares_each_period_with_previous(example):
    example(
        "version_chain_audit",
        [("1", 2, 0, 1, 0, 0, 0, True), ("2", 6, 1, 2, 2, 1, 1, False)],
        party_versions=[
            "customer_id record_start_ts record_end_ts",
            ("1", "2020-01-01", "2021-01-01"),
            ("1", "2021-01-01", OPEN_END_DATE),
            *[("2", "2020-01-01", "2023-01-01")] * 2,
            ("2", "2021-01-01", "2022-01-01"),
            ("2", "2023-01-01", OPEN_END_DATE),
            ("2", None, OPEN_END_DATE),
            ("2", "2022-01-01", "2021-01-01"),
            (None, "2020-01-01", OPEN_END_DATE),
        ],
    )
