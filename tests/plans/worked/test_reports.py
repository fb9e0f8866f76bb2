OPEN_END_DATE = "5999-01-01"


def test_frequent_movers_lookback_window_is_364_days(example):
    def make_address_periods(customer_id, last_move_date):
        start_dates = ["2020-06-01", "2021-01-01", "2021-06-01", last_move_date]
        return [(customer_id, line, start) for line, start in zip("abab", start_dates)]

    example(
        "frequent_movers",
        [(1, 3, "2021-12-31", 3)],
        address_periods=[
            "customer_id address1 address_start_date",
            *make_address_periods(1, "2021-12-31"),
            *make_address_periods(2, "2022-01-01"),
            (2, " A", "2021-07-01"),
            *make_address_periods(None, "2021-12-31"),
        ],
    )


def test_customer_is_counted_once_across_address_types(example):
    example(
        "monthly_address_changes",
        [
            ("2020-02-01", "HOM", 2, 1),
            ("2020-02-01", "COM", 1, 1),
            ("2020-02-01", "ALL", 3, 1),
        ],
        party_versions=[
            "customer_id customer_type_desc record_start_ts street_address_1 mailing_address_1",
            ("1", "individual", "2020-01-31", "a", "m"),
            ("1", "Individual", "2020-02-01", "A", None),
            ("1", "INDIVIDUAL", "2020-02-29 23:59:59", "a", ""),
            ("1", "trust", "2020-03-01", "b", "n"),
        ],
    )


def test_version_validity_is_start_inclusive_and_end_exclusive(example):
    example(
        "monthly_customer_counts",
        [
            ("2020-01-01", "XA", 1, 1),
            ("2020-02-01", "XA", 1, 0),
            ("2025-01-01", "UNKNOWN", 1, 0),
        ],
        party_versions=[
            "customer_id customer_type_desc record_start_ts record_end_ts mailing_country_code",
            ("1", None, "2020-01-01", "2020-03-01", "xa"),
            ("1", "organization", "2019-12-01 00:00:01", "2020-01-01 00:00:01", "XA"),
            ("2", None, "2024-12-15", None, None),
            (None, None, "2020-01-01", OPEN_END_DATE, "XA"),
        ],
    )


def test_days_away_are_measured_from_latest_move_out(example):
    start_dates = [f"2020-01-{day:02d}" for day in (1, 2, 5, 7, 10, 20, 31)]
    example(
        "returns_to_former_address",
        [
            (1, "a", "1", 2, "2020-01-05", "2020-01-10", 5),
            (1, "a", "1", 3, "2020-01-20", "2020-01-31", 11),
        ],
        address_periods=[
            "customer_id pincode address1 address_start_date",
            *[(1, "1", line, start) for line, start in zip("aAbcada", start_dates)],
        ],
    )


def test_net_migration_is_computed_per_year(example):
    start_dates = [f"2020-0{month}-01" for month in range(1, 5)] + ["2021-01-01"]
    example(
        "state_migration_flows",
        [
            (2020, "XA", "N", "XA", "S", 1, 0, 0.5),
            (2020, "XA", "S", "XA", "N", 1, 0, 1.0),
            (2020, "XA", "N", "XA", "W", 1, 1, 0.5),
            (2021, "XA", "W", "XA", "N", 1, 1, 1.0),
        ],
        address_periods=[
            "customer_id country_code state_code address_start_date",
            *[(1, "xa", state, start) for state, start in zip("NsnWN", start_dates)],
        ],
    )


def test_tenure_includes_both_endpoints_and_only_closed_periods(example):
    example(
        "address_tenure_quantiles",
        [("XA", 2, 10, 10, 10, 10, 10), ("UNKNOWN", 1, 1, 1, 1, 1, 1)],
        address_periods=[
            "country_code address_start_date address_end_date",
            *[(country, "2020-01-01", "2020-01-10") for country in ("XA", "XA", "xa")],
            ("XA", "2020-01-01", OPEN_END_DATE),
            ("XA", "2020-01-02", "2020-01-01"),
            (None, "2020-01-01", "2020-01-01"),
        ],
    )


def test_lower_priority_sources_fill_timeline_gaps(example):
    customer_id = "000000000007"
    example(
        "consolidated_address_timeline",
        [
            (
                customer_id,
                f"{start}-01-01 00:00:00",
                f"{end}-01-01 00:00:00",
                source,
                line,
                None,
                None,
            )
            for start, end, source, line in [
                (2010, 2012, "periods", "p"),
                (2013, 2014, "register", "r"),
                (2014, 2015, "versions", "outer"),
                (2015, 2016, "versions", "inner"),
                (2016, 2019, "versions", "outer"),
                (2019, 5999, "register", "r"),
            ]
        ],
        party_versions=[
            "customer_id record_start_ts record_end_ts street_address_1",
            (customer_id, "2014-01-01", "2018-01-01", "outer"),
            (customer_id, "2015-01-01 00:00:00.9", "2016-01-01", "inner"),
            (customer_id, "2018-01-01", "2019-01-01", "outer"),
            (customer_id, "2020-01-01", OPEN_END_DATE, " "),
        ],
        party_addresses=[
            "party_entity_number address_start_date address_line_1_text",
            (customer_id, "2013-01-01", "r"),
        ],
        address_periods=[
            "customer_id address_start_date address_end_date address1",
            (7, "2010-01-01", "2011-12-31", "p"),
            (7, "2012-01-01", "n/a", "unreadable"),
        ],
    )


def test_changes_are_detected_per_address_type_ignoring_null_transitions(example):
    example(
        "changed_address_versions",
        [
            (
                None,
                "street",
                None,
                None,
                "Bree",
                *[None] * 5,
                "2020-01-01 00:00:00",
                None,
            )
        ],
        party_versions=[
            "record_start_ts street_city_name mailing_city_name",
            ("2020-01-01 00:00:00.2", "Bree", None),
            ("2020-01-01 00:00:00.1", "Dale", "Dale"),
            ("2020-01-01 00:00:00.3", "Bree", "Bree"),
        ],
    )
