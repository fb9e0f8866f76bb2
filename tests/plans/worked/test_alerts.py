def test_as_of_join_uses_latest_started_version_even_if_expired(example):
    example(
        "alert_address_as_of",
        [
            (1, "1", "2020-01-01", "2020-01-01", "a", None, None, True),
            (2, "1", "2021-01-01", "2020-06-01", "b", None, None, False),
            (3, None, "2021-01-01", None, None, None, None, None),
        ],
        alerts=[
            "alert_id scn customer_id changed_ts",
            (1, 1, "1", "2020-01-01"),
            (1, 2, "1", "2020-07-01"),
            (2, 3, "1", "2021-01-01"),
            (3, 4, None, "2021-01-01"),
        ],
        party_versions=[
            "customer_id record_start_ts record_end_ts street_address_1",
            ("1", "2020-01-01", None, "a"),
            ("1", "2020-06-01", "2021-01-01", "b"),
            (None, "2020-01-01", None, "c"),
        ],
    )


def test_capture_is_late_only_when_delay_exceeds_two_days(example):
    example(
        "alert_capture_delay",
        [("2020-01-01", 3, 1, 1, 172_801, 172_800.5)],
        alerts=[
            "alert_id scn changed_ts",
            *[(1, 10, "2020-01-01 12:00:00")] * 2,
            (2, 5, "2020-01-01 11:59:59.9"),
            (3, 11, "2020-01-01"),
            (4, 1, None),
        ],
        scn_marks=[
            "read_ts current_scn",
            ("2020-01-03 12:00:00", 10),
            ("2020-01-09", 10),
        ],
    )


def test_as_of_join_matches_cases_at_or_before_alert_scn(example):
    example(
        "alert_case_as_of",
        [
            (1, 5, 7, 2**32 - 2, 2, 5, "B", 13),
            (2, 5, None, None, None, None, None, None),
        ],
        alerts=[
            "alert_id scn common_key_column original_column_alert",
            *[(1, 5, 7, 2**31 - 1)] * 2,
            (2, 5, None, None),
        ],
        cases=[
            "case_id scn common_key_column case_status original_column_case",
            (1, 5, 7, "A", 1),
            (2, 5, 7, "B", 3),
            (2, 6, 7, "C", 4),
            (3, 1, None, "D", 5),
        ],
    )


def test_counts_alerts_less_than_30_days_after_address_change(example):
    example(
        "alerts_after_address_change",
        [
            ("1", "2020-01-01", 2, 1, "2020-01-01"),
            ("1", "2020-01-30", 2, 0, "2020-01-30 23:59:59"),
        ],
        party_versions=[
            "customer_id record_start_ts street_address_1",
            ("1", "2019-12-20", "a"),
            ("1", "2020-01-01", "b"),
            ("1", "2020-01-15", " B"),
            ("1", "2020-01-30", "c"),
        ],
        alerts=[
            "alert_id scn customer_id changed_ts alert_status",
            (1, 1, "1", "2020-01-01", "NEW"),
            (1, 9, "1", "2022-01-01", "ESCALATED"),
            (2, 2, "1", "2020-01-30 23:59:59", "NEW"),
            (3, 3, "1", "2020-01-31", "NEW"),
            (4, 4, "1", "2019-12-31 23:59:59", "NEW"),
        ],
    )


def test_transitions_include_only_commits_that_change_status(example):
    example(
        "alert_status_transitions",
        [(1, 3, None, 2, "NEW", None), (1, 4, None, 3, None, "DISMISSED")],
        alerts=[
            "alert_id scn alert_status",
            *[
                (1, scn, status)
                for scn, status in enumerate(["NEW", "NEW", None, "DISMISSED"], 1)
            ],
            (2, 5, "ESCALATED"),
        ],
    )


def test_investigation_ends_when_last_case_closes(example):
    example(
        "investigation_outcomes",
        [
            (
                7,
                1,
                2,
                1,
                "2020-01-01 23:00:00",
                "2020-01-02",
                "reported",
                "2020-01-11",
                10,
            ),
            (8, 0, 1, 0, None, "2020-01-03", "open", None, None),
        ],
        alerts=[
            "alert_id scn common_key_column alert_status changed_ts",
            (1, 1, 9, "NEW", "2020-01-01 23:00:00"),
            (1, 2, 7, "ESCALATED", "2020-01-02"),
            (2, 3, None, "NEW", "2020-01-02"),
        ],
        cases=[
            "case_id scn common_key_column case_status changed_ts",
            (1, 3, 7, "OPENED", "2020-01-02"),
            (1, 10, 7, "CLOSED", "2020-01-11"),
            (2, 5, 7, "REPORTED", "2020-01-05"),
            (3, 6, 8, None, "2020-01-03"),
            (3, 11, 8, "CLOSED", "2020-01-12"),
        ],
        scn_marks=["current_scn", (10,)],
    )


def test_undismissed_alert_blocks_purge_of_expired_history(example):
    example(
        "address_history_purge",
        [
            ("party_versions", "1", False, 2, 2, 2),
            ("party_versions", "2", True, 1, 0, 1),
            ("party_addresses", None, False, 1, 1, 0),
        ],
        party_versions=[
            "customer_id record_end_ts",
            *[("1", end) for end in ("2019-12-31", "2019-12-31", "2020-01-01", None)],
            ("2", "2018-01-01"),
        ],
        party_addresses=["address_end_date", ("2018-01-01",)],
        alerts=[
            "alert_id scn customer_id alert_status",
            (1, 1, "1", "ESCALATED"),
            (1, 2, "1", "DISMISSED"),
            (2, 3, "2", None),
            (3, 4, None, "NEW"),
        ],
    )
