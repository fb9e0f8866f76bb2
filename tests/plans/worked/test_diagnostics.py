"""Tests for the sync diagnostic queries.

Join key 7 has an alert and a case on a batch boundary; key 8 has them in different batches.
"""

SOURCE_TABLES = {
    "scn_marks": ["current_scn", (250_000,)],
    "alerts": [
        "alert_id scn common_key_column original_column_alert",
        *[(1, 100_000, 7, 1)] * 2,
        (2, 99_999, 7, None),
        (3, 99_999, 8, 3),
        (4, 5, None, 4),
        (5, 250_001, 9, 5),
    ],
    "cases": [
        "case_id scn common_key_column original_column_case",
        (1, 100_000, 7, 1),
        (2, 100_001, 8, 2),
        (3, 5, None, 3),
        (4, 250_000, 9, 4),
    ],
    "sync_target": [
        "key_col processed_scn",
        (7, 100_000),
        (7, 250_000),
        (9, None),
        (None, 1),
    ],
}


def test_boundary_rows_are_joined_in_both_batches(example):
    boundary_rows = [
        (start, 7, 1, 100_000, 1, 100_000, 2, 11) for start in (0, 0, 100_000, 100_000)
    ]
    below_boundary_row = (0, 7, 2, 99_999, 1, 100_000, None, 11)
    example(
        "alert_case_batch_pairs", [*boundary_rows, below_boundary_row], **SOURCE_TABLES
    )


def test_pairs_split_across_batches_are_reported_as_missed(example):
    example("cross_batch_missed_pairs", [(8, 1, 0, 1, True)], **SOURCE_TABLES)


def test_merge_conflicts_count_nulls_but_not_duplicate_rows(example):
    example("merge_source_conflicts", [(0, 7, 3, 2, 2)], **SOURCE_TABLES)


def test_reconciliation_uses_min_processed_scn_per_key(example):
    expected = [
        (7, 100_000, 2, 100_000, "current"),
        (8, 100_001, 0, None, "missing"),
        (9, None, 1, None, "orphan"),
    ]
    example("sync_target_reconciliation", expected, **SOURCE_TABLES)


def test_only_larger_batch_size_matches_key_spanning_boundary(example):
    example(
        "batch_size_coverage",
        [(10_000, 2, 1), (100_000, 2, 1), (1_000_000, 2, 2)],
        **SOURCE_TABLES,
    )


def test_detects_single_scn_gap_and_counts_pending_rows(example):
    example(
        "batch_audit_gaps",
        [("ALERTS", 100_000, 100_000, 2, 1), ("CASES", 0, 250_000, 4, 3)],
        batch_audit=[
            "object_name batch_start_scn batch_end_scn status",
            ("ALERTS", 0, 99_999, "SUCCESS"),
            ("ALERTS", 10, 20, "SUCCESS"),
            ("ALERTS", 100_001, 300_000, "EMPTY"),
            ("CASES", 0, 250_000, "FAILED"),
        ],
        **SOURCE_TABLES,
    )
