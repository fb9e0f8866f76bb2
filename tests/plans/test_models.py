"""Test the models' accuracy on held-out data and check for data leakage."""

import os
import random

import pytest
from pyspark.sql.functions import col, when

from domicile.operators.learning import evaluate, fit_and_score
from domicile.plans.models.escalation import compute_escalation_scores, score_alerts
from domicile.plans.models.moves import move_scores, score_moves
from domicile.plans.models.party_type import (
    compute_party_type_scores,
    score_party_types,
)
from domicile.sources.stored import StoredTable
from domicile.sources.tables import ALERTS, PERIODS, VERSIONS
from tests.awkward_tables import HOUSE_CUSTOMER_ID
from tests.support import to_multiset, make_df, time


@pytest.mark.parametrize(
    ("job", "argument", "table", "least_area", "greatest_bias"),
    [
        (score_party_types, "versions", VERSIONS, 0.75, 0.05),
        (score_moves, "periods", PERIODS, 0.62, 0.08),
        (score_alerts, "alerts", ALERTS, 0.7, 0.05),
    ],
)
def test_reported_metrics_meet_auc_and_bias_thresholds(
    spark, data_root, at, job, argument, table, least_area, greatest_bias
):
    source_path = table.path(os.path.join(data_root, "sf0.1"))
    job(spark, **{argument: source_path}, output=at("scores"), report=at("report"))
    [metrics] = StoredTable(spark, at("report")).read().collect()
    assert metrics.evaluated_rows >= 2_000
    assert metrics.area_under_roc >= least_area
    assert metrics.mean_score == pytest.approx(
        metrics.positive_share, abs=greatest_bias
    )


def test_learns_predictive_scenario_code_despite_frequent_noise_tokens(spark):
    # The narratives are synthetic noise with no predictive signal.
    rng = random.Random(1)
    noise_tokens = [f"word{n}" for n in range(200)]
    alerts = [
        {
            "alert_id": n,
            "scn": n,
            "changed_ts": time("2024-06-01" if n < 3000 else "2025-02-01"),
            "scenario_code": f"S{n % 10}",
            "alert_status": "ESCALATED" if n % 2 else "DISMISSED",
            "narrative": " ".join(rng.sample(noise_tokens, 60)),
        }
        for n in range(4000)
    ]
    scored_df = compute_escalation_scores(
        make_df(spark, ALERTS, alerts), time("2025-01-01")
    )
    metrics = evaluate(scored_df, col("verdict") == "ESCALATED", "escalation_score")
    assert metrics.area_under_roc > 0.99


def scores(scored_df, score_column):
    scores_by_id = dict(scored_df.select(scored_df.columns[0], score_column).collect())
    assert scores_by_id and all(0 <= score <= 1 for score in scores_by_id.values())
    return scores_by_id


def test_learns_predictive_token_and_scores_edge_case_customers(spark):
    type_unit_pairs = [
        ("individual", "Flat"),
        ("ORGANIZATION", "Suite"),
        ("TRUST", "suite"),
    ]
    versions = [
        {
            "customer_id": f"{party_type}{n}",
            "customer_type_desc": party_type,
            "street_address_2": f"{unit} {n}",
        }
        for party_type, unit in type_unit_pairs
        for n in range(60)
    ]
    edge_cases = [{"customer_id": "bare"}, {"customer_id": None}, versions[0]]
    scores_by_id = scores(
        compute_party_type_scores(make_df(spark, VERSIONS, versions + edge_cases)),
        "organization_score",
    )
    assert scores_by_id.pop("bare") == pytest.approx(0.5, abs=0.2) and len(
        scores_by_id
    ) == len(versions)
    assert all(
        (score < 0.5) == customer_id.startswith("individual")
        for customer_id, score in scores_by_id.items()
    )


def test_yearly_movers_score_higher_than_non_movers(spark):
    periods = [
        {
            "customer_id": n,
            "address1": f"{y * (n % 2)} Elm",
            "address_start_date": f"{y}-06-01",
        }
        for n in range(40)
        for y in range(2019, 2025)
    ]
    edge_cases = [
        {"customer_id": 40, "address1": "1 Elm", "address_start_date": "2024-01-01"},
        {"customer_id": 41, "address1": " ", "address_start_date": "2020-01-01"},
        {"customer_id": 0, "address1": " 0 ELM ", "address_start_date": "2024-12-31"},
        {"customer_id": 0, "address1": "2 Oak", "address_start_date": "2024-02-30"},
        {"customer_id": 0, "address1": "3 Oak", "address_start_date": "2025-01-01"},
    ]
    scored_df = move_scores(make_df(spark, PERIODS, periods + edge_cases), 2024)
    expected = [
        (n, 5, True, True) if n % 2 else (n, 1, False, False) for n in range(40)
    ]
    assert to_multiset(
        scored_df.withColumn("move_score", col("move_score") > 0.5)
    ) == to_multiset(expected)


def test_always_escalated_scenario_scores_high(spark):
    def make_alert_changes(alert_id, raised_ts):
        scenario, verdict = (
            ("RISKY", "ESCALATED") if alert_id % 2 else (None, "DISMISSED")
        )
        first_change = {
            "alert_id": alert_id,
            "scn": 1,
            "scenario_code": scenario,
            "changed_ts": raised_ts,
        }
        return [
            first_change,
            first_change,
            {"alert_id": alert_id, "scn": 2, "alert_status": verdict},
        ]

    cutoff_ts = time("2025-01-01")
    raised_times = [time("2024-12-31 23:59:59")] * 40 + [cutoff_ts, cutoff_ts, None]
    alerts_df = make_df(
        spark,
        ALERTS,
        [
            change
            for n, ts in enumerate(raised_times)
            for change in make_alert_changes(n, ts)
        ],
    )
    scored_df = compute_escalation_scores(alerts_df, cutoff_ts)
    actual_df = scored_df.select("alert_id", "verdict", col("escalation_score") > 0.5)
    assert to_multiset(actual_df) == to_multiset(
        [(40, "DISMISSED", False), (41, "ESCALATED", True)]
    )


def test_customer_type_label_does_not_leak_into_own_score(spark, awkward_dir):
    def score_house_customer(label):
        customer_type = when(col("customer_id") == HOUSE_CUSTOMER_ID, label).otherwise(
            col("customer_type_desc")
        )
        versions_df = VERSIONS.load(spark, awkward_dir).withColumn(
            "customer_type_desc", customer_type
        )
        return scores(compute_party_type_scores(versions_df), "organization_score")[
            HOUSE_CUSTOMER_ID
        ]

    assert score_house_customer("individual") == pytest.approx(
        score_house_customer("organization")
    )


def test_prediction_year_data_does_not_leak_into_scores(spark, awkward_dir):
    periods_df = PERIODS.load(spark, awkward_dir)
    end_date = col("address_end_date")
    point_in_time_df = periods_df.filter("address_start_date < '2024'").withColumn(
        "address_end_date", when(end_date < "2024", end_date)
    )
    full_history_scores = scores(move_scores(periods_df, 2024), "move_score")
    point_in_time_scores = scores(
        move_scores(point_in_time_df.distinct(), 2024), "move_score"
    )
    assert full_history_scores == pytest.approx(point_in_time_scores)


def test_new_alert_verdicts_and_duplicate_rows_do_not_affect_scores(spark, awkward_dir):
    alerts_df = ALERTS.load(spark, awkward_dir)
    cutoff_ts = time("2025-01-01")
    baseline_scores = scores(
        compute_escalation_scores(alerts_df, cutoff_ts), "escalation_score"
    )
    status = when(col("alert_id").isin(*baseline_scores), "ESCALATED").otherwise(
        col("alert_status")
    )
    rescored_df = compute_escalation_scores(
        alerts_df.withColumn("alert_status", status).distinct(), cutoff_ts
    )
    assert len(set(baseline_scores.values())) > 1
    assert scores(rescored_df, "escalation_score") == pytest.approx(baseline_scores)


@pytest.mark.parametrize(("labels", "expected"), [([], 0.5), ([True, True], 0.75)])
def test_empty_or_single_class_training_set_falls_back_to_smoothed_prior(
    spark, labels, expected
):
    training_df = make_df(
        spark, "tokens array<string>, label boolean", [(["a"], y) for y in labels]
    )
    scored_df = fit_and_score(
        training_df, make_df(spark, "tokens array<string>", [([],)]), "score"
    )
    assert scored_df.first().score == expected


def test_auc_counts_concordant_pairs_and_ties_as_half(spark):
    rows = [(True, 0.9), (True, 0.4), (False, 0.4), (False, 0.1), (None, 1.0)]
    metrics = evaluate(
        make_df(spark, "label boolean, score double", rows), col("label"), "score"
    )
    assert metrics == pytest.approx((4, 0.5, 0.45, 3.5 / 4))
