"""Tests that models are accurate on held-out data and free of label leakage."""

from datetime import date

import numpy as np
import pandas as pd
import pytest

from martwright import Store, learning
from martwright.learning.segments import SEGMENT_CENTRES, USAGE_FEATURES
from martwright.statements import load_statement
from tests.messy_clinic import generate_messy_tables
from tests.plain_clinic import make_appointment, charge, make_patient
from tests.support import assert_same_result, at, database, collect_rows, collect_values

CUTOFF_TIME = at("2022-03-13")


def table(df):
    return pd.DataFrame(df.collect(), columns=df.columns)


def area_under_curve(labels, scores):
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def modify_rows_from_cutoff(rows, time_col, get_updates):
    """Return the rows, merging `get_updates(row)` into those at or after `CUTOFF_TIME`."""
    return [
        (
            row | get_updates(row)
            if row[time_col] and row[time_col] >= CUTOFF_TIME
            else row
        )
        for row in rows
    ]


def ids_through_cutoff_date(rows, id_col, time_col):
    return {
        row[id_col]
        for row in rows
        if row[time_col] and row[time_col].date() <= CUTOFF_TIME.date()
    }


def test_no_show_risk_meets_auc_threshold_and_is_calibrated(spark, sample_dir):
    risks = table(learning.no_show_risk(spark, sample_dir))
    assert risks.sch_id.is_unique and risks.risk.between(0, 1).all()
    assert area_under_curve(risks.no_show, risks.risk) >= 0.7
    assert abs(risks.risk.mean() - risks.no_show.mean()) <= 0.02


def test_no_show_risk_does_not_leak_same_day_or_future_outcomes(spark, delivery):
    tables = generate_messy_tables(seed=0)
    status_swap = {"F": "N", "N": "F"}
    swapped_rows = modify_rows_from_cutoff(
        tables["vw_schedule"],
        "app_dttm",
        lambda r: {"status": status_swap.get(r["status"], r["status"])},
    )
    ids_to_compare = ids_through_cutoff_date(swapped_rows, "sch_id", "app_dttm")

    def predict_risks(**overrides):
        risks_df = learning.no_show_risk(spark, delivery(**tables | overrides))
        return {
            row.sch_id: row.risk
            for row in risks_df.collect()
            if row.sch_id in ids_to_compare
        }

    baseline = predict_risks()
    assert baseline and predict_risks(vw_schedule=swapped_rows) == pytest.approx(
        baseline, abs=1e-6
    )


def test_no_show_risk_without_history(spark, delivery):
    assert collect_rows(learning.no_show_risk(spark, delivery())) == [
        (1, False, pytest.approx(0.5))
    ]


def test_suspected_test_patient_scores_meet_auc_threshold(spark, sample_dir):
    scores = table(learning.suspected_test_patients(spark, sample_dir))
    assert scores.pat_id1.is_unique and scores.score.between(0, 1).all()
    assert area_under_curve(scores.known_test, scores.score) >= 0.9


def test_suspected_test_patient_score_does_not_leak_own_label(spark, delivery):
    appointments = [
        make_appointment(sch_id=n, pat_id1=n, status="F" if n % 3 else "")
        for n in range(1, 20)
    ]

    def score_patient(name):
        patients = [
            make_patient(pat_id1=n, last_name=name if n == 9 else "OAK")
            for n in range(1, 20)
        ]
        source_dir = delivery(patient=patients, vw_schedule=appointments)
        return (
            learning.suspected_test_patients(spark, source_dir)
            .where("pat_id1 = 9")
            .first()
        )

    real_patient = score_patient("OAK")
    test_patient = score_patient("PHANTOM")
    assert (real_patient.known_test, test_patient.known_test) == (False, True)
    assert real_patient.score == pytest.approx(test_patient.score)


def test_diagnosis_suggestions_are_accurate_and_calibrated(spark, sample_dir):
    suggestions = table(learning.diagnosis_suggestions(spark, sample_dir))
    assert suggestions.chg_id.is_unique and suggestions.suggested_tpg_id.notna().all()
    coded = suggestions.dropna()
    accuracy = (coded.suggested_tpg_id == coded.coded_tpg_id).mean()
    assert accuracy >= 0.75
    assert coded.confidence.mean() == pytest.approx(accuracy, abs=0.05)


def test_diagnosis_suggestions_do_not_leak_same_day_or_future_coding(spark, delivery):
    tables = generate_messy_tables(seed=0)
    recoded_rows = modify_rows_from_cutoff(
        tables["charge"], "create_dttm", lambda _: {"tpg_id1": 8, "tpg_id2": 8}
    )
    ids_to_compare = ids_through_cutoff_date(recoded_rows, "chg_id", "create_dttm")

    def get_suggestions(**overrides):
        suggestions_df = learning.diagnosis_suggestions(
            spark, delivery(**tables | overrides)
        )
        return [
            row
            for row in collect_rows(suggestions_df.drop("coded_tpg_id"))
            if row[0] in ids_to_compare
        ]

    baseline = get_suggestions()
    assert baseline and get_suggestions(charge=recoded_rows) == baseline
    assert all(
        tpg_id in range(9) and 0 <= confidence <= 1
        for _, tpg_id, confidence in baseline
    )


def test_diagnosis_suggestions_are_null_without_coding_history(spark, delivery):
    source_dir = delivery(
        charge=[charge(), charge(chg_id=56, create_dttm=at("2022-01-01"))]
    )
    suggestions_df = learning.diagnosis_suggestions(spark, source_dir)
    assert collect_rows(suggestions_df) == [(55, 1, None, 0.0), (56, 1, None, 0.0)]


def test_segments_have_low_within_cluster_variance_and_centroids_are_stored(
    spark, sample_dir, options
):
    patients = table(learning.patient_segments(spark, sample_dir, options))
    points = np.log1p(patients[list(USAGE_FEATURES)].to_numpy(float))
    centroids = collect_rows(Store(spark, options.store_dir).read(SEGMENT_CENTRES))
    assert [row[:2] for row in centroids] == sorted(
        patients.segment.value_counts().items()
    )
    sq_distances = (
        (points[:, None] - np.array([row[2] for row in centroids])) ** 2
    ).sum(axis=2)
    assigned_sq_distances = sq_distances[np.arange(len(points)), patients.segment]
    assert (
        assigned_sq_distances.sum() <= 0.3 * ((points - points.mean(axis=0)) ** 2).sum()
    )
    assert (assigned_sq_distances == sq_distances.min(axis=1)).mean() >= 0.98


def test_segment_usage_features_match_reference_sql(spark, messy_dir):
    features_df = learning.patient_segments(spark, messy_dir).drop("segment")
    assert_same_result(
        features_df, database(messy_dir).sql(load_statement("care_usage"))
    )


def test_single_patient_yields_single_segment(spark, delivery):
    assert collect_rows(learning.patient_segments(spark, delivery())) == [
        (7, 1, 0, 1, 0, 0)
    ]


def test_forecast_outperforms_prior_year_mean(spark, large_sample_dir):
    daily = table(learning.visit_volume_forecast(spark, large_sample_dir))
    prior_year = table(
        learning.visit_volume_forecast(spark, large_sample_dir, year=2022)
    )
    baseline = daily.location_id.map(prior_year.groupby("location_id").actual.mean())
    assert (daily.groupby("location_id").size() == 365).all() and (
        daily.forecast >= 0
    ).all()
    assert ((daily.forecast - daily.actual) ** 2).sum() <= 0.8 * (
        (baseline - daily.actual) ** 2
    ).sum()


def test_forecast_does_not_leak_target_year_data(spark, delivery):
    history = [make_appointment(app_dttm=at("2022-12-31 09:00"))] * 2
    holdout = [
        make_appointment(sch_id=n, location_id=n, app_dttm=at("2023-01-01"))
        for n in (3, 4)
    ]
    baseline_df, with_holdout_df = (
        learning.visit_volume_forecast(spark, delivery(vw_schedule=rows))
        for rows in (history, history + holdout)
    )
    assert collect_rows(baseline_df.drop("actual")) == collect_rows(
        with_holdout_df.drop("actual")
    )
    assert collect_values(with_holdout_df.where("actual = 1"), "forecast_date") == [
        date(2023, 1, 1)
    ]
