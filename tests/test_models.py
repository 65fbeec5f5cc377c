"""Tests for the machine learning jobs, evaluated on holdout data."""

from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.brute_force import compute_roc_auc
from tests.support import assert_rows_equal, create_df, collect_rows, get_sample_archive
from wardlake.clinical.risk import with_risk
from wardlake.models import deterioration, forecast, segments
from wardlake.plans import inputs
from wardlake.plans.learning import TEST_START_DATE
from wardlake.sources.feeds import read_archived_feed
from wardlake.sources.scratch import pin
from wardlake.streaming.replay import assign_deliveries_unordered, replay
from wardlake.streaming.scoring import score_with_model


@pytest.fixture(scope="module")
def archive():
    return get_sample_archive("sf0.01")


@pytest.fixture(scope="module")
def profiles(spark, archive):
    return pin(inputs.load_profiles(spark, archive))


@pytest.fixture(scope="module")
def cohorts(spark, archive, profiles):
    return pin(
        deterioration.assign_cohorts(
            profiles,
            read_archived_feed(spark, archive, "patient_outcomes"),
            TEST_START_DATE,
        )
    )


@pytest.fixture(scope="module")
def model(cohorts):
    return deterioration.train(cohorts, TEST_START_DATE)


def test_model_outperforms_baselines_and_reports_correct_metrics(cohorts, model):
    scored_df = deterioration.with_probability(cohorts, model)
    patients_pdf = with_risk(scored_df).toArrow().to_pandas()
    test_pdf = patients_pdf[patients_pdf.cohort == "test"]
    base_rate = patients_pdf[patients_pdf.cohort == "train"].label.mean()
    model_auc = compute_roc_auc(test_pdf.probability, test_pdf.label)
    rules_auc = compute_roc_auc(test_pdf.risk_score, test_pdf.label)
    model_brier, base_rate_brier = (
        ((prediction - test_pdf.label) ** 2).mean()
        for prediction in (test_pdf.probability, base_rate)
    )
    assert model_auc > rules_auc and model_brier < base_rate_brier

    metrics = {
        name: values
        for name, *values in collect_rows(deterioration.evaluate_test_cohort(scored_df))
    }
    assert metrics["model"] == pytest.approx(
        [len(test_pdf), model_auc, model_brier], abs=1e-4
    )
    assert metrics["rules"] == pytest.approx([len(test_pdf), rules_auc, None])
    assert metrics["base_rate"] == pytest.approx([len(test_pdf), 0.5, base_rate_brier])


def test_holdout_labels_do_not_leak_into_training(cohorts, model):
    flipped_df = cohorts.withColumn(
        "label", F.expr("if(cohort = 'test', 1 - label, label)")
    )
    coefficients = (
        deterioration.train(flipped_df, TEST_START_DATE).stages[-1].coefficients
    )
    assert coefficients.toArray() == pytest.approx(
        model.stages[-1].coefficients.toArray()
    )


def test_stream_scoring_with_saved_model_matches_batch(
    spark, lake, archive, profiles, model
):
    with pytest.raises(FileNotFoundError):
        deterioration.load_latest_model(lake)
    deterioration.save(model, lake)
    messages_df = read_archived_feed(spark, archive, "hl7_messages")
    replay(
        messages_df,
        assign_deliveries_unordered(messages_df, 2),
        score_with_model,
        profiles,
        lake,
    )
    batch_scored_df = messages_df.join(
        deterioration.with_probability(profiles, model), "patient_id", "left"
    )
    columns = ("message_id", "patient_id", "probability")
    assert_rows_equal(
        lake.model_scored_messages.read().select(*columns),
        collect_rows(batch_scored_df.select(*columns)),
    )


def test_segments_have_lower_inertia_than_encounter_quintiles(profiles):
    segments_df = segments.assign_segments(profiles)
    patients_pdf = (
        profiles.join(segments_df, "patient_id")
        .orderBy("total_encounters", "patient_id")
        .toArrow()
        .to_pandas()
    )
    log_features = np.log1p(
        patients_pdf[list(segments.UTILIZATION_COLUMNS)].clip(lower=0).to_numpy()
    )
    features = (log_features - log_features.mean(axis=0)) / log_features.std(axis=0)
    segment_labels = patients_pdf.segment.to_numpy()

    def compute_centroids(labels):
        return np.array([features[labels == label].mean(axis=0) for label in range(5)])

    quintiles = np.arange(len(features)) * 5 // len(features)
    nearest_labels = np.linalg.norm(
        features[:, None] - compute_centroids(segment_labels), axis=2
    ).argmin(axis=1)
    assert np.mean(nearest_labels == segment_labels) >= 0.95
    assert np.sum(
        (features - compute_centroids(segment_labels)[segment_labels]) ** 2
    ) < np.sum((features - compute_centroids(quintiles)[quintiles]) ** 2)
    centroid_rows = np.array(
        sorted(collect_rows(segments.segment_centres(segments_df)))
    )
    assert centroid_rows[:, 1:] == pytest.approx(
        np.column_stack(
            [np.bincount(segment_labels), compute_centroids(segment_labels)]
        )
    )


@pytest.mark.parametrize("kinds", [1, 3, 5])
def test_up_to_five_distinct_profiles_get_separate_segments_despite_imbalance(
    spark, kinds
):
    feature_value = F.least(F.col("id"), F.lit(kinds - 1))
    patients_df = spark.range(500).withColumns(
        {
            "patient_id": F.col("id"),
            **dict.fromkeys(segments.UTILIZATION_COLUMNS, feature_value),
        }
    )
    segment_sizes_df = (
        segments.assign_segments(patients_df).groupBy("segment").count().select("count")
    )
    assert_rows_equal(segment_sizes_df, [*[(1,)] * (kinds - 1), (501 - kinds,)])


def test_forecast_outperforms_seasonal_naive_baseline(spark, archive):
    encounters_df = pin(inputs.encounters(spark, archive))
    daily_counts = {
        (facility, day): count
        for facility, day, count in collect_rows(
            forecast.count_daily_encounters(encounters_df)
        )
    }
    backtest_rows = collect_rows(forecast.backtest(encounters_df))
    forecast_start = min(day for _, day, _, _ in backtest_rows)

    def predict_seasonal_naive(facility, day):
        return daily_counts.get(
            (
                facility,
                forecast_start + timedelta(days=(day - forecast_start).days % 7 - 7),
            ),
            0,
        )

    naive_error = sum(
        abs(actual - predict_seasonal_naive(facility, day))
        for facility, day, actual, _ in backtest_rows
    )
    assert (
        sum(abs(actual - predicted) for _, _, actual, predicted in backtest_rows)
        < naive_error
    )


def test_forecast_captures_weekly_seasonality_and_closures_without_leakage(spark):
    forecast_start = date(2025, 5, 5)
    days = [forecast_start + timedelta(days=offset) for offset in range(-70, 14)]
    training_days = days[:70]
    forecast_days = days[70:]
    daily_counts = [
        *[("weekdays", day, 100) for day in training_days if day.weekday() < 5],
        *[("closed", day, 100) for day in training_days[:-7] if day.weekday() < 5],
        *[
            (facility, day, 9999)
            for facility in ("weekdays", "new")
            for day in forecast_days
        ],
    ]
    expected_seasonal = [
        ("weekdays", day, 100.0 * (day.weekday() < 5)) for day in forecast_days
    ]
    assert_rows_equal(
        forecast.forecast_daily_encounters(
            create_df(
                spark, "facility string, event_date date, actual bigint", daily_counts
            ),
            forecast_start,
        ),
        expected_seasonal + [("closed", day, 0.0) for day in forecast_days],
    )
