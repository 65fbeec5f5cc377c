"""Plans that train machine learning models on the archived feeds."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from wardlake.models import deterioration, forecast, segments
from wardlake.plans import inputs
from wardlake.sources.feeds import read_archived_feed

# Patients whose charts were reviewed on or after this date are held out as the test set.
TEST_START_DATE = date(2025, 6, 22)


def deterioration_model(
    spark: SparkSession, archive: str, test_from: date = TEST_START_DATE
) -> DataFrame:
    """Train and save the deterioration model, score every patient and write the test set metrics."""
    lake = inputs.create_lakehouse(spark)
    profiles_df = lake.patient_360.replace(inputs.load_profiles(spark, archive)).read()
    cohorts_df = deterioration.assign_cohorts(
        profiles_df, read_archived_feed(spark, archive, "patient_outcomes"), test_from
    )
    deterioration.save(deterioration.train(cohorts_df, test_from), lake)
    scored_df = deterioration.with_probability(
        cohorts_df, deterioration.load_latest_model(lake)
    )
    lake.model_quality.replace(deterioration.evaluate_test_cohort(scored_df))
    return scored_df.select("patient_id", "cohort", "label", "probability")


def patient_segments(spark: SparkSession, archive: str) -> DataFrame:
    """Cluster patients into five segments by service utilization and write each segment's size and centroid."""
    assignments_df = segments.assign_segments(inputs.load_profiles(spark, archive))
    inputs.create_lakehouse(spark).segment_centres.replace(
        segments.segment_centres(assignments_df)
    )
    return assignments_df.select("patient_id", "segment")


def encounter_volume_forecast(spark: SparkSession, archive: str) -> DataFrame:
    """Backtest each facility's daily encounter forecast on the latest two weeks, using earlier weeks as history."""
    return forecast.backtest(inputs.encounters(spark, archive))
