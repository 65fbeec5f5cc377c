"""Invariant tests for plans with model-based or free-form output. These must hold even on sparse data."""

import math

import pytest

from tests.support import assert_rows_equal, collect_rows, run_sql
from wardlake.plans import governance, learning, streams
from wardlake.plans.inputs_sql import CLEAN_ENCOUNTERS_SQL


@pytest.mark.parametrize("plan", [learning.deterioration_model])
def test_every_patient_has_cohort_and_probability(archive, result):
    expected_sql = """
        SELECT patient_id,
               CASE WHEN reviewed_on < '2025-06-22' THEN 'train'
                    WHEN deteriorated >= 0 THEN 'test' ELSE 'unlabelled' END,
               deteriorated
        FROM demographics LEFT JOIN (FROM patient_outcomes WHERE deteriorated IN (0, 1)) USING (patient_id)
    """
    assert_rows_equal(
        result.drop(["probability"]), collect_rows(run_sql(expected_sql, archive))
    )
    assert all(
        0 <= probability <= 1 for probability in result["probability"].to_pylist()
    )


@pytest.mark.parametrize("plan", [streams.stream_model_scoring])
def test_messages_are_enriched_with_patient_probability(archive, result):
    expected_sql = """
        SELECT message_id, m.patient_id, received_at, d.patient_id IS NOT NULL
        FROM hl7_messages m LEFT JOIN demographics d ON d.patient_id = m.patient_id
    """
    assert_rows_equal(
        result.drop(["probability"]), collect_rows(run_sql(expected_sql, archive))
    )
    patient_scores = set(
        collect_rows(result.select(["patient_id", "known_patient", "probability"]))
    )
    assert len(patient_scores) == len(result["patient_id"].unique())
    assert all(
        is_known == (probability is not None)
        for _, is_known, probability in patient_scores
    )


@pytest.mark.parametrize("plan", [learning.patient_segments])
def test_every_patient_is_assigned_one_of_five_segments(archive, result):
    assert_rows_equal(
        result.select(["patient_id"]),
        collect_rows(run_sql("SELECT patient_id FROM demographics", archive)),
    )
    assert set(result["segment"].to_pylist()) == set(range(min(5, result.num_rows)))


@pytest.mark.parametrize("plan", [learning.encounter_volume_forecast])
def test_every_facility_has_forecast_for_each_holdout_day(archive, result):
    actuals_sql = f"""
        WITH visits AS (SELECT *, max(event_date) OVER () - 13 AS first_day FROM ({CLEAN_ENCOUNTERS_SQL})), days AS (
            SELECT DISTINCT facility, first_day + CAST(unnest(range(14)) AS INT) AS event_date
            FROM visits WHERE facility IS NOT NULL AND visits.event_date < first_day
        )
        SELECT facility, event_date, count(encounter_id)
        FROM days LEFT JOIN visits USING (facility, event_date) GROUP BY ALL
    """
    assert_rows_equal(
        result.drop(["forecast"]), collect_rows(run_sql(actuals_sql, archive))
    )
    assert all(0 <= forecast < math.inf for forecast in result["forecast"].to_pylist())


@pytest.mark.parametrize("plan", [governance.semantic_layer_export])
def test_catalog_row_counts_reconcile_for_objects_and_links(archive, result):
    expected_counts_sql = f"""
        SELECT (SELECT count(*) FROM demographics) AS patient, (SELECT count(*) FROM providers) AS provider,
               (SELECT count(DISTINCT claim_id) FROM claims) AS claim,
               (SELECT count(DISTINCT bill_id) FROM billing) AS bill,
               (SELECT count(DISTINCT lab_id) FROM labs) AS lab_result, count(*) AS encounter,
               count(*) FILTER (patient_id IN (SELECT patient_id FROM demographics)) AS encounter_patient,
               count(*) FILTER (provider_id IN (SELECT provider_id FROM providers)) AS encounter_provider
        FROM ({CLEAN_ENCOUNTERS_SQL})
    """
    catalog_counts = {
        name: row_count for _, name, _, row_count, _ in collect_rows(result)
    }
    assert (
        run_sql(expected_counts_sql, archive).to_pylist()[0].items()
        <= catalog_counts.items()
    )
    for kind, name, _, row_count, unlinked_count in collect_rows(result):
        assert (
            kind == "object"
            or row_count + unlinked_count == catalog_counts[name.rpartition("_")[0]]
        )
