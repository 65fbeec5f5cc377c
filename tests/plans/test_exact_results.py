"""Compare plans that have a SQL equivalent with DuckDB results, row by row."""

import pytest

from tests.support import assert_matches_sql
from wardlake.plans import (
    activity,
    activity_sql,
    changes,
    changes_sql,
    governance,
    governance_sql,
    ingestion,
    ingestion_sql,
    inputs_sql,
    monitoring,
    monitoring_sql,
    patients,
    patients_sql,
    streams,
    streams_sql,
)

EXPECTED_BY_PLAN = {
    ingestion.bronze_all_feeds: ingestion_sql.CONTROL_TOTALS_SQL,
    ingestion.bronze_delivered_files: ingestion_sql.DELIVERED_ROWS_SQL,
    ingestion.decode_broker_records: ingestion_sql.DECODED_RECORDS_SQL,
    ingestion.clean_encounters: inputs_sql.CLEAN_ENCOUNTERS_SQL,
    ingestion.encounter_quarantine: ingestion_sql.REJECTED_ENCOUNTERS_SQL,
    ingestion.silver_publish: ingestion_sql.SILVER_ROW_COUNTS_SQL,
    ingestion.silver_date_range: ingestion_sql.MARCH_ENCOUNTERS_SQL,
    ingestion.silver_incremental_load: ingestion_sql.ENCOUNTERS_WITH_DELIVERIES_SQL,
    ingestion.silver_typed_facts: ingestion_sql.TYPED_FACTS_SQL,
    ingestion.gated_publish: ingestion_sql.LOAD_VALIDATION_SQL,
    ingestion.full_refresh: ingestion_sql.REFRESH_METRICS_SQL,
    changes.cdc_merge: changes_sql.MERGED_ENCOUNTERS_SQL,
    changes.cdc_merge_counts: changes_sql.MERGE_COUNTS_SQL,
    changes.encounter_lineage: changes_sql.MERGED_WITH_LINEAGE_SQL,
    changes.cdc_ordered_replay: changes_sql.REPLAYED_ENCOUNTERS_SQL,
    changes.cdc_partition_merge: changes_sql.CHANGES_BY_DATE_SQL,
    changes.cdc_change_audit: changes_sql.CHANGE_OUTCOMES_SQL,
    changes.encounter_history: changes_sql.ENCOUNTER_VERSIONS_SQL,
    changes.encounters_as_of: changes_sql.VERSIONS_AT_MIDPOINT_SQL,
    changes.gold_daily_refresh: changes_sql.REFRESHED_DAILY_VOLUME_SQL,
    changes.patient_360_refresh: changes_sql.REFRESHED_PROFILES_SQL,
    changes.risk_score_changes: changes_sql.SCORE_CHANGES_SQL,
    activity.gold_encounter_daily: activity_sql.DAILY_VOLUME_SQL,
    activity.encounter_volume_rollup: activity_sql.MONTHLY_ROLLUP_SQL,
    activity.rolling_active_patients: activity_sql.ACTIVE_PATIENTS_SQL,
    activity.facility_risk_summary: activity_sql.TIERS_BY_FACILITY_SQL,
    activity.provider_360: activity_sql.PROVIDER_PROFILES_SQL,
    patients.patient_360: inputs_sql.PATIENT_PROFILES_SQL,
    patients.top_patients: patients_sql.TOP_PATIENTS_BY_ENCOUNTERS_SQL,
    patients.patient_risk: inputs_sql.SCORED_PROFILES_SQL,
    patients.risk_score_breakdown: patients_sql.POINTS_BY_FEATURE,
    patients.patient_risk_recent: patients_sql.RECENT_RISK,
    patients.risk_alerts: patients_sql.CARE_TEAM_ALERTS,
    patients.risk_rule_evaluation: patients_sql.THRESHOLD_METRICS,
    patients.patient_financials: patients_sql.PATIENT_BALANCES,
    patients.lab_outliers: patients_sql.LAB_OUTLIERS,
    patients.readmissions: patients_sql.INPATIENT_READMISSIONS,
    patients.patient_timeline: patients_sql.PATIENT_TIMELINE,
    patients.message_encounter_match: patients_sql.ENRICHED_MESSAGES,
    patients.patient_match_candidates: patients_sql.POSSIBLE_DUPLICATES,
    patients.patient_identity_clusters: patients_sql.PEOPLE,
    patients.person_360: patients_sql.PERSON_PROFILES,
    governance.phi_role_views: governance_sql.ROLE_VIEWS_SQL,
    governance.analyst_patient_360: governance_sql.ANALYST_PROFILES_SQL,
    governance.masked_group_sizes: governance_sql.K_ANONYMITY_GROUP_SIZES_SQL,
    governance.phi_leak_scan: governance_sql.LEAKED_IDENTIFIERS_SQL,
    monitoring.facility_freshness: monitoring_sql.FEED_LAG_SQL,
    monitoring.daily_volume_anomalies: monitoring_sql.VOLUME_ANOMALIES_SQL,
    monitoring.duplicate_keys: monitoring_sql.DUPLICATE_IDS_SQL,
    monitoring.orphan_references: monitoring_sql.ORPHAN_IDS_SQL,
    monitoring.hot_patient_ids: monitoring_sql.FREQUENT_PATIENT_IDS_SQL,
    monitoring.layer_reconciliation: monitoring_sql.ROW_RECONCILIATION_SQL,
    monitoring.file_schema_drift: monitoring_sql.HEADER_DRIFT_SQL,
    monitoring.message_schema_drift: monitoring_sql.FIELD_DRIFT_SQL,
    monitoring.broker_offset_gaps: monitoring_sql.OFFSET_GAPS_SQL,
    monitoring.ingest_latency: monitoring_sql.LATENCY_REPORT_SQL,
    monitoring.availability_report: monitoring_sql.MONTHLY_AVAILABILITY_SQL,
    monitoring.availability_error_budget: monitoring_sql.ERROR_BUDGET_SQL,
    monitoring.operations_scorecard: monitoring_sql.SCORECARD_METRICS_SQL,
    streams.stream_batch_counts: streams_sql.BATCH_COUNTS,
    streams.stream_message_health: streams_sql.DELIVERY_NULL_CHECKS,
    streams.stream_broker_landing: streams_sql.BROKER_TOTALS,
    streams.stream_message_dedup: inputs_sql.FIRST_DELIVERIES_SQL,
    streams.stream_message_volume: streams_sql.MESSAGE_VOLUME,
    streams.stream_feed_silence: streams_sql.LINK_GAPS,
    streams.stream_patient_sessions: streams_sql.PATIENT_SESSIONS,
    streams.stream_patient_status: streams_sql.PATIENT_STATUS,
    streams.stream_order_results: streams_sql.ORDER_TURNAROUND,
    streams.stream_message_risk: streams_sql.RULE_SCORED_MESSAGES,
    streams.stream_risk_alerts: streams_sql.THROTTLED_ALERTS,
    streams.stream_cdc_merge: changes_sql.REPLAYED_ENCOUNTERS_SQL,
    streams.stream_encounter_daily: activity_sql.DAILY_VOLUME_SQL,
}


@pytest.mark.parametrize("plan", EXPECTED_BY_PLAN)
def test_result_matches_sql(plan, archive, result):
    assert_matches_sql(result, EXPECTED_BY_PLAN[plan], archive)


@pytest.mark.parametrize("plan", [ingestion.bronze_encounters])
def test_landed_encounters_are_unchanged_and_have_ingestion_metadata(archive, result):
    assert_matches_sql(
        result.drop(["_ingested_at", "_source_file"]),
        ingestion_sql.LANDED_ENCOUNTERS_SQL,
        archive,
    )
    assert (
        result["_ingested_at"].null_count == 0
        and len(result["_ingested_at"].unique()) <= 1
    )
    assert all(
        source_file.endswith(".csv")
        for source_file in result["_source_file"].to_pylist()
    )


@pytest.mark.parametrize("plan", [streams.stream_message_landing])
def test_landed_messages_are_unchanged_and_have_ingestion_timestamp(archive, result):
    assert_matches_sql(
        result.drop(["_ingested_at"]), streams_sql.LANDED_MESSAGES, archive
    )
    assert result["_ingested_at"].null_count == 0


@pytest.mark.parametrize("plan", [monitoring.health_report])
def test_health_report_has_seven_timestamped_checks(archive, result):
    assert_matches_sql(
        result.drop(["checked_at"]), monitoring_sql.HEALTH_CHECKS_SQL, archive
    )
    assert result.num_rows == 7 and result["checked_at"].null_count == 0
