"""DuckDB reference queries for the plans in ``activity``."""

from wardlake.plans.inputs_sql import (
    CLEAN_ENCOUNTERS_SQL,
    SCORED_PROFILES_SQL,
    build_daily_volume_sql,
)

DAILY_VOLUME_SQL = build_daily_volume_sql(CLEAN_ENCOUNTERS_SQL)

MONTHLY_ROLLUP_SQL = f"""
SELECT CASE grouping(month_start, facility, encounter_type)
           WHEN 0 THEN 'type' WHEN 1 THEN 'facility' WHEN 3 THEN 'month' ELSE 'all' END AS grain,
       month_start, facility, encounter_type, count(*) AS encounters, count(DISTINCT patient_id) AS unique_patients
FROM (SELECT *, CAST(date_trunc('month', event_date) AS DATE) AS month_start FROM ({CLEAN_ENCOUNTERS_SQL}))
GROUP BY ROLLUP (month_start, facility, encounter_type)
HAVING count(*) > 0
"""

ACTIVE_PATIENTS_SQL = f"""
WITH visits AS (
    SELECT DISTINCT facility, patient_id, event_date,
           min(event_date) OVER (PARTITION BY facility, patient_id) AS first_date
    FROM ({CLEAN_ENCOUNTERS_SQL})
)
SELECT d.facility, d.event_date,
       count(*) FILTER (v.event_date = d.event_date) AS day_patients,
       count(*) FILTER (v.first_date = d.event_date) AS new_patients,
       count(DISTINCT v.patient_id) AS active_patients
FROM (SELECT DISTINCT facility, event_date FROM visits) d
JOIN visits v ON v.facility IS NOT DISTINCT FROM d.facility AND v.event_date BETWEEN d.event_date - 29 AND d.event_date
GROUP BY ALL
"""

TIERS_BY_FACILITY_SQL = f"""
SELECT facility, risk_tier, count(*) AS patients,
       count(*) / sum(count(*)) OVER (PARTITION BY facility) AS patient_share, avg(risk_score) AS mean_score
FROM (SELECT DISTINCT facility, patient_id FROM ({CLEAN_ENCOUNTERS_SQL})) JOIN ({SCORED_PROFILES_SQL}) USING (patient_id)
GROUP BY facility, risk_tier
"""

PROVIDER_PROFILES_SQL = f"""
SELECT provider_id, provider_name, specialty, count(encounter_id) AS total_encounters,
       max(event_time) AS last_encounter, count(DISTINCT patient_id) AS patients_seen,
       count(DISTINCT facility) AS facilities_served,
       count(DISTINCT patient_id) FILTER (risk_tier = 'HIGH') AS high_risk_patients
FROM providers
LEFT JOIN ({CLEAN_ENCOUNTERS_SQL}) USING (provider_id)
LEFT JOIN (SELECT patient_id, risk_tier FROM ({SCORED_PROFILES_SQL})) USING (patient_id)
GROUP BY ALL
"""

HANDOFFS_SQL = f"""
SELECT source, target, count(*) AS weight
FROM (
    SELECT lag(provider_id) OVER (PARTITION BY patient_id ORDER BY event_time, encounter_id) AS source,
           provider_id AS target
    FROM ({CLEAN_ENCOUNTERS_SQL}) JOIN providers USING (provider_id)
)
WHERE source <> target GROUP BY ALL
"""

EXACT_PATIENTS_BY_PERIOD_SQL = " UNION ALL ".join(
    f"""
    SELECT '{grain}' AS grain, CAST({start} AS DATE) AS period_start, facility,
           count(*) AS encounters, count(DISTINCT patient_id) AS patients
    FROM ({CLEAN_ENCOUNTERS_SQL}) GROUP BY ALL
    """
    for grain, start in {
        "week": "date_trunc('week', event_date)",
        "month": "date_trunc('month', event_date)",
        "all": "NULL",
    }.items()
)
