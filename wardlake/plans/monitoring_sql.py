"""DuckDB SQL for the results of the plans in ``monitoring``."""

from wardlake.plans.changes_sql import MERGED_ENCOUNTERS_SQL
from wardlake.plans.inputs_sql import (
    BROKER_PAYLOADS_SQL,
    CLEAN_ENCOUNTERS_SQL,
    ENCOUNTER_COLUMNS_SQL,
    FILE_LINES_SQL,
    SCORED_PROFILES_SQL,
    TIMESTAMPED_MESSAGES_SQL,
    normalize_code_sql,
    to_utc_sql,
    parse_timestamp_sql,
)
from wardlake.sources.feeds import CSV_FEEDS, MESSAGE_FIELDS

_RECORD_FEEDS = ("encounters", "claims", "billing", "labs")
_PATIENT_FEEDS = (*_RECORD_FEEDS, "hl7_messages")

HEALTH_CHECKS_SQL = f"""
WITH merged AS ({MERGED_ENCOUNTERS_SQL}), rates AS (
    SELECT unnest([3, 4, 5]) AS check_no, unnest(['patient_id', 'event_time', 'provider_id']) AS name,
           (count(*) - unnest([count(patient_id), count(event_time), count(provider_id)])) / greatest(count(*), 1)
               AS rate
    FROM merged
), checks(check_no, check_name, status, measure, detail) AS (
    SELECT 1, 'freshness', 'OK', NULL, coalesce(CAST(max(event_date) AS VARCHAR), 'None') FROM merged
    UNION ALL SELECT 2, 'schema_drift', 'OK', NULL, 'missing=[] unexpected=[]'
    UNION ALL SELECT check_no, 'null_anomaly[' || name || ']', if(rate < 0.02, 'OK', 'ALERT'), round(rate, 4), NULL
              FROM rates
    UNION ALL SELECT 6, 'row_count', if(count(*) > 0, 'OK', 'ALERT'), count(*), NULL FROM merged
)
SELECT * FROM checks
UNION ALL SELECT 7, 'SLA/SLO', if(bool_and(status = 'OK'), 'MET', 'BREACHED'), NULL, NULL FROM checks
"""

FEED_LAG_SQL = f"""
SELECT facility, count(*) AS encounters, max(event_date) AS latest_event_date,
       max(latest_event_date) OVER () AS as_of_date, CAST(as_of_date - latest_event_date AS INT) AS lag_days,
       if(lag_days > 2, 'ALERT', 'OK') AS status
FROM ({CLEAN_ENCOUNTERS_SQL}) GROUP BY facility
"""

VOLUME_ANOMALIES_SQL = f"""
WITH daily AS (SELECT facility, event_date, count(*) AS n FROM ({CLEAN_ENCOUNTERS_SQL}) GROUP BY ALL),
days AS (SELECT DISTINCT facility, event_date + unnest([0, 7, 14, 21, 28]) AS event_date FROM daily)
SELECT d.facility, d.event_date, coalesce(max(n) FILTER (h.event_date = d.event_date), 0) AS encounters,
       coalesce(sum(n) FILTER (h.event_date < d.event_date), 0) / 4 AS baseline,
       CASE WHEN baseline < 5 OR count(*) FILTER (h.event_date < d.event_date) < 3 THEN 'UNKNOWN'
            WHEN encounters < baseline / 2 THEN 'LOW' WHEN encounters > baseline * 2 THEN 'HIGH' ELSE 'OK' END AS status
FROM days d
JOIN daily h ON h.facility IS NOT DISTINCT FROM d.facility AND d.event_date - h.event_date IN (0, 7, 14, 21, 28)
WHERE d.event_date <= (SELECT max(event_date) FROM daily)
GROUP BY d.facility, d.event_date
"""

EXACT_COLUMN_PROFILES_SQL = " UNION ALL ".join(f"""
    SELECT '{feed}' AS feed, '{column}' AS column_name, count(*) AS row_count,
           row_count - count(nullif({column}, '')) AS missing_count, missing_count / greatest(row_count, 1) AS null_rate,
           if(null_rate < 0.02, 'OK', 'ALERT') AS status, count(DISTINCT nullif({column}, '')) AS distinct_values
    FROM {feed}
    """ for feed, columns in CSV_FEEDS.items() for column in columns)

DUPLICATE_IDS_SQL = " UNION ALL ".join(f"""
    SELECT '{feed}' AS feed, {CSV_FEEDS[feed][0]} AS record_id, count(*) AS copies, count(DISTINCT t) AS versions,
           concat_ws(',', {", ".join(f"if(count(DISTINCT [{column}]) > 1, '{column}', NULL)" for column in CSV_FEEDS[feed])})
               AS differing_columns
    FROM {feed} t GROUP BY record_id HAVING copies > 1
    """ for feed in _RECORD_FEEDS)

ORPHAN_IDS_SQL = " UNION ALL ".join(
    f"""
    SELECT '{feed}' AS feed, '{key}' AS column_name, orphan_id, row_count,
           (SELECT min({key}) FROM {registry} WHERE {normalize_code_sql(key)} = {normalize_code_sql("orphan_id")}) AS likely_id
    FROM (SELECT {key} AS orphan_id, count(*) AS row_count FROM {feed} GROUP BY ALL)
    WHERE orphan_id <> '' AND orphan_id NOT IN (SELECT {key} FROM {registry})
    """
    for feed, key, registry in [
        *[(feed, "patient_id", "demographics") for feed in _PATIENT_FEEDS],
        ("encounters", "provider_id", "providers"),
    ]
)

FREQUENT_PATIENT_IDS_SQL = " UNION ALL ".join(f"""
    SELECT '{feed}' AS feed, patient_id, count(*) AS approx_rows, CAST(sum(count(*)) OVER () AS BIGINT) AS feed_rows
    FROM {feed} WHERE patient_id <> '' GROUP BY patient_id QUALIFY approx_rows * 100 >= feed_rows
    """ for feed in _PATIENT_FEEDS)

ROW_RECONCILIATION_SQL = f"""
SELECT r.facility, raw_rows, bad_time, missing_patient, valid - coalesce(k.kept, 0) AS duplicates,
       coalesce(k.kept, 0) AS kept
FROM (
    SELECT {normalize_code_sql("facility")} AS facility, count(*) AS raw_rows, count(*) FILTER (NOT timed) AS bad_time,
           count(*) FILTER (timed AND coalesce(patient_id, '') = '') AS missing_patient,
           count(*) FILTER (timed AND patient_id <> '') AS valid
    FROM (SELECT *, {parse_timestamp_sql("event_time")} IS NOT NULL AS timed FROM encounters) GROUP BY ALL
) r
LEFT JOIN (SELECT facility, count(*) AS kept FROM ({CLEAN_ENCOUNTERS_SQL}) GROUP BY ALL) k
    ON k.facility IS NOT DISTINCT FROM r.facility
"""

HEADER_DRIFT_SQL = f"""
SELECT file_name, {to_utc_sql("delivered_at")} AS delivered_at,
       list_sort([name FOR name IN {ENCOUNTER_COLUMNS_SQL} IF NOT list_contains(fields, name)]) AS missing,
       list_sort(list_distinct([name FOR name IN fields IF name <> '' AND NOT list_contains({ENCOUNTER_COLUMNS_SQL}, name)]))
           AS unexpected,
       if(len(missing) + len(unexpected) = 0, 'OK', 'ALERT') AS status
FROM ({FILE_LINES_SQL}) WHERE line_no = 1
"""

FIELD_DRIFT_SQL = f"""
WITH decoded AS (
    SELECT topic, CAST(broker_time AS DATE) AS arrival_date, json_keys(payload) AS names
    FROM ({BROKER_PAYLOADS_SQL}) WHERE outcome = 'ok'
), fields AS (
    SELECT DISTINCT topic, arrival_date, unnest(names || {list(MESSAGE_FIELDS)}) AS field_name FROM decoded
)
SELECT topic, arrival_date, field_name, count(*) AS records,
       count(*) FILTER (list_contains(names, field_name)) AS present,
       CASE WHEN field_name NOT IN {MESSAGE_FIELDS} THEN 'UNEXPECTED'
            WHEN (records - present) * 50 >= records THEN 'MISSING' ELSE 'OK' END AS status
FROM fields JOIN decoded USING (topic, arrival_date) GROUP BY topic, arrival_date, field_name
"""

OFFSET_GAPS_SQL = f"""
SELECT topic, partition_no, lag(record_offset) OVER log + 1 AS first_missing, record_offset - 1 AS last_missing,
       record_offset - first_missing AS missing_records, lag(arrived) OVER log AS time_before, arrived AS time_after
FROM (SELECT DISTINCT topic, partition_no, record_offset, {to_utc_sql("broker_time")} AS arrived FROM broker_records)
WINDOW log AS (PARTITION BY topic, partition_no ORDER BY record_offset)
QUALIFY missing_records > 0
"""

LATENCY_REPORT_SQL = f"""
SELECT facility, measured, unmeasured, ascending[(measured + 1) // 2] AS p50_seconds,
       ascending[(measured * 95 + 99) // 100] AS p95_seconds, ascending[measured] AS max_seconds,
       CASE WHEN p95_seconds < 45 THEN 'MET' WHEN p95_seconds >= 45 THEN 'BREACHED' END AS status
FROM (
    SELECT facility, count(latency) AS measured, count(*) - measured AS unmeasured,
           list(latency ORDER BY latency) AS ascending
    FROM ({TIMESTAMPED_MESSAGES_SQL}) GROUP BY facility
)
"""

_VALID_MINUTES_SQL = """
SELECT service, report_date, if(usable, uptime_minutes, 0) AS up, if(usable, window_minutes, 0) AS due
FROM (SELECT DISTINCT *, isfinite(uptime_minutes) AND isfinite(window_minutes) AS usable FROM service_uptime)
"""

MONTHLY_AVAILABILITY_SQL = f"""
SELECT service, CAST(date_trunc('month', report_date) AS DATE) AS month_start,
       sum(up) AS uptime_minutes, sum(due) AS window_minutes,
       round(if(window_minutes = 0, 0, uptime_minutes / window_minutes), 6) AS availability,
       CAST(0.9999 AS DOUBLE) AS slo,
       if(window_minutes <> 0 AND uptime_minutes / window_minutes >= slo, 'MET', 'BREACHED') AS status
FROM ({_VALID_MINUTES_SQL}) GROUP BY service, month_start
"""

ERROR_BUDGET_SQL = f"""
SELECT service, report_date, sum(sum(due)) OVER recent AS window_minutes,
       sum(sum(due - up)) OVER recent AS downtime_minutes,
       downtime_minutes / nullif(window_minutes / 10000, 0) AS budget_used
FROM ({_VALID_MINUTES_SQL}) GROUP BY service, report_date
WINDOW recent AS (PARTITION BY service ORDER BY report_date RANGE INTERVAL 29 DAY PRECEDING)
"""

SCORECARD_METRICS_SQL = f"""
WITH figures(indicator, value, target, met) AS (
    SELECT 'messages', count(*), NULL, NULL FROM hl7_messages
    UNION ALL SELECT 'p95_latency_seconds', list(latency ORDER BY latency)[(count(latency) * 95 + 99) // 100] AS p95,
                     45, p95 < 45 FROM ({TIMESTAMPED_MESSAGES_SQL})
    UNION ALL SELECT 'high_risk_patients', count(*) FILTER (risk_tier = 'HIGH'), NULL, NULL FROM ({SCORED_PROFILES_SQL})
    UNION ALL SELECT 'availability', coalesce(sum(up) / nullif(sum(due), 0), 0) AS ratio, 0.9999, ratio >= 0.9999
              FROM ({_VALID_MINUTES_SQL})
    UNION ALL SELECT 'checks_passed', count(*) FILTER (status = 'OK') / 6 AS ratio, 1, ratio = 1 FROM ({HEALTH_CHECKS_SQL})
)
SELECT indicator, value, CAST(target AS DOUBLE) AS target,
       CASE WHEN met THEN 'MET' WHEN NOT met THEN 'BREACHED' END AS status
FROM figures
"""
