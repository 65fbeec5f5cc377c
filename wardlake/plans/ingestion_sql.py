"""DuckDB reference queries for the plans in ``ingestion``."""

from wardlake.plans.activity_sql import DAILY_VOLUME_SQL
from wardlake.plans.changes_sql import MERGE_COUNTS_SQL, MERGED_ENCOUNTERS_SQL
from wardlake.plans.inputs_sql import (
    BROKER_PAYLOADS_SQL,
    CLEAN_ENCOUNTERS_SQL,
    ENCOUNTER_COLUMNS_SQL,
    FILE_LINES_SQL,
    build_clean_encounters_sql,
    normalize_code_sql,
    parse_number_sql,
    parse_timestamp_sql,
)
from wardlake.plans.monitoring_sql import HEADER_DRIFT_SQL, HEALTH_CHECKS_SQL
from wardlake.sources.feeds import CSV_FEEDS, ENCOUNTER_COLUMNS, MESSAGE_FIELDS

LANDED_ENCOUNTERS_SQL = "SELECT nullif(COLUMNS(*), '') FROM encounters"

CONTROL_TOTALS_SQL = " UNION ALL ".join(f"""
    SELECT '{feed}' AS feed, '{name}' AS column_name, count(*) AS row_count,
           count(*) - count(nullif({name}, '')) AS null_count,
           CAST(coalesce(sum(length({name})), 0) AS BIGINT) AS total_chars
    FROM {feed}
    """ for feed, columns in CSV_FEEDS.items() for name in columns)

DELIVERED_ROWS_SQL = f"""
WITH lines AS ({FILE_LINES_SQL})
SELECT {", ".join(f"nullif(l.fields[list_position(h.fields, '{name}')], '') AS {name}" for name in ENCOUNTER_COLUMNS)},
       nullif(array_to_string([
           h.fields[i] || '=' || l.fields[i] FOR i IN generate_series(1, len(h.fields))
           IF l.fields[i] <> '' AND NOT list_contains({ENCOUNTER_COLUMNS_SQL}, h.fields[i])
       ], ';'), '') AS extra_fields,
       len(l.fields) <> len(h.fields) AS ragged, file_name AS _source_file
FROM lines l JOIN lines h USING (file_name)
WHERE h.line_no = 1 AND l.line_no > 1 AND l.line <> ''
"""

DECODED_RECORDS_SQL = f"""
SELECT * EXCLUDE (payload), {", ".join(f"payload ->> '$.{name}' AS {name}" for name in MESSAGE_FIELDS)}
FROM ({BROKER_PAYLOADS_SQL})
"""

REJECTED_ENCOUNTERS_SQL = f"""
SELECT *, concat_ws(
    ',', if({parse_timestamp_sql("event_time")} IS NULL, 'bad_event_time', NULL), if(patient_id <> '', NULL, 'missing_patient')
) AS reasons
FROM encounters WHERE reasons <> ''
"""

SILVER_ROW_COUNTS_SQL = f"""
SELECT 'encounters' AS table_name, event_date, count(*) AS row_count FROM ({CLEAN_ENCOUNTERS_SQL}) GROUP BY event_date
{" ".join(f"UNION ALL SELECT '{feed}', NULL, count(*) FROM {feed}" for feed in CSV_FEEDS if feed != "encounters")}
"""

MARCH_ENCOUNTERS_SQL = f"SELECT * FROM ({CLEAN_ENCOUNTERS_SQL}) WHERE event_date BETWEEN '2025-03-01' AND '2025-03-31'"

ENCOUNTERS_WITH_DELIVERIES_SQL = build_clean_encounters_sql(f"""(
    SELECT * FROM encounters
    UNION ALL BY NAME
    SELECT * FROM ({DELIVERED_ROWS_SQL})
    WHERE encounter_id IS NOT NULL AND _source_file IN (SELECT file_name FROM ({HEADER_DRIFT_SQL}) WHERE missing = [])
)""")

TYPED_FACTS_SQL = f"""
SELECT feed, record_id, patient_id, {normalize_code_sql("category")} AS category, raw_value,
       {parse_number_sql("raw_value")} AS numeric_value,
       CASE WHEN numeric_value IS NOT NULL THEN 'ok'
            WHEN raw_value IS NULL OR trim(raw_value, ' ') = '' THEN 'missing' ELSE 'unreadable' END AS value_state
FROM (
    SELECT 'claims', claim_id, patient_id, claim_status, claim_amount FROM claims
    UNION SELECT 'billing', bill_id, patient_id, NULL, billed_amount FROM billing
    UNION SELECT 'labs', lab_id, patient_id, test_name, result_value FROM labs
) AS facts(feed, record_id, patient_id, category, raw_value)
"""

LOAD_VALIDATION_SQL = f"""
SELECT event_date, if(failed_columns = '', 'MET', 'BREACHED') AS status, failed_columns,
       if(failed_columns = '', n, 0) AS published_rows, if(failed_columns = '', 0, n) AS held_rows
FROM (
    SELECT event_date, count(*) AS n, concat_ws(
        ',',
        if((n - count(patient_id)) * 50 >= n, 'patient_id', NULL),
        if((n - count(event_time)) * 50 >= n, 'event_time', NULL),
        if((n - count(provider_id)) * 50 >= n, 'provider_id', NULL)
    ) AS failed_columns
    FROM ({MERGED_ENCOUNTERS_SQL}) GROUP BY event_date
)
"""

REFRESH_METRICS_SQL = f"""
WITH landed AS ({LANDED_ENCOUNTERS_SQL}), encounters AS (SELECT * FROM landed), merge_counts AS ({MERGE_COUNTS_SQL})
SELECT 'silver_before_merge' AS metric, rows_before AS metric_value FROM merge_counts
UNION ALL SELECT 'silver_after_merge', rows_after FROM merge_counts
UNION ALL SELECT 'status_changed', status_changed FROM merge_counts
UNION ALL SELECT 'gold_encounter_daily', count(*) FROM ({DAILY_VOLUME_SQL})
UNION ALL SELECT 'gold_patient_360', count(*) FROM demographics
UNION ALL SELECT 'profile_encounters', count(*) FROM ({MERGED_ENCOUNTERS_SQL}) JOIN demographics USING (patient_id)
UNION ALL SELECT 'health_alerts', count(*) FROM ({HEALTH_CHECKS_SQL}) WHERE status = 'ALERT'
{" ".join(f"UNION ALL SELECT 'bronze_{feed}', count(*) FROM {feed}" for feed in CSV_FEEDS)}
"""
