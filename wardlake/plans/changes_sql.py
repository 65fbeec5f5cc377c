"""DuckDB reference queries for the plans in ``changes``."""

from wardlake.plans.inputs_sql import (
    CLEAN_ENCOUNTERS_SQL,
    SCORED_PROFILES_SQL,
    build_daily_volume_sql,
    build_patient_profiles_sql,
    build_scored_profiles_sql,
    parse_timestamp_sql,
)

_CHANGES_SQL = f"""
SELECT *, CAST(event_time AS DATE) AS event_date
FROM (SELECT DISTINCT * REPLACE ({parse_timestamp_sql("event_time")} AS event_time) FROM encounters_cdc)
"""

_STATUS_CHANGED_COUNT_SQL = (
    "count(*) FILTER (status IN ('AMENDED', 'CANCELLED')) AS status_changed"
)

MERGED_WITH_LINEAGE_SQL = f"""
WITH changes AS ({_CHANGES_SQL}),
updates AS (
    SELECT encounter_id, arg_max(status, change_seq) AS status
    FROM changes WHERE op = 'U' AND status IS NOT NULL GROUP BY encounter_id
)
SELECT base.* REPLACE (coalesce(updates.status, base.status) AS status),
       if(updates.status IS NULL, 'encounters', 'encounters_cdc') AS _lineage_source
FROM ({CLEAN_ENCOUNTERS_SQL}) base LEFT JOIN updates USING (encounter_id)
WHERE encounter_id NOT IN (SELECT encounter_id FROM changes WHERE op IN ('I', 'D'))
UNION ALL BY NAME
SELECT * EXCLUDE (change_seq, op), 'encounters_cdc' AS _lineage_source
FROM changes WHERE op = 'I'
QUALIFY change_seq = max(change_seq) OVER (PARTITION BY encounter_id)
"""

MERGED_ENCOUNTERS_SQL = (
    f"SELECT * EXCLUDE (_lineage_source) FROM ({MERGED_WITH_LINEAGE_SQL})"
)

MERGE_COUNTS_SQL = f"""
SELECT (SELECT count(*) FROM ({CLEAN_ENCOUNTERS_SQL})) AS rows_before, count(*) AS rows_after, {_STATUS_CHANGED_COUNT_SQL}
FROM ({MERGED_ENCOUNTERS_SQL})
"""

# The change log, seeded with the cleaned rows as initial inserts, with the encounter's state before each entry.
_REPLAY_STEPS_SQL = f"""
WITH log AS (
    SELECT * FROM ({_CHANGES_SQL}) UNION ALL BY NAME SELECT 'I' AS op, * FROM ({CLEAN_ENCOUNTERS_SQL})
), met AS (
    SELECT *,
           coalesce(last_value(if(op IN ('I', 'D'), op, NULL) IGNORE NULLS) OVER earlier = 'I', false) AS existed,
           last_value(if(op = 'I' OR (op = 'U' AND status IS NOT NULL), [status], NULL) IGNORE NULLS) OVER earlier
               AS last_status,
           count(*) FILTER (op = 'I') OVER (PARTITION BY encounter_id ORDER BY change_seq NULLS FIRST) AS life
    FROM log
    WINDOW earlier AS (
        PARTITION BY encounter_id ORDER BY change_seq NULLS FIRST ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
)
SELECT *, if(existed, last_status[1], NULL) AS status_before,
       CASE WHEN op IS NULL OR op NOT IN ('I', 'U', 'D') THEN 'bad_op'
            WHEN op = 'I' THEN if(existed, 'replaced', 'inserted')
            WHEN NOT existed THEN 'no_target'
            WHEN op = 'D' THEN 'deleted'
            WHEN status IS NULL OR status = status_before THEN 'unchanged'
            ELSE 'updated' END AS outcome
FROM met
"""

CHANGE_OUTCOMES_SQL = f"""
SELECT change_seq, op, encounter_id, outcome, status_before FROM ({_REPLAY_STEPS_SQL}) WHERE change_seq IS NOT NULL
"""

ENCOUNTER_VERSIONS_SQL = f"""
WITH effective AS (
    SELECT *, lead(change_seq) OVER (PARTITION BY encounter_id ORDER BY change_seq NULLS FIRST) AS valid_to_seq
    FROM ({_REPLAY_STEPS_SQL}) WHERE outcome IN ('inserted', 'replaced', 'updated', 'deleted')
)
SELECT v.encounter_id, i.patient_id, i.event_time, i.facility, i.encounter_type, i.provider_id, v.status, i.event_date,
       CAST(row_number() OVER (PARTITION BY v.encounter_id ORDER BY v.change_seq NULLS FIRST) AS INT) AS version_no,
       v.change_seq AS valid_from_seq, v.valid_to_seq, v.valid_to_seq IS NULL AS is_current
FROM effective v JOIN effective i ON i.encounter_id = v.encounter_id AND i.life = v.life AND i.op = 'I'
WHERE v.op <> 'D'
"""

REPLAYED_ENCOUNTERS_SQL = f"""
SELECT * EXCLUDE (version_no, valid_from_seq, valid_to_seq, is_current) FROM ({ENCOUNTER_VERSIONS_SQL}) WHERE is_current
"""

CHANGES_BY_DATE_SQL = f"""
SELECT event_date,
       bool_or(encounter_id IN (SELECT encounter_id FROM encounters_cdc WHERE op IN ('I', 'U', 'D'))) AS touched,
       count(*) FILTER (NOT afterwards) AS rows_before, count(*) FILTER (afterwards) AS rows_after, {_STATUS_CHANGED_COUNT_SQL}
FROM (
    SELECT encounter_id, event_date, NULL AS status, false AS afterwards FROM ({CLEAN_ENCOUNTERS_SQL})
    UNION ALL
    SELECT encounter_id, event_date, status, true FROM ({REPLAYED_ENCOUNTERS_SQL})
)
GROUP BY event_date
"""

REFRESHED_DAILY_VOLUME_SQL = build_daily_volume_sql(REPLAYED_ENCOUNTERS_SQL)

REFRESHED_PROFILES_SQL = build_patient_profiles_sql(REPLAYED_ENCOUNTERS_SQL)

SCORE_CHANGES_SQL = f"""
SELECT patient_id, o.risk_score AS old_score, n.risk_score AS new_score,
       o.risk_tier AS old_tier, n.risk_tier AS new_tier,
       CASE WHEN new_tier = 'HIGH' AND old_tier <> 'HIGH' THEN 'raise'
            WHEN old_tier = 'HIGH' AND new_tier <> 'HIGH' THEN 'clear' ELSE 'none' END AS alert_action
FROM ({SCORED_PROFILES_SQL}) o JOIN ({build_scored_profiles_sql(REFRESHED_PROFILES_SQL)}) n USING (patient_id)
WHERE o.risk_score <> n.risk_score
"""

VERSIONS_AT_MIDPOINT_SQL = f"""
WITH log AS (SELECT min(change_seq) + (max(change_seq) - min(change_seq)) // 2 AS midpoint FROM encounters_cdc)
SELECT * EXCLUDE (valid_from_seq, valid_to_seq, is_current) FROM ({ENCOUNTER_VERSIONS_SQL})
WHERE (valid_from_seq <= (FROM log)) IS NOT FALSE AND (valid_to_seq > (FROM log)) IS NOT FALSE
"""
