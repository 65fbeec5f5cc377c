"""DuckDB SQL equivalents of the output tables produced by the plans in ``streams``."""

from wardlake.plans.inputs_sql import (
    BROKER_PAYLOADS_SQL,
    SCORED_PROFILES_SQL,
    TIMESTAMPED_MESSAGES_SQL,
)

_PATIENT_EVENTS = f"SELECT * FROM ({TIMESTAMPED_MESSAGES_SQL}) WHERE happened_at IS NOT NULL AND patient_id <> ''"

LANDED_MESSAGES = "SELECT message_id, event_time, patient_id, message_type, facility FROM hl7_messages"

BATCH_COUNTS = """
SELECT batch_no, message_type, count(*) AS messages,
       CAST(sum(messages) OVER (PARTITION BY batch_no) AS BIGINT) AS batch_total
FROM hl7_messages GROUP BY batch_no, message_type
"""

DELIVERY_NULL_CHECKS = """
WITH cells AS (
    SELECT batch_no, facility,
           unnest(['message_id', 'event_time', 'patient_id', 'message_type', 'facility']) AS column_name,
           unnest([message_id, event_time, patient_id, message_type, facility]) AS content
    FROM hl7_messages
), counted AS (
    SELECT batch_no, if(grouping(facility) = 1, 'delivery', 'facility') AS scope, facility, column_name,
           count(*) AS messages, count(*) - count(content) AS null_count
    FROM cells GROUP BY batch_no, column_name, ROLLUP (facility)
)
SELECT *, (20000 * null_count + messages) // (2 * messages) / 10000 AS null_rate,
       if(50 * null_count < messages, 'OK', 'ALERT') AS status,
       if(bool_and(status = 'OK') OVER (PARTITION BY batch_no, scope, facility), 'MET', 'BREACHED') AS verdict
FROM counted
"""

BROKER_TOTALS = f"""
SELECT topic, partition_no, count(*) FILTER (outcome = 'ok') AS landed,
       count(*) FILTER (outcome = 'empty') AS dead_empty, count(*) FILTER (outcome = 'malformed') AS dead_malformed,
       max(record_offset) AS last_offset
FROM ({BROKER_PAYLOADS_SQL}) GROUP BY ALL
"""

MESSAGE_VOLUME = f"""
SELECT time_bucket(INTERVAL 15 MINUTE, happened_at) AS period_start, facility, message_type,
       count(*) AS messages, count(*) FILTER (latency >= 60) AS late_messages
FROM ({TIMESTAMPED_MESSAGES_SQL}) WHERE happened_at IS NOT NULL GROUP BY ALL
"""

LATENCIES_BY_HOUR = f"""
SELECT facility, date_trunc('hour', received_at) AS hour_start, list(latency ORDER BY latency) AS ascending
FROM ({TIMESTAMPED_MESSAGES_SQL}) WHERE latency IS NOT NULL GROUP BY ALL
"""

LINK_GAPS = f"""
WITH arrivals AS (SELECT DISTINCT facility, received_at FROM ({TIMESTAMPED_MESSAGES_SQL}))
SELECT facility, received_at AS silent_from,
       lead(received_at) OVER (PARTITION BY facility ORDER BY received_at) AS resumed_at,
       (epoch_us(coalesce(resumed_at, max(received_at) OVER ())) - epoch_us(received_at)) / 1e6 AS silent_seconds
FROM arrivals QUALIFY facility IS NOT NULL AND silent_seconds > 900
"""

PATIENT_SESSIONS = f"""
WITH marked AS (
    SELECT *, happened_at > lag(happened_at) OVER (PARTITION BY patient_id ORDER BY happened_at) + INTERVAL 2 HOUR
               AS opens
    FROM ({_PATIENT_EVENTS})
)
SELECT patient_id, min(happened_at) AS session_start, max(happened_at) AS session_end, count(*) AS messages,
       count(*) FILTER (message_type = 'ORM') AS orders, count(*) FILTER (message_type = 'ORU') AS results
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY patient_id ORDER BY happened_at) AS session_no FROM marked)
GROUP BY patient_id, session_no
"""

PATIENT_STATUS = f"""
SELECT patient_id, count(*) OVER (PARTITION BY patient_id) AS messages, happened_at AS last_event_time,
       message_id AS last_message_id, message_type AS last_message_type, facility AS last_facility
FROM ({_PATIENT_EVENTS})
QUALIFY row_number() OVER (PARTITION BY patient_id ORDER BY happened_at DESC, message_id, message_type, facility) = 1
"""

ORDER_TURNAROUND = f"""
WITH patient_events AS ({_PATIENT_EVENTS})
SELECT o.patient_id, o.facility, o.happened_at AS order_time, min(r.happened_at) AS result_time,
       (epoch_us(result_time) - epoch_us(order_time)) / 1e6 AS turnaround_seconds
FROM patient_events o
LEFT JOIN (SELECT * FROM patient_events WHERE message_type = 'ORU') r
    ON r.patient_id = o.patient_id AND r.facility = o.facility
    AND r.happened_at BETWEEN o.happened_at AND o.happened_at + INTERVAL 4 HOUR
WHERE o.message_type = 'ORM' GROUP BY o.patient_id, o.facility, o.happened_at
"""

RULE_SCORED_MESSAGES = f"""
SELECT m.*, risk_score, risk_tier, alert FROM ({LANDED_MESSAGES}) m LEFT JOIN ({SCORED_PROFILES_SQL}) USING (patient_id)
"""

THROTTLED_ALERTS = f"""
WITH RECURSIVE arrivals AS MATERIALIZED (
    SELECT patient_id, risk_score, received_at
    FROM ({TIMESTAMPED_MESSAGES_SQL}) JOIN ({SCORED_PROFILES_SQL}) USING (patient_id) WHERE risk_tier = 'HIGH'
), alerts(patient_id, alert_time) AS (
    SELECT patient_id, min(received_at) FROM arrivals GROUP BY patient_id
    UNION ALL
    SELECT patient_id, min(received_at) FROM alerts JOIN arrivals USING (patient_id)
    WHERE received_at >= alert_time + INTERVAL 6 HOUR GROUP BY patient_id
)
SELECT patient_id, alert_time, risk_score, count(*) AS messages
FROM alerts JOIN arrivals USING (patient_id)
WHERE received_at >= alert_time AND received_at < alert_time + INTERVAL 6 HOUR GROUP BY ALL
"""
