"""DuckDB SQL for the results of the plans in ``patients``."""

from wardlake.plans.inputs_sql import (
    CLEAN_ENCOUNTERS_SQL,
    FIRST_DELIVERIES_SQL,
    PATIENT_PROFILES_SQL,
    SCORED_PROFILES_SQL,
    TIMESTAMPED_MESSAGES_SQL,
    parse_amount_sql,
    round_to_cents_sql,
    normalize_code_sql,
    build_profile_measures_sql,
    parse_number_sql,
    build_patient_profiles_sql,
    build_scored_profiles_sql,
    parse_timestamp_sql,
)

TOP_PATIENTS_BY_ENCOUNTERS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY total_encounters DESC, patient_id) AS INT) AS place,
       patient_id, sex, total_encounters, facilities_visited, providers_seen, total_claims, total_claim_amount
FROM ({PATIENT_PROFILES_SQL}) QUALIFY place <= 5
"""

_RECENT_ENCOUNTERS_SQL = f"SELECT * FROM ({CLEAN_ENCOUNTERS_SQL}) QUALIFY event_date > max(event_date) OVER () - 30"

RECENT_RISK = f"""
SELECT patient_id, r.total_encounters AS recent_encounters, r.facilities_visited AS recent_facilities,
       r.risk_score AS recent_score, r.risk_tier AS recent_tier, l.risk_score AS lifetime_score
FROM ({build_scored_profiles_sql(build_patient_profiles_sql(_RECENT_ENCOUNTERS_SQL))}) r JOIN ({SCORED_PROFILES_SQL}) l USING (patient_id)
"""

CARE_TEAM_ALERTS = f"""
SELECT patient_id, risk_score, alert, last_encounter, facility, provider_id
FROM ({SCORED_PROFILES_SQL}) LEFT JOIN ({CLEAN_ENCOUNTERS_SQL}) USING (patient_id)
WHERE risk_tier = 'HIGH'
QUALIFY row_number() OVER (PARTITION BY patient_id ORDER BY event_time DESC, encounter_id DESC) = 1
"""

THRESHOLD_METRICS = f"""
WITH cases AS (
    SELECT risk_score, deteriorated FROM ({SCORED_PROFILES_SQL}) JOIN patient_outcomes USING (patient_id)
    WHERE deteriorated IN (0, 1)
)
SELECT cutoff,
       count(*) FILTER (deteriorated = 1) AS true_positives, count(*) FILTER (deteriorated = 0) AS false_positives,
       (SELECT count(*) FROM cases WHERE deteriorated = 1) - true_positives AS false_negatives,
       (SELECT count(*) FROM cases WHERE deteriorated = 0) - false_positives AS true_negatives,
       true_positives / count(*) AS alert_precision,
       true_positives / (SELECT nullif(count(*), 0) FROM cases WHERE deteriorated = 1) AS alert_recall
FROM (SELECT DISTINCT risk_score AS cutoff FROM cases) JOIN cases ON risk_score >= cutoff
GROUP BY cutoff
"""

PATIENT_BALANCES = f"""
WITH entries AS (
    SELECT patient_id, {parse_amount_sql("claim_amount")} AS amount,
           if({normalize_code_sql("claim_status")} IN ('PAID', 'PENDING', 'DENIED'), {normalize_code_sql("claim_status")}, 'OTHER') AS kind
    FROM (SELECT DISTINCT * FROM claims)
    UNION ALL
    SELECT patient_id, {parse_amount_sql("billed_amount")}, 'BILL' FROM (SELECT DISTINCT * FROM billing)
)
SELECT patient_id, count(*) FILTER (kind <> 'BILL') AS claims, count(*) FILTER (kind = 'BILL') AS bills,
       count(kind) - count(amount) AS unpriced,
       {round_to_cents_sql("sum(amount) FILTER (kind = 'PAID')")} AS paid_amount,
       {round_to_cents_sql("sum(amount) FILTER (kind = 'PENDING')")} AS pending_amount,
       {round_to_cents_sql("sum(amount) FILTER (kind = 'DENIED')")} AS denied_amount,
       {round_to_cents_sql("sum(amount) FILTER (kind = 'OTHER')")} AS other_amount,
       {round_to_cents_sql("sum(amount) FILTER (kind = 'BILL')")} AS billed_amount,
       {round_to_cents_sql("sum(CASE kind WHEN 'BILL' THEN amount WHEN 'PAID' THEN -amount END)")} AS open_amount
FROM demographics LEFT JOIN entries USING (patient_id) GROUP BY patient_id
"""

LAB_OUTLIERS = f"""
WITH results AS (
    SELECT lab_id, patient_id, {normalize_code_sql("test_name")} AS test_name, {parse_number_sql("result_value")} AS result_value
    FROM (SELECT DISTINCT * FROM labs)
), limits AS (
    SELECT test_name, list(result_value ORDER BY result_value) AS ascending,
           ascending[(count(*) * 25 + 999) // 1000] AS low_limit,
           ascending[(count(*) * 975 + 999) // 1000] AS high_limit
    FROM results WHERE result_value IS NOT NULL GROUP BY test_name
)
SELECT results.*, low_limit, high_limit, if(result_value < low_limit, 'LOW', 'HIGH') AS direction
FROM results JOIN limits USING (test_name) WHERE result_value NOT BETWEEN low_limit AND high_limit
"""

RESULTS_BY_TEST_AND_SEX = f"""
SELECT {normalize_code_sql("test_name")} AS test_name, {normalize_code_sql("sex")} AS sex, list(result ORDER BY result) AS ascending
FROM (SELECT *, {parse_number_sql("result_value")} AS result FROM labs) JOIN demographics USING (patient_id)
WHERE test_name IS NOT NULL AND result IS NOT NULL GROUP BY ALL
"""

INPATIENT_READMISSIONS = f"""
SELECT encounter_id, patient_id, facility, event_date,
       lead(encounter_id) OVER stays AS next_encounter_id, lead(facility) OVER stays AS next_facility,
       CAST(lead(event_date) OVER stays - event_date AS INT) AS days_to_next,
       coalesce(days_to_next <= 30, false) AS readmitted
FROM ({CLEAN_ENCOUNTERS_SQL})
WHERE encounter_type = 'Inpatient' AND status IS DISTINCT FROM 'CANCELLED'
WINDOW stays AS (PARTITION BY patient_id ORDER BY event_time, encounter_id)
"""

PATIENT_TIMELINE = f"""
SELECT patient_id, row_number() OVER entries AS entry_no, event_time, source, record_id, kind, facility,
       (epoch_us(event_time) - epoch_us(lag(event_time) OVER entries)) / 1e6 AS seconds_since_previous
FROM (
    SELECT patient_id, event_time, 'encounter' AS source, encounter_id AS record_id, encounter_type AS kind, facility
    FROM ({CLEAN_ENCOUNTERS_SQL})
    UNION ALL
    SELECT patient_id, {parse_timestamp_sql("event_time")}, 'message', message_id, message_type, facility FROM ({FIRST_DELIVERIES_SQL})
)
WHERE patient_id <> '' AND event_time IS NOT NULL
WINDOW entries AS (PARTITION BY patient_id ORDER BY event_time, source, record_id)
"""

ENRICHED_MESSAGES = f"""
SELECT m.message_id, m.patient_id, m.facility, happened_at AS message_time, encounter_id, e.event_time AS encounter_time
FROM (SELECT *, row_number() OVER () AS row_no FROM ({TIMESTAMPED_MESSAGES_SQL})) m
LEFT JOIN ({CLEAN_ENCOUNTERS_SQL}) e
    ON e.patient_id = m.patient_id AND e.facility = {normalize_code_sql("m.facility")}
    AND e.event_time BETWEEN happened_at - INTERVAL 72 HOUR AND happened_at
QUALIFY row_number() OVER (PARTITION BY row_no ORDER BY e.event_time DESC, encounter_id DESC) = 1
"""

_NAMED_RECORDS = """
SELECT * FROM (SELECT patient_id, date_of_birth, lower(trim(name, ' ')) AS name FROM demographics)
WHERE name <> '' AND date_of_birth <> ''
"""

# DuckDB computes Levenshtein distance on bytes, so first map each character in a name pair to a single byte.
POSSIBLE_DUPLICATES = f"""
WITH named AS ({_NAMED_RECORDS}), pairs AS (
    SELECT a.patient_id AS patient_id_a, b.patient_id AS patient_id_b, a.name AS name_a, b.name AS name_b,
           array_to_string(list_distinct(string_split(a.name || b.name, '')), '') AS letters,
           array_to_string([chr(CAST(code AS INT)) FOR code IN range(1, 128)], '') AS bytes
    FROM named a JOIN named b ON a.date_of_birth = b.date_of_birth AND a.patient_id < b.patient_id
    WHERE abs(length(a.name) - length(b.name)) <= 2
)
SELECT patient_id_a, patient_id_b,
       CAST(levenshtein(translate(name_a, letters, bytes), translate(name_b, letters, bytes)) AS INT) AS edits
FROM pairs WHERE edits <= 2
"""

PEOPLE = f"""
WITH RECURSIVE identifiers AS (
    SELECT patient_id, [digits] AS identifier
    FROM (SELECT patient_id, regexp_replace(ssn, '[^0-9]', '', 'g') AS digits FROM demographics)
    WHERE length(digits) = 9 AND digits <> '000000000'
    UNION ALL
    SELECT patient_id, [name, date_of_birth] FROM ({_NAMED_RECORDS})
), links AS (
    SELECT a.patient_id AS here, b.patient_id AS there FROM identifiers a JOIN identifiers b USING (identifier)
), reached(patient_id, other) AS (
    SELECT patient_id, patient_id FROM demographics
    UNION
    SELECT patient_id, there FROM reached JOIN links ON here = other
)
SELECT patient_id, min(other) AS person_id, count(*) AS records FROM reached GROUP BY patient_id
"""

PERSON_PROFILES = f"""
WITH people AS ({PEOPLE}), members AS (
    SELECT person_id, records, max(risk_score) AS best_score
    FROM people JOIN ({SCORED_PROFILES_SQL}) USING (patient_id) GROUP BY ALL
)
SELECT person_id, records, p.* EXCLUDE (owner, alert), risk_tier = 'HIGH' AND best_score < 60 AS newly_high
FROM members
JOIN ({build_scored_profiles_sql(build_profile_measures_sql(CLEAN_ENCOUNTERS_SQL, "SELECT patient_id, person_id AS owner FROM people"))}) p
    ON owner = person_id
"""

POINTS_BY_FEATURE = f"""
WITH bands(feature, bound, points) AS (
    VALUES ('total_encounters', 5, 15), ('total_encounters', 10, 30),
           ('facilities_visited', 4, 10), ('facilities_visited', 8, 20),
           ('total_claim_amount', 30000, 12), ('total_claim_amount', 80000, 25),
           ('total_labs', 12, 15)
), features AS (
    UNPIVOT ({SCORED_PROFILES_SQL}) ON total_encounters, facilities_visited, total_claim_amount, total_labs
    INTO NAME feature VALUE feature_value
)
SELECT patient_id, feature, feature_value, coalesce(max(points) FILTER (feature_value >= bound), 0) AS points,
       CAST(min(bound) FILTER (feature_value < bound) AS DOUBLE) AS next_bound
FROM features JOIN bands USING (feature) GROUP BY ALL
"""
