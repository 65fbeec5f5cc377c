"""DuckDB SQL for the inputs shared by plans. Each archived feed is exposed as a view with the same name."""

_TIMESTAMP_PATTERN = r"\d{4}-\d{2}-\d{2}([T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?(Z|[+-]\d{2}(:?\d{2})?)?)?"
_UTC_OFFSET_PATTERN = r":\d{2}(\.\d+)?(Z|[+-][\d:]+)$"
_NUMBER_PATTERN = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"


def parse_timestamp_sql(column: str) -> str:
    """Return SQL that parses an ISO 8601 string as a UTC timestamp, or null if it is invalid."""
    trimmed = f"trim({column}, ' ')"
    parsed_with_offset = f"make_timestamp(epoch_us(try_cast({trimmed} AS TIMESTAMPTZ)))"
    parsed = f"if(regexp_matches({trimmed}, '{_UTC_OFFSET_PATTERN}'), {parsed_with_offset}, try_cast({trimmed} AS TIMESTAMP))"
    return f"CASE WHEN regexp_full_match({trimmed}, '{_TIMESTAMP_PATTERN}') THEN {parsed} END"


def to_utc_sql(column: str) -> str:
    """Return SQL that converts a stored timestamp to a UTC timestamp without a time zone."""
    return f"make_timestamp(epoch_us({column}))"


def parse_number_sql(column: str, sql_type: str = "DOUBLE") -> str:
    """Return SQL that casts a numeric string to ``sql_type``, or null if it is invalid or not finite."""
    trimmed = f"trim({column}, ' ')"
    is_valid = f"regexp_full_match({trimmed}, '{_NUMBER_PATTERN}') AND isfinite(try_cast({trimmed} AS DOUBLE))"
    return f"CASE WHEN {is_valid} THEN try_cast({trimmed} AS {sql_type}) END"


def parse_amount_sql(column: str) -> str:
    """Return SQL that parses a monetary amount as an exact decimal, or null if it is invalid."""
    return parse_number_sql(column, "DECIMAL(38, 12)")


def round_to_cents_sql(total_sql: str) -> str:
    """Return SQL that rounds a decimal total to cents, treating null as 0."""
    return f"CAST(round(coalesce({total_sql}, 0), 2) AS DOUBLE)"


def normalize_code_sql(column: str) -> str:
    """Return SQL that trims and uppercases a string column."""
    return f"upper(trim({column}, ' '))"


def build_clean_encounters_sql(raw_relation: str) -> str:
    """Build a query that cleans and deduplicates a table or subquery of raw encounters."""
    return f"""
SELECT *, CAST(event_time AS DATE) AS event_date
FROM (
    SELECT encounter_id, patient_id, {parse_timestamp_sql("event_time")} AS event_time, {normalize_code_sql("facility")} AS facility,
           array_to_string(
               [upper(word[1]) || word[2:] FOR word IN string_split(lower(trim(encounter_type, ' ')), ' ')], ' '
           ) AS encounter_type,
           provider_id, {normalize_code_sql("status")} AS status
    FROM {raw_relation}
)
WHERE event_time IS NOT NULL AND patient_id <> ''
QUALIFY row_number() OVER (
    PARTITION BY encounter_id ORDER BY event_time DESC, patient_id, facility, encounter_type, provider_id, status
) = 1
"""


def build_daily_volume_sql(encounters_sql: str) -> str:
    """Build a query that aggregates daily encounter volume by facility and encounter type."""
    return f"""
SELECT event_date, facility, encounter_type, count(*) AS encounters, count(DISTINCT patient_id) AS unique_patients
FROM ({encounters_sql}) GROUP BY ALL
"""


def build_profile_measures_sql(encounters_sql: str, owner_mapping_sql: str) -> str:
    """Build a query of profile measures per ``owner``, given a ``patient_id`` to ``owner`` mapping query."""
    return f"""
WITH owners AS ({owner_mapping_sql}),
visits AS (
    SELECT owner, count(e.patient_id) AS total_encounters, max(event_time) AS last_encounter,
           count(DISTINCT facility) AS facilities_visited, count(DISTINCT provider_id) AS providers_seen
    FROM owners o LEFT JOIN ({encounters_sql}) e ON e.patient_id = o.patient_id GROUP BY owner
), claimed AS (
    SELECT owner, count(c.patient_id) AS total_claims,
           {round_to_cents_sql(f"sum({parse_amount_sql('claim_amount')})")} AS total_claim_amount
    FROM owners o LEFT JOIN claims c ON c.patient_id = o.patient_id GROUP BY owner
), tested AS (
    SELECT owner, count(l.patient_id) AS total_labs
    FROM owners o LEFT JOIN labs l ON l.patient_id = o.patient_id GROUP BY owner
)
SELECT * FROM visits JOIN claimed USING (owner) JOIN tested USING (owner)
"""


def build_patient_profiles_sql(encounters_sql: str) -> str:
    """Build the patient profiles query from an encounters query."""
    measures_sql = build_profile_measures_sql(
        encounters_sql, "SELECT patient_id, patient_id AS owner FROM demographics"
    )
    return f"""
SELECT patient_id, sex, date_of_birth, m.* EXCLUDE (owner) FROM demographics JOIN ({measures_sql}) m ON owner = patient_id
"""


def build_scored_profiles_sql(profiles_sql: str) -> str:
    """Build a query that adds the rule-based risk score, tier and alert to each profile."""
    return f"""
SELECT *,
       CASE WHEN total_encounters >= 10 THEN 30 WHEN total_encounters >= 5 THEN 15 ELSE 0 END
       + CASE WHEN facilities_visited >= 8 THEN 20 WHEN facilities_visited >= 4 THEN 10 ELSE 0 END
       + CASE WHEN total_claim_amount >= 80000 THEN 25 WHEN total_claim_amount >= 30000 THEN 12 ELSE 0 END
       + CASE WHEN total_labs >= 12 THEN 15 ELSE 0 END AS risk_score,
       CASE WHEN risk_score >= 60 THEN 'HIGH' WHEN risk_score >= 35 THEN 'MEDIUM' ELSE 'LOW' END AS risk_tier,
       if(risk_tier = 'HIGH', '🚨 ALERT care team', '') AS alert
FROM ({profiles_sql})
"""


CLEAN_ENCOUNTERS_SQL = build_clean_encounters_sql("encounters")
PATIENT_PROFILES_SQL = build_patient_profiles_sql(CLEAN_ENCOUNTERS_SQL)
SCORED_PROFILES_SQL = build_scored_profiles_sql(PATIENT_PROFILES_SQL)

TIMESTAMPED_MESSAGES_SQL = f"""
SELECT * REPLACE ({to_utc_sql("received_at")} AS received_at), {parse_timestamp_sql("event_time")} AS happened_at,
       (epoch_us(received_at) - epoch_us(happened_at)) / 1e6 AS latency
FROM hl7_messages
"""

FIRST_DELIVERIES_SQL = f"""
SELECT message_id, event_time, patient_id, message_type, facility, {to_utc_sql("received_at")} AS received_at
FROM hl7_messages
WHERE message_id <> ''
QUALIFY row_number() OVER (
    PARTITION BY message_id ORDER BY received_at, event_time, patient_id, message_type, facility
) = 1
"""

BROKER_PAYLOADS_SQL = f"""
SELECT topic, partition_no, record_offset, {to_utc_sql("broker_time")} AS broker_time,
       CASE WHEN encode(body) = record_value AND try(json_type(body)) = 'OBJECT' THEN body END AS payload,
       CASE WHEN payload IS NOT NULL THEN 'ok' WHEN octet_length(record_value) > 0 THEN 'malformed' ELSE 'empty' END
           AS outcome
FROM (SELECT DISTINCT *, decode(record_value, 'replace') AS body FROM broker_records)
"""

ENCOUNTER_COLUMNS_SQL = "['encounter_id', 'patient_id', 'event_time', 'facility', 'encounter_type', 'provider_id', 'status']"

FILE_LINES_SQL = r"""
SELECT file_name, delivered_at, line_no, line,
       [regexp_replace(field, '^"(.*)"$', '\1') FOR field IN regexp_extract_all(',' || line, ',("[^"]*"|[^,]*)', 1)]
           AS fields
FROM (
    SELECT file_name, delivered_at, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no
    FROM (SELECT *, string_split_regex(content, '\r?\n') AS lines FROM encounter_files)
)
"""
