"""DuckDB reference queries for the plans in ``governance``."""

from wardlake.plans.inputs_sql import SCORED_PROFILES_SQL
from wardlake.sources.feeds import CSV_FEEDS

_MASKED_DEMOGRAPHICS_SQL = """
SELECT patient_id, '*** MASKED ***' AS name, left(date_of_birth, 4) || '-**-**' AS date_of_birth,
       '***-**-' || right(ssn, 4) AS ssn, sex
FROM demographics
"""

ROLE_VIEWS_SQL = f"""
SELECT unnest(['admin', 'clinician']) AS viewer_role, * FROM demographics
UNION ALL
SELECT unnest(['analyst', 'Admin']), * FROM ({_MASKED_DEMOGRAPHICS_SQL})
"""

ANALYST_PROFILES_SQL = f"""
SELECT * REPLACE (left(date_of_birth, 4) || '-**-**' AS date_of_birth), 'patient_360' AS _lineage_source
FROM ({SCORED_PROFILES_SQL})
"""

K_ANONYMITY_GROUP_SIZES_SQL = f"""
SELECT group_size, count(*) AS group_count, group_size * group_count AS patients,
       sum(patients) OVER (ORDER BY group_size) / sum(patients) OVER () AS cumulative_share
FROM (SELECT count(*) AS group_size FROM ({_MASKED_DEMOGRAPHICS_SQL}) GROUP BY date_of_birth, ssn, sex)
GROUP BY group_size
"""

_UNMASKED_VALUES_SQL = " UNION ALL ".join(
    f"SELECT '{feed}' AS feed, {columns[0]} AS record_id, '{name}' AS column_name, {name} AS content FROM {feed}"
    for feed, columns in CSV_FEEDS.items()
    for name in columns
    if name not in ("name", "date_of_birth", "ssn")
)

# DuckDB regexes do not support lookarounds, so each digit sequence is first delimited with a control character.
LEAKED_IDENTIFIERS_SQL = rf"""
SELECT feed, record_id, column_name, CAST(len(regexp_extract_all(fenced, pattern)) AS INT) AS hits,
       replace(regexp_replace(fenced, pattern, '***-**-\1', 'g'), chr(1), '') AS redacted
FROM (
    SELECT *, regexp_replace(content, '(\d+)', chr(1) || '\1' || chr(1), 'g') AS fenced,
           '\x01\d\d\d\x01-\x01\d\d\x01-\x01(\d\d\d\d)\x01' AS pattern
    FROM ({_UNMASKED_VALUES_SQL}) WHERE regexp_matches(content, '\d-\d\d-\d\d\d\d')
)
WHERE hits > 0
"""
