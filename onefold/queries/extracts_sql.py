"""DuckDB reference SQL for the raw layer queries."""

from onefold.queries.workspace_sql import INPUTS, PATIENT_VALUES

READ_EXTRACT = "SELECT * FROM patient"

LATEST_SNAPSHOT = f"{INPUTS} SELECT * EXCLUDE (extract_ts) FROM current_patient"

PUBLISH_CURRENT_VIEWS = f"""{INPUTS}
    SELECT 'patient' AS table_name, id, NULL::BIGINT AS parent_id, last_name AS label,
        NULL::DATE AS actual_date, last_modified
    FROM current_patient
    UNION ALL
    SELECT 'appointment', id, patient_id, clinician_name, actual_date, last_modified FROM current_appointment
    UNION ALL SELECT 'assessment', id, appointment_id, NULL, actual_date, last_modified FROM current_assessment
    UNION ALL SELECT 'assessment_type', id, NULL, assessment_type, NULL, last_modified FROM current_type
"""

_TIE_BREAK_ORDER = ", ".join(
    f"{name} DESC NULLS LAST" for name in f"last_modified, {PATIENT_VALUES}".split(", ")
)
_CHANGED = " OR ".join(
    f"{name} IS DISTINCT FROM lag({name}) OVER w" for name in PATIENT_VALUES.split(", ")
)
PATIENT_HISTORY = f"""
    WITH extractions AS (
        SELECT * FROM patient WHERE id IS NOT NULL AND extract_ts IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY id, extract_ts ORDER BY {_TIE_BREAK_ORDER}) = 1),
    starts AS (
        SELECT * FROM extractions WINDOW w AS (PARTITION BY id ORDER BY extract_ts)
        QUALIFY row_number() OVER w = 1 OR {_CHANGED})
    SELECT id, (row_number() OVER w)::INT AS version_no, {PATIENT_VALUES},
        extract_ts AS valid_from, lead(extract_ts) OVER w AS valid_to
    FROM starts WINDOW w AS (PARTITION BY id ORDER BY extract_ts)
"""

_KEY_VIOLATIONS = [
    f"""SELECT '{table}' AS table_name, 'id' AS column_name, 'null_key' AS violation, id AS key_value,
            count(*) AS row_count
        FROM {table} WHERE id IS NULL GROUP BY id
        UNION ALL
        SELECT '{table}', 'id', 'duplicate_key', id, count(*)
        FROM (SELECT id FROM {table} QUALIFY count(*) OVER (PARTITION BY id, extract_ts) > 1)
        WHERE id IS NOT NULL GROUP BY id"""
    for table in ("patient", "appointment", "assessment", "assessment_type")
]
_ORPHANS = [
    f"""SELECT '{table}', '{column}', 'orphan', {column}, count(*) FROM {table} child
        WHERE {column} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {parent} p WHERE p.id = child.{column})
        GROUP BY {column}"""
    for table, column, parent in (
        ("appointment", "patient_id", "patient"),
        ("assessment", "appointment_id", "appointment"),
        ("assessment", "assessment_type_id", "assessment_type"),
        ("patient_links", "master_id", "master_previous"),
        ("patient_links", "source_id", "patient_sources"),
    )
]
CHECK_CONSTRAINTS = " UNION ALL ".join(_KEY_VIOLATIONS + _ORPHANS)
