"""DuckDB SQL for metadata and retention."""

from onefold.queries.workspace_sql import ATTRIBUTES, INPUTS

FIELDS = "treatment_start_date, latest_discharge_date, date_of_death, is_deceased"
_ROLLUP_AGGREGATES = """
    min(treatment_start_date) AS treatment_start_date, max(latest_discharge_date) AS latest_discharge_date,
    max(date_of_death) AS date_of_death, bool_or(is_deceased) AS is_deceased"""


def build_metadata_ctes(masters: str, links: str) -> str:
    """Build the CTEs from ``spine`` to ``written_back``. ``masters`` must include both care date columns."""
    return f"""
    attached AS (SELECT * FROM {links} WHERE master_id IN (SELECT id FROM {masters})),
    spine AS (
        SELECT l.master_id, l.id AS link_id, l.uid, p.* EXCLUDE (extract_ts)
        FROM attached l JOIN current_patient p ON l.source_id = 1 AND l.uid = p.id::VARCHAR),
    graph AS (
        SELECT master_id, uid, a.id AS appointment_id, a.actual_date AS appointment_date,
            s.id AS assessment_id, s.actual_date AS assessment_date, t.id AS type_id,
            t.assessment_type AS type_name, p.date_of_death,
            a.patient_id IS NOT NULL AS has_appointment, s.appointment_id IS NOT NULL AS has_assessment
        FROM spine p
        LEFT JOIN current_appointment a ON a.patient_id = p.id
        LEFT JOIN current_assessment s ON s.appointment_id = a.id
        LEFT JOIN current_type t ON t.id = s.assessment_type_id),
    episodes AS (SELECT * FROM attached JOIN clinic_client ON source_id = 2 AND uid = client_id),
    per_record AS (
        SELECT 1::BIGINT AS source_id, uid, master_id, min(appointment_date) AS treatment_start_date,
            max(CASE WHEN type_name = 'Discharge' THEN assessment_date END) AS latest_discharge_date,
            max(date_of_death) AS date_of_death, count(graph.date_of_death) > 0 AS is_deceased
        FROM graph GROUP BY uid, master_id
        UNION ALL
        SELECT 2, uid, master_id, min(admitted_on), max(discharged_on), NULL, NULL
        FROM episodes GROUP BY uid, master_id),
    rollups AS (SELECT master_id, source_id, {_ROLLUP_AGGREGATES}, count(*) AS link_count FROM per_record GROUP BY 1, 2),
    written_back AS (
        SELECT m.id AS master_id,
            if(r.master_id IS NULL, m.treatment_start_date, r.treatment_start_date) AS treatment_start_date,
            if(r.master_id IS NULL, m.latest_discharge_date, r.latest_discharge_date) AS latest_discharge_date,
            r.date_of_death::VARCHAR AS date_of_death,
            if(r.master_id IS NULL, false, r.is_deceased) AS is_deceased, r.source_id AS metadata_source_id
        FROM {masters} m
        LEFT JOIN (SELECT * FROM rollups QUALIFY source_id = min(source_id) OVER (PARTITION BY master_id)) r
            ON r.master_id = m.id)"""


_STORED_METADATA_CTES = f"""{INPUTS}, {build_metadata_ctes("master_previous", "patient_links")},
    counts AS (
        SELECT 1::BIGINT AS source_id, uid, master_id, count(*) FILTER (has_appointment) AS appointment_rows,
            count(*) FILTER (has_assessment) AS assessment_rows, count(type_id) AS type_rows
        FROM graph GROUP BY uid, master_id),
    combined AS (
        SELECT master_id, {_ROLLUP_AGGREGATES}, count(*) AS link_count, count(DISTINCT source_id) AS source_count
        FROM per_record GROUP BY master_id),
    ages AS (
        SELECT m.id AS master_id, dob, c.latest_discharge_date, c.treatment_start_date AS began,
            CASE WHEN began >= dob THEN year(began) - year(dob)
                - (strftime(began, '%m%d') < strftime(dob, '%m%d'))::INT END AS years
        FROM master_previous m LEFT JOIN combined c ON c.master_id = m.id),
    schedule AS (
        SELECT master_id, years AS age_at_treatment_start,
            CASE WHEN years < 18 THEN 'child' WHEN years >= 18 THEN 'adult' ELSE 'unknown' END AS category,
            (latest_discharge_date + INTERVAL 8 YEAR)::DATE AS adult_retention_date,
            CASE WHEN years < 18 THEN (dob + INTERVAL 25 YEAR)::DATE END AS child_retention_date,
            master_id IN (SELECT master_id FROM episodes WHERE legal_hold) AS legal_hold
        FROM ages)
"""

ENTITY_SPINE = f"{_STORED_METADATA_CTES} SELECT * EXCLUDE (uid) FROM spine"

JOIN_GRAPH = f"{_STORED_METADATA_CTES} SELECT * EXCLUDE (date_of_death, has_appointment, has_assessment) FROM graph"

SOURCE_METADATA = f"{_STORED_METADATA_CTES} SELECT * FROM per_record"

EDGE_COUNTS = f"{_STORED_METADATA_CTES} SELECT * FROM counts"

SOURCE_TOTALS = f"""{_STORED_METADATA_CTES}
    SELECT 1::BIGINT AS source_id, (SELECT count(*) FROM graph) AS joined_rows,
        min(treatment_start_date) AS treatment_start_date, max(latest_discharge_date) AS latest_discharge_date,
        coalesce(sum(appointment_rows), 0)::BIGINT AS appointment_rows,
        coalesce(sum(assessment_rows), 0)::BIGINT AS assessment_rows,
        coalesce(sum(type_rows), 0)::BIGINT AS type_rows
    FROM per_record JOIN counts USING (source_id, uid)
    UNION ALL
    SELECT 2, count(*), min(admitted_on), max(discharged_on), NULL, NULL, NULL FROM episodes
"""

ROLLUP_METADATA = f"{_STORED_METADATA_CTES} SELECT * FROM rollups"

UNION_METADATA = (
    f"{_STORED_METADATA_CTES} SELECT DISTINCT master_id, {FIELDS} FROM rollups"
)

REFRESH_METADATA = UNION_METADATA

COMBINE_METADATA = f"{_STORED_METADATA_CTES} SELECT * FROM combined"

APPLY_METADATA = f"""{_STORED_METADATA_CTES}
    SELECT w.*, m.last_modified_ts FROM written_back w JOIN master_previous m ON m.id = w.master_id
"""

RETENTION_SCHEDULE = f"{_STORED_METADATA_CTES} SELECT * FROM schedule"

PURGE_EXPIRED = f"""{_STORED_METADATA_CTES}
    SELECT master_id, CASE WHEN legal_hold THEN 'held' ELSE 'purged' END AS action,
        greatest(adult_retention_date, child_retention_date) AS expired_on,
        (SELECT count(*) FROM patient_links l WHERE l.master_id = s.master_id) AS link_count
    FROM schedule s
    WHERE category != 'unknown' AND adult_retention_date < DATE '2025-01-01'
        AND (child_retention_date IS NULL OR child_retention_date < DATE '2025-01-01')
"""

ERASE_PURGED_SOURCES = f"""{INPUTS},
    purged AS MATERIALIZED (
        SELECT * FROM patient_links
        WHERE master_id IN (SELECT master_id FROM ({PURGE_EXPIRED}) WHERE action = 'purged')),
    erased_appointments AS (
        SELECT a.id, p.master_id FROM appointment a LEFT JOIN current_appointment c ON c.id = a.id
        JOIN purged p ON source_id = 1 AND uid = if(a.id IS NULL, a.patient_id, c.patient_id)::VARCHAR)
    SELECT table_name, row_id, master_id, count(*) AS erased_rows FROM (
        SELECT 'patient' AS table_name, uid AS row_id, master_id
        FROM patient r JOIN purged ON source_id = 1 AND uid = r.id::VARCHAR
        UNION ALL
        SELECT 'clinic_client', uid, master_id FROM clinic_client JOIN purged ON source_id = 2 AND uid = client_id
        UNION ALL
        SELECT 'portal_account', uid, master_id FROM portal_account JOIN purged ON source_id = 3 AND uid = account_ref
        UNION ALL
        SELECT 'appointment', id::VARCHAR, master_id FROM erased_appointments
        UNION ALL
        SELECT 'assessment', s.id::VARCHAR, master_id FROM assessment s LEFT JOIN current_assessment c ON c.id = s.id
        JOIN (SELECT DISTINCT * FROM erased_appointments) a
            ON a.id = if(s.id IS NULL, s.appointment_id, c.appointment_id))
    GROUP BY ALL
"""

_LATEST_FIRST = f"r.last_modified_ts DESC NULLS LAST, source_id, uid, {' NULLS LAST, '.join(ATTRIBUTES)} NULLS LAST"
_LATEST_VALUES = ", ".join(
    f"first({a} ORDER BY {_LATEST_FIRST}) FILTER ({a} IS NOT NULL) AS {a}"
    for a in ATTRIBUTES
)
_POST_RETIREMENT_VALUES = ", ".join(
    f"CASE WHEN action IN ('kept', 'held') THEN m.{name} WHEN action = 'rebuilt' THEN r.{name} END AS {name}"
    for name in (
        *ATTRIBUTES,
        "last_modified_ts",
        "treatment_start_date",
        "latest_discharge_date",
    )
)
RETIRE_SOURCE = f"""{_STORED_METADATA_CTES},
    remaining AS (
        SELECT master_id, {_LATEST_VALUES}, max(r.last_modified_ts) AS last_modified_ts
        FROM records r JOIN attached USING (source_id, uid) WHERE source_id != 2 GROUP BY master_id),
    judged AS (
        SELECT master_id, count(l.id) AS all_links, count(*) FILTER (source_id = 2) AS own_links,
            CASE WHEN own_links = 0 THEN 'kept' WHEN legal_hold THEN 'held'
                WHEN master_id IN (SELECT master_id FROM remaining) THEN 'rebuilt' ELSE 'deleted' END AS action
        FROM schedule LEFT JOIN patient_links l USING (master_id) GROUP BY master_id, legal_hold)
    SELECT master_id, action, {_POST_RETIREMENT_VALUES},
        CASE action WHEN 'rebuilt' THEN own_links WHEN 'deleted' THEN all_links ELSE 0 END AS links_removed,
        all_links - links_removed AS links_left
    FROM judged JOIN master_previous m ON m.id = master_id
    LEFT JOIN (FROM remaining LEFT JOIN (FROM rollups WHERE source_id = 1) USING (master_id)) r USING (master_id)
"""
