"""DuckDB reference SQL for the care activity queries."""

from onefold.queries.workspace_sql import INPUTS

_LINKED_APPOINTMENTS_CTE = f"""{INPUTS},
    held AS (
        SELECT a.*, master_id, date_trunc('month', actual_date)::DATE AS month_start
        FROM current_appointment a LEFT JOIN (FROM sound_links WHERE source_id = 1) ON uid = patient_id::VARCHAR
        WHERE actual_date IS NOT NULL AND cancelled IS DISTINCT FROM true)
"""

MASTER_TIMELINE = f"""{_LINKED_APPOINTMENTS_CTE},
    episodes AS (FROM clinic_client JOIN sound_links ON source_id = 2 AND uid = client_id),
    timeline AS (
        SELECT master_id, actual_date AS event_date, 'appointment' AS kind, id::VARCHAR AS ref FROM held
        UNION SELECT master_id, admitted_on, 'admission', client_id FROM episodes
        UNION SELECT master_id, discharged_on, 'discharge', client_id FROM episodes)
    SELECT master_id, row_number() OVER w AS event_no, event_date, kind, ref,
        (event_date - lag(event_date) OVER w)::INT AS gap_days
    FROM timeline WHERE master_id IS NOT NULL AND event_date IS NOT NULL AND ref IS NOT NULL
    WINDOW w AS (PARTITION BY master_id ORDER BY event_date, kind, ref)
"""

MONTHLY_DISTINCT_PATIENTS = f"""{_LINKED_APPOINTMENTS_CTE}
    SELECT month_start, count(*) AS appointment_count, count(DISTINCT patient_id) AS source_patients,
        count(DISTINCT master_id) AS master_count,
        count(DISTINCT master_id) FILTER (month_start = first_month) AS first_time_masters,
        count(*) - count(master_id) AS unlinked_appointments
    FROM (SELECT *, min(month_start) OVER (PARTITION BY master_id) AS first_month FROM held)
    GROUP BY month_start
"""
