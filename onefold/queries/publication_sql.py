"""DuckDB SQL for the contents of a domain's published views."""

from onefold.queries.masking_sql import (
    DATE,
    TEXT,
    TIME,
    mask_keep_length_sql,
    mask_initials_sql,
)
from onefold.queries.metadata_sql import FIELDS
from onefold.queries.runs_sql import DAILY_RUN

PUBLISH_DOMAIN = f"""{DAILY_RUN}, metadata_view AS (SELECT DISTINCT master_id, {FIELDS} FROM rollups)
    SELECT m.id AS master_id, nhs_number, last_modified_ts AS master_ts, {mask_keep_length_sql("nhs_number")} AS masked_nhs_number,
        {TEXT} AS masked_last_name, {DATE} AS masked_dob,
        (SELECT count(*) FROM run_links WHERE master_id = m.id) AS link_count,
        (SELECT count(*) FROM metadata_view WHERE master_id = m.id) AS metadata_rows,
        (SELECT count(*) FROM current_appointment JOIN run_links l ON source_id = 1 AND uid = patient_id::VARCHAR
            WHERE l.master_id = m.id) AS shared_appointments,
        (SELECT min(treatment_start_date) FROM metadata_view WHERE master_id = m.id) AS first_treatment_date
    FROM run_masters m
"""

PUBLISH_READER_VIEWS = f"""{DAILY_RUN},
    exempt (stage_no, reader, texts, numbers, dates, times) AS (VALUES
        (1, 'ordinary', false, false, false, false), (2, 'ordinary', false, false, false, false),
        (1, 'admin', true, false, false, false), (2, 'admin', true, false, false, false),
        (1, 'engineer', false, true, true, true), (2, 'engineer', false, false, true, true),
        (1, 'session_loader', false, true, true, false), (2, 'session_loader', false, true, true, false))
    SELECT stage_no, reader, id AS master_id, if(numbers, nhs_number, {mask_keep_length_sql("nhs_number")}) AS nhs_number,
        if(texts, first_name, {TEXT}) AS first_name,
        CASE WHEN texts THEN last_name WHEN stage_no = 1 THEN {TEXT} ELSE {mask_initials_sql("last_name")} END AS last_name,
        if(dates, dob, {DATE}) AS dob, if(texts, post_code, {TEXT}) AS post_code,
        if(texts, email_address, {TEXT}) AS email_address,
        if(times OR stage_no = 1, last_modified_ts, {TIME}) AS last_modified_ts
    FROM (SELECT 1 AS stage_no, * FROM stored_masters UNION ALL BY NAME SELECT 2 AS stage_no, * FROM run_masters)
    JOIN exempt USING (stage_no)
"""
