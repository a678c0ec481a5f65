"""DuckDB reference SQL for the masking queries."""

from onefold.queries.runs_sql import MIGRATE_MASTER
from onefold.queries.workspace_sql import INPUTS

TEXT = "'***MASKED***'"
NUMBER = "0::BIGINT"
DATE = "DATE '1900-01-01'"
TIME = "TIMESTAMP '1900-01-01'"


def mask_initials_sql(column: str) -> str:
    words = f"list_transform(string_split({column}, ' '), lambda w: upper(w[1]) || lower(w[2:]))"
    return f"regexp_replace(array_to_string({words}, ' '), '[a-z0-9]', '*', 'g')"


def mask_keep_length_sql(column: str) -> str:
    text = f"{column}::VARCHAR"
    return f"""(CASE WHEN length({text}) <= 2 THEN left({text}, 1) || '0'
        ELSE rpad(left({text}, 1), length({text})::INT - 1, '0') || right({text}, 1) END)::BIGINT"""


MASK_STRING = (
    f"SELECT client_id, {TEXT} AS post_code, {TEXT} AS email FROM clinic_client"
)

MASK_INITIALS = f"""
    SELECT client_id, {mask_initials_sql("forename")} AS forename, {mask_initials_sql("surname")} AS surname,
        {mask_initials_sql("post_code")} AS post_code
    FROM clinic_client
"""

MASK_NUMBER = f"SELECT client_id, {NUMBER} AS nnn FROM clinic_client"

MASK_KEEP_LENGTH = (
    f"SELECT client_id, {mask_keep_length_sql('nnn')} AS nnn FROM clinic_client"
)

MASK_DATE = f"""
    SELECT client_id, {DATE} AS dob, {DATE} AS admitted_on, {DATE} AS discharged_on FROM clinic_client
"""

MASK_TIMESTAMP = f"SELECT client_id, {TIME} AS lmd FROM clinic_client"

MASKED_VIEW = f"""
    SELECT * REPLACE ({mask_keep_length_sql("nhs_number")} AS nhs_number, {TEXT} AS first_name, {TEXT} AS last_name,
        {DATE} AS dob, {TEXT} AS post_code, {TEXT} AS email_address)
    FROM ({MIGRATE_MASTER})
"""

MASKED_MASTER_VIEW = f"""
    SELECT 'pass' AS unknown_tags, id, {mask_keep_length_sql("nhs_number")} AS nhs_number, first_name, last_name,
        {DATE} AS dob, {TEXT} AS post_code, email_address, treatment_start_date, last_modified_ts
    FROM master_previous
    UNION ALL
    SELECT 'mask', id, {mask_keep_length_sql("nhs_number")}, {TEXT}, {TEXT}, {DATE}, {TEXT}, {TEXT},
        treatment_start_date, last_modified_ts
    FROM master_previous
"""

MASKED_BY_ROLE = f"""{INPUTS}
    SELECT 'engineer' AS reader, id, {TEXT} AS email_address, nhs_number, date_of_birth, last_modified
    FROM current_patient
    UNION ALL SELECT 'ordinary', id, {TEXT}, {NUMBER}, {DATE}, {TIME} FROM current_patient
    UNION ALL SELECT 'admin', id, email_address, {NUMBER}, {DATE}, {TIME} FROM current_patient
    UNION ALL SELECT 'session_loader', id, {TEXT}, nhs_number, date_of_birth, {TIME} FROM current_patient
"""

MASKED_ACTIVITY_SHARE = f"""{INPUTS}
    SELECT a.id AS appointment_id, master_id, year(a.actual_date)::INT AS actual_year,
        {mask_keep_length_sql("a.patient_id")} AS patient_id, {mask_initials_sql("a.clinician_name")} AS clinician_name,
        {TEXT} AS notes, {DATE} AS actual_date, cancelled
    FROM current_appointment a LEFT JOIN (FROM sound_links WHERE source_id = 1) ON uid = a.patient_id::VARCHAR
"""

MASKED_UNIQUENESS = f"""
    SELECT group_size, count(*) AS group_count, sum(group_size)::BIGINT AS master_count,
        sum(sum(group_size)) OVER (ORDER BY group_size) / (SELECT count(*) FROM master_previous)
            AS cumulative_share
    FROM (
        SELECT count(*) AS group_size FROM master_previous
        GROUP BY {mask_initials_sql("first_name")}, {mask_initials_sql("last_name")}, {mask_initials_sql("post_code")},
            {mask_keep_length_sql("nhs_number")})
    GROUP BY group_size
"""
