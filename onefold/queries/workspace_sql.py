"""DuckDB SQL shared by the queries. Input tables must be registered as views with the same names.

The SQL modules are deliberately naive reference implementations that enumerate pairs and scan full tables at
every step. They share no logic with the Spark code, so they provide an independent check of its results.
"""

ATTRIBUTES = (
    "nhs_number",
    "first_name",
    "last_name",
    "dob",
    "post_code",
    "email_address",
)
ATTRIBUTE_COLUMNS = ", ".join(ATTRIBUTES)
KEYS = {
    1: ("nhs_number",),
    2: ("first_name", "last_name", "dob", "post_code"),
    3: ("email_address", "dob"),
}
PLACEHOLDERS = {
    "nhs_number": "99999999999",
    "first_name": "'Unknown'",
    "last_name": "'Unknown'",
    "dob": "DATE '1900-01-01'",
    "post_code": "'XX0 0XX'",
    "email_address": "'none@none.example'",
}
PATIENT_VALUES = "nhs_number, first_name, last_name, date_of_birth, date_of_death, post_code, email_address"
APPOINTMENT_VALUES = (
    "patient_id, clinician_name, notes, scheduled_date, actual_date, cancelled"
)
ASSESSMENT_VALUES = (
    "appointment_id, assessment_type_id, scheduled_date, actual_date, cancelled"
)
TYPE_VALUES = "assessment_type, assessment_description, enabled"


def complete(key: tuple[str, ...]) -> str:
    return "(" + " AND ".join(f"{column} IS NOT NULL" for column in key) + ")"


def of(alias: str, columns: tuple[str, ...] = ATTRIBUTES) -> str:
    return ", ".join(f"{alias}.{column}" for column in columns)


def latest_extract_rows(table: str, value_columns: str) -> str:
    order = ", ".join(
        f"{name} DESC NULLS LAST"
        for name in f"extract_ts, last_modified, {value_columns}".split(", ")
    )
    return f"SELECT * FROM {table} QUALIFY row_number() OVER (PARTITION BY id ORDER BY {order}) = 1"


def hospital_records(current_patients: str) -> str:
    return f"""
        SELECT 1::BIGINT AS source_id, id::VARCHAR AS uid, last_modified AS last_modified_ts, nhs_number,
            first_name, last_name, date_of_birth AS dob, post_code, email_address,
            date_of_death IS NULL AS admitted
        FROM {current_patients} WHERE id IS NOT NULL"""


def clinic_records(clients: str) -> str:
    return f"""
        SELECT 2::BIGINT, client_id, lmd, nnn, forename, surname, dob, post_code, email, true
        FROM {clients} WHERE client_id IS NOT NULL"""


def matches(records: str, masters: str) -> str:
    return " UNION ALL ".join(
        f"""SELECT source_id, uid, {key_no} AS key_no, min(id) AS master_id, count(DISTINCT id) AS master_count
            FROM {records} JOIN {masters} USING ({", ".join(key)}) GROUP BY source_id, uid"""
        for key_no, key in KEYS.items()
    )


def registered(links: str, records: str) -> str:
    """Build SQL for the link registry after upserting ``records``, with an ``action`` column."""
    audit_label = "'links:' || ['hospital', 'clinic', 'portal'][source_id]"
    return f"""
        SELECT id, master_id, source_id, uid,
            CASE WHEN newest > last_modified_ts THEN newest ELSE last_modified_ts END AS last_modified_ts,
            CASE WHEN newest > l.last_modified_ts THEN {audit_label} ELSE last_modified_by END AS last_modified_by,
            CASE WHEN newest > l.last_modified_ts THEN 'advanced' ELSE 'kept' END AS action
        FROM {links} l
        LEFT JOIN (SELECT source_id, uid, max(last_modified_ts) AS newest FROM {records} GROUP BY ALL)
            USING (source_id, uid)
        WHERE uid IS NOT NULL
        UNION ALL
        SELECT (SELECT coalesce(max(id), 0) FROM {links}) + row_number() OVER (ORDER BY source_id, uid),
            NULL, source_id, uid, max(last_modified_ts), {audit_label}, 'inserted'
        FROM {records} ANTI JOIN {links} USING (source_id, uid) WHERE admitted GROUP BY source_id, uid"""


def watermark(masters: str, links: str, source_id: int | str) -> str:
    return f"""(
        SELECT coalesce(max(last_modified_ts), TIMESTAMP '1900-01-01') FROM {masters}
        WHERE id IN (SELECT master_id FROM {links} WHERE source_id = {source_id} AND uid IS NOT NULL))"""


HAS_MATCH_KEY = "(" + " OR ".join(map(complete, KEYS.values())) + ")"
NULLIFY_PLACEHOLDERS = ", ".join(
    f"nullif({name}, {value}) AS {name}" for name, value in PLACEHOLDERS.items()
)

INPUTS = f"""
    WITH RECURSIVE
    current_patient AS ({latest_extract_rows("patient", PATIENT_VALUES)}),
    current_appointment AS ({latest_extract_rows("appointment", APPOINTMENT_VALUES)}),
    current_assessment AS ({latest_extract_rows("assessment", ASSESSMENT_VALUES)}),
    current_type AS ({latest_extract_rows("assessment_type t", TYPE_VALUES)}),
    records AS (
        {hospital_records("current_patient")}
        UNION ALL {clinic_records("clinic_client")}
        UNION ALL
        SELECT 3, account_ref, updated_at, NULL, given_name, family_name,
            CASE WHEN regexp_full_match(birth_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                THEN try_cast(birth_date AS DATE) END,
            postal_code, lower(trim(login_email, ' ')), true
        FROM portal_account WHERE account_ref IS NOT NULL),
    real_records AS (SELECT * REPLACE ({NULLIFY_PLACEHOLDERS}) FROM records),
    real_masters AS (SELECT * REPLACE ({NULLIFY_PLACEHOLDERS}) FROM master_previous),
    stored_masters AS (SELECT id, {ATTRIBUTE_COLUMNS}, last_modified_ts, last_modified_by FROM master_previous),
    sound_links AS (SELECT * FROM patient_links WHERE master_id IN (SELECT id FROM master_previous)),
    registry AS ({registered("patient_links", "records")}),
    rule_matches AS ({matches("records", "master_previous")})
"""
