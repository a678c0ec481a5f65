"""Patient domain, sourced from a hospital, a clinic and a self-service portal."""

from datetime import date

from onefold.operators.constraints import ForeignKey, UniqueKey
from onefold.specs import (
    LINK_SCHEMA,
    Attribute,
    Domain,
    Edge,
    Rule,
    Source,
    Table,
    lacks_every_key,
)

PATIENT_EXTRACT = Table(
    "patient",
    "id bigint, nhs_number bigint, first_name string, last_name string, date_of_birth date, "
    "date_of_death date, post_code string, email_address string, "
    "last_modified timestamp_ntz, extract_ts timestamp_ntz",
    key=("id",),
    widths={"first_name": 255, "last_name": 255, "post_code": 10, "email_address": 500},
)
APPOINTMENT = Table(
    "appointment",
    "id bigint, patient_id bigint, clinician_name string, notes string, scheduled_date date, "
    "actual_date date, cancelled boolean, last_modified timestamp_ntz, extract_ts timestamp_ntz",
    key=("id",),
    widths={"clinician_name": 1000},
)
ASSESSMENT = Table(
    "assessment",
    "id bigint, appointment_id bigint, assessment_type_id bigint, scheduled_date date, "
    "actual_date date, cancelled boolean, last_modified timestamp_ntz, extract_ts timestamp_ntz",
    key=("id",),
)
ASSESSMENT_TYPE = Table(
    "assessment_type",
    "id bigint, assessment_type string, assessment_description string, enabled boolean, "
    "last_modified timestamp_ntz, extract_ts timestamp_ntz",
    key=("id",),
    widths={"assessment_type": 100, "assessment_description": 1000},
)
HOSPITAL_EXTRACTS = (PATIENT_EXTRACT, APPOINTMENT, ASSESSMENT, ASSESSMENT_TYPE)

CLINIC_CLIENT = Table(
    "clinic_client",
    "client_id string, lmd timestamp_ntz, nnn bigint, forename string, surname string, dob date, "
    "post_code string, email string, admitted_on date, discharged_on date, legal_hold boolean",
    arrival="lmd",
)
PORTAL_ACCOUNT = Table(
    "portal_account",
    "account_ref string, updated_at timestamp_ntz, given_name string, family_name string, "
    "birth_date string, postal_code string, login_email string",
    arrival="updated_at",
)

# State migrated from a legacy system; its master table uses the older 13-column schema.
LEGACY_MASTER = Table(
    "master_previous",
    "id bigint, nhs_number bigint, first_name string, last_name string, dob date, post_code string, "
    "email_address string, treatment_start_date date, latest_discharge_date date, "
    "child_retention_date date, adult_retention_date date, "
    "last_modified_ts timestamp_ntz, last_modified_by string",
)
LEGACY_LINKS = Table("patient_links", LINK_SCHEMA)

UNIQUE_KEYS = tuple(
    UniqueKey(table.name, "id", within=(table.arrival,)) for table in HOSPITAL_EXTRACTS
)
FOREIGN_KEYS = (
    ForeignKey("appointment", "patient_id", "patient"),
    ForeignKey("assessment", "appointment_id", "appointment"),
    ForeignKey("assessment", "assessment_type_id", "assessment_type"),
    ForeignKey("patient_links", "master_id", "master_previous"),
    ForeignKey("patient_links", "source_id", "patient_sources"),
)

IDENTIFIER = Rule("identifier", ("nhs_number",))
NAME_DOB_POSTCODE = Rule(
    "name_dob_postcode",
    ("first_name", "last_name", "dob", "post_code"),
    seeds_when="nhs_number IS NULL",
)
EMAIL_DOB = Rule(
    "email_dob",
    ("email_address", "dob"),
    seeds_when="nhs_number IS NULL AND first_name IS NULL AND last_name IS NULL AND post_code IS NULL",
)
RULES = (IDENTIFIER, NAME_DOB_POSTCODE, EMAIL_DOB)

HOSPITAL = Source(
    id=1,
    name="hospital",
    priority=1,
    view="view_patient",
    uid="id",
    modified="last_modified",
    mapping={
        "nhs_number": "nhs_number",
        "first_name": "first_name",
        "last_name": "last_name",
        "dob": "date_of_birth",
        "post_code": "post_code",
        "email_address": "email_address",
    },
    admits="date_of_death IS NULL",
    unmatchable=lacks_every_key(RULES),
    edges=(
        Edge("view_patient", "id", "view_appointment", "patient_id"),
        Edge("view_appointment", "id", "view_assessment", "appointment_id"),
        Edge(
            "view_assessment",
            "assessment_type_id",
            "view_assessment_type",
            "id",
            alias="kind",
        ),
    ),
    calculations={
        "treatment_start_date": "min(view_appointment.actual_date)",
        "latest_discharge_date": (
            "max(view_assessment.actual_date) FILTER (WHERE kind.assessment_type = 'Discharge')"
        ),
        "date_of_death": "max(root.date_of_death)",
        "is_deceased": "root.date_of_death IS NOT NULL",
    },
)
CLINIC = Source(
    id=2,
    name="clinic",
    priority=2,
    view="clinic_client",
    uid="client_id",
    modified="lmd",
    mapping={
        "nhs_number": "nnn",
        "first_name": "forename",
        "last_name": "surname",
        "dob": "dob",
        "post_code": "post_code",
        "email_address": "email",
    },
    unmatchable=lacks_every_key(RULES),
    calculations={
        "treatment_start_date": "min(root.admitted_on)",
        "latest_discharge_date": "max(root.discharged_on)",
    },
)
PORTAL = Source(
    id=3,
    name="portal",
    priority=3,
    enabled=False,
    view="portal_account",
    uid="account_ref",
    modified="updated_at",
    mapping={
        "first_name": "given_name",
        "last_name": "family_name",
        "dob": r"try_cast(regexp_substr(birth_date, r'\A\d{4}-\d{2}-\d{2}\z') AS date)",
        "post_code": "postal_code",
        "email_address": "lower(trim(login_email))",
    },
    unmatchable="first_name = 'TEST'",
)

PATIENT = Domain(
    id=1,
    name="patient",
    attributes=(
        Attribute(
            "nhs_number", "bigint", "DEFAULT_KEEPLENGTH", placeholder=99999999999
        ),
        Attribute(
            "first_name",
            "string",
            "DEFAULT_FIRSTNAME",
            placeholder="Unknown",
            width=100,
        ),
        Attribute(
            "last_name", "string", "DEFAULT_LASTNAME", placeholder="Unknown", width=100
        ),
        Attribute("dob", "date", "DEFAULT_DATE", placeholder=date(1900, 1, 1)),
        Attribute("post_code", "string", "DEFAULT", placeholder="XX0 0XX", width=100),
        Attribute(
            "email_address",
            "string",
            "DEFAULT_EMAIL",
            placeholder="none@none.example",
            width=320,
        ),
    ),
    derived=(
        Attribute("treatment_start_date", "date"),
        Attribute("latest_discharge_date", "date"),
        Attribute("child_retention_date", "date"),
        Attribute("adult_retention_date", "date"),
        Attribute("age_at_treatment_start", "bigint"),
        Attribute("is_deceased", "boolean", default=False),
        Attribute("date_of_death", "string"),
        Attribute("is_mental_health_record", "boolean", default=True),
        Attribute("legal_hold", "boolean", default=False),
        Attribute("category", "string"),
    ),
    rules=RULES,
    sources=(HOSPITAL, CLINIC, PORTAL),
    tables=(
        *HOSPITAL_EXTRACTS,
        CLINIC_CLIENT,
        PORTAL_ACCOUNT,
        LEGACY_MASTER,
        LEGACY_LINKS,
    ),
    rollups={
        "treatment_start_date": "min",
        "latest_discharge_date": "max",
        "date_of_death": "max",
        "is_deceased": "max",
    },
)

# Used by jobs that delete master records, since they must respect the clinic's legal holds.
PATIENT_WITH_LEGAL_HOLD = PATIENT.with_calculation(
    CLINIC.name, "legal_hold", "max(root.legal_hold)", "max"
)
