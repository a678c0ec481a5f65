"""Twelve synthetic records covering every match rule and seed step, with manually derived expected results."""

from datetime import date

from tests.helpers import day

ANN = date(1980, 1, 1)
BOB = date(1970, 2, 2)
CY = date(1990, 3, 3)
DEE = date(1960, 4, 4)


def _rows(columns, *rows, **common_fields):
    return [
        {**dict(zip(columns.split(), row, strict=True)), **common_fields}
        for row in rows
    ]


PATIENTS = _rows(
    "id nhs_number first_name last_name date_of_birth post_code email_address last_modified date_of_death",
    (1, 111, "Ann", "Lee", ANN, "P1", "ann@x", day(1), None),
    (2, 111, "Anne", "Lee", ANN, "P1", None, day(2), None),
    (3, None, "Bob", "Ray", BOB, "P2", "bob@x", day(1), None),
    (4, None, None, None, CY, None, "cy@x", day(1), None),
    (5, None, "Dee", None, DEE, None, "dee@x", day(1), None),
    (6, None, "Eve", None, None, None, None, day(1), None),
    (7, 777, "Fay", "Orr", date(1940, 5, 5), "P7", None, day(1), date(2023, 1, 1)),
    extract_ts=day(10),
)
CLIENTS = _rows(
    "client_id nnn forename surname dob post_code email lmd admitted_on",
    ("1", 222, "Bob", "Ray", BOB, "P2", None, day(3), date(2020, 1, 1)),
    ("2", 111, "Annie", "Lee", ANN, "P9", "a2@x", day(2), date(2020, 2, 2)),
    ("3", None, "Cy", "Fox", CY, None, "cy@x", day(5), None),
    ("4", 444, "Dee", "Kim", DEE, "P4", "dee@x", day(4), date(2020, 4, 4)),
)
ACCOUNTS = _rows(
    "account_ref given_name family_name birth_date postal_code updated_at",
    ("1", "Gus", "Poe", "1955-06-06", "P8", day(1)),
)
APPOINTMENTS = _rows(
    "id patient_id actual_date",
    (10, 1, date(2024, 2, 1)),
    (11, 1, date(2024, 3, 1)),
    (12, 2, date(2024, 1, 15)),
    extract_ts=day(10),
)
ASSESSMENTS = _rows(
    "id appointment_id assessment_type_id actual_date",
    (100, 10, 1, date(2024, 2, 2)),
    (101, 10, 99, date(2024, 2, 3)),
    extract_ts=day(10),
)
ASSESSMENT_TYPES = _rows("id assessment_type", (1, "Discharge"), extract_ts=day(10))

TABLES = {
    "patient": PATIENTS,
    "clinic_client": CLIENTS,
    "portal_account": ACCOUNTS,
    "appointment": APPOINTMENTS,
    "assessment": ASSESSMENTS,
    "assessment_type": ASSESSMENT_TYPES,
}

# Expected master records and links after the initial run.
MASTERS = [
    (1, 111, "Anne", "Lee", ANN, "P1", None, day(2), "match:hospital"),
    (2, 222, "Bob", "Ray", BOB, "P2", "bob@x", day(3), "match:clinic"),
    (3, None, "Cy", "Fox", CY, None, "cy@x", day(5), "match:clinic"),
    (4, 444, "Dee", "Kim", DEE, "P4", "dee@x", day(4), "match:clinic"),
]
LINKS = [
    *(
        (1, uid, master_id)
        for uid, master_id in zip("123456", (1, 1, 2, 3, None, None), strict=True)
    ),
    *((2, uid, master_id) for uid, master_id in zip("1234", (2, 1, 3, 4), strict=True)),
    (3, "1", None),
]
