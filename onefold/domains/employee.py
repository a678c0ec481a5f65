"""Employee domain, sourced from an HR system and a rota system that share one extract table."""

from onefold.domains.patient import APPOINTMENT
from onefold.specs import Attribute, Domain, Edge, Rule, Source, Table, lacks_every_key

EMPLOYEE_EXTRACT = Table(
    "employee",
    "id bigint, system_name string, payroll_number bigint, full_name string, work_email string, "
    "work_unit string, last_modified timestamp_ntz, extract_ts timestamp_ntz",
    key=("system_name", "id"),
)

ATTRIBUTES = (
    Attribute("payroll_number", "bigint", "DEFAULT_KEEPLENGTH"),
    Attribute("full_name", "string", "DEFAULT_FULLNAME"),
    Attribute("work_email", "string", "DEFAULT_EMAIL"),
    Attribute("work_unit", "string"),
)
RULES = (
    Rule("payroll_number", ("payroll_number",)),
    Rule("work_email", ("work_email",), seeds_when="payroll_number IS NULL"),
)
IDENTITY_MAPPING = {attribute.name: attribute.name for attribute in ATTRIBUTES}

HR = Source(
    id=1,
    name="hr",
    priority=1,
    view="view_employee",
    scope={"system_name": "hr"},
    uid="id",
    modified="last_modified",
    mapping=IDENTITY_MAPPING,
    unmatchable=lacks_every_key(RULES),
    edges=(Edge("view_employee", "full_name", "view_appointment", "clinician_name"),),
    calculations={"last_appointment_date": "max(view_appointment.actual_date)"},
)
ROTA = Source(
    id=2,
    name="rota",
    priority=2,
    view="view_employee",
    scope={"system_name": "rota"},
    uid="id",
    modified="last_modified",
    mapping=IDENTITY_MAPPING,
    unmatchable=lacks_every_key(RULES),
)

EMPLOYEE = Domain(
    id=2,
    name="employee",
    attributes=ATTRIBUTES,
    derived=(Attribute("last_appointment_date", "date"),),
    rules=RULES,
    sources=(HR, ROTA),
    tables=(EMPLOYEE_EXTRACT, APPOINTMENT),
    rollups={"last_appointment_date": "max"},
)
