"""DuckDB SQL for end-to-end runs."""

from collections.abc import Sequence

from onefold.queries.matching_sql import PATIENT_CASCADE, CascadeSqlBuilder
from onefold.queries.metadata_sql import FIELDS, build_metadata_ctes
from onefold.queries.workspace_sql import (
    ATTRIBUTES,
    HAS_MATCH_KEY,
    INPUTS,
    PATIENT_VALUES,
    ATTRIBUTE_COLUMNS,
    clinic_records,
    hospital_records,
    latest_extract_rows,
    of,
    registered,
    watermark,
)


def build_run_ctes(
    run_name: str,
    records: str,
    masters: str,
    links: str,
    *,
    sources: Sequence[tuple[int, str]] = ((1, "hospital"), (2, "clinic")),
    changed: str | None = None,
    matchable: str = HAS_MATCH_KEY,
    cascade: CascadeSqlBuilder = PATIENT_CASCADE,
) -> str:
    """Build the CTEs ``<run_name>_masters``, ``<run_name>_links`` and the intermediate ``<run_name>_<source>_...``."""
    ctes = [f"{run_name}_registered AS MATERIALIZED ({registered(links, records)})"]
    links = f"{run_name}_registered"
    for source_id, source in sources:
        prefix = f"{run_name}_{source}"
        change_predicate = (
            changed or f"l.last_modified_ts > (SELECT watermark FROM {prefix}_mark)"
        )
        ctes.append(f"""
            {prefix}_mark AS MATERIALIZED (SELECT {watermark(masters, links, source_id)} AS watermark),
            {prefix}_staged AS MATERIALIZED (
                SELECT r.* FROM {records} r JOIN {links} l USING (source_id, uid)
                WHERE source_id = {source_id} AND (l.master_id IS NULL OR {change_predicate})),
            {cascade.run(prefix, f"SELECT * FROM {prefix}_staged WHERE {matchable}", masters, f"match:{source}")},
            {prefix}_links AS MATERIALIZED (
                SELECT l.id, coalesce(a.master_id, l.master_id) AS master_id, l.source_id, l.uid,
                    if(a.uid IS NULL, l.last_modified_ts, a.last_modified_ts) AS last_modified_ts,
                    if(a.uid IS NULL, l.last_modified_by, 'match:{source}') AS last_modified_by
                FROM {links} l LEFT JOIN (SELECT *, {source_id} AS source_id FROM {prefix}_linked) a
                    ON a.source_id = l.source_id AND a.uid = l.uid)""")
        masters = f"{prefix}_masters"
        links = f"{prefix}_links"
    return ", ".join(
        [
            *ctes,
            f"{run_name}_masters AS (FROM {masters})",
            f"{run_name}_links AS (FROM {links})",
        ]
    )


def links_with_masters_sql(run_name: str) -> str:
    return f"""
        SELECT source_id, uid, master_id, l.last_modified_ts AS link_ts, {of("m")},
            m.last_modified_ts AS master_ts
        FROM {run_name}_links l LEFT JOIN {run_name}_masters m ON m.id = l.master_id"""


def _build_run_metadata_ctes(previous_dates: str) -> str:
    return f"""
        dated AS (SELECT id, treatment_start_date, latest_discharge_date
                  FROM run_masters LEFT JOIN {previous_dates} USING (id)),
        {build_metadata_ctes("dated", "run_links")},
        final AS (SELECT * FROM run_masters m JOIN written_back w ON w.master_id = m.id)"""


EMPTY_STATE = f"""{INPUTS},
    no_masters AS (SELECT * FROM stored_masters WHERE false), no_links AS (FROM patient_links WHERE false)"""
INCREMENTAL_RUN = (
    f"{INPUTS}, {build_run_ctes('run', 'records', 'stored_masters', 'patient_links')}"
)
FIRST_RUN = (
    f"{EMPTY_STATE}, {build_run_ctes('run', 'records', 'no_masters', 'no_links')}"
)
DAILY_RUN = f"{INCREMENTAL_RUN}, {_build_run_metadata_ctes('master_previous')}"

MIGRATE_MASTER = """
    SELECT * EXCLUDE (last_modified_ts, last_modified_by), NULL::BIGINT AS age_at_treatment_start,
        false AS is_deceased, NULL::VARCHAR AS date_of_death, true AS is_mental_health_record,
        false AS legal_hold, NULL::VARCHAR AS category, last_modified_ts, last_modified_by,
        NULL::TIMESTAMP AS metadata_last_modified_ts
    FROM master_previous
"""

DAILY_PATIENT_RUN = f"""{DAILY_RUN}
    SELECT master_id, {ATTRIBUTE_COLUMNS}, last_modified_ts, last_modified_by, {FIELDS}, coalesce(links, 0) AS link_count
    FROM final LEFT JOIN (SELECT master_id, count(*) AS links FROM run_links GROUP BY 1) USING (master_id)
"""

RUN_DOMAIN = f"{INCREMENTAL_RUN} SELECT * FROM run_links"

INITIAL_PATIENT_LOAD = f"""{FIRST_RUN}, {_build_run_metadata_ctes("(FROM master_previous WHERE false)")}
    SELECT source_id, uid, master_id, {ATTRIBUTE_COLUMNS}, master_ts, treatment_start_date, latest_discharge_date
    FROM ({links_with_masters_sql("run")}) LEFT JOIN written_back USING (master_id)
"""

DAILY_RUN_RESTART = f"""{DAILY_RUN}
    SELECT source_id, uid, master_id, link_ts, nhs_number, master_ts, treatment_start_date
    FROM ({links_with_masters_sql("run")}) LEFT JOIN written_back USING (master_id)
"""

_FIELD_NAMES = (*ATTRIBUTES, *FIELDS.split(", "))
_MAPPED_ATTRIBUTES = ", ".join(
    f"CASE WHEN {name}_field IS NOT NULL THEN {name} END AS {name}"
    for name in ATTRIBUTES
)

# SQL cannot evaluate the configured expressions, so assume the default mappings and treat null ones as unmapped.
CONFIGURED_RUN = f"""{INPUTS},
    configured AS (SELECT r.* REPLACE ({_MAPPED_ATTRIBUTES}) FROM records r JOIN patient_sources s ON s.id = r.source_id),
    {build_run_ctes("run", "configured", "stored_masters", "patient_links")}, {_build_run_metadata_ctes("master_previous")}"""

RUN_FROM_CONFIG = f"""{CONFIGURED_RUN}
    SELECT master_id, unnest({list(_FIELD_NAMES)}) AS field_name,
        unnest([{", ".join(f"{name}::VARCHAR" for name in _FIELD_NAMES)}]) AS field_value
    FROM final
"""

RESOLVE_SOURCES = f"{INCREMENTAL_RUN} {links_with_masters_sql('run')}"

_LINK_ADVANCED = "uid IN (SELECT uid FROM registry g WHERE g.source_id = l.source_id AND action = 'advanced')"
RESOLVE_CHANGED_LINKS = f"""{INPUTS},
    {build_run_ctes("run", "records", "stored_masters", "patient_links", changed=_LINK_ADVANCED)},
    picked AS (
        SELECT DISTINCT source_id, uid, true AS seen FROM (FROM run_hospital_staged UNION FROM run_clinic_staged))
    SELECT source_id, uid, seen IS NOT NULL AS staged, master_id, link_ts, {ATTRIBUTE_COLUMNS}, master_ts
    FROM ({links_with_masters_sql("run")}) LEFT JOIN picked USING (source_id, uid)
"""

_ONBOARDING_CTES = build_run_ctes(
    "run",
    "records",
    "stored_masters",
    "patient_links",
    sources=[(3, "portal")],
    changed="true",
    matchable="first_name IS DISTINCT FROM 'TEST'",
)
ONBOARD_SOURCE = f"""{INPUTS}, {_ONBOARDING_CTES}
    SELECT uid,
        CASE WHEN uid NOT IN (SELECT uid FROM run_portal_linked) THEN 'unmatched'
            WHEN master_id IN (SELECT id FROM master_previous) THEN 'existing' ELSE 'new' END AS outcome,
        master_id, {ATTRIBUTE_COLUMNS}, master_ts
    FROM ({links_with_masters_sql("run")}) WHERE source_id = 3
"""


def _replay_run_ctes(run_no: int, cutoff: str | None) -> str:
    def apply_cutoff(table: str, timestamp_column: str) -> str:
        return (
            f"(FROM {table} WHERE {timestamp_column} < TIMESTAMP '{cutoff}')"
            if cutoff
            else table
        )

    previous_run = f"run{run_no - 1}" if run_no > 1 else "no"
    return f"""
        records{run_no} AS MATERIALIZED (
            {hospital_records(f"({latest_extract_rows(apply_cutoff('patient', 'extract_ts'), PATIENT_VALUES)})")}
            UNION ALL {clinic_records(apply_cutoff("clinic_client", "lmd"))}),
        {build_run_ctes(f"run{run_no}", f"records{run_no}", f"{previous_run}_masters", f"{previous_run}_links")}"""


THREE_RUNS = f"{EMPTY_STATE}, {_replay_run_ctes(1, '2024-05-01')}, {_replay_run_ctes(2, '2024-09-01')}, {_replay_run_ctes(3, None)}"
REPLAY_RUNS = THREE_RUNS + " UNION ALL ".join(
    f"""
    SELECT {run_no} AS run_no, id AS master_id, {ATTRIBUTE_COLUMNS}, last_modified_ts, coalesce(links, 0) AS link_count
    FROM run{run_no}_masters
    LEFT JOIN (SELECT master_id AS id, count(*) AS links FROM run{run_no}_links GROUP BY 1) USING (id)"""
    for run_no in (1, 2, 3)
)

_STAFF_ATTRIBUTES = ("payroll_number", "full_name", "work_email", "work_unit")
_PAYROLL = ("payroll_number",)
_EMAIL = ("work_email",)
_STAFF_SOURCES = ((1, "hr"), (2, "rota"))
_STAFF_CASCADE = CascadeSqlBuilder(
    _STAFF_ATTRIBUTES,
    (
        (_PAYROLL, None),
        (_EMAIL, None),
        (_PAYROLL, "true"),
        (_PAYROLL, None),
        (_EMAIL, None),
        (_EMAIL, "payroll_number IS NULL"),
        (_EMAIL, None),
    ),
)
_STAFF_RECORDS = " UNION ALL ".join(
    f"""SELECT {source_id}::BIGINT AS source_id, id::VARCHAR AS uid, last_modified AS last_modified_ts,
            {", ".join(_STAFF_ATTRIBUTES)}, true AS admitted
        FROM ({latest_extract_rows(f"(FROM employee WHERE system_name = '{system}')", ", ".join(_STAFF_ATTRIBUTES))})
        WHERE id IS NOT NULL"""
    for source_id, system in _STAFF_SOURCES
)
_STAFF_RUN = f"""
    staff_records AS ({_STAFF_RECORDS}),
    no_staff AS (
        SELECT id, {", ".join(_STAFF_ATTRIBUTES)}, last_modified AS last_modified_ts, '' AS last_modified_by
        FROM employee WHERE false),
""" + build_run_ctes(
    "staff",
    "staff_records",
    "no_staff",
    "no_links",
    sources=_STAFF_SOURCES,
    matchable="true",
    cascade=_STAFF_CASCADE,
)

RESOLVE_EMPLOYEES = f"""{EMPTY_STATE}, {_STAFF_RUN}
    SELECT ['hr', 'rota'][source_id] AS system_name, uid, master_id, {of("m", _STAFF_ATTRIBUTES)},
        m.last_modified_ts AS master_ts
    FROM staff_links l LEFT JOIN staff_masters m ON m.id = l.master_id
"""

EMPLOYEE_METADATA = f"""{EMPTY_STATE}, {_STAFF_RUN}
    SELECT m.id AS master_id, count(DISTINCT hr.uid) AS hr_records, max(a.actual_date) AS last_appointment_date
    FROM staff_masters m
    LEFT JOIN (FROM staff_links JOIN staff_records USING (source_id, uid) WHERE source_id = 1) hr
        ON hr.master_id = m.id
    LEFT JOIN current_appointment a ON a.clinician_name = hr.full_name
    GROUP BY m.id
"""

RUN_DOMAINS = f"{FIRST_RUN}, {_STAFF_RUN}" + " UNION ALL ".join(
    f"""
    SELECT '{domain}' AS domain_name, '{source}' AS source_name, count(*) AS link_count,
        count(master_id) AS resolved_links, count(DISTINCT master_id) AS master_count,
        max(master_id) AS max_master_id
    FROM {links} WHERE source_id = {source_id}"""
    for domain, links, sources in (
        ("patient", "run_links", ("hospital", "clinic", "portal")),
        ("employee", "staff_links", ("hr", "rota")),
    )
    for source_id, source in enumerate(sources, start=1)
)
