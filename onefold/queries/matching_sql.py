"""DuckDB SQL for matching and the cascade."""

from dataclasses import dataclass

from onefold.queries.workspace_sql import (
    ATTRIBUTES,
    INPUTS,
    KEYS,
    ATTRIBUTE_COLUMNS,
    complete,
    of,
)


@dataclass(frozen=True)
class CascadeSqlBuilder:
    """Builds the cascade as CTEs. Each step is a match key and a seed condition (``None`` for a match pass)."""

    attributes: tuple[str, ...]
    steps: tuple[tuple[tuple[str, ...], str | None], ...]

    def newest_per(self, partition_by: str) -> str:
        tiebreakers = ", ".join(f"{name} NULLS LAST" for name in self.attributes)
        order_by = f"last_modified_ts DESC NULLS LAST, uid, {tiebreakers}"
        return f"QUALIFY row_number() OVER (PARTITION BY {partition_by} ORDER BY {order_by}) = 1"

    def pairs(self, batch: str, masters: str, key: tuple[str, ...]) -> str:
        join_condition = " AND ".join(f"b.{column} = m.{column}" for column in key)
        return f"SELECT b.*, m.id AS master_id FROM {batch} b JOIN {masters} m ON {join_condition}"

    def chosen(self, pairs: str) -> str:
        return f"""
            SELECT uid, master_id, last_modified_ts FROM {pairs}
            QUALIFY row_number() OVER (
                PARTITION BY uid ORDER BY master_id, last_modified_ts DESC NULLS LAST) = 1"""

    def survivors(self, masters: str, pairs: str, modified_by: str) -> str:
        merged_columns = ", ".join(
            f"coalesce(w.{c}, m.{c}) AS {c}"
            for c in (*self.attributes, "last_modified_ts")
        )
        return f"""
            SELECT m.id, {merged_columns},
                CASE WHEN w.uid IS NULL THEN m.last_modified_by ELSE '{modified_by}' END AS last_modified_by
            FROM {masters} m LEFT JOIN (SELECT * FROM {pairs} {self.newest_per("master_id")}) w
                ON w.master_id = m.id AND w.last_modified_ts > m.last_modified_ts"""

    def founded(
        self,
        batch: str,
        masters: str,
        key: tuple[str, ...],
        condition: str,
        modified_by: str,
    ) -> str:
        columns = ", ".join(key)
        return f"""
            SELECT (SELECT coalesce(max(id), 0) FROM {masters}) + row_number() OVER (ORDER BY {columns}) AS id,
                {", ".join(self.attributes)}, last_modified_ts, '{modified_by}' AS last_modified_by
            FROM (SELECT * FROM {batch} WHERE {complete(key)} AND {condition} {self.newest_per(columns)})"""

    def run(self, prefix: str, batch: str, masters: str, modified_by: str) -> str:
        """Build CTEs ``<prefix>_masters`` and ``<prefix>_linked``, plus ``<prefix>_b<n>`` and ``_m<n>`` per step."""
        ctes = {f"{prefix}_b0": batch, f"{prefix}_m0": f"SELECT * FROM {masters}"}
        link_selects = []
        for step_no, (key, seed_condition) in enumerate(self.steps, start=1):
            batch = f"{prefix}_b{step_no - 1}"
            masters = f"{prefix}_m{step_no - 1}"
            pairs = f"{prefix}_p{step_no}"
            if seed_condition:
                seed_sql = self.founded(
                    batch, masters, key, seed_condition, modified_by
                )
                ctes[f"{prefix}_m{step_no}"] = (
                    f"SELECT * FROM {masters} UNION ALL {seed_sql}"
                )
                ctes[f"{prefix}_b{step_no}"] = f"SELECT * FROM {batch}"
            else:
                ctes[pairs] = self.pairs(batch, masters, key)
                ctes[f"{prefix}_m{step_no}"] = self.survivors(
                    masters, pairs, modified_by
                )
                ctes[f"{prefix}_b{step_no}"] = (
                    f"SELECT * FROM {batch} ANTI JOIN {pairs} USING (uid)"
                )
                link_selects.append(
                    f"SELECT *, {step_no} AS step_no FROM ({self.chosen(pairs)})"
                )
        ctes[f"{prefix}_masters"] = f"SELECT * FROM {prefix}_m{len(self.steps)}"
        ctes[f"{prefix}_linked"] = " UNION ALL ".join(link_selects)
        return ",\n".join(
            f"{cte_name} AS MATERIALIZED ({query})" for cte_name, query in ctes.items()
        )


PASS_1, PASS_2, PASS_3 = ((key, None) for key in KEYS.values())
SEED_1 = (KEYS[1], "true")
SEED_2 = (KEYS[2], "nhs_number IS NULL")
SEED_3 = (
    KEYS[3],
    "nhs_number IS NULL AND coalesce(first_name, last_name, post_code) IS NULL",
)
PATIENT_CASCADE = CascadeSqlBuilder(
    ATTRIBUTES,
    (
        PASS_1,
        PASS_2,
        PASS_3,
        SEED_1,
        PASS_1,
        PASS_2,
        PASS_3,
        SEED_2,
        PASS_2,
        PASS_3,
        SEED_3,
        PASS_3,
    ),
)

_BATCH_CTE = f"{INPUTS}, batch AS (SELECT uid, last_modified_ts, {ATTRIBUTE_COLUMNS} FROM records WHERE source_id = 2)"


def _match(key: tuple[str, ...]) -> str:
    match_condition = " AND ".join(f"r.{column} = m.{column}" for column in key)
    return f"""{INPUTS}
        SELECT * FROM (
            SELECT source_id, uid, last_modified_ts, {", ".join(key)},
                (SELECT min(id) FROM master_previous m WHERE {match_condition}) AS master_id
            FROM records r)
        WHERE master_id IS NOT NULL"""


def _seed_masters_sql(*seed_numbers: int) -> str:
    ctes = ["m0 AS (SELECT *, 0 AS seed_no FROM stored_masters)"]
    for index, seed_no in enumerate(seed_numbers):
        seed_sql = PATIENT_CASCADE.founded(
            "batch", f"m{index}", *(SEED_1, SEED_2, SEED_3)[seed_no - 1], ""
        )
        ctes.append(
            f"m{index + 1} AS (SELECT * FROM m{index} UNION ALL SELECT *, {seed_no} FROM ({seed_sql}))"
        )
    return f"""{_BATCH_CTE}, {", ".join(ctes)}
        SELECT id AS master_id, seed_no, {ATTRIBUTE_COLUMNS}, last_modified_ts FROM m{len(seed_numbers)} WHERE seed_no > 0"""


MATCH_IDENTIFIER = _match(KEYS[1])
MATCH_NAME_DOB_POSTCODE = _match(KEYS[2])
MATCH_EMAIL_DOB = _match(KEYS[3])

MATCH_RULES = f"{INPUTS} SELECT * FROM rule_matches"

ASSIGN_LINKS = f"""{_BATCH_CTE}, pairs AS ({PATIENT_CASCADE.pairs("batch", "master_previous", KEYS[2])})
    SELECT l.id AS link_id, l.uid, coalesce(c.master_id, l.master_id) AS master_id,
        CASE WHEN c.uid IS NULL THEN l.last_modified_ts ELSE c.last_modified_ts END AS last_modified_ts,
        c.uid IS NOT NULL AS matched,
        (SELECT count(*) FROM batch b WHERE b.uid = l.uid AND c.uid IS NULL) AS records_left
    FROM patient_links l LEFT JOIN ({PATIENT_CASCADE.chosen("pairs")}) c ON c.uid = l.uid
    WHERE source_id = 2
"""

REMOVE_MATCHED = f"""{_BATCH_CTE}
    SELECT * FROM batch
    WHERE uid NOT IN (SELECT uid FROM ({PATIENT_CASCADE.pairs("batch", "master_previous", KEYS[1])}))
"""

APPLY_SURVIVORSHIP = f"""{_BATCH_CTE}, pairs AS ({PATIENT_CASCADE.pairs("batch", "master_previous", KEYS[3])})
    SELECT id AS master_id, {of("s")}, s.last_modified_ts,
        s.last_modified_ts IS DISTINCT FROM m.last_modified_ts AS updated
    FROM ({PATIENT_CASCADE.survivors("master_previous", "pairs", "")}) s JOIN master_previous m USING (id)
"""

ASSIGN_IDS = f"""{INPUTS}
    SELECT source_id, uid, row_number() OVER (ORDER BY source_id, uid) AS id FROM records GROUP BY 1, 2
"""

SEED_BY_IDENTIFIER = _seed_masters_sql(1)
SEED_BY_NAME_DOB_POSTCODE = _seed_masters_sql(2)
SEED_BY_EMAIL_DOB = _seed_masters_sql(3)
SEED_MASTERS = _seed_masters_sql(1, 2, 3)

RESOLVE_BATCH = f"""{_BATCH_CTE}, {PATIENT_CASCADE.run("c", "SELECT * FROM batch", "stored_masters", "")}
    SELECT uid, step_no, master_id, {of("m")}, m.last_modified_ts AS master_ts
    FROM (SELECT DISTINCT uid FROM batch)
    LEFT JOIN c_linked USING (uid) LEFT JOIN c_masters m ON m.id = master_id
"""
