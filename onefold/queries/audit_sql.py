"""DuckDB reference SQL for the audit queries."""

from onefold.queries.runs_sql import FIRST_RUN, INCREMENTAL_RUN
from onefold.queries.workspace_sql import ATTRIBUTES, HAS_MATCH_KEY

_SOURCES = ((1, "run_hospital"), (2, "run_clinic"))

MASTER_CHANGE_FEED = INCREMENTAL_RUN + " UNION ALL ".join(
    f"""
    SELECT n.id AS master_id, '{name}' AS attribute_name, if(o.id IS NULL, 'insert', 'update') AS change_type,
        o.{name}::VARCHAR AS old_value, n.{name}::VARCHAR AS new_value, n.last_modified_ts AS master_ts
    FROM run_masters n LEFT JOIN master_previous o ON o.id = n.id WHERE n.{name} IS DISTINCT FROM o.{name}"""
    for name in ATTRIBUTES
)

LINK_MOVES = f"""{INCREMENTAL_RUN}
    SELECT source_id, uid, o.master_id AS old_master_id, n.master_id AS new_master_id,
        n.master_id NOT IN (SELECT id FROM master_previous) AS to_new_master,
        coalesce(remaining.links, 0) AS old_links_left
    FROM patient_links o JOIN run_links n USING (source_id, uid)
    LEFT JOIN (SELECT master_id, count(*) AS links FROM run_links GROUP BY 1) remaining
        ON remaining.master_id = o.master_id
    WHERE o.master_id != n.master_id
"""

MISSED_CHANGES = INCREMENTAL_RUN + " UNION ALL ".join(
    f"""
    SELECT source_id, uid, o.master_id, o.last_modified_ts AS stored_ts, r.last_modified_ts AS source_ts,
        (SELECT watermark FROM {prefix}_mark) AS watermark
    FROM patient_links o JOIN registry r USING (source_id, uid)
    WHERE source_id = {source_id} AND action = 'advanced' AND uid NOT IN (SELECT uid FROM {prefix}_staged)"""
    for source_id, prefix in _SOURCES
)

MATCH_STEP_YIELD = INCREMENTAL_RUN + " UNION ALL ".join(
    f"""
    SELECT {source_id}::BIGINT AS source_id, {step} AS step_no,
        (SELECT count(DISTINCT uid) FROM {prefix}_b{step - 1} ANTI JOIN {prefix}_b{step} USING (uid)) AS uids_linked,
        count(*) FILTER (n.last_modified_ts > o.last_modified_ts) AS masters_updated,
        count(*) FILTER (o.id IS NULL) AS masters_founded,
        (SELECT count(DISTINCT uid) FROM {prefix}_b{step}) AS uids_left
    FROM {prefix}_m{step} n LEFT JOIN {prefix}_m{step - 1} o ON o.id = n.id"""
    for source_id, prefix in _SOURCES
    for step in range(1, 13)
)

_MISSING_ATTRIBUTES = ", ".join(
    f"CASE WHEN count({name}) = 0 THEN '{name}' END" for name in ATTRIBUTES
)
UNRESOLVED_WORKLIST = f"""{INCREMENTAL_RUN}
    SELECT l.source_id, l.uid,
        CASE WHEN count(r.uid) = 0 THEN 'no_record' WHEN l.source_id = 3 THEN 'disabled'
            WHEN NOT bool_or({HAS_MATCH_KEY}) THEN 'unmatchable' ELSE 'no_seed' END AS reason,
        count(r.uid) AS record_count,
        CASE WHEN count(r.uid) > 0 THEN concat_ws(',', {_MISSING_ATTRIBUTES}) END AS missing_attributes
    FROM run_links l LEFT JOIN records r ON r.source_id = l.source_id AND r.uid = l.uid
    WHERE master_id IS NULL GROUP BY l.source_id, l.uid
"""

REBUILD_ID_MAP = f"""{FIRST_RUN},
    id_pairs AS (
        SELECT o.master_id AS old_master_id, n.master_id AS new_master_id, count(*) AS shared_links,
            count(*) OVER (PARTITION BY o.master_id) AS new_ids,
            count(*) OVER (PARTITION BY n.master_id) AS old_ids
        FROM patient_links o JOIN run_links n USING (source_id, uid)
        WHERE o.master_id IS NOT NULL AND n.master_id IS NOT NULL GROUP BY o.master_id, n.master_id)
    SELECT old_master_id, new_master_id, shared_links,
        CASE WHEN new_ids = 1 AND old_ids = 1 THEN 'same' WHEN old_ids = 1 THEN 'split'
            WHEN new_ids = 1 THEN 'merged' ELSE 'mixed' END AS relation,
        row_number() OVER (PARTITION BY old_master_id ORDER BY shared_links DESC, new_master_id) = 1
            AS is_successor
    FROM id_pairs
"""
