"""DuckDB SQL for the link and staging queries."""

from onefold.queries.workspace_sql import (
    HAS_MATCH_KEY,
    INPUTS,
    ATTRIBUTE_COLUMNS,
    watermark,
)

CONFORM_SOURCE = f"{INPUTS} SELECT * FROM records WHERE source_id = 1"

CONFORM_SOURCES = f"{INPUTS} SELECT * EXCLUDE (admitted) FROM records"

DISCOVER_LINKS = (
    f"{INPUTS} SELECT * EXCLUDE (action) FROM registry WHERE action = 'inserted'"
)

REFRESH_LINKS = (
    f"{INPUTS} SELECT * EXCLUDE (action) FROM registry WHERE action != 'inserted'"
)

CREATE_LINKS = f"""{INPUTS}
    SELECT source_id, uid, id AS link_id, master_id, last_modified_ts, action FROM registry
"""

SOURCE_WATERMARK = " UNION ALL ".join(
    f"""SELECT {source_id}::BIGINT AS source_id,
            {watermark("master_previous", "patient_links", source_id)} AS watermark, count(*) AS master_count
        FROM master_previous
        WHERE id IN (SELECT master_id FROM patient_links WHERE source_id = {source_id} AND uid IS NOT NULL)"""
    for source_id in (1, 2, 3)
)

_STAGED_RECORDS = f"""
    SELECT l.id AS link_id, source_id, uid, r.last_modified_ts, {ATTRIBUTE_COLUMNS}
    FROM records r JOIN registry l USING (source_id, uid) JOIN ({SOURCE_WATERMARK}) USING (source_id)
    WHERE l.master_id IS NULL OR l.last_modified_ts > watermark
"""
_IS_REJECTED = f"CASE WHEN source_id = 3 THEN coalesce(first_name = 'TEST', false) ELSE NOT {HAS_MATCH_KEY} END"

SELECT_CHANGED = f"{INPUTS} {_STAGED_RECORDS}"

DROP_UNMATCHABLE = (
    f"{INPUTS} SELECT * EXCLUDE (admitted) FROM records WHERE NOT ({_IS_REJECTED})"
)

STAGE_CHANGES = f"{INPUTS} SELECT * EXCLUDE (link_id), {_IS_REJECTED} AS rejected FROM ({_STAGED_RECORDS})"
