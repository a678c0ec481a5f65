"""DuckDB SQL for the data quality reports."""

from onefold.queries.workspace_sql import (
    ATTRIBUTES,
    INPUTS,
    KEYS,
    PLACEHOLDERS,
    complete,
    matches,
)

_MAX_LENGTHS = {
    "first_name": 100,
    "last_name": 100,
    "post_code": 100,
    "email_address": 320,
}


def _text_profile_sql(column: str) -> str:
    if column not in _MAX_LENGTHS:
        return "0::BIGINT AS blank_count, 0::BIGINT AS padded_count, 0::BIGINT AS too_long_count"
    is_blank = f"regexp_full_match({column}, ' *')"
    return f"""count(*) FILTER ({is_blank}),
        count(*) FILTER (NOT {is_blank} AND ({column} LIKE ' %' OR {column} LIKE '% ')),
        count(*) FILTER (length({column}) > {_MAX_LENGTHS[column]})"""


SOURCE_PROFILE = INPUTS + " UNION ALL ".join(f"""
    SELECT source_id, '{name}' AS attribute_name, count(*) AS record_count,
        count(*) - count({name}) AS null_count, {_text_profile_sql(name)},
        count(*) FILTER ({name} = {PLACEHOLDERS[name]}) AS placeholder_count,
        count(DISTINCT {name}) AS distinct_count
    FROM records GROUP BY source_id""" for name in ATTRIBUTES)

HOT_MATCH_KEYS = INPUTS + " UNION ALL ".join(
    f"""
    SELECT {key_no} AS key_no, (row_number() OVER (ORDER BY uid_count DESC, {columns}))::INT AS rank_no,
        concat_ws('|', {columns}) AS key_value, uid_count, coalesce(masters, 0) AS master_count,
        uid_count * coalesce(masters, 0) AS pair_count
    FROM (SELECT {columns}, count(DISTINCT (source_id, uid)) AS uid_count FROM records GROUP BY ALL)
    LEFT JOIN (SELECT {columns}, count(*) AS masters FROM master_previous GROUP BY ALL) USING ({columns})
    WHERE {complete(key)} QUALIFY rank_no <= 20"""
    for key_no, key in KEYS.items()
    for columns in [", ".join(key)]
)

AMBIGUOUS_MATCHES = f"""{INPUTS}
    SELECT source_id, uid, if(count(DISTINCT master_id) > 1, 'keys_disagree', 'shared_key') AS kind,
        min(master_id) FILTER (key_no = 1) AS key1_master_id,
        min(master_id) FILTER (key_no = 2) AS key2_master_id,
        min(master_id) FILTER (key_no = 3) AS key3_master_id, max(master_count) AS max_master_count
    FROM rule_matches GROUP BY source_id, uid HAVING count(DISTINCT master_id) > 1 OR max(master_count) > 1
"""

_WHITE_SPACE = r"[ \t\r\n\x{00A0}]"
_CLEANED_COLUMNS = ", ".join(
    f"nullif(regexp_replace(lower(nfc_normalize({name})), '{_WHITE_SPACE}', '', 'g'), '') AS {name}"
    for name in _MAX_LENGTHS
)
CLEANED_MATCH_GAIN = f"""{INPUTS},
    clean_records AS (SELECT * REPLACE ({_CLEANED_COLUMNS}) FROM real_records),
    clean_masters AS (SELECT * REPLACE ({_CLEANED_COLUMNS}) FROM real_masters),
    compared AS (
        SELECT source_id, key_no, e.master_id AS exact, c.master_id AS cleaned
        FROM rule_matches e FULL JOIN ({matches("clean_records", "clean_masters")}) c
            USING (source_id, uid, key_no))
    SELECT source_id::BIGINT AS source_id, key_no, count(exact) AS exact_uids, count(cleaned) AS cleaned_uids,
        count(cleaned) FILTER (exact IS NULL) AS gained_uids, count(exact) FILTER (cleaned IS NULL) AS lost_uids
    FROM (SELECT source_id, unnest([1, 2, 3]) AS key_no FROM (VALUES (1), (2), (3)) sources (source_id))
    LEFT JOIN compared USING (source_id, key_no) GROUP BY 1, 2
"""

SOURCE_OVERLAP = """
    SELECT source_ids, count(*) AS master_count, sum(links)::BIGINT AS link_count,
        count(*) FILTER (links > sources) AS masters_with_duplicates
    FROM (
        SELECT coalesce(array_to_string(list_sort(list_distinct(list(source_id))), ','), '') AS source_ids,
            count(l.id) AS links, count(DISTINCT source_id) AS sources
        FROM master_previous m LEFT JOIN patient_links l ON l.master_id = m.id GROUP BY m.id)
    GROUP BY source_ids
"""

ORPHANED_STATE = f"""{INPUTS},
    backed AS (FROM patient_links SEMI JOIN records USING (source_id, uid))
    SELECT 'link_without_record' AS kind, id, NULL::BIGINT AS link_count, last_modified_ts
    FROM patient_links ANTI JOIN backed USING (id)
    UNION ALL
    SELECT if(count(l.id) = 0, 'master_without_link', 'master_without_record'), m.id, count(l.id),
        m.last_modified_ts
    FROM master_previous m LEFT JOIN patient_links l ON l.master_id = m.id
    WHERE NOT EXISTS (SELECT 1 FROM backed WHERE backed.master_id = m.id) GROUP BY m.id, m.last_modified_ts
"""

_NHS_NUMBERS_CTE = f"""{INPUTS},
    numbers AS (
        SELECT DISTINCT master_id, l.id AS link_id, nhs_number
        FROM real_records JOIN sound_links l USING (source_id, uid) WHERE nhs_number IS NOT NULL)
"""

IDENTIFIER_CONFLICTS = f"""{_NHS_NUMBERS_CTE}
    SELECT master_id, count(DISTINCT n.nhs_number) AS number_count, count(DISTINCT link_id) AS link_count,
        first(n.nhs_number ORDER BY holders DESC, n.nhs_number) AS leading_number, m.nhs_number AS master_number
    FROM (SELECT *, count(*) OVER (PARTITION BY master_id, nhs_number) AS holders FROM numbers) n
    JOIN master_previous m ON m.id = master_id
    GROUP BY master_id, m.nhs_number HAVING number_count > 1
"""

LINKAGE_QUALITY = f"""{_NHS_NUMBERS_CTE},
    certain AS (FROM numbers QUALIFY count(*) OVER (PARTITION BY link_id) = 1)
    SELECT *, both_pairs / nullif(same_master_pairs, 0) AS pair_precision,
        both_pairs / nullif(same_number_pairs, 0) AS pair_recall
    FROM (SELECT
        (SELECT count(*) FROM certain) AS link_count,
        (SELECT count(*) FROM certain a JOIN certain b USING (master_id) WHERE a.link_id < b.link_id)
            AS same_master_pairs,
        (SELECT count(*) FROM certain a JOIN certain b USING (nhs_number) WHERE a.link_id < b.link_id)
            AS same_number_pairs,
        (SELECT count(*) FROM certain a JOIN certain b USING (master_id, nhs_number)
            WHERE a.link_id < b.link_id) AS both_pairs)
"""

_SUPPORTING_RECORD_ORDER = "ORDER BY r.last_modified_ts DESC NULLS LAST, source_id, uid"
ATTRIBUTE_LINEAGE = f"""{INPUTS},
    linked AS (SELECT r.*, master_id FROM records r JOIN patient_links USING (source_id, uid))
""" + " UNION ALL ".join(
    f"""
    SELECT m.id AS master_id, '{name}' AS attribute_name, count(*) FILTER (r.{name} = m.{name}) AS agreeing,
        count(*) FILTER (r.{name} != m.{name}) AS disagreeing,
        first(source_id {_SUPPORTING_RECORD_ORDER}) FILTER (r.{name} = m.{name}) AS source_id,
        first(uid {_SUPPORTING_RECORD_ORDER}) FILTER (r.{name} = m.{name}) AS uid,
        first(r.last_modified_ts {_SUPPORTING_RECORD_ORDER}) FILTER (r.{name} = m.{name}) AS record_ts
    FROM master_previous m LEFT JOIN linked r ON r.master_id = m.id WHERE m.{name} IS NOT NULL GROUP BY m.id"""
    for name in ATTRIBUTES
)
