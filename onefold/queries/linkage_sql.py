"""DuckDB SQL for transitive groups, spelling suggestions and match weights."""

from onefold.queries.workspace_sql import (
    ATTRIBUTES,
    INPUTS,
    KEYS,
    ATTRIBUTE_COLUMNS,
    complete,
)


def _transitive_closure_sql(rows: str, *within: str) -> str:
    """Defines ``grouped``: each ``node`` of ``rows`` with the least one that it reaches through shared keys."""
    edges = " UNION ".join(
        f"SELECT a.node, b.node AS other FROM {rows} a JOIN {rows} b USING ({', '.join((*within, *key))})"
        for key in KEYS.values()
    )
    return f"""
        edges AS MATERIALIZED (FROM ({edges})),
        reach (node, other) AS (
            SELECT node, node FROM {rows}
            UNION SELECT reach.node, edges.other FROM reach JOIN edges ON edges.node = reach.other),
        grouped AS (SELECT node, min(other) AS least_node, count(*) AS group_size FROM reach GROUP BY node)"""


_NODE_ID_EXPR = "dense_rank() OVER (ORDER BY source_id, uid) AS node"

IDENTITY_CLUSTERS = f"""{INPUTS},
    members AS (SELECT *, {_NODE_ID_EXPR} FROM real_records), {_transitive_closure_sql("members")},
    names AS (SELECT DISTINCT node, source_id, uid FROM members)
    SELECT own.source_id, own.uid, head.source_id AS cluster_source_id, head.uid AS cluster_uid,
        group_size AS cluster_size
    FROM grouped JOIN names own USING (node) JOIN names head ON head.node = least_node
"""

_LATEST_VALUES = ", ".join(
    f"first({name} ORDER BY last_modified_ts DESC NULLS LAST, id) FILTER ({name} IS NOT NULL) AS {name}"
    for name in ATTRIBUTES
)
MERGE_DUPLICATE_MASTERS = f"""{INPUTS},
    members AS (SELECT *, id AS node FROM real_masters), {_transitive_closure_sql("members")},
    merged AS (
        SELECT least_node, {_LATEST_VALUES}, max(last_modified_ts) AS newest,
            sum((SELECT count(*) FROM patient_links WHERE master_id = m.id))::BIGINT AS link_count
        FROM grouped JOIN master_previous m ON id = node GROUP BY least_node)
    SELECT node AS master_id, least_node AS survivor_id, group_size, link_count, {ATTRIBUTE_COLUMNS},
        newest AS last_modified_ts
    FROM grouped JOIN merged USING (least_node)
"""

SPLIT_OVERMERGED_MASTERS = f"""{INPUTS},
    members AS (SELECT r.*, master_id, {_NODE_ID_EXPR} FROM real_records r JOIN sound_links USING (source_id, uid)),
    {_transitive_closure_sql("members", "master_id")}
    SELECT source_id, uid, master_id,
        dense_rank() OVER (PARTITION BY master_id ORDER BY group_size DESC, least_node) AS group_no, group_size
    FROM grouped JOIN (SELECT DISTINCT node, source_id, uid, master_id FROM members) USING (node)
    QUALIFY count(DISTINCT least_node) OVER (PARTITION BY master_id) > 1
"""

# Every true pair. The query may miss a few, so it is compared with this by recall.
ALL_SIMILAR_MASTERS = f"""{INPUTS},
    texts AS (
        SELECT id, lower(concat_ws(' ', first_name, last_name, dob, post_code)) AS text
        FROM real_masters WHERE {complete(KEYS[2])}),
    trigrams AS (
        SELECT *, count(*) OVER (PARTITION BY id) AS size
        FROM (SELECT DISTINCT id, substr(text, unnest(range(1, length(text) - 1)), 3) AS trigram FROM texts))
    SELECT a.id AS master_a, b.id AS master_b, count(*) / (a.size + b.size - count(*)) AS similarity
    FROM trigrams a JOIN trigrams b USING (trigram) WHERE a.id < b.id
    GROUP BY a.id, b.id, a.size, b.size HAVING similarity >= 0.7
"""

FUZZY_MATCH_SUGGESTIONS = f"""{INPUTS},
    candidates AS (
        SELECT source_id, uid, m.id, m.first_name AS known_first, m.last_name AS known_last,
            r.first_name, r.last_name,
            array_to_string(list_distinct(regexp_extract_all(
                lower(r.first_name || r.last_name || m.first_name || m.last_name), '(?s).')), '') AS letters
        FROM (FROM real_records ANTI JOIN rule_matches USING (source_id, uid) WHERE {complete(KEYS[2])}) r
        JOIN (FROM real_masters WHERE {complete(KEYS[2])}) m
            ON r.dob = m.dob AND replace(lower(r.post_code), ' ', '') = replace(lower(m.post_code), ' ', '')),
    -- DuckDB measures edit distance in bytes, so each pair's letters are first mapped to single bytes.
    distances AS (
        SELECT source_id, uid, id, array_to_string([chr(code::INT) FOR code IN range(1, 128)], '') AS bytes,
            levenshtein(translate(lower(first_name), letters, bytes), translate(lower(known_first), letters, bytes))
            + levenshtein(translate(lower(last_name), letters, bytes), translate(lower(known_last), letters, bytes))
            AS edits
        FROM candidates)
    SELECT source_id, uid, first(id ORDER BY edits, id) AS master_id, min(edits)::INT AS distance,
        count(DISTINCT id) AS candidate_count
    FROM distances WHERE edits <= 2 GROUP BY source_id, uid
"""

_BLOCKING_PAIRS = " UNION ".join(
    f"SELECT uid, id FROM (FROM real_records WHERE source_id = 1) JOIN real_masters USING ({block})"
    for block in ("last_name, dob", "last_name, post_code", "dob, post_code")
)
_AGREEMENTS = ", ".join(
    f"CASE r.{name} = m.{name} WHEN true THEN 'agree' WHEN false THEN 'differ' ELSE 'missing' END AS {name}"
    for name in ATTRIBUTES[1:]
)
_PAIRS_CTE = f"""{INPUTS},
    pairs AS (
        SELECT uid, id AS master_id, (r.nhs_number = m.nhs_number)::INT AS label, {_AGREEMENTS}
        FROM ({_BLOCKING_PAIRS}) JOIN (FROM real_records WHERE source_id = 1) r USING (uid)
        JOIN real_masters m USING (id))
"""

# What the learned and the unsupervised model are fitted to.
CANDIDATE_PAIRS = f"{_PAIRS_CTE} SELECT * FROM pairs"

MATCH_WEIGHTS = _PAIRS_CTE + " UNION ALL ".join(
    f"""
    SELECT '{name}' AS attribute_name, '{agreement}' AS agreement,
        count(*) FILTER (label = 1 AND {name} = '{agreement}') AS match_pairs,
        count(*) FILTER (label = 0 AND {name} = '{agreement}') AS nonmatch_pairs,
        (match_pairs + 1) / (count(*) FILTER (label = 1) + 3) AS m_prob,
        (nonmatch_pairs + 1) / (count(*) FILTER (label = 0) + 3) AS u_prob, log2(m_prob / u_prob) AS weight
    FROM pairs"""
    for name in ATTRIBUTES[1:]
    for agreement in ("agree", "differ", "missing")
)
