"""Brute-force reference for entity resolution on Python lists: compares every record with every master at each step."""

from datetime import datetime

ATTRIBUTES = (
    "nhs_number",
    "first_name",
    "last_name",
    "dob",
    "post_code",
    "email_address",
)
VALUES = (*ATTRIBUTES, "last_modified_ts")
KEYS = {
    "1": ("nhs_number",),
    "2": ("first_name", "last_name", "dob", "post_code"),
    "3": ("email_address", "dob"),
}
REQUIRED_NULL_COLUMNS = {
    "1": (),
    "2": ("nhs_number",),
    "3": ("nhs_number", "first_name", "last_name", "post_code"),
}
STEPS = (
    "pass1 pass2 pass3 seed1 pass1 pass2 pass3 seed2 pass2 pass3 seed3 pass3".split()
)


def key_of(row, columns):
    values = tuple(row.get(column) for column in columns)
    return None if None in values else values


def is_after(left, right):
    return left is not None and right is not None and left > right


def latest_timestamp(rows):
    return max(
        (row["last_modified_ts"] for row in rows if row["last_modified_ts"]),
        default=None,
    )


def group_by_key(rows, columns):
    groups = {}
    for row in rows:
        if key_of(row, columns):
            groups.setdefault(key_of(row, columns), []).append(row)
    return groups


def newest(records):
    latest_records = [
        record
        for record in records
        if record["last_modified_ts"] == latest_timestamp(records)
    ]
    return min(
        latest_records,
        key=lambda r: (r["uid"], *((r[name] is None, r[name]) for name in ATTRIBUTES)),
    )


def cascade(batch, masters):
    """Run the match cascade, updating ``masters`` in place; return ``(master_id, timestamp, step_no)`` by uid."""
    links_by_uid = {}
    for step_no, step in enumerate(STEPS, start=1):
        step_type, rule = step[:-1], step[-1]
        if step_type == "seed":
            seed_groups = group_by_key(
                [
                    r
                    for r in batch
                    if all(r[name] is None for name in REQUIRED_NULL_COLUMNS[rule])
                ],
                KEYS[rule],
            )
            first_id = max((master["id"] for master in masters), default=0) + 1
            for master_id, key in enumerate(sorted(seed_groups), start=first_id):
                masters.append(
                    {
                        "id": master_id,
                        **{name: newest(seed_groups[key])[name] for name in VALUES},
                    }
                )
            continue

        unmatched_by_key = group_by_key(batch, KEYS[rule])
        for master in sorted(masters, key=lambda master: master["id"]):
            matches = unmatched_by_key.get(key_of(master, KEYS[rule]), [])
            for (uid,), uid_records in group_by_key(matches, ["uid"]).items():
                links_by_uid.setdefault(
                    uid, (master["id"], latest_timestamp(uid_records), step_no)
                )
            if is_after(latest_timestamp(matches), master["last_modified_ts"]):
                latest_record = newest(matches)
                master.update(
                    {
                        name: latest_record[name]
                        for name in VALUES
                        if latest_record[name] is not None
                    }
                )
        batch = [record for record in batch if record["uid"] not in links_by_uid]
    return links_by_uid


def run(records, masters, links, enabled=(1, 2)):
    """Run watermark-based resolution once. ``links`` maps ``(source_id, uid)`` to ``[master_id, timestamp]``."""
    for key, uid_records in group_by_key(records, ["source_id", "uid"]).items():
        admitted = [record for record in uid_records if record["admitted"]]
        if key in links and is_after(latest_timestamp(uid_records), links[key][1]):
            links[key][1] = latest_timestamp(uid_records)
        elif key not in links and admitted:
            links[key] = [None, latest_timestamp(admitted)]

    for source_id in enabled:
        source_links = {
            uid: link for (source, uid), link in links.items() if source == source_id
        }
        linked_ids = {master_id for master_id, _ in source_links.values()}
        watermark = latest_timestamp(
            [master for master in masters if master["id"] in linked_ids]
        ) or datetime(1900, 1, 1)
        pending_uids = {
            uid
            for uid, (master_id, ts) in source_links.items()
            if master_id is None or is_after(ts, watermark)
        }
        batch = [
            record
            for record in records
            if record["source_id"] == source_id and record["uid"] in pending_uids
        ]
        for uid, (master_id, ts, _) in cascade(batch, masters).items():
            links[source_id, uid] = [master_id, ts]
