"""Tests for the match cascade using synthetic person records."""

from datetime import date

import pytest

from onefold import EMPLOYEE, PATIENT
from onefold.operators.cascade import build_cascade_steps, resolve_batch
from tests import brute_force
from tests.helpers import (
    row_multiset,
    day,
    collect_dicts,
    make_master_df,
    make_records_df,
)

ADA = {
    "first_name": "Ada",
    "last_name": "Okoro",
    "dob": date(1980, 1, 1),
    "post_code": "P1",
}


def resolve(spark, records, masters=(), **options):
    return resolve_batch(
        make_records_df(spark, records),
        make_master_df(spark, masters),
        PATIENT,
        "test",
        **options,
    )


def collect_assignments(resolution):
    return {
        row.uid: (row.master_id, row.step_no)
        for row in resolution.assignments.collect()
    }


def test_step_order_for_three_and_two_rules():
    def get_step_labels(domain):
        steps = build_cascade_steps(domain.rules)
        return [
            f"{'seed' if step.is_seed else 'pass'}{domain.rules.index(step.rule) + 1}"
            for step in steps
        ]

    assert get_step_labels(PATIENT) == brute_force.STEPS
    assert (
        get_step_labels(EMPLOYEE) == "pass1 pass2 seed1 pass1 pass2 seed2 pass2".split()
    )


def test_later_pass_uses_match_keys_updated_by_earlier_pass(spark):
    master = {"id": 1, "nhs_number": 1, **ADA, "last_modified_ts": day(1)}
    address_update = {
        "uid": "x",
        "nhs_number": 1,
        **ADA,
        "post_code": "P2",
        "last_modified_ts": day(2),
    }
    at_new_address = {"uid": "y", **ADA, "post_code": "P2", "last_modified_ts": day(1)}
    at_old_address = {"uid": "z", **ADA, "last_modified_ts": day(1)}
    result = resolve(spark, [address_update, at_new_address, at_old_address], [master])
    assert collect_assignments(result) == {"x": (1, 1), "y": (1, 2), "z": (2, 9)}


def test_master_updated_with_identifier_takes_precedence_over_seeded_master(spark):
    master = {"id": 1, **ADA, "last_modified_ts": day(1)}
    full_record = {"uid": "x", "nhs_number": 5, **ADA, "last_modified_ts": day(2)}
    id_only_record = {"uid": "y", "nhs_number": 5, "last_modified_ts": day(3)}
    result = resolve(spark, [full_record, id_only_record], [master])
    assert collect_assignments(result) == {"x": (1, 2), "y": (1, 5)}
    assert row_multiset(
        result.master.select("id", "nhs_number", "first_name")
    ) == row_multiset([(1, 5, "Ada"), (2, 5, None)])


def test_resolution_depends_on_batch_boundaries(spark):
    first = {"uid": "1", "nhs_number": 1, **ADA, "last_modified_ts": day(1)}
    second = {"uid": "2", "nhs_number": 2, **ADA, "last_modified_ts": day(2)}
    single_batch_df = resolve(spark, [first, second]).master
    incremental_df = resolve(
        spark, [second], collect_dicts(resolve(spark, [first]).master)
    ).master
    assert row_multiset(single_batch_df.select("id", "nhs_number")) == row_multiset(
        [(1, 1), (2, 2)]
    )
    assert row_multiset(incremental_df.select("id", "nhs_number")) == row_multiset(
        [(1, 2)]
    )


def test_links_to_lowest_master_id_and_updates_all_older_matches(spark):
    timestamps = {4: day(1), 7: day(1), 8: day(2), 9: None}
    masters = [
        {"id": master_id, **ADA, "last_modified_ts": ts}
        for master_id, ts in timestamps.items()
    ]
    result = resolve(
        spark,
        [{"uid": "x", **ADA, "email_address": "", "last_modified_ts": day(2)}],
        masters,
    )
    assert collect_assignments(result) == {"x": (4, 2)}
    assert row_multiset(
        result.master.select("id", "email_address", "last_modified_by")
    ) == row_multiset(
        [(4, "", "test"), (7, "", "test"), (8, None, None), (9, None, None)]
    )


def test_new_masters_use_defaults_and_skip_reserved_ids(spark):
    [new_master] = resolve(
        spark, [{"uid": "x", **ADA}], reserved_ids=40
    ).master.collect()
    assert (
        new_master.id,
        new_master.is_deceased,
        new_master.is_mental_health_record,
    ) == (41, False, True)
