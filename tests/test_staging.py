"""Tests for source mapping, links, watermarks and staging, using synthetic data."""

from datetime import date, datetime

from onefold import PATIENT
from onefold.domains.patient import PORTAL
from onefold.functions.frames import create_literal_df
from onefold.operators.links import create_links
from onefold.operators.staging import (
    changed_since,
    conform_sources,
    split_unmatchable,
    select_changed,
    compute_source_watermarks,
)
from onefold.specs import LINK_SCHEMA
from tests.helpers import row_multiset, make_catalog, day, make_records_df, make_state


def test_portal_birth_dates_must_be_valid_and_strictly_formatted(spark):
    raw_dates = [
        "1980-02-29",
        "1981-02-29",
        "1980",
        "1980-2-9",
        " 1980-02-29",
        "1980-02-29\n",
        "unknown",
        "",
        None,
    ]
    accounts = [
        {"account_ref": str(index), "birth_date": raw_date}
        for index, raw_date in enumerate(raw_dates)
    ]
    records = conform_sources(
        make_catalog(spark, portal_account=[*accounts, {"birth_date": raw_dates[0]}]),
        PATIENT,
    )
    assert [row.dob for row in records.orderBy("uid").collect()] == [
        date(1980, 2, 29)
    ] + [None] * 8


def test_link_eligibility_uses_only_latest_record_version(spark):
    versions = [
        {"id": 1, "extract_ts": day(1)},
        {"id": 1, "extract_ts": day(2), "date_of_death": date(2024, 1, 1)},
    ]
    records = conform_sources(make_catalog(spark, patient=versions), PATIENT)
    assert create_links(make_state(spark, [], []).links, records, PATIENT).isEmpty()


def test_watermarks_are_derived_from_master_timestamps(spark):
    masters = [
        {"id": 1, "last_modified_ts": day(5)},
        {"id": 2},
        {"id": 3, "last_modified_ts": day(9)},
    ]
    state = make_state(
        spark,
        masters,
        [(1, "a", 1), (1, "b", 1), (1, None, 3), (2, "a", 2), (3, "a", 77)],
    )
    assert row_multiset(
        compute_source_watermarks(state.master, state.links, PATIENT.sources)
    ) == row_multiset(
        [(1, day(5), 1), (2, datetime(1900, 1, 1), 1), (3, datetime(1900, 1, 1), 0)]
    )


def test_staging_has_microsecond_precision_in_dst_gap(spark):
    watermark = datetime(2024, 3, 10, 2, 30, 0, 1)
    timestamps = {
        "at": watermark,
        "after": watermark.replace(microsecond=2),
        "undated": None,
    }
    links = [(1, 5, 1, uid, ts, None) for uid, ts in timestamps.items()] + [
        (2, None, 1, "open", None, None)
    ]
    records = make_records_df(
        spark, [{"uid": uid} for uid in (*timestamps, "after", "open", "unlinked")]
    )
    staged_df = select_changed(
        records, create_literal_df(spark, links, LINK_SCHEMA), changed_since(watermark)
    )
    assert sorted(row.uid for row in staged_df.collect()) == ["after", "after", "open"]


def test_records_are_rejected_only_when_predicate_is_true(spark):
    records = make_records_df(
        spark, [{"first_name": name} for name in ("TEST", "Test", None)]
    )
    valid_df, rejected_df = split_unmatchable(records, PORTAL)
    assert {row.first_name for row in valid_df.collect()} == {"Test", None}
    assert [row.first_name for row in rejected_df.collect()] == ["TEST"]
