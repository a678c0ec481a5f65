"""Tests that bucketed extracts are read without a shuffle, using synthetic rows."""

from dataclasses import replace

import pytest

from onefold import Catalog
from onefold.domains.patient import HOSPITAL, PATIENT_EXTRACT
from onefold.operators.metadata import build_entity_spine
from onefold.sources.buckets import append_bucketed
from tests.helpers import (
    row_multiset,
    make_catalog,
    day,
    executed_plan,
    make_df,
    make_state,
)

TABLE = replace(PATIENT_EXTRACT, name="bucketed_patient")


def test_current_view_and_link_join_do_not_shuffle_bucketed_extract(spark, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    batches = [
        [
            {"id": key, "extract_ts": day(n), "post_code": f"P{n}"}
            for key in (None, 7, -n)
        ]
        for n in (2, 1)
    ]
    for rows in batches:
        append_bucketed(make_df(spark, rows, TABLE.schema), TABLE, buckets=8)
    current_df = Catalog(spark, None, (TABLE,)).view("view_bucketed_patient")
    assert row_multiset(current_df) == row_multiset(
        make_catalog(spark, patient=sum(batches, [])).view("view_patient")
    )
    assert "Exchange" not in executed_plan(current_df)

    state = make_state(
        spark,
        [{"id": 1}],
        [(1, uid, 1) for uid in ("7", "07", " 7", "+7", "-1", "C7", "9" * 30, None)],
    )
    spine_df = build_entity_spine(state, current_df, HOSPITAL).select(
        "pl.uid", "root.post_code"
    )
    assert row_multiset(spine_df) == row_multiset([("7", "P2"), ("-1", "P1")])
    # Skip plan lines starting with a colon, which belong to the other side of the join.
    root_plan = " ".join(
        line
        for line in executed_plan(spine_df).splitlines()
        if not line.lstrip().startswith(":")
    )
    assert "Bucketed: true" in root_plan and "Exchange" not in root_plan
