"""Tests for data steward decisions, using synthetic scenario data."""

import pytest

from onefold import run_domain
from onefold.functions.frames import create_literal_df
from onefold.operators.stewardship import DECISION_SCHEMA, review_decisions
from tests import scenario
from tests.helpers import ATTRIBUTES, row_multiset, day, make_state, write_tables

LINK_COLUMNS = ("source_id", "uid", "master_id")


@pytest.fixture(scope="module")
def before(spark):
    masters = [
        dict(zip(("id", *ATTRIBUTES, "last_modified_ts"), row[:-1], strict=True))
        for row in scenario.MASTERS
    ]
    return make_state(spark, masters, scenario.LINKS)


@pytest.fixture(scope="module")
def inputs(spark, tmp_path_factory):
    """Write input tables where client 2 shares master 1's identifier and has an update newer than every master."""
    updated_client = {**scenario.CLIENTS[1], "surname": "Ray-Lee", "lmd": day(9)}
    tables = {**scenario.TABLES, "clinic_client": [*scenario.CLIENTS, updated_client]}
    return write_tables(spark, tmp_path_factory.mktemp("inputs"), **tables)


def test_invalid_decisions_have_rejection_reasons(spark, before):
    expected_reasons = {
        (1, "1", "assign", 2): None,
        (1, "1", "assign", 99): "no_master",
        (1, "2", "assign", None): "no_master",
        (1, "3", "assign", 1): "conflicting",
        (1, "3", "release", None): "conflicting",
        (1, "4", "merge", 1): "unknown_decision",
        (1, "4", None, 1): "unknown_decision",
        (1, "04", "assign", 1): "no_link",
        (None, None, "release", None): "no_link",
    }
    reviewed_df = review_decisions(
        create_literal_df(
            spark, [*expected_reasons, *expected_reasons], DECISION_SCHEMA
        ),
        before.links,
        before.master,
    )
    assert row_multiset(reviewed_df.drop("moves")) == row_multiset(
        (*decision, reason) for decision, reason in expected_reasons.items()
    )
