"""Tests that streaming uses key lookups instead of full scans and matches batch results. All data is synthetic."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from onefold import PATIENT
from onefold.functions.frames import create_literal_df, union_all
from onefold.operators.metadata import source_metadata
from onefold.operators.migration import migrate_master
from onefold.operators.picking import KeyFilter
from onefold.operators.resolution import resolve_sources
from onefold.operators.staging import conform_sources
from tests.helpers import row_multiset, make_df

DOMAIN = PATIENT.only("hospital", "clinic")
CLIENT_COLUMNS = ("nnn", "forename", "surname", "dob", "post_code", "email", "lmd")
PATIENT_COLUMNS = (
    "nhs_number",
    "first_name",
    "last_name",
    "date_of_birth",
    "post_code",
    "email_address",
    "last_modified",
)


def write_landing_tables(job, **tables):
    """Append to each landing table from a list of dicts or a DataFrame with a subset of its columns."""
    for table_name, data in tables.items():
        schema = PATIENT.table(table_name).schema
        dfs = (
            [make_df(job.spark, data, schema)]
            if isinstance(data, list)
            else [make_df(job.spark, [], schema), data]
        )
        union_all(dfs).write.mode("append").parquet(f"{job.landing}/{table_name}")


@pytest.mark.parametrize("pushed_keys", [0, 500])
def test_key_filter_selects_same_rows_with_pushdown_or_join(
    spark, monkeypatch, pushed_keys
):
    monkeypatch.setattr("onefold.operators.picking.PUSHED_KEYS", pushed_keys)
    rows = [
        (number, text) for number in (None, *range(40)) for text in (None, "a", "it's")
    ] * 2
    df = create_literal_df(spark, rows, "number bigint, text string")
    for keys in (
        [],
        [(None, "a"), (3, None), (3, None), (99, "z")],
        [(number, "it's") for number in range(0, 70, 2)],
    ):
        key_filter = KeyFilter(
            create_literal_df(spark, keys, "number bigint, text string")
        )
        assert (
            row_multiset(key_filter.pick(df))
            == row_multiset(row for row in rows if row in keys)
            == row_multiset(rows) - row_multiset(key_filter.omit(df))
        )
        filtered_df = KeyFilter(key_filter.rows.selectExpr("number + 1 AS next")).pick(
            df, F.col("number") + 1
        )
        assert row_multiset(filtered_df) == row_multiset(
            row for row in rows if row[0] in dict(keys)
        )
