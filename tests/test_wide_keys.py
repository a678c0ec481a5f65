"""Tests for high-precision decimal keys that share the same leading digits."""

from decimal import Decimal

from onefold.functions.frames import first_per_key, create_literal_df
from onefold.operators.groups import add_group_aggregates
from tests.helpers import row_multiset, executed_plan


def test_wide_decimal_keys_are_sorted_by_hash_and_grouped_by_exact_value(spark):
    keys = [None, *(Decimal(10**37 + offset) for offset in range(5))]
    df = create_literal_df(
        spark,
        [(key, value) for key in keys for value in (1, 2)],
        "id decimal(38, 0), value int",
    )
    deduplicated_df = first_per_key(df, ["id"], ["value DESC"])
    totals_df = add_group_aggregates(df, ["id"], {"total": "sum(value)"}, hot=None)
    assert row_multiset(deduplicated_df) == row_multiset((key, 2) for key in keys)
    assert row_multiset(totals_df) == row_multiset(
        (key, value, key and 3) for key in keys for value in (1, 2)
    )
    assert "Sort [id#" not in executed_plan(deduplicated_df) + executed_plan(totals_df)
