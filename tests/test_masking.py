"""Tests for column masking and masking policies, using synthetic values."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from onefold import ConfigError, Exemption, MaskPolicy, Reader, TableStore, masked_view
from onefold.domains.patient import HOSPITAL
from onefold.functions.frames import create_literal_df
from onefold.operators.cascade import resolve_batch
from onefold.operators.masking import tag_columns
from onefold.operators.matching import apply_survivorship, seed_masters
from onefold.plans.sharing import export_activity
from tests.helpers import row_multiset, make_catalog, make_state

MASKED_VALUE = "***MASKED***"


def collect_masked_values(spark, data_type, tag, values, **options):
    masked_df = masked_view(
        create_literal_df(spark, zip(values), f"value {data_type}"),
        {"value": tag},
        **options,
    )
    assert masked_df.dtypes == [("value", data_type)]
    return [row.value for row in masked_df.collect()]


@pytest.mark.parametrize(
    ("data_type", "tag", "expected"),
    [
        ("string", "DEFAULT", {"AB1 2CD": MASKED_VALUE, None: MASKED_VALUE}),
        ("string", "DEFAULT_FIRSTNAME", {"Ann": MASKED_VALUE}),
        (
            "string",
            "DEFAULT_INITIAL",
            {"john SMITH": "J*** S****", "mary-jane": "M***-****", "zoë": "Z*ë"},
        ),
        (
            "string",
            "DEFAULT_INITIAL",
            {"AB1 2CD": "A** ***", " a\tb  c": " A\t*  C", "": "", None: None},
        ),
        ("int", "DEFAULT", {42: 0, None: 0}),
        (
            "bigint",
            "DEFAULT_KEEPLENGTH",
            {7: 70, 42: 40, 123: 103, 1234567891: 1000000001, None: None},
        ),
        (
            "bigint",
            "DEFAULT_KEEPLENGTH",
            {-123: -3, -5: 0, 0: 0, 2**63 - 1: 9 * 10**18 + 7, -(2**63): -8},
        ),
        (
            "decimal(38,0)",
            "DEFAULT_KEEPLENGTH",
            {Decimal("8" * 38): Decimal("8" + "0" * 36 + "8")},
        ),
        (
            "date",
            "DEFAULT_EMAIL",
            dict.fromkeys([date(1980, 1, 1), None], date(1900, 1, 1)),
        ),
        (
            "timestamp_ntz",
            "DEFAULT",
            dict.fromkeys([datetime(2024, 1, 1, 10), None], datetime(1900, 1, 1)),
        ),
    ],
)
def test_masks_values_by_tag_and_data_type(spark, data_type, tag, expected):
    assert collect_masked_values(spark, data_type, tag, expected) == list(
        expected.values()
    )


def test_policy_allows_passthrough_for_tags_without_masking_rule(spark):
    policy = MaskPolicy(unknown_tags="pass")
    assert collect_masked_values(
        spark, "string", "DEFAULT_FIRSTNAME", ["Ann"], policy=policy
    ) == ["Ann"]
    assert collect_masked_values(
        spark, "int", "DEFAULT_INITIAL", [42], policy=policy
    ) == [42]
    assert collect_masked_values(
        spark, "int", "DEFAULT_FIRSTNAME", [42], policy=policy
    ) == [0]


def test_exemptions_and_initials_pattern_are_configurable(spark):
    policy = MaskPolicy(
        text=Exemption(("auditor",), ("support",)), hidden_characters=r"\p{Ll}"
    )
    readers = [
        Reader("auditor"),
        Reader(session_roles=["support"]),
        Reader(session_roles=["auditor"]),
        Reader("admin"),
    ]
    actual = [
        collect_masked_values(
            spark, "string", "DEFAULT_INITIAL", ["zoë"], reader=r, policy=policy
        )[0]
        for r in readers
    ]
    assert actual == ["zoë", "zoë", "Z**", "Z**"]


@pytest.mark.parametrize(
    ("tags", "complaint"),
    [
        ({"name": "SECRET"}, "is not one of"),
        ({"nmae": "DEFAULT"}, "missing column"),
        ({"flag": "DEFAULT"}, "no mask"),
    ],
)
def test_rejects_invalid_column_tags(spark, tags, complaint):
    with pytest.raises(ConfigError, match=complaint):
        masked_view(create_literal_df(spark, [], "name string, flag boolean"), tags)


def test_tags_survive_parquet_round_trip(spark, tmp_path):
    df = create_literal_df(spark, [(1, "Ann")], "id int, name string")
    tag_columns(df, {"name": "DEFAULT_INITIAL"}).write.parquet(str(tmp_path / "people"))
    assert row_multiset(
        masked_view(spark.read.parquet(str(tmp_path / "people")))
    ) == row_multiset([(1, "A**")])


def test_export_overwrites_previous_export_and_writes_only_masked_values(
    spark, tmp_path
):
    store = TableStore(spark, str(tmp_path))
    state = make_state(spark, [{"id": 9}], [(1, "123", 9)])
    for year in (2023, 2024):
        appointment = {
            "id": 1,
            "patient_id": 123,
            "notes": "made-up note",
            "actual_date": date(year, 5, 6),
        }
        appointments_df = make_catalog(spark, appointment=[appointment]).view(
            "view_appointment"
        )
        export_df = export_activity(
            appointments_df, HOSPITAL, state, store, database="shared"
        )
    assert row_multiset(
        spark.newSession().sql("SELECT * FROM shared.activity")
    ) == row_multiset(export_df)
    assert row_multiset(export_df) == row_multiset(
        [(1, 9, 2024, 103, None, MASKED_VALUE, date(1900, 1, 1), None)]
    )
    [path] = export_df.inputFiles()
    assert "actual_year=2024" in path
    assert row_multiset(spark.read.parquet(path)) == row_multiset(
        export_df.drop("actual_year")
    )


def test_rejects_table_without_tagged_columns(spark):
    with pytest.raises(ConfigError, match="no column is tagged"):
        masked_view(create_literal_df(spark, [("Ann",)], "name string"))
