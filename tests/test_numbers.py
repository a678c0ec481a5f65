"""Tests for lossless casts and integers of up to 38 digits."""

from decimal import Decimal

import pytest

from onefold import PATIENT, State, Table, TableStore, masked_view, run_domain
from onefold.sources.catalog import cast_to_declared_schema
from onefold.sources.state import publish_state
from onefold.sources.widths import widen_domain_if_needed, widen_domain
from tests.helpers import row_multiset, make_catalog, day, write_tables


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize(
    ("value", "declared"),
    [
        ("1.5", "bigint"),
        ("1.5D", "decimal(38,0)"),
        ("double('NaN')", "bigint"),
        (f"{2**63}BD", "bigint"),
        ("'1.5'", "decimal(38,0)"),
        (f"'{10**38}'", "decimal(38,0)"),
        ("'2023-02-29'", "date"),
        ("'1980'", "date"),
        ("'2024-01-01 junk'", "date"),
        ("'2024-01-01 12:00:00'", "date"),
        ("TIMESTAMP_NTZ '2024-01-01 12:00:00'", "date"),
        ("'2024-01-01 12:00:00+02:00'", "timestamp_ntz"),
        ("'2024-01-01 12:00:00.1234567'", "timestamp_ntz"),
        ("20240101", "timestamp"),
        ("DATE '2024-01-01'", "bigint"),
        ("'1.555'", "decimal(9,2)"),
        ("1.555", "decimal(9,2)"),
        ("'0.123456789'", "float"),
        (f"{2**53 + 1}", "double"),
        ("2", "boolean"),
        ("'y'", "boolean"),
        ("X'FF'", "string"),
        ("array(1.5)", "array<int>"),
    ],
)
def test_lossy_or_invalid_cast_raises(spark, settings, ansi, value, declared):
    settings({"spark.sql.ansi.enabled": ansi})
    with pytest.raises(
        Exception, match="table visits, column code: a value does not fit"
    ):
        cast_to_declared_schema(
            spark.sql(f"SELECT {value} AS code"), Table("visits", f"code {declared}")
        ).collect()


def test_lossless_casts_preserve_values(spark):
    df = spark.sql(
        f"SELECT 2.00 AS a, '{10**38 - 1}' AS b, cast(NULL AS double) AS c, NULL AS d, 7 AS e"
    )
    table = Table("visits", "a bigint, b decimal(38,0), c bigint, d date, e string")
    assert row_multiset(cast_to_declared_schema(df, table)) == row_multiset(
        [(2, 10**38 - 1, None, None, "7")]
    )
    values = (
        "'1.50', ' -7.0', TIMESTAMP_NTZ '2024-01-02', '2024-01-03T00:00', 'TRUE', '0.5'"
    )
    df = spark.sql(f"SELECT {values}").toDF(*"abcdef")
    table = Table(
        "visits", "a decimal(2,1), b int, c date, d timestamp_ntz, e boolean, f float"
    )
    assert row_multiset(cast_to_declared_schema(df, table)) == row_multiset(
        [(Decimal("1.5"), -7, day(2).date(), day(3), True, 0.5)]
    )


def test_38_digit_numbers_differing_in_last_digit_remain_distinct(spark, tmp_path):
    numbers = [10**38 - 2, 10**38 - 1]
    patients = [
        {"id": Decimal(number), "nhs_number": Decimal(number)} for number in numbers
    ]
    input_dir = write_tables(
        spark, tmp_path / "raw", widen_domain(PATIENT), patient=patients
    )
    published = run_domain(spark, "patient", input_dir, f"{tmp_path}/output")
    master = published.read("master")
    assert dict(master.dtypes)["nhs_number"] == "decimal(38,0)"
    assert row_multiset(master.select("id", "nhs_number")) == row_multiset(
        enumerate(numbers, start=1)
    )
    assert row_multiset(
        published.read("links").select("master_id", "uid")
    ) == row_multiset(enumerate(map(str, numbers), start=1))
    assert row_multiset(masked_view(master).select("nhs_number")) == row_multiset(
        [(9 * 10**37 + 8,), (9 * 10**37 + 9,)]
    )


def test_widened_master_types_are_preserved_with_narrow_input_types(spark, tmp_path):
    widened_domain = widen_domain(PATIENT)
    catalog = make_catalog(spark)
    assert widen_domain_if_needed(catalog, PATIENT, str(tmp_path)) is PATIENT
    publish_state(
        TableStore(spark, str(tmp_path)),
        State.empty(spark, widened_domain),
        widened_domain,
    )
    assert widen_domain_if_needed(catalog, PATIENT, str(tmp_path)) == widened_domain
