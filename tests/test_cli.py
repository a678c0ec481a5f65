"""Tests for each CLI command using the synthetic scenario data."""

import pytest
from pyspark.sql import functions as F

from onefold import TableStore, expose_tables
from onefold.cli import main
from onefold.domains.employee import EMPLOYEE_EXTRACT
from tests import scenario
from tests.helpers import row_multiset, make_df, write_tables


@pytest.fixture
def raw(spark, tmp_path):
    return write_tables(
        spark,
        tmp_path / "raw",
        patient=scenario.PATIENTS[:2],
        portal_account=scenario.ACCOUNTS,
    )


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


def published_links(spark, output_dir):
    return row_multiset(
        TableStore(spark, output_dir)
        .snapshot()
        .read("links")
        .select("source_id", "uid", "master_id")
    )


def test_run_then_onboard(spark, raw, output, capsys):
    main(["run", "--input", raw, "--output", output])
    assert "hospital" in capsys.readouterr().out
    assert published_links(spark, output) == row_multiset(
        [(1, "1", 1), (1, "2", 1), (3, "1", None)]
    )

    main(
        ["onboard", "portal", "--input", raw, "--previous", output, "--output", output]
    )
    assert published_links(spark, output) == row_multiset(
        [(1, "1", 1), (1, "2", 1), (3, "1", 2)]
    )


def test_load_then_query(spark, raw, output, tmp_path):
    header = (
        "id,assessment_type,assessment_description,enabled,last_modified,extract_ts"
    )
    csv_dir = tmp_path / "deliveries"
    csv_dir.mkdir()
    (csv_dir / "types.csv").write_text(
        f"{header}\n1,Old,,true,,2024-01-01\n1,New,,true,,2024-01-02\n"
    )
    main(["load", "assessment_type", "--input", str(csv_dir), "--output", raw])
    main(["query", "publish_current_views", "--input", raw, "--output", output])
    assert row_multiset(
        spark.read.parquet(output).select("table_name", "label")
    ) == row_multiset(
        [("assessment_type", "New"), ("patient", "Lee"), ("patient", "Lee")]
    )


def test_stream_once_processes_available_files(spark, output, tmp_path):
    landing_dir = str(tmp_path / "landing")
    for system in ("hr", "rota"):
        employee_df = make_df(
            spark,
            [{"id": 1, "system_name": system, "payroll_number": 5}],
            EMPLOYEE_EXTRACT.schema,
        )
        employee_df.write.mode("append").parquet(f"{landing_dir}/employee")
        main(
            [
                "stream",
                "--once",
                "--domain",
                "employee",
                "--input",
                landing_dir,
                "--output",
                output,
            ]
        )
    assert published_links(spark, output) == row_multiset([(1, "1", 1), (2, "1", 1)])


def test_configured_domain_batch_and_stream_outputs_are_queryable_by_table_name(
    spark, output, tmp_path
):
    raw_dir = str(tmp_path / "raw")

    def append_row(subdir, **row):
        row_df = spark.range(1).select(
            *(F.lit(value).alias(column) for column, value in row.items())
        )
        row_df.write.mode("append").parquet(f"{raw_dir}/{subdir}")

    mapping = {
        "uid_field": "id",
        "last_modified_ts_field": "NULL",
        "tax_number_field": "upper(vat)",
    }
    append_row("domains.parquet", id=3, name="SUPPLIER")
    append_row(
        "domain_attributes.parquet",
        id=1,
        domain_id=3,
        name="tax_number",
        data_type="string",
    )
    append_row(
        "match_rules.parquet", id=1, domain_id=3, name="tax", key_columns="tax_number"
    )
    append_row(
        "supplier_sources.parquet",
        id=1,
        name="ledger",
        enabled=True,
        root_view_name="view_vendor",
        **mapping,
    )
    for table in ("table_links", "metadata_config"):
        append_row(f"{table}.parquet", id=1, domain_id=1)
    common_args = ["--from-config", "--domain", "supplier", "--input", raw_dir]
    # Synthetic tax numbers.
    for key, vat in ((1, "xx1"), (2, "XX1")):
        for subdir in ("vendor", "vendor.parquet"):
            append_row(subdir, id=key, vat=vat, extract_ts=key)
        main(["stream", "--once", *common_args, "--output", f"{output}/live"])
    main(
        ["run", *common_args, "--output", f"{output}/daily", "--database", "suppliers"]
    )
    expose_tables(TableStore(spark, f"{output}/live").snapshot(), "live_suppliers")

    for database in ("suppliers", "live_suppliers"):
        sql = f"SELECT uid, tax_number FROM {database}.links JOIN {database}.master AS m ON master_id = m.id"
        assert row_multiset(spark.newSession().sql(sql)) == row_multiset(
            [("1", "XX1"), ("2", "XX1")]
        )


def test_invalid_config_is_reported_without_traceback(raw, output, capsys):
    with pytest.raises(SystemExit):
        main(["run", "--domain", "supplier", "--input", raw, "--output", output])
    assert "unknown domain" in capsys.readouterr().err
