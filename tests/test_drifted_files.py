"""Tests for schema drift across Parquet files. All rows are synthetic, and some are deliberately invalid."""

from datetime import date, datetime
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from onefold import (
    PATIENT,
    ConfigError,
    Table,
    TableStore,
    load_parquet_files,
    run_domain,
)
from onefold.cli import main
from onefold.sources.catalog import read_extract
from onefold.sources.parquet_extracts import read_rejected_rows
from tests import scenario
from tests.helpers import row_multiset, bytes_read, write_tables

VISITS = Table("visits", "id bigint, ward string, held_on date", widths={"ward": 4})
MAY = date(2024, 5, 1)


def write(path, **columns):
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.table(columns), path)


@pytest.fixture
def folder(tmp_path):
    """Create a directory of three valid Parquet files, each with a different schema."""
    table_dir = tmp_path / "raw layer" / "visits.parquet"
    write(table_dir / "a.parquet", id=[1], ward=["A"], held_on=[MAY])
    write(
        table_dir / "b [2].parquet",
        extra=[0.5],
        HELD_ON=["2024-05-01"],
        ward=["𠌜" * 4],
        id=["2"],
    )
    write(
        table_dir / "c.parquet",
        id=[Decimal("3.00")] * 2,
        ward=[7, 7],
        held_on=[datetime(2024, 5, 1)] * 2,
    )
    return table_dir


VALID_ROWS = [(1, "A", MAY), (2, "𠌜" * 4, MAY), (3, "7", MAY), (3, "7", MAY)]


def test_casts_each_file_schema_independently(spark, folder):
    assert row_multiset(
        read_extract(spark, str(folder.parent), VISITS)
    ) == row_multiset(VALID_ROWS)
    with pytest.raises(ConfigError, match="not declared, and differs"):
        read_extract(spark, str(folder.parent), Table("visits"))


def test_missing_column_raises_with_file_name_before_writing(spark, tmp_path):
    inputs = write_tables(spark, tmp_path / "raw", **scenario.TABLES)
    drifted_table = pq.read_table(f"{inputs}/patient.parquet").rename_columns(
        {"nhs_number": "nhs_no"}
    )
    pq.write_table(
        drifted_table.replace_schema_metadata(),
        f"{inputs}/patient.parquet/tuesday.parquet",
    )
    with pytest.raises(
        ConfigError,
        match=r"patient lacks the columns \['nhs_number'\] in \S+/tuesday.parquet$",
    ):
        run_domain(spark, PATIENT, inputs, f"{tmp_path}/output")
    assert not (tmp_path / "output").exists()

    main(
        [
            "load",
            "patient",
            "--parquet",
            "--input",
            f"{inputs}/patient.parquet",
            "--output",
            f"{tmp_path}/loaded",
        ]
    )
    assert TableStore(spark, f"{tmp_path}/loaded").snapshot().read(
        "patient"
    ).count() == len(scenario.PATIENTS)


def test_corrupt_file_raises_with_file_name(spark, folder):
    (folder / "d.parquet").write_bytes((folder / "a.parquet").read_bytes()[:-9])
    with pytest.raises(ConfigError, match="no Parquet footer in .*/d.parquet"):
        read_extract(spark, str(folder.parent), VISITS)


def test_validates_files_on_hadoop_only_filesystem(spark, folder):
    write(folder / "d.parquet", id=[4], held_on=[MAY])
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.hospital.link./raw", folder.parent.as_uri()
    )
    with pytest.raises(
        ConfigError, match=r"lacks the columns \['ward'\] in viewfs:\S+/d.parquet"
    ):
        read_extract(spark, "viewfs://hospital/raw", VISITS)


def test_files_with_same_schema_use_single_scan_and_keep_partition_columns(
    spark, tmp_path
):
    df = spark.range(400_000).selectExpr(
        "id", "md5(string(id)) AS ward", "DATE '2024-05-01' + int(id % 3) held_on"
    )
    df.write.partitionBy("held_on").parquet(f"{tmp_path}/visits.parquet")
    with bytes_read(spark) as get_bytes_read:
        visits_df = read_extract(spark, str(tmp_path), VISITS)
    assert (
        get_bytes_read()
        < sum(path.stat().st_size for path in tmp_path.rglob("*.parquet")) / 100
    )
    assert visits_df.filter(visits_df.held_on == MAY).count() == 133_334
    assert "Union" not in visits_df._jdf.queryExecution().analyzed().toString()


def test_load_rejects_invalid_files_quarantines_invalid_rows_and_is_idempotent(
    spark, folder, tmp_path
):
    invalid_data = {
        "id": ["4.5", "5", "6", None],
        "ward": ["D", "Darcy", "D", None],
        "held_on": ["x", None, "1980", None],
    }
    write(folder / "d.parquet", **invalid_data)
    write(folder / "e.parquet", id=[7], station=["E"], held_on=[MAY])
    (folder / "f.parquet").write_text("not Parquet at all")
    store = TableStore(spark, f"{tmp_path}/store")
    snapshot = load_parquet_files(store, str(folder), VISITS)

    assert snapshot.read("visits").dtypes == [
        ("id", "bigint"),
        ("ward", "string"),
        ("held_on", "date"),
    ]
    assert row_multiset(snapshot.read("visits")) == row_multiset(
        [*VALID_ROWS, (None, None, None)]
    )
    quarantine_df = snapshot.read("visits_quarantine").filter(
        "source_file LIKE '%/d.parquet'"
    )
    assert row_multiset(
        quarantine_df.selectExpr(
            "id", "ward", "faulty_column", "array_join(faults.value, '|')"
        )
    ) == row_multiset(
        [
            (None, "D", "id", "4.5|x"),
            (5, "Darcy", "ward", "Darcy"),
            (6, "D", "held_on", "1980"),
        ]
    )
    rejected_files_df = snapshot.read("visits_refused_files").selectExpr(
        "right(path, 9)", "reason", "get(missing_columns, 0)"
    )
    assert row_multiset(rejected_files_df) == row_multiset(
        [("e.parquet", "missing_columns", "ward"), ("f.parquet", "unreadable", None)]
    )
    assert row_multiset(
        read_rejected_rows(snapshot, VISITS).select("id", "ward", "faulty_column")
    ) == row_multiset([(7, None, "ward")])

    assert load_parquet_files(store, str(folder), VISITS).number == snapshot.number
    write(folder / "e.parquet", id=[7], ward=["E"], held_on=[MAY])
    corrected_snapshot = load_parquet_files(store, str(folder), VISITS)
    assert row_multiset(corrected_snapshot.read("visits")) - row_multiset(
        snapshot.read("visits")
    ) == row_multiset([(7, "E", MAY)])
    assert read_rejected_rows(corrected_snapshot, VISITS).isEmpty()


def test_load_creates_empty_tables_when_all_files_are_rejected(spark, tmp_path):
    write(tmp_path / "landing" / "a.parquet", id=[1])
    snapshot = load_parquet_files(
        TableStore(spark, f"{tmp_path}/store"), f"{tmp_path}/landing", VISITS
    )
    assert (
        snapshot.read("visits").isEmpty()
        and snapshot.read("visits_quarantine").isEmpty()
    )
    assert snapshot.read("visits_refused_files").first().missing_columns == [
        "ward",
        "held_on",
    ]
