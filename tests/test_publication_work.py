"""Tests that published views track the state without recomputing unchanged data. All rows are synthetic."""

from datetime import date

import pytest

from onefold import PATIENT, Catalog, TableStore, publish_domain
from onefold.domains.patient import APPOINTMENT
from onefold.plans.publication import commit_state
from onefold.sources.state import publish_state
from tests import scenario
from tests.helpers import row_multiset, make_df, make_state, write_tables

pytestmark = pytest.mark.usefixtures("few_rows")

MASTERS = [{"id": 8}, {"id": 9}]


def add_visit(spark, input_dir):
    visit_df = make_df(
        spark,
        [{"id": 13, "patient_id": 2, "actual_date": date(2020, 1, 1)}],
        APPOINTMENT.schema,
    )
    visit_df.write.mode("append").parquet(f"{input_dir}/appointment.parquet")


def test_history_tables_are_rescanned_only_when_input_files_change(
    spark, tmp_path, monkeypatch
):
    input_dir = write_tables(spark, tmp_path / "raw", **scenario.TABLES)
    store = TableStore(spark, f"{tmp_path}/output")
    publish_state(store, make_state(spark, MASTERS, [(1, "1", 9)]), PATIENT)
    publish_domain(Catalog(spark, input_dir, PATIENT.tables), PATIENT, store, "kept")

    def read_published_views():
        start_dates_df = spark.sql(
            "SELECT master_id, treatment_start_date FROM kept.metadata"
        )
        return row_multiset(start_dates_df), dict(
            spark.sql("SELECT appointment_id, master_id FROM kept.activity").collect()
        )

    relinked_state = make_state(
        spark, MASTERS, [(1, "1", 7), (1, "2", 8), (1, "02", 9), (1, None, 9)]
    )
    original_write = TableStore._write
    scanned_files = []

    def spy_on_write(self, name, df, *args):
        scanned_files.extend(df.inputFiles())
        return original_write(self, name, df, *args)

    monkeypatch.setattr(TableStore, "_write", spy_on_write)
    commit_state(store, relinked_state, PATIENT)
    assert scanned_files and [file for file in scanned_files if input_dir in file] == []
    assert read_published_views() == (
        row_multiset([(8, date(2024, 1, 15))]),
        {10: None, 11: None, 12: 8},
    )
    assert "uid" not in spark.table("kept.activity").columns

    add_visit(spark, input_dir)
    commit_state(store, relinked_state, PATIENT)
    assert read_published_views() == (
        row_multiset([(8, date(2020, 1, 1))]),
        {10: None, 11: None, 12: 8, 13: 8},
    )
    assert (
        sum(
            name.endswith("prepared_export_activity")
            for name in store.snapshot().tables
        )
        == 1
    )


def test_republish_writes_only_when_data_may_have_changed(spark, tmp_path):
    input_dir = write_tables(spark, tmp_path / "raw", **scenario.TABLES)
    store = TableStore(spark, f"{tmp_path}/output")
    publish_state(store, make_state(spark, MASTERS, [(1, "2", 9)]), PATIENT)

    def publish_creates_snapshot(exports=None):
        previous_version = store.snapshot().number
        publish_domain(
            Catalog(spark, input_dir, PATIENT.tables), PATIENT, store, "again", exports
        )
        return store.snapshot().number > previous_version

    assert publish_creates_snapshot()
    spark.sql("DROP VIEW again.activity")
    assert not publish_creates_snapshot() and spark.table("again.activity").count() == 3
    add_visit(spark, input_dir)
    assert publish_creates_snapshot() and spark.table("again.activity").count() == 4
    assert publish_creates_snapshot({"own": lambda *_: spark.range(1)})
    assert (
        publish_creates_snapshot({"own": lambda *_: spark.range(2)})
        and spark.table("again.own").count() == 2
    )
