"""End-to-end tests for the daily job, using a scenario with manually verified results."""

from dataclasses import replace
from datetime import date, datetime

import pytest

from onefold import (
    PATIENT,
    Attribute,
    Changes,
    ConfigError,
    Domain,
    Rule,
    RunOptions,
    Source,
    Table,
    TableStore,
    load_state,
    run_domain,
    run_domains,
)
from onefold.operators.masking import get_column_tags
from onefold.operators.resolution import resolve_sources
from onefold.plans import daily
from onefold.plans.resolution import onboard_source
from onefold.reports.runs import missed_changes, unresolved_worklist
from tests import scenario
from tests.helpers import (
    ATTRIBUTES,
    row_multiset,
    make_catalog,
    day,
    make_df,
    make_state,
    write_tables,
)

MASTER_COLUMNS = ("id", *ATTRIBUTES, "last_modified_ts", "last_modified_by")
LINK_COLUMNS = ("source_id", "uid", "master_id")

VENDOR = Domain(
    id=9,
    name="vendor",
    attributes=(Attribute("tax_number", "decimal(38,0)"), Attribute("title", "string")),
    rules=(Rule("tax_number", ("tax_number",)),),
    sources=(
        Source(
            1,
            "ledger",
            "vendors",
            "code",
            "changed",
            {"tax_number": "tax", "title": "upper(name)"},
        ),
    ),
    tables=(
        Table("vendors", "code int, tax string, name string, changed timestamp_ntz"),
    ),
)
VENDORS = [
    {"code": 1, "tax": "9" * 30, "name": "Old name", "changed": day(1)},
    {"code": 2, "tax": "9" * 30, "name": "New name", "changed": day(2)},
]


@pytest.fixture(scope="module")
def inputs(spark, tmp_path_factory):
    return write_tables(spark, tmp_path_factory.mktemp("inputs"), **scenario.TABLES)


@pytest.fixture(scope="module")
def first_run(spark, inputs, tmp_path_factory):
    return run_domain(spark, "patient", inputs, str(tmp_path_factory.mktemp("first")))


def file_mtimes(directory):
    return {path: path.stat().st_mtime_ns for path in directory.rglob("*")}


def test_first_run_creates_masters_and_links(first_run):
    assert row_multiset(
        first_run.read("master").select(*MASTER_COLUMNS)
    ) == row_multiset(scenario.MASTERS)
    links = first_run.read("links").orderBy("id").collect()
    assert [
        (link.source_id, link.uid, link.master_id) for link in links
    ] == scenario.LINKS
    assert [link.id for link in links] == list(range(1, 12))
    assert [links[index].last_modified_by for index in (0, 4, 6, 10)] == [
        "match:hospital",
        "links:hospital",
        "match:clinic",
        "links:portal",
    ]


def test_first_run_publishes_tagged_masters_with_metadata(first_run):
    assert set(first_run.tables) == {
        "master",
        "links",
        "metadata_hospital",
        "metadata_clinic",
        "seen_files",
    }
    unreferenced_dirs = TableStore(
        first_run.spark, first_run.location
    ).unlisted_folders()
    active_files = [
        path for name in first_run.tables for path in first_run.read(name).inputFiles()
    ]
    assert unreferenced_dirs and not any(
        directory in path for directory in unreferenced_dirs for path in active_files
    )
    master_df = first_run.read("master")
    assert len(master_df.columns) == 20 and get_column_tags(master_df) == PATIENT.tags
    assert row_multiset(
        master_df.select(
            "id", "treatment_start_date", "latest_discharge_date", "is_deceased"
        )
    ) == row_multiset(
        [
            (1, date(2024, 1, 15), date(2024, 2, 2), False),
            (2, None, None, False),
            (3, None, None, False),
            (4, date(2020, 4, 4), None, None),
        ]
    )


def test_decimal_ids_and_identifiers_produce_same_output(spark, first_run, tmp_path):
    for table in PATIENT.tables:
        df = make_df(spark, scenario.TABLES.get(table.name, []), table.schema).coalesce(
            1
        )
        decimal_cols = {
            name: df[name].cast("decimal(38,0)")
            for name, data_type in df.dtypes
            if data_type == "bigint"
        }
        df.withColumns(decimal_cols).write.parquet(f"{tmp_path}/{table.name}.parquet")
    run = run_domain(spark, PATIENT, str(tmp_path), f"{tmp_path}/output")
    assert set(run.tables) == set(first_run.tables)
    assert [
        name
        for name in run.tables
        if row_multiset(run.read(name)) != row_multiset(first_run.read(name))
    ] == ["seen_files"]
    assert len(list(tmp_path.glob("output/tables/links/*"))) == 1


def test_second_run_links_to_master_created_by_later_source(
    spark, inputs, first_run, tmp_path
):
    run_time = datetime(2024, 3, 10, 2, 30)
    options = RunOptions(combine_sources=True, run_time=run_time)
    second_run = run_domain(
        spark, PATIENT, inputs, str(tmp_path), first_run.location, options
    )
    expected = [
        (1, "5", 4) if link == (1, "5", None) else link for link in scenario.LINKS
    ]
    assert row_multiset(second_run.read("links").select(*LINK_COLUMNS)) == row_multiset(
        expected
    )
    assert row_multiset(
        second_run.read("master").select(*MASTER_COLUMNS)
    ) == row_multiset(scenario.MASTERS)
    master_row = second_run.read("master").filter("id = 1").first()
    assert (master_row.treatment_start_date, master_row.metadata_last_modified_ts) == (
        date(2020, 2, 2),
        run_time,
    )


def test_per_link_change_detection_finds_update_missed_by_watermark(spark, first_run):
    late_update = {
        **scenario.PATIENTS[2],
        "post_code": "P3",
        "last_modified": day(4),
        "extract_ts": day(11),
    }
    catalog = make_catalog(
        spark, **{**scenario.TABLES, "patient": [*scenario.PATIENTS, late_update]}
    )
    before = load_state(spark, first_run.location, PATIENT)

    watermark_result = resolve_sources(catalog, PATIENT, before)
    assert watermark_result.after.master.filter("id = 2").first().post_code == "P2"
    assert row_multiset(missed_changes(watermark_result)) == row_multiset(
        [(1, "3", 2, day(1), day(4), day(5))]
    )

    per_link_result = resolve_sources(catalog, PATIENT, before, Changes.LINKS)
    assert per_link_result.after.master.filter("id = 2").first().post_code == "P3"
    worklist_df = unresolved_worklist(
        before.links, per_link_result.records, PATIENT
    ).select("source_id", "uid", "reason")
    assert row_multiset(worklist_df) == row_multiset(
        [(1, "5", "no_seed"), (1, "6", "unmatchable"), (3, "1", "disabled")]
    )


def test_failed_run_resumes_without_rerunning_completed_stages(
    spark, inputs, first_run, tmp_path, monkeypatch
):
    attempted_sources = []
    original_resolve_source = daily.resolve_source

    def fail_once_on_clinic(catalog, domain, source, *args):
        attempted_sources.append(source.name)
        if attempted_sources == ["hospital", "clinic"]:
            raise OSError("made-up crash")
        return original_resolve_source(catalog, domain, source, *args)

    monkeypatch.setattr(daily, "resolve_source", fail_once_on_clinic)
    with pytest.raises(OSError, match="made-up"):
        run_domain(spark, PATIENT, inputs, str(tmp_path))
    partial_snapshot = TableStore(spark, str(tmp_path)).snapshot()
    assert "master" not in partial_snapshot and "links" not in partial_snapshot

    resumed_run = run_domain(spark, PATIENT, inputs, str(tmp_path))
    assert attempted_sources == ["hospital", "clinic", "clinic"]
    assert {n: row_multiset(resumed_run.read(n)) for n in resumed_run.tables} == {
        n: row_multiset(first_run.read(n)) for n in first_run.tables
    }

    mtimes_before = file_mtimes(tmp_path)
    run_domain(spark, PATIENT, inputs, str(tmp_path))
    assert file_mtimes(tmp_path) == mtimes_before


def test_in_place_runs_publish_only_completed_state(spark, tmp_path):
    monday_inputs = write_tables(
        spark, tmp_path / "monday", VENDOR, vendors=VENDORS[:1]
    )
    tuesday_inputs = write_tables(spark, tmp_path / "tuesday", VENDOR, vendors=VENDORS)
    output = str(tmp_path / "output")

    def summarize_state(snapshot):
        return [row.title for row in snapshot.read("master").collect()], snapshot.read(
            "links"
        ).count()

    run_domain(spark, VENDOR, monday_inputs, output, options=RunOptions("monday"))
    stopped_run = run_domain(
        spark,
        VENDOR,
        tuesday_inputs,
        output,
        output,
        RunOptions("tuesday", stop_after="assign"),
    )
    assert summarize_state(stopped_run) == (["OLD NAME"], 1)
    assert summarize_state(
        run_domain(
            spark, VENDOR, tuesday_inputs, output, output, RunOptions("wednesday")
        )
    ) == (["NEW NAME"], 2)
    with pytest.raises(RuntimeError, match="changed since run tuesday stopped"):
        run_domain(spark, VENDOR, tuesday_inputs, output, output, RunOptions("tuesday"))


def test_rejects_invalid_arguments_before_writing(spark, inputs, tmp_path):
    misspelled_domain = PATIENT.with_calculation(
        "clinic", "legal_hold", "max(root.legal_holt)", "max"
    )
    with pytest.raises(ConfigError, match="unknown domain 'supplier'"):
        run_domains(spark, ["patient", "supplier"], inputs, str(tmp_path))
    with pytest.raises(ConfigError, match="source clinic.*legal_holt"):
        run_domain(spark, misspelled_domain, inputs, str(tmp_path))
    with pytest.raises(ConfigError, match="cannot stop after"):
        run_domain(
            spark,
            PATIENT,
            inputs,
            str(tmp_path),
            options=RunOptions(stop_after="resolve:portal"),
        )
    with pytest.raises(ConfigError, match="needs a run_id"):
        run_domain(spark, PATIENT, inputs, str(tmp_path), str(tmp_path))
    mismatched_tables = tuple(
        replace(t, schema=t.schema.replace("legal_hold", "on_hold"))
        for t in PATIENT.tables
    )
    with pytest.raises(ConfigError, match="clinic_client lacks the columns.*on_hold"):
        run_domain(
            spark, replace(PATIENT, tables=mismatched_tables), inputs, str(tmp_path)
        )
    assert file_mtimes(tmp_path) == {}


def test_registers_records_without_matching_when_all_sources_are_disabled(spark):
    domain = replace(
        PATIENT,
        sources=tuple(replace(source, enabled=False) for source in PATIENT.sources),
    )
    after = resolve_sources(
        make_catalog(spark, **scenario.TABLES), domain, make_state(spark, [], [])
    ).after
    assert after.master.isEmpty()
    assert row_multiset(after.links.select(*LINK_COLUMNS)) == row_multiset(
        (*link[:2], None) for link in scenario.LINKS
    )


def test_onboarding_preserves_links_from_other_sources(spark, tmp_path):
    before = make_state(spark, [{"id": 4}], [(1, "1", 4), (1, None, 4), (8, "x", None)])
    catalog = make_catalog(spark, **scenario.TABLES)
    after = onboard_source(
        catalog, PATIENT, "portal", before, TableStore(spark, str(tmp_path))
    ).after
    assert row_multiset(after.links) - row_multiset(before.links) == row_multiset(
        [(4, 5, 3, "1", day(1), "match:portal")]
    )
    assert not row_multiset(before.links) - row_multiset(after.links)
