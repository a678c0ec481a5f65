"""Tests that in-place runs recompute and write only affected rows and match a full refresh, using synthetic data."""

import shutil
from dataclasses import dataclass, field, replace
from datetime import date
from pathlib import Path

import pytest

from onefold import PATIENT, Catalog, RunOptions, TableStore, run_domain
from onefold.domains.patient import APPOINTMENT
from onefold.execution import materialize
from onefold.operators.metadata import apply_metadata, leading_metadata, source_metadata
from onefold.plans import daily
from onefold.plans.extracts import merge_delivery
from onefold.sources.arrivals import Arrivals, seen_files
from onefold.sources.state import publish_state, read_published_state
from tests import scenario
from tests.helpers import row_multiset, day, make_df, make_state, write_tables

pytestmark = pytest.mark.usefixtures("few_rows")

DOMAIN = PATIENT.only("hospital")
PATIENTS = [
    {"id": n, "nhs_number": n, "last_modified": day(1), "extract_ts": day(10)}
    for n in range(1, 6)
]
MASTERS = [{"id": n, "nhs_number": n, "last_modified_ts": day(1)} for n in range(1, 5)]


@dataclass
class IncrementalRunHarness:
    """Run the job in place and check its metadata against a full refresh.

    `computed` holds the uids whose metadata the last run recomputed, or None if it recomputed all of them.
    """

    inputs: str
    store: TableStore
    computed: set | None = None
    written: dict = field(default_factory=dict)

    def add(self, **tables):
        for name, rows in tables.items():
            rows = make_df(self.store.spark, rows, PATIENT.table(name).schema).coalesce(
                1
            )
            rows.write.mode("append").parquet(f"{self.inputs}/{name}.parquet")

    def run(self, domain=DOMAIN, **options):
        spark, location, before, self.computed = (
            self.store.spark,
            self.store.location,
            self.store.snapshot(),
            None,
        )
        options = RunOptions(**{"run_id": str(before.number), **options})
        after = run_domain(spark, domain, self.inputs, location, location, options)
        state, [source] = read_published_state(after, domain), domain.sources
        full_refresh_df = materialize(
            source_metadata(Catalog(spark, self.inputs, domain.tables), source, state)
        )
        assert row_multiset(after.read("metadata_hospital")) == row_multiset(
            full_refresh_df
        )
        assert row_multiset(
            apply_metadata(
                state.master, leading_metadata([full_refresh_df], domain), domain
            )
        ) == row_multiset(state.master)

        for name, key in (
            ("master", "id"),
            ("links", "uid"),
            ("metadata_hospital", "uid"),
        ):
            previous_files = before.read(name).inputFiles() if name in before else []
            written_df = spark.read.schema(after.read(name).schema).parquet(
                *set(after.read(name).inputFiles()) - set(previous_files)
            )
            self.written[name] = sorted(row[key] for row in written_df.collect())
        return after


@pytest.fixture(scope="module")
def first_run(spark, tmp_path_factory):
    """Run the job once, with the fifth patient linked to a master that does not exist yet."""
    inputs = write_tables(
        spark,
        tmp_path_factory.mktemp("raw"),
        **{**scenario.TABLES, "patient": PATIENTS},
    )
    harness = IncrementalRunHarness(
        inputs, TableStore(spark, str(tmp_path_factory.mktemp("first")))
    )
    publish_state(
        harness.store,
        make_state(spark, MASTERS, [(1, str(n), n) for n in range(1, 6)]),
        DOMAIN,
    )
    harness.run()
    return harness


@pytest.fixture
def site(spark, first_run, tmp_path, monkeypatch):
    """Yield a harness backed by a copy of the first run's output.

    The inputs must stay at the paths the first run recorded, so they are modified in place and restored on teardown.
    """
    output_dir = shutil.copytree(first_run.store.location, tmp_path / "output")
    backup_dir = tmp_path / "backup"
    harness = IncrementalRunHarness(
        first_run.inputs, TableStore(spark, str(output_dir))
    )
    original_metadata_of = daily.metadata_of

    def spy_metadata_of(uids, *args):
        harness.computed = {row.uid for row in uids.rows.collect()}
        return original_metadata_of(uids, *args)

    monkeypatch.setattr(daily, "metadata_of", spy_metadata_of)
    shutil.copytree(harness.inputs, backup_dir)
    yield harness
    shutil.rmtree(harness.inputs)
    shutil.copytree(backup_dir, harness.inputs)


def test_resumed_run_recomputes_metadata_for_changed_links_new_masters_and_lookup_updates(
    spark, site
):
    corrected_patient = {
        "id": 2,
        "nhs_number": 3,
        "last_modified": day(2),
        "extract_ts": day(11),
    }
    site.add(
        patient=[corrected_patient, {**corrected_patient, "id": 6, "nhs_number": 6}]
    )
    location = site.store.location
    run_domain(
        spark,
        DOMAIN,
        site.inputs,
        location,
        location,
        RunOptions("tuesday", stop_after="assign"),
    )
    site.add(
        assessment_type=[{"id": 1, "assessment_type": "Review", "extract_ts": day(11)}]
    )
    site.run(run_id="tuesday")
    assert site.computed == {"1", "2", "5", "6"}
    assert (site.written["links"], set(site.written["master"])) == (
        ["2", "6"],
        {1, 3, 5},
    )


@pytest.mark.parametrize(
    ("calculation", "computed"),
    [("max(pm.post_code)", {"1", "7"}), ("string(year(current_date()))", None)],
)
def test_recomputes_calculations_that_depend_on_master_or_current_date(
    site, calculation, computed
):
    domain = DOMAIN.with_calculation("hospital", "category", calculation, "max")
    site.run(domain)
    assert site.computed is None
    site.add(
        patient=[{"id": 7, "nhs_number": 1, "post_code": "P7", "last_modified": day(2)}]
    )
    site.run(domain)
    assert site.computed == computed


def test_arrivals_detects_changes_in_merged_raw_table(spark, tmp_path):
    store = TableStore(spark, f"{tmp_path}/raw layer")
    views = ["view_appointment"]

    def merge_appointments(rows):
        merge_delivery(store, make_df(spark, rows, APPOINTMENT.schema), APPOINTMENT)
        return Catalog(spark, store.location, PATIENT.tables)

    previous_files = seen_files(
        merge_appointments(scenario.APPOINTMENTS), views, "settings"
    )
    catalog = merge_appointments(
        [{**scenario.APPOINTMENTS[0], "patient_id": 4, "extract_ts": day(11)}]
    )
    arrivals = Arrivals(catalog, previous_files, seen_files(catalog, views, "settings"))
    assert arrivals.only_grew(views)
    new_rows, superseded_rows = (
        row_multiset(df.select("id", "patient_id")) for df in arrivals.touched(*views)
    )
    assert (new_rows, superseded_rows) == (
        row_multiset([(10, 4)]),
        row_multiset([(10, 1)]),
    )
    for current_files in (
        seen_files(catalog, views, "others"),
        seen_files(replace(catalog, location=None), views, "settings"),
    ):
        assert not Arrivals(catalog, previous_files, current_files).only_grew(views)
