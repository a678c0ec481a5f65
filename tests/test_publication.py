"""Tests for publishing a domain's tables as persistent views, using synthetic scenario data."""

from datetime import date

import pytest

from onefold import (
    PATIENT,
    Catalog,
    ConfigError,
    Exemption,
    MaskPolicy,
    Reader,
    RunOptions,
    TableStore,
    masked_view,
    publish_domain,
    publish_reader_views,
    run_domain,
)
from onefold.cli import main
from onefold.operators.masking import get_column_tags
from onefold.plans.publication import commit_state, sync_publication
from onefold.sources.state import publish_state
from onefold.specs import LINK_COLUMNS
from tests import scenario
from tests.helpers import row_multiset, make_catalog, make_state, write_tables


def test_published_views_switch_only_to_completed_runs(spark, tmp_path):
    input_dir = write_tables(spark, tmp_path / "raw", **scenario.TABLES)
    store = TableStore(spark, f"{tmp_path}/output")
    catalog = Catalog(spark, input_dir, PATIENT.tables)
    reader_session = spark.newSession()
    publish_state(
        store,
        make_state(spark, [{"id": 9, "last_name": "Old"}], [(1, "1", 9)]),
        PATIENT,
    )
    view_names = publish_domain(catalog, PATIENT, store, "ward")
    assert set(view_names) == {
        f"ward.{name}"
        for name in ("master", "links", "metadata", "masked_master", "activity")
    }

    run_domain(
        spark,
        PATIENT,
        input_dir,
        store.location,
        options=RunOptions(stop_after="assign"),
    )
    with pytest.raises(ConfigError, match="finished run"):
        publish_domain(catalog, PATIENT, store, "ward")
    assert row_multiset(
        reader_session.sql("SELECT id, last_name FROM ward.master")
    ) == row_multiset([(9, "Old")])
    assert row_multiset(
        reader_session.sql("SELECT master_id FROM ward.metadata")
    ) == row_multiset([(9,)])

    run_domain(spark, PATIENT, input_dir, store.location)
    main(
        [
            "publish",
            "--input",
            input_dir,
            "--output",
            store.location,
            "--domain",
            "1",
            "--database",
            "ward",
        ]
    )
    masked_df = reader_session.sql(
        "SELECT nhs_number, last_name FROM ward.masked_master"
    )
    assert row_multiset(masked_df) == row_multiset(
        (number, "***MASKED***") for number in (101, 202, None, 404)
    )
    assert get_column_tags(reader_session.table("ward.master")) == PATIENT.tags
    assert dict(reader_session.table("ward.links").dtypes) == LINK_COLUMNS
    assert row_multiset(
        reader_session.sql("SELECT DISTINCT master_id FROM ward.activity")
    ) == row_multiset([(1,)])


def test_sync_after_crash_refreshes_views_and_drops_stale_custom_exports(
    spark, tmp_path
):
    store = TableStore(spark, str(tmp_path))
    domain = PATIENT.only("portal")
    publish_state(store, make_state(spark, [{"id": 1}], []), domain)
    publish_domain(
        make_catalog(spark),
        domain,
        store,
        "lagging",
        {"own": lambda _, __, state: state.master.select("id")},
    )
    publish_state(store, make_state(spark, [{"id": 2}], []), domain)
    assert spark.table("lagging.masked_master").first().id == 1
    synced_snapshot = sync_publication(store, domain)
    assert spark.table(
        "lagging.masked_master"
    ).first().id == 2 and not spark.catalog.tableExists("lagging.own")
    assert sync_publication(store, domain).number == synced_snapshot.number


def test_reader_views_mask_on_read_and_reflect_state_and_policy_changes(
    spark, tmp_path
):
    store = TableStore(spark, str(tmp_path))
    reader_session = spark.newSession()
    readers = {
        "clerk": Reader(),
        "admin": Reader("admin"),
        "loader": Reader(session_roles={"loader"}),
    }
    patient = {
        "id": 1,
        "nhs_number": 52345678917,
        "last_name": "o'lee Müller",
        "dob": scenario.ANN,
    }

    def assert_views_equal_masked_reads(view_names, tags=None, policy=MaskPolicy()):
        for reader_name, view_name in view_names.items():
            expected = masked_view(
                store.snapshot().read("master"),
                tags,
                reader=readers[reader_name],
                policy=policy,
            )
            assert (
                reader_session.table(view_name).dtypes,
                row_multiset(reader_session.table(view_name)),
            ) == (expected.dtypes, row_multiset(expected))

    publish_state(store, make_state(spark, [], []), PATIENT)
    view_names = publish_reader_views(store, PATIENT, readers, database="views")
    commit_state(store, make_state(spark, [patient, {"id": 2}], []), PATIENT)
    assert (
        view_names["clerk"] == "views.master_for_clerk"
        and reader_session.table(view_names["clerk"]).count() == 2
    )
    assert_views_equal_masked_reads(view_names)

    previous_snapshot = store.snapshot()
    with pytest.raises(ConfigError, match="SECRET"):
        publish_reader_views(
            store,
            PATIENT,
            {"clerk": Reader("admin")},
            tags={"dob": "SECRET"},
            database="views",
        )
    assert store.snapshot().number == previous_snapshot.number
    assert_views_equal_masked_reads(view_names)

    tags = {"last_name": "DEFAULT_INITIAL", "last_modified_ts": "DEFAULT"}
    policy = MaskPolicy(text=Exemption(), hidden_characters=r"[\p{Ll}']")
    admin_view_names = publish_reader_views(
        store, PATIENT, {"admin": readers["admin"]}, policy, tags, "views"
    )
    assert_views_equal_masked_reads(admin_view_names, tags, policy)
    assert not spark.catalog.tableExists(view_names["loader"])
    assert store.snapshot().tables["master"] == previous_snapshot.tables["master"]
