"""Tests for domain specs and configuration tables."""

from dataclasses import replace
from datetime import date

import pytest
from pyspark.sql import functions as F

from onefold import (
    EMPLOYEE,
    PATIENT,
    Attribute,
    Catalog,
    ConfigError,
    Edge,
    Rule,
    State,
    run_from_config,
)
from onefold.domains.patient import CLINIC, HOSPITAL
from onefold.operators.metadata import source_metadata
from onefold.operators.resolution import resolve_sources
from onefold.sources.config import load_domain
from tests.helpers import row_multiset, day, collect_dicts, make_df

CONFIG_TABLES = ("patient_sources", "table_links", "metadata_config")


@pytest.fixture(scope="module")
def edited(spark, data_dir):
    """Return a factory that builds a sample catalog with configuration rows upserted by table name and row ID."""
    catalog = Catalog(spark, data_dir)
    config_dfs = {name: catalog.table(name) for name in CONFIG_TABLES}
    rows = {
        name: {row["id"]: row for row in collect_dicts(df)}
        for name, df in config_dfs.items()
    }

    def build_catalog(**overrides):
        views = {}
        for name, df in config_dfs.items():
            upserts = {
                key: {**rows[name].get(key, {"id": key}), **row}
                for key, row in overrides.get(name, {}).items()
            }
            views[name] = make_df(
                spark, {**rows[name], **upserts}.values(), df.schema.toDDL()
            )
        return catalog.with_views(views)

    return build_catalog


def test_sample_config_matches_builtin_domains(edited):
    patient = load_domain(edited(), 1)
    assert [(s.id, s.name, s.enabled, s.admits, s.joins) for s in patient.sources] == [
        (s.id, s.name, s.enabled, s.admits, s.joins) for s in PATIENT.sources
    ]
    assert patient.rollups == PATIENT.rollups
    employee = load_domain(edited(), "employee", keep_sources=True)
    assert (employee.sources[0].joins, employee.rollups) == (
        EMPLOYEE.sources[0].joins,
        EMPLOYEE.rollups,
    )


def test_normalized_field_config_matches_flat_config(edited):
    flat_catalog = edited()
    metadata_df = flat_catalog.table("metadata_config")
    normalized_views = {
        "metadata_field": metadata_df.selectExpr(
            "id + 10 AS id", "domain_id", "field_name", "aggregation_method"
        ),
        "metadata_config": metadata_df.selectExpr(
            "id", "id + 10 AS metadata_field_id", "source_id", "calculation"
        ),
        "patient_sources": flat_catalog.table("patient_sources").withColumnRenamed(
            "source_name", "NAME"
        ),
        "table_links": flat_catalog.table("table_links").withColumnRenamed(
            "view_alias", "alias"
        ),
    }
    assert load_domain(flat_catalog.with_views(normalized_views), 1) == load_domain(
        flat_catalog, 1
    )


@pytest.mark.parametrize(
    ("field_ids", "domain_ids", "complaint"),
    [
        (
            "if(id = 3, 99, id)",
            "domain_id",
            "metadata_config row 3: there is no field 99",
        ),
        (
            "if(id = 3, 4, id)",
            "domain_id",
            "metadata_field row 3: no source calculates",
        ),
        (
            "id",
            "if(id = 3, NULL, domain_id)",
            "metadata_field row 3: domain_id is missing",
        ),
    ],
)
def test_validates_referential_integrity_of_fields_and_calculations(
    edited, field_ids, domain_ids, complaint
):
    flat_df = edited().table("metadata_config")
    normalized_views = {
        "metadata_field": flat_df.selectExpr(
            "id", f"{domain_ids} AS domain_id", "field_name", "aggregation_method"
        ),
        "metadata_config": flat_df.selectExpr(
            "id", f"{field_ids} AS metadata_field_id", "source_id", "calculation"
        ),
    }
    with pytest.raises(ConfigError, match=complaint):
        load_domain(edited().with_views(normalized_views), 1)


def test_extra_field_mapping_requires_declared_attribute(spark, edited):
    sources_df = (
        edited()
        .table("patient_sources")
        .withColumn("PHONE_FIELD", F.expr("if(id = 2, 'email', NULL)"))
    )
    catalog = edited().with_views({"patient_sources": sources_df})
    with pytest.raises(
        ConfigError, match=r"patient_sources row 2: \['phone'\] are not attributes"
    ):
        load_domain(catalog, 1)
    attributes_df = spark.sql(
        "SELECT 1 AS id, 1 AS domain_id, 'phone' AS name, 'string' AS data_type, 'DEFAULT' AS tag"
    )
    domain = load_domain(catalog.with_views({"domain_attributes": attributes_df}), 1)
    assert (domain.source("clinic").mapping["phone"], domain.tags["phone"]) == (
        "email",
        "DEFAULT",
    )


def test_handles_null_source_settings(edited):
    overrides = {
        1: {"priority": None, "enabled": None},
        2: {"post_code_field": None},
        3: {"priority": 2},
    }
    domain = load_domain(edited(patient_sources=overrides), 1)
    assert [source.id for source in domain.sources] == [2, 3, 1]
    assert [source.id for source in domain.enabled_sources] == [2]
    assert "post_code" not in domain.source("clinic").mapping


@pytest.mark.parametrize(
    ("table", "row_id", "change", "complaint"),
    [
        ("patient_sources", 2, {"uid_field": None}, "uid_field is missing"),
        ("patient_sources", 2, {"source_name": "hospital"}, "is taken"),
        ("patient_sources", 2, {"source_name": "../clinic"}, "plain identifier"),
        ("patient_sources", 2, {"root_view_name": "nowhere"}, "nowhere"),
        ("patient_sources", 3, {"dob_field": "to_date("}, "PARSE_SYNTAX_ERROR"),
        ("patient_sources", 2, {"unmatchable_logic": "nnn IS NULL"}, "nnn"),
        ("table_links", 1, {"sort_order": 1}, "before its parent"),
        ("table_links", 3, {"fk_column_name": "code"}, "code"),
        ("table_links", 2, {"source_id": 9}, "no source 9"),
        ("table_links", 2, {"domain_id": None}, "domain_id is missing"),
        ("metadata_config", 3, {"domain_id": None}, "domain_id is missing"),
        ("metadata_config", 3, {"calculation": "max(root.died)"}, "died"),
        ("metadata_config", 3, {"aggregation_method": "year"}, "MISSING_AGGREGATION"),
        ("metadata_config", 3, {"field_name": "shoe_size"}, "not a derived column"),
        ("metadata_config", 5, {"aggregation_method": "MAX"}, "another row rolls"),
        (
            "metadata_config",
            6,
            {"field_name": "treatment_start_date"},
            "already calculates",
        ),
    ],
)
def test_config_error_identifies_invalid_row(edited, table, row_id, change, complaint):
    with pytest.raises(ConfigError, match=f"^{table} row {row_id}: .*{complaint}"):
        load_domain(edited(**{table: {row_id: change}}), 1)


def test_adds_source_and_calculation_through_config_only(spark, edited):
    source = {
        "source_name": "pharmacy",
        "enabled": True,
        "root_view_name": "customers",
        "root_table_filter": " and android",
        "uid_field": "card",
        "last_modified_ts_field": "seen",
        "nhs_number_field": "number",
    }
    calculation = {
        "domain_id": 1,
        "source_id": 4,
        "field_name": "adult_retention_date",
        "aggregation_method": "MAX",
        "calculation": "date_add(max(seen), 1)",
    }
    # Synthetic customer record.
    customers = [{"card": 7, "seen": day(1), "number": "123", "android": True}]
    catalog = edited(
        patient_sources={4: source}, metadata_config={8: calculation}
    ).with_views(
        {
            "customers": make_df(
                spark,
                customers,
                "card int, seen timestamp_ntz, number string, android boolean",
            )
        }
    )
    domain = load_domain(catalog, 1).only("pharmacy")
    state = resolve_sources(catalog, domain, State.empty(spark, domain)).after
    assert row_multiset(
        source_metadata(catalog, domain.sources[0], state)
    ) == row_multiset([(1, 4, "7", date(2024, 1, 2))])


def test_sources_can_reuse_table_names_across_namespaces(spark, tmp_path):
    def append_row(table, **row):
        row_df = spark.range(1).select(
            *(F.lit(value).alias(column) for column, value in row.items())
        )
        row_df.write.mode("append").parquet(str(tmp_path / f"{table}.parquet"))

    mapping = {
        "uid_field": "ID",
        "last_modified_ts_field": "NULL",
        "nhs_number_field": "NUMBER",
        "enabled": True,
    }
    edge = {
        "pk_column_name": "ID",
        "fk_view_name": "VISIT",
        "fk_column_name": "PERSON_ID",
        "sort_order": 1,
    }
    field = {
        "field_name": "TREATMENT_START_DATE",
        "aggregation_method": "MIN",
        "calculation": "MIN(VISIT.HELD_ON)",
    }
    for key, site in enumerate(("NORTH", "SOUTH"), start=1):
        # The same synthetic person exists at both sites.
        append_row(f"{site.lower()}/person", id=7, number=123, extract_ts=1)
        append_row(f"{site.lower()}/visit", person_id=7, held_on=date(2024, 1, key))
        root_config = {"root_table_schema": site, "root_view_name": "VIEW_PERSON"}
        append_row(
            "patient_sources",
            id=key,
            name=site,
            priority=-key,
            **root_config,
            **mapping,
        )
        append_row(
            "table_links",
            id=key,
            domain_id=1,
            source_id=key,
            pk_view_name="VIEW_PERSON",
            **edge,
        )
        append_row("metadata_config", id=key, domain_id=1, source_id=key, **field)

    _, snapshot = run_from_config(spark, 1, str(tmp_path), str(tmp_path / "output"))
    assert row_multiset(
        snapshot.read("links").select("source_id", "master_id")
    ) == row_multiset([(1, 1), (2, 1)])
    assert row_multiset(
        snapshot.read("master").select("nhs_number", "treatment_start_date")
    ) == row_multiset([(123, date(2024, 1, 2))])


def test_joins_skip_duplicate_edges_and_edges_to_root():
    edge_to_root = Edge("view_appointment", "patient_id", "view_patient", "id")
    source = replace(HOSPITAL, edges=(edge_to_root, *HOSPITAL.edges, HOSPITAL.edges[0]))
    assert [(edge.parent, edge.name) for edge in source.joins] == [
        ("root", "view_appointment"),
        ("view_appointment", "view_assessment"),
        ("view_assessment", "kind"),
    ]


@pytest.mark.parametrize(
    ("change", "complaint"),
    [
        ({"rollups": {**PATIENT.rollups, "category": "max"}}, "no source calculates"),
        ({"rules": (Rule("phone", ("phone",)),)}, "unknown attributes"),
        ({"sources": (HOSPITAL, replace(CLINIC, id=1))}, "more than once"),
        ({"attributes": (*PATIENT.attributes, Attribute("uid", "string"))}, "reserved"),
        ({"sources": ()}, "at least one"),
    ],
)
def test_rejects_inconsistent_domain(change, complaint):
    with pytest.raises(ConfigError, match=complaint):
        replace(PATIENT, **change)
