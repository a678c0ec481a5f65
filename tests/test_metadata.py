"""Tests for the join graph, metadata calculations and write-back, using synthetic data."""

from dataclasses import replace
from datetime import date
from random import Random

import pytest

from onefold import EMPLOYEE, PATIENT, Catalog, ConfigError, Edge
from onefold.domains.employee import HR
from onefold.domains.patient import CLINIC, HOSPITAL
from onefold.functions.analysis import analyze_expression
from onefold.functions.frames import create_literal_df
from onefold.operators.metadata import (
    RECORD_GRAIN,
    apply_metadata,
    evaluate_calculations,
    build_edge_count_exprs,
    compute_edge_counts,
    build_entity_spine,
    join_graph,
    leading_metadata,
    select_joined,
    source_metadata,
    compute_source_totals,
)
from tests import scenario
from tests.helpers import (
    row_multiset,
    make_catalog,
    executed_plan,
    make_state,
    write_tables,
)

WITH_SIBLINGS = replace(
    CLINIC,
    edges=(
        Edge("clinic_client", "client_id", "visit", "parent"),
        Edge("clinic_client", "client_id", "letter", "parent"),
        Edge("visit", "id", "dose", "parent"),
        Edge("visit", "id", "letter", "parent", alias="report"),
    ),
)


@pytest.fixture(scope="module")
def catalog(spark):
    return make_catalog(spark, **scenario.TABLES)


@pytest.fixture(scope="module")
def state(spark):
    return make_state(
        spark,
        [{"id": row[0], "dob": row[4]} for row in scenario.MASTERS],
        scenario.LINKS,
    )


def test_source_totals_return_one_row_even_without_links(spark, catalog, state):
    assert row_multiset(
        compute_source_totals(catalog, HOSPITAL, state, {})
    ) == row_multiset([(1, 6, 4, 2, 1)])
    assert row_multiset(
        compute_source_totals(catalog, HOSPITAL, make_state(spark, [], []), {})
    ) == row_multiset([(1, 0, 0, 0, 0)])


def test_join_keys_of_different_types_are_compared_as_strings(spark):
    source = replace(
        CLINIC,
        edges=(Edge("clinic_client", "client_id", "view_appointment", "patient_id"),),
    )
    uids = ("7", "007", "C7")
    catalog = make_catalog(
        spark,
        clinic_client=[{"client_id": uid} for uid in uids],
        appointment=[{"id": 1, "patient_id": 7}],
    )
    counts = compute_edge_counts(
        catalog, source, make_state(spark, [{"id": 1}], [(2, uid, 1) for uid in uids])
    )
    assert row_multiset(counts.drop("master_id", "source_id")) == row_multiset(
        [("7", 1), ("007", 0), ("C7", 0)]
    )


def test_calculations_support_master_columns_and_non_aggregate_expressions(
    catalog, state
):
    calculations = {
        "age": "min(year(view_appointment.actual_date) - year(pm.dob))",
        "visit": "view_appointment.id",
    }
    metadata_df = source_metadata(catalog, HOSPITAL, state, calculations).filter(
        "uid = '1'"
    )
    assert row_multiset(metadata_df.select("age", "visit")) == row_multiset(
        [(44, 10), (44, 11)]
    )


@pytest.mark.parametrize(
    "calculation",
    ["count(view_appointment.id)", "count(view_appointment.id + root.id)"],
)
def test_employees_with_same_name_join_to_same_appointments(spark, calculation):
    names = {1: "Ada Okoro", 2: "Ada Okoro", 3: "ada okoro", 4: None}
    employees = [
        {"id": key, "system_name": "hr", "full_name": name}
        for key, name in names.items()
    ]
    employees.append({"id": 3, "system_name": "rota", "full_name": "Ada Okoro"})
    appointments = [
        {"id": key, "clinician_name": name}
        for key, name in enumerate(["Ada Okoro"] * 3 + [None])
    ]
    catalog = make_catalog(
        spark, EMPLOYEE, employee=employees, appointment=appointments
    )
    state = make_state(spark, [{"id": 1}], [(1, str(key), 1) for key in names])
    metadata_df = source_metadata(catalog, HR, state, {"visits": calculation})
    assert row_multiset(metadata_df) == row_multiset(
        [(1, 1, "1", 3), (1, 1, "2", 3), (1, 1, "3", 0), (1, 1, "4", 0)]
    )


def test_write_back_uses_highest_priority_source(catalog, state):
    clinic_first = replace(PATIENT, sources=(HOSPITAL, replace(CLINIC, priority=0)))
    metadata_dfs = [
        source_metadata(catalog, source, state) for source in PATIENT.metadata_sources
    ]
    top_priority_df = leading_metadata(metadata_dfs, clinic_first)
    updated_df = apply_metadata(state.master, top_priority_df, clinic_first)
    assert row_multiset(
        updated_df.filter("id = 1").select(*PATIENT.rollups)
    ) == row_multiset([(date(2020, 2, 2), None, None, None)])
    assert row_multiset(
        apply_metadata(updated_df, top_priority_df, clinic_first)
    ) == row_multiset(updated_df)


def test_write_back_raises_on_missing_calculated_field(catalog, state):
    clinic_only_df = leading_metadata(
        [source_metadata(catalog, CLINIC, state)], PATIENT
    )
    with pytest.raises(ConfigError, match="date_of_death"):
        apply_metadata(state.master, clinic_only_df, PATIENT)


def test_source_totals_prune_notes_column(spark, catalog, state, tmp_path):
    parquet_catalog = Catalog(
        spark, write_tables(spark, tmp_path, **scenario.TABLES), PATIENT.tables
    )
    totals = compute_source_totals(parquet_catalog, HOSPITAL, state)
    assert row_multiset(totals) == row_multiset(
        compute_source_totals(catalog, HOSPITAL, state)
    )
    assert "notes#" not in executed_plan(totals)


def test_notes_column_is_shuffled_only_for_tie_breaking(spark, state, tmp_path):
    tied_rows = [
        {
            **scenario.APPOINTMENTS[2],
            "notes": "ba"[n - 1],
            "actual_date": date(2024, 1, n),
        }
        for n in (1, 2)
    ]
    tables = {**scenario.TABLES, "appointment": [*scenario.APPOINTMENTS, *tied_rows]}
    result = source_metadata(
        Catalog(spark, write_tables(spark, tmp_path, **tables), PATIENT.tables),
        HOSPITAL,
        state,
    )
    assert row_multiset(result) == row_multiset(
        source_metadata(make_catalog(spark, **tables), HOSPITAL, state)
    )
    assert result.filter("uid = '2'").first().treatment_start_date == date(2024, 1, 1)

    plan = executed_plan(result).splitlines()
    [notes_scan_index] = [
        index
        for index, line in enumerate(plan)
        if "FileScan" in line and "notes#" in line
    ]
    preceding_operators = [
        line for line in plan[:notes_scan_index] if "Exchange" in line or "Join" in line
    ]
    assert (
        "BroadcastHashJoin" in preceding_operators[-1]
        and "LeftSemi" in preceding_operators[-1]
    )


@pytest.mark.parametrize(
    ("sql", "columns", "aggregates", "counts_repeats", "is_volatile"),
    [
        ("max(2 * A.x) /* y */", {"x"}, True, False, False),
        ("count(DISTINCT y) FILTER (WHERE 'x' != '*')", {"y"}, True, False, False),
        ("max(x) + sum(1)", {"x"}, True, True, False),
        ("max(hash(a.*))", {"x", "y"}, True, False, False),
        ("x > year(now())", {"x"}, False, False, True),
        ("x IN (SELECT id FROM range(3))", {"x"}, False, False, True),
    ],
)
def test_usage_is_derived_from_resolved_expression(
    spark, sql, columns, aggregates, counts_repeats, is_volatile
):
    usage = analyze_expression(
        create_literal_df(spark, [], "x int, y int").alias("a"), sql
    )
    assert usage.columns == {("a", column) for column in columns}
    assert (usage.aggregates, usage.counts_repeats, usage.is_volatile) == (
        aggregates,
        counts_repeats,
        is_volatile,
    )


def test_joins_prune_unreferenced_columns(spark, catalog, state, tmp_path):
    parquet_catalog = Catalog(
        spark, write_tables(spark, tmp_path, **scenario.TABLES), PATIENT.tables
    )
    spine = build_entity_spine(state, parquet_catalog.root(HOSPITAL), HOSPITAL)
    select_exprs = (
        "view_appointment.actual_date",
        "2 * view_appointment.id",
        "kind.*",
        "'notes' AS label",
    )
    selected_df = select_joined(spine, parquet_catalog, HOSPITAL, *select_exprs)
    assert row_multiset(selected_df) == row_multiset(
        join_graph(spine, catalog, HOSPITAL).selectExpr(*select_exprs)
    )
    metadata_df = source_metadata(
        parquet_catalog,
        HOSPITAL,
        state,
        {"late": "max(2 * year(view_appointment.actual_date))"},
    )
    assert "notes#" not in executed_plan(selected_df) + executed_plan(metadata_df)
    assert (
        "notes"
        in select_joined(spine, parquet_catalog, HOSPITAL, "view_appointment.*").columns
    )


@pytest.mark.parametrize(
    "more",
    [
        {
            "rows": "count(*)",
            "names": "COUNT( Root.surname )",
            "sizes": "count(dose.size)",
        },
        {
            "high": "max(dose.size)",
            "kinds": "count(DISTINCT letter.size)",
            "name": "root.surname",
        },
        {"total": "sum(visit.size)", "both": "min(letter.size + report.size)"},
        {"by_child": "letter.size"},
    ],
)
def test_sibling_edge_calculations_match_fully_joined_result(spark, more):
    rng = Random(7)

    def make_child_df():
        rows = [
            (row_id, rng.choice([None, 0, 1, 1, 2, 5]), rng.choice([None, 1, 2, 3]))
            for row_id in range(12)
        ]
        return create_literal_df(spark, rows + rows[:2], "id int, parent int, size int")

    clients = [
        {"client_id": uid, "surname": rng.choice([None, "a", "b"])} for uid in "0111223"
    ]
    catalog = make_catalog(spark, clinic_client=clients).with_views(
        {name: make_child_df() for name in ("visit", "letter", "dose")}
    )
    state = make_state(spark, [{"id": 1}], [(2, uid, 1) for uid in "0123"])
    calculations = build_edge_count_exprs(WITH_SIBLINGS) | more
    joined_df = join_graph(
        build_entity_spine(state, catalog.root(CLINIC), CLINIC), catalog, WITH_SIBLINGS
    )
    expected = evaluate_calculations(joined_df, RECORD_GRAIN, calculations)
    result = source_metadata(catalog, WITH_SIBLINGS, state, calculations)
    assert (result.dtypes, row_multiset(result)) == (
        expected.dtypes,
        row_multiset(expected),
    )


def test_sibling_edge_counts_avoid_join_fan_out(spark):
    children_df = spark.range(100_000).selectExpr("id", "1L AS parent")
    state = make_state(spark, [{"id": 1}], [(2, "1", 1)])
    catalog = make_catalog(spark, clinic_client=[{"client_id": "1"}])
    catalog = catalog.with_views(
        dict.fromkeys(("visit", "letter", "dose"), children_df)
    )
    row_count = 10**5 * (10**10 + 10**5 - 1)
    first_visit_row_count = 10**15
    assert row_multiset(
        compute_edge_counts(catalog, WITH_SIBLINGS, state)
    ) == row_multiset([(1, 2, "1", row_count, row_count, *[first_visit_row_count] * 2)])
    totals = compute_source_totals(
        catalog,
        WITH_SIBLINGS,
        state,
        {"last": "max(letter.id)", "first": "min(dose.id)"},
    )
    assert row_multiset(totals) == row_multiset(
        [(2, row_count, 99_999, 0, row_count, row_count, *[first_visit_row_count] * 2)]
    )
