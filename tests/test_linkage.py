"""Tests for connected components, fuzzy matching and match scoring, using synthetic patient records."""

from dataclasses import replace
from datetime import date

import pytest
from pyspark.sql import functions as F

from onefold import PATIENT, Catalog, Source, TableStore, load_state
from onefold.linkage.candidates import Comparison, agreement_counts, candidate_pairs
from onefold.linkage.classifier import INTERCEPT, MatchModel, with_similarity_levels
from onefold.linkage.scored import Thresholds, resolve_with_scores, score_candidates
from onefold.linkage.weights import fit_unsupervised, match_probabilities, match_weights
from onefold.operators.components import connected_components
from onefold.operators.staging import conform_sources
from onefold.plans.extracts import update_key_sketches
from onefold.reports.sketches import estimate_overlap
from tests.helpers import row_multiset, day, make_master_df, make_records_df

COMPARISON = Comparison()
ADA = {
    "first_name": "Ada",
    "last_name": "Okoro",
    "dob": date(1980, 1, 1),
    "post_code": "P1 1AA",
}


def edit_distance(left, right):
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, start=1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_char != right_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


def test_connected_components_handles_large_chain_and_star_graphs(spark):
    chain_edges_df = spark.range(3000).selectExpr("id AS a", "id + 1 AS b")
    star_edges_df = spark.range(3000).selectExpr("-1L AS a", "-2 - id AS b")
    component_stats_df = (
        connected_components(chain_edges_df.union(star_edges_df))
        .groupBy("label")
        .agg(F.min("node"), F.max("node"), F.count("*"))
    )
    assert row_multiset(component_stats_df.drop("label")) == row_multiset(
        [(0, 3000, 3001), (-3001, -1, 3001)]
    )


def test_counts_billions_of_pairs_without_materializing_them(spark):
    duplicates_df = make_records_df(spark, [ADA]).withColumn(
        "id", F.explode(F.sequence(F.lit(1), F.lit(50_000)))
    )
    [pattern] = agreement_counts(
        duplicates_df, duplicates_df, PATIENT, COMPARISON
    ).collect()
    assert pattern.pair_count == 50_000**2


def test_scoring_links_confident_matches_defers_ambiguous_ones_and_creates_masters_for_non_matches(
    spark,
):
    level_weights = {
        ("first_name", "misspelt"): 6.0,
        ("first_name", "missing"): 3.0,
        ("first_name", "different"): -3.0,
    }
    duplicate_patient = {
        **ADA,
        "last_name": "Vance",
        "dob": date(1990, 1, 1),
        "post_code": "P2",
    }
    masters = [
        {"id": 1, "nhs_number": 1, **ADA, "last_modified_ts": day(1)},
        {"id": 2, **duplicate_patient},
        {"id": 3, **duplicate_patient},
    ]
    records = [
        {"uid": "exact", **ADA},
        {"uid": "misspelt", **ADA, "first_name": "Adda", "last_modified_ts": day(2)},
        {"uid": "nameless", **ADA, "first_name": None},
        {"uid": "other number", **ADA, "first_name": "Adah", "nhs_number": 2},
        {"uid": "two masters", **duplicate_patient, "first_name": "Adda"},
        {"uid": "sibling", **ADA, "first_name": "Benedict"},
    ]
    model = MatchModel({INTERCEPT: -2.0, **level_weights})
    batch_df = make_records_df(spark, records)
    master_df = make_master_df(spark, masters)
    result = resolve_with_scores(batch_df, master_df, PATIENT, "x", model=model)
    assert dict(result.assignments.select("uid", "master_id").collect()) == {
        "exact": 1,
        "misspelt": 1,
        "sibling": 4,
    }
    assert {row.uid for row in result.unresolved.collect()} == {
        "nameless",
        "other number",
        "two masters",
    }
    assert dict(result.master.select("id", "first_name").collect()) == {
        1: "Adda",
        2: "Ada",
        3: "Ada",
        4: "Benedict",
    }


def test_duplicate_records_are_scored_once(spark):
    duplicates_df = make_records_df(spark, [ADA]).withColumn(
        "id", F.explode(F.expr("sequence(1L, 50000L)"))
    )
    records_df = duplicates_df.withColumn("uid", F.col("id").cast("string"))
    scored_df = score_candidates(
        records_df,
        duplicates_df,
        PATIENT,
        MatchModel({INTERCEPT: 5.0}),
        COMPARISON,
        Thresholds(),
    )
    assert row_multiset(
        scored_df.groupBy("candidate_id", "is_sure").count()
    ) == row_multiset([(1, False, 50_000)])


def test_scored_links_agree_with_held_out_identifiers(spark, data_dir):
    records_df = conform_sources(Catalog(spark, data_dir, PATIENT.tables), PATIENT)
    master_df = load_state(spark, data_dir, PATIENT).master
    training_df = candidate_pairs(
        records_df.filter("source_id = 2"), master_df, PATIENT, COMPARISON
    )
    model = MatchModel.fit(with_similarity_levels(training_df, COMPARISON), COMPARISON)

    ground_truth_df = records_df.filter("source_id = 1 AND nhs_number != 99999999999")
    blinded_df = ground_truth_df.withColumn("nhs_number", F.lit(None).cast("bigint"))
    linked_df = resolve_with_scores(
        blinded_df, master_df, PATIENT, "x", model=model
    ).decisions.filter("is_sure")
    master_identifiers_df = master_df.filter("nhs_number != 99999999999").selectExpr(
        "id AS candidate_id", "nhs_number AS known"
    )
    match_results = (
        linked_df.join(ground_truth_df, "uid")
        .join(master_identifiers_df, "candidate_id")
        .selectExpr("nhs_number = known")
        .collect()
    )
    assert len(match_results) >= 10
    assert (
        sum(is_correct for (is_correct,) in match_results) / len(match_results) >= 0.9
    )


def test_estimates_new_source_overlap_from_stored_fixed_size_sketches(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    for source_id, start, end in ((1, 0, 300_000), (2, 200_000, 400_000)):
        source = Source(
            source_id, "counter", "numbers", "id", "NULL", {"nhs_number": "id"}
        )
        catalog = Catalog(spark, None, views={"numbers": spark.range(start, end)})
        sketches_df = update_key_sketches(
            catalog, replace(PATIENT, sources=(source,), rollups={}), store
        )
    assert all(len(row.sketch) < 300_000 for row in sketches_df.collect())
    overlap = estimate_overlap(sketches_df).filter("key_no = 1").first()
    assert overlap.union_estimate == pytest.approx(400_000, rel=0.03)
    assert overlap.shared_estimate == pytest.approx(100_000, rel=0.05)
