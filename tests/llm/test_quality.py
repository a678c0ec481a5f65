"""Tests for additive model shape functions and interactions, and for quality classification of held-out rows."""

from random import Random

import numpy as np
import pyarrow.parquet as pq
import pytest

from onefold.functions.frames import create_literal_df
from onefold.llm import drop_low_quality, fit_quality_model, queries, score_quality
from onefold.llm.additive_model import BoostingConfig, fit_additive_model
from onefold.llm.text_features import FEATURES, text_features
from tests.helpers import row_multiset
from tests.llm.corpus import LONG_TEXT, EDGE_CASE_ROWS, make_docs_df, random_text

LABEL_SCHEMA = "doc_id bigint, quality int"


def held_out_accuracy(label_fn, config):
    features = np.random.default_rng(3).uniform(-1, 1, (4000, 4))
    labels = label_fn(features).astype(float)
    model = fit_additive_model(features[:3000], labels[:3000], config)
    return (
        np.mean((model.probabilities(features[3000:]) >= 0.5) == labels[3000:]),
        model,
    )


def test_main_effect_learns_non_monotonic_shape():
    assert (
        held_out_accuracy(
            lambda features: np.abs(features[:, 2]) < 0.5, BoostingConfig(pairs=0)
        )[0]
        > 0.98
    )


def test_learning_interaction_requires_pairwise_term():
    def has_same_sign(features):
        return features[:, 1] * features[:, 3] > 0

    accuracy, model = held_out_accuracy(has_same_sign, BoostingConfig(pairs=1))
    assert accuracy > 0.95 and model.terms[-1].features == (1, 3)
    assert held_out_accuracy(has_same_sign, BoostingConfig(pairs=0))[0] < 0.6


def test_features_use_full_text_and_are_independent_of_batch():
    texts = [
        b"",
        b"One two.\nOne two.\n| |",
        LONG_TEXT.encode(),
        LONG_TEXT.encode() + b" !",
    ]
    batch_features = text_features(texts)
    assert np.array_equal(
        batch_features, np.vstack([text_features([text]) for text in texts])
    )
    assert not batch_features[0].any() and not np.array_equal(
        batch_features[2], batch_features[3]
    )
    features_by_name = dict(zip(FEATURES, batch_features[1], strict=True))
    ratios = [
        features_by_name[name]
        for name in ("symbol_word_share", "repeated_word_share", "repeated_line_share")
    ]
    assert ratios == pytest.approx([2 / 6, 3 / 6, 1 / 3])


def test_handles_edge_case_rows_and_labels(spark):
    rng = Random(4)
    # Simulate low-quality documents by formatting every third text as a navigation menu.
    rows = [
        (n, random_text(rng, 40).replace(" ", " " if n % 3 else " | "))
        for n in range(300)
    ]
    labels = [
        *((n, int(n % 3 > 0)) for n in range(200)),
        (0, 0),
        (1, 0),
        (2, None),
        (None, 1),
        (999, 1),
        (905, 1),
    ]
    docs_df = make_docs_df(
        spark, [*rows, *EDGE_CASE_ROWS, (906, LONG_TEXT)], "score", "label", "features"
    )
    model = fit_quality_model(
        docs_df, create_literal_df(spark, labels, LABEL_SCHEMA), sample_rows=150
    )
    scored = score_quality(docs_df, model).collect()
    scores = {row.doc_id: row.score for row in scored}
    assert (
        len(scored) == 310
        and all(0 <= row.score <= 1 for row in scored)
        and scores[901] == scores[902]
    )
    assert [scores[n] >= 0.5 for n in range(200, 300)] == [
        n % 3 > 0 for n in range(200, 300)
    ]
    assert row_multiset(drop_low_quality(docs_df, model)) == row_multiset(
        (*row[:2], *["kept"] * 4) for row in scored if row.score >= 0.5
    )


def test_scores_are_constant_for_empty_or_single_class_labels(spark):
    empty_df = make_docs_df(spark, [])
    model = fit_quality_model(empty_df, create_literal_df(spark, [], LABEL_SCHEMA))
    assert (
        model.probabilities(text_features([b"any"])) == 0.5
        and score_quality(empty_df, model).collect() == []
    )
    features = text_features([b"a", b"b c"])
    assert (
        fit_additive_model(features, np.zeros(2), BoostingConfig()).probabilities(
            features
        )
        < 0.5
    ).all()


def test_sample_corpus_meets_recall_thresholds(spark, data_dir, documents):
    labels = {
        row["doc_id"]: row["quality"]
        for row in pq.read_table(f"{data_dir}/labels.parquet").to_pylist()
    }
    rows = queries.quality_scores(spark, data_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(documents)
    for label, min_recall in ((1, 0.97), (0, 0.8)):
        predictions = [
            row.predicted
            for row in rows
            if row.held_out and labels.get(row.doc_id) == label
        ]
        assert predictions.count(label) >= min_recall * len(predictions)


def test_training_excludes_held_out_labels(spark, data_dir, tmp_path):
    labels_df = queries.read_table(spark, data_dir, "labels")
    labels_df.filter(queries.is_held_out()).write.parquet(f"{tmp_path}/labels.parquet")
    model = queries.train_quality_model(
        spark, queries.read_table(spark, data_dir, "documents"), str(tmp_path)
    )
    assert (model.intercept, model.terms) == (0, ())


def test_additive_model_matches_reference_boosted_trees():
    rng = np.random.default_rng(5)
    features = rng.integers(0, 6, (300, 2)).astype(float)
    labels = (
        rng.random(300)
        < 0.1 + 0.5 * (features[:, 0] > 3) + 0.35 * (features[:, 1] % 4 == 1)
    ).astype(float)
    config = BoostingConfig(pairs=0, cycles=6, learning_rate=0.3, least_gain=2.0)
    log_odds = np.full(300, np.log((labels.sum() + 1) / (301 - labels.sum())))

    def grow_tree(values, mask, depth):
        splits = [
            (mask & (values <= cutoff), mask & (values > cutoff))
            for cutoff in np.unique(values[mask])[:-1]
        ]
        best_split = max(
            splits, key=lambda split: sum(map(score_node, split)), default=None
        )
        if (
            not depth
            or not splits
            or sum(map(score_node, best_split)) - score_node(mask) <= config.least_gain
        ):
            return [mask]
        return [
            leaf
            for child_mask in best_split
            for leaf in grow_tree(values, child_mask, depth - 1)
        ]

    def compute_newton_step(mask):
        return (labels - probs)[mask].sum() / (
            (probs * (1 - probs))[mask].sum() + config.shrinkage
        )

    def score_node(mask):
        return compute_newton_step(mask) * (labels - probs)[mask].sum()

    for values in list(features.T) * config.cycles:
        probs = 1 / (1 + np.exp(-log_odds))
        leaves = grow_tree(values, np.ones(300, bool), depth=2)
        for leaf in leaves if len(leaves) > 1 else ():
            log_odds[leaf] += config.learning_rate * compute_newton_step(leaf)
    model = fit_additive_model(features, labels, config)
    assert len(model.terms) == 2 and np.allclose(
        model.probabilities(features), 1 / (1 + np.exp(-log_odds))
    )
