"""Estimate per-attribute match weights using the Fellegi-Sunter (1969) model.

The supervised and unsupervised estimators need only :func:`~onefold.linkage.candidates.agreement_counts`, which
returns at most 3^n rows for n compared columns, regardless of data size.
"""

from __future__ import annotations

from itertools import product

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from onefold.functions.frames import create_literal_df, union_all
from onefold.linkage.candidates import AGREEMENT_LEVELS, Comparison

# Initial values for the unsupervised fit: the match prior, and the probabilities of agree, differ and
# missing among matches and among non-matches.
INITIAL_MATCH_PRIOR = 0.5
INITIAL_PROBABILITIES = ((0.8, 0.1, 0.1), (0.3, 0.6, 0.1))


def match_weights(counts: DataFrame, comparison: Comparison) -> DataFrame:
    """Estimate each attribute's agreement level probabilities among labelled matches (m) and non-matches (u).

    Both use add-one (Laplace) smoothing, and ``weight`` is log2(m / u).
    """
    all_levels = create_literal_df(
        counts.sparkSession,
        product(comparison.attributes, AGREEMENT_LEVELS),
        "attribute_name string, agreement string",
    )
    observed = counts.withColumnRenamed(comparison.identifier, "label").unpivot(
        ["label", "pair_count"],
        list(comparison.attributes),
        "attribute_name",
        "agreement",
    )
    attribute_window = Window.partitionBy("attribute_name")
    smoothed_probabilities = {
        name: (F.col(count_column) + 1)
        / F.sum(F.col(count_column) + 1).over(attribute_window)
        for name, count_column in (
            ("m_prob", "match_pairs"),
            ("u_prob", "nonmatch_pairs"),
        )
    }
    return (
        union_all([observed, all_levels])
        .groupBy("attribute_name", "agreement")
        .agg(
            F.expr("sum(if(label = 'agree', pair_count, 0)) AS match_pairs"),
            F.expr("sum(if(label = 'differ', pair_count, 0)) AS nonmatch_pairs"),
        )
        .withColumns(smoothed_probabilities)
        .withColumn("weight", F.expr("log2(m_prob / u_prob)"))
    )


def fit_unsupervised(
    counts: DataFrame, comparison: Comparison, iterations: int = 20
) -> DataFrame:
    """Estimate ``m_prob``, ``u_prob`` and ``match_share`` without labels, using expectation-maximization.

    Attributes are assumed to be conditionally independent given the match status.
    """
    attributes = comparison.attributes
    patterns = sorted(counts.groupBy(*attributes).agg(F.sum("pair_count")).collect())
    pair_counts = np.array([pattern[-1] for pattern in patterns], dtype=float)
    one_hot = np.array(
        [
            [[p[name] == level for level in AGREEMENT_LEVELS] for name in attributes]
            for p in patterns
        ]
    )
    one_hot = one_hot.reshape(len(patterns), len(attributes), len(AGREEMENT_LEVELS))

    # Axes: c = class (match, non-match), p = pattern, a = attribute, v = agreement level.
    priors = np.array([INITIAL_MATCH_PRIOR, 1 - INITIAL_MATCH_PRIOR])
    probabilities = np.repeat(
        np.array(INITIAL_PROBABILITIES)[:, None, :], len(attributes), axis=1
    )
    for _ in range(iterations):
        joint = priors * np.exp(
            np.einsum("pav,cav->pc", one_hot, np.log(probabilities))
        )
        weights = pair_counts[:, None] * joint / joint.sum(axis=1, keepdims=True)
        totals = weights.sum(axis=0)
        priors = (totals + 1) / (pair_counts.sum() + 2)
        probabilities = (np.einsum("pc,pav->cav", weights, one_hot) + 1) / (
            totals + len(AGREEMENT_LEVELS)
        )[:, None, None]

    rows = [
        (name, agreement, *probabilities[:, a, v].tolist(), float(priors[0]))
        for (a, name), (v, agreement) in product(
            enumerate(attributes), enumerate(AGREEMENT_LEVELS)
        )
    ]
    schema = "attribute_name string, agreement string, m_prob double, u_prob double, match_share double"
    return create_literal_df(counts.sparkSession, rows, schema).coalesce(1)


def match_probabilities(
    counts: DataFrame, parameters: DataFrame, comparison: Comparison
) -> DataFrame:
    """Return each agreement pattern with its ``pair_count`` and posterior ``match_probability``."""
    parameter_rows = parameters.collect()
    odds = F.lit(parameter_rows[0].match_share / (1 - parameter_rows[0].match_share))
    for row in parameter_rows:
        odds *= F.when(
            F.col(row.attribute_name) == row.agreement, row.m_prob / row.u_prob
        ).otherwise(1.0)
    patterns = counts.groupBy(*comparison.attributes).agg(
        F.sum("pair_count").alias("pair_count")
    )
    return patterns.withColumn("match_probability", 1 / (1 + 1 / odds))
