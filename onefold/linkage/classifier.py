"""Match classifier: logistic regression on per-attribute similarity levels.

There are only a few similarity levels, so Spark aggregates any number of labelled pairs into one count per
combination of levels, and the model is fitted to those counts. Scoring is a column expression.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from itertools import product

import numpy as np
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from onefold.functions.frames import create_literal_df
from onefold.linkage.candidates import Comparison

# The additional "missing" level is treated as uninformative, so it has no coefficient.
SIMILARITY_LEVELS = ("equal", "reformatted", "misspelt", "different")
MAX_TYPO_EDIT_DISTANCE = 2
INTERCEPT = ("", "intercept")
RIDGE_PENALTY = 0.3
NEWTON_STEPS = 50


def with_similarity_levels(pairs: DataFrame, comparison: Comparison) -> DataFrame:
    """Add one similarity level column per attribute to the candidate pairs."""

    def build_level_sql(name: str) -> str:
        record_text = f"record.plain.{name}"
        master_text = f"master.plain.{name}"
        return f"""CASE
            WHEN record.{name} IS NULL OR master.{name} IS NULL THEN 'missing'
            WHEN record.{name} = master.{name} THEN 'equal'
            WHEN {record_text} = {master_text} THEN 'reformatted'
            WHEN levenshtein({record_text}, {master_text}, {MAX_TYPO_EDIT_DISTANCE}) > 0 THEN 'misspelt'
            ELSE 'different' END AS {name}"""

    return pairs.selectExpr("*", *map(build_level_sql, comparison.attributes))


@dataclass(frozen=True)
class MatchModel:
    """Logistic regression model with one log-odds coefficient per attribute and similarity level."""

    coefficients: Mapping[tuple[str, str], float]

    @classmethod
    def fit(cls, pairs: DataFrame, comparison: Comparison) -> MatchModel:
        """Train on the rows from :func:`with_similarity_levels` that have a non-null ``label``."""
        return cls._fitted(_count_patterns(pairs, comparison), comparison)

    @classmethod
    def fit_if_possible(
        cls, pairs: DataFrame, comparison: Comparison
    ) -> MatchModel | None:
        """Like :meth:`fit`, but return None unless the training data has both matches and non-matches."""
        counts = _count_patterns(pairs, comparison)
        return (
            cls._fitted(counts, comparison)
            if len({row["label"] for row in counts}) == 2
            else None
        )

    @classmethod
    def _fitted(cls, counts: list[Row], comparison: Comparison) -> MatchModel:
        terms = list(product(comparison.attributes, SIMILARITY_LEVELS))
        design = np.array(
            [[True, *(row[name] == level for name, level in terms)] for row in counts],
            dtype=float,
        )
        coefficients = _fit_logistic_regression(
            design.reshape(len(counts), len(terms) + 1),
            labels=np.array([row["label"] for row in counts], dtype=float),
            weights=np.array([row["pairs"] for row in counts], dtype=float),
        )
        return cls(dict(zip([INTERCEPT, *terms], coefficients.tolist(), strict=True)))

    @classmethod
    def from_table(cls, table: DataFrame) -> MatchModel:
        return cls(
            {
                (row.attribute_name, row.level): row.coefficient
                for row in table.collect()
            }
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        rows = [(*term, coefficient) for term, coefficient in self.coefficients.items()]
        return create_literal_df(
            spark, rows, "attribute_name string, level string, coefficient double"
        ).coalesce(1)

    def score(self) -> Column:
        """Return the match probability expression for rows from :func:`with_similarity_levels`."""
        map_entries: dict[str, list[str]] = {}
        for (name, level), value in sorted(self.coefficients.items()):
            map_entries.setdefault(name, []).append(f"'{level}', {value!r}D")
        terms = [f"{self.coefficients[INTERCEPT]!r}D"]
        terms += [
            f"coalesce(map({', '.join(entries)})[{name}], 0D)"
            for name, entries in map_entries.items()
            if name
        ]
        return F.expr(f"1 / (1 + exp(-({' + '.join(terms)})))")


def _count_patterns(pairs: DataFrame, comparison: Comparison) -> list[Row]:
    by_pattern = pairs.filter("label IS NOT NULL").groupBy(
        "label", *comparison.attributes
    )
    return sorted(by_pattern.agg(F.count("*").alias("pairs")).collect())


def area_under_curve(scored_pairs: DataFrame) -> float | None:
    """Return the ROC AUC, counting ties as half, or None unless both labels are present.

    A :class:`MatchModel` produces one score per combination of levels, which bounds the number of rows
    collected to the driver.
    """
    counts_by_score = scored_pairs.groupBy("score").agg(
        F.expr("count_if(label = 1)"), F.expr("count_if(label = 0)")
    )
    _, matches, non_matches = (
        np.array(sorted(counts_by_score.collect()), dtype=float).reshape(-1, 3).T
    )
    if not matches.any() or not non_matches.any():
        return None
    return float(
        matches
        @ (non_matches.cumsum() - non_matches / 2)
        / (matches.sum() * non_matches.sum())
    )


def _fit_logistic_regression(
    design: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Fit a weighted logistic regression using Newton's method with a capped step size.

    The ridge penalty keeps the coefficients of rare and perfectly separating levels finite.
    """
    coefficients = np.zeros(design.shape[1])
    for _ in range(NEWTON_STEPS):
        predicted = 1 / (1 + np.exp(-design @ coefficients))
        gradient = (
            design.T @ (weights * (labels - predicted)) - RIDGE_PENALTY * coefficients
        )
        hessian = (
            design.T * weights * predicted * (1 - predicted)
        ) @ design + RIDGE_PENALTY * np.eye(len(gradient))
        step = np.linalg.solve(hessian, gradient)
        coefficients += step / max(1.0, np.abs(step).max())
    return coefficients
