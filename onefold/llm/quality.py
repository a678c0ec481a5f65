"""An interpretable quality classifier that scores documents by summing entries from small lookup tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from onefold.llm.additive_model import AdditiveModel, BoostingConfig, fit_additive_model
from onefold.llm.rows import unwrap_rows, wrap_rows
from onefold.llm.tasks import annotate
from onefold.llm.text_features import FEATURES, text_features

THRESHOLD = 0.5
DEFAULT_BOOSTING = BoostingConfig()


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    sample_rows: int = 40_000,
    boosting: BoostingConfig = DEFAULT_BOOSTING,
) -> AdditiveModel:
    """Fit a classifier for ``quality`` (0 or 1) on the text of documents whose ``doc_id`` is in ``labels``.

    Training uses at most ``sample_rows`` documents, sampled by a hash of the id. Their ``FEATURES`` are collected
    to the driver, but not their text. Null, unmatched and conflicting labels are ignored, and duplicate rows count
    once. With a single class, the model always predicts that class; with no labels, every text scores 0.5.
    """
    valid_labels = (
        labels.filter(F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("label"))
        .filter("label IN (0, 1)")
        .join(docs.select("doc_id").distinct(), "doc_id")
    )
    # Downsample first so that each partition does not send a full sample to the single task that applies the limit.
    id_hash = F.xxhash64("doc_id") / 2.0**64 + 0.5
    sample = (
        valid_labels.filter(id_hash <= sample_rows / max(valid_labels.count(), 1))
        .orderBy(id_hash)
        .limit(sample_rows)
    )
    featurized = annotate(
        docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id"),
        lambda texts: zip(text_features(texts)),
        "features array<double>",
    )
    examples = featurized.select("doc_id", "features", "label").distinct()
    train_table = (
        examples.orderBy(F.xxhash64("doc_id", "features")).limit(sample_rows).toArrow()
    )
    feature_matrix = (
        train_table["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(FEATURES))
    )
    return fit_additive_model(feature_matrix, train_table["label"].to_numpy(), boosting)


def score_quality(docs: DataFrame, model: AdditiveModel) -> DataFrame:
    """Add ``score``, the probability of good quality based only on the full ``text``. Requires no shuffle.

    Null text is treated as empty, and identical texts get identical scores. An existing ``score`` column is
    replaced and all others are preserved. Empty input returns no rows. Texts are not truncated, so each must fit
    in a task's memory.
    """
    return annotate(
        docs,
        lambda texts: zip(model.probabilities(text_features(texts))),
        "score double",
    )


def drop_low_quality(
    docs: DataFrame, model: AdditiveModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score at least ``threshold``, with their columns unchanged."""
    return unwrap_rows(
        score_quality(wrap_rows(docs, text=F.col("text")), model).filter(
            F.col("score") >= threshold
        )
    )
