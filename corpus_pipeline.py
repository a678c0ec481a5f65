"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` contains the ``labels`` and ``benchmark`` tables, and
processes the full output of the previous stage. All stages except the last return the ``documents`` schema.

Every stage returns empty output for empty input. Texts are processed whole regardless of length, so each must fit in
task memory. Extra columns pass through the first four stages unchanged, regardless of their names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from onefold.llm.decontamination import drop_contaminated
from onefold.llm.jaccard import drop_near_duplicates
from onefold.llm.packing import pack_documents
from onefold.llm.pii import replace_personal_data
from onefold.llm.quality import drop_low_quality
from onefold.llm.queries import SEQUENCE_LENGTH, train_quality_model, read_table
from onefold.llm.scratch import ScratchSpace


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a classifier trained on the labelled documents.

    Null text is scored as an empty string. Duplicate rows are either all kept or all dropped.
    """
    return drop_low_quality(docs, train_quality_model(spark, docs, sf_dir))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row (lowest id) per group of exact and near duplicates. Texts with no words are always kept."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the text overlaps the benchmark.

    Null texts and texts with no words are kept. Duplicate rows are either all kept or all dropped.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def sanitize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact PII and the terms that reveal it, then recompute ``n_chars``.

    A term must co-occur with an identifier in two distinct texts, so words are not redacted just for being rare.
    All rows are kept, including duplicates. Null text stays null and gets a null ``n_chars``.
    """
    return replace_personal_data(docs, least_texts=2).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row and return its chunks with their token ids and positions in the packed sequences.

    Null or empty text yields only the EOS token. Duplicate rows are packed separately, and extra columns are ignored.
    """
    return pack_documents(docs, SEQUENCE_LENGTH).withColumn(
        "ids_crc32", F.crc32("token_ids")
    )


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("personal_data", sanitize),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents`` in ``sf_dir``, writing each result as Parquet to the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    *cleaning_stages, (last_name, last_stage) = STAGES
    with ScratchSpace(spark) as scratch:
        for name, stage in cleaning_stages:
            docs = scratch.table(stage(spark, docs, sf_dir), name)
        return scratch.keep(last_stage(spark, docs, sf_dir), last_name)
