"""Queries that run each operator on the full tables in a directory and return a compact per-row summary."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from onefold.execution import make_temp_path
from onefold.llm import decontamination, licenses, packing, pii, quality, sharding
from onefold.llm.additive_model import AdditiveModel
from onefold.llm.embedding_dedup import group_similar_embeddings
from onefold.llm.filter_audit import audit_filters, flag_duplicates, text_statistics
from onefold.llm.identifiers import IDENTIFIER_DETECTORS
from onefold.llm.jaccard import group_near_duplicates
from onefold.llm.scratch import ScratchSpace
from onefold.llm.substring_dedup import remove_repeated_passages
from onefold.llm.tasks import text_bytes
from onefold.llm.token_counts import count_tokens
from onefold.llm.token_files import read_token_files, write_token_files
from onefold.operators.joins import lookup_join

MAX_TOKENS = 512
SEQUENCE_LENGTH = 1024
NUM_SHARDS = 16
BASE_PHRASES = ("mit license", "apache license", "general public license")
END_OF_DOCUMENT = 1

# Rejection predicates: too short, repetitive, too many capital letters, contains markup, or an exact duplicate.
FILTERS = {
    "A": "n_words < 200",
    "B": "100 * n_distinct < 50 * n_words",
    "C": "100 * n_capitals > 3 * n_chars",
    "D": "has_markup",
    "E": "is_copy",
}


def read_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the bytes and tokens in each document, and flag documents with more than 512 tokens."""
    counts = count_tokens(read_table(spark, sf_dir, "documents"))
    return counts.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (F.col("n_tokens") > MAX_TOKENS).alias("over_limit"),
    )


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack documents into 1024-token sequences and return each chunk's position and token id checksum."""
    chunks = packing.pack_documents(
        read_table(spark, sf_dir, "documents"), SEQUENCE_LENGTH
    )
    checksum = F.crc32("token_ids").alias("ids_crc32")
    return chunks.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def balanced_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign documents to 16 byte-balanced shards and return each document's shard, slot and text checksum."""
    return sharding.assign_shards(
        read_table(spark, sf_dir, "documents").select("doc_id", "text"), NUM_SHARDS
    ).select(
        "doc_id",
        "size",
        F.crc32(text_bytes()).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def is_held_out() -> Column:
    """Return a predicate for the holdout set, the third of the documents excluded from training."""
    return (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)


def train_quality_model(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> AdditiveModel:
    """Train the quality classifier on the labels in ``sf_dir``, excluding the holdout set."""
    return quality.fit_quality_model(
        docs, read_table(spark, sf_dir, "labels").filter(~is_held_out())
    )


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's quality score, predicted label and holdout flag."""
    docs = read_table(spark, sf_dir, "documents")
    return quality.score_quality(docs, train_quality_model(spark, docs, sf_dir)).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= quality.THRESHOLD).cast("int").alias("predicted"),
    )


def similar_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Link same-label vectors with cosine similarity >= 0.93 and return each vector's link count and component."""
    grouped = group_similar_embeddings(read_table(spark, sf_dir, "embeddings"))
    return grouped.select("vec_id", "n_links", "component_id", "kept")


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each document's bytes covered by previously seen 100-byte substrings, and hash the remaining bytes."""
    return remove_repeated_passages(
        read_table(spark, sf_dir, "documents").select("doc_id", "text")
    ).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept_bytes")).alias("n_removed"),
        F.size("removed_spans").cast("bigint").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def benchmark_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure each document's overlap with the benchmark, and hash the ids of the matched items."""
    docs = read_table(spark, sf_dir, "documents")
    benchmark = read_table(spark, sf_dir, "benchmark")
    return decontamination.find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return counts and a hash of each document's direct identifier spans, along with all redacted spans."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    kinds = [detector.kind for detector in IDENTIFIER_DETECTORS]
    return pii.sanitize(
        read_table(spark, sf_dir, "documents").select("doc_id", "text")
    ).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in kinds
        ),
        F.sha2(format_spans(filter_spans(*kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def license_notices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize each document's licenses: exact base phrase matches, all labels, and the highest similarity."""

    def format_labels(notices: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(notices["label"])), ",")

    base_matches = F.filter(
        "notices",
        lambda notice: (notice["edits"] == 0) & notice["phrase"].isin(*BASE_PHRASES),
    )
    return licenses.scan_licenses(read_table(spark, sf_dir, "documents")).select(
        "doc_id",
        "n_words",
        F.size(base_matches).cast("bigint").alias("n_base"),
        F.array_min(base_matches["word"]).alias("first_word"),
        F.array_max(base_matches["word"]).alias("last_word"),
        format_labels(base_matches).alias("base_labels"),
        format_labels(F.col("notices")).alias("labels"),
        F.coalesce(F.array_max("notices.similarity"), F.lit(0.0)).alias("score"),
    )


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's distinct five-word shingle count and its component at a Jaccard threshold of 0.8."""
    grouped = group_near_duplicates(
        read_table(spark, sf_dir, "documents").select("doc_id", "text")
    )
    return grouped.select("doc_id", "n_shingles", "component_id")


def token_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all token ids to binary files, then read back each document's stream offset, length and checksum."""
    path = make_temp_path(spark, "tokens")
    write_token_files(
        read_table(spark, sf_dir, "documents"), path, end_id=END_OF_DOCUMENT
    )
    checksum = F.crc32("token_ids").alias("ids_crc32")
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", checksum)


def filter_interactions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the total, good and toxic documents that five filters remove per language, in all 120 filter orders."""
    statistics = ScratchSpace(spark).keep(
        text_statistics(read_table(spark, sf_dir, "documents"), "lang"), "statistics"
    )
    label_aggs = (F.expr("max(quality = 1) AS good"), F.expr("max(toxic = 1) AS toxic"))
    labels = read_table(spark, sf_dir, "labels").groupBy("doc_id").agg(*label_aggs)
    return audit_filters(
        lookup_join(flag_duplicates(statistics), labels, ["doc_id"], "left"),
        {name: F.expr(predicate) for name, predicate in FILTERS.items()},
        part=F.col("lang"),
        watched={"good": F.col("good"), "toxic": F.col("toxic")},
    )
