"""Match-key cardinality estimates, for sizing a load or profiling a source before matching it.

Each source and key is summarized in a fixed-size theta sketch. Sketches support union and intersection,
so a new source can be compared with the others using only their stored sketches.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from onefold.functions.frames import create_literal_df, union_all
from onefold.functions.keys import explode_keys
from onefold.specs import Domain

# A sketch with 2^14 entries takes 128 KB. Counts are exact up to that many distinct values, and have a
# standard error of 0.8% above it.
SKETCH_LG_NOM_ENTRIES = 14
ALL_SOURCES = 0


def key_sketches(records: DataFrame, domain: Domain) -> DataFrame:
    """Compute the exact ``complete_records`` count and a ``sketch`` of key values per source and ``key_no``."""
    key_hashes = explode_keys(records, domain.rules, "source_id").withColumn(
        "key", F.xxhash64("key")
    )
    source_keys = product(
        (source.id for source in domain.sources), range(1, len(domain.rules) + 1)
    )
    return (
        union_all(
            [
                key_hashes,
                create_literal_df(
                    records.sparkSession, source_keys, "source_id bigint, key_no int"
                ),
            ]
        )
        .groupBy("source_id", "key_no")
        .agg(
            F.count("key").alias("complete_records"),
            F.theta_sketch_agg("key", SKETCH_LG_NOM_ENTRIES).alias("sketch"),
        )
    )


def estimate_key_counts(sketches: DataFrame) -> DataFrame:
    """Return the ``distinct_estimate`` per source and key. Source 0 holds the estimate across all sources."""
    return (
        sketches.withColumn(
            "source_id", F.explode(F.array("source_id", F.lit(ALL_SOURCES)))
        )
        .groupBy("source_id", "key_no")
        .agg(
            F.sum("complete_records").alias("complete_records"),
            F.theta_sketch_estimate(
                F.theta_union_agg("sketch", SKETCH_LG_NOM_ENTRIES)
            ).alias("distinct_estimate"),
        )
    )


def estimate_overlap(sketches: DataFrame) -> DataFrame:
    """Estimate the union and intersection cardinality for each key and pair of sources."""
    left_df = sketches.selectExpr("source_id AS source_a", "key_no", "sketch AS a")
    right_df = sketches.selectExpr("source_id AS source_b", "key_no", "sketch AS b")
    union_estimate = F.theta_sketch_estimate(
        F.theta_union("a", "b", SKETCH_LG_NOM_ENTRIES)
    )
    intersection_estimate = F.theta_sketch_estimate(F.theta_intersection("a", "b"))
    return (
        left_df.join(right_df, "key_no")
        .filter("source_a < source_b")
        .select(
            "source_a",
            "source_b",
            "key_no",
            union_estimate.alias("union_estimate"),
            F.least(intersection_estimate, union_estimate).alias("shared_estimate"),
        )
    )
