"""Conform source rows to the domain schema and stage the records that need matching."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from onefold.functions.frames import create_literal_df, union_all
from onefold.operators.joins import build_key_set, lookup_join
from onefold.sources.catalog import Catalog
from onefold.specs import RECORD_KEY, Domain, Source

# Default watermark for a source that has no masters yet.
NO_WATERMARK = datetime(1900, 1, 1)


def uid_column(source: Source) -> Column:
    """Return the root row's uid cast to string. Uids are compared exactly, so ``007`` does not match ``7``."""
    return F.expr(source.uid).cast("string")


def map_source(root_df: DataFrame, source: Source, domain: Domain) -> DataFrame:
    """Map every root row to the domain schema.

    The output contains ``source_id``, ``uid``, ``last_modified_ts``, the attributes, and ``admitted``, which
    indicates whether the row may create a new link. No cleansing is applied beyond the configured mapping.
    """
    column_specs = [
        ("source_id", str(source.id), "bigint"),
        ("uid", source.uid, "string"),
        ("last_modified_ts", source.modified, "timestamp_ntz"),
        *(
            (a.name, source.mapping.get(a.name, "NULL"), a.data_type)
            for a in domain.attributes
        ),
    ]
    column_names = [name for name, _, _ in column_specs]
    mapped_df = root_df.selectExpr(
        *(sql for _, sql, _ in column_specs), source.admits or "true"
    )
    return mapped_df.toDF(*column_names, "admitted").selectExpr(
        *(
            f"cast({name} AS {data_type}) AS {name}"
            for name, _, data_type in column_specs
        ),
        "admitted IS TRUE AS admitted",
    )


def conform_source(root_df: DataFrame, source: Source, domain: Domain) -> DataFrame:
    """Return a source's *records*: its mapped rows with a non-null uid. Duplicates are preserved."""
    return map_source(root_df, source, domain).filter("uid IS NOT NULL")


def conform_sources(catalog: Catalog, domain: Domain) -> DataFrame:
    """Union the records of all of a domain's sources, including disabled sources."""
    catalog.open(domain.root_views)
    return union_all(
        conform_source(catalog.root(source), source, domain)
        for source in domain.sources
    )


def compute_source_watermarks(
    master: DataFrame, links: DataFrame, sources: Iterable[Source]
) -> DataFrame:
    """Compute each source's number of linked masters (``master_count``) and their latest timestamp (``watermark``).

    Master timestamps are used regardless of which source wrote them.
    """
    source_ids = [source.id for source in sources]
    linked_masters = (
        links.filter(F.col("source_id").isin(source_ids))
        .filter("uid IS NOT NULL")
        .selectExpr("source_id", "master_id AS id")
        .distinct()
        .join(master.select("id", "last_modified_ts"), "id")
    )
    source_ids_df = create_literal_df(
        master.sparkSession, zip(source_ids), "source_id bigint"
    )
    return (
        union_all([linked_masters, source_ids_df])
        .groupBy("source_id")
        .agg(
            F.expr(
                f"coalesce(max(last_modified_ts), TIMESTAMP_NTZ '{NO_WATERMARK}') AS watermark"
            ),
            F.expr("count(id) AS master_count"),
        )
    )


def find_watermark_links(
    master: DataFrame, links: DataFrame, sources: Iterable[Source]
) -> DataFrame:
    """Return the ``watermark`` per ``source_id`` and the ``link_id`` of a link to the master that sets it.

    Sources with no link to a timestamped master are omitted. Master timestamps never decrease, so while that
    link remains in place, only changed masters can advance the watermark.
    """
    source_links = links.filter(
        F.col("source_id").isin([source.id for source in sources])
    ).filter("uid IS NOT NULL")
    timestamps = master.filter("last_modified_ts IS NOT NULL").selectExpr(
        "id AS master_id", "last_modified_ts AS watermark"
    )
    joined_df = lookup_join(
        source_links.selectExpr("source_id", "master_id", "id AS link_id"),
        timestamps,
        ["master_id"],
    )
    latest_df = joined_df.groupBy("source_id").agg(
        F.expr("max(struct(watermark, master_id, link_id)) AS holder")
    )
    return latest_df.select("source_id", "holder.watermark", "holder.link_id")


def changed_since(watermark: datetime) -> Column:
    """Return a predicate for links whose record was modified strictly after the watermark."""
    return F.expr(f"last_modified_ts > TIMESTAMP_NTZ '{watermark.isoformat()}'")


def select_changed(
    records: DataFrame, links: DataFrame, is_changed: Column
) -> DataFrame:
    """Select the records whose link is unresolved or satisfies ``is_changed``, and add their ``link_id``.

    The filter applies to links, so either all of a uid's records are staged or none are. Duplicate links count once.
    When few links qualify, the records are scanned without a shuffle.
    """
    pending_links = links.filter(F.isnull("master_id") | is_changed).selectExpr(
        *RECORD_KEY, "id AS link_id"
    )
    return lookup_join(records, build_key_set(pending_links), RECORD_KEY)


def is_unmatchable(source: Source) -> Column:
    """Return a predicate for records that meet the source's unmatchable condition, treating null as false."""
    return F.coalesce(F.expr(source.unmatchable or "false"), F.lit(False))


def split_unmatchable(
    staged_df: DataFrame, source: Source
) -> tuple[DataFrame, DataFrame]:
    """Split staged records into matchable and rejected DataFrames."""
    is_rejected = is_unmatchable(source)
    return staged_df.filter(~is_rejected), staged_df.filter(is_rejected)
