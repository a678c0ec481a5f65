"""Streaming jobs that transform or count rows without modifying masters or links."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from onefold.operators.masking import MaskPolicy, Reader, masked_view
from onefold.operators.matching import first_match
from onefold.operators.staging import map_source
from onefold.reports.extracts import extract_health
from onefold.sources.catalog import filter_to_source
from onefold.sources.store import Upsert
from onefold.specs import Domain, Source, Table
from onefold.streaming.deliveries import StreamJob

MASKED_FEED = "masked_feed"
LIKELY_MASTERS = "likely_masters"
EXTRACT_HEALTH = "extract_health"


def stream_masked_feed(
    job: StreamJob,
    table: Table,
    tags: Mapping[str, str],
    reader: Reader = Reader(),
    policy: MaskPolicy = MaskPolicy(),
) -> StreamingQuery:
    """Append every incoming row to the folder ``masked_feed``, with the same masking as a batch read."""
    return job.append_to_folder(
        MASKED_FEED, masked_view(job.read(table), tags, reader=reader, policy=policy)
    )


def stream_master_lookup(
    job: StreamJob, table: Table, source: Source, domain: Domain, master: DataFrame
) -> StreamingQuery:
    """Map every incoming row, add ``key_no`` and ``master_id``, and append it to the folder ``likely_masters``.

    Matches are provisional, for immediate use: rows are matched independently, and nothing is linked or updated.
    """
    records = map_source(
        filter_to_source(job.read(table), source), source, domain
    ).drop("admitted")
    return job.append_to_folder(
        LIKELY_MASTERS, first_match(records, master, domain.rules)
    )


def stream_extract_monitor(
    job: StreamJob, table: Table, late_after_hours: int = 48
) -> StreamingQuery:
    """Maintain the table ``extract_health``. Its state is one row per extract date, so it needs no watermark."""
    return job.commit_batches(
        EXTRACT_HEALTH,
        extract_health(job.read(table), late_after_hours),
        lambda batch_df, _: {EXTRACT_HEALTH: Upsert(batch_df, ("extract_date",))},
    )
