"""Cache tables that depend only on input files in a store, so they are not recomputed when the state changes."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass
from hashlib import sha256

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from onefold.execution import run_concurrently
from onefold.sources.arrivals import seen_files
from onefold.sources.catalog import Catalog
from onefold.sources.state import WORKING_PREFIX
from onefold.sources.store import TableStore


@dataclass(frozen=True)
class TableDefinition:
    """A table computed from input ``views``. ``settings`` captures all other dependencies for the cache key."""

    views: tuple[str, ...]
    settings: object
    compute: Callable[[], DataFrame]


class InputFingerprints:
    """Per-view digests of the underlying files' paths, sizes and modification times."""

    def __init__(self, catalog: Catalog, views: Iterable[str]) -> None:
        self._digests = {}
        if file_backed_views := [
            view for view in dict.fromkeys(views) if catalog.paths(view) is not None
        ]:
            files_df = seen_files(
                catalog,
                file_backed_views,
                (catalog.tables, catalog.spark.conf.get("spark.sql.session.timeZone")),
            )
            checksum = F.sum(F.xxhash64(*files_df.columns).cast("decimal(20, 0)"))
            self._digests = dict(files_df.groupBy("view").agg(checksum).collect())

    def digest(self, views: Iterable[str], settings: object) -> str | None:
        """Return a combined digest of ``views`` and ``settings``, or None if any view depends on more than files."""
        view_digests = [self._digests.get(view) for view in views]
        return (
            None
            if None in view_digests
            else sha256(repr((view_digests, settings)).encode()).hexdigest()
        )


def get_or_build_tables(
    store: TableStore,
    job: str,
    fingerprints: InputFingerprints,
    definitions: Mapping[str, TableDefinition],
) -> dict[str, DataFrame]:
    """Return the table for each definition that has a digest, keyed by name, computing it only on a cache miss.

    Any other tables cached for the same ``job`` are evicted.
    """
    snapshot, prefix = store.snapshot(), f"{WORKING_PREFIX}{job}/"
    digests = {
        name: fingerprints.digest(definition.views, definition.settings)
        for name, definition in definitions.items()
    }
    cache_tables = {
        name: f"{prefix}{digest}/prepared_{name}"
        for name, digest in digests.items()
        if digest
    }
    cache_misses = {
        table: definitions[name].compute
        for name, table in cache_tables.items()
        if table not in snapshot
    }
    changes = {
        table: None
        for table in snapshot.tables
        if table.startswith(prefix) and table not in cache_tables.values()
    }
    changes |= zip(
        cache_misses, run_concurrently(store.spark, *cache_misses.values()), strict=True
    )
    snapshot = store.commit(changes) if changes else snapshot
    return {name: snapshot.read(table) for name, table in cache_tables.items()}
