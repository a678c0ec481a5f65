"""Read and publish a domain's master records and links."""

from __future__ import annotations

from collections.abc import Callable
from functools import lru_cache

from pyspark.sql import SparkSession

from onefold.execution import run_concurrently
from onefold.functions.frames import create_literal_df
from onefold.operators.migration import migrate_master
from onefold.operators.resolution import State
from onefold.sources.catalog import Catalog, read_extract
from onefold.sources.store import Change, Replace, Snapshot, TableStore
from onefold.specs import LINK_COLUMNS, LINK_SCHEMA, Domain, Source, Table

MASTER = "master"
LINKS = "links"
RETIRED_IDS = "retired_ids"
ASSIGNED_LINKS = "assigned_links"
RETIRED_SOURCES = "retired_sources"
STATE_TABLES = (MASTER, LINKS, RETIRED_IDS, ASSIGNED_LINKS, RETIRED_SOURCES)
ERASURE_LOG = "erasure_log"
UNERASED_PURGE = "settings/unerased_purge"
LEGACY_MASTER = "master_previous"

# Table name prefixes for unfinished runs, derived outputs for consumers, and cached intermediate results.
PENDING_PREFIX = "pending/"
PUBLISHED_PREFIX = "published/"
WORKING_PREFIX = "working/"

# Partition links by source, since jobs read one source at a time.
LINKS_PARTITION_COLUMNS = ("source_id",)


def metadata_table(source: Source) -> str:
    return f"metadata_{source.name}"


def counts_table_name(source: Source) -> str:
    return f"counts_{source.name}"


def retired_sources(snapshot: Snapshot) -> frozenset[int]:
    """Return the ids of the sources retired as of the snapshot."""
    rows = (
        snapshot.read(RETIRED_SOURCES).collect() if RETIRED_SOURCES in snapshot else ()
    )
    return frozenset(row.source_id for row in rows)


def read_published_state(snapshot: Snapshot, domain: Domain) -> State:
    """Read the master records and links from a snapshot."""
    optional_dfs = (
        snapshot.read(name) if name in snapshot else None
        for name in (RETIRED_IDS, ASSIGNED_LINKS)
    )
    master_df = migrate_master(snapshot.read(MASTER), domain)
    links_df = snapshot.read(LINKS).select(*LINK_COLUMNS)
    return State(master_df, links_df, *optional_dfs, retired_sources(snapshot))


def latest_state_reader(store: TableStore, domain: Domain) -> Callable[[], State]:
    """Return a function that reads the store's latest state and caches the object until the next commit."""
    read_state_at = lru_cache(maxsize=1)(
        lambda version: read_published_state(store.snapshot(version), domain)
    )
    return lambda: read_state_at(store.snapshot().number)


def load_state(spark: SparkSession, location: str | None, domain: Domain) -> State:
    """Load the initial state, or return an empty state if ``location`` is None.

    The location is either the output of an earlier job or a folder containing the plain tables
    ``master_previous`` and ``<domain>_links`` exported by another system.
    """
    if location is None:
        return State.empty(spark, domain)
    snapshot = TableStore(spark, location).snapshot()
    if snapshot.number:
        return read_published_state(snapshot, domain)
    master_df, links_df = run_concurrently(
        spark,
        lambda: Catalog(spark, location, domain.tables).table(LEGACY_MASTER),
        lambda: read_extract(
            spark, location, Table(f"{domain.name}_links", LINK_SCHEMA)
        ),
    )
    return State(migrate_master(master_df, domain), links_df)


def state_table_changes(state: State, domain: Domain) -> dict[str, Change]:
    """Return the table changes needed to publish a state."""
    spark = state.master.sparkSession
    retired_source_ids = sorted(state.retired_sources)
    return {
        MASTER: migrate_master(state.master, domain),
        LINKS: Replace(state.links.select(*LINK_COLUMNS), LINKS_PARTITION_COLUMNS),
        RETIRED_IDS: state.retired,
        ASSIGNED_LINKS: state.assigned,
        RETIRED_SOURCES: (
            create_literal_df(spark, zip(retired_source_ids), "source_id bigint")
            if retired_source_ids
            else None
        ),
    }


def publish_state(
    store: TableStore, state: State, domain: Domain, **extra_changes: Change
) -> State:
    """Commit a state together with any extra table changes, and return the state read from the new snapshot."""
    return read_published_state(
        store.commit({**state_table_changes(state, domain), **extra_changes}), domain
    )
