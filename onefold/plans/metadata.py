"""Standalone jobs for refreshing or checking metadata between daily runs."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import DataFrame

from onefold.operators.metadata import (
    apply_metadata,
    compute_edge_counts,
    compute_metadata_for_sources,
    union_metadata,
)
from onefold.operators.resolution import State
from onefold.plans.publication import sync_publication
from onefold.sources.catalog import Catalog
from onefold.sources.state import MASTER, counts_table_name, metadata_table
from onefold.sources.store import TableStore
from onefold.specs import Domain


def write_source_metadata(
    catalog: Catalog,
    domain: Domain,
    state: State,
    store: TableStore,
    source_names: Iterable[str] = (),
) -> list[DataFrame]:
    """Overwrite the per-record metadata tables of the given sources (default: all sources with calculations)."""
    sources = [domain.source(name) for name in source_names] or domain.metadata_sources
    tables = dict(
        zip(
            map(metadata_table, sources),
            compute_metadata_for_sources(catalog, sources, state),
            strict=True,
        )
    )
    store.commit(tables)
    snapshot = sync_publication(store, domain, catalog)
    return [snapshot.read(name) for name in tables]


def write_edge_counts(
    catalog: Catalog, domain: Domain, state: State, store: TableStore, source_name: str
) -> DataFrame:
    """Overwrite a source's table of joined row counts per record and edge."""
    source = domain.source(source_name)
    return store.publish(
        counts_table_name(source), compute_edge_counts(catalog, source, state)
    )


def refresh_metadata(
    catalog: Catalog, domain: Domain, state: State, store: TableStore
) -> DataFrame:
    """Rebuild every source's metadata table and register the roll-ups as the temp view ``<domain>_metadata``."""
    view = f"{domain.name}_metadata"
    union_metadata(
        write_source_metadata(catalog, domain, state, store), domain
    ).createOrReplaceTempView(view)
    return catalog.spark.table(view)


def write_back_metadata(
    metadata: DataFrame,
    domain: Domain,
    state: State,
    store: TableStore,
    run_time: datetime | None = None,
) -> DataFrame:
    """Publish the master table with per-master ``metadata`` applied."""
    store.commit({MASTER: apply_metadata(state.master, metadata, domain, run_time)})
    return sync_publication(store, domain).read(MASTER)
