"""Resolution jobs outside the daily run: ad hoc runs, source onboarding, backfills and iterative resolution."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame

from onefold.functions.frames import union_all
from onefold.operators.links import create_links
from onefold.operators.resolution import Changes, DomainRun, State, resolve_sources
from onefold.operators.staging import conform_sources
from onefold.plans.publication import commit_state, sync_publication
from onefold.sources.catalog import Catalog
from onefold.sources.state import LINKS, LINKS_PARTITION_COLUMNS, retired_sources
from onefold.sources.store import Append, TableStore
from onefold.specs import RECORD_KEY, Domain

FIRST_RESOLVED = "first_resolved"


def register_links(
    catalog: Catalog, domain: Domain, links: DataFrame, store: TableStore
) -> DataFrame:
    """Publish the link registry with new records inserted and changed ones updated, as indicated by ``action``."""
    active_domain = domain.without(retired_sources(store.snapshot()))
    store.publish(
        LINKS,
        create_links(links, conform_sources(catalog, active_domain), active_domain),
        partition_by=LINKS_PARTITION_COLUMNS,
    )
    return sync_publication(store, domain, catalog).read(LINKS)


def run_resolution(
    catalog: Catalog,
    domain: Domain,
    initial_state: State,
    store: TableStore,
    changes: Changes = Changes.WATERMARK,
) -> DomainRun:
    """Register and resolve all sources and publish masters and links, leaving metadata unchanged."""
    run = resolve_sources(catalog, domain, initial_state, changes)
    return replace(run, after=commit_state(store, run.after, domain, catalog))


def onboard_source(
    catalog: Catalog,
    domain: Domain,
    source_name: str,
    initial_state: State,
    store: TableStore,
) -> DomainRun:
    """Resolve every record of one source, enabled or not, and publish. Other sources' links are unchanged.

    Run this when enabling a source: its links were kept up to date while it was disabled, so a regular
    run would not detect the changes from that period. This also reactivates a retired source.
    """
    source = replace(domain.source(source_name), enabled=True)
    initial_state = replace(
        initial_state, retired_sources=initial_state.retired_sources - {source.id}
    )
    run = resolve_sources(
        catalog,
        replace(domain.only(source_name), sources=(source,)),
        initial_state,
        Changes.ALL,
    )
    source_filter = f"source_id = {source.id}"
    links = union_all(
        [
            run.after.links.filter(source_filter),
            initial_state.links.filter(f"NOT {source_filter}"),
        ]
    )
    return replace(
        run, after=commit_state(store, replace(run.after, links=links), domain, catalog)
    )


def replay_runs(
    catalog: Catalog,
    domain: Domain,
    cutoffs: Iterable[datetime | None],
    store: TableStore,
) -> list[State]:
    """Backfill from an empty state with one run per cutoff, over the rows ingested by then (None means all rows).

    Each run is a single store commit and starts from the previous run's state. Returns the state after each run.
    """
    states = [State.empty(catalog.spark, domain)]
    for cutoff in cutoffs:
        states.append(
            run_resolution(
                replace(catalog, before=cutoff), domain, states[-1], store
            ).after
        )
    return states[1:]


def resolve_until_stable(
    catalog: Catalog, domain: Domain, state: State, store: TableStore
) -> tuple[State, DataFrame]:
    """Rerun resolution on the same input until no more links are resolved.

    A later source can create the master that an earlier source's unmatched record needs. Resolved links never
    become unresolved, so the loop terminates. Returns the final state and the newly resolved links, each with
    the run that first resolved it in ``resolved_in_run``.
    """
    catalog = catalog.pinned(domain.root_views)
    run_no, resolved_count = 0, 0
    while True:
        run_no += 1
        run = resolve_sources(catalog, domain, state)
        newly_resolved = (
            run.registered.filter("master_id IS NULL")
            .join(run.assignments, list(RECORD_KEY), "left_semi")
            .selectExpr(*RECORD_KEY, f"{run_no} AS resolved_in_run")
        )
        log_change = Append(newly_resolved) if run_no > 1 else newly_resolved
        state = commit_state(
            store, run.after, domain, catalog, **{FIRST_RESOLVED: log_change}
        )
        first_resolved = store.snapshot().read(FIRST_RESOLVED)
        previous_count = resolved_count
        resolved_count = first_resolved.count()
        if resolved_count == previous_count:
            return state, first_resolved
