"""Run entity resolution for all of a domain's sources against its master table."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace
from datetime import datetime
from enum import Enum
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from onefold.functions.frames import create_literal_df, union_all
from onefold.operators.cascade import CascadeResult, resolve_batch
from onefold.operators.joins import lookup_join, upsert_for_reuse
from onefold.operators.links import (
    mark_links_kept,
    assign_links,
    link_changes,
    apply_link_changes,
)
from onefold.operators.migration import migrate_master
from onefold.operators.numbering import greatest_id
from onefold.operators.staging import (
    changed_since,
    conform_source,
    conform_sources,
    split_unmatchable,
    select_changed,
    compute_source_watermarks,
)
from onefold.operators.stewardship import resolve_assigned_first
from onefold.sources.catalog import Catalog
from onefold.specs import LINK_SCHEMA, Domain, Source

ASSIGNMENT_SCHEMA = (
    "source_id bigint, uid string, master_id bigint, last_modified_ts timestamp_ntz"
)


class Changes(Enum):
    """Change detection strategy for rematching resolved links. Unresolved links are always rematched.

    ``WATERMARK`` selects links newer than every master their source links to. Another source can advance
    the watermark past a change, causing it to be skipped. ``LINKS`` selects links whose timestamp advanced in
    this run; it misses changes made while a source was disabled. ``ALL`` selects every link.
    """

    WATERMARK = "watermark"
    LINKS = "links"
    ALL = "all"


@dataclass(frozen=True)
class State:
    """A domain's master table and link registry.

    Attributes:
        retired: The ``id`` of each purged or merged master, with its ``survivor_id`` if it has one.
            These ids are never reused for another entity.
        assigned: ``source_id``, ``uid`` and ``master_id`` of the links manually assigned by data stewards.
            Match rules never reassign them.
        retired_sources: The ids of retired sources, which are excluded from all future runs.
    """

    master: DataFrame
    links: DataFrame
    retired: DataFrame | None = None
    assigned: DataFrame | None = None
    retired_sources: frozenset[int] = frozenset()

    @classmethod
    def empty(cls, spark: SparkSession, domain: Domain) -> State:
        empty_master = migrate_master(
            create_literal_df(spark, [], domain.master_schema), domain
        )
        return cls(empty_master, create_literal_df(spark, [], LINK_SCHEMA))

    def retiring(self, retired_ids: DataFrame) -> State:
        return replace(
            self,
            retired=(
                retired_ids
                if self.retired is None
                else self.retired.unionByName(retired_ids)
            ),
        )

    def links_with_masters(self) -> DataFrame:
        """Left join links to their masters, renaming the timestamps to ``link_ts`` and ``master_ts``."""
        links = self.links.withColumnsRenamed(
            {"id": "link_id", "last_modified_ts": "link_ts"}
        )
        master = self.master.withColumnsRenamed(
            {"id": "master_id", "last_modified_ts": "master_ts"}
        )
        return lookup_join(
            links.drop("last_modified_by"), master, ["master_id"], "left"
        )


@dataclass(frozen=True)
class SourceRun:
    """The result of resolving one source. ``staged`` includes records later rejected as unmatchable."""

    source: Source
    watermark: datetime | None
    staged: DataFrame
    resolution: CascadeResult

    @property
    def assignments(self) -> DataFrame:
        return self.resolution.assignments.selectExpr(
            f"{self.source.id}L AS source_id", "*"
        )


@dataclass(frozen=True)
class DomainRun:
    """The result of a resolution run, including the data needed to audit it.

    Attributes:
        records: The records of all sources.
        changed_links: The links that were inserted or whose timestamp advanced before matching.
        assignments: The links that were matched, with their masters.
    """

    before: State
    after: State
    records: DataFrame
    changed_links: DataFrame
    assignments: DataFrame
    sources: tuple[SourceRun, ...]

    @property
    def registered(self) -> DataFrame:
        """All links before matching, each with its ``action``."""
        return apply_link_changes(self.before.links, self.changed_links)


def resolve_source(
    catalog: Catalog,
    domain: Domain,
    source: Source,
    state: State,
    changed_links: DataFrame,
    changes: Changes = Changes.WATERMARK,
    resolve: Callable[..., CascadeResult] = resolve_batch,
    records: DataFrame | None = None,
) -> SourceRun:
    """Stage and resolve one source's new and changed records.

    ``state.links`` holds the stored links, and ``changed_links`` comes from :func:`link_changes`. A union is enough
    to combine them: a change never modifies a link's master, and a link eligible for matching stays eligible when
    its timestamp advances.
    """
    links = (
        mark_links_kept(state.links)
        .unionByName(changed_links)
        .filter(f"source_id = {source.id}")
    )
    watermark = None
    if changes is Changes.WATERMARK:
        watermark = compute_source_watermarks(
            state.master, state.links, [source]
        ).first()["watermark"]
        is_changed = changed_since(watermark)
    else:
        is_changed = F.expr(
            "action = 'advanced'" if changes is Changes.LINKS else "true"
        )

    records = (
        conform_source(catalog.root(source), source, domain)
        if records is None
        else records
    )
    staged_df = select_changed(
        records.filter(f"source_id = {source.id}"), links, is_changed
    )
    matchable_df, _ = split_unmatchable(staged_df, source)
    if state.assigned is not None:
        resolve = partial(
            resolve_assigned_first,
            state.assigned.filter(f"source_id = {source.id}"),
            resolve,
        )
    resolution = resolve(
        matchable_df,
        state.master,
        domain,
        f"match:{source.name}",
        one_record_per_uid=catalog.has_one_row_per_uid(source),
        reserved_ids=0 if state.retired is None else greatest_id(state.retired),
    )
    return SourceRun(source, watermark, staged_df, resolution)


def resolve_sources(
    catalog: Catalog,
    domain: Domain,
    initial_state: State,
    changes: Changes = Changes.WATERMARK,
    resolve: Callable[..., CascadeResult] = resolve_batch,
    register_links: Callable[[DataFrame, DataFrame, Domain], DataFrame] = link_changes,
    records: DataFrame | None = None,
) -> DomainRun:
    """Register the records of all sources, then resolve the enabled sources in priority order.

    Each source is resolved against the master table produced by the previous one. Sources never read each other's
    links, so the registry is updated once, at the end. Until then, only changed links and masters are materialized.
    If ``records`` is given, it must include every record for each uid it contains; other uids are left unchanged.
    """
    domain = domain.without(initial_state.retired_sources)
    catalog = catalog.pinned(domain.root_views)
    records = conform_sources(catalog, domain) if records is None else records
    changed_links = register_links(initial_state.links, records, domain)

    state = initial_state
    runs: list[SourceRun] = []
    for source in domain.enabled_sources:
        if runs:
            state = replace(
                state,
                master=upsert_for_reuse(
                    state.master, runs[-1].resolution.changed_masters, "id"
                ),
            )
        runs.append(
            resolve_source(
                catalog, domain, source, state, changed_links, changes, resolve, records
            )
        )

    empty_assignments = create_literal_df(catalog.spark, [], ASSIGNMENT_SCHEMA)
    assignments = union_all([empty_assignments, *(run.assignments for run in runs)])
    links = assign_links(
        apply_link_changes(initial_state.links, changed_links), assignments, domain
    )
    final_state = replace(
        initial_state,
        master=runs[-1].resolution.master if runs else initial_state.master,
        links=links,
    )
    return DomainRun(
        initial_state, final_state, records, changed_links, assignments, tuple(runs)
    )
