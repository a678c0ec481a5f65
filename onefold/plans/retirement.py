"""Job that retires a source system from a domain."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from onefold.execution import materialize, materialize_all
from onefold.operators.joins import lookup_join, semi_join_keys, update_from
from onefold.operators.links import count_links_per_master
from onefold.operators.metadata import (
    apply_metadata,
    combine_metadata,
    leading_metadata,
    source_metadata,
    compute_metadata_for_sources,
)
from onefold.operators.migration import migrate_master
from onefold.operators.resolution import State
from onefold.operators.retirement import compute_retirement_outcomes
from onefold.operators.staging import conform_sources
from onefold.plans.publication import commit_state
from onefold.plans.upkeep import without_traces
from onefold.sources.catalog import Catalog
from onefold.sources.state import metadata_table
from onefold.sources.store import TableStore
from onefold.specs import RECORD_KEY, ConfigError, Domain

LEGAL_HOLD = "legal_hold"


def retire_source(
    catalog: Catalog,
    domain: Domain,
    source_name: str,
    state: State,
    store: TableStore,
    *,
    combine_sources: bool = False,
) -> DataFrame:
    """Remove a source's links and rebuild the affected masters from the remaining sources.

    Returns every ``master_id`` with its ``links_removed``, its ``links_left`` and the first ``action`` that applies:

    * ``kept``: the source has no link to the master.
    * ``held``: the master is under a stored or calculated legal hold and keeps all its values and links.
    * ``deleted``: no other source has a linked record. All the master's links are removed and its id is never reused.
    * ``rebuilt``: the master keeps its id; its attributes and metadata are recomputed from its remaining records only.

    The source's unresolved links are also removed. The state marks the source as retired, so later runs and streams
    neither register nor read it. The job is idempotent, except that a rerun processes masters whose hold was lifted.
    If the masters have a ``legal_hold`` column, the domain must calculate it, or source-only holds would be lost.
    """
    if LEGAL_HOLD in state.master.columns and LEGAL_HOLD not in domain.rollups:
        raise ConfigError(
            f"domain {domain.name} must calculate {LEGAL_HOLD} before a source can be retired"
        )
    source = domain.source(source_name)
    active_domain = domain.without(state.retired_sources - {source.id})
    remaining_domain = active_domain.without({source.id})
    catalog = catalog.pinned(active_domain.root_views)
    is_source_link = F.col("source_id") == source.id

    affected_masters = materialize(
        semi_join_keys(
            state.master,
            state.links.filter(is_source_link).selectExpr("master_id AS id"),
        )
    )
    affected_links = lookup_join(
        state.links,
        affected_masters.selectExpr("id AS master_id"),
        ["master_id"],
        "left_semi",
    )
    affected_state = State(affected_masters, materialize(affected_links))
    legal_hold_ids = _find_legal_hold_masters(catalog, active_domain, affected_state)
    outcomes = materialize(
        compute_retirement_outcomes(
            source,
            affected_state.links,
            conform_sources(catalog, remaining_domain),
            legal_hold_ids,
            domain,
        )
    )
    deleted_ids = outcomes.filter("action = 'deleted'").selectExpr("master_id AS id")

    link_actions = lookup_join(
        state.links, outcomes.select("master_id", "action"), ["master_id"], "left"
    )
    should_remove = F.col("action").eqNullSafe("deleted") | is_source_link & ~F.col(
        "action"
    ).eqNullSafe("held")
    link_actions = materialize(link_actions.withColumn("_goes", should_remove))
    removed_keys = link_actions.filter("_goes").select(*RECORD_KEY)
    new_state = replace(
        state.retiring(
            deleted_ids.withColumn("survivor_id", F.lit(None).cast("bigint"))
        ),
        master=state.master.join(deleted_ids, "id", "left_anti"),
        links=link_actions.filter("NOT _goes").select(*state.links.columns),
        assigned=state.assigned
        and state.assigned.join(removed_keys, list(RECORD_KEY), "left_anti"),
        retired_sources=state.retired_sources | {source.id},
    )

    metadata = materialize_all(
        *compute_metadata_for_sources(
            catalog, remaining_domain.metadata_sources, new_state
        )
    )
    rebuilt = outcomes.filter("action = 'rebuilt'").selectExpr(
        "master_id AS id", *domain.record_values
    )
    rebuilt = migrate_master(
        rebuilt.withColumn("last_modified_by", F.lit(f"retire:{source.name}")), domain
    )
    if metadata:
        merge_metadata = combine_metadata if combine_sources else leading_metadata
        rebuilt = apply_metadata(
            rebuilt, merge_metadata(metadata, remaining_domain), remaining_domain
        )
    rebuilt = rebuilt.select(
        "id", *domain.record_values, *domain.rollups, "last_modified_by"
    )

    tables = without_traces(store.snapshot(), domain, deleted_ids, removed_keys)
    tables |= dict(
        zip(
            map(metadata_table, remaining_domain.metadata_sources),
            metadata,
            strict=True,
        )
    )
    commit_state(
        store,
        replace(new_state, master=update_from(new_state.master, rebuilt, ["id"])),
        domain,
        catalog,
        **tables,
    )

    all_masters = state.master.selectExpr("id AS master_id").join(
        count_links_per_master(state.links), "master_id", "left"
    )
    return all_masters.join(outcomes, "master_id", "left").selectExpr(
        "master_id",
        "coalesce(action, 'kept') AS action",
        "coalesce(links_removed, 0) AS links_removed",
        "coalesce(links_left, link_count, 0) AS links_left",
    )


def _find_legal_hold_masters(
    catalog: Catalog, domain: Domain, state: State
) -> DataFrame:
    masters = state.master.withColumnRenamed("id", "master_id")
    if LEGAL_HOLD not in state.master.columns:
        return masters.select("master_id").limit(0)
    legal_hold_ids = masters.filter(LEGAL_HOLD).select("master_id")
    for source in (
        source for source in domain.sources if LEGAL_HOLD in source.calculations
    ):
        metadata = source_metadata(
            catalog, source, state, {LEGAL_HOLD: source.calculations[LEGAL_HOLD]}
        )
        legal_hold_ids = legal_hold_ids.union(
            metadata.filter(LEGAL_HOLD).select("master_id")
        )
    return legal_hold_ids
