"""Per-record metadata and counts, updated incrementally from another job's link and master change feeds."""

from __future__ import annotations

from collections.abc import Mapping
from functools import cached_property, partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from onefold.execution import run_concurrently, materialize, materialize_all
from onefold.functions.analysis import ExpressionUsage
from onefold.functions.frames import quoted, union_all
from onefold.operators.changes import metadata_of, compute_table_diff
from onefold.operators.joins import can_broadcast, semi_join_keys
from onefold.operators.metadata import (
    RECORD_GRAIN,
    build_edge_count_exprs,
    build_entity_spine,
    linked_metadata,
    narrowed,
    reads_only_source,
    record_metadata,
    source_metadata,
    analyze_usages,
)
from onefold.operators.picking import KeyFilter
from onefold.operators.resolution import State
from onefold.sources.catalog import Catalog, view_name
from onefold.sources.config import load_domain
from onefold.sources.prepared import (
    InputFingerprints,
    TableDefinition,
    get_or_build_tables,
)
from onefold.sources.state import LINKS, MASTER, counts_table_name, metadata_table
from onefold.sources.store import Change, Snapshot
from onefold.sources.widths import widen_domain_if_needed
from onefold.specs import LINK_SCHEMA, RECORD_KEY, Domain, Source, Table
from onefold.streaming.deliveries import StreamJob
from onefold.streaming.feeds import absorb

VERSION_COLUMN = "version"


def stream_linked_metadata(
    job: StreamJob,
    domain_id: Domain | str | int,
    inputs: str | None,
    config: str | None = None,
) -> StreamingQuery:
    """Update ``metadata_<source>`` and ``counts_<source>`` for every configured source as the state changes.

    Sources, edges and calculations come from the configuration tables in ``config``, by default in ``inputs``. The
    source tables are static. Rows arrive in the folders ``links`` and ``master``, in any order, each with the
    bigint ``version`` of the run that wrote it. The highest version of a link or master is used, so a stale or
    duplicate delivery has no effect.

    A link is included only while its master exists. Each delivery is one commit, and recomputes only the uids whose
    link or master changed. A table is fully written only on the initial load, or when one of its uids loses its master.

    If a source's calculations do not depend on links, masters or the current time, its views are joined only once, on
    first start. The per-uid results are cached in the output until its input files or configuration change.

    Unless a calculation reads other master columns, master files only need to contain ``id`` and ``version``.
    """
    domain = load_domain(Catalog(job.spark, inputs), domain_id, config=config)
    domain = widen_domain_if_needed(Catalog(job.spark, inputs, domain.tables), domain)
    catalog = Catalog(job.spark, inputs, domain.tables)
    links = _change_feed_table(LINKS, LINK_SCHEMA, RECORD_KEY)
    master = _change_feed_table(MASTER, domain.master_schema, ("id",))
    updaters = [
        _SourceMetadataUpdater(catalog, domain, source)
        for source in domain.sources
        if source.calculations or source.joins
    ]
    definitions = {
        updater.name: updater.recipe for updater in updaters if updater.recipe
    }
    fingerprints = InputFingerprints(
        catalog,
        (view for definition in definitions.values() for view in definition.views),
    )
    precomputed = get_or_build_tables(
        job.store, "linked_metadata", fingerprints, definitions
    )

    def process_delivery(
        delivery: Mapping[str, DataFrame], snapshot: Snapshot
    ) -> Mapping[str, Change]:
        feeds = absorb(delivery, snapshot, [links, master])
        state = State(feeds.views[view_name(master)], feeds.views[view_name(links)])
        affected_links = [feeds.arrived.get(view_name(links), state.links.limit(0))]
        if view_name(master) in feeds.arrived:
            affected_links.append(
                semi_join_keys(
                    state.links,
                    feeds.arrived[view_name(master)].selectExpr("id AS master_id"),
                )
            )
        changes = dict(feeds.changes)
        tasks = (
            partial(
                u.changes,
                snapshot,
                state,
                union_all(affected_links),
                precomputed.get(u.name),
            )
            for u in updaters
        )
        for source_changes in run_concurrently(job.spark, *tasks):
            changes |= source_changes
        return changes

    required_master = (
        master
        if any(u.reads_master for u in updaters)
        else _change_feed_table(MASTER, "id bigint", master.key)
    )
    return job.commit_deliveries(
        f"{domain.name}_linked_metadata",
        [links, master],
        process_delivery,
        required=[links, required_master],
    )


def _change_feed_table(name: str, schema: str, key: tuple[str, ...]) -> Table:
    return Table(
        name,
        f"{schema}, {VERSION_COLUMN} bigint",
        key,
        arrival=VERSION_COLUMN,
        tiebreak=("last_modified_ts",),
    )


class _SourceMetadataUpdater:
    """Maintains one source's metadata and counts tables, both computed from a single join of its views."""

    def __init__(self, catalog: Catalog, domain: Domain, source: Source) -> None:
        self.name = source.name
        self._inputs = catalog
        self._domain = domain
        self._source = source
        self._counts = build_edge_count_exprs(source)
        self._fields = {**source.calculations, **self._counts}
        fields_by_table = {
            metadata_table(source): source.calculations,
            counts_table_name(source): self._counts,
        }
        self._columns = {
            name: [*RECORD_GRAIN, *fields]
            for name, fields in fields_by_table.items()
            if fields
        }

    def changes(
        self,
        snapshot: Snapshot,
        state: State,
        affected_links: DataFrame,
        precomputed_df: DataFrame | None,
    ) -> dict[str, Change]:
        """Return the changes that sync the tables with ``state``, rebuilding them if missing or their columns differ.

        ``precomputed_df`` is the cached per-uid table defined by :attr:`recipe`, if there is one.
        """
        if any(
            name not in snapshot or snapshot.read(name).columns != columns
            for name, columns in self._columns.items()
        ):
            return self._tables(materialize(self._all_rows(state, precomputed_df)))

        uids = KeyFilter(
            affected_links.filter(f"source_id = {self._source.id}")
            .select("uid")
            .dropna()
        )
        if not uids:
            return {}
        metadata_df = materialize(self._rows_of(uids, state, precomputed_df))
        return {
            name: compute_table_diff(snapshot.read(name), new_df, uids).change
            for name, new_df in self._tables(metadata_df).items()
        }

    @property
    def recipe(self) -> TableDefinition | None:
        """The definition of the precomputed per-uid table, or None if the fields depend on more than the source."""
        if not all(reads_only_source(self._source, usage) for usage in self._usages):
            return None
        compute = partial(record_metadata, self._inputs, self._source, self._fields)
        return TableDefinition(
            tuple(self._source.views.values()), self._source, compute
        )

    @property
    def reads_master(self) -> bool:
        """Whether any calculation reads a master column other than ``id``."""
        return any(
            alias == "pm" and name != "id"
            for usage in self._usages
            for alias, name in usage.columns
        )

    @cached_property
    def _usages(self) -> list[ExpressionUsage]:
        inputs, source = self._inputs, self._source
        spine = build_entity_spine(
            State.empty(inputs.spark, self._domain), inputs.root(source), source
        )
        return list(analyze_usages(spine, inputs, source, self._fields).values())

    @cached_property
    def _catalog(self) -> Catalog:
        """A catalog of the source's current extract rows, pruned to the required columns and materialized once."""
        pruned = narrowed(self._inputs, self._source, self._usages)
        extracts = sorted(
            {view for view in self._source.views.values() if pruned.describe(view).key}
        )
        return pruned.with_views(
            dict(
                zip(extracts, materialize_all(*map(pruned.view, extracts)), strict=True)
            )
        )

    def _all_rows(self, state: State, precomputed_df: DataFrame | None) -> DataFrame:
        if precomputed_df is None:
            return source_metadata(self._catalog, self._source, state, self._fields)
        return linked_metadata(precomputed_df, self._source, state)

    def _rows_of(
        self, uids: KeyFilter, state: State, precomputed_df: DataFrame | None
    ) -> DataFrame:
        if precomputed_df is None:
            return metadata_of(uids, self._catalog, self._source, state, self._fields)
        master = state.master
        links = uids.pick(state.links.filter(f"source_id = {self._source.id}"))
        if can_broadcast(len(uids)):
            master = KeyFilter(links.select("master_id")).pick(master, "id")
            precomputed_df = uids.pick(precomputed_df)
        return linked_metadata(precomputed_df, self._source, State(master, links))

    def _tables(self, metadata_df: DataFrame) -> dict[str, DataFrame]:
        tables = {
            name: metadata_df.select(*map(quoted, columns))
            for name, columns in self._columns.items()
        }
        if self._counts:
            # Sum the counts: a non-aggregate calculation can split a record's joined rows across several result rows.
            totals = (F.sum(quoted(name)).alias(name) for name in self._counts)
            tables[counts_table_name(self._source)] = metadata_df.groupBy(
                *RECORD_GRAIN
            ).agg(*totals)
        return tables
