"""End-to-end daily job: register source records, resolve entities, compute metadata and write it to the master."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass, replace
from datetime import datetime
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession

from onefold.domains import find_domain
from onefold.execution import run_concurrently, materialize
from onefold.functions.frames import create_literal_df, union_all
from onefold.operators.changes import (
    TableDiff,
    metadata_of,
    compute_table_diff,
    find_affected_uids,
)
from onefold.operators.joins import semi_join_keys
from onefold.operators.links import assign_links, link_changes, apply_link_changes
from onefold.operators.masking import get_column_tags
from onefold.operators.metadata import (
    apply_metadata,
    combine_metadata,
    build_entity_spine,
    leading_metadata,
    source_metadata,
    compute_metadata_for_sources,
    with_metadata_timestamp,
    analyze_usages,
)
from onefold.operators.numbering import greatest_id
from onefold.operators.picking import KeyFilter
from onefold.operators.resolution import (
    ASSIGNMENT_SCHEMA,
    Changes,
    State,
    resolve_source,
)
from onefold.operators.staging import conform_sources
from onefold.operators.validation import validate_domain
from onefold.plans.publication import sync_publication
from onefold.sources.arrivals import SEEN_FILES, Arrivals, seen_files
from onefold.sources.catalog import Catalog
from onefold.sources.config import load_domain
from onefold.sources.state import (
    LINKS,
    LINKS_PARTITION_COLUMNS,
    MASTER,
    PENDING_PREFIX,
    load_state,
    metadata_table,
    retired_sources,
    state_table_changes,
)
from onefold.sources.store import Change, Replace, Snapshot, TableStore, Upsert
from onefold.sources.widths import widen_domain_if_needed, widen_domain
from onefold.specs import RECORD_KEY, ConfigError, Domain, Source

CHANGED_LINKS = PENDING_PREFIX + "changed_links"
WRITTEN_LINKS = PENDING_PREFIX + "written_links"
REVISED_MASTERS = PENDING_PREFIX + "revised_masters"
UNNAMED_RUN = "first"

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RunOptions:
    """Options for a pipeline run.

    Attributes:
        run_id: Identifies the run within its output, for example by date. Reusing an id resumes that run,
            or is a no-op if it has finished. Required for in-place runs.
        changes: Change detection strategy.
        combine_sources: Aggregate metadata across all of a master's sources instead of using only the first.
        run_time: Optional timestamp set on masters whose metadata is written. In-place runs set it only on
            masters whose metadata changed.
        stop_after: Stop after this stage. The run can be resumed later.
    """

    run_id: str | None = None
    changes: Changes = Changes.WATERMARK
    combine_sources: bool = False
    run_time: datetime | None = None
    stop_after: str | None = None


def run_domain(
    spark: SparkSession,
    domain: Domain | str | int,
    inputs: str | None,
    output: str,
    previous: str | None = None,
    options: RunOptions = RunOptions(),
) -> Snapshot:
    """Run the pipeline for one domain and return a snapshot of the tables published to ``output``.

    The tables are ``master``, ``links`` and one ``metadata_<source>`` per source with calculations. Without
    ``previous``, this is an initial load or full rebuild. An output serves as the next run's ``previous``, and
    both may be the same location. If the inputs store integers with up to 38 digits, the master is widened to match.

    An *in-place* run, where ``previous`` equals ``output``, is incremental. It discovers new input files, recomputes
    metadata only for records affected by new rows or changed links, and writes only the changed rows. The result
    matches a full refresh. When that cannot be guaranteed, a source's metadata is fully recomputed and then diffed.
    This happens if a processed file was modified or deleted, the configuration changed, another job modified the
    state, or a calculation depends on the current time, random values, a subquery or written-back metadata.

    The stages are ``links``, ``resolve:<source>`` per enabled source, ``assign``, ``metadata``, ``write_back`` and
    ``publish``. Each is checkpointed with its results, so a restart repeats at most one stage. Only ``publish``
    modifies the published tables and any names they are published under.
    """
    return _DailyRun(
        spark, find_domain(domain), inputs, output, previous, options
    ).execute()


def run_domains(
    spark: SparkSession,
    domains: Iterable[Domain | str | int],
    inputs: str | None,
    output: str,
    previous: str | None = None,
    options: RunOptions = RunOptions(),
) -> dict[str, Snapshot]:
    """Validate all domains, then run them concurrently, each in a subdirectory named after the domain."""
    runs = {}
    for domain in map(find_domain, domains):
        previous_path = previous and f"{previous}/{domain.name}"
        runs[domain.name] = _DailyRun(
            spark, domain, inputs, f"{output}/{domain.name}", previous_path, options
        )
    return dict(
        zip(
            runs,
            run_concurrently(spark, *(run.execute for run in runs.values())),
            strict=True,
        )
    )


def run_from_config(
    spark: SparkSession,
    domain_id: Domain | str | int,
    inputs: str | None,
    output: str,
    previous: str | None = None,
    options: RunOptions = RunOptions(),
    config: str | None = None,
) -> tuple[Domain, Snapshot]:
    """Load a domain from config tables, call :func:`run_domain`, and return the domain and the snapshot.

    The tables are read from ``config``, which defaults to ``inputs``.
    """
    domain = load_domain(Catalog(spark, inputs), domain_id, config=config)
    domain = widen_domain_if_needed(
        Catalog(spark, inputs, domain.tables), domain, previous
    )
    return domain, run_domain(spark, domain, inputs, output, previous, options)


class _DailyRun:
    """A single pipeline run. Stages share results only through ``pending/`` tables in the store."""

    def __init__(
        self,
        spark: SparkSession,
        domain: Domain,
        inputs: str | None,
        output: str,
        previous: str | None,
        options: RunOptions,
    ) -> None:
        retired = (
            retired_sources(TableStore(spark, previous).snapshot()) if previous else ()
        )
        self._configured, domain = domain, domain.without(retired)
        self._spark = spark
        self._domain = domain
        self._previous = previous
        self._options = options
        self._inputs = Catalog(spark, inputs, domain.tables)
        self._store = TableStore(spark, output)
        self._stored = self._store.snapshot()
        self._is_in_place = (previous or "").rstrip("/") == self._store.location
        self._stages: dict[str, Callable[[], Mapping[str, Change]]] = {
            "links": self._register,
            **{
                f"resolve:{s.name}": partial(self._resolve, s)
                for s in domain.enabled_sources
            },
            "assign": self._assign,
            "metadata": self._derive_metadata,
            "write_back": self._write_back,
            "publish": self._publish,
        }
        if options.stop_after not in (None, *self._stages):
            raise ConfigError(
                f"cannot stop after {options.stop_after}; the stages are {list(self._stages)}"
            )
        if options.run_id is None and self._is_in_place:
            raise ConfigError("a run that starts from its own output needs a run_id")
        validate_domain(self._inputs, domain)
        self._domain = widen_domain_if_needed(self._inputs, domain, previous)
        if self._domain is not domain:
            self._configured, self._inputs = widen_domain(self._configured), Catalog(
                spark, inputs, self._domain.tables
            )

    def execute(self) -> Snapshot:
        run_id = self._options.run_id or UNNAMED_RUN
        steps = {stage: f"{run_id}/{stage}" for stage in self._stages}
        completed_steps = [
            step for step in steps.values() if step in self._stored.steps
        ]
        if steps["publish"] in completed_steps:
            _log.warning(
                "run %s has already finished in %s; a new run needs a new id",
                run_id,
                self._store.location,
            )
        elif (
            completed_steps
            and self._stored.steps[completed_steps[-1]] != self._stored.number
        ):
            raise RuntimeError(
                f"the output has changed since run {run_id} stopped; start a new run"
            )
        for stage, step in steps.items():
            if step not in completed_steps:
                self._stored = self._store.commit(self._stages[stage](), step)
            if stage == self._options.stop_after != "publish":
                return self._stored
        return sync_publication(self._store, self._configured, self._inputs)

    @cached_property
    def _catalog(self) -> Catalog:
        return self._inputs.pinned(self._domain.root_views)

    @cached_property
    def _start(self) -> State:
        return load_state(self._spark, self._previous, self._domain)

    @property
    def _state(self) -> State:
        """The current state, including pending writes from completed stages."""
        pending_names = [
            name for name in (MASTER, LINKS) if PENDING_PREFIX + name in self._stored
        ]
        return replace(
            self._start,
            **{
                name: self._stored.read(PENDING_PREFIX + name) for name in pending_names
            },
        )

    def _withdraw_pending(self) -> dict[str, Change]:
        return {
            name: None
            for name in self._stored.tables
            if name.startswith(PENDING_PREFIX)
        }

    @property
    def _metadata_tables(self) -> list[str]:
        return list(map(metadata_table, self._domain.metadata_sources))

    @property
    def _tables(self) -> list[str]:
        return [MASTER, LINKS, *self._metadata_tables]

    @cached_property
    def _patches(self) -> bool:
        """Whether the output's published files can be reused as the base for incremental writes."""
        if not (self._is_in_place and MASTER in self._stored):
            return False
        has_same_schema = all(
            self._stored.read(n).dtypes == vars(self._start)[n].dtypes
            for n in (MASTER, LINKS)
        )
        has_same_tags = get_column_tags(self._stored.read(MASTER)) == self._domain.tags
        return (
            has_same_schema
            and has_same_tags
            and self._start.links.filter("uid IS NULL").isEmpty()
        )

    def _register(self) -> dict[str, Change]:
        changed_links = link_changes(
            self._start.links,
            conform_sources(self._catalog, self._domain),
            self._domain,
        )
        base_tables = {
            PENDING_PREFIX + name: self._stored.tables.get(name)
            for name in self._tables
            if self._patches
        }
        return {**self._withdraw_pending(), **base_tables, CHANGED_LINKS: changed_links}

    def _resolve(self, source: Source) -> dict[str, Change]:
        """Resolve one source. If a pending master table exists, upsert only the masters this source changed."""
        changed_links = self._stored.read(CHANGED_LINKS)
        run = resolve_source(
            self._catalog,
            self._domain,
            source,
            self._state,
            changed_links,
            self._options.changes,
        )
        changed_masters = run.resolution.changed_masters
        changes = {_assignments_table_name(source): run.assignments}
        if self._patches:
            changes[_master_ids_table_name(source)] = run.resolution.versions.select(
                "id"
            )
        master = (
            Upsert(changed_masters, ("id",))
            if PENDING_PREFIX + MASTER in self._stored
            else run.resolution.master
        )
        return {**changes, PENDING_PREFIX + MASTER: master}

    def _per_source(self, table: Callable[[Source], str], schema: str) -> DataFrame:
        source_dfs = (
            self._stored.read(table(source)) for source in self._domain.enabled_sources
        )
        return union_all([create_literal_df(self._spark, [], schema), *source_dfs])

    def _assign(self) -> dict[str, Change]:
        """Apply link changes and master assignments. This is the only stage that writes links."""
        assignments = self._per_source(_assignments_table_name, ASSIGNMENT_SCHEMA)
        changed_links = self._stored.read(CHANGED_LINKS)
        old_links = self._start.links
        if self._patches:
            old_links = materialize(
                semi_join_keys(
                    old_links,
                    assignments.select(*RECORD_KEY).union(
                        changed_links.select(*RECORD_KEY)
                    ),
                )
            )
        links = assign_links(
            apply_link_changes(old_links, changed_links), assignments, self._domain
        )
        if not self._patches:
            return {PENDING_PREFIX + LINKS: Replace(links, LINKS_PARTITION_COLUMNS)}
        links = materialize(links.subtract(old_links))
        return {
            PENDING_PREFIX + LINKS: Upsert(links, ("id",)),
            WRITTEN_LINKS: links.select(*RECORD_KEY),
        }

    def _derive_metadata(self) -> dict[str, Change]:
        sources = self._domain.metadata_sources
        table_names = self._metadata_tables
        views = [view for source in sources for view in source.views.values()]
        manifest = seen_files(
            self._inputs, views, (self._domain, self._options.combine_sources)
        )
        changes = {PENDING_PREFIX + SEEN_FILES: manifest}
        if not self._patches:
            metadata_dfs = compute_metadata_for_sources(
                self._catalog, sources, self._state
            )
            return changes | {
                PENDING_PREFIX + name: df
                for name, df in zip(table_names, metadata_dfs, strict=True)
            }

        is_unchanged = self._store.unchanged_since(SEEN_FILES, self._tables)
        arrivals = Arrivals(
            self._inputs,
            self._stored.read(SEEN_FILES) if is_unchanged else manifest.limit(0),
            manifest,
        )
        diffs = run_concurrently(
            self._spark,
            *(partial(self._revise, self._catalog, s, arrivals) for s in sources),
        )
        changes |= {
            PENDING_PREFIX + name: diff.change
            for name, diff in zip(table_names, diffs, strict=True)
        }
        if sources and arrivals.only_grew(views):
            changes[REVISED_MASTERS] = union_all(diff.master_ids for diff in diffs)
        return changes

    def _revise(
        self, catalog: Catalog, source: Source, arrivals: Arrivals
    ) -> TableDiff:
        state = self._state
        table_name = PENDING_PREFIX + metadata_table(source)
        usages = analyze_usages(
            build_entity_spine(state, catalog.root(source), source),
            catalog,
            source,
            source.calculations,
        )
        master_columns = {
            column
            for usage in usages.values()
            for alias, column in usage.columns
            if alias == "pm"
        }
        is_circular = master_columns & {
            *map(str.lower, self._domain.rollups),
            "metadata_last_modified_ts",
        }
        is_volatile = is_circular or any(usage.is_volatile for usage in usages.values())
        if is_volatile or not arrivals.only_grew(source.views.values()):
            _log.info("working out all metadata of %s", source.name)
            recomputed_df = source_metadata(catalog, source, state)
            if (
                table_name in self._stored
                and self._stored.read(table_name).dtypes == recomputed_df.dtypes
            ):
                return compute_table_diff(self._stored.read(table_name), recomputed_df)
            return TableDiff(recomputed_df, state.master.selectExpr("id AS master_id"))

        # Always include new masters: a link may have referenced a master before it was created.
        master_ids = self._per_source(_master_ids_table_name, "id bigint").toDF(
            "master_id"
        )
        master_ids = (
            master_ids
            if master_columns
            else master_ids.filter(f"master_id > {greatest_id(self._start.master)}")
        )
        links = self._stored.read(WRITTEN_LINKS).union(
            KeyFilter(master_ids).pick(state.links).select(*RECORD_KEY)
        )
        relinked_uids = links.filter(f"source_id = {source.id}").select("uid")
        uids = KeyFilter(
            union_all(
                [relinked_uids, *find_affected_uids(catalog, source, arrivals.touched)]
            )
        )
        _log.info(
            "working out the metadata of %d records of %s", len(uids), source.name
        )
        return compute_table_diff(
            self._stored.read(table_name),
            metadata_of(uids, catalog, source, state, source.calculations),
            uids,
        )

    def _write_back(self) -> dict[str, Change]:
        domain = self._domain
        master = self._state.master
        run_time = self._options.run_time
        metadata_dfs = [
            self._stored.read(PENDING_PREFIX + name) for name in self._metadata_tables
        ]
        if not metadata_dfs:
            return {} if self._patches else {PENDING_PREFIX + MASTER: master}
        if REVISED_MASTERS in self._stored:
            id_filter = KeyFilter(self._stored.read(REVISED_MASTERS))
            master = materialize(id_filter.pick(master, "id"))
            metadata_dfs = list(map(id_filter.pick, metadata_dfs))
        metadata = (
            combine_metadata if self._options.combine_sources else leading_metadata
        )(metadata_dfs, domain)
        if not self._patches:
            return {
                PENDING_PREFIX
                + MASTER: apply_metadata(master, metadata, domain, run_time)
            }
        changed_masters = apply_metadata(master, metadata, domain).subtract(master)
        return {
            PENDING_PREFIX
            + MASTER: Upsert(
                with_metadata_timestamp(changed_masters, run_time), ("id",)
            )
        }

    def _publish(self) -> dict[str, Change]:
        tables_to_drop = {
            **self._withdraw_pending(),
            **dict.fromkeys(map(metadata_table, self._domain.sources)),
        }
        state_changes = (
            {} if self._patches else state_table_changes(self._start, self._domain)
        )
        tables_to_publish = {
            name: self._stored.tables[PENDING_PREFIX + name]
            for name in (*self._tables, SEEN_FILES)
        }
        return {**tables_to_drop, **state_changes, **tables_to_publish}


def _assignments_table_name(source: Source) -> str:
    return f"{PENDING_PREFIX}assignments_{source.name}"


def _master_ids_table_name(source: Source) -> str:
    return f"{PENDING_PREFIX}masters_{source.name}"
