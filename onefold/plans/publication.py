"""Publish a domain's latest completed state as persistent views for Spark SQL consumers.

A store tracks what has been published from it. Every job that changes its state ends with :func:`sync_publication`, so
the views are published once and then stay current. Intermediate results that depend only on the inputs are cached in
the store, so a job that changes only links and masters does not rescan the source history.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Callable, Mapping
from dataclasses import asdict, dataclass, replace
from functools import partial

from pyspark.sql import DataFrame

from onefold.functions.analysis import projection_sql
from onefold.functions.frames import create_literal_df, quoted
from onefold.operators.changes import refresh_stale_metadata
from onefold.operators.masking import Exemption, MaskPolicy, Reader, masked_view
from onefold.operators.metadata import (
    build_entity_spine,
    linked_metadata,
    reads_only_source,
    record_metadata,
    source_metadata,
    union_metadata,
    analyze_usages,
)
from onefold.operators.resolution import State
from onefold.plans.sharing import (
    ACTIVITY,
    ACTIVITY_TAGS,
    rekey_activity_by_master,
    expose_tables,
    create_persistent_views,
    masked_appointments,
    build_table_sql,
)
from onefold.sources.catalog import Catalog, current_table_name
from onefold.sources.prepared import (
    InputFingerprints,
    TableDefinition,
    get_or_build_tables,
)
from onefold.sources.state import (
    LINKS,
    MASTER,
    PENDING_PREFIX,
    PUBLISHED_PREFIX,
    UNERASED_PURGE,
    metadata_table,
    read_published_state,
    retired_sources,
    state_table_changes,
)
from onefold.sources.store import Change, Snapshot, TableStore
from onefold.specs import ConfigError, Domain, Source, require_valid_name

METADATA = "metadata"
MASKED_MASTER = "masked_master"
NAME_SETTINGS = "settings/names"
READER_SETTINGS = "settings/readers"
EXPORT_PREFIX = "export_"

Export = Callable[[Catalog, Domain, State], Change]

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class _StagedExport:
    """A two-step export whose first step depends only on one ``view`` and the ``settings``, so it can be cached."""

    view: str
    settings: object
    prepare: Callable[[DataFrame], DataFrame]
    finish: Callable[[DataFrame, Domain, State], Change]

    def __call__(self, catalog: Catalog, domain: Domain, state: State) -> Change:
        return self.finish(self.recipe(catalog).compute(), domain, state)

    def recipe(self, catalog: Catalog) -> TableDefinition:
        return TableDefinition(
            (self.view,), self.settings, lambda: self.prepare(catalog.view(self.view))
        )


def _build_patient_activity(masked: DataFrame, domain: Domain, state: State) -> Change:
    return rekey_activity_by_master(masked, domain.source("hospital"), state)


_patient_activity = _StagedExport(
    "view_appointment", ACTIVITY_TAGS, masked_appointments, _build_patient_activity
)

# Exports for external consumers, by domain and name. Register custom exports here so that every job can refresh them.
EXPORTS: dict[str, dict[str, Export]] = {"patient": {ACTIVITY: _patient_activity}}


def publish_domain(
    catalog: Catalog,
    domain: Domain,
    store: TableStore,
    database: str | None = None,
    exports: Mapping[str, Export] | None = None,
) -> list[str]:
    """Publish the completed run as persistent views in ``database`` (default: ``<domain>_domain``); return their names.

    The views are ``master``, with its tags, and ``links``; ``metadata`` if the domain has calculations;
    ``masked_master`` if it has tags; and one per export. Masked tables are stored in separate files, so their readers
    need no access to unmasked data. Metadata that is missing, or stale relative to the links, is computed from the
    catalog. Every subsequent job refreshes the views with the same metadata fields. An export that is not registered
    in ``EXPORTS`` is dropped by the next job.

    If the store's last run is incomplete, this raises :class:`ConfigError` and leaves the views unchanged. Otherwise
    all tables are written first, then the views are replaced in quick succession. Tables known to derive from the same
    state, input files and settings are not rewritten.
    """
    snapshot = store.snapshot()
    if MASTER not in snapshot or any(
        name.startswith(PENDING_PREFIX) for name in snapshot.tables
    ):
        raise ConfigError(
            f"{store.location} does not end with a finished run; nothing was published"
        )
    exports = EXPORTS.get(domain.name, {}) if exports is None else exports
    settings = {
        "database": database or _database_name(domain),
        "inputs": catalog.location,
        "fields": list(domain.rollups),
    }
    return _register_published_views(
        _publish_derived_tables(catalog, domain, store, settings, exports),
        settings["database"],
    )


def publish_reader_views(
    store: TableStore,
    domain: Domain,
    readers: Mapping[str, Reader],
    policy: MaskPolicy = MaskPolicy(),
    tags: Mapping[str, str] | None = None,
    database: str | None = None,
) -> dict[str, str]:
    """Create a persistent view ``<database>.master_for_<reader>`` per reader type; return the view names by reader.

    Each view masks the latest completed master at query time, using the master's tags, any additions or overrides in
    ``tags``, and the reader's exemptions in ``policy``. No data is copied. To change the policy, call this
    again: it replaces the views and drops those of readers that are no longer listed. Invalid settings are rejected
    before any view changes. The platform is responsible for restricting each reader's access to its own view.
    """
    snapshot = store.snapshot()
    if MASTER not in snapshot:
        raise ConfigError(
            f"{store.location} holds no finished run; nothing was published"
        )
    for name in readers:
        require_valid_name(name, "a reader's name")
    settings = {
        "database": database or _database_name(domain),
        "policy": asdict(policy),
        "tags": dict(tags or {}),
    }
    settings["readers"] = {name: asdict(reader) for name, reader in readers.items()}
    views = _build_reader_views(snapshot, domain, settings)

    previous = _read_settings(snapshot, READER_SETTINGS) or settings
    retained = readers if previous["database"] == settings["database"] else ()
    _drop_views(
        snapshot,
        previous["database"],
        [
            _reader_view_name(name)
            for name in previous["readers"]
            if name not in retained
        ],
    )
    store.commit({READER_SETTINGS: _build_settings_table(snapshot, settings)})
    create_persistent_views(store.spark, settings["database"], views)
    return {
        name: f"{settings['database']}.{_reader_view_name(name)}" for name in readers
    }


def sync_publication(
    store: TableStore, domain: Domain, catalog: Catalog | None = None
) -> Snapshot:
    """Sync published tables and views with the store's latest completed state and return its snapshot.

    Exports are derived from ``catalog``. If it is omitted, they use the source tables a streaming job maintains in the
    store, falling back to the last used inputs. Nothing is written if the state is unchanged, so the call is
    idempotent and can be retried to recover from a crash.
    """
    snapshot = store.snapshot()
    if settings := _read_settings(snapshot, NAME_SETTINGS):
        if settings["state"] != _get_state_paths(snapshot, domain):
            registered = EXPORTS.get(domain.name, {})
            if unregistered := [
                name for name in settings["exports"] if name not in registered
            ]:
                _log.warning(
                    "withdrawing the exports %s, which are not in EXPORTS and would go stale",
                    unregistered,
                )
                _drop_views(snapshot, settings["database"], unregistered)
            catalog = catalog or _load_stored_inputs(
                snapshot, domain, settings["inputs"]
            )
            exports = {
                name: registered[name]
                for name in settings["exports"]
                if name in registered
            }
            snapshot = _publish_derived_tables(
                catalog,
                domain,
                store,
                {**settings, "inputs": catalog.location},
                exports,
            )
        _register_published_views(snapshot, settings["database"])
    if reader_settings := _read_settings(snapshot, READER_SETTINGS):
        create_persistent_views(
            store.spark,
            reader_settings["database"],
            _build_reader_views(snapshot, domain, reader_settings),
        )
    return snapshot


def commit_state(
    store: TableStore,
    state: State,
    domain: Domain,
    catalog: Catalog | None = None,
    /,
    **extra_tables: Change,
) -> State:
    """Commit a job's state and any extra tables, sync the published views, and return the reloaded state."""
    store.commit({**extra_tables, **state_table_changes(state, domain)})
    return read_published_state(sync_publication(store, domain, catalog), domain)


def _publish_derived_tables(
    catalog: Catalog,
    domain: Domain,
    store: TableStore,
    settings: dict,
    exports: Mapping[str, Export],
) -> Snapshot:
    snapshot = store.snapshot()
    state = State(snapshot.read(MASTER), snapshot.read(LINKS))
    active_domain = domain.without(retired_sources(snapshot))
    table_defs = _build_recipes(catalog, active_domain, snapshot, state, exports)
    views = [view for table_def in table_defs.values() for view in table_def.views]
    views += [source.view for source in active_domain.metadata_sources]
    fingerprints = InputFingerprints(catalog, views)
    digest = fingerprints.digest(
        views,
        (
            active_domain,
            {name: table_def.settings for name, table_def in table_defs.items()},
        ),
    )
    settings = {
        **settings,
        "exports": list(exports),
        "state": _get_state_paths(snapshot, domain),
        "basis": digest,
    }
    if digest and settings == _read_settings(snapshot, NAME_SETTINGS):
        return snapshot

    prepared = get_or_build_tables(store, "publication", fingerprints, table_defs)
    existing = {
        name: snapshot.read(name)
        for name in map(metadata_table, active_domain.metadata_sources)
        if name in snapshot
    }

    def get_metadata(source: Source) -> DataFrame:
        name = metadata_table(source)
        if name in existing:
            return refresh_stale_metadata(existing[name], catalog, source, state)
        if name in prepared:
            return linked_metadata(prepared[name], source, state)
        return source_metadata(catalog, source, state)

    def build_export(name: str) -> Change:
        if EXPORT_PREFIX + name in prepared:
            return exports[name].finish(prepared[EXPORT_PREFIX + name], domain, state)
        return exports[name](catalog, domain, state)

    derived = {name: build_export(name) for name in exports}
    if metadata := {
        metadata_table(source): get_metadata(source)
        for source in active_domain.metadata_sources
    }:
        derived[METADATA] = union_metadata(
            metadata.values(), active_domain, settings["fields"]
        )
    if domain.tags:
        derived[MASKED_MASTER] = masked_view(state.master, domain.tags)
    outdated = [
        name
        for name in _get_published_tables(snapshot)
        if name not in (MASTER, LINKS, *derived)
    ]
    _drop_views(snapshot, settings["database"], outdated)
    # Invalidate the digest if anything was computed without a table definition, since it does not cover those results.
    computed = [name for name, df in metadata.items() if df is not existing.get(name)]
    if not prepared.keys() >= {*computed, *(EXPORT_PREFIX + name for name in exports)}:
        settings["basis"] = None
    tables = {
        PUBLISHED_PREFIX + name: table
        for name, table in (dict.fromkeys(outdated) | derived).items()
    }
    return store.commit(
        {**tables, NAME_SETTINGS: _build_settings_table(snapshot, settings)}
    )


def _build_recipes(
    catalog: Catalog,
    domain: Domain,
    snapshot: Snapshot,
    state: State,
    exports: Mapping[str, Export],
) -> dict[str, TableDefinition]:
    """Return the cacheable table definitions. Empty if the inputs may contain purged or retired records."""
    if UNERASED_PURGE in snapshot or retired_sources(snapshot):
        return {}
    staged = {
        name: export
        for name, export in exports.items()
        if isinstance(export, _StagedExport)
    }
    table_defs = {
        EXPORT_PREFIX + name: export.recipe(catalog) for name, export in staged.items()
    }
    for source in (
        source
        for source in domain.metadata_sources
        if metadata_table(source) not in snapshot
    ):
        usages = analyze_usages(
            build_entity_spine(state, catalog.root(source), source),
            catalog,
            source,
            source.calculations,
        )
        if all(
            reads_only_source(source, usage) and not usage.counts_repeats
            for usage in usages.values()
        ):
            compute = partial(record_metadata, catalog, source, source.calculations)
            table_defs[metadata_table(source)] = TableDefinition(
                tuple(source.views.values()), source, compute
            )
    return table_defs


def _get_published_tables(snapshot: Snapshot) -> dict:
    names = [
        MASTER,
        LINKS,
        *(name for name in snapshot.tables if name.startswith(PUBLISHED_PREFIX)),
    ]
    return {
        name.removeprefix(PUBLISHED_PREFIX): snapshot.tables[name] for name in names
    }


def _register_published_views(snapshot: Snapshot, database: str) -> list[str]:
    tables = _get_published_tables(snapshot)
    expose_tables(replace(snapshot, tables=tables), database)
    return [f"{database}.{name}" for name in tables]


def _get_state_paths(snapshot: Snapshot, domain: Domain) -> list[str]:
    """Return the state tables' directories. They are immutable, so identical paths imply identical state."""
    tables = (
        snapshot.tables.get(name)
        for name in (MASTER, LINKS, *map(metadata_table, domain.sources))
    )
    return [path for table in tables if table for path in table.folders + table.patches]


def _load_stored_inputs(
    snapshot: Snapshot, domain: Domain, location: str | None
) -> Catalog:
    store_catalog = Catalog(snapshot.spark, snapshot.location, domain.tables)
    tables = {view: store_catalog.describe(view) for view in domain.views}
    stored_views = [
        view
        for view, table in tables.items()
        if table.name in snapshot or current_table_name(table) in snapshot
    ]
    return Catalog(
        snapshot.spark,
        location,
        domain.tables,
        {view: store_catalog.view(view) for view in stored_views},
    )


def _build_reader_views(
    snapshot: Snapshot, domain: Domain, settings: dict
) -> dict[str, str]:
    exemptions = {
        name: Exemption(**roles)
        for name, roles in settings["policy"].items()
        if isinstance(roles, dict)
    }
    policy = MaskPolicy(**settings["policy"] | exemptions)
    tags = domain.tags | settings["tags"]
    master, views = snapshot.read(MASTER), {}
    for name, reader in settings["readers"].items():
        masked = masked_view(master, tags, reader=Reader(**reader), policy=policy)
        views[_reader_view_name(name)] = (
            f"SELECT {projection_sql(masked)} FROM ({build_table_sql(snapshot, MASTER)})"
        )
    return views


def _reader_view_name(reader: str) -> str:
    return f"{MASTER}_for_{reader}"


def _database_name(domain: Domain) -> str:
    return f"{domain.name}_domain"


def _drop_views(snapshot: Snapshot, database: str, names: list[str]) -> None:
    for name in names:
        snapshot.spark.sql(f"DROP VIEW IF EXISTS {quoted(database)}.{quoted(name)}")


def _read_settings(snapshot: Snapshot, name: str) -> dict | None:
    return json.loads(snapshot.read(name).first()[0]) if name in snapshot else None


def _build_settings_table(snapshot: Snapshot, settings: dict) -> DataFrame:
    return create_literal_df(
        snapshot.spark, [[json.dumps(settings, default=sorted)]], "settings string"
    )
