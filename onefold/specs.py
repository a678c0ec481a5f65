"""The configuration that drives every job: an entity's schema, match rules and source systems.

All expressions are Spark SQL. Specs validate their own structure on construction; their
expressions are validated against the data by :func:`onefold.operators.validation.validate_domain`.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Collection, Iterable, Mapping
from dataclasses import dataclass, field, replace

ROOT = "root"
LINK_COLUMNS = {
    "id": "bigint",
    "master_id": "bigint",
    "source_id": "bigint",
    "uid": "string",
    "last_modified_ts": "timestamp_ntz",
    "last_modified_by": "string",
}
LINK_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, data_type in LINK_COLUMNS.items()
)
RECORD_KEY = ("source_id", "uid")

# Operators add these columns, so a domain cannot use their names for its own columns.
RESERVED_COLUMNS = (
    *RECORD_KEY,
    "master_id",
    "link_id",
    "admitted",
    "key_no",
    "key",
    "newest",
    "updated",
    "step_no",
)


class ConfigError(ValueError):
    """The configuration is incomplete or does not match the data."""


def require_valid_name(name: str | None, label: str) -> None:
    """Raise ConfigError if the name cannot be used unquoted in an expression or a path."""
    if not name or not re.fullmatch(r"[A-Za-z][A-Za-z0-9_]*", name):
        raise ConfigError(f"{label} must be a plain identifier, got {name!r}")


def _require_view_name(name: str | None, label: str) -> None:
    for part in (name or "").split("."):
        require_valid_name(part, label)


def _require_distinct(values: Iterable[object], label: str) -> None:
    duplicates = [value for value, count in Counter(values).items() if count > 1]
    if duplicates:
        raise ConfigError(f"{label} given more than once: {duplicates}")


def _require_known(names: Iterable[str], known: Iterable[str], message: str) -> None:
    unknown = sorted(set(names) - set(known))
    if unknown:
        raise ConfigError(f"{message}: {unknown}")


@dataclass(frozen=True)
class Table:
    """An input table.

    A table with a ``key`` is an *extract*: it holds many versions of each key, and the one with the
    latest ``arrival`` is current. A table without a key is not deduplicated.

    Attributes:
        name: May have a namespace, as in ``north.patient``; its view is then ``north.view_patient``.
        schema: Declared columns as DDL, or None to infer them from the files.
        arrival: The column that records when a row arrived.
        tiebreak: Columns used first to break ties between versions with the same ``arrival``.
        widths: Declared maximum length of string columns, in code points.
    """

    name: str
    schema: str | None = None
    key: tuple[str, ...] = ()
    arrival: str = "extract_ts"
    tiebreak: tuple[str, ...] = ("last_modified",)
    widths: Mapping[str, int] = field(default_factory=dict)


@dataclass(frozen=True)
class Attribute:
    """A column of the master table.

    Attributes:
        tag: PII tag, which determines how the column is masked.
        default: Default value for a new master.
        placeholder: Sentinel that sources write when the true value is unknown. The exact rules treat it like any
            other value; reports and scored matching treat it as missing.
        width: Declared maximum length. Longer values are reported, never truncated.
    """

    name: str
    data_type: str
    tag: str | None = None
    default: object = None
    placeholder: object = None
    width: int | None = None

    def __post_init__(self) -> None:
        require_valid_name(self.name, "an attribute name")


@dataclass(frozen=True)
class Rule:
    """An exact match rule: a record matches a master if all ``key`` columns are equal.

    An unmatched record with a complete key seeds a new master if it satisfies ``seeds_when``.
    """

    name: str
    key: tuple[str, ...]
    seeds_when: str = "true"

    def __post_init__(self) -> None:
        require_valid_name(self.name, "a rule name")
        if not self.key:
            raise ConfigError(f"rule {self.name} has no key columns")

    @property
    def complete(self) -> str:
        """SQL predicate that is true when no key column is null."""
        return " AND ".join(f"{column} IS NOT NULL" for column in self.key)

    @property
    def seedable(self) -> str:
        """SQL predicate that is true when the record can seed a new master under this rule."""
        return f"{self.complete} AND ({self.seeds_when})"


@dataclass(frozen=True)
class Edge:
    """Joins ``view`` to ``parent``, which is the source's root view or a view joined by an earlier edge."""

    parent: str
    parent_column: str
    view: str
    column: str
    alias: str | None = None

    def __post_init__(self) -> None:
        for view in (self.parent, self.view):
            _require_view_name(view, "each view of an edge")
        for name in (self.parent_column, self.column, self.name):
            require_valid_name(name, "each column and alias of an edge")

    @property
    def name(self) -> str:
        """The alias that calculations use for the joined view."""
        return self.alias or self.view.rpartition(".")[2]


@dataclass(frozen=True)
class Source:
    """A source system that supplies records for a domain.

    Attributes:
        view: The root view, with one or more rows per entity.
        uid: Expression for the entity's id in this source.
        modified: Expression for the row's last-modified timestamp.
        mapping: Expression per attribute; unmapped attributes are null.
        priority: Sources are resolved in ascending priority, None last, with ties broken by id.
        enabled: A disabled source gets links and metadata, but is not resolved.
        scope: Column values that filter a shared view to this source's rows.
        admits: Predicate over the view's columns that a row must satisfy to get a new link.
        unmatchable: Predicate over the attributes that excludes a record from matching.
        edges: Related views, in join order.
        calculations: Expression per metadata field, evaluated over a record's joined rows.
    """

    id: int
    name: str
    view: str
    uid: str
    modified: str
    mapping: Mapping[str, str]
    priority: int | None = None
    enabled: bool = True
    scope: Mapping[str, object] = field(default_factory=dict)
    admits: str | None = None
    unmatchable: str | None = None
    edges: tuple[Edge, ...] = ()
    calculations: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        require_valid_name(self.name, "a source name")
        _require_view_name(self.view, f"the root view of source {self.name}")
        if not self.uid or not self.modified:
            raise ConfigError(
                f"source {self.name} needs a uid and a last-modified expression"
            )
        _require_distinct(
            [ROOT, *(edge.name for edge in self.joins)],
            f"view names of source {self.name}",
        )

    @property
    def joins(self) -> tuple[Edge, ...]:
        """The edges to join, with each parent resolved to the alias that calculations use for it.

        Duplicate edges and edges into the root are skipped.
        """
        aliases = {self.view: ROOT, ROOT: ROOT}
        joins: list[Edge] = []
        for edge in self.edges:
            if edge.view == self.view:
                continue
            if edge.parent not in aliases:
                raise ConfigError(
                    f"source {self.name} joins {edge.view} before its parent {edge.parent}"
                )
            join = replace(edge, parent=aliases[edge.parent])
            if join not in joins:
                joins.append(join)
                aliases.setdefault(edge.view, edge.name)
                aliases[edge.name] = edge.name
        return tuple(joins)

    @property
    def views(self) -> dict[str, str]:
        """The view name for each alias available to calculations."""
        return {ROOT: self.view, **{edge.name: edge.view for edge in self.joins}}


@dataclass(frozen=True)
class Domain:
    """An entity type, such as patients or employees.

    Attributes:
        attributes: Columns that sources supply and rules match on. Their order breaks ties between records.
        rules: Match rules, strongest first.
        sources: Source systems, stored in resolution order.
        tables: Declared input tables.
        derived: Additional master columns.
        rollups: The metadata fields, each with the aggregate function that rolls it up per master.
    """

    id: int
    name: str
    attributes: tuple[Attribute, ...]
    rules: tuple[Rule, ...]
    sources: tuple[Source, ...]
    tables: tuple[Table, ...] = ()
    derived: tuple[Attribute, ...] = ()
    rollups: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        require_valid_name(self.name, "a domain name")
        if not self.rules or not self.sources:
            raise ConfigError(
                f"domain {self.name} needs at least one rule and one source"
            )
        sorted_sources = sorted(
            self.sources, key=lambda s: (s.priority is None, s.priority or 0, s.id)
        )
        object.__setattr__(self, "sources", tuple(sorted_sources))

        columns = [
            *RESERVED_COLUMNS,
            *(column.name.lower() for column in self.master_columns),
        ]
        _require_distinct(columns, "master columns that are reserved or")
        _require_distinct((rule.name for rule in self.rules), "rule names")
        _require_distinct((source.id for source in self.sources), "source ids")
        _require_distinct((source.name for source in self.sources), "source names")
        for rule in self.rules:
            _require_known(
                rule.key,
                self.attribute_names,
                f"rule {rule.name} uses unknown attributes",
            )
        for source in self.sources:
            _require_known(
                source.mapping,
                self.attribute_names,
                f"{source.name} maps unknown attributes",
            )
            _require_known(
                source.calculations, self.rollups, "fields without a roll-up method"
            )
        calculated_fields = [
            name for source in self.sources for name in source.calculations
        ]
        _require_known(
            self.rollups, calculated_fields, "fields that no source calculates"
        )
        _require_known(
            self.rollups,
            (c.name for c in self.derived),
            "fields that are no derived column",
        )

    @property
    def attribute_names(self) -> tuple[str, ...]:
        return tuple(attribute.name for attribute in self.attributes)

    @property
    def record_values(self) -> tuple[str, ...]:
        """The columns that can be copied from a record to a master."""
        return (*self.attribute_names, "last_modified_ts")

    @property
    def master_columns(self) -> tuple[Attribute, ...]:
        return (
            Attribute("id", "bigint"),
            *self.attributes,
            *self.derived,
            Attribute("last_modified_ts", "timestamp_ntz"),
            Attribute("last_modified_by", "string"),
            Attribute("metadata_last_modified_ts", "timestamp_ntz"),
        )

    @property
    def master_schema(self) -> str:
        return ", ".join(
            f"{column.name} {column.data_type}" for column in self.master_columns
        )

    @property
    def tags(self) -> dict[str, str]:
        return {column.name: column.tag for column in self.master_columns if column.tag}

    @property
    def enabled_sources(self) -> tuple[Source, ...]:
        return tuple(source for source in self.sources if source.enabled)

    @property
    def metadata_sources(self) -> tuple[Source, ...]:
        return tuple(source for source in self.sources if source.calculations)

    @property
    def root_views(self) -> tuple[str, ...]:
        return tuple(dict.fromkeys(source.view for source in self.sources))

    @property
    def views(self) -> tuple[str, ...]:
        """All views that the sources read: their root views and the views joined to them."""
        return tuple(
            dict.fromkeys(
                view for source in self.sources for view in source.views.values()
            )
        )

    def source(self, name: str) -> Source:
        by_name = {source.name: source for source in self.sources}
        _require_known([name], by_name, f"domain {self.name} has no such source")
        return by_name[name]

    def table(self, name: str) -> Table:
        by_name = {table.name: table for table in self.tables}
        _require_known([name], by_name, f"domain {self.name} declares no such table")
        return by_name[name]

    def only(self, *names: str) -> Domain:
        """Return this domain restricted to the named sources and the fields they calculate."""
        sources = tuple(self.source(name) for name in names)
        calculated_fields = {name for source in sources for name in source.calculations}
        rollups = {
            name: method
            for name, method in self.rollups.items()
            if name in calculated_fields
        }
        return replace(self, sources=sources, rollups=rollups)

    def without(self, source_ids: Collection[int]) -> Domain:
        """Return this domain excluding the sources with the given ids."""
        remaining_names = [
            source.name for source in self.sources if source.id not in source_ids
        ]
        return (
            self
            if len(remaining_names) == len(self.sources)
            else self.only(*remaining_names)
        )

    def with_calculation(
        self, source_name: str, field_name: str, calculation: str, method: str
    ) -> Domain:
        """Return a copy of this domain with an additional metadata calculation."""
        source = self.source(source_name)
        updated_source = replace(
            source, calculations={**source.calculations, field_name: calculation}
        )
        sources = tuple(
            updated_source if other is source else other for other in self.sources
        )
        return replace(
            self, sources=sources, rollups={**self.rollups, field_name: method}
        )


def lacks_every_key(rules: Iterable[Rule]) -> str:
    """Return a SQL predicate for records that have no complete key, so no rule can match them."""
    return "NOT (" + " OR ".join(f"({rule.complete})" for rule in rules) + ")"
