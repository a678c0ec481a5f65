"""Load domains, sources, edges and calculations from configuration tables, so adding one requires no code changes.

``domains`` (optional)
    ``id`` and ``name`` of each domain that is not built in.
``domain_attributes`` (optional)
    ``id``, ``domain_id``, ``name``, ``data_type``, the PII ``tag``, and whether the column is ``derived``
    instead of supplied by sources. These extend the columns of a built-in domain.
``match_rules`` (optional)
    ``id``, ``domain_id``, ``name``, the comma-separated ``key_columns`` and ``seeds_when``. Rules are evaluated in
    id order, after those of a built-in domain.
``<domain>_sources``
    ``id``, ``source_name``, ``enabled``, ``priority``, ``root_view_name``, ``root_table_filter``,
    ``unmatchable_logic``, and an expression ``<name>_field`` for ``uid``, ``last_modified_ts`` and each
    attribute. An optional ``root_table_schema`` is the namespace of all the source's views.
    In a custom domain, each ``<name>_field`` column not declared in ``domain_attributes`` also becomes an attribute.
    These are added in column order, with types inferred from their expressions, and tagged as PII.
``table_links``
    ``id``, ``domain_id``, ``source_id``; ``pk_view_name`` and ``pk_column_name`` for the side already
    joined; ``fk_view_name``, ``fk_column_name`` and ``view_alias`` for the side being added; ``sort_order``.
``metadata_config``
    ``id``, ``domain_id``, ``source_id``, ``field_name``, ``aggregation_method``, ``calculation``. Alternatively,
    a ``metadata_field_id`` references the ``metadata_field`` table, which supplies the domain, name and method.

``name`` is accepted for ``source_name``, and ``alias`` for ``view_alias``. All-uppercase view and
namespace names are normalized to lowercase.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import replace
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.types import DataType, NullType, StringType

from onefold.domains import DOMAINS, find_domain
from onefold.execution import run_concurrently
from onefold.operators.masking import MASKABLE_TYPES, masked_view
from onefold.operators.resolution import State
from onefold.operators.validation import (
    blaming,
    check_calculations,
    check_edges,
    check_mapping,
)
from onefold.sources.catalog import Catalog
from onefold.specs import Attribute, ConfigError, Domain, Edge, Rule, Source

DOMAINS_TABLE = "domains"
ATTRIBUTES_TABLE = "domain_attributes"
RULES_TABLE = "match_rules"
EDGES_TABLE = "table_links"
CALCULATIONS_TABLE = "metadata_config"
FIELDS_TABLE = "metadata_field"
COLUMN_ALIASES = {"name": "source_name", "alias": "view_alias"}
FIELD_SUFFIX = "_field"

ConfigRow = dict[str, Any]


def load_domain(
    catalog: Catalog,
    domain: Domain | str | int,
    *,
    keep_sources: bool = False,
    config: str | None = None,
) -> Domain:
    """Load a domain from the configuration tables at the ``config`` location, or in the catalog by default.

    ``domain`` is a spec, or the name or id of a built-in or configured domain. With ``keep_sources``, its sources are
    preserved and only their edges and calculations are loaded. Specs for undeclared tables are inferred from the data.
    Each configuration row is validated against the data, and a :class:`ConfigError` identifies the invalid row.
    """
    config_catalog = Catalog(catalog.spark, config) if config else catalog
    domain, source_rows = _load_base_domain(
        catalog, config_catalog, domain, keep_sources
    )
    catalog = replace(catalog, tables=(*catalog.tables, *domain.tables))
    edge_rows, calculation_rows = run_concurrently(
        catalog.spark,
        lambda: _filter_by_domain(
            _read_rows(config_catalog, EDGES_TABLE), EDGES_TABLE, domain.id
        ),
        lambda: _calculation_rows(config_catalog, domain.id),
    )

    sources = {source.id: source for source in domain.sources}
    for row in source_rows:
        with blaming(f"{domain.name}_sources row {row['id']}"):
            check_mapping(catalog, domain, sources[row["id"]])

    state = State.empty(catalog.spark, domain)
    joined_dfs: dict[int, DataFrame] = {}
    for row in sorted(
        edge_rows, key=lambda row: (row["sort_order"] is None, row["sort_order"] or 0)
    ):
        with blaming(f"{EDGES_TABLE} row {row['id']}"):
            source = _owner(row, sources)
            sources[source.id] = replace(
                source, edges=(*source.edges, _edge_from_row(row, source))
            )
            joined_dfs[source.id] = check_edges(catalog, sources[source.id], state)

    rollups: dict[str, str] = {}
    for row in calculation_rows:
        with blaming(f"{CALCULATIONS_TABLE} row {row['id']}"):
            source = _owner(row, sources)
            name, method = (
                _required_value(row, "field_name").lower(),
                _required_value(row, "aggregation_method").lower(),
            )
            if name in source.calculations:
                raise ConfigError(f"source {source.name} already calculates {name}")
            if rollups.setdefault(name, method) != method:
                raise ConfigError(f"another row rolls {name} up by {rollups[name]}")
            if source.id not in joined_dfs:
                joined_dfs[source.id] = check_edges(catalog, source, state)
            calculation = {name: _required_value(row, "calculation")}
            check_calculations(joined_dfs[source.id], domain, calculation, rollups)
            sources[source.id] = replace(
                source, calculations={**source.calculations, **calculation}
            )

    tables_by_name = {table.name: table for table in domain.tables}
    for view in (view for source in sources.values() for view in source.views.values()):
        table = catalog.describe(view)
        tables_by_name.setdefault(
            table.name, replace(table, schema=catalog.table(view).schema.toDDL())
        )
    return replace(
        domain,
        sources=tuple(sources.values()),
        tables=tuple(tables_by_name.values()),
        rollups=rollups,
    )


def _load_base_domain(
    catalog: Catalog,
    config_catalog: Catalog,
    domain: Domain | str | int,
    keep_sources: bool,
) -> tuple[Domain, list[ConfigRow]]:
    """Return the domain (columns, rules and sources, but no edges or calculations) and its source config rows."""
    domain_kwargs = _base_domain_settings(config_catalog, domain)
    is_builtin = bool(domain_kwargs["sources"])

    def read_optional_rows(table: str) -> list[ConfigRow]:
        return (
            _filter_by_domain(
                _read_rows(config_catalog, table), table, domain_kwargs["id"]
            )
            if config_catalog.has(table)
            else []
        )

    for row in read_optional_rows(ATTRIBUTES_TABLE):
        with blaming(f"{ATTRIBUTES_TABLE} row {row['id']}"):
            attribute = Attribute(
                _required_value(row, "name").lower(),
                _required_value(row, "data_type"),
                row.get("tag") or None,
            )
            validation_df = catalog.spark.sql(
                f"SELECT cast(NULL AS {attribute.data_type}) AS {attribute.name}"
            )
            if attribute.tag:
                masked_view(validation_df, {attribute.name: attribute.tag})
            domain_kwargs["derived" if row.get("derived") else "attributes"] += (
                attribute,
            )

    sources_table = f"{domain_kwargs['name']}_sources"
    source_rows = [] if keep_sources else _read_rows(config_catalog, sources_table)
    sources = [
        replace(source, edges=(), calculations={})
        for source in domain_kwargs["sources"]
        if keep_sources
    ]
    declared_names = {attribute.name for attribute in domain_kwargs["attributes"]}
    inferred_types = {}
    for row in source_rows:
        with blaming(f"{sources_table} row {row['id']}"):
            source = _source_from_row(row)
            if is_builtin:
                _require_attributes(source.mapping, domain_kwargs["attributes"])
            for name, data_type in _infer_attribute_types(
                catalog, source, source.mapping.keys() - declared_names
            ):
                if inferred_types.setdefault(name, data_type) != data_type:
                    raise ConfigError(
                        f"sources disagree on the type of {name}; declare it in {ATTRIBUTES_TABLE}"
                    )
            if any(source.name == other.name for other in sources):
                raise ConfigError(f"source name {source.name} is taken")
            sources.append(source)
    undeclared_names = dict.fromkeys(
        name
        for row in source_rows
        for name in _attribute_fields(row)
        if name not in declared_names
    )
    domain_kwargs["attributes"] += tuple(
        _inferred_attribute(name, inferred_types.get(name, StringType()))
        for name in undeclared_names
    )

    mapped_names = {name for source in sources for name in source.mapping}
    for row in read_optional_rows(RULES_TABLE):
        with blaming(f"{RULES_TABLE} row {row['id']}"):
            key_columns = tuple(
                column.strip().lower()
                for column in _required_value(row, "key_columns").split(",")
            )
            if unmapped_names := sorted(set(key_columns) - mapped_names):
                raise ConfigError(
                    f"{unmapped_names} are not attributes that any source maps"
                )
            domain_kwargs["rules"] += (
                Rule(
                    _required_value(row, "name"),
                    key_columns,
                    row.get("seeds_when") or "true",
                ),
            )
    return (
        Domain(**domain_kwargs | {"sources": tuple(sources), "rollups": {}}),
        source_rows,
    )


def _infer_attribute_types(
    catalog: Catalog, source: Source, names: Iterable[str]
) -> Iterator[tuple[str, DataType]]:
    """Yield each attribute name with the type inferred from its source expression, skipping untyped nulls."""
    for name in sorted(names):
        [field] = catalog.table(source.view).selectExpr(source.mapping[name]).schema
        if field.dataType != NullType():
            yield name, field.dataType


def _inferred_attribute(name: str, data_type: DataType) -> Attribute:
    """Build the spec for an undeclared attribute. It may contain PII, so it is masked if its type supports masking."""
    return Attribute(
        name,
        data_type.simpleString(),
        "DEFAULT" if isinstance(data_type, MASKABLE_TYPES) else None,
    )


def _base_domain_settings(
    catalog: Catalog, domain: Domain | str | int
) -> dict[str, Any]:
    """Return the settings of a spec or built-in domain, or empty defaults for a custom domain in the domains table."""
    if not isinstance(domain, Domain) and catalog.has(DOMAINS_TABLE):
        for row in _read_rows(catalog, DOMAINS_TABLE):
            with blaming(f"{DOMAINS_TABLE} row {row['id']}"):
                identifiers = {
                    "id": int(row["id"]),
                    "name": _required_value(row, "name").lower(),
                }
            if domain in identifiers.values():
                defaults = dict.fromkeys(
                    ("attributes", "derived", "rules", "sources"), ()
                )
                return (
                    next(
                        (
                            vars(builtin)
                            for builtin in DOMAINS
                            if builtin.name == identifiers["name"]
                        ),
                        defaults,
                    )
                    | identifiers
                )
    return dict(vars(find_domain(domain)))


def _read_rows(catalog: Catalog, name: str) -> list[ConfigRow]:
    """Collect a configuration table's rows, sorted by id, with lowercase column names."""
    with blaming(name):
        df = catalog.table(name)
        rows = [row.asDict() for row in df.toDF(*map(str.lower, df.columns)).collect()]
        rows = [
            {
                COLUMN_ALIASES[column]: row[column]
                for column in COLUMN_ALIASES
                if column in row
            }
            | row
            for row in rows
        ]
        return sorted(rows, key=lambda row: _required_value(row, "id"))


def _filter_by_domain(
    rows: list[ConfigRow], table: str, domain_id: int
) -> list[ConfigRow]:
    """Return the rows for one domain. Raise if a row has no ``domain_id``, since it could belong to this domain."""
    for row in rows:
        with blaming(f"{table} row {row['id']}"):
            _required_value(row, "domain_id")
    return [row for row in rows if row["domain_id"] == domain_id]


def _calculation_rows(catalog: Catalog, domain_id: int) -> list[ConfigRow]:
    """Return a domain's calculation rows, joined to their field definitions if those are in a separate table."""
    rows = _read_rows(catalog, CALCULATIONS_TABLE)
    if "metadata_field_id" not in map(
        str.lower, catalog.table(CALCULATIONS_TABLE).columns
    ):
        return _filter_by_domain(rows, CALCULATIONS_TABLE, domain_id)

    fields = _read_rows(catalog, FIELDS_TABLE)
    field_ids = {field["id"] for field in fields}
    domain_fields = {
        f["id"]: f for f in _filter_by_domain(fields, FIELDS_TABLE, domain_id)
    }
    for row in rows:
        if row["metadata_field_id"] not in field_ids:
            raise ConfigError(
                f"{CALCULATIONS_TABLE} row {row['id']}: there is no field {row['metadata_field_id']}"
            )
    if unused_ids := domain_fields.keys() - {row["metadata_field_id"] for row in rows}:
        raise ConfigError(
            f"{FIELDS_TABLE} row {min(unused_ids)}: no source calculates this field"
        )
    return [
        row | domain_fields[row["metadata_field_id"]] | {"id": row["id"]}
        for row in rows
        if row["metadata_field_id"] in domain_fields
    ]


def _require_attributes(names: Iterable[str], attributes: Iterable[Attribute]) -> None:
    if unknown := sorted(set(names) - {attribute.name for attribute in attributes}):
        raise ConfigError(
            f"{unknown} are not attributes of the domain; add them to {ATTRIBUTES_TABLE}"
        )


def _required_value(row: ConfigRow, column: str) -> Any:
    if row.get(column) in (None, ""):
        raise ConfigError(f"{column} is missing")
    return row[column]


def _owner(row: ConfigRow, sources: dict[int, Source]) -> Source:
    source_id = _required_value(row, "source_id")
    if source_id not in sources:
        raise ConfigError(f"there is no source {source_id}")
    return sources[source_id]


def _view_name(namespace: str | None, name: str) -> str:
    return ".".join(
        part.lower() if part.isupper() else part for part in (namespace, name) if part
    )


def _attribute_fields(row: ConfigRow) -> dict[str, str | None]:
    """Map attribute names to the SQL expressions in a source row's ``<name>_field`` columns."""
    fields = {
        name.removesuffix(FIELD_SUFFIX): sql
        for name, sql in row.items()
        if name.endswith(FIELD_SUFFIX)
    }
    return {
        name: sql
        for name, sql in fields.items()
        if name not in ("uid", "last_modified_ts")
    }


def _source_from_row(row: ConfigRow) -> Source:
    filter_sql = re.sub(
        r"^\s*AND\b", "", row.get("root_table_filter") or "", flags=re.IGNORECASE
    ).strip()
    return Source(
        id=int(row["id"]),
        name=_required_value(row, "source_name"),
        view=_view_name(
            row.get("root_table_schema"), _required_value(row, "root_view_name")
        ),
        uid=_required_value(row, "uid_field"),
        modified=_required_value(row, "last_modified_ts_field"),
        mapping={name: sql for name, sql in _attribute_fields(row).items() if sql},
        priority=row.get("priority"),
        enabled=row.get("enabled") is True,
        admits=filter_sql or None,
        unmatchable=row.get("unmatchable_logic") or None,
    )


def _edge_from_row(row: ConfigRow, source: Source) -> Edge:
    namespace = source.view.rpartition(".")[0]
    return Edge(
        parent=_view_name(namespace, _required_value(row, "pk_view_name")),
        parent_column=_required_value(row, "pk_column_name"),
        view=_view_name(namespace, _required_value(row, "fk_view_name")),
        column=_required_value(row, "fk_column_name"),
        alias=row.get("view_alias") or None,
    )
