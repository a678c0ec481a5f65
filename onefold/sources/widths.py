"""Type widening for integers of up to 38 digits.

Domains declare ids and identifiers as ``bigint``, which is much cheaper to compare and shuffle. Systems that store them
as 38-digit decimals do not need a separate domain: the declared schema is widened to fit the stored schema.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import replace

from pyspark.sql.types import LongType, StructField, StructType

from onefold.functions.casts import WIDE_INTEGER_TYPE, exceeds_64_bits
from onefold.sources.catalog import Catalog
from onefold.sources.state import MASTER, retired_sources
from onefold.sources.store import Snapshot, TableStore
from onefold.specs import Domain, Table


def widen_domain_if_needed(
    catalog: Catalog, domain: Domain, previous: str | None = None
) -> Domain:
    """Apply :func:`widen_domain` if a ``bigint`` column has a wider type in the inputs or the ``previous`` output."""
    for ddl, stored_schema in _input_schemas(catalog, domain, previous):
        wide_cols = {
            column.name.lower()
            for column in stored_schema
            if exceeds_64_bits(column.dataType)
        }
        if wide_cols and any(
            c.name.lower() in wide_cols and c.dataType == LongType()
            for c in StructType.fromDDL(ddl)
        ):
            return widen_domain(domain)
    return domain


def widen_domain(domain: Domain) -> Domain:
    """Widen each ``bigint`` attribute and input column to a 38-digit decimal. Master and link ids stay 64-bit."""
    wide = WIDE_INTEGER_TYPE.simpleString()
    attributes = tuple(
        replace(a, data_type=wide) if a.data_type.lower() == "bigint" else a
        for a in domain.attributes
    )
    return replace(
        domain, attributes=attributes, tables=tuple(map(_widen_table, domain.tables))
    )


def _widen_table(table: Table) -> Table:
    if not table.schema:
        return table
    declared_schema = StructType.fromDDL(table.schema)
    columns = [
        StructField(c.name, WIDE_INTEGER_TYPE) if c.dataType == LongType() else c
        for c in declared_schema
    ]
    return replace(table, schema=StructType(columns).toDDL())


def _input_schemas(
    catalog: Catalog, domain: Domain, previous: str | None
) -> Iterator[tuple[str, StructType]]:
    """Yield the declared DDL and the stored schema of every input to a run."""
    snapshot = (
        TableStore(catalog.spark, previous).snapshot()
        if previous
        else Snapshot(catalog.spark, "")
    )
    for view in domain.without(retired_sources(snapshot)).views:
        if ddl := catalog.describe(view).schema:
            yield from (
                (ddl, stored_schema) for stored_schema in catalog.stored_schemas(view)
            )
    if MASTER in snapshot:
        yield domain.master_schema, StructType.fromJson(snapshot.tables[MASTER].schema)
