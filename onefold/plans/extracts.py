"""Jobs on the raw layer."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame

from onefold.operators.snapshot import compare_delivery, get_latest_versions
from onefold.operators.staging import conform_sources
from onefold.reports.sketches import key_sketches
from onefold.sources.catalog import (
    Catalog,
    cast_to_declared_schema,
    current_table_name,
    view_name,
)
from onefold.sources.store import TableStore, Upsert
from onefold.specs import Domain, Table

KEY_SKETCHES = "key_sketches"


def publish_current_views(
    catalog: Catalog, extracts: Iterable[Table]
) -> dict[str, DataFrame]:
    """Register a ``view_<table>`` temp view for each extract and return the views by table name."""
    views = {}
    for table in extracts:
        name = view_name(table)
        catalog.view(name).createOrReplaceTempView(name)
        views[table.name] = catalog.spark.table(name)
    return views


def merge_delivery(store: TableStore, batch: DataFrame, table: Table) -> DataFrame:
    """Upsert a batch of extracted rows into the table's stored current rows and return the result.

    Only rows that are new or supersede their stored version are written, so the cost scales with the batch size, and
    a late or duplicate batch never overwrites newer data. The store can be the input of any job, which reads
    these rows together with any history loaded into the same store.
    """
    snapshot = store.snapshot()
    name = current_table_name(table)
    batch = cast_to_declared_schema(batch, table)
    if name in snapshot:
        updates, _ = compare_delivery(snapshot.read(name), batch, table)
    else:
        updates = get_latest_versions(batch, table)
    return store.commit({name: Upsert(updates, table.key)}).read(name)


def update_key_sketches(
    catalog: Catalog, domain: Domain, store: TableStore
) -> DataFrame:
    """Upsert match key sketches for the domain's sources and return all stored sketches.

    To profile a new source, pass ``domain.only(name)``. The other sources keep their sketches and are not read.
    """
    sketches = key_sketches(conform_sources(catalog, domain), domain)
    return store.commit({KEY_SKETCHES: Upsert(sketches, ("source_id",))}).read(
        KEY_SKETCHES
    )
