"""Share data with downstream readers, masking PII where required. Joins always use unmasked values."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from onefold.functions.frames import quoted
from onefold.operators.masking import MaskPolicy, Reader, masked_view
from onefold.operators.resolution import State
from onefold.reports.activity import with_master_id
from onefold.sources.files import Folder
from onefold.sources.store import Replace, Snapshot, TableStore
from onefold.specs import Domain, Source

ACTIVITY = "activity"
ACTIVITY_TAGS = {
    "patient_id": "DEFAULT_KEEPLENGTH",
    "clinician_name": "DEFAULT_INITIAL",
    "notes": "DEFAULT",
    "actual_date": "DEFAULT_DATE",
}


def expose_tables(snapshot: Snapshot, database: str) -> None:
    """Expose each published table as a ``<database>.<table>`` view that any Spark SQL session can query.

    The views are persistent and point at the files of one commit, so call this again after each run. Replacement is
    atomic per view, but not across views. No masking is applied, so restrict access to unmasked tables accordingly.
    """
    names = [name for name in snapshot.tables if "/" not in name]
    create_persistent_views(
        snapshot.spark,
        database,
        {name: build_table_sql(snapshot, name) for name in names},
    )


def create_persistent_views(
    spark: SparkSession, database: str, views: Mapping[str, str]
) -> None:
    """Create or replace persistent views from a mapping of view name to SQL."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {quoted(database)}")
    for name, sql in views.items():
        spark.sql(f"CREATE OR REPLACE VIEW {quoted(database)}.{quoted(name)} AS {sql}")


def build_table_sql(snapshot: Snapshot, name: str) -> str:
    """Build SQL that unions a stored table's folders and applies its patches in order as upserts by key."""
    table = snapshot.tables[name]
    df = snapshot.read(name)
    root = Folder(snapshot.spark, snapshot.location).uri
    # Cast partition columns explicitly, because Spark infers their types from the folder names.
    cast_exprs = {
        c: f"cast({quoted(c)} AS {data_type}) AS {quoted(c)}"
        for c, data_type in df.dtypes
    }
    columns = ", ".join(
        cast_exprs[column] if column in table.partition_by else quoted(column)
        for column in cast_exprs
    )
    files = df.inputFiles()

    def build_scan_sql(folder: str) -> str:
        return f"SELECT {columns} FROM parquet.{quoted(f'{root}/{folder}')}"

    null_columns = ", ".join(
        f"cast(NULL AS {data_type}) AS {quoted(column)}"
        for column, data_type in df.dtypes
    )
    non_empty_folders = [
        folder for folder in table.folders if any(folder in file for file in files)
    ]
    sql = (
        " UNION ALL ".join(map(build_scan_sql, non_empty_folders))
        or f"SELECT {null_columns} WHERE false"
    )
    join_condition = " AND ".join(
        f"old.{quoted(column)} <=> new.{quoted(column)}" for column in table.key
    )
    for patch in map(build_scan_sql, table.patches):
        sql = f"SELECT old.* FROM ({sql}) AS old ANTI JOIN ({patch}) AS new ON {join_condition} UNION ALL {patch}"
    return sql


def publish_masked_master(
    master: DataFrame,
    domain: Domain,
    view_name: str,
    reader: Reader = Reader(),
    policy: MaskPolicy = MaskPolicy(),
) -> DataFrame:
    """Register the master table, masked for ``reader``, as the temp view ``view_name``. Stored data is unchanged."""
    masked_view(
        master, domain.tags, reader=reader, policy=policy
    ).createOrReplaceTempView(view_name)
    return master.sparkSession.table(view_name)


def build_masked_activity(
    appointments: DataFrame, source: Source, state: State
) -> Replace:
    """Build a table replacement of current appointments, keyed by master, with PII masked and partitioned by year."""
    return rekey_activity_by_master(masked_appointments(appointments), source, state)


def masked_appointments(appointments: DataFrame) -> DataFrame:
    """Mask appointment PII. This is the stateless step of :func:`build_masked_activity`.

    Do not expose the result to readers: each row still contains its unmasked ``uid``.
    """
    activity = appointments.select(
        F.col("id").alias("appointment_id"),
        F.col("patient_id").alias("uid"),
        F.year("actual_date").alias("actual_year"),
        *ACTIVITY_TAGS,
        "cancelled",
    )
    return masked_view(activity.withMetadata("uid", {}), ACTIVITY_TAGS)


def rekey_activity_by_master(
    masked_df: DataFrame, source: Source, state: State
) -> Replace:
    """Replace ``uid`` with ``master_id`` in the output of :func:`masked_appointments` and partition it by year."""
    columns = ["master_id" if name == "uid" else name for name in masked_df.columns]
    activity = with_master_id(masked_df, "uid", source, state).select(*columns)
    return Replace(activity.hint("rebalance", "actual_year"), ("actual_year",))


def export_activity(
    appointments: DataFrame,
    source: Source,
    state: State,
    store: TableStore,
    database: str | None = None,
) -> DataFrame:
    """Publish the output of :func:`build_masked_activity`.

    If ``database`` is given, expose the latest export to external readers as ``<database>.activity``.
    No other table in the store is exposed.
    """
    snapshot = store.commit(
        {ACTIVITY: build_masked_activity(appointments, source, state)}
    )
    if database:
        expose_tables(
            replace(snapshot, tables={ACTIVITY: snapshot.tables[ACTIVITY]}), database
        )
    return snapshot.read(ACTIVITY)
