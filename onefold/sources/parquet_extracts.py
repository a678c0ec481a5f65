"""Ingest extracts delivered as Parquet files, handling schema drift between files."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from onefold.functions.frames import create_literal_df, union_all
from onefold.sources.catalog import missing_columns
from onefold.sources.files import verbatim
from onefold.sources.footers import FileSchemas
from onefold.sources.intake import (
    load_new_files,
    route_by_status,
    with_validation_errors,
)
from onefold.sources.store import Append, Change, Snapshot, TableStore
from onefold.specs import Table

PARQUET_FILE_PATTERN = r"\.(?i:parquet|parq)\z"
REJECTED_FILES_SCHEMA = "path string, reason string, missing_columns array<string>"

_log = logging.getLogger(__name__)


def rejected_files_table_name(table: Table) -> str:
    return f"{table.name}_refused_files"


def load_parquet_files(store: TableStore, folder: str, table: Table) -> Snapshot:
    """Append the folder's new Parquet files to the raw table, without introducing nulls or altering values.

    Columns are matched by name, regardless of order or case, and extra columns are ignored. All footers are validated
    before any rows are read. A file is rejected entirely and recorded in ``<table>_refused_files``, with the
    ``reason``, if it has ``missing_columns`` or is ``unreadable``. Rows of accepted files go to ``<table>_quarantine``
    if :func:`~onefold.sources.intake.with_validation_errors` flags them. Nulls are always valid, and duplicates are kept.

    Each file is ingested once (see :func:`~onefold.sources.intake.load_new_files`); a corrected file counts as new.
    """
    return load_new_files(
        store,
        folder,
        table,
        PARQUET_FILE_PATTERN,
        partial(_load_files, store.spark, table),
    )


def read_rejected_rows(snapshot: Snapshot, table: Table) -> DataFrame:
    """Read the rows of rejected files that are still missing a column. The files must still exist.

    The result has the quarantine schema, with ``status`` ``refused`` and the first missing column in ``faulty_column``.
    """
    spark, rejected_dfs = snapshot.spark, []
    schema_groups, _ = FileSchemas(
        snapshot.read(rejected_files_table_name(table)).select("path").distinct()
    ).groups()
    for df in map(partial(_scan, spark), schema_groups):
        if missing := missing_columns(df, table):
            rejected_dfs.append(
                with_validation_errors(df, table).withColumn(
                    "faulty_column", F.lit(missing[0])
                )
            )
    return union_all([_empty_extract(spark, table), *rejected_dfs]).withColumn(
        "status", F.lit("refused")
    )


def _load_files(
    spark: SparkSession, table: Table, paths: list[str]
) -> dict[str, Change]:
    schema_groups, unreadable_paths = FileSchemas(
        create_literal_df(spark, zip(paths), "path string")
    ).groups()
    rejections = [(path, "unreadable", []) for path in unreadable_paths]
    accepted_dfs = [_empty_extract(spark, table)]
    for group_paths in schema_groups:
        df = _scan(spark, group_paths)
        if missing := missing_columns(df, table):
            rejections += [(path, "missing_columns", missing) for path in group_paths]
        else:
            accepted_dfs.append(with_validation_errors(df, table))
    for rejection in rejections:
        _log.warning("refusing %s: %s %s", *rejection)
    df = union_all(accepted_dfs).withColumn(
        "status", F.expr("if(faulty_column IS NULL, 'loaded', 'quarantined')")
    )
    return {
        **route_by_status(df, table),
        rejected_files_table_name(table): Append(
            create_literal_df(spark, rejections, REJECTED_FILES_SCHEMA)
        ),
    }


def _scan(spark: SparkSession, paths: list[str]) -> DataFrame:
    return spark.read.parquet(*map(verbatim, paths))


def _empty_extract(spark: SparkSession, table: Table) -> DataFrame:
    return with_validation_errors(
        create_literal_df(spark, [], "_metadata struct<file_path: string>"), table
    )
