"""Shared helpers for raw layer loaders: exactly-once file ingestion, row validation and quarantine."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NullType, StructField, StructType

from onefold.execution import materialize
from onefold.functions.casts import try_exact_cast
from onefold.functions.frames import quoted
from onefold.sources.files import list_file_metadata
from onefold.sources.store import Append, Change, Snapshot, TableStore
from onefold.specs import Table

UNPARSED = "unparsed_row"
FILES_PER_COMMIT = 100_000
IGNORED_FILES_NAMED = 10

_log = logging.getLogger(__name__)


def quarantine_table_name(table: Table) -> str:
    return f"{table.name}_quarantine"


def with_validation_errors(delivered: DataFrame, table: Table) -> DataFrame:
    """Cast a file scan to the declared schema, adding each row's ``source_file`` and validation errors (``faults``).

    Each error records the ``column`` and the original ``value`` that cannot be cast losslessly or is ``too_long``.
    ``faulty_column`` names the first invalid column. Failed casts and columns missing from the files become null;
    overlong strings are not truncated. The scan's ``unparsed_row`` column is passed through.
    """
    input_fields = {field.name.lower(): field for field in delivered.schema}
    cast_columns, errors = [], []
    for target_field in StructType.fromDDL(f"{table.schema}, {UNPARSED} string"):
        field = input_fields.get(
            target_field.name.lower(), StructField("_absent", NullType())
        )
        quoted_name = quoted(field.name)
        cast_sql = try_exact_cast(field, target_field.dataType)
        too_long_sql = (
            f"(length({cast_sql}) > {max_length}) IS TRUE"
            if (max_length := table.widths.get(target_field.name))
            else "false"
        )
        error_details = F.expr(f"cast({quoted_name} AS string) AS value"), F.expr(
            f"{too_long_sql} AS too_long"
        )
        is_invalid = F.expr(
            f"{quoted_name} IS NOT NULL AND ({cast_sql} IS NULL OR {too_long_sql})"
        )
        errors.append(
            F.when(
                is_invalid,
                F.struct(F.lit(target_field.name).alias("column"), *error_details),
            )
        )
        cast_columns.append(F.expr(cast_sql).alias(target_field.name))
    return (
        delivered.select(
            "*",
            F.col("_metadata.file_path").alias("_file"),
            F.lit(None).alias("_absent"),
        )
        .select(
            *cast_columns,
            F.col("_file").alias("source_file"),
            F.array_compact(F.array(*errors)).alias("faults"),
        )
        .withColumn("faulty_column", F.get("faults", 0)["column"])
    )


def route_by_status(rows: DataFrame, table: Table) -> dict[str, Change]:
    """Return changes that append rows with ``status`` ``loaded`` to the raw table and quarantine the rest."""
    rows = materialize(rows)
    declared_columns = map(quoted, StructType.fromDDL(table.schema).names)
    return {
        table.name: Append(rows.filter("status = 'loaded'").select(*declared_columns)),
        quarantine_table_name(table): Append(rows.filter("status != 'loaded'")),
    }


def load_new_files(
    store: TableStore,
    folder: str,
    table: Table,
    names: str,
    load_batch: Callable[[list[str]], Mapping[str, Change]],
) -> Snapshot:
    """Pass new file paths to ``load_batch``, up to ``FILES_PER_COMMIT`` at a time, and commit the changes it returns.

    A file is identified by its path, size and modification time, which are recorded in the same commit as its rows.
    Each file is therefore ingested exactly once, and an overwritten file is treated as new. Files whose paths do not
    match the regular expression ``names`` are skipped with a warning.
    """
    snapshot = store.snapshot()
    file_log_table = f"{table.name}_files"
    files_df = list_file_metadata(store.spark, [folder])
    matches_pattern = F.col("path").rlike(names)
    if ignored_paths := [
        file.path
        for file in files_df.filter(~matches_pattern).take(IGNORED_FILES_NAMED)
    ]:
        _log.warning(
            "ignoring %d files of other kinds, such as %s",
            files_df.filter(~matches_pattern).count(),
            ignored_paths,
        )

    while True:
        new_files_df = (
            files_df.join(snapshot.read(file_log_table), files_df.columns, "left_anti")
            if file_log_table in snapshot
            else files_df
        )
        batch_df = materialize(
            new_files_df.filter(matches_pattern).limit(FILES_PER_COMMIT)
        )
        paths = [file.path for file in batch_df.collect()]
        if paths:
            snapshot = store.commit(
                {**load_batch(paths), file_log_table: Append(batch_df)}
            )
        if len(paths) < FILES_PER_COMMIT:
            return snapshot
