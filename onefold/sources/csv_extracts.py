"""Ingest extracts delivered as CSV files."""

from __future__ import annotations

import uuid
from collections import defaultdict

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from onefold.functions.frames import quoted, union_all
from onefold.sources.files import path_of, verbatim
from onefold.sources.intake import (
    UNPARSED,
    load_new_files,
    route_by_status,
    with_validation_errors,
)
from onefold.sources.store import Change, Snapshot, TableStore
from onefold.specs import Table

# Expected input format. An unquoted empty field is null; a quoted empty field is an empty string.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
CSV_FILE_PATTERN = r"\.(?i:csv)(\.(gz|bz2|deflate|lz4|snappy|zst))?\z"


def read_extract_files(
    spark: SparkSession, paths: list[str], table: Table, **options: str
) -> DataFrame:
    """Parse CSV files with the declared schema, adding a ``status`` and validation errors to each row.

    The status is ``loaded`` or the first applicable rejection reason: ``malformed``, ``null_<column>`` for a missing
    key or extraction time, or ``too_long``. A malformed row has a field that cannot be parsed as its declared type, or
    the wrong number of fields, in which case its raw text is in ``unparsed_row``. The read fails if a file's header
    does not match the declared columns. Embedded line breaks are preserved, so files are not splittable: deliver a
    large extract as multiple files. Each file's line ending (LF or CRLF) is detected from its header.

    ``options`` override the default CSV reader options.
    """
    column_names = StructType.fromDDL(table.schema).names
    crlf_paths = _files_with_crlf(spark, paths, column_names)
    paths_by_line_ending = defaultdict(list)
    for path in paths:
        paths_by_line_ending[path.removeprefix("file:") in crlf_paths].append(path)
    raw_dfs = (
        _fields(spark, group_paths, column_names, is_crlf, options)
        for is_crlf, group_paths in paths_by_line_ending.items()
    )
    return union_all(with_validation_errors(df, table) for df in raw_dfs).withColumn(
        "status", _status_column(table)
    )


def load_extract_files(
    store: TableStore, folder: str, table: Table, **options: str
) -> Snapshot:
    """Append the folder's new CSV files to the raw table, routing invalid rows to its quarantine table.

    File names must end in ``.csv`` (case-insensitive), with an optional compression suffix. Each file is ingested
    exactly once; see :func:`~onefold.sources.intake.load_new_files`.
    """

    def load_batch(paths: list[str]) -> dict[str, Change]:
        return route_by_status(
            read_extract_files(store.spark, paths, table, **options), table
        )

    return load_new_files(store, folder, table, CSV_FILE_PATTERN, load_batch)


def _files_with_crlf(
    spark: SparkSession, paths: list[str], column_names: list[str]
) -> set[str]:
    header_pattern = (
        r"(?i)\A\W*" + r"\W+".join(rf"\Q{name}\E" for name in column_names) + r"\W*\r\z"
    )
    lines_df = spark.read.text(list(map(verbatim, paths)), lineSep="\n")
    crlf_files_df = lines_df.filter(
        F.endswith("value", F.lit("\r")) & F.col("value").rlike(header_pattern)
    ).select("_metadata.file_path")
    return {
        path_of(uri).removeprefix("file:")
        for (uri,) in crlf_files_df.distinct().collect()
    }


def _fields(
    spark: SparkSession,
    paths: list[str],
    column_names: list[str],
    is_crlf: bool,
    options: dict[str, str],
) -> DataFrame:
    """Read CSV files with every column as a string.

    Spark's parser would normalize line endings to LF even inside quoted fields. To preserve them, always use LF as
    the line separator and strip the trailing CR from the last field of CRLF files.
    """
    last_column = column_names[-1] + "\r" * is_crlf
    df = (
        spark.read.schema(
            StructType(
                [
                    StructField(name, StringType())
                    for name in (*column_names[:-1], last_column, UNPARSED)
                ]
            )
        )
        .options(
            **CSV_OPTIONS,
            multiLine=True,
            lineSep="\n",
            enforceSchema=is_crlf,
            columnNameOfCorruptRecord=UNPARSED,
        )
        # Spark applies nullValue to quoted strings too, so use a sentinel that cannot match real data.
        .option("nullValue", uuid.uuid4().hex)
        .options(**options)
        .csv(list(map(verbatim, paths)))
    )
    if not is_crlf:
        return df
    is_blank_line = F.concat_ws(",", *map(quoted, df.columns[:-1])) == "\r"
    df = df.filter(~is_blank_line | F.isnull(UNPARSED))
    return df.withColumn(
        column_names[-1],
        F.regexp_replace(F.nullif(quoted(last_column), F.lit("\r")), r"\r\z", ""),
    )


def _status_column(table: Table) -> Column:
    status = F.when(
        F.isnotnull(UNPARSED) | F.array_contains("faults.too_long", False), "malformed"
    )
    for column in (*table.key, table.arrival):
        status = status.when(F.isnull(column), f"null_{column}")
    return status.when(F.isnotnull("faulty_column"), "too_long").otherwise("loaded")
