"""Group Parquet files by the schemas in their footers.

Spark infers a folder's schema from a single file and fills columns missing from other files with nulls. To detect
schema drift, the executors read every footer first, and files are scanned together only if their schemas match.
"""

from __future__ import annotations

import logging
from collections import defaultdict
from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from onefold.execution import materialize_with_metrics, ship_package
from onefold.sources.files import arrow_file_system, read_binary_files

# A Parquet file starts with these magic bytes and ends with the footer, its 4-byte length, and the magic bytes again.
PARQUET_MAGIC = b"PAR1"

_log = logging.getLogger(__name__)


class FileSchemas:
    """Schema digests (column names and types) of the files listed in a DataFrame's ``path`` column.

    Only footers are read. If Arrow cannot open a file, for example on a file system that only Hadoop supports, Spark
    reads the entire file and passes its trailing bytes to Arrow.
    """

    def __init__(self, files_df: DataFrame) -> None:
        spark = files_df.sparkSession
        ship_package(spark)
        self._files, metrics = _inspect_footers(
            files_df.select("path").coalesce(spark.sparkContext.defaultParallelism)
        )
        self._extremes = {metrics["least"], metrics["greatest"]} - {None}
        if metrics["unread"]:
            _log.warning(
                "reading %d files whole, as their footers cannot be read alone",
                metrics["unread"],
            )
            unread_paths = [
                file.path for file in self._files.filter("layout IS NULL").collect()
            ]
            length_bytes_sql = ", ".join(
                f"substring(content, {offset}, 1)" for offset in range(-5, -9, -1)
            )
            tail_length_sql = f"int(least(length(content), 8 + bigint(conv(hex(concat({length_bytes_sql})), 16, 10))))"
            fallback_df, metrics = _inspect_footers(
                read_binary_files(spark, unread_paths).selectExpr(
                    "path", f"substring(content, -{tail_length_sql})"
                )
            )
            self._files = self._files.filter("layout IS NOT NULL").union(fallback_df)
            self._extremes |= {metrics["least"], metrics["greatest"]} - {None}
        self._all_read = not metrics["unread"]

    @property
    def agree(self) -> bool:
        """Whether all files are Parquet files with the same schema."""
        return self._all_read and len(self._extremes) < 2

    def groups(self) -> tuple[list[list[str]], list[str]]:
        """Return the sorted paths grouped by schema, and the sorted paths of corrupt or non-Parquet files."""
        paths_by_schema = defaultdict(list)
        for file in self._files.collect():
            paths_by_schema[file.layout].append(file.path)
        unreadable_paths = sorted(paths_by_schema.pop(None, []))
        return sorted(map(sorted, paths_by_schema.values())), unreadable_paths


def _inspect_footers(files_df: DataFrame) -> tuple[DataFrame, dict]:
    metric_exprs = {
        "least": "min(layout)",
        "greatest": "max(layout)",
        "unread": "count_if(layout IS NULL)",
    }
    return materialize_with_metrics(
        files_df.mapInArrow(_read_schema_digests, "path string, layout string"),
        metric_exprs,
    )


def _read_schema_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        digests = map(_schema_digest, *(column.to_pylist() for column in batch.columns))
        yield pa.record_batch(
            {"path": batch["path"], "layout": pa.array(digests, pa.string())}
        )


def _schema_digest(path: str, tail: bytes | None = None) -> str | None:
    """Return a digest of the file's column names and types, or None if its footer cannot be read."""
    try:
        if tail is None:
            filesystem, arrow_path = arrow_file_system(path)
            schema = pq.read_metadata(arrow_path, filesystem=filesystem).schema
        else:
            schema = pq.read_metadata(pa.BufferReader(PARQUET_MAGIC + tail)).schema
    except (OSError, pa.ArrowException):
        return None
    column_specs = [
        (column.path, column.physical_type, str(column.logical_type))
        for column in schema
    ]
    return sha256(repr(column_specs).encode()).hexdigest()
