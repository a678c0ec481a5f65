"""Helpers for running vectorized text processing in Spark tasks, in batches of bounded byte size."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from onefold.execution import ship_package
from onefold.llm.arrays import lengths_to_bounds, run_start_mask

BATCH_BYTES = 1 << 20

Columns = Mapping[str, Any]
Rows = Iterable[tuple]


def text_bytes() -> Column:
    """Return the ``text`` column as UTF-8 bytes, treating null as empty."""
    return F.coalesce(F.col("text"), F.lit("")).cast("binary").alias("text")


def arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))


def slice_by_bytes(texts: pa.Array, batch_bytes: int = BATCH_BYTES) -> Iterator[slice]:
    """Split rows into consecutive slices of at most ``batch_bytes``, not counting the last text in each slice."""
    starts = lengths_to_bounds(pc.binary_length(texts).to_numpy())[:-1]
    slice_starts = np.flatnonzero(run_start_mask(starts // batch_bytes)).tolist()
    return (slice(*bounds) for bounds in pairwise([*slice_starts, len(texts)]))


def numpy_columns(table: pa.Table | pa.RecordBatch, *names: str) -> list[np.ndarray]:
    return [table[name].to_numpy(zero_copy_only=False) for name in names]


def annotate(
    docs: DataFrame,
    func: Callable[..., Rows],
    schema: str,
    *extra_cols: Column,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Add the columns in ``schema`` using an Arrow UDF, replacing existing columns with the same names.

    ``func`` takes a list of UTF-8 texts plus one list per column in ``extra_cols``, and returns one tuple per text.
    Other columns stay in the JVM.
    """
    ship_package(docs.sparkSession)
    result_type = pa.struct(arrow_schema(schema))

    def annotate_batch(*columns: pa.Array) -> pa.Array:
        chunks = []
        for row_slice in slice_by_bytes(columns[0], batch_bytes):
            chunks.append(
                pa.array(
                    list(func(*(column[row_slice].to_pylist() for column in columns))),
                    result_type,
                )
            )
        return pa.chunked_array(chunks, result_type).combine_chunks()

    result_col = F.arrow_udf(annotate_batch, schema)(text_bytes(), *extra_cols)
    return docs.withColumns(
        {field.name: result_col[field.name] for field in result_type}
    )


def map_texts(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Map size-bounded record batches to output columns with ``func``. ``text`` must be binary and non-null."""
    ship_package(df.sparkSession)
    result_schema = arrow_schema(schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slice_by_bytes(batch["text"], batch_bytes):
                yield pa.RecordBatch.from_pydict(func(batch[row_slice]), result_schema)

    return df.mapInArrow(process_batches, schema)


def map_groups(
    df: DataFrame,
    group_cols: Iterable[str],
    func: Callable[[pa.Table], Columns],
    schema: str,
) -> DataFrame:
    """Map each group to output columns with ``func``. The caller must ensure that group sizes are bounded."""
    ship_package(df.sparkSession)
    result_schema = arrow_schema(schema)

    def process_group(group: pa.Table) -> pa.Table:
        return pa.Table.from_pydict(func(group), result_schema)

    return df.groupBy(*group_cols).applyInArrow(process_group, schema)
