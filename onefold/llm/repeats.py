"""Detection of the few duplicate keys among the very large number generated from a corpus."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from onefold.llm.arrays import binary_array, flatten_binary_array, run_start_mask
from onefold.llm.tasks import (
    Columns,
    arrow_schema,
    map_groups,
    map_texts,
    slice_by_bytes,
)

BUCKET_ROWS = 500_000
SENDING_BATCH_BYTES = 8 << 20


def with_repeated_keys(
    texts: DataFrame,
    generate_rows: Callable[[pa.RecordBatch], Columns],
    schema: str,
    expected_rows: float,
) -> DataFrame:
    """Apply ``generate_rows`` to batches of ``texts`` and return the rows whose ``key`` occurs more than once.

    ``key`` must be a 64-bit hash and all columns must be numeric. Because of the row volume, rows are shuffled as
    packed arrays, one per batch and hash bucket. A key that repeats within a batch is a known duplicate, so only
    one of its rows goes to the key's bucket. The rest are salted evenly across buckets to avoid hot keys.

    ``texts`` must be materialized so that a retried task sees the same batches.
    """
    dtypes = {
        field.name: field.type.to_pandas_dtype() for field in arrow_schema(schema)
    }
    num_buckets = int(expected_rows // BUCKET_ROWS) + 1

    def pack_batch(batch: pa.RecordBatch) -> Columns:
        parts = [
            generate_rows(batch[row_slice])
            for row_slice in slice_by_bytes(batch["text"])
        ]
        cols = {
            name: np.concatenate([part[name].astype(dtype) for part in parts])
            for name, dtype in dtypes.items()
        }
        cols["known"], needs_salt = _duplicate_key_masks(cols["key"])
        bucket_ids = (
            cols["key"] + needs_salt * np.arange(len(needs_salt))
        ) % num_buckets
        order = np.argsort(
            bucket_ids.astype(np.min_scalar_type(num_buckets)), kind="stable"
        )
        starts = np.flatnonzero(run_start_mask(bucket_ids[order]))
        packed = {
            name: binary_array(values[order], np.append(starts, len(order)))
            for name, values in cols.items()
        }
        return {"bucket": bucket_ids[order[starts]], **packed}

    def find_duplicates(bucket: pa.Table) -> Columns:
        def unpack_column(name: str, dtype: type) -> np.ndarray:
            return flatten_binary_array(bucket[name].combine_chunks())[0].view(dtype)

        is_duplicate = (
            unpack_column("known", np.bool_)
            | _duplicate_key_masks(unpack_column("key", np.int64))[0]
        )
        return {
            name: unpack_column(name, dtype)[is_duplicate]
            for name, dtype in dtypes.items()
        }

    packed_schema = ", ".join(
        ["bucket bigint", *(f"{name} binary" for name in (*dtypes, "known"))]
    )
    return map_groups(
        map_texts(texts, pack_batch, packed_schema, SENDING_BATCH_BYTES),
        ["bucket"],
        find_duplicates,
        schema,
    )


def _duplicate_key_masks(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of all rows with a duplicate key, and the same mask excluding one row per key."""
    order = np.argsort(keys)
    equals_previous = ~run_start_mask(keys[order])
    is_duplicate, is_redundant = np.zeros((2, len(keys)), bool)
    is_duplicate[order[equals_previous | np.roll(equals_previous, -1)]] = True
    is_redundant[order[equals_previous]] = True
    return is_duplicate, is_redundant
