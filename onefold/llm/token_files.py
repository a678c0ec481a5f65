"""Read and write a corpus as one token stream in compact binary files. See :mod:`onefold.llm.token_format` for the layout."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from onefold.execution import ship_package, repartition_by_key
from onefold.llm.arrays import binary_array
from onefold.llm.prefix_sums import with_prefix_sums
from onefold.llm.scratch import ScratchSpace
from onefold.llm.tasks import text_bytes, slice_by_bytes
from onefold.llm.token_format import TokenFile, serialize_token_file
from onefold.llm.word_encoder import WordEncoder
from onefold.sources.files import Folder, arrow_file_system

IDS_PER_FILE = 4 << 20
ENCODING_BATCH_BYTES = 16 << 20
INDEX_FILE = "index.parquet"
INDEX_SCHEMA = "file string, first_doc_id bigint, last_doc_id bigint, n_docs bigint, size bigint, n_bytes bigint"
DOCUMENT_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, token_ids binary"

EncodedBatch = tuple[pa.Array, np.ndarray, np.ndarray]


def write_token_files(
    docs: DataFrame,
    location: str,
    *,
    end_id: int,
    tokenizer: str | None = None,
    file_ids: int = IDS_PER_FILE,
) -> DataFrame:
    """Tokenize each ``text``, append the EOS token ``end_id``, and write the token ids in ascending ``doc_id`` order.

    ``tokenizer`` is the path to a ``tokenizers`` file; see :class:`WordEncoder`. Texts are range-partitioned (the only
    shuffle) and sorted, and each task writes its partition as Simple-8b files of about ``file_ids`` tokens. Documents
    never span files, and file names sort in stream order.

    ``location`` must be empty and on a file system that Arrow can open from every executor. The ``index.parquet`` table
    is written there last and returned. It lists each ``file`` with its ``start`` offset in the stream, ``n_tokens``,
    ``n_docs``, ``n_bytes``, and first and last document ids. Task retries are idempotent: they write the same files,
    each committed by renaming a temporary file.

    A null, empty or blank text produces only ``end_id``, and each text must fit in a task's memory. Null ids sort
    first, ties are broken by text hash, and duplicate rows are all written. Empty input produces an empty index.
    Other columns are ignored.
    """
    spark = docs.sparkSession
    folder = Folder(docs.sparkSession, location)
    if folder.find("*"):
        raise FileExistsError(f"{location} is not empty")
    encoder = spark.sparkContext.broadcast(WordEncoder(tokenizer, end_id))
    folder.ensure_exists()
    ship_package(spark)

    input_df = docs.select(
        F.col("doc_id").cast("bigint"),
        text_bytes(),
        F.spark_partition_id().alias("origin"),
    )
    sort_keys = ("doc_id", F.xxhash64("text"), "origin")
    sorted_df = (
        input_df.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .drop("origin")
    )
    with ScratchSpace(spark) as scratch:
        files = scratch.table(
            sorted_df.mapInArrow(
                partial(_write_range, encoder, folder.uri, file_ids), INDEX_SCHEMA
            ),
            "files",
        )
        index, _ = with_prefix_sums(files, ["file"])
    index = index.drop("rows_before").withColumnsRenamed(
        {"size": "n_tokens", "size_before": "start"}
    )
    index.write.parquet(f"{location}/{INDEX_FILE}")
    return spark.read.parquet(f"{location}/{INDEX_FILE}")


def read_token_files(spark: SparkSession, location: str) -> DataFrame:
    """Read the documents written by :func:`write_token_files`. A corrupt or missing file fails the job.

    The columns are ``doc_id``; ``start``, the document's token offset in the stream; ``n_tokens``, including the EOS
    token; and ``token_ids`` as little-endian unsigned 32-bit integers.
    """
    ship_package(spark)
    files = repartition_by_key(
        spark.read.parquet(f"{location}/{INDEX_FILE}").select("file", "start")
    )
    return files.mapInArrow(
        partial(_read_files, Folder(spark, location).uri), DOCUMENT_SCHEMA
    )


def _write_range(
    encoder: Broadcast[WordEncoder],
    folder: str,
    file_ids: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    fs, path = arrow_file_system(folder)
    for file_index, file_batches in enumerate(
        _group_into_files(_encoded(encoder.value, batches), file_ids)
    ):
        doc_ids, token_ids, lengths = zip(*file_batches, strict=True)
        doc_ids = pa.concat_arrays(doc_ids)
        token_ids = np.concatenate(token_ids)
        content = serialize_token_file(doc_ids, np.concatenate(lengths), token_ids)
        name = f"tokens-{TaskContext.get().partitionId():08d}-{file_index:06d}.s8b"
        temp_name = f".{uuid.uuid4().hex}.draft"
        with fs.open_output_stream(f"{path}/{temp_name}") as stream:
            stream.write(content)
        fs.move(f"{path}/{temp_name}", f"{path}/{name}")
        file_stats = {
            "n_docs": [len(doc_ids)],
            "size": [len(token_ids)],
            "n_bytes": [len(content)],
        }
        yield pa.record_batch(
            {
                "file": [name],
                "first_doc_id": doc_ids[:1],
                "last_doc_id": doc_ids[-1:],
                **file_stats,
            }
        )


def _encoded(
    encoder: WordEncoder, batches: Iterator[pa.RecordBatch]
) -> Iterator[EncodedBatch]:
    for batch in batches:
        for row_slice in slice_by_bytes(batch["text"], ENCODING_BATCH_BYTES):
            # Copy the ids, since a zero-copy slice would keep the batch's texts in memory.
            doc_ids = pa.concat_arrays([batch["doc_id"][row_slice]])
            yield doc_ids, *encoder.encode(batch["text"][row_slice])


def _group_into_files(
    encoded_batches: Iterator[EncodedBatch], file_ids: int
) -> Iterator[list[EncodedBatch]]:
    """Yield the batches for each output file, starting a new file once it holds at least ``file_ids`` tokens."""
    file_batches, num_tokens = [], 0
    for batch in encoded_batches:
        file_batches.append(batch)
        num_tokens += len(batch[1])
        if num_tokens >= file_ids:
            yield file_batches
            file_batches, num_tokens = [], 0
    if file_batches:
        yield file_batches


def _read_files(
    folder: str, listed: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, path = arrow_file_system(folder)
    for entry in (entry for batch in listed for entry in batch.to_pylist()):
        with fs.open_input_file(f"{path}/{entry['file']}") as stream:
            try:
                token_file = TokenFile(stream.read())
            except ValueError as error:
                raise ValueError(f"{entry['file']}: {error}") from error
        offsets = token_file.doc_offsets
        doc_spans = {
            "start": entry["start"] + offsets[:-1],
            "n_tokens": np.diff(offsets),
        }
        token_ids = binary_array(token_file.ids(), offsets).cast(pa.binary())
        yield pa.record_batch(
            {"doc_id": token_file.doc_ids, **doc_spans, "token_ids": token_ids}
        )
