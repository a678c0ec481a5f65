"""The ``.s8b`` token file format, which a training job can memory-map and read without Spark.

All numbers are little-endian, and each section is padded to a multiple of eight bytes::

    header          "S8BTOKS1", then as uint64: documents, blocks, words, escapes, bytes per escape, CRC-32 of the body
    doc_ids         int64 per document
    has_id          byte per document, 0 for a null id
    doc_offsets     int64 per document plus an end offset: token offsets within this file
    word_offsets    uint32 per block plus an end offset
    escape_offsets  uint32 per block plus an end offset
    words           uint64, see :mod:`onefold.llm.simple8b`
    escapes         uint16 or uint32
"""

from __future__ import annotations

import struct
import zlib

import numpy as np
import pyarrow as pa

from onefold.llm import simple8b
from onefold.llm.arrays import lengths_to_bounds

MAGIC = b"S8BTOKS1"
HEADER = struct.Struct("<8s6Q")


def serialize_token_file(
    doc_ids: pa.Array, lengths: np.ndarray, token_ids: np.ndarray
) -> bytes:
    """Serialize documents to ``.s8b`` bytes. ``lengths`` gives the number of ``token_ids`` in each document."""
    encoded = simple8b.encode(token_ids)
    counts = (
        len(doc_ids),
        len(encoded.word_offsets) - 1,
        len(encoded.words),
        len(encoded.escapes),
        token_ids.itemsize,
    )
    arrays = (
        doc_ids.fill_null(0),
        doc_ids.is_valid(),
        lengths_to_bounds(lengths),
        *encoded,
    )
    sections = (
        np.asarray(array, dtype).tobytes()
        for array, (dtype, _) in zip(arrays, _parts(*counts), strict=True)
    )
    body = b"".join(section + bytes(-len(section) % 8) for section in sections)
    return HEADER.pack(MAGIC, *counts, zlib.crc32(body)) + body


class TokenFile:
    """A view over a token file's bytes or memory map. With ``verify``, a checksum mismatch raises ``ValueError``.

    Attributes:
        doc_ids: Document ids in file order.
        doc_offsets: Token offset of each document in the file, followed by the end offset of the last document.
    """

    def __init__(self, content: bytes | memoryview, *, verify: bool = True) -> None:
        content = memoryview(content)
        if len(content) < HEADER.size or content[: len(MAGIC)] != MAGIC:
            raise ValueError("not a token file")
        _, *counts, checksum = HEADER.unpack_from(content)
        if verify and zlib.crc32(content[HEADER.size :]) != checksum:
            raise ValueError("the token file is damaged")
        arrays, offset = [], HEADER.size
        for dtype, count in _parts(*counts):
            arrays.append(np.frombuffer(content, dtype, count, offset))
            offset += arrays[-1].nbytes + -arrays[-1].nbytes % 8
        doc_ids, has_id, self.doc_offsets, *encoded = arrays
        self.doc_ids = pa.array(doc_ids, mask=~has_id)
        self._coded = simple8b.EncodedBlocks(*encoded)

    def __len__(self) -> int:
        return int(self.doc_offsets[-1])

    def ids(self, start: int = 0, stop: int | None = None) -> np.ndarray:
        """Decode the token ids in ``start:stop`` (all by default). The cost is proportional to the slice length."""
        start, stop, _ = slice(start, stop).indices(len(self))
        return simple8b.decode(self._coded, start, max(start, stop))


def _parts(
    n_docs: int, n_blocks: int, n_words: int, n_escapes: int, escape_bytes: int
) -> list[tuple[str, int]]:
    """Return the dtype and element count of each section after the header."""
    doc_sections = [("<i8", n_docs), ("?", n_docs), ("<i8", n_docs + 1)]
    return [
        *doc_sections,
        ("<u4", n_blocks + 1),
        ("<u4", n_blocks + 1),
        ("<u8", n_words),
        (f"<u{escape_bytes}", n_escapes),
    ]
