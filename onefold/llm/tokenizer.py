"""Byte-level BPE vocabulary loading and text chunking, so that each distinct word is tokenized only once."""

from __future__ import annotations

import json
import os
import string
from collections.abc import Sequence
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from onefold.llm.arrays import binary_array, lengths_to_bounds

DEFAULT_FILE = "byte_bpe_50k.json"
TOKENIZING_BATCH_BYTES = 4 << 20
# In UTF-8, every non-ASCII whitespace character starts with one of these bytes.
MULTIBYTE_SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"
BLANK = 1
LINE_BREAK = 2
OPENER = 4
LETTER = 8
STOP = 16


def _build_byte_symbols() -> str:
    """Map each byte to its vocabulary symbol: itself if visible, otherwise the next code point from U+0100."""
    substitutes = map(chr, range(256, 512))
    return "".join(
        c if c.isprintable() and c != " " else next(substitutes)
        for c in map(chr, range(256))
    )


BYTE_SYMBOLS = _build_byte_symbols()


class Chunks(NamedTuple):
    """Texts stored as dictionary-encoded, roughly word-sized chunks.

    Attributes:
        distinct: The unique chunks, as bytes.
        is_word: Mask of unique chunks that are only letters after an optional space and need no further splitting.
        numbers: The index into ``distinct`` of each chunk, in input order.
        bounds: The start offset of each text in ``numbers``, followed by the final end offset.
    """

    distinct: pa.Array
    is_word: np.ndarray
    numbers: np.ndarray
    bounds: np.ndarray


class Vocabulary:
    """A ``tokenizers`` JSON file, by default ``byte_bpe_50k.json`` in the folder ``$TOKENIZER_DIR``.

    The file is read where the job is submitted, and this object is meant to be broadcast.
    """

    def __init__(self, path: str | None = None) -> None:
        file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)
        self.definition = file.read_text(encoding="utf-8")
        config = json.loads(self.definition)
        if not _is_plain_byte_level(config):
            raise ValueError(
                f"{file} is not a byte-level BPE with the standard split pattern and no normalizer"
            )
        self.added_tokens: dict[str, int] = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        self.greatest_id = max(
            *config["model"]["vocab"].values(), *self.added_tokens.values()
        )
        self._roles = _build_byte_role_table(
            [token.encode() for token in self.added_tokens]
        )

    def model(self) -> tuple[dict[str, int], list[tuple[str, ...]]]:
        """Return the token-to-id mapping and the merge pairs in rank order."""
        model = json.loads(self.definition)["model"]
        return model["vocab"], [
            tuple(pair.split(" ") if isinstance(pair, str) else pair)
            for pair in model["merges"]
        ]

    def chunks(self, texts: Sequence[bytes]) -> Chunks:
        """Split texts only at boundaries where the pre-tokenizer pattern always splits, regardless of context."""
        joined = b"".join(texts)
        text_bounds = lengths_to_bounds([len(text) for text in texts])
        roles = np.frombuffer(joined.translate(self._roles), np.uint8).copy()
        roles[text_bounds[text_bounds < len(roles)]] &= ~np.uint8(OPENER)

        def match_adjacent_roles(left: int, right: int) -> np.ndarray:
            return ((roles[:-1] & left) != 0) & ((roles[1:] & right) != 0)

        is_boundary = np.zeros(len(roles) + 1, bool)
        is_boundary[:-2] = match_adjacent_roles(BLANK, OPENER)
        is_boundary[1:-1] |= match_adjacent_roles(
            LINE_BREAK, OPENER
        ) | match_adjacent_roles(LETTER, STOP)
        is_boundary[text_bounds] = True
        offsets = np.flatnonzero(is_boundary)
        chunks = binary_array(
            np.frombuffer(joined, np.uint8), offsets
        ).dictionary_encode()
        is_word = pc.match_substring_regex(
            chunks.dictionary.view(pa.large_string()), r"\A ?\pL+\z"
        ).to_numpy(False)
        return Chunks(
            chunks.dictionary,
            is_word,
            chunks.indices.to_numpy(),
            offsets.searchsorted(text_bounds),
        )


def _is_plain_byte_level(config: dict) -> bool:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    if model.get("type") != "BPE" or pre_tokenizer.get("type") != "ByteLevel":
        return False
    unsupported_features = [
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        set(BYTE_SYMBOLS) - set(model["vocab"]),
        *map(
            model.get,
            (
                "dropout",
                "ignore_merges",
                "continuing_subword_prefix",
                "end_of_word_suffix",
            ),
        ),
        *(
            token[option]
            for token in added_tokens
            for option in ("single_word", "lstrip", "rstrip")
        ),
        *(token["content"].replace(" ", "a").isalpha() for token in added_tokens),
    ]
    return not any(unsupported_features)


def _build_byte_role_table(added_tokens: list[bytes]) -> bytes:
    """Build a translation table from bytes to role flags. Splits must not fall inside or just before an added token."""
    whitespace = set(string.whitespace.encode())
    added_bytes = set(b"".join(added_tokens))
    bytes_by_role = {
        BLANK: whitespace - added_bytes,
        LINE_BREAK: set(b"\n") - added_bytes,
        OPENER: set(range(256))
        - whitespace
        - set(MULTIBYTE_SPACE_LEAD_BYTES)
        - {token[0] for token in added_tokens},
        LETTER: set(string.ascii_letters.encode()),
        STOP: set(b".,;:!?") - added_bytes,
    }
    return bytes(
        sum(role for role in bytes_by_role if byte in bytes_by_role[role])
        for byte in range(256)
    )
