"""Encode text with any ``tokenizers`` file, deduplicating words first when that does not change the token ids."""

from __future__ import annotations

import json
import os
import string
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from onefold.llm.arrays import binary_array, lengths_to_bounds, flatten_binary_array
from onefold.llm.tasks import slice_by_bytes
from onefold.llm.word_merges import WordMerges, get_initial_symbols
from onefold.llm.words import VERBATIM, TokenizedTexts

DEFAULT_FILE = "word_bpe_49k.json"
WORDS_PER_CALL = 500
WORDS_PER_MATRIX = 50_000

# Punctuation that never appears in words, contractions or common special tokens.
STOPS = "".join(char for char in string.punctuation if char not in "_'<|>[]/")
LETTER, STOP = 1, 2
BYTE_ROLES = bytes(
    LETTER * (chr(byte) in string.ascii_letters) + STOP * (chr(byte) in STOPS)
    for byte in range(256)
)

# Short words of precomposed Latin, Greek and Cyrillic letters that have a simple lowercase mapping.
PLAIN_WORD = r"\A[A-Za-zÀ-ÖØ-öø-įĲ-žΑ-ΡΣ-ώЀ-џ]{1,32}\z"

# Tokenizer steps that operate within a single word, and an initial split that removes all whitespace and separates
# letters from punctuation.
FOLDING = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
WORDWISE_NORMALIZERS = [
    *FOLDING,
    *({"type": name} for name in ("NFD", "NFKC", "NFKD", "StripAccents")),
]
WORD_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}
AS_BYTES = {
    "type": "ByteLevel",
    "add_prefix_space": False,
    "trim_offsets": True,
    "use_regex": False,
}


class WordEncoder:
    """Gives the ids that the ``tokenizers`` library gives, by default for ``$TOKENIZER_DIR/word_bpe_49k.json``.

    If the tokenizer ignores white space, the library sees each distinct word of a batch once. If it is also a
    lower-casing byte-level BPE, plain words are merged in arrays by its own tables instead, which is many times faster.
    The file is read where the job is submitted, and this object is meant to be broadcast.
    """

    def __init__(self, path: str | None, end_id: int) -> None:
        if not 0 <= end_id < 2**32:
            raise ValueError("the end id must be an unsigned 32-bit integer")
        file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)
        self._definition = file.read_text(encoding="utf-8")
        self._end_id = end_id
        config = json.loads(self._definition)
        self._by_word = _ignores_white_space(config)
        self._in_arrays = _is_lowercasing_byte_level(config)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode UTF-8 texts, appending the end id to each. Return the ids (16-bit if they fit) and per-text counts."""
        ids, bounds = (
            self._word_by_word(texts) if self._by_word else self._text_by_text(texts)
        )
        return np.insert(ids, bounds[1:], self._end_id), np.diff(bounds) + 1

    @cached_property
    def _library(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _merges(self) -> WordMerges:
        return WordMerges(json.loads(self._definition)["model"])

    @cached_property
    def _id_type(self) -> np.dtype:
        return np.dtype(
            "<u2"
            if max(self._end_id, *self._library.get_vocab().values()) < 2**16
            else "<u4"
        )

    def _text_by_text(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids = [
            self._library.encode(text, add_special_tokens=False).ids
            for text in _decode_texts(texts)
        ]
        return np.fromiter(chain.from_iterable(ids), self._id_type), lengths_to_bounds(
            list(map(len, ids))
        )

    def _word_by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words, counts = zip(
            *(
                _split_words_and_punctuation(texts[part])
                for part in slice_by_bytes(texts)
            ),
            strict=True,
        )
        dict_array = pa.concat_arrays(words).dictionary_encode()
        distinct = dict_array.dictionary
        is_plain = (
            pc.match_substring_regex(
                distinct.view(pa.large_string()), PLAIN_WORD
            ).to_numpy(False)
            & self._in_arrays
        )
        encoded = [
            encode_batch(subset[start : start + batch_size])
            for encode_batch, subset, batch_size in (
                (self._by_library, distinct.filter(~is_plain), WORDS_PER_CALL),
                (self._by_tables, distinct.filter(is_plain), WORDS_PER_MATRIX),
            )
            for start in range(0, len(subset), batch_size)
        ]
        positions = (
            np.where(
                is_plain, (~is_plain).sum() + np.cumsum(is_plain), np.cumsum(~is_plain)
            )
            - 1
        )
        data, bounds = flatten_binary_array(
            pa.concat_arrays([distinct[:0], *encoded])
            .take(positions)
            .take(dict_array.indices)
        )
        return (
            data.view(self._id_type),
            bounds[lengths_to_bounds(np.concatenate(counts))] // self._id_type.itemsize,
        )

    def _by_library(self, words: pa.Array) -> pa.Array:
        encoding = self._library.encode(
            _decode_texts(words), is_pretokenized=True, add_special_tokens=False
        )
        bounds = np.searchsorted(encoding.word_ids, np.arange(len(words) + 1))
        return binary_array(np.array(encoding.ids, self._id_type), bounds)

    def _by_tables(self, words: pa.Array) -> pa.Array:
        ids, bounds = self._merges.apply(pc.utf8_lower(words.view(pa.large_string())))
        return binary_array(ids.astype(self._id_type), bounds)


def _decode_texts(texts: pa.Array) -> list[str]:
    return [
        text.decode(errors="replace") for text in texts.to_numpy(zero_copy_only=False)
    ]


def _split_words_and_punctuation(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the words and per-text counts, splitting off punctuation that follows a letter to reduce cardinality."""
    words = TokenizedTexts(texts.to_pylist(), VERBATIM)
    data, word_bounds = flatten_binary_array(words.strings())
    roles = np.frombuffer(data.tobytes().translate(BYTE_ROLES), np.uint8)
    is_boundary = np.zeros(len(data) + 1, bool)
    punct_idx = np.flatnonzero(roles[2:] == STOP) + 2
    after_accented = (data[punct_idx - 2] == "é".encode()[0]) & ~np.isin(
        data[punct_idx - 1], list("×÷".encode())
    )
    is_boundary[punct_idx] = (roles[punct_idx - 1] == LETTER) | after_accented
    is_boundary[word_bounds] = True
    offsets = np.flatnonzero(is_boundary)
    return binary_array(data, offsets), np.diff(
        offsets.searchsorted(word_bounds[words.bounds])
    )


def _get_preprocessing_steps(config: dict) -> tuple[list[dict], list[dict]]:
    """Return the normalizers and the pre-tokenizers, each in execution order."""
    stages = (config["normalizer"], "normalizers"), (
        config["pre_tokenizer"],
        "pretokenizers",
    )
    return tuple(
        step.get(sequence_key, [step]) if step else [] for step, sequence_key in stages
    )


def _ignores_white_space(config: dict) -> bool:
    """Return whether encoding words and punctuation separately is guaranteed to match encoding the whole text."""
    normalizers, pre_tokenizers = _get_preprocessing_steps(config)
    return (
        pre_tokenizers[:1]
        in ([WORD_SPLIT], [{"type": "Whitespace"}], [{"type": "BertPreTokenizer"}])
        and all(
            step["type"] in ("ByteLevel", "Digits", "Punctuation")
            for step in pre_tokenizers[1:]
        )
        and all(step in WORDWISE_NORMALIZERS for step in normalizers)
        and all(
            set(token["content"]).isdisjoint(string.whitespace + STOPS)
            for token in config["added_tokens"]
        )
        and not config["model"].get("dropout")
    )


def _is_lowercasing_byte_level(config: dict) -> bool:
    """Return whether the BPE input for a plain word is exactly its lowercased bytes."""
    model = config["model"]
    return (
        _get_preprocessing_steps(config) == (FOLDING, [WORD_SPLIT, AS_BYTES])
        and model.get("type") == "BPE"
        and not any(map(model.get, ("ignore_merges", "continuing_subword_prefix")))
        and set(get_initial_symbols(model)) <= model["vocab"].keys()
        and not any(token["content"].isalpha() for token in config["added_tokens"])
    )
