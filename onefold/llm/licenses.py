"""Fuzzy matching of short license notices, tolerant of typos and OCR errors.

If a phrase is split into k + 1 seeds, at least one is unchanged after k edits. Exact seed matches therefore locate
every candidate, and only those candidates are passed to the slower bounded edit distance matcher.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache, partial
from itertools import pairwise
from typing import NamedTuple

import ahocorasick
import regex
from pyspark.sql import DataFrame

from onefold.llm.arrays import lengths_to_bounds
from onefold.llm.tasks import annotate
from onefold.llm.words import ALPHANUMERIC, WORD_PATTERN, TokenizedTexts

CANDIDATE_CACHE_SIZE = 50_000
NOTICE_FIELDS = "label: string, phrase: string, word: bigint, start: bigint, end: bigint, edits: int, similarity: double"


@dataclass(frozen=True)
class Phrase:
    """A lowercase, single-spaced phrase that identifies a license, with its maximum edit distance.

    Short license names are only an edit or two away from ordinary words, as in "64 bit license". Set ``exact_name``
    to avoid such false positives by requiring an exact match on the first word.
    """

    label: str
    words: str
    edits: int
    exact_name: bool = False

    def __post_init__(self) -> None:
        if TokenizedTexts([self.words.encode()], ALPHANUMERIC).joined() != [
            f"{self.words} ".encode()
        ]:
            raise ValueError(
                f"{self.words!r} must be lower-case words with single spaces"
            )
        if not 0 <= self.edits < len(self.words):
            raise ValueError(f"{self.words!r} cannot have {self.edits} edits")


# Phrases used in common license and rights-reserved notices.
PHRASES = (
    Phrase("agpl", "affero general public license", 3),
    Phrase("all-rights-reserved", "all rights reserved", 2),
    Phrase("apache", "apache license", 2, exact_name=True),
    Phrase("bsd", "bsd license", 1, exact_name=True),
    Phrase("bsd", "redistribution and use in source and binary forms", 5),
    Phrase("cc-by", "cc by 4 0", 0),
    Phrase("cc-by", "creative commons attribution 4 0", 3),
    Phrase("cc-by-nc", "cc by nc", 0),
    Phrase("cc-by-nc", "creative commons attribution noncommercial", 4),
    Phrase("cc-by-sa", "cc by sa", 0),
    Phrase("cc-by-sa", "creative commons attribution sharealike", 4),
    Phrase("cc0", "cc0 1 0 universal", 1),
    Phrase("epl", "eclipse public license", 2),
    Phrase("gpl", "general public license", 2),
    Phrase("lgpl", "lesser general public license", 3),
    Phrase("mit", "mit license", 1, exact_name=True),
    Phrase("mit", "permission is hereby granted free of charge", 4),
    Phrase("mpl", "mozilla public license", 2),
    Phrase("unlicense", "free and unencumbered software", 3),
)


def scan_licenses(docs: DataFrame, phrases: Sequence[Phrase] = PHRASES) -> DataFrame:
    """Scan each full ``text`` and add ``n_words`` and its license ``notices`` in text order, without a shuffle.

    A notice is a sequence of whole words within a phrase's maximum edit distance, ignoring A-Z case and all ASCII
    punctuation and whitespace. It holds the ``label`` and ``phrase``, the zero-based index of its first ``word``, its
    ``start`` and ``end`` in code points, its ``edits``, and a ``similarity`` of one minus edits per character.
    All exact matches are reported. A fuzzy match is dropped if it overlaps a better or earlier one of the same phrase.

    A null or empty text has no notices. Duplicate rows each get a result, and other columns are preserved unless
    they collide with an output column. Empty input returns no rows. Each text must fit in a task's memory.
    """
    if not phrases:
        raise ValueError("there must be a phrase to look for")
    return annotate(
        docs,
        partial(_scan, tuple(phrases)),
        f"n_words bigint, notices array<struct<{NOTICE_FIELDS}>>",
    )


class _Match(NamedTuple):
    edits: int
    first_word: int
    end_word: int


def _scan(
    phrases: tuple[Phrase, ...], texts: list[bytes]
) -> Iterator[tuple[int, list[tuple]]]:
    automaton = _build_seed_automaton(phrases)
    for text, joined in zip(
        texts, TokenizedTexts(texts, ALPHANUMERIC).joined(), strict=True
    ):
        normalized = joined.decode(errors="replace")
        candidates: dict[Phrase, set[int]] = defaultdict(set)
        for last_index, seed_hits in automaton.iter(normalized):
            for phrase, seed_end in seed_hits:
                candidates[phrase].add(last_index + 1 - seed_end)
        yield normalized.count(" "), (
            _extract_notices(text, normalized, candidates) if candidates else []
        )


@lru_cache(maxsize=1)
def _build_seed_automaton(phrases: tuple[Phrase, ...]) -> ahocorasick.Automaton:
    """Build an Aho-Corasick automaton that maps each seed to its phrases and its end offset in each."""
    automaton = ahocorasick.Automaton()
    for phrase in phrases:
        num_seeds = phrase.edits + 1
        for start, end in pairwise(
            len(phrase.words) * i // num_seeds for i in range(num_seeds + 1)
        ):
            seed = phrase.words[start:end]
            automaton.add_word(seed, [*automaton.get(seed, []), (phrase, end)])
    automaton.make_automaton()
    return automaton


def _extract_notices(
    text: bytes, normalized: str, candidates: dict[Phrase, set[int]]
) -> list[tuple]:
    word_starts = lengths_to_bounds(
        [len(word) + 1 for word in normalized.split(" ")[:-1]]
    ).tolist()
    matches = [
        (match, phrase)
        for phrase, offsets in candidates.items()
        for match in _best(
            {
                match
                for offset in offsets
                for match in _verify_candidate(normalized, word_starts, phrase, offset)
            }
        )
    ]
    matches.sort(key=lambda notice: (notice[0].first_word, notice[1].words))
    spans = (
        [word.span() for word in WORD_PATTERN.finditer(text.decode(errors="replace"))]
        if matches
        else []
    )
    return [
        (
            phrase.label,
            phrase.words,
            first,
            spans[first][0],
            spans[end - 1][1],
            edits,
            1 - edits / len(phrase.words),
        )
        for (edits, first, end), phrase in matches
    ]


def _verify_candidate(
    normalized: str, word_starts: list[int], phrase: Phrase, offset: int
) -> Iterator[_Match]:
    """Yield the word ranges that match ``phrase`` near ``offset``, where an exact match would start."""

    def find_nearby_words(pos: int) -> range:
        return range(
            bisect_left(word_starts, pos - phrase.edits),
            bisect_right(word_starts, pos + phrase.edits),
        )

    for first in find_nearby_words(offset):
        for end in find_nearby_words(offset + len(phrase.words) + 1):
            if (
                first < end
                and (
                    edits := _bounded_edit_distance(
                        phrase, normalized[word_starts[first] : word_starts[end] - 1]
                    )
                )
                is not None
            ):
                yield _Match(edits, first, end)


@lru_cache(maxsize=CANDIDATE_CACHE_SIZE)
def _bounded_edit_distance(phrase: Phrase, candidate: str) -> int | None:
    """Return the Levenshtein distance, or None if ``candidate`` is outside the phrase's tolerance."""
    if (
        phrase.exact_name
        and candidate.partition(" ")[0] != phrase.words.partition(" ")[0]
    ):
        return None
    for max_edits in range(phrase.edits + 1):
        if regex.fullmatch(
            f"(?:{regex.escape(phrase.words)}){{e<={max_edits}}}", candidate
        ):
            return max_edits
    return None


def _best(matches: set[_Match]) -> Iterator[_Match]:
    covered_words: set[int] = set()
    for match in sorted(matches):
        words = range(match.first_word, match.end_word)
        if match.edits == 0 or covered_words.isdisjoint(words):
            covered_words.update(words)
            yield match
