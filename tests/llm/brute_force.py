"""Brute-force reference implementations that compute each operator's expected output."""

import re
from itertools import combinations

import numpy as np

IDENTIFIER_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def ascii_lower(text):
    return (text or "").encode().lower().decode()


def split_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def min_component_ids(ids, edges):
    """Return the minimum non-null id in each node's connected component. Edges are pairs of indices into ``ids``."""
    components = [{node} for node in range(len(ids))]
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            for node in components[b].copy():
                components[node] = components[a]
    return [
        min((ids[node] for node in component if ids[node] is not None), default=None)
        for component in components
    ]


def word_shingles(text, width=5):
    words = re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def near_duplicates(rows, threshold_percent=80, width=5):
    """Return ``(doc_id, n_shingles, component_id)`` for each ``(doc_id, text)`` using all-pairs Jaccard similarity."""
    shingle_sets = [word_shingles(text, width) for _, text in rows]
    ids = [doc_id for doc_id, _ in rows]
    edges = [
        (a, b)
        for (a, left), (b, right) in combinations(enumerate(shingle_sets), 2)
        if left and 100 * len(left & right) >= threshold_percent * len(left | right)
    ]
    return list(
        zip(ids, map(len, shingle_sets), min_component_ids(ids, edges), strict=True)
    )


def similar_embeddings(rows, threshold=0.93):
    """Return ``(vec_id, n_links, component_id, kept)`` for each ``(vec_id, embedding, label)``."""
    groups, edges = {}, []
    for index, (_, vector, label) in enumerate(rows):
        if (
            label is not None
            and vector
            and None not in vector
            and np.isfinite(vector).all()
            and any(vector)
        ):
            groups.setdefault((label, len(vector)), []).append(index)
    for indices in groups.values():
        matrix = np.array([rows[index][1] for index in indices], float)
        norms = np.linalg.norm(matrix, axis=1)
        cosines = matrix @ matrix.T / np.outer(norms, norms)
        edges += np.array(indices)[
            np.argwhere(np.triu(cosines >= threshold, 1))
        ].tolist()
    ids = [row[0] for row in rows]
    degrees = np.bincount(np.array(edges, int).ravel(), minlength=len(rows)).tolist()
    return [
        (i, n, min_id, i == min_id)
        for i, n, min_id in zip(
            ids, degrees, min_component_ids(ids, edges), strict=True
        )
    ]


def flagged_spans(flags):
    return [match.span() for match in re.finditer(b"\x01+", bytes(flags))]


def repeated_passages(texts, min_length=100):
    """Deduplicate substrings in input order and return ``(removed spans, remaining bytes)`` for each text."""
    seen, results = set(), []
    for text in texts:
        data = (text or "").encode()
        removed = bytearray(len(data))
        for start in range(len(data) - min_length + 1):
            if (window := data[start : start + min_length]) in seen:
                removed[start : start + min_length] = b"\x01" * min_length
            seen.add(window)
        results.append(
            (
                flagged_spans(removed),
                bytes(
                    byte
                    for byte, is_removed in zip(data, removed, strict=True)
                    if not is_removed
                ),
            )
        )
    return results


def contamination(text, items, window):
    """Return ``(hit spans, item ids, longest match length)`` for a text against ``(item_id, text)`` benchmark items."""
    words = split_words(text)
    matched_ids = set()
    max_length = 0
    hit_mask = bytearray(len(words))
    for item_id, item in ((item_id, split_words(item)) for item_id, item in items):
        for start, item_start in (
            (i, j)
            for j, item_word in enumerate(item)
            for i, word in enumerate(words)
            if word == item_word
        ):
            pairs = zip(
                words[start : start + len(item)], item[item_start:], strict=False
            )
            length = [*(word == item_word for word, item_word in pairs), False].index(
                False
            )
            if length >= min(window, len(item)):
                hit_mask[start : start + length] = b"\x01" * length
                matched_ids = matched_ids | {item_id}
                max_length = max(max_length, length)
    return flagged_spans(hit_mask), sorted(map(str, matched_ids - {None})), max_length


def identifiers(text):
    """Return ``(kind, start, end)`` for each direct identifier in a text."""

    def is_valid(kind, value):
        digits = [int(digit) for digit in re.findall("[0-9]", value)][::-1]
        if kind == "ip":
            return all(int(octet) <= 255 for octet in value.split("."))
        if kind == "card":
            return (
                14 <= len(digits) <= 19
                and sum(sum(divmod(d << n % 2, 10)) for n, d in enumerate(digits)) % 10
                == 0
            )
        return kind == "email" or 10 <= len(digits) <= 15

    spans = [
        (kind, *match.span())
        for kind, pattern in IDENTIFIER_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(kind, match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def edit_distance(left, right):
    costs = list(range(len(right) + 1))
    for row, a in enumerate(left, 1):
        prev_costs, costs = costs, [row]
        for column, b in enumerate(right):
            costs.append(
                min(
                    prev_costs[column] + (a != b),
                    prev_costs[column + 1] + 1,
                    costs[-1] + 1,
                )
            )
    return costs[-1]


def notices(text, phrases):
    """Return ``(word index, phrase, edits)`` for the best non-overlapping fuzzy matches of each phrase."""
    words, matches = split_words(text), []
    for phrase in phrases:
        ngrams = [
            (start, end, " ".join(words[start:end]))
            for start, end in combinations(range(len(words) + 1), 2)
        ]
        candidates = [
            (start, end, ngram)
            for start, end, ngram in ngrams
            if abs(len(ngram) - len(phrase.words)) <= phrase.edits
        ]
        candidates = [
            span
            for span in candidates
            if not phrase.exact_name or words[span[0]] == phrase.words.split()[0]
        ]
        covered = set()
        for edits, start, end in sorted(
            (edit_distance(ngram, phrase.words), start, end)
            for start, end, ngram in candidates
        ):
            if edits == 0 or (
                edits <= phrase.edits and covered.isdisjoint(range(start, end))
            ):
                covered.update(range(start, end))
                matches.append((start, phrase.words, edits))
    return sorted(matches)


def periodic_runs(words, least_words=6, least_repeats=4):
    """Return the maximal periodic runs as sorted ``(start, length, period)`` tuples, each with its smallest period."""
    periods = {}
    for period in range(1, len(words) // least_repeats + 1):
        repeat_mask = bytes(a == b for a, b in zip(words, words[period:], strict=False))
        for match in re.finditer(b"\x01{%d,}" % period, repeat_mask):
            periods.setdefault((match.start(), len(match[0]) + period), period)
    runs = sorted(
        (start, period, length) for (start, length), period in periods.items()
    )
    return [
        (start, size, period)
        for start, period, size in runs
        if size >= max(least_words, least_repeats * period)
    ]


def collapsed_words(words, runs):
    dropped = {
        index
        for start, length, period in runs
        for index in range(start + period, start + length)
    }
    return [word for index, word in enumerate(words) if index not in dropped]
