"""Set operations on posting lists (ascending, distinct ids), using galloping search to skip through long lists."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterable, Sequence
from heapq import heapify, heappop, heappush


def galloping_search(ids: Sequence[int], start: int, target: int) -> int:
    """Return the first index at or after ``start`` whose id is at least ``target``, using exponential search."""
    probe, step, size = start, 1, len(ids)
    while probe < size and ids[probe] < target:
        start = probe + 1
        probe = probe + step
        step = 2 * step
    return bisect_left(ids, target, start, min(probe, size))


def union(posting_lists: Iterable[Sequence[int]]) -> list[int]:
    """Return the sorted union using a k-way merge that copies ids in bulk up to the next smallest list head."""
    heap = [
        (ids[0], list_index, 0, ids)
        for list_index, ids in enumerate(posting_lists)
        if ids
    ]
    heapify(heap)
    result: list[int] = []
    while heap:
        min_id, list_index, start, ids = heappop(heap)
        stop = galloping_search(ids, start + 1, heap[0][0]) if heap else len(ids)
        is_duplicate = bool(result) and result[-1] == min_id
        result += ids[start + is_duplicate : stop]
        if stop < len(ids):
            heappush(heap, (ids[stop], list_index, stop, ids))
    return result


def difference(ids: Sequence[int], excluded: Sequence[int]) -> list[int]:
    """Return the ids that are not in ``excluded``, advancing through the two lists alternately."""
    result: list[int] = []
    pos = excluded_pos = 0
    while pos < len(ids) and (
        excluded_pos := galloping_search(excluded, excluded_pos, ids[pos])
    ) < len(excluded):
        stop = galloping_search(ids, pos, excluded[excluded_pos])
        result += ids[pos:stop]
        pos = stop + (stop < len(ids) and ids[stop] == excluded[excluded_pos])
    return [*result, *ids[pos:]]
