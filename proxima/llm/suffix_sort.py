"""Suffix sorting by induction, with queues that move to disk.

Suffixes that are smaller than their right neighbour but whose left neighbour
is not (the valleys of the text) are sorted first.  All others follow from them:
going through the sorted suffixes from the smallest, the suffix one byte to the
left joins the queue of its first byte, and the same again from the largest.
Because keys leave in the order of their first byte and equal keys in the order
of arrival, the priority queue is one append-only run per byte.  Runs beyond the
memory budget are kept in a file.

The order is exact for the first ``depth`` bytes; longer equal prefixes may come
in any order.
"""

from __future__ import annotations

import tempfile

import numpy as np

from proxima.llm.words import range_hashes

MEMORY_ITEMS = 32_000_000
BLOCK_ITEMS = 4_000_000


class ByteQueues:
    """First-in first-out queues of text positions, one for each byte."""

    def __init__(self, memory_items: int = MEMORY_ITEMS) -> None:
        self.runs: list[list] = [[] for _ in range(256)]
        self.free = memory_items
        self.file = None

    def push(self, positions: np.ndarray, keys: np.ndarray) -> None:
        """Adds positions to the queues of their keys, keeping their order."""
        order = np.argsort(keys, kind="stable")
        positions, keys = positions[order], keys[order]
        edges = np.flatnonzero(np.diff(keys)) + 1
        for key, run in zip(keys[np.append(0, edges)] if len(keys) else [], np.split(positions, edges), strict=False):
            self.append(key, run)

    def append(self, key: int, run: np.ndarray) -> None:
        if len(run) <= self.free:
            self.free -= len(run)
            self.runs[key].append(run)
            return
        if self.file is None:
            self.file = tempfile.TemporaryFile()
        self.runs[key].append((self.file.seek(0, 2), len(run), run.dtype))
        self.file.write(run.tobytes())

    def take(self, key: int) -> list[np.ndarray]:
        """Removes and returns what the queue of ``key`` holds, in order, in a few blocks."""
        runs, self.runs[key] = self.runs[key], []
        out, block, size = [], [], 0
        for run in runs:
            if isinstance(run, tuple):
                self.file.seek(run[0])
                run = np.frombuffer(self.file.read(run[1] * run[2].itemsize), dtype=run[2])
            else:
                self.free += len(run)
            block.append(run)
            size += len(run)
            if size >= BLOCK_ITEMS:
                out.append(np.concatenate(block))
                block, size = [], 0
        return [*out, np.concatenate(block)] if block else out


def _valleys(text: np.ndarray) -> np.ndarray:
    """Positions of suffixes that are smaller than both neighbours' suffixes."""
    rising = np.zeros(len(text), dtype=bool)
    change = np.flatnonzero(text[:-1] != text[1:])
    if len(change):
        run = np.diff(change, prepend=-1)
        rising[:change[-1] + 1] = np.repeat(text[change] < text[change + 1], run)
    return np.flatnonzero(rising[1:] & ~rising[:-1]).astype(np.int32) + 1


def _induce(text: np.ndarray, valleys: np.ndarray) -> np.ndarray:
    """All suffixes in order, from the valleys in order."""
    falling, done = ByteQueues(), ByteQueues()
    known = ByteQueues()
    known.push(valleys, text[valleys])
    starts = [known.take(c) for c in range(256)]
    last = np.array([len(text) - 1], dtype=np.int32)
    falling.push(last, text[last])
    for c in range(256):
        while runs := falling.take(c):
            for run in runs:
                done.append(c, run)
                left = run[run > 0] - 1
                keys = text[left]
                larger = keys >= c
                falling.push(left[larger], keys[larger])
        for run in starts[c]:
            falling.push(run - 1, text[run - 1])
    rising, out = ByteQueues(), []
    for c in range(255, -1, -1):
        upper = []
        while runs := rising.take(c):
            for run in runs:
                upper.append(run)
                left = run[run > 0] - 1
                keys = text[left]
                smaller = keys <= c
                rising.push(left[smaller], keys[smaller])
        lower = done.take(c)
        for run in reversed(lower):
            left = run[::-1]
            left = left[left > 0] - 1
            keys = text[left]
            smaller = keys < c
            rising.push(left[smaller], keys[smaller])
        out += [run[::-1] for run in upper] + lower[::-1]
    return np.concatenate(out[::-1])


def _order_by_names(names: np.ndarray, pieces: int) -> np.ndarray:
    """Sorts the suffixes of a sequence of names by their first ``pieces`` names."""
    rank, width = names.astype(np.int64), 1
    while True:
        key = rank * (int(rank.max()) + 2)
        key[:-width] += rank[width:] + 1
        order = np.argsort(key)
        sorted_key = key[order]
        new = np.concatenate([[0], np.cumsum(sorted_key[1:] != sorted_key[:-1])])
        rank[order] = new
        width *= 2
        if new[-1] == len(new) - 1 or width >= min(pieces, len(names)):
            return order


def suffix_order(text: np.ndarray, depth: int) -> np.ndarray:
    """Start positions of all suffixes of a byte array, sorted by their first ``depth`` bytes."""
    if not len(text):
        return np.zeros(0, dtype=np.int32)
    valleys = _valleys(text)
    if len(valleys) > 1:
        by_piece = _induce(text, valleys)
        is_valley = np.zeros(len(text), dtype=bool)
        is_valley[valleys] = True
        by_piece = by_piece[is_valley[by_piece]]
        piece = range_hashes(text, valleys, np.minimum(np.append(valleys[1:] + 1, len(text)), len(text)))
        place = np.searchsorted(valleys, by_piece)
        differs = piece[place[1:]] != piece[place[:-1]]
        names = np.empty(len(valleys), dtype=np.int64)
        names[place] = np.concatenate([[0], np.cumsum(differs)])
        valleys = valleys[_order_by_names(names, depth // 2 + 1)]
    return _induce(text, valleys)
