"""Hash the words of many texts at once with numpy.

Words are runs of bytes other than white space (0x20 and 0x09 to 0x0D), which
in UTF-8 are always whole characters. A word's hash is a polynomial over its
bytes, taken as a difference of running sums, so the cost is a few array
operations per byte whatever the number of words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes hashed at once; it bounds the memory of the running sums.
PIECE = 1 << 19
#: Characters of text handled as one block of documents.
BLOCK = 1 << 21

_BASE = 0x9E3779B97F4A7C15
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_VALUES = np.random.default_rng(7).integers(1, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
_VALUES[_IS_SPACE] = 0
_FOLDED = _VALUES.copy()
_FOLDED[ord("A"):ord("Z") + 1] = _VALUES[ord("a"):ord("z") + 1]
_powers: dict[str, np.ndarray] = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of the base and of its inverse modulo 2^64."""
    if len(_powers["up"]) < n:
        for name, factor in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
            table = np.full(n + n // 4, factor, np.uint64)
            table[0] = 1
            _powers[name] = np.multiply.accumulate(table)
    return _powers["up"][:n], _powers["down"][:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the information of 64-bit values over all their bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def run_hashes(values: np.ndarray, length: int) -> np.ndarray:
    """A hash of every run of so many consecutive values."""
    if len(values) < length:
        return np.empty(0, np.uint64)
    up, down = _power_tables(len(values))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values * up, dtype=np.uint64)])
    return mix((sums[length:] - sums[:-length]) * down[: len(values) - length + 1])


def _hash_piece(data: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    word = np.concatenate([[False], ~_IS_SPACE[data], [False]])
    edges = np.flatnonzero(word[1:] != word[:-1])
    starts, ends = edges[::2], edges[1::2]
    up, down = _power_tables(len(data))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values[data] * up, dtype=np.uint64)])
    return starts, ends, mix((sums[ends] - sums[starts]) * down[starts])


def hash_words(data: bytes, fold_case: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and hash of every word; fold_case takes A-Z for a-z."""
    buffer, values = np.frombuffer(data, np.uint8), _FOLDED if fold_case else _VALUES
    found, at = [], 0
    while at < len(buffer):
        end = min(at + PIECE, len(buffer))
        while end < len(buffer) and not _IS_SPACE[buffer[end]]:
            step = np.flatnonzero(_IS_SPACE[buffer[end:end + PIECE]])
            end += int(step[0]) if len(step) else min(PIECE, len(buffer) - end)
        starts, ends, hashes = _hash_piece(buffer[at:end], values)
        found.append((starts + at, ends + at, hashes))
        at = end
    if not found:
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint64)
    return tuple(np.concatenate(x) for x in zip(*found))


def blocks(column: pa.Array) -> Iterator[tuple[int, list[str]]]:
    """The texts of a column in blocks of about BLOCK characters, each with the position of its first text; null is empty."""
    first, size, block = 0, 0, []
    for at in range(0, len(column), 100):
        for text in column.slice(at, 100).to_pylist():
            block.append(text or "")
            size += len(block[-1])
        if size >= BLOCK:
            yield first, block
            first, size, block = at + 100, 0, []
    if block:
        yield first, block


class Words:
    """The words of a block of texts; those of text i lie at bounds[i] to bounds[i + 1]."""

    def __init__(self, texts: list[str], fold_case: bool = False):
        texts = [text.encode() for text in texts]
        self.data = b"\n".join(texts)
        self.starts, self.ends, self.hashes = hash_words(self.data, fold_case)
        offsets = np.cumsum([0] + [len(t) + 1 for t in texts])
        self.bounds = np.searchsorted(self.starts, offsets)
