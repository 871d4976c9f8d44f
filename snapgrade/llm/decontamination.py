"""Find benchmark items that documents contain, also with some words changed.

Texts are compared as sequences of words, A-Z taken as a-z. An item occurs where
a stretch of the document is within an edit distance of a fifth of its words.

1. A stretch that close to an item shares a known number of its three-word runs
   (each edit breaks three at most). Windows of a document with fewer are left
   out, which loses nothing and leaves few.
2. The others, each as long as an item, take a CGK random walk: at each step the
   current word is written out, and a coin that depends on the step and the word
   says whether to move on. Walks fall into step again after an edit, so a small
   edit distance becomes a small Hamming distance.
3. A few positions of the output, sampled anew in each of the repetitions, are
   the key under which windows and items meet.
4. Each meeting is confirmed by the exact edit distance.

An unchanged item always meets its window. With every tenth word changed, the
chance to be missed is under one in a hundred.

Items go to the tasks in blocks of bounded size, one pass over the documents
for each block; the documents are never shuffled.

Edge cases: null and blank texts contain nothing. Items under five words would
match by chance and are not searched for. Repeated rows and ids of documents or
items are reported as often as they occur. With no items or no documents the
result is empty. Columns other than the id and the text are not read.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapgrade.llm.words import Words, blocks, run_hashes

MIN_ITEM_WORDS = 5
#: One word of this many may differ.
WORDS_PER_EDIT = 5
SHARED_RUN = 3
REPETITIONS = 24
SAMPLED_POSITIONS = 3
#: Items that one pass over the documents looks for.
BLOCK_ITEMS = 20_000
#: Windows that walk at once.
BLOCK_WINDOWS = 10_000

_BITMAP_BITS = 22


def allowed_edits(n_words: int) -> int:
    """Words of an item that may differ; few enough that some shared run is left."""
    return min(n_words // WORDS_PER_EDIT, (n_words - SHARED_RUN) // SHARED_RUN)


def walk_keys(windows: np.ndarray) -> np.ndarray:
    """For each repetition and window, sampled positions of the window's CGK embedding as one value.

    All repetitions walk at once. Past its end a window reads as zeros, which
    never move on.
    """
    n, length = windows.shape
    steps = 2 * length
    random = np.random.default_rng(length)
    coins = random.integers(0, 1 << 63, (steps, REPETITIONS, 1), np.uint64) * np.uint64(2) + np.uint64(1)
    sampled = random.random((REPETITIONS, steps)).argsort(axis=1)[:, :SAMPLED_POSITIONS]
    words = np.concatenate([windows, np.zeros((n, 1), np.uint64)], axis=1).ravel()
    at = np.broadcast_to(np.arange(n, dtype=np.uint64) * np.uint64(length + 1), (REPETITIONS, n)).copy()
    keys = np.zeros((REPETITIONS, n), np.uint64)
    for step in range(sampled.max() + 1):
        word = words[at]
        for r in np.flatnonzero((sampled == step).any(axis=1)):
            keys[r] = (keys[r] ^ word[r]) * np.uint64(0x9E3779B97F4A7C15)
            keys[r] ^= keys[r] >> np.uint64(29)
        at += (word * coins[step]) >> np.uint64(63)
    return keys


def edit_distances(items: np.ndarray, stretches: np.ndarray) -> np.ndarray:
    """Row by row, the least edit distance between an item and any beginning of a stretch."""
    columns = np.arange(stretches.shape[1] + 1)
    row = np.broadcast_to(columns, (len(items), len(columns)))
    for i in range(items.shape[1]):
        change = row[:, :-1] + (stretches != items[:, i:i + 1])
        best = np.concatenate([row[:, :1] + 1, np.minimum(row[:, 1:] + 1, change)], axis=1)
        row = np.minimum.accumulate(best - columns, axis=1) + columns
    return row.min(axis=1)


class ItemIndex:
    """The items of one block, ready to be looked for."""

    def __init__(self, texts: list[str]):
        words = Words(texts, fold_case=True)
        own = [words.hashes[a:b] for a, b in zip(words.bounds[:-1], words.bounds[1:])]
        lengths = {len(w) for w in own if len(w) >= MIN_ITEM_WORDS}
        self.numbers = {n: np.array([i for i, w in enumerate(own) if len(w) == n]) for n in lengths}
        self.words = {n: np.stack([own[i] for i in numbers]) for n, numbers in self.numbers.items()}
        self.keys = {}
        for n, rows in self.words.items():
            for r, keys in enumerate(walk_keys(rows)):
                order = np.argsort(keys, kind="stable")
                self.keys[n, r] = keys[order], order
        self.runs = {n: np.unique(np.concatenate([run_hashes(w, SHARED_RUN) for w in rows])) for n, rows in self.words.items()}
        self.bitmap = np.zeros(1 << _BITMAP_BITS, bool)
        for runs in self.runs.values():
            self.bitmap[runs >> np.uint64(64 - _BITMAP_BITS)] = True

    def find(self, texts: list[str]) -> Iterator[tuple[int, int, int, int]]:
        """(text, item, first word, edit distance) of the closest occurrence of each item in each text."""
        if not self.numbers:
            return
        words = Words(texts, fold_case=True)
        runs = run_hashes(words.hashes, SHARED_RUN)
        hits = np.flatnonzero(self.bitmap[runs >> np.uint64(64 - _BITMAP_BITS)])
        if not len(hits):
            return
        longest = max(self.numbers)
        padded = np.concatenate([words.hashes, np.zeros(2 * longest, np.uint64)])
        for n in sorted(self.numbers):
            own = hits[np.isin(runs[hits], self.runs[n])]
            yield from self._find_length(n, words.bounds, padded, own)

    def _find_length(self, n: int, bounds: np.ndarray, words: np.ndarray, hits: np.ndarray) -> Iterator[tuple]:
        edits = allowed_edits(n)
        needed = n - SHARED_RUN + 1 - SHARED_RUN * edits
        span = n + edits - SHARED_RUN
        if len(hits) < needed:
            return
        first, last = hits[: len(hits) - needed + 1], hits[needed - 1:]
        close = first[last - first <= span]
        # A window that holds the runs starts at most this far before the first of them.
        starts = np.unique((close[:, None] - np.arange(span + 1)).ravel())
        starts = starts[starts >= 0]
        shared = np.searchsorted(hits, starts + span, "right") - np.searchsorted(hits, starts)
        text = np.searchsorted(bounds, starts, "right") - 1
        kept = (shared >= needed) & (starts + n - edits <= bounds[text + 1])
        starts, text = starts[kept], text[kept]
        best: dict[tuple[int, int], tuple[int, int]] = {}
        for k in range(0, len(starts), BLOCK_WINDOWS):
            at, of = starts[k:k + BLOCK_WINDOWS], text[k:k + BLOCK_WINDOWS]
            position = at[:, None] + np.arange(n + edits)
            stretches = np.where(position < bounds[of + 1][:, None], words[position], np.uint64(0))
            row, item = self._meetings(n, stretches[:, :n])
            for j in range(0, len(row), BLOCK_WINDOWS):
                r, i = row[j:j + BLOCK_WINDOWS], item[j:j + BLOCK_WINDOWS]
                distances = edit_distances(self.words[n][i], stretches[r])
                for x in np.flatnonzero(distances <= edits):
                    where = int(of[r[x]]), int(self.numbers[n][i[x]])
                    best[where] = min(best.get(where, (n, 0)), (int(distances[x]), int(at[r[x]] - bounds[of[r[x]]])))
        for (t, i), (distance, start) in best.items():
            yield t, i, start, distance

    def _meetings(self, n: int, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Distinct pairs of a window and an item of its length that share a key."""
        pairs = []
        for r, found in enumerate(walk_keys(windows)):
            keys, order = self.keys[n, r]
            low, high = np.searchsorted(keys, found), np.searchsorted(keys, found, "right")
            rows = np.repeat(np.arange(len(found)), high - low)
            within = np.arange(len(rows)) - np.repeat(np.cumsum(high - low) - (high - low), high - low)
            pairs.append(rows * len(order) + order[np.repeat(low, high - low) + within])
        return np.divmod(np.unique(np.concatenate(pairs)), len(self.numbers[n]))


def _finder(items: list[tuple]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = ItemIndex([text for _, text in items])
        for batch in batches:
            for first, texts in blocks(batch.column("text")):
                rows = list(index.find(texts))
                if rows:
                    text, item, start, distance = zip(*rows)
                    yield pa.RecordBatch.from_arrays([
                        batch.column("doc_id").take(pa.array([first + t for t in text])),
                        batch.column("text_key").take(pa.array([first + t for t in text])),
                        pa.array([items[i][0] for i in item], pa.int64()),
                        pa.array(start, pa.int64()), pa.array(distance, pa.int64()),
                    ], ["doc_id", "text_key", "item_id", "first_word", "edits"])

    return find


def find_items(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Each benchmark item that a document contains: doc_id, text_key, item_id, first_word and edits.

    first_word counts from 0 and is where the closest occurrence starts. text_key
    is a hash of the text, which with doc_id leads back to the row.
    """
    items = benchmark.where("text IS NOT NULL").select(F.col("item_id").cast("long"), "text")
    n_blocks = max(1, -(-items.count() // BLOCK_ITEMS))
    keyed = docs.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("text_key"))
    block = F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks))
    return reduce(DataFrame.unionByName, [
        keyed.mapInArrow(_finder([tuple(row) for row in items.where(block == i).collect()]),
                         "doc_id long, text_key long, item_id long, first_word long, edits long")
        for i in range(n_blocks)
    ])


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that contain no benchmark item, with the columns they came with."""
    found = find_items(docs, benchmark).select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key")).distinct()
    same_row = docs["doc_id"].cast("long").eqNullSafe(found["_id"]) & (F.xxhash64(docs["text"]) == found["_key"])
    return docs.join(found.hint("shuffle_hash"), same_row, "left_anti")
