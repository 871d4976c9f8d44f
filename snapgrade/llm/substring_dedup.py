"""Remove long word sequences that occur more than once in a corpus.

A window is 35 consecutive words of one document. It is repeated if the same
words start anywhere else, in this document or another. Every word covered by a
repeated window goes; all windows are judged on the input.

Hashing each window would move a value for each word of the corpus. Instead,
only short runs at cover positions are hashed first. The positions are those
whose distance from the document's start is in a difference cover modulo 21:
for any two places there is a shift under 21 that takes both to cover positions.
So two equal windows always share a run of 35 - 21 + 1 = 15 words that starts at
a cover position of both. Whole windows are then compared only around the runs
found twice.

Hashes are 64 bits long. What occurs twice is found by sorting each part of the
hashes and looking at neighbours, and a text's own repetitions are combined
before the shuffle. Copies of a text share one key, so a group of any size sends
its answers back once.

Edge cases: a null or blank text has no words and loses none; a text with fewer
words than a window keeps them all. Repeated rows are copies of each other. An
empty table gives an empty result. Only doc_id and text are read.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapgrade.llm.words import Words, blocks, mix, run_hashes

WINDOW_WORDS = 35
PERIOD = 21
#: Every number below PERIOD is a difference of two of these modulo PERIOD.
COVER = (3, 6, 7, 12, 14)
ANCHOR_WORDS = WINDOW_WORDS - PERIOD + 1

_IN_COVER = np.isin(np.arange(PERIOD), COVER)
Batches = Iterator[pa.RecordBatch]


class Runs:
    """All runs of so many words in a block of texts: hashes, texts they are in and places there."""

    def __init__(self, words: Words, length: int):
        self.hashes = run_hashes(words.hashes, length)
        starts = np.arange(len(self.hashes))
        self.text = np.searchsorted(words.bounds, starts, "right") - 1
        self.place = starts - words.bounds[self.text]
        self.whole = starts + length <= words.bounds[self.text + 1]

    def anchors(self) -> np.ndarray:
        return np.flatnonzero(self.whole & _IN_COVER[self.place % PERIOD])


def _hash_rows(hashes: np.ndarray, texts: np.ndarray, keys: np.ndarray) -> pa.RecordBatch:
    """(hash, key) rows; a hash found several times in a text is sent twice, which says as much."""
    _, first, counts = np.unique(mix(hashes + mix(texts.astype(np.uint64))), return_index=True, return_counts=True)
    chosen = np.sort(np.concatenate([first, first[counts > 1]]))
    return pa.RecordBatch.from_arrays(
        [pa.array(hashes[chosen].view(np.int64)), pa.array(keys[texts[chosen]])], ["hash", "key"])


def _anchors(batches: Batches) -> Batches:
    for batch in batches:
        keys = batch.column("key").to_numpy()
        for first, texts in blocks(batch.column("text")):
            runs = Runs(Words(texts), ANCHOR_WORDS)
            at = runs.anchors()
            yield _hash_rows(runs.hashes[at], runs.text[at], keys[first:])


def _windows_around(batches: Batches) -> Batches:
    """Hashes of the windows that hold one of the text's repeated anchors."""
    for batch in batches:
        keys, found = batch.column("key").to_numpy(), batch.column("hashes")
        for first, texts in blocks(batch.column("text")):
            words = Words(texts)
            runs, windows = Runs(words, ANCHOR_WORDS), Runs(words, WINDOW_WORDS)
            at = runs.anchors()
            repeated = at[np.isin(runs.hashes[at], found.slice(first, len(texts)).flatten().to_numpy().view(np.uint64))]
            near = np.zeros(len(runs.hashes) + 1, np.int64)
            np.add.at(near, np.maximum(repeated - (PERIOD - 1), 0), 1)
            np.add.at(near, repeated + 1, -1)
            chosen = np.flatnonzero((np.cumsum(near)[:len(windows.hashes)] > 0) & windows.whole)
            yield _hash_rows(windows.hashes[chosen], windows.text[chosen], keys[first:])


def _found_twice(batches: Batches) -> Batches:
    """Of rows sorted by hash, those whose hash comes again; equal rows are combined where they meet in a batch."""
    held, held_repeats = None, False
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = np.stack([batch.column("hash").to_numpy(), batch.column("key").to_numpy()])
        if held is not None:
            rows = np.concatenate([held, rows], axis=1)
        same = rows[0, 1:] == rows[0, :-1]
        repeats = np.append(same, False)
        repeats[1:] |= same
        repeats[0] |= held_repeats
        held, held_repeats = rows[:, -1:], repeats[-1]
        yield _distinct(rows[:, :-1][:, repeats[:-1]])
    if held_repeats:
        yield _distinct(held)


def _distinct(rows: np.ndarray) -> pa.RecordBatch:
    first = np.unique(mix(rows[0].view(np.uint64) + mix(rows[1].view(np.uint64))), return_index=True)[1]
    return pa.RecordBatch.from_arrays([pa.array(rows[1][first]), pa.array(rows[0][first])], ["key", "hash"])


def _repeated_by_text(hashes: DataFrame) -> DataFrame:
    """For each text key, its hashes that occur more than once in the corpus."""
    found = hashes.repartition("hash").sortWithinPartitions("hash").mapInArrow(_found_twice, "key long, hash long")
    return found.groupBy("key").agg(F.collect_list("hash").alias("hashes"))


def _removal(columns: list[str]) -> Callable[[Batches], Batches]:
    def remove(batches: Batches) -> Batches:
        for batch in batches:
            found = batch.column("hashes")
            for first, texts in blocks(batch.column("text")):
                own = found.slice(first, len(texts))
                n_words, n_removed, kept = [], [], []
                for text, hashes in zip(texts, own):
                    split = text.encode().split()
                    gone = np.zeros(len(split), bool)
                    if hashes.is_valid:
                        starts = np.isin(run_hashes(Words([text]).hashes, WINDOW_WORDS), hashes.values.to_numpy().view(np.uint64))
                        covered = np.cumsum(np.append(starts, np.zeros(WINDOW_WORDS, bool)))
                        covered[WINDOW_WORDS:] -= covered[:-WINDOW_WORDS].copy()
                        gone = covered[:len(split)] > 0
                        split = list(compress(split, ~gone))
                    n_words.append(len(gone))
                    n_removed.append(int(gone.sum()))
                    kept.append(b" ".join(split).decode())
                yield pa.RecordBatch.from_arrays(
                    [*[batch.column(c).slice(first, len(texts)) for c in columns],
                     pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()), pa.array(kept, pa.string())],
                    [*columns, "n_words", "n_removed", "kept_text"])

    return remove


def remove_repeats(docs: DataFrame) -> DataFrame:
    """doc_id, n_words, n_removed and kept_text: the words that are left, joined by single spaces."""
    keyed = docs.select("doc_id", "text", F.xxhash64("text").alias("key"))
    anchors = _repeated_by_text(keyed.mapInArrow(_anchors, "hash long, key long"))
    # The same columns as in the last join, so that Spark moves the texts only once.
    around = keyed.join(anchors, "key").select("doc_id", "text", "key", "hashes")
    windows = _repeated_by_text(around.mapInArrow(_windows_around, "hash long, key long"))
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return keyed.join(windows, "key", "left").select("doc_id", "text", "hashes").mapInArrow(
        _removal(["doc_id"]), f"doc_id {id_type}, n_words long, n_removed long, kept_text string")
