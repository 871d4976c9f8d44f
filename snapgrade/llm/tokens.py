"""Token ids of whole texts, with the ids of frequent words remembered.

This suits tokenizers that take text as small letters, drop white space and never
join letters with stops. They encode each run of other characters on its own, so
the ids of a text are those of its runs one after another. Most runs come again
and again. New ones are encoded together, kept apart by a mark that
does not occur in them and has an id of its own. The ids of all known runs lie in one
array, from which those of a text are copied at once.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import tiktoken
from tokenizers import Tokenizer

END_OF_TEXT = 1
#: Runs remembered, and their characters. Beyond either the half in use most often stays, without long ones.
REMEMBERED, REMEMBERED_CHARACTERS, LONG = 800_000, 20_000_000, 40
STOPS = ".,;:!?"
_MARKS = "~^|\\"


def plain_word_encoding(tokenizer: Tokenizer) -> tuple[tiktoken.Encoding, np.ndarray] | None:
    """A faster encoding of the same vocabulary for small Latin letters, with a flag for each id that ends a word.

    It holds if the vocabulary marks word ends and numbers its pieces in the
    order of its merges; a zero byte stands for the end. Otherwise there is none.
    """
    model = json.loads(tokenizer.to_str())["model"]
    suffix, ids = model.get("end_of_word_suffix"), model["vocab"]
    merged = [ids["".join(pair)] for pair in model.get("merges", [])]
    if not suffix or merged != sorted(merged):
        return None
    # Byte-level vocabularies write printable bytes as themselves and the others as characters from 256 on.
    printable = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    others = [b for b in range(256) if b not in printable]
    byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    ranks, ends = {}, np.zeros(max(ids.values()) + 1, bool)
    for piece, number in ids.items():
        word = piece.removesuffix(suffix)
        if all(c in byte_of for c in word) and word:
            ends[number] = word != piece
            ranks[bytes(byte_of[c] for c in word) + b"\0" * (word != piece)] = number
    return tiktoken.Encoding("words", pat_str=r"[^\x00]+\x00", mergeable_ranks=ranks, special_tokens={}), ends


class Numbers(dict):
    """Numbers runs in the order in which they are first asked for; ``new`` lists those since it was last cleared."""

    def __init__(self, runs: Iterable[str] = ()):
        super().__init__((run, k) for k, run in enumerate(runs))
        self.new: list[str] = []

    def __missing__(self, run: str) -> int:
        self.new.append(run)
        number = self[run] = len(self)
        return number


def gather(ids: np.ndarray, lengths: np.ndarray, order: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ids that lie one after another in parts of these lengths, copied part by part in an order; and the parts' ends."""
    own = lengths[order]
    ends = np.cumsum(own)
    return ids[np.repeat((np.cumsum(lengths) - lengths)[order] - (ends - own), own) + np.arange(own.sum())], ends


class WordTokenizer:
    """Encodes with the file of such a tokenizer."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        ids = {mark: self._ids(mark) for mark in _MARKS}
        self.marks = {mark: own[0] for mark, own in ids.items() if len(own) == 1}
        self.plain = plain_word_encoding(self.tokenizer)
        self.numbers = Numbers()
        self.ids, self.lengths, self.uses = np.empty(0, "<u4"), np.empty(0, np.int64), np.empty(0, np.int64)
        self.characters = 0

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")

    def _plain_ids(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of plain words, one after another, and how many each has."""
        if not words:
            return np.empty(0, "<u4"), np.empty(0, np.int64)
        encoding, word_ends = self.plain
        ids = encoding.encode_to_numpy("\0".join(words) + "\0", disallowed_special=()).astype("<u4")
        return ids, np.diff(np.flatnonzero(word_ends[ids]), prepend=-1)

    def _run_ids(self, runs: list[str]) -> dict[str, bytes]:
        """The ids of any runs, encoded together."""
        known, joined = {}, " ".join(runs)
        mark = next((m for m in self.marks if m not in joined), None)
        if mark is None:
            known = {run: self._ids(run).tobytes() for run in runs if any(m in run for m in self.marks)}
            runs = [run for run in runs if run not in known]
            mark = next(iter(self.marks))
        if runs:
            ids = self._ids(f" {mark} ".join(runs))
            cuts = np.flatnonzero(ids == self.marks[mark])
            starts, ends, data = np.append(0, cuts + 1) * 4, np.append(cuts, len(ids)) * 4, ids.tobytes()
            known.update((run, data[a:b]) for run, a, b in zip(runs, starts.tolist(), ends.tolist()))
        return known

    def _learn(self, runs: list[str]) -> None:
        """Remember the ids of new runs."""
        # Each run is a plain word and the stops behind it, or all of it stands among the others.
        words, others = Numbers(), Numbers([""])
        parts = []
        for run in runs:
            word = run.rstrip(STOPS)
            # Letters up to U+012F have one form each and simple small letters.
            if self.plain and word.isalpha() and (word.isascii() or max(word) < "\u0130"):
                parts += words[word.lower()], ~others[run[len(word):]]
            else:
                parts += ~others[run], ~0
        ids, lengths = self._plain_ids(list(words))
        known = {"": b""}
        for k in range(0, len(others.new), 5000):
            known |= self._run_ids(others.new[k:k + 5000])
        found = [known[run] for run in others]
        ids = np.concatenate([ids, np.frombuffer(b"".join(found), "<u4")])
        lengths = np.concatenate([lengths, np.array([len(own) // 4 for own in found])])
        order = np.array(parts, np.int64)
        order = np.where(order < 0, len(words) + ~order, order)
        self.ids = np.concatenate([self.ids, gather(ids, lengths, order)[0]])
        self.lengths = np.concatenate([self.lengths, lengths[order].reshape(-1, 2).sum(1)])
        self.uses = np.concatenate([self.uses, np.zeros(len(runs), np.int64)])
        self.characters += sum(map(len, runs))

    def _forget(self) -> None:
        """Keep the half of the runs that came most often, without long ones."""
        runs = list(self.numbers)
        short = np.fromiter(map(len, runs), np.int64, len(runs)) <= LONG
        kept = np.sort(np.argsort(np.where(short, -self.uses, 1), kind="stable")[:min(len(runs) // 2, int(short.sum()))])
        self.ids = gather(self.ids, self.lengths, kept)[0]
        self.lengths, self.uses = self.lengths[kept], self.uses[kept] // 2
        self.numbers = Numbers(runs[k] for k in kept.tolist())
        self.characters = sum(map(len, self.numbers))

    def encode(self, texts: list[str]) -> Iterator[np.ndarray]:
        """The ids of each text, without special tokens."""
        if len(self.numbers) > REMEMBERED or self.characters > REMEMBERED_CHARACTERS:
            self._forget()
        split = [text.replace("\n", " ").split(" ") for text in texts]
        order = np.fromiter(map(self.numbers.__getitem__, chain.from_iterable(split)), np.int64)
        if self.numbers.new:
            self._learn(self.numbers.new)
            self.numbers.new = []
        self.uses += np.bincount(order, minlength=len(self.uses))
        tokens, ends = gather(self.ids, self.lengths, order)
        bounds = np.append(0, ends)[np.cumsum([0, *map(len, split)])].tolist()
        for start, end in zip(bounds, bounds[1:]):
            yield tokens[start:end]
