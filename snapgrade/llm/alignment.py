"""Align the tokens that two tokenizers make of the same texts.

The tokens of each side form a 0/1 matrix over the bytes of the text, kept in
compressed rows. The row products of one matrix with the transpose of the other
link every two tokens that share bytes, with the number of bytes they share. The
offsets where tokens of both sides end cut a text into groups. The tokens' matrices
over these groups give each group's tokens, and their product links all tokens
of a group.

Linked tokens that also end together are counted by their ids over the whole
corpus. One of two such tokens ends with the other's bytes, so the number of
different pairs is bounded by the two vocabularies, whatever the corpus.

Edge cases: a null or empty text has no tokens, and neither has one that a
tokenizer does not give back byte by byte. Repeated rows and repeated or null ids
are separate texts, each counted. Only doc_id and text are read, so other columns
may have any name. An empty table gives an empty result.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from snapgrade.llm.words import blocks

#: Products formed at once; it bounds the memory of a row product.
PRODUCTS = 1 << 21
#: How byte-level vocabularies of this kind split a text before merging.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Half the white space that the faster encoder's pattern may have to step back over.
LONG_SPACE = 2500

ALIGNED = ("n_a long, n_b long, n_groups long, n_links long, n_overlaps long, n_group_links long, groups string, "
           "pairs array<struct<a:int,b:int,links:int>>")


@dataclass
class Incidence:
    """A 0/1 matrix in compressed rows: row i has ones in columns[starts[i]:starts[i + 1]]."""

    starts: np.ndarray
    columns: np.ndarray
    width: int

    @classmethod
    def of_labels(cls, labels: np.ndarray, width: int) -> Incidence:
        """Rows with a single one each."""
        return cls(np.arange(len(labels) + 1), labels, width)

    def transposed(self) -> Incidence:
        rows = np.repeat(np.arange(len(self.starts) - 1), np.diff(self.starts))
        starts = np.concatenate([[0], np.cumsum(np.bincount(self.columns, minlength=self.width))])
        return Incidence(starts, rows[np.argsort(self.columns, kind="stable")], len(self.starts) - 1)

    def times(self, other: Incidence) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Row, column and value of the product's entries, some whole rows at a time.

        Each one of a row brings in the row of the other matrix that it points to;
        entries that meet in a column add up.
        """
        sizes = np.diff(other.starts)[self.columns]
        work = np.concatenate([[0], np.cumsum(sizes)])[self.starts]
        first = 0
        while first < len(work) - 1:
            last = max(int(np.searchsorted(work, work[first] + PRODUCTS, "right")) - 1, first + 1)
            ones = slice(self.starts[first], self.starts[last])
            own = sizes[ones]
            within = np.arange(own.sum()) - np.repeat(np.cumsum(own) - own, own)
            columns = other.columns[np.repeat(other.starts[self.columns[ones]], own) + within]
            rows = np.repeat(np.arange(first, last), np.diff(work[first:last + 1]))
            keys = rows * other.width + columns
            if (keys[1:] < keys[:-1]).any():
                keys.sort()
            new = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])[:len(keys)])
            yield keys[new] // other.width, keys[new] % other.width, np.diff(np.append(new, len(keys)))
            first = last


def _has_long_space(text: str) -> bool:
    """Whether a text may have white space of twice the length: that covers one of these parts."""
    return any(text[k:k + LONG_SPACE].isspace() for k in range(0, len(text), LONG_SPACE))


class ByteTokenizer:
    """Ids and bytes of a byte-level BPE tokenizer file; special tokens in a text are plain text."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        model = json.loads(self.tokenizer.to_str())["model"]
        # Printable bytes stand for themselves, the others for characters from 256 on.
        printable = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
        others = [b for b in range(256) if b not in printable]
        byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
        ids = {piece: number for piece, number in model["vocab"].items() if all(c in byte_of for c in piece)}
        self.pieces = [b""] * (max(model["vocab"].values()) + 1)
        for piece, number in ids.items():
            self.pieces[number] = bytes(map(byte_of.__getitem__, piece))
        special = {token["id"] for token in json.loads(self.tokenizer.to_str())["added_tokens"]}
        merged = [ids["".join(pair)] for pair in model["merges"]]
        if merged != sorted(merged):
            raise ValueError(f"{path} does not number its pieces in the order of its merges")
        ranks = {self.pieces[number]: number for number in ids.values() if number not in special}
        self.encoding = tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, one after another, and how many each text has."""
        ids = [np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, np.int64) if _has_long_space(text)
               else self.encoding.encode_to_numpy(text, disallowed_special=()) for text in (f" {text}" for text in texts)]
        return np.concatenate([np.empty(0, np.int64), *ids]), np.fromiter(map(len, ids), np.int64, len(ids))


class PieceTokenizer:
    """Ids and bytes of a SentencePiece file, which itself puts a space in front of a text.

    If pieces have spaces in front only, the runs between single spaces are encoded
    apart, and each different run of a block of texts once.
    """

    def __init__(self, path: str):
        self.model = SentencePieceProcessor(model_file=path)
        names = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        self.pieces = [bytes([int(name[3:5], 16)]) if self.model.is_byte(i) else name.replace("▁", " ").encode()
                       for i, name in enumerate(names)]
        self.splits = not any("▁" in name.lstrip("▁") for name in names)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, one after another, and how many each has: none if its bytes don't come back."""
        runs = [text.split(" ") if self.splits and "  " not in f" {text} " else [text] for text in texts]
        numbers = {run: k for k, run in enumerate(dict.fromkeys(chain.from_iterable(runs)))}
        ids = self.model.encode(list(numbers), num_threads=1)
        exact = np.array([b"".join(map(self.pieces.__getitem__, own)) == b" " + run.encode() for run, own in zip(numbers, ids)], bool)
        lengths = np.fromiter(map(len, ids), np.int64, len(ids))
        flat = np.fromiter(chain.from_iterable(ids), np.int64, lengths.sum())
        order = np.fromiter(map(numbers.__getitem__, chain.from_iterable(runs)), np.int64)
        text_of = np.repeat(np.arange(len(texts)), np.fromiter(map(len, runs), np.int64, len(runs)))
        whole = np.bincount(text_of, ~exact[order], len(texts)) == 0
        order, text_of = order[whole[text_of]], text_of[whole[text_of]]
        own = lengths[order]
        places = np.repeat(np.cumsum(lengths)[order] - np.cumsum(own), own) + np.arange(own.sum())
        return flat[places], np.bincount(text_of, own, len(texts)).astype(np.int64)


class _Side:
    """One tokenizer's tokens of a block of texts, laid end to end."""

    def __init__(self, ids: np.ndarray, counts: np.ndarray, pieces: list[bytes]):
        self.ids = ids.astype(np.int64)
        self.bounds = np.concatenate([[0], np.cumsum(counts)])
        self.ends = np.cumsum(np.fromiter(map(len, pieces), np.int64, len(pieces))[self.ids])

    def bytes(self) -> Incidence:
        size = int(self.ends[-1]) if len(self.ends) else 0
        return Incidence(np.concatenate([[0], self.ends]), np.arange(size), size)

    def per_text(self, at: np.ndarray) -> np.ndarray:
        """How many of the tokens at these places each text has."""
        return np.diff(np.searchsorted(at, self.bounds))


@cache
def _written_ids(width: int) -> tuple[np.ndarray, np.ndarray]:
    """All ids of up to so many digits as text, with each stop behind them, and their lengths."""
    names = [f"{i}{stop}" for stop in ",|;" for i in range(10 ** width)]
    return np.array(names, f"S{width + 1}"), np.array(list(map(len, names)))


class Alignment:
    """The tokens of two tokenizers over the same texts, with their links and groups."""

    def __init__(self, texts: list[str], one: ByteTokenizer | PieceTokenizer, other: ByteTokenizer | PieceTokenizer):
        (ids_a, n_a), (ids_b, n_b) = one.encode(texts), other.encode(texts)
        both = np.array(list(map(bool, texts)), bool) & (n_a > 0) & (n_b > 0)
        self.a = _Side(ids_a[np.repeat(both, n_a)], n_a * both, one.pieces)
        self.b = _Side(ids_b[np.repeat(both, n_b)], n_b * both, other.pieces)
        size = int(self.a.ends[-1]) + 1 if len(self.a.ends) else 1
        both = np.zeros(size, np.int8)
        both[self.a.ends] = 1
        both[self.b.ends] += 1
        cuts = both == 2
        self.last_a, self.last_b = cuts[self.a.ends], cuts[self.b.ends]
        self.n_groups = int(self.last_a.sum())
        self.group_a, self.group_b = (np.cumsum(last) - last for last in (self.last_a, self.last_b))

    def overlaps(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Places of every two tokens that share bytes, and how many."""
        return self.a.bytes().times(self.b.bytes().transposed())

    def group_links(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Places of every two tokens of one group."""
        return Incidence.of_labels(self.group_a, self.n_groups).times(
            Incidence.of_labels(self.group_b, self.n_groups).transposed())

    def group_texts(self) -> list[str]:
        """Each text's groups as the ids of both sides: a1,a2|b1;a3|b2,b3."""
        per_group = [np.diff(Incidence.of_labels(group, self.n_groups).transposed().starts) for group in (self.group_a, self.group_b)]
        before_a, before_b = np.cumsum(per_group[0]), np.cumsum(per_group[1]) - per_group[1]
        # Where each token stands when the groups are written one after another.
        place_a = np.arange(len(self.a.ids)) + before_b[self.group_a]
        place_b = np.arange(len(self.b.ids)) + before_a[self.group_b]
        width = len(str(max(self.a.ids.max(initial=0), self.b.ids.max(initial=0))))
        names, lengths = _written_ids(width)
        chosen = np.empty(len(place_a) + len(place_b), np.int64)
        chosen[place_a] = self.a.ids + 10 ** width * self.last_a
        chosen[place_b] = self.b.ids + 2 * 10 ** width * self.last_b
        sizes = np.concatenate([[0], np.cumsum(lengths[chosen])])
        ends = sizes[self.a.bounds + self.b.bounds].tolist()
        text = names[chosen].tobytes().replace(b"\0", b"").decode()
        return [text[start:max(end - 1, start)] for start, end in zip(ends, ends[1:])]

    def columns(self) -> list[pa.Array]:
        """The values of ALIGNED, one row for each text."""
        counts = {"overlaps": 0, "groups": 0}
        together = []
        for rows, columns, _ in self.overlaps():
            counts["overlaps"] += self.a.per_text(rows)
            same = self.a.ends[rows] == self.b.ends[columns]
            together.append((rows[same], columns[same]))
        for rows, _, _ in self.group_links():
            counts["groups"] += self.a.per_text(rows)
        n = len(self.a.bounds) - 1
        at_a, at_b = map(np.concatenate, zip(*together)) if together else (np.empty(0, np.int64),) * 2
        n_links = self.a.per_text(at_a)
        keys, links = np.unique(
            (np.repeat(np.arange(n), n_links) << 40) + (self.a.ids[at_a] << 20) + self.b.ids[at_b], return_counts=True)
        pairs = pa.StructArray.from_arrays(
            [pa.array(x.astype(np.int32)) for x in ((keys >> 20) & 0xFFFFF, keys & 0xFFFFF, links)], ["a", "b", "links"])
        offsets = np.searchsorted(keys >> 40, np.arange(n + 1)).astype(np.int32)
        longs = [np.diff(self.a.bounds), np.diff(self.b.bounds), self.a.per_text(np.flatnonzero(self.last_a)), n_links,
                 *(np.zeros(n, np.int64) + count for count in counts.values())]
        return [*(pa.array(x, pa.int64()) for x in longs), pa.array(self.group_texts(), pa.string()),
                pa.ListArray.from_arrays(pa.array(offsets), pairs)]


_tokenizers: dict[str, ByteTokenizer | PieceTokenizer] = {}


def load_tokenizer(path: str) -> ByteTokenizer | PieceTokenizer:
    """A tokenizer by its file, kept while the worker lives."""
    if path not in _tokenizers:
        _tokenizers[path] = (PieceTokenizer if path.endswith(".model") else ByteTokenizer)(path)
    return _tokenizers[path]


def _aligning(path_a: str, path_b: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizers = load_tokenizer(path_a), load_tokenizer(path_b)
        names = ["doc_id", *(column.split()[0] for column in ALIGNED.split(", "))]
        for batch in batches:
            for first, texts in blocks(batch.column("text")):
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(first, len(texts)), *Alignment(texts, *tokenizers).columns()], names)

    return align


def align_documents(docs: DataFrame, path_a: str, path_b: str) -> DataFrame:
    """Every text's groups of tokens under two tokenizer files, and the id pairs that end together in it.

    n_overlaps counts the tokens of both sides that share bytes, n_group_links those
    that share a group, and n_links those that share bytes and end together.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(_aligning(path_a, path_b), f"doc_id {id_type}, {ALIGNED}")


def pair_counts(aligned: DataFrame) -> DataFrame:
    """How often the corpus links each id pair, and whether no other partner of b is linked to it more often."""
    counts = aligned.select(F.inline("pairs")).groupBy("a", "b").agg(F.sum("links").alias("count"))
    return counts.withColumn("best", F.col("count") == F.max("count").over(Window.partitionBy("b")))


def link_strengths(aligned: DataFrame, row: str) -> DataFrame:
    """Each text's links by how usual they are in the corpus: n_best and count_sum.

    ``row`` names a column that tells the texts apart. The table should be a
    written one, as it is read twice. The id pairs are few enough to broadcast.
    """
    links = aligned.select(row, F.inline("pairs"))
    return (
        links.join(F.broadcast(pair_counts(aligned)), ["a", "b"])
        .groupBy(row)
        .agg(F.sum(F.when(F.col("best"), F.col("links")).otherwise(0)).alias("n_best"),
             F.sum(F.col("links") * F.col("count")).alias("count_sum")))
