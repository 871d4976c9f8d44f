"""Pack documents into sequences of bounded length, as few as best-fit decreasing finds.

Best-fit decreasing takes pieces by falling length and puts each into the open
sequence with the least room that still holds it. Where a piece goes depends on
lengths alone, and there are no more lengths than tokens in a sequence. So the
lengths are counted over all documents, and the packing is planned for counts
of equal pieces and equal sequences: a segment tree over remaining capacities
finds the tightest one in logarithmic time. The plan's size depends on the
sequence length, not on the number of documents. Each piece then looks its
place up by its length and its rank among the pieces of that length.

Edge cases: a null or empty text is one piece that holds the end mark only.
Documents longer than a sequence are cut into full pieces and a last, shorter
one; no other is cut. Repeated rows are packed as often as they occur. An empty
table gives an empty result, and columns other than doc_id and text are not read.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snapgrade.config import new_work_dir
from snapgrade.llm.words import blocks
from snapgrade.llm.tokens import END_OF_TEXT, WordTokenizer
from snapgrade.sinks.tables import write_table

SEQUENCE_TOKENS = 4096
#: Pieces of one length that are ranked in one task.
RANKED_TOGETHER = 50_000

_tokenizers: dict[str, WordTokenizer] = {}


class Capacities:
    """How many open sequences have each remaining capacity, as a segment tree."""

    def __init__(self, largest: int):
        self.leaves = 1 << largest.bit_length()
        self.tree = [0] * (2 * self.leaves)

    def add(self, capacity: int, count: int) -> None:
        node = capacity + self.leaves
        while node:
            self.tree[node] += count
            node //= 2

    def tightest(self, length: int) -> int | None:
        """The least capacity of an open sequence that holds the length."""
        node = length + self.leaves
        while not self.tree[node]:
            while node & 1:
                node //= 2
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node if self.tree[2 * node] else 2 * node + 1
        return node - self.leaves


def plan_packing(counts: dict[int, int], size: int = SEQUENCE_TOKENS) -> list[tuple[int, int, int, int, int]]:
    """Runs (length, first rank, first sequence, offset, pieces per sequence) for so many pieces of each length.

    The pieces of a run fill sequences of equal capacity one after another, each
    with the given number of pieces from the given offset on.
    """
    capacities, runs, opened = Capacities(size), [], 0
    free: dict[int, list[tuple[int, int]]] = {}  # by capacity: first sequence and number of sequences

    def release(capacity: int, first: int, number: int) -> None:
        if capacity and number:
            free.setdefault(capacity, []).append((first, number))
            capacities.add(capacity, number)

    for length in sorted((n for n in counts if n), reverse=True):
        rank, left = 0, counts[length]
        while left:
            room = capacities.tightest(length)
            if room is None:
                room, first, number = size, opened, -(-left // (size // length))
                opened += number
            else:
                first, number = free[room].pop()
                capacities.add(room, -number)
            each = room // length
            full = min(number, left // each)
            rest = min(left - full * each, each) if full < number else 0
            runs.append((length, rank, first, size - room, each))
            release(room - each * length, first, full)
            if rest:
                release(room - rest * length, first + full, 1)
            release(room, first + full + bool(rest), number - full - bool(rest))
            rank += full * each + rest
            left -= full * each + rest
    return runs


def _pieces(tokenizer_path: str, size: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizers.setdefault(tokenizer_path, None) or WordTokenizer(tokenizer_path)
        _tokenizers[tokenizer_path] = tokenizer
        end = np.array([END_OF_TEXT], "<u4")
        for batch in batches:
            rows, found = [], []
            for first, texts in blocks(batch.column("text")):
                for i, ids in enumerate(tokenizer.encode(texts), first):
                    ids = np.concatenate([ids, end])
                    for piece, start in enumerate(range(0, len(ids), size)):
                        part = ids[start:start + size]
                        rows.append(i)
                        found.append((piece, start, len(part), zlib.crc32(part.tobytes())))
            if found:
                piece, start, length, crc = zip(*found)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(pa.array(rows)), pa.array(piece, pa.int32()), pa.array(start, pa.int64()),
                     pa.array(length, pa.int64()), pa.array(crc, pa.int64())],
                    ["doc_id", "piece", "start", "length", "ids_crc32"])

    return cut


def _places(runs: list[tuple[int, int, int, int, int]]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ordered = np.array(sorted(runs), np.int64).reshape(-1, 5)
        keys = (ordered[:, 0] << 48) + ordered[:, 1]
        for batch in batches:
            length, rank = batch.column("length").to_numpy(), batch.column("rank").to_numpy()
            _, first_rank, sequence, offset, each = ordered[np.searchsorted(keys, (length << 48) + rank, "right") - 1].T
            further, within = np.divmod(rank - first_rank, np.maximum(each, 1))
            kept = [batch.column(c) for c in ("doc_id", "piece", "start", "length", "ids_crc32")]
            yield pa.RecordBatch.from_arrays(
                kept + [pa.array(sequence + further), pa.array(offset + within * length)],
                ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"])

    return place


def _ranked(pieces: DataFrame, counts: dict[int, int]) -> DataFrame:
    """Add each piece's rank, from 0, among those of its length; frequent lengths are ranked in parts."""
    parts = {n: -(-count // RANKED_TOGETHER) for n, count in counts.items() if count > RANKED_TOGETHER}
    n_parts = F.lit(1)
    if parts:
        n_parts = F.coalesce(F.element_at(F.create_map(*[F.lit(x) for item in parts.items() for x in item]), F.col("length").cast("int")), F.lit(1))
    dealt = pieces.withColumn("part", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), n_parts))
    own = dealt.groupBy("length", "part").agg(F.count("*").alias("size"))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    first = own.select("length", "part", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("first"))
    within = Window.partitionBy("length", "part").orderBy("doc_id", "piece", "ids_crc32")
    ranked = dealt.withColumn("within", F.row_number().over(within) - 1)
    return ranked.join(first, ["length", "part"]).withColumn("rank", F.col("first") + F.col("within"))


def pack_documents(docs: DataFrame, tokenizer_path: str, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """One row per piece of a document, with its ids' checksum and its place in a sequence.

    Columns: doc_id, piece, start (the document's tokens before it), length,
    ids_crc32, sequence_id and offset (the sequence's tokens before it).
    """
    spark = docs.sparkSession
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, piece int, start long, length long, ids_crc32 long"
    folder = new_work_dir(spark, "packing")
    write_table(docs.select("doc_id", "text").mapInArrow(_pieces(tokenizer_path, size), schema), folder)
    pieces = spark.read.schema(schema).parquet(folder)
    counts = {length: number for length, number in pieces.groupBy("length").count().collect()}
    return _ranked(pieces, counts).select("doc_id", "piece", "start", "length", "ids_crc32", "rank").mapInArrow(
        _places(plan_packing(counts, size)), f"{schema}, sequence_id long, offset long")
