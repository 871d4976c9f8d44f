"""Draw documents that resemble a target corpus, by importance weights.

Runs of one to three words are counted in hashed buckets, over the whole corpus and
over the target's texts. A bucket's gain is the log of how much more frequent it is
in the target; a document's weight is the sum of its runs' gains. Adding Gumbel noise
and taking the highest scores draws without replacement in proportion to the weights.
The noise comes from a hash of the document's id, so a draw can be repeated.

Scores are ranked by parallel sorting with regular sampling: each run of rows is
sorted where it lies and gives rows at regular distances; these give the splitters;
each segment between two splitters is sorted by itself, and the sizes of the segments
before it give exact ranks. No segment holds over twice its even share.

Words are runs of digits, letters and characters beyond ASCII, with A-Z as a-z.

Edge cases: null and blank texts have no words and weigh nothing. A null id takes
part with empty text in place of the id. Equal scores go to the smaller id, null
first; repeated rows each count and are drawn one by one. Other columns may have any
name. An empty table gives an empty result.
"""

from __future__ import annotations

import zlib
from bisect import bisect_right
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snapgrade.llm.words import blocks
from snapgrade.sinks.tables import write_table

BUCKETS = 10_000
PERCENT, MIN_WORDS, SEED = 5, 20, 42
#: Bytes up to which words are hashed all at once; longer ones are hashed one by one.
SHORT = 64

_WORDS = bytes(b + 32 if 0x41 <= b <= 0x5A else b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256))


@cache
def _crc_tables() -> tuple[np.ndarray, np.ndarray]:
    """CRC-32 steps by byte, and by length what so many zero bytes make of each byte of a state."""
    step = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        step = (step >> 1) ^ np.where(step & 1, np.uint32(0xEDB88320), np.uint32(0))
    state = np.arange(256, dtype=np.uint32) << (np.arange(4, dtype=np.uint32)[:, None] * 8)
    shifts = [state]
    for _ in range(SHORT):
        state = step[state & 255] ^ (state >> 8)
        shifts.append(state)
    return step, np.stack(shifts)


def word_crcs(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The CRC-32 of every word."""
    step, _ = _crc_tables()
    order = np.argsort(-np.minimum(lengths, SHORT + 1), kind="stable")
    at, size = starts[order], lengths[order]
    long = int(np.searchsorted(-size, -SHORT)) if len(size) else 0
    crcs = np.full(len(size), 0xFFFFFFFF, np.uint32)
    active = np.searchsorted(-size[long:], -np.arange(SHORT)) + long
    for k, end in enumerate(active.tolist()):
        if end == long:
            break
        part = crcs[long:end]
        crcs[long:end] = step[(part ^ data[at[long:end] + k]) & 255] ^ (part >> 8)
    crcs ^= np.uint32(0xFFFFFFFF)
    for k in range(long):
        crcs[k] = zlib.crc32(data[at[k]:at[k] + size[k]])
    found = np.empty_like(crcs)
    found[order] = crcs
    return found


class Features:
    """The buckets of all runs of one to three words of a block of texts, and the text of each."""

    def __init__(self, texts: list[str], n_buckets: int = BUCKETS):
        parts = [text.encode() for text in texts]
        self.data = np.frombuffer(b" ".join(parts).translate(_WORDS), np.uint8)
        is_word = np.concatenate([[False], self.data != 0x20, [False]])
        edges = np.flatnonzero(is_word[1:] != is_word[:-1])
        self.starts, self.lengths = edges[::2], edges[1::2] - edges[::2]
        text_starts = np.cumsum([0] + [len(part) + 1 for part in parts])
        self.n_words = np.diff(np.searchsorted(self.starts, text_starts))
        of_word = np.repeat(np.arange(len(texts)), self.n_words)
        single = word_crcs(self.data, self.starts, self.lengths)
        runs, owners, run = [single], [of_word], single
        for n in (2, 3):
            same = of_word[n - 1:] == of_word[:len(of_word) - n + 1]
            run = self._joined(run[:-1], single[n - 1:], n)
            runs.append(run[same])
            owners.append(of_word[n - 1:][same])
        self.buckets = np.concatenate(runs) % np.uint32(n_buckets)
        self.owners = np.concatenate(owners)

    def _joined(self, runs: np.ndarray, words: np.ndarray, n: int) -> np.ndarray:
        """The CRC-32 of runs of n words, from those of one less and of their last words."""
        step, shifts = _crc_tables()
        lengths = self.lengths[n - 1:]
        state = ~runs
        state = ~(step[(state ^ np.uint32(0x20)) & 255] ^ (state >> 8))
        short = np.minimum(lengths, SHORT)
        joined = words.copy()
        for k in range(4):
            joined ^= shifts[short, k, (state >> np.uint32(8 * k)) & 255]
        for i in np.flatnonzero(lengths > SHORT).tolist():
            spans = zip(self.starts[i:i + n].tolist(), self.lengths[i:i + n].tolist())
            joined[i] = zlib.crc32(b" ".join(self.data[start:start + size].tobytes() for start, size in spans))
        return joined


def _counting(n_buckets: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(n_buckets, np.int64)
        for batch in batches:
            for _, texts in blocks(batch.column("text")):
                counts += np.bincount(Features(texts, n_buckets).buckets, minlength=n_buckets)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(n_buckets)), pa.array(counts)], ["bucket", "count"])

    return count


def bucket_counts(texts: DataFrame, n_buckets: int = BUCKETS) -> np.ndarray:
    """How many runs of words of all texts fall in each bucket; tasks add up their own first."""
    counted = texts.select("text").mapInArrow(_counting(n_buckets), "bucket long, count long")
    found = counted.groupBy("bucket").agg(F.sum("count").alias("count")).toArrow()
    counts = np.zeros(n_buckets, np.int64)
    counts[np.asarray(found.column("bucket"))] = np.asarray(found.column("count"))
    return counts


def bucket_gains(target: np.ndarray, source: np.ndarray) -> np.ndarray:
    """Thousandths of the log of each bucket's share in the target against that in the source, one added to each."""
    t, s = target.astype(float), source.astype(float)
    return np.floor(1000 * np.log((t + 1) * (s.sum() + len(s)) / ((s + 1) * (t.sum() + len(t)))))


def _weighing(gains: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in blocks(batch.column("text")):
                found = Features(texts, len(gains))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(first, len(texts)), pa.array(found.n_words),
                     pa.array(np.bincount(found.owners, minlength=len(texts))),
                     pa.array(np.bincount(found.owners, gains[found.buckets], len(texts)).astype(np.int64))],
                    ["doc_id", "n_words", "n_features", "weight"])

    return weigh


def _order(score: int, doc_id: object) -> tuple:
    return -score, doc_id is not None, doc_id


def _placing(splitters: list[tuple]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(batch.column("score").to_pylist(), batch.column("doc_id").to_pylist())
            segments = [bisect_right(splitters, _order(*row)) for row in rows]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(segments, pa.int32())], [*batch.schema.names, "segment"])

    return place


def rank_scores(scored: DataFrame, segments: int | None = None) -> DataFrame:
    """Add the exact rank of every row by score, highest first, then doc_id.

    The table should be a written one, as it is read several times. The driver sees
    at most about the square of the number of segments in samples.
    """
    segments = segments or int(scored.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = [F.desc("score"), F.asc_nulls_first("doc_id")]
    distance = max(scored.count() // segments ** 2, 1)
    position = F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)
    samples = (
        scored.select("score", "doc_id").coalesce(segments).sortWithinPartitions(*order)
        .withColumn("position", position).where(F.col("position") % distance == distance // 2))
    keys = sorted(_order(row.score, row.doc_id) for row in samples.collect())
    splitters = [keys[len(keys) * k // segments] for k in range(1, segments)] if keys else []
    placed = scored.mapInArrow(_placing(splitters), f"{_columns(scored)}, segment int")
    sizes = placed.groupBy("segment").agg(F.count("*").alias("size"))
    before = F.sum("size").over(Window.orderBy("segment")) - F.col("size")
    within = F.row_number().over(Window.partitionBy("segment").orderBy(*order))
    return (
        placed.withColumn("within", within)
        .join(F.broadcast(sizes.select("segment", before.alias("before"))), "segment")
        .withColumn("rank", F.col("before") + F.col("within"))
        .drop("segment", "before", "within"))


def _columns(df: DataFrame) -> str:
    return ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in df.schema)


def resample(docs: DataFrame, target: DataFrame, work_dir: str, percent: int = PERCENT, min_words: int = MIN_WORDS,
             seed: int = SEED, n_buckets: int = BUCKETS) -> DataFrame:
    """Every document's n_words, n_features, weight and score, and the rank of those drawn.

    Of the documents with at least ``min_words`` words, ``percent`` of a hundred are
    drawn, rounded down. The scores are written below ``work_dir``.
    """
    gains = bucket_gains(bucket_counts(target, n_buckets), bucket_counts(docs, n_buckets))
    id_type = docs.schema["doc_id"].dataType.simpleString()
    weighed = docs.select("doc_id", "text").mapInArrow(
        _weighing(gains), f"doc_id {id_type}, n_words long, n_features long, weight long")
    key = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    chance = (F.conv(F.substring(F.sha2(key, 256), 1, 8), 16, 10).cast("double") + 0.5) / float(1 << 32)
    scored = weighed.withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(chance))))
    write_table(scored, work_dir)
    scored = docs.sparkSession.read.schema(scored.schema).parquet(work_dir)
    enough = scored.where(F.col("n_words") >= min_words)
    n_drawn = enough.count() * percent // 100
    ranked = rank_scores(enough).withColumn("rank", F.when(F.col("rank") <= n_drawn, F.col("rank")))
    return ranked.unionByName(scored.where(F.col("n_words") < min_words).withColumn("rank", F.lit(None).cast("long")))
