"""Near-duplicate documents by HyperMinHash sketches of their word shingles.

A document's set holds a hash of each run of five consecutive words. Its sketch
has 128 buckets; each keeps the least hash that falls there as a count of
leading zeros and ten bits of mantissa, 16 bits together. Four registers make a
band, which fills one 64-bit value exactly, so the 32 bands are the sketch.

1. Documents with equal sets are one class, whatever their number.
2. Classes that share a band are candidates. Each is first compared with the hub
   of the band, so a group of any size costs one comparison per member. Pairs
   whose sketches agree too little, after correcting for registers that agree by
   chance, are dropped; the rest are linked if their full sets are similar enough.
3. Components that still meet in a band are compared by their full sets in blocks
   of bounded size. A block gives one link per pair of components, never all pairs.

Two sets with a similarity of exactly 0.75 share no band with a probability of
about (1 - 0.75^4)^32 = 5e-6.

Edge cases: a text with fewer words than a shingle is one shingle of all its
words. A null or blank text has an empty set and is linked with nothing.
Repeated rows and repeated ids are documents of their own. An empty table gives
an empty result, and columns other than doc_id and text are not read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapgrade.config import new_work_dir
from snapgrade.llm.words import Words, blocks, mix, run_hashes
from snapgrade.operators.components import component_labels
from snapgrade.sinks.tables import write_table

SHINGLE_WORDS = 5
MIN_PERCENT = 75
BUCKETS = 128
BAND_REGISTERS = 4
BANDS = BUCKETS // BAND_REGISTERS
MANTISSA_BITS = 10
#: Registers with different minima agree by chance with about this probability.
CHANCE_AGREEMENT = 1 / 3 / 2**MANTISSA_BITS
#: Estimates lie within four standard errors (0.038 each) of the true similarity.
MIN_ESTIMATE = MIN_PERCENT / 100 - 4 * 0.038
#: Shingles of one band's classes that a task holds as one block.
BLOCK_SHINGLES = 500_000

#: For an empty bucket, the buckets to copy from, in the order they are tried.
_DETOURS = np.random.default_rng(11).integers(0, BUCKETS, (512, BUCKETS))


def shingle_sets(texts: list[str]) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    words = Words(texts, fold_case=True)
    sets = []
    for start, end in zip(words.bounds[:-1], words.bounds[1:]):
        n = min(SHINGLE_WORDS, end - start)
        sets.append(np.unique(run_hashes(words.hashes[start:end], n)) if n else np.empty(0, np.uint64))
    return sets


def sketches(sets: list[np.ndarray]) -> np.ndarray:
    """One row of bands per set; sets must not be empty."""
    shift = np.uint64(64 - BUCKETS.bit_length() + 1)
    edges = np.arange(BUCKETS, dtype=np.uint64) << shift
    least = np.zeros((len(sets), BUCKETS), np.uint64)
    filled = np.zeros((len(sets), BUCKETS), bool)
    for i, values in enumerate(sets):
        first = np.searchsorted(values, edges)
        present = np.diff(np.append(first, len(values))) > 0
        least[i, present] = values[first[present]]
        filled[i] = present
    rest = least << np.uint64(64 - int(shift))
    zeros = np.uint64(53) - np.frexp((rest >> np.uint64(11)).astype(np.float64))[1].astype(np.uint64)
    mantissa = (rest << (zeros + np.uint64(1))) >> np.uint64(64 - MANTISSA_BITS)
    registers = (zeros << np.uint64(MANTISSA_BITS)) | mantissa
    done, complete = filled.copy(), registers.copy()
    for detour in _DETOURS:
        rows = np.flatnonzero(~done.all(axis=1))
        if not len(rows):
            break
        take = ~done[rows] & filled[rows][:, detour]
        complete[rows] = np.where(take, registers[rows][:, detour], complete[rows])
        done[rows] |= take
    parts = complete.reshape(len(sets), BAND_REGISTERS, BANDS)
    bands = np.zeros((len(sets), BANDS), np.uint64)
    for k in range(BAND_REGISTERS):
        bands |= parts[:, k] << np.uint64(16 * k)
    return bands


def _set_key(values: np.ndarray) -> bytes:
    """Sixteen bytes that name a set."""
    return np.array([values.sum(dtype=np.uint64), mix(values ^ np.uint64(0x5BF03635)).sum(dtype=np.uint64)]).tobytes()


def _sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, texts in blocks(batch.column("text")):
            sets = shingle_sets(texts)
            full = [i for i, s in enumerate(sets) if len(s)]
            rows = dict(zip(full, sketches([sets[i] for i in full]).view(np.int64))) if full else {}
            yield pa.RecordBatch.from_arrays([
                *[batch.column(c).slice(first, len(texts)) for c in ("doc_id", "text_key")],
                pa.array([len(s) for s in sets], pa.int64()),
                pa.array([_set_key(s) if len(s) else None for s in sets], pa.binary()),
                pa.array([rows.get(i) for i in range(len(sets))], pa.list_(pa.int64())),
            ], ["doc_id", "text_key", "n_shingles", "set_key", "bands"])


def _set_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, texts in blocks(batch.column("text")):
            sets = [s.view(np.int64) for s in shingle_sets(texts)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("node").slice(first, len(texts)), pa.array(sets, pa.list_(pa.int64()))], ["node", "shingles"])


def _agreement(a: str, b: str) -> Column:
    """Estimated similarity of two sketches, corrected for registers that agree by chance."""
    same = " + ".join(f"IF((x & {0xFFFF << 16 * k if k < 3 else -(1 << 48)}L) = 0, 1, 0)" for k in range(BAND_REGISTERS))
    count = F.expr(f"aggregate(zip_with({a}, {b}, (x, y) -> x ^ y), 0, (n, x) -> n + {same})")
    return (count / BUCKETS - CHANCE_AGREEMENT) / (1 - CHANCE_AGREEMENT)


def _similar(common: np.ndarray, total: np.ndarray) -> np.ndarray:
    return 100 * common >= MIN_PERCENT * (total - common)


def _by_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rows sorted by bucket, i and j, as one table for each of these; only one is held at a time."""
    held, key = [], None
    for batch in batches:
        keys = np.stack([batch.column(c).to_numpy() for c in ("bucket", "i", "j")], axis=1)
        cuts = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1
        for start, end in zip([0, *cuts], [*cuts, len(keys)]):
            if held and tuple(keys[start]) != key:
                yield pa.Table.from_batches(held)
                held = []
            key = tuple(keys[start])
            held.append(batch.slice(start, end - start))
    if held:
        yield pa.Table.from_batches(held)


def _block_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links between components, from rows that hold two blocks of a band's classes with their full sets.

    Each class is compared with all classes of other components at once, and
    one link joins two components for good, so links are fewer than classes.
    """
    for members in _by_block(batch for batch in batches if batch.num_rows):
        node, label, side = (members[c].to_pylist() for c in ("node", "label", "side"))
        lists = members["shingles"].combine_chunks()
        sizes = lists.value_lengths().to_numpy()
        values, shingle = np.unique(lists.flatten().to_numpy(), return_inverse=True)
        ends = np.cumsum(sizes)
        root = np.unique(np.array([x.hex() for x in label]), return_inverse=True)[1]
        largest = np.bincount(root).argmax()
        marks, found = np.zeros(len(values), np.int64), []
        side = np.array(side)
        for k in np.flatnonzero((side != 1) & ((side != 2) | (root != largest))):
            other = (side != 0) & (root != root[k])
            if not other.any():
                continue
            own = shingle[ends[k] - sizes[k]:ends[k]]
            marks[own] = 1
            common = np.add.reduceat(marks[shingle], ends - sizes)
            marks[own] = 0
            for m in np.flatnonzero(other & _similar(common, sizes + sizes[k])):
                if root[m] != root[k]:
                    root[root == root[m]] = root[k]
                    found.append((node[k], node[m]))
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.binary()) for x in zip(*found)], ["a", "b"])


def _confirmed(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs whose full sets are similar enough."""
    first = sets.select(F.col("node").alias("a"), F.col("shingles").alias("left"))
    second = sets.select(F.col("node").alias("b"), F.col("shingles").alias("right"))
    sized = pairs.join(second, "b").join(first, "a").select(
        "a", "b", (F.size("left") + F.size("right")).alias("total"), F.size(F.array_intersect("left", "right")).alias("common"))
    return sized.where(f"100 * common >= {MIN_PERCENT} * (total - common)").select("a", "b")


def _stars(members: DataFrame) -> DataFrame:
    """Pair each class of a band with the band's hub, the one that meets the most classes over all bands.

    Copies with changes of their own resemble the text they were made from more
    than each other, and that text is the one that shares most bands with them.
    """
    meetings = members.groupBy("node").agg(F.sum("size").alias("meetings"))
    hubs = members.join(meetings, "node").groupBy("bucket").agg(F.max(F.struct("meetings", "node")).alias("hub"))
    pairs = members.join(hubs, "bucket").where("node != hub.node")
    return pairs.select(F.least("hub.node", "node").alias("a"), F.greatest("hub.node", "node").alias("b")).distinct()


def _bridges(members: DataFrame, labels: DataFrame, sets: DataFrame) -> DataFrame:
    """Links between the components that still meet in one band.

    A band's classes are dealt into blocks of bounded size, and each pair of
    blocks is one piece of work.
    """
    labelled = members.where("size > 2").join(labels, "node", "left").withColumn("label", F.coalesce("label", "node"))
    apart = labelled.groupBy("bucket").agg(F.min("label").alias("low"), F.max("label").alias("high")).where("low != high")
    named = labelled.join(apart.select("bucket"), "bucket").select("bucket", "node", "label")
    work = named.join(sets, "node")
    blocks_of = work.groupBy("bucket").agg(F.ceil(F.sum(F.size("shingles")) / BLOCK_SHINGLES).cast("int").alias("n"))
    blocked = work.join(blocks_of, "bucket").withColumn("own", F.pmod(F.xxhash64("node"), "n").cast("int")).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("n") - 1)))
    side = F.when(F.col("own") == F.col("other"), 2).when(F.col("own") < F.col("other"), 0).otherwise(1)
    place = ["bucket", "i", "j"]
    paired = blocked.select("bucket", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"),
                            "node", "label", side.alias("side"), "shingles")
    return paired.repartition(*place).sortWithinPartitions(*place).mapInArrow(_block_links, "a binary, b binary")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Per row: doc_id, text_key, n_shingles, component_id and kept.

    component_id is the least doc_id that can be reached over links of similar
    documents, and kept tells whether that is the row's own. text_key is a hash
    of the text, which with doc_id leads back to the row. group_key tells groups
    apart also where they share an id; it is null for texts without words.
    """
    spark = docs.sparkSession
    folder = new_work_dir(spark, "near-dedup")

    def stored(df: DataFrame, name: str) -> DataFrame:
        write_table(df, f"{folder}/{name}")
        return spark.read.schema(df.schema).parquet(f"{folder}/{name}")

    keyed = docs.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    id_type = docs.schema["doc_id"].dataType.simpleString()
    rows = stored(keyed.mapInArrow(
        _sketch_batches, f"doc_id {id_type}, text_key long, n_shingles long, set_key binary, bands array<long>"), "rows")
    classes = stored(rows.where("n_shingles > 0").groupBy(F.col("set_key").alias("node")).agg(
        F.min(F.struct("doc_id", "text_key")).alias("row"), F.first("bands").alias("bands")), "classes")

    banded = classes.select("node", F.posexplode("bands")).select("node", F.xxhash64("pos", "col").alias("bucket"))
    shared = banded.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    members = stored(banded.join(shared, "bucket"), "members")
    touched = members.select("node").distinct().join(classes, "node").select("node", "row.*").hint("shuffle_hash")
    same_row = keyed["doc_id"].eqNullSafe(touched["doc_id"]) & (keyed["text_key"] == touched["text_key"])
    texts = keyed.join(touched, same_row).select("node", "text")
    sets = stored(texts.mapInArrow(_set_batches, "node binary, shingles array<long>"), "sets")

    sketch = lambda name, bands: classes.select(F.col("node").alias(name), F.col("bands").alias(bands))
    stars = stored(_stars(members), "stars")
    stars = stars.join(sketch("b", "right"), "b").join(sketch("a", "left"), "a").where(_agreement("left", "right") >= MIN_ESTIMATE)
    links = stored(_confirmed(stars.select("a", "b"), sets), "links")
    further = stored(_bridges(members, component_labels(links), sets), "further")
    labels = component_labels(links.unionByName(further))

    named = rows.join(labels.withColumnRenamed("node", "set_key"), "set_key", "left")
    named = named.withColumn("label", F.coalesce("label", "set_key")).select("doc_id", "text_key", "n_shingles", "label")
    least = named.where("label IS NOT NULL").groupBy("label").agg(F.min("doc_id").alias("least"))
    return named.join(least, "label", "left").select(
        "doc_id", "text_key", "n_shingles", F.coalesce("least", "doc_id").alias("component_id"), F.col("label").alias("group_key")).withColumn(
        "kept", F.expr("doc_id <=> component_id"))


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """One document of each group of near-duplicates, with the columns it came with."""
    found = near_duplicates(docs).where("kept").groupBy("group_key", "doc_id", "text_key").agg(F.count("*").alias("copies"))
    wordless = F.when(F.col("group_key").isNull(), F.struct("doc_id", "text_key"))
    single = found.groupBy("group_key", wordless.alias("wordless")).agg(F.min(F.struct("doc_id", "text_key", "copies")).alias("row"))
    keep = single.select(F.col("row.doc_id").alias("_id"), F.col("row.text_key").alias("_key"), F.col("row.copies").alias("_copies"))
    own = docs.join(keep, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.xxhash64("text") == F.col("_key")))
    return own.where("_copies = 1").select(docs.columns).unionByName(
        own.where("_copies > 1").dropDuplicates(["_id", "_key"]).select(docs.columns))
