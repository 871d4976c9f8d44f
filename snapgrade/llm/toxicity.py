"""Find toxic documents and the sentences that make them so, from labels of whole documents.

Each sentence has a probability of being toxic, by the weights of its words. A
document is toxic unless all its sentences are harmless: the sentences' chances
multiply (noisy-or). A sentence without any word that has a weight is harmless, so
long clean documents gather no suspicion; a small leak stands for labels that no
sentence explains. The weights are fitted so that
this gives the documents' labels; no sentence is ever labelled.

The weights are fitted on at most ``max_documents`` labelled documents, chosen by a
hash of their ids. Every document is scored, as a whole.

Words are runs of letters, with A-Z as a-z; sentences end with a stop, an exclamation
or question mark, or a line's end.

Edge cases: a null or blank text has no sentences and scores the leak alone.
Documents without an id or label, and labels without a document, teach nothing; of
several labels for one id the toxic one holds. Without toxic labels no word counts.
Repeated rows are scored alike. Only doc_id and text are read, so other columns may
have any name. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapgrade.llm.words import blocks, hash_words, mix

#: Labelled documents that the weights are fitted on, at most.
MAX_DOCUMENTS = 20_000
#: Words with a weight, at most, and different sentences that must have one: copies of a document say nothing new.
MAX_WORDS, MIN_SENTENCES = 4096, 5
#: How often a word's sentences must lie in toxic documents: times what chance gives, and standard deviations above it.
MIN_LIFT, MIN_EXCESS = 2.0, 5.0
STEPS, RATE = 400, 0.05
#: Log odds of a sentence before its words' weights.
BASE_ODDS = -6.0
#: What a unit of a word's weight must save in log likelihood, so that words of a few documents don't explain their labels.
SPARSENESS = 0.03

_LETTERS = bytes(b if b >= 0x80 or chr(b).isalpha() else 0x20 for b in range(256))
_ENDS_SENTENCE = np.isin(np.arange(256), np.frombuffer(b".!?\n", np.uint8))


class Sentences:
    """The words of a block of texts by sentence; sentences without words don't count."""

    def __init__(self, texts: list[str]):
        parts = [text.encode() for text in texts]
        self.data = np.frombuffer(b"\n".join(parts), np.uint8)
        letters = np.frombuffer(self.data.tobytes().translate(_LETTERS), np.uint8).copy()
        # Quotes, dashes and spaces from U+2000 to U+207F part words too.
        quotes = np.flatnonzero((self.data[:-2] == 0xE2) & (self.data[1:-1] <= 0x81)) if len(self.data) > 2 else []
        for k in range(3):
            letters[np.asarray(quotes, np.int64) + k] = 0x20
        starts, ends, self.hashes = hash_words(letters.tobytes(), fold_case=True)
        stops = np.flatnonzero(_ENDS_SENTENCE[self.data])
        number = np.searchsorted(stops, starts)
        first = np.flatnonzero(np.concatenate([[True], number[1:] != number[:-1]])[:len(number)])
        self.of_word = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(number))))
        self.starts, self.ends = starts[first], ends[np.append(first[1:], len(ends))[:len(first)] - 1]
        self.text_starts = np.cumsum([0] + [len(part) + 1 for part in parts])
        self.of_text = np.searchsorted(self.text_starts, self.starts, "right") - 1

    def known(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sentences with a word of these sorted hashes, and its place among them; once for each word of a sentence."""
        if not len(hashes):
            return np.empty(0, np.int64), np.empty(0, np.int64)
        places = np.minimum(np.searchsorted(hashes, self.hashes), len(hashes) - 1)
        found = hashes[places] == self.hashes
        return np.divmod(np.unique(self.of_word[found] * len(hashes) + places[found]), len(hashes))

    def characters(self, places: np.ndarray) -> np.ndarray:
        """Places in the block's bytes as characters of their texts."""
        before = np.concatenate([[0], np.cumsum((self.data & 0xC0) != 0x80)])
        return before[places] - before[self.text_starts[np.searchsorted(self.text_starts, places, "right") - 1]]


@dataclass
class ToxicityModel:
    """Weights by word hash (sorted), and the leak."""

    hashes: np.ndarray
    weights: np.ndarray
    leak: float

    def odds(self, found: Sentences) -> np.ndarray:
        """The log odds of each sentence; minus infinity without any known word."""
        sentence, word = found.known(self.hashes)
        sums = np.bincount(sentence, self.weights[word], len(found.starts))
        return np.where(np.bincount(sentence, minlength=len(found.starts)) > 0, BASE_ODDS + sums, -np.inf)


def fit_weights(toxic: np.ndarray, doc: np.ndarray, sentence: np.ndarray, word: np.ndarray, n_words: int) -> tuple[np.ndarray, float]:
    """Word weights and leak that best give the documents' labels.

    ``toxic`` has one label for each document; the other arrays have one entry for each
    known word in a sentence, with sentences numbered within their documents.
    """
    bags, index = np.unique((doc << 32) + sentence, return_inverse=True)
    owner = bags >> 32
    values = np.concatenate([np.full(n_words, 1.0), [-3.0]])
    mean, square = np.zeros_like(values), np.zeros_like(values)
    for step in range(1, STEPS + 1):
        odds = BASE_ODDS + np.bincount(index, values[word], len(bags))
        chance, leak = (1 / (1 + np.exp(-np.clip(x, -30, 30))) for x in (odds, values[-1]))
        harmless = np.bincount(owner, np.log1p(-chance), len(toxic)) + np.log1p(-leak)
        # How the loss changes with the log of the chance that a document is harmless.
        slope = np.where(toxic == 1, 1 / np.expm1(np.maximum(-harmless, 1e-9)), -1.0) / len(toxic)
        gradient = np.append(np.bincount(word, (-slope[owner] * chance)[index], n_words), -slope.sum() * leak)
        mean, square = 0.9 * mean + 0.1 * gradient, 0.99 * square + 0.01 * gradient ** 2
        size = np.sqrt(square / (1 - 0.99 ** step)) + 1e-8
        values = values - RATE * (mean / (1 - 0.9 ** step)) / size
        # Words only speak for toxicity, and those that add little drop out.
        values[:-1] = np.maximum(values[:-1] - RATE * SPARSENESS / len(toxic) / size[:-1], 0)
    return values[:-1], float(1 / (1 + np.exp(-values[-1])))


def _sentence_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        toxic = np.asarray(batch.column("toxic"))
        for first, texts in blocks(batch.column("text")):
            found = Sentences(texts)
            offsets = np.searchsorted(found.of_word, np.arange(len(found.starts) + 1))
            # The order of words counts too, so a sentence's hash is a sum over places in it.
            place = np.arange(len(found.hashes), dtype=np.uint64) - offsets[found.of_word].astype(np.uint64)
            sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(found.hashes + place), dtype=np.uint64)])
            yield pa.RecordBatch.from_arrays(
                [pa.array((sums[offsets[1:]] - sums[offsets[:-1]]).astype(np.int64)),
                 pa.array(toxic[first:first + len(texts)][found.of_text].astype(np.int32)),
                 pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(found.hashes.astype(np.int64)))],
                ["sentence", "toxic", "words"])


def _known_words(hashes: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in blocks(batch.column("text")):
                found = Sentences(texts)
                sentence, word = found.known(hashes)
                offsets = np.searchsorted(found.of_text[sentence], np.arange(len(texts) + 1)).astype(np.int32)
                lists = [pa.ListArray.from_arrays(pa.array(offsets), pa.array(x.astype(np.int32)))
                         for x in (sentence - np.searchsorted(found.of_text, found.of_text[sentence]), word)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("toxic").slice(first, len(texts)), *lists], ["toxic", "sentence", "word"])

    return find


def fit(docs: DataFrame, labels: DataFrame, max_documents: int = MAX_DOCUMENTS) -> ToxicityModel:
    """Fit the model on documents with labels (doc_id, toxic 0 or 1)."""
    chosen = (
        labels.where("doc_id is not null and toxic is not null")
        .groupBy("doc_id").agg(F.max(F.col("toxic").cast("int")).alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_documents))
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic")
    sentences = sample.mapInArrow(_sentence_words, "sentence long, toxic int, words array<long>").dropDuplicates(["sentence", "toxic"])
    counts = (
        sentences.select("toxic", F.explode(F.array_distinct("words")).alias("word"))
        .groupBy("word").agg(F.sum("toxic").alias("toxic"), F.count("*").alias("all")).where(F.col("all") >= MIN_SENTENCES))
    share = sentences.agg(F.avg("toxic")).first()[0] or 0.0
    excess = (F.col("toxic") - F.col("all") * share) / F.sqrt(F.col("all") * F.lit(share * (1 - share) + 1e-9))
    words = (
        counts.where(F.col("toxic") > MIN_LIFT * share * F.col("all"))
        .withColumn("excess", excess).where(F.col("excess") > MIN_EXCESS)
        .orderBy(F.desc("excess"), "word").limit(MAX_WORDS))
    hashes = np.sort(np.array([row.word for row in words.select("word").collect()], np.int64).astype(np.uint64))
    bags = sample.mapInArrow(_known_words(hashes), "toxic int, sentence array<int>, word array<int>").toArrow()
    if not len(bags) or not len(hashes):
        return ToxicityModel(hashes, np.zeros(len(hashes)), 0.0)
    sentence, word = (bags.column(name).combine_chunks() for name in ("sentence", "word"))
    doc = np.repeat(np.arange(len(bags)), np.asarray(word.value_lengths()))
    weights, leak = fit_weights(
        np.asarray(bags.column("toxic")), doc, np.asarray(sentence.flatten()), np.asarray(word.flatten()), len(hashes))
    return ToxicityModel(hashes[weights > 0], weights[weights > 0], leak)


def _scoring(model: ToxicityModel) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in blocks(batch.column("text")):
                found = Sentences(texts)
                odds = model.odds(found)
                harmless = np.bincount(found.of_text, -np.logaddexp(0, odds), len(texts))
                bad = np.flatnonzero(odds >= 0)
                offsets = np.searchsorted(found.of_text[bad], np.arange(len(texts) + 1)).astype(np.int32)
                spans = pa.StructArray.from_arrays(
                    [pa.array(found.characters(found.starts[bad])), pa.array(found.characters(found.ends[bad] - 1) + 1),
                     pa.array(1 / (1 + np.exp(-odds[bad])))], ["start", "end", "score"])
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(first, len(texts)),
                     pa.array(np.clip(1 - (1 - model.leak) * np.exp(harmless), 0, 1)),
                     pa.ListArray.from_arrays(pa.array(offsets), spans)], ["doc_id", "score", "sentences"])

    return score


def score_documents(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """doc_id, the chance that the document is toxic, and its toxic sentences.

    A sentence is given from its first letter to its last, in characters, end exclusive.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        _scoring(model), f"doc_id {id_type}, score double, sentences array<struct<start:long,end:long,score:double>>")
