"""Count the tokens of texts under a unigram vocabulary, without building them.

Each word, with the mark for a preceding space in front, is segmented into the
pieces with the best total score. An Aho-Corasick automaton gives all vocabulary
pieces in the word in one pass. Dynamic programming over the ends of pieces then
carries only the best score and the number of pieces. Ties go as in unigram
tokenizers: of equal scores for one end, the piece that starts first wins. A
character that is no piece itself may stand as an unknown, at a score of ten
below the least; unknowns in a row count as one.

The counts of words are remembered, as most words come again.

Edge cases: a null or blank text has no tokens. Repeated rows are counted alike,
and an empty table gives an empty result. Only doc_id and text are read.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from snapgrade.llm.words import blocks

SPACE_MARK = "▁"
UNKNOWN_PENALTY = 10.0
#: Words remembered; beyond that the memory starts afresh.
REMEMBERED = 1_000_000

_counters: dict[str, PieceCounter] = {}


def unigram_scores(path: str) -> dict[str, float]:
    """The ordinary pieces of a SentencePiece file, scored by rank as Zipf's law has it."""
    model = SentencePieceProcessor(model_file=path)
    pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())
              if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
    return {piece: -math.log(rank) for rank, piece in enumerate(pieces, 2)}


class PieceCounter:
    """Counts pieces of words under scores by piece."""

    def __init__(self, scores: dict[str, float]):
        self.automaton = ahocorasick.Automaton()
        for piece, score in scores.items():
            self.automaton.add_word(piece, (len(piece), score))
        self.automaton.make_automaton()
        self.single = {piece for piece in scores if len(piece) == 1}
        self.unknown = min(scores.values()) - UNKNOWN_PENALTY
        self.known: dict[bytes, int] = {}

    def count_word(self, word: str) -> int:
        """Pieces of the best segmentation of a word that has its space mark."""
        by_end: list[list[tuple[int, float]]] = [[] for _ in word]
        for end, piece in self.automaton.iter(word):
            by_end[end].append(piece)
        best, counts, unknown = [0.0], [0], [False]
        for end, pieces in enumerate(by_end, 1):
            score, count, is_unknown = -math.inf, 0, False
            for length, own in sorted(pieces, reverse=True):
                if best[end - length] + own > score:
                    score, count, is_unknown = best[end - length] + own, counts[end - length] + 1, False
            if word[end - 1] not in self.single and best[end - 1] + self.unknown > score:
                score, count, is_unknown = best[end - 1] + self.unknown, counts[end - 1] + (not unknown[end - 1]), True
            best.append(score)
            counts.append(count)
            unknown.append(is_unknown)
        return counts[-1]

    def count(self, text: str) -> tuple[int, int]:
        """Words and tokens of a text."""
        words = text.encode().split()
        for word in {word for word in words if word not in self.known}:
            self.known[word] = self.count_word(SPACE_MARK + word.decode())
        total = len(words), sum(map(self.known.__getitem__, words))
        if len(self.known) > REMEMBERED:
            self.known = {}
        return total


def _counting(path: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if path not in _counters:
            _counters[path] = PieceCounter(unigram_scores(path))
        for batch in batches:
            for first, texts in blocks(batch.column("text")):
                words, tokens = zip(*map(_counters[path].count, texts))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(first, len(texts)), pa.array(words, pa.int64()), pa.array(tokens, pa.int64())],
                    ["doc_id", "n_words", "n_tokens"])

    return count


def count_tokens(docs: DataFrame, model_path: str) -> DataFrame:
    """doc_id, n_words and n_tokens of every text."""
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(_counting(model_path), f"doc_id {id_type}, n_words long, n_tokens long")
