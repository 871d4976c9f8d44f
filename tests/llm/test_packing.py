"""Packing against an item-by-item best fit, and token ids against the tokenizer."""

import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
from tokenizers import Tokenizer

from snapgrade.llm.packing import pack_documents, plan_packing
from snapgrade.llm.tokens import WordTokenizer
from tests.llm.texts import ODD, documents, words

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def best_fit(lengths, size):
    """Number of sequences when each piece takes the tightest one that holds it."""
    rooms = []
    for length in sorted(lengths, reverse=True):
        fitting = [i for i, room in enumerate(rooms) if room >= length]
        if fitting:
            rooms[min(fitting, key=rooms.__getitem__)] -= length
        else:
            rooms.append(size - length)
    return len(rooms)


def test_plan_needs_as_many_sequences_as_best_fit():
    rnd = random.Random(3)
    for size in (10, 50, 97):
        for _ in range(20):
            lengths = [rnd.randint(1, rnd.choice([size, size // 3])) for _ in range(rnd.randint(0, 200))]
            used = defaultdict(int)
            counts = Counter(lengths)
            runs = plan_packing(counts, size)
            for k, (length, rank, sequence, offset, each) in enumerate(runs):
                later = [r[1] for r in runs[k + 1:] if r[0] == length]
                for n in range((later[0] if later else counts[length]) - rank):
                    assert used[sequence + n // each] == offset + n % each * length
                    used[sequence + n // each] += length
            assert max(used.values(), default=0) <= size and sum(used.values()) == sum(lengths)
            assert len(used) == best_fit(lengths, size)


def test_ids_are_the_tokenizers():
    tokenizer = Tokenizer.from_file(PATH)
    texts = ["The naïve café's ÉTÉ, Straße!", "İstanbul ΣΑΣ ﬁn e\u0301 b\x1cc d\x85e f\xa0g", "~~ a~b ^ | \\", "a\x00b \x00", "x<|endoftext|>y",
             "don't I'LL 3.14 ½ 日本語", "", " \n ", "word.,;:!? 'S 's."]
    for text, ids in zip(texts, WordTokenizer(PATH).encode(texts)):
        assert ids.tolist() == tokenizer.encode(text, add_special_tokens=False).ids, text


def test_every_token_has_a_place(spark):
    rows = [(k, " ".join(words(5 + 13 * k, k))) for k in range(60)] + ODD
    size = 256
    found = pack_documents(documents(spark, rows), PATH, size).collect()
    tokenizer = Tokenizer.from_file(PATH)
    expected = Counter()
    for doc_id, text in rows:
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [1], "<u4")
        for piece, start in enumerate(range(0, len(ids), size)):
            part = ids[start:start + size]
            expected[doc_id, piece, start, len(part), zlib.crc32(part.tobytes())] += 1
    assert Counter((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in found) == expected
    at = defaultdict(int)
    for r in sorted(found, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == at[r.sequence_id]
        at[r.sequence_id] += r.length
    assert max(at.values()) <= size and len(at) == best_fit([r.length for r in found], size)


def test_no_documents(spark):
    assert pack_documents(documents(spark, []), PATH).count() == 0


def test_ids_stay_right_when_rare_words_are_forgotten(monkeypatch):
    monkeypatch.setattr("snapgrade.llm.tokens.REMEMBERED", 60)
    tokenizer, plain = WordTokenizer(PATH), Tokenizer.from_file(PATH)
    for k in range(12):
        texts = [" ".join(words(40, 100 * k + i, 150)) + " The end, isn't it?! " + "é" * 50 * k for i in range(4)]
        expected = [plain.encode(text, add_special_tokens=False).ids for text in texts]
        assert [ids.tolist() for ids in tokenizer.encode(texts)] == expected
        assert len(tokenizer.numbers) < 60 + 200
