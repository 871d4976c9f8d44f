"""Token alignment against a plain comparison of the tokens' byte ranges."""

import os
from collections import Counter

import numpy as np
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from snapgrade.llm.alignment import Incidence, align_documents, link_strengths
from tests.llm.texts import ODD, documents, words

BYTES = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
TEXTS = [
    "The naïve café isn't 日本語, internationalisation 👩‍👩‍👧", "  two  spaces \n\n\t and lines  ", "a ▁ b", "<|endoftext|> </s> <0x0A>",
    "x" * 50, " ", "\x00\r\n", " " * 6000 + "x", "ﬁ ½ Å 1234567"]


def ranges(text):
    """(id, start, end) of the tokens of both sides, or none if they don't give the text back."""
    one, other = Tokenizer.from_file(BYTES), SentencePieceProcessor(model_file=PIECES)
    one.encode_special_tokens = True
    if not text:
        return [], []
    a = one.encode(" " + text, add_special_tokens=False)
    # Characters that one token holds in part make its offsets coarse, so bytes come from the decoded vocabulary.
    decode = {chr(b): b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174}
    decode |= {chr(256 + i): b for i, b in enumerate(b for b in range(256) if not (33 <= b <= 126 or 161 <= b <= 172 or b >= 174))}
    sides = [[(i, bytes(decode[c] for c in one.id_to_token(i))) for i in a.ids],
             [(i, bytes([int(p[3:5], 16)]) if other.is_byte(i) else p.replace("▁", " ").encode())
              for i, p in ((i, other.id_to_piece(i)) for i in other.encode(text))]]
    if any(b"".join(data for _, data in side) != (" " + text).encode() for side in sides):
        return [], []
    found = []
    for side in sides:
        ends = np.cumsum([len(data) for _, data in side]).tolist()
        found.append([(i, end - len(data), end) for (i, data), end in zip(side, ends)])
    return found


def plain_alignment(text):
    a, b = ranges(text)
    groups, start, shared = [], 0, 0
    for cut in sorted({end for *_, end in a} & {end for *_, end in b}):
        own = [[i for i, first, end in side if start <= first and end <= cut] for side in (a, b)]
        groups.append("|".join(",".join(map(str, ids)) for ids in own))
        shared, start = shared + len(own[0]) * len(own[1]), cut
    ends = {end: i for i, _, end in b}
    links = [(i, ends[end]) for i, _, end in a if end in ends]
    overlaps = sum(s < f and t < e for _, s, e in a for _, t, f in b)
    return (len(a), len(b), len(groups), len(links), overlaps, shared, ";".join(groups)), links


def test_alignment_equals_a_plain_comparison(spark):
    rows = ODD + [(k, text) for k, text in enumerate(TEXTS + [" ".join(words(60, k)) for k in range(20)])]
    docs = documents(spark, rows).coalesce(1).selectExpr("*", "1 as n_a", "'x' as groups")
    aligned = align_documents(docs, BYTES, PIECES).selectExpr("monotonically_increasing_id() as row", "*")
    found = aligned.orderBy("row").collect()
    expected = sorted((plain_alignment(text) for _, text in rows), key=lambda x: x[0])
    assert sorted(tuple(r)[2:9] for r in found) == [values for values, _ in expected]

    corpus = Counter(pair for _, links in expected for pair in links)
    best = Counter()
    for (_, b), count in corpus.items():
        best[b] = max(best[b], count)
    strengths = sorted((r.n_best, r.count_sum) for r in link_strengths(aligned, "row").collect())
    assert strengths == sorted(
        (sum(corpus[pair] == best[pair[1]] for pair in links), sum(corpus[pair] for pair in links))
        for _, links in expected if links)


def test_row_products_equal_dense_ones():
    rng = np.random.default_rng(5)
    dense = [rng.integers(0, 2, shape) for shape in ((7, 9), (5, 9))]
    one, other = (Incidence(np.concatenate([[0], np.cumsum(m.sum(1))]), np.nonzero(m)[1], m.shape[1]) for m in dense)
    product = np.zeros((7, 5), int)
    for rows, columns, values in one.times(other.transposed()):
        product[rows, columns] = values
    assert (product == dense[0] @ dense[1].T).all()


def test_no_documents(spark):
    assert align_documents(documents(spark, []), BYTES, PIECES).count() == 0
