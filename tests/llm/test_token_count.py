"""Token counts against a unigram tokenizer over the same pieces and scores."""

import os

from tokenizers import Tokenizer, models, pre_tokenizers

from snapgrade.llm.token_count import PieceCounter, count_tokens, unigram_scores
from tests.llm.texts import ODD, documents, words

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def unigram(scores):
    tokenizer = Tokenizer(models.Unigram([("<unk>", min(scores.values())), *scores.items()], unk_id=0, byte_fallback=False))
    tokenizer.pre_tokenizer = pre_tokenizers.Sequence(
        [pre_tokenizers.WhitespaceSplit(), pre_tokenizers.Metaspace(prepend_scheme="always")])
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False).ids)


def test_counts_equal_the_tokenizers(spark):
    rows = [(k, " ".join(words(50, k))) for k in range(30)] + ODD
    rows += [(800, "The naïve café isn't ☃☃☃ x☃☃y ☃ 日本語 internationalisation"), (801, "aaaaaaaa " * 9)]
    count = unigram(unigram_scores(PATH))
    found = count_tokens(documents(spark, rows), PATH).collect()
    assert sorted(((r.doc_id, r.n_words, r.n_tokens) for r in found), key=str) == sorted(
        ((i, len((t or "").split()), count(t)) for i, t in rows), key=str)


def test_ties_and_unknown_characters():
    scores = {"▁": -1.0, "a": -1.0, "b": -1.0, "ab": -2.0, "▁a": -2.0, "bb": -2.0, "abb": -3.0}
    counter, count = PieceCounter(scores), unigram(scores)
    for word in ("ab", "abb", "abab", "bbab", "xab", "xxab", "axxb", "bbbb", "x"):
        assert counter.count_word("▁" + word) == count(word), word


def test_no_documents(spark):
    assert count_tokens(documents(spark, []), PATH).count() == 0
