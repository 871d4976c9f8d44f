"""Quality counts against plain Python, and verdicts on clear cases."""

import random
import re
from collections import Counter

from snapgrade.llm.quality import COMMON_WORDS, judge_documents, keep_good_documents
from tests.llm.texts import ODD, documents, words


def counts(text):
    text = text or ""
    own = re.findall(r"[^\x20\x09-\x0D]+", text)
    runs = [tuple(own[i:i + 3]) for i in range(len(own) - 2)]
    often, covered = Counter(runs), set()
    for i, run in enumerate(runs):
        if often[run] > 1:
            covered |= {i, i + 1, i + 2}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    failed = len(own) < 50 or 100 * len(covered) > 50 * len(own)
    return (len(own), sum(map(len, own)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered), failed)


def prose(n, seed):
    """An invented sentence in which every second word is a common one."""
    own, common = words(n, seed), random.Random(seed).choices(COMMON_WORDS["en"], k=n)
    letters = [re.sub(r"\d", lambda m: "abcdefghij"[int(m[0])], w) for w in own]
    return " ".join(common[i] if i % 2 else w for i, w in enumerate(letters)) + "."


def test_counts(spark):
    rows = [(k, " ".join(words(80, k, 6 + 3 * k))) for k in range(20)]
    rows += [(50, "a b c a b c\n" * 30), (51, "x | y # z\n\n \nx | y # z\n" * 3), (52, "ü\u2003ß\x0bc d"), (53, "a a a a")]
    found = judge_documents(documents(spark, rows + ODD)).selectExpr(
        "row.text", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed").collect()
    assert len(found) == len(rows + ODD)
    for text, *own in found:
        assert tuple(own) == counts(text), text


def test_texts_unlike_their_language_are_rejected(spark):
    good = [(k, prose(150 + k, k)) for k in range(40)]
    junk = [(100, " ".join(f"{w}###" for w in words(200, 1))), (101, " ".join(w.upper() + "!!" for w in words(200, 2)))]
    docs = documents(spark, good + junk + ODD).withColumnRenamed("source", "words")
    kept = keep_good_documents(docs)
    assert sorted(r.doc_id for r in kept.collect()) == [k for k, _ in good]
    assert kept.columns == docs.columns


def test_unknown_languages_and_no_documents(spark):
    docs = documents(spark, [(k, prose(120, k)) for k in range(5)]).selectExpr("doc_id", "text", "CAST(null AS string) AS lang")
    assert keep_good_documents(docs).count() == 5
    assert judge_documents(docs.limit(0)).count() == 0
