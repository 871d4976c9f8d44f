"""Removal of repeated passages against a count of all windows."""

import re
from collections import Counter

from snapgrade.llm.substring_dedup import COVER, PERIOD, remove_repeats
from tests.llm.texts import ODD, documents, words


def expected(rows):
    texts = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for _, t in rows]
    often = Counter(tuple(w[i:i + 35]) for w in texts for i in range(len(w) - 34))
    result = []
    for (doc_id, _), own in zip(rows, texts):
        gone = {i + k for i in range(len(own) - 34) if often[tuple(own[i:i + 35])] > 1 for k in range(35)}
        result.append((doc_id, len(own), len(gone), " ".join(w for i, w in enumerate(own) if i not in gone)))
    return sorted(result, key=str)


def check(spark, rows):
    assert sorted(map(tuple, remove_repeats(documents(spark, rows)).collect()), key=str) == expected(rows)


def test_cover_has_every_difference():
    assert {(a - b) % PERIOD for a in COVER for b in COVER} == set(range(PERIOD))


def test_passages_around_the_window_length(spark):
    rows = []
    for k in range(45):
        passage = words(20 + k, 500 + k)
        rows += [(2 * k, " ".join(words(k, k) + passage + words(30, k + 100))), (2 * k + 1, " ".join(words(3 * k, k + 200) + passage))]
    check(spark, rows)


def test_repeats_within_a_text_copies_and_odd_rows(spark):
    once = words(80, 9)
    rows = [(1, " ".join(once + words(7, 1) + once)), (2, "a " * 200), (3, "b " * 35), (4, "c\t" * 36), (5, " ".join(words(90, 4)))]
    check(spark, rows + [(6, rows[4][1]), (6, rows[4][1]), (7, rows[4][1] + " end")] + ODD)


def test_no_documents(spark):
    assert remove_repeats(documents(spark, [])).count() == 0
