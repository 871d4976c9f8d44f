"""Near-duplicates against a comparison of all pairs."""

import random
import re

from snapgrade.llm.near_dedup import keep_one_of_each, near_duplicates
from tests.llm.texts import ODD, documents, edited, words

FOLD = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def shingles(text):
    own = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(FOLD))
    return {tuple(own[i:i + 5]) for i in range(max(1, len(own) - 4))} if own else set()


def expected(rows):
    """(doc_id, n_shingles, component_id) of each row from all pairs."""
    sets = [shingles(t) for _, t in rows]
    root = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= 75 * len(a | b):
                root = [root[j] if r == root[i] else r for r in root]
    least = {}
    for r, (doc_id, _) in zip(root, rows):
        least[r] = min((x for x in (least.get(r), doc_id) if x is not None), default=None)
    return sorted(((i, len(s), least[r]) for (i, _), s, r in zip(rows, sets, root)), key=str)


def check(spark, rows):
    found = near_duplicates(documents(spark, rows)).collect()
    assert sorted(((r.doc_id, r.n_shingles, r.component_id) for r in found), key=str) == expected(rows)
    assert all(r.kept == (r.doc_id == r.component_id) for r in found)


def test_copies_with_changes_of_their_own(spark):
    rows, number = [], 10
    for group in range(12):
        original = words(200 + 40 * group, group)
        for copy in range(8):
            rows.append((number, " ".join(edited(original, copy * 2, copy) if copy else original)))
            number += 1
    random.Random(1).shuffle(rows)
    check(spark, rows + [(5, rows[0][1].upper())])


def test_a_chain_of_similar_texts_is_one_group(spark):
    long_text = words(700, 3)
    rows = [(100 - k, " ".join(long_text[20 * k:20 * k + 300])) for k in range(20)]
    check(spark, rows)


def test_short_and_odd_texts(spark):
    short = [(k, " ".join(words(1 + k % 9, k % 11, 40))) for k in range(60)]
    check(spark, short + ODD)


def test_one_document_of_each_group_stays_with_its_columns(spark):
    text = " ".join(words(100, 1))
    rows = [(3, text), (2, text + " more"), (2, text + " more"), (7, "alone"), (8, None), (9, None)]
    kept = keep_one_of_each(documents(spark, rows).withColumnRenamed("source", "component_id"))
    assert sorted(r.doc_id for r in kept.collect()) == [2, 7, 8, 9]
    assert kept.columns == ["doc_id", "text", "lang", "component_id", "n_chars"]


def test_unrelated_texts_under_one_id_all_stay(spark):
    a, b, c = (" ".join(words(100, seed)) for seed in (1, 2, 3))
    rows = [(None, a), (None, a), (None, b), (None, b), (None, b + " more"), (4, b), (5, c), (5, c), (5, c + " more"), (5, a), (5, "alone"), (5, "alone")]
    kept = keep_one_of_each(documents(spark, rows)).collect()
    assert sorted((r.doc_id, r.text.removesuffix(" more")) for r in kept) == sorted([(5, a), (4, b), (5, c), (5, "alone")])
    kept = keep_one_of_each(documents(spark, [(None, a), (None, a), (None, b), (None, b)])).collect()
    assert sorted(r.text for r in kept) == sorted([a, b])


def test_no_documents(spark):
    assert near_duplicates(documents(spark, [])).count() == 0
