"""Importance resampling against a plain version that follows the definition."""

import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np

from snapgrade.llm.resampling import Features, rank_scores, resample
from tests.llm.texts import ODD, documents, words


def runs(text):
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    found = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)
    return found, [zlib.crc32(" ".join(found[i:i + n]).encode()) % 10000 for n in (1, 2, 3) for i in range(len(found) - n + 1)]


def plain_resample(rows, target, percent):
    source, wanted = Counter(b for _, t in rows for b in runs(t)[1]), Counter(b for t in target for b in runs(t)[1])
    s_all, t_all = sum(source.values()), sum(wanted.values())
    gain = lambda b: math.floor(1000 * math.log((wanted[b] + 1) * (s_all + 10000) / ((source[b] + 1) * (t_all + 10000))))
    scored = []
    for doc_id, text in rows:
        found, buckets = runs(text)
        weight = sum(map(gain, buckets))
        h = int(hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        scored.append((doc_id, len(found), len(buckets), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2 ** 32)))))
    order = sorted((r for r in scored if r[1] >= 20), key=lambda r: (-r[4], r[0] is not None, r[0]))
    ranks = [(*r, rank) for rank, r in enumerate(order[:len(order) * percent // 100], 1)]
    return ranks + [(*r, None) for r in order[len(ranks):]] + [(*r, None) for r in scored if r[1] < 20]


def test_draws_as_defined(spark, tmp_path):
    rows = [(k, " ".join(words(15 + k % 40, k // 2, 300))) for k in range(300)] + ODD
    rows += [(700, "Ärger—naïve CAFÉ_9 x-y " * 9), (701, "b" * 70 + " " + "c" * 64 + " d " + "e" * 65 + " " + "f " * 30)]
    target = [" ".join(words(30, 999 + k, 60)) for k in range(20)] + [None, ""]
    found = resample(documents(spark, rows).withColumnRenamed("source", "score"), documents(spark, list(enumerate(target))),
                     str(tmp_path / "scores"), percent=20).collect()
    assert sorted(map(tuple, found), key=str) == sorted(plain_resample(rows, target, 20), key=str)


def test_ranks_are_exact_with_many_ties(spark):
    rng = np.random.default_rng(3)
    rows = [(int(i), int(s)) for i, s in zip(rng.permutation(5000), rng.integers(0, 9, 5000) ** 3 // 300)]
    found = rank_scores(spark.createDataFrame(rows, "doc_id long, score long").repartition(7), 8).collect()
    assert [(r.doc_id, r.score) for r in sorted(found, key=lambda r: r.rank)] == sorted(rows, key=lambda r: (-r[1], r[0]))
    assert sorted(r.rank for r in found) == list(range(1, 5001))


def test_hashes_of_odd_words():
    texts = ["", "a", "ab " * 3, "x" * 64 + " y", "x" * 200 + " " + "z" * 65, "é" * 40 + " ß"]
    found = Features(texts)
    for k, text in enumerate(texts):
        assert Counter(found.buckets[found.owners == k].tolist()) == Counter(runs(text)[1])


def test_no_documents(spark, tmp_path):
    assert resample(documents(spark, []), documents(spark, []), str(tmp_path / "scores")).count() == 0
