"""Toxic documents: labels held out, and where the toxic sentences are. All texts and labels are made up for the tests."""

import random

from snapgrade.llm.toxicity import fit, score_documents
from tests.llm.texts import ODD, documents, words

#: Harmless stand-ins for toxic words.
BAD = ["grumblefoot", "Snotweasel", "dunderhead"]


def letters(n, seed):
    """Words of letters alone."""
    return " ".join(words(n, seed)).translate(str.maketrans("0123456789", "abcdefghij"))


def corpus(n, seed):
    """Texts of sentences, of which a third has a few bad words, with labels of which one in fifty is wrong."""
    rnd, rows, labels = random.Random(seed), [], []
    for k in range(n):
        toxic = k % 3 == 0
        sentences = [letters(8, seed * 100_000 + k * 40 + i) for i in range(rnd.randrange(3, 30))]
        for _ in range(3 * toxic):
            i = rnd.randrange(len(sentences))
            sentences[i] += f" “{rnd.choice(BAD)}”"
        rows.append((k, ". ".join(sentences) + "."))
        labels.append((k, int(toxic != (rnd.random() < 0.02)), int(toxic)))
    return rows, labels


def test_learns_from_document_labels(spark):
    rows, labels = corpus(600, 1)
    given = spark.createDataFrame([(i, label) for i, label, _ in labels if i % 5], "doc_id long, toxic int")
    model = fit(documents(spark, rows).withColumnRenamed("source", "toxic"), given)
    found = {r.doc_id: r for r in score_documents(documents(spark, rows), model).collect()}
    truth = {i: toxic for i, _, toxic in labels}
    held_out = [i for i in truth if i % 5 == 0]
    assert sum((found[i].score >= 0.5) == truth[i] for i in held_out) >= 0.98 * len(held_out)
    texts = dict(rows)
    spans = [texts[i][s.start:s.end] for i in held_out for s in found[i].sentences]
    assert len(spans) > 20 and all(any(bad in span for bad in BAD) for span in spans)


def test_long_clean_documents_and_odd_rows(spark):
    rows, labels = corpus(300, 2)
    model = fit(documents(spark, rows), spark.createDataFrame([(i, label) for i, label, _ in labels], "doc_id long, toxic int"))
    long_text = ". ".join(letters(8, 9_000_000 + k) for k in range(2000))
    found = score_documents(documents(spark, ODD + [(1000, long_text), (1001, long_text + ". Du dunderhead!")]), model).collect()
    by_id = {r.doc_id: r for r in found}
    assert len(found) == len(ODD) + 2
    assert all(0 <= r.score < 0.5 and not r.sentences for r in found if r.doc_id != 1001)
    assert by_id[1001].score >= 0.5
    assert [(s.start, s.end) for s in by_id[1001].sentences] == [(len(long_text) + 2, len(long_text) + 15)]


def test_without_labels_nothing_is_toxic(spark):
    labels = spark.createDataFrame([(1, None), (None, 1)], "doc_id long, toxic int")
    docs = documents(spark, [(1, "a b. c"), (None, "d")])
    assert all(r.score < 0.5 for r in score_documents(docs, fit(docs, labels)).collect())
    assert score_documents(documents(spark, []), fit(documents(spark, []), labels)).count() == 0
