"""Benchmark items planted in texts, unchanged and with some words changed."""

from snapgrade.llm.decontamination import allowed_edits, drop_contaminated, find_items
from tests.llm.texts import ODD, documents, edited, words

ITEMS = [(k, " ".join(words(15 + 3 * k, 1000 + k))) for k in range(12)]


def benchmark(spark, rows):
    return spark.createDataFrame(rows, "item_id long, text string")


def around(text, seed):
    return " ".join(words(60, seed) + [text] + words(60, seed + 1))


def test_items_are_found_where_they_are(spark):
    rows = [(k, around(t, k)) for k, t in ITEMS] + [(100 + k, around(t.upper(), k)) for k, t in ITEMS]
    clean = [(200 + k, " ".join(words(300, 77 + k))) for k in range(30)]
    found = find_items(documents(spark, rows + clean + ODD), benchmark(spark, ITEMS + [(90, None), (91, ""), (92, "one")])).collect()
    assert sorted((r.doc_id, r.item_id, r.first_word, r.edits) for r in found) == sorted(
        (base + k, k, 60, 0) for k, _ in ITEMS for base in (0, 100))


def test_changed_items_are_found_up_to_the_bound(spark):
    few, many = [], []
    for k, text in ITEMS:
        own = text.split()
        few.append((k, around(" ".join(edited(own, max(1, len(own) // 10), k)), k)))
        many.append((100 + k, around(" ".join(edited(own, allowed_edits(len(own)) + 2, k)), k)))
    found = find_items(documents(spark, few + many), benchmark(spark, ITEMS)).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(k, k) for k, _ in ITEMS]


def test_contaminated_documents_are_dropped(spark):
    docs = documents(spark, [(1, around(ITEMS[3][1], 5)), (2, "clean text"), (2, ITEMS[4][1]), (None, ITEMS[5][1]), (None, None)])
    kept = drop_contaminated(docs, benchmark(spark, ITEMS))
    assert sorted((r.doc_id or 0, r.text) for r in kept.collect() if r.text) == [(2, "clean text")]
    assert kept.count() == 2 and kept.columns == docs.columns
    assert drop_contaminated(docs, benchmark(spark, [])).count() == 5
    assert find_items(docs.limit(0), benchmark(spark, ITEMS)).count() == 0
