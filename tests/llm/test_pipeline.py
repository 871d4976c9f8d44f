"""The corpus pipeline from made-up documents to packed pieces."""

import random
import re

import corpus_pipeline
from snapgrade.llm.quality import COMMON_WORDS
from tests.llm.texts import documents, words


def prose(seed, n=120):
    """An invented text in which every second word is a common one."""
    common = random.Random(seed).choices(COMMON_WORDS["en"], k=n)
    own = [re.sub(r"\d", lambda m: "abcdefghij"[int(m[0])], w) for w in words(n, seed)]
    return " ".join(common[i] if i % 2 else w for i, w in enumerate(own)) + "."


def test_each_stage_takes_effect(spark, tmp_path):
    item = prose(99, 40)
    texts = {1: prose(1), 2: prose(1) + " More.", 3: prose(3) + " " + item, 4: prose(4) + " token = 0123456789abcdef0123", 5: prose(5),
             6: "### " * 200, 7: None}
    documents(spark, list(texts.items())).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs, left = spark.read.parquet(f"{tmp_path}/documents.parquet"), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        columns = docs.columns
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == columns
        left.append(sorted(r.doc_id for r in docs.collect()))
    assert left == [[1, 2, 3, 4, 5], [1, 3, 4, 5], [1, 4, 5], [1, 4, 5]]
    assert {r.doc_id: r.text for r in docs.collect()}[4].endswith("[SECRET]")
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert sorted(r.doc_id for r in packed) == [1, 4, 5] and len({r.sequence_id for r in packed}) == 1
