"""Texts of invented words for the tests."""

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def words(n: int, seed: int, vocabulary: int = 5000) -> list[str]:
    rnd = random.Random(seed)
    return [f"w{rnd.randrange(vocabulary)}" for _ in range(n)]


def edited(original: list[str], changes: int, seed: int) -> list[str]:
    """A copy in which so many words are replaced, spread evenly."""
    copy = list(original)
    for k in range(changes):
        copy[(k * len(copy)) // changes + seed % 3] = f"x{seed}-{k}"
    return copy


def documents(spark, rows):
    """Rows of (doc_id, text) as a documents table."""
    return spark.createDataFrame([(i, t, "en", "made-up", len(t or "")) for i, t in rows], SCHEMA)


#: Odd rows every operator must take: null and blank texts, null ids, a repeated row, a long word.
ODD = [(None, "a b c"), (900, None), (901, ""), (902, " \n\t "), (903, "one"), (903, "one"), (904, "é" * 5000), (None, None)]
