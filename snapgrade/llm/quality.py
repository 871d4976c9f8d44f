"""Document quality rules: counting rules and divergence from the language's own profile.

Every count is one projection of built-in functions over the whole text. The
verdict compares two histograms of a document, its character classes and its
use of common words, with the same histograms summed over all documents of
its language, by Jensen-Shannon distance (base 2, from 0 to 1). Short texts
have noisy histograms, so each comparison has a minimum length.

Edge cases: a null or blank text has zero counts and fails the base rules. A
language that is null or has no list of common words is compared with all
such documents, by character classes only. Repeated rows are judged alike, and
an empty table gives an empty result. The input's own columns travel in one
struct, so their names can't clash with those of the rules.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: What separates words.
SPACES = r"\x20\x09-\x0D"

#: Frequent function words by language code.
COMMON_WORDS = {
    "de": ["der", "die", "und", "in", "den", "von", "zu", "das", "mit", "ist", "nicht", "ein"],
    "en": ["the", "of", "and", "to", "a", "in", "that", "is", "was", "he", "for", "it"],
    "es": ["de", "la", "que", "el", "en", "y", "a", "los", "se", "del", "las", "un"],
    "fr": ["de", "la", "le", "et", "les", "des", "en", "un", "du", "que", "pour", "dans"],
}

#: Character classes of the histogram; letters and all else are the rest.
CHARACTER_CLASSES = [r"\p{Lu}+", r"[0-9]+", r"[.,;:!?'\"()-]+", r"[#*$%&|<>@=+/\\_~^{}\[\]]+"]
SYMBOLS_CLASS = 3
#: A text in which one character of this many is a symbol says little about its language.
SYMBOLS_SHARE = 50

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
#: A document further than these from its language's profile is rejected.
MAX_CLASS_DISTANCE = 0.3
MAX_WORD_DISTANCE = 0.25
#: Fewer characters or words than these are too few for a comparison.
MIN_CHARS_COMPARED = 200
MIN_WORDS_COMPARED = 100

MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
            "class_distance", "word_distance", "kept"]


def _chars_in(text: str, pattern: str) -> Column:
    """Code points of the text that lie in matches of the pattern."""
    return (F.length(text) - F.length(F.regexp_replace(text, pattern, ""))).cast("long")


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """The body over a value that is computed once, also where nested lambdas use it again and again."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _sum(counts: Column) -> Column:
    return F.aggregate(counts, F.lit(0).cast("long"), lambda a, x: a + x)


def _with_rest(counts: Column, total: Column) -> Column:
    """The counts as a histogram whose last entry is what they leave of the total."""
    return _let(counts, lambda c: F.concat(c, F.array(total - _sum(c))))


def _with_histograms(docs: DataFrame) -> DataFrame:
    """The rows as a struct, with their words and the two histograms.

    Small letters are most of any text, so they are taken out first; the column
    ``marks`` that is left is short, and the classes are counted there.
    """
    common = F.lit(None).cast("array<string>")
    for lang, words in COMMON_WORDS.items():
        common = F.when(F.col("lang") == lang, F.array(*map(F.lit, words))).otherwise(common)
    known = sorted({w for words in COMMON_WORDS.values() for w in words})
    used = F.transform(F.filter("words", lambda w: w.isin(known + [w.capitalize() for w in known])), F.lower)
    uses = _let(used, lambda u: F.transform(common, lambda c: F.size(F.filter(u, lambda w: w == c)).cast("long")))
    return (
        docs.select(
            F.struct("*").alias("row"),
            F.coalesce("text", F.lit("")).alias("text"),
            F.when(F.col("lang").isin(list(COMMON_WORDS)), F.col("lang")).otherwise("").alias("lang"),
        )
        .withColumn("words", F.filter(F.split("text", f"[{SPACES}]+"), lambda w: w != ""))
        .withColumn("n_words", F.size("words").cast("long"))
        .withColumn("joined", F.array_join("words", ""))
        .withColumn("word_chars", F.length("joined").cast("long"))
        .withColumn("marks", F.regexp_replace("joined", r"\p{Ll}+", ""))
        .withColumn("class_counts", F.array(*[_chars_in("marks", p) for p in CHARACTER_CLASSES]))
        .withColumn("class_counts", _with_rest(F.col("class_counts"), F.col("word_chars")))
        .withColumn("word_counts", _with_rest(uses, F.col("n_words")))
        .drop("joined")
    )


def language_profiles(docs: DataFrame) -> dict[str, tuple[list[int], list[int]]]:
    """Both histograms summed over the documents of each language with a word list, and of the others.

    All documents count but the shortest and those where symbols are frequent,
    which would blur the picture of ordinary text. The result is one row for
    each list in COMMON_WORDS and one more, whatever the input.
    """
    plain = SYMBOLS_SHARE * F.get("class_counts", F.lit(SYMBOLS_CLASS)) <= F.col("word_chars")
    both = F.concat("class_counts", F.coalesce("word_counts", F.array()))
    chosen = F.when((F.col("n_words") >= MIN_WORDS) & plain, both).otherwise(F.array())
    entries = _with_histograms(docs).select("lang", F.posexplode(chosen))
    sums: dict[str, dict[int, int]] = {}
    for lang, position, total in entries.groupBy("lang", "pos").agg(F.sum("col")).collect():
        sums.setdefault(lang, {})[position] = total
    n_classes = len(CHARACTER_CLASSES) + 1
    flat = {lang: [total for _, total in sorted(by_position.items())] for lang, by_position in sums.items()}
    return {lang: (counts[:n_classes], counts[n_classes:]) for lang, counts in flat.items()}


def _distance(counts: str, profiles: dict[str, list[int]]) -> Column:
    """Jensen-Shannon distance of a histogram from its language's; null where there is none to compare."""
    profile = F.lit(None).cast("array<double>")
    for lang, values in profiles.items():
        if sum(values):
            shares = F.array(*[F.lit(v / sum(values)) for v in values])
            profile = F.when(F.col("lang") == lang, shares).otherwise(profile)
    total = _sum(F.col(counts))
    own = _let(total, lambda n: F.transform(counts, lambda x: x / n))

    def terms(p: Column, q: Column) -> Column:
        half = lambda a, b: F.when(a > 0, a * F.log2(2 * a / (a + b))).otherwise(0.0)
        return half(p, q) + half(q, p)

    divergence = F.aggregate(F.zip_with(own, profile, terms), F.lit(0.0), lambda a, x: a + x) / 2
    return F.when(total > 0, F.sqrt(F.greatest(divergence, F.lit(0.0))))


def _with_repeats(counted: DataFrame) -> DataFrame:
    """Add n_repeat_words: words in 3-word windows found twice or more in the text.

    Windows are sorted by hash together with their position, which makes equal
    ones neighbours. Sorted starts of repeated windows then give the words
    covered: three each, less what the previous one covers already.
    """
    return (
        counted.withColumn("hashes", F.transform("words", lambda w: F.xxhash64(w)))
        .withColumn("windows", F.expr("""
            CASE WHEN size(hashes) > 3 THEN transform(slice(hashes, 1, size(hashes) - 2),
                (h, i) -> xxhash64(h, hashes[i + 1], hashes[i + 2])) END"""))
        .withColumn("sorted", F.expr("""
            CASE WHEN size(array_distinct(windows)) < size(windows)
                 THEN sort_array(transform(windows, (h, i) -> struct(h AS h, i AS start))) END"""))
        .withColumn("starts", F.expr("""
            sort_array(transform(
                filter(sorted, (x, i) -> x.h <=> get(sorted, i - 1).h OR x.h <=> get(sorted, i + 1).h),
                x -> x.start))"""))
        .withColumn("n_repeat_words", F.expr("""
            coalesce(aggregate(starts, named_struct('n', 0L, 'last', -3),
                (a, x) -> named_struct('n', a.n + least(3, x - a.last), 'last', x), a -> a.n), 0L)"""))
        .drop("hashes", "windows", "sorted", "starts")
    )


def judge_documents(docs: DataFrame) -> DataFrame:
    """Each input row as the struct ``row``, with its MEASURES.

    Reads the input twice: once for the profiles of the languages, once for the
    verdicts. Nothing is shuffled but the profiles' partial sums.
    """
    profiles = language_profiles(docs)
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(f"[^{SPACES}]"))
    judged = (
        _with_repeats(_with_histograms(docs))
        .withColumn("n_symbols", _chars_in("marks", r"[#*$%&|<>]+"))
        .withColumn("lines", lines)
        .withColumn("n_dup_lines", (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long"))
        .withColumn("base_failed", (F.col("n_words") < MIN_WORDS)
                    | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")))
        .withColumn("class_distance", F.when(F.col("word_chars") >= MIN_CHARS_COMPARED,
                                             _distance("class_counts", {k: v[0] for k, v in profiles.items()})))
        .withColumn("word_distance", F.when(F.col("n_words") >= MIN_WORDS_COMPARED,
                                            _distance("word_counts", {k: v[1] for k, v in profiles.items()})))
    )
    far = [F.coalesce(F.col("class_distance") > MAX_CLASS_DISTANCE, F.lit(False)),
           F.coalesce(F.col("word_distance") > MAX_WORD_DISTANCE, F.lit(False))]
    return judged.withColumn("kept", ~reduce(lambda a, b: a | b, far, F.col("base_failed"))).select("row", *MEASURES)


def keep_good_documents(docs: DataFrame) -> DataFrame:
    """The documents that pass, with the columns they came with.

    Rejected rows become empty arrays, as a filter would be pushed below the
    projections and have every count computed once more.
    """
    return judge_documents(docs).select(F.inline(F.when(F.col("kept"), F.array("row")).otherwise(F.array())))
