"""Find learners whose progress stands under a slightly different name.

Names nearly match if at most one letter in five must change.  So few changes
leave at least one piece of a name as it was if it is cut into one piece more
than there may be changes.  Names therefore meet on equal pieces at nearly
equal places, and only those that do are compared letter by letter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from snapgrade.model import KEY
from snapgrade.operators.identity import ascii_lower

#: One change is allowed for this many letters of the enrolled learner's names.
LETTERS_PER_EDIT = 5
NAMES = ["last", "first"]


def _plain_names() -> list[Column]:
    return [ascii_lower(F.trim(F.col(f"{name}_name"))).alias(name) for name in NAMES]


def _joined(names: DataFrame) -> DataFrame:
    """Both names as one text; a separator keeps letters from moving between them unnoticed."""
    return names.withColumn("name", F.concat_ws("\n", *NAMES))


def _pieces(wanted: DataFrame) -> DataFrame:
    """Cut each wanted name into one piece more than it may have edits, at every place where the piece may now stand."""
    cut = lambda i: F.floor(i * F.length("name") / (F.col("max_edits") + 1)).cast("int")
    pieces = wanted.withColumn("i", F.explode(F.sequence(F.lit(0), F.col("max_edits"))))
    pieces = pieces.withColumn("start", cut(F.col("i")) + 1).withColumn("piece", F.substring("name", F.col("start"), cut(F.col("i") + 1) - cut(F.col("i"))))
    places = F.sequence(F.greatest(F.col("start") - F.col("max_edits"), F.lit(1)), F.col("start") + F.col("max_edits"))
    return pieces.withColumn("place", F.explode(places)).drop("i", "start")


def _parts(names: DataFrame) -> DataFrame:
    """Every part of a name that is as long as a piece can be: three to five letters, or the whole of a shorter name."""
    lengths = F.explode(F.sequence(F.least(F.length("name"), F.lit(3)), F.least(F.length("name"), F.lit(LETTERS_PER_EDIT))))
    sized = names.withColumn("size", lengths)
    placed = sized.withColumn("place", F.explode(F.sequence(F.lit(1), F.length("name") - F.col("size") + 1)))
    return placed.withColumn("piece", F.substring("name", F.col("place"), F.col("size"))).drop("size")


def near_names(wanted: DataFrame, listed: DataFrame) -> DataFrame:
    """Pairs of names of one course that nearly match, with the edits between them.

    Both inputs have ``course_code``, ``last`` and ``first``. A wanted learner
    without any name matches nobody.
    """
    letters = F.length("last") + F.length("first")
    wanted = _joined(wanted.distinct().where(letters > 0)).withColumn("max_edits", F.floor(letters / LETTERS_PER_EDIT).cast("int"))
    listed = _joined(listed.distinct()).select("course_code", *[F.col(c).alias(f"found_{c}") for c in NAMES], "name")
    near_length = F.abs(F.length("name") - F.length("found")) <= F.col("max_edits")
    met = _pieces(wanted).join(_parts(listed).withColumnRenamed("name", "found"), ["course_code", "piece", "place"]).where(near_length)
    pairs = met.select("course_code", *NAMES, "found_last", "found_first", "max_edits").distinct()
    edits = F.levenshtein("last", "found_last") + F.levenshtein("first", "found_first")
    return pairs.withColumn("edits", edits).where("edits <= max_edits").drop("max_edits")


def lost_progress_suggestions(without: DataFrame, unenrolled: DataFrame, rosters: DataFrame) -> DataFrame:
    """Enrolled learners without progress beside unenrolled ones of the same roster file with nearly the same name."""
    courses = rosters.select("course_code", F.col("file_name").alias("roster_file"))
    wanted = without.select("roster_file", *KEY, *_plain_names()).join(courses, "roster_file")
    found = unenrolled.select("roster_file", *[F.col(k).alias(f"found_{k}") for k in KEY], *[c.alias(f"found_{n}") for n, c in zip(NAMES, _plain_names())])
    listed = found.join(courses, "roster_file").select("course_code", *[F.col(f"found_{c}").alias(c) for c in NAMES])
    names = near_names(wanted.select("course_code", *NAMES), listed)
    pairs = wanted.join(names, ["course_code", *NAMES]).join(found, ["roster_file", "found_last", "found_first"])
    same_id = (F.col("student_id") == F.col("found_student_id")) & (F.col("student_id") != "")
    return pairs.select("roster_file", *KEY, *[f"found_{k}" for k in KEY], "edits", same_id.alias("same_student_id"))
