"""Course and learner reports built on the ledger and the grades.

All of them are aggregations whose groups are a course, a roster file, an
activity or a learner.  Where a report needs an order inside a large group
(ranks, top ten) it ranks distinct values or per-bucket winners instead of
sorting the whole group in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from snapgrade.functions.scoring import hundredths_to_points
from snapgrade.functions.times import days_between, hours_between
from snapgrade.model import KEY
from snapgrade.operators.ingest import PART

# Sub-groups a course's learners are split into before the final top-k pass.
TOP_K_BUCKETS = 64


def key_struct() -> Column:
    return F.struct(*[F.col(k) for k in KEY])


# ---- courses -----------------------------------------------------------------
def course_overview(
    progress_files: DataFrame,
    progress_verdicts: DataFrame,
    roster_files: DataFrame,
    roster_verdicts: DataFrame,
    good_lines: DataFrame,
    enrolled: DataFrame,
) -> DataFrame:
    """Files, learners and snapshots per course, and how many are usable."""
    prog = progress_verdicts.groupBy("course_code").agg(
        F.count(F.lit(1)).alias("progress_files"),
        F.count_if(F.col("reason").isNull()).alias("good_progress_files"),
        F.min(F.when(F.col("reason").isNull(), F.col("snapshot_time"))).alias("first_snapshot"),
        F.max(F.when(F.col("reason").isNull(), F.col("snapshot_time"))).alias("last_snapshot"),
    )
    rost = roster_verdicts.groupBy("course_code").agg(
        F.count(F.lit(1)).alias("roster_files"),
        F.count_if(F.col("reason").isNull()).alias("good_roster_files"),
    )
    learners = good_lines.select("course_code", *KEY).distinct().groupBy("course_code").agg(
        F.count(F.lit(1)).alias("learners")
    )
    enrol = enrolled.groupBy("course_code").agg(F.count(F.lit(1)).alias("enrolled"))
    courses = progress_files.select("course_code").unionByName(roster_files.select("course_code")).distinct()
    joined = (
        courses.join(prog, "course_code", "left")
        .join(rost, "course_code", "left")
        .join(learners, "course_code", "left")
        .join(enrol, "course_code", "left")
    )
    zero = F.lit(0).cast("long")
    return joined.select(
        "course_code",
        F.coalesce("progress_files", zero).cast("long").alias("progress_files"),
        F.coalesce("good_progress_files", zero).cast("long").alias("good_progress_files"),
        F.coalesce("roster_files", zero).cast("long").alias("roster_files"),
        F.coalesce("good_roster_files", zero).cast("long").alias("good_roster_files"),
        "first_snapshot",
        "last_snapshot",
        F.coalesce("learners", zero).cast("long").alias("learners"),
        F.coalesce("enrolled", zero).cast("long").alias("enrolled"),
    )


def cross_course_learners(good_lines: DataFrame) -> DataFrame:
    """Student ids found in the exports of two or more courses."""
    ids = good_lines.where(F.col("student_id") != "").select("course_code", *KEY).distinct()
    grouped = ids.groupBy("student_id").agg(
        F.sort_array(F.collect_set("course_code")).alias("courses"),
        F.count_distinct(*KEY).alias("identities"),
    )
    return grouped.where(F.size("courses") >= 2).select(
        "student_id", F.size("courses").cast("long").alias("n_courses"), "courses", F.col("identities").cast("long")
    )


def daily_active_learners(good_files: DataFrame, good_lines: DataFrame, rsd: float = 0.005) -> DataFrame:
    """Good exports and approximate distinct learners per course and UTC day."""
    files = good_files.groupBy("course_code", F.to_date("snapshot_time").alias("day")).agg(
        F.count(F.lit(1)).alias("files")
    )
    learners = good_lines.groupBy("course_code", F.to_date("snapshot_time").alias("day")).agg(
        F.approx_count_distinct(key_struct(), rsd).alias("learners")
    )
    joined = files.join(learners, ["course_code", "day"], "left")
    return joined.select(
        "course_code", "day", F.col("files").cast("long"), F.coalesce("learners", F.lit(0)).cast("long").alias("learners")
    )


def distinct_learners(good_files: DataFrame, good_lines: DataFrame, rsd: float = 0.005) -> DataFrame:
    """Good exports and approximate distinct learner identities per course."""
    files = good_files.groupBy("course_code").agg(F.count(F.lit(1)).alias("files"))
    learners = good_lines.groupBy("course_code").agg(F.approx_count_distinct(key_struct(), rsd).alias("learners"))
    joined = files.join(learners, "course_code", "left")
    return joined.select(
        "course_code", F.col("files").cast("long"), F.coalesce("learners", F.lit(0)).cast("long").alias("learners")
    )


def progress_curve(good_files: DataFrame, good_lines: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Learners, activity cells and mean percent of every good export."""
    learners = good_lines.groupBy("file_name").agg(F.count(F.lit(1)).alias("learners"))
    cells = snapshots.groupBy("file_name").agg(F.count(F.lit(1)).alias("cells"), F.avg("pct").alias("mean_pct"))
    joined = good_files.join(learners, "file_name", "left").join(cells, "file_name", "left")
    return joined.select(
        "course_code",
        "file_name",
        "snapshot_time",
        F.coalesce("learners", F.lit(0)).cast("long").alias("learners"),
        F.coalesce("cells", F.lit(0)).cast("long").alias("cells"),
        "mean_pct",
    )


def weekly_points(increments: DataFrame) -> DataFrame:
    """Points gained per course and Monday-based UTC week.

    Weeks are first summed up for each learner, whose increments lie together in a ``part``.
    """
    week = F.to_date(F.date_trunc("week", "snapshot_time"))
    learners = increments.groupBy(*PART, *KEY, week.alias("week_start")).agg(
        F.sum("gain").alias("gain"),
        F.sum(F.when(F.col("gain") > 0, F.col("gain"))).alias("positive"),
    )
    return learners.groupBy("course_code", "week_start").agg(
        F.sum("gain").cast("long").alias("gain_points"),
        F.coalesce(F.sum("positive"), F.lit(0)).cast("long").alias("positive_points"),
        F.count("positive").alias("active_learners"),
    )


def latest_per_learner_activity(histories: DataFrame) -> DataFrame:
    """Each course learner's last percent of each activity."""
    return histories.select("course_code", *KEY, "activity", F.element_at("steps", -1)["pct"].alias("pct"), "max_points")


def activity_completion(latest: DataFrame) -> DataFrame:
    """Share of learners whose latest export shows the activity complete."""
    grouped = latest.groupBy("course_code", "activity").agg(
        F.first("max_points").alias("max_points"),
        F.count(F.lit(1)).alias("learners"),
        F.count_if(F.col("pct") >= 100).alias("completed"),
    )
    return grouped.select(
        "course_code",
        "activity",
        "max_points",
        "learners",
        "completed",
        (F.col("completed") / F.col("learners")).alias("share"),
    )


def activity_pct_quantiles(latest: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of latest percents per activity."""
    grouped = latest.groupBy("course_code", "activity").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("pct", [0.5, 0.9], accuracy).alias("q"),
    )
    return grouped.select("course_code", "activity", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))


def first_completion_times(histories: DataFrame) -> DataFrame:
    """When each activity was first seen and first shown complete per learner."""
    done = F.get(F.filter("steps", lambda s: s["pct"] >= 100), F.lit(0))
    return histories.select("course_code", *KEY, "activity", F.get("steps", F.lit(0))["snapshot_time"].alias("first_seen"), done.alias("done")).select(
        "course_code",
        *KEY,
        "activity",
        "first_seen",
        F.col("done.snapshot_time").alias("completed_at"),
        F.col("done.file_name").alias("completed_file"),
    )


def order_history(good_lines: DataFrame) -> DataFrame:
    """Number each course learner's exports in time order."""
    w = Window.partitionBy("course_code", *KEY).orderBy("snapshot_time", "file_name")
    return good_lines.select(
        "course_code", *KEY, "file_name", "snapshot_time", F.row_number().over(w).cast("int").alias("seq")
    )


# ---- deadlines -----------------------------------------------------------------
def base_due_dates(enrolled: DataFrame) -> DataFrame:
    """Per roster file, the due date most rows hold; ties go to the earliest."""
    counts = enrolled.groupBy("roster_file", "due_date").agg(F.count(F.lit(1)).alias("rows"))
    best = counts.groupBy("roster_file").agg(
        F.max(F.struct(F.col("rows"), (-F.unix_micros("due_date")).alias("neg"), F.col("due_date"))).alias("b")
    )
    return best.select("roster_file", F.col("b.due_date").alias("base_due"))


def extensions_report(enrolled: DataFrame, base: DataFrame) -> DataFrame:
    """Learners whose due date differs from their roster file's usual one."""
    joined = enrolled.join(base, "roster_file").where(F.col("due_date") != F.col("base_due"))
    return joined.select(
        "course_code",
        "roster_file",
        *KEY,
        "due_date",
        "base_due",
        hours_between(F.col("due_date"), F.col("base_due")).alias("extension_hours"),
    )


def deadline_snapshot_coverage(enrolled: DataFrame, base: DataFrame, good_files: DataFrame) -> DataFrame:
    """Whether exports were taken around each roster file's usual due date."""
    rosters = enrolled.select("course_code", "roster_file").distinct().join(base, "roster_file")
    pairs = rosters.join(good_files.select("course_code", "snapshot_time"), "course_code", "left")
    before = F.col("snapshot_time") <= F.col("base_due")
    after = F.col("snapshot_time") > F.col("base_due")
    grouped = pairs.groupBy("course_code", "roster_file", "base_due").agg(
        F.count_if(before).alias("before_due"),
        F.max(F.when(before, F.col("snapshot_time"))).alias("last_before"),
        F.min(F.when(after, F.col("snapshot_time"))).alias("first_after"),
    )
    return grouped.select(
        "course_code",
        "roster_file",
        "base_due",
        F.col("before_due").cast("long"),
        "last_before",
        "first_after",
        hours_between(F.col("first_after"), F.col("base_due")).alias("hours_after"),
    )


def days_late_distribution(ledger: DataFrame) -> DataFrame:
    """Gains per course and whole days relative to the deadline."""
    return ledger.groupBy("course_code", "days_late").agg(
        F.count_if(F.col("gain") > 0).alias("positive_gains"),
        F.sum("gain").cast("long").alias("gain_points"),
        F.count_distinct("roster_file", *KEY).alias("learners"),
    )


def late_share_by_activity(ledger: DataFrame) -> DataFrame:
    """How much of each roster activity's gains came after the due date."""
    late = F.col("days_late") > 0
    grouped = ledger.groupBy("roster_file", "activity").agg(
        F.sum("gain").cast("long").alias("gain_points"),
        F.coalesce(F.sum(F.when(late, F.col("gain"))), F.lit(0)).cast("long").alias("late_points"),
        F.count_distinct(F.when(late & (F.col("gain") > 0), key_struct())).alias("late_learners"),
    )
    return grouped.select(
        "roster_file",
        "activity",
        "gain_points",
        "late_points",
        "late_learners",
        F.when(F.col("gain_points") != 0, F.col("late_points") / F.col("gain_points")).alias("late_share"),
    )


def progress_at_deadline(enrolled: DataFrame, at_due: DataFrame, ledger: DataFrame, possible: DataFrame) -> DataFrame:
    """Points standing at each learner's own due date, before late work."""
    points = at_due.groupBy("roster_file", *KEY).agg(F.sum("points_at_due").alias("points_at_due"))
    files = (
        ledger.where(F.col("snapshot_time") <= F.col("due_date"))
        .groupBy("roster_file", *KEY)
        .agg(F.count_distinct("file_name").alias("snapshots_before_due"))
    )
    joined = (
        enrolled.join(points, ["roster_file", *KEY], "left")
        .join(files, ["roster_file", *KEY], "left")
        .join(possible.select("roster_file", "possible_points"), "roster_file")
    )
    pts = F.coalesce("points_at_due", F.lit(0)).cast("long")
    return joined.select(
        "course_code",
        "roster_file",
        *KEY,
        "due_date",
        F.coalesce("snapshots_before_due", F.lit(0)).cast("long").alias("snapshots_before_due"),
        pts.alias("points_at_due"),
        "possible_points",
        F.when(F.col("possible_points") > 0, pts / F.col("possible_points")).alias("share"),
    )


def on_time_completion_rate(
    enrolled: DataFrame, activities: DataFrame, at_due: DataFrame, ledger: DataFrame
) -> DataFrame:
    """Per roster activity, learners complete by their own due date and ever."""
    ever = ledger.groupBy("roster_file", *KEY, "activity", "max_points").agg(F.max("points").alias("best"))
    acts = activities.select("course_code", "roster_file", "activity", "max_points")
    per_learner = (
        ever.join(at_due, ["roster_file", *KEY, "activity"], "left")
        .groupBy("roster_file", "activity")
        .agg(
            F.count_if(F.col("points_at_due") >= F.col("max_points")).alias("completed_on_time"),
            F.count_if(F.col("best") >= F.col("max_points")).alias("completed_ever"),
        )
    )
    enrol = enrolled.groupBy("roster_file").agg(F.count(F.lit(1)).alias("enrolled"))
    joined = acts.join(per_learner, ["roster_file", "activity"], "left").join(enrol, "roster_file", "left")
    n = F.coalesce("enrolled", F.lit(0)).cast("long")
    on_time = F.coalesce("completed_on_time", F.lit(0)).cast("long")
    return joined.select(
        "course_code",
        "roster_file",
        "activity",
        "max_points",
        n.alias("enrolled"),
        on_time.alias("completed_on_time"),
        F.coalesce("completed_ever", F.lit(0)).cast("long").alias("completed_ever"),
        F.when(n > 0, on_time / n).alias("share_on_time"),
    )


def completion_pace(enrolled: DataFrame, ledger: DataFrame, activities: DataFrame) -> DataFrame:
    """When each learner started, finished all assigned work, and if on time.

    Completion of an activity changes only at the learner's own exports, so
    the number of complete activities is a running sum of +1/−1 changes over
    the learner's history; the learner finishes at the first time it equals
    the number of roster activities.  It is never above that number, so the first
    time of the highest sum is found where the learner's rows lie (``part``), and
    only one row per learner is moved.
    """
    learner = [*PART, "roster_file", *KEY]
    complete = (F.col("points") >= F.col("max_points")).cast("int")
    before = F.when(F.col("first"), 0).otherwise((F.col("points") - F.col("gain") >= F.col("max_points")).cast("int"))
    flagged = ledger.select(*learner, "snapshot_time", F.greatest("gain", F.lit(0)).alias("gain"), (complete - before).alias("delta"))
    changes = flagged.where("gain > 0 OR delta != 0").groupBy(*learner, "snapshot_time").agg(
        F.sum("gain").alias("gain"), F.sum("delta").alias("delta"))
    w_time = (
        Window.partitionBy(*learner)
        .orderBy("snapshot_time")
        .rangeBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running = changes.select(*learner, "snapshot_time", "gain", F.sum("delta").over(w_time).alias("done"))
    counts = activities.groupBy("roster_file").agg(F.count(F.lit(1)).alias("n_acts"))
    tops = running.groupBy(*learner).agg(
        F.min(F.when(F.col("gain") > 0, F.col("snapshot_time"))).alias("started_at"),
        F.max(F.struct("done", (-F.unix_micros("snapshot_time")).alias("earliest"))).alias("top"),
    )
    finished = F.when(F.col("top.done") == F.col("n_acts"), F.timestamp_micros(-F.col("top.earliest")))
    per_learner = tops.join(counts, "roster_file").select("roster_file", *KEY, "started_at", finished.alias("finished_at"))
    joined = enrolled.join(per_learner, ["roster_file", *KEY], "left")
    return joined.select(
        "roster_file",
        *KEY,
        "due_date",
        "started_at",
        "finished_at",
        days_between(F.col("finished_at"), F.col("started_at")).alias("pace_days"),
        F.when(F.col("finished_at").isNotNull(), F.col("finished_at") > F.col("due_date")).alias("finished_late"),
    )


# ---- grades ------------------------------------------------------------------
def course_grade_stats(grades: DataFrame, ledger: DataFrame) -> DataFrame:
    """Enrolment, mean score and full-credit counts per roster file."""
    seen = ledger.select("roster_file", *KEY).distinct().withColumn("_seen", F.lit(True))
    target = F.col("threshold").cast("long") * F.col("possible_points")
    has_n = F.col("possible_points") > 0
    joined = grades.join(seen, ["roster_file", *KEY], "left")
    return joined.groupBy("course_code", "roster_file").agg(
        F.count(F.lit(1)).alias("enrolled"),
        F.count_if(F.col("_seen").isNull()).alias("no_snapshot"),
        F.avg("total").alias("mean_total"),
        F.count_if(has_n & (F.col("credit_h") >= target)).alias("full_credit"),
        F.count_if(has_n & (F.col("credit_h") == target)).alias("on_threshold"),
    )


def grade_histogram(grades: DataFrame) -> DataFrame:
    """Final grades per roster file in ten-point bins; 100 is its own bin."""
    bins = grades.where(F.col("final").isNotNull()).select(
        "course_code", "roster_file", (F.floor(F.col("final") / 10) * 10).cast("int").alias("bin")
    )
    return bins.groupBy("course_code", "roster_file", "bin").agg(F.count(F.lit(1)).alias("learners"))


def full_credit_sweep(grades: DataFrame, thresholds=(50, 60, 70, 80, 90, 100)) -> DataFrame:
    """Learners per roster file who would reach full credit at each threshold."""
    th = F.explode(F.array(*[F.lit(t) for t in thresholds])).alias("threshold")
    rows = grades.select("roster_file", "credit_h", "possible_points", th)
    hit = (F.col("possible_points") > 0) & (F.col("credit_h") >= F.col("threshold").cast("long") * F.col("possible_points"))
    return rows.groupBy("roster_file", "threshold").agg(F.count_if(hit).alias("full_credit"))


def grade_rank(grades: DataFrame) -> DataFrame:
    """Rank by total within each roster file, which is one class; equal work shares a rank."""
    scored = grades.where(F.col("total").isNotNull())
    file = Window.partitionBy("roster_file")
    ranked = scored.select(
        "roster_file", *KEY, "total", F.rank().over(file.orderBy(F.desc("credit_h"))).alias("rank"), F.count("*").over(file).alias("n"))
    pct = F.when(F.col("n") == 1, F.lit(1.0)).otherwise((F.col("n") - F.col("rank")) / (F.col("n") - 1))
    return ranked.withColumn("percentile", pct)


def grade_quantiles(grades: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles and 90th percentile of totals per course."""
    grouped = (
        grades.where(F.col("total").isNotNull())
        .groupBy("course_code")
        .agg(F.count(F.lit(1)).alias("n"), F.percentile_approx("total", [0.25, 0.5, 0.75, 0.9], accuracy).alias("q"))
    )
    return grouped.select("course_code", "n", *[F.col("q")[i].alias(f"p{p}") for i, p in enumerate((25, 50, 75, 90))])


def learner_transcript(grades: DataFrame) -> DataFrame:
    """Grades summarised per student id over all roster files."""
    rows = grades.where(F.col("student_id") != "")
    return rows.groupBy("student_id").agg(
        F.count(F.lit(1)).alias("roster_files"),
        F.count("final").alias("graded"),
        F.avg("final").alias("mean_final"),
        F.count_if(F.col("final") == 100).alias("full_credit"),
        F.sort_array(F.collect_set("course_code")).alias("courses"),
    )


def penalty_what_if(grades: DataFrame, ledger: DataFrame, penalties=(0, 10, 20, 30, 50)) -> DataFrame:
    """Each learner's total and final under several penalty rates.

    Credit is linear in the penalty: 100 × Σ gain − p × Σ gain × late days,
    so two sums per learner give every rate exactly.
    """
    late_days = F.greatest(F.col("days_late"), F.lit(0)).cast("long")
    sums = ledger.groupBy("roster_file", *KEY).agg(
        F.sum("gain").alias("g"), F.sum(F.col("gain") * late_days).alias("l")
    )
    rows = grades.select("roster_file", *KEY, "threshold", "possible_points").join(
        sums, ["roster_file", *KEY], "left"
    )
    p = F.explode(F.array(*[F.lit(x) for x in penalties])).alias("penalty_pct")
    exploded = rows.select("*", p)
    credit_h = F.coalesce(F.col("g") * 100 - F.col("penalty_pct") * F.col("l"), F.lit(0)).cast("long")
    n = F.col("possible_points")
    total = F.when(n > 0, credit_h / n.cast("double"))
    final = F.when(n > 0, F.when(credit_h >= F.col("threshold").cast("long") * n, F.lit(100.0)).otherwise(total))
    return exploded.select("roster_file", *KEY, F.col("penalty_pct").cast("int"), total.alias("total"), final.alias("final"))


def top_penalized_learners(credits: DataFrame, k: int = 10, buckets: int = TOP_K_BUCKETS) -> DataFrame:
    """Per course, the k learners who lost most points to late penalties.

    A course's learners are hashed into buckets; the top k of each bucket are
    kept, then the top k of those.  This is exact (the overall top k are
    among the bucket winners) and no task sorts a whole course.
    """
    sums = credits.groupBy("course_code", *KEY).agg(
        F.sum("gain").cast("long").alias("gain_points"), F.sum("credit_h").cast("long").alias("credit_h")
    )
    lost_h = F.col("gain_points") * 100 - F.col("credit_h")
    scored = sums.select("course_code", *KEY, "gain_points", "credit_h", lost_h.alias("lost_h")).where(
        F.col("lost_h") > 0
    )
    order = [F.col("lost_h").desc(), *[F.col(c).asc() for c in KEY]]
    bucket = F.pmod(F.xxhash64(*KEY), F.lit(buckets))
    w_bucket = Window.partitionBy("course_code", "_bucket").orderBy(*order)
    winners = (
        scored.withColumn("_bucket", bucket)
        .withColumn("_r", F.row_number().over(w_bucket))
        .where(F.col("_r") <= k)
    )
    w_course = Window.partitionBy("course_code").orderBy(*order)
    top = winners.withColumn("rank", F.row_number().over(w_course)).where(F.col("rank") <= k)
    return top.select(
        "course_code",
        F.col("rank").cast("int"),
        *KEY,
        "gain_points",
        hundredths_to_points(F.col("credit_h")).alias("credit"),
        hundredths_to_points(F.col("lost_h")).alias("lost"),
    )


def grade_over_time(credits: DataFrame, possible: DataFrame) -> DataFrame:
    """Each learner's running credit and total after every export."""
    per_file = credits.groupBy("roster_file", *KEY, "file_name").agg(
        F.first("snapshot_time").alias("snapshot_time"), F.sum("credit_h").alias("credit_h")
    )
    w = Window.partitionBy("roster_file", *KEY).orderBy("snapshot_time", "file_name").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    running = per_file.select("roster_file", *KEY, "file_name", "snapshot_time", F.sum("credit_h").over(w).alias("to_date"))
    joined = running.join(possible.select("roster_file", "possible_points"), "roster_file")
    n = F.col("possible_points")
    return joined.select(
        "roster_file",
        *KEY,
        "file_name",
        "snapshot_time",
        hundredths_to_points(F.col("to_date")).alias("credit_to_date"),
        F.when(n > 0, F.col("to_date") / n.cast("double")).alias("total_to_date"),
    )


def score_source_diff(grades: DataFrame, as_written: DataFrame) -> DataFrame:
    """A learner's final from exports next to the final the original script gives."""
    other = as_written.select("roster_file", *KEY, F.col("final").alias("final_as_written"))
    joined = grades.join(other, ["roster_file", *KEY], "left")
    return joined.select(
        "roster_file",
        *KEY,
        F.col("final").alias("final_snapshots"),
        "final_as_written",
        (F.col("final") - F.col("final_as_written")).alias("difference"),
    )
