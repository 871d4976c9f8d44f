"""Parse uploaded CSV lines into long, fixed-schema tables.

Headers are treated as data: line 1 of every file is exploded into one row per
cell with its role (see ``snapgrade.functions.headers``), and each file gets a
one-row *layout* that says where its key columns, deadline and activities are.
Data lines join their file's layout on ``file_name``; a layout has one row per
file, so the join is cheap next to the lines and AQE can split a hot file.
Activity cells are then exploded by position, so files whose columns are
reordered, missing or extra all bind by name, never by position.

A file is *bad*, and gives no rows, when its header is missing or lacks a key
column (``no_header``), when its name has no valid time (``no_time``) or an
unknown zone (``unknown_zone``), or when one learner appears on two different
lines (``duplicate_key``).  A line delivered twice counts once.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, functions as F

from snapgrade.functions.headers import activity_max_points, header_role, normalize_header
from snapgrade.functions.scoring import cell_percent, percent_to_points
from snapgrade.functions.times import name_time_parts, parse_due_date, shift_minutes
from snapgrade.model import KEY

PROGRESS = "progress"
ROSTER = "roster"

#: About as many progress lines of one course share a partition; larger courses are split by learner.
LINES_PER_PART = 5_000
PART = ["course_code", "part"]

#: Common pieces of the JSON text of a line, and control characters, which JSON text never has, that stand for them.
SHORT = {'"0",': "\x01", '"",': "\x02", '"100",': "\x03", '","': "\x04"}


def _course() -> Column:
    """The course of a line. Every line has one, and saying so keeps joins on it from adding a null
    filter below an exchange, which would make it differ between branches and run once for each."""
    return F.coalesce("course_code", F.lit("")).alias("course_code")


def pack_cells() -> Column:
    """Cells as they travel: one JSON text, in which each of the ``SHORT`` pieces is one character."""
    return reduce(lambda text, piece: F.replace(text, F.lit(piece[0]), F.lit(piece[1])), SHORT.items(), F.to_json("cells")).alias("cells")


def unpack_cells() -> Column:
    text = reduce(lambda text, piece: F.replace(text, F.lit(piece[1]), F.lit(piece[0])), reversed(SHORT.items()), F.col("cells"))
    return F.from_json(text, "array<string>")


def spread_lines(lines: DataFrame) -> DataFrame:
    """Hash-distribute roster lines by file once.

    Every later step of a query starts from this one exchange (Spark reuses
    it across branches).  Copies of a line meet in one partition, and so do the
    lines of a file and its layout, so neither removing copies nor reading cells
    by layout needs a further shuffle.  A file is one class's export.
    """
    return lines.select(_course(), "file_name", "line_no", pack_cells()).repartition("file_name")


def large_courses(lines: DataFrame) -> DataFrame:
    """Courses whose lines fall into several ``parts``.

    There are never more of them than there are times ``LINES_PER_PART`` lines, so
    the joins below can broadcast them.
    """
    counts = lines.groupBy(_course()).agg(F.ceil(F.count("*") / LINES_PER_PART).cast("int").alias("parts"))
    return counts.where("parts > 1")


def with_part(rows: DataFrame, large: DataFrame, key: list[Column] | None = None) -> DataFrame:
    """Add the ``part`` of the course that each row's learner belongs to."""
    part = F.pmod(F.xxhash64(*(key or KEY)), F.coalesce("parts", F.lit(1))).cast("int")
    return rows.join(F.broadcast(large), "course_code", "left").withColumn("part", part).drop("parts")


def for_every_part(rows: DataFrame, large: DataFrame) -> DataFrame:
    """Bring rows about a course or file to all learners of the course: one copy for each part."""
    last = F.coalesce("parts", F.lit(1)) - 1
    copies = rows.join(F.broadcast(large), "course_code", "left").withColumn("part", F.explode(F.sequence(F.lit(0), last)))
    return copies.drop("parts").repartition(*PART)


def side_by_side(rows: DataFrame, *columns: str) -> DataFrame:
    """Put like rows next to each other before they are moved, as they then compress far better.

    Spark leaves out a sort if no later step needs its order; it doesn't look for
    sorts below a filter on row numbers, which every row passes.
    """
    return rows.sortWithinPartitions(*columns).where(F.monotonically_increasing_id() >= 0)


def gather_lines(lines: DataFrame, layouts: DataFrame, large: DataFrame) -> DataFrame:
    """Move the lines of progress exports once, to the part of the course that their learner belongs to.

    All lines of a learner meet there, as do copies of a line, so histories need no
    further shuffle.  A learner's lines change little from one export to the next, so
    they are moved side by side.  Exports list the key columns first; where a file of a large
    course doesn't, its layout tells where they are.
    """
    elsewhere = reduce(lambda a, b: a | b, [F.col(f"pos_{k}") != i for i, k in enumerate(KEY, 1)])
    moved = layouts.where(F.col("has_keys") & elsewhere).withColumn("course_code", _course()).join(F.broadcast(large), "course_code", "left_semi")
    found = lines.select(_course(), "file_name", "line_no", "cells").join(
        F.broadcast(moved.select("file_name", *[f"pos_{k}" for k in KEY])), "file_name", "left")
    key = [_key_cell(F.coalesce(f"pos_{k}", F.lit(i))) for i, k in enumerate(KEY, 1)]
    packed = with_part(found, large, key).select(*PART, "file_name", "line_no", pack_cells(), F.xxhash64(*key).alias("learner"))
    return side_by_side(packed, "learner", "file_name").select(*PART, "file_name", "line_no", "cells").repartition(*PART)


def distinct_lines(lines: DataFrame) -> DataFrame:
    """Keep one copy of each ``(file_name, line_no)``.

    Rows equal in ``(file_name, line_no)`` are copies of one line, so a plain
    ``distinct`` removes them; unlike ``dropDuplicates`` on two columns it runs
    as a hash aggregation with a map-side pass, not a sort of the wide rows.
    """
    return lines.select(*[c for c in (*PART, "file_name", "line_no", "cells") if c in lines.columns]).distinct()


def header_cells(lines: DataFrame, kind: str) -> DataFrame:
    """One row per cell of each file's line 1, with its normalised name and role.

    Takes the lines as delivered: the filter on the line number reaches the scan,
    and only copies of header lines are left to remove.  The headers of a course are
    nearly the same, so they are moved side by side, and once for all later steps.
    """
    heads = lines.where(F.col("line_no") == 1).select("course_code", "file_name", "line_no", "cells")
    # Headers are few bytes but much work, so their partitions are not to be merged for being small.
    tasks = int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cells = distinct_lines(side_by_side(heads, "course_code", "file_name").repartition(tasks, "course_code")).select(
        F.lit(kind).alias("kind"),
        "course_code",
        "file_name",
        F.posexplode("cells").alias("pos0", "header"),
    )
    normalized = normalize_header(F.col("header"))
    return cells.select(
        "kind",
        "course_code",
        "file_name",
        (F.col("pos0") + 1).cast("int").alias("position"),
        "header",
        normalized.alias("normalized"),
        header_role(normalized).alias("role"),
        F.when(header_role(normalized) == "activity", activity_max_points(normalized)).alias("max_points"),
    )


def _first_position(name: str) -> Column:
    return F.min(F.when(F.col("normalized") == name, F.col("position")))


def file_layouts(cells: DataFrame) -> DataFrame:
    """One row per file with a line 1: where its keys, deadline and activities are.

    ``activities`` lists each distinct activity once, at its first column, as
    ``struct(position, rank, activity, max_points)``; ``rank`` is the column's
    1-based order among the file's activity columns.  The array is bounded by
    the width of one header.
    """
    acts = F.array_sort(
        F.collect_list(
            F.when(
                F.col("role") == "activity",
                F.struct(
                    F.col("position"),
                    F.col("normalized").alias("activity"),
                    F.col("max_points"),
                ),
            )
        )
    )
    layout = cells.groupBy("kind", "course_code", "file_name").agg(
        *[_first_position(k).alias(f"pos_{k}") for k in KEY],
        _first_position("due_date").alias("pos_due_date"),
        acts.alias("_acts"),
    )
    ranked = F.transform(
        F.col("_acts"),
        lambda x, i: F.struct(
            x["position"].alias("position"),
            (i + 1).cast("int").alias("rank"),
            x["activity"].alias("activity"),
            x["max_points"].alias("max_points"),
        ),
    )
    first_only = F.filter(
        ranked,
        lambda x, i: ~F.exists(F.slice(ranked, F.lit(1), i), lambda y: y["activity"] == x["activity"]),
    )
    has_keys = F.lit(True)
    for k in KEY:
        has_keys = has_keys & F.col(f"pos_{k}").isNotNull()
    return layout.select(
        "kind",
        "course_code",
        "file_name",
        *[f"pos_{k}" for k in KEY],
        "pos_due_date",
        has_keys.alias("has_keys"),
        first_only.alias("activities"),
    )


def file_list(lines: DataFrame) -> DataFrame:
    """Every distinct file of a line table with its course."""
    return lines.groupBy("file_name").agg(F.min("course_code").alias("course_code"))


def with_snapshot_time(files: DataFrame, zone_offsets: DataFrame) -> DataFrame:
    """Add each file's ``zone`` and UTC ``snapshot_time`` from its name, or the ``problem`` why it has none.

    ``zone_offsets`` is a fixed list of zone abbreviations and is broadcast.
    """
    parts = name_time_parts(F.col("file_name"))
    named = files.select("*", parts["local"].alias("local"), parts["zone"].alias("zone"))
    zones = F.broadcast(zone_offsets.select("zone", "utc_offset_minutes"))
    joined = named.join(zones, "zone", "left")
    problem = (
        F.when(F.col("local").isNull(), F.lit("no_time"))
        .when(F.col("zone").isNotNull() & F.col("utc_offset_minutes").isNull(), F.lit("unknown_zone"))
    )
    snapshot_time = F.when(
        problem.isNull(),
        shift_minutes(F.col("local"), -F.coalesce(F.col("utc_offset_minutes"), F.lit(0))),
    )
    return joined.select(*files.columns, "zone", snapshot_time.alias("snapshot_time"), problem.alias("problem"))


def snapshot_times(files: DataFrame, zone_offsets: DataFrame) -> DataFrame:
    """UTC export time of each file from its name, or the reason it has none."""
    return with_snapshot_time(files.select("course_code", "file_name"), zone_offsets)


def _key_cell(position: Column) -> Column:
    """An identity cell of a data line; blank or missing is ''."""
    return F.coalesce(F.get(F.col("cells"), position - 1), F.lit(""))


def keyed_lines(lines: DataFrame, layouts: DataFrame, on: list[str] = ["file_name"], extra: list[str] = []) -> DataFrame:
    """Data lines (line_no > 1) of files whose header has all key columns.

    Takes lines as ``spread_lines`` or ``gather_lines`` gives them, and layouts that
    are spread in the same way.  Each line carries its identity cells and the file's
    layout columns.
    """
    keep = [*on, "activities", "pos_due_date", *[f"pos_{k}" for k in KEY], *extra]
    data = lines.where(F.col("line_no") > 1).join(layouts.where("has_keys").select(*keep).hint("shuffle_hash"), on)
    return data.withColumn("cells", unpack_cells()).select(
        *dict.fromkeys(["course_code", *on]),
        "line_no",
        *[_key_cell(F.col(f"pos_{k}")).alias(k) for k in KEY],
        "cells",
        "activities",
        "pos_due_date",
        *extra,
    )


def duplicate_key_files(data: DataFrame, on: list[str] = ["file_name"]) -> DataFrame:
    """Files that list one learner on two different lines.

    A learner is listed twice when their lowest and highest line numbers
    differ, which also holds if delivered copies of a line were not removed.
    ``on`` is what the lines are spread by, so they don't move again.
    """
    spans = data.groupBy(*on, *KEY).agg(F.min("line_no").alias("lo"), F.max("line_no").alias("hi"))
    return spans.where(F.col("lo") < F.col("hi")).select(*[c for c in on if c != "part"]).distinct()


def file_parts(layouts: DataFrame, zone_offsets: DataFrame, large: DataFrame) -> DataFrame:
    """Layout and export time (null if it has none) of every progress file with key columns, for every part of its course."""
    timed = with_snapshot_time(layouts.where("has_keys").withColumn("course_code", _course()), zone_offsets)
    return for_every_part(timed.drop("zone", "problem"), large)


def course_activities(files: DataFrame) -> DataFrame:
    """The sorted ``names`` of all activities of a course, for every part of it."""
    listed = files.select(*PART, F.explode("activities.activity").alias("activity"))
    return listed.groupBy(*PART).agg(F.sort_array(F.collect_set("activity")).alias("names"))


def with_places(files: DataFrame, names: DataFrame) -> DataFrame:
    """Add ``places``: for each activity of the course, its position in the file, null where it is missing."""
    position = lambda name: F.get(F.filter("activities", lambda a: a["activity"] == name), F.lit(0))["position"]
    return files.join(names.hint("shuffle_hash"), PART, "left").withColumn("places", F.transform("names", position)).drop("names")


def progress_verdicts(files: DataFrame, layouts: DataFrame, times: DataFrame, dup_files: DataFrame) -> DataFrame:
    """Every progress file with its snapshot time and, if bad, why."""
    heads = layouts.select("file_name", "has_keys")
    dups = dup_files.select("file_name", F.lit(True).alias("dup"))
    joined = (
        files.join(heads, "file_name", "left")
        .join(times.select("file_name", "snapshot_time", "problem"), "file_name", "left")
        .join(dups, "file_name", "left")
    )
    reason = (
        F.when(~F.coalesce(F.col("has_keys"), F.lit(False)), F.lit("no_header"))
        .when(F.col("problem").isNotNull(), F.col("problem"))
        .when(F.coalesce(F.col("dup"), F.lit(False)), F.lit("duplicate_key"))
    )
    return joined.select("course_code", "file_name", "snapshot_time", reason.alias("reason"))


def roster_verdicts(files: DataFrame, layouts: DataFrame, dup_files: DataFrame) -> DataFrame:
    """Every roster file and, if bad, why."""
    heads = layouts.select("file_name", (F.col("has_keys") & F.col("pos_due_date").isNotNull()).alias("ok"))
    dups = dup_files.select("file_name", F.lit(True).alias("dup"))
    joined = files.join(heads, "file_name", "left").join(dups, "file_name", "left")
    reason = F.when(~F.coalesce(F.col("ok"), F.lit(False)), F.lit("no_header")).when(
        F.coalesce(F.col("dup"), F.lit(False)), F.lit("duplicate_key")
    )
    return joined.select("course_code", "file_name", reason.alias("reason"))


def activity_cells(cells: Column, activities: Column) -> Column:
    """Each activity of the layout paired with its cell of this line.

    Picking the cells before exploding keeps the whole line out of every
    exploded row.
    """
    return F.transform(
        activities,
        lambda a: F.struct(
            a["activity"].alias("activity"),
            a["max_points"].alias("max_points"),
            F.get(cells, a["position"] - 1).alias("cell"),
        ),
    )


def percent_lines(good_lines: DataFrame) -> DataFrame:
    """Good data lines as percents in the order of the course's activities, null where the file lacks one."""
    percent = lambda place: F.when(place.isNotNull(), cell_percent(F.get(F.col("cells"), place - 1)))
    return good_lines.select(*PART, *KEY, "snapshot_time", "file_name", F.transform("places", percent).alias("percents"))


def snapshot_rows(good_lines: DataFrame) -> DataFrame:
    """Long snapshot rows: one per good data line and activity."""
    cells = activity_cells(F.col("cells"), F.col("activities"))
    exploded = good_lines.select("course_code", "file_name", "snapshot_time", *KEY, F.inline(cells))
    rows = exploded.withColumn("pct", cell_percent(F.col("cell")))
    return rows.select(
        "course_code",
        "file_name",
        "snapshot_time",
        *KEY,
        "activity",
        "max_points",
        "pct",
        percent_to_points(F.col("max_points"), F.col("pct")).alias("points"),
    )


def roster_rows(good_roster_lines: DataFrame) -> DataFrame:
    """Roster data lines with their UTC due date (null when unparseable)."""
    due = parse_due_date(F.get(F.col("cells"), F.col("pos_due_date") - 1))
    return good_roster_lines.select(
        "course_code",
        F.col("file_name").alias("roster_file"),
        "line_no",
        *KEY,
        due.alias("due_date"),
        "cells",
        "activities",
    )


def roster_activities(layouts: DataFrame, good_files: DataFrame) -> DataFrame:
    """Graded activities of each good roster file with max points and position."""
    return (
        layouts.join(good_files.select("file_name"), "file_name")
        .select("course_code", F.col("file_name").alias("roster_file"), F.inline("activities"))
        .select(
            "course_code",
            "roster_file",
            "activity",
            "max_points",
            F.col("rank").alias("position"),
        )
    )


def assignment_scores(enrolled_lines: DataFrame) -> DataFrame:
    """Points each enrolled learner holds per activity according to the roster."""
    picked = enrolled_lines.select(
        "roster_file", *KEY, activity_cells(F.col("cells"), F.col("activities")).alias("acts")
    )
    exploded = picked.select("roster_file", *KEY, F.inline("acts"))
    pct = cell_percent(F.col("cell"))
    return exploded.select(
        "roster_file",
        *KEY,
        "activity",
        "max_points",
        percent_to_points(F.col("max_points"), pct).alias("points"),
    )
