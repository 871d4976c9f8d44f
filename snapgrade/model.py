"""Column names and schemas shared by every part of the library."""

from pyspark.sql import types as T

# The five identity columns of a learner, in the order exports list them.
KEY = ["last_name", "first_name", "primary_email", "school_email", "student_id"]

# Normalised header of the deadline column of a roster export.
DUE_DATE = "due_date"

# Default grading options when a roster file has no policy.
DEFAULT_PENALTY_PCT = 20
DEFAULT_THRESHOLD = 70
NO_THRESHOLD = 100

LINES_SCHEMA = T.StructType(
    [
        T.StructField("course_code", T.StringType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("cells", T.ArrayType(T.StringType())),
    ]
)

UPLOADS_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("course_code", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("uploaded_at", T.TimestampType()),
        T.StructField("uploaded_by", T.StringType()),
    ]
)

POLICIES_SCHEMA = T.StructType(
    [
        T.StructField("policy_id", T.LongType()),
        T.StructField("course_code", T.StringType()),
        T.StructField("roster_file", T.StringType()),
        T.StructField("penalty_pct", T.IntegerType()),
        T.StructField("full_grade_at", T.IntegerType()),
        T.StructField("updated_at", T.TimestampType()),
    ]
)

ZONES_SCHEMA = T.StructType(
    [
        T.StructField("zone", T.StringType()),
        T.StructField("utc_offset_minutes", T.IntegerType()),
    ]
)

GRADES_COLUMNS = [
    "course_code",
    "roster_file",
    *KEY,
    "penalty_pct",
    "threshold",
    "possible_points",
    "credit_points",
    "total",
    "final",
    "final_pts",
]

SNAPSHOT_COLUMNS = [
    "course_code",
    "file_name",
    "snapshot_time",
    *KEY,
    "activity",
    "max_points",
    "pct",
    "points",
]
