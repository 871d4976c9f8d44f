"""snapgrade: grade coursework from cumulative progress exports on Spark.

Staff export each learner's cumulative progress from an online textbook as
dated CSV reports, plus a roster with each learner's due date.  snapgrade
turns those exports into per-snapshot point gains, discounts gains made after
the learner's deadline, applies a full-credit threshold and produces grades,
by-day summaries and a set of data-quality and course reports.

Every step is a DataFrame transformation built from Spark's built-in
functions, so one job grades every course of a term at once.
"""

from snapgrade.model import KEY
from snapgrade.sources.tables import Tables, load_tables
from snapgrade.plans.gradebook import Gradebook

__all__ = ["KEY", "Tables", "load_tables", "Gradebook"]
