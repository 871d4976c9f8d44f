"""Header rules: how a column's normalised name decides its role.

A header is normalised by lower-casing it and replacing each space with an
underscore; nothing is trimmed.  The first rule that applies gives the role:

* ``subtotal``    the name contains ``total`` (a precomputed sum, ignored)
* ``precomputed`` the name starts with ``points_earned`` or ``percent_grade``
* ``key``         one of the five identity columns
* ``due_date``    the learner's deadline (rosters only)
* ``activity``    the name ends in ``(<digits>)``; the digits are its maximum
* ``other``       anything else, ignored

An activity is named by its whole normalised header, maximum included, so a
maximum that changes mid-term makes a new activity.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from snapgrade.model import DUE_DATE, KEY

ACTIVITY_PATTERN = r"\((\d+)\)$"
LABEL_PATTERN = r"^(.*)\(\d+\)$"


def normalize_header(header: Column) -> Column:
    """Lower case, each space replaced by ``_``, nothing trimmed."""
    return F.replace(F.lower(header), F.lit(" "), F.lit("_"))


def header_role(normalized: Column) -> Column:
    return (
        F.when(normalized.contains("total"), F.lit("subtotal"))
        .when(
            normalized.startswith("points_earned") | normalized.startswith("percent_grade"),
            F.lit("precomputed"),
        )
        .when(normalized.isin(*KEY), F.lit("key"))
        .when(normalized == F.lit(DUE_DATE), F.lit("due_date"))
        .when(normalized.rlike(ACTIVITY_PATTERN), F.lit("activity"))
        .otherwise(F.lit("other"))
    )


def activity_max_points(normalized: Column) -> Column:
    """The digits in the final parentheses, as an int (null if absent)."""
    digits = F.regexp_extract(normalized, ACTIVITY_PATTERN, 1)
    return F.when(digits != "", digits.try_cast("int"))


def activity_label(activity: Column) -> Column:
    """An activity's name without its final ``(digits)`` part."""
    return F.regexp_extract(activity, LABEL_PATTERN, 1)
