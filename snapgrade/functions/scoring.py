"""Points, late penalty and the full-credit threshold.

Points, days and the penalty are integers, so credit is kept as an exact
integer number of hundredths of a point and divided once on output.  That
keeps the threshold test exact: 29 of 50 points is 58 percent, not
57.99999999999999.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def percent_to_points(max_points: Column, pct: Column) -> Column:
    """max_points × pct / 100, rounded half to even (multiply first)."""
    return F.rint(max_points * pct / F.lit(100.0)).cast("long")


def cell_percent(cell: Column) -> Column:
    """A percent cell as double; blank, missing, non-numeric or non-finite is 0."""
    value = cell.try_cast("double")
    return F.when(F.abs(value) < float("inf"), value).otherwise(0.0)


def credit_hundredths(gain: Column, days_late: Column, penalty_pct: Column) -> Column:
    """gain × (100 − max(days_late, 0) × penalty), in hundredths of a point.

    The deduction is linear and unbounded: at 20 percent a day, a gain made
    six days late lowers the grade.  Early work earns no bonus.
    """
    late_days = F.greatest(days_late, F.lit(0)).cast("long")
    return gain.cast("long") * (F.lit(100) - late_days * penalty_pct.cast("long"))


def hundredths_to_points(hundredths: Column) -> Column:
    return hundredths / F.lit(100.0)


def grade_columns(credit_h: Column, possible: Column, threshold: Column) -> dict[str, Column]:
    """total, final and final_pts from exact credit hundredths.

    total = 100 × credit / N; final is 100 when total ≥ threshold (tested in
    integers), else total; final_pts is N at full credit, else the credit.
    All three are null when N = 0.
    """
    has_points = possible > 0
    full = credit_h >= threshold.cast("long") * possible
    total = F.when(has_points, credit_h / possible.cast("double"))
    final = F.when(has_points, F.when(full, F.lit(100.0)).otherwise(total))
    final_pts = F.when(
        has_points,
        F.when(full, possible.cast("double")).otherwise(hundredths_to_points(credit_h)),
    )
    return {"total": total, "final": final, "final_pts": final_pts}
