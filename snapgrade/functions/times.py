"""Export times from file names and deadlines from roster cells.

An export's name carries its local time as ``YYYY-MM-DD_HHMM``, optionally
followed by ``_ZONE`` where the zone runs to the next ``.``, space or ``%``.
The UTC instant is the local time minus the zone's offset; a name without a
zone is read as UTC.  A name with no valid time, or with a zone the offset
table does not know, gives no time.

Due dates are text in one of three layouts, with or without a UTC offset:
``2024-10-04 11:59 PM -04:00``, ``2024-10-04T23:59:00-04:00`` and
``2024-10-04 23:59 -04:00``.  Without an offset they are read as UTC.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# First 'YYYY-MM-DD_HHMM' in the name and what follows it.
NAME_TIME_PATTERN = r"^.*?(\d{4}-\d{2}-\d{2})_(\d{4})(_[^. %]*)?"

# Due-date layouts that carry an offset; the same layouts without one are UTC.
DUE_DATE_FORMATS = (
    "yyyy-MM-dd h:mm a XXX",
    "yyyy-MM-dd'T'HH:mm:ssXXX",
    "yyyy-MM-dd HH:mm XXX",
)


def name_time_parts(file_name: Column) -> dict[str, Column]:
    """Local time text and zone token of an export name.

    Returns ``local`` (the UTC-read local time, null when the name has no
    valid time) and ``zone`` (the zone text, null when there is none).
    """
    date = F.regexp_extract(file_name, NAME_TIME_PATTERN, 1)
    hhmm = F.regexp_extract(file_name, NAME_TIME_PATTERN, 2)
    zone_token = F.regexp_extract(file_name, NAME_TIME_PATTERN, 3)
    local = F.when(
        date != "",
        F.try_to_timestamp(F.concat(date, F.lit(" "), hhmm, F.lit(" +00:00")), F.lit("yyyy-MM-dd HHmm XXX")),
    )
    zone = F.when((date != "") & (zone_token != ""), F.substring(zone_token, 2, 1 << 20))
    return {"local": local, "zone": zone}


def shift_minutes(ts: Column, minutes: Column) -> Column:
    """Move an instant by a number of minutes."""
    return F.timestamp_add("MINUTE", minutes, ts)


def parse_due_date(text: Column) -> Column:
    """UTC instant of a due-date cell; null when blank or unparseable."""
    with_offset = [F.try_to_timestamp(text, F.lit(fmt)) for fmt in DUE_DATE_FORMATS]
    as_utc = [
        F.try_to_timestamp(
            F.concat(text, F.lit(" +00:00")),
            F.lit(fmt.removesuffix("XXX").rstrip() + " XXX"),
        )
        for fmt in DUE_DATE_FORMATS
    ]
    return F.coalesce(*with_offset, *as_utc)


def micros_between(later: Column, earlier: Column) -> Column:
    return F.unix_micros(later) - F.unix_micros(earlier)


def whole_days_late(snapshot_time: Column, due_date: Column) -> Column:
    """floor((snapshot − due) / 24 h) in exact integer arithmetic."""
    day = F.lit(86_400_000_000)
    diff = micros_between(snapshot_time, due_date)
    return ((diff - F.pmod(diff, day)) / day).cast("int")


def hours_between(later: Column, earlier: Column) -> Column:
    return micros_between(later, earlier) / F.lit(3_600_000_000.0)


def days_between(later: Column, earlier: Column) -> Column:
    return micros_between(later, earlier) / F.lit(86_400_000_000.0)
