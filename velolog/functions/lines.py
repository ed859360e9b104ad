"""Recognising device log lines and pulling readings out of them.

All tests are case-sensitive substring tests on the raw text, so a
lower-cased line is not recognised, and white space or carriage returns
around the text change nothing.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Substrings that identify the kinds of device line.
START_MARKER = "new ride"
END_MARKER = "beginning of main"
PROFILE_TAG = " [SYSTEM] data"
RIDE_TAG = "[INFO]: Ride"
TELEMETRY_TAG = "[INFO]: Telemetry"

# Line time: four-digit year, two-digit month, day, hour, minute, second and
# exactly six fraction digits, anywhere in the line.
TIME_PATTERN = r"([0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{6})"

# Labels whose following run of digits is a whole-number reading.
DURATION_LABEL = "duration = "
HEART_RATE_LABEL = "hrt = "
RESISTANCE_LABEL = "resistance = "
RPM_LABEL = "rpm = "
POWER_LABEL = "power = "
PROFILE_LABEL = "data = "

# Power after the first "power = ": digits, any one character, then exactly
# eight digits. The group is optional so that the first label always
# matches: a number that only follows a later label is not read.
POWER_PATTERN = r"(?s)power = ([0-9]*.[0-9]{8})?"
# Profile JSON: from the brace right after the label to the last brace of the line.
JSON_PATTERN = r"(?s)^(\{.*\})"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_start_marker(log: str | Column) -> Column:
    return _col(log).contains(START_MARKER)


def is_end_marker(log: str | Column) -> Column:
    """An end marker that is not also a start marker (start is tested first)."""
    log = _col(log)
    return log.contains(END_MARKER) & ~log.contains(START_MARKER)


def is_info(log: str | Column) -> Column:
    return _col(log).contains("INFO")


def is_system(log: str | Column) -> Column:
    return _col(log).contains("SYSTEM")


def is_profile_line(log: str | Column) -> Column:
    return _col(log).contains(PROFILE_TAG)


def is_ride_line(log: str | Column) -> Column:
    return _col(log).contains(RIDE_TAG)


def is_telemetry_line(log: str | Column) -> Column:
    return _col(log).contains(TELEMETRY_TAG)


def line_kind(log: str | Column) -> Column:
    """The first kind that applies: start, end, profile, ride, telemetry, other."""
    log = _col(log)
    return (
        F.when(log.contains(START_MARKER), "start")
        .when(log.contains(END_MARKER), "end")
        .when(log.contains(PROFILE_TAG), "profile")
        .when(log.contains(RIDE_TAG), "ride")
        .when(log.contains(TELEMETRY_TAG), "telemetry")
        .otherwise("other")
    )


def line_time(log: str | Column) -> Column:
    """The first time stamp in the line, NULL if absent or not a real date-time."""
    text = F.regexp_extract(_col(log), TIME_PATTERN, 1)
    return F.when(text != "", text).try_cast("timestamp")


def after_first(log: str | Column, label: str) -> Column:
    """The text following the first occurrence of ``label``; NULL without it."""
    log = _col(log)
    pos = F.instr(log, label)
    return F.when(pos > 0, F.substr(log, pos + F.lit(len(label))))


def digits_after(log: str | Column, label: str) -> Column:
    """The run of digits right after the first ``label``, as a long.

    NULL when the label is absent or no digit follows; ``12.9`` gives 12.
    The first occurrence of the label always matches ``[0-9]*``, so a plain
    leftmost regex match reads exactly that occurrence.
    """
    text = F.regexp_extract(_col(log), _quote(label) + "([0-9]*)", 1)
    return F.when(text != "", text).try_cast("long")


def heart_rate(log: str | Column) -> Column:
    """Heart rate after ``hrt = ``; a reading of 0 means no contact and is NULL."""
    return F.nullif(digits_after(log, HEART_RATE_LABEL), F.lit(0))


def raw_heart_rate(log: str | Column) -> Column:
    """Heart rate after ``hrt = `` with 0 kept (the live view shows it)."""
    return digits_after(log, HEART_RATE_LABEL)


def duration_secs(log: str | Column) -> Column:
    return digits_after(log, DURATION_LABEL)


def resistance(log: str | Column) -> Column:
    return digits_after(log, RESISTANCE_LABEL)


def rpm(log: str | Column) -> Column:
    return digits_after(log, RPM_LABEL)


def power(log: str | Column) -> Column:
    """Power after the first ``power = `` cut to eight places, as decimal(18,8).

    A short value such as ``0.0`` does not match and is NULL.
    """
    text = F.regexp_extract(_col(log), POWER_PATTERN, 1)
    return F.when(text != "", text).try_cast("decimal(18,8)")


def profile_json(log: str | Column) -> Column:
    """The JSON object text after the first ``data = ``; empty when there is none."""
    return F.regexp_extract(after_first(log, PROFILE_LABEL), JSON_PATTERN, 1)


def has_digits_after(log: str | Column, label: str) -> Column:
    """True when the first ``label`` is followed by at least one digit."""
    return F.regexp_extract(_col(log), _quote(label) + "([0-9]*)", 1) != ""


def _quote(label: str) -> str:
    return "".join("\\" + ch if ch in r"\^$.|?*+()[]{}" else ch for ch in label)
