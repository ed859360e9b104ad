"""Calendar arithmetic: ages, reporting age bands, ride duration text,
rounding to the second and trailing report windows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# The five reporting age bands: number, label, highest age in the band
# (closed on the right). The labels do not match the edges; both are kept
# exactly as the reports show them.
AGE_BANDS = [
    (1, "Kids (< 18)", 18),
    (2, "Young Adults (18-25)", 26),
    (3, "Adults (25-40)", 39),
    (4, "Middle Age (40-65)", 65),
    (5, "Seniors (65+)", None),
]


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def as_date_literal(as_of: dt.datetime | dt.date | str) -> Column:
    if isinstance(as_of, str):
        return F.to_date(F.lit(as_of))
    if isinstance(as_of, dt.datetime):
        as_of = as_of.date()
    return F.lit(as_of)


def as_timestamp_literal(as_of: dt.datetime | str) -> Column:
    if isinstance(as_of, str):
        return F.lit(as_of).cast("timestamp")
    return F.lit(as_of.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp")


def age_on(birth: str | Column, on: dt.date | dt.datetime | str | Column) -> Column:
    """Completed years from the UTC date of ``birth`` to the date ``on``.

    One year less when (month, day) of ``on`` comes before that of the birth
    date, so a 29 February birthday counts from 1 March in other years.
    """
    b = F.to_date(_col(birth))
    d = on if isinstance(on, Column) else as_date_literal(on)
    years = F.year(d) - F.year(b)
    before = (F.month(d) * 100 + F.dayofmonth(d)) < (F.month(b) * 100 + F.dayofmonth(b))
    return (years - F.when(before, 1).otherwise(0)).cast("int")


def age_band_no(age: str | Column) -> Column:
    """Band number 1 to 5; NULL for a NULL, zero or negative age."""
    age = _col(age)
    expr = F.when(age.isNull() | (age <= 0), F.lit(None).cast("int"))
    for number, _, upper in AGE_BANDS:
        expr = expr.when(age <= upper, F.lit(number)) if upper is not None else expr.otherwise(F.lit(number))
    return expr


def age_band_label(band_no: str | Column) -> Column:
    band_no = _col(band_no)
    expr = None
    for number, label, _ in AGE_BANDS:
        expr = F.when(band_no == number, label) if expr is None else expr.when(band_no == number, label)
    return expr


def duration_text(seconds: str | Column) -> Column:
    """Whole seconds as ``H:MM:SS``, from a day on ``1 day, H:MM:SS`` or ``N days, H:MM:SS``."""
    s = _col(seconds)
    days = F.floor(s / 86400).cast("long")
    rest = s - days * 86400
    clock = F.format_string(
        "%d:%02d:%02d",
        F.floor(rest / 3600).cast("long"),
        F.floor((rest % 3600) / 60).cast("long"),
        rest % 60,
    )
    return (
        F.when(s.isNull(), F.lit(None).cast("string"))
        .when(days == 0, clock)
        .when(days == 1, F.concat(F.lit("1 day, "), clock))
        .otherwise(F.concat(days.cast("string"), F.lit(" days, "), clock))
    )


def round_to_second(ts: str | Column) -> Column:
    """Nearest whole second, halves to even (exact decimal arithmetic)."""
    micros = F.unix_micros(_col(ts)).cast("decimal(20,0)")
    seconds = F.bround(micros / F.lit(1000000).cast("decimal(7,0)"), 0).cast("long")
    return F.timestamp_seconds(seconds)


def trailing_window(ts: str | Column, hours: int, as_of: dt.datetime | str) -> Column:
    """``as_of - hours < ts <= as_of``: a start exactly ``hours`` before is out."""
    ts = _col(ts)
    end = as_timestamp_literal(as_of)
    start = end - F.expr(f"INTERVAL {int(hours)} HOURS")
    return (ts > start) & (ts <= end)
