"""Splitting each bike's stream into rides and summarising the rides.

Rules for one stream, ordered by ``seq``:

* a start marker (``new ride``) opens a ride and is stored with it;
* an end marker (``beginning of main``, not also a start marker) closes the
  lines buffered so far under the current ride number and is not stored;
* lines before the first start marker are dropped;
* lines after an end marker are buffered and join the next completed ride;
* a lost end marker merges two rides under the later number;
* lines that no end marker follows are held, not stored.

``ride_id = source_id * 2^32 + base + ride number``, where ``base`` is where the
source's numbering resumes: its largest staged ride number.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from velolog.functions import calendar as C
from velolog.functions import lines as L
from velolog.functions import numeric as N
from velolog.functions import profiles as P
from velolog.operators import scan
from velolog.operators.lines import DEFAULT_AS_OF, distinct_lines, reading_columns
from velolog.schemas import STAGED_COLUMNS
from velolog.session import checkpointed

RIDE_NO_BITS = 32
RIDE_NO_RANGE = 1 << RIDE_NO_BITS

MINUTE_READINGS = ["heart_rate", "resistance", "rpm", "power"]
LINE_READINGS = ["time", "duration_secs", "heart_rate", "resistance", "rpm", "power"]
MEASURES = [
    "ride_start_time",
    "ride_end_time",
    "total_duration",
    "max_heart_rate_bpm",
    "min_heart_rate_bpm",
    "avg_heart_rate_bpm",
    "avg_resistance",
    "avg_rpm",
    "total_power_kilojoules",
]


def ride_id(source_id: Column, base: Column, ride_no: Column) -> Column:
    return source_id * F.lit(RIDE_NO_RANGE) + base + ride_no


def last_ride_ids(staged_logs: DataFrame) -> DataFrame:
    """Per source in the staging table: its largest ride id and ride number."""
    return staged_logs.groupBy("source_id").agg(F.max("ride_id").alias("last_ride_id")).select(
        "source_id", "last_ride_id", F.pmod("last_ride_id", F.lit(RIDE_NO_RANGE)).alias("last_ride_no")
    )


def ride_bases(staged_logs: DataFrame | None) -> DataFrame | None:
    if staged_logs is None:
        return None
    return last_ride_ids(staged_logs).select("source_id", F.col("last_ride_no").alias("base"))


def numbered_lines(
    bike_logs: DataFrame,
    staged_logs: DataFrame | None,
    values: dict[str, Column],
    *,
    block_bits: int = scan.DEFAULT_BLOCK_BITS,
    bases: DataFrame | None = None,
    relevant: Column | None = None,
) -> DataFrame:
    """Every distinct non-NULL line with ``is_end``, ``starts``, ``ride_no`` and ``base``.

    With ``relevant`` only the lines that meet it and the markers. Markers alone
    decide the numbers, so other lines need not be moved.
    """
    log = F.col("log")
    flags = {"_is_start": L.is_start_marker(log), "_is_end": L.is_end_marker(log)}
    is_marker = log.contains(L.START_MARKER) | log.contains(L.END_MARKER)
    taken = bike_logs if relevant is None else bike_logs.where(is_marker | relevant)
    lines = distinct_lines(taken, {**flags, **values}, block_bits=block_bits)
    markers = distinct_lines(bike_logs.where(is_marker), flags, block_bits=block_bits)
    numbered = scan.assign_ride_numbers(
        lines,
        F.col("_is_start"),
        F.col("_is_end"),
        bases if bases is not None else ride_bases(staged_logs),
        markers=markers,
        blocks=scan.block_list(bike_logs, block_bits),
    )
    return numbered.drop("_is_start", "_is_end")


def ride_lines(
    bike_logs: DataFrame,
    staged_logs: DataFrame | None,
    values: dict[str, Column],
    *,
    block_bits: int = scan.DEFAULT_BLOCK_BITS,
    bases: DataFrame | None = None,
    relevant: Column | None = None,
) -> DataFrame:
    """The stored lines of completed rides with ``ride_id`` and the given values.

    Numbering resumes from ``bases`` (``source_id, base``) when given, else
    from the largest staged ride number of each source. ``relevant`` as in
    ``numbered_lines``.
    """
    numbered = numbered_lines(bike_logs, staged_logs, values, block_bits=block_bits, bases=bases, relevant=relevant)
    kept = numbered.where(~F.col("is_end") & (F.col("starts") > 0) & F.col("ride_no").isNotNull())
    return kept.select(
        ride_id(F.col("source_id"), F.col("base"), F.col("ride_no")).alias("ride_id"),
        "source_id",
        "seq",
        *values.keys(),
    )


PARSED_FLAGS = ["_is_start", "_is_end"]
PARSED_VALUES = ["time", "duration_secs", "heart_rate", "resistance", "rpm", "power", "user_id"]


def parsed_line_columns(log: Column) -> dict[str, Column]:
    """Marker flags, readings and profile user id of a line: all that ride
    splitting and ride summaries read, so parsed lines can be kept instead of
    the raw text."""
    return {"_is_start": L.is_start_marker(log), "_is_end": L.is_end_marker(log), **line_values(log)}


def rides_of_parsed_lines(
    parsed: DataFrame, bases: DataFrame | None, *, block_bits: int = scan.DEFAULT_BLOCK_BITS
) -> DataFrame:
    """Completed ride lines (``ride_id, source_id, seq`` + values) of already
    parsed lines, one row per ``(source_id, seq)``, with the columns of
    ``parsed_line_columns``. ``bases`` may carry ``starts_before``."""
    lines = scan.with_block(parsed, block_bits).repartition("source_id", scan.BLOCK)
    markers = lines.where(F.col("_is_start") | F.col("_is_end"))
    numbered = scan.assign_ride_numbers(
        lines,
        F.col("_is_start"),
        F.col("_is_end"),
        bases,
        markers=markers,
        blocks=scan.block_list(parsed, block_bits),
    )
    kept = numbered.where(~F.col("is_end") & (F.col("starts") > 0) & F.col("ride_no").isNotNull())
    return kept.select(
        ride_id(F.col("source_id"), F.col("base"), F.col("ride_no")).alias("ride_id"),
        "source_id",
        "seq",
        *PARSED_VALUES,
    )


def assign_rides(
    bike_logs: DataFrame, staged_logs: DataFrame | None = None, *, block_bits: int = scan.DEFAULT_BLOCK_BITS
) -> DataFrame:
    """Lines of completed rides numbered by ride: ``ride_id, log, source_id, seq``."""
    lines = ride_lines(bike_logs, staged_logs, {"log": F.col("log")}, block_bits=block_bits)
    return lines.select("ride_id", "log", "source_id", "seq")


def line_values(log: Column) -> dict[str, Column]:
    """Readings plus the profile user id of a line, as ride summaries need them."""
    return {
        **reading_columns(log),
        "user_id": F.when(L.is_system(log), P.profile_struct(log).getField("user_id")),
    }


def readings_of_rides(
    bike_logs: DataFrame,
    staged_logs: DataFrame | None = None,
    *,
    block_bits: int = scan.DEFAULT_BLOCK_BITS,
    bases: DataFrame | None = None,
) -> DataFrame:
    """Completed ride lines with readings and user id, parsed before the shuffle."""
    return ride_lines(bike_logs, staged_logs, line_values(F.col("log")), block_bits=block_bits, bases=bases)


def distinct_staged(staged_logs: DataFrame) -> DataFrame:
    """Staged lines without repeats, which are removed after the shuffle, where a task holds fewer lines."""
    return staged_logs.select(*STAGED_COLUMNS).repartition("ride_id", "seq").distinct()


def readings_of_staged(staged_logs: DataFrame) -> DataFrame:
    """Distinct staged lines with readings and user id."""
    lines = distinct_staged(staged_logs)
    values = line_values(F.col("log"))
    return lines.select("ride_id", "source_id", "seq", *[v.alias(k) for k, v in values.items()])


def _ride_aggregates() -> list[Column]:
    """Aggregates over a ride's lines from which its measures are finished."""
    return [
        F.min("time").alias("_t0"),
        F.max("time").alias("_t1"),
        F.max("duration_secs").alias("_dur"),
        F.max("heart_rate").alias("_hr_max"),
        F.min("heart_rate").alias("_hr_min"),
        *_sums(),
    ]


def _sums() -> list[Column]:
    """Sums and counts for means and energy."""
    return [
        F.sum(F.col("heart_rate").cast("decimal(20,0)")).alias("_hr_sum"),
        F.count("heart_rate").alias("_hr"),
        F.sum(F.col("resistance").cast("decimal(20,0)")).alias("_res_sum"),
        F.count("resistance").alias("_resistances"),
        F.sum(F.col("rpm").cast("decimal(20,0)")).alias("_rpm_sum"),
        F.count("rpm").alias("_rpms"),
        F.sum("power").alias("_power"),
    ]


def _floor_mean(total: str, count: str) -> Column:
    return F.when(F.col(count) > 0, F.floor(F.col(total) / F.col(count))).cast("long")


def _kilojoules(power: Column) -> Column:
    """A sum of powers as energy; 0 without any."""
    return F.bround(F.coalesce(power, F.lit(0)).cast("decimal(28,8)") / F.lit(1000), 2).cast("double")


def _finish_measures(df: DataFrame) -> DataFrame:
    """Turn merged partials into the output measures (other columns kept)."""
    return df.select(
        "*",
        C.round_to_second("_t0").alias("ride_start_time"),
        C.round_to_second("_t1").alias("ride_end_time"),
        C.duration_text("_dur").alias("total_duration"),
        F.col("_hr_max").alias("max_heart_rate_bpm"),
        F.col("_hr_min").alias("min_heart_rate_bpm"),
        _floor_mean("_hr_sum", "_hr").alias("avg_heart_rate_bpm"),
        _floor_mean("_res_sum", "_resistances").alias("avg_resistance"),
        _floor_mean("_rpm_sum", "_rpms").alias("avg_rpm"),
        _kilojoules(F.col("_power")).alias("total_power_kilojoules"),
    )


def ride_measures(lines: DataFrame) -> DataFrame:
    """The nine ride measures per ride, plus counts used to explain missing rows.

    ``lines`` has ``ride_id, source_id`` and the reading columns and ``user_id``.
    A measure with no values is NULL, except energy, which is 0. Means of
    whole numbers are truncated.
    """
    merged = lines.groupBy("ride_id").agg(
        F.min("source_id").alias("source_id"),
        *_ride_aggregates(),
        F.count(F.lit(1)).alias("line_count"),
        F.count("duration_secs").alias("_durations"),
        F.count("time").alias("_times"),
        F.count("user_id").alias("_riders"),
        F.max("seq").alias("_last_seq"),
    )
    return _finish_measures(merged)


def _complete(measures: DataFrame) -> DataFrame:
    cond = F.lit(True)
    for m in MEASURES:
        cond = cond & F.col(m).isNotNull()
    return measures.where(cond)


def summarize_lines(lines: DataFrame) -> DataFrame:
    """One ride row per ride and distinct non-NULL profile user id; none if a measure is NULL.

    Lines are summed by ride and rider, combined map-side; lines without a
    profile make one more group. A ride's few sums then give its measures.
    """
    sums = lines.groupBy("ride_id", "user_id").agg(*_ride_aggregates())
    merge = {"_t0": F.min, "_t1": F.max, "_dur": F.max, "_hr_max": F.max, "_hr_min": F.min}
    ride = Window.partitionBy("ride_id")
    merged = sums.select("ride_id", "user_id", *[merge.get(c, F.sum)(c).over(ride).alias(c) for c in sums.columns[2:]])
    merged = merged.where(F.col("user_id").isNotNull())
    measures = _complete(_finish_measures(merged))
    return measures.select(
        "ride_id",
        "user_id",
        F.col("ride_start_time").alias("start_time"),
        F.col("ride_end_time").alias("end_time"),
        "total_duration",
        "max_heart_rate_bpm",
        "min_heart_rate_bpm",
        "avg_heart_rate_bpm",
        "avg_resistance",
        "avg_rpm",
        "total_power_kilojoules",
    )


def summarize_rides(
    bike_logs: DataFrame,
    staged_logs: DataFrame | None = None,
    *,
    block_bits: int = scan.DEFAULT_BLOCK_BITS,
    bases: DataFrame | None = None,
) -> DataFrame:
    """Ride rows computed from the raw log."""
    return summarize_lines(readings_of_rides(bike_logs, staged_logs, block_bits=block_bits, bases=bases))


def ride_line_stats(
    bike_logs: DataFrame, staged_logs: DataFrame | None = None, *, block_bits: int = scan.DEFAULT_BLOCK_BITS
) -> DataFrame:
    """Every completed-ride line with its readings and its ride's measures.

    The measures are a grouped aggregate, combined map-side, so a ride of any
    length (lost end markers can merge many) is summed in pieces; they are
    joined back by ride id, and adaptive execution splits an oversized ride's
    lines over several tasks in that join.
    """
    lines = readings_of_rides(bike_logs, staged_logs, block_bits=block_bits)
    measures = ride_measures(lines).select("ride_id", *MEASURES)
    return lines.join(measures, "ride_id", "inner").select(
        "source_id", "seq", "ride_id", "user_id", *LINE_READINGS, *MEASURES
    )


def ride_minutes(lines: DataFrame) -> DataFrame:
    """The course of every ride by minutes since its first line, with the energy spent so far.

    ``lines`` as in ``ride_measures``. Minutes without any reading give no row.
    Lines are summed by minute before a ride's minutes are put in order, so
    even a ride merged from many brings one row per minute to a task.
    """
    timed = checkpointed(lines.where(F.col("time").isNotNull()).select("ride_id", "time", *MINUTE_READINGS))
    begun = timed.groupBy("ride_id").agg(F.min("time").alias("_t0"))
    measured = timed.dropna("all", subset=MINUTE_READINGS)
    minute, _ = N.floor_div(F.unix_micros("time") - F.unix_micros("_t0"), F.lit(60_000_000))
    minutes = measured.join(begun, "ride_id").groupBy("ride_id", minute.alias("minute")).agg(*_sums())
    so_far = Window.partitionBy("ride_id").orderBy("minute")
    return minutes.select(
        "ride_id",
        "minute",
        _floor_mean("_hr_sum", "_hr").alias("avg_heart_rate_bpm"),
        _floor_mean("_res_sum", "_resistances").alias("avg_resistance"),
        _floor_mean("_rpm_sum", "_rpms").alias("avg_rpm"),
        _kilojoules(F.sum("_power").over(so_far)).alias("total_power_kilojoules"),
    )


def finalize_rides(ride_stats: DataFrame) -> DataFrame:
    """Ride rows from per-line ride measures: project to the ride columns, drop
    rows with any NULL (lines without a rider, rides missing a measure) and
    repeats. Equals ``summarize_rides`` on the same lines."""
    projected = ride_stats.select(
        "ride_id",
        "user_id",
        F.col("ride_start_time").alias("start_time"),
        F.col("ride_end_time").alias("end_time"),
        *MEASURES[2:],
    )
    return projected.dropna().distinct()


def ride_closed_events(rides_lines: DataFrame) -> DataFrame:
    """One event per completed ride with its number of stored lines."""
    return rides_lines.groupBy("ride_id", "source_id").agg(F.count(F.lit(1)).alias("line_count"))


def rides_without_summary(
    bike_logs: DataFrame, staged_logs: DataFrame | None = None, *, block_bits: int = scan.DEFAULT_BLOCK_BITS
) -> DataFrame:
    """Completed rides that give no ride row, with the first missing ingredient."""
    measures = ride_measures(readings_of_rides(bike_logs, staged_logs, block_bits=block_bits))
    reason = (
        F.when(F.col("_riders") == 0, "no_rider")
        .when(F.col("_hr") == 0, "no_heart_rate")
        .when(F.col("_durations") == 0, "no_duration")
        .when(F.col("_resistances") == 0, "no_resistance")
        .when(F.col("_rpms") == 0, "no_rpm")
        .when(F.col("_times") == 0, "no_time")
    )
    return measures.select("ride_id", "source_id", "line_count", reason.alias("reason")).where(
        F.col("reason").isNotNull()
    )


def multi_profile_rides(
    bike_logs: DataFrame, staged_logs: DataFrame | None = None, *, block_bits: int = scan.DEFAULT_BLOCK_BITS
) -> DataFrame:
    """Completed rides whose lines carry two or more distinct rider ids."""
    log = F.col("log")
    lines = ride_lines(
        bike_logs,
        staged_logs,
        {"user_id": F.when(L.is_system(log), P.profile_struct(log).getField("user_id"))},
        block_bits=block_bits,
        relevant=L.is_system(log),
    )
    pairs = lines.where(F.col("user_id").isNotNull()).select("ride_id", "source_id", "user_id").distinct()
    grouped = pairs.groupBy("ride_id", "source_id").agg(
        F.count(F.lit(1)).alias("riders"), F.array_sort(F.collect_list("user_id")).alias("user_ids")
    )
    return grouped.where(F.col("riders") >= 2)


def _marker_blocks(bike_logs: DataFrame, block_bits: int) -> DataFrame:
    """Distinct lines with the first start and last end marker of their own seq block."""
    log = F.col("log")
    flags = {"_is_start": L.is_start_marker(log), "_is_end": L.is_end_marker(log)}
    block = Window.partitionBy("source_id", scan.BLOCK)
    return distinct_lines(bike_logs, flags, block_bits=block_bits).select(
        "*",
        F.min(F.when(F.col("_is_start"), F.col("seq"))).over(block).alias("_first_start"),
        F.max(F.when(F.col("_is_end"), F.col("seq"))).over(block).alias("_last_end"),
    )


def _extent(condition: Column) -> Column:
    """Number, first and last position of the lines that meet a condition, as one struct."""
    seq = F.when(condition, F.col("seq"))
    return F.struct(F.count(seq).alias("lines"), F.min(seq).alias("first_seq"), F.max(seq).alias("last_seq"))


def open_ride_buffers(
    bike_logs: DataFrame, staged_logs: DataFrame | None = None, *, block_bits: int = scan.DEFAULT_BLOCK_BITS
) -> DataFrame:
    """Per bike, the lines still waiting for an end marker at the end of the input.

    Held lines are those from the first start marker on that come after the
    last end marker. They are counted within seq blocks first, so a busy bike's
    lines are spread over many tasks and only its blocks meet in one.
    """
    tail = ~F.col("_is_end") & (F.col("_last_end").isNull() | (F.col("seq") > F.col("_last_end")))
    blocks = _marker_blocks(bike_logs, block_bits).groupBy("source_id", scan.BLOCK).agg(
        F.sum(F.col("_is_start").cast("long")).alias("starts"),
        F.count("_last_end").alias("ends"),
        _extent(tail).alias("tail"),
        _extent(tail & (F.col("seq") >= F.col("_first_start"))).alias("started_tail"),
    )
    bounds = blocks.groupBy("source_id").agg(
        F.min(F.when(F.col("starts") > 0, F.col(scan.BLOCK))).alias("start_block"),
        F.max(F.when(F.col("ends") > 0, F.col(scan.BLOCK))).alias("end_block"),
        F.sum("starts").alias("n_starts"),
    )
    block = F.col(scan.BLOCK)
    held = blocks.join(bounds, "source_id").where(
        (block >= F.col("start_block")) & (F.col("end_block").isNull() | (block >= F.col("end_block")))
    )
    held = held.withColumn("held", F.when(block == F.col("start_block"), F.col("started_tail")).otherwise(F.col("tail")))
    summary = held.groupBy("source_id").agg(
        F.sum("held.lines").alias("held_lines"),
        F.min("held.first_seq").alias("first_seq"),
        F.max("held.last_seq").alias("last_seq"),
        F.max("n_starts").alias("n_starts"),
    ).where(F.col("held_lines") > 0)
    bases = ride_bases(staged_logs)
    if bases is not None:
        summary = summary.join(bases, "source_id", "left")
    else:
        summary = summary.withColumn("base", F.lit(None).cast("long"))
    return summary.select(
        "source_id",
        ride_id(F.col("source_id"), F.coalesce(F.col("base"), F.lit(0)), F.col("n_starts")).alias("open_ride_id"),
        "held_lines",
        "first_seq",
        "last_seq",
    )


def dropped_lead_lines(bike_logs: DataFrame, *, block_bits: int = scan.DEFAULT_BLOCK_BITS) -> DataFrame:
    """Per bike, the lines before its first start marker (all lines if it has none)."""
    blocks = _marker_blocks(bike_logs, block_bits).groupBy("source_id", scan.BLOCK).agg(
        F.count("_first_start").alias("starts"),
        _extent(F.col("_first_start").isNull() | (F.col("seq") < F.col("_first_start"))).alias("lead"),
    )
    first = blocks.where("starts > 0").groupBy("source_id").agg(F.min(scan.BLOCK).alias("start_block"))
    lead = blocks.join(first, "source_id", "left").where(
        F.col("start_block").isNull() | (F.col(scan.BLOCK) <= F.col("start_block"))
    )
    return lead.groupBy("source_id").agg(
        F.sum("lead.lines").alias("dropped_lines"), F.max("lead.last_seq").alias("last_seq")
    ).where(F.col("dropped_lines") > 0)


def first_profiles(profile_lines: DataFrame) -> DataFrame:
    """Each rider's earliest profile: ``user_id``, its place as ``first_profile`` and the parsed ``profile``.

    ``profile_lines`` has ``source_id, seq, time, profile`` (the parsed JSON).
    Earliest is by (time, source_id, seq) with NULL times last. The minimum is
    a partial aggregate, so a rider seen on many bikes is combined map-side.
    """
    place = F.struct(F.col("time").isNull().alias("late"), "time", "source_id", "seq")
    first = profile_lines.where(F.col("profile").getField("user_id").isNotNull()).groupBy(
        F.col("profile").getField("user_id").alias("user_id")
    )
    first = first.agg(F.min(F.struct(place.alias("first_profile"), "profile")).alias("f"))
    return first.select("user_id", "f.first_profile", "f.profile")


def new_riders(
    profile_lines: DataFrame, users: DataFrame, as_of: dt.date = DEFAULT_AS_OF
) -> DataFrame:
    """Riders absent from ``users``, each from its earliest profile.

    Known riders are left out only when each rider has one row.
    """
    unknown = first_profiles(profile_lines).join(users.select("user_id"), "user_id", "left_anti")
    return unknown.select(*P.rider_columns(F.col("profile"), as_of))


def ride_profile_lines(
    bike_logs: DataFrame, staged_logs: DataFrame | None = None, *, block_bits: int = scan.DEFAULT_BLOCK_BITS
) -> DataFrame:
    """Profile lines that belong to completed rides, with the parsed JSON."""
    log = F.col("log")
    lines = ride_lines(
        bike_logs,
        staged_logs,
        {"time": L.line_time(log), "profile": F.when(L.is_system(log), P.profile_struct(log))},
        block_bits=block_bits,
        relevant=L.is_system(log),
    )
    return lines.where(F.col("profile").isNotNull())


def staged_profile_lines(staged_logs: DataFrame) -> DataFrame:
    lines = distinct_staged(staged_logs.where(L.is_system(F.col("log"))))
    return lines.select(
        "ride_id", "source_id", "seq", L.line_time(F.col("log")).alias("time"), P.profile_struct(F.col("log")).alias("profile")
    )
