"""Figures of the daily ride report and the recent-rides dashboard.

The daily report looks at rides that started in the 24 hours up to the report
instant and counts riders; the dashboard looks at 72 hours and counts rides.
Each report builds its trailing-window frame once and derives every figure
from it, and the long-format outputs keep all figures of one instant together.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velolog.functions import calendar as C
from velolog.functions import numeric as N
from velolog.schemas import RIDE_COLUMNS
from velolog.session import checkpointed

DEFAULT_AS_OF = dt.datetime(2024, 1, 15)
REPORT_HOURS = 24
DASHBOARD_HOURS = 72


def rides_in_window(rides: DataFrame, hours: int, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Ride rows with ``as_of - hours < start_time <= as_of``.

    On a ride table laid out by ``start_date`` the matching date range is also
    filtered, so only the partitions of those days are read.
    """
    cond = C.trailing_window(F.col("start_time"), hours, as_of)
    if "start_date" in rides.columns:
        first_day = (as_of - dt.timedelta(hours=hours)).date()
        cond = cond & F.col("start_date").between(F.lit(first_day), F.lit(as_of.date()))
    return rides.where(cond).select(*RIDE_COLUMNS)


def known_rider_rows(window_rides: DataFrame, users: DataFrame) -> DataFrame:
    """The users rows of riders who have a ride in the window."""
    return users.join(window_rides.select("user_id").distinct(), "user_id", "left_semi")


def ride_count(window_rides: DataFrame) -> DataFrame:
    """``number_of_rides``: rows as they stand, unknown riders included."""
    return window_rides.agg(F.count(F.lit(1)).alias("number_of_rides"))


def unique_rider_count(window_rides: DataFrame, users: DataFrame) -> DataFrame:
    """``number_of_riders``: distinct (user_id, name) pairs of the ride-rider join."""
    pairs = known_rider_rows(window_rides, users).select("user_id", "name").distinct()
    return pairs.agg(F.count(F.lit(1)).alias("number_of_riders"))


def riders_by_gender(window_rides: DataFrame, users: DataFrame) -> DataFrame:
    """Distinct (user_id, name, gender, age) rows counted per exact gender; NULL is a group."""
    rows = known_rider_rows(window_rides, users).select("user_id", "name", "gender", "age").distinct()
    return rows.groupBy("gender").agg(F.count(F.lit(1)).alias("number_of_riders"))


def band_table(spark: SparkSession) -> DataFrame:
    """The five reporting bands, so that empty bands still show a zero."""
    return spark.createDataFrame(
        [(number, label) for number, label, _ in C.AGE_BANDS], "band_no int, age_band string"
    )


def _count_per_band(spark: SparkSession, ages: DataFrame, name: str) -> DataFrame:
    counts = ages.select(C.age_band_no(F.col("age")).alias("band_no")).where(F.col("band_no").isNotNull())
    counts = counts.groupBy("band_no").agg(F.count(F.lit(1)).alias(name))
    bands = band_table(spark).join(counts, "band_no", "left")
    return bands.select("age_band", "band_no", F.coalesce(F.col(name), F.lit(0)).alias(name))


def riders_by_age_band(window_rides: DataFrame, users: DataFrame) -> DataFrame:
    """Distinct (user_id, age) rows per band; largest first, ties by band number."""
    ages = known_rider_rows(window_rides, users).select("user_id", "age").distinct()
    counted = _count_per_band(window_rides.sparkSession, ages, "number_of_riders")
    return counted.orderBy(F.desc("number_of_riders"), F.asc("band_no"))


def rider_averages(window_rides: DataFrame, users: DataFrame) -> DataFrame:
    """Per rider: mean ride heart rate (halves up) and mean ride energy (halves to even).

    Every ride pairs with each users row of its rider; repeating all of a
    rider's rides the same number of times leaves the means unchanged, so the
    means are taken over the rider's rides directly, in exact integers.
    """
    sums = window_rides.groupBy("user_id").agg(
        F.sum("avg_heart_rate_bpm").alias("_hr"),
        F.sum(N.cents(F.col("total_power_kilojoules"))).alias("_cents"),
        F.count(F.lit(1)).alias("_n"),
    )
    return sums.join(users.select("user_id").distinct(), "user_id", "left_semi").select(
        "user_id",
        N.ratio_round_half_up(F.col("_hr"), F.col("_n")).alias("average_heart_rate_bpm"),
        N.ratio_round_half_even(F.col("_cents"), F.col("_n") * 100).alias("average_power_kj"),
    )


def recent_rides(window_rides: DataFrame, users: DataFrame) -> DataFrame:
    """Window rides paired with every users row of their rider, by ride id."""
    joined = window_rides.join(users.select("user_id", "gender", "age"), "user_id", "inner")
    return joined.select("ride_id", "start_time", "total_duration", "gender", "age", "total_power_kilojoules").orderBy(
        "ride_id"
    )


def rides_by_gender(recent: DataFrame) -> DataFrame:
    """Ride rows per exact gender; NULL gender is left out."""
    return recent.where(F.col("gender").isNotNull()).groupBy("gender").agg(F.count(F.lit(1)).alias("ride_count"))


def rides_by_age_band(recent: DataFrame) -> DataFrame:
    """Ride rows per band (stored age, no distinct step), in band order."""
    counted = _count_per_band(recent.sparkSession, recent.select("age"), "ride_count")
    return counted.orderBy("band_no")


def power_totals(recent: DataFrame) -> DataFrame:
    """Sum and mean of ride energy, exact in hundredths, halves to even."""
    sums = recent.agg(F.sum(N.cents(F.col("total_power_kilojoules"))).alias("_c"), F.count(F.lit(1)).alias("_n"))
    return sums.select(
        (F.coalesce(F.col("_c"), F.lit(0)) / 100).cast("double").alias("total_power_output"),
        (N.ratio_round_half_even(F.col("_c"), F.col("_n")) / 100).cast("double").alias("avg_power_output"),
    )


def _figure(df: DataFrame, section: str, key, metric: str, value: str) -> DataFrame:
    key_col = F.lit(key) if isinstance(key, str) else key
    return df.select(
        F.lit(section).alias("section"),
        key_col.cast("string").alias("key"),
        F.lit(metric).alias("metric"),
        F.col(value).cast("double").alias("value"),
    )


def daily_report(rides: DataFrame, users: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """All daily report figures at ``as_of`` as (section, key, metric, value).

    The window's ride rows are materialised once, so every figure is computed
    from the same rows and the ride table is scanned once.
    """
    window = checkpointed(rides_in_window(rides, REPORT_HOURS, as_of))
    averages = rider_averages(window, users)
    parts = [
        _figure(ride_count(window), "headline", "all", "number_of_rides", "number_of_rides"),
        _figure(unique_rider_count(window, users), "headline", "all", "number_of_riders", "number_of_riders"),
        _figure(riders_by_gender(window, users), "gender", F.col("gender"), "number_of_riders", "number_of_riders"),
        _figure(riders_by_age_band(window, users), "age_band", F.col("age_band"), "number_of_riders", "number_of_riders"),
        _figure(averages, "rider", F.col("user_id"), "average_heart_rate_bpm", "average_heart_rate_bpm"),
        _figure(averages, "rider", F.col("user_id"), "average_power_kj", "average_power_kj"),
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def recent_rides_dashboard(
    rides: DataFrame, users: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF, hours: int = DASHBOARD_HOURS
) -> DataFrame:
    """The dashboard figures for the trailing ``hours`` as (section, key, metric, value).

    The window's ride-rider rows are materialised once and feed every figure.
    """
    recent = checkpointed(recent_rides(rides_in_window(rides, hours, as_of), users))
    totals = power_totals(recent)
    parts = [
        _figure(rides_by_gender(recent), "gender", F.col("gender"), "ride_count", "ride_count"),
        _figure(rides_by_age_band(recent), "age_band", F.col("age_band"), "ride_count", "ride_count"),
        _figure(totals, "power", "all", "total_power_output", "total_power_output"),
        _figure(totals, "power", "all", "avg_power_output", "avg_power_output"),
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def rides_on_date(rides: DataFrame, day: dt.date) -> DataFrame:
    """Ride rows whose start falls on the UTC calendar date ``day``, by ride id."""
    cond = F.to_date("start_time") == F.lit(day)
    if "start_date" in rides.columns:
        cond = cond & (F.col("start_date") == F.lit(day))
    return rides.where(cond).select(*RIDE_COLUMNS).orderBy("ride_id")


def report_date_of(start_time) -> F.Column:
    """The date D whose report window ``(D-1 00:00, D 00:00]`` holds ``start_time``."""
    t = F.col(start_time) if isinstance(start_time, str) else start_time
    return F.date_add(F.to_date(t - F.expr("INTERVAL 1 MICROSECOND")), 1)


def daily_report_history(
    rides: DataFrame, users: DataFrame, first_day: dt.date, last_day: dt.date
) -> DataFrame:
    """The report headline for every day from ``first_day`` to ``last_day``.

    Each ride falls in exactly one day's 24-hour window, so all days come
    from one pass that assigns every ride its report date, instead of one
    filter per day.
    """
    dated = rides.select("user_id", report_date_of("start_time").alias("report_date")).where(
        F.col("report_date").between(F.lit(first_day), F.lit(last_day))
    )
    ride_counts = dated.groupBy("report_date").agg(F.count(F.lit(1)).alias("number_of_rides"))
    riders = dated.select("report_date", "user_id").distinct().join(users.select("user_id", "name"), "user_id", "inner")
    rider_counts = riders.select("report_date", "user_id", "name").distinct().groupBy("report_date").agg(
        F.count(F.lit(1)).alias("number_of_riders")
    )
    spine = rides.sparkSession.range(1).select(
        F.explode(F.sequence(F.lit(first_day), F.lit(last_day))).alias("report_date")
    )
    out = spine.join(ride_counts, "report_date", "left").join(rider_counts, "report_date", "left")
    return out.select(
        "report_date",
        F.coalesce("number_of_rides", F.lit(0)).alias("number_of_rides"),
        F.coalesce("number_of_riders", F.lit(0)).alias("number_of_riders"),
    )


# Nominal entries of the theta sketch: counts up to this size are exact, and
# the relative standard error above it is about 1 / sqrt(2^14), under 1%.
SKETCH_LG_NOM_ENTRIES = 14


def approx_riders_per_day(rides: DataFrame) -> DataFrame:
    """Estimated distinct riders per start date from a mergeable theta sketch.

    The sketch is built map-side and merged, so no day's rider set is ever
    gathered in one place; days with fewer riders than the sketch size are
    counted exactly.
    """
    per_day = rides.groupBy(F.to_date("start_time").alias("start_date")).agg(
        F.theta_sketch_agg("user_id", SKETCH_LG_NOM_ENTRIES).alias("_sketch"), F.count(F.lit(1)).alias("rides")
    )
    return per_day.select(
        "start_date", F.theta_sketch_estimate("_sketch").cast("double").alias("approx_riders"), "rides"
    )
