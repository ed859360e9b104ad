"""Rider table operators: inserting first-seen riders, one row per rider,
age bands and refreshed ages."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from velolog.functions import calendar as C
from velolog.functions import numeric as N
from velolog.operators import scan
from velolog.operators.lines import DEFAULT_AS_OF, extract_profiles
from velolog.operators.rides import new_riders
from velolog.schemas import USER_COLUMNS
from velolog.session import checkpointed

# What makes a new version of a rider's profile; the bike's serial, for one, doesn't.
PROFILE_VERSION = ["name", "gender", "date_of_birth", "height_cm", "weight_kg", "address", "email_address"]

__all__ = [
    "new_riders",
    "merge_new_riders",
    "refresh_riders",
    "dedupe_users",
    "rider_age_bands",
    "rider_current_ages",
    "rider_profile_history",
]


def merge_new_riders(users: DataFrame, fresh: DataFrame) -> DataFrame:
    """The rider table after inserting ``fresh`` riders; existing rows are untouched."""
    return users.select(*USER_COLUMNS).unionByName(fresh.select(*USER_COLUMNS))


def refresh_riders(users: DataFrame, bike_logs: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Every row of ``users`` with what the rider's profiles say last, and the age on ``as_of``.

    Each column comes from the rider's last profile, on any bike, that fills it;
    without one the row keeps its value. Further columns of ``users`` stay.
    """
    profiles = extract_profiles(bike_logs).where(F.col("user_id").isNotNull() & F.col("time").isNotNull())
    place = [F.col("time"), F.col("source_id"), F.col("seq")]
    refreshed = [c for c in USER_COLUMNS if c not in ("user_id", "age")]
    latest = profiles.groupBy("user_id").agg(
        *[F.max(F.when(F.col(c).isNotNull(), F.struct(*place, F.col(c).alias("value")))).alias(f"_{c}") for c in refreshed]
    )
    merged = users.join(latest, "user_id", "left").withColumns(
        {c: F.coalesce(F.col(f"_{c}").getField("value"), F.col(c)) for c in refreshed}
    )
    return merged.withColumn("age", C.age_on(F.col("date_of_birth"), as_of)).select(*users.columns)


def dedupe_users(users: DataFrame) -> DataFrame:
    """One row per rider id, every column taken from one and the same stored row."""
    others = [c for c in USER_COLUMNS if c != "user_id"]
    picked = users.groupBy("user_id").agg(
        F.max(F.struct(*others)).alias("row"), F.count(F.lit(1)).alias("rows")
    )
    return picked.select("user_id", *[F.col("row").getField(c).alias(c) for c in others], "rows")


def rider_age_bands(users: DataFrame) -> DataFrame:
    """Every stored rider row with its reporting age band (stored age)."""
    band = C.age_band_no(F.col("age"))
    return users.select("user_id", "age", C.age_band_label(band).alias("age_band"), band.alias("band_no"))


def rider_current_ages(users: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Every stored rider row with its stored age and its age on ``as_of``."""
    return users.select(
        "user_id", F.col("age").alias("stored_age"), C.age_on(F.col("date_of_birth"), as_of).alias("current_age")
    )


def rider_ride_history(rides: DataFrame) -> DataFrame:
    """Each rider's ride rows, energy and mean heart rate per week, for trend charts.

    Weeks begin on Monday, by the UTC date of the ride's start. Rows count as
    stored, as in the rider summary.
    """
    weekly = rides.groupBy("user_id", F.to_date(F.date_trunc("week", "start_time")).alias("week_start")).agg(
        F.count(F.lit(1)).alias("number_of_rides"),
        F.sum(N.cents(F.col("total_power_kilojoules"))).alias("_cents"),
        F.sum("avg_heart_rate_bpm").alias("_hr"),
        F.count("avg_heart_rate_bpm").alias("_measured"),
    )
    return weekly.select(
        "user_id",
        "week_start",
        "number_of_rides",
        (F.col("_cents") / 100).alias("total_power_kilojoules"),
        N.ratio_round_half_up(F.col("_hr"), F.col("_measured")).alias("avg_heart_rate_bpm"),
    )


def rider_profile_history(bike_logs: DataFrame, *, block_seconds: int = 86_400) -> DataFrame:
    """Every version of each rider's profile, with the time from which and up to which it holds.

    A rider's profiles on all bikes are ordered by time. They are put together
    to runs of equal values within blocks of ``block_seconds``; one row per block
    then tells how many versions came before and whether its first run goes on
    with the last one of the block before. So a shared account with a large
    part of all profiles is spread over its blocks, whose size changes nothing.
    """
    profiles = extract_profiles(bike_logs).where(F.col("user_id").isNotNull() & F.col("time").isNotNull())
    order = ["time", "source_id", "seq"]
    rows = profiles.select(
        *["user_id", F.floor(F.unix_seconds("time") / block_seconds).alias("block"), *order], F.struct(*PROFILE_VERSION).alias("values")
    )
    in_block = Window.partitionBy("user_id", "block").orderBy(*order)
    starts = ~F.lag("values").over(in_block).eqNullSafe(F.col("values"))
    runs = rows.withColumn("starts", starts).withColumn("run", F.count_if("starts").over(in_block))
    runs = checkpointed(
        runs.groupBy("user_id", "block", "run").agg(
            F.any_value("values").alias("values"), F.min("time").alias("valid_from"), F.count(F.lit(1)).alias("profiles")
        )
    )

    versions = checkpointed(
        scan.number_runs(runs, "user_id")
        .groupBy("user_id", F.col("run").alias("version"))
        .agg(F.any_value("values").alias("values"), F.min("valid_from").alias("valid_from"), F.sum("profiles").alias("profiles"))
    )
    later = versions.select("user_id", (F.col("version") - 1).alias("version"), F.col("valid_from").alias("valid_to"))
    return versions.join(later, ["user_id", "version"], "left").select(
        "user_id", "version", "valid_from", "valid_to", "values.*", "profiles"
    )
