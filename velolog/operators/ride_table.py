"""Maintenance of the ride fact table and the staging table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from velolog.functions import lines as L
from velolog.functions import numeric as N
from velolog.functions import profiles as P
from velolog.operators.rides import distinct_staged
from velolog.schemas import RIDE_COLUMNS, STAGED_COLUMNS


def dedupe_rides(rides: DataFrame) -> DataFrame:
    """One row per (ride_id, user_id); repeated loads collapse and are counted."""
    others = RIDE_COLUMNS[2:]
    grouped = rides.groupBy("ride_id", "user_id").agg(
        *[F.any_value(c).alias(c) for c in others], F.count(F.lit(1)).alias("copies")
    )
    return grouped.select(*RIDE_COLUMNS, "copies")


def rides_by_start_date(rides: DataFrame) -> DataFrame:
    """Deduplicated ride rows with ``start_date``, the layout key of the ride table."""
    return dedupe_rides(rides).select(*RIDE_COLUMNS, F.to_date("start_time").alias("start_date"))


def rides_with_unknown_riders(rides: DataFrame, users: DataFrame) -> DataFrame:
    """Ride rows whose rider has no row in ``users``."""
    return rides.select(*RIDE_COLUMNS).join(users.select("user_id"), "user_id", "left_anti").select(*RIDE_COLUMNS)


def pending_staged_rides(staged_logs: DataFrame, rides: DataFrame) -> DataFrame:
    """Staged rides not yet in the ride table: the load job's work queue."""
    queued = distinct_staged(staged_logs).groupBy("ride_id").agg(
        F.min("source_id").alias("source_id"),
        F.count(F.lit(1)).alias("line_count"),
        F.min("seq").alias("first_seq"),
        F.max("seq").alias("last_seq"),
    )
    return queued.join(rides.select("ride_id").distinct(), "ride_id", "left_anti")


def dedupe_staged_logs(staged_logs: DataFrame) -> DataFrame:
    """Distinct staging rows with how many times each was appended."""
    return staged_logs.repartition("ride_id", "seq").groupBy(*STAGED_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))


def latest_ride_logs(staged_logs: DataFrame) -> DataFrame:
    """Per source, the distinct staged rows of its largest ride id."""
    latest = staged_logs.groupBy("source_id").agg(F.max("ride_id").alias("ride_id"))
    rows = staged_logs.select(*STAGED_COLUMNS).join(latest, ["source_id", "ride_id"], "left_semi")
    return rows.distinct().select(*STAGED_COLUMNS)


def upsert_rides(rides: DataFrame, fresh: DataFrame) -> DataFrame:
    """The ride table after merging ``fresh`` rows by ride id.

    Every stored row of a ride id that has fresh rows is replaced by those
    rows, whatever its rider; other stored rows stay as they are.
    """
    kept = rides.select(*RIDE_COLUMNS).join(fresh.select("ride_id").distinct(), "ride_id", "left_anti")
    return kept.select(*RIDE_COLUMNS).unionByName(fresh.select(*RIDE_COLUMNS))


def remove_rides(rides: DataFrame, ride_ids: DataFrame) -> DataFrame:
    """Ride rows whose id is not in ``ride_ids``; unknown ids are no error."""
    return rides.select(*RIDE_COLUMNS).join(ride_ids.select("ride_id").distinct(), "ride_id", "left_anti").select(
        *RIDE_COLUMNS
    )


def overlapping_rides(rides: DataFrame, *, block_seconds: int = 86_400) -> DataFrame:
    """Riders with several rides going on at once: how many, at most at one instant, and since when.

    Rides are not compared with each other. Per rider, starts and ends are
    counted by instant; their running difference is the number of rides under
    way. It is summed within blocks of ``block_seconds`` and carried over by one
    row per block, so a shared account with many rides is spread over its blocks.
    """
    spans = dedupe_rides(rides).where(F.col("end_time") > F.col("start_time"))
    starts = spans.select("user_id", F.col("start_time").alias("at"), F.lit(1).alias("change"), "end_time")
    ends = spans.select("user_id", F.col("end_time").alias("at"), F.lit(-1).alias("change"), F.lit(None).alias("end_time"))
    block = F.floor(F.unix_seconds("at") / block_seconds).alias("block")
    instants = starts.unionByName(ends).groupBy("user_id", block, "at").agg(
        F.sum("change").alias("change"), F.count("end_time").alias("started"), F.max("end_time").alias("until")
    )
    started_at = F.when(F.col("started") > 0, F.col("at"))

    by_block = Window.partitionBy("user_id").orderBy("block")
    blocks = instants.groupBy("user_id", "block").agg(F.sum("change").alias("change"), F.min(started_at).alias("first_start"))
    blocks = blocks.select(
        "user_id",
        "block",
        (F.sum("change").over(by_block) - F.col("change")).alias("before"),
        F.min("first_start").over(by_block.rowsBetween(1, Window.unboundedFollowing)).alias("later_start"),
    )
    in_block = Window.partitionBy("user_id", "block").orderBy("at")
    running = instants.select(
        "*",
        F.sum("change").over(in_block).alias("running"),
        F.min(started_at).over(in_block.rowsBetween(1, Window.unboundedFollowing)).alias("next_start"),
    ).join(blocks, ["user_id", "block"])
    at_once = F.col("running") + F.col("before")
    # Of several rides that start together each has the others; a single one may also meet the next to start.
    meets = (at_once >= 2) | (F.col("until") > F.coalesce("next_start", "later_start"))
    riders = running.groupBy("user_id").agg(
        F.sum(F.when(meets, F.col("started")).otherwise(0)).alias("overlapping_rides"),
        F.max(at_once).alias("most_at_once"),
        F.min(F.when(at_once >= 2, F.col("at"))).alias("first_overlap"),
    )
    return riders.where(F.col("most_at_once") >= 2)


def bike_usage(rides: DataFrame, bike_logs: DataFrame) -> DataFrame:
    """Rides, riders, time in use and energy of each bike, with its latest known serial.

    A ride counts once, however often and for however many riders it is stored.
    """
    bike = F.shiftright("ride_id", 32).alias("source_id")
    per_ride = rides.groupBy("ride_id").agg(
        F.min("start_time").alias("start_time"),
        F.max("end_time").alias("end_time"),
        F.max("total_power_kilojoules").alias("kilojoules"),
    )
    usage = per_ride.groupBy(bike).agg(
        F.count(F.lit(1)).alias("number_of_rides"),
        F.sum(F.unix_seconds("end_time") - F.unix_seconds("start_time")).alias("seconds_in_use"),
        (F.sum(N.cents(F.col("kilojoules"))) / 100).alias("total_power_kilojoules"),
        F.max("end_time").alias("last_used"),
    )
    riders = rides.groupBy(bike).agg(F.count_distinct("user_id").alias("number_of_riders"))
    serial = P.profile_struct(F.col("log")).getField("bike_serial")
    serials = (
        bike_logs.where(L.is_system(F.col("log")))
        .select("source_id", "seq", serial.alias("bike_serial"))
        .where(F.col("bike_serial").isNotNull())
        .groupBy("source_id")
        .agg(F.max(F.struct("seq", "bike_serial")).getField("bike_serial").alias("bike_serial"))
    )
    return usage.join(riders, "source_id").join(serials, "source_id", "left").select(
        "source_id",
        "bike_serial",
        "number_of_rides",
        "number_of_riders",
        "seconds_in_use",
        "total_power_kilojoules",
        "last_used",
    )
