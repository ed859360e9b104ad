"""Log line operators: deduplication, classification, readings and profiles.

Rows of the landing table may repeat: the same ``(source_id, seq)`` always
carries the same text, so every operator here works on one row per distinct
pair. Line-level expressions are evaluated before the shuffle that removes the
repeats, so only the derived columns cross the network, never the long raw
text unless the output needs it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from velolog.functions import lines as L
from velolog.functions import profiles as P
from velolog.functions.pseudonyms import pseudonym
from velolog.operators import scan

DEFAULT_AS_OF = dt.date(2024, 1, 15)


def dedupe_log_lines(bike_logs: DataFrame) -> DataFrame:
    """One row per distinct (source_id, seq), NULL lines included.

    ``received_at`` is the earliest landing and ``landings`` the number of rows.
    """
    return bike_logs.repartition("source_id", "seq").groupBy("source_id", "seq").agg(
        F.max("log").alias("log"),
        F.min("received_at").alias("received_at"),
        F.count(F.lit(1)).alias("landings"),
    )


def distinct_lines(
    bike_logs: DataFrame,
    values: dict[str, Column],
    *,
    block_bits: int | None = None,
) -> DataFrame:
    """One row per distinct (source_id, seq) with a non-NULL log and the given values.

    With ``block_bits`` the result also has ``seq_block`` and is hash
    partitioned by ``(source_id, seq_block)``, the layout the ordered scans of
    ``velolog.operators.scan`` need, so they add no further shuffle.
    """
    parsed = [expr.alias(name) for name, expr in values.items()]
    df = bike_logs.where(F.col("log").isNotNull())
    # Lines are parsed in the scan's tasks; only derived columns cross the
    # network, once. Copies of a line agree in all of them. They are few, so they
    # are removed after the shuffle, where a task holds fewer lines.
    if block_bits is None:
        return df.select("source_id", "seq", *parsed).repartition("source_id", "seq").distinct()
    layout = ["source_id", scan.BLOCK]
    return scan.with_block(df, block_bits).select(*layout, "seq", *parsed).repartition(*layout).distinct()


def flag_columns(log: Column) -> dict[str, Column]:
    return {
        "is_new_ride": L.is_start_marker(log),
        "is_info": L.is_info(log),
        "is_system": L.is_system(log),
    }


def reading_columns(log: Column) -> dict[str, Column]:
    return {
        "time": L.line_time(log),
        "duration_secs": L.duration_secs(log),
        "heart_rate": L.heart_rate(log),
        "resistance": L.resistance(log),
        "rpm": L.rpm(log),
        "power": L.power(log),
    }


def profile_value(log: Column) -> Column:
    """The parsed profile on lines containing ``SYSTEM``; NULL on others."""
    return F.when(L.is_system(log), P.profile_struct(log))


def classify_lines(bike_logs: DataFrame) -> DataFrame:
    """Flags and kind of every distinct non-NULL line."""
    log = F.col("log")
    return distinct_lines(bike_logs, {**flag_columns(log), "kind": L.line_kind(log)})


def extract_readings(bike_logs: DataFrame) -> DataFrame:
    """Line time and numeric readings of every distinct non-NULL line."""
    return distinct_lines(bike_logs, reading_columns(F.col("log")))


def extract_profiles(bike_logs: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Rider columns of every distinct line containing ``SYSTEM``, age on ``as_of``."""
    log = F.col("log")
    profiles = distinct_lines(
        bike_logs.where(L.is_system(log)),
        {"time": L.line_time(log), "profile": P.profile_struct(log)},
    )
    return profiles.select("source_id", "seq", "time", *P.rider_columns(F.col("profile"), as_of))


def parse_logs(bike_logs: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """The wide parsed log: flags, readings and rider columns on every distinct line."""
    log = F.col("log")
    parsed = distinct_lines(
        bike_logs,
        {"log": log, **flag_columns(log), **reading_columns(log), "profile": profile_value(log)},
    )
    profile = F.col("profile")
    return parsed.select(
        "source_id",
        "seq",
        "log",
        "is_new_ride",
        "is_info",
        "is_system",
        "time",
        "duration_secs",
        "heart_rate",
        "resistance",
        "rpm",
        "power",
        *P.rider_columns(profile, as_of),
    )


def pseudonymize_logs(bike_logs: DataFrame, secret: str) -> DataFrame:
    """Every row of the log, repeats included, without names, addresses and account numbers.

    What follows ``data = ``, in any case, is replaced by a profile with a
    pseudonym, gender, height, weight and the year of birth. Readings, times and
    markers before it stay, so rides come out the same but for their riders.
    """
    log = F.col("log")
    profile = profile_value(log)
    birth = P.epoch_time(profile.getField("date_of_birth"))
    shown = F.struct(
        F.col("_pseudonym").alias("user_id"),
        profile.getField("gender").alias("gender"),
        F.unix_millis(F.date_trunc("year", birth)).alias("date_of_birth"),
        profile.getField("height_cm").alias("height_cm"),
        profile.getField("weight_kg").alias("weight_kg"),
    )
    before = F.regexp_extract(log, f"(?is)^(.*?{L.PROFILE_LABEL})", 1)
    hidden = F.concat(before, F.to_json(shown, {"ignoreNullFields": "false"}))
    named = bike_logs.withColumn("_pseudonym", pseudonym(profile.getField("user_id"), secret))
    return named.select("source_id", "seq", F.when(before != "", hidden).otherwise(log).alias("log"), "received_at")


def quarantine_log_lines(bike_logs: DataFrame) -> DataFrame:
    """Damaged or unusable lines with the first reason that applies.

    Reasons: ``null_log``, ``no_time`` (a profile, ride or telemetry line
    without a readable time), ``bad_profile`` (profile without a user id),
    ``bad_reading`` (ride or telemetry line missing a required number) and
    ``unknown`` (none of the known kinds, nor a WARN or DEBUG line).
    """
    log = F.col("log")
    kind = L.line_kind(log)
    reason = (
        F.when(log.isNull(), "null_log")
        .when(kind.isin("profile", "ride", "telemetry") & L.line_time(log).isNull(), "no_time")
        .when((kind == "profile") & P.profile_struct(log).getField("user_id").isNull(), "bad_profile")
        .when(
            (kind == "ride")
            & ~(L.has_digits_after(log, L.DURATION_LABEL) & L.has_digits_after(log, L.RESISTANCE_LABEL)),
            "bad_reading",
        )
        .when(
            (kind == "telemetry")
            & ~(L.has_digits_after(log, L.HEART_RATE_LABEL) & L.has_digits_after(log, L.RPM_LABEL)),
            "bad_reading",
        )
        .when((kind == "other") & ~log.contains("[WARN]") & ~log.contains("[DEBUG]"), "unknown")
    )
    flagged = bike_logs.select("source_id", "seq", "log", reason.alias("reason")).where(F.col("reason").isNotNull())
    return flagged.groupBy("source_id", "seq").agg(F.any_value("log").alias("log"), F.any_value("reason").alias("reason"))
