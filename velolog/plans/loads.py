"""Jobs that change the kept tables: loads, merges, deletions and exports.

Each ``*_into(spark, data_dir, warehouse, ...)`` function does the work
against a warehouse folder (see ``velolog.sources.warehouse``) and returns
the rows the job produced. The ``job(spark, data_dir)`` forms start a fresh
warehouse below the shared folder from the input tables, run the load into
it and return what the table holds afterwards.

Rows that feed more than one write are materialised once with
``checkpoint()``: that cuts the lineage, so a write never reads the table it
is replacing and a lost executor does not recompute the whole plan.
"""

from __future__ import annotations

import datetime as dt
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velolog.functions import lines as L
from velolog.functions import profiles as P
from velolog.operators import landing as N
from velolog.operators import lookups as Q
from velolog.operators import monitoring as M
from velolog.operators import reports as Rep
from velolog.operators import ride_table as RT
from velolog.operators import riders as U
from velolog.operators import rides as R
from velolog.operators.lines import pseudonymize_logs as without_identities
from velolog.plans.batch import REPORT_DATE, REPORT_INSTANT
from velolog.schemas import RIDE_COLUMNS, STAGED_COLUMNS, USER_COLUMNS
from velolog.session import checkpointed, new_run_dir, prepare
from velolog.sources import tables
from velolog.sources import warehouse as W
from velolog.sources.tables import read_table

SECRET_SETTING = "spark.velolog.pseudonym.secret"


def _fresh_warehouse(spark: SparkSession, data_dir: str, purpose: str, names: list[str]) -> str:
    prepare(spark)
    root = new_run_dir(spark, purpose)
    W.bootstrap(spark, root, data_dir, names)
    return root


# --- append-only outputs -------------------------------------------------------


def append_missing(spark: SparkSession, warehouse: str, name: str, rows: DataFrame, key: list[str]) -> None:
    """Append the rows whose key the table lacks, so that a rerun adds nothing."""
    W.create_missing(spark, warehouse, name)
    W.append_rows(rows.join(W.read(spark, warehouse, name).select(*key), key, "left_anti"), warehouse, name)


def alert_outbox_into(spark: SparkSession, data_dir: str, warehouse: str) -> DataFrame:
    """Append one message per heart-rate alert of the landed lines to the outbox."""
    alerts = M.heart_rate_alerts(read_table(spark, data_dir, "bike_logs"), REPORT_DATE)
    outbox = M.alert_outbox(alerts)
    append_missing(spark, warehouse, W.ALERT_OUTBOX, outbox, ["source_id", "seq"])
    return W.read(spark, warehouse, W.ALERT_OUTBOX).drop(W.BATCH)


def alert_outbox(spark: SparkSession, data_dir: str) -> DataFrame:
    return alert_outbox_into(spark, data_dir, _fresh_warehouse(spark, data_dir, "alert_outbox", []))


def alert_corrections_into(spark: SparkSession, data_dir: str, warehouse: str) -> DataFrame:
    """Write what profiles that landed late change about the alerts sent, beside the outbox."""
    screened = N.screen_on_landing(N.first_landings(N.screened_lines(read_table(spark, data_dir, "bike_logs"), REPORT_DATE)))
    tables.overwrite(N.alert_corrections(screened), W.location(warehouse, W.ALERT_CORRECTIONS))
    return W.read(spark, warehouse, W.ALERT_CORRECTIONS)


def alert_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    return alert_corrections_into(spark, data_dir, _fresh_warehouse(spark, data_dir, "alert_corrections", []))


def ride_closed_events_into(spark: SparkSession, data_dir: str, warehouse: str) -> DataFrame:
    """Append one event per completed ride, with its stored line count."""
    lines = R.assign_rides(read_table(spark, data_dir, "bike_logs"), read_table(spark, data_dir, "staged_logs"))
    append_missing(spark, warehouse, W.RIDE_EVENTS, R.ride_closed_events(lines), ["ride_id"])
    return ride_events(spark, warehouse)


def ride_events(spark: SparkSession, warehouse: str) -> DataFrame:
    """One event per completed ride; a ride that closed in several micro-batches has all its lines counted."""
    return W.read(spark, warehouse, W.RIDE_EVENTS).groupBy("ride_id", "source_id").agg(F.sum("line_count").alias("line_count"))


def ride_closed_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return ride_closed_events_into(spark, data_dir, _fresh_warehouse(spark, data_dir, "ride_events", []))


# --- ride table layout, merge and deletion -----------------------------------------


def partition_rides_by_date_into(spark: SparkSession, data_dir: str, warehouse: str) -> DataFrame:
    """Rewrite the ride table deduplicated, one partition per start date.

    Dynamic partition overwrite replaces exactly the dates present, so a
    rerun replaces partitions and never duplicates rows.
    """
    deduped = RT.rides_by_start_date(read_table(spark, data_dir, "rides"))
    tables.replace_partitions(deduped.select(*RIDE_COLUMNS, W.DATE_PARTITION), W.location(warehouse, W.RIDES), [W.DATE_PARTITION])
    return W.read_rides(spark, warehouse)


def partition_rides_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return partition_rides_by_date_into(spark, data_dir, _fresh_warehouse(spark, data_dir, "rides_by_date", []))


def upsert_rides_into(spark: SparkSession, warehouse: str, fresh: DataFrame) -> DataFrame:
    """Replace every stored row of each ride id in ``fresh`` by its fresh rows.

    Only the start-date partitions that hold a replaced or a fresh row are
    rewritten. Rides deleted by request stay deleted.
    """
    fresh = checkpointed(without_deleted(spark, warehouse, fresh.select(*RIDE_COLUMNS)))
    stored = W.read_rides(spark, warehouse)
    touched_ids = fresh.select("ride_id").distinct()
    touched_dates = (
        stored.join(touched_ids, "ride_id", "left_semi").select(W.DATE_PARTITION)
        .unionByName(W.with_start_date(fresh).select(W.DATE_PARTITION))
        .distinct()
    )
    touched_dates = checkpointed(touched_dates)
    survivors = stored.join(touched_dates, W.DATE_PARTITION, "left_semi").select(*RIDE_COLUMNS)
    merged = checkpointed(RT.upsert_rides(survivors, fresh))
    W.rewrite_ride_dates(warehouse, merged, touched_dates)
    return W.read_rides(spark, warehouse).select(*RIDE_COLUMNS)


def upsert_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    root = _fresh_warehouse(spark, data_dir, "upsert_rides", [W.RIDES])
    fresh = R.summarize_rides(read_table(spark, data_dir, "bike_logs"), read_table(spark, data_dir, "staged_logs"))
    return upsert_rides_into(spark, root, fresh)


def apply_ride_deletions_into(spark: SparkSession, warehouse: str, api_calls: DataFrame) -> DataFrame:
    """Remove every ride a DELETE request names and record the ids.

    The partitions of the deleted rides' start dates are rewritten without
    them.
    """
    deleted = checkpointed(Q.deleted_ride_ids(api_calls))
    tables.append(deleted.select("ride_id", F.current_timestamp().alias("deleted_at")), W.location(warehouse, W.DELETED))
    stored = W.read_rides(spark, warehouse)
    dates = checkpointed(stored.join(deleted, "ride_id", "left_semi").select(W.DATE_PARTITION).distinct())
    survivors = stored.join(dates, W.DATE_PARTITION, "left_semi").select(*RIDE_COLUMNS)
    survivors = checkpointed(RT.remove_rides(survivors, deleted))
    W.rewrite_ride_dates(warehouse, survivors, dates)
    return W.read_rides(spark, warehouse).select(*RIDE_COLUMNS)


def apply_ride_deletions(spark: SparkSession, data_dir: str) -> DataFrame:
    root = _fresh_warehouse(spark, data_dir, "ride_deletions", [W.RIDES])
    return apply_ride_deletions_into(spark, root, read_table(spark, data_dir, "api_calls"))


def deleted_ride_ids(spark: SparkSession, warehouse: str) -> DataFrame | None:
    if not W.has(spark, warehouse, W.DELETED):
        return None
    return W.read(spark, warehouse, W.DELETED).select("ride_id").distinct()


def without_deleted(spark: SparkSession, warehouse: str, rides: DataFrame) -> DataFrame:
    """``rides`` without those whose deletion was requested."""
    deleted = deleted_ride_ids(spark, warehouse)
    return rides if deleted is None else rides.join(deleted, "ride_id", "left_anti")


# --- rider table ----------------------------------------------------------------


def merge_new_riders_into(spark: SparkSession, warehouse: str, fresh: DataFrame) -> DataFrame:
    """Append riders whose id the rider table lacks; stored rows stay as they are."""
    stored = W.read(spark, warehouse, W.USERS)
    inserts = checkpointed(fresh.select(*USER_COLUMNS).join(stored.select("user_id"), "user_id", "left_anti"))
    W.append_rows(inserts, warehouse, W.USERS)
    return W.read(spark, warehouse, W.USERS).select(*USER_COLUMNS)


def merge_new_riders(spark: SparkSession, data_dir: str) -> DataFrame:
    root = _fresh_warehouse(spark, data_dir, "merge_riders", [W.USERS])
    bike_logs, staged = read_table(spark, data_dir, "bike_logs"), read_table(spark, data_dir, "staged_logs")
    fresh = R.new_riders(R.ride_profile_lines(bike_logs, staged), W.read(spark, root, W.USERS), REPORT_DATE)
    return merge_new_riders_into(spark, root, fresh)


def refresh_riders_into(spark: SparkSession, warehouse: str, bike_logs: DataFrame) -> DataFrame:
    """Bring every row of the rider table up to the rider's latest profile and present age."""
    refreshed = checkpointed(U.refresh_riders(W.read(spark, warehouse, W.USERS), bike_logs, REPORT_DATE))
    tables.replace_partitions(refreshed, W.location(warehouse, W.USERS), [W.BUCKET])
    return W.read(spark, warehouse, W.USERS).select(*USER_COLUMNS)


def refresh_riders(spark: SparkSession, data_dir: str) -> DataFrame:
    root = _fresh_warehouse(spark, data_dir, "refresh_riders", [W.USERS])
    return refresh_riders_into(spark, root, read_table(spark, data_dir, "bike_logs"))


# --- exports ----------------------------------------------------------------------


def export_rides_json_to(spark: SparkSession, data_dir: str, target: str) -> DataFrame:
    """Write every ride row as a JSON line below ``target``; returns the records."""
    records = checkpointed(Q.export_rides_json(read_table(spark, data_dir, "rides")))
    tables.write_json_lines(records, "json", target)
    return records


def export_rides_json(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    return export_rides_json_to(spark, data_dir, new_run_dir(spark, "rides_json"))


def pseudonymize_logs_to(spark: SparkSession, data_dir: str, target: str, secret: str) -> DataFrame:
    """Write a copy of the raw log for analysts, without riders' identities, to ``target``."""
    tables.write_table(without_identities(read_table(spark, data_dir, "bike_logs"), secret), target, "fail")
    return spark.read.parquet(target)


def pseudonymize_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The copy under the secret set as ``spark.velolog.pseudonym.secret``.

    Without one, each run takes a new secret that nobody keeps: its copy can't be
    traced back, nor joined with those of other runs.
    """
    prepare(spark)
    secret = spark.conf.get(SECRET_SETTING, None) or secrets.token_hex(32)
    return pseudonymize_logs_to(spark, data_dir, new_run_dir(spark, "analyst_logs"), secret)


def export_riders_json_to(spark: SparkSession, data_dir: str, target: str) -> DataFrame:
    """Write every rider summary as a JSON line below ``target``; returns the records."""
    summary = Q.rider_summary(read_table(spark, data_dir, "rides"), read_table(spark, data_dir, "users"))
    records = checkpointed(Q.export_riders_json(summary))
    tables.write_json_lines(records, "json", target)
    return records


def export_riders_json(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    return export_riders_json_to(spark, data_dir, new_run_dir(spark, "riders_json"))


# --- reports ----------------------------------------------------------------------


# Report partitions are named by the report instant in this compact form.
REPORT_STAMP = "%Y%m%dT%H%M%S"


def daily_report_into(
    spark: SparkSession, data_dir: str, warehouse: str, as_of: dt.datetime | None = None
) -> DataFrame:
    """Compute the daily report at ``as_of`` (now, UTC, when not given) and
    write it as the report table's partition for that instant."""
    prepare(spark)
    if as_of is None:
        as_of = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, microsecond=0)
    report = Rep.daily_report(read_table(spark, data_dir, "rides"), read_table(spark, data_dir, "users"), as_of)
    stamp = as_of.strftime(REPORT_STAMP)
    tables.replace_partitions(report.withColumn("as_of", F.lit(stamp)), W.location(warehouse, W.DAILY_REPORTS), ["as_of"])
    return spark.read.parquet(f"{W.location(warehouse, W.DAILY_REPORTS)}/as_of={stamp}").select(
        "section", "key", "metric", "value"
    )


def daily_report(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    return daily_report_into(spark, data_dir, new_run_dir(spark, "daily_report"), REPORT_INSTANT)


# --- loading rides ----------------------------------------------------------------


def load_batch_into(spark: SparkSession, warehouse: str, lines: DataFrame, batch: str, as_of: dt.date = REPORT_DATE) -> None:
    """Bring the ride and rider tables up to the completed rides of one batch of staged lines.

    ``lines`` are rows of the staging table with their ``batch`` there. A ride
    that has closed before is summarised anew from all its lines and replaced;
    rides that the table held before the first of these loads stay as they are,
    and so do deleted ones. ``ride_loads`` remembers which rides those are and
    where the lines of the others lie. It is written first, and every later
    write skips what is there, so a batch can be stopped anywhere and repeated.
    """
    W.create_missing(spark, warehouse, W.RIDE_LOADS, W.USERS)
    lines = checkpointed(lines.select(*STAGED_COLUMNS, W.BATCH))
    closed = lines.select("ride_id", F.col(W.BATCH).alias("lines_batch")).distinct()
    known = checkpointed(W.read(spark, warehouse, W.RIDE_LOADS).join(closed, "ride_id", "left_semi"))
    held = W.read_rides(spark, warehouse).select("ride_id")
    deleted = deleted_ride_ids(spark, warehouse)
    held = (held if deleted is None else held.unionByName(deleted)).join(closed, "ride_id", "left_semi").distinct()
    judged = closed.join(known.groupBy("ride_id").agg(F.max("held").alias("was_held")), "ride_id", "left").join(
        held.withColumn("is_held", F.lit(True)), "ride_id", "left"
    )
    loads = checkpointed(judged.select("ride_id", F.coalesce("was_held", "is_held", F.lit(False)).alias("held"), "lines_batch"))
    W.write_batch(loads, warehouse, W.RIDE_LOADS, batch)

    # Earlier lines are read from the few parts of the staging table that hold some.
    again = known.where(~F.col("held") & (F.col(W.BATCH) != batch))
    parts = [r[0] for r in again.select("lines_batch").distinct().collect()]
    own = lines.join(loads.where(~F.col("held")), "ride_id", "left_semi")
    if parts:
        earlier = W.read(spark, warehouse, W.STAGED).where(F.col(W.BATCH).isin(parts)).join(again, "ride_id", "left_semi")
        own = own.unionByName(earlier)
    rides = checkpointed(without_deleted(spark, warehouse, R.summarize_lines(R.readings_of_staged(own))))

    _load_riders(spark, warehouse, R.first_profiles(R.staged_profile_lines(lines)), as_of)
    if parts:
        upsert_rides_into(spark, warehouse, rides)
    else:
        W.append_rides(spark, warehouse, rides.join(W.read_rides(spark, warehouse), ["ride_id", "user_id"], "left_anti"))


def _load_riders(spark: SparkSession, warehouse: str, first: DataFrame, as_of: dt.date) -> None:
    """Add riders that the table lacks, and replace those it took from a later profile."""
    users = W.read(spark, warehouse, W.USERS)
    stored = users.groupBy("user_id").agg(F.max(W.FIRST_PROFILE).alias("stored_profile"), F.lit(True).alias("stored"))
    better = F.col("stored").isNull() | (F.col(W.FIRST_PROFILE) < F.col("stored_profile"))
    found = first.join(stored, "user_id", "left").where(better)
    riders = checkpointed(found.select(*P.rider_columns(F.col("profile"), as_of), W.FIRST_PROFILE, "stored"))
    replaced = W.with_layout(riders.where("stored"), W.USERS)
    if not replaced.isEmpty():
        others = users.join(replaced.select(W.BUCKET).distinct(), W.BUCKET, "left_semi").join(replaced, "user_id", "left_anti")
        tables.replace_partitions(checkpointed(others.unionByName(replaced)), W.location(warehouse, W.USERS), [W.BUCKET])
    W.append_rows(riders.where("stored IS NULL"), warehouse, W.USERS)


def promote_staged_rides_into(spark: SparkSession, warehouse: str) -> DataFrame:
    """Summarise each staged ride the ride table lacks; add its rows and new riders.

    Rides already loaded or deleted are skipped, so a replay adds nothing.
    Returns the ride rows this run added.
    """
    staged = W.read(spark, warehouse, W.STAGED).select(*STAGED_COLUMNS)
    loaded = W.read_rides(spark, warehouse).select("ride_id")
    deleted = deleted_ride_ids(spark, warehouse)
    if deleted is not None:
        loaded = loaded.unionByName(deleted)
    pending = checkpointed(staged.join(loaded.distinct(), "ride_id", "left_anti"))
    new_rows = checkpointed(R.summarize_lines(R.readings_of_staged(pending)))
    # Riders first: a ride counts as loaded once its row is there, so a run that
    # fails between the two writes finds the same rides and riders again.
    users = W.read(spark, warehouse, W.USERS)
    merge_new_riders_into(spark, warehouse, R.new_riders(R.staged_profile_lines(pending), users, REPORT_DATE))
    W.append_rides(spark, warehouse, new_rows)
    return new_rows


def promote_staged_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    root = _fresh_warehouse(spark, data_dir, "promote", [W.RIDES, W.USERS, W.STAGED])
    return promote_staged_rides_into(spark, root)


def backfill_rides_and_riders_into(spark: SparkSession, data_dir: str, warehouse: str) -> DataFrame:
    """Rebuild staging lines, ride rows and new riders from the whole raw log.

    Ride numbering resumes from the warehouse's staging table. The log is
    split into rides once; the parsed ride lines (readings and profiles, not
    the text) are materialised and feed the ride rows, the staged lines and
    the new riders. Only rides the ride table lacks are written, so a rerun
    adds nothing.
    """
    bike_logs = read_table(spark, data_dir, "bike_logs")
    # Numbering resumes after the staged rides that did not come from this
    # log, so a rerun numbers the rides it staged before the same way.
    staged = W.read(spark, warehouse, W.STAGED).select(*STAGED_COLUMNS).join(
        bike_logs.select("source_id", "seq"), ["source_id", "seq"], "left_anti"
    )
    loaded = W.read_rides(spark, warehouse).select("ride_id")
    deleted = deleted_ride_ids(spark, warehouse)
    if deleted is not None:
        loaded = loaded.unionByName(deleted)
    log = F.col("log")
    values = {**R.line_values(log), "profile": F.when(L.is_system(log), P.profile_struct(log))}
    lines = checkpointed(R.ride_lines(bike_logs, staged, values))
    new_rows = checkpointed(R.summarize_lines(lines).join(loaded.distinct(), "ride_id", "left_anti"))

    # Ride rows go last, since they mark a ride as loaded.
    profiles = lines.where(F.col("profile").isNotNull()).select("source_id", "seq", "time", "profile")
    merge_new_riders_into(spark, warehouse, R.new_riders(profiles, W.read(spark, warehouse, W.USERS), REPORT_DATE))
    new_lines = lines.select("ride_id", "source_id", "seq").join(new_rows.select("ride_id").distinct(), "ride_id", "left_semi")
    new_lines = new_lines.join(W.read(spark, warehouse, W.STAGED).select("ride_id").distinct(), "ride_id", "left_anti")
    texts = bike_logs.where(log.isNotNull()).repartition("source_id", "seq").groupBy("source_id", "seq").agg(F.any_value("log").alias("log"))
    ride_logs = new_lines.join(texts, ["source_id", "seq"], "inner")
    W.append_rows(ride_logs, warehouse, W.STAGED)
    W.append_rides(spark, warehouse, new_rows)
    return new_rows


def backfill_rides_and_riders(spark: SparkSession, data_dir: str) -> DataFrame:
    root = _fresh_warehouse(spark, data_dir, "backfill", [W.RIDES, W.USERS, W.STAGED])
    return backfill_rides_and_riders_into(spark, data_dir, root)
