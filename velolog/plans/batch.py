"""Batch jobs: each reads the tables below a data folder and returns a DataFrame.

Every job has the signature ``job(spark, data_dir) -> DataFrame`` and reads
the Parquet tables ``<data_dir>/<table>.parquet``. Report jobs evaluate at the
report instant ``REPORT_INSTANT`` (2024-01-15 00:00:00 UTC) unless another
``as_of`` is given; ages are computed on its date.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from velolog.operators import landing as N
from velolog.operators import lines as L
from velolog.operators import lookups as Q
from velolog.operators import monitoring as M
from velolog.operators import reports as Rep
from velolog.operators import ride_table as RT
from velolog.operators import riders as U
from velolog.operators import rides as R
from velolog.session import prepare
from velolog.sources import envelopes as E
from velolog.sources.tables import read_table

REPORT_INSTANT = dt.datetime(2024, 1, 15)
REPORT_DATE = REPORT_INSTANT.date()
# The days of the ride history the report backfill covers.
HISTORY_FIRST_DAY = dt.date(2023, 10, 2)
HISTORY_LAST_DAY = dt.date(2024, 1, 16)


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(prepare(spark), data_dir, name)


# --- log lines ---------------------------------------------------------------


def dedupe_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.dedupe_log_lines(_t(spark, data_dir, "bike_logs"))


def classify_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.classify_lines(_t(spark, data_dir, "bike_logs"))


def extract_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.extract_readings(_t(spark, data_dir, "bike_logs"))


def extract_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.extract_profiles(_t(spark, data_dir, "bike_logs"), REPORT_DATE)


def parse_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.parse_logs(_t(spark, data_dir, "bike_logs"), REPORT_DATE)


def quarantine_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.quarantine_log_lines(_t(spark, data_dir, "bike_logs"))


def decode_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.decode_envelopes(_t(spark, data_dir, "log_envelopes"))


def quarantine_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.quarantine_envelopes(_t(spark, data_dir, "log_envelopes"))


# --- rides from the raw log --------------------------------------------------


def assign_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.assign_rides(_t(spark, data_dir, "bike_logs"), _t(spark, data_dir, "staged_logs"))


def last_ride_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.last_ride_ids(_t(spark, data_dir, "staged_logs"))


def summarize_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.summarize_rides(_t(spark, data_dir, "bike_logs"), _t(spark, data_dir, "staged_logs"))


def ride_line_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.ride_line_stats(_t(spark, data_dir, "bike_logs"), _t(spark, data_dir, "staged_logs"))


def ride_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.ride_minutes(R.readings_of_rides(_t(spark, data_dir, "bike_logs"), _t(spark, data_dir, "staged_logs")))


def rides_without_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.rides_without_summary(_t(spark, data_dir, "bike_logs"), _t(spark, data_dir, "staged_logs"))


def multi_profile_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.multi_profile_rides(_t(spark, data_dir, "bike_logs"), _t(spark, data_dir, "staged_logs"))


def open_ride_buffers(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.open_ride_buffers(_t(spark, data_dir, "bike_logs"), _t(spark, data_dir, "staged_logs"))


def dropped_lead_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.dropped_lead_lines(_t(spark, data_dir, "bike_logs"))


def new_riders(spark: SparkSession, data_dir: str) -> DataFrame:
    profiles = R.ride_profile_lines(_t(spark, data_dir, "bike_logs"), _t(spark, data_dir, "staged_logs"))
    return R.new_riders(profiles, _t(spark, data_dir, "users"), REPORT_DATE)


# --- staging table -----------------------------------------------------------


def dedupe_staged_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    return RT.dedupe_staged_logs(_t(spark, data_dir, "staged_logs"))


def latest_ride_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    return RT.latest_ride_logs(_t(spark, data_dir, "staged_logs"))


def pending_staged_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    return RT.pending_staged_rides(_t(spark, data_dir, "staged_logs"), _t(spark, data_dir, "rides"))


# --- heart rate and live view ------------------------------------------------


def screen_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.screen_readings(_t(spark, data_dir, "bike_logs"), REPORT_DATE)


def alert_delay_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per bike and day, how many live alerts could go out in time."""
    prepare(spark)
    lines = N.first_landings(N.screened_lines(read_table(spark, data_dir, "bike_logs"), REPORT_DATE))
    return N.alert_delay_report(N.alerts_on_landing(N.screen_on_landing(lines)))


def heart_rate_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.heart_rate_alerts(_t(spark, data_dir, "bike_logs"), REPORT_DATE)


def current_bike_riders(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.current_bike_riders(_t(spark, data_dir, "bike_logs"), REPORT_DATE)


def live_state_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.live_state_history(_t(spark, data_dir, "bike_logs"), REPORT_DATE)


def bike_live_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.bike_live_status(_t(spark, data_dir, "bike_logs"), REPORT_DATE)


def heart_rate_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.heart_rate_episodes(_t(spark, data_dir, "bike_logs"), REPORT_DATE)


def ride_alert_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.ride_alert_counts(_t(spark, data_dir, "bike_logs"), _t(spark, data_dir, "staged_logs"), REPORT_DATE)


def rider_alert_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.rider_alert_summary(M.heart_rate_alerts(_t(spark, data_dir, "bike_logs"), REPORT_DATE))


# --- ride and rider tables ---------------------------------------------------


def dedupe_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    return RT.dedupe_rides(_t(spark, data_dir, "rides"))


def overlapping_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    return RT.overlapping_rides(_t(spark, data_dir, "rides"))


def dedupe_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return U.dedupe_users(_t(spark, data_dir, "users"))


def rider_age_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    return U.rider_age_bands(_t(spark, data_dir, "users"))


def rider_current_ages(spark: SparkSession, data_dir: str) -> DataFrame:
    return U.rider_current_ages(_t(spark, data_dir, "users"), REPORT_DATE)


def rides_with_unknown_riders(spark: SparkSession, data_dir: str) -> DataFrame:
    return RT.rides_with_unknown_riders(_t(spark, data_dir, "rides"), _t(spark, data_dir, "users"))


# --- reports -----------------------------------------------------------------


def _window(spark: SparkSession, data_dir: str, hours: int) -> DataFrame:
    return Rep.rides_in_window(_t(spark, data_dir, "rides"), hours, REPORT_INSTANT)


def rides_last_24h(spark: SparkSession, data_dir: str) -> DataFrame:
    return _window(spark, data_dir, Rep.REPORT_HOURS)


def ride_count_24h(spark: SparkSession, data_dir: str) -> DataFrame:
    return Rep.ride_count(_window(spark, data_dir, Rep.REPORT_HOURS))


def unique_riders_24h(spark: SparkSession, data_dir: str) -> DataFrame:
    return Rep.unique_rider_count(_window(spark, data_dir, Rep.REPORT_HOURS), _t(spark, data_dir, "users"))


def riders_by_gender_24h(spark: SparkSession, data_dir: str) -> DataFrame:
    return Rep.riders_by_gender(_window(spark, data_dir, Rep.REPORT_HOURS), _t(spark, data_dir, "users"))


def riders_by_age_band_24h(spark: SparkSession, data_dir: str) -> DataFrame:
    return Rep.riders_by_age_band(_window(spark, data_dir, Rep.REPORT_HOURS), _t(spark, data_dir, "users"))


def rider_averages_24h(spark: SparkSession, data_dir: str) -> DataFrame:
    return Rep.rider_averages(_window(spark, data_dir, Rep.REPORT_HOURS), _t(spark, data_dir, "users"))


def _recent(spark: SparkSession, data_dir: str) -> DataFrame:
    return Rep.recent_rides(_window(spark, data_dir, Rep.DASHBOARD_HOURS), _t(spark, data_dir, "users"))


def recent_rides_72h(spark: SparkSession, data_dir: str) -> DataFrame:
    return _recent(spark, data_dir)


def rides_by_gender_72h(spark: SparkSession, data_dir: str) -> DataFrame:
    return Rep.rides_by_gender(_recent(spark, data_dir))


def rides_by_age_band_72h(spark: SparkSession, data_dir: str) -> DataFrame:
    return Rep.rides_by_age_band(_recent(spark, data_dir))


def power_totals_72h(spark: SparkSession, data_dir: str) -> DataFrame:
    return Rep.power_totals(_recent(spark, data_dir))


def recent_rides_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    return Rep.recent_rides_dashboard(_t(spark, data_dir, "rides"), _t(spark, data_dir, "users"), REPORT_INSTANT)


def todays_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    return Rep.rides_on_date(_t(spark, data_dir, "rides"), REPORT_DATE)


def daily_report_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return Rep.daily_report_history(
        _t(spark, data_dir, "rides"), _t(spark, data_dir, "users"), HISTORY_FIRST_DAY, HISTORY_LAST_DAY
    )


def approx_riders_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return Rep.approx_riders_per_day(_t(spark, data_dir, "rides"))


# --- lookup service ----------------------------------------------------------


def ride_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.ride_lookups(_t(spark, data_dir, "api_calls"), _t(spark, data_dir, "rides"))


def rider_ride_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.rider_ride_lookups(_t(spark, data_dir, "api_calls"), _t(spark, data_dir, "rides"))


def date_ride_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.date_ride_lookups(_t(spark, data_dir, "api_calls"), _t(spark, data_dir, "rides"))


def rider_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.rider_summary(_t(spark, data_dir, "rides"), _t(spark, data_dir, "users"))


def rider_ride_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return U.rider_ride_history(_t(spark, data_dir, "rides"))


def bike_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    return RT.bike_usage(_t(spark, data_dir, "rides"), _t(spark, data_dir, "bike_logs"))


def rider_info_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.rider_info_lookups(
        _t(spark, data_dir, "api_calls"), _t(spark, data_dir, "rides"), _t(spark, data_dir, "users")
    )


def answer_api_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.answer_api_requests(
        _t(spark, data_dir, "api_calls"), _t(spark, data_dir, "rides"), _t(spark, data_dir, "users")
    )


def rider_profile_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return U.rider_profile_history(_t(spark, data_dir, "bike_logs"))
