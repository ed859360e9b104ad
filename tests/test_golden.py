"""Hand-computed cases for the line, ride, rider and report rules.

All log lines, names and addresses below are made up for the tests.
"""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from velolog import schemas
from velolog.functions import calendar as C
from velolog.operators import lines as Ln
from velolog.operators import reports as Rep
from velolog.operators import rides as R

START = "--------- beginning of a new ride"
END = "--------- beginning of main"
T0 = dt.datetime(2024, 1, 14, 10, 0, 0)


def ts(seconds: float) -> str:
    return (T0 + dt.timedelta(seconds=seconds)).strftime("%Y-%m-%d %H:%M:%S.%f")


def profile(seconds, user_id, name="Ada Test", dob_ms=631152000000, **extra):
    body = {"user_id": user_id, "name": name, "gender": "female", "address": "1 Made Up Road",
            "date_of_birth": dob_ms, "email_address": "ada@example.invalid", "height_cm": 170.0,
            "weight_kg": 60.0, "account_create_date": 1700000000000, "bike_serial": "SN-TEST",
            "original_source": "test", **extra}
    return f"{ts(seconds)} bike: [SYSTEM] data = {json.dumps(body)}"


def ride(seconds, duration, resistance):
    return f"{ts(seconds)} bike: [INFO]: Ride - duration = {duration}.0; resistance = {resistance}"


def tele(seconds, hrt, rpm, power="85.0010975016"):
    return f"{ts(seconds)} bike: [INFO]: Telemetry - hrt = {hrt}; rpm = {rpm}; power = {power}"


def logs_df(spark, rows, source_id=7):
    data = [(source_id, seq, log, dt.datetime(2024, 1, 14)) for seq, log in rows]
    return spark.createDataFrame(data, schemas.BIKE_LOGS)


def test_readings_follow_the_line_patterns(spark):
    lines = [
        (1, tele(1, 120, 60, "83.3734302697")),
        (2, tele(2, 0, 55, "0.0")),
        (3, ride(3, "12.9", 4).replace("12.9.0", "12.9")),
        (4, f"{ts(4)} bike: [INFO]: Telemetry - hrt = ; rpm = 50; power = 1.00000000"),
        (5, tele(5, 90, 60).lower()),
        (6, "2024-02-30 10:00:00.123456 bike: [INFO]: Ride - duration = 5.0; resistance = 3"),
        (7, "2024-01-14 10:00:00.12345 bike: [INFO]: Ride - duration = 5.0; resistance = 3\r"),
        (8, None),
        (9, f"{ts(9)} bike: [INFO]: Telemetry - hrt = 99; rpm = 50; power = 0.0; power = 12.34567890"),
    ]
    got = {r.seq: r for r in Ln.extract_readings(logs_df(spark, lines)).collect()}
    assert 8 not in got
    assert str(got[1].power) == "83.37343026" and got[1].heart_rate == 120
    assert got[2].heart_rate is None and got[2].power is None and got[2].rpm == 55
    assert got[3].duration_secs == 12
    assert got[4].heart_rate is None and str(got[4].power) == "1.00000000"
    assert got[5].heart_rate == 90
    assert got[6].time is None and got[6].duration_secs == 5
    assert got[7].time is None
    assert got[9].power is None   # only the number after the first label counts
    kinds = {r.seq: r.kind for r in Ln.classify_lines(logs_df(spark, lines)).collect()}
    assert kinds[5] == "other" and kinds[1] == "telemetry" and kinds[3] == "ride"


def test_sessionization_rules(spark):
    lines = [
        (1, tele(0, 100, 50)),      # before the first start: dropped
        (2, END),                   # end marker before any start: dropped
        (3, START),                 # ride 1
        (4, tele(1, 100, 50)),
        (5, END),
        (6, tele(2, 100, 50)),      # idle line: joins the next completed ride
        (7, START),                 # ride 2, whose end marker is lost
        (8, tele(3, 100, 50)),
        (9, START),                 # ride 3: rides 2 and 3 merge under 3
        (10, tele(4, 100, 50)),
        (11, END),
        (12, START),                # never closed: held
        (13, tele(5, 100, 50)),
    ]
    df = logs_df(spark, lines + [(4, tele(1, 100, 50))])  # a line landed twice
    got = sorted((r.seq, r.ride_id) for r in R.assign_rides(df).collect())
    base = 7 << 32
    assert got == [(3, base + 1), (4, base + 1), (6, base + 3), (7, base + 3), (8, base + 3),
                   (9, base + 3), (10, base + 3)]
    staged = spark.createDataFrame([((7 << 32) + 40, "x", 7, 1)], schemas.STAGED_LOGS)
    resumed = sorted(r.ride_id - base for r in R.assign_rides(df, staged).collect())
    assert set(resumed) == {41, 43}
    held = R.open_ride_buffers(df).collect()[0]
    assert (held.held_lines, held.first_seq, held.last_seq, held.open_ride_id) == (2, 12, 13, base + 4)
    lead = R.dropped_lead_lines(df).collect()[0]
    assert (lead.dropped_lines, lead.last_seq) == (2, 2)


def test_sessionization_does_not_depend_on_seq_blocks(spark):
    lines = [(s * 3, START if s % 5 == 0 else (END if s % 5 == 4 else tele(s, 100, 50))) for s in range(1, 60)]
    df = logs_df(spark, lines)
    whole = sorted(map(tuple, R.assign_rides(df, block_bits=20).collect()))
    for bits in (1, 2, 4):
        assert sorted(map(tuple, R.assign_rides(df, block_bits=bits).collect())) == whole


def test_ride_summary_measures(spark):
    lines = [
        (1, START),
        (2, profile(0.4, 11)),
        (3, ride(1, 86399, 4)),
        (4, tele(2, 100, 60, "1000.00000000")),
        (5, tele(3, 0, 0, "0.0")),            # heart rate 0 is no reading; rpm 0 counts
        (6, tele(4, 103, 61, "1005.00000000")),
        (7, ride(5.5, 90061, 5)),
        (8, profile(6, 12)),                  # a second rider
        (9, END),
    ]
    rows = sorted(R.summarize_rides(logs_df(spark, lines)).collect(), key=lambda r: r.user_id)
    assert [r.user_id for r in rows] == [11, 12]
    r = rows[0]
    assert r.start_time == T0                     # 10:00:00.4 rounds down
    assert r.end_time == T0 + dt.timedelta(seconds=6)  # 10:00:06.0
    assert r.total_duration == "1 day, 1:01:01"
    assert (r.max_heart_rate_bpm, r.min_heart_rate_bpm, r.avg_heart_rate_bpm) == (103, 100, 101)
    assert (r.avg_resistance, r.avg_rpm) == (4, 40)
    assert r.total_power_kilojoules == 2.0   # 2005 / 1000 = 2.005 -> 2.0 (halves to even)
    no_rider = logs_df(spark, [(1, START), (2, tele(1, 100, 60)), (3, END)])
    assert R.summarize_rides(no_rider).count() == 0
    assert R.rides_without_summary(no_rider).collect()[0].reason == "no_rider"


@pytest.mark.parametrize(
    "seconds,text",
    [(0, "0:00:00"), (86399, "23:59:59"), (86400, "1 day, 0:00:00"), (172801, "2 days, 0:00:01"), (3725, "1:02:05")],
)
def test_duration_text(spark, seconds, text):
    assert spark.range(1).select(C.duration_text(F.lit(seconds))).first()[0] == text


def test_second_rounding_halves_to_even(spark):
    cases = {"2024-01-14 10:00:00.5": "2024-01-14 10:00:00", "2024-01-14 10:00:01.5": "2024-01-14 10:00:02",
             "2024-01-14 10:00:01.500001": "2024-01-14 10:00:02", "2024-01-14 10:00:02.499999": "2024-01-14 10:00:02"}
    for given, want in cases.items():
        got = spark.range(1).select(C.round_to_second(F.lit(given).cast("timestamp")).cast("string")).first()[0]
        assert got == want, given


def test_age_counts_completed_years_and_leap_days(spark):
    def age(birth, on):
        return spark.range(1).select(C.age_on(F.lit(birth).cast("timestamp"), on)).first()[0]

    assert age("2000-02-29 00:00:00", dt.date(2023, 2, 28)) == 22
    assert age("2000-02-29 00:00:00", dt.date(2023, 3, 1)) == 23
    assert age("1990-01-15 00:00:00", dt.date(2024, 1, 15)) == 34
    assert age("1990-01-16 00:00:00", dt.date(2024, 1, 15)) == 33
    assert age("1960-06-01 00:00:00", dt.date(2024, 1, 15)) == 63


def test_age_bands_are_closed_on_the_right(spark):
    ages = [None, -1, 0, 1, 18, 19, 26, 27, 39, 40, 65, 66]
    df = spark.createDataFrame([(a,) for a in ages], "age int")
    got = [r[0] for r in df.select(C.age_band_no(F.col("age"))).collect()]
    assert got == [None, None, None, 1, 1, 2, 2, 3, 3, 4, 4, 5]


def test_report_rounding_examples(spark):
    as_of = dt.datetime(2024, 1, 15)
    rides = spark.createDataFrame(
        [(1, 9, dt.datetime(2024, 1, 14, 1), dt.datetime(2024, 1, 14, 2), "1:00:00", 150, 90, 100, 3, 60, 2.0),
         (2, 9, dt.datetime(2024, 1, 14, 3), dt.datetime(2024, 1, 14, 4), "1:00:00", 150, 90, 101, 3, 60, 3.0),
         (3, 9, dt.datetime(2024, 1, 13, 23, 59), dt.datetime(2024, 1, 14, 4), "1:00:00", 150, 90, 101, 3, 60, 3.0),
         (4, 8, dt.datetime(2024, 1, 14, 0), dt.datetime(2024, 1, 14, 4), "1:00:00", 150, 90, 101, 3, 60, 3.0)],
        schemas.RIDES,
    )
    users = spark.createDataFrame([(9, "Ada Test", None, None, 30, None, None, None, None, None, None, None),
                                   (8, "Bo Test", None, None, 41, None, None, None, None, None, None, None)], schemas.USERS)
    window = Rep.rides_in_window(rides, 24, as_of)
    assert sorted(r.ride_id for r in window.collect()) == [1, 2]   # exactly 24 hours before is out
    avg = Rep.rider_averages(window, users).collect()[0]
    assert (avg.average_heart_rate_bpm, avg.average_power_kj) == (101, 2)   # 100.5 -> 101, 2.5 -> 2
    bands = [(r.band_no, r.number_of_riders) for r in Rep.riders_by_age_band(window, users).collect()]
    assert bands == [(3, 1), (1, 0), (2, 0), (4, 0), (5, 0)]
