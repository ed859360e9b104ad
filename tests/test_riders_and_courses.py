"""Episodes, ride courses, overlaps, refreshed riders and pseudonyms on small cases and by their laws."""

import datetime as dt

import pytest

import compare
from velolog.functions.pseudonyms import pseudonym_of
from velolog.operators import lines as L
from velolog.operators import ride_table as RT
from velolog.operators import riders as U
from velolog.operators import rides as R
from velolog.schemas import BIKE_LOGS, RIDES
from velolog.sources import warehouse as W
from velolog.plans import loads
from velolog.sources.tables import read_table

START, END = "--------- beginning of a new ride", "--------- beginning of main"


def at(clock: str) -> str:
    return f"2024-01-14 {clock} bike: "


# Riders made up for the test.
def profile(user_id, birth=0, clock="10:00:00.000000", **more) -> str:
    fields = "".join(f', "{k}": "{v}"' for k, v in more.items())
    return f'{at(clock)}[SYSTEM] data = {{"user_id": {user_id}, "date_of_birth": {birth}{fields}}}'


def pulse(bpm, clock="10:00:01.000000", power="100.00000000") -> str:
    return f"{at(clock)}[INFO]: Telemetry - hrt = {bpm}; rpm = 60; power = {power}"


def logs(spark, *lines, source=1):
    landed = dt.datetime(2024, 1, 14, 12)
    return spark.createDataFrame([(source, i, line, landed) for i, line in enumerate(lines)], BIKE_LOGS)


def test_minutes_count_from_the_first_line(spark):
    first = f"{at('10:00:30.500000')}[DEBUG] on"
    lines = [START, first, pulse(100, "10:01:30.400000"), pulse(111, "10:01:30.500000"), pulse(0, "10:04:00.000000", "5000.00000000"), END]
    rows = R.ride_minutes(R.readings_of_rides(logs(spark, *lines))).orderBy("minute").collect()
    assert [tuple(r)[1:] for r in rows] == [(0, 100, None, 60, 0.1), (1, 111, None, 60, 0.2), (3, None, None, 60, 5.2)]


def rides(spark, *spans):
    clock = lambda minutes: dt.datetime(2024, 1, 14, 10) + dt.timedelta(minutes=minutes)
    rows = [(ride, user, clock(a), clock(b), "0:00:00", 100, 90, 95, 1, 1, 1.0) for ride, user, a, b in spans]
    return spark.createDataFrame(rows, RIDES)


@pytest.mark.parametrize("block_seconds", [60, 900, 86_400])
def test_overlaps(spark, block_seconds):
    spans = [(1, 1, 0, 30), (1, 1, 0, 30), (2, 1, 20, 40), (3, 1, 40, 50), (1, 2, 0, 30), (4, 3, 5, 5), (5, 3, 0, 9)]
    # A long ride that goes on while others start, two of them together.
    spans += [(6, 4, 0, 5000), (7, 4, 3000, 3010), (8, 4, 4000, 4010), (9, 4, 4000, 4001), (10, 4, 5000, 5001)]
    found = {tuple(r) for r in RT.overlapping_rides(rides(spark, *spans), block_seconds=block_seconds).collect()}
    start = dt.datetime(2024, 1, 14, 10)
    assert found == {(1, 2, 2, start + dt.timedelta(minutes=20)), (4, 4, 3, start + dt.timedelta(minutes=3000))}


def test_refresh_takes_each_column_from_the_last_profile_that_fills_it(spark, small, tmp_path):
    users = read_table(spark, small, "users").limit(1)
    stored = users.first()
    new = logs(spark, profile(stored.user_id, clock="11:00:00.000000", name="B"), profile(stored.user_id, name="A", address="C"))
    row = U.refresh_riders(users, new).first()
    assert (row.name, row.address, row.age, row.gender) == ("B", "C", 54, stored.gender)
    # A second refresh of the stored table changes nothing, and no row is lost or added.
    warehouse = str(tmp_path)
    W.bootstrap(spark, warehouse, small, [W.USERS])
    bike_logs = read_table(spark, small, "bike_logs")
    once = compare.rows_of_spark(loads.refresh_riders_into(spark, warehouse, bike_logs))
    assert len(once) == read_table(spark, small, "users").count()
    assert compare.diff(compare.rows_of_spark(loads.refresh_riders_into(spark, warehouse, bike_logs)), once) is None


def test_pseudonyms_are_positive_and_distinct():
    numbers = [*range(3000), 2**62 - 1, 2**62, 2**63 - 1, -1, -(2**63)]
    found = {pseudonym_of(n, b"k") for n in numbers}
    assert len(found) == len(numbers) and all(0 < p < 2**63 for p in found)
    assert pseudonym_of(5, b"k") != pseudonym_of(5, b"l")


def test_pseudonymized_lines(spark):
    line = profile(2**60 + 1, birth=86_400_000 * 400, name="Ann", gender="f")
    lines = [line, line.replace("SYSTEM", "system").replace("data", "DATA"), pulse(90), None, f"{at('')}[SYSTEM] data = broken"]
    got = [r.log for r in L.pseudonymize_logs(logs(spark, *lines), "secret").orderBy("seq").collect()]
    head, blank = line[: line.index("{")], '{"user_id":null,"gender":null,"date_of_birth":null,"height_cm":null,"weight_kg":null}'
    assert got[0].startswith(head + '{"user_id":') and got[0].endswith(',"gender":"f","date_of_birth":31536000000,"height_cm":null,"weight_kg":null}')
    assert got[1:] == [head.replace("SYSTEM", "system").replace("data", "DATA") + blank, lines[2], None, f"{at('')}[SYSTEM] data = {blank}"]


def test_rides_of_the_pseudonymized_log_differ_only_in_riders(spark, small):
    bike_logs = read_table(spark, small, "bike_logs")
    hidden = L.pseudonymize_logs(bike_logs, "secret")
    assert hidden.count() == bike_logs.count()
    got, want = (compare.rows_of_spark(R.summarize_rides(x).drop("user_id")) for x in (hidden, bike_logs))
    assert want and compare.diff(got, want) is None
