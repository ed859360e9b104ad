"""Laws the jobs keep: idempotent loads, counts that add up, results
independent of input partitioning, and export round trips."""

import json

import pytest
from pyspark.sql import functions as F

import compare
from velolog.operators import riders as U
from velolog.operators import rides as R
from velolog.plans import batch, loads
from velolog.sources import warehouse as W
from velolog.sources.tables import read_table


def _rows(df):
    return compare.rows_of_spark(df)


def test_counts_add_up(spark, odd):
    logs = read_table(spark, odd, "bike_logs")
    assert batch.dedupe_log_lines(spark, odd).agg(F.sum("landings")).first()[0] == logs.count()
    assert batch.dedupe_rides(spark, odd).agg(F.sum("copies")).first()[0] == read_table(spark, odd, "rides").count()
    staged = read_table(spark, odd, "staged_logs")
    assert batch.dedupe_staged_logs(spark, odd).agg(F.sum("copies")).first()[0] == staged.count()
    users = batch.dedupe_users(spark, odd)
    assert users.count() == users.select("user_id").distinct().count()
    events = R.ride_closed_events(R.assign_rides(logs, staged))
    assert events.agg(F.sum("line_count")).first()[0] == batch.assign_rides(spark, odd).count()
    alerts = batch.ride_alert_counts(spark, odd)
    assert alerts.where(F.col("alerts") != F.col("high_alerts") + F.col("low_alerts")).count() == 0


def test_summaries_split_completed_rides(spark, odd):
    rides = {r[0] for r in batch.assign_rides(spark, odd).select("ride_id").distinct().collect()}
    summarized = {r[0] for r in batch.summarize_rides(spark, odd).select("ride_id").distinct().collect()}
    missing = {r[0] for r in batch.rides_without_summary(spark, odd).select("ride_id").collect()}
    assert summarized.isdisjoint(missing) and summarized | missing == rides


def test_results_do_not_depend_on_input_partitioning(spark, small):
    logs = read_table(spark, small, "bike_logs")
    staged = read_table(spark, small, "staged_logs")
    want = _rows(R.summarize_rides(logs, staged))
    shuffled = logs.repartition(7, F.rand(3)).unionByName(logs.limit(0))
    assert compare.diff(_rows(R.summarize_rides(shuffled, staged)), want) is None


def test_ride_line_stats_projects_to_summaries(spark, small):
    finalized = R.finalize_rides(batch.ride_line_stats(spark, small))
    assert compare.diff(_rows(finalized), _rows(batch.summarize_rides(spark, small))) is None


def test_deleting_a_days_last_ride_leaves_none_of_that_day(spark, small, tmp_path):
    wh = str(tmp_path / "wh")
    W.bootstrap(spark, wh, small, [W.RIDES])
    rides = W.read_rides(spark, wh)
    day = rides.groupBy("start_date").count().orderBy("count", "start_date").first()["start_date"]
    rides_before = read_table(spark, small, "rides")
    ids = [r[0] for r in rides.where(F.col("start_date") == day).select("ride_id").distinct().collect()]
    calls = spark.createDataFrame(
        [(i, None, "DELETE", f"/ride/{rid}", None) for i, rid in enumerate(ids)],
        "request_id long, received_at timestamp, method string, path string, query string",
    )
    left = loads.apply_ride_deletions_into(spark, wh, calls)
    assert left.where(F.col("ride_id").isin(ids)).count() == 0
    assert W.read_rides(spark, wh).where(F.col("start_date") == day).count() == 0
    restored = loads.upsert_rides_into(spark, wh, rides_before)
    assert restored.where(F.col("ride_id").isin(ids)).count() == 0


def test_rider_merge_and_loads_add_nothing_on_rerun(spark, small, tmp_path):
    wh = str(tmp_path / "wh")
    W.bootstrap(spark, wh, small, [W.RIDES, W.USERS, W.STAGED])
    added_rows = compare.rows_of_spark(loads.backfill_rides_and_riders_into(spark, small, wh))
    want = batch.summarize_rides(spark, small).join(read_table(spark, small, "rides").select("ride_id"), "ride_id", "left_anti")
    assert added_rows and compare.diff(added_rows, compare.rows_of_spark(want)) is None
    staged_now = W.read(spark, wh, W.STAGED).select("ride_id", "log", "source_id", "seq")
    new_lines = batch.assign_rides(spark, small).join(want.select("ride_id").distinct(), "ride_id", "left_semi")
    assert staged_now.count() == read_table(spark, small, "staged_logs").count() + new_lines.count()
    assert loads.backfill_rides_and_riders_into(spark, small, wh).count() == 0
    users = W.read(spark, wh, W.USERS)
    assert users.count() - users.select("user_id").distinct().count() == read_table(spark, small, "users").count() - read_table(spark, small, "users").select("user_id").distinct().count()
    promoted = loads.promote_staged_rides_into(spark, wh).count()
    assert loads.promote_staged_rides_into(spark, wh).count() == 0
    assert promoted >= 0


def test_new_riders_are_new(spark, odd):
    fresh = batch.new_riders(spark, odd)
    known = read_table(spark, odd, "users").select("user_id")
    assert fresh.join(known, "user_id", "left_semi").count() == 0
    assert fresh.count() == fresh.select("user_id").distinct().count()


def test_approximate_riders_are_close(spark, medium):
    approx = batch.approx_riders_per_day(spark, medium)
    exact = read_table(spark, medium, "rides").groupBy(F.to_date("start_time").alias("start_date")).agg(
        F.count_distinct("user_id").alias("c"), F.count(F.lit(1)).alias("n")
    )
    rows = approx.join(exact, "start_date", "full").collect()
    for r in rows:
        assert r.n == r.rides
        assert abs(r.approx_riders - r.c) <= 0.05 * r.c
        if r.c <= 100:
            assert r.approx_riders == r.c


def test_every_request_gets_an_answer(spark, medium):
    answers = batch.answer_api_requests(spark, medium)
    calls = read_table(spark, medium, "api_calls")
    assert answers.select("request_id").distinct().count() == calls.count()
    for route, job in [("ride", batch.ride_lookups), ("rider_rides", batch.rider_ride_lookups),
                       ("rider", batch.rider_info_lookups), ("daily", batch.date_ride_lookups)]:
        answered = answers.where((F.col("route") == route) & (F.col("status") == 200)).count()
        assert answered == job(spark, medium).count(), route


def test_sql_over_registered_views_binds_parameters(spark, small, tmp_path):
    from velolog.sources import tables

    tables.register_views(spark, small, ["rides"])
    one = tables.run_sql(spark, "SELECT count(*) AS n FROM rides WHERE user_id = :uid", {"uid": 1000}).first().n
    assert one == read_table(spark, small, "rides").where(F.col("user_id") == 1000).count()
    target = str(tmp_path / "t")
    df = read_table(spark, small, "users")
    tables.write_table(df, target, "append")
    tables.write_table(df, target, "ignore")
    assert spark.read.parquet(target).count() == df.count()
    tables.write_table(df, target, "replace")
    assert spark.read.parquet(target).count() == df.count()
    with pytest.raises(Exception):
        tables.write_table(df, target, "fail")


def test_scheduled_daily_report_writes_its_partition(spark, small, tmp_path):
    from velolog.plans import scheduled

    wh = str(tmp_path / "wh")
    assert scheduled.daily_report_main(["--data", small, "--warehouse", wh, "--any-day"]) == 0
    written = spark.read.parquet(f"{wh}/{W.DAILY_REPORTS}")
    assert written.select("as_of").distinct().count() == 1
    assert written.where((F.col("section") == "age_band")).count() == 5


def test_live_card_is_the_last_row_of_the_history(spark, odd):
    from pyspark.sql import Window

    hist = batch.live_state_history(spark, odd)
    last = hist.withColumn("_r", F.row_number().over(Window.partitionBy("source_id").orderBy(F.desc("seq"))))
    last = last.where("_r = 1").drop("_r").withColumnRenamed("seq", "last_seq")
    assert compare.diff(_rows(last), _rows(batch.bike_live_status(spark, odd))) is None


def test_lines_cross_the_network_once(spark, small):
    """Parsed lines are laid out for the ordered scan and freed of copies by one exchange."""
    from velolog.operators import lines as Ln

    logs = read_table(spark, small, "bike_logs").repartition(32)
    parsed = Ln.distinct_lines(logs, {"hr": F.length("log")}, block_bits=16)
    plan = parsed._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1


# Made-up lines: damaged profiles, and numbers that no device sends.
DAMAGED = [
    ('{"user_id":1,"name":123,"gender":true,"address":{"a":1}}', (1, None, None, None)),
    ('{"user_id":2,"name":"Ann"} junk }', (None, None, None, None)),
    ("{'user_id':3,'name':'Bo'}", (None, None, None, None)),
    ('{"user_id":4,"name":"Cy","date_of_birth":9000000000000000000}', (4, "Cy", None, None)),
]


def test_damaged_profiles_give_no_values(spark):
    rows = [(1, i, f"2024-01-10 10:00:00.000000 bike: [SYSTEM] data = {text}") for i, (text, _) in enumerate(DAMAGED)]
    from velolog.operators import lines as Ln

    found = Ln.extract_profiles(spark.createDataFrame(rows, "source_id long, seq long, log string")).orderBy("seq").collect()
    assert [(r["user_id"], r["name"], r["gender"], r["address"]) for r in found] == [want for _, want in DAMAGED]
    assert all(r["date_of_birth"] is None for r in found)


def test_text_after_the_object_is_quarantined(spark):
    from velolog.sources.envelopes import with_decode_reason

    values = ['{"log":"x"}', '{"log":"x"} junk', '{"log":"x"}{"log":"y"}', '{"log":"x"}]', '{"log":"x"},"k":1', '{"log":1}']
    rows = [(0, i, bytearray(v.encode()), None) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "partition int, offset long, value binary, timestamp timestamp")
    reasons = [r["reason"] for r in with_decode_reason(df).orderBy("offset").collect()]
    assert reasons == [None, "not_json", "not_json", "not_json", "not_json", "no_log"]


def test_a_rerun_adds_no_alerts_or_events(spark, small, tmp_path):
    wh = str(tmp_path / "wh")
    for job in (loads.alert_outbox_into, loads.ride_closed_events_into):
        assert job(spark, small, wh).count() == job(spark, small, wh).count()


def test_open_and_dropped_lines_do_not_depend_on_blocks(spark, odd):
    logs, staged = read_table(spark, odd, "bike_logs"), read_table(spark, odd, "staged_logs")
    for bits in (2, 5):
        assert sorted(R.open_ride_buffers(logs, staged, block_bits=bits).collect()) == sorted(R.open_ride_buffers(logs, staged).collect())
        assert sorted(R.dropped_lead_lines(logs, block_bits=bits).collect()) == sorted(R.dropped_lead_lines(logs).collect())


def test_profile_history_does_not_depend_on_its_blocks(spark, small):
    logs = read_table(spark, small, "bike_logs")
    want = compare.rows_of_spark(U.rider_profile_history(logs))
    for seconds in (600, 10**9):
        got = compare.rows_of_spark(U.rider_profile_history(logs, block_seconds=seconds))
        assert compare.diff(got, want) is None, compare.diff(got, want)
