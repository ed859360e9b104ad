"""Physical plans: batch jobs stay JVM-side, scans read only what they need
and date filters prune the ride table's partitions."""

import pytest
from pyspark.sql import functions as F

from velolog.operators import reports as Rep
from velolog.plans import batch
from velolog.session import prepare
from velolog.sources import warehouse as W


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "name",
    ["summarize_rides", "assign_rides", "screen_readings", "live_state_history", "bike_live_status",
     "parse_logs", "ride_alert_counts", "daily_report_history", "answer_api_requests", "new_riders"],
)
def test_batch_jobs_use_no_python(spark, small, name):
    plan = _plan(getattr(batch, name)(spark, small))
    assert "EvalPython" not in plan and "FlatMapGroupsInPandas" not in plan


def test_ride_rows_are_summed_in_hash_tables(spark, small):
    plan = _plan(batch.summarize_rides(spark, small))
    assert "ObjectHashAggregate" not in plan and "SortAggregate" not in plan


def test_scans_read_only_needed_columns(spark, small):
    plan = _plan(batch.ride_count_24h(spark, small))
    assert "ReadSchema: struct<start_time:timestamp>" in plan
    assert "PushedFilters" in plan


def test_date_filters_prune_ride_partitions(spark, small, tmp_path):
    wh = str(tmp_path / "wh")
    W.bootstrap(spark, wh, small, [W.RIDES])
    window = Rep.rides_in_window(W.read_rides(spark, wh), 24, batch.REPORT_INSTANT)
    plan = _plan(window)
    assert "PartitionFilters: [isnotnull(start_date" in plan
    assert "(start_date#" in plan and ">= 2024-01-14" in plan and "<= 2024-01-15" in plan
    window.collect()
    scan = window._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numPartitions").value() <= 2


@pytest.mark.parametrize("name", ["parse_logs", "extract_readings", "dedupe_log_lines", "dedupe_staged_logs"])
def test_whole_lines_are_not_gathered_before_the_shuffle(spark, small, name):
    plan = _plan(getattr(batch, name)(spark, small))
    assert plan.rindex("Exchange") > plan.rindex("Aggregate")


@pytest.mark.parametrize("name", ["multi_profile_rides", "new_riders", "ride_alert_counts"])
def test_lines_that_cannot_matter_are_not_moved(spark, small, name):
    scans = [s for s in _plan(getattr(batch, name)(spark, small)).splitlines() if "FileScan" in s and "log#" in s]
    assert scans and all("StringContains(log" in s for s in scans)


@pytest.mark.parametrize("partitions", ["64", "4"])
def test_tasks_hold_few_of_the_shuffled_rows(spark, partitions):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        rows = prepare(spark).range(12_000_000).select("id", F.xxhash64("id").alias("value")).repartition("value")
        held = [r["count"] for r in rows.groupBy(F.spark_partition_id().alias("task")).count().collect()]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert sum(held) == 12_000_000
    assert max(held) < 500_000
