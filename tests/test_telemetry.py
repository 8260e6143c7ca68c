"""Telemetry and operations jobs against their reference SQL."""

import re

import pytest
from pyspark.sql import functions as F

from voltfleet.plans import operations, summary, telemetry
from voltfleet.plans.reference_sql import reference_sql
from tests.oracle import assert_same, duck

JOBS = {
    "telemetry_load": telemetry.telemetry_load_job,
    "telemetry_latency_stats": telemetry.telemetry_latency_stats_job,
    "coverage_shadows": telemetry.coverage_shadows_job,
    "feed_counts_wide": telemetry.feed_counts_wide_job,
    "late_frame_top_buses": telemetry.late_frame_top_buses_job,
    "route_change_runs": telemetry.route_change_runs_job,
    "position_forward_fill": telemetry.position_forward_fill_job,
    "frames_by_file_window": telemetry.frames_by_file_window_job,
    "missing_file_dates": telemetry.missing_file_dates_job,
    "activity_timeline": operations.activity_timeline_job,
    "stop_ridership": operations.stop_ridership_job,
    "driver_events": operations.driver_events_job,
    "driver_event_summary": operations.driver_event_summary_job,
    "route_sign_mismatches": operations.route_sign_mismatches_job,
    "accident_facts": operations.accident_facts_job,
    "operating_hours": operations.operating_hours_job,
}


@pytest.fixture(scope="module")
def con(root):
    return duck(root)


@pytest.mark.parametrize("name", sorted(JOBS))
def test_matches_reference_sql(spark, root, con, name):
    assert_same(JOBS[name](spark, root), con, reference_sql(name))


def test_written_frames_read_back_whole(spark, root, tmp_path):
    frames = telemetry.telemetry_load_job(spark, root)
    path = str(tmp_path / "frames")
    telemetry.write_frames(frames, path, files_per_partition=3)
    back = spark.read.parquet(path).select(*telemetry.FRAME_COLUMNS)
    assert back.exceptAll(frames).count() == 0 and frames.exceptAll(back).count() == 0


@pytest.mark.parametrize("job", [telemetry.telemetry_load_job, telemetry.position_forward_fill_job, summary.bus_day_summary_job,
                                 telemetry.feed_counts_wide_job])
def test_raw_frames_are_dealt_out_before_repeats_are_dropped(spark, root, job):
    plan = job(spark, root)._jdf.queryExecution().executedPlan().toString().splitlines()
    below = [plan[i + 1] for i, line in enumerate(plan) if re.search(r"HashAggregate\(keys=.*fechaHoraEnvioDato#", line)]
    assert below and all(re.search("HashAggregate|Exchange", line) for line in below)


@pytest.mark.parametrize("job", [telemetry.position_forward_fill_job, summary.bus_day_summary_job, telemetry.feed_counts_wide_job])
def test_a_larger_read_drops_repeats_in_more_tasks(spark, root, job):
    setting, tasks = "spark.sql.files.maxPartitionBytes", []
    try:
        for split in ("1g", "100k"):
            spark.conf.set(setting, split)
            plan = job(spark, root)._jdf.queryExecution().executedPlan().toString()
            tasks.append(int(re.search(r"hashpartitioning\(idVehiculo#\d+, fechaHoraLecturaDato#\d+, (\d+)\)", plan)[1]))
    finally:
        spark.conf.unset(setting)
    assert tasks[1] >= 5 * tasks[0]


@pytest.mark.parametrize("job", [summary.bus_day_summary_job, telemetry.feed_counts_wide_job])
def test_reading_tasks_deal_out_frames_without_holding_them(spark, root, job):
    setting = "spark.sql.files.maxPartitionBytes"
    spark.conf.set(setting, "50k")
    try:
        plan = job(spark, root)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset(setting)
    tasks = int(re.search(r"hashpartitioning\(idVehiculo#\d+, fechaHoraLecturaDato#\d+, (\d+)\)", plan)[1])
    assert tasks == int(spark.conf.get("spark.shuffle.sort.bypassMergeThreshold", "200"))


def test_tasks_that_drop_repeats_keep_up_with_a_very_large_read(spark):
    frames = spark.range(0, 1000, numPartitions=500)
    assert telemetry.distinct_tasks(frames) == 1000


def test_a_hot_feed_day_is_written_by_several_tasks(spark, tmp_path):
    setting = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    spark.conf.set(setting, "16k")
    try:
        rows = spark.range(0, 40_000, numPartitions=8).select(
            F.hex(F.xxhash64("id")).alias("vehicle_id"), F.lit("2024-01-01").cast("timestamp_ntz").alias("read_ts"),
            F.lit("2024-01-01").cast("date").alias("day"), F.lit("P20").alias("feed"))
        telemetry.write_frames(rows, str(tmp_path / "frames"), files_per_partition=1)
    finally:
        spark.conf.unset(setting)
    assert len(list((tmp_path / "frames" / "day=2024-01-01" / "feed=P20").glob("part-*"))) > 1
    assert spark.read.parquet(str(tmp_path / "frames")).count() == 40_000
