"""The nightly loads: each brings its warehouse table up to date and returns the table as it is stored.

``warehouse`` is the folder that holds the tables; a load that finds its table
there adds to it or replaces the part it is meant to replace.  Without the
argument the tables go to a fresh folder below the shared checkpoint folder.
Running a load again on the same feeds changes nothing.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.loads import null_report
from ..operators.warehouse import RUN_LOG, AuditedLoad, PartTable
from ..session import scratch_path
from ..sources.tables import WAREHOUSE_FEEDS, Tables
from . import availability, control, energy, operations, scorecard, telemetry

TRAILING_DAYS = 20


class Warehouse:
    """The tables of one warehouse folder and its run log."""

    def __init__(self, spark: SparkSession, path: str | None) -> None:
        self.spark, self.path = spark, (path or scratch_path(spark, "warehouse")).rstrip("/")
        self.run_log = PartTable(spark, f"{self.path}/run_log", RUN_LOG)

    def table(self, name: str, rows: DataFrame) -> PartTable:
        return PartTable(self.spark, f"{self.path}/{name}", rows.schema)

    def audit(self, name: str, business_date: Column) -> AuditedLoad:
        return AuditedLoad(self.run_log, name, business_date)

    def replace(self, name: str, rows: DataFrame, part: Column | None = None) -> DataFrame:
        table = self.table(name, rows)
        table.replace(rows, part)
        return table.read()

    def append_new(self, name: str, rows: DataFrame, keys: list[str]) -> DataFrame:
        table = self.table(name, rows)
        table.append_new(rows, keys)
        return table.read()


def load_telemetry(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Typed frames by day and feed; frames whose read time cannot be parsed are kept aside in raw form."""
    path = Warehouse(spark, warehouse).path
    frames, unreadable = telemetry.load_frames(Tables(spark, root).telemetry_frames)
    frames = frames.select(*telemetry.FRAME_COLUMNS)
    telemetry.write_frames(frames, f"{path}/frames", files_per_partition=1)
    unreadable.write.mode("overwrite").parquet(f"{path}/frames_unreadable")
    return spark.read.schema(frames.schema).parquet(f"{path}/frames").select(*telemetry.FRAME_COLUMNS)


def load_latency_stats(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Adds the statistics of feeds and days not yet covered."""
    return Warehouse(spark, warehouse).append_new("latency_stats", telemetry.telemetry_latency_stats_job(spark, root), ["feed", "day"])


def load_coverage_shadows(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    return Warehouse(spark, warehouse).replace("coverage_shadows", telemetry.coverage_shadows_job(spark, root))


def load_activity_timeline(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    return Warehouse(spark, warehouse).replace("activity_timeline", operations.activity_timeline_job(spark, root), F.col("day"))


def load_stop_ridership(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Adds only the days that the table does not have."""
    rows = operations.stop_ridership_job(spark, root)
    table = Warehouse(spark, warehouse).table("stop_ridership", rows)
    table.write(rows.join(table.read().select("day").distinct(), "day", "left_anti"), F.col("day"))
    return table.read()


def load_driver_events(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    rows, store = operations.driver_events_job(spark, root), Warehouse(spark, warehouse)
    with store.audit("driver_events", F.col("day")) as audit:
        return store.replace("driver_events", audit.watch(rows))


def load_route_sign_mismatches(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Adds each day's mismatches; a day that is loaded again is replaced."""
    rows = operations.route_sign_mismatches_job(spark, root)
    table = Warehouse(spark, warehouse).table("route_sign_mismatches", rows)
    table.write(rows, F.to_date("read_ts"))
    return table.read()


def load_accident_facts(spark: SparkSession, root: str, warehouse: str | None = None, as_of: dt.date = energy.AS_OF) -> DataFrame:
    """Reloads the trailing days, in which cases are still edited; an empty table takes the whole history."""
    rows, day = operations.accident_facts_job(spark, root), F.to_date("report_ts")
    table = Warehouse(spark, warehouse).table("accident_facts", rows)
    if table.next_version():
        table.reload_days(rows, day, as_of - dt.timedelta(days=TRAILING_DAYS), as_of)
    else:
        table.write(rows, day)
    return table.read()


def load_operating_hours(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    return Warehouse(spark, warehouse).replace("operating_hours", operations.operating_hours_job(spark, root))


def load_charge_sessions(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Adds the transactions that the table has not seen."""
    rows, store = energy.charge_sessions_load_job(spark, root), Warehouse(spark, warehouse)
    with store.audit("charge_sessions", F.col("day")) as audit:
        return store.append_new("charge_sessions", audit.watch(rows), ["transaction_id"])


def load_vehicle_efficiency(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    return Warehouse(spark, warehouse).replace("vehicle_efficiency", energy.vehicle_efficiency_job(spark, root))


def load_route_consumption(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    return Warehouse(spark, warehouse).replace("route_consumption", energy.route_consumption_job(spark, root))


def load_battery_health(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    return Warehouse(spark, warehouse).replace("battery_health", energy.battery_health_job(spark, root))


def load_charge_targets(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Tonight's targets; buses overdue for a full charge also go to the table ``charge_alerts``."""
    store = Warehouse(spark, warehouse)
    targets = store.replace("charge_targets", energy.charge_targets_job(spark, root))
    store.replace("charge_alerts", targets.filter("alert"))
    return targets


def load_vehicle_state(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    return Warehouse(spark, warehouse).replace("vehicle_state", energy.fuse_vehicle_state_job(spark, root))


def load_charger_occupancy(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Adds the hours that the table does not have."""
    return Warehouse(spark, warehouse).append_new("charger_occupancy", energy.charger_occupancy_hourly_job(spark, root),
                                                  ["dispenser", "hour_ts"])


def load_fault_episodes(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Adds the episodes that are not published yet."""
    return Warehouse(spark, warehouse).append_new("fault_episodes", energy.charger_fault_episodes_job(spark, root),
                                                  ["charger", "connector_id", "description", "start_ts"])


def load_fleet_downtime(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Out-of-service time per outage and daily cut; the outages themselves go to the table ``outages``."""
    store = Warehouse(spark, warehouse)
    cuts = store.replace("outage_cuts", availability.fleet_downtime_job(spark, root))
    store.replace("outages", cuts.drop("cut_ts", "seconds").distinct())
    return cuts


def load_clean_cases(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """One typed table per case feed, returned together."""
    store, feeds, out = Warehouse(spark, warehouse), scorecard.case_feeds(Tables(spark, root)), None
    for feed, raw in feeds.items():
        part = store.replace(f"cases_{feed}", scorecard.clean_feed(raw, feed))
        out = part if out is None else out.unionByName(part)
    return out


def load_case_reconciliation(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Folds the exports into the tables of final and open dispatch cases, returned together."""
    batch, store = Tables(spark, root).dispatch_cases, Warehouse(spark, warehouse)
    final, open_ = store.table("dispatch_final", batch), store.table("dispatch_open", batch)
    new_final, new_open = scorecard.reconcile_stages(final.read(), open_.read(), batch)
    final.append_new(new_final, ["IdFaseV"])
    open_.replace(new_open)
    columns = ["target", "IdFaseV", *[c for c in batch.columns if c != "IdFaseV"]]
    return (final.read().withColumn("target", F.lit("final")).unionByName(open_.read().withColumn("target", F.lit("open")))
            .select(columns))


def load_dispatch_cases(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Loads the dispatch cases if every required column is filled, else writes nothing; returns the check's report."""
    cases, store = Tables(spark, root).dispatch_cases, Warehouse(spark, warehouse)
    report = null_report(cases, scorecard.DISPATCH_REQUIRED)
    checked = spark.createDataFrame(report.collect(), report.schema)
    if checked.filter("not passed").isEmpty():
        store.replace("dispatch_cases", cases)
    return checked


def load_service_scorecard(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    rows, store = scorecard.service_scorecard_job(spark, root), Warehouse(spark, warehouse)
    with store.audit("service_scorecard", F.col("month")) as audit:
        return store.replace("service_scorecard", audit.watch(rows))


def load_feeds(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Loads every feed as it is and returns the run log: rows, newest business date, and error if a load failed."""
    store, tables = Warehouse(spark, warehouse), Tables(spark, root)
    for name in WAREHOUSE_FEEDS:
        try:
            rows = getattr(tables, name)
            with store.audit(name, control.BUSINESS_DATE[name]()) as audit:
                store.replace(f"feed_{name}", audit.watch(rows))
        except Exception as error:  # logged; the other feeds are still loaded
            logging.getLogger(__name__).warning("%s was not loaded: %s", name, str(error).partition("\n")[0])
    return store.run_log.read()
