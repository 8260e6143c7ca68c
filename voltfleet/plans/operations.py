"""Bus operations: the activity timeline and the jobs that place telemetry on it.

The timeline holds one row per stop arrival.  Attributing a frame or a case to
"the driver on duty" is an as-of join: the latest arrival of the same bus (and
day) at or before the frame's read time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.numeric import round_half_away
from ..functions.text import blank_to_null, company_id
from ..functions.time import clock_on_day, whole_seconds_between, seconds_between
from ..operators.joins import asof_join, within_interval
from ..operators.aggregates import latest_per_key
from ..operators.windows import number_groups, sessionize
from ..sources.tables import Tables
from .telemetry import frames_of, materialized_frames

TIMELINE_COLUMNS = ["bus_code", "bus_id", "day", "arrival_ts", "planned_ts", "line",
                    "direction", "stop", "driver_id", "driver_name", "trip",
                    "regulatory_action"]


def activity_timeline(activity: DataFrame) -> DataFrame:
    """One row per distinct stop event with real arrival and planned timestamps.

    Clock columns sit on 1900-01-01; the service day supplies the date (no roll
    past midnight, as the dispatch system stores it).
    """
    return activity.distinct().select(
        F.col("CodigoBus").alias("bus_code"), F.col("NumeroBus").alias("bus_id"),
        F.col("Fecha").alias("day"),
        clock_on_day("Fecha", "HoraLlegada").alias("arrival_ts"),
        F.when(F.col("HoraReferencia").isNotNull(),
               clock_on_day("Fecha", "HoraReferencia")).alias("planned_ts"),
        F.col("Linea").alias("line"), F.col("SentidoRuta").alias("direction"),
        F.col("Descripcion").alias("stop"), F.col("Conductor").alias("driver_id"),
        F.col("NombreConductor").alias("driver_name"), F.col("ViajeLinea").alias("trip"),
        blank_to_null("AccionRegulacion").alias("regulatory_action"))


def write_timeline(timeline: DataFrame, path: str) -> None:
    timeline.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("day").parquet(path)


def _arrivals(timeline: DataFrame, key: str, payload: list[str], same_day: bool) -> DataFrame:
    """Timeline rows shaped as the right side of an as-of join."""
    cols = [F.col("bus_code").alias(key)] + ([F.col("day")] if same_day else [])
    cols += [F.col("arrival_ts").alias("_arrival_ts"), F.col("stop").alias("_stop_tie"),
             F.col("trip").alias("_trip_tie")]
    cols += [F.col(p) for p in payload]
    return timeline.select(*cols)


def attribute_to_timeline(left: DataFrame, timeline: DataFrame, key: str, ts: str,
                          payload: list[str], same_day: bool = True,
                          how: str = "left") -> DataFrame:
    """As-of join of ``left`` rows onto the latest arrival of the same bus
    (and day) at or before ``ts``; ties go to the greatest stop, then trip."""
    right = _arrivals(timeline, key, payload, same_day)
    by = [key, "day"] if same_day else [key]
    return asof_join(left, right, by, ts, "_arrival_ts", payload,
                     tie=["_stop_tie", "_trip_tie"], how=how)


def stop_ridership(frames: DataFrame, timeline: DataFrame) -> DataFrame:
    """Mean on board, boarding and alighting per day, hour, line, direction, stop."""
    counts = frames.filter(F.col("feed") == "EV1").select(
        "vehicle_id", "day", "read_ts", "on_board", "boarding", "alighting")
    placed = attribute_to_timeline(counts, timeline, "vehicle_id", "read_ts",
                                   ["line", "direction", "stop"], how="inner")
    return (placed.groupBy("day", F.hour("read_ts").alias("hour"), "line", "direction", "stop")
            .agg(F.avg("on_board").alias("avg_on_board"), F.avg("boarding").alias("avg_boarding"),
                 F.avg("alighting").alias("avg_alighting"), F.count(F.lit(1)).alias("frames")))


EVENT_COLUMNS = ["vehicle_id", "day", "read_ts", "route_id", "latitude", "longitude", "hour",
                 "value", "alarm_level", "source", "burst_id"]


# Burst feeds: value column and the whole-second gap that opens a new burst.
BURST_FEEDS = {"ALA2": ("acceleration", 10), "ALA3": ("speed", 5)}


def _bursts(frames: DataFrame) -> DataFrame:
    """Braking and speeding alarms with a ``vehicle-day-n`` burst id and a
    rounded value; both feeds are split into bursts in one pass."""
    f = frames.filter(F.col("feed").isin(*BURST_FEEDS))
    value = gap = None
    for feed, (col, g) in BURST_FEEDS.items():
        value = F.when(F.col("feed") == feed, F.col(col)) if value is None else value.when(F.col("feed") == feed, F.col(col))
        gap = F.when(F.col("feed") == feed, g) if gap is None else gap.when(F.col("feed") == feed, g)
    f = f.withColumn("_value", value).withColumn("_gap", gap).withColumn("_tie", F.xxhash64(*frames.columns))
    by = ["feed", "vehicle_id", "day"]
    order = ["read_ts", "sent_ts", "_tie"]
    s = sessionize(f, by, "read_ts", order,
                   lambda prev, cur: whole_seconds_between(prev, cur) >= F.col("_gap"), "_burst")
    numbered = number_groups(s.select(*by, "_burst").distinct(), by, "_burst", "_n")
    s = s.join(numbered, [*by, "_burst"])
    return s.select(
        "vehicle_id", "day", "read_ts", "route_id", "latitude", "longitude",
        F.hour("read_ts").alias("hour"),
        round_half_away("_value").alias("value"), "alarm_level", F.col("feed").alias("source"),
        F.concat_ws("-", "vehicle_id", F.date_format("day", "yyyy-MM-dd"),
                    F.col("_n").cast("string")).alias("burst_id"))


def alarm_events(frames: DataFrame, brake_wear_max: float = 15.0) -> DataFrame:
    """The six alarm feeds in one shape (before driver attribution)."""
    def plain(feed: str, value: F.Column, keep=None) -> DataFrame:
        f = frames.filter(F.col("feed") == feed)
        if keep is not None:
            f = f.filter(keep)
        return f.select("vehicle_id", "day", "read_ts", "route_id", "latitude", "longitude",
                        F.hour("read_ts").alias("hour"), value.cast("double").alias("value"),
                        "alarm_level", F.lit(feed).alias("source"),
                        F.lit(None).cast("string").alias("burst_id"))

    accidents = plain("EV10", F.lit(None))
    harsh = plain("ALA1", F.col("acceleration"))
    anomalies = plain("EV19", F.col("anomaly_code"),
                      F.col("anomaly_code").isNotNull() & (F.col("anomaly_code") != 4))
    bursts = _bursts(frames)
    worn = frames.filter((F.col("feed") == "P60") & (F.col("brake_wear_pct") <= brake_wear_max))
    worn = latest_per_key(
        worn.select("vehicle_id", "day", "read_ts", "sent_ts", "route_id", "latitude",
                    "longitude", "brake_wear_pct"),
        ["vehicle_id", "day"], ["read_ts", "sent_ts", "brake_wear_pct", "route_id"])
    brake = worn.select("vehicle_id", "day", "read_ts", "route_id", "latitude", "longitude",
                        F.hour("read_ts").alias("hour"), F.col("brake_wear_pct").alias("value"),
                        F.lit("NIV5").alias("alarm_level"), F.lit("ALA10").alias("source"),
                        F.lit(None).cast("string").alias("burst_id"))
    out = accidents
    for part in (harsh, anomalies, bursts, brake):
        out = out.unionByName(part)
    return out


def driver_events(frames: DataFrame, timeline: DataFrame) -> DataFrame:
    """Alarm events attributed to the driver on duty (latest arrival that day)."""
    events = alarm_events(frames)
    return attribute_to_timeline(events, timeline, "vehicle_id", "read_ts",
                                 ["arrival_ts", "driver_id", "driver_name", "line"])


def driver_event_summary(events: DataFrame) -> DataFrame:
    """Monthly safety-event profile per driver."""
    e = events.filter(F.col("driver_id").isNotNull()).withColumn(
        "month", F.trunc("read_ts", "month"))
    src = F.col("source")
    return e.groupBy("driver_id", "month").agg(
        F.count_if(src == "EV10").alias("accidents"),
        F.count_if(src == "ALA1").alias("harsh_acceleration"),
        F.count_if(src == "EV19").alias("anomalies"),
        F.count_distinct(F.when(src == "ALA2", F.col("burst_id"))).alias("braking_bursts"),
        F.count_distinct(F.when(src == "ALA3", F.col("burst_id"))).alias("speeding_bursts"),
        F.count_if(src == "ALA10").alias("brake_wear_days"),
        F.count_distinct("vehicle_id").alias("buses"))


def route_sign_mismatches(frames: DataFrame, timeline: DataFrame) -> DataFrame:
    """In-trip P60 frames whose shown route differs from the scheduled line
    with no regulatory action excusing it."""
    def code(c: str) -> F.Column:
        return F.regexp_replace(F.col(c), "-", "")

    p60 = (frames.filter(F.col("feed") == "P60")
           .select("vehicle_id", "day", "read_ts", "route_id", "latitude", "longitude")
           .withColumn("_bus", code("vehicle_id")))
    tl = timeline.withColumn("bus_code", code("bus_code"))
    placed = attribute_to_timeline(p60, tl, "_bus", "read_ts",
                                   ["line", "direction", "stop", "driver_id", "regulatory_action"],
                                   same_day=False, how="inner")
    valid = (F.coalesce(F.col("route_id") == F.col("line"), F.lit(False))
             | F.col("regulatory_action").isNotNull())
    invalid = placed.filter(~valid)
    trips = (tl.groupBy(F.col("bus_code").alias("_bus"), "day", "trip")
             .agg(F.min("arrival_ts").alias("_first"), F.max("arrival_ts").alias("_last")))
    in_trip = within_interval(invalid, trips, ["_bus", "day"], "read_ts", "_first", "_last")
    return in_trip.select("vehicle_id", "read_ts", "route_id", "latitude", "longitude",
                          "line", "direction", "stop", "driver_id")


SEVERITY_POINTS = {"Simple": 1, "Con lesionados": 3, "Con fallecidos": 18}


def accident_facts(safety: DataFrame, timeline: DataFrame) -> DataFrame:
    """One row per road-safety case with severity points and the last stop."""
    cases = safety.distinct()
    sev = F.col("GravedadEvento")
    points = None
    for label, p in SEVERITY_POINTS.items():
        points = F.when(sev == label, p) if points is None else points.when(sev == label, p)
    c = cases.select(
        F.col("IdIsv").alias("case_id"), F.col("FechaReporte").alias("report_ts"),
        F.col("Vehiculo").alias("vehicle"), F.col("Estado").alias("status"),
        sev.alias("severity"), points.cast("int").alias("severity_points"),
        F.coalesce(sev == "Con fallecidos", F.lit(False)).alias("fatal"),
        company_id("Operador").alias("company_id"),
        F.to_date("FechaReporte").alias("day"))
    placed = attribute_to_timeline(c, timeline.withColumn("last_stop", F.col("stop")),
                                   "vehicle", "report_ts", ["last_stop", "line", "driver_id"])
    return placed.drop("day")


def operating_hours(timeline: DataFrame, fleet: DataFrame) -> DataFrame:
    """Summed trip hours per day and company (first to last arrival per trip)."""
    trips = (timeline.groupBy("bus_id", "day", "trip")
             .agg(F.min("arrival_ts").alias("_a"), F.max("arrival_ts").alias("_b"))
             .withColumn("_h", seconds_between("_a", "_b") / 3600.0))
    companies = fleet.select(F.col("idVehiculo").alias("bus_id"),
                             F.col("IdEmpresa").alias("company_id"))
    return (trips.join(companies, "bus_id")
            .groupBy("day", "company_id")
            .agg(F.count(F.lit(1)).alias("trips"), F.sum("_h").alias("hours"),
                 F.count_distinct("bus_id").alias("buses")))


# ----------------------------------------------------------------- jobs ---

def _timeline(t: Tables) -> DataFrame:
    return activity_timeline(t.bus_activity)


def activity_timeline_job(spark: SparkSession, root: str) -> DataFrame:
    return _timeline(Tables(spark, root)).select(*TIMELINE_COLUMNS)


def stop_ridership_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return stop_ridership(frames_of(t.telemetry_frames), _timeline(t))


# Feeds the driver events are built from.
EVENT_FEEDS = ["EV10", "ALA1", "EV19", "ALA2", "ALA3", "P60"]


def driver_events_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return driver_events(materialized_frames(t.telemetry_frames, EVENT_FEEDS), _timeline(t))


def driver_event_summary_job(spark: SparkSession, root: str) -> DataFrame:
    return driver_event_summary(driver_events_job(spark, root))


def route_sign_mismatches_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return route_sign_mismatches(frames_of(t.telemetry_frames), _timeline(t))


def accident_facts_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return accident_facts(t.safety_cases, _timeline(t))


def operating_hours_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return operating_hours(_timeline(t), t.fleet)
