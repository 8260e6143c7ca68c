"""Fleet availability from out-of-service tickets.

An outage runs from ``DateCreated`` to ``IssueDateClosed`` (or ``as_of`` while
open).  Availability is reported at a daily 05:30 cut: each cut inside an
outage gets the seconds since the previous cut (or the outage start), and the
last cut also takes the tail up to the outage end.  Cuts are generated with
``sequence`` + ``explode`` per outage, so no calendar cross join is needed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.numeric import ratio
from ..functions.parse import canonicalize
from ..functions.time import seconds_between, wall_clock
from ..operators.intervals import daily_cuts, expand_days
from ..sources.tables import Tables

CUT_SECONDS = 5 * 3600 + 30 * 60


# Ordered relabelling rules for outage types (case-insensitive regex, label).
OUTAGE_TYPE_RULES = [("siniestro", "Accidente")]


def outage_type(c: str | Column = "IssueTypeDet") -> Column:
    """Outage type with road incidents ('siniestro') relabelled as accidents."""
    return canonicalize(c, OUTAGE_TYPE_RULES)


def fleet_downtime(outages: DataFrame, as_of: dt.datetime, cut_seconds: int = CUT_SECONDS) -> DataFrame:
    """One row per outage and daily cut it spans, with the seconds assigned to it."""
    o = (outages.filter(F.col("SystemName").isNull() | (F.trim("SystemName") != ""))
         .withColumn("end_ts", F.coalesce(F.col("IssueDateClosed"), wall_clock(as_of)))
         .filter(F.col("end_ts") >= F.col("DateCreated")))
    cuts = daily_cuts(o, "DateCreated", "end_ts", cut_seconds)
    next_cut = F.timestamp_add("DAY", F.lit(1), F.col("cut_ts"))
    prev_cut = F.timestamp_add("DAY", F.lit(-1), F.col("cut_ts"))
    first = prev_cut < F.col("DateCreated")
    last = next_cut > F.col("end_ts")
    seconds = (F.when(first, seconds_between("DateCreated", "cut_ts")).otherwise(86_400.0)
               + F.when(last, seconds_between("cut_ts", "end_ts")).otherwise(0.0))
    return cuts.select(
        F.col("IssueId").alias("issue_id"), F.col("VehiclePlate").alias("plate"), "cut_ts",
        F.col("DateCreated").alias("created"), "end_ts", outage_type().alias("type"),
        F.col("SystemName").alias("system"), seconds.alias("seconds"),
        seconds_between("DateCreated", "end_ts").alias("unavailable_s"),
        F.col("IssueDateClosed").isNull().alias("open"))


def daily_fleet_availability(downtime: DataFrame, fleet: DataFrame, start: dt.date,
                             end: dt.date) -> DataFrame:
    """Buses down at each day's cut and the availability of the active fleet."""
    active_plates = fleet.filter(F.col("Estado") == "ACTIVO").select(F.col("Placa").alias("plate")).distinct()
    active = fleet.filter(F.col("Estado") == "ACTIVO").agg(F.count(F.lit(1))).scalar()
    down = (downtime.join(active_plates, "plate", "left_semi")
            .groupBy(F.to_date("cut_ts").alias("cut_day"))
            .agg(F.count_distinct("plate").alias("down"),
                 F.count_distinct(F.when(F.col("type") == "Accidente", F.col("plate"))).alias("accidents")))
    spine = fleet.sparkSession.range(1).select(
        F.explode(F.sequence(F.lit(start), F.lit(end), F.expr("INTERVAL 1 DAY"))).alias("cut_day"))
    j = spine.join(down, "cut_day", "left")
    d = F.coalesce("down", F.lit(0)).cast("long")
    return j.select("cut_day", d.alias("down"), active.alias("active"),
                    (F.lit(1.0) - ratio(d, active)).alias("availability"),
                    F.coalesce("accidents", F.lit(0)).cast("long").alias("accidents"))


def outage_days(outages: DataFrame, as_of: dt.date) -> DataFrame:
    """One row per outage and calendar day it touches (inclusive)."""
    start = F.to_date("DateCreated")
    end = F.coalesce(F.to_date("IssueDateClosed"), F.lit(as_of))
    d = expand_days(outages.withColumn("_s", start).withColumn("_e", end), "_s", "_e")
    return d.select(F.col("IssueId").alias("issue_id"), "day", F.col("VehiclePlate").alias("plate"),
                    F.col("IssueTypeDet").alias("type"), (F.col("day") == F.col("_s")).alias("first_day"),
                    (F.col("day") == F.col("_e")).alias("last_day"))


# ----------------------------------------------------------------- jobs ---

AS_OF_CUT = dt.datetime(2024, 4, 1, 5, 30)


def fleet_downtime_job(spark: SparkSession, root: str) -> DataFrame:
    return fleet_downtime(Tables(spark, root).outages, AS_OF_CUT)


def daily_fleet_availability_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return daily_fleet_availability(fleet_downtime(t.outages, AS_OF_CUT), t.fleet,
                                    dt.date(2024, 1, 1), dt.date(2024, 3, 31))


def outage_days_job(spark: SparkSession, root: str) -> DataFrame:
    return outage_days(Tables(spark, root).outages, dt.date(2024, 4, 1))
