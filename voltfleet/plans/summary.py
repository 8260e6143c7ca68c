"""Bus-day operating summary across feeds that name buses differently
(bus code, numeric id, plate)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import Tables
from .availability import outage_days
from .energy import sessions, vehicle_efficiency
from .telemetry import frames_of


def bus_day_summary(fleet: DataFrame, frames: DataFrame, odometer: DataFrame, efficiency: DataFrame,
                    down_days: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """One row per fleet bus and day with any frames, odometer rows, energy or outage."""
    buses = fleet.select(F.col("idVehiculo").alias("bus_id"), F.col("CodigoBus").alias("bus_code"),
                         F.col("Placa").alias("plate"))
    f = (frames.groupBy(F.col("vehicle_id").alias("bus_code"), "day")
         .agg(F.count(F.lit(1)).alias("frames"), F.count_if(F.col("feed").startswith("ALA")).alias("alarms"))
         .join(buses, "bus_code").select("bus_id", "day", "frames", "alarms"))
    km = (odometer.filter(F.col("MeterName") == "ODOMETRO")
          .groupBy(F.col("AssetNum").alias("bus_code"), F.to_date("ReadingDate").alias("day"))
          .agg(F.sum("Delta").alias("km"))
          .join(buses, "bus_code").select("bus_id", "day", "km"))
    e = efficiency.select("bus_id", "day", "energy_kwh")
    dn = (down_days.select("plate", "day").distinct().join(buses, "plate")
          .select("bus_id", "day", F.lit(True).alias("down")))
    j = f.join(km, ["bus_id", "day"], "full").join(e, ["bus_id", "day"], "full").join(dn, ["bus_id", "day"], "full")
    j = j.filter(F.col("day").between(F.lit(start), F.lit(end)))
    return j.join(buses.select("bus_id", "bus_code"), "bus_id").select(
        "bus_id", "bus_code", "day", F.coalesce("frames", F.lit(0)).cast("long").alias("frames"),
        F.coalesce("alarms", F.lit(0)).cast("long").alias("alarms"), "km", "energy_kwh",
        F.coalesce("down", F.lit(False)).alias("down"))


def bus_day_summary_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    eff = vehicle_efficiency(sessions(t.charge_sessions), t.fleet, t.odometer_readings)
    return bus_day_summary(t.fleet, frames_of(t.telemetry_frames), t.odometer_readings, eff,
                           outage_days(t.outages, dt.date(2024, 4, 1)),
                           dt.date(2024, 1, 1), dt.date(2024, 3, 31))
