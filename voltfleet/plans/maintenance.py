"""Maintenance: next service date per bus from its odometer."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import Tables


def maintenance_forecast(odometer: DataFrame, as_of: dt.date, interval_km: float = 10_000.0,
                         window_days: int = 30) -> DataFrame:
    """Next service date = as_of + round(km to the next service / recent daily km)."""
    odo = odometer.filter((F.col("MeterName") == "ODOMETRO") & (F.col("ReadingDate") < F.lit(as_of)))
    last = (odo.filter(F.col("Reading").isNotNull()).groupBy("AssetNum")
            .agg(F.max_by("Reading", F.struct("ReadingDate", "Reading")).alias("last_reading")))
    lo = as_of - dt.timedelta(days=window_days)
    avg = (odo.filter(F.col("ReadingDate") >= F.lit(lo)).groupBy("AssetNum")
           .agg(F.avg("Delta").alias("daily_avg")))
    j = last.join(avg, "AssetNum", "left")
    to_go = F.lit(interval_km) - F.col("last_reading") % F.lit(interval_km)
    days = F.round(F.try_divide(to_go, F.col("daily_avg")))
    nxt = F.when(F.col("daily_avg") != 0, F.date_add(F.lit(as_of), days.cast("int")))
    return j.select(F.col("AssetNum").alias("asset"), "last_reading", to_go.alias("units_to_go"),
                    "daily_avg", nxt.alias("next_date"))


def maintenance_forecast_job(spark: SparkSession, root: str) -> DataFrame:
    return maintenance_forecast(Tables(spark, root).odometer_readings, dt.date(2024, 4, 1))
