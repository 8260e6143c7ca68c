"""Power drawn from the grid: daily peaks of all chargers together, and next week's demand per meter."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.time import at_midnight, epoch, epoch_micros
from ..sources.tables import Tables, feed
from .energy import sessions

HOUR_US = 3_600_000_000


def charging_peak_demand(charges: DataFrame, tie_kw: float = 0.001) -> DataFrame:
    """Each day's greatest load, when it first came within ``tie_kw``, and the energy drawn that day.

    A session draws constant power from its start up to its end.  Sessions are
    cut at full hours, so the running load of an hour needs no other hour and a
    busy day spreads over 24 tasks.
    """
    start, end = epoch_micros("start_local"), epoch_micros("end_local")
    drawing = (charges.filter((F.col("end_local") > F.col("start_local")) & (F.col("energy_kwh") > 0))
               .select(start.alias("start"), end.alias("end"), (F.col("energy_kwh") * HOUR_US / (end - start)).alias("kw")))
    hour_start = F.col("hour") * HOUR_US
    pieces = (drawing.withColumn("hour", F.explode(F.sequence(F.floor(F.col("start") / HOUR_US), F.floor((F.col("end") - 1) / HOUR_US))))
              .select("hour", "kw", F.greatest("start", hour_start).alias("start"), F.least("end", hour_start + HOUR_US).alias("end")))
    day = F.floor(F.col("hour") / 24).alias("d")
    energy = pieces.groupBy(day).agg(F.sum(F.col("kw") * (F.col("end") - F.col("start")) / HOUR_US).alias("energy_kwh"))

    steps = pieces.select("hour", F.explode(F.array(
        F.struct(F.col("start").alias("at"), F.col("kw").alias("kw"), F.lit(1).alias("n")),
        F.struct(F.col("end").alias("at"), (-F.col("kw")).alias("kw"), F.lit(-1).alias("n")))).alias("s")).select("hour", "s.*")
    steps = steps.groupBy("hour", "at").agg(F.sum("kw").alias("kw"), F.sum("n").alias("n"))
    so_far = Window.partitionBy("hour").orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    loads = steps.select(day, "at", F.sum("kw").over(so_far).alias("kw"), F.sum("n").over(so_far).alias("n"))
    peaks = loads.groupBy("d").agg(F.max("kw").alias("peak_kw"))
    first = (loads.join(peaks, "d").filter(F.col("kw") >= F.col("peak_kw") - tie_kw)
             .groupBy("d", "peak_kw").agg(F.min("at").alias("at"), F.min_by("n", "at").alias("sessions")))
    return first.join(energy, "d").select(
        F.date_add(F.to_date(epoch()), F.col("d").cast("int")).alias("day"), "peak_kw",
        F.timestamp_add("MICROSECOND", F.col("at"), epoch()).alias("peak_ts"), "sessions", "energy_kwh",
        (F.col("energy_kwh") / (24 * F.col("peak_kw"))).alias("load_factor"))


def charging_peak_demand_job(spark: SparkSession, root: str) -> DataFrame:
    return charging_peak_demand(sessions(Tables(spark, root).charge_sessions))


def energy_demand_forecast(readings: DataFrame, decay: float = 0.8) -> DataFrame:
    """Hourly forecast per meter for the 7 days after the last reading, and for the last 7 days from the readings before them.

    The forecast is the mean of the meter's readings at the same hour and
    weekday, each week counting ``decay`` times the week after it.  Slots
    never read take the meter's mean at that hour, else its mean.
    """
    active = readings.filter(F.col("Variable") == "kWhD").select(
        F.col("Medidor").alias("meter"), F.col("Fecha").alias("day"), F.col("Hora").alias("hour"), F.col("Kwhr").alias("kwh"))
    last = active.agg(F.max("day")).scalar()
    # days before the first day of each week to forecast: 0 is the day just before it
    weeks = F.explode(F.array(F.struct(F.lit(True).alias("held_out"), F.date_add(last, -6).alias("first")),
                              F.struct(F.lit(False).alias("held_out"), F.date_add(last, 1).alias("first"))))
    past = (active.filter(F.col("kwh").isNotNull()).withColumn("w", weeks).select("*", "w.*").filter(F.col("day") < F.col("first"))
            .withColumn("age", F.date_diff("first", "day") - 1))
    weight = F.pow(F.lit(decay), F.floor(F.col("age") / 7))
    slots = past.groupBy("meter", "held_out", "first", "hour", (6 - F.col("age") % 7).alias("offset")).agg(
        F.sum(weight * F.col("kwh")).alias("kwh"), F.sum(weight).alias("weight"))
    hours = slots.groupBy("meter", "held_out", "first", "hour").agg(
        F.sum("kwh").alias("hour_kwh"), F.sum("weight").alias("hour_weight"),
        F.map_from_entries(F.collect_list(F.struct("offset", F.col("kwh") / F.col("weight")))).alias("by_day"))
    meters = hours.groupBy("meter", "held_out", "first").agg(
        (F.sum("hour_kwh") / F.sum("hour_weight")).alias("mean"),
        F.map_from_entries(F.collect_list(F.struct("hour", F.struct((F.col("hour_kwh") / F.col("hour_weight")).alias("mean"), "by_day")))).alias("by_hour"))
    # a meter first read in the held-out week has nothing to be judged by and is left out of both weeks
    judged = meters.filter("held_out").select("meter")
    grid = (meters.join(judged, "meter", "left_semi")
            .withColumn("offset", F.explode(F.sequence(F.lit(0), F.lit(6)))).withColumn("hour", F.explode(F.sequence(F.lit(0), F.lit(23)))))
    at_hour = F.try_element_at("by_hour", F.col("hour"))
    forecast = F.coalesce(F.try_element_at(at_hour["by_day"], F.col("offset")), at_hour["mean"], F.col("mean"))
    grid = grid.select("meter", F.date_add("first", F.col("offset")).alias("day"), "hour", "held_out",
                       F.greatest(forecast, F.lit(0.0)).alias("forecast_kwh"))
    known = active.filter(F.col("day") > F.date_add(last, -7)).groupBy("meter", "day", "hour").agg(F.max("kwh").alias("actual_kwh"))
    return grid.join(known, ["meter", "day", "hour"], "left").select(
        "meter", F.timestamp_add("HOUR", F.col("hour"), at_midnight("day")).alias("hour_ts"), "held_out", "actual_kwh", "forecast_kwh")


def energy_demand_forecast_job(spark: SparkSession, root: str) -> DataFrame:
    return energy_demand_forecast(feed(Tables(spark, root).feed_records, "energy_meter"))
