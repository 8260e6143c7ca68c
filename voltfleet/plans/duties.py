"""Duty schedules and trip cycle times from the dispatch system's planned trips."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.numeric import ratio
from ..functions.parse import parse_number
from ..functions.time import seconds_between
from ..sources.tables import Tables

DELETED = "Eliminado"
# Trips that covered less of their route were cut short and say nothing about its cycle time.
LEAST_COVERED = 0.9


def duty_schedules(trips: DataFrame) -> DataFrame:
    """Duty blocks of each service day: of every driver, of every vehicle, and of every piece of a driver's work.

    A block runs from its first planned start to its last planned end.  Clock
    times past 24 hours fall on the next calendar day.  Deleted trips belong
    to no block, and trips without a driver only to their vehicle's.
    """
    planned = trips.dropDuplicates(["IdViaje"]).filter(~F.coalesce(F.col("EstadoOperacion") == DELETED, F.lit(False)))

    def block(kind: str, driver: bool, vehicle: bool, piece: bool) -> Column:
        none = F.lit(None)
        return F.struct(F.lit(kind).alias("block_type"), (F.col("Conductor") if driver else none.cast("string")).alias("driver_id"),
                        (F.col("Vehiculo") if vehicle else none.cast("string")).alias("bus_code"),
                        (F.col("Pieza") if piece else none.cast("int")).alias("piece"))

    def clock(seconds: str) -> Column:
        return F.timestamp_add("SECOND", F.col(seconds), F.col("Fecha").cast("timestamp_ntz"))

    blocks = F.array(block("driver", True, False, False), block("vehicle", False, True, False), block("piece", True, False, True))
    dealt = (planned.select(F.col("Fecha").alias("day"), clock("InicioPlan").alias("start_ts"), clock("FinPlan").alias("end_ts"),
                            F.inline(blocks)).filter((F.col("block_type") == "vehicle") | F.col("driver_id").isNotNull()))
    return (dealt.groupBy("block_type", "day", "driver_id", "bus_code", "piece")
            .agg(F.sum(seconds_between("start_ts", "end_ts") / 3600).alias("driving_hours"), F.min("start_ts").alias("start_ts"),
                 F.max("end_ts").alias("end_ts"), F.count(F.lit(1)).alias("trips"))
            .select("block_type", "day", "driver_id", "bus_code", "piece", "start_ts", "end_ts",
                    (seconds_between("start_ts", "end_ts") / 3600).alias("hours"), "driving_hours", "trips"))


def trip_cycle_times(trips: DataFrame) -> DataFrame:
    """Real against planned cycle time, length and speed of each route and direction.

    Counts trips with a real duration that covered most of the route's length.
    """
    route = F.try_element_at(F.split(F.trim("Linea"), r"\s+"), F.lit(2))
    driven = (trips.dropDuplicates(["IdViaje"]).filter(F.col("DuracionReal") > 0)
              .select(route.alias("route"), F.col("Sentido").alias("direction"), F.col("DuracionReal").alias("_real"),
                      F.col("DuracionPlan").alias("_plan"), parse_number("LongitudRuta").alias("_length"),
                      parse_number("DistanciaComputable").alias("_driven"))
              .filter(F.round(ratio("_driven", "_length"), 2) > LEAST_COVERED))
    return driven.groupBy("route", "direction").agg(
        F.count(F.lit(1)).alias("trips"), (F.avg("_plan") / 60).alias("planned_min"), (F.avg("_real") / 60).alias("real_min"),
        ratio(F.sum("_real"), F.sum("_plan")).alias("real_to_planned"), (F.avg("_length") / 1000).alias("route_km"),
        (ratio(F.sum("_driven"), F.sum("_real")) * 3.6).alias("speed_kmh"))


def duty_schedules_job(spark: SparkSession, root: str) -> DataFrame:
    return duty_schedules(Tables(spark, root).trips)


def trip_cycle_times_job(spark: SparkSession, root: str) -> DataFrame:
    return trip_cycle_times(Tables(spark, root).trips)
