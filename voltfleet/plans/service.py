"""Service quality: how evenly buses serve a line, the drivers' monthly record, and what charger faults cost."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.numeric import ratio
from ..functions.parse import parse_number
from ..functions.text import blank_to_null
from ..functions.time import seconds_between
from ..operators.aggregates import latest_per_key
from ..operators.joins import interval_join
from ..sources.tables import Tables
from .energy import sessions
from .operations import activity_timeline
from .telemetry import frames_of

# Upheld incidents that count in a driver's record, by the column that counts them.
INCIDENT_KINDS = {"absences": "Ausentismo", "fleet_damage": "Daño a Flota", "infractions": "Infracciones",
                  "accidents": "Accidentalidad"}


def headway_regularity(timeline: DataFrame) -> DataFrame:
    """Waiting time per day, line and direction from the gaps between arrivals at each stop, against the timetable.

    A passenger who comes at random waits ``sum(gap^2) / (2 * sum(gap))``, so
    bunched buses raise the wait even if as many of them run.  Real and planned
    times are each put in their own order; no gap crosses days or stops.
    """
    line_day = ["day", "line", "direction"]
    times = timeline.select(*line_day, "stop", F.explode(F.array(
        F.struct(F.lit(True).alias("real"), F.col("arrival_ts").alias("ts")),
        F.struct(F.lit(False).alias("real"), F.col("planned_ts").alias("ts")))).alias("_t")).select(*line_day, "stop", "_t.*")
    at_stop = Window.partitionBy(*line_day, "stop", "real").orderBy("ts")
    gap = F.col("gap")
    real, planned = F.when(F.col("real"), gap), F.when(~F.col("real"), gap)
    wait = lambda g: ratio(F.sum(g * g), 2 * F.sum(g))
    return (times.withColumn("gap", seconds_between(F.lag("ts").over(at_stop), "ts"))
            .groupBy(*line_day)
            .agg(F.count_if("real").alias("arrivals"), F.count(real).alias("gaps"), F.avg(real).alias("mean_gap_s"),
                 F.max(real).alias("longest_gap_s"), wait(real).alias("wait_s"), wait(planned).alias("planned_wait_s"))
            .filter(F.col("gaps") > 0)
            .withColumn("excess_wait_s", F.col("wait_s") - F.col("planned_wait_s")))


def driver_monthly_record(trips: DataFrame, incidents: DataFrame) -> DataFrame:
    """Hours and kilometres driven against plan, and upheld incidents, per driver and month.

    Repeated trips and incidents count once.  Added trips are not part of the
    planned kilometres; a trip without a readable distance adds none.  Only
    upheld incidents of the four counted kinds make a row or give points.
    """
    by = [F.col("Conductor").alias("driver_id"), F.trunc("Fecha", "month").alias("month")]
    ran = F.col("DuracionReal") > 0
    planned = ~F.col("EstadoOperacion").eqNullSafe("Adicional")
    driven = trips.dropDuplicates(["IdViaje"]).groupBy(*by).agg(
        F.count_if(ran).alias("trips"), (F.sum(F.when(ran, F.col("DuracionReal"))) / 3600).alias("hours"),
        (F.sum(F.when(planned, F.col("Km"))) / 100).alias("km_planned"),
        (F.sum(parse_number("DistanciaComputable")) / 1000).alias("km_run"))
    upheld = incidents.dropDuplicates(["IdNovedad"]).filter(
        (F.col("Procede") == "SI") & F.col("TipoNovedad").isin(*INCIDENT_KINDS.values()))
    counted = upheld.groupBy(*by).agg(
        *[F.count_if(F.col("TipoNovedad") == kind).alias(name) for name, kind in INCIDENT_KINDS.items()],
        F.sum("Puntos").alias("points"))
    rows = driven.unionByName(counted, allowMissingColumns=True).filter(blank_to_null("driver_id").isNotNull())
    total = lambda name: F.coalesce(F.sum(name), F.lit(0)).alias(name)
    return (rows.groupBy("driver_id", "month")
            .agg(*[total(c) for c in ["trips", "hours", "km_planned", "km_run", *INCIDENT_KINDS, "points"]])
            .select("driver_id", "month", "trips", "hours", "km_planned", "km_run",
                    ratio("km_run", "km_planned").alias("km_share"), *INCIDENT_KINDS, "points"))


def charger_fault_impact(faults: DataFrame, charged: DataFrame) -> DataFrame:
    """Per fault description: sessions hit and the charge they gained, against sessions without any fault.

    A fault hits the session that its transaction id names.  A session counts
    once per description, however often that fault came back during it.
    """
    faults = faults.dropDuplicates(["Id"]).withColumn("description", F.col("ErrorDescription"))
    named = F.trim("TransactionId")
    number = named.try_cast("long")
    hits = (faults.filter(number.cast("string") == named)
            .select(number.alias("transaction_id"), "description", F.lit(True).alias("hit")).distinct())
    gained = (charged.select("transaction_id", "percent_charged").join(hits, "transaction_id", "left")
              .groupBy("hit", "description").agg(F.count(F.lit(1)).alias("sessions"), F.avg("percent_charged").alias("soc_gained")))
    clean = gained.filter(F.col("hit").isNull()).agg(F.max("soc_gained")).scalar()
    logged = faults.groupBy("description").agg(F.count(F.lit(1)).alias("faults"),
                                               F.count_distinct(F.struct("ChargeboxAlias", "ConnectorId")).alias("connectors"))
    of_hits = gained.filter("hit").select(F.col("description").alias("_of"), "sessions", "soc_gained")
    return (logged.join(of_hits, F.col("description").eqNullSafe(F.col("_of")), "left")
            .select("description", "faults", "connectors", F.coalesce("sessions", F.lit(0)).alias("sessions"), "soc_gained",
                    clean.alias("clean_soc_gained"))
            .withColumn("soc_lost", F.col("clean_soc_gained") - F.col("soc_gained")))


def trip_driving_profile(trips: DataFrame, frames: DataFrame) -> DataFrame:
    """Speed, alarms and harsh manoeuvres of every driven trip, from the frames its bus sent between real start and end.

    Trips without a real start or duration are left out; those without frames
    stay.  A frame sent during two overlapping trips counts for both.
    """
    driven = (latest_per_key(trips, ["IdViaje"], [c for c in trips.columns if c != "IdViaje"])
              .filter(F.col("InicioReal").isNotNull() & (F.col("DuracionReal") > 0))
              .select(F.col("IdViaje").alias("trip_id"), F.col("Fecha").alias("day"), F.col("Conductor").alias("driver_id"),
                      F.col("Linea").alias("line"), F.col("Vehiculo").alias("vehicle_id"), F.col("InicioReal").alias("from_ts"),
                      F.timestamp_add("SECOND", F.col("DuracionReal"), F.col("InicioReal")).alias("to_ts")))
    sent = interval_join(frames.select("vehicle_id", "read_ts", "feed", "speed"), driven, ["vehicle_id"], "read_ts", "from_ts", "to_ts",
                         ["trip_id"])
    found = sent.groupBy("trip_id").agg(
        F.count(F.lit(1)).alias("frames"), F.avg(F.when(F.col("feed") == "P20", F.col("speed"))).alias("mean_speed"),
        F.max("speed").alias("max_speed"), F.count_if(F.col("feed").startswith("ALA")).alias("alarms"),
        F.count_if(F.col("feed").isin("ALA1", "ALA2")).alias("harsh"), F.count_if(F.col("feed") == "ALA3").alias("speeding"))
    counts = ["frames", "alarms", "harsh", "speeding"]
    return driven.join(found, "trip_id", "left").fillna(0, counts).select(
        "trip_id", "day", "driver_id", "line", "frames", "mean_speed", "max_speed", "alarms", "harsh", "speeding")


def headway_regularity_job(spark: SparkSession, root: str) -> DataFrame:
    return headway_regularity(activity_timeline(Tables(spark, root).bus_activity))


def driver_monthly_record_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    records = t.feed_records.filter(F.col("driver_incidents").isNotNull())
    return driver_monthly_record(t.trips, records.select("driver_incidents.*"))


def charger_fault_impact_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return charger_fault_impact(t.charger_faults, sessions(t.charge_sessions))


def trip_driving_profile_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return trip_driving_profile(t.trips, frames_of(t.telemetry_frames))
