"""Passenger journeys between the stops of a line, estimated from the counts at the doors."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import Tables
from .operations import activity_timeline, attribute_to_timeline
from .telemetry import frames_of

_RIDES = "struct<aboard: array<struct<origin: string, n: double>>, rides: array<struct<origin: string, destination: string, n: double>>>"


def _serve_stop(trip: Column, stop: Column) -> Column:
    """Let passengers alight at a stop, shared over the stops where those on board got on, then board."""
    on_board = F.aggregate(trip["aboard"], F.lit(0.0), lambda total, group: total + group["n"])
    share = F.when(on_board > 0, F.least(stop["alighting"] / on_board, F.lit(1.0))).otherwise(0.0)
    rode = F.transform(trip["aboard"], lambda g: F.struct(
        g["origin"].alias("origin"), stop["stop"].alias("destination"), (g["n"] * share).alias("n")))
    stay = F.transform(trip["aboard"], lambda g: F.struct(g["origin"].alias("origin"), (g["n"] * (1 - share)).alias("n")))
    boarded = F.array(F.struct(stop["stop"].alias("origin"), stop["boarding"].alias("n")))
    return F.struct(F.concat(stay, boarded).alias("aboard"), F.concat(trip["rides"], F.filter(rode, lambda r: r["n"] > 0)).alias("rides"))


def passenger_flows(frames: DataFrame, timeline: DataFrame, least: float = 0.0001) -> DataFrame:
    """Passengers per line, direction, origin and destination, summed over all trips."""
    counts = frames.filter(F.col("feed") == "EV1").select("vehicle_id", "day", "read_ts", "alighting", "boarding")
    trip = ["line", "direction", "trip"]
    placed = attribute_to_timeline(counts, timeline, "vehicle_id", "read_ts", [*trip, "arrival_ts", "stop"], how="inner")
    stops = placed.groupBy("vehicle_id", "day", *trip, "arrival_ts", "stop").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).cast("double").alias(c) for c in ("alighting", "boarding")])
    trips = stops.groupBy("vehicle_id", "day", *trip).agg(
        F.sort_array(F.collect_list(F.struct("arrival_ts", "stop", "alighting", "boarding"))).alias("stops"))
    empty = F.struct(F.array().alias("aboard"), F.array().alias("rides")).cast(_RIDES)
    rides = trips.select("line", "direction", F.explode(F.aggregate("stops", empty, _serve_stop)["rides"]).alias("r"))
    return (rides.groupBy("line", "direction", "r.origin", "r.destination").agg(F.sum("r.n").alias("passengers"))
            .filter(F.col("passengers") >= least))


def passenger_flows_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return passenger_flows(frames_of(t.telemetry_frames), activity_timeline(t.bus_activity))
