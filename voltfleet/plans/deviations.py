"""Service deviations: planned dispatches that were cancelled, run short or
added, per day and line, with the day's regulatory actions and upheld driver
incidents alongside."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.aggregates import latest_per_key
from ..sources.tables import Tables, feed
from .operations import activity_timeline
from .scorecard import current_cases
from .service import INCIDENT_KINDS

# Regulatory actions of the dispatch system, as pivoted columns.
ACTIONS = {"Vuelta corta": "short_turns", "Salida anticipada": "early_departures", "Expresado": "expressed",
           "Retoma en via": "resumed_en_route", "Cambio de ruta": "route_changes"}


def main_lines(timeline: DataFrame) -> DataFrame:
    """Each bus-day's line with the most stop arrivals (ties: greatest line)."""
    counts = timeline.groupBy("bus_code", "day", "line").agg(F.count(F.lit(1)).alias("_n"))
    return latest_per_key(counts, ["bus_code", "day"], ["_n", "line"]).select("bus_code", "day", "line")


def service_deviations(dispatch: DataFrame, timeline: DataFrame, incidents: DataFrame, short_tolerance: float = 0.05,
                       actions: dict[str, str] | None = None) -> DataFrame:
    """One row per day and line with a dispatch, a regulatory action or an upheld incident.

    Dispatches and incidents belong to the main line of their bus that day, or
    to a null line if it is unknown.
    """
    actions = actions or ACTIONS
    lines = main_lines(timeline)
    cur = current_cases(dispatch, "IdFaseV").filter(
        ~F.coalesce(F.lower("Cumplimiento") == "descartado", F.lit(False)))
    planned, done = F.col("KmProgramado"), F.col("KmDefinitivo")
    kind = (F.when(F.lower("Cumplimiento") == "no cumplido", "cancelled")
            .when(planned.isNull() & (done > 0), "added")
            .when((done > 0) & (done < planned * (1 - short_tolerance)), "partial"))
    lost = F.when(kind.isin("cancelled", "partial"), F.greatest(planned - F.coalesce(done, F.lit(0.0)), F.lit(0.0)))
    d = cur.select(F.col("Vehiculo").alias("bus_code"), F.col("FechaViaje").alias("day"),
                   kind.alias("kind"), lost.alias("lost"), F.when(kind == "added", done).alias("added_km"))
    d = d.join(lines, ["bus_code", "day"], "left")
    per_line = d.groupBy("day", "line").agg(
        F.count(F.lit(1)).alias("dispatches"), F.count_if(F.col("kind") == "cancelled").alias("cancelled"),
        F.count_if(F.col("kind") == "partial").alias("partial"), F.count_if(F.col("kind") == "added").alias("added"),
        F.coalesce(F.sum("lost"), F.lit(0.0)).alias("km_lost"), F.coalesce(F.sum("added_km"), F.lit(0.0)).alias("km_added"))
    regulated = timeline.filter(F.col("regulatory_action").isNotNull()).groupBy("day", "line").agg(
        *[F.count_if(F.col("regulatory_action") == a).alias(c) for a, c in actions.items()],
        F.count_if(~F.col("regulatory_action").isin(*actions)).alias("other_actions"))
    upheld = (incidents.filter((F.col("Procede") == "SI") & F.col("TipoNovedad").isin(*INCIDENT_KINDS.values())).dropDuplicates(["IdNovedad"])
              .select(F.col("Vehiculo").alias("bus_code"), F.col("Fecha").alias("day"), "TipoNovedad").join(lines, ["bus_code", "day"], "left")
              .groupBy("day", "line").agg(*[F.count_if(F.col("TipoNovedad") == k).alias(c) for c, k in INCIDENT_KINDS.items()]))
    both = per_line.unionByName(regulated, allowMissingColumns=True).unionByName(upheld, allowMissingColumns=True)
    return both.groupBy("day", "line").agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in both.columns if c not in ("day", "line")])


def service_deviations_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return service_deviations(t.dispatch_cases, activity_timeline(t.bus_activity), feed(t.feed_records, "driver_incidents"))
