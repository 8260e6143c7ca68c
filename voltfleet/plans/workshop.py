"""Workshop facts: work orders, tires and lubricant samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.parse import int_list
from ..functions.text import blank_to_null, fold_accents, squish
from ..operators.aggregates import latest_per_key
from ..operators.joins import asof_join
from ..operators.reshape import inherit_from_parent
from ..sources.tables import Tables, feed

TASK = "ACTIVIDAD"

# Groups of lubricant analytes and the columns that measure them.
ANALYTES = {
    "lubricant": ["Viscosidad40C", "Viscosidad100C", "Oxidacion", "H2O"],
    "wear": ["Ag", "Al", "Cr", "Cu", "Fe", "Mo", "Ni", "Pb", "Sn", "Cd", "Ti"],
    "contaminant": ["K", "Na", "Si"],
    "additive": ["B", "Ba", "Ca", "Mg", "P", "Zn"],
}


def work_orders(orders: DataFrame, readings: DataFrame, fleet: DataFrame) -> DataFrame:
    """One row per work order, task or service, with the odometer when it was opened.

    Tasks take odometer, class and work type from their parent order where it
    has them, so their own value counts only as a fallback.  An odometer of 0 is unknown.
    ``odometer_at_opening`` is the bus's latest reading at or before the report.
    """
    rows = orders.dropDuplicates(["WoNum"]).select(
        F.col("WoNum").alias("order_id"), F.col("Parent").alias("parent_id"), F.col("WoClass").alias("order_class"),
        F.col("Status").alias("status"), F.col("AssetNum").alias("bus_code"), F.col("WorkType").alias("own_type"),
        squish("DescriptionClass").alias("own_class"), squish("DescriptionOt").alias("description"),
        F.when(F.col("LectOdom") != 0, F.col("LectOdom")).alias("own_odometer"), F.col("ReportDate").alias("reported"),
        F.col("StatusDate").alias("status_since"))
    parents = {"work_type": "own_type", "work_class": "own_class", "odometer": "own_odometer"}
    # only orders pass values on: on other rows the inheritable columns stay empty
    top = F.col("order_class") == "ORDENTRABAJO"
    rows = rows.withColumns({new: F.when(top, F.col(own)) for new, own in parents.items()})
    rows = rows.withColumn("_up", F.when(F.col("order_class") == TASK, F.col("parent_id")))
    rows = inherit_from_parent(rows, "order_id", "_up", list(parents))
    rows = rows.withColumns({new: F.coalesce(new, own) for new, own in parents.items()}).drop("_up", *parents.values())
    odometer = readings.filter((F.col("MeterName") == "ODOMETRO") & F.col("Reading").isNotNull()).select(
        F.col("AssetNum").alias("bus_code"), "ReadingDate", F.col("Reading").alias("odometer_at_opening"))
    rows = asof_join(rows, odometer, ["bus_code"], "reported", "ReadingDate", ["odometer_at_opening"],
                     tie=["odometer_at_opening"], bucket_seconds=None)
    return rows.join(fleet.select(F.col("CodigoBus").alias("bus_code"), F.col("IdEmpresa").alias("company_id")), "bus_code", "left")


def tire_facts(tires: DataFrame, movements: DataFrame, scrap: DataFrame, fleet: DataFrame) -> DataFrame:
    """One row per tire: stock data, where it was last seen, its tread and how much of it is used up.

    ``lives`` is the highest life in the tire's history; a scrapped tire keeps
    its last position and says when and why it was scrapped.
    """
    last = latest_per_key(movements.select("Codigo", "Fecha", "IdMovimiento", "Placa", "TipoInspeccion", "PosicionInicial", "PosicionFinal",
                                           "TipoEje", "Vida", "KmVida", "KmTotal", "ProfMasBaja", "Presion"),
                          ["Codigo"], ["Fecha", "IdMovimiento"])
    buses = fleet.select(F.col("Placa"), F.col("CodigoBus").alias("bus_code"))
    out = latest_per_key(scrap.select("Codigo", "FechaDescarte", "Motivo"), ["Codigo"], ["FechaDescarte", "Motivo"])
    used = (F.col("ProfOriginal") - F.col("ProfMasBaja")) / F.when(F.col("ProfOriginal") > F.col("ProfMinima"),
                                                                  F.col("ProfOriginal") - F.col("ProfMinima"))
    return (tires.join(last, "Codigo", "left").join(buses, "Placa", "left").join(out, "Codigo", "left").select(
        F.col("Codigo").alias("tire"), F.col("Dimension").alias("size"), F.col("Estado").alias("state"), F.array_max(int_list("HistoricoVidas")).alias("lives"),
        "bus_code", F.coalesce("PosicionFinal", "PosicionInicial").alias("wheel"), fold_accents("TipoEje").alias("axle"),
        F.col("TipoInspeccion").alias("last_movement"), F.col("Fecha").alias("last_seen"), F.col("KmVida").alias("km_life"),
        F.col("KmTotal").alias("km_total"), F.col("ProfMasBaja").alias("tread_mm"), F.col("Presion").alias("pressure"),
        used.alias("tread_used"), F.col("Precio").alias("price"), F.col("FechaDescarte").alias("scrapped_on"),
        F.initcap("Motivo").alias("scrap_reason")))


def tire_durability(tires: DataFrame, movements: DataFrame, scrap: DataFrame) -> DataFrame:
    """Kilometres of every stint of a tire's first life on one axle type, and the life to expect there.

    A stint runs while successive movements name the same axle type; its
    kilometres are those since the last reading before it, null without a
    reading of its own.  ``projected_km``
    extends the tire's wear to its least tread; ``axle_projected_km`` is the
    mean over the tires last seen on that axle type.  Scrapped tires report
    their stints but do not count towards the projection.
    """
    by_tire = Window.partitionBy("tire").orderBy("Fecha", "IdMovimiento")
    moves = (movements.filter((F.col("Vida") == 0) & F.col("TipoEje").isNotNull())
             .select(F.col("Codigo").alias("tire"), "IdMovimiento", "Fecha", fold_accents("TipoEje").alias("axle"), "KmTotal",
                     "KmVida", "MmVida"))
    new = (F.col("axle") != F.coalesce(F.lag("axle").over(by_tire), F.lit(""))).cast("int")
    stints = (moves.withColumn("_new", new).withColumn("stint", F.sum("_new").over(by_tire))
              .groupBy("tire", "stint").agg(F.first("axle").alias("axle"), F.min("Fecha").alias("from_ts"), F.max("Fecha").alias("to_ts"),
                                            F.max("KmTotal").alias("_km"), F.max("KmVida").alias("_life_km"), F.max("MmVida").alias("_life_mm")))
    in_order = Window.partitionBy("tire").orderBy("stint")
    stints = (stints.withColumn("km", F.col("_km") - F.coalesce(F.max("_km").over(in_order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)))
              .withColumn("_last", F.lead("stint").over(in_order).isNull()))
    depth = tires.select(F.col("Codigo").alias("tire"), (F.col("ProfOriginal") - F.col("ProfMinima")).alias("_depth"))
    gone = scrap.select(F.col("Codigo").alias("tire"), F.lit(True).alias("scrapped")).distinct()
    stints = (stints.join(depth, "tire", "left").join(gone, "tire", "left").withColumn("scrapped", F.coalesce("scrapped", F.lit(False)))
              .withColumn("projected_km", F.when(F.col("_last") & (F.col("_life_mm") > 0),
                                                 F.col("_life_km") / F.col("_life_mm") * F.col("_depth"))))
    per_axle = stints.filter(~F.col("scrapped")).groupBy("axle").agg(F.avg("projected_km").alias("axle_projected_km"))
    return stints.join(per_axle, "axle", "left").select("tire", "stint", "axle", "from_ts", "to_ts", "km", "scrapped",
                                                        "projected_km", "axle_projected_km")


def oil_analysis(samples: DataFrame) -> DataFrame:
    """One row per sample and analyte: its group, its value, and the sample's alert level (0 to 2).

    ``NotDetected`` is 0 and ``Detected`` is 1; unreadable results (a wet
    sample, blank text) are null.
    """
    groups = F.create_map(*[F.lit(x) for group, names in ANALYTES.items() for name in names for x in (name, group)])
    names = [name for group in ANALYTES.values() for name in group]
    level = F.array_position(F.array(F.lit("normal"), F.lit("precaucion"), F.lit("critico")), F.lower(fold_accents("Estado"))) - 1
    long = samples.withColumn("alert_level", F.when(level >= 0, level).cast("int")).unpivot(
        ["IdMuestra", "CodigoBus", "Componente", "FechaMuestreo", "FechaInforme", "alert_level"], names, "analyte", "_result")
    value = (F.when(F.col("_result") == "NotDetected", 0.0).when(F.col("_result").isin("Detected", "Detectado"), 1.0)
             .otherwise(blank_to_null("_result").try_cast("double")))
    return long.select(F.col("IdMuestra").alias("sample_id"), F.col("CodigoBus").alias("bus_code"),
                       F.col("Componente").alias("component"), F.col("FechaMuestreo").alias("sampled_on"),
                       F.col("FechaInforme").alias("reported_on"), "alert_level", F.element_at(groups, F.col("analyte")).alias("analyte_group"),
                       "analyte", value.alias("value"))


# ----------------------------------------------------------------- jobs ---

def work_orders_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return work_orders(t.maintenance_orders, t.odometer_readings, t.fleet)


def tire_facts_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    records = t.feed_records
    return tire_facts(*[feed(records, name) for name in ("tires", "tire_movements", "tire_scrap")], t.fleet)


def tire_durability_job(spark: SparkSession, root: str) -> DataFrame:
    records = Tables(spark, root).feed_records
    return tire_durability(*[feed(records, name) for name in ("tires", "tire_movements", "tire_scrap")])


def oil_analysis_job(spark: SparkSession, root: str) -> DataFrame:
    return oil_analysis(feed(Tables(spark, root).feed_records, "oil_samples"))
