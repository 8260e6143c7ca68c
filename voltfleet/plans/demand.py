"""Fare demand: de-duplicated validations per travel day and vehicle."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fare_demand(validations: DataFrame) -> DataFrame:
    """Validations (vehicle, ts, fare) per day and vehicle, plus day totals
    (vehicle null) with the distinct vehicle count.  Repeated uploads of the
    same validation count once.  One rollup pass computes both levels."""
    v = validations.select("vehicle", "ts", "fare").distinct().withColumn("day", F.to_date("ts"))
    g = (v.rollup("day", "vehicle")
         .agg(F.count(F.lit(1)).alias("validations"), F.sum("fare").alias("revenue"),
              F.count_distinct("vehicle").alias("vehicles"), F.grouping_id().alias("_g")))
    keep = ((F.col("_g") == 0) & F.col("vehicle").isNotNull()) | (F.col("_g") == 1)
    return g.filter(keep).select("day", "vehicle", "validations", "revenue", "vehicles")
