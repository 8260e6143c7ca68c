"""Asset dimension and incrementally loaded hourly series."""

from __future__ import annotations

import datetime as dt
from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import company_id, title_case
from ..functions.time import at_midnight


def asset_dimension(fleet: DataFrame, specs: DataFrame, attributes: Sequence[str], as_of: dt.date,
                    warranty_years: int = 5) -> DataFrame:
    """One row per bus with its specification attributes as columns, numeric
    code, company, warranty end and age.  ``specs`` holds attribute-value rows
    (asset_code, attribute, value); the pivot lists its attributes up front so
    Spark needs no extra pass to discover them."""
    wide = specs.groupBy("asset_code").pivot("attribute", list(attributes)).agg(F.max("value"))
    digits = F.regexp_replace("CodigoBus", r"\D", "").try_cast("long")
    entry = F.col("FechaEntrada")
    warranty_end = F.date_sub(F.add_months(entry, 12 * warranty_years), 1)
    base = fleet.select(
        F.col("idVehiculo").alias("bus_id"), F.col("CodigoBus").alias("asset_code"), digits.alias("code_number"),
        F.upper(F.trim("Placa")).alias("plate"), company_id("Empresa").alias("company_id"),
        title_case("Empresa").alias("company"), entry.alias("entry_date"), warranty_end.alias("warranty_end"),
        (F.lit(as_of) <= warranty_end).alias("in_warranty"),
        F.floor(F.months_between(F.lit(as_of), entry) / 12).cast("int").alias("age_years"),
        (F.col("Estado") == "ACTIVO").alias("active"))
    return base.join(wide, "asset_code", "left")


def hourly_long(wide: DataFrame, ids: Sequence[str], day: str = "day", prefix: str = "hora",
                hours: int = 24) -> DataFrame:
    """Wide hour columns (``hora0`` .. ``hora23``) to one row per hour; nulls kept."""
    cols = [f"{prefix}{h}" for h in range(hours)]
    long = wide.unpivot([*ids, day], cols, "hour_col", "value")
    hour = F.regexp_extract("hour_col", rf"^{prefix}(\d+)$", 1).cast("int")
    return long.select(*ids, day, hour.alias("hour"),
                       F.timestamp_add("HOUR", hour, at_midnight(day)).alias("hour_ts"), "value")


def load_after_last_day(rows: DataFrame, target: DataFrame, series: str, day: str = "day") -> DataFrame:
    """Rows of days after each series' last loaded day in ``target``; a series
    the target has never seen loads whole."""
    last = target.groupBy(series).agg(F.max(day).alias("_last"))
    j = rows.join(last, series, "left")
    return j.filter(F.col("_last").isNull() | (F.col(day) > F.col("_last"))).drop("_last")
