"""Run control: service calendar, load audit, table sizes, due loads and the
on-time indicator of each load run."""

from __future__ import annotations

import datetime as dt
from typing import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.time import date_key, parse_day_first
from ..sources.tables import table_path, Tables, WAREHOUSE_FEEDS

# Public holidays of the first quarter of 2024 observed by the operator.
HOLIDAYS_2024Q1 = [dt.date(2024, 1, 1), dt.date(2024, 1, 8), dt.date(2024, 3, 25),
                   dt.date(2024, 3, 28), dt.date(2024, 3, 29)]


def calendar(spark: SparkSession, start: dt.date, end: dt.date,
             holidays: Sequence[dt.date] = HOLIDAYS_2024Q1,
             atypical: Sequence[dt.date] = ()) -> DataFrame:
    """Date spine with key, month start, ISO weekday, business and atypical flags."""
    days = F.when(F.lit(start) <= F.lit(end), F.sequence(F.lit(start), F.lit(end), F.expr("INTERVAL 1 DAY")))
    spine = spark.range(1).select(F.explode(days).alias("day"))
    weekday = F.weekday("day") + 1

    def listed(values: Sequence[dt.date]) -> Column:
        return F.col("day").isin(*[F.lit(v) for v in values]) if values else F.lit(False)

    return spine.select("day", date_key("day").alias("date_key"), F.trunc("day", "month").alias("month_start"),
                        weekday.alias("weekday"), ((weekday <= 5) & ~listed(holidays)).alias("business_day"),
                        listed(atypical).alias("atypical"))


def service_calendar(cal: DataFrame, activity: DataFrame) -> DataFrame:
    """The calendar with the number of buses that served each day."""
    served = activity.groupBy(F.col("Fecha").alias("day")).agg(F.count_distinct("CodigoBus").alias("buses"))
    return cal.join(served, "day", "left").fillna(0, ["buses"])


# Business-time column of each feed, as the load audit reports its newest date.
BUSINESS_DATE = {
    "telemetry_frames": lambda: F.to_date(parse_day_first("fechaHoraLecturaDato")),
    "bus_activity": lambda: F.col("Fecha"),
    "fleet": lambda: F.col("FechaEntrada"),
    "charge_sessions": lambda: F.to_date("StartAt"),
    "charger_faults": lambda: F.to_date("ErrorTimestamp"),
    "charging_polls": lambda: F.to_date("FechaActual"),
    "odometer_readings": lambda: F.to_date("ReadingDate"),
    "dispatch_cases": lambda: F.col("FechaViaje"),
    "breakdown_cases": lambda: F.col("FInicioDp"),
    "safety_cases": lambda: F.to_date("FechaReporte"),
    "conduct_cases": lambda: F.to_date("FechaNovedad"),
    "outages": lambda: F.to_date("DateCreated"),
}


AUDIT_COLUMNS = "table_name string, rows bigint, newest date, error string"


def audit_load(df: DataFrame, table: str, business_date: Column) -> DataFrame:
    """One audit row: table, row count and newest business date."""
    return df.agg(F.count(F.lit(1)).alias("rows"), F.max(business_date).alias("newest")).select(
        F.lit(table).alias("table_name"), "rows", "newest", F.lit(None).cast("string").alias("error"))


def audit_failure(spark: SparkSession, table: str, error: str) -> DataFrame:
    return spark.createDataFrame([(table, None, None, error)], AUDIT_COLUMNS)


def load_audit(spark: SparkSession, root: str, tables: Sequence[str] = WAREHOUSE_FEEDS) -> DataFrame:
    """Audit rows of every table load; a table that cannot be read in full reports its error.

    Each table is counted by itself, so a damaged file spoils no other row.
    """
    t = Tables(spark, root)
    out = None
    for name in tables:
        try:
            row = audit_load(getattr(t, name), name, BUSINESS_DATE[name]()).first()
            part = spark.createDataFrame([tuple(row)], AUDIT_COLUMNS)
        except Exception as exc:
            part = audit_failure(spark, name, str(exc).splitlines()[0])
        out = part if out is None else out.unionByName(part)
    return out


def table_sizes(spark: SparkSession, root: str, tables: Sequence[str] = WAREHOUSE_FEEDS) -> DataFrame:
    """Rows and stored bytes per table, largest first; sizes come from the file listing, so empty tables count too."""
    t = Tables(spark, root)
    out = None
    for name in tables:
        stored = (spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").load(table_path(root, name))
                  .agg(F.coalesce(F.sum("length"), F.lit(0)).alias("bytes")))
        part = getattr(t, name).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table_name"), "rows", stored.scalar().alias("bytes"))
        out = part if out is None else out.unionByName(part)
    return out.orderBy(F.desc("bytes"), F.asc("table_name"))


def catalogue_frame(spark: SparkSession, entries: Sequence[tuple[str, int, Sequence[int] | None]]) -> DataFrame:
    """Load catalogue rows (table_name, frequency in days, fixed days of month)."""
    rows = [(n, f, list(d) if d else None) for n, f, d in entries]
    return spark.createDataFrame(rows, "table_name string, frequency int, fixed_days array<int>")


# When each feed is due: (table, frequency in days, fixed days of the month).
LOAD_CATALOGUE = [
    *[(name, 1, None) for name in ("telemetry_frames", "bus_activity", "charge_sessions", "charger_faults", "charging_polls",
                                   "odometer_readings", "outages")],
    ("fleet", 7, None),
    *[(name, 0, [1, 15]) for name in ("dispatch_cases", "breakdown_cases", "safety_cases", "conduct_cases")],
]


def days_with_data(tables: Tables, names: Sequence[str]) -> DataFrame:
    """Each day on which a table has rows, by its business time (columns day, table_name)."""
    out = None
    for name in names:
        days = getattr(tables, name).select(BUSINESS_DATE[name]().alias("day"), F.lit(name).alias("table_name")).distinct()
        out = days if out is None else out.unionByName(days)
    return out


def expected_loads(cal: DataFrame, loaded: DataFrame,
                   entries: Sequence[tuple[str, int, Sequence[int] | None]] = LOAD_CATALOGUE) -> DataFrame:
    """Tables due per business day, and those of them that brought no data for it.

    Due are daily tables, those whose fixed days include the day of month, and
    other frequencies on Mondays.  The catalogue is a short parameter list
    evaluated per day as an array; ``loaded`` holds the days with data
    (``day, table_name``)."""
    cat = F.array(*[F.struct(F.lit(n).alias("name"), F.lit(f).alias("frequency"),
                             F.array(*[F.lit(x) for x in (d or [])]).cast("array<int>").alias("fixed"))
                    for n, f, d in entries])
    dom, monday = F.dayofmonth("day"), F.col("weekday") == 1

    def is_due(x: Column) -> Column:
        fixed = F.size(x["fixed"]) > 0
        return ((x["frequency"] == 1) | (fixed & F.array_contains(x["fixed"], dom))
                | (~fixed & (x["frequency"] != 1) & monday))

    days = cal.filter("business_day").withColumn(
        "tables", F.array_sort(F.transform(F.filter(cat, is_due), lambda x: x["name"])))
    found = loaded.groupBy("day").agg(F.collect_set("table_name").alias("_found"))
    missing = F.array_except("tables", F.coalesce("_found", F.array().cast("array<string>")))
    return days.join(found, "day", "left").select("day", F.size("tables").cast("long").alias("due"), "tables",
                                                  F.array_sort(missing).alias("missing"))


def freshness_indicator(runs: DataFrame, catalogue: DataFrame, cal: DataFrame) -> DataFrame:
    """Per load run, 1 / 0 / null on-time indicator (first matching rule wins)."""
    w = Window.partitionBy("table_name").orderBy("run_day")
    r = runs.withColumn("days_since_previous", F.datediff("run_day", F.lag("run_day").over(w)))
    r = r.join(catalogue, "table_name", "left")
    r = r.join(cal.select(F.col("day").alias("run_day"), "business_day"), "run_day", "left")
    business = F.coalesce("business_day", F.lit(False))
    fixed = F.col("fixed_days").isNotNull() & (F.size("fixed_days") > 0)
    ind = (F.when(F.col("error").isNotNull(), F.when(business, 0))
           .when(fixed, F.when(F.array_contains("fixed_days", F.dayofmonth("run_day")), 1).otherwise(0))
           .when(~business, F.lit(None))
           .when((F.col("frequency") == 1) | F.col("days_since_previous").isNull(), 1)
           .when(F.col("days_since_previous") <= F.col("frequency"), 1).otherwise(0))
    return r.select("table_name", "run_day", "error", "days_since_previous", ind.cast("int").alias("indicator"))


# ----------------------------------------------------------------- jobs ---

QUARTER = dt.date(2024, 1, 1), dt.date(2024, 3, 31)


def load_audit_job(spark: SparkSession, root: str) -> DataFrame:
    return load_audit(spark, root)


def table_sizes_job(spark: SparkSession, root: str) -> DataFrame:
    return table_sizes(spark, root)


def service_calendar_job(spark: SparkSession, root: str) -> DataFrame:
    return service_calendar(calendar(spark, *QUARTER), Tables(spark, root).bus_activity)


def expected_loads_job(spark: SparkSession, root: str) -> DataFrame:
    return expected_loads(calendar(spark, *QUARTER), days_with_data(Tables(spark, root), [name for name, _, _ in LOAD_CATALOGUE]))
