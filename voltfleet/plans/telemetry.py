"""On-board telemetry: typed frames, latency, radio shadows and feed health.

Raw frames carry their feed and receipt date only in the landed file name
(``yyyyMMdd_FEED``), times as day-first text and coordinates as text.  The
typed frame table is the base of every telemetry job; it is deduplicated with
a distinct over the whole raw row.
"""

from __future__ import annotations

import datetime as dt
from typing import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.numeric import ratio
from ..functions.text import blank_to_null
from ..functions.time import parse_day_first, whole_seconds_between
from ..operators.windows import carry_last, mark_starts, time_bucket
from ..sources.tables import Tables

FRAME_COLUMNS = [
    "vehicle_id", "route_id", "read_ts", "sent_ts", "day", "feed", "file_date",
    "latitude", "longitude", "event_code", "alarm_code", "alarm_level",
    "anomaly_code", "acceleration", "speed", "brake_wear_pct", "on_board",
    "alighting", "boarding",
]

# Tasks that drop repeats for each task that reads, as far as rows can be dealt out to so many without holding them.
DISTINCT_TASKS_PER_READ = 16
# The fewest for each task that reads, however large the table: each then holds at most about half a file split.
LEAST_DISTINCT_TASKS_PER_READ = 2


def feed_of(archivo: str | Column = "archivo") -> Column:
    """Feed code: the file name's text after its first underscore."""
    a = F.col(archivo) if isinstance(archivo, str) else archivo
    return F.when(F.instr(a, "_") > 0, F.regexp_extract(a, r"^[^_]*_(.*)$", 1))


def file_date_of(archivo: str | Column = "archivo") -> Column:
    """Receipt date from the file name's leading ``yyyyMMdd``."""
    a = F.col(archivo) if isinstance(archivo, str) else archivo
    return F.try_to_date(F.substring(a, 1, 8), "yyyyMMdd")


def coordinate(field: str) -> Column:
    """Coordinate text as double; blank text or a null struct gives null."""
    return blank_to_null(F.col("localizacionVehiculo")[field]).try_cast("double")


def typed(raw: DataFrame) -> DataFrame:
    """Type raw frames (no dedup): times, feed, file date, coordinates.

    ``read_ts`` is null for rows whose read time does not parse.
    """
    return raw.select(
        F.col("idVehiculo").alias("vehicle_id"),
        blank_to_null("idRuta").alias("route_id"),
        parse_day_first("fechaHoraLecturaDato").alias("read_ts"),
        parse_day_first("fechaHoraEnvioDato").alias("sent_ts"),
        F.to_date(parse_day_first("fechaHoraLecturaDato")).alias("day"),
        feed_of().alias("feed"),
        file_date_of().alias("file_date"),
        coordinate("latitud").alias("latitude"),
        coordinate("longitud").alias("longitude"),
        F.col("codigoEvento").alias("event_code"),
        F.col("codigoAlarma").alias("alarm_code"),
        F.col("nivelAlarma").alias("alarm_level"),
        F.col("codigoComportamientoAnomalo").alias("anomaly_code"),
        F.col("aceleracionVehiculo").alias("acceleration"),
        F.col("velocidadVehiculo").alias("speed"),
        F.col("estadoDesgasteFrenos").alias("brake_wear_pct"),
        F.col("estimacionOcupacionAbordo").alias("on_board"),
        F.col("estimacionOcupacionBajan").alias("alighting"),
        F.col("estimacionOcupacionSuben").alias("boarding"),
    )


def distinct_tasks(raw: DataFrame) -> int:
    """Number of tasks that repeated frames are dropped in.

    It follows the number of reading tasks, but stays within
    ``spark.shuffle.sort.bypassMergeThreshold``: up to there a reading task
    writes each row straight to its target's file, beyond it the task holds
    the rows of its whole file split in memory to sort them by target.  Only
    very large tables go beyond it, as the tasks that drop repeats would
    otherwise hold more than that.
    """
    reads = raw.rdd.getNumPartitions()
    unsorted = int(raw.sparkSession.conf.get("spark.shuffle.sort.bypassMergeThreshold", "200"))
    return max(1, LEAST_DISTINCT_TASKS_PER_READ * reads, min(DISTINCT_TASKS_PER_READ * reads, unsorted))


def load_frames(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed, deduplicated frames and the quarantine of unparseable rows.

    Resent frames are exact repeats of a raw row (same file included), so the
    distinct runs on the raw row before typing.  Rows are dealt out by bus and
    read time first: repeats are rare, so combining them while reading would
    only hold every wide row of a file split in memory.
    """
    distinct_raw = raw.repartition(distinct_tasks(raw), "idVehiculo", "fechaHoraLecturaDato").distinct()
    frames = typed(distinct_raw)
    good = frames.filter(F.col("read_ts").isNotNull())
    quarantine = distinct_raw.filter(parse_day_first("fechaHoraLecturaDato").isNull())
    return good, quarantine


def frames_of(raw: DataFrame) -> DataFrame:
    return load_frames(raw)[0]


def materialized_frames(raw: DataFrame, feeds: Sequence[str] | None = None) -> DataFrame:
    """Typed, deduplicated frames (optionally of some feeds only), written
    once to the session's checkpoint folder.

    Jobs that read the frames in several branches (one per alarm feed, plus
    the passes of the ordered operators) then scan this copy instead of
    re-running the raw scan and the dedup shuffle for every branch.
    """
    f = frames_of(raw if not feeds else raw.filter(feed_of().isin(*feeds)))
    return f.checkpoint(eager=True)


def spread_for_write(frames: DataFrame, files_per_partition: int = 8) -> DataFrame:
    """Group rows by (day, feed) for a partitioned write, with each partition
    split over ``files_per_partition`` writers by a hash of bus and read time,
    and over more where a writer would get too much, so that no task has to
    sort a whole hot feed-day."""
    salt = F.pmod(F.xxhash64("vehicle_id", "read_ts"), F.lit(files_per_partition))
    return frames.withColumn("_writer", salt).hint("rebalance", "day", "feed", "_writer").drop("_writer")


def write_frames(frames: DataFrame, path: str, files_per_partition: int = 8) -> None:
    """Write typed frames partitioned by day and feed."""
    (spread_for_write(frames, files_per_partition).write.mode("overwrite").option("partitionOverwriteMode", "static")
     .partitionBy("day", "feed").parquet(path))


def parsed_raw(raw: DataFrame) -> DataFrame:
    """Typed raw rows whose two times parse, repeats kept (as latency counts them)."""
    return typed(raw).filter(F.col("read_ts").isNotNull() & F.col("sent_ts").isNotNull())


def latency_stats(raw: DataFrame, window_s: int = 5) -> DataFrame:
    """Per feed and day: frames, frames within ``window_s`` of latency, share,
    and the extreme read-minus-send differences in whole seconds."""
    f = parsed_raw(raw).withColumn("d", whole_seconds_between("sent_ts", "read_ts"))
    return (f.groupBy("feed", "day").agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("d").between(-window_s, window_s)).alias("within_5s"),
        F.max("d").alias("max_diff_s"), F.min("d").alias("min_diff_s"))
        .select("feed", "day", "total", "within_5s",
                ratio("within_5s", "total").alias("share"), "max_diff_s", "min_diff_s"))


def coverage_shadows(raw: DataFrame, min_delay_s: int = 5, bin_s: int = 10) -> DataFrame:
    """P20 frames sent over ``min_delay_s`` late with a positive latitude, binned."""
    f = (parsed_raw(raw).filter(F.col("feed") == "P20")
         .withColumn("delay_s", whole_seconds_between("read_ts", "sent_ts"))
         .filter((F.col("delay_s") > min_delay_s) & (F.col("latitude") > 0)))
    return f.select("vehicle_id", "day", "route_id", "latitude", "longitude",
                    F.hour("read_ts").alias("hour"), "delay_s",
                    (F.floor(F.col("delay_s") / bin_s) * bin_s).cast("long").alias("bin"))


MAIN_FEEDS = ["P20", "P60", "EV1", "EV19", "ALA2", "ALA3"]


def feed_counts_wide(frames: DataFrame, feeds: Sequence[str] = MAIN_FEEDS) -> DataFrame:
    """Daily frames per bus with one count column per main feed."""
    aggs = [F.count_if(F.col("feed") == f).alias(f.lower()) for f in feeds]
    aggs.append(F.count_if(~F.col("feed").isin(*feeds) | F.col("feed").isNull()).alias("other_feeds"))
    aggs.append(F.count(F.lit(1)).alias("total"))
    return frames.groupBy("vehicle_id", "day").agg(*aggs)


def late_frame_top_buses(frames: DataFrame, n: int = 10, min_frames: int = 100,
                         late_s: int = 5) -> DataFrame:
    """The ``n`` buses with the highest share of late P20 frames (a top-k report)."""
    per_bus = (frames.filter(F.col("feed") == "P20")
               .withColumn("late", whole_seconds_between("read_ts", "sent_ts") > late_s)
               .groupBy("vehicle_id")
               .agg(F.count(F.lit(1)).alias("frames"), F.count_if("late").alias("late_frames"))
               .filter(F.col("frames") >= min_frames)
               .withColumn("share", ratio("late_frames", "frames")))
    top = per_bus.orderBy(F.desc("share"), F.desc("frames"), F.asc("vehicle_id")).limit(n)
    w = Window.orderBy(F.desc("share"), F.desc("frames"), F.asc("vehicle_id"))
    return top.select(F.row_number().over(w).alias("rank"), "vehicle_id", "frames",
                      "late_frames", "share")


def route_change_runs(frames: DataFrame, bucket_seconds: int | None = 3600) -> DataFrame:
    """Runs of consecutive P20 frames showing the same route, per bus and day."""
    p20 = frames.filter(F.col("feed") == "P20").select("vehicle_id", "day", "read_ts",
                                                      "sent_ts", "route_id")
    order = ["read_ts", "sent_ts", "route_id"]
    bucket = time_bucket("read_ts", bucket_seconds) if bucket_seconds else None
    marked = mark_starts(p20, ["vehicle_id", "day"], order,
                         lambda prev: ~prev["route_id"].eqNullSafe(F.col("route_id")),
                         ["route_id"], "run_key", bucket=bucket)
    runs = marked.groupBy("vehicle_id", "day", "run_key").agg(
        F.min("read_ts").alias("first_ts"), F.max("read_ts").alias("last_ts"),
        F.count(F.lit(1)).alias("frames"))
    w = Window.partitionBy("vehicle_id", "day").orderBy("run_key")
    return runs.select("vehicle_id", "day", F.row_number().over(w).alias("run"),
                       F.col("run_key.route_id").alias("route_id"),
                       "first_ts", "last_ts", "frames")


def position_forward_fill(frames: DataFrame, bucket_seconds: int | None = 3600) -> DataFrame:
    """Carry each bus's last known non-zero position forward in read order."""
    known = (F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
             & (F.col("latitude") > 0))
    base = frames.select("vehicle_id", "read_ts", "sent_ts", "feed", "latitude",
                         "longitude").withColumn("_known", known)
    bucket = time_bucket("read_ts", bucket_seconds) if bucket_seconds else None
    order = ["read_ts", "sent_ts", "feed", "latitude", "longitude"]
    filled = carry_last(base, ["vehicle_id"], order,
                        F.when(F.col("_known"), F.struct("latitude", "longitude")),
                        "_pos", bucket=bucket)
    return filled.select("vehicle_id", "read_ts", "sent_ts", "feed",
                         F.col("_pos.latitude").alias("latitude_filled"),
                         F.col("_pos.longitude").alias("longitude_filled"),
                         (~F.col("_known")).alias("filled"))


def empty_columns_by_feed(raw: DataFrame) -> DataFrame:
    """Per feed and raw column: non-null count and whether the column is dropped."""
    cols = [c for c in raw.columns]
    aggs = [F.count(F.col(c)).alias(f"c{i}") for i, c in enumerate(cols)]
    counts = raw.groupBy(feed_of().alias("feed")).agg(*aggs)
    stack = ", ".join(f"'{c}', c{i}" for i, c in enumerate(cols))
    return (counts.selectExpr("feed", f"stack({len(cols)}, {stack}) as (column_name, non_null)")
            .withColumn("dropped", F.col("non_null") == 0))


def frames_by_file_window(raw: DataFrame, as_of: dt.date, days: int = 30,
                          feeds: Sequence[str] | None = None) -> DataFrame:
    """Typed frames of the files received in ``[as_of - days, as_of - 1]``.

    The filter is on the file name only, so it is evaluated before the dedup
    shuffle and, on a table partitioned by receipt date, prunes whole files.
    """
    lo, hi = as_of - dt.timedelta(days=days), as_of - dt.timedelta(days=1)
    keep = file_date_of().between(F.lit(lo), F.lit(hi))
    # file names begin with the date: a plain range on the text lets Parquet skip row groups
    keep = keep & (F.col("archivo") >= lo.strftime("%Y%m%d")) & (F.col("archivo") < as_of.strftime("%Y%m%d"))
    if feeds:
        keep = keep & feed_of().isin(*feeds)
    return frames_of(raw.filter(keep)).select(*FRAME_COLUMNS)


def missing_file_dates(raw: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Per feed seen anywhere, the dates of ``[start, end]`` with no landed file."""
    landed = raw.select(feed_of().alias("feed"), file_date_of().alias("day")).distinct()
    period = F.sequence(F.lit(start), F.lit(end), F.expr("INTERVAL 1 DAY"))
    expected = (landed.select("feed").distinct().filter(F.col("feed").isNotNull())
                .withColumn("day", F.explode(period)))
    return expected.join(landed, ["feed", "day"], "left_anti")


# ----------------------------------------------------------------- jobs ---

def telemetry_load_job(spark: SparkSession, root: str) -> DataFrame:
    return frames_of(Tables(spark, root).telemetry_frames).select(*FRAME_COLUMNS)


def telemetry_latency_stats_job(spark: SparkSession, root: str) -> DataFrame:
    return latency_stats(Tables(spark, root).telemetry_frames)


def coverage_shadows_job(spark: SparkSession, root: str) -> DataFrame:
    return coverage_shadows(Tables(spark, root).telemetry_frames)


def feed_counts_wide_job(spark: SparkSession, root: str) -> DataFrame:
    return feed_counts_wide(frames_of(Tables(spark, root).telemetry_frames))


def late_frame_top_buses_job(spark: SparkSession, root: str) -> DataFrame:
    return late_frame_top_buses(frames_of(Tables(spark, root).telemetry_frames))


def route_change_runs_job(spark: SparkSession, root: str) -> DataFrame:
    return route_change_runs(frames_of(Tables(spark, root).telemetry_frames))


def position_forward_fill_job(spark: SparkSession, root: str) -> DataFrame:
    return position_forward_fill(frames_of(Tables(spark, root).telemetry_frames))


def empty_columns_by_feed_job(spark: SparkSession, root: str) -> DataFrame:
    return empty_columns_by_feed(Tables(spark, root).telemetry_frames)


def frames_by_file_window_job(spark: SparkSession, root: str) -> DataFrame:
    return frames_by_file_window(Tables(spark, root).telemetry_frames, dt.date(2024, 4, 1))


def missing_file_dates_job(spark: SparkSession, root: str) -> DataFrame:
    return missing_file_dates(Tables(spark, root).telemetry_frames,
                              dt.date(2024, 1, 1), dt.date(2024, 3, 31))
