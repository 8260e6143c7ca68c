"""The streaming jobs and the readers of their output tables."""

from __future__ import annotations

import datetime as dt
from itertools import groupby
from operator import attrgetter
from typing import Iterable, Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupStateTimeout

from ..functions.time import epoch, epoch_micros, parse_day_first, seconds_between
from ..operators.aggregates import first_non_null, latest_per_key
from ..operators.seen_rows import SeenRows
from ..operators.warehouse import PartTable
from ..plans.telemetry import FRAME_COLUMNS, file_date_of, spread_for_write, typed
from ..sources.tables import SCHEMAS


def event_time(c: str) -> F.Column:
    """Watermark column for a wall-clock time: a ``timestamp`` whose instant is
    the wall clock read as UTC, so windows and watermarks do not depend on the
    session time zone."""
    return F.timestamp_micros(epoch_micros(c))


def wall_clock_of(c: F.Column) -> F.Column:
    """Back from an ``event_time`` instant to the wall-clock ``timestamp_ntz``."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(c), epoch())


def _source(spark: SparkSession, table: str, path: str, max_files: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(SCHEMAS[table])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path)


def _run(writer) -> None:
    """Process all landed input once, then stop."""
    q = writer.trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


# ------------------------------------------------------- telemetry ingest --

def ingest_telemetry(spark: SparkSession, src: str, out: str, checkpoint: str,
                     max_files: int | None = None, files_per_partition: int = 2) -> None:
    """Type landed frame files once each; unparseable rows go to the quarantine.

    Every micro-batch writes to its own ``batch=<id>`` folder with overwrite, so
    a batch replayed after a failure replaces its own output instead of adding
    to it (exactly-once effect with a plain Parquet sink).  Rows that an earlier
    batch has stored are left out; they are looked up by receipt date.
    """
    raw = _source(spark, "telemetry_frames", src, max_files)
    seen = SeenRows(spark, f"{out}/seen")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        fresh = seen.unseen(batch, file_date_of(), batch_id).persist()
        frames = typed(fresh).filter(F.col("read_ts").isNotNull()).select(*FRAME_COLUMNS)
        bad = fresh.filter(parse_day_first("fechaHoraLecturaDato").isNull())
        (spread_for_write(frames, files_per_partition).write.mode("overwrite").partitionBy("day", "feed")
         .parquet(f"{out}/frames/batch={batch_id:09d}"))
        bad.write.mode("overwrite").parquet(f"{out}/quarantine/batch={batch_id:09d}")
        seen.add(fresh, file_date_of(), batch_id)
        fresh.unpersist()

    _run(raw.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint))


def read_ingested_frames(spark: SparkSession, out: str) -> DataFrame:
    """The stored frames."""
    schema = ", ".join(f"{c} {t}" for c, t in _FRAME_TYPES)
    return spark.read.schema(schema).option("basePath", f"{out}/frames").parquet(f"{out}/frames").select(*[c for c, _ in _FRAME_TYPES])


_FRAME_TYPES = [
    ("vehicle_id", "string"), ("route_id", "string"), ("read_ts", "timestamp_ntz"),
    ("sent_ts", "timestamp_ntz"), ("day", "date"), ("feed", "string"), ("file_date", "date"),
    ("latitude", "double"), ("longitude", "double"), ("event_code", "string"), ("alarm_code", "string"),
    ("alarm_level", "string"), ("anomaly_code", "int"), ("acceleration", "double"), ("speed", "double"),
    ("brake_wear_pct", "double"), ("on_board", "int"), ("alighting", "int"), ("boarding", "int"),
]


# ------------------------------------------------------- session dedup -----

def dedup_sessions(spark: SparkSession, src: str, out: str, checkpoint: str,
                   horizon: str = "15 days") -> None:
    """Drop repeated transactions of overlapping API re-reads; state is kept
    only for ``horizon`` of event time (start time)."""
    s = _source(spark, "charge_sessions", src)
    d = (s.withColumn("_event", event_time("StartAt")).withWatermark("_event", horizon)
         .dropDuplicatesWithinWatermark(["TransactionId"]))
    rows = d.select(F.col("TransactionId").alias("transaction_id"), F.col("StartAt").alias("start_utc"),
                    F.col("EndAt").alias("end_utc"), F.col("InitialSoCPercent").alias("initial_soc"),
                    F.col("EndSoCPercent").alias("end_soc"), F.col("EnergyDeliveredKWh").alias("energy_kwh"),
                    F.col("ModuleId").alias("module_id"), F.col("VehicleInfo").alias("vehicle_info"))
    _run(rows.writeStream.format("parquet").option("path", out).option("checkpointLocation", checkpoint)
         .outputMode("append"))


# ------------------------------------------------------- hourly counts -----

def hourly_frame_counts(spark: SparkSession, src: str, out: str, checkpoint: str,
                        horizon_days: int = 3, clock_skew: str = "1 hour", late_s: float = 5.0) -> None:
    """Frames per feed, hour of read time and bus, accepting frames sent up to
    ``horizon_days`` after they were read.

    Counts are kept per bus while a day can still change, so that the
    distinct-bus count of an hour is exact; each batch rewrites only the days it
    brings news of.  Days behind the watermark are folded into one row per feed
    and hour.  The watermark delay adds ``clock_skew`` because units may stamp
    a send time slightly before the read time.
    """
    raw = _source(spark, "telemetry_frames", src)
    t = typed(raw).filter(F.col("read_ts").isNotNull() & F.col("sent_ts").isNotNull())
    lag_s = seconds_between("read_ts", "sent_ts")
    t = t.filter(lag_s <= horizon_days * 86_400).withColumn("_late", lag_s > late_s)
    ev = (t.withColumn("_event", event_time("read_ts"))
          .withWatermark("_event", f"{horizon_days} days {clock_skew}"))
    agg = ev.groupBy("feed", F.window("_event", "1 hour"), "vehicle_id").agg(
        F.count(F.lit(1)).alias("frames"), F.count_if("_late").alias("late_frames"))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        news = batch.select("feed", wall_clock_of(F.col("window.start")).alias("hour_start"), "vehicle_id", "frames",
                            F.lit(1).cast("long").alias("vehicles"), "late_frames").persist()
        _merge_hours(hourly_counts_table(batch.sparkSession, out), news, batch_id, horizon_days + 2)
        news.unpersist()

    _run(agg.writeStream.outputMode("update").foreachBatch(write_batch).option("checkpointLocation", checkpoint))


def hourly_counts_table(spark: SparkSession, out: str) -> PartTable:
    """Counts per feed and hour by day: per bus while the day is open, afterwards in one row without a bus."""
    return PartTable(spark, out, T.StructType.fromDDL(
        "feed string, hour_start timestamp_ntz, vehicle_id string, frames long, vehicles long, late_frames long"))


def _merge_hours(table: PartTable, news: DataFrame, batch_id: int, open_days: int) -> None:
    """Put a batch's new counts in place of the stored ones and fold the days that closed since the last batch.

    Spark still accepts rows behind the newest watermark for one batch, so a
    day closes by the newest day stored before this batch.
    """
    day = F.to_date("hour_start")
    first, last = [dt.date.fromisoformat(newest) - dt.timedelta(days=open_days) if newest else dt.date(1900, 1, 1)
                   for newest in table.newest_parts(batch_id - 1, batch_id)]
    closing = (day > F.lit(first)) & (day <= F.lit(last))
    changed = news.select(day.alias("_day")).distinct()
    stored = table.read(before=batch_id).withColumn("_day", day)
    touched = stored.filter(closing).unionByName(stored.filter(~closing).join(changed, "_day", "left_semi")).drop("_day")
    keys = ["feed", "hour_start", "vehicle_id"]
    counts = latest_per_key(touched.withColumn("_new", F.lit(0)).unionByName(news.withColumn("_new", F.lit(1))), keys, ["_new"])
    bus = F.when(~closing, F.col("vehicle_id"))
    folded = counts.groupBy("feed", "hour_start", bus.alias("vehicle_id")).agg(
        *[F.sum(c).alias(c) for c in ("frames", "vehicles", "late_frames")])
    table.write(folded, day, version=batch_id)


def read_hourly_counts(spark: SparkSession, out: str) -> DataFrame:
    return hourly_counts_table(spark, out).read().groupBy("feed", "hour_start").agg(
        *[F.sum(c).alias(c) for c in ("frames", "vehicles", "late_frames")])


# ------------------------------------------------------- fault episodes ----

def fault_episode_stream(spark: SparkSession, src: str, out: str, checkpoint: str,
                         gap_s: int = 3600, hold_back: str = "2 days") -> None:
    """Charger fault episodes per connector and description, each published
    once after it closed (no event for ``gap_s``) plus the hold-back."""
    f = _source(spark, "charger_faults", src)
    e = (f.withColumn("_event", event_time("ErrorTimestamp")).withWatermark("_event", hold_back)
         .dropDuplicatesWithinWatermark(["Id"])
         .withColumn("_tx", F.when(F.trim("TransactionId") != "", F.col("TransactionId"))))
    order = F.struct("ErrorTimestamp", "Id")
    agg = e.groupBy("ChargeboxAlias", "ConnectorId", "ErrorDescription",
                    F.session_window("_event", f"{gap_s} seconds")).agg(
        F.min("ErrorTimestamp").alias("start_ts"), F.max("ErrorTimestamp").alias("end_ts"),
        F.count(F.lit(1)).alias("errors"), first_non_null("ErrorAlarm", order).alias("alarm"),
        first_non_null("ErrorSource", order).alias("source"),
        first_non_null("VendorErrorCode", order).alias("vendor_code"),
        first_non_null("_tx", order).alias("transaction_id"))
    rows = agg.select(
        F.col("ChargeboxAlias").alias("charger"), F.col("ConnectorId").alias("connector_id"),
        F.col("ErrorDescription").alias("description"), "start_ts", "end_ts",
        seconds_between("start_ts", "end_ts").alias("downtime_s"), "errors", "alarm", "source",
        "vendor_code", "transaction_id")
    _run(rows.writeStream.format("parquet").option("path", out).option("checkpointLocation", checkpoint)
         .outputMode("append"))


# ------------------------------------------------------- latest state ------

STATE_COLUMNS = ["bus_id", "poll_ts", "dispenser", "bay", "state", "soc", "target_soc", "odometer"]


def vehicle_states(spark: SparkSession, out: str) -> PartTable:
    """The table of newest polls, one row per bus."""
    return PartTable(spark, out, T.StructType.fromDDL(
        "bus_id long, poll_ts timestamp_ntz, dispenser string, bay string, state string, soc int, target_soc int, odometer long"))


def latest_vehicle_state(spark: SparkSession, src: str, out: str, checkpoint: str) -> None:
    """Keep the newest poll per bus: each batch rewrites only the hash buckets of the buses it brings news of."""
    newest = _source(spark, "charging_polls", src).groupBy("idVehiculo").agg(F.max_by(
        F.struct("FechaActual", "Dispensador", "Bahia", "estado", "SOCActual", "SOCObjetivo", "kilometrosOdometro"),
        F.col("FechaActual")).alias("r"))
    rows = newest.select("idVehiculo", "r.*").toDF(*STATE_COLUMNS)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        vehicle_states(batch.sparkSession, out).merge_latest(batch, ["bus_id"], ["poll_ts"], version=batch_id)

    _run(rows.writeStream.outputMode("update").foreachBatch(write_batch).option("checkpointLocation", checkpoint))


# ------------------------------------------------------- charge states -----

CHARGE_STATE_SCHEMA = ("bus_id long, night date, poll_ts timestamp_ntz, raw_state string, state string, "
                       "soc int, target_soc int, dispenser string, bay string, connected boolean")
_MEMORY_SCHEMA = "nights array<struct<night date, state string, dispenser string, bay string, last_ts timestamp_ntz>>"

FINISHED, CHARGING, STOPPED, DISCONNECTED, FAILED = "Finalizado", "Cargando", "Detenido", "Desconectado", "Fallo carga"


def _reached(soc, target) -> bool:
    return soc is not None and target is not None and not pd.isna(soc) and not pd.isna(target) and soc >= target


def advance_charge_states(polls: pd.DataFrame, prev: tuple | None) -> tuple[pd.DataFrame, tuple]:
    """Derive the night's charging states of one bus from polls in time order.

    ``prev`` is (state, dispenser, bay, last_ts) carried from earlier polls of
    the same night, or None before the first poll.  First match wins:
    finished stays finished; charging stays charging; stopped becomes
    finished when the target SOC is reached, else failed; disconnected after
    a connected state takes the same test; anything else keeps its raw state.
    """
    rows, memory = _advance(polls.sort_values("FechaActual", kind="stable").itertuples(index=False), prev)
    return _charge_state_frame(rows), memory


def _advance(polls: Iterable, prev: tuple | None) -> tuple[list[tuple], tuple]:
    state, disp, bay, last_ts = prev if prev is not None else (None, None, None, None)
    out = []
    for r in polls:
        ts = r.FechaActual
        if last_ts is not None and ts <= last_ts:
            continue
        raw = r.estado
        if state is None:
            new = raw
        elif raw == FINISHED or state == FINISHED:
            new = FINISHED
        elif raw == CHARGING:
            new = CHARGING
        elif raw == STOPPED or (raw == DISCONNECTED and state != DISCONNECTED):
            new = FINISHED if _reached(r.SOCActual, r.SOCObjetivo) else FAILED
        else:
            new = raw
        has_disp = r.Dispensador is not None and not pd.isna(r.Dispensador)
        disp = r.Dispensador if has_disp else disp
        bay = r.Bahia if r.Bahia is not None and not pd.isna(r.Bahia) else bay
        out.append((r.idVehiculo, r.night, ts, raw, new, r.SOCActual, r.SOCObjetivo, disp, bay, has_disp))
        state, last_ts = new, ts
    return out, (state, disp, bay, last_ts)


def _charge_state_frame(rows: list[tuple]) -> pd.DataFrame:
    cols = ["bus_id", "night", "poll_ts", "raw_state", "state", "soc", "target_soc", "dispenser", "bay",
            "connected"]
    frame = pd.DataFrame(rows, columns=cols)
    for c in ("soc", "target_soc"):
        frame[c] = frame[c].astype("Int32")
    return frame


def night_polls(polls: DataFrame, start_hour: int = 18, end_hour: int = 6) -> DataFrame:
    """Overnight polls (18:00 to 06:00 inclusive) with their night date."""
    tod = F.hour("FechaActual") * 3600 + F.minute("FechaActual") * 60 + F.second("FechaActual")
    frac = F.date_part(F.lit("SECOND"), F.col("FechaActual")) - F.second("FechaActual")
    keep = (tod >= start_hour * 3600) | ((tod < end_hour * 3600) | ((tod == end_hour * 3600) & (frac == 0)))
    return (polls.filter(keep)
            .withColumn("night", F.to_date(F.timestamp_add("HOUR", F.lit(-start_hour), F.col("FechaActual")))))


def charge_states_batch(polls: DataFrame) -> DataFrame:
    """Batch twin of the charge state stream: one pandas group per bus and night."""
    p = night_polls(polls.dropDuplicates(["idVehiculo", "FechaActual"]))

    def per_night(pdf: pd.DataFrame) -> pd.DataFrame:
        return advance_charge_states(pdf, None)[0]

    return p.groupBy("idVehiculo", "night").applyInPandas(per_night, CHARGE_STATE_SCHEMA)


def charge_state_stream(spark: SparkSession, src: str, out: str, checkpoint: str) -> None:
    """Per bus and night, derive charging states as polls stream in.

    The state of a bus starts anew every night.  It holds the last derived
    state, carried dispenser and bay and the last poll time of its newest two
    nights, since polls may come up to a day late; it times out once event time
    passes the end of the newest night's window (06:00 next morning) plus a day.
    """
    p = night_polls(_source(spark, "charging_polls", src))
    p = p.withColumn("_event", event_time("FechaActual")).withWatermark("_event", "1 day")

    def step(key, batches, state):
        if state.hasTimedOut:
            state.remove()
            return
        nights = {night: tuple(memory) for night, *memory in state.get[0]} if state.exists else {}
        polls = pd.concat(list(batches), ignore_index=True).sort_values("FechaActual", kind="stable")
        rows = []
        for night, of_night in groupby(polls.itertuples(index=False), key=attrgetter("night")):
            new, (last, disp, bay, last_ts) = _advance(of_night, nights.get(night))
            nights[night] = (last, disp, bay, pd.Timestamp(last_ts).to_pydatetime())
            rows += new
        newest = sorted(nights)[-2:]
        state.update(([(night, *nights[night]) for night in newest],))
        end = pd.Timestamp(newest[-1]) + pd.Timedelta(days=2, hours=6)
        state.setTimeoutTimestamp(int(end.tz_localize("UTC").timestamp() * 1000))
        if rows:
            yield _charge_state_frame(rows)

    rows = p.groupBy("idVehiculo").applyInPandasWithState(
        step, CHARGE_STATE_SCHEMA, _MEMORY_SCHEMA, "append", GroupStateTimeout.EventTimeTimeout)
    _run(rows.writeStream.format("parquet").option("path", out).option("checkpointLocation", checkpoint)
         .outputMode("append"))


# ------------------------------------------------------- low battery -------

def low_battery_alerts(spark: SparkSession, src: str, out: str, checkpoint: str,
                       excluded: Sequence[int] = (), low: int = 30, hours: tuple[int, int] = (4, 21)) -> None:
    """Alert rows for depot polls with ``0 < SOC <= low`` inside the alert hours."""
    p = _source(spark, "charging_polls", src)
    soc = F.col("SOCActual")
    keep = (soc > 0) & (soc <= low) & F.hour("FechaActual").between(*hours)
    if excluded:
        keep = keep & ~F.col("idVehiculo").isin(*excluded)
    a = (p.filter(keep).withColumn("_event", event_time("FechaActual"))
         .withWatermark("_event", "1 day").dropDuplicatesWithinWatermark(["idVehiculo", "FechaActual"]))
    rows = a.select(F.col("idVehiculo").alias("bus_id"), F.col("FechaActual").alias("poll_ts"),
                    soc.alias("soc"), F.concat(soc.cast("string"), F.lit("%")).alias("soc_text"))
    _run(rows.writeStream.format("parquet").option("path", out).option("checkpointLocation", checkpoint)
         .outputMode("append"))
