"""Repeats across batches, and hourly counts whose closed days are folded."""

import datetime as dt

from pyspark.sql import functions as F

from voltfleet.operators.seen_rows import SeenRows
from voltfleet.sources.tables import SCHEMAS
from voltfleet.streaming import jobs


def test_only_rows_of_earlier_batches_are_left_out(spark, tmp_path):
    seen, day = SeenRows(spark, str(tmp_path / "seen")), F.col("d")
    schema = "d date, a string, b string, c struct<x: int, y: int>"
    first = dt.date(2024, 1, 1)
    one = spark.createDataFrame([(first, "x", None, (1, None)), (None, None, None, None), (first, "", "x", (1, 2))], schema)
    assert seen.unseen(one, day, 0).count() == 3
    seen.add(one, day, 0)
    assert seen.unseen(one, day, 0).count() == 3, "a repeated batch gets its own rows again"
    seen.add(one, day, 0)
    moved = [(first, None, "x", (1, None)), (first, "x", None, (None, 1)), (first, "x", None, None), (dt.date(2024, 1, 2), "x", None, (1, None))]
    two = one.unionByName(spark.createDataFrame(moved, schema))
    assert sorted(map(str, seen.unseen(two, day, 1).collect())) == sorted(map(str, spark.createDataFrame(moved, schema).collect()))


def test_closed_days_are_folded_and_counts_stay_exact(spark, tmp_path):
    src, out, checkpoint = (str(tmp_path / x) for x in ("in", "out", "checkpoint"))
    start, text = dt.datetime(2024, 1, 1, 5), "%d/%m/%Y %H:%M:%S.%f"
    want = {}
    for phase in range(4):
        rows = []
        for n in range(phase * 5, phase * 5 + 5):
            for bus in ("A", "B", "B"):
                # each day also brings a frame that was read two days earlier
                for read, late in ((start + dt.timedelta(days=n), 1), (start + dt.timedelta(days=n - 2), 2 * 86_400)):
                    rows.append((bus, read.strftime(text), (read + dt.timedelta(seconds=late)).strftime(text), "20240101_P20"))
                    hour = want.setdefault(read, [0, set(), 0])
                    hour[0], hour[2] = hour[0] + 1, hour[2] + (late > 5)
                    hour[1].add(bus)
        frames = spark.createDataFrame(rows, "idVehiculo string, fechaHoraLecturaDato string, fechaHoraEnvioDato string, archivo string")
        empty = spark.createDataFrame([], SCHEMAS["telemetry_frames"])
        empty.unionByName(frames, allowMissingColumns=True).write.mode("append").parquet(src)
        jobs.hourly_frame_counts(spark, src, out, checkpoint)
    got = {r.hour_start.replace(minute=0): (r.frames, r.vehicles, r.late_frames) for r in jobs.read_hourly_counts(spark, out).collect()}
    assert got == {h: (n, len(buses), late) for h, (n, buses, late) in want.items()}
    by_bus = jobs.hourly_counts_table(spark, out).read().filter("vehicle_id IS NOT NULL").agg(F.min("hour_start")).first()[0]
    assert by_bus > start + dt.timedelta(days=7), "days behind the watermark keep no rows per bus"


def test_repeats_within_a_batch_are_entered_once(spark, tmp_path):
    seen = SeenRows(spark, str(tmp_path / "seen"))
    rows = spark.createDataFrame([(dt.date(2024, 1, 1), "x", 0.0), (dt.date(2024, 1, 1), "x", -0.0), (None, None, None), (None, None, None)],
                                 "d date, a string, b double")
    assert seen.unseen(rows, F.col("d"), 0).count() == 2


def test_a_bus_has_one_charge_state_and_late_polls_keep_their_night(spark, tmp_path):
    src, out, checkpoint = (str(tmp_path / x) for x in ("in", "out", "checkpoint"))
    start = dt.datetime(2024, 1, 1, 20)
    # made-up polls: the second landing brings polls of the newest night and, late, of the night before
    landings = [[(n, h) for n in range(6) for h in (0, 2)], [(4, 9), (5, 4), (5, 6)]]
    for hours in landings:
        rows = [(bus, start + dt.timedelta(days=n, hours=h), "D1" if h == 0 else None, None, "Cargando" if h == 0 else "Detenido", 50 + n, 54)
                for bus in (1, 2) for n, h in hours]
        polls = spark.createDataFrame(rows, "idVehiculo long, FechaActual timestamp_ntz, Dispensador string, Bahia string, "
                                            "estado string, SOCActual int, SOCObjetivo int")
        polls.withColumn("kilometrosOdometro", F.lit(1).cast("long")).write.mode("append").parquet(src)
        jobs.charge_state_stream(spark, src, out, checkpoint)
    got, want = spark.read.parquet(out), jobs.charge_states_batch(spark.read.parquet(src))
    assert sorted(map(str, got.collect())) == sorted(map(str, want.collect()))
    assert spark.read.format("statestore").load(checkpoint).count() == 2
