"""Load operators and file readers on small made-up rows."""

import datetime as dt
import io
import zipfile

import pytest

from voltfleet.operators import loads
from voltfleet.plans import people, people_ops
from voltfleet.sources import files
from voltfleet.streaming import jobs


def test_full_refresh_drops_old_partitions(spark, tmp_path):
    path = str(tmp_path / "t")
    rows = spark.createDataFrame([(1, "a"), (2, "b")], "v int, p string")
    loads.replace_table(rows, path, rows.schema, ["p"])
    loads.replace_table(rows.filter("p = 'b'"), path, rows.schema, ["p"])
    assert [tuple(r) for r in spark.read.parquet(path).collect()] == [(2, "b")]


def test_second_append_adds_nothing(spark, tmp_path):
    path = str(tmp_path / "t")
    batch = spark.createDataFrame([(1, "a"), (1, "b"), (2, "c")], "k int, v string")
    for expected in (2, 0):
        target = loads.read_or_empty(spark, path, batch.schema)
        assert loads.append_new_keys(batch, target, ["k"], path).count() == expected
    assert spark.read.parquet(path).count() == 2


def test_latest_export_is_read_whole(spark, tmp_path):
    for name, n in (("export_20240101", 4), ("export_20240201", 10)):
        spark.range(n).repartition(3).write.option("header", True).csv(str(tmp_path / "cases" / name))
    schema = spark.range(1).schema
    assert files.read_latest_snapshot(spark, str(tmp_path / "cases"), schema).count() == 10


def test_zipped_csv_with_line_breaks_and_other_column_order(spark, tmp_path):
    with zipfile.ZipFile(tmp_path / "20240105_stops.zip", "w") as z:
        z.writestr("a.csv", 'name,n\n"two\nlines",1\n"a, b",2\n')
    schema = spark.createDataFrame([], "n int, name string, missing double").schema
    rows = files.read_zipped_csv(spark, str(tmp_path), schema).orderBy("n").collect()
    assert [tuple(r) for r in rows] == [(1, "two\nlines", None, dt.date(2024, 1, 5), "stops"), (2, "a, b", None, dt.date(2024, 1, 5), "stops")]


def test_keys_of_different_widths_stay_apart(spark):
    third = spark.createDataFrame([(1, 123456780, "a", "CO"), (1, 123456789, "b", "CO")],
                                  "company_id int, third_party_id long, name string, country string")
    assert people_ops.third_party_dimension([third], [None]).select("third_party_key").distinct().count() == 2
    lines = spark.createDataFrame([(510001, "x", "y", 23), (5100012, "x", "y", 3)], "code long, level1 string, level2 string, cost_centre long")
    assert people_ops.report_mappings([(lines, [1])]).select("budget_key").distinct().count() == 2
    with pytest.raises(Exception, match="more than 12 digits"):
        people_ops.third_party_dimension([third.withColumn("third_party_id", third.third_party_id * 100000)], [None]).collect()


def test_sick_day_inside_other_leave(spark):
    day = dt.date(2024, 1, 3)
    absences = spark.createDataFrame([(1, "leave", None, dt.date(2024, 1, 1), dt.date(2024, 1, 5)), (1, "sick", "J01", day, day)],
                                     "employee int, kind string, diagnosis string, date_from date, date_to date")
    payroll = spark.createDataFrame([], "employee int, paid_on date, overtime_hours double")
    rows = {r.day: r for r in people.leave_and_overtime(absences, payroll).collect()}
    assert len(rows) == 5 and (rows[day].absence_kind, rows[day].diagnosis, rows[day].sick_leave) == ("sick", "J01", True)


def test_frames_repeated_in_a_later_batch_are_stored_once(spark, root, tmp_path):
    frames = spark.read.parquet(f"{root}/telemetry_frames.parquet").filter("archivo like '20240110%'").limit(50).coalesce(1)
    src, out, checkpoint = (str(tmp_path / x) for x in ("in", "out", "ckpt"))
    frames.write.parquet(src)
    jobs.ingest_telemetry(spark, src, out, checkpoint)
    before = jobs.read_ingested_frames(spark, out).count()
    frames.write.mode("append").parquet(src)
    jobs.ingest_telemetry(spark, src, out, checkpoint)
    assert jobs.read_ingested_frames(spark, out).count() == before > 0
