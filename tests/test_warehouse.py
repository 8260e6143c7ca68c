"""Warehouse tables loaded part by part."""

import datetime as dt
import glob
import os

import pytest
from pyspark.sql import functions as F

from voltfleet.operators.warehouse import RUN_LOG, AuditedLoad, PartTable


def day(n):
    return dt.date(2024, 1, n)


def files_of(path):
    return {f: os.stat(f).st_mtime_ns for f in glob.glob(f"{path}/rows/**/*.parquet", recursive=True)}


def rows_of(table):
    return sorted(map(tuple, table.read().collect()), key=str)


def test_reloaded_days_replace_only_their_window(spark, tmp_path):
    old = spark.createDataFrame([(1, day(1)), (2, day(5)), (3, day(6)), (4, None)], "id int, day date")
    table = PartTable(spark, str(tmp_path), old.schema)
    table.replace(old, F.col("day"))
    before = files_of(tmp_path)
    source = spark.createDataFrame([(10, day(1)), (20, day(5)), (21, day(5)), (30, day(7))], "id int, day date")
    for _ in range(2):
        table.reload_days(source, F.col("day"), day(5), day(7))
        assert rows_of(table) == [(1, day(1)), (20, day(5)), (21, day(5)), (30, day(7)), (4, None)]
    assert before.items() <= files_of(tmp_path).items()


def test_merged_rows_touch_only_their_buckets(spark, tmp_path):
    def batch(*rows):
        return spark.createDataFrame(rows, "k int, t int, v string")

    table = PartTable(spark, str(tmp_path), batch((1, 1, "a")).schema)
    table.merge_latest(batch(*[(k, 1, "a") for k in range(50)]), ["k"], ["t"], version=0)
    for _ in range(2):  # a repeated batch changes nothing
        table.merge_latest(batch((3, 2, "b"), (3, 0, "old"), (60, 1, "new")), ["k"], ["t"], version=1)
        assert rows_of(table) == sorted([*[(k, 1, "a") for k in range(50) if k != 3], (3, 2, "b"), (60, 1, "new")], key=str)
    assert len(glob.glob(f"{tmp_path}/rows/table_version=1/table_part=*")) <= 2


def test_second_load_adds_nothing_and_refresh_empties(spark, tmp_path):
    rows = spark.createDataFrame([(1, "a"), (1, "b"), (2, "c")], "k int, v string")
    table = PartTable(spark, str(tmp_path), rows.schema)
    assert table.read().count() == 0
    for _ in range(2):
        table.append_new(rows, ["k"])
        assert table.read().count() == 2
    table.replace(rows.filter("k = 2"))
    assert rows_of(table) == [(2, "c")]
    table.replace(rows.limit(0))
    assert rows_of(table) == []


def test_failed_write_changes_nothing_and_is_logged(spark, tmp_path):
    rows = spark.createDataFrame([(1, day(1)), (2, day(3)), (2, None)], "k int, day date")
    table, log = PartTable(spark, f"{tmp_path}/t", rows.schema), PartTable(spark, f"{tmp_path}/log", RUN_LOG)
    with AuditedLoad(log, "t", F.col("day")) as audit:
        table.replace(audit.watch(rows))
    with pytest.raises(Exception, match="broken"):
        with AuditedLoad(log, "t", F.col("day")) as audit:
            table.replace(audit.watch(rows.withColumn("k", F.when(F.col("k") == 2, F.raise_error(F.lit("broken")).cast("int")).otherwise(9))))
    assert table.read().agg(F.sum("k")).first()[0] == 5
    good, bad = rows_of(log)[1], rows_of(log)[0]
    good, bad = (good, bad) if good[3] is None else (bad, good)
    assert good == ("t", 3, day(3), None) and bad[:3] == ("t", None, None) and bad[3]
