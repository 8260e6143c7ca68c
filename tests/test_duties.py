"""Duty schedules and trip cycle times."""

import datetime as dt

import pytest

from voltfleet.functions.text import title_case
from voltfleet.functions.time import service_clock
from voltfleet.plans import duties
from voltfleet.plans.reference_sql import reference_sql
from tests.oracle import assert_same, duck


@pytest.mark.parametrize("name, job", [("duty_schedules", duties.duty_schedules_job), ("trip_cycle_times", duties.trip_cycle_times_job)])
def test_matches_reference_sql(spark, root, name, job):
    assert_same(job(spark, root), duck(root), reference_sql(name))


def test_service_clock_rolls_early_clocks(spark):
    df = spark.createDataFrame([(dt.date(2024, 1, 5), dt.datetime(1900, 1, 1, 0, 20)),
                                (dt.date(2024, 1, 5), dt.datetime(1900, 1, 1, 23, 50))], "d date, c timestamp_ntz")
    got = [r[0] for r in df.select(service_clock("d", "c")).collect()]
    assert got == [dt.datetime(2024, 1, 6, 0, 20), dt.datetime(2024, 1, 5, 23, 50)]


def test_title_case_after_punctuation(spark):
    df = spark.createDataFrame([("  maria  del-pilar/ruiz ",), ("JOSÉ ÁLVAREZ",)], "n string")
    assert [r[0] for r in df.select(title_case("n")).collect()] == ["Maria Del-Pilar/Ruiz", "José Álvarez"]
