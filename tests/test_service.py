"""Headways, driver records and the cost of charger faults."""

import datetime as dt

import pytest

from voltfleet.plans import service
from voltfleet.plans.reference_sql import reference_sql
from tests.oracle import assert_same, data_dir, duck

JOBS = {
    "headway_regularity": service.headway_regularity_job,
    "driver_monthly_record": service.driver_monthly_record_job,
    "charger_fault_impact": service.charger_fault_impact_job,
    "trip_driving_profile": service.trip_driving_profile_job,
}


@pytest.mark.parametrize("tables", ["sf0.001", "sf0.01"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_matches_reference_sql(spark, name, tables):
    assert_same(JOBS[name](spark, data_dir(tables)), duck(data_dir(tables)), reference_sql(name))


def test_bunched_buses_raise_the_wait(spark):
    day = dt.datetime(2024, 1, 5, 6)
    minutes = [(0, 0), (1, 10), (20, 20)]
    rows = [(day.date(), "1", "Ida", "A", day + dt.timedelta(minutes=real), day + dt.timedelta(minutes=plan)) for real, plan in minutes]
    rows += [(day.date(), "2", "Ida", "A", day, None)]
    timeline = spark.createDataFrame(rows, "day date, line string, direction string, stop string, arrival_ts timestamp_ntz, planned_ts timestamp_ntz")
    (row,) = service.headway_regularity(timeline).collect()
    assert (row.line, row.arrivals, row.gaps, row.longest_gap_s, row.planned_wait_s) == ("1", 3, 2, 1140.0, 300.0)
    assert row.wait_s == pytest.approx((60**2 + 1140**2) / 2400) and row.excess_wait_s == pytest.approx(row.wait_s - 300)
