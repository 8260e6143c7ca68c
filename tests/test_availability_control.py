"""Availability, run-control, maintenance and summary jobs against reference SQL."""

import datetime as dt
import glob
import os

import pytest

from voltfleet.plans import availability, control, maintenance, summary
from voltfleet.plans.reference_sql import reference_sql
from tests.oracle import assert_same, duck

JOBS = {
    "fleet_downtime": availability.fleet_downtime_job,
    "daily_fleet_availability": availability.daily_fleet_availability_job,
    "outage_days": availability.outage_days_job,
    "service_calendar": control.service_calendar_job,
    "expected_loads": control.expected_loads_job,
    "load_audit": control.load_audit_job,
    "maintenance_forecast": maintenance.maintenance_forecast_job,
    "bus_day_summary": summary.bus_day_summary_job,
}


@pytest.fixture(scope="module")
def con(root):
    return duck(root)


@pytest.mark.parametrize("name", sorted(JOBS))
def test_matches_reference_sql(spark, root, con, name):
    assert_same(JOBS[name](spark, root), con, reference_sql(name))


def test_downtime_split_examples(spark):
    rows = [(1, "AAA111", dt.datetime(2024, 1, 1, 4), dt.datetime(2024, 1, 2, 7), "Correctivo", "X"),
            (2, "AAA112", dt.datetime(2024, 1, 1, 4), dt.datetime(2024, 1, 1, 7), "Siniestro vial", None),
            (3, "AAA113", dt.datetime(2024, 1, 1, 6), dt.datetime(2024, 1, 1, 7), "Correctivo", "X"),
            (4, "AAA114", dt.datetime(2024, 1, 1, 6), dt.datetime(2024, 1, 1, 5), "Correctivo", "X"),
            (5, "AAA115", dt.datetime(2024, 1, 1, 4), None, "Correctivo", "  ")]
    df = spark.createDataFrame(rows, "IssueId long, VehiclePlate string, DateCreated timestamp_ntz, "
                                     "IssueDateClosed timestamp_ntz, IssueTypeDet string, SystemName string")
    got = {(r.issue_id, r.cut_ts.day): (r.seconds, r.type)
           for r in availability.fleet_downtime(df, dt.datetime(2024, 4, 1, 5, 30)).collect()}
    assert got == {(1, 1): (5400.0, "Correctivo"), (1, 2): (91800.0, "Correctivo"),
                   (2, 1): (10800.0, "Accidente")}


def test_table_sizes_match_files(spark, root):
    got = {r.table_name: (r.rows, r.bytes) for r in control.table_sizes_job(spark, root).collect()}
    for name, (rows, size) in got.items():
        files = glob.glob(os.path.join(root, f"{name}.parquet"))
        files = files if os.path.isfile(files[0]) else glob.glob(os.path.join(files[0], "*.parquet"))
        assert size == sum(os.path.getsize(f) for f in files)
        assert rows == spark.read.parquet(os.path.join(root, f"{name}.parquet")).count()
    ordered = [r.bytes for r in control.table_sizes_job(spark, root).collect()]
    assert ordered == sorted(ordered, reverse=True)
