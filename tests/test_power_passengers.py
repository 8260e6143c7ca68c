"""Peak load, demand forecast and passenger journeys."""

import datetime as dt
from collections import defaultdict

import pytest

from voltfleet.plans import passengers, power
from voltfleet.plans.reference_sql import reference_sql
from tests.oracle import assert_same, data_dir, duck


@pytest.mark.parametrize("tables", ["odd", "sf0.01"])
def test_peaks_match_reference_sql(spark, tables):
    got = power.charging_peak_demand_job(spark, data_dir(tables))
    assert_same(got, duck(data_dir(tables)), reference_sql("charging_peak_demand"))


def test_peak_holds_over_midnight_and_ends_are_open(spark):
    at = lambda d, h: dt.datetime(2024, 1, d, h)
    rows = [(at(1, 22), at(2, 2), 40), (at(2, 2), at(2, 4), 20), (at(2, 3), at(2, 4), 0), (at(2, 5), at(2, 5), 9), (at(3, 0), None, 5)]
    got = power.charging_peak_demand(spark.createDataFrame(rows, "start_local timestamp_ntz, end_local timestamp_ntz, energy_kwh int"))
    assert sorted(map(tuple, got.collect())) == [
        (dt.date(2024, 1, 1), 10.0, at(1, 22), 1, 20.0, 20 / 240), (dt.date(2024, 1, 2), 10.0, at(2, 0), 1, 40.0, 40 / 240)]


@pytest.mark.parametrize("tables", ["odd", "sf0.001", "sf0.01", "sf0.1"])
def test_forecast_beats_repeating_last_week(spark, tables):
    got = power.energy_demand_forecast_job(spark, data_dir(tables)).toPandas()
    assert not got.duplicated(["meter", "hour_ts"]).any() and (got.groupby("meter").size() == 336).all()
    assert got.forecast_kwh.notna().all() and (got.forecast_kwh >= 0).all() and got[~got.held_out].actual_kwh.isna().all()
    known = duck(data_dir(tables)).execute(
        "SELECT DISTINCT energy_meter.Medidor AS meter, energy_meter.Fecha + to_hours(energy_meter.Hora) + INTERVAL 7 DAY AS hour_ts,"
        " energy_meter.Kwhr AS earlier FROM feed_records WHERE energy_meter.Variable = 'kWhD' AND energy_meter.Kwhr IS NOT NULL").df()
    judged = got[got.held_out & got.actual_kwh.notna()].merge(known, on=["meter", "hour_ts"])
    assert len(judged) and (judged.forecast_kwh - judged.actual_kwh).abs().sum() < (judged.earlier - judged.actual_kwh).abs().sum()


def test_forecast_ignores_the_week_it_is_judged_by(spark):
    first = dt.date(2024, 1, 1)
    rows = [("m", "kWhD", first + dt.timedelta(days=d), h, 1000.0 if d >= 21 else float(h)) for d in range(28) for h in range(24) if h != 5]
    rows += [("late", "kWhD", first + dt.timedelta(days=27), 0, 1.0), ("m", "kVarhR", first + dt.timedelta(days=60), 0, 1.0)]
    got = power.energy_demand_forecast(spark.createDataFrame(rows, "Medidor string, Variable string, Fecha date, Hora int, Kwhr double")).collect()
    assert {r.meter for r in got} == {"m"} and len(got) == 336
    for r in got:
        if r.held_out and r.hour_ts.hour != 5:
            assert r.forecast_kwh == pytest.approx(r.hour_ts.hour) and r.actual_kwh == 1000


def _frames_and_stops(spark, trips):
    day = dt.date(2024, 1, 5)
    frames, stops = [], []
    for bus, calls in trips.items():
        for i, (stop, off, on) in enumerate(calls):
            at = dt.datetime(2024, 1, 5, 6, i)
            stops.append((bus, day, at, "10", "Ida", stop, 1))
            frames += [(bus, day, at + dt.timedelta(seconds=5), "EV1", off, None), (bus, day, at + dt.timedelta(seconds=9), "EV1", None, on)]
    return (spark.createDataFrame(frames, "vehicle_id string, day date, read_ts timestamp_ntz, feed string, alighting int, boarding int"),
            spark.createDataFrame(stops, "bus_code string, day date, arrival_ts timestamp_ntz, line string, direction string, stop string, trip int"))


def test_alighting_is_shared_by_origin(spark):
    calls = {"x": [("A", 3, 6), ("B", 0, 2), ("C", 4, 0), ("D", 9, 1), ("E", 0, 5)], "y": [("A", 0, 1), ("C", 1, 0)]}
    got = {(r.origin, r.destination): r.passengers for r in passengers.passenger_flows(*_frames_and_stops(spark, calls)).collect()}
    assert got == pytest.approx({("A", "C"): 4.0, ("B", "C"): 1.0, ("A", "D"): 3.0, ("B", "D"): 1.0})


@pytest.mark.parametrize("tables", ["odd", "sf0.01"])
def test_journeys_match_a_walk_through_every_trip(spark, tables):
    calls = duck(data_dir(tables)).execute(f"""
        WITH f AS (SELECT * FROM ({reference_sql('telemetry_load')}) x WHERE feed = 'EV1')
        SELECT a.bus_code, a.day, a.line, a.direction, a.trip, a.arrival_ts, a.stop, coalesce(sum(f.alighting), 0), coalesce(sum(f.boarding), 0)
        FROM f ASOF JOIN ({reference_sql('part_arrivals')}) a ON f.vehicle_id = a.bus_code AND f.day = a.day AND f.read_ts >= a.arrival_ts
        GROUP BY ALL ORDER BY ALL""").fetchall()
    want, aboard = defaultdict(float), defaultdict(dict)
    for bus, day, line, direction, trip, _, stop, off, on in calls:
        on_bus = aboard[bus, day, line, direction, trip]
        share = min(off / total, 1) if (total := sum(on_bus.values())) else 0
        for origin in on_bus:
            want[line, direction, origin, stop] += on_bus[origin] * share
            on_bus[origin] *= 1 - share
        on_bus[stop] = on_bus.get(stop, 0) + on
    got = {tuple(r)[:4]: r.passengers for r in passengers.passenger_flows_job(spark, data_dir(tables)).collect()}
    assert got and got == pytest.approx({k: n for k, n in want.items() if n >= 0.0001})
