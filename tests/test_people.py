"""Absence calendar and shift roster on small made-up rows."""

import datetime as dt
import re

from voltfleet.plans import people, people_ops


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def day(n: int) -> dt.date:
    return dt.date(2024, 1, n)


def test_contract_days_are_not_shuffled(spark):
    contracts = spark.createDataFrame([(1, 1, day(1), day(4)), (1, 2, day(1), None), (2, 3, day(8), None), (None, 4, day(9), None)],
                                      "employee long, contract_id long, hired date, retired date")
    absences = spark.createDataFrame(
        [(1, day(2), day(3)), (1, day(3), day(3)), (1, day(4), day(5)), (1, day(7), day(6)), (2, day(9), day(9)), (None, day(9), day(9))],
        "employee long, date_from date, date_to date")
    got = people.absence_calendar(contracts, absences, day(9))
    assert sorted((r.employee or 0, r.contract_start.day, r.day.day, r.absent_hours) for r in got.collect()) == [
        (0, 9, 9, 0), *[(1, 1, n, 8 if n in (2, 3) else 0) for n in range(1, 5)], *[(1, 5, n, 0) for n in range(5, 10)], (2, 8, 8, 0), (2, 8, 9, 8)]
    assert not re.search(r"hashpartitioning\([^)]*\bday#", plan_of(got))


def test_roster_days_are_not_shuffled(spark):
    grid = spark.createDataFrame([(1, day(1), "M", None), (1, day(2), "N", "L"), (2, day(1), "M", "N")],
                                 "person long, week_start date, mon string, tue string")
    shifts = spark.createDataFrame([("M", 0, 3600, False, day(1), day(9)), ("N", 7200, 3600, True, day(1), day(9))],
                                   "code string, start_s int, end_s int, overnight boolean, valid_from date, valid_to date")
    got = people_ops.shift_roster(grid, shifts, ["mon", "tue"])
    assert sorted((r.person, r.day.day, r.code, r.hours) for r in got.collect()) == [
        (1, 1, "M", 1.0), (1, 2, "N", 23.0), (2, 1, "M", 1.0), (2, 2, "N", 23.0)]
    assert not re.search(r"hashpartitioning\([^)]*\bday#", plan_of(got))
