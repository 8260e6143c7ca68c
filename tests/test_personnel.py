"""Post periods and the records attached to them."""

import datetime as dt

from voltfleet.plans import personnel

POSTS = "employee long, valid_from date, recorded_at date, company_id int, post string"
D = dt.date


def _periods(spark):
    live = [(1, D(2023, 6, 1), D(2023, 6, 1), 231, "driver"), (1, D(2023, 1, 1), D(2023, 9, 1), 231, "trainee"), (1, D(2023, 8, 1), D(2023, 8, 1), 231, "driver"),
            (2, D(2023, 1, 1), D(2023, 1, 1), None, None), (None, D(2023, 1, 1), D(2023, 1, 1), 231, "driver")]
    archive = [(1, D(2023, 1, 1), D(2023, 1, 1), 231, "mechanic"), (1, D(2022, 1, 1), D(2022, 1, 1), 233, "trainee"), live[0]]
    return personnel.post_periods(spark.createDataFrame(live, POSTS), spark.createDataFrame(archive, POSTS))


def test_late_correction_replaces_the_archived_post(spark):
    got = sorted((r.employee, r.valid_from, r.valid_to, r.company_id, r.post) for r in _periods(spark).collect())
    assert got == [(1, D(2022, 1, 1), D(2022, 12, 31), 233, "trainee"), (1, D(2023, 1, 1), D(2023, 5, 31), 231, "trainee"),
                   (1, D(2023, 6, 1), None, 231, "driver"), (2, D(2023, 1, 1), None, None, None)]


def test_records_fall_into_the_post_of_their_day(spark):
    make = spark.createDataFrame
    licences = make([(1, "A", D(2024, 1, 1)), (1, "B", D(2025, 1, 1)), (1, "C", None)], "employee long, licence string, expires date")
    case = "case_id long, employee long, day date, recorded_at date, sanction_days long"
    cases = make([(7, 1, D(2023, 5, 31), D(2023, 7, 1), 3)], case)
    archived = make([(7, 1, D(2023, 5, 31), D(2023, 6, 1), 0), (8, 1, D(2021, 1, 1), D(2021, 1, 1), 9)], case)
    accidents = make([(5, 1, D(2023, 6, 1)), (5, 1, D(2023, 6, 1))], "claim long, employee long, day date")
    hours = make([(1, D(2023, 7, 1), 8.0), (1, D(2023, 7, 2), 6.0)], "employee long, day date, hours double")
    ratings = make([(1, D(2023, 7, 1), 80.0), (1, D(2023, 8, 1), 90.0)], "employee long, day date, rating double")
    got = {(r.employee, r.valid_from.year, r.post): r for r in personnel.personnel_records(
        _periods(spark), licences, cases, archived, accidents, hours, ratings).collect()}
    assert len(got) == 4 and all(r.licence == "B" for r in got.values() if r.employee == 1)
    before, now = got[1, 2023, "trainee"], got[1, 2023, "driver"]
    assert (before.cases, before.sanction_days, before.accidents, before.mean_rating) == (1, 3, 0, None)
    assert (now.cases, now.accidents, now.hours, now.mean_rating) == (0, 1, 14.0, 85.0)
