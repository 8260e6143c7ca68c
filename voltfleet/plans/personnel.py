"""Personnel records: each employee's posts over time, with licence, hours, absences of duty and ratings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..operators.aggregates import latest_per_key


def post_periods(live: DataFrame, archive: DataFrame) -> DataFrame:
    """Merge current and archived post histories into periods that never overlap.

    Both hold employee, valid_from, recorded_at, company_id and post.  Of
    several entries for one start date the one recorded last holds, so a late
    correction replaces what it corrects.  A period lasts until the day before
    the next one; the last is open (valid_to is null).  Neighbouring periods
    with equal values become one.
    """
    values = ["company_id", "post"]
    entries = live.select("employee", "valid_from", "recorded_at", *values).unionByName(archive.select("employee", "valid_from", "recorded_at", *values))
    entries = entries.filter(F.col("employee").isNotNull() & F.col("valid_from").isNotNull())
    entries = latest_per_key(entries, ["employee", "valid_from"], ["recorded_at", *values])
    in_time = Window.partitionBy("employee").orderBy("valid_from")
    same = F.lit(True)
    for c in values:
        same = same & F.col(c).eqNullSafe(F.lag(c).over(in_time))
    first = F.row_number().over(in_time) == 1
    starts = entries.withColumn("_starts", first | ~same).filter("_starts").drop("_starts", "recorded_at")
    return starts.withColumn("valid_to", F.date_sub(F.lead("valid_from").over(in_time), 1))


def latest_licence(licences: DataFrame) -> DataFrame:
    """The licence of every employee that expires last (columns employee, licence, expires)."""
    return latest_per_key(licences.select("employee", "licence", "expires"), ["employee"], ["expires", "licence"])


def _days(feed: DataFrame, **figures: Column) -> DataFrame:
    return feed.groupBy("employee", "day").agg(*[f.alias(name) for name, f in figures.items()])


def personnel_records(periods: DataFrame, licences: DataFrame, cases: DataFrame, archived_cases: DataFrame, accidents: DataFrame,
                      hours: DataFrame, ratings: DataFrame) -> DataFrame:
    """One row per employee and post, with what happened in that time.

    ``cases`` and ``archived_cases`` (case_id, employee, day, recorded_at,
    sanction_days) hold disciplinary cases at several stages, of which the last
    recorded counts.  ``accidents`` (claim, employee, day) may repeat a claim;
    ``hours`` (employee, day, hours) and ``ratings`` (employee, day, rating)
    hold each day once.  What happened before the first post is left out.
    """
    cases = latest_per_key(cases.unionByName(archived_cases.select(*cases.columns)), ["case_id"], ["recorded_at"])
    daily = [_days(cases, cases=F.count(F.lit(1)), sanction_days=F.sum("sanction_days")),
             _days(accidents.dropDuplicates(["claim"]), accidents=F.count(F.lit(1))),
             _days(hours, hours=F.sum("hours")), _days(ratings, ratings=F.count("rating"), rated=F.sum("rating"))]
    events = daily[0]
    for d in daily[1:]:
        events = events.unionByName(d, allowMissingColumns=True)
    sums = ["cases", "sanction_days", "accidents", "hours", "ratings", "rated"]
    within = (F.col("p.employee") == F.col("e.employee")) & (F.col("e.day") >= F.col("p.valid_from")) & (
        F.col("p.valid_to").isNull() | (F.col("e.day") <= F.col("p.valid_to")))
    found = (periods.alias("p").join(events.alias("e"), within).groupBy("p.employee", "p.valid_from")
             .agg(*[F.sum(f"e.{c}").alias(c) for c in sums]))
    out = periods.join(found, ["employee", "valid_from"], "left").join(latest_licence(licences), "employee", "left")
    return out.select("employee", "company_id", "post", "valid_from", "valid_to", "licence", "expires",
                      *[F.coalesce(F.col(c), F.lit(0)).alias(c) for c in ("cases", "sanction_days", "accidents", "hours")],
                      F.try_divide("rated", "ratings").alias("mean_rating"))
