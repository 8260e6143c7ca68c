"""People: contract-day absence calendar and vacation liability."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.numeric import round_half_away
from ..operators.intervals import days_of, expand_days


def chain_contracts(contracts: DataFrame, as_of: dt.date) -> DataFrame:
    """Contract periods per employee: ordered by retirement (open last) then id,
    each later contract starts the day after the previous one ended; an open
    end becomes ``as_of``.  Input: employee, contract_id, hired, retired."""
    end = F.coalesce("retired", F.lit(as_of))
    w = Window.partitionBy("employee").orderBy(F.col("retired").asc_nulls_last(), "contract_id")
    c = contracts.withColumn("end", end).withColumn("_prev_end", F.lag("end").over(w))
    return c.withColumn("start", F.coalesce(F.date_add("_prev_end", 1), F.col("hired"))).drop("_prev_end")


def absence_calendar(contracts: DataFrame, absences: DataFrame, as_of: dt.date) -> DataFrame:
    """One 8-hour row per employee and contract day; 8 absent hours on days
    covered by an absence lying wholly within one of the employee's contracts.
    Absences: employee, date_from, date_to."""
    c = chain_contracts(contracts, as_of).select("employee", "start", "end")
    cond = ((absences["employee"] == c["employee"]) & (absences["date_from"] >= c["start"])
            & (absences["date_to"] <= c["end"]))
    counted = absences.join(c, cond, "left_semi")
    absent = counted.groupBy("employee").agg(
        F.array_distinct(F.flatten(F.collect_list(days_of("date_from", "date_to")))).alias("_absent"))
    # contracts meet absences as lists of days and become one row per day only afterwards, so single days are never shuffled
    days = c.join(absent, "employee", "left").withColumn("_span", days_of("start", "end"))
    away = F.coalesce(F.array_intersect("_span", "_absent"), F.array().cast("array<date>"))
    kinds = F.array(F.struct(F.array_except("_span", away).alias("_days"), F.lit(0).alias("absent_hours")),
                    F.struct(away.alias("_days"), F.lit(8).alias("absent_hours")))
    return (days.select("employee", F.col("start").alias("contract_start"), F.inline(kinds))
            .select("employee", "contract_start", F.explode("_days").alias("day"), F.lit(8).alias("work_hours"), "absent_hours"))


def vacation_liability(contracts: DataFrame, as_of: dt.date) -> DataFrame:
    """Vacation days owed per active contract: days employed less unpaid days,
    at 360 / 365 / 24 accrual per day, less days taken (rounded to 2 places).
    Input: employee, hire, active, unpaid, taken."""
    days = F.datediff(F.lit(as_of), F.col("hire"))
    owed = (days - F.col("unpaid")) * 360.0 / 365.0 / 24.0 - F.col("taken")
    return contracts.filter("active").select(
        "employee", "hire", days.alias("days_employed"), F.col("unpaid").cast("long").alias("unpaid"),
        F.col("taken").cast("long").alias("taken"), round_half_away(owed, 2).alias("liability"))


# Generations by first birth year, and tenure bands by completed months.
GENERATION_EDGES, GENERATION_NAMES = [1928, 1946, 1965, 1981, 1997], ["Silenciosa", "Baby boomer", "X",
                                                                         "Millennial", "Z"]
TENURE_EDGES, TENURE_NAMES = [0, 12, 36, 60, 120], ["<1", "1-3", "3-5", "5-10", "10+"]
# Ages from which an employee is near pension, by sex.
PENSION_NEAR = {"M": 61, "F": 56}


def demographics(employees: DataFrame, months: list[dt.date]) -> DataFrame:
    """Per company and month start: head count, mean age (by calendar year),
    generation and tenure band counts, employees near pension and dependants.

    employees: employee, company_id, sex, birth_date, hire_date, exit_date, dependants.
    Active in a month: hired on or before its first day and not gone before it.
    """
    from ..functions.parse import band
    spine = F.array(*[F.lit(m) for m in months])
    active = F.filter(spine, lambda m: (F.col("hire_date") <= m)
                      & (F.col("exit_date").isNull() | (F.col("exit_date") >= m)))
    e = employees.withColumn("month", F.explode(active))
    age = F.year("month") - F.year("birth_date")
    tenure = F.floor(F.months_between("month", "hire_date")).cast("int")
    near = F.coalesce(age >= F.when(F.col("sex") == "M", PENSION_NEAR["M"]).otherwise(PENSION_NEAR["F"]), F.lit(False))
    e = (e.withColumn("age", age).withColumn("generation", band(F.year("birth_date"), GENERATION_EDGES, GENERATION_NAMES))
         .withColumn("tenure_band", band(tenure, TENURE_EDGES, TENURE_NAMES)).withColumn("near", near))
    aggs = [F.count(F.lit(1)).alias("employees"), F.avg("age").alias("avg_age"),
            F.avg(tenure).alias("avg_tenure_months"), F.count_if("near").alias("near_pension"),
            F.sum("dependants").alias("dependants")]
    aggs += [F.count_if(F.col("generation") == g).alias("gen_" + g.lower().replace(" ", "_")) for g in GENERATION_NAMES]
    aggs += [F.count_if(F.col("tenure_band") == t).alias(f"tenure_{i}") for i, t in enumerate(TENURE_NAMES)]
    return e.groupBy("company_id", "month").agg(*aggs)


def employee_dimension(employees: DataFrame, insurers: DataFrame, city: str) -> DataFrame:
    """One row per employee: title-cased name, normalized home address, a
    column per insurer kind (attribute-value rows pivoted) and a turnover flag
    for employees hired again after leaving.

    employees: employee, name, address, company_id, hire_date, exit_date, exit_reason, rehired.
    insurers: employee, kind, insurer.
    """
    from ..functions.parse import normalize_address
    from ..functions.text import title_case
    kinds = ["EPS", "AFP", "ARL"]
    wide = insurers.groupBy("employee").pivot("kind", kinds).agg(F.max("insurer"))
    base = employees.select("employee", title_case("name").alias("name"),
                            normalize_address("address", city=city).alias("home_address"), "company_id", "hire_date",
                            "exit_date", F.coalesce("exit_reason", F.lit("Activo")).alias("exit_reason"),
                            F.coalesce("rehired", F.lit(False)).alias("turnover"))
    return base.join(wide, "employee", "left").select(
        "employee", "name", "home_address", "company_id", "hire_date", "exit_date", "exit_reason", "turnover",
        *[F.col(k).alias(k.lower()) for k in kinds])


def leave_and_overtime(absences: DataFrame, payroll: DataFrame) -> DataFrame:
    """Per employee and day: absence kind (sick leave carries its diagnosis)
    and overtime hours, accrued in the month before they were paid.

    absences: employee, kind, diagnosis, date_from, date_to (distinct rows are
    one absence; repeats in the history are collapsed).
    payroll: employee, paid_on, overtime_hours.
    """
    a = expand_days(absences.distinct(), "date_from", "date_to").select(
        "employee", "day", "kind", F.when(F.col("kind") == "sick", F.col("diagnosis")).alias("diagnosis"))
    # one absence speaks for a day: sick leave before any other, a known diagnosis before none
    first = F.min(F.struct(F.col("kind") != "sick", F.col("diagnosis").isNull(), "kind", "diagnosis"))
    a = a.groupBy("employee", "day").agg(first.alias("a")).select(
        "employee", "day", F.col("a.kind").alias("absence_kind"), "a.diagnosis")
    p = (payroll.withColumn("day", F.add_months("paid_on", -1))
         .groupBy("employee", "day").agg(F.sum("overtime_hours").alias("overtime_hours")))
    j = a.join(p, ["employee", "day"], "full")
    return j.select("employee", "day", "absence_kind", "diagnosis",
                    (F.col("absence_kind") == "sick").alias("sick_leave"),
                    F.coalesce("overtime_hours", F.lit(0.0)).alias("overtime_hours"))
