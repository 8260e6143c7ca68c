"""Technician shift rosters and ledger third-party dimensions."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.parse import concat_key, fixed_width
from ..functions.time import at_midnight, seconds_between
from ..operators.aggregates import latest_per_key
from ..operators.reshape import union_distinct


def shift_roster(grid: DataFrame, shifts: DataFrame, day_cols: Sequence[str]) -> DataFrame:
    """Dated shifts from a weekly roster grid (person, week_start, one shift
    code column per weekday) under the shift definition valid on each date.

    ``shifts``: code, start_s, end_s (seconds of day), overnight, valid_from,
    valid_to.  When several definitions are valid, the latest ``valid_from``
    wins.  Overnight shifts end on the next day; codes without a definition
    (days off) give no row.
    """
    # dealt out by person while a week is still one row, so that no task expands and sorts a whole file's days
    dealt = grid.repartition(int(grid.sparkSession.conf.get("spark.sql.shuffle.partitions")), "person")
    long = dealt.select("person", "week_start", F.posexplode(F.array(*day_cols)).alias("_offset", "code"))
    days = long.withColumn("day", F.date_add("week_start", F.col("_offset"))).filter(F.col("code").isNotNull())
    j = days.join(F.broadcast(shifts.withColumnRenamed("code", "_scode")),
                  (F.col("code") == F.col("_scode")) & (F.col("day") >= F.col("valid_from"))
                  & (F.col("day") <= F.col("valid_to")))
    best = latest_per_key(j.select("person", "day", "code", "valid_from", "start_s", "end_s", "overnight"),
                          ["person", "day"], ["valid_from", "code"])
    start = F.timestamp_add("SECOND", F.col("start_s"), at_midnight("day"))
    end = F.timestamp_add("SECOND", F.col("end_s"), at_midnight("day"))
    end = F.when(F.col("overnight"), F.timestamp_add("DAY", F.lit(1), end)).otherwise(end)
    return best.select("person", "day", "code", start.alias("shift_start"), end.alias("shift_end"),
                       (seconds_between(start, end) / 3600.0).alias("hours"))


def third_party_dimension(ledgers: Sequence[DataFrame], company_maps: Sequence[dict | None],
                          id_width: int = 12) -> DataFrame:
    """Third parties of several ledgers in one dimension: company ids of each
    ledger remapped to the warehouse's, duplicates merged, and a numeric
    surrogate key of company id and zero-padded third-party id (a longer id
    raises an error, as it would be cut).

    Each ledger has company_id, third_party_id, name, country.
    """
    merged = union_distinct(ledgers, company_maps, "company_id")
    one = latest_per_key(merged, ["company_id", "third_party_id"], ["name", "country"])
    key = concat_key("company_id", fixed_width("third_party_id", id_width))
    return one.select(key.alias("third_party_key"), "company_id", "third_party_id", "name", "country")


def report_mappings(sheets: Sequence[tuple[DataFrame, Sequence[int]]]) -> DataFrame:
    """Account-to-report-line maps, one copy per company of each sheet.

    Each sheet (code, level1, level2, cost_centre) is replicated for its
    companies by exploding a literal company list (no cross join).  Keys have
    fixed widths (account 8 digits, cost centre 6), so none can meet another:
    ``account_key`` = company and code; ``budget_key`` adds the cost centre
    when the line has one; ``by_cost_centre`` flags accounts budgeted per
    cost centre (any of their lines has one).
    """
    out = None
    for rows, companies in sheets:
        part = rows.distinct().withColumn("company_id", F.explode(F.array(*[F.lit(c) for c in companies])))
        out = part if out is None else out.unionByName(part)
    account = fixed_width("code", 8)
    out = out.withColumn("account_key", concat_key("company_id", account)).withColumn(
        "budget_key", F.when(F.col("cost_centre").isNull(), F.col("account_key"))
        .otherwise(concat_key("company_id", account, fixed_width("cost_centre", 6))))
    flags = out.groupBy("account_key").agg(F.max(F.col("cost_centre").isNotNull()).alias("by_cost_centre"))
    return out.join(flags, "account_key").select("company_id", "code", "level1", "level2", "cost_centre",
                                                 "account_key", "budget_key", "by_cost_centre")


def ledger_facts(entries: DataFrame, budget: DataFrame, mappings: DataFrame,
                 excluded_status: str = "annulled") -> DataFrame:
    """Actual and budget per company, account, cost centre and month with the
    account's report lines.

    Entries and budget meet on a report key that includes the cost centre
    only for accounts budgeted by cost centre; for the others the cost centre
    is dropped from the key and the output.  Flagged (annulled) entries are
    left out.  Money is summed as decimals.

    entries: company_id, code, cost_centre, day, status, debit, credit.
    budget: company_id, code, cost_centre, month, amount.
    mappings: the output of ``report_mappings``.
    """
    accounts = mappings.groupBy("company_id", "code").agg(
        F.min("level1").alias("level1"), F.min("level2").alias("level2"),
        F.max("by_cost_centre").alias("by_cost_centre"))

    def keyed(df: DataFrame) -> DataFrame:
        j = df.join(accounts, ["company_id", "code"], "left")
        return j.withColumn("cost_centre", F.when(F.coalesce("by_cost_centre", F.lit(False)), F.col("cost_centre")))

    money = (F.col("debit") - F.coalesce(F.col("credit"), F.lit(0.0))).cast("decimal(38,4)")
    actual = (keyed(entries.filter(~F.coalesce(F.col("status") == excluded_status, F.lit(False))))
              .groupBy("company_id", "code", "cost_centre", F.trunc("day", "month").alias("month"))
              .agg(F.sum(money).cast("double").alias("actual")))
    planned = (keyed(budget).groupBy("company_id", "code", "cost_centre", "month")
               .agg(F.sum(F.col("amount").cast("decimal(38,4)")).cast("double").alias("budget")))
    keys = ["company_id", "code", "cost_centre", "month"]
    cond = [actual[k] == planned[k] for k in ("company_id", "code", "month")]
    cond.append(actual["cost_centre"].eqNullSafe(planned["cost_centre"]))
    j = actual.join(planned, cond, "full").select(
        *[F.coalesce(actual[k], planned[k]).alias(k) for k in keys], "actual", "budget")
    return j.join(accounts.select("company_id", "code", "level1", "level2"), ["company_id", "code"], "left").select(
        "company_id", "code", "cost_centre", "month", "level1", "level2", "actual", "budget")
