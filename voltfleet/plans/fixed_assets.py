"""Fixed assets: depreciation plan, book values from posted movements, and the monthly budgets beside them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MONEY = "decimal(24,2)"


def depreciation_schedule(assets: DataFrame, until: dt.date) -> DataFrame:
    """One row per asset and month, from the month of purchase to that of ``until``, with the planned value at its end.

    ``assets`` holds company_id, asset, acquired, cost, salvage and life_months, one row per asset.
    Depreciation is a straight line from the month after the purchase.  The
    sum so far is rounded, not the monthly amount, so that the plan ends at the
    salvage value to the cent.  An asset without a date, cost or life has no plan.
    """
    bought = F.trunc("acquired", "month")
    months = F.floor(F.months_between(F.lit(until.replace(day=1)), bought)).cast("int")
    cost, salvage = F.col("cost").cast(MONEY), F.coalesce(F.col("salvage").cast(MONEY), F.lit(0).cast(MONEY))
    spent = F.least(F.col("age"), F.col("life_months")).cast("decimal(8,0)")
    return (assets.filter((F.col("life_months") > 0) & cost.isNotNull() & (months >= 0))
            .withColumn("age", F.explode(F.sequence(F.lit(0), months)))
            .select("company_id", "asset", F.add_months(bought, F.col("age")).alias("month"),
                    F.when(F.col("age") == 0, cost).otherwise(F.lit(0)).cast(MONEY).alias("bought"),
                    (cost - F.round((cost - salvage) * spent / F.col("life_months").cast("decimal(8,0)"), 2)).cast(MONEY).alias("planned_value")))


def asset_book(schedule: DataFrame, movements: DataFrame) -> DataFrame:
    """Opening value, purchase, posted movements and closing value per asset and month, against the plan.

    ``movements`` holds company_id, asset, movement_id, posted (a date) and
    amount (negative when value is lost); both ledgers may send a movement, so
    it counts once.  What was posted before an asset's first month counts in
    that month; movements of unknown assets and after the plan's last month are left out.
    """
    key = ["company_id", "asset"]
    first = schedule.groupBy(*key).agg(F.min("month").alias("_first"))
    posted = (movements.dropDuplicates([*key, "movement_id"]).join(first, key)
              .groupBy(*key, F.greatest(F.trunc("posted", "month"), "_first").alias("month"))
              .agg(F.sum(F.col("amount").cast(MONEY)).cast(MONEY).alias("posted")))
    none = F.lit(0).cast(MONEY)
    months = schedule.join(posted, [*key, "month"], "left").withColumn("posted", F.coalesce("posted", none))
    so_far = Window.partitionBy(*key).orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    closing = F.sum(F.col("bought") + F.col("posted")).over(so_far).cast(MONEY)
    return (months.withColumn("closing_value", closing)
            .select(*key, "month", (F.col("closing_value") - F.col("bought") - F.col("posted")).cast(MONEY).alias("opening_value"), "bought", "posted",
                    "closing_value", "planned_value", (F.col("closing_value") - F.col("planned_value")).cast(MONEY).alias("off_plan")))


def asset_and_budget_facts(book: DataFrame, budgets: DataFrame) -> DataFrame:
    """Per company and month: the assets' values and movements, and the budget of every kind.

    ``budgets`` holds company_id, month, kind (cash_flow, fleet_km or
    fleet_cost) and amount.  Months with only assets or only a budget stay.
    """
    sums = ["opening_value", "bought", "posted", "closing_value", "planned_value", "off_plan"]
    assets = book.groupBy("company_id", "month").agg(F.count(F.lit(1)).alias("assets"), *[F.sum(c).cast(MONEY).alias(c) for c in sums])
    kinds = ["cash_flow", "fleet_km", "fleet_cost"]
    planned = budgets.groupBy("company_id", F.trunc("month", "month").alias("month")).agg(
        *[F.sum(F.when(F.col("kind") == k, F.col("amount").cast(MONEY))).cast(MONEY).alias(f"{k}_budget") for k in kinds])
    return assets.join(planned, ["company_id", "month"], "full")
