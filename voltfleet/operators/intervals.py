"""Interval operators: day expansion and splitting at a daily cut time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import col_


def days_of(start: str | Column, end: str | Column) -> Column:
    """The dates of the inclusive ``[start, end]`` range as an array (null when reversed)."""
    s, e = F.to_date(col_(start)), F.to_date(col_(end))
    return F.when(s <= e, F.sequence(s, e, F.expr("INTERVAL 1 DAY")))


def expand_days(df: DataFrame, start: str | Column, end: str | Column, out: str = "day") -> DataFrame:
    """One row per date of the inclusive ``[start, end]`` range (none when reversed)."""
    return df.withColumn(out, F.explode(days_of(start, end)))


def daily_cuts(df: DataFrame, start: str, end: str, cut_seconds: int, out: str = "cut_ts") -> DataFrame:
    """One row per daily cut (midnight + ``cut_seconds``) with ``start <= cut <= end``."""
    first_day = F.to_date(F.col(start))
    first_cut = F.timestamp_add("SECOND", F.lit(cut_seconds), first_day.cast("timestamp_ntz"))
    first_cut = F.when(first_cut < F.col(start), F.timestamp_add("DAY", F.lit(1), first_cut)).otherwise(first_cut)
    n_days = F.floor(F.timestamp_diff("SECOND", first_cut, F.col(end)) / F.lit(86_400))
    offsets = F.when(first_cut <= F.col(end), F.sequence(F.lit(0), n_days.cast("int")))
    return (df.withColumn("_cut_i", F.explode(offsets))
            .withColumn(out, F.timestamp_add("DAY", F.col("_cut_i"), first_cut))
            .drop("_cut_i"))
