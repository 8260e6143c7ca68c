"""Grouped aggregates: robust outlier flags, first values and latest rows.

Latest / first row per key is written as ``max_by`` / ``min_by`` aggregates
rather than ``row_number() == 1`` windows: aggregates combine map-side, so a
key holding a large share of the rows never lands whole in one task.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                   latest: bool = True) -> DataFrame:
    """One row per key: the row with the greatest (or least) ``order`` tuple."""
    keys, order = list(keys), list(order)
    rest = [c for c in df.columns if c not in keys]
    pick = F.max_by if latest else F.min_by
    row = pick(F.struct(*rest), F.struct(*order)).alias("_row")
    return df.groupBy(*keys).agg(row).select(*keys, "_row.*")


def first_non_null(value: str | Column, order: Column) -> Column:
    """Aggregate: the first non-null ``value`` in ``order`` within the group."""
    v = F.col(value) if isinstance(value, str) else value
    return F.min_by(v, F.when(v.isNotNull(), order))


def exact_median(df: DataFrame, by: Sequence[str], value: str | Column, out: str) -> DataFrame:
    """The exact median of the non-null values of every ``by`` group (of all rows without ``by``).

    Equal to ``median``, which holds all values of a group in one task.  Here
    the distinct values and their counts are dealt out in ranges, and only the
    range that holds a group's middle is looked at row by row.
    """
    by = list(by)
    counts = (df.select(*by, (F.col(value) if isinstance(value, str) else value).cast("double").alias("_value"))
              .filter(F.col("_value").isNotNull()).groupBy(*by, "_value").agg(F.count(F.lit(1)).alias("_n")))
    placed = (counts.repartitionByRange(*by, "_value").withColumn("_range", F.spark_partition_id())
              .checkpoint())  # ranges must not move between the two reads
    group = Window.partitionBy(*by)
    ranges = (placed.groupBy(*by, "_range").agg(F.sum("_n").alias("_size"))
              .withColumn("_upto", F.sum("_size").over(group.orderBy("_range"))).withColumn("_all", F.sum("_size").over(group))
              .withColumns({"_low": F.floor((F.col("_all") - 1) / 2), "_high": F.floor(F.col("_all") / 2)})
              .filter((F.col("_upto") > F.col("_low")) & (F.col("_upto") - F.col("_size") <= F.col("_high"))))
    inside = Window.partitionBy(*by, "_range").orderBy("_value")
    rank = F.col("_upto") - F.col("_size") + F.sum("_n").over(inside)
    middle = placed.join(ranges, [*by, "_range"]).withColumn("_rank", rank)
    return middle.groupBy(*by).agg((F.min(F.when(F.col("_rank") > F.col("_low"), F.col("_value"))) * 0.5
                                    + F.min(F.when(F.col("_rank") > F.col("_high"), F.col("_value"))) * 0.5).alias(out))


def mad_inliers(df: DataFrame, by: Sequence[str], value: str, out: str,
                k: float = 2.0) -> DataFrame:
    """Flag ``abs(x - median) <= k * MAD`` within each ``by`` group.

    MAD is the median of absolute deviations from the group median, both
    medians exact and over non-null values (no 1.4826 scaling).  A null value
    is never an inlier.  The input is written once, to the session's
    checkpoint folder, and read for each of the two medians.
    """
    by, df = list(by), df.checkpoint()
    medians = exact_median(df, by, value, "_median")
    apart = df.join(medians, by, "left").withColumn("_apart", F.abs(F.col(value) - F.col("_median")))
    flagged = apart.join(exact_median(apart, by, "_apart", "_mad"), by, "left")
    return (flagged.withColumn(out, F.coalesce(F.col("_apart") <= F.lit(k) * F.col("_mad"), F.lit(False)))
            .select(*df.columns, out))
