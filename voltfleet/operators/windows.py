"""Ordered-window operators that stay balanced when one key is very hot.

A window partitioned by a key sends every row of that key to one task.  When a
single bus sends a large share of all frames, that task becomes the job.  The
operators here optionally *split* each key into consecutive buckets of its
ordering column (for example one hour of event time):

1. a partial aggregate (map-side combined) finds, per key and bucket, the last
   non-null value in order;
2. a tiny window over those per-bucket results carries the value across
   buckets, giving each bucket the value it starts with;
3. that seed row is unioned in front of the bucket's rows and the ordinary
   window runs per key *and bucket*, so hot keys spread over many tasks.

The result is identical to the unsplit window; only the work distribution
changes.
"""

from __future__ import annotations

from functools import reduce
from typing import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.time import epoch_seconds


def time_bucket(ts: str | Column, seconds: int) -> Column:
    """Bucket number of a wall-clock time in fixed ``seconds`` slices."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.floor(epoch_seconds(c) / F.lit(seconds)).cast("long")


def _all_not_null(cols: Sequence[str]) -> Column:
    return reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols], F.lit(True))


def carry_last(df: DataFrame, by: Sequence[str], order: Sequence[str], value: Column,
               out: str, bucket: Column | None = None,
               include_current: bool = True) -> DataFrame:
    """Add ``out``: the last non-null ``value`` at or before each row.

    ``order`` lists ascending column names giving the row order within ``by``.
    With ``include_current=False`` only strictly earlier rows count (a
    null-skipping ``lag``).  Rows with a null key get null.  ``bucket`` is an
    optional expression that never decreases along ``order`` within a key;
    when given, the key is split into buckets as described in the module doc.
    """
    by, order = list(by), list(order)
    end = Window.currentRow if include_current else -1
    val = F.when(_all_not_null(by), value)
    if bucket is None:
        w = Window.partitionBy(*by).orderBy(*order).rowsBetween(Window.unboundedPreceding, end)
        return df.withColumn(out, F.last(val, ignorenulls=True).over(w))

    rows = df.withColumn("_cl_v", val).withColumn("_cl_b", bucket)
    rows = rows.withColumn("_cl_v", F.when(F.col("_cl_b").isNotNull(), F.col("_cl_v")))
    last_in_bucket = (
        rows.groupBy(*by, "_cl_b")
        .agg(F.max_by("_cl_v", F.when(F.col("_cl_v").isNotNull(), F.struct(*order)))
             .alias("_cl_last")))
    across = Window.partitionBy(*by).orderBy("_cl_b").rowsBetween(Window.unboundedPreceding, -1)
    seeds = (last_in_bucket
             .withColumn("_cl_v", F.last("_cl_last", ignorenulls=True).over(across))
             .filter(F.col("_cl_v").isNotNull())
             .select(*by, "_cl_b", "_cl_v", F.lit(0).alias("_cl_seed")))
    both = rows.withColumn("_cl_seed", F.lit(1)).unionByName(seeds, allowMissingColumns=True)
    w = (Window.partitionBy(*by, "_cl_b").orderBy("_cl_seed", *order)
         .rowsBetween(Window.unboundedPreceding, end))
    return (both.withColumn(out, F.last("_cl_v", ignorenulls=True).over(w))
            .filter(F.col("_cl_seed") == 1)
            .drop("_cl_v", "_cl_b", "_cl_seed"))


def previous_row(df: DataFrame, by: Sequence[str], order: Sequence[str],
                 cols: Sequence[str], out: str, bucket: Column | None = None) -> DataFrame:
    """Add ``out``: a struct of ``cols`` from the previous row (null for the first).

    Unlike ``carry_last`` this returns the literal previous row, nulls included.
    """
    return carry_last(df, by, order, F.struct(*cols), out, bucket=bucket,
                      include_current=False)


def mark_starts(df: DataFrame, by: Sequence[str], order: Sequence[str],
                starts: Callable[[Column], Column], cols: Sequence[str],
                out: str, bucket: Column | None = None) -> DataFrame:
    """Group consecutive rows: a new group begins where ``starts(prev)`` holds.

    ``starts`` receives the previous row's struct of ``cols`` (null for the
    first row) and returns a boolean column.  ``out`` identifies each group by
    the struct of ``order`` columns of its first row, which also sorts groups.
    """
    prev = previous_row(df, by, order, cols, "_ms_prev", bucket)
    flagged = prev.withColumn(
        "_ms_start", F.col("_ms_prev").isNull() | F.coalesce(starts(F.col("_ms_prev")), F.lit(False)))
    key = F.when(F.col("_ms_start"), F.struct(*order))
    return carry_last(flagged, by, order, key, out, bucket=bucket).drop("_ms_prev", "_ms_start")


def sessionize(df: DataFrame, by: Sequence[str], ts: str, order: Sequence[str],
               gap_exceeded: Callable[[Column, Column], Column], out: str,
               bucket_seconds: int | None = 3600) -> DataFrame:
    """Split each key's events into sessions at gaps.

    ``gap_exceeded(prev_ts, ts)`` decides whether the step from the previous
    event opens a new session (e.g. ``> 3600 s`` or ``>= 10 whole seconds``).
    ``out`` is the struct of ``order`` values of the session's first event.
    """
    bucket = time_bucket(ts, bucket_seconds) if bucket_seconds else None
    return mark_starts(df, by, order, lambda p: gap_exceeded(p[ts], F.col(ts)),
                       [ts], out, bucket=bucket)


def number_groups(groups: DataFrame, by: Sequence[str], key: str, out: str) -> DataFrame:
    """Number group keys 1, 2, ... within ``by`` in key order (one row per group)."""
    w = Window.partitionBy(*by).orderBy(key)
    return groups.withColumn(out, F.row_number().over(w))
