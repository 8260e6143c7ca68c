"""Temporal joins Spark has no built-in DataFrame operator for."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .windows import carry_last, time_bucket


def asof_join(left: DataFrame, right: DataFrame, by: Sequence[str], left_ts: str,
              right_ts: str, payload: Sequence[str], tie: Sequence[str] = (),
              how: str = "left", bucket_seconds: int | None = 3600) -> DataFrame:
    """Attach to each left row the right row with equal ``by`` keys and the
    greatest ``right_ts <= left_ts``.

    Right rows tied on time are ranked by the ``tie`` columns ascending, so the
    greatest tie wins.  ``payload`` right columns are added to the left rows
    (null when nothing matches; ``how="inner"`` drops those rows).  Null keys
    or times never match.  The right side must name its key columns like the
    left side; payload names must not clash with left columns.

    Plan: one tagged union of both sides, shuffled once on the keys (and a time
    bucket, so hot keys split across tasks), with a null-skipping ``last``
    over right rows at equal time sorted before left rows.
    """
    by, payload, tie = list(by), list(payload), list(tie)
    lcols = left.columns
    l_side = (left.withColumn("_aj_ts", F.col(left_ts))
              .withColumn("_aj_side", F.lit(1)))
    r_side = (right.filter(F.col(right_ts).isNotNull())
              .select(*by, F.col(right_ts).alias("_aj_ts"),
                      *[F.col(t).alias(f"_aj_tie{i}") for i, t in enumerate(tie)],
                      F.struct(*payload).alias("_aj_payload"))
              .withColumn("_aj_side", F.lit(0)))
    both = l_side.unionByName(r_side, allowMissingColumns=True)
    order = ["_aj_ts", "_aj_side", *[f"_aj_tie{i}" for i in range(len(tie))]]
    bucket = time_bucket("_aj_ts", bucket_seconds) if bucket_seconds else None
    matched = carry_last(both, by, order,
                         F.when(F.col("_aj_side") == 0, F.col("_aj_payload")),
                         "_aj_match", bucket=bucket)
    out = (matched.filter(F.col("_aj_side") == 1)
           .withColumn("_aj_match", F.when(F.col("_aj_ts").isNotNull(), F.col("_aj_match"))))
    if how == "inner":
        out = out.filter(F.col("_aj_match").isNotNull())
    elif how != "left":
        raise ValueError("how must be 'left' or 'inner'")
    return out.select(*lcols, *[F.col("_aj_match")[p].alias(p) for p in payload])


def within_interval(points: DataFrame, intervals: DataFrame, by: Sequence[str],
                    ts: str, lo: str, hi: str) -> DataFrame:
    """Points lying inside at least one inclusive ``[lo, hi]`` interval of the
    same key; each point is returned once (a semi join with a range residual)."""
    cond = [points[k] == intervals[k] for k in by]
    cond += [points[ts] >= intervals[lo], points[ts] <= intervals[hi]]
    return points.join(intervals, on=cond, how="left_semi")


def interval_join(points: DataFrame, intervals: DataFrame, by: Sequence[str], ts: str, lo: str, hi: str,
                  payload: Sequence[str], bucket_seconds: int = 3600) -> DataFrame:
    """Attach to each point every interval of the same key whose inclusive ``[lo, hi]`` holds it.

    One row per match, with the ``payload`` columns of the interval; points
    outside all intervals, null keys and null times give none.  Intervals are
    cut into time buckets and joined on key and bucket, so the points of a
    busy key are spread over many tasks and compared with few intervals.
    """
    by, payload = list(by), list(payload)
    buckets = F.when(F.col(lo) <= F.col(hi), F.sequence(time_bucket(lo, bucket_seconds), time_bucket(hi, bucket_seconds)))
    cut = intervals.select(*by, F.struct(F.col(lo).alias("lo"), F.col(hi).alias("hi"), *payload).alias("_interval"),
                           F.explode(buckets).alias("_bucket"))
    return (points.withColumn("_bucket", time_bucket(ts, bucket_seconds)).join(cut, [*by, "_bucket"])
            .filter(F.col(ts).between(F.col("_interval.lo"), F.col("_interval.hi")))
            .select(*points.columns, *[F.col("_interval")[c].alias(c) for c in payload]))


def not_in(df: DataFrame, listed: DataFrame, key: str) -> DataFrame:
    """Rows whose ``key`` is not among the listed ones, as SQL's ``NOT IN`` has it.

    A null in the list gives no rows, and so does a null key unless the list is
    empty.  The list is joined by equality, never compared row by row.
    """
    counts = listed.agg(F.struct(F.count(F.lit(1)).alias("rows"), F.count(key).alias("known"))).scalar()
    rest = df.join(listed.select(key).distinct(), key, "left_anti")
    return rest.filter((counts["rows"] == 0) | ((counts["rows"] == counts["known"]) & F.col(key).isNotNull())).select(*df.columns)
