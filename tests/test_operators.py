"""Ordered operators: results must not depend on how keys are split into buckets."""

import datetime as dt
import random

from pyspark.sql import functions as F

from voltfleet.operators.aggregates import exact_median
from voltfleet.operators.joins import asof_join, interval_join, not_in
from voltfleet.operators.windows import carry_last, time_bucket


def _rows(seed=7):
    rnd = random.Random(seed)
    t0 = dt.datetime(2024, 1, 1)
    rows = []
    for i in range(400):
        key = "HOT" if i % 4 else rnd.choice(["A", "B", None])
        ts = t0 + dt.timedelta(seconds=rnd.randint(0, 5 * 3600))
        value = rnd.choice([None, None, rnd.randint(1, 99)])
        rows.append((i, key, ts, value))
    return rows


def test_carry_last_is_independent_of_buckets_and_matches_brute_force(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "id int, k string, ts timestamp_ntz, v int")
    results = []
    for seconds in (None, 60, 900, 3600):
        bucket = time_bucket("ts", seconds) if seconds else None
        out = carry_last(df, ["k"], ["ts", "id"], F.col("v"), "last_v", bucket=bucket)
        results.append(sorted((r.id, r.last_v) for r in out.collect()))
    assert all(r == results[0] for r in results[1:])
    expected = {}
    for key in {r[1] for r in rows}:
        last = None
        for i, k, ts, v in sorted((r for r in rows if r[1] == key), key=lambda r: (r[2], r[0])):
            if key is not None and v is not None:
                last = v
            expected[i] = last if key is not None else None
    assert results[0] == sorted(expected.items())


def test_asof_join_is_independent_of_buckets_and_matches_brute_force(spark):
    rnd = random.Random(3)
    t0 = dt.datetime(2024, 1, 1)
    left = [(i, "HOT" if i % 3 else "C", t0 + dt.timedelta(seconds=rnd.randint(0, 4 * 3600))) for i in range(300)]
    right = [("HOT" if j % 3 else "C", t0 + dt.timedelta(seconds=rnd.randint(0, 4 * 3600)), rnd.randint(1, 3), j)
             for j in range(120)]
    right += [("HOT", right[1][1], 9, 999)]  # a tie on time: the greater tie value wins
    l_df = spark.createDataFrame(left, "id int, k string, ts timestamp_ntz")
    r_df = spark.createDataFrame(right, "k string, rts timestamp_ntz, tie int, payload int")
    results = []
    for seconds in (None, 300, 3600):
        out = asof_join(l_df, r_df, ["k"], "ts", "rts", ["payload"], tie=["tie"], bucket_seconds=seconds)
        results.append(sorted((r.id, r.payload) for r in out.collect()))
    assert all(r == results[0] for r in results[1:])
    expected = []
    for i, k, ts in left:
        cands = [r for r in right if r[0] == k and r[1] <= ts]
        best = max(cands, key=lambda r: (r[1], r[2]), default=None)
        expected.append((i, best[3] if best else None))
    assert results[0] == sorted(expected)


def test_interval_join_matches_all_pairs(spark):
    rnd, t0 = random.Random(5), dt.datetime(2024, 1, 1)

    def at():
        return t0 + dt.timedelta(seconds=rnd.randint(0, 4 * 3600))

    points = [(i, rnd.choice(["HOT", "HOT", "A", None]), rnd.choice([at(), at(), None])) for i in range(300)] + [(999, "HOT", t0)]
    spans = [(i, rnd.choice(["HOT", "A", "B", None]), at(), rnd.choice([at(), at(), None])) for i in range(60)] + [(998, "HOT", t0, t0)]
    found = interval_join(spark.createDataFrame(points, "id int, k string, ts timestamp_ntz"),
                          spark.createDataFrame(spans, "span int, k string, a timestamp_ntz, b timestamp_ntz"), ["k"], "ts", "a", "b", ["span"], 600)
    assert sorted((r.id, r.span) for r in found.collect()) == sorted(
        (i, span) for i, k, ts in points for span, other, a, b in spans if k and k == other and ts and b and a <= ts <= b)


def test_exact_median_equals_the_built_in_one(spark):
    rnd = random.Random(6)
    rows = [(rnd.choice("aab"), rnd.choice([None, 5.0, float(rnd.randint(0, 50)), rnd.random()])) for _ in range(501)] + [("c", None), ("d", 2.0)]
    df = spark.createDataFrame(rows, "k string, v double").repartition(5)
    want = {r.k: r.m for r in df.groupBy("k").agg(F.median("v").alias("m")).collect() if r.m is not None}
    assert {r.k: r.m for r in exact_median(df, ["k"], "v", "m").collect()} == want
    assert exact_median(df, [], "v", "m").first().m == df.agg(F.median("v")).first()[0]


def test_not_in_treats_nulls_as_sql_does(spark):
    df = spark.createDataFrame([(1,), (2,), (None,)], "k int")
    for listed in ([], [(2,)], [(2,), (None,)]):
        other = spark.createDataFrame(listed, "k int")
        df.createOrReplaceTempView("asked")
        other.createOrReplaceTempView("listed")
        want = spark.sql("SELECT k FROM asked WHERE k NOT IN (SELECT k FROM listed)").collect()
        assert sorted(not_in(df, other, "k").collect(), key=str) == sorted(want, key=str)
