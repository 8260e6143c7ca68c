"""Hard negatives against scoring every pair."""

import math

import numpy as np
import pytest

from voltfleet.llm import negatives

SCHEMA = "vec_id long, embedding array<float>, label string, id int, slice string"  # the last two clash with the operator's own names


def brute_force(rows, is_anchor):
    rows = [(i, [math.floor(256 * float(np.float32(x))) for x in v], label) for i, v, label, *_ in rows
            if i is not None and v is not None and label is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = set()
    for anchor, v, label in {r[0]: r for r in rows if is_anchor(r[0])}.values():
        scored = sorted((-sum(a * b for a, b in zip(v, w)), i, other) for i, w, other in rows if i != anchor)
        for score, positive, _ in [s for s in scored if s[2] == label][:5]:
            close = [s for s in scored if s[2] != label and 80 * -score <= 100 * -s[0] <= 100 * -score][:5]
            out |= {(anchor, positive, rank + 1, i, -score, -s) for rank, (s, i, _) in enumerate(close)}
    return out


@pytest.mark.parametrize("spread", [0.05, 0.5])
def test_negatives_match_all_pairs(spark, monkeypatch, spread):
    monkeypatch.setattr(negatives, "SLICE_ROWS", 90)
    monkeypatch.setattr(negatives, "BLOCK_ANCHORS", 7)
    monkeypatch.setattr(negatives, "WINDOW_ROWS", 8)
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(12, 6))
    rows = [(i, (centres[i % 12] + spread * rng.normal(size=6)).tolist(), "abc"[i % 5 % 3], 1, "") for i in range(400)]
    rows += [(400 + i, rows[8][1], "abc"[i % 3], 1, "") for i in range(40)]  # ties
    rows += [(500, None, "a", 1, ""), (501, [1.0, None], "a", 1, ""), (502, [float("nan")] * 6, "a", 1, ""),
             (503, [float("inf")] * 6, "b", 1, ""), (504, rows[0][1], None, 1, ""), (None, rows[0][1], "b", 1, ""),
             (505, [], "a", 1, ""), (510, [0.0] * 6, "b", 1, ""), (515, [1.0, 2.0], "c", 1, "")]
    found = negatives.hard_negatives(spark.createDataFrame(rows, SCHEMA).repartition(3), negatives.F.col("vec_id") % 5 == 0)
    found = [tuple(r) for r in found.collect()]
    assert len(found) == len(set(found)) > 300
    assert set(found) == brute_force(rows, lambda i: i % 5 == 0)


def test_tables_without_vectors_or_anchors(spark):
    assert negatives.hard_negatives(spark.createDataFrame([], SCHEMA)).count() == 0
    rows = spark.createDataFrame([(1, [1.0], "a", 1, ""), (2, [1.0], "b", 1, "")], SCHEMA)
    assert negatives.hard_negatives(rows, negatives.F.lit(False)).count() == 0
    assert negatives.hard_negatives(rows).count() == 0
    repeated = spark.createDataFrame([(1, [1.0], "a", 1, "")] * 3 + [(2, [1.0], "a", 1, ""), (3, [0.9], "b", 1, "")], SCHEMA)
    assert {tuple(r) for r in negatives.hard_negatives(repeated, negatives.F.col("vec_id") == 1).collect()} == {
        (1, 2, 1, 3, 65536, 58880)}
