"""Hard negatives for contrastive training: rows of other labels that score almost as high as true matches.

Every vector is stored with its angles to a few reference directions.  By the
triangle inequality these angles bound the angle between any two vectors;
times the norms, they bound their inner product.  Rows are kept in windows of
similar angles, and only windows whose bounds overlap the wanted scores are
scored, as exact integers.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voltfleet.llm.common import materialize

DIRECTIONS = 16
SLICE_ROWS = 8192
BLOCK_ANCHORS = 512
WINDOW_ROWS = 256
LARGEST = 1 << 20
_ROW = "id long, label long, vector binary, norm double, angles binary, nearest int, angle double"


def _matrix(column: pa.ChunkedArray | pa.Array, kind: type) -> np.ndarray:
    values = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return np.frombuffer(b"".join(values.to_pylist()), kind).reshape(len(values), -1)


def _padded(lists: pa.Array, width: int) -> np.ndarray:
    sizes = lists.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    row = np.repeat(np.arange(len(sizes)), sizes)
    column = np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    out = np.zeros((len(sizes), width), np.int32)
    out[row, column] = lists.flatten().to_numpy(zero_copy_only=False)
    return out


def _angles(vectors: np.ndarray, directions: np.ndarray) -> np.ndarray:
    a, b = vectors.astype(np.float64), directions.astype(np.float64)
    norms = np.linalg.norm(a, axis=1)[:, None] * np.linalg.norm(b, axis=1)
    return np.arccos(np.clip(np.divide(a @ b.T, norms, out=np.zeros_like(norms), where=norms > 0), -1, 1))


def placed(vectors: DataFrame, scale: int) -> DataFrame:
    """Integer vectors (columns id, label, vector) with norms and angles, in slices of neighbouring rows."""
    flaw = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    whole = (vectors.where(F.col("id").isNotNull() & F.col("label").isNotNull() & F.col("vector").isNotNull()).where(~flaw)
             .select("id", F.xxhash64("label").alias("label"), F.transform(
                 F.col("vector").cast("array<double>"),
                 lambda x: F.floor(F.greatest(F.lit(-LARGEST), F.least(F.lit(LARGEST), x * scale))).cast("int")).alias("vector")))
    rows, width = whole.agg(F.count("*"), F.max(F.size("vector"))).first()
    width = max(width or 0, 1)
    some = whole.orderBy(F.xxhash64("id"), "id").limit(DIRECTIONS).select("vector").collect()
    directions = np.zeros((max(len(some), 1), width), np.int32)
    for i, row in enumerate(some):
        directions[i, :len(row.vector)] = row.vector

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                vector = _padded(batch["vector"], width)
                angles = _angles(vector, directions)
                nearest = angles.argmin(axis=1)
                yield pa.RecordBatch.from_arrays([
                    batch["id"], batch["label"], pa.array([v.tobytes() for v in vector], pa.binary()),
                    pa.array(np.linalg.norm(vector.astype(np.float64), axis=1)),
                    pa.array([a.tobytes() for a in angles], pa.binary()), pa.array(nearest.astype(np.int32)),
                    pa.array(angles.min(axis=1))], ["id", "label", "vector", "norm", "angles", "nearest", "angle"])

    return materialize(whole.mapInArrow(place, _ROW)
                       .repartitionByRange(ceil(rows / SLICE_ROWS) or 1, "nearest", "angle", "id")
                       .withColumn("slice", F.spark_partition_id()), "vectors")


def _bounds(rows: dict[str, np.ndarray], edges: np.ndarray, anchors: dict[str, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The lowest and highest score that each anchor can have in each window, rounding errors included."""
    least, most = np.minimum.reduceat(rows["angles"], edges), np.maximum.reduceat(rows["angles"], edges)
    short, long = np.minimum.reduceat(rows["norm"], edges), np.maximum.reduceat(rows["norm"], edges)
    near, far = np.zeros((len(anchors["norm"]), len(edges))), np.full((len(anchors["norm"]), len(edges)), np.pi)
    for own, low, high in zip(anchors["angles"].T, least.T, most.T):
        own = own[:, None]
        near = np.maximum(near, np.maximum(own - high, low - own))
        far = np.minimum(far, np.minimum(own + high, 2 * np.pi - own - low))
    norm, near, far = anchors["norm"][:, None], np.cos(near), np.cos(np.maximum(near, far))
    spare = 1 + 1e-6 * norm * long
    return norm * np.where(far > 0, short, long) * far - spare, norm * np.where(near > 0, long, short) * near + spare


def _table(rows: pa.Table) -> dict[str, np.ndarray]:
    return {"id": rows["id"].to_numpy(), "label": rows["label"].to_numpy(), "norm": rows["norm"].to_numpy(),
            "vector": _matrix(rows["vector"], np.int32), "angles": _matrix(rows["angles"], np.float64)}


def _scored(rows: pa.Table, anchors: dict[str, np.ndarray], same: bool, wanted: int, low: np.ndarray, high: np.ndarray
            ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchor number, row id and score of the rows scored from ``low`` to ``high``; best first for each anchor.

    For rows of the anchor's own label, ``low`` is raised to a score that
    ``wanted`` rows of this slice are sure to reach.
    """
    rows = _table(rows.sort_by([("nearest", "ascending"), ("angle", "ascending")]))
    edges = np.arange(0, len(rows["id"]), WINDOW_ROWS)
    least, most = _bounds(rows, edges, anchors)
    if same:
        labels, own = np.unique(anchors["label"], return_inverse=True)
        counts = np.array([np.add.reduceat(rows["label"] == x, edges, dtype=np.int64) for x in labels])[own]
        order = np.argsort(-least, axis=1)
        enough = np.cumsum(np.take_along_axis(counts, order, 1), axis=1) > wanted
        sure = np.take_along_axis(least, np.take_along_axis(order, enough.argmax(axis=1)[:, None], 1), 1)[:, 0]
        low = np.where(enough.any(axis=1), np.maximum(low, sure), low)
    exact = np.float32 if anchors["norm"].max() * rows["norm"].max() < 1 << 24 else np.float64
    left, right, found = anchors["vector"].astype(exact), rows["vector"].astype(exact), []
    for window, edge in enumerate(edges):
        some = np.flatnonzero((most[:, window] >= low) & (least[:, window] <= high))
        if len(some):
            part = slice(edge, edge + WINDOW_ROWS)
            score = left[some] @ right[part].T
            fits = (anchors["label"][some, None] == rows["label"][part]) == same
            fits &= (score >= low[some, None]) & (score <= high[some, None]) & (anchors["id"][some, None] != rows["id"][part])
            a, b = np.nonzero(fits)
            found.append((some[a], rows["id"][part][b], score[a, b].astype(np.int64)))
    if not found:
        return (np.zeros(0, np.int64),) * 3
    anchor, row, score = map(np.concatenate, zip(*found))
    order = np.lexsort((row, -score, anchor))
    return anchor[order], row[order], score[order]


def _first(groups: np.ndarray, n: int) -> np.ndarray:
    """Positions of the first ``n`` entries of every run of equal numbers."""
    at = np.arange(len(groups))
    return at[at - np.searchsorted(groups, groups) < n]


def hard_negatives(vectors: DataFrame, is_anchor: Column | None = None, id_col: str = "vec_id", vector_col: str = "embedding",
                   label_col: str = "label", positives: int = 5, negatives: int = 5, least_percent: int = 80,
                   scale: int = 256) -> DataFrame:
    """For each anchor and each of its best rows of the same label, the best rows of other labels that score close below.

    Scores are inner products of the vectors times ``scale``, rounded down
    component by component.  A negative scores between ``least_percent`` of
    the positive's score and that score.  Higher scores come first, ties by
    the smaller id.  ``is_anchor`` selects the anchors (all rows if left out);
    they are compared with all rows, block by block.

    Rows without id, label or vector, and vectors with null or non-finite
    components, take no part.  Scaled components beyond 2^20 count as 2^20,
    and missing components of shorter vectors as zero.  Rows may repeat an id:
    each of them can be found, but an anchor never meets its own id, and one
    row stands for anchors with equal ids.  Other columns are ignored; an
    empty table gives no rows.

    Returns ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.
    """
    is_anchor = F.lit(True) if is_anchor is None else is_anchor
    named = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).alias("label"),
                           F.col(vector_col).alias("vector"), is_anchor.alias("_anchor"))
    rows = placed(named, scale)
    wanted = named.where("_anchor").select("id").distinct()
    asked = materialize(rows.join(wanted, "id", "left_semi").groupBy("id").agg(
        F.min(F.struct("label", "vector", "norm", "angles")).alias("row")).select("id", "row.*"), "anchors")
    blocks, slices = ceil(asked.count() / BLOCK_ANCHORS) or 1, rows.agg(F.max("slice")).first()[0] or 0
    by_block = rows.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))).groupBy("slice", "block")

    def beside(anchors: DataFrame) -> DataFrame:
        return (anchors.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int"))
                .withColumn("slice", F.explode(F.sequence(F.lit(0), F.lit(slices)))))

    def best(rows: pa.Table, anchors: pa.Table) -> pa.Table:
        if not rows.num_rows or not anchors.num_rows:
            return pa.table({"anchor_id": pa.array([], pa.int64()), "id": pa.array([], pa.int64()), "score": pa.array([], pa.int64())})
        own = _table(anchors)
        any_score = np.full(len(own["id"]), np.inf)
        anchor, row, score = _scored(rows, own, True, positives, -any_score, any_score)
        at = _first(anchor, positives)
        return pa.table({"anchor_id": own["id"][anchor[at]], "id": row[at], "score": score[at]})

    order = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "id")
    found = (by_block.cogroup(beside(asked).groupBy("slice", "block")).applyInArrow(best, "anchor_id long, id long, score long")
             .withColumn("place", F.row_number().over(order)).where(F.col("place") <= positives))
    paired = asked.join(found.groupBy(F.col("anchor_id").alias("id")).agg(
        F.sort_array(F.collect_list(F.struct("place", "id", "score"))).alias("found"))
        .select("id", F.col("found.id").alias("positive_ids"), F.col("found.score").alias("scores")), "id")

    def close(rows: pa.Table, anchors: pa.Table) -> pa.Table:
        out = {c: [np.zeros(0, np.int64)] for c in ("anchor_id", "place", "positive_id", "positive_score", "id", "score")}
        if rows.num_rows and anchors.num_rows:
            own = _table(anchors)
            sizes = anchors["scores"].combine_chunks().value_lengths().to_numpy()
            goal = np.full((len(sizes), positives), -1)
            ids = goal.copy()
            filled = np.arange(positives) < sizes[:, None]
            goal[filled] = anchors["scores"].combine_chunks().flatten().to_numpy()
            ids[filled] = anchors["positive_ids"].combine_chunks().flatten().to_numpy()
            low = np.where(goal >= 0, goal * (least_percent / 100) - 1, np.inf).min(axis=1)
            anchor, row, score = _scored(rows, own, False, 0, low, goal.max(axis=1).astype(float))
            for place in range(positives):
                top = goal[anchor, place]
                fits = np.flatnonzero((top >= 0) & (least_percent * top <= 100 * score) & (score <= top))
                at = fits[_first(anchor[fits], negatives)]
                for c, values in zip(out, (own["id"][anchor[at]], np.full(len(at), place), ids[anchor[at], place], top[at],
                                           row[at], score[at])):
                    out[c].append(values)
        return pa.table({c: np.concatenate(values) for c, values in out.items()})

    order = Window.partitionBy("anchor_id", "place").orderBy(F.desc("score"), "id")
    return (by_block.cogroup(beside(paired).groupBy("slice", "block")).applyInArrow(
        close, "anchor_id long, place long, positive_id long, positive_score long, id long, score long")
        .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= negatives)
        .select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score",
                F.col("score").alias("negative_score")))
