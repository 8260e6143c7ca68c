"""Expected quality grade of texts by ordinal cumulative-link regression on hashed text.

One weight per hashed feature is shared by all grades; ordered thresholds cut
the text's score into grades.  Features are a text's distinct words and its
raw byte pairs, which show shouting, symbol noise and repetition.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from voltfleet.llm.common import fit_in_task, hashed_words, slices, table, utf8
from voltfleet.llm.toxicity import held_out

WORD_FEATURES, PAIR_FEATURES = 1 << 17, 1 << 13
MAX_RATED_TEXTS = 6000


def _sums(values: np.ndarray, rows: np.ndarray, n: int) -> np.ndarray:
    return np.bincount(rows, weights=values, minlength=n)


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number, feature number and value of every non-zero feature; each half has a fixed norm per text."""
    raw, starts = utf8(texts)
    _, _, text_of, hashed = hashed_words(raw, starts)
    words = np.unique(text_of.astype(np.int64) * WORD_FEATURES + (hashed % np.uint64(WORD_FEATURES)).astype(np.int64))
    text, word = np.divmod(words, WORD_FEATURES)
    n_words = np.bincount(text, minlength=len(texts))
    pair = (raw[:-1].astype(np.int64) * 257 + raw[1:]) % PAIR_FEATURES if len(raw) else np.zeros(0, np.int64)
    own = np.repeat(np.arange(len(texts)), np.diff(starts))
    inside = own[1:] == own[:-1]  # a pair never spans two texts
    own, pair = own[1:][inside], pair[inside]
    pairs, count = np.unique(own * PAIR_FEATURES + pair, return_counts=True)
    pair_text, pair = np.divmod(pairs, PAIR_FEATURES)
    share = np.sqrt(count / np.maximum(np.bincount(own, minlength=len(texts)), 1)[pair_text])
    return (np.concatenate([text, pair_text]), np.concatenate([word, WORD_FEATURES + pair]),
            np.concatenate([6 / np.sqrt(n_words[text]), 3 * share]))


class GradeModel:
    """Shared weights and ordered thresholds; grades are 0 to ``len(thresholds)``."""

    def __init__(self, weights: np.ndarray, thresholds: np.ndarray) -> None:
        self.weights, self.thresholds = weights, thresholds

    def above(self, texts: pa.Array) -> np.ndarray:
        """Probability that each text's grade is over 0, over 1 and so on (text x threshold)."""
        text, feature, value = features(texts)
        score = _sums(self.weights[feature] * value, text, len(texts))
        return 1 / (1 + np.exp(np.clip(self.thresholds - score[:, None], -30, 30)))


def fit_grades(texts: pa.Array, grades: np.ndarray, top: int = 1, steps: int = 200, damping: float = 2e-5) -> GradeModel:
    """Maximum likelihood by Adam over all rated texts; thresholds stay ordered as sums of positive steps.

    There are at least ``top`` thresholds, whatever grades occur.
    """
    grades, parts, n = np.asarray(grades, np.int64), [], 0
    top = max(top, int(grades.max(initial=0)))
    for part in slices(texts, 1 << 20):
        text, feature, value = features(part)
        parts.append((text + n, feature, value))
        n += len(part)
    text, feature, value = map(np.concatenate, zip(*parts)) if parts else features(texts)
    share = np.clip([np.mean(grades <= k) if n else 0.5 for k in range(top)], 0.01, 0.99)
    cuts = np.log(share / (1 - share))
    p = [np.zeros(WORD_FEATURES + PAIR_FEATURES), np.append(cuts[:1], np.log(np.maximum(np.diff(cuts), 0.1)))]
    m, v = [np.zeros_like(x) for x in p], [np.zeros_like(x) for x in p]
    for step in range(1, steps + 1 if n else 1):
        cuts = np.cumsum(np.append(p[1][:1], np.exp(p[1][1:])))
        score = _sums(p[0][feature] * value, text, n)
        below = 1 / (1 + np.exp(np.clip(score[:, None] - cuts, -30, 30)))
        below = np.concatenate([np.zeros((n, 1)), below, np.ones((n, 1))], axis=1)
        slope, rows = below * (1 - below), np.arange(n)
        chance = np.maximum(below[rows, grades + 1] - below[rows, grades], 1e-9)
        upper, lower = slope[rows, grades + 1] / chance, slope[rows, grades] / chance
        d_score = (upper - lower) / n
        d_cuts = np.array([lower[grades == k + 1].sum() - upper[grades == k].sum() for k in range(top)]) / n
        tail = np.cumsum(d_cuts[::-1])[::-1]
        g = [_sums(d_score[text] * value, feature, len(p[0])) + damping * p[0],
             np.append(tail[:1], tail[1:] * np.exp(p[1][1:]))]
        for x, gx, mx, vx in zip(p, g, m, v):
            mx += 0.1 * (gx - mx)
            vx += 0.01 * (gx * gx - vx)
            x -= 0.05 * mx / (1 - 0.9 ** step) / (np.sqrt(vx / (1 - 0.99 ** step)) + 1e-8)
    return GradeModel(p[0].astype(np.float32), np.cumsum(np.append(p[1][:1], np.exp(p[1][1:]))))


def grade(model, tail: int) -> Column:
    """Struct ``expected_grade, tail_probability`` (grade at least ``tail``) of a text column; ``model`` is a broadcast."""
    @F.arrow_udf("expected_grade double, tail_probability double")
    def rate(texts: pa.Array) -> pa.Array:
        above = [model.value.above(part) for part in slices(texts)]
        above = np.concatenate(above) if above else np.zeros((0, len(model.value.thresholds)))
        return pa.StructArray.from_arrays([pa.array(above.sum(axis=1)), pa.array(above[:, tail - 1].copy())],
                                          ["expected_grade", "tail_probability"])

    return rate


def grade_documents(docs: DataFrame, ratings: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    tail: int = 1, least_probability: float = 0.5, max_texts: int = MAX_RATED_TEXTS) -> DataFrame:
    """Grade all documents after fitting at most ``max_texts`` rated ones, chosen by a hash of their id.

    ``ratings`` has the id and ``grade`` (0 upward); null ids and grades are
    left out.  Returns ``doc_id, expected_grade, tail_probability, keep`` per
    input row; ``keep`` marks documents whose grade is at least ``tail`` with
    ``least_probability``.  Null and empty texts are graded by the thresholds
    alone.
    """
    chosen = (ratings.where(F.col(id_col).isNotNull() & F.col("grade").isNotNull())
              .select(F.col(id_col).alias("_id"), F.col("grade").alias("_grade")).orderBy(F.xxhash64("_id"), "_id").limit(max_texts))
    rows = docs.join(chosen, F.col(id_col) == F.col("_id")).select(F.col(text_col).alias("text"), "_grade")
    model = fit_in_task(rows, lambda texts, grades: fit_grades(texts, grades, top=tail))
    rated = grade(docs.sparkSession.sparkContext.broadcast(model), tail)
    return (docs.select(F.col(id_col).alias("doc_id"), rated(F.col(text_col)).alias("g")).select("doc_id", "g.*")
            .withColumn("keep", F.col("tail_probability") >= least_probability))


def ratings_from_labels(labels: DataFrame) -> DataFrame:
    """Three grades: 0 for poor text, 1 for good text that is toxic, 2 for good text that is not."""
    return labels.select("doc_id", F.when(F.col("quality") == 0, 0).when(F.col("toxic") == 1, 1)
                         .when(F.col("quality") == 1, 2).alias("grade"))


def quality_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Grade every document; the held-out third of the labels is not used for fitting."""
    ratings = ratings_from_labels(table(spark, tables_dir, "labels").where(~held_out()))
    return grade_documents(table(spark, tables_dir, "documents").select("doc_id", "text"), ratings)
