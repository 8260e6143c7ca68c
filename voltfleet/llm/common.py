"""Shared pieces of the training-data operators: table access, raw text buffers, word hashes."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from voltfleet.session import scratch_path

_BASE = 0x9E3779B97F4A7C15


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write a table to the shared scratch folder and read it back, so later steps do not redo it."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def fit_in_task(rows: DataFrame, fit: Callable[[pa.Array, np.ndarray], Any]) -> Any:
    """Fit a model on a bounded table of texts and targets in one task, so that the driver holds only the model."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        given = [batch for batch in batches if batch.num_rows]
        texts = pa.concat_arrays([batch[0] for batch in given]) if given else pa.array([], pa.string())
        targets = np.concatenate([batch[1].to_numpy(zero_copy_only=False) for batch in given]) if given else np.zeros(0)
        yield pa.RecordBatch.from_pydict({"model": [pickle.dumps(fit(texts, targets))]})

    found = rows.repartition(1).mapInArrow(run, "model binary").collect()
    return pickle.loads(found[0].model) if found else fit(pa.array([], pa.string()), np.zeros(0))


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in one array, and each text's start in it (null is empty)."""
    texts = texts.cast(pa.large_string()).fill_null("")
    starts = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    raw = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return raw[starts[0]:starts[-1]], starts - starts[0]


def slices(texts: pa.Array, max_bytes: int = 4 << 20) -> Iterator[pa.Array]:
    """Cut a batch into runs of whole texts of about ``max_bytes``, to bound a task's memory."""
    _, starts = utf8(texts)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(starts, starts[first] + max_bytes, side="right")) - 1
        last = min(max(last, first + 1), len(texts))
        yield texts.slice(first, last - first)
        first = last


def _powers(n: int, base: int) -> np.ndarray:
    out = np.empty(max(n, 1), np.uint64)
    out[0], done = 1, 1
    while done < n:
        step = min(done, n - done)
        out[done:done + step] = out[:step] * np.uint64(pow(base, done, 1 << 64))
        done += step
    return out


_LETTER = np.zeros(256, bool)
_LETTER[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True
_LETTER_OR_DIGIT = _LETTER.copy()
_LETTER_OR_DIGIT[48:58] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_CODES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)


def hashed_words(raw: np.ndarray, starts: np.ndarray, digits: bool = False
                 ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Find the words of a buffer of texts.

    Returns each word's start and end in the buffer, the number of its text,
    and a 64-bit hash of its bytes with A-Z lower-cased.  Words are runs of
    ASCII letters, non-ASCII bytes and, if asked for, ASCII digits; they never
    cross texts.
    """
    n = len(raw)
    if not n:
        none = np.zeros(0, np.int64)
        return none, none, none, none.astype(np.uint64)
    inside = (_LETTER_OR_DIGIT if digits else _LETTER)[raw]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    firsts = starts[:-1][starts[:-1] < n]
    begins[firsts] = inside[firsts]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:]
    lasts = firsts[firsts > 0] - 1
    ends[lasts] = inside[lasts]
    begin, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(_CODES[_LOWER[raw]] * _powers(n, _BASE), out=sums[1:])
    hashed = (sums[end] - sums[begin]) * _powers(n, pow(_BASE, -1, 1 << 64))[begin]
    hashed ^= hashed >> np.uint64(29)
    hashed *= np.uint64(0xBF58476D1CE4E5B9)
    hashed ^= hashed >> np.uint64(32)
    return begin, end, np.searchsorted(starts, begin, side="right") - 1, hashed


def words_of(texts: pa.Array) -> tuple[np.ndarray, ...]:
    """The bytes of many texts and their :func:`hashed_words`, worked out in slices to bound memory."""
    raw, starts = utf8(texts)
    columns, done = ([], [], [], []), 0
    for part in slices(texts, 1 << 20):
        own, own_starts = utf8(part)
        for column, values, shift in zip(columns, hashed_words(own, own_starts), (starts[done], starts[done], done, None)):
            column.append(values if shift is None else values + shift)
        done += len(part)
    return raw, *(np.concatenate(c) if c else np.zeros(0, np.int64) for c in columns)
