"""Benchmark passages in training documents, found by winnowing.

Both sides keep, of every run of consecutive word k-grams as long as a passage
window, the k-gram with the smallest hash.  A shared window therefore always
shares a kept k-gram; the two sides are joined on these hashes and each hit is
extended word by word to the full shared passage.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from voltfleet.llm.common import hashed_words, materialize, slices, table, utf8

GRAM_WORDS = 5
BLOCK_WORDS = 2_000_000
HITS = "n_words long, n_hit long, items array<string>, spans array<struct<start: long, end: long>>"


def _grams(words: np.ndarray, k: int) -> np.ndarray:
    """A hash of every run of k words."""
    n = max(0, len(words) - k + 1)
    out = np.zeros(n, np.uint64)
    for j in range(k):
        out = out * np.uint64(0x9FB21C651E98DF25) + words[j:j + n]
    return out ^ (out >> np.uint64(31))


def winnow(grams: np.ndarray, window: int) -> np.ndarray:
    """Positions of the k-grams that are the smallest of some run of ``window`` consecutive ones, ties included."""
    if len(grams) <= window:
        return np.flatnonzero(grams == grams.min()) if len(grams) else np.zeros(0, np.int64)
    n = len(grams) - window + 1
    least = grams[:n].copy()
    for j in range(1, window):
        np.minimum(least, grams[j:j + n], out=least)
    kept = np.zeros(len(grams), bool)
    for j in range(window):
        kept[j:j + n] |= grams[j:j + n] == least
    return np.flatnonzero(kept)


class PassageIndex:
    """Fingerprints of a block of benchmark items, by the length of their k-grams.

    Items of at least ``passage`` words are winnowed; a shorter item is one
    fingerprint of its own length.
    """

    def __init__(self, names: list[str], words: list[np.ndarray], passage: int) -> None:
        self.names, self.words, self.passage = names, words, passage
        kept: dict[int, list[tuple[np.ndarray, np.ndarray, np.ndarray]]] = {}
        for item, own in enumerate(words):
            k = GRAM_WORDS if len(own) >= passage else len(own)
            grams = _grams(own, k)
            at = winnow(grams, passage - k + 1) if len(own) >= passage else np.zeros(1, np.int64)
            kept.setdefault((k, len(own) >= passage), []).append((grams[at], np.full(len(at), item), at))
        self.tables = {}
        for key, parts in kept.items():
            grams, items, at = map(np.concatenate, zip(*parts))
            order = np.argsort(grams, kind="stable")
            seen = np.zeros(1 << 20, bool)
            seen[grams & np.uint64((1 << 20) - 1)] = True
            self.tables[key] = grams[order], items[order], at[order], seen

    def _meetings(self, words: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Where an item's first word would lie for each shared fingerprint, and the item."""
        for (k, winnowed), (keys, items, offsets, seen) in self.tables.items():
            grams = _grams(words, k)
            at = winnow(grams, self.passage - k + 1) if winnowed else np.arange(len(grams))
            at = at[seen[grams[at] & np.uint64((1 << 20) - 1)]]
            first = np.searchsorted(keys, grams[at])
            count = np.searchsorted(keys, grams[at], side="right") - first
            match = np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())
            yield np.repeat(at, count) - offsets[match], items[match]

    def hits(self, words: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
        """Shared passages as (text, item, first word, end word), words counted over the whole buffer."""
        for starts, items in self._meetings(words):
            for start, item in np.unique(np.stack([starts, items], axis=1), axis=0).tolist():
                own = self.words[item]
                need = min(self.passage, len(own))
                low, high = max(start, 0), min(start + len(own), len(words))
                same = np.concatenate([[False], words[low:high] == own[low - start:high - start], [False]])
                same = np.flatnonzero(np.diff(same.view(np.int8))).reshape(-1, 2) + low
                for a, b in same[same[:, 1] - same[:, 0] >= need].tolist():
                    # a run may reach over several texts of the buffer: cut it at their borders
                    text = int(np.searchsorted(bounds, a, side="right")) - 1
                    while a < b:
                        end = min(b, int(bounds[text + 1]))
                        if end - a >= need:
                            yield text, item, a - int(bounds[text]), end - int(bounds[text])
                        a, text = max(a, end), text + 1


def _union(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for a, b in sorted(spans):
        if out and a <= out[-1][1]:
            out[-1] = out[-1][0], max(b, out[-1][1])
        else:
            out.append((a, b))
    return out


def _find(index) -> Column:
    """Hits of one block of items, joined with what earlier blocks found; ``index`` is a broadcast PassageIndex."""
    @F.arrow_udf(HITS)
    def find(texts: pa.Array, earlier: pa.Array) -> pa.Array:
        rows, past = [], earlier.to_pylist()
        for part in slices(texts):
            raw, starts = utf8(part)
            _, _, text_of, words = hashed_words(raw, starts, digits=True)
            bounds = np.searchsorted(text_of, np.arange(len(part) + 1))
            found: dict[int, tuple[set, list]] = {}
            for text, item, a, b in index.value.hits(words, bounds):
                items, spans = found.setdefault(text, (set(), []))
                items.add(index.value.names[item])
                spans.append((a, b))
            for i, n in enumerate(np.diff(bounds).tolist()):
                before = past[len(rows)] or {"items": [], "spans": []}
                items, spans = found.get(i, ((), ()))
                spans = _union([*spans, *((s["start"], s["end"]) for s in before["spans"])])
                rows.append({"n_words": n, "n_hit": sum(b - a for a, b in spans),
                             "items": sorted({*items, *before["items"]}, key=lambda x: (x is not None, x or "")),
                             "spans": [{"start": a, "end": b} for a, b in spans]})
        return pa.array(rows, pa.struct([("n_words", pa.int64()), ("n_hit", pa.int64()), ("items", pa.list_(pa.string())),
                                         ("spans", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))]))

    return find


def _blocks(benchmark: DataFrame, passage: int, block_words: int) -> Iterator[PassageIndex]:
    names, words, size, first = [], [], 0, True
    for name, text in benchmark.toLocalIterator():
        raw, starts = utf8(pa.array([text], pa.string()))
        own = hashed_words(raw, starts, digits=True)[3]
        if len(own):
            names.append(name)
            words.append(own)
            size += len(own)
        if size >= block_words:
            yield PassageIndex(names, words, passage)
            names, words, size, first = [], [], 0, False
    if names or first:
        yield PassageIndex(names, words, passage)


def mark_passages(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_col: str = "item_id",
                  item_text_col: str = "text", passage: int = 10, into: str = "hits",
                  block_words: int = BLOCK_WORDS) -> DataFrame:
    """Add column ``into`` with each document's words that lie in a passage of some benchmark item.

    A passage is any ``passage`` consecutive words of an item, or a whole
    shorter item.  The struct holds ``n_words, n_hit, items`` (ids as text,
    sorted) and ``spans`` (word ranges).  Null and wordless texts have no words
    and no hits; items without words never match; items without an id are
    listed as null; an empty benchmark marks nothing.  Tasks hold one block of ``block_words`` benchmark words at a
    time; a larger benchmark takes one pass over the documents per block.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col(item_col).cast("string"), F.col(item_text_col).cast("string"))
    marked = docs.withColumn(into, F.lit(None).cast(f"struct<{HITS}>"))
    for i, index in enumerate(_blocks(items, passage, block_words)):
        marked = materialize(marked, "passages") if i else marked
        marked = marked.withColumn(into, _find(spark.sparkContext.broadcast(index))(F.col(text_col), F.col(into)))
    return marked


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Keep the documents that share no passage with the benchmark, with their own columns."""
    return mark_passages(docs, benchmark, into="_hits", **options).where("_hits.n_hit = 0").drop("_hits")


def contamination_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words, hit words and matching benchmark items of every document."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    return mark_passages(docs, table(spark, tables_dir, "benchmark")).select(
        "doc_id", "hits.n_words", "hits.n_hit", F.size("hits.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("hits.items", ","), 256).alias("items_sha256"), (F.col("hits.n_hit") > 0).alias("contaminated"))
