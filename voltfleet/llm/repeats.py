"""Removal of long byte strings that occur more than once in a corpus, by suffix order within content buckets.

Sorting all suffixes of a corpus in one place does not scale, so suffixes are
dealt out by content.  Every window of ``length`` bytes belongs to the k-gram
with the smallest hash inside it; equal windows have equal k-grams and so meet.
Neighbouring windows with the same k-gram form a unit.  Units whose k-gram
occurs once cannot repeat, and units that agree in every copy of their k-gram
repeat in full; only the few units at the edges of repeated passages send their
bytes.  There windows are put in suffix order, where equal ones are neighbours.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from voltfleet.llm.common import materialize, slices, table, utf8

LENGTH, GRAM = 200, 24
PART_BYTES = 1 << 20  # suffixes are sorted in parts of about this size, k-grams kept together
UNITS = "array<struct<lo: int, n: int, gram: long, unit: long>>"


def _gram_hashes(raw: np.ndarray) -> np.ndarray:
    """A hash of the GRAM (16 + 8) bytes from every position."""
    h, base = raw.astype(np.uint64) + np.uint64(1), 0x9E3779B97F4A7C15
    eight = h
    for m in (1, 2, 4, 8):
        eight = h if m == 8 else eight
        h = h[:-m] * np.uint64(pow(base, m, 1 << 64)) + h[m:]
    n = len(raw) - GRAM + 1
    h = h[:n] * np.uint64(pow(base, 8, 1 << 64)) + eight[16:16 + n]
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(29))


def _units(raw: np.ndarray, starts: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Units of a buffer of texts: text, first window, number of windows, k-gram hash."""
    if len(raw) < length:
        return (np.zeros(0, np.int64),) * 4
    grams, bits = _gram_hashes(raw), np.uint64(len(raw).bit_length())
    # the smallest hash decides, the leftmost of equal ones; the position rides in the low bits
    least = (grams >> bits << bits) | np.arange(len(grams), dtype=np.uint64)
    span, m = length - GRAM + 1, 1
    while 2 * m <= span:
        least, m = np.minimum(least[:-m], least[m:]), 2 * m
    if span > m:
        least = np.minimum(least[:-(span - m)], least[span - m:])
    at = (least & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    size = np.maximum(np.diff(starts) - length + 1, 0)
    text = np.repeat(np.arange(len(size)), size)
    window = np.repeat(starts[:-1] - np.cumsum(size) + size, size) + np.arange(size.sum())
    if not len(window):
        return (np.zeros(0, np.int64),) * 4
    at = at[window]
    first = np.flatnonzero(np.append(True, (at[1:] != at[:-1]) | (text[1:] != text[:-1])))
    return text[first], window[first], np.diff(np.append(first, len(at))), grams[at[first]].view(np.int64)


def units(text: Column, length: int) -> Column:
    """Units of a text column: first window, number of windows, hash of the k-gram and of the unit's bytes."""
    @F.arrow_udf(UNITS)
    def cut(texts: pa.Array) -> pa.Array:
        counts, columns = [np.zeros(1, np.int64)], [[], [], [], []]
        for part in slices(texts, 1 << 20):
            raw, starts = utf8(part)
            text_of, lo, n, gram = _units(raw, starts, length)
            data, hashed = memoryview(raw), xxhash.xxh3_64_intdigest
            whole = np.array([hashed(data[a:b]) for a, b in zip(lo.tolist(), (lo + n + length - 1).tolist())], np.uint64)
            for column, values in zip(columns, (lo - starts[text_of], n, gram, whole.view(np.int64))):
                column.append(values)
            counts.append(np.bincount(text_of, minlength=len(part)))
        lo, n, gram, whole = (np.concatenate(c) if c else np.zeros(0, np.int64) for c in columns)
        rows = pa.StructArray.from_arrays([pa.array(lo, pa.int32()), pa.array(n, pa.int32()), pa.array(gram), pa.array(whole)],
                                          ["lo", "n", "gram", "unit"])
        return pa.ListArray.from_arrays(pa.array(np.cumsum(np.concatenate(counts)), pa.int32()), rows)

    return cut(text)


def suffix_ranks(raw: np.ndarray, length: int) -> np.ndarray:
    """Rank of every position's next ``length`` bytes in byte order, equal for equal strings (prefix doubling)."""
    if len(raw) < length:
        return np.zeros(0, np.int64)
    seen = np.bincount(raw, minlength=256) > 0
    rank, m = (np.cumsum(seen) - 1)[raw], 1
    while m < length:
        # join as many neighbouring ranks as fit into one integer, the last ones overlapping
        bits = max(1, int(rank.max()).bit_length())
        reach = min(length, m * max(2, 62 // bits))
        at = [*range(0, reach - m, m), reach - m]
        n = len(rank) - at[-1]
        joined = rank[:n]
        for offset in at[1:]:
            joined = joined << bits | rank[offset:offset + n]
        rank, m = np.unique(joined, return_inverse=True)[1], reach
    return rank


def repeated_windows(raw: np.ndarray, starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Windows (positions) of the texts in a buffer, and which repeat an earlier and which any other window.

    In suffix order, ties by position, a window repeats an earlier one exactly
    where its predecessor has the same rank; how far they agree beyond
    ``length`` bytes is not worked out.
    """
    size = np.maximum(np.diff(starts) - length + 1, 0)
    window = np.repeat(starts[:-1] - np.cumsum(size) + size, size) + np.arange(size.sum())
    if not len(window):
        return window, np.zeros(0, bool), np.zeros(0, bool)
    rank = suffix_ranks(raw, length)[window]
    order = np.argsort(rank, kind="stable")
    same = np.append(False, rank[order][1:] == rank[order][:-1])
    earlier, either = np.zeros(len(window), bool), np.zeros(len(window), bool)
    earlier[order] = same
    either[order] = same | np.append(same[1:], False)
    return window, earlier, either


def _match_edges(length: int, keep_first: bool):
    """Task over edge units (gram, unit, first, bytes): the ranges of windows that repeat elsewhere."""
    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = [batch for batch in batches if batch.num_rows]
        if not batches:
            return
        rows = pa.Table.from_batches(batches).combine_chunks().sort_by([("doc_id", "ascending"), ("content", "ascending"), ("lo", "ascending")])
        gram = rows["gram"].to_numpy()
        parts = rows["bytes"].nbytes // PART_BYTES + 1
        for part in range(parts):
            yield from match_part(rows.filter(pa.array(gram % parts == part)).combine_chunks())

    def match_part(rows: pa.Table) -> Iterator[pa.RecordBatch]:
        if not rows.num_rows:
            return
        pieces = rows["bytes"].combine_chunks()
        pieces = pieces if isinstance(pieces, pa.Array) else pa.concat_arrays(pieces.chunks)
        pieces = pieces.cast(pa.large_binary())
        starts = np.frombuffer(pieces.buffers()[1], np.int64)[pieces.offset:pieces.offset + len(pieces) + 1]
        raw = np.frombuffer(pieces.buffers()[2], np.uint8)[starts[0]:starts[-1]]
        starts = starts - starts[0]
        window, earlier, either = repeated_windows(raw, starts, length)
        flags = np.zeros(len(raw) + 1, np.int8)
        flags[window] = earlier if keep_first else either
        edge = np.flatnonzero(np.diff(flags, prepend=np.int8(0))).reshape(-1, 2)  # a piece's last bytes start no window
        piece = np.searchsorted(starts, edge[:, 0], side="right") - 1
        yield pa.RecordBatch.from_arrays(
            [rows["gram"].combine_chunks().take(pa.array(piece)), rows["unit"].combine_chunks().take(pa.array(piece)),
             pa.array(edge[:, 0] - starts[piece], pa.int32()), pa.array(edge[:, 1] - starts[piece], pa.int32())],
            ["gram", "unit", "a", "b"])

    return match


def _cut_out(text: str, ranges: str) -> Column:
    """Remove the union of byte ranges from each text."""
    @F.arrow_udf("kept binary, spans array<struct<start: long, end: long>>")
    def cut(texts: pa.Array, found: pa.Array) -> pa.Array:
        kept, spans = [], []
        for text, own_ranges in zip(texts, found):
            data, own = (text.as_buffer().to_pybytes() if text.is_valid else b""), []
            for r in sorted(own_ranges.as_py() or (), key=lambda r: r["start"]):
                if own and r["start"] <= own[-1]["end"]:
                    own[-1]["end"] = max(own[-1]["end"], r["end"])
                else:
                    own.append(r)
            bounds = [0, *(x for r in own for x in (r["start"], r["end"])), len(data)]
            kept.append(b"".join(data[a:b] for a, b in zip(bounds[::2], bounds[1::2])))
            spans.append(own)
        return pa.StructArray.from_arrays(
            [pa.array(kept, pa.binary()), pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))],
            ["kept", "spans"])

    return cut(text, ranges)


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = LENGTH,
                   keep_first: bool = True) -> DataFrame:
    """Remove every byte covered by a string of ``length`` bytes that also starts elsewhere.

    With ``keep_first`` the first occurrence, by id and position, stays;
    otherwise all occurrences go.  Strings lie within one text, overlaps count,
    and all are judged on the input.  Returns ``doc_id, n_bytes, kept``
    (binary, as a cut may split a character) and ``spans`` (removed byte
    ranges) per input row.  Null texts are empty, shorter texts stay whole,
    and repeated rows are copies of each other.
    """
    text = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    own = docs.select(F.col(id_col).alias("doc_id"), F.xxhash64(text).alias("content"), text.alias("text"))
    cut = own.select("doc_id", "content", F.inline(units(F.col("text"), length)))
    grams = (cut.groupBy("gram").agg(F.count("*").alias("copies"), F.min("unit").alias("u"), F.max("unit").alias("v"))
             .where("copies > 1").select("gram", (F.col("u") == F.col("v")).alias("whole")))
    grams = materialize(grams, "repeats")  # read back, so that the join may split a k-gram found in very many texts
    cut = materialize(cut.join(grams, "gram"), "repeats")
    place = F.struct("doc_id", "content", "lo")
    variants = materialize(cut.groupBy("gram", "unit").agg(
        F.count("*").alias("copies"), F.min(place).alias("first"), F.first("n").alias("n"), F.first("whole").alias("whole")), "repeats")
    edges = (variants.where(~F.col("whole")).select("first.*", "n", "gram", "unit").groupBy("doc_id", "content")
             .agg(F.collect_list(F.struct("lo", "n", "gram", "unit")).alias("edges"))
             .withColumnsRenamed({"doc_id": "_id", "content": "_content"}))
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("content") == F.col("_content"))
    pieces = own.join(edges.hint("shuffle_hash"), same).select("doc_id", "content", F.inline(F.transform("edges", lambda e: F.struct(
        e["lo"].alias("lo"), e["gram"].alias("gram"), e["unit"].alias("unit"),
        F.substring("text", e["lo"] + 1, e["n"] + length - 1).alias("bytes")))))
    partial = pieces.repartition("gram").mapInArrow(_match_edges(length, keep_first), "gram long, unit long, a int, b int")

    # all windows of a unit that has copies, save the first copy where that stays; else what its edges show
    if keep_first:
        full = cut.join(variants.where("copies > 1").select("gram", "unit", "first"), ["gram", "unit"]).where(place != F.col("first"))
        first = variants.where(~F.col("whole")).select("gram", "unit", "first.*")
        part = partial.join(first, ["gram", "unit"])
    else:
        full = cut.join(variants.where("copies > 1").select("gram", "unit"), ["gram", "unit"])
        part = partial.join(variants.where("copies = 1").select("gram", "unit", "first.*"), ["gram", "unit"])
    start = F.col("lo").cast("long")
    ranges = full.select("doc_id", "content", start.alias("start"), (start + F.col("n") + length - 1).alias("end")).unionByName(
        part.select("doc_id", "content", (start + F.col("a")).alias("start"), (start + F.col("b") + length - 1).alias("end")))
    ranges = (ranges.groupBy("doc_id", "content").agg(F.collect_set(F.struct("start", "end")).alias("ranges"))
              .withColumnsRenamed({"doc_id": "_id", "content": "_content"}))
    return (own.join(ranges.hint("shuffle_hash"), same, "left")
            .select("doc_id", F.length("text").cast("long").alias("n_bytes"), _cut_out("text", "ranges").alias("cut"))
            .select("doc_id", "n_bytes", "cut.*"))


def remove_repeats_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove all copies of repeated 200-byte strings; sizes, removed runs and a digest of what stays."""
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda s, x: s + x["end"] - x["start"])
    return remove_repeats(table(spark, tables_dir, "documents"), keep_first=False).select(
        "doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"))
