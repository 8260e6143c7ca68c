"""Near-duplicate documents by SimHash fingerprints and a grid over their segment bit counts.

A fingerprint's 64 bits are cut into 32 segments of two bits and mapped to the
segments' bit counts.  The Manhattan distance of two such vectors never
exceeds the number of differing bits, so fingerprints within ``max_bits`` are
also within ``max_bits`` in the grid: of any ``g`` groups of segments, at least
``g - max_bits`` have equal counts.  Fingerprints therefore meet in the grid
cells made of that many groups, are compared by Manhattan distance and then
exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from voltfleet.llm.common import materialize, table
from voltfleet.llm.graph import components

EVEN_BITS = 0x5555555555555555
SEGMENTS = 32
SMALL_CELL = 32


def _simhash(text: bytes | None, shingle_words: int) -> int:
    words = (text or b"").lower().split()
    if not words:
        return 0
    hashed, total = xxhash.xxh64_intdigest, max(1, len(words) - shingle_words + 1)
    ones = np.zeros(64, np.int64)
    for at in range(0, total, 1 << 14):
        block = words[at:min(at + (1 << 14), total) + shingle_words - 1]
        shingles = zip(*(block[i:] for i in range(shingle_words))) if len(words) > shingle_words else [words]
        values = np.array([hashed(b" ".join(s), 42) for s in shingles], np.uint64)
        ones += np.unpackbits(values.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > total, bitorder="little").view(np.int64)[0])


def simhash(text: Column | str, shingle_words: int = 4) -> Column:
    """64-bit SimHash of a text's word shingles; a bit is set when over half of the shingles' hashes have it.

    A-Z are lower-cased, words are separated by ASCII white space, repeated
    shingles count each time.  A text with fewer words is one shingle; null
    and texts without words give 0.
    """
    @F.arrow_udf("long")
    def fingerprint(texts: pa.Array) -> pa.Array:
        return pa.array([_simhash(x.as_buffer().to_pybytes() if x.is_valid else None, shingle_words)
                         for x in texts.cast(pa.binary())], pa.int64())

    return fingerprint(text)


def _grid(n: int, max_bits: int) -> list[list[int]]:
    """Groups of segments: as few as leave about 64 random fingerprints in a cell at most."""
    for groups in range(max_bits + 1, SEGMENTS + 1):
        if n * 0.375 ** (SEGMENTS * (groups - max_bits) / groups) <= 64:
            break
    return [list(map(int, x)) for x in np.array_split(np.arange(SEGMENTS), groups)]


def _mask(segments: list[int]) -> int:
    return sum(3 << (2 * s) for s in segments)


def _signed(x: int) -> int:
    return x - (1 << 64) if x >> 63 else x


def _counts(fp: np.ndarray) -> np.ndarray:
    even = np.uint64(EVEN_BITS)
    return (fp & even) + ((fp >> np.uint64(1)) & even)


def _near(a: np.ndarray, b: np.ndarray, max_bits: int) -> np.ndarray:
    """Which pairs differ in at most ``max_bits`` bits: first by Manhattan distance of the counts, then exactly."""
    even, x = np.uint64(EVEN_BITS), _counts(a) ^ _counts(b)
    low, high = x & even, (x >> np.uint64(1)) & even
    near = np.bitwise_count(low) + 2 * np.bitwise_count(high & ~low) <= max_bits
    near[near] = np.bitwise_count(a[near] ^ b[near]) <= max_bits
    return near


def _spanning_links(fp: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that connect what lies within ``max_bits`` in one crowded cell, one per fingerprint at most."""
    left = fp
    while len(left):
        queue, left = [left[0]], left[1:]
        while queue and len(left):
            at = queue.pop()
            near = _near(np.full(len(left), at), left, max_bits)
            found, left = left[near], left[~near]
            yield np.full(len(found), at), found
            queue.extend(found)


def _cell_links(cell: np.ndarray, combo: np.ndarray, fp: np.ndarray, groups: list[int], combos: list[tuple[int, ...]],
                max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links among the fingerprints of each cell; a pair that shares several cells comes from the first of them."""
    order = np.lexsort((fp, cell))
    cell, combo, fp = cell[order], combo[order], fp[order]
    edge = np.flatnonzero(np.diff(cell, prepend=cell[:1] - 1))
    size = np.diff(np.append(edge, len(cell)))
    left, right = [], []
    for start, n in zip(edge[size > SMALL_CELL], size[size > SMALL_CELL]):
        for a, b in _spanning_links(fp[start:start + n], max_bits):
            left.append(a)
            right.append(b)
    small = np.repeat(size <= SMALL_CELL, size)
    cell, combo, fp = cell[small], combo[small], fp[small]
    masks = np.array(groups, np.uint64)
    first = {c: i for i, c in enumerate(combos)}
    for gap in range(1, SMALL_CELL):
        at = np.flatnonzero(cell[:-gap] == cell[gap:])
        if not len(at):
            break
        at = at[_near(fp[at], fp[at + gap], max_bits)]
        a, b = fp[at], fp[at + gap]
        same = ((_counts(a) ^ _counts(b))[:, None] & masks) == 0
        own = np.array([first[tuple(np.flatnonzero(s)[:len(combos[0])])] == c for s, c in zip(same, combo[at])], bool)
        left.append(a[own])
        right.append(b[own])
    none = [np.zeros(0, np.uint64)]
    return np.concatenate(left or none), np.concatenate(right or none)


def near_links(fingerprints: DataFrame, max_bits: int = 4) -> DataFrame:
    """Links ``a, b`` that connect all distinct fingerprints (column fp) within ``max_bits`` differing bits.

    Crowded cells give a spanning set of links instead of all pairs, so
    components are exact while links stay in proportion to fingerprints.
    """
    grid = _grid(fingerprints.count(), max_bits)
    groups = [_mask(g) for g in grid]
    combos = list(combinations(range(len(grid)), len(grid) - max_bits))
    odd, even = F.shiftrightunsigned("fp", 1).bitwiseAND(F.lit(EVEN_BITS)), F.col("fp").bitwiseAND(F.lit(EVEN_BITS))
    counts = F.shiftleft(odd.bitwiseAND(even), 1).bitwiseOR(odd.bitwiseXOR(even))
    cells = F.array(*[F.struct(F.lit(i).alias("combo"),
                               F.xxhash64(F.lit(i), F.col("counts").bitwiseAND(F.lit(_signed(sum(groups[g] for g in c)))))
                               .alias("cell")) for i, c in enumerate(combos)])

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (rows := list(batches)) and (rows := pa.Table.from_batches(rows)).num_rows:
            cell, combo, fp = (rows[c].to_numpy() for c in ("cell", "combo", "fp"))
            a, b = _cell_links(cell, combo, fp.view(np.uint64), groups, combos, max_bits)
            yield pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

    return (fingerprints.select("fp", counts.alias("counts")).select("fp", F.inline(cells))
            .select("cell", "combo", "fp").repartition("cell").mapInArrow(link, "a long, b long"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 4,
                    max_bits: int = 4) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others, at ``max_bits`` or fewer bits.

    Returns one row per input row: ``doc_id, fingerprint`` (hex) and
    ``component_id``, the smallest id of the group.  Copies share a
    fingerprint and are grouped once; null and wordless texts have fingerprint
    zero and are linked like any other.  An empty table gives no rows.
    """
    hashed = materialize(docs.select(F.col(id_col).alias("doc_id"), simhash(F.col(text_col), shingle_words).alias("fp")),
                         "simhash")
    distinct = materialize(hashed.groupBy("fp").agg(F.min("doc_id").alias("first")), "fingerprints")
    nodes = components(near_links(distinct, max_bits))
    rooted = distinct.join(nodes, distinct.fp == nodes.node, "left").select("fp", "first", F.coalesce("root", "fp").alias("root"))
    rooted = materialize(rooted, "roots")
    least = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    members = rooted.join(least, "root").select("fp", "component_id")
    return hashed.join(members, "fp").select(
        "doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def keep_one_per_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """Keep the document with the smallest id of every near-duplicate group, with all its columns.

    Rows repeated with the same id and text count as copies, and one stays.
    """
    groups = near_duplicates(docs, id_col, text_col, **options)
    kept = groups.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).select("doc_id").distinct()
    copies = Window.partitionBy(id_col, F.xxhash64(text_col)).orderBy(id_col)
    wanted = docs.join(kept.withColumnRenamed("doc_id", "_kept"), F.col(id_col).eqNullSafe(F.col("_kept")), "left_semi")
    return wanted.withColumn("_copy", F.row_number().over(copies)).where("_copy = 1").drop("_copy")


def near_duplicates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return near_duplicates(table(spark, tables_dir, "documents"))
