"""Near-duplicate documents by the Jaccard similarity of their word shingles, found exactly.

Similar sets differ in few shingles.  Hashing cuts all shingles into segments,
as many as the sizes of the sets ask for; sets that differ in fewer shingles
than they fill segments agree in at least one segment.  Each set is therefore
indexed under the contents of some of its segments, or, where that costs less,
under all of them and all of them but one shingle.  Sets that meet in an entry
are compared by counts of their shingles, which rule out most of them; what
remains is verified shingle by shingle.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import exp

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltfleet.llm.common import _powers, materialize, slices, table, utf8
from voltfleet.llm.graph import components

LEVELS = 40
FEW_SETS = 8
BLOCK_SETS = 1024
BLOCK_SHINGLES = 1 << 20
COUNTERS = 128
CHANCE_SHARED = 0.2
MEETING_COST = 500
_BASE = 0x9E3779B97F4A7C15
_INSIDE = np.ones(256, bool)
_INSIDE[[32, *range(9, 14)]] = False
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_CODES = np.random.default_rng(11).integers(1, 1 << 63, 256, dtype=np.uint64)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _words(raw: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A hash of every word (run of bytes other than ASCII white space, A-Z lower-cased) and the number of its text."""
    n = len(raw)
    if not n:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    inside = _INSIDE[raw]
    first = np.zeros(n + 1, bool)
    first[starts] = True
    begin = np.flatnonzero(inside & (first[:-1] | ~np.r_[False, inside[:-1]]))
    end = np.flatnonzero(inside & (first[1:] | ~np.r_[inside[1:], False])) + 1
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(_CODES[_LOWER[raw]] * _powers(n, _BASE), out=sums[1:])
    return (_mixed((sums[end] - sums[begin]) * _powers(n, pow(_BASE, -1, 1 << 64))[begin] + (end - begin).astype(np.uint64)),
            np.searchsorted(starts, begin, side="right") - 1)


def shingle_sets(texts: pa.Array, shingle_words: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct shingles as ascending 64-bit hashes, all in one array, and each text's start in it.

    A text with fewer words is one shingle; one without words has none.
    """
    word, text = _words(*utf8(texts))
    counts = np.bincount(text, minlength=len(texts))
    total = np.where(counts > 0, np.maximum(counts - shingle_words + 1, 1), 0)
    owner = np.repeat(np.arange(len(texts)), total)
    at = np.arange(len(owner)) + np.repeat(np.cumsum(counts) - counts - (np.cumsum(total) - total), total)
    length = np.minimum(counts, shingle_words)[owner]
    hashed = length.astype(np.uint64)
    padded = np.r_[word, np.zeros(shingle_words, np.uint64)]
    for i in range(shingle_words):
        hashed = np.where(i < length, (hashed ^ padded[at + i]) * np.uint64(_BASE) + (hashed >> np.uint64(29)), hashed)
    hashed = _mixed(hashed)
    order = np.lexsort((hashed, owner))
    hashed, owner = hashed[order], owner[order]
    new = np.r_[True, (hashed[1:] != hashed[:-1]) | (owner[1:] != owner[:-1])][:len(hashed)]
    return hashed[new], np.r_[0, np.cumsum(np.bincount(owner[new], minlength=len(texts)))]


def set_keys(hashed: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """One 64-bit key per set; equal sets have equal keys."""
    sums = np.r_[np.uint64(0), np.cumsum(_mixed(hashed ^ np.uint64(_BASE)))]
    return _mixed(sums[starts[1:]] - sums[starts[:-1]] + np.diff(starts).astype(np.uint64)).view(np.int64)


def _differing(a: np.ndarray | int, b: np.ndarray | int, percent: int) -> np.ndarray | int:
    """The most shingles that may be in one of two sets of these sizes only."""
    return (a + b) * (100 - percent) // (100 + percent)


def _allocation(size: int, percent: int) -> tuple[int, bool]:
    """Segments for sets of up to ``size`` shingles, and whether to index them with one shingle left out, at the least cost.

    The cost of an entry is one, and more the likelier unrelated sets meet in
    it: entries of few shingles are often shared by chance.
    """
    choices = []
    for one_left_out in (False, True):
        for segments in range(1, 2 * size + 2):
            load = size / segments
            filled = segments * (1 - exp(-load))
            reach = filled + one_left_out * segments * (1 - exp(-load) * (1 + load))
            if reach - 3 * (segments * exp(-load)) ** 0.5 > _differing(size, size, percent):
                break
        entries = filled + size if one_left_out else min(filled, _differing(size, size, percent) + 1)
        choices.append((entries * (1 + MEETING_COST * CHANCE_SHARED ** (size / filled - one_left_out)), segments, one_left_out))
    return min(choices)[1:]


class SegmentIndex:
    """Entries under which sets at least ``percent`` similar meet; ``loose`` lists sizes of sets that fill too few segments."""

    def __init__(self, percent: int, loose: list[int] = ()) -> None:
        self.percent, self.loose = percent, np.array([*sorted(loose), 1 << 62], np.int64)
        plans = [_allocation(min((2 << level) - 1, 4095), percent) for level in range(LEVELS)]
        self.segments = np.array([max(1, m * ((2 << level) - 1) // min((2 << level) - 1, 4095)) for level, (m, _) in enumerate(plans)], np.uint64)
        self.left_out = np.array([x for _, x in plans])

    def _segments(self, hashed: np.ndarray, owner: np.ndarray, level: np.ndarray) -> tuple[np.ndarray, ...]:
        """Edges of the segments among the shingles, with their sizes, contents, and a mark of level and place."""
        place = ((hashed >> np.uint64(32)) * self.segments[level]) >> np.uint64(32)
        edge = np.flatnonzero(np.r_[True, (place[1:] != place[:-1]) | (owner[1:] != owner[:-1])])
        return (edge, np.diff(np.r_[edge, len(hashed)]), np.add.reduceat(_mixed(hashed), edge),
                _mixed(place[edge] + (level[edge].astype(np.uint64) << np.uint64(48))))

    def fills_too_few(self, hashed: np.ndarray, starts: np.ndarray) -> np.ndarray:
        size = np.diff(starts)
        if not len(hashed):
            return np.zeros(len(size), bool)
        owner, level = np.repeat(np.arange(len(size)), size), np.frexp(size)[1] - 1
        edge, count, _, _ = self._segments(hashed, owner, level[owner])
        reach = np.bincount(owner[edge], 1 + (self.left_out[level[owner[edge]]] & (count > 1)), len(size))
        return (size > 0) & (reach <= _differing(size, size, self.percent))

    def entries(self, hashed: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Entries of all sets, and the number of each one's set."""
        size, found = np.diff(starts), [(np.zeros(0, np.uint64), np.zeros(0, np.int64))]
        owners, level = np.repeat(np.arange(len(size)), size), np.frexp(size)[1] - 1
        largest = size * 100 // self.percent
        for up in (0, 1):  # larger partners may lie one level up
            some = (largest >= 1 << (level + up)) & (size > 0)
            if not some.any():
                continue
            kept = some[owners]
            own, owner = hashed[kept], owners[kept]
            edge, count, content, mark = self._segments(own, owner, level[owner] + up)
            text, all_of_it = owner[edge], self.left_out[level[owner[edge]] + up]
            order = np.lexsort((content, -count, text))  # segments with many shingles are rarely shared by chance
            rank = np.arange(len(order)) - np.searchsorted(text[order], text[order])
            most = _differing(size, np.minimum(largest, (2 << (level + up)) - 1), self.percent)[text[order]]
            chosen = order[(rank <= most) | all_of_it[order]]
            found.append((content[chosen] + mark[chosen], text[chosen]))
            segment = np.repeat(np.arange(len(edge)), count)
            less = np.flatnonzero((all_of_it & (count > 1))[segment])
            found.append(((content + mark)[segment[less]] - _mixed(own[less]), owner[less]))
        near = self.loose[np.searchsorted(self.loose, size)] <= largest
        first = np.arange(len(hashed)) - starts[:-1][owners] <= _differing(size, largest, self.percent)[owners]
        single = np.flatnonzero(near[owners] & first)
        found.append((_mixed(hashed[single] + np.uint64(1)), owners[single]))
        return tuple(map(np.concatenate, zip(*found)))


def shingle_counts(hashed: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """How many of each set's shingles fall on each of a few counters, 255 standing for more; sets differ at least as much."""
    owner = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
    counts = np.bincount(owner * COUNTERS + (hashed % np.uint64(COUNTERS)).astype(np.int64), minlength=(len(starts) - 1) * COUNTERS)
    return np.minimum(counts, 255).astype(np.uint8).reshape(-1, COUNTERS)


def _counts(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(-1, COUNTERS).astype(np.int16)


def _meetings(entry: np.ndarray, key: np.ndarray) -> pa.RecordBatch:
    """All pairs (a, b) of entries with few sets; the sets (a, no b) of entries with many."""
    order = np.lexsort((key, entry))
    entry, key = entry[order], key[order]
    once = np.r_[True, (entry[1:] != entry[:-1]) | (key[1:] != key[:-1])]
    entry, key = entry[once], key[once]
    edge = np.flatnonzero(np.r_[True, entry[1:] != entry[:-1]])
    size = np.repeat(np.diff(np.r_[edge, len(entry)]), np.diff(np.r_[edge, len(entry)]))
    many, pairs = size > FEW_SETS, [np.zeros((0, 2), np.int64)]
    entry_of_few, key_of_few = entry[~many], key[~many]
    for gap in range(1, FEW_SETS):
        at = np.flatnonzero(entry_of_few[:-gap] == entry_of_few[gap:])
        pairs.append(np.stack([key_of_few[at], key_of_few[at + gap]], axis=1))
    pairs = np.unique(np.concatenate(pairs), axis=0)
    return pa.RecordBatch.from_arrays([pa.array(np.r_[pairs[:, 0], key[many]]), pa.array([*pairs[:, 1], *[None] * many.sum()], pa.int64()),
                                       pa.array(np.r_[np.zeros(len(pairs), np.int64), entry[many]])], ["a", "b", "entry"])


def similar_links(keys: np.ndarray, size: np.ndarray, counts: np.ndarray, block: np.ndarray, percent: int,
                  sets: list[np.ndarray] | None = None) -> pa.Table:
    """Links that connect all sets at least ``percent`` similar: between two blocks if there are two, else within one.

    Sets whose counts differ too much are no match; the others are compared
    shingle by shingle, unless they are connected already.  Without ``sets``,
    links join all that the counts do not rule out.
    """
    order = np.argsort(size, kind="stable")
    keys, size, counts, block = keys[order], size[order], counts[order], block[order]
    group, links, two = np.arange(len(keys)), [], len(np.unique(block)) > 1
    for x in range(len(keys)):
        left = np.arange(x + 1, np.searchsorted(size, size[x] * 100 // percent, side="right"))
        left = left[(group[left] != group[x]) & ((block[left] != block[x]) | (not two))]
        left = left[np.abs(counts[left] - counts[x]).sum(axis=1) <= _differing(size[left], size[x], percent)]
        while len(left):
            y, left = left[0], left[1:]
            if sets:
                a, b = sets[order[x]], sets[order[y]]
                shared = np.count_nonzero(b[np.minimum(np.searchsorted(b, a), len(b) - 1)] == a)
            if not sets or 100 * shared >= percent * (size[x] + size[y] - shared):
                links.append((keys[x], keys[y]))
                group[group == group[y]] = group[x]
                left = left[group[left] != group[x]]
    links = np.array(links, np.int64).reshape(-1, 2)
    return pa.table({"a": links[:, 0], "b": links[:, 1]})


def _in_blocks(members: DataFrame, by: str) -> DataFrame:
    """Deal every group's sets to pairs of blocks (columns low, high) of bounded size, so that any two of them meet."""
    blocks = members.groupBy(by).agg(F.ceil(F.greatest(
        F.count("*") / BLOCK_SETS, F.sum("n_shingles") / BLOCK_SHINGLES)).cast("int").alias("blocks"))
    return (members.join(blocks, by).withColumn("block", F.pmod(F.xxhash64("key"), "blocks").cast("int"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")}).drop("blocks", "other"))


def jaccard_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose sets of word shingles are linked, directly or through others.

    Two documents are linked when their sets share at least ``percent`` (50 or
    more) hundredths of their union.  A-Z are lower-cased and words separated
    by ASCII white space.  A text with fewer than ``shingle_words`` words is
    one shingle; null texts and texts without words have an empty set and are
    linked with nothing.  Copies are grouped once, whatever their number.
    Other columns are ignored; an empty table gives no rows.

    Returns one row per input row: ``doc_id, n_shingles, component_id`` (the
    smallest id of the group).
    """
    given = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    fresh = SegmentIndex(percent)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for texts in slices(batch["text"], 1 << 20):
                hashed, starts = shingle_sets(texts, shingle_words)
                yield pa.RecordBatch.from_arrays([
                    batch["doc_id"].slice(done, len(texts)), pa.array(np.diff(starts)), pa.array(set_keys(hashed, starts)),
                    pa.array(fresh.fills_too_few(hashed, starts)), pa.array([c.tobytes() for c in shingle_counts(hashed, starts)], pa.binary())],
                    ["doc_id", "n_shingles", "key", "loose", "counts"])
                done += len(texts)

    id_type = dict(given.dtypes)["doc_id"]
    measured = materialize(given.mapInArrow(measure, f"doc_id {id_type}, n_shingles long, key long, loose boolean, counts binary"), "sets")
    index = SegmentIndex(percent, [r.n_shingles for r in measured.where("loose").select("n_shingles").distinct().collect()])

    def enter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in slices(batch["text"], 1 << 20):
                hashed, starts = shingle_sets(texts, shingle_words)
                entry, text = index.entries(hashed, starts)
                keys = set_keys(hashed, starts)
                once = np.zeros(len(keys), bool)
                once[np.unique(keys, return_index=True)[1]] = True
                kept = once[text]
                yield pa.RecordBatch.from_arrays([pa.array(entry[kept].view(np.int64)), pa.array(keys[text[kept]])], ["entry", "key"])

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if rows := [b for b in batches if b.num_rows]:
            yield _meetings(*(np.concatenate([x[c].to_numpy() for x in rows]) for c in ("entry", "key")))

    met = materialize(given.select("text").mapInArrow(enter, "entry long, key long").repartition("entry")
                      .mapInArrow(meet, "a long, b long, entry long"), "meetings")
    classes = materialize(measured.where("n_shingles > 0").groupBy("key").agg(
        F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"), F.first("counts").alias("counts")), "classes")

    def close(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                apart = np.abs(_counts(batch["counts"]) - _counts(batch["other_counts"])).sum(axis=1)
                near = apart <= _differing(batch["n_shingles"].to_numpy(), batch["other_shingles"].to_numpy(), percent)
                yield batch.select(["a", "b"]).filter(pa.array(near))

    def close_in_block(rows: pa.Table) -> pa.Table:
        return similar_links(rows["key"].to_numpy(), rows["n_shingles"].to_numpy(), _counts(rows["counts"]), rows["block"].to_numpy(), percent)

    sizes = classes.select(F.col("key").alias("a"), "n_shingles", "counts")
    others = classes.select(F.col("key").alias("b"), F.col("n_shingles").alias("other_shingles"), F.col("counts").alias("other_counts"))
    few = met.where("b is not null").select("a", "b").distinct().join(sizes, "a").join(others, "b").mapInArrow(close, "a long, b long")
    many = _in_blocks(met.where("b is null").select("entry", F.col("a").alias("key")).join(classes.drop("doc_id"), "key"), "entry")
    crowds = components(few.unionByName(many.groupBy("entry", "low", "high").applyInArrow(close_in_block, "a long, b long")))
    members = materialize(_in_blocks(classes.drop("counts").join(
        crowds.select(F.col("node").alias("key"), F.col("root").alias("crowd")), "key"), "crowd"), "members")

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for texts in slices(batch["text"], 1 << 20):
                hashed, starts = shingle_sets(texts, shingle_words)
                wanted = batch["key"].slice(done, len(texts))
                sets = pa.array([hashed[a:b].tobytes() for a, b in zip(starts[:-1], starts[1:])], pa.binary())
                same = pa.array(set_keys(hashed, starts) == wanted.to_numpy())  # another row may have the same id
                yield pa.RecordBatch.from_arrays([wanted, sets], ["key", "shingles"]).filter(same)
                done += len(texts)

    wanted = members.select(F.col("doc_id").alias("_id"), "key").distinct()
    sets = given.join(wanted, F.col("doc_id").eqNullSafe(F.col("_id"))).select("text", "key").mapInArrow(fetch, "key long, shingles binary")

    def verify(rows: pa.Table) -> pa.Table:
        keys, first = np.unique(rows["key"].to_numpy(), return_index=True)
        sets = [np.frombuffer(s, np.uint64) for s in rows["shingles"].take(pa.array(first)).to_pylist()]
        starts = np.r_[0, np.cumsum([len(s) for s in sets])]
        return similar_links(keys, np.diff(starts), shingle_counts(np.concatenate(sets), starts).astype(np.int16),
                             rows["block"].to_numpy()[first], percent, sets)

    links = (members.select("key", "crowd", "low", "high", "block").join(sets, "key").groupBy("crowd", "low", "high")
             .applyInArrow(verify, "a long, b long"))
    nodes = components(links)
    rooted = materialize(classes.join(nodes, classes.key == nodes.node, "left").select(
        "key", "doc_id", F.coalesce("root", "key").alias("root")), "roots")
    least = rooted.join(rooted.groupBy("root").agg(F.min("doc_id").alias("component_id")), "root").select("key", "component_id")
    return measured.where("n_shingles > 0").join(least, "key").select("doc_id", "n_shingles", "component_id").unionByName(
        measured.where("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id")))


def jaccard_groups_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return jaccard_groups(table(spark, tables_dir, "documents"))
