"""Prefix trie of conversations: which openings are shared, by whom, and what storing them once saves.

A prefix is named by a 128-bit digest of its turns.  A count-min sketch of all
digests screens them first: an estimate of one proves that no other
conversation has the prefix, so its node is written where it stands.  Only
prefixes that may be shared are shuffled and grouped exactly.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from math import ceil, log2

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voltfleet.llm.common import materialize

PART_TURNS = 1024
CELLS = (16, 24)
_CHUNK = 1 << 16
_NO_MEMBER = hashlib.sha256(b"").hexdigest()


def _running(rows: DataFrame, order: list[Column], last_first: bool = False, **values: tuple) -> DataFrame:
    """Running totals per conversation, each value given as (aggregate, combining function, column).

    A long conversation is cut into parts (column ``part``, which follows the
    order): totals run inside each part and start from those of the parts
    before it, so no task holds a whole conversation.
    """
    totals = rows.groupBy("conv_id", "part").agg(*[total(c).alias(f"_{name}") for name, (total, _, c) in values.items()])
    parts = Window.partitionBy("conv_id").orderBy(F.desc("part") if last_first else F.asc("part")).rowsBetween(
        Window.unboundedPreceding, -1)
    before = totals.select("conv_id", "part", *[F.coalesce(total(f"_{name}").over(parts), F.lit(0)).alias(f"_{name}")
                                                for name, (total, _, _) in values.items()])
    inside = Window.partitionBy("conv_id", "part").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return (rows.withColumns({name: total(c).over(inside) for name, (total, _, c) in values.items()})
            .join(before, ["conv_id", "part"])
            .withColumns({name: join(F.col(name), F.col(f"_{name}")) for name, (_, join, _) in values.items()})
            .drop(*[f"_{name}" for name in values]))


def numbered_turns(turns: DataFrame) -> DataFrame:
    """Turns as ``conv_id, depth, role, text``, numbered from 1 by turn; null turns come first, null texts are empty.

    Turns with equal numbers are ordered by role and text.  Rows without
    ``conv_id`` belong to no conversation and are left out.
    """
    rows = turns.where(F.col("conv_id").isNotNull()).select(
        "conv_id", F.col("turn").alias("turn"), F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"),
        F.coalesce(F.floor(F.col("turn") / PART_TURNS), F.lit(-(1 << 62))).alias("part"))
    order = [F.asc_nulls_first("turn"), F.asc("role"), F.asc("text")]
    return _running(rows, order, depth=(F.sum, lambda a, b: a + b, F.lit(1))).select("conv_id", "depth", "role", "text")


def _sketch(prefixes: DataFrame, width: int) -> np.ndarray:
    """Which of the two rows' ``width`` counters reach two, as one bit each."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counters = np.zeros((2, width), np.uint8)
        for batch in batches:
            for row, values in zip(counters, batch.columns):
                cell, n = np.unique(values.to_numpy().view(np.uint64) % np.uint64(width), return_counts=True)
                row[cell] = np.minimum(row[cell] + n, 2)
        for at, chunk in enumerate(counters.reshape(-1, min(_CHUNK, width))):
            if chunk.any():
                yield pa.RecordBatch.from_pydict({"chunk": pa.array([at], pa.int32()), "counters": [chunk.tobytes()]})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for at, counters in zip(batch["chunk"].to_pylist(), batch["counters"].to_pylist()):
                found = np.frombuffer(counters, np.uint8)
                sums[at] = np.minimum(sums[at] + found, 2) if at in sums else found
        for at, counters in sums.items():
            yield pa.RecordBatch.from_pydict({"chunk": pa.array([at], pa.int32()), "shared": [np.packbits(counters > 1).tobytes()]})

    size = min(_CHUNK, width)
    bits = np.zeros((2 * width // size, size // 8), np.uint8)
    for row in (prefixes.select("a", "b").mapInArrow(count, "chunk int, counters binary").repartition("chunk")
                .mapInArrow(add, "chunk int, shared binary").toLocalIterator()):
        bits[row.chunk] = np.frombuffer(row.shared, np.uint8)
    return bits.reshape(2, -1)


def _screened(paths: DataFrame) -> DataFrame:
    """Mark the prefixes, and the prefixes one turn shorter, that the sketch does not prove to be single."""
    width = 1 << min(max(ceil(log2(4 * paths.count() + 1)), CELLS[0]), CELLS[1])
    bits = paths.sparkSession.sparkContext.broadcast(_sketch(paths.where("depth > 0"), width))

    def shared(a: pa.Array, b: pa.Array) -> np.ndarray:
        out = True
        for row, values in zip(bits.value, (a, b)):
            cell = values.fill_null(0).to_numpy(zero_copy_only=False).view(np.uint64) % np.uint64(width)
            out &= (row[cell >> np.uint64(3)] >> (7 - (cell & np.uint64(7))).astype(np.uint8) & 1).astype(bool)
        return out

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            depth = batch["depth"].to_numpy()
            own = shared(batch["a"], batch["b"]) | (depth == 0)
            above = shared(batch["above_a"], batch["above_b"]) | (depth <= 1)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(own), pa.array(above)],
                                             [*batch.schema.names, "shared", "above_shared"])

    kinds = ", ".join(f"{name} {kind}" for name, kind in paths.dtypes)
    return materialize(paths.mapInArrow(mark, f"{kinds}, shared boolean, above_shared boolean"), "screened")


def _member_hashes(ends: DataFrame) -> DataFrame:
    """SHA-256 of the ascending, comma-joined ids that end at each prefix (columns a, b, conv_id).

    Ranges of ids are joined to text side by side; the texts of one prefix
    are then hashed one after another, never held together.
    """
    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b, ids = (c.to_numpy() for c in batch.columns)
            edges = np.flatnonzero(np.r_[True, (a[1:] != a[:-1]) | (b[1:] != b[:-1])]) if len(a) else np.zeros(0, np.int64)
            texts = [",".join(map(str, part.tolist())) for part in np.split(ids, edges[1:])] if len(a) else []
            yield pa.RecordBatch.from_arrays([pa.array(a[edges]), pa.array(b[edges]), pa.array(ids[edges]), pa.array(texts, pa.string())],
                                             ["a", "b", "first", "ids"])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, running = None, None
        done: list[tuple] = []
        for batch in batches:
            for a, b, _, ids in zip(*(c.to_pylist() for c in batch.columns)):
                if key == (a, b):
                    running.update(b"," + ids.encode())
                else:
                    if key:
                        done.append((*key, running.hexdigest()))
                    key, running = (a, b), hashlib.sha256(ids.encode())
            yield pa.RecordBatch.from_pylist([dict(zip(("a", "b", "ends_sha256"), x)) for x in done], schema)
            done = []
        if key:
            yield pa.RecordBatch.from_pylist([{"a": key[0], "b": key[1], "ends_sha256": running.hexdigest()}], schema)

    schema = pa.schema([("a", pa.int64()), ("b", pa.int64()), ("ends_sha256", pa.string())])
    return (ends.repartitionByRange("a", "b", "conv_id").sortWithinPartitions("a", "b", "conv_id")
            .mapInArrow(join, "a long, b long, first long, ids string")
            .repartition("a", "b").sortWithinPartitions("a", "b", "first").mapInArrow(digest, "a long, b long, ends_sha256 string"))


def _paths(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """One row per conversation and prefix, the empty one included, with the prefix's digest and that of the one above."""
    texts = numbered_turns(turns).select(
        "conv_id", "depth", F.floor(F.col("depth") / PART_TURNS).alias("part"), F.length("text").cast("long").alias("chars"),
        F.xxhash64("depth", "role", "text").alias("own_a"), F.xxhash64("text", "depth", "role").alias("own_b"))
    xor = (F.bit_xor, lambda x, y: x.bitwiseXOR(y))
    prefixes = materialize(_running(texts, [F.asc("depth")], a=(*xor, F.col("own_a")), b=(*xor, F.col("own_b"))), "prefixes")
    lengths = prefixes.groupBy("conv_id").agg(F.max("depth").alias("turns"))
    if conversations is not None:
        lengths = lengths.unionByName(conversations.select("conv_id", F.lit(0).cast("long").alias("turns")).where("conv_id is not null")
                                      ).groupBy("conv_id").agg(F.max("turns").alias("turns"))
    lengths = materialize(lengths, "lengths")
    zero, none = F.lit(0).cast("long"), F.lit(None).cast("long")
    roots = lengths.select("conv_id", zero.alias("depth"), zero.alias("chars"), zero.alias("a"), zero.alias("b"),
                           none.alias("above_a"), none.alias("above_b"), (F.col("turns") == 0).alias("ends"))
    return materialize(prefixes.join(lengths, "conv_id").select(
        "conv_id", "depth", "chars", "a", "b", F.col("a").bitwiseXOR(F.col("own_a")).alias("above_a"),
        F.col("b").bitwiseXOR(F.col("own_b")).alias("above_b"), (F.col("depth") == F.col("turns")).alias("ends")).unionByName(roots), "paths")


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The trie of all conversations (columns conv_id, turn, role, text): one row per distinct opening.

    A node at depth d stands for the first d turns, role and text alike, of
    its members; the root (depth 0) has all conversations.  ``conversations``
    (column conv_id) adds those without turns.  Turns are ordered as in
    :func:`numbered_turns`.  Other columns are ignored; without conversations
    there are no rows.

    Returns ``conv_id`` (the smallest member), ``depth``, ``parent_conv_id``
    (the parent's; null for the root), ``n_convs`` (members), ``n_children``,
    ``n_leaves`` (childless nodes in the subtree), ``saved_tokens`` (characters
    of repeated turns in the subtree, which storing each node once saves) and
    ``ends_sha256`` (hash of the members that end here).
    """
    paths = _screened(_paths(turns, conversations))
    shared, single = paths.where("shared"), paths.where("not shared")
    nodes = materialize(shared.groupBy("a", "b").agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.first("depth").alias("depth"), F.first("chars").alias("chars"),
        F.first("above_a").alias("above_a"), F.first("above_b").alias("above_b")), "nodes")
    children = (nodes.where("depth > 0").select("above_a", "above_b").unionByName(single.where("above_shared").select("above_a", "above_b"))
                .groupBy(F.col("above_a").alias("a"), F.col("above_b").alias("b")).agg(F.count("*").alias("n_children")))
    nodes = materialize(nodes.join(children, ["a", "b"], "left").fillna(0, ["n_children"]), "nodes")

    # Each node belongs to its smallest member.  A conversation hands what it owns at or below a prefix to that prefix.
    owned = nodes.select("conv_id", "depth", ((F.col("n_convs") - 1) * F.col("chars")).alias("saved"),
                         (F.col("n_children") == 0).cast("long").alias("leaf"))
    handed = (shared.select("conv_id", "depth", "a", "b").join(owned, ["conv_id", "depth"], "left").fillna(0, ["saved", "leaf"])
              .unionByName(single.where("ends").select("conv_id", "depth", F.lit(None).cast("long").alias("a"), F.lit(None).cast("long").alias("b"),
                                                       F.lit(0).cast("long").alias("saved"), F.lit(1).cast("long").alias("leaf")))
              .withColumn("part", F.floor(F.col("depth") / PART_TURNS)))
    add = (F.sum, lambda x, y: x + y)
    below = (_running(handed, [F.desc("depth")], last_first=True, n_leaves=(*add, F.col("leaf")), saved_tokens=(*add, F.col("saved")))
             .where("a is not null").groupBy("a", "b").agg(F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens")))

    parent = nodes.select(F.col("a").alias("above_a"), F.col("b").alias("above_b"), F.col("conv_id").alias("above_conv"))
    above = F.when(F.col("depth") > 0, F.coalesce("above_conv", "conv_id")).alias("parent_conv_id")
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    grouped = (nodes.join(below, ["a", "b"]).join(_member_hashes(shared.where("ends").select("a", "b", "conv_id")), ["a", "b"], "left")
               .join(parent, ["above_a", "above_b"], "left").withColumn("parent_conv_id", above)
               .fillna(_NO_MEMBER, ["ends_sha256"]).select(columns))
    tails = (single.where("above_shared").join(parent, ["above_a", "above_b"], "left").select("conv_id", "depth", "ends", above)
             .unionByName(single.where("not above_shared").select("conv_id", "depth", "ends", F.col("conv_id").alias("parent_conv_id"))))
    one, zero = F.lit(1).cast("long"), F.lit(0).cast("long")
    return grouped.unionByName(tails.select(
        "conv_id", "depth", "parent_conv_id", one.alias("n_convs"), (~F.col("ends")).cast("long").alias("n_children"), one.alias("n_leaves"),
        zero.alias("saved_tokens"), F.when(F.col("ends"), F.sha2(F.col("conv_id").cast("string"), 256)).otherwise(_NO_MEMBER).alias("ends_sha256")))
