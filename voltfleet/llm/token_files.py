"""Token ids as binary files: fixed-size blocks of ids, shuffled into bit planes and compressed plane by plane.

File layout (all integers little-endian)::

    b"PLANES01"
    for each block: for each of its planes, one zstandard frame
    index: a zstandard frame of JSON
    8 bytes: length of the index frame, 8 bytes: b"PLANES01"

A block holds ``block_ids`` ids, the last one fewer.  Plane ``b`` of a block is
bit ``b`` of every id, packed eight to a byte; planes above the highest set bit
are left out.  The index lists each block's offset, its number of ids and its
planes' lengths, and the documents' ids and token counts, so a reader can fetch
single blocks.
"""

from __future__ import annotations

import json
import os
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from voltfleet.llm.common import slices, table
from voltfleet.llm.tokens import encode_blocks, tokenizer_file
from voltfleet.session import scratch_path

MAGIC = b"PLANES01"
BLOCK_IDS = 1 << 17


def shuffle_planes(ids: np.ndarray) -> list[bytes]:
    """Transpose ids into packed bit planes, lowest bit first."""
    top = int(ids.max(initial=0)).bit_length()
    return [np.packbits((ids >> np.uint32(b)).astype(np.uint8) & 1, bitorder="little").tobytes() for b in range(top)]


def join_planes(planes: list[bytes], n: int) -> np.ndarray:
    """The ids of a block from its planes."""
    ids = np.zeros(n, np.uint32)
    for b, plane in enumerate(planes):
        ids |= np.unpackbits(np.frombuffer(plane, np.uint8), count=n, bitorder="little").astype(np.uint32) << np.uint32(b)
    return ids


class PlaneWriter:
    """Write one file; documents are added in order and blocks are flushed as they fill."""

    def __init__(self, sink, block_ids: int = BLOCK_IDS, level: int = 1) -> None:
        self.sink, self.block_ids = sink, block_ids
        self.press = zstandard.ZstdCompressor(level=level)
        self.waiting, self.n_waiting, self.at = [], 0, len(MAGIC)
        self.index = {"blocks": [], "docs": [], "tokens": []}
        sink.write(MAGIC)

    def add(self, doc_id: int | None, ids: bytes) -> None:
        self.index["docs"].append(doc_id)
        self.index["tokens"].append(len(ids) // 4)
        self.waiting.append(ids)
        self.n_waiting += len(ids) // 4
        if self.n_waiting >= self.block_ids:
            self._flush()

    def _flush(self, last: bool = False) -> None:
        ids = np.frombuffer(b"".join(self.waiting), "<u4")
        end = len(ids) if last else len(ids) - len(ids) % self.block_ids
        for start in range(0, end, self.block_ids):
            block = ids[start:min(start + self.block_ids, end)]
            frames = [self.press.compress(plane) for plane in shuffle_planes(block)]
            self.index["blocks"].append([self.at, len(block), [len(f) for f in frames]])
            self.sink.write(b"".join(frames))
            self.at += sum(map(len, frames))
        self.waiting, self.n_waiting = [ids[end:].tobytes()], len(ids) - end

    def close(self) -> None:
        self._flush(last=True)
        index = self.press.compress(json.dumps(self.index).encode())
        self.sink.write(index + len(index).to_bytes(8, "little") + MAGIC)


def read_index(source) -> dict:
    """The index of a plane file; ``source`` is an open, seekable file."""
    source.seek(0, os.SEEK_END)
    end = source.tell()
    source.seek(end - 16)
    tail = source.read(16)
    if tail[8:] != MAGIC:
        raise ValueError("not a token plane file")
    length = int.from_bytes(tail[:8], "little")
    source.seek(end - 16 - length)
    return json.loads(zstandard.ZstdDecompressor().decompress(source.read(length)))


def read_documents(source) -> Iterator[tuple[int | None, np.ndarray]]:
    """Each document's id and token ids, in file order, holding about one block in memory."""
    index, undo = read_index(source), zstandard.ZstdDecompressor()
    blocks, held = iter(index["blocks"]), np.zeros(0, np.uint32)
    for doc_id, n in zip(index["docs"], index["tokens"]):
        parts, have = [held], len(held)
        while have < n:
            at, size, lengths = next(blocks)
            source.seek(at)
            frames = [undo.decompress(source.read(length)) for length in lengths]
            parts.append(join_planes(frames, size))
            have += size
        held = np.concatenate(parts) if len(parts) > 1 else held
        yield doc_id, held[:n]
        held = held[n:]


def _open_folder(folder: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(folder) if "://" in folder or folder.startswith("file:") else (fs.LocalFileSystem(), folder)


def write_token_files(docs: DataFrame, folder: str, tokenizer_path: str, end_id: int = 0, id_col: str = "doc_id",
                      text_col: str = "text", block_ids: int = BLOCK_IDS) -> DataFrame:
    """Encode documents in ascending id order and write their ids, each document followed by ``end_id``.

    ``folder`` is a path or URI that all tasks reach.  Tasks write one file
    each under a name of their own attempt; the returned manifest (``part,
    file, n_tokens``, itself stored in the folder) names the files that count,
    so files left by lost or repeated tasks are never read.  Null texts are
    empty and keep their end id; null ids come first; an empty table gives an
    empty manifest.
    """
    spark = docs.sparkSession
    tokenizer = spark.sparkContext.broadcast(tokenizer_file(tokenizer_path))
    end = np.array([end_id], "<u4").tobytes()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer, total, part = None, 0, 0
        for batch in batches:
            if not batch.num_rows:
                continue
            if writer is None:
                store, path = _open_folder(folder)
                store.create_dir(path, recursive=True)
                name, part = f"tokens-{uuid.uuid4().hex}.planes", batch["part"][0].as_py()
                sink = store.open_output_stream(f"{path}/{name}")
                writer = PlaneWriter(sink, block_ids)
            ids, at = batch["doc_id"].to_pylist(), 0
            for texts in slices(batch["text"]):
                for encoded in encode_blocks(tokenizer, texts.fill_null("").to_pylist()):
                    writer.add(ids[at], encoded + end)
                    total += len(encoded) // 4 + 1
                    at += 1
        if writer is not None:
            writer.close()
            sink.close()
            yield pa.RecordBatch.from_pydict({"part": [part], "file": [name], "n_tokens": [total]})

    ordered = (docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
               .repartitionByRange(F.col("doc_id").asc_nulls_first()).sortWithinPartitions(F.col("doc_id").asc_nulls_first())
               .select(F.spark_partition_id().cast("long").alias("part"), "doc_id", "text"))
    manifest = f"{folder}/manifest.parquet"
    ordered.mapInArrow(write, "part long, file string, n_tokens long").write.parquet(manifest)
    return spark.read.schema("part long, file string, n_tokens long").parquet(manifest)


def read_token_files(folder: str, manifest: DataFrame) -> DataFrame:
    """Read the manifest's files back: ``doc_id, start, n_tokens, ids_crc32`` per document.

    ``start`` counts the ids of all documents before it; the checksum covers
    the document's ids as little-endian unsigned 32-bit integers.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = _open_folder(folder)
        for batch in batches:
            for name, start in zip(batch["file"].to_pylist(), batch["start"].to_pylist()):
                rows = []
                with store.open_input_file(f"{path}/{name}") as source:
                    for doc_id, ids in read_documents(source):
                        rows.append((doc_id, start, len(ids), zlib.crc32(ids.astype("<u4").tobytes())))
                        start += len(ids)
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)],
                                                 ["doc_id", "start", "n_tokens", "ids_crc32"])

    # one row per file: small however many tokens the files hold
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    files = manifest.withColumn("start", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))
    return (files.repartitionById(max(1, manifest.count()), F.col("part").cast("int"))
            .mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long"))


def token_files(docs: DataFrame, tokenizer_dir: str | None = None, **columns) -> DataFrame:
    """Write the documents' ids under the 50k byte-level vocabulary to a fresh shared folder and read them back."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    folder = scratch_path(docs.sparkSession, "token-files")
    return read_token_files(folder, write_token_files(docs, folder, path, **columns))


def token_files_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return token_files(table(spark, tables_dir, "documents"))
