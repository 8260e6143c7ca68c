"""Encoding of whole texts with a public tokenizer file, and the cache of token counts.

Texts are counted once per distinct content and tokenizer version: content
digests are joined to stored counts, only what is missing is encoded, and new
counts are appended to the cache.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from voltfleet.llm.common import slices, table
from voltfleet.session import scratch_path

MEMO_WORDS = 600_000
_UNEVEN = re.compile(r"\s | \s|\A | \Z")
_BETWEEN_WORDS = re.compile(r"(?<=\S) (?=\S)")


class Encoder:
    """Token ids of texts as the ``tokenizers`` library gives them, without begin, end or other added tokens.

    Byte-level tokenizers cut a text before every single blank between two
    words, whatever stands around it, so there each blank-led piece is encoded
    by the library once and remembered.  Texts that hold one of the
    tokenizer's special strings, and other tokenizers, go through whole.
    """

    def __init__(self, content: bytes) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        spec = json.loads(content)
        cut = spec.get("pre_tokenizer") or {}
        self.by_piece = (spec.get("normalizer") is None and spec.get("post_processor") is None
                         and (cut.get("type"), cut.get("add_prefix_space"), cut.get("use_regex", True))
                         == ("ByteLevel", False, True))
        self.special = [t["content"] for t in spec.get("added_tokens", [])]
        self.tokenizer = Tokenizer.from_buffer(content)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.memo: dict[str, bytes] = {}
        vocabulary = self.tokenizer.get_vocab()
        self.leads = np.zeros(max(vocabulary.values(), default=0) + 1, bool)
        self.leads[[i for token, i in vocabulary.items() if token.startswith("Ġ")]] = True  # the blank's stand-in

    def _library(self, texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, "<u4").tobytes() for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, words: list[str]) -> None:
        """Encode new pieces, many in one text: of a piece's tokens only the first begins with a blank."""
        uneven = [word for word in words if " " in word]
        self.memo.update(zip(uneven, self._library([" " + word for word in uneven])))
        words = [word for word in words if " " not in word]
        blocks = [words[i:i + 200] for i in range(0, len(words), 200)]
        for block, raw in zip(blocks, self._library([" " + " ".join(block) for block in blocks])):
            at = np.flatnonzero(self.leads[np.frombuffer(raw, "<u4")]) * 4
            self.memo.update(zip(block, map(raw.__getitem__, map(slice, at.tolist(), [*at[1:].tolist(), len(raw)]))))

    def encode(self, texts: list[str]) -> list[bytes]:
        """Each text's ids as little-endian unsigned 32-bit integers."""
        if not self.by_piece:
            return self._library(texts)
        if len(self.memo) > MEMO_WORDS:
            self.memo.clear()
        pieces, ends = [], []
        for text in texts:
            if any(s in text for s in self.special):
                words = [text]
            else:
                words = _BETWEEN_WORDS.split(text) if _UNEVEN.search(text) else text.split(" ")
            # white space at the end is cut differently than before another piece
            ends.append(" " + words.pop() if len(words) > 1 and text[-1].isspace() else "")
            pieces.append(words)
        new = list({w for words in pieces for w in words[1:] if w not in self.memo})
        self._learn(new)
        firsts, lasts = self._library([words[0] for words in pieces]), self._library(ends)
        return [b"".join([first, *map(self.memo.__getitem__, words[1:]), last])
                for first, words, last in zip(firsts, pieces, lasts)]


@lru_cache(maxsize=2)
def _encoder(content: bytes) -> Encoder:
    return Encoder(content)


def tokenizer_file(path: str) -> bytes:
    """The content of a tokenizer's JSON file, which tasks receive instead of a path they may not reach."""
    with open(path, "rb") as f:
        return f.read()


def encode_blocks(tokenizer, texts: list[str]) -> list[bytes]:
    """Encode a list of texts in a task; ``tokenizer`` is a broadcast of the file's content."""
    return _encoder(tokenizer.value).encode(texts)


def _count_tokens(tokenizer) -> Column:
    @F.arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        counts = [len(ids) // 4 for part in slices(texts) for ids in encode_blocks(tokenizer, part.to_pylist())]
        return pa.array(counts, pa.int64())

    return count


def count_tokens(docs: DataFrame, tokenizer_path: str, cache_path: str, id_col: str = "doc_id",
                 text_col: str = "text", limit: int = 512) -> DataFrame:
    """Count every text's tokens, encoding only content that the cache at ``cache_path`` does not hold yet.

    The cache is a Parquet folder of ``tokenizer, digest, n_tokens`` and may be
    shared by any number of tables and tokenizers; a first call creates it.
    Returns ``doc_id, n_bytes, n_tokens, over_limit`` (more than ``limit``
    tokens) per input row.  Null counts as an empty text; of copies under
    several ids one is encoded; repeated and null ids keep their rows.  One writer at a time may
    append to a cache; a digest appended twice does no harm.
    """
    spark = docs.sparkSession
    content = tokenizer_file(tokenizer_path)
    version = hashlib.sha256(content + b"|without special tokens").hexdigest()
    text = F.coalesce(F.col(text_col), F.lit(""))
    keyed = docs.select(F.col(id_col).alias("doc_id"), F.unhex(F.sha2(text, 256)).alias("digest"),
                        F.octet_length(text).cast("long").alias("n_bytes"), text.alias("text"))
    schema = "tokenizer string, digest binary, n_tokens long"
    spark.createDataFrame([], schema).write.mode("append").parquet(cache_path)

    def stored() -> DataFrame:
        return (spark.read.schema(schema).parquet(cache_path).where(F.col("tokenizer") == version)
                .groupBy("digest").agg(F.max("n_tokens").alias("n_tokens")))

    missing = (keyed.groupBy("digest").agg(F.min("doc_id").alias("source")).join(stored(), "digest", "left_anti")
               .withColumnRenamed("digest", "missing"))
    texts = keyed.join(missing.hint("shuffle_hash"), (F.col("digest") == F.col("missing"))
                       & F.col("doc_id").eqNullSafe(F.col("source")), "left_semi").select("digest", "text")
    (texts.select(F.lit(version).alias("tokenizer"), "digest",
                  _count_tokens(spark.sparkContext.broadcast(content))("text").alias("n_tokens"))
     .write.mode("append").parquet(cache_path))
    return (keyed.select("doc_id", "digest", "n_bytes").join(stored(), "digest")
            .select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit")))


def token_counts_job(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts of all documents under the 50k byte-level vocabulary, through a cache of this run."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return count_tokens(table(spark, tables_dir, "documents"), path, scratch_path(spark, "token-counts"))
