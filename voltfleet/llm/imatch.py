"""Document fingerprints from hashes of a text's mid-frequency terms under randomised lexicons.

Only terms whose inverse document frequency lies in a chosen band count.  Each
of several randomised lexicon families nests ever smaller random lexicons; a
text is hashed under the smallest one that still holds any of its terms.  Two
texts are as alike as the share of families that give them the same hash.
This is I-Match with lexicons fitted to the text, which makes it a form of
MinHash: the share follows the overlap of the texts' terms and outlasts edits,
but a hash covers one or two terms, so most terms of a long text are in none.
Everything runs as Spark SQL expressions.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from voltfleet.llm.common import table

LEXICONS = 16
BAND = (0.001, 0.05)
MAX_RANGES = 4096


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """Work a value out once per row and use it several times inside one expression."""
    return F.transform(F.array(value), use)[0]


def terms(text: Column) -> Column:
    """64-bit hashes of a text's distinct lower-case words."""
    words = F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), lambda w: w != "")
    return F.array_distinct(F.transform(words, lambda w: F.xxhash64(w)))


def lexicon(docs: DataFrame, text_col: str = "text", band: tuple[float, float] = BAND) -> list[Column]:
    """Terms found in a share of documents within ``band``, as constant hash tables for :func:`_holds`.

    Document frequencies are counted for every single term.  At most the mean
    number of distinct terms per document, divided by the band's lower bound,
    can lie in the band, so the tables stay small for any number of documents.
    """
    n = docs.count()
    counts = docs.select(F.explode(terms(F.col(text_col))).alias("term")).groupBy("term").count()
    known = counts.where(F.col("count").between(band[0] * n, band[1] * n)).select("term").toArrow()["term"]
    return [F.split(F.lit(",".join(map(str, slots.tolist()))), ",").cast("array<bigint>") for slots in _hash_tables(known.to_numpy())]


def _hash_tables(values: np.ndarray) -> list[np.ndarray]:
    """Tables of one value per slot, the slot being the remainder by the table's size; what finds its slot taken goes to the next table.

    A free slot holds a number that belongs in another slot.
    """
    tables = []
    while len(values):
        size = 4 * len(values) + 2 * len(tables) + 1
        slots, first = np.unique(values % size, return_index=True)
        tables.append(np.arange(1, size + 1))
        tables[-1][slots] = values[first]
        values = np.delete(values, first)
    return tables


def _holds(tables: list[Column], term: Column) -> Column:
    return reduce(Column.__or__, [F.get(t, F.pmod(term, F.size(t)).cast("int")) == term for t in tables], F.lit(False))


def fingerprint(text: Column, known: list[Column], lexicons: int = LEXICONS) -> Column:
    """One hash per lexicon family, as an array.

    A text without any term of the band uses all its terms; one without terms
    gets the hashes of the empty set.
    """
    def chosen(found: Column) -> Column:
        kept = _let(F.filter(found, lambda t: _holds(known, t)), lambda kept: F.when(F.size(kept) > 0, kept).otherwise(found))
        return F.transform(kept, lambda t: F.shiftrightunsigned(t, 2))

    return _let(_let(terms(text), chosen), lambda kept: F.array(*[_under(kept, k) for k in range(lexicons)]))


def _under(kept: Column, k: int) -> Column:
    """Hash of the sorted terms in family k's smallest lexicon that holds any of them.

    Every family has a random anchor; its lexicons hold the terms whose hashes
    agree with the anchor in ever more leading bits.
    """
    anchor = F.shiftrightunsigned(F.xxhash64(F.lit(k)), 2)
    ranks = F.transform(kept, lambda t: t.bitwiseXOR(anchor))
    power = lambda rank: F.call_function("shiftleft", F.lit(1).cast("long"), F.length(F.bin(rank)))
    return _let(ranks, lambda r: _let(power(F.coalesce(F.array_min(r), F.lit(0))), lambda bound: F.xxhash64(
        F.sort_array(F.filter(r, lambda x: x < bound)))))


def likeness(a: Column, b: Column) -> Column:
    """Share of lexicon families under which two fingerprints agree."""
    return F.aggregate(F.zip_with(a, b, lambda x, y: (x == y).cast("int")), F.lit(0), lambda s, x: s + x) / F.size(a)


def as_text(hashes: Column) -> Column:
    """Sixteen bits of every hash as hexadecimal digits."""
    return F.array_join(F.transform(hashes, lambda h: F.lower(F.lpad(F.hex(h.bitwiseAND(F.lit(0xFFFF))), 4, "0"))), "")


def with_next(docs: DataFrame, columns: list[str], id_col: str = "doc_id", per_range: int = 2000) -> DataFrame:
    """Add ``next_<column>`` from the following document in id order; after the last comes the first.

    Ids are cut into ranges by their quantiles and every range is ordered by
    itself, with the first document of the following range as a guest at its
    end; texts are moved once.  Null ids come last.
    """
    n = docs.count()
    ranges = min(MAX_RANGES, n // per_range + 1)
    row = docs.agg(F.min(id_col), F.percentile_approx(id_col, [i / ranges for i in range(ranges)], 100 * ranges)).first()
    firsts = sorted({row[0], *(row[1] or [])} - {None})
    if not firsts:
        return docs.select("*", *[F.col(c).alias(f"next_{c}") for c in columns])
    bounds = F.split(F.lit(",".join(map(str, firsts))), ",").cast("array<bigint>")
    at = F.when(F.col(id_col).isNull(), len(firsts) - 1).otherwise(F.size(F.filter(bounds, lambda b: b <= F.col(id_col))) - 1)
    before = F.when(F.col("_range") == 0, len(firsts) - 1).otherwise(F.col("_range") - 1)
    is_first = F.get(bounds, F.col("_range")) == F.col(id_col)
    own = F.struct(F.col("_range").alias("_part"), F.lit(False).alias("_guest"))
    guest = F.struct(before.alias("_part"), F.lit(True).alias("_guest"))
    placed = docs.withColumn("_range", at).select("*", F.inline(F.when(is_first, F.array(own, guest)).otherwise(F.array(own))))
    order = Window.partitionBy("_part").orderBy("_guest", F.col(id_col).asc_nulls_last())
    return (placed.select("*", *[F.lead(c).over(order).alias(f"next_{c}") for c in columns])
            .where(~F.col("_guest")).drop("_range", "_part", "_guest"))


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", band: tuple[float, float] = BAND) -> DataFrame:
    """Fingerprint every text and, as a measure of its firmness, the text with its last quarter overwritten.

    The last quarter (rounded down) of a text's characters is replaced by as
    many first characters of the next document.  Returns ``doc_id, n_chars,
    edited_sha256, fingerprint, edited_fingerprint, near_edited, near_next``
    per input row.  Null texts are empty; equal texts have equal fingerprints.
    """
    known = lexicon(docs, text_col, band)
    own = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    own = with_next(own.withColumn("hashes", fingerprint(F.col("text"), known)), ["text", "hashes"])
    n = F.length("text")
    quarter = F.floor(n / 4).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), n - quarter), F.substring(F.coalesce("next_text", F.lit("")), F.lit(1), quarter))
    both = own.select("doc_id", n.cast("long").alias("n_chars"), edited.alias("edited"), "hashes", "next_hashes")
    both = both.select("doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), "hashes", "next_hashes",
                       fingerprint(F.col("edited"), known).alias("edited_hashes"))
    return both.select("doc_id", "n_chars", "edited_sha256", as_text(F.col("hashes")).alias("fingerprint"),
                       as_text(F.col("edited_hashes")).alias("edited_fingerprint"),
                       likeness(F.col("hashes"), F.col("edited_hashes")).alias("near_edited"),
                       F.coalesce(likeness(F.col("hashes"), F.col("next_hashes")), F.lit(0.0)).alias("near_next"))


def fingerprints_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fingerprints(table(spark, tables_dir, "documents"))
