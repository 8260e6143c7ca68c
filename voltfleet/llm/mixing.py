"""Mixing documents to target domain weights with soft domain membership.

A classifier fitted on a labelled table gives each document a share of every
domain; documents in several domains belong to each in part.  Non-negative
document rates, as near to 1 as possible, are then fitted so that the expected
tokens of each domain meet their targets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from voltfleet.llm.common import fit_in_task, hashed_words, materialize, slices, table, utf8

SEGMENT_BYTES = 256
MAX_LABELLED_TEXTS = 4000
LANGUAGE_WEIGHTS = {"en": 0.55, "de": 0.18, "fr": 0.17, "es": 0.10}


class DomainModel:
    """Byte-pair frequencies of each domain."""

    def __init__(self, texts: pa.Array, domains: list[str]) -> None:
        domains = list(domains)
        self.domains = sorted(set(domains))
        counts = np.full((len(self.domains), 1 << 16), 0.05)
        numbers = np.array([self.domains.index(d) for d in domains], np.int64)
        at = 0
        for part in slices(texts):
            raw, starts = utf8(part)
            pairs, text = self._pairs(raw, starts)
            own = numbers[at:at + len(part)][text]
            counts += np.bincount(own * (1 << 16) + pairs, minlength=counts.size).reshape(counts.shape)
            at += len(part)
        self.logs = np.log(counts / counts.sum(axis=1, keepdims=True)).astype(np.float32)

    @staticmethod
    def _pairs(raw: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each byte with the one before it (0 at a text's start), and its text."""
        before = np.zeros(len(raw), np.int64)
        before[1:] = raw[:-1]
        before[starts[:-1][starts[:-1] < len(raw)]] = 0
        return before << 8 | raw, np.repeat(np.arange(len(starts) - 1), np.diff(starts))

    def memberships(self, texts: pa.Array) -> np.ndarray:
        """Share of each domain in each text: the mean over segments of the segments' posteriors."""
        raw, starts = utf8(texts)
        shares = np.full((len(texts), len(self.domains)), 1 / max(1, len(self.domains)))
        size = np.diff(starts)
        if not len(raw) or not self.domains:
            return shares
        pairs, _ = self._pairs(raw, starts)
        counts = -(-size // SEGMENT_BYTES)
        text = np.repeat(np.arange(len(texts)), counts)
        first = starts[text] + (np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts)) * SEGMENT_BYTES
        fit = np.stack([np.add.reduceat(own[pairs], first) for own in self.logs], axis=1).astype(np.float64)
        fit = np.exp(fit - fit.max(axis=1, keepdims=True))
        fit /= fit.sum(axis=1, keepdims=True)
        length = np.diff(np.append(first, len(raw)))
        for d in range(len(self.domains)):
            total = np.bincount(text, weights=fit[:, d] * length, minlength=len(texts))
            shares[size > 0, d] = total[size > 0] / size[size > 0]
        return shares


def fit_domains(labelled: DataFrame, text_col: str = "text", domain_col: str = "domain", max_texts: int = MAX_LABELLED_TEXTS):
    """Fit on at most ``max_texts`` rows of a labelled table, chosen by a hash of all their columns; returns a broadcast model."""
    rows = (labelled.where(F.col(domain_col).isNotNull() & F.col(text_col).isNotNull())
            .select(F.xxhash64(*[F.col(f"`{c}`") for c in labelled.columns]).alias("h"), F.col(text_col).alias("text"), F.col(domain_col).cast("string").alias("domain")))
    n = rows.count()
    if n > max_texts:  # hashes are even over their range: a cut through it gives the wanted number
        rows = rows.where(F.col("h") < int(-(1 << 63) + (1 << 64) * max_texts / n)).orderBy("h").limit(max_texts)
    return labelled.sparkSession.sparkContext.broadcast(fit_in_task(rows.select("text", "domain"), DomainModel))


def membership(model) -> Column:
    """Struct ``n_tokens, share`` of a text column: its words, and its share of each domain."""
    @F.arrow_udf("n_tokens long, share array<double>")
    def belong(texts: pa.Array) -> pa.Array:
        tokens, shares = [], []
        for part in slices(texts):
            raw, starts = utf8(part)
            tokens.append(np.bincount(hashed_words(raw, starts, digits=True)[2], minlength=len(part)))
            shares.append(model.value.memberships(part))
        flat = np.concatenate(shares).reshape(-1) if shares else np.zeros(0)
        width = len(model.value.domains)
        return pa.StructArray.from_arrays(
            [pa.array(np.concatenate(tokens) if tokens else np.zeros(0, np.int64), pa.int64()),
             pa.ListArray.from_arrays(pa.array(np.arange(len(texts) + 1) * width, pa.int32()), pa.array(flat))],
            ["n_tokens", "share"])

    return belong


def _rate(pull: np.ndarray, least: float) -> Column:
    """Rate of a document: 1 plus its shares' pulls, projected onto the allowed range."""
    step = sum((F.col("share")[d] * float(y) for d, y in enumerate(pull)), F.lit(0.0))
    return F.greatest(F.lit(float(least)), 1 + step)


def fit_rates(members: DataFrame, domains: list[str], weights: dict[str, float], least: float = 0.0,
              rounds: int = 25, tolerance: float = 1e-4) -> np.ndarray:
    """Least-squares rates by scaled projected gradient: each domain's pull on its documents' rates.

    Minimises the token-weighted squared distance of the rates from 1 under
    the domain targets.  Every round is one aggregate over all documents: the
    tokens each domain gets at the current, projected rates, and how they
    respond to the pulls.  Domains grow rather than shrink: the total is the
    least that lets every weighted domain keep what it has, and two hundredths
    more.  Domains without a weight keep their present tokens.
    """
    width = len(domains)
    share, n = [F.col("share")[d] for d in range(width)], F.col("n_tokens")
    now = np.array(members.agg(*[F.sum(n * s) for s in share] or [F.lit(None)]).first()[:width], np.float64)
    now = np.nan_to_num(now)
    given = np.array([weights.get(d, 0.0) for d in domains])
    free = given <= 0
    rest = now[free].sum()
    total = max([(now[d] / given[d]) * given[~free].sum() for d in np.flatnonzero(~free)], default=0) * 1.02
    target = np.where(free, now, total * given / max(given[~free].sum(), 1e-12)) if total else now
    pull, best, best_miss, step = np.zeros(width), np.zeros(width), np.inf, 1.0
    for _ in range(rounds if now.sum() else 0):
        rate = _rate(pull, least)
        moving = F.when(_rate(pull, -1e300) >= least, n).otherwise(0.0)
        row = members.agg(*[F.sum(n * rate * s) for s in share],
                          *[F.sum(moving * a * b) for a in share for b in share]).first()
        got, response = np.array(row[:width]), np.array(row[width:]).reshape(width, width)
        miss = np.abs(target - got).max() / (total + rest)
        if miss < best_miss:
            best, best_miss, step = pull, miss, 1.0
            scale = response + np.eye(width) * 1e-6 * now.sum()
            direction = np.linalg.solve(scale, target - got)
        else:
            step /= 2
        if best_miss < tolerance or step < 1e-3:
            break
        pull = best + step * direction
    return best


def mix(docs: DataFrame, labelled: DataFrame, weights: dict[str, float], text_col: str = "text", least: float = 0.0,
        id_col: str = "doc_id") -> DataFrame:
    """Add struct column ``mix`` (``n_tokens, share, rate, copies``) to every document.

    ``labelled`` has ``text`` and ``domain``.  ``copies`` rounds the rate up or
    down by a hash of text and id, so copies of a text round by their own draws,
    expected totals are kept and runs agree.  Null and empty texts have no tokens and equal shares; repeated rows
    count each time; without labelled rows all rates are 1.
    """
    model = fit_domains(labelled)
    belong = membership(model)
    members = materialize(docs.select(belong(F.col(text_col)).alias("m")).select("m.*"), "memberships")
    pull = fit_rates(members, model.value.domains, weights, least)
    step = sum((F.col("mix.share")[d] * float(y) for d, y in enumerate(pull)), F.lit(0.0))
    rate = F.greatest(F.lit(float(least)), 1 + step)
    chance = F.pmod(F.xxhash64(F.coalesce(F.col(text_col), F.lit("")), F.col(id_col), F.lit("mix")), F.lit(1 << 20)) / (1 << 20)
    return (docs.withColumn("mix", belong(F.col(text_col))).withColumn("mix", F.col("mix").withField("rate", rate))
            .withColumn("mix", F.col("mix").withField("copies", F.floor(F.col("mix.rate") + chance))))


def repeat_to_weights(docs: DataFrame, labelled: DataFrame, weights: dict[str, float], text_col: str = "text",
                      id_col: str = "doc_id") -> DataFrame:
    """Repeat documents so that domains meet their weights; every document stays at least once, with its own columns."""
    mixed = mix(docs, labelled, weights, text_col, least=1.0, id_col=id_col)
    return mixed.select(*[F.col(f"`{c}`") for c in docs.columns],
                        F.explode(F.sequence(F.lit(1), F.greatest(F.lit(1), F.col("mix.copies").cast("int")))).alias("_copy")).drop("_copy")


def by_language(docs: DataFrame) -> DataFrame:
    """The documents' language tags as a labelled table of domains; the ids tell copies of a text apart."""
    return docs.select("doc_id", "text", F.col("lang").alias("domain"))


def mixing_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Domain shares, rate and copies of every document under the language weights."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    return mix(docs, by_language(docs), LANGUAGE_WEIGHTS).select("doc_id", "mix.*")
