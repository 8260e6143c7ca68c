"""Personal data in texts: fixed patterns, and what bootstrapped contexts discover beyond them.

E-mail addresses, network addresses, payment cards and phone numbers are found
by pattern and serve as seeds.  The one to three words on either side of them
become lexical patterns; patterns and the identifier-like tokens beside them
form a graph, on which confidence passes back and forth a few times.  A pattern
counts for as much as the share of its places in all texts that hold such a
token, so common words alone introduce nothing.  Tokens beside confident
patterns are reported as further identifiers.  Everything runs as Spark SQL.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from voltfleet.llm.common import materialize, table

# Kinds in the order in which spans with the same start are listed.  A match begins where its run of
# characters begins, or where the last match ended, and its parts never give characters back, so long
# runs take linear time.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
NEEDS = {"email": "@", "ip": ".", "card": "", "phone": "+"}
KINDS = [*PATTERNS, "id"]
# A token with a digit, after its key and "=" or ":" if it has one, and the groups of digits that follow it after single
# blanks; one group of four capitals may stand among them.
TOKEN = (r"(?:(?<!\S)|(?<=[=:]))(?![^\s=]{0,40}=[^\s=])[^\s0-9=:]*+[0-9]"
         r"(?:[0-9A-Za-z-]*+(?:\x20(?:[A-Z]{4}\x20)?[A-Z]{0,2}[0-9][0-9A-Z-]*+(?![^\s.,;:!?)]))++|\S*+)")
CONTEXT_WORDS = 3
CONTEXT_CHARS = 100
BLOCK = 256
PIECE_CHARS = 1000
SPAN = "array<struct<start: int, kind: int, end: int, value: string>>"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _valid(kind: str, value: Column) -> Column:
    if kind == "ip":
        return F.forall(F.split(value, r"\."), lambda p: F.length(F.regexp_replace(p, "^0+", "")).between(0, 3)
                        & (F.concat(F.lit("0"), F.substring(F.regexp_replace(p, "^0+", ""), 1, 3)).cast("int") <= 255))
    if kind == "card":
        return F.length(_digits(value)).between(12, 19) & F.call_function("luhn_check", _digits(value))
    if kind == "phone":
        return F.length(_digits(value)).between(9, 15)
    return F.lit(True)


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value worked out once, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _each_block(items: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of every run of up to ``BLOCK`` items; work that grows with the square of a run stays linear in the text."""
    blocks = F.when(F.size(items) > 0, F.sequence(F.lit(0), F.floor((F.size(items) - 1) / BLOCK).cast("int")))
    return F.transform(F.coalesce(blocks, F.array().cast("array<int>")), lambda n: _bound(F.slice(items, n * BLOCK + 1, BLOCK), use))


def _locate(text: Column, pattern: str, kind: int) -> Column:
    """All matches with their positions in characters, from the matches and the pieces between them.

    Positions are summed up inside blocks of matches first, then over the blocks.
    """
    start = F.struct(F.lit(0).alias("at"), F.array().cast(SPAN).alias("found"))

    def step(state: Column, x: Column) -> Column:
        begin = state["at"] + F.length(x["gap"])
        end = begin + F.coalesce(F.length(x["hit"]), F.lit(0))
        span = F.struct(begin.alias("start"), F.lit(kind).alias("kind"), end.alias("end"), x["hit"].alias("value"))
        return F.struct(end.alias("at"), F.when(x["hit"].isNull(), state["found"])
                        .otherwise(F.concat(state["found"], F.array(span))).alias("found"))

    def shifted(blocks: Column) -> Column:
        ends = F.aggregate(blocks, F.array(F.lit(0)), lambda done, x: F.concat(done, F.array(F.element_at(done, -1) + x["at"])))
        return F.flatten(F.zip_with(blocks, F.slice(ends, 1, F.size(blocks)), lambda x, before: F.transform(x["found"], lambda s: F.struct(
            (s["start"] + before).alias("start"), s["kind"].alias("kind"), (s["end"] + before).alias("end"), s["value"].alias("value")))))

    steps = F.arrays_zip(F.split(text, pattern).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), 0).alias("hit"))
    return _bound(steps, lambda x: _bound(_each_block(x, lambda block: F.aggregate(block, start, step)), shifted))


def _apart(tokens: Column, seeds: Column) -> Column:
    """The tokens that overlap no seed; each block of tokens is held against the seeds within its range only."""
    def overlapping(spans: Column, start: Column, end: Column) -> Column:
        return F.filter(spans, lambda x: (x["start"] < end) & (x["end"] > start))

    return F.flatten(_each_block(tokens, lambda block: _bound(
        overlapping(seeds, F.get(block, F.lit(0))["start"], F.element_at(block, -1)["end"]),
        lambda near: F.filter(block, lambda s: ~F.exists(near, lambda x: (x["start"] < s["end"]) & (x["end"] > s["start"]))))))


def seed_spans(text: Column) -> Column:
    """Valid matches of all fixed patterns, by start and kind."""
    none = F.array().cast(SPAN)

    def matches(number: int, kind: str) -> Column:
        located = F.filter(_locate(text, PATTERNS[kind], number), lambda s: _valid(kind, s["value"]))
        return F.when(text.contains(NEEDS[kind]) & text.rlike("[0-9@]"), located).otherwise(none)

    return F.sort_array(F.concat(*[matches(i, kind) for i, kind in enumerate(PATTERNS)]))


def candidate_spans(text: Column) -> Column:
    """Identifier-like tokens, in one piece or in groups: at least eight characters, four of them digits."""
    return F.when(text.rlike("[0-9]"), F.filter(_locate(text, TOKEN, len(PATTERNS)), lambda s: (F.length(s["value"]) >= 8)
                                               & (F.length(_digits(s["value"])) >= 4))).otherwise(F.array().cast(SPAN))


def _words(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), r"[^\p{L}]+"), lambda w: w != "")


def _pieces(text: Column) -> Column:
    """The text in pieces of equal length: taking characters from the middle of a long text reads it from its start."""
    return F.regexp_extract_all(text, F.lit(f"(?s).{{1,{PIECE_CHARS}}}"), F.lit(0))


def _cues(pieces: Column, span: Column) -> Column:
    """The one to three words before a span, marked ``<``, and after it, marked ``>``."""
    def around(at: Column, first: int) -> Column:
        near = F.floor(at / PIECE_CHARS).cast("int") + first
        return F.concat(*[F.when(n >= 0, F.coalesce(F.get(pieces, n), F.lit(""))).otherwise("") for n in (near, near + 1)])

    local = span["start"] % PIECE_CHARS + F.when(span["start"] >= PIECE_CHARS, PIECE_CHARS).otherwise(0)
    before = F.substring(around(span["start"], -1), F.greatest(F.lit(1), local - CONTEXT_CHARS + 1), F.least(F.lit(CONTEXT_CHARS), span["start"]))
    after = F.substring(around(span["end"], 0), span["end"] % PIECE_CHARS + 1, F.lit(CONTEXT_CHARS))
    # a word at the window's edge may be cut
    before = F.when(F.length(before) == CONTEXT_CHARS, F.regexp_replace(before, r"^\p{L}+", "")).otherwise(before)
    after = F.when(F.length(after) == CONTEXT_CHARS, F.regexp_replace(after, r"\p{L}+$", "")).otherwise(after)

    def phrases(words: Column, mark: str, first: Callable[[int], int]) -> Column:
        sizes = [F.when(F.size(words) >= n, F.concat(F.lit(mark), F.array_join(F.slice(words, first(n), n), " ")))
                 for n in range(1, CONTEXT_WORDS + 1)]
        return F.array_compact(F.array(*sizes))

    return F.flatten(F.transform(F.array(F.struct(_words(before).alias("l"), _words(after).alias("r"))), lambda w: F.concat(
        phrases(w["l"], "<", lambda n: -n), phrases(w["r"], ">", lambda n: 1))))


def _shares(pairs: DataFrame, texts: DataFrame, support: int) -> DataFrame:
    """Of each cue with ``support`` distinct tokens, the share of its phrase's places in ``texts`` that are beside a token."""
    cues = materialize(pairs.groupBy("cue").agg(F.sum("places").alias("places"), F.count("*").alias("n"))
                       .where(F.col("n") >= support).select("cue", F.expr("substring(cue, 2)").alias("phrase"), "places"), "cues")
    runs = texts.select(_words(F.col("text")).alias("w")).select(F.inline(F.arrays_zip(
        *[(F.slice("w", n + 1, F.greatest(F.lit(0), F.size("w") - n)) if n else F.col("w")).alias(f"w{n}") for n in range(CONTEXT_WORDS)])))
    sizes = [F.when(F.col(f"w{n}").isNotNull(), F.concat_ws(" ", *[f"w{i}" for i in range(n + 1)])) for n in range(CONTEXT_WORDS)]
    everywhere = (runs.select(F.explode(F.array(*sizes)).alias("phrase")).join(cues.select("phrase").distinct(), "phrase")
                  .groupBy("phrase").agg(F.count("*").alias("all")))
    return materialize(cues.join(everywhere, "phrase").select("cue", F.least(F.lit(1.0), F.col("places") / F.col("all")).alias("share")),
                       "cues")


def confident_cues(tokens: DataFrame, texts: DataFrame, rounds: int = 3, support: int = 5, confidence: float = 0.5) -> DataFrame:
    """Cues that mostly stand beside identifiers; ``tokens`` has ``cue, value, seed``, ``texts`` has ``text``.

    A cue's confidence is the mean confidence of its distinct tokens, given at
    least ``support`` of them, times the share of its places that are beside a
    token; a token that is no seed is as sure as its best cue.  Each round is
    two grouped aggregates over distinct pairs.
    """
    pairs = materialize(tokens.groupBy("cue", "value").agg(F.max("seed").cast("double").alias("seed"), F.count("*").alias("places")), "cues")
    shares = _shares(pairs, texts, support)

    def trusted(sure: DataFrame) -> DataFrame:
        means = sure.groupBy("cue").agg(F.mean("sure").alias("mean"))
        return means.join(shares, "cue").select("cue", (F.col("mean") * F.col("share")).alias("trust"))

    sure = pairs.withColumn("sure", F.col("seed"))
    for _ in range(rounds):
        best = pairs.join(trusted(sure), "cue").groupBy("value").agg(F.max("trust").alias("best"))
        sure = pairs.join(best, "value", "left").withColumn("sure", F.greatest("seed", F.coalesce("best", F.lit(0.0)) * 0.9))
        sure = materialize(sure.select("cue", "value", "seed", "sure"), "cues")
    return trusted(sure).where(F.col("trust") >= confidence)


def _count(kind: str) -> Column:
    number = KINDS.index(kind)
    return F.size(F.filter("seeds", lambda s: s["kind"] == number)).cast("long").alias(f"n_{kind}")


def _listed(spans: Column) -> Column:
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """Find personal data in every text: ``doc_id, seeds, found`` (arrays of spans) per input row.

    ``seeds`` are the fixed patterns' matches, ``found`` further identifiers
    (kind ``id``) that overlap none of them.  Null texts are empty; repeated
    rows are reported each time.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    # the spans are written out before use: every later step reads them, not the texts
    spans = docs.select(F.col(id_col).alias("doc_id"), F.xxhash64(text).alias("content"), text.alias("text"),
                        seed_spans(text).alias("seeds"), candidate_spans(text).alias("tokens"))
    cued = _bound(_pieces(F.col("text")), lambda pieces: F.transform(F.concat("seeds", _apart(F.col("tokens"), F.col("seeds"))), lambda s: F.struct(
        s["start"].alias("start"), s["end"].alias("end"), s["value"].alias("value"), _cues(pieces, s).alias("cues"),
        (s["kind"] < len(PATTERNS)).alias("seed"))))
    spans = materialize(spans.select("doc_id", "content", "seeds", cued.alias("tokens")), "identifiers")
    tokens = spans.select("doc_id", "content", F.inline("tokens")).withColumn("cue", F.explode("cues")).drop("cues")
    cues = confident_cues(tokens, docs.select(text.alias("text")), **options)
    new = F.struct("start", F.lit(len(PATTERNS)).alias("kind"), "end", "value")
    found = (tokens.where(~F.col("seed")).join(cues, "cue").groupBy("doc_id", "content")
             .agg(F.sort_array(F.collect_set(new)).alias("found")))
    found = found.withColumnsRenamed({"doc_id": "_id", "content": "_content"})
    return (spans.join(found, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("content") == F.col("_content")), "left")
            .select("doc_id", "seeds", F.coalesce("found", F.array().cast(SPAN)).alias("found")))


def personal_data_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts per kind and the position lists of the personal data in every document."""
    rows = personal_data(table(spark, tables_dir, "documents"))
    return rows.select("doc_id", *map(_count, PATTERNS), F.sha2(_listed(F.col("seeds")), 256).alias("base_sha256"),
                       _listed(F.sort_array(F.concat("seeds", "found"))).alias("spans"))
