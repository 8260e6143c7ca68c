"""Toxicity of whole texts: a bidirectional gated recurrent network with attention pooling.

Each word enters with a vector of its own (words seen in training) joined with
the mean of its character bigrams' vectors (all words).  The network reads
overlapping windows of a text in both directions, pools the states by attention
and gives each window a logit; a text scores as its most toxic window.  Training
and scoring are plain numpy; Spark hands whole texts to the tasks.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from voltfleet.llm.common import fit_in_task, slices, table, words_of

WINDOW, STRIDE = 32, 16
HIDDEN, WORD_DIM, CHAR_DIM = 8, 8, 6
BIGRAMS = 2048
MAX_TRAINING_TEXTS = 6000
STEPS, BATCH = 360, 256


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _windows(n_words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First word and text of every overlapping window; the last window of a text ends with it."""
    counts = np.maximum(0, -(-(n_words - WINDOW) // STRIDE)) + (n_words > 0)
    text = np.repeat(np.arange(len(n_words)), counts)
    nth = np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts)
    first = np.minimum(nth * STRIDE, np.maximum(n_words[text] - WINDOW, 0))
    return first + (np.cumsum(n_words) - n_words)[text], text


class Words:
    """The distinct words of a buffer of texts, with their character bigrams, and the windows over them."""

    def __init__(self, texts: pa.Array) -> None:
        raw, begin, end, text_of, hashed = words_of(texts)
        self.hashes, first, self.word = np.unique(hashed, return_index=True, return_inverse=True)
        begin, size = begin[first], (end - begin)[first]
        self.size, self.first = size, np.cumsum(size) - size
        at = np.repeat(begin - np.cumsum(size) + size, size) + np.arange(size.sum())
        before = np.where(np.arange(len(at)) == np.repeat(self.first, size), 0, raw[at - 1] | np.uint8(32)).astype(np.int64)
        self.bigrams = (before * 257 + (raw[at] | np.uint8(32))) % BIGRAMS
        self.n_words = np.bincount(text_of, minlength=len(texts))
        self.start, self.text = _windows(self.n_words)

    def window_words(self, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Word numbers (time x window) of the chosen windows, and which places hold a word."""
        span = np.minimum(self.n_words[self.text[which]], WINDOW)
        time = np.arange(WINDOW)[:, None]
        inside = time < span
        return self.word[np.where(inside, self.start[which] + time, self.start[which])], inside


class Network:
    """Parameters, forward pass and gradients."""

    def __init__(self, vocabulary: np.ndarray, prior: np.ndarray, seed: int = 0) -> None:
        """``vocabulary``: sorted hashes of the known words; ``prior``: how much more often each occurs in toxic texts."""
        draw = np.random.default_rng(seed)
        self.vocabulary, self.scale, self.shift = vocabulary, 1.0, 0.0
        make = lambda *shape, s: (draw.standard_normal(shape) * s).astype(np.float32)
        h, d = HIDDEN, WORD_DIM + CHAR_DIM
        self.p = {"word": make(len(vocabulary) + 1, WORD_DIM, s=0.05), "char": make(BIGRAMS, CHAR_DIM, s=0.3),
                  "in": make(d, 6 * h, s=d ** -0.5), "fore": make(h, 3 * h, s=h ** -0.5), "back": make(h, 3 * h, s=h ** -0.5),
                  "bias": np.zeros(6 * h, np.float32), "look": make(2 * h, s=0.3), "out": make(2 * h + 1, s=0.3)}
        self.p["word"][:-1, 0] = prior

    def known(self, hashes: np.ndarray) -> np.ndarray:
        """Row of the word table for each hash; unknown words share the last row."""
        if not len(self.vocabulary):
            return np.zeros(len(hashes), np.int64)
        at = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
        return np.where(self.vocabulary[at] == hashes, at, len(self.vocabulary))

    def inputs(self, hashes: np.ndarray, size: np.ndarray, bigrams: np.ndarray) -> np.ndarray:
        """Input vectors of words, given their hashes, their numbers of bigrams and these bigrams in a row."""
        chars = np.add.reduceat(self.p["char"][bigrams], np.cumsum(size) - size, axis=0) / size[:, None].astype(np.float32)
        return np.concatenate([self.p["word"][self.known(hashes)], chars], axis=1)

    def _read(self, gates: np.ndarray, own: np.ndarray, inside: np.ndarray, keep: list | None) -> np.ndarray:
        h, full = HIDDEN, bool(inside.all())
        state = np.zeros((gates.shape[1], h), np.float32)
        states = np.empty((len(gates), gates.shape[1], h), np.float32)
        for t, x in enumerate(gates):
            own_part = state @ own
            zr = _sigmoid(x[:, :2 * h] + own_part[:, :2 * h])
            z, r, u = zr[:, :h], zr[:, h:], own_part[:, 2 * h:]
            new = np.tanh(x[:, 2 * h:] + r * u)
            after = new + z * (state - new)
            if not full:
                after = np.where(inside[t][:, None], after, state)
            if keep is not None:
                keep.append((state, z, r, u, new))
            states[t] = state = after
        return states

    def forward(self, gates: np.ndarray, inside: np.ndarray, keep: dict | None = None) -> np.ndarray:
        """Logit of each window from its words' input gates (time x window x gates)."""
        h, fore, back = HIDDEN, None if keep is None else [], None if keep is None else []
        states = np.concatenate([self._read(gates[:, :, :3 * h], self.p["fore"], inside, fore),
                                 self._read(gates[::-1, :, 3 * h:], self.p["back"], inside[::-1], back)[::-1]], axis=2)
        look = np.where(inside, states @ self.p["look"], -1e9)
        weight = np.exp(look - look.max(axis=0))
        weight /= weight.sum(axis=0)
        pooled = np.einsum("tb,tbh->bh", weight, states)
        if keep is not None:
            keep.update(fore=fore, back=back, states=states, weight=weight, pooled=pooled)
        return pooled @ self.p["out"][:-1] + self.p["out"][-1]

    def _unread(self, d_states: np.ndarray, own: np.ndarray, inside: np.ndarray, kept: list) -> tuple[np.ndarray, np.ndarray]:
        h = HIDDEN
        d_gates, d_own = np.zeros((*d_states.shape[:2], 3 * h), np.float32), np.zeros_like(own)
        carry = np.zeros_like(d_states[0])
        for t in range(len(d_states) - 1, -1, -1):
            state, z, r, u, new = kept[t]
            here = inside[t][:, None]
            total = carry + d_states[t]
            d = np.where(here, total, 0)
            d_new = d * (1 - z) * (1 - new * new)
            d_z, d_r = d * (state - new) * z * (1 - z), d_new * u * r * (1 - r)
            d_gates[t] = np.concatenate([d_z, d_r, d_new], axis=1)
            back = np.concatenate([d_z, d_r, d_new * r], axis=1)
            d_own += state.T @ back
            carry = np.where(here, d * z, total) + back @ own.T
        return d_gates, d_own

    def gradients(self, words: Words, which: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        h, keep = HIDDEN, {}
        number, inside = words.window_words(which)
        seen, place = np.unique(number, return_inverse=True)
        size = words.size[seen]
        bigrams = words.bigrams[np.repeat(words.first[seen] - np.cumsum(size) + size, size) + np.arange(size.sum())]
        x = self.inputs(words.hashes[seen], size, bigrams)[place.reshape(number.shape)]
        logits = self.forward(x @ self.p["in"] + self.p["bias"], inside, keep)
        d_logit = ((_sigmoid(logits) - labels) / len(labels)).astype(np.float32)
        states, weight, pooled = keep["states"], keep["weight"], keep["pooled"]
        g = {"out": np.append(d_logit @ pooled, d_logit.sum())}
        d_pooled = d_logit[:, None] * self.p["out"][:-1]
        d_weight = np.einsum("bh,tbh->tb", d_pooled, states)
        d_look = weight * (d_weight - (weight * d_weight).sum(axis=0))
        d_states = weight[:, :, None] * d_pooled + d_look[:, :, None] * self.p["look"]
        g["look"] = np.einsum("tb,tbh->h", d_look, states)
        fore, g["fore"] = self._unread(d_states[:, :, :h], self.p["fore"], inside, keep["fore"])
        back, g["back"] = self._unread(d_states[::-1, :, h:], self.p["back"], inside[::-1], keep["back"])
        d_gates = np.concatenate([fore, back[::-1]], axis=2).reshape(-1, 6 * h)
        g["bias"], g["in"] = d_gates.sum(axis=0), x.reshape(-1, x.shape[2]).T @ d_gates
        d_x = np.zeros((len(seen), x.shape[2]), np.float32)
        np.add.at(d_x, place.reshape(-1), d_gates @ self.p["in"].T)
        g["word"] = np.zeros_like(self.p["word"])
        np.add.at(g["word"], self.known(words.hashes[seen]), d_x[:, :WORD_DIM])
        g["char"] = np.zeros_like(self.p["char"])
        np.add.at(g["char"], bigrams, np.repeat(d_x[:, WORD_DIM:] / size[:, None], size, axis=0))
        return g

    def window_logits(self, words: Words, which: np.ndarray | None = None, block: int = 512) -> np.ndarray:
        which = np.arange(len(words.start)) if which is None else which
        if not len(which):
            return np.zeros(0, np.float32)
        gates = self.inputs(words.hashes, words.size, words.bigrams) @ self.p["in"] + self.p["bias"]
        parts = []
        for i in range(0, len(which), block):
            number, inside = words.window_words(which[i:i + block])
            parts.append(self.forward(gates[number], inside))
        return np.concatenate(parts)

    def score(self, texts: pa.Array) -> np.ndarray:
        """Probability that each text is toxic; texts without words get the score of a neutral window."""
        best = np.full(len(texts), -8.0)
        words = Words(texts)
        np.maximum.at(best, words.text, self.window_logits(words))
        return _sigmoid(self.scale * best + self.shift)


def _word_prior(words: Words, labels: np.ndarray, least_texts: int = 3) -> tuple[np.ndarray, np.ndarray]:
    """Words of at least ``least_texts`` training texts, and their scaled log odds in toxic texts."""
    text_of = np.repeat(np.arange(len(words.n_words)), words.n_words)
    pairs = np.unique(words.word.astype(np.int64) * len(words.n_words) + text_of)
    word, toxic = pairs // len(words.n_words), labels[pairs % len(words.n_words)] > 0
    n = len(words.hashes)
    bad, good = np.bincount(word[toxic], minlength=n), np.bincount(word[~toxic], minlength=n)
    odds = np.log((bad + 0.5) / (labels.sum() + 1)) - np.log((good + 0.5) / (len(labels) - labels.sum() + 1))
    common = bad + good >= least_texts
    return words.hashes[common], odds[common] / 4


def _calibrate(net: Network, logits: np.ndarray, labels: np.ndarray) -> None:
    """Fit scale and shift of the text logits by a lightly damped logistic regression."""
    x, w = np.stack([logits, np.ones(len(logits))], axis=1), np.array([1.0, 0.0])
    for _ in range(30):
        p = _sigmoid(x @ w)
        hessian = (x * (p * (1 - p))[:, None]).T @ x + np.eye(2)
        w -= np.linalg.solve(hessian, x.T @ (p - labels) + 0.1 * w)
    net.scale, net.shift = max(float(w[0]), 0.05), float(w[1])


def train(texts: pa.Array, labels: np.ndarray, seed: int = 0) -> Network:
    """Train on whole labelled texts.

    Only some windows of a toxic text are toxic, so after a warm-up the windows
    that the network itself finds most toxic stand for such a text, and clean
    texts give random windows and their own most suspicious ones.
    """
    labels, draw = np.asarray(labels, np.float64), np.random.default_rng(seed)
    words = Words(texts)
    net = Network(*_word_prior(words, labels), seed=seed)
    toxic = labels[words.text] > 0 if len(words.text) else np.zeros(0, bool)
    bad, good = np.flatnonzero(toxic), np.flatnonzero(~toxic)
    if len(bad) and len(good):
        hard, moment, speed = good, {k: np.zeros_like(v) for k, v in net.p.items()}, {k: np.zeros_like(v) for k, v in net.p.items()}
        for step in range(1, STEPS + 1):
            if step in (STEPS // 4, STEPS // 2, 3 * STEPS // 4):
                logits = net.window_logits(words, np.flatnonzero(toxic))
                order = np.lexsort((-logits, words.text[np.flatnonzero(toxic)]))
                ranked = np.flatnonzero(toxic)[order]
                new = np.append(True, np.diff(words.text[ranked]) > 0)
                rank = np.arange(len(ranked)) - np.maximum.accumulate(np.where(new, np.arange(len(ranked)), 0))
                bad = ranked[rank < 2]
                some = draw.choice(good, min(len(good), 20_000), replace=False)
                hard = some[np.argsort(-net.window_logits(words, some))[:max(64, len(some) // 50)]]
            which = np.concatenate([draw.choice(bad, BATCH // 2), draw.choice(good, BATCH // 4), draw.choice(hard, BATCH // 4)])
            grads = net.gradients(words, which, toxic[which].astype(np.float32))
            for k, g in grads.items():
                moment[k] += 0.1 * (g - moment[k])
                speed[k] += 0.01 * (g * g - speed[k])
                net.p[k] -= (0.01 * moment[k] / (1 - 0.9 ** step) / (np.sqrt(speed[k] / (1 - 0.99 ** step)) + 1e-6)).astype(np.float32)
    best = np.full(len(texts), -8.0)
    np.maximum.at(best, words.text, net.window_logits(words))
    _calibrate(net, best, labels)
    return net


def toxicity(network) -> Column:
    """Score column of a text column; ``network`` is a broadcast :class:`Network`."""
    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        parts = [network.value.score(part) for part in slices(texts, 1 << 20)]
        return pa.array(np.concatenate(parts) if parts else np.zeros(0))

    return score


def fit_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 label_col: str = "toxic", max_texts: int = MAX_TRAINING_TEXTS):
    """Train on at most ``max_texts`` labelled texts, chosen by a hash of their id; returns the broadcast network.

    Rows without id or label are left out.  Without any label the network
    knows nothing and gives all texts low scores.
    """
    chosen = (labels.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull())
              .select(F.col(id_col).alias("_id"), F.col(label_col).alias("_label"))
              .orderBy(F.xxhash64("_id"), "_id").limit(max_texts))
    rows = docs.join(chosen, F.col(id_col) == F.col("_id")).select(F.col(text_col).alias("text"), "_label")
    return docs.sparkSession.sparkContext.broadcast(fit_in_task(rows, train))


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.7, text_col: str = "text", **columns) -> DataFrame:
    """Keep the documents that score below ``threshold``, with their own columns."""
    network = fit_toxicity(docs, labels, text_col=text_col, **columns)
    return docs.where(toxicity(network)(F.col(text_col)) < threshold)


def held_out(doc_id: str = "doc_id") -> Column:
    """A third of the documents, by their id's checksum, that training never sees."""
    return F.crc32(F.col(doc_id).cast("string")) % 3 == 1


def toxicity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document with a network trained on the labels outside the held-out third."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    network = fit_toxicity(docs, table(spark, tables_dir, "labels").where(~held_out()))
    return (docs.select("doc_id", held_out().alias("held_out"), toxicity(network)("text").alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.7).cast("int")))
