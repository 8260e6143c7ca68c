"""Training-data operators against brute force, round trips and held-out accuracy.

All texts are made up for the tests, toxic words, identifiers and card numbers included.
"""

import hashlib
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from voltfleet.llm import (decontaminate, graph, identifiers, imatch, mixing, quality, repeats, simhash, token_files, tokens,
                           toxicity)

SCHEMA = "doc_id long, text string, lang string, fp long, hits int"  # the last two clash with the operators' own names


def words(rng, n):
    return " ".join("".join(rng.choice("abcdefghij") for _ in range(rng.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(4)
    base = [words(rng, rng.randint(1, 400)) for _ in range(40)]
    shared = words(rng, 60)
    odd = [None, "", " ", "a", "ß" * 150, "x" * 5000, "of " * 300, base[0], base[0], base[1].replace(" ", "  ", 1), base[2] + " end",
           shared + " " + base[3], base[4] + "\n" + shared, "<|endoftext|> " + base[5], base[6] + " \t"]
    return base + odd


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "en", 1, 2) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[3], (None, "null id", None, None, None)], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(df):
    return {r.doc_id: r for r in df.collect()}


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(30)] + [(100, i) for i in range(101, 120)] + [(7, 7), (3, 2)]
    found = {r.node: r.root for r in graph.components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(31)}, **{i: 100 for i in range(100, 120)}}


def test_near_duplicates_match_all_pairs(spark, docs, texts, nothing):
    found = by_id(simhash.near_duplicates(docs))
    prints = {i: int(r.fingerprint, 16) for i, r in found.items()}
    group = {i: i for i in prints if i is not None}
    for _ in group:
        for a in group:
            group[a] = min(group[b] for b in group if (prints[a] ^ prints[b]).bit_count() <= 4)
    assert {i: found[i].component_id for i in group} == group and prints[0] == prints[47]
    assert simhash.near_duplicates(nothing).count() == 0
    kept = simhash.keep_one_per_group(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect() if r.doc_id is not None) == sorted(set(group.values()))


def test_crowded_cells_keep_components_with_few_links():
    rng = np.random.default_rng(0)
    centre = rng.integers(0, 1 << 63, dtype=np.uint64)
    near = np.unique([centre ^ np.uint64(1 << int(a) | 1 << int(b)) for a, b in rng.integers(0, 60, (300, 2))])
    links = [x for a, b in simhash._spanning_links(near, 4) for x in zip(a, b)]
    assert len(links) == len(near) - 1 and len({x for pair in links for x in pair}) == len(near)


def test_token_counts_and_cache(spark, docs, texts, nothing, tmp_path):
    path, cache = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), str(tmp_path / "cache")
    encoder = tokens.Encoder(tokens.tokenizer_file(path))
    expected = [len(encoder.tokenizer.encode(t or "", add_special_tokens=False).ids) for t in texts]
    for _ in range(2):
        found = by_id(tokens.count_tokens(docs, path, cache))
        assert [found[i].n_tokens for i in range(len(texts))] == expected
        assert spark.read.parquet(cache).select("digest").distinct().count() == len({t or "" for t in texts}) + 1  # one more for the row without id
    assert tokens.count_tokens(nothing, path, str(tmp_path / "other")).count() == 0


def test_pieces_encode_like_whole_texts():
    encoder = tokens.Encoder(tokens.tokenizer_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")))
    rng, parts = random.Random(1), ["a", "b's", " ", "  ", "\n", "\t", "'", "12", "é", " x", "\x85", "😀", "<|endoftext|>", "."]
    many = ["".join(rng.choice(parts) for _ in range(rng.randint(0, 12))) for _ in range(4000)]
    whole = [np.array(encoder.tokenizer.encode(t, add_special_tokens=False).ids, "<u4").tobytes() for t in many]
    assert encoder.encode(many) == whole


def test_token_files_round_trip(docs, texts, nothing):
    found, start = token_files.token_files(docs.where("doc_id is not null").dropDuplicates(["doc_id"]), block_ids=1000), 0
    encoder = tokens.Encoder(tokens.tokenizer_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")))
    rows = by_id(found)
    for i, text in enumerate(texts):
        ids = np.array([*encoder.tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        assert (rows[i].start, rows[i].n_tokens, rows[i].ids_crc32) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    assert token_files.token_files(nothing).count() == 0


@pytest.mark.parametrize("block_words", [2_000_000, 40])
def test_passages_match_word_by_word_search(spark, docs, texts, nothing, block_words):
    items = [("b1", " ".join(texts[2].split()[3:40])), ("b2", texts[7].upper()), ("b3", "a"), ("b4", None), ("b5", "..."), ("b6", texts[51][:80])]
    bench = spark.createDataFrame(items, "item_id string, text string")
    marked = decontaminate.mark_passages(docs, bench, into="found", block_words=block_words)
    found = {r.doc_id: r.found for r in marked.collect()}
    cut = lambda t: "".join(c if c.isalnum() or c > "\x7f" else " " for c in (t or "").lower()).split()
    for i, text in enumerate(texts):
        own, hit, names = cut(text), set(), set()
        for name, item in items:
            w = cut(item)
            n = min(10, len(w))
            windows = {tuple(w[j:j + n]) for j in range(len(w) - n + 1)} if w else set()
            for j in range(len(own) - n + 1):
                if tuple(own[j:j + n]) in windows:
                    hit |= set(range(j, j + n))
                    names.add(name)
        assert (found[i].n_words, found[i].n_hit, found[i]["items"]) == (len(own), len(hit), sorted(names))
    assert decontaminate.drop_contaminated(docs, bench.limit(0)).count() == docs.count()
    assert decontaminate.drop_contaminated(nothing, bench).columns == nothing.columns


@pytest.mark.parametrize("keep_first", [True, False])
def test_repeats_match_window_counts(docs, texts, nothing, keep_first):
    found = by_id(repeats.remove_repeats(docs.where("doc_id is not null").dropDuplicates(["doc_id"]), length=100, keep_first=keep_first))
    data = [(t or "").encode() for t in texts]
    count, seen = Counter(d[j:j + 100] for d in data for j in range(len(d) - 99)), set()
    for i, d in enumerate(data):
        gone = set()
        for j in range(len(d) - 99):
            w = d[j:j + 100]
            if w in seen if keep_first else count[w] > 1:
                gone |= set(range(j, j + 100))
            seen.add(w)
        assert bytes(found[i].kept) == bytes(b for j, b in enumerate(d) if j not in gone), i
    assert repeats.remove_repeats(nothing).count() == 0


def test_fingerprints_of_edited_texts(docs, texts, nothing):
    rows = imatch.fingerprints(docs.where("doc_id is not null").dropDuplicates(["doc_id"]))
    found, clean = by_id(rows), [t or "" for t in texts]
    for i, text in enumerate(clean):
        k = len(text) // 4
        edited = text[:len(text) - k] + clean[(i + 1) % len(clean)][:k]
        assert found[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest() and found[i].n_chars == len(text)
    assert found[0].fingerprint == found[47].fingerprint and found[47].near_next == 1
    long = [r for i, r in found.items() if i < 40 and r.n_chars > 500]
    assert np.mean([r.near_edited for r in long]) > 0.3 > 0.1 > np.mean([r.near_next for r in long])
    assert imatch.fingerprints(nothing).count() == 0


def test_fingerprints_leave_out_every_rare_term(spark):
    rows = [(i, " ".join([f"topic{i // 2}", *(f"rare{i}x{j}" for j in range(2000))])) for i in range(50)]
    found = by_id(imatch.fingerprints(spark.createDataFrame(rows, "doc_id long, text string"), band=(0.04, 0.5)))
    assert all(found[i].near_next == 1 - i % 2 for i in range(50))  # neighbours share their topic, and no other term is in the band


def test_personal_data_and_learned_contexts(spark, nothing):
    rows = [(1, "mail a.b@c.de, 300.1.1.1 and 10.0.0.1. card 4111 1111 1111 1111 or 4111111111111112 tel +1 (555) 010-9999 end"),
            (2, None), (3, "x_@y"), (4, "9" * 3000)]
    rows += [(10 + i, f"ring agent +1555010{i:04d} now") for i in range(8)] + [(30, "ring agent AB1234567Z now"), (31, "ring other AB1234567Y")]
    found = by_id(identifiers.personal_data(spark.createDataFrame(rows, "doc_id long, text string")))
    kinds = [(identifiers.KINDS[s.kind], s.value) for s in found[1].seeds]
    assert kinds == [("email", "a.b@c.de"), ("ip", "10.0.0.1"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (555) 010-9999")]
    assert [s.value for s in found[30].found] == ["AB1234567Z"] and not found[31].found and not found[2].seeds and not found[4].seeds
    assert identifiers.personal_data(nothing).count() == 0


def test_identifiers_in_groups_after_learned_phrases(spark):
    # all numbers are made up for the test
    rows = [(i, f"please pay to account +1555010{i:04d} and see the +1555019{i:04d} or the house, the tree, the sea") for i in range(8)]
    rows += [(20, "please pay to account DE89 3704 0044 0532 0130 00, thanks"), (21, "to account 078 05 1120 today"),
             (22, "look at the 12345678 birds"), (23, "to account id=AB1234567Z"), (24, "account:AB1234567Y")]
    found = by_id(identifiers.personal_data(spark.createDataFrame(rows, "doc_id long, text string")))
    assert {i: [s.value for s in found[i].found] for i in range(20, 25)} == {
        20: ["DE89 3704 0044 0532 0130 00"], 21: ["078 05 1120"], 22: [], 23: [], 24: ["AB1234567Y"]}


def labelled_texts(n):
    rng = random.Random(2)
    rows = [words(rng, 60) for _ in range(n)]
    bad = ["blarg", "snurf"]
    return [t if i % 3 else " ".join([*t.split()[:20], rng.choice(bad), *t.split()[20:45], rng.choice(bad), *t.split()[45:]]) for i, t in enumerate(rows)]


def test_toxicity_on_held_out_texts(spark, nothing):
    rows = labelled_texts(300)
    docs = spark.createDataFrame([(i, t) for i, t in enumerate([*rows, None, ""])], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(200)] + [(None, 1), (7, None)], "doc_id long, toxic int")
    kept = {r.doc_id for r in toxicity.drop_toxic(docs, labels).collect()}
    right = [(i in kept) == (i % 3 != 0) for i in range(200, 300)]
    assert np.mean(right) > 0.95 and {300, 301} <= kept
    untaught = toxicity.fit_toxicity(docs, labels.limit(0))
    assert docs.select(toxicity.toxicity(untaught)("text").alias("s")).where("s > 0.7").count() == 0


def test_gradients_match_differences():
    texts = pa.array(labelled_texts(6) + ["short blarg text"])
    batch = toxicity.Words(texts)
    net, which = toxicity.Network(batch.hashes[::2], np.zeros(len(batch.hashes[::2]))), np.arange(len(batch.start))
    labels = (which % 2).astype(np.float32)
    net.p = {k: v.astype(np.float64) for k, v in net.p.items()}

    def loss():
        z = net.window_logits(batch, which)
        return np.mean(np.log1p(np.exp(z)) - labels * z)

    grads = net.gradients(batch, which, labels)
    for name, p in net.p.items():
        at = np.unravel_index(np.argmax(np.abs(grads[name])), p.shape)
        old, sides = p[at], []
        for step in (1e-2, -1e-2):
            p[at] = old + step
            sides.append(loss())
        p[at] = old
        assert grads[name][at] == pytest.approx((sides[0] - sides[1]) / 2e-2, rel=0.05, abs=1e-5), name


def test_grades_are_ordered(spark, nothing):
    rng = random.Random(3)
    junk = lambda: " ".join(w + rng.choice(["%%%", "&&&", "###"]) for w in words(rng, 40).split())
    rows = [(i, junk() if i % 4 == 0 else words(rng, 40)) for i in range(200)] + [(200, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    ratings = spark.createDataFrame([(i, 0 if i % 4 == 0 else 2) for i in range(120)], "doc_id long, grade int")
    found = by_id(quality.grade_documents(docs, ratings))
    assert np.mean([found[i].keep == (i % 4 != 0) for i in range(120, 200)]) > 0.95 and len(found) == 201
    assert quality.grade_documents(nothing, ratings).count() == 0


def test_mixing_meets_targets_and_keeps_documents(spark, nothing):
    rng = random.Random(5)
    make = {"aa": "abcde", "zz": "vwxyz"}
    rows = [(i, " ".join("".join(rng.choices(make[d], k=4)) for _ in range(50)), d) for i in range(300) for d in ["aa" if i % 3 else "zz"]]
    docs = spark.createDataFrame([*rows, (300, None, None), (301, "", "aa")], "doc_id long, text string, lang string")
    weights = {"aa": 0.5, "zz": 0.5}
    mixed = [r for r in mixing.mix(docs, mixing.by_language(docs), weights).collect()]
    got = np.sum([np.array(r.mix.share) * r.mix.n_tokens * r.mix.rate for r in mixed], axis=0)
    assert got[0] == pytest.approx(got[1], rel=1e-3)
    kept = mixing.repeat_to_weights(docs, mixing.by_language(docs), weights)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == set(range(302))
    assert kept.count() > 350  # the smaller domain is repeated
    assert mixing.mix(nothing, mixing.by_language(nothing), weights).count() == 0


def test_copies_of_one_text_round_by_their_own_draws(spark):
    rows = [(i, "aab bba abab", "aa") if i % 2 else (i, "zyz yzzy zz", "zz") for i in range(900)] + [(i, "aab bba abab", "aa") for i in range(900, 1200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = [r.mix for r in mixing.mix(docs, mixing.by_language(docs), {"aa": 0.5, "zz": 0.5}).collect()]
    assert sum(m.copies * m.n_tokens for m in found) == pytest.approx(sum(m.rate * m.n_tokens for m in found), rel=0.05)


def test_copies_do_not_exceed_the_labelled_texts(spark, monkeypatch):
    seen = []
    monkeypatch.setattr(mixing, "fit_in_task", lambda rows, fit: seen.append(rows.count()))
    for n in range(12):
        rows = [(i, f"copied {n}" if i % 3 else f"own {i}", "aa") for i in range(300)]
        mixing.fit_domains(mixing.by_language(spark.createDataFrame(rows, "doc_id long, text string, lang string")), max_texts=100)
    assert all(50 < k <= 100 for k in seen)


def test_grades_do_not_depend_on_the_texts_beside_them():
    rng = np.random.default_rng(3)
    model = quality.GradeModel(rng.normal(size=quality.WORD_FEATURES + quality.PAIR_FEATURES), np.array([0.0, 0.5]))
    alone = model.above(pa.array(["abc def"]))[0]
    for other in ("x", "zz top", ""):
        assert np.allclose(model.above(pa.array([other, "abc def", other]))[1], alone, rtol=0, atol=1e-12)


def test_items_without_id_beside_others(spark):
    passage = " ".join(f"w{i}" for i in range(12))
    docs = spark.createDataFrame([(1, f"so {passage} on")], "doc_id long, text string")
    items = spark.createDataFrame([(None, passage), ("b", passage), ("a", passage)], "item_id string, text string")
    row = decontaminate.mark_passages(docs, items).first()
    assert (row.hits.n_hit, row.hits["items"]) == (12, [None, "a", "b"])


def test_spans_of_very_long_texts(spark):
    # Made-up numbers and addresses.
    long = " ".join(f"n{i}@a.bc 10.0.0.{i % 300} x{i}-{10000 + i}" if i % 3 else "é 12345678" for i in range(60000))
    found = spark.createDataFrame([(long,), ("a@b.cd",)], "t string").select(identifiers.seed_spans(identifiers.F.col("t")).alias("s")).collect()
    want = [(m.start(), 0, m.end()) for m in re.finditer(r"n[0-9]+@a\.bc", long)]
    want += [(m.start(), 1, m.end()) for m in re.finditer(r"10\.0\.0\.([0-9]+)", long) if int(m[1]) <= 255]
    assert [(x.start, x.kind, x.end) for x in found[0].s if x.kind < 2] == sorted(want)
    assert [tuple(x) for x in found[1].s] == [(0, 0, 6, "a@b.cd")]
