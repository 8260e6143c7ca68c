"""Groups by Jaccard similarity against comparing all pairs. All texts are made up for the tests."""

import random
import re

import numpy as np
import pytest

from voltfleet.llm import jaccard

SCHEMA = "doc_id long, text string, key string, block int"  # the last two clash with the operator's own names


def shingles(text):
    found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(found[i:i + 5]) for i in range(max(1, len(found) - 4))} if found else set()


def brute_force(rows):
    sets, group = [shingles(text) for _, text in rows], list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and group[i] != group[j] and 100 * len(a & b) >= 80 * len(a | b):
                group = [group[j] if g == group[i] else g for g in group]
    least = {}
    for (doc_id, _), g in zip(rows, group):
        least[g] = min(least.get(g, doc_id), doc_id)
    return {(doc_id, len(s), least[g]) for (doc_id, _), s, g in zip(rows, sets, group)}


def edited(rng, words, n):
    words = list(words)
    for _ in range(n):
        words[rng.randrange(len(words))] = str(rng.random())
    return words


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(9)
    texts = [None, "", " \t\n", "a", "A", "a b c", "a b  c", "a b c", "word " * 300, "word " * 7, "ß" * 9000, "so " * 5 + "on"]
    for length in (6, 8, 9, 12, 20, 33, 60, 64, 130, 500, 3000):
        base = [str(rng.random()) for _ in range(length)]
        texts += [" ".join(edited(rng, base, rng.randint(0, max(1, length // 30)))) for _ in range(14)]
        texts += [" ".join(base[:cut]) for cut in range(length * 3 // 4, length, max(1, length // 20))]
    common = [str(rng.random()) for _ in range(40)]
    texts += [" ".join(common + [str(rng.random()) for _ in range(rng.randint(0, 40))]) for _ in range(80)]
    return [(3 * i + 1, t) for i, t in enumerate(texts + texts[20:30])]


@pytest.mark.parametrize("block, fills", [(1024, True), (5, False)])
def test_groups_match_all_pairs(spark, monkeypatch, rows, block, fills):
    monkeypatch.setattr(jaccard, "BLOCK_SETS", block)
    monkeypatch.setattr(jaccard, "FEW_SETS", 8 if fills else 2)
    if not fills:  # with few segments, many sets fill too few of them
        monkeypatch.setattr(jaccard, "_allocation", lambda size, percent: (max(1, size // 8), size < 50))
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA).repartition(3)
    assert {tuple(r) for r in jaccard.jaccard_groups(docs).collect()} == brute_force(rows)


def test_similar_sets_meet_in_the_index():
    rng, index = np.random.default_rng(3), jaccard.SegmentIndex(80)
    for _ in range(300):
        a = np.unique(rng.integers(0, 1 << 63, rng.integers(5, 400), dtype=np.uint64))
        most = jaccard._differing(len(a), len(a), 80)
        b = np.sort(a[rng.permutation(len(a))[rng.integers(0, most // 2 + 1):]])
        both, starts = np.r_[a, b], np.array([0, len(a), len(a) + len(b)])
        if len(b) >= 0.8 * len(a) and not index.fills_too_few(both, starts)[0]:
            entry, owner = index.entries(both, starts)
            assert len(np.intersect1d(entry[owner == 0], entry[owner == 1]))


def test_tables_without_rows_and_repeated_ids(spark):
    assert jaccard.jaccard_groups(spark.createDataFrame([], SCHEMA)).count() == 0
    text = " ".join(map(str, range(50)))
    docs = [(1, text, "", 1), (1, "other", "", 1), (None, text + " end", "", 1), (None, None, "", 1), (2, text, "", 1)]
    found = jaccard.jaccard_groups(spark.createDataFrame(docs, SCHEMA)).collect()
    assert sorted((r.n_shingles, r.component_id) for r in found if r.n_shingles) == [(1, 1), (46, 1), (46, 1), (47, 1)]
