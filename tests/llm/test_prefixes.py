"""The conversation trie against one built turn by turn. All turns are made up for the tests."""

import hashlib
import random

import pytest

from voltfleet.llm import prefixes

SCHEMA = "conv_id long, turn long, role string, text string, depth string, a int, shared int"  # the last three clash with the operator's own names


def brute_force(rows, ids=()):
    found = {i: [] for i in ids if i is not None}
    for conv, turn, role, text, *_ in rows:
        if conv is not None:
            found.setdefault(conv, []).append((turn is not None, turn or 0, role or "", text or ""))
    paths = {conv: tuple(t[2:] for t in sorted(turns)) for conv, turns in found.items()}
    members = {}
    for conv, path in paths.items():
        for depth in range(len(path) + 1):
            members.setdefault(path[:depth], []).append(conv)
    children = {node: [other for other in members if len(other) == len(node) + 1 and other[:-1] == node] for node in members}

    def below(node):
        leaves, saved = int(not children[node]), (len(members[node]) - 1) * len(node[-1][1]) if node else 0
        for child in children[node]:
            more = below(child)
            leaves, saved = leaves + more[0], saved + more[1]
        return leaves, saved

    return sorted((min(m), len(node), min(members[node[:-1]]) if node else None, len(m), len(children[node]), *below(node),
                   hashlib.sha256(",".join(map(str, sorted(c for c in m if len(paths[c]) == len(node)))).encode()).hexdigest())
                  for node, m in members.items())


@pytest.mark.parametrize("cells", [(16, 24), (3, 3)])
def test_trie_matches_brute_force(spark, monkeypatch, cells):
    monkeypatch.setattr(prefixes, "PART_TURNS", 3)
    monkeypatch.setattr(prefixes, "CELLS", cells)
    rng = random.Random(2)
    rows = [(conv, turn * 2, rng.choice(["user", "assistant"]), rng.choice(["hi", "héllo", "", "so"]), "x", 1, 1)
            for conv in range(2, 90) for turn in range(rng.randint(1, 6))]
    rows += [(conv, turn, "user", f"same {turn}", "x", 1, 1) for conv in range(100, 130) for turn in range(12)]
    rows += [(7, None, None, None, None, None, None), (7, 0, "user", "hi", "", 1, 1), (7, 0, "user", "hi", "", 1, 1), (8, None, "user", "hi", "", 1, 1),
             (None, 1, "user", "hi", "", 1, 1), (200, 1, None, "x" * 100000, "", 1, 1)]
    ids = [5, 300, 301, None]
    found = prefixes.conversation_trie(spark.createDataFrame(rows, SCHEMA).repartition(3), spark.createDataFrame([(i,) for i in ids], "conv_id long"))
    assert sorted(map(tuple, found.collect())) == brute_force(rows, ids)


def test_tables_without_turns(spark):
    nothing = spark.createDataFrame([], SCHEMA)
    assert prefixes.conversation_trie(nothing).count() == 0
    found = prefixes.conversation_trie(nothing, spark.createDataFrame([(4,), (3,)], "conv_id long")).collect()
    assert [tuple(r) for r in found] == brute_force([], [4, 3])
