"""The trie against a plain version that lists every prefix."""
import hashlib
import random

from ledgerloom.llm import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, node string, depth int, parent string"


def plain_trie(turns, conversations):
    said = {c: [] for c in conversations}
    for conv_id, turn, role, text in turns:
        said.setdefault(conv_id, []).append((turn is not None, turn or 0, role or "", text or ""))
    said = {c: [turn[2:] for turn in sorted(turns)] for c, turns in said.items()}
    members = {}
    for c, own in said.items():
        for depth in range(len(own) + 1):
            members.setdefault(tuple(own[:depth]), []).append(c)
    name = {node: min((c for c in of if c is not None), default=None) for node, of in members.items()}
    children, leaves, saved, rows = {}, {}, {}, []
    for node in sorted(members, key=len, reverse=True):
        below = children.get(node, [])
        leaves[node] = sum(leaves[child] for child in below) or 1
        saved[node] = (len(members[node]) - 1) * (len(node[-1][1].encode()) if node else 0) + sum(saved[child] for child in below)
        if node:
            children.setdefault(node[:-1], []).append(node)
        ends = ",".join(str(c) for c in sorted(c for c in members[node] if c is not None and len(said[c]) == len(node)))
        rows.append((name[node], len(node), name[node[:-1]] if node else None, len(members[node]), len(below), leaves[node], saved[node], hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=str)


def check(spark, turns, conversations=()):
    rows = spark.createDataFrame([(*t, "x", 1, "y") for t in turns], SCHEMA)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    assert sorted(map(tuple, prefix_trie.prefix_trie(rows, ids).collect()), key=str) == plain_trie(turns, conversations)


def test_trie_equals_listed_prefixes(spark, monkeypatch):
    # Small blocks, so that conversations, families and lists of ends span several.
    for name, size in (("BLOCK_TURNS", 3), ("CHILD_BLOCKS", 4), ("ID_RANGE", 5), ("SPARSE", 4)):
        monkeypatch.setattr(prefix_trie, name, size)
    draw = random.Random(5)
    turns = [(c, t, draw.choice(["user", "assistant"]), f"text {draw.randint(0, 2)}") for c in range(60) for t in range(draw.randint(0, 7))]
    turns += [(100 + c, 0, "user", "one of many") for c in range(40)] + [(200 + c, 0, "user", f"child {c}") for c in range(40)]
    turns += [(300, t, "user", f"long {t}") for t in range(30)]
    check(spark, turns, [*range(65), 900])


def test_odd_conversations(spark):
    turns = [(None, 1, "user", "a"), (None, 2, None, None), (1, None, "user", "a"), (1, 2, "", ""), (2, 5, "b", "x"), (2, 5, "a", "x"), (2, 5, "a", "x"),
             (3, 1, "ab", "c"), (4, 1, "a", "bc"), (5, 0, "user", "é" * 100_000), (-3, 0, "user", "é" * 100_000)]
    check(spark, turns)
    check(spark, [], [7, None])
    check(spark, [(None, 0, "user", "alone")])


def test_empty_table(spark):
    assert prefix_trie.prefix_trie(spark.createDataFrame([], SCHEMA)).count() == 0
