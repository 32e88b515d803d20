import random
import re
from collections import Counter, defaultdict
from hashlib import sha256

from flowprep.llm import prefix_trie

TURNS = "conv_id long, turn long, role string, text string, node string, depth string"


def brute_force(conversations):
    """All trie nodes of {conv_id: [(role, text), ...]}."""
    members, ends = defaultdict(list), defaultdict(list)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
        ends[tuple(turns)].append(conv_id)
    children = Counter(node[:-1] for node in members if node)
    leaves, saved = Counter(), Counter()
    for node, inside in members.items():
        words = len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += not children[node]
            saved[node[:depth]] += (len(inside) - 1) * words
    return Counter((min(inside), len(node), min(members[node[:-1]]) if node else None, len(inside), children[node], leaves[node],
                    saved[node], sha256(",".join(map(str, sorted(ends[node]))).encode()).hexdigest())
                   for node, inside in members.items())


def trie(spark, conversations):
    # Invented chat turns.
    rows = [(conv_id, turn, *said, "x", "x") for conv_id, turns in conversations.items() for turn, said in enumerate(turns)]
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    return Counter(map(tuple, prefix_trie.prefix_trie(spark.createDataFrame(rows, TURNS), ids).collect()))


def test_equals_brute_force(spark):
    draw = random.Random(3)
    said = [("user", "hello there"), ("assistant", "hello"), ("user", "a b c d"), ("", ""), ("user", "é \n x")]
    conversations = {i * 3: [draw.choice(said[:1 + draw.randrange(5)]) for _ in range(draw.randrange(7))] for i in range(300)}
    assert trie(spark, conversations) == brute_force(conversations)


def test_long_and_common_conversations(spark, monkeypatch):
    monkeypatch.setattr(prefix_trie, "CHUNK_BITS", 4)
    line = [("user", f"turn {i}") for i in range(150)]
    conversations = {i: line[:2] for i in range(100)} | {200: line, 201: line[:149], 202: line[:70] + [("user", "other")]}
    assert trie(spark, conversations) == brute_force(conversations)


def test_odd_turns(spark):
    rows = [(1, None, "user", None), (1, 5, None, "b"), (1, 5, None, "b"), (None, 1, "user", "lost"), (2, 0, "user", "")]
    turns = spark.createDataFrame([(*r, "x", "x") for r in rows], TURNS)
    found = Counter(map(tuple, prefix_trie.prefix_trie(turns).collect()))
    assert found == brute_force({1: [("user", ""), ("", "b"), ("", "b")], 2: [("user", "")]})
    assert prefix_trie.prefix_trie(turns.limit(0)).count() == 0
