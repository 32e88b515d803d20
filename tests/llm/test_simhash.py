import random
import re

import numpy as np
import pytest
import xxhash

from flowprep.llm import simhash
from flowprep.llm.components import connected_components


def fingerprint(text):
    text = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def smallest_reachable(nodes, linked):
    low = {n: n for n in nodes}
    while True:
        new = {a: min(low[b] for b in nodes if a == b or linked(a, b)) for a in nodes}
        if new == low:
            return low
        low = new


def test_fingerprints_and_groups_match_brute_force(table, odd_texts):
    rng = random.Random(5)
    base = [str(rng.random()) for _ in range(600)]
    near = [" ".join(w if rng.random() > 0.004 else "new" for w in base) for _ in range(25)]
    rows = list(enumerate(odd_texts + near))
    got = {r.doc_id: r for r in simhash.near_duplicates(table(rows)).collect()}
    prints = {i: fingerprint(t) for i, t in rows}
    want = smallest_reachable(list(prints), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 3)
    assert {i: (r.fingerprint, r.component_id) for i, r in got.items()} == {
        i: (f"{prints[i]:016x}", want[i]) for i in prints}
    assert len(set(want.values())) < len(set(prints.values()))  # some different texts are linked


@pytest.mark.parametrize("large, blocks", [(20_000, None), (5, None), (20_000, 6)])
def test_trie_join_finds_every_link(spark, monkeypatch, large, blocks):
    monkeypatch.setattr(simhash, "LARGE_SUBTREE", large)
    rng = np.random.default_rng(3)
    centres = rng.integers(0, 2**63, 12, dtype=np.uint64)
    flips = [sum(1 << int(b) for b in rng.choice(64, rng.integers(0, 5), replace=False)) for _ in range(300)]
    prints = sorted({int(centres[i % 12]) ^ f for i, f in enumerate(flips)})
    signed = [p - (1 << 64) if p >= 1 << 63 else p for p in prints]
    links = simhash.near_links(spark.createDataFrame(list(enumerate(signed)), "doc_id long, print long"), 3, blocks)
    got = {r.node: r.component for r in connected_components(links).collect()}
    want = smallest_reachable(range(len(prints)), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 3)
    assert {i: got.get(i, i) for i in want} == want


def test_components_of_chains_loops_and_nulls(spark):
    chain = [(i, i + 1) for i in range(40)] + [(100, 100), (7, None), (60, 50), (50, 60), (60, 55)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(41)} | {50: 50, 55: 50, 60: 50}


def test_empty_table(table):
    assert simhash.near_duplicates(table([])).collect() == []
