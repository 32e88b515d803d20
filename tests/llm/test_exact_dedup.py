import hashlib
import random
import re
from collections import defaultdict

from flowprep.llm.exact_dedup import CuckooIndex, exact_duplicates


def test_index_equals_a_set_through_insertions_deletions_and_growth():
    rng, index, live = random.Random(1), CuckooIndex(buckets=4), set()
    keys = [hashlib.sha256(str(i).encode()).digest() for i in range(1500)]
    for _ in range(6000):
        key = rng.choice(keys)
        if rng.random() < 0.7:
            assert index.insert(key) == (key not in live)
            live.add(key)
        else:
            assert index.delete(key) == (key in live)
            live.discard(key)
    assert index.buckets > 4 and index.size == len(live)
    assert all((key in index) == (key in live) for key in keys)


def test_groups_and_keepers_match_brute_force(table, odd_texts):
    rows = list(enumerate(odd_texts)) + [(50, "a b"), (51, "ab"), (52, "a  b"), (53, "a \tb")]
    got = {r.doc_id: r for r in exact_duplicates(table(rows)).collect()}
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append((-len(text or ""), doc_id))
    assert len(got) == len(rows)
    for text, members in groups.items():
        keep = min(members)[1]
        for _, doc_id in members:
            r = got[doc_id]
            assert (r.keep_id, r.group_size, r.kept) == (keep, len(members), doc_id == keep)
            assert r.text_sha256 == hashlib.sha256(text.encode()).hexdigest()
    assert got[51].keep_id == 52  # of the two longest the smaller id stays


def test_rows_without_an_id_stay_only_where_no_other_can(table):
    got = exact_duplicates(table([(None, "a  b"), (7, "ab"), (None, "c"), (None, "c ")])).collect()
    assert sorted((r.doc_id or 0, r.keep_id or 0, r.group_size, r.kept) for r in got) == [
        (0, 0, 2, True), (0, 0, 2, True), (0, 7, 2, False), (7, 7, 2, True)]


def test_groups_survive_moves_and_growth():
    index, want = CuckooIndex(buckets=2), {}
    for i in range(3000):
        key = hashlib.sha256(str(i % 1000).encode()).digest()
        index.insert(key, (1, i % 7, i))
        want.setdefault(key, []).append((-(i % 7), i))
    assert dict(index) == {key: (len(rows), -min(rows)[0], min(rows)[1]) for key, rows in want.items()}


def test_withdrawn_texts_leave_the_index(table):
    got = {r.doc_id: r for r in exact_duplicates(table([(1, "gone now"), (2, "gonenow"), (3, "here")]),
                                                 table([(9, "gone  now")])).collect()}
    assert [(got[i].keep_id, got[i].group_size, got[i].kept) for i in (1, 2, 3)] == [
        (None, 0, False), (None, 0, False), (3, 1, True)]


def test_empty_table(table):
    assert exact_duplicates(table([])).collect() == []
