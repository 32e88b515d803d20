import random
from collections import defaultdict

import pytest

from flowprep.llm import mixing

LEVELS = ("domain", "lang", "source")
WEIGHTS = {"domain": {"a": 3.0}, "lang": {"en": 5.0, "de": 2.0}, "source": {"s3": 4.0}}


def fill(budget, children):
    """Pour the budget into (weight, room) children, passing on what the full ones leave."""
    out, left = [0.0] * len(children), set(range(len(children)))
    while left and budget > 1e-9:
        weight = sum(children[i][0] for i in left)
        full = [i for i in left if children[i][1] <= budget * children[i][0] / weight]
        for i in full or left:
            out[i] = children[i][1] if full else budget * children[i][0] / weight
        if not full:
            break
        budget -= sum(children[i][1] for i in full)
        left -= set(full)
    return out


def shared(rows, depth, budget, epochs, out):
    if depth == len(LEVELS):
        out[rows[0][:3]] = budget
        return out
    groups = defaultdict(list)
    for r in rows:
        groups[r[depth]].append(r)
    room = [(WEIGHTS[LEVELS[depth]].get(k, 1.0), epochs * sum(r[3] for r in g)) for k, g in groups.items()]
    for group, part in zip(groups.values(), fill(budget, room)):
        shared(group, depth + 1, part, epochs, out)
    return out


@pytest.mark.parametrize("share", [0.5, 1.0, 3.0])
def test_shortages_go_to_siblings_first(spark, share):
    rng = random.Random(3)
    rows = [(rng.choice("ab"), rng.choice(["en", "de", None]), f"s{i}", rng.randint(0, 1000)) for i in range(20)]
    budget = share * sum(r[3] for r in rows)
    leaves = spark.createDataFrame(rows, "domain string, lang string, source string, tokens long")
    got = {(r.domain, r.lang, r.source): r.target for r in mixing.share_budget(leaves, budget, LEVELS, WEIGHTS, 2).collect()}
    assert got == pytest.approx(shared(rows, 0, budget, 2, {}))


def test_leaves_meet_their_budget_within_one_document(spark):
    rng = random.Random(5)
    rows = [(i, rng.choice("ab"), rng.choice(["en", None]), "s", rng.randint(0, 40)) for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, domain string, lang string, source string, tokens long")
    chosen = mixing.mix_sources(docs, 0.8, LEVELS, WEIGHTS, epochs=3).collect()
    assert chosen and all(1 <= r.copies <= 3 for r in chosen) and len({r.doc_id for r in chosen}) == len(chosen)
    size, used = defaultdict(int), defaultdict(int)
    for _, *leaf, tokens in rows:
        size[tuple(leaf)] += tokens
    for r in chosen:
        used[r.domain, r.lang, r.source] += r.tokens * r.copies
    want = shared([(*k, v) for k, v in size.items()], 0, 0.8 * sum(size.values()), 3, {})
    assert all(0 <= used[leaf] - target + 1e-6 < 41 for leaf, target in want.items())
    again = mixing.mix_sources(docs, 0.8, LEVELS, WEIGHTS, epochs=3).collect()
    assert sorted(map(str, again)) == sorted(map(str, chosen))


def test_budget_that_ends_with_a_slice(spark):
    docs = spark.createDataFrame([(i, "a", "en", "s", 10) for i in range(8)],
                                 "doc_id long, domain string, lang string, source string, tokens long")
    for share, copies in ((0.125, 1), (0.5, 4), (1.0, 8), (1.5, 12)):
        assert sum(r.copies for r in mixing.mix_sources(docs, share, LEVELS, WEIGHTS).collect()) == copies


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, domain string, lang string, source string, tokens long")
    assert mixing.mix_sources(docs).collect() == []
