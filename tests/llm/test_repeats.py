import random
import re

import pytest

from flowprep.llm.repeats import remove_repeats


def brute_force(rows, window):
    seen, out = set(), {}
    for doc_id, text in sorted(rows, key=lambda r: r[0]):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        gone = set()
        for i in range(len(words) - window + 1):
            key = tuple(words[i:i + window])
            if key in seen:
                gone.update(range(i, i + window))
            seen.add(key)
        out[doc_id] = (len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone))
    return out


@pytest.mark.parametrize("window", [4, 5, 20])
def test_matches_brute_force(table, odd_texts, window):
    rng = random.Random(window)
    passages = [" ".join(rng.choices("ab c de é".split(), k=30)) for _ in range(4)]
    texts = odd_texts + [f"{rng.random()} {rng.choice(passages)} {rng.random()} {rng.choice(passages)}" for _ in range(60)]
    texts += [texts[-1], "same " * 70, " ".join(map(str, range(window))), "\n".join(map(str, range(window)))]
    rows = list(enumerate(texts))
    got = {r.doc_id: (r.n_words, r.n_removed, r.text) for r in remove_repeats(table(rows), window).collect()}
    assert got == brute_force(rows, window)


def test_empty_table(table):
    assert remove_repeats(table([])).collect() == []
