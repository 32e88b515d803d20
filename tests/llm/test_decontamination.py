import random

from flowprep.llm.decontamination import edit_distance_within, find_contamination


def fewest_edits(pattern, text):
    column, best = list(range(len(pattern) + 1)), len(pattern)
    for c in text:
        new = [0]
        for i, p in enumerate(pattern, 1):
            new.append(min(column[i - 1] + (p != c), column[i] + 1, new[-1] + 1))
        column, best = new, min(best, new[-1])
    return best


def test_bit_parallel_distance_matches_the_table():
    rng = random.Random(2)
    for _ in range(1000):
        pattern, text = (bytes(rng.choices(b"abc", k=rng.randint(a, b))) for a, b in ((1, 12), (0, 20)))
        places = {}
        for i, byte in enumerate(pattern):
            places[byte] = places.get(byte, 0) | 1 << i
        want = fewest_edits(pattern, text)
        assert edit_distance_within(places, len(pattern), text, 99) == want
        assert edit_distance_within(places, len(pattern), text, want - 1) is None


def test_items_are_found_within_the_budget_only(spark, table, odd_texts):
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdefghij", k=rng.randint(2, 9))) for _ in range(400)]
    items = [" ".join(rng.choices(words, k=30)).capitalize() + "." for _ in range(12)]
    benchmark = spark.createDataFrame([*enumerate(items), (90, None), (91, ""), (92, "the of and")], "item_id long, text string")
    rows, want = list(enumerate(odd_texts)), {}
    for i, item in enumerate(items):
        length, budget = len(item) - 1, int((len(item) - 1) * 0.05)
        for edits in (0, budget, 3 * budget + 6):
            letters = list(item[:-1])
            for at in rng.sample(range(len(letters)), edits):
                letters[at] = "z"
            doc_id = len(rows)
            rows.append((doc_id, " ".join(rng.choices(words, k=40)) + "\n" + "".join(letters).upper() + "!! " + "end " * 9))
            if edits <= budget:
                want[doc_id, i] = edits
        assert length > 40
    rows.append((len(rows), items[0].replace(" ", " ### ")))
    want[len(rows) - 1, 0] = 0
    got = {(r.doc_id, r.item_id): r.edits for r in find_contamination(table(rows), benchmark).collect()}
    assert got.keys() == want.keys()
    assert all(got[k] <= want[k] for k in want)


def test_empty_tables(spark, table):
    none = spark.createDataFrame([], "item_id long, text string")
    assert find_contamination(table([(1, "some text")]), none).collect() == []
    assert find_contamination(table([]), none).collect() == []
