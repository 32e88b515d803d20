"""Percentiles by position and similar character sets, against brute force."""

import random
import statistics

from pyspark.sql import functions as F

from flowprep.operators import matching
from flowprep.operators.windows import group_percentile


def test_percentile_of_even_odd_tied_and_large_groups(spark):
    rng = random.Random(2)
    groups = {1: [5.0], 2: [1.0, 2.0], 3: [4.0] * 9 + [1.0], 4: [rng.uniform(-9, 9) for _ in range(5001)]}
    rows = [(g, v) for g, values in groups.items() for v in values] + [(5, None), (2, None)]
    rng.shuffle(rows)
    df = spark.createDataFrame(rows, "g int, v double")
    assert dict(group_percentile(df, ["g"], "v").collect()) == {g: statistics.median(v) for g, v in groups.items()}
    quarter = dict(group_percentile(df, ["g"], "v", 0.25).collect())
    want = dict(df.groupBy("g").agg(F.percentile("v", 0.25)).filter("g < 5").collect())
    assert quarter.keys() == want.keys() and all(abs(quarter[g] - want[g]) < 1e-9 for g in want)


def test_similar_names_equal_brute_force_at_every_length(spark):
    rng = random.Random(7)
    letters = "abcdefghijklmnopqrstuvwxyz0123456789_-äöü"
    sets = {frozenset(rng.sample(letters, rng.randint(1, 38))) for _ in range(60)}
    for s in list(sets):  # near neighbours: a few characters more or less
        for _ in range(4):
            changed = s ^ frozenset(rng.sample(letters, rng.randint(1, 4)))
            sets.add(changed or s)
    names = ["".join(sorted(s)) for s in sets]
    df = spark.createDataFrame([("t", n) for n in names], "type string, name string").select(
        "type", matching.char_signature(F.col("name")).alias("sig"))
    for threshold in (0.85, 0.7):
        found = {frozenset(("".join(sorted(r.sig_a)), "".join(sorted(r.sig_b))))
                 for r in matching._similar_signatures(df, threshold).collect()}
        want = {frozenset((a, b)) for a in names for b in names
                if len(set(a) & set(b)) / len(set(a) | set(b)) >= threshold}
        assert found == want
