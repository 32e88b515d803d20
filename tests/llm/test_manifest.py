from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from flowprep.llm import manifest


def hashed(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def levels_of(nodes):
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([hashed(*levels[-1][i:i + 2]) for i in range(0, len(levels[-1]), 2)])
    return levels


def proof(levels, index):
    """(this node is the right one, sibling or None) for each level."""
    steps = []
    for level in levels[:-1]:
        steps.append((index % 2 == 1, level[index ^ 1] if index ^ 1 < len(level) else None))
        index //= 2
    return steps


@pytest.mark.parametrize("count", [*range(1, 20), 31, 32, 33, 100])
def test_log_positions(count):
    leaves = [hashed(str(i)) for i in range(count)]
    levels = levels_of(leaves)
    log = manifest.append_log(leaves, len(levels) - 1)
    assert len(log) == sum(map(len, levels))
    for depth, level in enumerate(levels):
        assert [log[manifest.position(count, depth, i)] for i in range(len(level))] == level


@pytest.mark.parametrize("height", [1, 3, 12])
def test_proofs_equal_brute_force(spark, height):
    langs = [None, "de", "en", "zz"]
    rows = [(i * 7 % 101, langs[0 if i < 1 else 1 if i < 10 else 2 if i < 80 else 3], hashed(str(i))) for i in range(90)]
    records = spark.createDataFrame(rows, "doc_id long, lang string, digest string").withColumn(
        "claimed", F.when(F.col("doc_id") % 5 == 0, F.sha2(F.lit("changed"), 256)).otherwise(F.col("digest")))
    found = {r.doc_id: r for r in manifest.prove_records(records, height=height).collect()}

    trees = {lang: sorted(r for r in rows if r[1] == lang) for lang in langs}
    grown = {lang: levels_of([r[2] for r in tree]) for lang, tree in trees.items()}
    top = levels_of([grown[lang][-1][0] for lang in langs])
    assert len(found) == len(rows)
    for place, lang in enumerate(langs):
        for index, (doc_id, _, leaf) in enumerate(trees[lang]):
            steps = proof(grown[lang], index) + proof(top, place)
            digest = hashed("changed") if doc_id % 5 == 0 else leaf
            for right, other in steps:
                digest = hashed(*[x for x in ((other, digest) if right else (digest, other)) if x])
            row = found[doc_id]
            assert (row.leaf, row.subroot, row.root) == (leaf, grown[lang][-1][0], top[-1][0])
            assert row.proof_sha256 == hashed(*[other for _, other in steps if other])
            assert (row.folded_root, row.verified) == (digest, doc_id % 5 != 0)


def test_digest_of_fields(spark):
    row = spark.sql("select 12L as a, cast(null as string) as b, 'é' as c").select(
        manifest.record_digest(F.col("a"), F.col("b"), F.col("c"))).first()
    assert row[0] == hashed("2:12", "-", "2:é")


def test_odd_documents(table, odd_texts):
    docs = table([(None if i % 5 == 0 else i // 3, text, None if i % 2 else "en", None) for i, text in enumerate(odd_texts * 2)])
    docs = docs.withColumn("n_chars", F.length("text"))
    proven = manifest.prove_records(manifest.document_digests(docs, F.col("n_chars")), height=2).collect()
    assert len(proven) == 2 * len(odd_texts) and all(r.verified for r in proven)
    assert manifest.prove_records(manifest.document_digests(docs.limit(0), F.col("n_chars"))).count() == 0
