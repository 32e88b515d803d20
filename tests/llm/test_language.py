import os

from flowprep.llm import language


def test_held_out_accuracy(spark):
    data = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    truth = {r.doc_id: r.lang for r in spark.read.parquet(f"{data}/documents.parquet").select("doc_id", "lang").collect()}
    judged = [r for r in language.document_languages(spark, data).collect() if r.held_out]
    assert len(judged) > 200
    assert sum(r.lang_pred == truth[r.doc_id] for r in judged) >= 0.97 * len(judged)


def longest_match_phrases(sample, text):
    count, at = 0, 0
    while at < len(text):
        size = 1
        while at + size < len(text) and text[at:at + size + 1] in sample:
            size += 1
        count, at = count + 1, at + size
    return count


def test_phrases_are_longest_matches():
    import random

    import numpy as np
    rng = random.Random(1)
    sample = "".join(rng.choices("abc ", k=400))
    parser = language.Parser((("x", sample.encode()),))
    for _ in range(50):
        text = "".join(rng.choices("abcd ", k=rng.randint(1, 60)))
        bits = parser.phrases(np.frombuffer(text.encode(), np.uint8), np.array([0, len(text)]))
        assert round(bits[0, 0] * len(text) / parser.bits[0]) == longest_match_phrases(sample, text)


def test_odd_texts_and_no_samples(table, odd_texts):
    docs = table(list(enumerate(odd_texts)))
    samples = (("en", b"the light of the stone and the river"), ("fr", "la lumière de la pierre".encode()))
    got = {r.doc_id: r for r in language.identify_languages(docs, samples).collect()}
    for i, text in enumerate(odd_texts):
        assert (got[i].lang_pred == "und") == (not any(map(str.isalpha, text or "")))
        assert 0 <= got[i].score <= 1
    assert {r.lang_pred for r in language.identify_languages(docs, ()).collect()} == {"und"}
    assert language.corpus_samples(table([])) == ()
    assert language.identify_languages(table([]), samples).collect() == []
