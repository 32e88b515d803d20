import random
import time
import zlib

import numpy as np
import sentencepiece
from tokenizers import Tokenizer

from flowprep.llm import token_counts, token_files


def noise(seed, n):
    rng = random.Random(seed)
    letters = "  ▁aàbthe\n\tßer.,()012日本\U0001f600\ufffding'  "
    return ["".join(rng.choices(letters, k=rng.choice([1, 5, 30, 900]))) for _ in range(n)]


def test_counts_equal_the_library(table, odd_texts):
    library = sentencepiece.SentencePieceProcessor(model_file=token_counts.default_model())
    texts = odd_texts + noise(1, 200) + ["x" * 3000 + " the", "<s> </s> <unk>"]
    got = {r.doc_id: (r.n_bytes, r.n_tokens) for r in token_counts.count_tokens(table(list(enumerate(texts)))).collect()}
    assert got == {i: (len((t or "").encode()), len(library.encode(t or ""))) for i, t in enumerate(texts)}


def test_long_runs_without_spaces_take_no_longer_than_words():
    library = sentencepiece.SentencePieceProcessor(model_file=token_counts.default_model())
    with open(token_counts.default_model(), "rb") as file:
        counter = token_counts.TokenCounter(file.read())
    letters = "".join(random.Random(4).choices("etaoin", k=100_000))
    for text in (letters, "a" * 400_000, "-" * 50_001 + " x " + "=" * 70_001, "abcde" * 60_000):
        data, offsets = np.frombuffer(text.encode(), np.uint8), np.array([0, len(text)])
        assert counter.count(data, offsets)[0] == len(library.encode(text))
        begun = time.process_time()
        counter.count(data, offsets)
        assert time.process_time() - begun < 2, text[:9]


def test_counts_hold_when_the_automaton_is_grown_anew(monkeypatch):
    with open(token_counts.default_model(), "rb") as file:
        counter = token_counts.TokenCounter(file.read())
    texts = [t.encode() for t in noise(2, 50)]
    data, offsets = np.frombuffer(b"".join(texts), np.uint8), np.cumsum([0] + [len(t) for t in texts])
    before = counter.count(data, offsets)
    monkeypatch.setattr(token_counts, "MAX_TRANSITIONS", 1)
    assert (counter.count(data, offsets) == before).all()


def test_token_files_round_trip(spark, table, odd_texts, tmp_path):
    library = Tokenizer.from_file(token_files.default_tokenizer())
    texts = odd_texts + noise(3, 100) + ["ends <|endoftext|> here"]
    rows = [(3 * i + 1, t) for i, t in enumerate(texts)]
    token_files.write_tokens(table(rows), f"{tmp_path}/tokens")
    stream = token_files.read_tokens(spark, f"{tmp_path}/tokens")
    got = {r.doc_id: r for r in stream.collect()}
    sums = {r.doc_id: r.ids_crc32 for r in token_files.token_digests(stream).collect()}
    start = 0
    for doc_id, text in rows:
        ids = [*library.encode(text or "", add_special_tokens=False).ids, token_files.END_ID]
        assert (got[doc_id].start, got[doc_id].n_tokens, got[doc_id].tokens) == (start, len(ids), ids)
        assert sums[doc_id] == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)


def test_document_filters_reach_the_files(spark, table, tmp_path):
    token_files.write_tokens(table([(i, "word") for i in range(50)]), f"{tmp_path}/tokens")
    one = token_files.read_tokens(spark, f"{tmp_path}/tokens").filter("doc_id = 7")
    assert "EqualTo(doc_id,7)" in one._jdf.queryExecution().toString()
    assert one.count() == 1


def test_empty_table(spark, table, tmp_path):
    assert token_counts.count_tokens(table([])).collect() == []
    token_files.write_tokens(table([]), f"{tmp_path}/tokens")
    assert token_files.read_tokens(spark, f"{tmp_path}/tokens").collect() == []
