import pytest

#: Columns that the operators make for themselves, here present in the input.
CLASHING = ["digest", "n_chars", "print", "group", "component", "n_tokens", "tokens", "copies", "part", "single", "own",
            "score", "lang_pred", "spans", "start"]


@pytest.fixture(scope="session")
def table(spark):
    """A documents table from (doc_id, text) or (doc_id, text, lang, source) rows, with columns of clashing names."""
    def make(rows):
        full = [(*r, *[None] * (4 - len(r)), *["x"] * len(CLASHING)) for r in rows]
        names = ["doc_id long", "text string", "lang string", "source string", *[f"{c} string" for c in CLASHING]]
        return spark.createDataFrame(full, ", ".join(names)).repartition(3)
    return make


@pytest.fixture(scope="session")
def odd_texts():
    """Null, empty, blank, short, non-Latin, repeated and very long texts."""
    words = "the of and über naïve stone river 17 light"
    return [None, "", " \t\n", "a", "日本語 テキスト", words, words, words.upper() + "!", "x" * 50_000,
            " ".join(f"{w}{i}" for i in range(4000) for w in words.split()), "  two  spaces \r\n\x0b end ", "\U0001f600 \x00 é"]
