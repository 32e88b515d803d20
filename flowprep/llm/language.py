"""Language identification by cross-parsing against labelled text.

A suffix automaton of some text in a language follows any substring of it.
Reading a new text with it cuts the text into phrases, each the longest match
from its first letter on.  Text in the automaton's language needs few phrases,
and the language that needs fewest, weighed by the size of its sample, wins.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowprep.llm.models import worker_model
from flowprep.llm.transducer import walk
from flowprep.llm.wordhash import text_slices

UNDETERMINED = "und"
#: Long texts are parsed in stretches of this many bytes, each of which begins a phrase.
STRETCH = 1024

#: a-z and their capitals are 1 to 26, bytes of other letters follow as they appear, and all else separates words.
_LETTER = np.zeros(256, dtype=np.int64)
_LETTER[ord("a"):ord("z") + 1] = _LETTER[ord("A"):ord("Z") + 1] = np.arange(1, 27)


class Parser:
    """The suffix automata of one text sample for each language, as transducers that put out 1 for each new phrase."""

    def __init__(self, samples: tuple[tuple[str, bytes], ...]) -> None:
        self.symbol = _LETTER.copy()
        others = sorted({b for _, sample in samples for b in sample if b >= 0x80})
        self.symbol[others] = np.arange(27, 27 + len(others))
        self.width = 28 + len(others)
        self.symbol[[b for b in range(0x80, 0x100) if b not in others]] = self.width - 1
        self.languages = [name for name, _ in samples]
        self.tables = [self._table(self.symbol[np.frombuffer(sample, np.uint8)].tolist()) for _, sample in samples]
        self.bits = np.log2([max(2, len(sample)) for _, sample in samples])

    def _table(self, symbols: list[int]) -> np.ndarray:
        follow: list[dict[int, int]] = [{}]
        shorter, length, last = [-1], [0], 0
        for symbol in symbols:
            new, state = len(follow), last
            follow.append({})
            shorter.append(0)
            length.append(length[last] + 1)
            while state >= 0 and symbol not in follow[state]:
                follow[state][symbol] = new
                state = shorter[state]
            if state >= 0:
                known = follow[state][symbol]
                if length[known] > length[state] + 1:
                    # The longer strings of this state no longer end at the same places: split it.
                    split = len(follow)
                    follow.append(dict(follow[known]))
                    shorter.append(shorter[known])
                    length.append(length[state] + 1)
                    shorter[known] = split
                    while state >= 0 and follow[state].get(symbol) == known:
                        follow[state][symbol] = split
                        state = shorter[state]
                    known = split
                shorter[new] = known
            last = new
        table = np.full((len(follow), self.width), 128 + 1, dtype=np.int32)
        for symbol, state in follow[0].items():
            table[:, symbol] = state * 256 + 128 + 1
        rows = np.repeat(np.arange(len(follow)), [len(f) for f in follow])
        columns = np.array([s for f in follow for s in f], dtype=np.int64)
        table[rows, columns] = np.array([s for f in follow for s in f.values()], dtype=np.int64) * 256 + 128
        table[0] |= 1  # from the root every symbol begins a phrase
        return table.ravel()

    def phrases(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Bits per byte for each text and language: phrases times the bits that name a place in the sample."""
        symbols = self.symbol[data]
        size = np.diff(offsets)
        pieces = -(-size // STRETCH)
        text = np.repeat(np.arange(len(size)), pieces)
        start = offsets[text] + STRETCH * (np.arange(len(text)) - np.repeat(np.cumsum(pieces) - pieces, pieces))
        end = np.minimum(start + STRETCH, offsets[text + 1])
        out = np.zeros((len(size), len(self.languages)))
        new = np.zeros(len(data) + 1, dtype=np.int8)
        for i, table in enumerate(self.tables):
            walk(lambda state, symbol, table=table: table[state * self.width + symbol], symbols, start, end,
                 np.zeros(len(start), np.int64), new)
            total = np.concatenate([[0], np.cumsum(new[:-1], dtype=np.int64)])
            out[:, i] = (total[offsets[1:]] - total[offsets[:-1]]) * self.bits[i] / np.maximum(size, 1)
        return out


def _has_letter(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Whether each text has a letter of any script."""
    count = np.concatenate([[0], np.cumsum((_LETTER[data] > 0), dtype=np.int64)])[offsets]
    found = np.diff(count) > 0
    for i in np.flatnonzero(~found & (np.diff(offsets) > 0)).tolist():
        found[i] = any(map(str.isalpha, data[offsets[i]:offsets[i + 1]].tobytes().decode("utf-8")))
    return found


def _identify(samples: tuple[tuple[str, bytes], ...], keep: tuple[str, ...], names: tuple[str, str]) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parser = worker_model(Parser, samples)
        languages = np.array([*parser.languages, UNDETERMINED], dtype=object)
        for batch, data, offsets in text_slices(batches):
            known = _has_letter(data, offsets) & bool(samples)
            best, score = np.full(batch.num_rows, len(samples)), np.zeros(batch.num_rows)
            if known.any():
                bits = parser.phrases(data, offsets)
                ranked = np.sort(bits, axis=1)
                best = np.where(known, bits.argmin(axis=1), best)
                ahead = 1 - ranked[:, 0] / np.maximum(ranked[:, 1], 1e-9) if len(samples) > 1 else 1.0
                score = np.where(known, ahead, 0.0)
            yield pa.RecordBatch.from_arrays([*map(batch.column, keep), pa.array(languages[best], pa.string()),
                                              pa.array(score.astype(np.float64))], [*keep, *names])
    return run


def labelled_samples(labelled: DataFrame, rows: int, size: int) -> tuple[tuple[str, bytes], ...]:
    """Text of each language: ``rows`` documents picked by a hash of their id, cut to ``size`` bytes together."""
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id"))
    usable = labelled.filter("lang is not null and text is not null and doc_id is not null")
    chosen = usable.select("lang", "doc_id").withColumn("place", place).filter(F.col("place") <= rows)
    ids = [row.doc_id for row in chosen.select("doc_id").distinct().collect()]
    texts: dict[str, bytes] = {}
    for row in usable.filter(F.col("doc_id").isin(ids)).select("lang", "text").orderBy("doc_id", "text").collect():
        texts[row.lang] = (texts.get(row.lang, b"") + row.text.encode() + b" ")[:size]
    return tuple(sorted((name, text) for name, text in texts.items() if text.strip()))


def identify_languages(docs: DataFrame, samples: tuple[tuple[str, bytes], ...], keep: tuple[str, ...] = ("doc_id",),
                       names: tuple[str, str] = ("lang_pred", "score")) -> DataFrame:
    """Predict each text's language from the text alone.

    ``samples`` holds a text of each language, see ``labelled_samples``.
    Returns one row for each row of ``docs`` (text and the columns in ``keep``):
    those columns, lang_pred and score, 0 to 1, by how much the best language
    beats the next.  A text that is null or has no letter is ``und`` with score
    0, and so is every text without samples.  On a tie the first language by
    name wins.  ``names`` renames the two new columns where they would clash.
    """
    schema = ", ".join(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in keep)
    return docs.select(*keep, *[c for c in ["text"] if c not in keep]).mapInArrow(
        _identify(samples, keep, names), f"{schema}, `{names[0]}` string, `{names[1]}` double")


def held_out() -> Column:
    """Every fourth document, by a checksum of its id, is never learned from."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def corpus_samples(docs: DataFrame, rows: int = 100, size: int = 32_768) -> tuple[tuple[str, bytes], ...]:
    """Labelled samples of a documents table without its held-out part."""
    return labelled_samples(docs.filter(~held_out()), rows, size)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of each document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return identify_languages(docs, corpus_samples(docs)).select("doc_id", held_out().alias("held_out"),
                                                                 "lang_pred", "score")
