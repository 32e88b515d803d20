"""Removal of word passages that occur earlier in the corpus.

A window of ``window`` words is removed wherever its word sequence starts
earlier: in a document with a smaller id, or further up in the same one.

The search goes by doubling.  Windows of half the length are counted first,
and only where they repeat are they extended to the full length.  Not every
half-length window has to be counted: each full window names the one with the
smallest hash inside it, and equal windows name equal ones, so a repeated
window always shows a repeated half.

No step joins a passage's occurrences with each other.  Counting keeps, for
each hash, the smallest document that has it.  That document alone is told,
and all others conclude from the silence that the window is not theirs.  A
passage that stands in every document is thus one row after the map-side
aggregation.  Documents that are copies as a whole are settled before.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowprep.llm.wordhash import (find_words, hash_spans, join_hashes, join_words, mix, string_column, text_slices,
                                   window_hashes)
from flowprep.storage import cut_lineage


class _Windows:
    """The windows of one slice of texts and the half-length window that each names."""

    def __init__(self, batch: pa.RecordBatch, data: np.ndarray, offsets: np.ndarray, window: int) -> None:
        self.starts, self.ends, self.first = find_words(data, offsets)
        self.ids = batch.column("doc_id").to_numpy(zero_copy_only=False).astype(np.int64)
        self.words = hash_spans(data, self.starts, self.ends)
        self.text_of = np.repeat(np.arange(len(self.ids)), np.diff(self.first))
        n = max(0, len(self.words) - window + 1)
        self.at = np.flatnonzero(self.text_of[:n] == self.text_of[window - 1:]) if n else np.zeros(0, np.int64)
        half = window_hashes(self.words, window // 2)
        span = window - window // 2 + 1
        named = sliding_window_view(half, span).argmin(axis=1) if n else np.zeros(0, np.int64)
        self.named = self.at + named[self.at]
        self.half = half
        self.doc = self.ids[self.text_of[self.at]]

    def full(self, window: int) -> tuple[np.ndarray, np.ndarray]:
        """Two independent hashes of each window, 96 bits together."""
        other = window_hashes(mix(self.words ^ np.uint64(0xA5A5A5A5A5A5A5A5)), window)[self.at]
        return window_hashes(self.words, window)[self.at].view(np.int64), (other >> np.uint64(32)).view(np.int64).astype(np.int32)


def _owned(ids: np.ndarray, column: pa.ListArray) -> np.ndarray:
    """Keys of (document, hash) for the hashes listed beside each document."""
    column = column.fill_null([]) if column.null_count else column
    sizes = np.diff(column.offsets.to_numpy())
    return _keys(np.repeat(ids, sizes), column.flatten().to_numpy(zero_copy_only=False))


def _keys(ids: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    return join_hashes(ids.view(np.uint64), hashes.astype(np.int64).view(np.uint64))


def _each_slice(work: Callable) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, offsets in text_slices(batches):
            yield work(batch, data, offsets)
    return run


def _contents(batch: pa.RecordBatch, data: np.ndarray, offsets: np.ndarray) -> pa.RecordBatch:
    starts, ends, first = find_words(data, offsets)
    words = hash_spans(data, starts, ends)
    place = np.arange(len(words)) - np.repeat(first[:-1], np.diff(first))
    sums = []
    for salt in (1, 2):
        total = np.zeros(len(words) + 1, dtype=np.uint64)
        np.cumsum(mix(join_hashes(words, place.view(np.uint64) * np.uint64(salt))), out=total[1:])
        sums.append(pa.array((total[first[1:]] - total[first[:-1]]).view(np.int64)))
    return pa.RecordBatch.from_arrays([batch.column("doc_id").cast(pa.int64()), *sums, pa.array(np.diff(first))],
                                      ["doc_id", "a", "b", "n_words"])


def _halves(window: int) -> Callable:
    def work(batch: pa.RecordBatch, data: np.ndarray, offsets: np.ndarray) -> pa.RecordBatch:
        w = _Windows(batch, data, offsets, window)
        named = np.unique(w.named)
        ids, half = w.ids[w.text_of[named]], w.half[named].view(np.int64)
        return pa.RecordBatch.from_arrays([pa.array(half), pa.array(ids)], ["half", "doc_id"])
    return _each_slice(work)


def _candidates(window: int) -> Callable:
    def work(batch: pa.RecordBatch, data: np.ndarray, offsets: np.ndarray) -> pa.RecordBatch:
        w = _Windows(batch, data, offsets, window)
        again = _repeated(w, batch)
        a, b = w.full(window)
        _, once = np.unique(_keys(w.doc[again], a[again]), return_index=True)
        return pa.RecordBatch.from_arrays([pa.array(a[again][once]), pa.array(b[again][once]),
                                           pa.array(w.doc[again][once])], ["a", "b", "doc_id"])
    return _each_slice(work)


def _repeated(w: _Windows, batch: pa.RecordBatch) -> np.ndarray:
    """Which windows name a half-length window that occurs more than once."""
    single = _owned(w.ids, batch.column("single"))
    return ~np.isin(_keys(w.doc, w.half[w.named].view(np.int64)), single)


def _removal(window: int) -> Callable:
    def work(batch: pa.RecordBatch, data: np.ndarray, offsets: np.ndarray) -> pa.RecordBatch:
        w = _Windows(batch, data, offsets, window)
        again = np.flatnonzero(_repeated(w, batch))
        keys = _keys(w.doc[again], w.full(window)[0][again])
        _, once = np.unique(keys, return_index=True)
        own = np.zeros(len(again), dtype=bool)
        own[once] = np.isin(keys[once], _owned(w.ids, batch.column("own")))
        cover = np.zeros(len(w.words) + 1, dtype=np.int64)
        gone = w.at[again[~own]]
        cover[gone] += 1
        np.subtract.at(cover, gone + window, 1)
        kept = np.cumsum(cover[:-1]) == 0
        texts, sizes = join_words(data, w.starts[kept], w.ends[kept], w.text_of[kept], len(w.ids))
        n_words = np.diff(w.first)
        left = np.bincount(w.text_of[kept], minlength=len(w.ids))
        return pa.RecordBatch.from_arrays(
            [pa.array(w.ids), pa.array(n_words.astype(np.int64)), pa.array((n_words - left).astype(np.int64)),
             string_column(texts, sizes)], ["doc_id", "n_words", "n_removed", "text"])
    return _each_slice(work)


def remove_repeats(docs: DataFrame, window: int = 20) -> DataFrame:
    """Remove every word that lies in a window of words seen earlier in the corpus.

    Returns one row for each row of ``docs`` (doc_id unique and not null, text):
    doc_id, n_words, n_removed and text, the words that stay joined by one
    space.  Windows are judged on the input, not on what is left of it.  A null
    text has no words.  Texts shorter than a window stay whole.  Other columns
    are ignored, and an empty table gives an empty result.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    contents = cut_lineage(docs.mapInArrow(_each_slice(_contents), "doc_id long, a long, b long, n_words long"))
    long_ones = contents.filter(F.col("n_words") >= window)
    first = long_ones.groupBy("a", "b", "n_words").agg(F.min("doc_id").alias("doc_id")).select("doc_id")
    copies = cut_lineage(long_ones.select("doc_id", "n_words").join(first, "doc_id", "left_anti"))
    texts = docs.join(copies.select("doc_id"), "doc_id", "left_anti")

    halves = texts.mapInArrow(_halves(window), "half long, doc_id long")
    single = (halves.groupBy("half").agg(F.count("*").alias("n"), F.min("doc_id").alias("doc_id"))
              .filter("n = 1").groupBy("doc_id").agg(F.collect_list("half").alias("single")))
    marked = texts.join(single, "doc_id", "left")
    own = (marked.mapInArrow(_candidates(window), "a long, b int, doc_id long")
           .groupBy("a", "b").agg(F.min("doc_id").alias("doc_id"))
           .groupBy("doc_id").agg(F.collect_list("a").alias("own")))
    cleaned = marked.join(own, "doc_id", "left").mapInArrow(
        _removal(window), "doc_id long, n_words long, n_removed long, text string")
    return cleaned.unionByName(copies.select("doc_id", "n_words", F.col("n_words").alias("n_removed"),
                                             F.lit("").alias("text")))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document repeats earlier 20-word passages, and a digest of what stays."""
    cleaned = remove_repeats(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
