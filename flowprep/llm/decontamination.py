"""Documents that contain test items, found within a budget of edits.

An item with at most k edits, cut into k + 1 pieces, shows at least one piece
unchanged.  The texts are searched for exact pieces only, and each hit is
verified with Myers' bit-parallel edit distance around it.

Both sides are compared in a plain form: words of letters and digits, joined
by one space, with A-Z and the capitals of Latin-1 lower-cased.  Added
punctuation, line breaks and capitals therefore cost no edits.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowprep.llm.wordhash import find_words, gram_hashes, join_words, text_slices

#: Items that stand in a task's memory at a time, in bytes; more items take more passes.
BLOCK_BYTES = 16 << 20
#: Plain items with fewer bytes are common phrases and are never reported.
MIN_ITEM_BYTES = 20

_PLAIN = np.full(256, 0x20, dtype=np.uint8)
for _kept in (range(ord("0"), ord("9") + 1), range(ord("a"), ord("z") + 1), range(0x80, 0x100)):
    _PLAIN[_kept] = _kept
_PLAIN[ord("A"):ord("Z") + 1] = np.arange(ord("a"), ord("z") + 1)


def plain_texts(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The plain form of all texts, and each one's place in it."""
    plain = _PLAIN[data]
    # Latin-1 capitals lie 32 below their small letters, in the second byte of two.
    capital = np.flatnonzero((data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] <= 0x9E) & (data[1:] != 0x97)) + 1
    plain[capital] += 32
    starts, ends, first = find_words(plain, offsets)
    text_of = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
    joined, sizes = join_words(plain, starts, ends, text_of, len(offsets) - 1)
    return joined, np.concatenate([[0], np.cumsum(sizes)])


def edit_distance_within(pattern: dict[int, int], length: int, text: bytes, budget: int) -> int | None:
    """Fewest edits that turn the pattern into some part of ``text``; None beyond the budget.

    ``pattern`` maps each byte to a bit set of its places.
    """
    every, top = (1 << length) - 1, 1 << (length - 1)
    plus, minus, score, best = every, 0, length, length
    for byte in text:
        match = pattern.get(byte, 0)
        zero = (((match & plus) + plus) ^ plus) | match | minus
        up, down = minus | (every & ~(zero | plus)), plus & zero
        if up & top:
            score += 1
        elif down & top:
            score -= 1
            best = min(best, score)
        up, down = up << 1, (down << 1) & every
        plus, minus = (down | ~(zero | up)) & every, up & zero & every
    return best if best <= budget else None


class ItemIndex:
    """The pieces of a block of items, looked up by the hash of their first bytes."""

    def __init__(self, items: list[tuple[int, str]], max_error_rate: float) -> None:
        texts = [text.encode() for _, text in items]
        offsets = np.concatenate([[0], np.cumsum([len(t) for t in texts])]).astype(np.int64)
        plain, at = plain_texts(np.frombuffer(b"".join(texts), np.uint8), offsets)
        raw = plain.tobytes()
        self.items = [(item, raw[a:b]) for (item, _), a, b in zip(items, at.tolist(), at[1:].tolist())
                      if b - a >= MIN_ITEM_BYTES]
        self.budget = [int(len(text) * max_error_rate) for _, text in self.items]
        self.gram = min((len(text) // (k + 1) for (_, text), k in zip(self.items, self.budget)), default=1)
        found = []
        self.places = []
        for number, ((_, text), k) in enumerate(zip(self.items, self.budget)):
            self.places.append({})
            for i, byte in enumerate(text):
                self.places[-1][byte] = self.places[-1].get(byte, 0) | 1 << i
            hashes = gram_hashes(np.frombuffer(text, np.uint8), self.gram)
            found += [(int(hashes[at]), number, at) for at in (len(text) * i // (k + 1) for i in range(k + 1))]
        found.sort()
        self.keys = np.array([f[0] for f in found], dtype=np.uint64)
        self.owner = np.array([f[1:] for f in found], dtype=np.int64).reshape(-1, 2)
        self.maybe = np.zeros(1 << 20, dtype=bool)
        self.maybe[self.keys >> np.uint64(44)] = True

    def search(self, data: np.ndarray, at: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """(text, item_id, edits) for each item that a text contains."""
        hashes = gram_hashes(data, self.gram)
        hit = np.flatnonzero(self.maybe[hashes >> np.uint64(44)])
        low = np.searchsorted(self.keys, hashes[hit], side="left")
        count = np.searchsorted(self.keys, hashes[hit], side="right") - low
        piece = np.repeat(low, count) + np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        place = np.repeat(hit, count)
        item, inside = self.owner[piece].T
        text = np.searchsorted(at, place, side="right") - 1
        # Pieces of one passage point to nearly the same start.
        raw, best = None, {}
        for t, i, start in np.unique(np.stack([text, item, place - inside], axis=1), axis=0).tolist():
            k, length = self.budget[i], len(self.items[i][1])
            if best.get((t, i), (k + 1, 0))[0] == 0 or abs(best.get((t, i), (0, -length))[1] - start) <= k // 2:
                continue
            raw = raw or data.tobytes()
            window = raw[max(int(at[t]), start - k):min(int(at[t + 1]), start + length + k)]
            edits = edit_distance_within(self.places[i], length, window, k)
            if edits is not None:
                best[t, i] = min(best.get((t, i), (edits, start)), (edits, start))
        for (t, i), (edits, _) in best.items():
            yield t, self.items[i][0], edits


def _search(items: list[tuple[int, str]], max_error_rate: float) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = ItemIndex(items, max_error_rate)
        for batch, data, offsets in text_slices(batches):
            found = list(index.search(*plain_texts(data, offsets))) if index.items else []
            rows = pa.array([f[0] for f in found], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").cast(pa.int64()).take(rows), pa.array([f[1] for f in found], pa.int64()),
                 pa.array([f[2] for f in found], pa.int64())], ["doc_id", "item_id", "edits"])
    return run


def find_contamination(docs: DataFrame, benchmark: DataFrame, max_error_rate: float = 0.05) -> DataFrame:
    """Find every test item that a document contains with few edits.

    Returns one row for each document (doc_id, text) and item (item_id, text)
    found in it: doc_id, item_id and edits, at most ``max_error_rate`` of the
    item's plain length in bytes.  Clean documents have no row.  Null and empty
    texts on either side match nothing, and so do items under 20 bytes.  Rows
    that repeat are reported again.  Other columns are ignored.

    The items are the query set: blocks of bounded size, each sent to all tasks.
    """
    docs = docs.select("doc_id", "text")
    items = benchmark.filter("text is not null").select(F.col("item_id").cast("long").alias("item_id"), "text")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + size // BLOCK_BYTES
    found = None
    for block in range(blocks):
        rows = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        part = docs.mapInArrow(_search([tuple(r) for r in rows], max_error_rate),
                               "doc_id long, item_id long, edits long")
        found = part if found is None else found.unionByName(part)
    return found


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items found in the documents table."""
    return find_contamination(spark.read.parquet(f"{data_dir}/documents.parquet"),
                              spark.read.parquet(f"{data_dir}/benchmark.parquet"))
