"""Words and their hashes over Arrow text columns, without a Python loop per word.

A word is a longest run of bytes other than the six ASCII white-space
characters.  Everything here works on the UTF-8 bytes of many texts at once:
numpy finds the words, and a rolling sum turns each into a 64-bit hash, from
which hashes of longer word windows follow by doubling.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from flowprep.llm.models import release_memory

WHITE_SPACE = b"\x20\x09\x0a\x0b\x0c\x0d"

#: Bytes of text handled at a time; temporary arrays take about forty times as much.
SLICE_BYTES = 1 << 20

_IN_WORD = np.ones(256, dtype=bool)
_IN_WORD[list(WHITE_SPACE)] = False
_BYTE_CODES = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a text column, and where each text starts and the last ends; null texts are empty."""
    column = column.fill_null("") if column.null_count else column
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    offsets = np.frombuffer(column.buffers()[1] or b"", kind)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    if not len(column) or offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    data = np.frombuffer(column.buffers()[2], dtype=np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets - offsets[0]


def text_slices(batches: Iterator[pa.RecordBatch], column: str = "text",
                limit: int = SLICE_BYTES) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Cut record batches into runs of rows with about ``limit`` bytes of text; a longer text stands alone."""
    for batch in batches:
        data, offsets = text_bytes(batch.column(column))
        first = 0
        while first < batch.num_rows:
            last = int(np.searchsorted(offsets, offsets[first] + limit, side="right")) - 1
            last = min(max(last, first + 1), batch.num_rows)
            yield (batch.slice(first, last - first), data[offsets[first]:offsets[last]],
                   offsets[first:last + 1] - offsets[first])
            first = last
    release_memory()


def find_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Byte starts and ends of all words, and for each text the index of its first word (with a closing total)."""
    inside = _IN_WORD[data]
    before = np.zeros(len(data) + 1, dtype=bool)
    before[1:] = inside
    edge = offsets[(offsets > 0) & (offsets < len(data))]
    after = before[1:].copy()
    after[:-1] = inside[1:]
    if len(after):
        after[-1] = False
    before[edge] = False
    after[edge - 1] = False
    starts = np.flatnonzero(inside & ~before[:-1])
    ends = np.flatnonzero(inside & ~after) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(n: int, base: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    if n:
        out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


_cached: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    size = max(SLICE_BYTES, n) + 1
    if not _cached or size > len(_cached[0][0]):
        _cached[0] = _powers(size, _BASE), _powers(size, pow(_BASE, -1, 2**64))
    return _cached[0]


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of each byte span, equal for equal bytes wherever they stand."""
    powers, inverse = _power_tables(len(data))
    total = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_CODES[data] * powers[:len(data)], out=total[1:])
    return mix((total[ends] - total[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))


def join_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hash of a window from the hashes of its two parts, in order."""
    return mix(left * np.uint64(0xD6E8FEB86659FD93) + right + np.uint64(0x2545F4914F6CDD1D))


def window_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Hash of every window of ``length`` consecutive words, built up by doubling.

    Windows run across text borders; callers drop those.
    """
    if len(words) < length:
        return np.zeros(0, np.uint64)
    done, out, power, size = 0, None, words, 1
    while True:
        if length & size:
            n = len(words) - done - size + 1
            out = power[:n] if out is None else join_hashes(out[:n], power[done:done + n])
            done += size
        if done == length:
            return out[:len(words) - length + 1]
        power, size = join_hashes(power[:-size], power[size:]), size * 2


def string_column(data: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """A text column from the joined bytes of all texts and each text's length in bytes."""
    offsets = np.zeros(len(lengths) + 1, dtype=np.int64)
    np.cumsum(lengths, out=offsets[1:])
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(data))]
    return pa.Array.from_buffers(pa.large_string(), len(lengths), buffers).cast(pa.string())


def join_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, text_of: np.ndarray,
               texts: int) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of the given words with one space between words of a text, and the length of each text."""
    last = np.ones(len(starts), dtype=bool)
    last[:-1] = text_of[1:] != text_of[:-1]
    steps = np.zeros(len(data) + 2, dtype=np.int8)
    inside = np.zeros(len(data) + 2, dtype=np.int8)
    # A word's end may be the next one's start only across texts, where no space is added.
    np.add.at(steps, starts, 1)
    np.add.at(steps, ends + ~last, -1)
    np.add.at(inside, starts, 1)
    np.add.at(inside, ends, -1)
    taken = np.cumsum(steps[:len(data)], dtype=np.int8).astype(bool)
    words = np.cumsum(inside[:len(data)], dtype=np.int8).astype(bool)
    sizes = np.bincount(text_of, weights=ends - starts + ~last, minlength=texts).astype(np.int64)
    return np.where(words, data, np.uint8(0x20))[taken], sizes


def gram_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """Hash of the ``length`` bytes that start at each place, as long as they fit."""
    if len(data) < length:
        return np.zeros(0, np.uint64)
    powers, inverse = _power_tables(len(data))
    total = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_CODES[data] * powers[:len(data)], out=total[1:])
    return (total[length:] - total[:-length]) * inverse[:len(data) - length + 1]
