"""Token counts from a tokenizer compiled to a finite-state transducer.

A byte-pair tokenizer splits a text into tokens of which each two neighbours
stand unmerged when taken alone, and only one such split exists.  The last
token of every prefix thus follows from a bounded stretch before it, and the
tokenizer is a deterministic automaton over characters.  Its transitions carry
the change in the number of tokens.

Texts are read in chunks, all at once.  A chunk maps the state before it to
the state behind it.  From the first word start inside a chunk this map is
constant, as no token reaches over a word start, so all chunks begin there in
parallel.  Composing the maps in order then gives each chunk's entry state,
with which the stretch before its first word start is read.  A chunk without
a word start has a map over the few states that can stand before it.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowprep.llm.models import worker_model
from flowprep.llm.transducer import GrowingTransitions, walk
from flowprep.llm.wordhash import text_slices

SPACE = "▁"
CHUNK = 256
#: Transitions kept by a task, at about a hundred bytes each.  A fuller automaton is dropped and grown anew.
MAX_TRANSITIONS = 1_000_000

#: The first symbols: a text's start, then characters outside the vocabulary by their length in UTF-8.
START, FIRST_CHARACTER = 0, 5


class TokenCounter:
    """The transducer of one byte-pair model; states and transitions appear as texts need them."""

    def __init__(self, model: bytes) -> None:
        library = sentencepiece.SentencePieceProcessor()
        library.LoadFromSerializedProto(model)
        plain = [i for i in range(library.get_piece_size())
                 if not (library.is_control(i) or library.is_unknown(i) or library.is_byte(i) or library.is_unused(i))]
        self.rank = {library.id_to_piece(i): -library.get_score(i) for i in plain}
        if any(SPACE in piece.lstrip(SPACE) for piece in self.rank):
            raise ValueError("the model has tokens that reach over a word start")
        # Tokens and all their beginnings by number; the empty text is 0.
        self.texts = [""]
        self.longer: dict[int, int] = {}
        for piece in self.rank:
            text = 0
            for i, character in enumerate(piece, 1):
                text = self.longer.setdefault(text << 24 | ord(character), len(self.texts))
                if text == len(self.texts):
                    self.texts.append(piece[:i])
        self.is_token = bytearray(text in self.rank for text in self.texts)
        self.goes_on = bytearray(len(self.texts))
        for key in self.longer:
            self.goes_on[key >> 24] = 1
        self.unmerged: dict[int, bool] = {}
        self._reset()
        probes = ["", " ", "a", "  two  spaces ", "tab\tand\nline", "日本語 \U0001f600", "<s> don't 2024"]
        texts = [p.encode() for p in probes]
        offsets = np.cumsum([0] + [len(t) for t in texts])
        mine = self.count(np.frombuffer(b"".join(texts), np.uint8), offsets)
        if mine.tolist() != [len(library.encode(p)) for p in probes]:
            raise ValueError("the model does not split texts by byte-pair merges of unchanged characters")

    def _reset(self) -> None:
        self.column = np.zeros(0x110000, dtype=np.int32)
        self.characters = [0] * FIRST_CHARACTER
        self.states: list[bytes] = []
        self.number: dict[bytes, int] = {}
        self.transitions = GrowingTransitions(self._transition)
        self.root = self._state([(0, 0, 0)])

    def _stay(self, left: int, right: int) -> bool:
        """Whether two tokens, taken alone, stay as they are; 0 on the left is a text's or word's start."""
        known = self.unmerged.get(left << 24 | right)
        if left and known is None:
            parts, border = list(self.texts[left] + self.texts[right]), len(self.texts[left])
            known = True
            while known:
                ranked = [(self.rank[a + b], i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self.rank]
                if not ranked:
                    break
                i = min(ranked)[1]
                known = sum(map(len, parts[:i + 1])) != border
                parts[i:i + 2] = [parts[i] + parts[i + 1]]
            self.unmerged[left << 24 | right] = known
        return not left or bool(known)

    def _state(self, begun: list[tuple[int, int, int]]) -> int:
        """A state lists, for each unfinished token: its text, the token before it, tokens since then."""
        key = array("q", [text << 32 | last << 8 | since + 128 for text, last, since in begun]).tobytes()
        if key not in self.number:
            self.number[key] = len(self.states)
            self.states.append(key)
        return self.number[key]

    def _follow(self, state: int, point: int) -> tuple[int, int]:
        begun = [(code >> 32, code >> 8 & 0xFFFFFF, (code & 255) - 128) for code in array("q", self.states[state])]
        if point == ord(SPACE) and not any(self.texts[text].endswith(SPACE) for text, _, _ in begun):
            begun = [(0, 0, 0)]
        longer = [(self.longer[text << 24 | point], last, since) for text, last, since in begun
                  if text << 24 | point in self.longer]
        last, change = next((text, since + 1) for text, before, since in longer
                            if self.is_token[text] and self._stay(before, text))
        longer = [(text, before, since - change) for text, before, since in longer if self.goes_on[text]]
        return self._state([*longer, (0, last, 0)]), change

    def _transition(self, state: int, symbol: int) -> int:
        if symbol == START:
            following, change = self._follow(self.root, ord(SPACE))
        elif symbol < FIRST_CHARACTER:
            following, change = self.root, symbol
        else:
            following, change = self._follow(state, self.characters[symbol])
        return following * 256 + change + 128

    def _symbols(self, points: np.ndarray) -> np.ndarray:
        symbols = self.column[points]
        if len(points) and symbols.min() == 0:
            for point in np.unique(points[symbols == 0]).tolist():
                known = ord(SPACE) if point == 0x20 else point
                if known not in self.longer:  # no token begins with it, so none has it
                    self.column[point] = len(chr(point).encode())
                    continue
                if known not in self.characters:
                    self.characters.append(known)
                self.column[point] = self.characters.index(known)
            symbols = self.column[points]
        return symbols

    def count(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """The number of tokens of each text, given all texts' UTF-8 bytes and their borders."""
        if self.transitions.count > MAX_TRANSITIONS:
            self._reset()
        points = np.frombuffer(data.tobytes().decode("utf-8").encode("utf-32-le"), dtype=np.uint32)
        before = np.zeros(len(data) + 1, dtype=np.int64)
        np.cumsum((data & 0xC0) != 0x80, out=before[1:])
        begin = before[offsets]
        symbols = np.insert(self._symbols(points), begin[:-1], START)
        begin = begin[:-1] + np.arange(len(begin) - 1)
        emitted = np.zeros(len(symbols), dtype=np.int8)
        if len(symbols):
            self._read(symbols, emitted)
        totals = np.add.reduceat(emitted, begin, dtype=np.int64) if len(begin) else np.zeros(0, np.int64)
        return np.where(np.diff(offsets) > 0, totals, 0)

    def _read(self, symbols: np.ndarray, emitted: np.ndarray) -> None:
        space = symbols == self.column[0x20] if self.column[0x20] else np.zeros(len(symbols), dtype=bool)
        fixed = symbols == START
        fixed[1:] |= space[1:] & ~space[:-1] & ~fixed[:-1]
        start = np.arange(0, len(symbols), CHUNK)
        end = np.minimum(start + CHUNK, len(symbols))
        places = np.append(np.flatnonzero(fixed), len(symbols))
        first = np.minimum(places[np.searchsorted(places, start)], end)

        def read(chunks: np.ndarray, begin: np.ndarray, stop: np.ndarray, entry: np.ndarray) -> np.ndarray:
            return walk(self.transitions, symbols, begin[chunks], stop[chunks], entry, emitted)

        leave = np.full(len(start), self.root, dtype=np.int64)
        constant = np.flatnonzero(first < end)
        leave[constant] = read(constant, first, end, leave[constant])
        # Other chunks map each entry state to an exit state.  Maps hold the entries that composing them has
        # asked for.  Where one is missing, composition goes on from a likely exit, so that all chunks are read at
        # once: the one that this entry led to elsewhere, as in a repeated character, or else any of the chunk's own.
        maps: dict[int, dict[int, int]] = {chunk: {} for chunk in np.flatnonzero(first == end).tolist()}
        elsewhere: dict[int, int] = {}
        missing = bool(maps)
        while missing:
            missing = []
            for chunk, exits in maps.items():
                entry = int(leave[chunk - 1])
                if entry not in exits:
                    missing.append((chunk, entry))
                    leave[chunk] = elsewhere.get(entry, next(reversed(exits.values()), self.root))
                else:
                    leave[chunk] = exits[entry]
            if missing:
                chunks, entries = np.array(missing, dtype=np.int64).T
                for (chunk, entry), left in zip(missing, read(chunks, start, end, entries).tolist()):
                    maps[chunk][entry] = elsewhere[entry] = left
        waiting = np.flatnonzero(first > start)
        read(waiting, start, first, leave[waiting - 1])


def _count(model: bytes) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = worker_model(TokenCounter, model)
        for batch, data, offsets in text_slices(batches):
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in batch.schema.names if c != "text"), pa.array(np.diff(offsets)),
                 pa.array(counter.count(data, offsets))],
                [*(c for c in batch.schema.names if c != "text"), "n_bytes", "n_tokens"])
    return run


def default_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def count_tokens(docs: DataFrame, model_path: str | None = None, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Bytes and tokens of every text, as a SentencePiece byte-pair model splits it.

    Returns one row for each row of ``docs`` (text and the columns in
    ``keep``): those columns, n_bytes and n_tokens, without added special
    tokens.  A null text counts as empty: 0 bytes, 0 tokens.  Strings of
    special tokens inside a text are ordinary text.  An empty table gives an
    empty result.  ``model_path`` is read where the job starts and defaults to
    piece_bpe_32k.model in the folder TOKENIZER_DIR.
    """
    with open(model_path or default_model(), "rb") as file:
        model = file.read()
    schema = ", ".join(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in keep)
    return docs.select(*keep, "text").mapInArrow(_count(model), f"{schema}, n_bytes long, n_tokens long")


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of each document, and whether it exceeds a context of 4,096 tokens."""
    counted = count_tokens(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return counted.withColumn("over_limit", F.col("n_tokens") > 4096)
