"""Token ids of a corpus in ORC files, one training stream in document order.

Each file holds a range of document ids in ascending order.  ORC stores the
token ids in stripes with run-length encoded integers, an index entry for every
thousand rows and a Bloom filter on doc_id, so readers take stripes in parallel
and skip those that cannot hold the documents they ask for.  Where a document
starts in the whole stream follows from its place in its own part and the sizes
of the parts before it, so no step reads the stream in one task.
"""

from __future__ import annotations

import json
import os
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from flowprep.llm.models import worker_model
from flowprep.llm.wordhash import text_slices
from flowprep.storage import new_run_dir

#: The id that closes each document.
END_ID = 2

ORC_OPTIONS = {"orc.stripe.size": str(64 << 20), "orc.row.index.stride": "1000",
               "orc.bloom.filter.columns": "doc_id", "orc.bloom.filter.fpp": "0.01"}

_SCHEMA = "part int, doc_id long, n_tokens long, before long, tokens array<int>"

#: How byte-level tokenizers of this family split a text before merging.
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_PROBES = ["", "a", "  two  spaces \n\n x", "It's 2024; déjà vu, ÉTÉ", "日本語 \U0001f600‍", "\x00\x7f  tail "]


class Encoder:
    """Ids as the tokenizers library gives them for a tokenizer file, without added special tokens.

    Byte-level vocabularies whose ids follow their merge order are read by a
    quicker encoder with the same merges, once it agrees with the library on
    probe texts.  Texts that hold a special token's string, and all texts of
    other tokenizers, go through the library itself.
    """

    def __init__(self, tokenizer: str) -> None:
        self.library = Tokenizer.from_str(tokenizer)
        self.library.no_padding()
        self.library.no_truncation()
        self.special = [token.content for token in self.library.get_added_tokens_decoder().values()]
        self.quick = None
        vocabulary = json.loads(tokenizer)["model"].get("vocab")
        if isinstance(vocabulary, dict):
            # Printable bytes stand for themselves in the file, the others for characters from 256 on.
            plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
            others = [b for b in range(256) if b not in plain]
            byte = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}
            ranks = {bytes(byte[c] for c in piece): i for piece, i in vocabulary.items()
                     if piece not in self.special and all(c in byte for c in piece)}
            if len(ranks) >= len(vocabulary) - len(self.special) and all(bytes([b]) in ranks for b in range(256)):
                quick = tiktoken.Encoding("corpus", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={})
                if all(quick.encode_ordinary(p) == self._slow(p) for p in _PROBES):
                    self.quick = quick

    def _slow(self, text: str) -> list[int]:
        return self.library.encode(text, add_special_tokens=False).ids

    def encode(self, text: str) -> list[int]:
        if self.quick is None or any(s in text for s in self.special):
            return self._slow(text)
        return self.quick.encode_ordinary(text)


def _encode(tokenizer: str, end_id: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, before = worker_model(Encoder, tokenizer), TaskContext.get().partitionId(), 0
        for batch, _, _ in text_slices(batches):
            ids = [np.array([*encoder.encode(text or ""), end_id], dtype=np.int32)
                   for text in batch.column("text").to_pylist()]
            offsets = np.zeros(len(ids) + 1, dtype=np.int64)
            np.cumsum([len(x) for x in ids], out=offsets[1:])
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(ids), part, np.int32)), batch.column("doc_id"), pa.array(np.diff(offsets)),
                 pa.array(before + offsets[:-1]),
                 pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(np.concatenate(ids)))],
                ["part", "doc_id", "n_tokens", "before", "tokens"])
            before += int(offsets[-1])
    return run


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def write_tokens(docs: DataFrame, path: str, tokenizer_path: str | None = None, end_id: int = END_ID) -> None:
    """Encode every text and write the ids as ORC files in ascending doc_id order.

    ``docs`` has doc_id and text; other columns are ignored.  A null text is a
    document of its end id alone.  Rows with a null doc_id come first, and rows
    with equal ids next to each other.  ``path`` must not exist yet.
    """
    with open(tokenizer_path or default_tokenizer(), encoding="utf-8") as file:
        tokenizer = file.read()
    ordered = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").repartitionByRange(
        "doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(_encode(tokenizer, end_id), _SCHEMA).write.options(**ORC_OPTIONS).orc(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Documents of token files: doc_id, start (ids of all documents before it), n_tokens, tokens.

    Filters on doc_id reach the files' Bloom filters and stripe statistics.
    """
    stored = spark.read.schema(_SCHEMA).orc(path)
    # One row for each part: the ids in the parts before it.
    parts = stored.groupBy("part").agg(F.sum("n_tokens").alias("size")).select(
        "part", (F.sum("size").over(Window.orderBy("part")) - F.col("size")).alias("offset"))
    return stored.join(F.broadcast(parts), "part").select(
        "doc_id", (F.col("offset") + F.col("before")).alias("start"), "n_tokens", "tokens")


def _checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        tokens = batch.column("tokens")
        raw = memoryview(tokens.values.to_numpy().astype("<i4", copy=False)).cast("B")
        at = (tokens.offsets.to_numpy().astype(np.int64) * 4).tolist()
        sums = pa.array([zlib.crc32(raw[a:b]) for a, b in zip(at, at[1:])], pa.int64())
        yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("doc_id", "start", "n_tokens")), sums],
                                         ["doc_id", "start", "n_tokens", "ids_crc32"])


def token_digests(stream: DataFrame) -> DataFrame:
    """Replace each document's ids by the CRC-32 of their little-endian 32-bit form."""
    return stream.mapInArrow(_checksums, "doc_id long, start long, n_tokens long, ids_crc32 long")


def document_token_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents table as token files, read them back and digest each document's ids."""
    path = new_run_dir(spark, "token_files")
    write_tokens(spark.read.parquet(f"{data_dir}/documents.parquet"), path)
    return token_digests(read_tokens(spark, path))
