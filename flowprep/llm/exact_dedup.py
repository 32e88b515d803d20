"""Exact duplicates by an index of live digests kept in cuckoo filters.

Two texts are equal when they are identical after deleting all ASCII white
space.  Every digest belongs to one part of the index by its hash, so parts
grow and work apart.  Copies are counted where they are read, before any
shuffle, so a text that makes up a third of the corpus reaches its part as a
few counted rows.
"""

from __future__ import annotations

import hashlib
from array import array
from collections.abc import Iterable, Iterator
from itertools import batched, chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowprep.llm.wordhash import WHITE_SPACE, text_slices
from flowprep.storage import cut_lineage

#: Copies, code points of the longest original text, and that row's doc_id.
Group = tuple[int, int, int]

SLOTS = 4
DIGEST_BYTES = 32
MAX_KICKS = 200
#: Distinct digests that a reading task counts before it passes them on.
COMBINE_ROWS = 200_000


class CuckooIndex:
    """Live digests and their groups: short tags in a cuckoo filter, everything else in the same buckets.

    A tag hit is only a hint and is verified against the digest stored in the
    bucket.  Beside it lie the group's numbers: copies, code points and the row
    that stays.  When an insertion runs out of moves, the filter doubles and is
    filled again from the stored digests.  A slot takes 58 bytes.
    """

    def __init__(self, buckets: int = 1024) -> None:
        self._clear(buckets)

    def _clear(self, buckets: int) -> None:
        self.buckets, self.size = buckets, 0
        self.tags = array("H", bytes(2 * SLOTS * buckets))
        self.digests = bytearray(DIGEST_BYTES * SLOTS * buckets)
        self.groups = array("q", bytes(24 * SLOTS * buckets))

    def _place(self, key: bytes) -> tuple[int, int]:
        return int.from_bytes(key[:2], "little") | 1, int.from_bytes(key[2:10], "little") % self.buckets

    def _other(self, bucket: int, tag: int) -> int:
        # The number of buckets is a power of two, so this leads back when applied twice.
        return (bucket ^ (tag * 0x5BD1E995)) % self.buckets

    def _read(self, slot: int) -> tuple[bytes, Group]:
        return (bytes(self.digests[DIGEST_BYTES * slot:DIGEST_BYTES * (slot + 1)]), tuple(self.groups[3 * slot:3 * slot + 3]))

    def _write(self, slot: int, tag: int, key: bytes, group: Group) -> None:
        self.tags[slot] = tag
        self.digests[DIGEST_BYTES * slot:DIGEST_BYTES * (slot + 1)] = key
        self.groups[3 * slot:3 * slot + 3] = array("q", group)

    def _find(self, key: bytes) -> int | None:
        tag, bucket = self._place(key)
        for b in (bucket, self._other(bucket, tag)):
            for slot in range(SLOTS * b, SLOTS * (b + 1)):
                if self.tags[slot] == tag and self.digests.startswith(key, DIGEST_BYTES * slot):
                    return slot
        return None

    def __contains__(self, key: bytes) -> bool:
        return self._find(key) is not None

    def __iter__(self) -> Iterator[tuple[bytes, Group]]:
        return (self._read(slot) for slot, tag in enumerate(self.tags) if tag)

    def delete(self, key: bytes) -> bool:
        """Remove a digest and its group; False when it was not there."""
        slot = self._find(key)
        if slot is None:
            return False
        self.tags[slot] = 0
        self.size -= 1
        return True

    def insert(self, key: bytes, group: Group = (1, 0, 0)) -> bool:
        """Add a digest, or join the group to that of a live one, which gives False."""
        slot = self._find(key)
        if slot is not None:
            self._write(slot, self.tags[slot], key, merged(self._read(slot)[1], group))
            return False
        homeless = self._put(key, group)
        if homeless is not None:
            self._grow(homeless)
        return True

    def _grow(self, homeless: tuple[bytes, Group]) -> None:
        old = CuckooIndex(1)
        old.tags, old.digests, old.groups = self.tags, self.digests, self.groups
        size = self.buckets
        while True:
            size *= 2
            self._clear(size)
            if all(self._put(*entry) is None for entry in chain(old, [homeless])):
                return

    def _put(self, key: bytes, group: Group) -> tuple[bytes, Group] | None:
        """Store a digest, moving others on; returns the one left without a place, if any."""
        tag, bucket = self._place(key)
        for b in (bucket, self._other(bucket, tag)):
            if self._fill(b, tag, key, group):
                return None
        for kick in range(MAX_KICKS):
            slot = SLOTS * bucket + kick % SLOTS
            moved, moved_tag = self._read(slot), self.tags[slot]
            self._write(slot, tag, key, group)
            (key, group), tag = moved, moved_tag
            bucket = self._other(bucket, tag)
            if self._fill(bucket, tag, key, group):
                return None
        return key, group

    def _fill(self, bucket: int, tag: int, key: bytes, group: Group) -> bool:
        for slot in range(SLOTS * bucket, SLOTS * (bucket + 1)):
            if not self.tags[slot]:
                self._write(slot, tag, key, group)
                self.size += 1
                return True
        return False


def merged(one: Group, other: Group) -> Group:
    """Two parts of a group: most code points stay, then the smallest doc_id."""
    n_chars, doc_id = max((one[1], -one[2]), (other[1], -other[2]))
    return one[0] + other[0], n_chars, -doc_id


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch, data, offsets in text_slices(batches):
        raw = data.tobytes()
        # Every code point has one byte that is no continuation byte.
        points = np.zeros(len(data) + 1, dtype=np.int64)
        np.cumsum((data & 0xC0) != 0x80, out=points[1:])
        found = [hashlib.sha256(raw[a:b].translate(None, WHITE_SPACE)).digest()
                 for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist())]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id").cast(pa.int64()), pa.array(found, pa.binary()),
             pa.array(np.diff(points[offsets]))], ["doc_id", "digest", "n_chars"])


def text_digests(docs: DataFrame) -> DataFrame:
    """doc_id, SHA-256 of the text without white space, and the original text's code points."""
    return docs.select("doc_id", "text").mapInArrow(_digests, "doc_id long, digest binary, n_chars long")


#: Code points of a row without a doc_id, so that it stays only where no other row can.
NO_ID = -1

_GROUP = "digest binary, copies long, n_chars long, keep_id long"


def _rows(groups: Iterable[tuple[bytes, Group]]) -> Iterator[pa.RecordBatch]:
    for part in batched(groups, 20_000):
        yield pa.RecordBatch.from_arrays(
            [pa.array([k for k, _ in part], pa.binary()), *(pa.array([v[j] for _, v in part], pa.int64())
                                                            for j in range(3))],
            ["digest", "copies", "n_chars", "keep_id"])


def _count_copies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    groups: dict = {}
    for batch in batches:
        for digest, n_chars, doc_id in zip(*(batch.column(c).to_pylist() for c in ("digest", "n_chars", "doc_id"))):
            row = (1, NO_ID, 0) if doc_id is None else (1, n_chars, doc_id)
            groups[digest] = merged(groups[digest], row) if digest in groups else row
        if len(groups) >= COMBINE_ROWS:
            yield from _rows(groups.items())
            groups = {}
    yield from _rows(groups.items())


def _index_part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One part of the index: rows with copies insert their digest, rows without withdraw it."""
    index, withdrawn = CuckooIndex(), []
    for batch in batches:
        for digest, *group in zip(*(c.to_pylist() for c in batch.columns)):
            if group[0]:
                index.insert(digest, tuple(group))
            else:
                withdrawn.append(digest)
    for digest in withdrawn:
        index.delete(digest)
    yield from _rows(index)


def live_groups(digests: DataFrame, withdrawn: DataFrame | None = None) -> DataFrame:
    """One row for each live digest: its copies and the document that stays.

    The row with most code points stays, and the smallest doc_id among equals.
    ``withdrawn`` holds digests to delete from the index after all insertions.
    """
    counted = digests.mapInArrow(_count_copies, _GROUP)
    if withdrawn is not None:
        gone = withdrawn.select("digest").distinct()
        counted = counted.unionByName(gone.select(
            "digest", F.lit(0).cast("long").alias("copies"), F.lit(0).cast("long").alias("n_chars"),
            F.lit(0).cast("long").alias("keep_id")))
    return counted.repartition("digest").mapInArrow(_index_part, _GROUP)


def exact_duplicates(docs: DataFrame, withdrawn: DataFrame | None = None) -> DataFrame:
    """Find equal texts and the document of each group that stays.

    Returns one row for each row of ``docs`` (doc_id, text): doc_id, keep_id,
    group_size, kept, text_sha256.  A null text counts as empty, and all empty
    texts are one group.  Other columns are ignored.  Texts that equal one of
    ``withdrawn`` (a table with a text column) are no longer live: their
    documents have a null keep_id, group_size 0 and kept false.  A row without
    a doc_id goes when an equal text has one; where none has, all of them stay,
    as nothing tells them apart.  An empty table gives an empty result.
    """
    digests = cut_lineage(text_digests(docs))
    if withdrawn is not None:
        withdrawn = text_digests(withdrawn.select(F.lit(0).cast("long").alias("doc_id"), "text"))
    live = live_groups(digests, withdrawn).select(
        "digest", "copies", F.when(F.col("n_chars") != NO_ID, F.col("keep_id")).alias("keep_id"))
    return digests.join(live, "digest", "left").select(
        "doc_id", "keep_id", F.coalesce("copies", F.lit(0).cast("long")).alias("group_size"),
        (F.col("copies").isNotNull() & F.col("doc_id").eqNullSafe(F.col("keep_id"))).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))


def exact_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Equal texts of the documents table, with the row of each group that stays."""
    return exact_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"))
