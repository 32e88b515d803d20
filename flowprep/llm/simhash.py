"""Near-duplicate documents by SimHash fingerprints and a binary-trie self-join.

Fingerprints that differ in few bits are found by walking a binary trie of all
fingerprints against itself: pairs of nodes descend together, add up the bits
in which their branches differ, and stop once that exceeds the budget.

The trie is dealt over tasks by the pigeonhole rule: cut into ``blocks``
blocks, two fingerprints within the budget agree on some choice of whole
blocks, so each choice makes one trie below every value of those blocks.
Equal fingerprints are one leaf, however many documents share them, so a large
group of copies adds nothing to the join.  The fingerprints of a group of
near copies lie in a small Hamming ball, which bounds their number as well;
subtrees that still hold many are dealt out again as pairs of branches.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowprep.llm.components import connected_components
from flowprep.llm.wordhash import find_words, join_words, text_slices
from flowprep.storage import cut_lineage

SEED = 42
#: Node pairs with at most this many leaf pairs are compared directly.
DIRECT_PAIRS = 64
#: Node pairs walked at a time; the others wait on a stack.
FRONT_PAIRS = 1 << 17
#: Subtrees with more leaves are dealt out again by their next bits.
LARGE_SUBTREE = 20_000
BRANCH_BITS = 4

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32


def _fingerprints(shingle: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digest = xxhash.xxh64_intdigest
        for batch, data, offsets in text_slices(batches):
            starts, ends, first = find_words(data, offsets)
            texts = len(offsets) - 1
            words = np.diff(first)
            text_of = np.repeat(np.arange(texts), words)
            joined, sizes = join_words(_LOWER[data], starts, ends, text_of, texts)
            raw = joined.tobytes()
            # Words keep their lengths; their new places follow from those and the single spaces.
            gap = np.ones(len(starts), dtype=np.int64)
            gap[first[1:][words > 0] - 1] = 0
            length = ends - starts
            begin = np.zeros(len(starts), dtype=np.int64)
            np.cumsum((length + gap)[:-1], out=begin[1:])
            end = begin + length
            # The last words of a text start no shingle, except that a short text is one.
            place = np.arange(len(starts)) - first[text_of]
            count = np.maximum(words - shingle + 1, np.minimum(words, 1))
            head = np.flatnonzero(place < count[text_of])
            tail = np.minimum(head + shingle, first[1:][text_of[head]]) - 1
            hashes = np.fromiter((digest(raw[a:b], SEED) for a, b in zip(begin[head].tolist(), end[tail].tolist())),
                                 dtype=np.uint64, count=len(head))
            out = np.zeros(texts, dtype=np.uint64)
            some = np.flatnonzero(count)
            if len(some):
                bits = np.unpackbits(hashes.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
                at = np.zeros(texts, dtype=np.int64)
                np.cumsum(count[:-1], out=at[1:])
                ones = np.add.reduceat(bits, at[some], axis=0, dtype=np.int32)
                most = (2 * ones > count[some, None]).astype(np.uint8)
                out[some] = np.packbits(most, axis=1, bitorder="little").view("<u8").ravel()
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").cast(pa.int64()), pa.array(out.view(np.int64))],
                                             ["doc_id", "print"])
    return run


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """doc_id and 64-bit SimHash (``print``) over word shingles, repeats included.

    A-Z are lower-cased.  A text with fewer words than a shingle is one
    shingle; a text without words, or a null one, has fingerprint 0.
    """
    return docs.select("doc_id", "text").mapInArrow(_fingerprints(shingle), "doc_id long, print long")


def trie_links(prints: np.ndarray, groups: np.ndarray, branch: np.ndarray, budget: int) -> np.ndarray:
    """Walk the tries of all groups against themselves.

    ``prints`` are sorted within each group.  ``branch`` is -1, or 0 and 1 for
    the two sides of a group of which only pairs across count.  Returns for
    each row the first row of its cluster of linked rows.
    """
    n = len(prints)
    label = np.arange(n)
    if not n:
        return label
    fresh = np.ones(n + 1, dtype=bool)
    fresh[1:n] = (groups[1:] != groups[:-1]) | (branch[1:] != branch[:-1])
    cut = np.flatnonzero(fresh)
    low, high = cut[:-1], cut[1:]
    own = branch[low] < 0
    across = np.flatnonzero((groups[low[:-1]] == groups[low[1:]]) & (branch[low[:-1]] == 0) & (branch[low[1:]] == 1))
    a = np.concatenate([np.flatnonzero(own), across])
    b = np.concatenate([np.flatnonzero(own), across + 1])
    stack = [(63, low[a], high[a], low[b], high[b], np.zeros(len(a), np.int64))]
    ones: dict[int, np.ndarray] = {}
    while stack:
        bit, al, ah, bl, bh, errors = stack.pop()
        if len(al) > FRONT_PAIRS:
            for i in range(0, len(al), FRONT_PAIRS):
                stack.append((bit, *(x[i:i + FRONT_PAIRS] for x in (al, ah, bl, bh, errors))))
            continue
        small = ((ah - al) * (bh - bl) <= DIRECT_PAIRS) | (bit < 0)
        _link(prints, label, al[small], ah[small], bl[small], bh[small], budget)
        al, ah, bl, bh, errors = (x[~small] for x in (al, ah, bl, bh, errors))
        if not len(al):
            continue
        if bit not in ones:
            ones[bit] = np.concatenate([[0], np.cumsum((prints >> np.uint64(bit)) & np.uint64(1), dtype=np.int64)])
        count = ones[bit]
        am, bm = ah - (count[ah] - count[al]), bh - (count[bh] - count[bl])
        same = al == bl
        parts = [(al, am, bl, bm, errors), (am, ah, bm, bh, errors), (al, am, bm, bh, errors + 1)]
        parts.append(tuple(x[~same] for x in (am, ah, bl, bm, errors + 1)))
        nxt = [np.concatenate(x) for x in zip(*parts)]
        live = (nxt[0] < nxt[1]) & (nxt[2] < nxt[3]) & (nxt[4] <= budget)
        if live.any():
            stack.append((bit - 1, *(x[live] for x in nxt)))
    return label


def _link(prints: np.ndarray, label: np.ndarray, al: np.ndarray, ah: np.ndarray, bl: np.ndarray, bh: np.ndarray,
          budget: int) -> None:
    """Compare the leaves of small node pairs and merge the clusters of those within the budget."""
    # A pair of nodes at the trie's foot has equal leaves; fingerprints are distinct, so it is small.
    width = bh - bl
    sizes = (ah - al) * width
    pair = np.repeat(np.arange(len(al)), sizes)
    k = np.arange(len(pair)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    i, j = al[pair] + k // width[pair], bl[pair] + k % width[pair]
    near = (i != j) & (np.bitwise_count(prints[i] ^ prints[j]) <= budget)
    i, j = i[near], j[near]
    while len(i):
        li, lj = label[i], label[j]
        apart = li != lj
        if not apart.any():
            return
        i, j, li, lj = i[apart], j[apart], li[apart], lj[apart]
        np.minimum.at(label, np.maximum(li, lj), np.minimum(li, lj))
        while True:
            up = label[label]
            if np.array_equal(up, label):
                break
            label[:] = up


def _walk(budget: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = list(batches)
        if not rows:
            return
        table = pa.Table.from_batches(rows)
        group, branch, prints, doc = (table.column(c).to_numpy() for c in ("group", "branch", "print", "doc_id"))
        prints = prints.view(np.uint64)
        order = np.lexsort((prints, branch, group))
        root = trie_links(prints[order], group[order], branch[order], budget)
        tied = np.flatnonzero(root != np.arange(len(root)))
        yield pa.RecordBatch.from_arrays([pa.array(doc[order][tied]), pa.array(doc[order][root[tied]])], ["a", "b"])
    return run


def _block_masks(budget: int, blocks: int) -> list[int]:
    """Every choice of blocks that may be the untouched ones, as signed 64-bit masks."""
    edges = [round(64 * i / blocks) for i in range(blocks + 1)]
    block = [(1 << edges[i + 1]) - (1 << edges[i]) for i in range(blocks)]
    masks = [sum(chosen) for chosen in combinations(block, blocks - budget)]
    return [m - (1 << 64) if m >= 1 << 63 else m for m in masks]


def near_links(prints: DataFrame, max_bits: int, blocks: int | None = None) -> DataFrame:
    """Links (a, b) that join all doc_ids whose distinct fingerprints differ in ``max_bits`` bits or fewer.

    The links of a cluster form a tree rather than all its pairs.  More
    ``blocks`` make smaller tries and more copies of each fingerprint.
    """
    masks = _block_masks(max_bits, blocks or max_bits + 1)
    tries = prints.select("doc_id", "print", F.posexplode(F.array(*[
        F.col("print").bitwiseAND(F.lit(m)) for m in masks])).alias("choice", "value")).withColumn(
        "group", F.xxhash64("choice", "value")).drop("value")
    sizes = tries.groupBy("group").agg(F.count("*").alias("n")).filter(F.col("n") > LARGE_SUBTREE)
    tries = tries.join(sizes, "group", "left")
    whole = tries.filter("n is null").select("group", F.lit(-1).alias("branch"), "print", "doc_id")
    # The branches of a large subtree are taken by hashed bits, so that none of them is fixed in the subtree.
    n = 1 << BRANCH_BITS
    leaf = tries.filter("n is not null").withColumn("mine", F.pmod(F.xxhash64("print"), F.lit(n)))
    pairs = leaf.withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(n - 1)))).select(
        F.xxhash64("group", F.least("mine", "other"), F.greatest("mine", "other")).alias("group"),
        F.when(F.col("mine") == F.col("other"), -1).when(F.col("mine") < F.col("other"), 0).otherwise(1).alias("branch"),
        "print", "doc_id")
    return whole.unionByName(pairs).repartition("group").mapInArrow(_walk(max_bits), "a long, b long")


def near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 3) -> DataFrame:
    """Group documents whose SimHash fingerprints are linked by few differing bits.

    Returns one row for each row of ``docs`` (doc_id, text): doc_id,
    fingerprint (16 hex digits) and component_id, the smallest doc_id that can
    be reached over links, the document's own included.  Texts without words
    share fingerprint 0 and are linked like any others.  Other columns are
    ignored, and an empty table gives an empty result.
    """
    prints = cut_lineage(fingerprints(docs, shingle))
    distinct = prints.groupBy("print").agg(F.min("doc_id").alias("doc_id"))
    parts = connected_components(cut_lineage(near_links(distinct, max_bits)))
    groups = distinct.join(parts, F.col("doc_id") == F.col("node"), "left").select(
        "print", F.coalesce("component", "doc_id").alias("component_id"))
    return prints.join(groups, "print").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of the documents table."""
    return near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"))
