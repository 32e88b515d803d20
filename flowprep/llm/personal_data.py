"""Personal data in texts: four well-defined kinds, and more by bootstrapped contexts.

Emails, IP addresses, card numbers and phone numbers have fixed forms.  The
words before them are patterns that may introduce other identifiers too.
Identifier-like values and the patterns before them form a graph, over which
scores pass back and forth: a pattern is as good as the values it introduces,
and a value as good as the patterns that introduce it.  Values behind patterns
with a high score are known from then on and lead to further patterns, until
there are no more.  They are reported as kind ``other``.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowprep.llm.wordhash import text_slices
from flowprep.storage import cut_lineage

KINDS = ("email", "ip", "card", "phone", "other")

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
# A number can only begin where no digit stands before it; saying so keeps long digit runs linear.
_IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_NOT_DIGIT = re.compile(r"[^0-9]")
_TELLTALE = re.compile(r"[0-9@]")

#: Values that may be identifiers: at least six characters, one of which has to be a digit.
_VALUE = re.compile(r"[A-Za-z0-9_-]{6,}")
_DIGIT = re.compile(r"[0-9]")
#: Long hexadecimal keys count as seeds beside the four kinds.
_KEY = re.compile(r"[0-9a-f]{32,}")


def _luhn(digits: str) -> bool:
    doubled = (int(d) * 2 for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def fixed_forms(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of all emails, IP addresses, card and phone numbers, in code points.

    Matches of a kind are leftmost and do not overlap.  One that fails its
    check is dropped as a whole.
    """
    found = []
    free, at = 0, text.find("@")
    while at >= 0:
        domain = _DOMAIN.match(text, at + 1)
        local = len(text[free:at]) - len(text[free:at].rstrip(_LOCAL))
        if domain and local:
            free = domain.end()
            found.append((at - local, 0, free))
        at = text.find("@", max(free, at + 1))
    for match in _IP.finditer(text):
        parts = [part.lstrip("0") for part in match.group().split(".")]
        if all(len(part) <= 3 and int(part or 0) <= 255 for part in parts):
            found.append((match.start(), 1, match.end()))
    for match in _CARD.finditer(text):
        digits = _NOT_DIGIT.sub("", match.group())
        if 14 <= len(digits) <= 19 and _luhn(digits):
            found.append((match.start(), 2, match.end()))
    for match in _PHONE.finditer(text):
        if 10 <= len(_NOT_DIGIT.sub("", match.group())) <= 15:
            found.append((match.start(), 3, match.end()))
    return sorted(found)


def _mentions(text: str, known: list[tuple[int, int, int]]) -> Iterator[dict]:
    """Known entities and other identifier-like values, with the one and two words before them."""
    places = [(start, end, True) for start, _, end in known]
    taken, passed = 0, 0  # where the known entities that begin before a value's end reach
    for match in _VALUE.finditer(text):
        start, end = match.span()
        while passed < len(known) and known[passed][0] < end:
            taken, passed = max(taken, known[passed][2]), passed + 1
        if taken <= start and _DIGIT.search(match.group()):
            places.append((start, end, False))
    for start, end, inside in places:
        words, value = text[max(0, start - 80):start].lower().split(" "), text[start:end]
        yield {"start": start, "end": end, "value": value, "known": inside,
               "seed": inside or _KEY.fullmatch(value) is not None, "patterns": [" ".join(words[-n:]) for n in (2, 3)]}


_SPAN = pa.struct([("start", pa.int64()), ("kind", pa.int64()), ("end", pa.int64())])
_MENTION = pa.struct([("start", pa.int64()), ("end", pa.int64()), ("value", pa.string()), ("known", pa.bool_()),
                      ("seed", pa.bool_()), ("patterns", pa.list_(pa.string()))])


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch, _, _ in text_slices(batches):
        spans, values = [], []
        for text in batch.column("text").to_pylist():
            if text and _TELLTALE.search(text):
                known = fixed_forms(text)
                spans.append([{"start": a, "kind": k, "end": b} for a, k, b in known])
                values.append(list(_mentions(text, known)))
            else:
                spans.append([])
                values.append([])
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id").cast(pa.int64()), pa.array(spans, pa.list_(_SPAN)),
             pa.array(values, pa.list_(_MENTION))], ["doc_id", "spans", "mentions"])


def trusted_patterns(mentions: DataFrame, rounds: int = 3, min_seeds: int = 3, min_score: float = 0.5) -> DataFrame:
    """Patterns that introduce identifiers.

    ``mentions`` has value, seed and patterns.  Seeds start with score 1 and
    other values with 0.  Each round gives a pattern the mean score of its
    distinct values, held down by one value of score 0, and a value that is no
    seed the chance that at least one of its patterns is right.  Patterns with
    ``min_seeds`` seeds and a score of ``min_score`` are trusted.

    All values behind trusted patterns are then known like seeds.  Patterns of
    which as many values and as large a share are known are trusted too, until
    no more are found.
    """
    edges = cut_lineage(mentions.select("value", "seed", F.explode("patterns").alias("pattern")).groupBy(
        "value", "pattern").agg(F.max("seed").alias("seed")))
    scored = edges.withColumn("score", F.col("seed").cast("double"))
    for last in range(rounds - 1, -1, -1):
        patterns = scored.groupBy("pattern").agg((F.sum("score") / (F.count("*") + 1)).alias("trust"),
                                                 F.count_if("seed").alias("seeds"))
        if not last:
            break
        wrong = F.exp(F.sum(F.log(F.greatest(1 - F.col("trust"), F.lit(1e-9)))))
        values = edges.join(patterns, "pattern").groupBy("value").agg((1 - wrong).alias("belief"))
        scored = cut_lineage(edges.join(values, "value").withColumn(
            "score", F.when(F.col("seed"), 1.0).otherwise(F.col("belief"))).drop("belief"))

    good = (F.col("seeds") >= min_seeds) & (F.col("trust") >= min_score)
    new = trusted = cut_lineage(patterns.filter(good).select("pattern"))
    while not new.isEmpty():
        known = edges.join(trusted, "pattern").select("value", F.lit(True).alias("known")).distinct()
        sure = F.count_if(F.col("seed") | F.col("known").isNotNull())
        patterns = edges.join(known, "value", "left").groupBy("pattern").agg(
            (sure / (F.count("*") + 1)).alias("trust"), sure.alias("seeds"))
        new = cut_lineage(patterns.filter(good).select("pattern").join(trusted, "pattern", "left_anti"))
        trusted = trusted.unionByName(new)
    return trusted


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Find personal data in every text.

    Returns one row for each row of ``docs`` (doc_id, text): doc_id, base and
    spans, both arrays of (start, kind, end) in code points, end exclusive,
    sorted; kind is a place in ``KINDS``.  ``base`` has the four fixed forms,
    and ``spans`` also what trusted patterns introduce outside of them.  A null
    text has none.  Rows with equal doc_ids share what patterns find, and rows
    without one keep only the fixed forms.  Other columns are ignored.
    """
    span, mention = "array<struct<start:long,kind:long,end:long>>", "struct<start:long,end:long,value:string,known:boolean,seed:boolean,patterns:array<string>>"
    scanned = cut_lineage(docs.select("doc_id", "text").mapInArrow(
        _scan, f"doc_id long, spans {span}, mentions array<{mention}>"))
    mentions = scanned.select("doc_id", F.inline("mentions"))
    trusted = trusted_patterns(mentions)
    added = (mentions.filter("not known").withColumn("pattern", F.explode("patterns"))
             .join(trusted.select("pattern"), "pattern")
             .groupBy("doc_id").agg(F.collect_set(F.struct(
                 "start", F.lit(KINDS.index("other")).cast("long").alias("kind"), "end")).alias("added")))
    return scanned.join(added, "doc_id", "left").select(
        "doc_id", F.col("spans").alias("base"),
        F.array_sort(F.concat("spans", F.coalesce("added", F.array().cast(span)))).alias("spans"))


def _listed(spans: str):
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(names, s["kind"].cast("int")), s["start"], s["end"])), ",")


def _count(spans: str, kind: int):
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def personal_data_in_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of personal data in the documents table."""
    found = find_personal_data(spark.read.parquet(f"{data_dir}/documents.parquet"))
    counts = [_count("base", kind).alias(f"n_{name}") for kind, name in enumerate(KINDS[:4])]
    return found.select("doc_id", *counts, F.sha2(_listed("base"), 256).alias("base_sha256"),
                        _listed("spans").alias("spans"))
