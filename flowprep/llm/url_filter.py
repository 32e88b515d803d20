"""URL filter by listed rules and, beyond them, by path templates of each host.

Rules name a host, with its subdomains, and a path prefix.  For pages that no
rule covers, the paths of each host form a tree of templates: below a node with
many different segments, those alike in their share of rejected pages become
one wildcard.  Branches whose share is close to the host's are merged into the
host, and a page is rejected when the smoothed share of its branch is high.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowprep.storage import cut_lineage

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class Rule:
    """``rule`` is a host and a path prefix, such as example.com/de/; ``verdict`` is allow or block."""

    rule: str
    verdict: str

    def fits(self, host: Column, path: Column) -> Column:
        name, slash, prefix = self.rule.partition("/")
        return ((host == name) | host.endswith("." + name)) & path.startswith(slash + prefix)


RULES = (Rule("net/", "block"), Rule("example.net/en/", "allow"), Rule("example.com/de/", "block"),
         Rule("org/fr/", "allow"))


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty without ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract(url, pattern, i), F.lit("")) for i in (1, 2))
    return F.translate(host, _UPPER, _LOWER), path


def _apart(share: Column) -> Column:
    """Whether the share of blocked pages is more than two standard errors from ``share``."""
    return F.abs(F.col("blocked") / F.col("pages") - share) > 2 * F.sqrt(share * (1 - share) / F.col("pages"))


def _templates(paths: DataFrame, max_branches: int) -> DataFrame:
    """Add ``template`` to distinct paths (host, path, pages, blocked).

    Segments with digits are ``*``.  So are the segments below a node with more
    than ``max_branches`` others, unless they stand apart from the node by
    their share of blocked pages.  Wildcards merge the nodes below them, so
    each round settles the topmost wide node of every path, and there are as
    many rounds as wide nodes lie below each other.
    """
    node = ["host", "place", "above"]
    parts = F.transform(F.split("path", "/"), lambda name: F.when(name.rlike("[0-9]"), "*").otherwise(name))
    paths = cut_lineage(paths.select("*", F.monotonically_increasing_id().alias("id"), parts.alias("parts"),
                                     F.lit(0).alias("settled")))
    while True:
        places = F.transform("parts", lambda name, place: F.struct(
            place.alias("place"), F.md5(F.array_join(F.slice("parts", F.lit(1), place), "/")).alias("above"), name.alias("name")))
        steps = paths.filter(F.col("settled") < F.size("parts")).select(
            "id", "host", "pages", "blocked", "settled", F.inline(places)).filter("place >= settled")
        children = steps.groupBy(*node, "name").agg(F.sum("pages").alias("pages"), F.sum("blocked").alias("blocked"))
        wide = cut_lineage(children.groupBy(*node).agg(
            F.count_if(F.col("name") != "*").alias("names"), (F.sum("blocked") / F.sum("pages")).alias("share")).filter(
                F.col("names") > max_branches))
        if wide.isEmpty():
            return paths.select("host", "path", "pages", "blocked", F.array_join("parts", "/").alias("template"))
        named = children.join(wide, node).select(*node, "name", _apart(F.col("share")).alias("named"))
        top = steps.join(named, [*node, "name"]).groupBy("id").agg(F.min(F.struct("place", "named")).alias("top"))
        merged = F.transform("parts", lambda name, place: F.when(
            (place == F.col("top.place")) & ~F.col("top.named"), "*").otherwise(name))
        paths = cut_lineage(paths.join(top, "id", "left").select(
            "host", "path", "pages", "blocked", "id", merged.alias("parts"),
            F.coalesce(F.col("top.place") + 1, F.size("parts")).alias("settled")))


def filter_urls(pages: DataFrame, rules: tuple[Rule, ...] = RULES, max_branches: int = 20, prior: float = 0.1,
                weight: float = 4.0, reject_from: float = 0.5) -> DataFrame:
    """Judge every URL.

    Returns one row for each row of ``pages`` (page_id, url): page_id, host,
    path, rule (the longest that fits, else null), verdict (allow or block),
    template and purity, the smoothed share of block-listed pages in the
    page's branch.  Pages without a rule are blocked from ``reject_from`` on.

    The share of a host is smoothed towards ``prior``, and that of a branch
    towards its host, each with the weight of ``weight`` pages.  A branch
    within two standard errors of its host counts as part of it.  A null URL,
    or one without ``://``, has an empty host and path.  Other columns are
    ignored, and an empty table gives an empty result.
    """
    host, path = url_parts(F.col("url"))
    longest_first = sorted(rules, key=lambda r: (-len(r.rule), r.rule))
    judged = pages.select("page_id", host.alias("host"), path.alias("path"))
    for name in ("rule", "verdict"):
        judged = judged.withColumn(name, F.coalesce(F.lit(None).cast("string"), *[
            F.when(r.fits(F.col("host"), F.col("path")), getattr(r, name)) for r in longest_first]))

    blocked = F.count_if(F.coalesce(F.col("verdict") == "block", F.lit(False)))
    paths = _templates(judged.groupBy("host", "path").agg(F.count("*").alias("pages"), blocked.alias("blocked")), max_branches)
    branches = paths.groupBy("host", "template").agg(F.sum("pages").alias("pages"), F.sum("blocked").alias("blocked"))
    hosts = branches.groupBy("host").agg(((F.sum("blocked") + prior * weight) / (F.sum("pages") + weight)).alias("share"))
    own = (F.col("blocked") + F.col("share") * weight) / (F.col("pages") + weight)
    purity = branches.join(hosts, "host").select("host", "template", F.when(_apart(F.col("share")), own).otherwise(
        F.col("share")).alias("purity"))
    templates = paths.select("host", "path", "template").join(purity, ["host", "template"])
    return judged.join(templates, ["host", "path"], "left").select(
        "page_id", "host", "path", "rule",
        F.coalesce("verdict", F.when(F.col("purity") >= reject_from, "block").otherwise("allow")).alias("verdict"),
        "template", "purity")


def judged_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict of each crawled page's URL."""
    return filter_urls(spark.read.parquet(f"{data_dir}/pages.parquet"))
