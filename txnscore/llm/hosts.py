"""URL filter: explicit rules first, then trust and distrust spread over the links between hosts."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnscore.session import checkpointed

ROUNDS = 12
DAMPING = 0.85
THRESHOLD = 0.5
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
LINK = r"""(?i)(?:href|src)\s*=\s*["']?(?:[a-z][a-z0-9+.-]*:)?//([^/?#"'\s>]+)"""


@dataclass(frozen=True)
class Rule:
    """``verdict`` (allow or block) for a host with all its subdomains, below a path prefix."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith("." + self.host)) & path.startswith(self.path)


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, A-Z lower-cased; empty without ``://``."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def apply_rules(pages: DataFrame, rules: list[Rule]) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` (the longest that fits, else null) and its ``decided`` verdict."""
    pages = pages.withColumns({"host": host_of(F.col("url").cast("string")), "path": path_of(F.col("url").cast("string"))})
    longest = sorted(rules, key=lambda r: (-len(r.name), r.name))
    pick = lambda value: F.coalesce(F.lit(None).cast("string"), *[
        F.when(r.fits(F.col("host"), F.col("path")), F.lit(value(r))) for r in longest])
    return pages.withColumns({"rule": pick(lambda r: r.name), "decided": pick(lambda r: r.verdict)})


def host_edges(pages: DataFrame) -> DataFrame:
    """``(src, dst, share)``: the links of each host's pages to other hosts, and one to its parent domain and back.

    ``share`` is the part of all links from ``src`` that lead to ``dst``.
    """
    links = (pages.select(F.col("host").alias("src"), F.explode(F.regexp_extract_all("html", F.lit(LINK), F.lit(1))).alias("dst"))
             .select("src", F.translate("dst", UPPER, LOWER).alias("dst")))
    parent = F.regexp_extract("host", r"^[^.]+\.([^.]+\..+)$", 1)
    owner = pages.select("host").distinct().select(F.col("host").alias("src"), parent.alias("dst"))
    both = links.union(owner).union(owner.select("dst", "src")).where("src <> '' and dst <> '' and src <> dst")
    counts = both.groupBy("src", "dst").agg(F.count("*").alias("n"))
    total = counts.groupBy("src").agg(F.sum("n").alias("total"))
    return counts.join(total, "src").select("src", "dst", (F.col("n") / F.col("total")).alias("share"))


def spread(edges: DataFrame, seeds: DataFrame) -> DataFrame:
    """Personalised PageRank: ``(host, rank)`` after ROUNDS rounds from ``seeds(host, weight)``.

    ``edges`` has ``src``, ``dst`` and ``share``. Each round keeps 1 - DAMPING of the rank at the seeds.
    """
    start = seeds.select("host", ((1 - DAMPING) * F.col("weight")).alias("rank"))
    ranks = seeds.select("host", F.col("weight").alias("rank"))
    for step in range(ROUNDS):
        moved = edges.join(ranks, F.col("src") == F.col("host")).select(
            F.col("dst").alias("host"), (DAMPING * F.col("share") * F.col("rank")).alias("rank"))
        ranks = moved.union(start).groupBy("host").agg(F.sum("rank").alias("rank"))
        if step % 4 == 3:
            ranks = checkpointed(ranks)
    return ranks


def judge_pages(pages: DataFrame, rules: list[Rule]) -> DataFrame:
    """A verdict for every page of ``pages(page_id, url, html)``: ``page_id, host, path, rule, verdict``.

    The longest rule that fits decides. Hosts of allowed pages are trusted seeds and hosts of blocked pages
    distrusted ones, by their numbers of pages. Trust follows links, distrust runs against them, as a page
    that links to bad hosts is suspect. A page without a rule is blocked if distrust makes up more than
    THRESHOLD of its host's rank, where each page without a rule adds one neutral share to its host; it is
    allowed otherwise. Null urls and urls without ``://`` have an empty host and are allowed. Rows that repeat
    are answered alike; null html has no links.
    """
    judged = apply_rules(pages.select(F.col("page_id").cast("long").alias("page_id"), "url",
                                      F.col("html").cast("string").alias("html")), rules)
    hosts = checkpointed(judged.where("host <> ''").groupBy("host").agg(
        F.count_if(F.col("decided") == "allow").alias("allowed"), F.count_if(F.col("decided") == "block").alias("blocked"),
        F.count_if(F.col("decided").isNull()).alias("open")))
    edges = checkpointed(host_edges(judged))
    back = edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"), "share")
    into = back.groupBy("src").agg(F.sum("share").alias("total"))
    back = checkpointed(back.join(into, "src").select("src", "dst", (F.col("share") / F.col("total")).alias("share")))
    seeds = lambda column: hosts.where(F.col(column) > 0).select("host", F.col(column).cast("double").alias("weight"))
    trust = spread(edges, seeds("allowed")).withColumnRenamed("rank", "trust")
    distrust = spread(back, seeds("blocked")).withColumnRenamed("rank", "distrust")
    known = lambda c: F.coalesce(F.col(c), F.lit(0.0))
    bad = (hosts.join(trust, "host", "left").join(distrust, "host", "left")
           .where(known("distrust") > THRESHOLD * (known("trust") + known("distrust") + F.col("open")))
           .select("host", F.lit("block").alias("spread")))
    return judged.drop("html").join(bad, "host", "left").select(
        "page_id", "host", "path", "rule", F.coalesce("decided", "spread", F.lit("allow")).alias("verdict"))
