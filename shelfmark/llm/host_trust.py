"""URL filtering by rules, and by trust that spreads over links between hosts.

Rules decide the pages they fit.  Hosts of allowed pages are trusted seeds,
hosts of blocked pages distrusted ones.  Personalised PageRank spreads trust
along links and distrust against them (who links to bad hosts is suspect); a
host that gathers more distrust than trust is blocked.
"""

from __future__ import annotations

import os
import uuid
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmark.llm.tables import BROADCAST_ROWS, delete_folder, lower_ascii, written
from shelfmark.session import work_dir

DAMPING = 0.85
#: Rounds between two looks at how far the scores have settled, and the summed change at which they have.
ROUNDS = 8
TOLERANCE = 1e-9
#: Links that one task follows; a round uses no more tasks than its links need, as each leaves files behind.
TASK_LINKS = 1_000_000
#: Share of distrust in a host's score from which the host is blocked.
BLOCK_FROM = 0.5


def host_of(url: Column) -> Column:
    """Host of a URL, A-Z lower-cased; empty without ``://``."""
    return lower_ascii(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")))


def path_of(url: Column) -> Column:
    """Path of a URL up to its query or fragment; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _domains(host: Column) -> Column:
    """``host`` and every domain above it."""
    labels = F.split(host, r"\.")
    return F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))


def match_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """(host, path, rule, verdict) for the distinct ``urls`` (host, path) that a rule fits.

    A rule (host, path, verdict) fits its host and all subdomains if the path
    starts with the rule's; the longest rule wins, of equally long ones the
    first by code point.
    """
    named = rules.select(F.col("host").alias("domain"), F.col("path").alias("prefix"), "verdict", F.concat("host", "path").alias("rule"))
    if named.count() <= BROADCAST_ROWS:
        named = F.broadcast(named)
    fitting = urls.distinct().withColumn("domain", F.explode(_domains(F.col("host")))).join(named, "domain").filter(F.startswith("path", "prefix"))
    best = F.min(F.struct(-F.length("rule"), "rule", "verdict")).alias("best")
    return fitting.groupBy("host", "path").agg(best).select("host", "path", "best.rule", "best.verdict")


def host_links(pages: DataFrame) -> DataFrame:
    """(source, target, weight): links between hosts in ``pages`` (host, html).

    Besides the hyperlinks to other hosts, a host and the domain above it link
    to each other, down to two labels.
    """
    hrefs = F.regexp_extract_all(F.coalesce("html", F.lit("")), F.lit(r"""(?i)href\s*=\s*["']?((?:https?:)?//[^"'\s>]++)"""), F.lit(1))
    linked = pages.select("host", F.explode(hrefs).alias("href")).select(
        F.col("host").alias("source"), host_of(F.regexp_replace("href", "^//", "http://")).alias("target")
    )
    domains = F.filter(_domains(F.col("host")), lambda d: F.contains(d, F.lit(".")))
    hosts = pages.select("host").union(linked.select("target")).distinct()
    steps = hosts.select(domains.alias("d")).filter("size(d) > 1").select(F.explode(F.expr("transform(sequence(1, size(d) - 1), i -> struct(d[i - 1] AS low, d[i] AS high))")).alias("s")).select("s.low", "s.high").distinct()
    every = linked.union(steps.select("low", "high")).union(steps.select("high", "low"))
    return every.filter("source != target AND source != '' AND target != ''").groupBy("source", "target").agg(F.count(F.lit(1)).alias("weight"))


def spread(seeds: DataFrame, links: DataFrame, tolerance: float = TOLERANCE) -> DataFrame:
    """Personalised PageRank: (kind, host, score) from ``seeds`` (kind, host, weight) over ``links`` (kind, source, target, weight).

    Ends when ``ROUNDS`` rounds change all scores together by less than
    ``tolerance``.  Hosts so far from every seed that their score would be
    smaller still may get none.
    """
    total = seeds.groupBy("kind").agg(F.sum("weight").alias("total"))
    start = written(seeds.join(F.broadcast(total), "kind").select("kind", "host", (F.col("weight") / F.col("total")).alias("score")), "trust-seeds")
    out = written(links.groupBy("kind", "source").agg(F.sum("weight").alias("out")), "trust-degrees")
    shares = written(links.join(out, ["kind", "source"]).select("kind", F.col("source").alias("host"), "target", (F.col("weight") / F.col("out")).alias("share")), "trust-links")
    tasks = 1 + shares.count() // TASK_LINKS
    kept = start.withColumn("score", F.col("score") * (1 - DAMPING))
    # Every round is a small job that reads what the last one wrote; tables are deleted once no later round needs them.
    folder = work_dir(seeds.sparkSession, f"trust-scores-{uuid.uuid4().hex}")

    def stored(scores: DataFrame, turn: int) -> DataFrame:
        path = os.path.join(folder, str(turn))
        scores.write.parquet(path)
        return seeds.sparkSession.read.schema(scores.schema).parquet(path)

    scores = looked_at = stored(start, 0)
    for turn in count(1):
        moved = scores.join(shares, ["kind", "host"]).select("kind", F.col("target").alias("host"), (F.col("score") * F.col("share") * DAMPING).alias("score"))
        scores = stored(moved.union(kept).groupBy("kind", "host").agg(F.sum("score").alias("score")).coalesce(tasks), turn)
        if (turn - 1) % ROUNDS:
            delete_folder(seeds.sparkSession, os.path.join(folder, str(turn - 1)))
        if turn % ROUNDS == 0:
            both = scores.union(looked_at.withColumn("score", -F.col("score"))).groupBy("kind", "host").agg(F.sum("score").alias("change"))
            change = both.agg(F.coalesce(F.sum(F.abs("change")), F.lit(0.0))).first()[0]
            delete_folder(seeds.sparkSession, os.path.join(folder, str(turn - ROUNDS)))
            looked_at = scores
            if change < tolerance:
                return scores


def judge(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """page_id, host, path, rule, verdict and distrust for every row of ``pages`` (page_id, url, html).

    ``rules`` holds (host, path, verdict), the verdict ``allow`` or ``block``.
    ``rule`` is host and path of the rule that fits, else null; then the host's
    share of distrust decides.  Hosts that neither trust nor distrust reaches,
    and URLs that are null or have no host, are allowed.
    """
    placed = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    ruled = written(match_rules(placed.select("host", "path"), rules), "ruled-urls")
    judged = placed.join(ruled, ["host", "path"], "left")
    kind = F.when(F.col("verdict") == "allow", "trust").otherwise("distrust").alias("kind")
    seeds = judged.filter("verdict IS NOT NULL").groupBy(kind, "host").agg(F.count(F.lit(1)).alias("weight"))
    links = written(host_links(pages.select(host_of(F.col("url")).alias("host"), "html")), "host-links")
    both_ways = links.select(F.lit("trust").alias("kind"), "source", "target", "weight").union(links.select(F.lit("distrust"), "target", "source", "weight"))
    scores = spread(seeds, both_ways).groupBy("host").agg(*[F.coalesce(F.sum(F.when(F.col("kind") == k, F.col("score"))), F.lit(0.0)).alias(k) for k in ("trust", "distrust")])
    hosts = written(scores.select("host", F.try_divide("distrust", F.col("trust") + F.col("distrust")).alias("distrust")), "host-distrust")
    by_host = F.when(F.col("distrust") >= BLOCK_FROM, "block").otherwise("allow")
    return judged.join(hosts, "host", "left").select("page_id", "host", "path", "rule", F.coalesce("verdict", by_host).alias("verdict"), "distrust")
