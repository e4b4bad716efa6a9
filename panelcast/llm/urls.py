"""URL filtering: host and path rules first, then trust and distrust spread over links between hosts.

Hosts whose pages the rules allow are trusted seeds, hosts whose pages they block are blocked seeds, each in
proportion to the share of their pages so judged. Trust follows links (personalised PageRank); distrust runs
against them, to hosts that link to blocked ones. Distrust is divided by the linking host's own links, so it says how much of
a host's linking leads to blocked hosts, however many others link there too. A page that no rule fits gets its host's
verdict.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.session import cut_lineage

DAMPING = 0.85
# Scores are settled once no host gains this much in a round.
LEAST_GAIN = 1e-4
ROUNDS_PER_CHECKPOINT = 5
BLOCK_SCORE = 0.5
LINK = r"""(?i)<a\s[^>]*?href\s*=\s*["']?\s*(?:https?:)?//([^/"'?#\s>]+)"""
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """What stands after the first ``://``: the host, lower-cased, and the path; both empty without it."""
    at = F.coalesce(F.instr(url, "://"), F.lit(0))
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    return (F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), UPPER, LOWER),
            F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1))


def _suffixes(host: Column) -> Column:
    """The host and every domain above it."""
    parts = F.split(host, r"\.")
    return F.transform(parts, lambda _, i: F.array_join(F.slice(parts, i + 1, F.size(parts)), "."))


def rules_by_host(hosts: DataFrame, rules: DataFrame) -> DataFrame:
    """For each ``host`` that a rule fits: its ``rules``, longest first."""
    fits = hosts.select("host", F.explode(_suffixes(F.col("host"))).alias("domain")).join(
        rules.select(F.col("rule_host").alias("domain"), "rule_path", "verdict"), "domain")
    name = F.concat("domain", "rule_path")
    return fits.groupBy("host").agg(F.sort_array(F.collect_set(F.struct(
        F.length(name).alias("length"), name.alias("rule"), F.col("rule_path").alias("path"), "verdict")),
        asc=False).alias("rules"))


def host_links(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """Links between different hosts, ``src`` to ``dst`` with the number of links ``n``, from pages with a ``host``."""
    target = F.explode(F.regexp_extract_all(F.coalesce(html_col, F.lit("")), F.lit(LINK), F.lit(1)))
    return pages.select(F.col("host").alias("src"), target.alias("dst")).withColumn(
        "dst", F.translate("dst", UPPER, LOWER)).where("src != '' AND src != dst").groupBy("src", "dst").agg(
        F.count("*").alias("n"))


def spread_scores(links: DataFrame, seeds: DataFrame, damping: float = DAMPING, least_gain: float = LEAST_GAIN) -> DataFrame:
    """``host``, ``trust`` and ``distrust``, where 1 is what a seed with all its pages judged gives itself.

    ``seeds`` has ``host``, ``trusted`` and ``blocked``, each 0 to 1. In every round hosts pass on what they gained in the one
    before, until no gain reaches ``least_gain``; with a ``damping`` below 1 gains always die out. A trusted seed
    keeps the distrust that reaches it to itself: a link to a trusted host is no fault.
    """
    own = links.groupBy("src").agg(F.sum("n").alias("own")).withColumnRenamed("src", "host")
    shares = links.join(own, F.col("src") == F.col("host")).withColumn("share", F.col("n") / F.col("own"))
    edges = cut_lineage(shares.select(F.lit("trust").alias("kind"), F.col("src").alias("giver"), F.col("dst").alias("taker"), "share").union(
        shares.select(F.lit("distrust"), "dst", "src", "share")).join(
        seeds.select(F.col("host").alias("taker"), "trusted"), "taker", "left").withColumn(
        "onward", F.when(F.col("kind") == "distrust", 1 - F.coalesce("trusted", F.lit(0.0))).otherwise(1.0)).drop("trusted"))
    scores = cut_lineage(seeds.select("host", F.explode(F.create_map(
        F.lit("trust"), "trusted", F.lit("distrust"), "blocked")).alias("kind", "score")).where("score > 0").withColumn(
        "gain", F.col("score")))
    settled = edges.isEmpty()
    while not settled:
        for _ in range(ROUNDS_PER_CHECKPOINT):
            gain = F.col("share") * F.col("gain") * damping
            passed = edges.join(scores.where("gain > 0").withColumnRenamed("host", "giver"), ["kind", "giver"]).select(
                F.col("taker").alias("host"), "kind", gain.alias("score"), (gain * F.col("onward")).alias("gain"))
            scores = scores.select("host", "kind", "score", F.lit(0.0).alias("gain")).union(passed).groupBy("host", "kind").agg(
                F.sum("score").alias("score"), F.sum("gain").alias("gain"))
        scores = cut_lineage(scores)
        settled = scores.where(F.col("gain") >= least_gain).isEmpty()
    return scores.groupBy("host").agg(*[
        F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col("score"))), F.lit(0.0)).alias(kind)
        for kind in ("trust", "distrust")])


def filter_urls(pages: DataFrame, rules: list[tuple[str, str]], id_col: str = "page_id", url_col: str = "url",
                html_col: str = "html", block_score: float = BLOCK_SCORE) -> DataFrame:
    """One row per page: id, ``host``, ``path``, ``rule`` (or null) and ``verdict`` (``allow`` or ``block``).

    ``rules`` are pairs of a verdict and ``host/path``. A rule fits its host and all subdomains where the page's path
    starts with the rule's; the longest one decides. Other pages are blocked when their host's distrust is
    above its trust and at least ``block_score``. A page whose url is null or has no ``://`` is allowed.
    Repeated rows get equal results; an empty table gives an empty one.
    """
    spark = pages.sparkSession
    host, path = host_and_path(F.col(url_col))
    own = pages.select(F.col(id_col).alias("id"), host.alias("host"), path.alias("path"), F.col(html_col).alias("html"))
    listed = spark.createDataFrame(
        [(h.lower(), slash + p, verdict) for verdict, rule in rules for h, slash, p in [rule.partition("/")]],
        "rule_host string, rule_path string, verdict string")
    # One row for each host; Spark sees its true size and chooses the join by it.
    by_host = cut_lineage(rules_by_host(own.select("host").distinct(), listed))
    first = F.get(F.filter("rules", lambda r: F.startswith(F.col("path"), r["path"])), F.lit(0))
    judged = own.select("id", "host", "path").join(by_host, "host", "left").withColumn("first", first).select(
        "id", "host", "path", F.col("first.rule").alias("rule"), F.col("first.verdict").alias("ruled"))
    judged = cut_lineage(judged)
    seeds = judged.where("host != ''").groupBy("host").agg(*[
        F.avg(F.when(F.col("ruled") == verdict, 1.0).otherwise(0.0)).alias(name)
        for verdict, name in (("allow", "trusted"), ("block", "blocked"))])
    scores = spread_scores(cut_lineage(host_links(own)), seeds)
    blocked = scores.where((F.col("distrust") > F.col("trust")) & (F.col("distrust") >= block_score)).select(
        F.col("host").alias("blocked_host"))
    return judged.join(blocked, F.col("host") == F.col("blocked_host"), "left").select(
        F.col("id").alias(id_col), "host", "path", "rule", F.coalesce(
            "ruled", F.when(F.col("blocked_host").isNotNull(), "block").otherwise("allow")).alias("verdict"))
