"""Judge urls by rules, and by links from trusted and to blocked hosts where no rule fits.

Trust starts at hosts with allowed pages and follows links. Distrust starts at
hosts with blocked pages and follows links backwards, to those that link to
them. Both are personalised PageRank scores over the edges between hosts.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callscope.runtime import write_and_read

DAMPING = 0.85
ROUNDS = 20
TOLERANCE = 0.01
BLOCK_SHARE = 0.5

_LINK = r"""(?i)\b(?:href|src)\s*=\s*["']?\s*(?:[a-z][a-z0-9+.-]*:)?//([^/?#"'\s>]+)"""


def host_of(url: Column | str) -> Column:
    """The text after the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z lower-cased; else empty."""
    host = F.regexp_extract(url, r"://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column | str) -> Column:
    """What follows the host, up to ``?`` or ``#``; else empty."""
    return F.coalesce(F.regexp_extract(url, r"://[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """(host, path, rule, verdict) of the longest rule that fits each distinct host and path.

    ``rules`` holds (rule, verdict), where a rule is a host with a path, like
    ``net/``. It fits its host and all subdomains if the path begins with the
    rule's. Rules are found by a join on the host and the domains above it.
    """
    rules = rules.select("rule", "verdict", F.substring_index("rule", "/", 1).alias("domain"),
                         F.expr("substr(rule, instr(rule, '/'))").alias("start"))
    labels = F.split("host", r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)),
                          lambda k: F.array_join(F.slice(labels, k, F.size(labels)), "."))
    return (urls.select("host", "path").distinct().withColumn("domain", F.explode(domains)).join(rules, "domain")
            .where(F.col("path").startswith(F.col("start"))).groupBy("host", "path")
            .agg(F.max(F.struct(F.char_length("rule").alias("size"), "rule", "verdict")).alias("best"))
            .select("host", "path", "best.rule", "best.verdict"))


def host_edges(pages: DataFrame) -> DataFrame:
    """(source, target, links): pages of one host that link to another host, from (host, html)."""
    targets = F.array_distinct(F.regexp_extract_all("html", F.lit(_LINK), F.lit(1)))
    return (pages.where("host <> ''").select(F.col("host").alias("source"), F.explode(targets).alias("target"))
            .withColumn("target", F.lower(F.regexp_replace("target", r"^[^@]*@", "")))
            .where("source <> target").groupBy("source", "target").agg(F.count("*").alias("links")))


def spread_scores(edges: DataFrame, seeds: DataFrame) -> DataFrame:
    """(host, trust, distrust) of every host that either score reaches.

    ``seeds`` holds (host, kind, score) with kind ``trust`` or ``distrust``.
    Each round passes the last round's scores on, damped; their sum is the
    PageRank vector up to a factor, as hosts without links return to the
    seeds. Scores of a kind add up to 1.
    """
    forward = edges.select(F.lit("trust").alias("kind"), F.col("source").alias("host"), F.col("target").alias("to"), "links")
    backward = edges.select(F.lit("distrust").alias("kind"), F.col("target").alias("host"), F.col("source").alias("to"), "links")
    steps = forward.unionByName(backward)
    totals = steps.groupBy("kind", "host").agg(F.sum("links").alias("all_links"))
    steps = write_and_read(steps.join(totals, ["kind", "host"])
                           .select("kind", "host", "to", (F.col("links") / F.col("all_links")).alias("share")), "host-steps")
    all_seeds = seeds.groupBy("kind").agg(F.sum("score").alias("total"))
    term = write_and_read(seeds.join(all_seeds, "kind").where("total > 0")
                          .select("host", "kind", (F.col("score") / F.col("total")).alias("score")), "host-scores")
    terms = [term]
    for _ in range(ROUNDS):
        term = write_and_read(term.join(steps, ["kind", "host"])
                              .groupBy(F.col("to").alias("host"), "kind")
                              .agg((F.sum(F.col("score") * F.col("share")) * DAMPING).alias("score")), "host-scores")
        if (term.agg(F.sum("score")).first()[0] or 0) < TOLERANCE:
            break
        terms.append(term)
    scores = reduce(DataFrame.unionByName, terms).groupBy("host").pivot("kind", ["trust", "distrust"]).sum("score")
    sums = scores.agg(F.sum("trust").alias("all_trust"), F.sum("distrust").alias("all_distrust"))
    return scores.join(F.broadcast(sums)).select(
        "host", F.coalesce(F.col("trust") / F.col("all_trust"), F.lit(0.0)).alias("trust"),
        F.coalesce(F.col("distrust") / F.col("all_distrust"), F.lit(0.0)).alias("distrust"))


def judge_urls(pages: DataFrame, rules: DataFrame, block_share: float = BLOCK_SHARE) -> DataFrame:
    """Allow or block every page: by the longest fitting rule, else by its host's links.

    ``pages`` needs (page_id, url, html), ``rules`` (rule, verdict ``allow`` or
    ``block``). Returns page_id, host, path, rule (null where none fits) and
    verdict. Without a rule, a host is blocked if distrust makes up more than
    ``block_share`` of its two scores; hosts that neither reaches are allowed.
    Null urls and urls without ``://`` have an empty host and path and are
    allowed. Repeated rows are judged alike; null html has no links.
    """
    placed = pages.select("page_id", host_of("url").alias("host"), path_of("url").alias("path"))
    ruled = write_and_read(fitting_rules(placed, rules), "ruled-urls")
    kinds = F.when(F.col("verdict") == "allow", "trust").otherwise("distrust")
    counted = placed.groupBy("host", "path").agg(F.count("*").alias("pages"))
    seeds = (counted.join(ruled, ["host", "path"]).where("host <> ''")
             .groupBy("host", kinds.alias("kind")).agg(F.sum("pages").cast("double").alias("score")))
    scores = spread_scores(host_edges(pages.select(host_of("url").alias("host"), "html")), seeds)
    blocked = F.col("distrust") > block_share * (F.col("trust") + F.col("distrust"))
    hosts = scores.select("host", F.when(blocked, "block").otherwise("allow").alias("by_links"))
    return (placed.join(ruled, ["host", "path"], "left").join(hosts, "host", "left")
            .select("page_id", "host", "path", "rule", F.coalesce("verdict", "by_links", F.lit("allow")).alias("verdict")))
