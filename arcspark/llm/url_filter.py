"""Allow or block pages by URL rules, and other hosts by what the host graph says of them.

Trust flows from allowed hosts along links (personalised PageRank). Distrust
flows from blocked hosts against the links: who links to bad hosts is suspect, as far as
its links lead there. One bad link among hundreds says little, the only link much.
A host whose distrust outweighs its trust is blocked.

Hosts are linked by the hyperlinks between their pages, and every host links to
the domain it belongs to. So a bad domain taints its subdomains, but a bad
subdomain does not taint its neighbours.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arcspark.session import checkpoint_root

#: Less distrust than this blocks no host; a host that links to a blocked one only has 0.13.
LEAST_DISTRUST = 0.002
#: ``(verdict, host and path)``: a rule fits its host and all subdomains, for paths that start with its path.
RULES = (("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/"))
_URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"
_LINK = r"""(?i)<a\s[^>]*?href\s*=\s*["']?\s*(?:[a-z][a-z0-9+.-]*:)?//([^/?#"'\s>]+)"""


def _lower(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, in lower case; else empty."""
    return F.coalesce(_lower(F.regexp_extract(url, _URL, 1)), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; else empty."""
    return F.coalesce(F.regexp_extract(url, _URL, 2), F.lit(""))


def matching_rule(host: Column, path: Column, rules=RULES) -> Column:
    """The longest rule that fits, as a struct of ``rule`` and ``verdict``; null if none does."""
    fits = []
    for verdict, rule in sorted(rules, key=lambda r: (-len(r[1]), r)):
        name, slash, start = rule.partition("/")
        on_host = (host == name) | host.endswith(f".{name}")
        fits.append(F.when(on_host & path.startswith(slash + start), F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))))
    return F.coalesce(*fits, F.lit(None).cast("struct<rule: string, verdict: string>"))


def host_links(pages: DataFrame) -> DataFrame:
    """Links between hosts with their number: ``source, target, n``, for pages with ``host`` and ``html``.

    Links are counted per task before the shuffle, so a busy host adds few rows.
    """
    linked = F.transform(F.regexp_extract_all(F.coalesce("html", F.lit("")), F.lit(_LINK), F.lit(1)), _lower)
    hyperlinks = pages.select("host", F.explode(linked).alias("target")).groupBy(F.col("host").alias("source"), "target").agg(F.count(F.lit(1)).alias("n"))
    names = pages.select("host").union(hyperlinks.select("target")).distinct()
    labels = F.split("host", r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.greatest(F.size(labels) - 1, F.lit(1))), lambda k: F.array_join(F.slice(labels, k, F.size(labels)), "."))
    steps = names.select(F.explode(F.arrays_zip(domains.alias("host"), F.slice(domains, 2, F.size(labels)).alias("parent"))).alias("step"))
    family = steps.select("step.host", "step.parent").where("parent is not null").distinct()
    kin = family.select(F.col("host").alias("source"), F.col("parent").alias("target"), F.lit(1).cast("long").alias("n"))
    return hyperlinks.unionByName(kin).where("source <> target and source <> '' and target <> ''").groupBy("source", "target").agg(F.sum("n").alias("n"))


def propagate(links: DataFrame, seeds: DataFrame, damping: float = 0.85, settled: float = 1e-5) -> DataFrame:
    """Trust and distrust per host: ``host, trust, distrust``.

    ``seeds`` has ``host, trust, distrust``, 0 or 1. A link's share is its part of all links
    of its source. Trust goes to linked hosts by that share; a source takes the distrust
    of its targets by the same share, so its distrust is that of a reader who follows its
    links at random. Both run in one table. Rounds go on until four of them reach
    no further host and change no value by more than ``settled``.
    """
    checkpoint_root(links.sparkSession)
    out = links.groupBy("source").agg(F.sum("n").alias("total"))
    shares = links.join(out, "source").select("source", "target", (F.col("n") / F.col("total")).alias("share"))
    ways = shares.select(F.lit(True).alias("good"), "source", "target", "share").union(shares.select(F.lit(False), "target", "source", "share")).checkpoint()
    start = seeds.select(F.lit(True).alias("good"), "host", F.col("trust").alias("value")).union(
        seeds.select(F.lit(False), "host", "distrust")
    ).where("value > 0").checkpoint()
    rank = start
    moving = True
    while moving:
        before = rank.select("good", "host", F.col("value").alias("old"))
        for _ in range(4):
            passed = ways.join(rank.withColumnRenamed("host", "source"), ["good", "source"]).select("good", F.col("target").alias("host"), (F.col("value") * F.col("share") * damping).alias("value"))
            rank = passed.union(start.withColumn("value", F.col("value") * (1 - damping))).groupBy("good", "host").agg(F.sum("value").alias("value"))
        rank = rank.checkpoint()
        change = F.max(F.abs(F.col("value") - F.coalesce("old", F.lit(0.0))))
        moved = rank.join(before, ["good", "host"], "left").agg(change.alias("change"), F.count_if(F.col("old").isNull()).alias("reached")).first()
        moving = moved["reached"] > 0 or (moved["change"] or 0) > settled
    value = lambda good: F.coalesce(F.sum(F.when(F.col("good") == F.lit(good), F.col("value"))), F.lit(0.0))
    return rank.groupBy("host").agg(value(True).alias("trust"), value(False).alias("distrust"))


def judge(pages: DataFrame, url: str = "url", html: str = "html", key: str = "page_id", rules=RULES, tolerance: float = 1.0) -> DataFrame:
    """Verdict per page: the longest fitting rule's, else ``block`` if distrust exceeds ``tolerance`` times trust and ``LEAST_DISTRUST``.

    Seeds are the hosts most of whose pages the rules judge one way. Returns the key, ``host``, ``path``, ``rule``, ``verdict``, ``trust`` and
    ``distrust``. A URL that is null or has no ``://`` has an empty host and path;
    no rule fits it and it is allowed, as are hosts that nothing reaches.
    """
    address = F.col(url)
    read = pages.select(F.col(key).alias("key"), url_host(address).alias("host"), url_path(address).alias("path"), F.col(html).alias("html"))
    judged = read.withColumn("match", matching_rule(F.col("host"), F.col("path"), rules))
    most = lambda verdict: F.count_if(F.col("match.verdict") == verdict)
    weight = lambda verdict: (2 * most(verdict) > F.count(F.lit(1))).cast("double")
    seeds = judged.groupBy("host").agg(weight("allow").alias("trust"), weight("block").alias("distrust"))
    hosts = propagate(host_links(read), seeds)
    trust, distrust = F.coalesce("trust", F.lit(0.0)), F.coalesce("distrust", F.lit(0.0))
    by_graph = F.when(distrust > F.greatest(tolerance * trust, F.lit(LEAST_DISTRUST)), "block").otherwise("allow")
    return judged.drop("html").join(hosts, "host", "left").select(
        F.col("key").alias(key), "host", "path", F.col("match.rule").alias("rule"), F.coalesce("match.verdict", by_graph).alias("verdict"), trust.alias("trust"), distrust.alias("distrust")
    )


def page_verdicts(spark, tables_dir: str) -> DataFrame:
    """Allow or block every page, by the rules or by its host's standing in the host graph."""
    return judge(spark.read.parquet(f"{tables_dir}/pages.parquet"))
