"""Crawl rules of a collection applied to requests and captures.

A collection row holds a spider's rules: ``allowed_domains`` (exact host
names), ``archive_regexp`` (captures must contain a match, index crawl only)
and ``blacklist_regexp`` (requests and captures must not contain a match).
Null or empty rules mean "no rule".
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arcspark.functions.urls import url_host

SKIP_FLAG = "wacz_crawl_skip"
START_FLAG = "wacz_start_request"

RULE_COLUMNS = ("spider", "allowed_domains", "archive_regexp", "blacklist_regexp", "crawl_from_index")


def per_spider(collections: DataFrame) -> DataFrame:
    """One settings row per spider, so joins on the spider never multiply rows.

    Collection names are unique, spider names need not be; when several
    collections name the same spider, the one with the smallest collection
    name is used.
    """
    best = F.min_by(F.struct(*collections.columns), F.col("collection"))
    return collections.groupBy("spider").agg(best.alias("_c")).select("_c.*")


def settings(collections: DataFrame, columns=RULE_COLUMNS) -> DataFrame:
    """The per-spider rule columns."""
    return per_spider(collections).select(*columns)


def storage_roots(collections: DataFrame) -> list[str]:
    """Storage roots below which the first folder names the spider.

    From each collection's export template: the text before ``{spider}``, or
    before the spider's own name as a folder. Only the different roots reach the driver.
    """
    template, name = F.coalesce("export_uri", F.lit("")), F.concat(F.lit("/"), F.nullif(F.col("spider"), F.lit("")), F.lit("/"))
    before = lambda mark: F.substring(template, F.lit(1), F.call_function("instr", template, mark) - 1)
    root = F.when(template.contains("{spider}"), before(F.lit("{spider}"))).when(F.contains(template, name), F.concat(before(name), F.lit("/")))
    roots = [r["root"] for r in collections.select(root.alias("root")).where("root is not null").distinct().collect()]
    return sorted(roots, key=lambda r: (-len(r), r))


def spider_of(uri: Column, roots: list[str]) -> Column:
    """First folder of an archive URI below one of the storage roots; null when none."""
    if not roots:
        return F.lit(None).cast("string")
    alternatives = "|".join(r"\Q" + r + r"\E" for r in roots)
    folder = F.regexp_extract(uri, rf"^(?:{alternatives})([^/]+)/", 1)
    return F.when(folder != "", folder)


def _rule_set(rule: Column) -> Column:
    return rule.isNotNull() & (rule != "")


def off_site(host: Column, allowed: Column) -> Column:
    """Allowed domains given (non-empty) and host not exactly one of them; null host is off-site."""
    has_rule = F.coalesce(F.size(allowed) > 0, F.lit(False))
    listed = F.coalesce(F.array_contains(allowed, host), F.lit(False))
    return has_rule & ~listed


def _found(url: Column, pattern: Column) -> Column:
    """True where the pattern matches anywhere in the url. A pattern is compiled once for all successive rows that share it."""
    return F.regexp_instr(url, pattern) > 0


def filtered(url: Column, archive_regexp: Column) -> Column:
    """Pattern set and not found anywhere in the url (a null url is not filtered)."""
    return F.coalesce(_rule_set(archive_regexp) & ~_found(url, archive_regexp), F.lit(False))


def blacklisted(url: Column, blacklist_regexp: Column) -> Column:
    """Pattern set and found anywhere in the url."""
    return F.coalesce(_rule_set(blacklist_regexp) & _found(url, blacklist_regexp), F.lit(False))


def crawl_skip(flags: Column) -> Column:
    """The request carries the exact flag ``wacz_crawl_skip``."""
    return F.coalesce(F.array_contains(flags, SKIP_FLAG), F.lit(False))


def with_rules(df: DataFrame, collections: DataFrame, spider_col: str = "spider") -> DataFrame:
    """Attach the spider's rule columns (left join on the spider name)."""
    rules = settings(collections).withColumnRenamed("spider", "_rule_spider")
    return df.join(rules, df[spider_col] == rules["_rule_spider"], "left").drop("_rule_spider")


def capture_rules(captures: DataFrame, collections: DataFrame, roots: list[str]) -> DataFrame:
    """Captures with spider, host (of the url) and the three rule booleans."""
    kept = [c for c in captures.columns if c not in ("host", "spider")]
    with_spider = captures.select(*kept, spider_of(F.col("archive_uri"), roots).alias("spider"))
    ruled = with_rules(with_spider, collections)
    return ruled.select(
        *kept,
        "spider",
        "crawl_from_index",
        url_host(F.col("url")).alias("host"),
        (F.col("url").isNull() | off_site(url_host(F.col("url")), F.col("allowed_domains"))).alias("off_site"),
        filtered(F.col("url"), F.col("archive_regexp")).alias("filtered"),
        blacklisted(F.col("url"), F.col("blacklist_regexp")).alias("blacklisted"),
    )


def classify_captures(ruled: DataFrame) -> Column:
    """Index-crawl outcome of a ruled capture; the first reason wins."""
    return (
        F.when(F.col("off_site"), F.lit("off_site"))
        .when(F.col("filtered"), F.lit("filtered"))
        .when(F.col("blacklisted"), F.lit("blacklisted"))
        .otherwise(F.lit("start_request"))
    )


def classify_requests(requests: DataFrame, collections: DataFrame) -> DataFrame:
    """Requests with ``outcome``: crawl_skip, off_site, blacklisted or pass (first wins)."""
    ruled = with_rules(requests, collections)
    host = url_host(F.col("url"))
    outcome = (
        F.when(crawl_skip(F.col("flags")), F.lit("crawl_skip"))
        .when(off_site(host, F.col("allowed_domains")), F.lit("off_site"))
        .when(blacklisted(F.col("url"), F.col("blacklist_regexp")), F.lit("blacklisted"))
        .otherwise(F.lit("pass"))
    )
    return ruled.select(*requests.columns, outcome.alias("outcome"))


def request_for_capture(captures: DataFrame) -> DataFrame:
    """Crawl requests built from captures: url, method (index data or GET), start flag, no dedupe."""
    return captures.select(
        "archive_uri",
        "line_no",
        "url",
        F.coalesce(F.col("method"), F.lit("GET")).alias("method"),
        F.array(F.lit(START_FLAG)).alias("flags"),
        F.lit(True).alias("dont_filter"),
    )
