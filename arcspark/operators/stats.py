"""Counters of replay, index crawl and export, and coverage summaries.

Every counter is a hash aggregate with map-side partial counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arcspark.functions.urls import url_host
from arcspark.operators.captures import drop_revisits

CRAWL_COUNTERS = {
    "off_site": "crawl_skip/off_site",
    "filtered": "crawl_skip/filtered",
    "blacklisted": "crawl_skip/blacklisted",
    "start_request": "start_request_count",
}


def replay_stats(replayed: DataFrame) -> DataFrame:
    """Requests per spider and outcome."""
    return replayed.groupBy("spider", "outcome").agg(F.count(F.lit(1)).alias("n"))


def crawl_stats(classified: DataFrame) -> DataFrame:
    """Index-crawl counters per spider: crawl_skip/<reason> and start_request_count."""
    mapping = F.create_map(*[F.lit(x) for kv in CRAWL_COUNTERS.items() for x in kv])
    return classified.groupBy("spider", mapping[F.col("outcome")].alias("counter")).agg(F.count(F.lit(1)).alias("n"))


def export_stats(events: DataFrame) -> DataFrame:
    """Exporter counters per spider: responses and requests written, responses per status.

    One aggregate per (spider, status), then the three counter kinds are
    derived from it, so the events are scanned and shuffled once.
    """
    per_status = events.groupBy("spider", "status").agg(F.count(F.lit(1)).alias("n"))
    written = per_status.groupBy("spider").agg(F.sum("n").alias("n"))
    return (
        written.select("spider", F.lit("exporter/response_written").alias("counter"), "n")
        .unionByName(written.select("spider", F.lit("exporter/request_written").alias("counter"), "n"))
        .unionByName(
            per_status.select(
                "spider",
                F.concat(F.lit("exporter/writer_status_count/"), F.col("status").cast("string")).alias("counter"),
                "n",
            )
        )
        .select("spider", "counter", F.col("n").cast("bigint").alias("n"))
    )


def month_of(ts) -> F.Column:
    """First instant of the UTC month of a timestamp."""
    return F.date_trunc("month", ts)


def capture_timeline(captures: DataFrame) -> DataFrame:
    """Usable captures per host and month: captures, distinct urls, distinct archives."""
    usable = drop_revisits(captures)
    return usable.groupBy(
        url_host(F.col("url")).alias("host"), month_of(F.col("capture_ts")).alias("month")
    ).agg(
        F.count(F.lit(1)).alias("n_captures"),
        F.count_distinct("url").alias("n_urls"),
        F.count_distinct("archive_uri").alias("n_archives"),
    )


def approx_distinct_urls(captures: DataFrame, spider_col, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct urls per spider and month (HyperLogLog++, relative error ~rsd)."""
    return captures.groupBy(spider_col.alias("spider"), month_of(F.col("capture_ts")).alias("month")).agg(
        F.approx_count_distinct("url", rsd).alias("n_urls")
    )
