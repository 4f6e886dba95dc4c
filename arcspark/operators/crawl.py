"""Crawling the archives by following next-page links, round by round.

A round is a set of URLs, each with the spider whose rules apply. Each
round is replayed against the per-URL answers (:mod:`arcspark.operators.replay`),
the hits are joined to the next-page links of their records, and the link
targets never seen in an earlier round form the next round. The crawl ends
when a round is empty.

Every round is written (``{out}/rounds/depth=N``) and read back, so the plan
of a round never grows with the number of rounds before it, and a lost
executor recomputes at most one round. The driver only decides whether the
next round is empty; no URL passes through it.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arcspark.functions import html, http
from arcspark.operators import replay as rp

def _answered(requests: DataFrame, collections: DataFrame, answers: DataFrame) -> DataFrame:
    """Requests replayed against only the answers of their own URLs."""
    return rp.replay_against(requests, collections, answers.join(requests.select("url"), "url", "left_semi"))


def _replay_round(frontier: DataFrame, collections: DataFrame, answers: DataFrame, depth: int) -> DataFrame:
    replayed = _answered(frontier.select("url", "spider", "flags"), collections, answers)
    return replayed.select(
        "url", "spider", "outcome", "wacz_uri", "warc_file", "record_offset",
        F.lit(depth).cast("bigint").alias("depth"),
    )


def _next_round(done: DataFrame, links: DataFrame, seen: DataFrame) -> DataFrame:
    """Link targets of this round's hits that no earlier round reached; spider of the first parent URL."""
    hits = done.where(F.col("outcome") == "hit")
    cond = (
        (hits["wacz_uri"] == links["archive_uri"])
        & (hits["warc_file"] == links["warc_file"])
        & (hits["record_offset"] == links["offset"])
    )
    targets = hits.join(links, cond).select(F.col("next_url").alias("url"), "spider", hits["url"].alias("_parent"))
    candidates = (
        targets.where(F.col("url").isNotNull())
        .groupBy("url")
        .agg(F.min_by("spider", "_parent").alias("spider"))
    )
    fresh = candidates.join(seen, "url", "left_anti")
    return fresh.select("url", "spider", F.lit(None).cast("array<string>").alias("flags"))


def follow_links(
    spark: SparkSession,
    start: DataFrame,
    collections: DataFrame,
    answers: DataFrame,
    links: DataFrame,
    out: str,
) -> DataFrame:
    """Crawl from ``start`` (url, spider, flags; one row per url) until no new URL appears.

    ``answers`` is :func:`arcspark.operators.replay.answers_by_url`;
    ``links`` has ``archive_uri, warc_file, offset, next_url`` per page.
    Returns one row per URL reached: ``url, spider, depth`` (first round)
    and ``outcome`` of its replay.
    """
    frontier = start
    depth = 0
    while True:
        _replay_round(frontier, collections, answers, depth).write.mode("overwrite").parquet(
            f"{out}/rounds/depth={depth}"
        )
        rounds = spark.read.parquet(f"{out}/rounds")
        done = rounds.where(F.col("depth") == depth)
        nxt = _next_round(done, links, rounds.select("url"))
        nxt.write.mode("overwrite").parquet(f"{out}/frontier/depth={depth + 1}")
        frontier = spark.read.parquet(f"{out}/frontier/depth={depth + 1}")
        if frontier.isEmpty():
            break
        depth += 1
    return spark.read.parquet(f"{out}/rounds").select(
        "url", "spider", F.col("depth").cast("bigint").alias("depth"), "outcome"
    )


REDIRECTS = (301, 302, 303, 307, 308)


def redirects(answers: DataFrame, records: DataFrame) -> DataFrame:
    """Where the answers that redirect lead: ``url`` and the absolute ``next_url``."""
    location = http.last_header(F.col("payload"), "Location")
    moved = records.where(http.status_fields(F.col("payload"))["status"].isin(*REDIRECTS)).select(
        F.col("archive_uri").alias("_ra"), F.col("warc_file").alias("_rf"), F.col("offset").alias("_ro"), location.alias("location")
    ).where("location is not null")

    @F.pandas_udf("string")
    def resolved(base: pd.Series, href: pd.Series) -> pd.Series:
        return pd.Series([html.resolve(b, h) for b, h in zip(base, href)], dtype=object)

    return answers.select("url", "_ra", "_rf", "_ro").join(moved, ["_ra", "_rf", "_ro"]).select("url", resolved("url", "location").alias("next_url"))


def follow_redirects(spark: SparkSession, requests: DataFrame, collections: DataFrame, answers: DataFrame, moved: DataFrame, out: str) -> DataFrame:
    """Each request with the answer at the end of its redirects.

    ``moved`` is :func:`redirects`. A chain also ends, with outcome
    ``redirect_loop``, at a URL that it asked for before. Every round is
    written below ``out``; only requests still redirected enter the next one.
    """
    asked = requests.select("request_id", "spider", "flags", "url", F.array("url").alias("chain"))
    depth = 0
    while depth == 0 or not asked.isEmpty():
        _answered(asked, collections, answers).join(moved, "url", "left").write.parquet(f"{out}/hops/depth={depth}")
        done = spark.read.parquet(f"{out}/hops/depth={depth}")
        onward = done.where((F.col("outcome") == "hit") & F.col("next_url").isNotNull() & ~F.array_contains("chain", F.col("next_url")))
        asked = onward.select("request_id", "spider", "flags", F.col("next_url").alias("url"), F.array_append("chain", F.col("next_url")).alias("chain"))
        depth += 1
    moved_on = (F.col("outcome") == "hit") & F.col("next_url").isNotNull()
    loop = moved_on & F.array_contains("chain", F.col("next_url"))
    return spark.read.parquet(f"{out}/hops").where(~moved_on | loop).select(
        "request_id",
        F.when(loop, F.col("next_url")).otherwise(F.col("url")).alias("final_url"),
        (F.size("chain") - 1).cast("bigint").alias("n_hops"),
        F.when(loop, F.lit("redirect_loop")).otherwise(F.col("outcome")).alias("outcome"),
        F.when(~loop, F.col("status")).alias("status"),
        F.when(~loop, F.col("record_id")).alias("record_id"),
    )
