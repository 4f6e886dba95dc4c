"""How pages and archives age: origins of revisits, content changes, stale archives.

A URL may hold a large share of all captures, so nothing here gathers a URL in
one task: rows are range-partitioned in time order into pieces, a window looks
back inside each piece, and one small row per piece and key carries on from
the pieces before it.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from arcspark.operators.captures import is_revisit
from arcspark.session import checkpoint_root


def with_earlier(rows: DataFrame, keys: list[str], order: list[str], value: str, name: str) -> DataFrame:
    """``rows`` plus ``name``: the last non-null ``value`` among the earlier rows of the same ``keys``."""
    checkpoint_root(rows.sparkSession)
    # stored, so that the window and the summary see the same pieces
    pieces = rows.repartitionByRange(*keys, *order).withColumn("_piece", F.spark_partition_id()).checkpoint()
    before = Window.partitionBy("_piece", *keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    latest = F.max_by(value, F.when(F.col(value).isNotNull(), F.struct(*order)))
    earlier_pieces = Window.partitionBy(*keys).orderBy("_piece").rowsBetween(Window.unboundedPreceding, -1)
    summary = pieces.groupBy("_piece", *keys).agg(latest.alias("_latest")).select(
        F.col("_piece").alias("_p"), *[F.col(k).alias(f"_k_{k}") for k in keys],
        F.last("_latest", ignorenulls=True).over(earlier_pieces).alias("_before"),
    )
    same = reduce(Column.__and__, [F.col(k).eqNullSafe(F.col(f"_k_{k}")) for k in keys], F.col("_piece") == F.col("_p"))
    near = pieces.withColumn("_near", F.last(value, ignorenulls=True).over(before))
    return near.join(summary, same).select(*rows.columns, F.coalesce("_near", "_before").alias(name))


def revisit_origins(captures: DataFrame) -> DataFrame:
    """Each revisit with the latest earlier capture of the same url and digest that holds the payload.

    Of several origins at one time the smallest ``archive_uri``, then
    ``line_no`` is taken. A revisit without digest, time or origin has null
    ``ref_`` columns.
    """
    captures = captures.select("archive_uri", "line_no", "url", "digest", "capture_ts", "mime", "filename", "offset")
    keys = ["url", "digest", "capture_ts"]
    resolvable = F.col("url").isNotNull() & F.col("digest").isNotNull() & F.col("capture_ts").isNotNull()
    place = F.struct("archive_uri", "line_no")
    origin = F.struct("archive_uri", "line_no", "capture_ts", "filename", "offset")
    origins = captures.where(~is_revisit() & resolvable).groupBy(*keys).agg(F.min_by(origin, place).alias("origin"))
    revisits = captures.where(is_revisit())
    # at equal times revisits come first: an origin must be strictly earlier
    timeline = revisits.where(resolvable).select(*keys, F.lit(0).alias("kind"), "archive_uri", "line_no").unionByName(
        origins.withColumn("kind", F.lit(1)), allowMissingColumns=True
    )
    order = ["capture_ts", "kind", "archive_uri", "line_no"]
    resolved = with_earlier(timeline, ["url", "digest"], order, "origin", "ref").where("kind = 0").select("archive_uri", "line_no", "url", "ref")
    others = revisits.where(~resolvable).select("archive_uri", "line_no", "url")
    return resolved.unionByName(others, allowMissingColumns=True).select(
        "archive_uri", "line_no", "url",
        F.col("ref.archive_uri").alias("ref_archive_uri"), F.col("ref.line_no").alias("ref_line_no"),
        F.col("ref.capture_ts").alias("ref_ts"), F.col("ref.filename").alias("ref_filename"), F.col("ref.offset").alias("ref_offset"),
    )


def page_changes(captures: DataFrame) -> DataFrame:
    """Per url how often its content changed from one capture to the next; equal digests mean equal content."""
    dated = captures.where("digest is not null and capture_ts is not null").select("url", "capture_ts", "archive_uri", "line_no", "digest")
    seen = with_earlier(dated, ["url"], ["capture_ts", "archive_uri", "line_no"], "digest", "previous")
    change = F.when(F.col("previous") != F.col("digest"), F.col("capture_ts"))
    return seen.groupBy("url").agg(
        F.count(F.lit(1)).alias("n_captures"),
        F.count_distinct("digest").alias("n_versions"),
        F.count(change).alias("n_changes"),
        F.min("capture_ts").alias("first_ts"),
        F.max("capture_ts").alias("last_ts"),
        F.max(change).alias("last_change_ts"),
    )


def changed_pages(captures: DataFrame, spider: Column) -> DataFrame:
    """Pages that are new, changed or gone in each archive, compared with the spider's archive before it.

    An archive is one crawl; a spider's crawls follow each other by earliest capture. A page's
    content is the digest of its newest capture in the crawl. Captures without url, digest or
    time are left out.
    """
    checkpoint_root(captures.sparkSession)
    dated = captures.where("url is not null and digest is not null and capture_ts is not null")
    content = dated.groupBy("archive_uri", "url").agg(
        F.max_by("digest", F.struct("capture_ts", "line_no")).alias("digest"), F.min("capture_ts").alias("first_ts")
    ).checkpoint()
    crawls = content.groupBy("archive_uri").agg(F.min("first_ts").alias("start")).withColumn("spider", spider)
    following = F.lead("archive_uri").over(Window.partitionBy("spider").orderBy("start", "archive_uri"))
    crawls = crawls.select("archive_uri", following.alias("next_uri"))
    # each page counts in its own crawl, and as the old state in the next one
    before = content.join(crawls.where("next_uri is not null"), "archive_uri").select(
        F.col("next_uri").alias("archive_uri"), "url", F.lit(None).cast("string").alias("digest"), F.col("digest").alias("old_digest"))
    states = content.select("archive_uri", "url", "digest", F.lit(None).cast("string").alias("old_digest")).unionByName(before)
    pages = states.groupBy("archive_uri", "url").agg(F.max("digest").alias("digest"), F.max("old_digest").alias("old_digest"))
    change = F.when(F.col("old_digest").isNull(), "new").when(F.col("digest").isNull(), "gone").when(F.col("digest") != F.col("old_digest"), "changed")
    return pages.select("archive_uri", "url", change.alias("change"), "digest", "old_digest").where("change is not null")


def stale_archives(captures: DataFrame, spider: Column, as_of: dt.datetime, age: dt.timedelta) -> DataFrame:
    """Archives whose newest capture is older than ``age`` at the time ``as_of``; undated archives are left out."""
    newest = captures.groupBy("archive_uri").agg(F.max("capture_ts").alias("newest_ts"))
    elapsed = F.lit(int(as_of.timestamp() * 1_000_000)) - F.unix_micros("newest_ts")
    return newest.where(elapsed > int(age.total_seconds() * 1_000_000)).select(
        spider.alias("spider"), "archive_uri", "newest_ts", F.floor(elapsed / F.lit(86_400_000_000)).cast("bigint").alias("age_days")
    )
