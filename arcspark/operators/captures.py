"""Capture selection: revisits, latest capture per URL, grouping and crawl order.

"Latest" means last in index order (``line_no``), never capture time. All
per-URL work is aggregation with map-side partial aggregates, so a URL
holding a large share of all captures is combined inside each map task
before the shuffle instead of landing whole in one reducer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arcspark.operators.sequence import sequence

REVISIT = "warc/revisit"


def is_revisit(mime_col="mime"):
    return F.coalesce(F.col(mime_col) == REVISIT, F.lit(False))


def drop_revisits(captures: DataFrame) -> DataFrame:
    """Captures whose mime is not exactly 'warc/revisit'; a null mime stays."""
    return captures.where(~is_revisit())


def latest_capture(captures: DataFrame, keys=("archive_uri", "url"), columns=None) -> DataFrame:
    """Per key the usable capture with the greatest ``line_no`` (revisits dropped).

    ``max_by`` on a narrow struct: partial aggregate per map task, final
    aggregate per key.
    """
    usable = drop_revisits(captures)
    columns = list(columns or [c for c in captures.columns if c not in keys])
    if "line_no" not in columns:
        columns = ["line_no"] + columns
    best = F.max_by(F.struct(*columns), F.col("line_no")).alias("_best")
    return usable.groupBy(*keys).agg(best).select(*keys, *[F.col(f"_best.{c}").alias(c) for c in columns])


def index_by_url(captures: DataFrame) -> DataFrame:
    """Per (archive_uri, url): counts, first/last index position and capture time."""
    return captures.groupBy("archive_uri", "url").agg(
        F.count(F.lit(1)).alias("n_captures"),
        F.count(F.when(is_revisit(), 1)).alias("n_revisits"),
        F.min("line_no").alias("first_line_no"),
        F.max("line_no").alias("last_line_no"),
        F.min("capture_ts").alias("first_ts"),
        F.max("capture_ts").alias("last_ts"),
    )


def iterate_index(captures: DataFrame, priority: str = "archive_uri") -> DataFrame:
    """All non-revisit captures in crawl order with ``seq`` from 1.

    Order: archive priority, then the first index position of the capture's
    URL in that archive, then the capture's own position. The first position
    per URL is an aggregate joined back (no window over a hot URL); the
    global numbering is :func:`sequence` (range-partitioned, not one task).
    """
    usable = drop_revisits(captures)
    first = usable.groupBy("archive_uri", "url").agg(F.min("line_no").alias("_first")).select(
        F.col("archive_uri").alias("_a"), F.col("url").alias("_u"), "_first"
    )
    cond = (usable["archive_uri"] == first["_a"]) & usable["url"].eqNullSafe(first["_u"])
    ordered = usable.join(first, cond, "left").drop("_a", "_u")
    return sequence(ordered, [F.col(priority), F.col("_first"), F.col("line_no")]).drop("_first")


def union_archives(sources: DataFrame, captures: DataFrame) -> DataFrame:
    """Captures of each source list's archives, tagged with the archive's priority ``pos``.

    ``sources`` rows are ``(list_id, pos, uri)``; an archive listed twice
    contributes at each position.
    """
    return sources.join(captures, sources["uri"] == captures["archive_uri"]).select(
        "list_id", F.col("pos").alias("archive_pos"), captures["*"]
    )
