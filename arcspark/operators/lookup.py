"""Answering URLs from archives: single archive, archives in priority order, by capture.

Joins run on narrow rows only (keys, positions, record facts); payload bytes
are attached last, by the caller, for the rows that need them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arcspark.operators.captures import latest_capture

RECORD_KEYS = ("archive_uri", "warc_file", "offset")


def busiest_archive(captures: DataFrame) -> DataFrame:
    """One row: the archive with the most captures (ties: smallest archive_uri)."""
    return (
        captures.groupBy("archive_uri").agg(F.count(F.lit(1)).alias("_n"))
        .orderBy(F.desc("_n"), F.asc("archive_uri"))
        .limit(1)
        .select("archive_uri")
    )


def lookup(requests: DataFrame, captures: DataFrame, archive: DataFrame) -> DataFrame:
    """Each request answered from one archive by exact URL with its latest usable capture.

    ``archive`` is a one-row table naming the archive (semi join with it is a
    broadcast of one row). Misses keep the request with null capture columns.
    """
    in_archive = captures.join(F.broadcast(archive), "archive_uri", "left_semi")
    latest = latest_capture(in_archive, columns=["line_no", "filename", "offset"])
    return requests.join(latest.drop("archive_uri"), "url", "left")


def record_keys(records: DataFrame) -> DataFrame:
    """Record locations (archive_uri, warc_file, offset); (warc_file, offset) identifies a record."""
    return records.select(*RECORD_KEYS)


def with_record_flag(captures: DataFrame, records: DataFrame) -> DataFrame:
    """Captures with ``record_found``: a record exists at (archive_uri, filename, offset)."""
    keys = record_keys(records).select(
        F.col("archive_uri").alias("_ra"), F.col("warc_file").alias("_rf"), F.col("offset").alias("_ro"),
        F.lit(True).alias("_found"),
    )
    joined = captures.join(
        keys,
        (captures["archive_uri"] == keys["_ra"]) & (captures["filename"] == keys["_rf"]) & (captures["offset"] == keys["_ro"]),
        "left",
    )
    return joined.select(captures["*"], F.coalesce(F.col("_found"), F.lit(False)).alias("record_found"))


def best_archive_by_url(captures: DataFrame, records: DataFrame) -> DataFrame:
    """Per URL: the first archive (archive_uri order) whose latest capture has a record, and the candidate count."""
    latest = latest_capture(captures, columns=["line_no", "filename", "offset"])
    flagged = with_record_flag(latest, records)
    best = flagged.groupBy("url").agg(
        F.min_by(
            F.when(F.col("record_found"), F.struct("archive_uri", "line_no", "filename", "offset")),
            F.when(F.col("record_found"), F.col("archive_uri")),
        ).alias("_hit"),
        F.count(F.lit(1)).alias("n_candidates"),
    )
    return best.select(
        "url",
        F.col("_hit.archive_uri").alias("archive_uri"),
        F.col("_hit.line_no").alias("line_no"),
        F.col("_hit.filename").alias("filename"),
        F.col("_hit.offset").alias("offset"),
        F.col("n_candidates").cast("bigint").alias("n_candidates"),
    )


def lookup_multi(requests: DataFrame, captures: DataFrame, records: DataFrame) -> DataFrame:
    """Each request answered by the first archive (archive_uri order) whose latest capture has a record.

    Per (url, archive) only the latest capture counts: no fallback to older
    captures of the same archive. ``n_candidates`` counts archives holding a
    latest capture of the url. After ``latest_capture`` a URL has at most one
    row per archive, so the per-URL aggregate is small even for a hot URL.
    """
    answered = requests.join(best_archive_by_url(captures, records), "url", "left")
    return answered.select(
        *requests.columns, "archive_uri", "line_no", "filename", "offset",
        F.coalesce(F.col("n_candidates"), F.lit(0)).cast("bigint").alias("n_candidates"),
    )


def fetch_by_capture(captures: DataFrame, parsed_records: DataFrame, columns=("warc_type", "record_id")) -> DataFrame:
    """Each capture with the record its entry points to (same archive, file, offset)."""
    rec = parsed_records.select(
        F.col("archive_uri").alias("_ra"),
        F.col("warc_file").alias("_rf"),
        F.col("offset").alias("_ro"),
        *columns,
    )
    joined = captures.join(
        rec,
        (captures["archive_uri"] == rec["_ra"]) & (captures["filename"] == rec["_rf"]) & (captures["offset"] == rec["_ro"]),
        "left",
    )
    return joined.select(
        captures["*"], F.col("_ra").isNotNull().alias("record_found"), *[F.col(c) for c in columns]
    )
