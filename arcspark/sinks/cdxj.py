"""Writing CDXJ indexes of WARC records.

An index line is ``surt time {json}`` with the JSON keys url, mime, status,
digest, length, offset and filename (all strings). Lines are sorted by SURT
then time. An archive's index is written as sorted parts: rows are range
partitioned by (archive, SURT, time), so a large archive is spread over
many tasks, and the parts of an archive's folder, taken in path order,
are one sorted index (packaging concatenates them into ``index.cdxj``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arcspark.functions import cdxj, http, times
from arcspark.sources.warc_files import list_files


def with_index_fields(records: DataFrame) -> DataFrame:
    """Add what an index says about a record's ``payload``: ``index_mime``, ``index_status`` and ``index_digest``.

    mime is 'warc/revisit' for revisits, else the HTTP media type.
    """
    media = http.media_type(http.last_header(F.col("_head"), "Content-Type"))
    body = http.body_bytes(F.col("payload"))
    indexed = F.col("warc_type").isin("response", "revisit")
    # the head is cut off once, so that bodies are not searched for every field
    return records.withColumn("_head", F.when(indexed, http.with_separator(F.col("payload")))).withColumns({
        "index_mime": F.when(F.col("warc_type") == "revisit", F.lit("warc/revisit")).when(indexed, media),
        "index_status": F.when(indexed, http.status_fields(F.col("_head"))["status"].cast("string")),
        "index_digest": F.when(indexed, F.concat(F.lit("sha256:"), F.sha2(F.coalesce(body, F.col("payload")), 256))),
    }).drop("_head")


def index_rows(records: DataFrame) -> DataFrame:
    """Index entries of response and revisit records that have a target URI.

    A record without a target URI has no SURT key to be found by, so it is
    left out of the index (it stays in its WARC file). ``records`` carries
    target_uri, warc_date, warc_type, the fields of :func:`with_index_fields`
    and the written location (``warc_file``, ``new_offset``, ``gz_length``).
    """
    data = F.struct(
        F.col("target_uri").alias("url"),
        F.col("index_mime").alias("mime"),
        F.col("index_status").alias("status"),
        F.col("index_digest").alias("digest"),
        F.col("gz_length").cast("string").alias("length"),
        F.col("new_offset").cast("string").alias("offset"),
        F.col("warc_file").alias("filename"),
    )
    return records.where(F.col("warc_type").isin("response", "revisit") & F.col("target_uri").isNotNull()).select(
        "*",
        cdxj.surt_key(F.col("target_uri")).alias("surt"),
        times.format_compact(F.col("warc_date")).alias("ts14"),
        F.to_json(data).alias("json"),
    )


def line(surt: Column, ts14: Column, json: Column) -> Column:
    return F.concat_ws(" ", surt, ts14, json)


def folder(owner: Column) -> Column:
    """Folder name of an index: a digest, as owners may hold characters that paths escape or share."""
    return F.sha2(owner, 256)


def write_index(entries: DataFrame, out_dir: str, owner: str) -> None:
    """Write the sorted index of each ``owner`` (an archive or spider) as text parts under ``out_dir/owner=…``."""
    order = ("owner", "surt", "ts14", "value")
    (
        entries.select(folder(F.col(owner)).alias("owner"), "surt", "ts14", line(F.col("surt"), F.col("ts14"), F.col("json")).alias("value"))
        .repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .select("owner", "value")
        .write.mode("overwrite").partitionBy("owner").text(out_dir)
    )


def with_index_files(packages: DataFrame, out_dir: str, owner: str, indexed: Column) -> DataFrame:
    """Add ``index_files``, the index parts of each package's ``owner`` in order.

    A package whose records are ``indexed`` must have some, or the job fails.
    """
    parts = list_files(packages.sparkSession, out_dir, "*.txt").select(
        F.regexp_extract("path", "/owner=([^/]+)/", 1).alias("_owner"), "path"
    ).groupBy("_owner").agg(F.sort_array(F.collect_list("path")).alias("_parts"))
    none = F.when(~indexed, F.array().cast("array<string>")).otherwise(
        F.raise_error(F.concat(F.lit("no index was written for "), F.col(owner))).cast("array<string>"))
    return packages.join(parts, folder(F.col(owner)) == F.col("_owner"), "left") \
        .withColumn("index_files", F.coalesce("_parts", none)).drop("_owner", "_parts")
