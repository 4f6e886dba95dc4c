"""WARC records table: HTTP parse of each payload and the replay check.

:func:`parse_records` turns the wide records table (payload BINARY) into a
narrow one (status, protocol, body digest, ...) in a map-only projection.
Joins that need record facts use this narrow form, so payload bytes never
cross a shuffle; only jobs that must emit bytes join the payload itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arcspark.functions import http

HTTP_TYPES = ("response", "revisit")


def parse_records(records: DataFrame, extra=()) -> DataFrame:
    """One row per record with replayable, protocol, status, body_length, body_sha256.

    Only response and revisit records are parsed; other types get nulls.
    ``extra`` columns of the input are kept in the same projection.
    """
    payload = F.col("payload")
    is_http = F.col("warc_type").isin(*HTTP_TYPES)
    fields = http.status_fields(payload)
    body = http.body_bytes(payload)
    return records.select(
        "archive_uri",
        "warc_file",
        "offset",
        "length",
        "warc_type",
        "target_uri",
        "warc_date",
        "record_id",
        "content_type",
        http.is_replayable(F.col("warc_type"), F.col("content_type")).alias("replayable"),
        F.when(is_http, fields["protocol"]).alias("protocol"),
        F.when(is_http, fields["status"]).alias("status"),
        F.when(is_http, F.octet_length(body).cast("bigint")).alias("body_length"),
        F.when(is_http, F.sha2(body, 256)).alias("body_sha256"),
        *extra,
    )


def split_payloads(records: DataFrame) -> DataFrame:
    """head_length, body_length and body_sha256 of HTTP payloads (response, revisit, request)."""
    payload = F.col("payload")
    pos = http.separator_pos(payload)
    body = http.body_bytes(payload)
    return records.where(F.col("warc_type").isin("response", "revisit", "request")).select(
        "warc_file",
        "offset",
        F.when(pos > 0, pos - 1).otherwise(F.octet_length(payload)).cast("bigint").alias("head_length"),
        F.octet_length(body).cast("bigint").alias("body_length"),
        F.sha2(body, 256).alias("body_sha256"),
    )


def status_lines(records: DataFrame) -> DataFrame:
    """protocol, status, reason, recognised of response and revisit payloads."""
    fields = http.status_fields(F.col("payload"))
    return records.where(F.col("warc_type").isin(*HTTP_TYPES)).select(
        "warc_file", "offset", *[c.alias(n) for n, c in fields.items()]
    )


def header_rows(records: DataFrame) -> DataFrame:
    """One row per record and distinct header name; a repeated name keeps its last value.

    The names of one record are made unique inside the row (a map built
    with last-value-wins), so no shuffle is needed.
    """
    return records.where(F.col("warc_type").isin(*HTTP_TYPES)).select(
        "warc_file", "offset", F.explode(http.headers_map(F.col("payload"))).alias("name", "value")
    )


def response_classes(records: DataFrame) -> DataFrame:
    """Content type (last Content-Type header, any case) and response kind of replayable records."""
    replayable = records.where(http.is_replayable(F.col("warc_type"), F.col("content_type")))
    media = http.media_type(http.stated_type(F.col("payload")))
    return replayable.select(
        "warc_file",
        "offset",
        media.alias("content_type"),
        http.response_class(media).alias("response_class"),
    )


def payload_digests(records: DataFrame, algorithms=("sha256", "md5")) -> DataFrame:
    """bytes and 'algo:hex' digests of each payload; unknown algorithm names are an error."""
    cols = [F.octet_length("payload").cast("bigint").alias("bytes")]
    for algo in algorithms:
        cols.append(digest(F.col("payload"), algo).alias(algo))
    return records.select("warc_file", "offset", *cols)


def digest(data, algo: str):
    """'algo:hex' digest of binary data with a built-in hash function."""
    fns = {
        "sha256": lambda c: F.sha2(c, 256),
        "sha224": lambda c: F.sha2(c, 224),
        "sha384": lambda c: F.sha2(c, 384),
        "sha512": lambda c: F.sha2(c, 512),
        "sha1": F.sha1,
        "md5": F.md5,
    }
    if algo not in fns:
        raise ValueError(f"no digest named {algo!r}; choose one of {', '.join(fns)}")
    return F.concat(F.lit(f"{algo}:"), fns[algo](data))
