"""Export: fetch events and stored records rendered as WARC records.

Per spider the records are: one warcinfo record first, then per event (in
event time order, ties by event id) its response record and its request
record, the request pointing at the response through WARC-Concurrent-To.
Record ids are derived from (spider, event id, record type), so every rerun
of an event renders byte-identical records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arcspark.functions import times, warc
from arcspark.operators.rules import per_spider
from arcspark.operators.sequence import sequence

TYPE_ORDER = {"warcinfo": 0, "response": 1, "request": 2}


def distinct_events(events: DataFrame) -> DataFrame:
    """One row per event_id: redelivered copies of an event are identical rows."""
    return events.dropDuplicates(["event_id"])


def warc_date_text(ts: Column) -> Column:
    """WARC-Date of a timestamp: seconds, plus microseconds when there are any."""
    micros = F.unix_micros(ts) % 1_000_000
    base = F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss")
    frac = F.when(micros != 0, F.concat(F.lit("."), F.lpad(micros.cast("string"), 6, "0"))).otherwise(F.lit(""))
    return F.concat(base, frac, F.lit("Z"))


def response_id(spider: Column, event_id: Column) -> Column:
    return warc.record_id(spider, event_id, F.lit("response"))


def request_id(spider: Column, event_id: Column) -> Column:
    return warc.record_id(spider, event_id, F.lit("request"))


def event_records(events: DataFrame) -> DataFrame:
    """Two rows per event (response, then request) with the rendered record bytes."""
    ev = events
    rid = response_id(F.col("spider"), F.col("event_id"))
    qid = request_id(F.col("spider"), F.col("event_id"))
    date = times.format_iso(F.col("event_ts"))
    response_block = warc.block(
        warc.http_response_head(F.col("status"), F.col("response_headers")), F.col("response_body")
    )
    request_block = warc.block(
        warc.http_request_head(F.col("method"), F.col("url"), F.col("request_headers")), F.col("request_body")
    )
    response = F.struct(
        F.lit("response").alias("warc_type"),
        rid.alias("record_id"),
        F.lit(None).cast("string").alias("concurrent_to"),
        F.col("status").alias("status"),
        warc.warc_record(
            [("WARC-Type", F.lit("response")), ("WARC-Target-URI", F.col("url")), ("WARC-Date", date),
             ("WARC-Record-ID", rid)],
            F.lit(warc.RESPONSE_TYPE), response_block,
        ).alias("record"),
        F.sha2(F.coalesce(F.col("response_body"), F.lit(b"").cast("binary")), 256).alias("body_sha256"),
        F.concat(F.lit("HTTP/1.0 "), F.col("status").cast("string")).alias("http_line"),
        response_block.alias("block"),
    )
    request = F.struct(
        F.lit("request").alias("warc_type"),
        qid.alias("record_id"),
        rid.alias("concurrent_to"),
        F.lit(None).cast("int").alias("status"),
        warc.warc_record(
            [("WARC-Type", F.lit("request")), ("WARC-Target-URI", F.col("url")), ("WARC-Date", date),
             ("WARC-Record-ID", qid), ("WARC-Concurrent-To", rid)],
            F.lit(warc.REQUEST_TYPE), request_block,
        ).alias("record"),
        F.sha2(F.coalesce(F.col("request_body"), F.lit(b"").cast("binary")), 256).alias("body_sha256"),
        warc.request_line(F.col("method"), F.col("url")).alias("http_line"),
        request_block.alias("block"),
    )
    exploded = ev.select(
        "spider", "event_id", "event_ts", "url", F.explode(F.array(response, request)).alias("r")
    )
    return exploded.select(
        "spider", "event_id", "event_ts", F.col("url").alias("target_uri"), "r.*",
        F.when(F.col("r.warc_type") == "response", 1).otherwise(2).alias("type_order"),
    )


def warcinfo_records(spiders: DataFrame) -> DataFrame:
    """One warcinfo record per spider row (spider, collection, robots, warc_file)."""
    rid = warc.record_id(F.col("spider"), F.lit("warcinfo"), F.col("warc_file"))
    fields = F.encode(warc.warcinfo_fields(F.col("collection"), F.col("robots")), "UTF-8")
    return spiders.select(
        "spider",
        F.lit(None).cast("bigint").alias("event_id"),
        F.col("start").alias("event_ts"),
        F.lit(None).cast("string").alias("target_uri"),
        F.lit("warcinfo").alias("warc_type"),
        rid.alias("record_id"),
        F.lit(None).cast("string").alias("concurrent_to"),
        F.lit(None).cast("int").alias("status"),
        warc.warc_record(
            [("WARC-Type", F.lit("warcinfo")), ("WARC-Date", times.format_iso(F.col("start"))),
             ("WARC-Filename", F.col("warc_file")), ("WARC-Record-ID", rid)],
            F.lit(warc.WARCINFO_TYPE), fields,
        ).alias("record"),
        F.lit(None).cast("string").alias("body_sha256"),
        F.lit(None).cast("string").alias("http_line"),
        fields.alias("block"),
        F.lit(0).alias("type_order"),
        "warc_file",
    )


def spider_files(events: DataFrame, collections: DataFrame, host: str | None = None) -> DataFrame:
    """Per spider of the events: collection, robots, crawl start and the WARC and WACZ file names."""
    starts = events.groupBy("spider").agg(F.min("event_ts").alias("start"))
    conf = per_spider(collections).select("spider", "collection", "robots")
    j = starts.join(conf, "spider", "left").withColumn(
        "collection", F.coalesce(F.col("collection"), F.col("spider"))
    ).withColumn("robots", F.coalesce(F.col("robots"), F.lit("obey")))
    host_col = F.lit(host) if host else None
    return j.select(
        "spider", "collection", "robots", "start",
        warc.warc_filename(F.col("collection"), F.col("start"), host_col).alias("warc_file"),
        warc.wacz_filename(F.col("collection"), F.col("start")).alias("wacz_file"),
    )


def export_rows(events: DataFrame, collections: DataFrame, host: str | None = None) -> DataFrame:
    """All records to write, with ``seq`` per spider from 0 (warcinfo, then events in time order)."""
    ev = distinct_events(events)
    files = spider_files(ev, collections, host)
    # events are numbered by their keys; each then takes two places after the warcinfo
    numbered = sequence(ev.select("spider", "event_ts", "event_id"), ["spider", "event_ts", "event_id"], name="_g")
    first = numbered.groupBy("spider").agg(F.min("_g").alias("_first"))
    place = numbered.join(first, "spider").select("event_id", (2 * (F.col("_g") - F.col("_first"))).alias("_place"))
    recs = event_records(ev).join(place, "event_id").withColumn("seq", (F.col("_place") + F.col("type_order")).cast("bigint"))
    info = warcinfo_records(files).drop("warc_file").withColumn("seq", F.lit(0).cast("bigint"))
    return recs.drop("_place").unionByName(info).join(files.select("spider", "warc_file", "wacz_file", "collection"), "spider")


def source_records(records: DataFrame) -> DataFrame:
    """Stored records re-rendered as WARC bytes with their own header fields (Content-Length recomputed)."""
    own = ("warc-type", "warc-record-id", "warc-date", "warc-target-uri", "warc-concurrent-to", "content-type",
           "content-length")
    others = F.filter(F.col("warc_headers"), lambda h: ~F.lower(h["name"]).isin(*own))
    extra = F.coalesce(F.array_join(F.transform(others, lambda h: F.concat(h["name"], F.lit(": "), h["value"], F.lit("\r\n"))), ""), F.lit(""))
    date = warc_date_text(F.col("warc_date"))
    parts = [
        F.concat(F.col("warc_version"), F.lit("\r\n")),
        F.concat(F.lit("WARC-Type: "), F.col("warc_type"), F.lit("\r\n")),
        F.concat(F.lit("WARC-Record-ID: "), F.col("record_id"), F.lit("\r\n")),
        F.concat(F.lit("WARC-Date: "), date, F.lit("\r\n")),
        F.coalesce(F.concat(F.lit("WARC-Target-URI: "), F.col("target_uri"), F.lit("\r\n")), F.lit("")),
        F.coalesce(F.concat(F.lit("WARC-Concurrent-To: "), F.col("concurrent_to"), F.lit("\r\n")), F.lit("")),
        extra,
        F.concat(F.lit("Content-Type: "), F.col("content_type"), F.lit("\r\n")),
        F.concat(F.lit("Content-Length: "), F.octet_length("payload").cast("string"), F.lit("\r\n\r\n")),
    ]
    head = F.encode(F.concat(*parts), "UTF-8")
    return records.withColumn("record", F.concat(head, F.col("payload"), F.lit("\r\n\r\n").cast("binary")))

