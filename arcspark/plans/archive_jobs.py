"""Jobs over a folder of archive tables: one function per job, ``(spark, tables_dir) -> DataFrame``.

Each job reads the tables it needs with :func:`arcspark.tables.load`, runs
the operators and returns the result DataFrame (nothing is collected). Jobs
whose work includes writing (tables, WARC files, packages) write below the
session's shared work folder and return what they read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arcspark.functions import cdxj, times, urls
from arcspark.operators import asof, captures as cap, history, lookup as lk, records as rec, replay as rp, rules, stats
from arcspark.session import configure, work_dir
from arcspark.sinks import current, merged
from arcspark.sources import index
from arcspark.tables import load


def _t(spark: SparkSession, d: str, name: str) -> DataFrame:
    """Table ``name`` of folder ``d``, with the session configured for archive work."""
    configure(spark)
    return load(spark, d, name)


# ---------------------------------------------------------------- index lines

def index_lines(spark: SparkSession, d: str) -> DataFrame:
    """The raw index lines table of the folder."""
    return _t(spark, d, "index_lines")


def captures_of(spark: SparkSession, d: str) -> DataFrame:
    """Typed captures of all index lines."""
    return index.captures(index_lines(spark, d))


def index_ingest(spark: SparkSession, d: str) -> DataFrame:
    """Parse index lines once, write the captures table and the quarantine, return the captures.

    The parse is written once (one pass over the lines); captures and
    quarantine are two filtered reads of that table.
    """
    out = work_dir(spark, "index_ingest")
    parsed = index.parse_lines(index_lines(spark, d)).drop("data", "line")
    parsed.write.mode("overwrite").parquet(f"{out}/parsed")
    written = spark.read.parquet(f"{out}/parsed")
    written.where(F.col("reason").isNull()).select(*index.CAPTURE_COLUMNS) \
        .write.mode("overwrite").parquet(f"{out}/captures")
    written.where(F.col("reason").isNotNull()).select("archive_uri", "line_no", "reason") \
        .write.mode("overwrite").parquet(f"{out}/quarantine")
    return spark.read.parquet(f"{out}/captures")


def invalid_index_lines(spark: SparkSession, d: str) -> DataFrame:
    """Index lines that are not usable entries, each with the first reason it fails (empty, no_match, bad_json, no_url)."""
    return index.quarantine(index_lines(spark, d))


def cdxj_fields(spark: SparkSession, d: str) -> DataFrame:
    """SURT host, path and query and the calendar digits of every line with the index grammar, for inspecting keys and times."""
    e = index.entries(index_lines(spark, d))
    parts = cdxj.calendar_parts(F.col("datetime"))
    return e.select("archive_uri", "line_no", "host", "path", "query", *[c.alias(n) for n, c in parts.items()])


def cdxj_data(spark: SparkSession, d: str) -> DataFrame:
    """The JSON data of every index entry as key/value rows, unknown keys included, for finding what writers put in indexes."""
    return index.data_rows(index_lines(spark, d))


def capture_time(spark: SparkSession, d: str) -> DataFrame:
    """Capture time of every index entry as a UTC timestamp, and whether the line carried milliseconds."""
    e = index.entries(index_lines(spark, d))
    return e.select("archive_uri", "line_no", "datetime", "capture_ts",
                    (F.length("datetime") == 17).alias("has_millis"))


# ------------------------------------------------------------------ captures

def drop_revisits(spark: SparkSession, d: str) -> DataFrame:
    """Captures that can be replayed on their own: revisit entries removed, entries without a mime kept."""
    return cap.drop_revisits(captures_of(spark, d)).select("archive_uri", "line_no", "url", "mime")


def latest_capture(spark: SparkSession, d: str) -> DataFrame:
    """Per archive and URL the capture a replay uses: the last usable one in index order."""
    return cap.latest_capture(
        captures_of(spark, d),
        columns=["line_no", "capture_ts", "filename", "offset", "length", "mime", "status"],
    )


def index_by_url(spark: SparkSession, d: str) -> DataFrame:
    """Per archive and URL how often it was captured (revisits counted apart) and its first and last positions and times."""
    return cap.index_by_url(captures_of(spark, d))


def iterate_index(spark: SparkSession, d: str) -> DataFrame:
    """Captures in crawl order; the narrow captures are written once, as the numbering reads them twice."""
    out = work_dir(spark, "iterate_index")
    captures_of(spark, d).select("archive_uri", "line_no", "url", "mime").write.mode("overwrite").parquet(f"{out}/captures")
    c = spark.read.parquet(f"{out}/captures")
    return cap.iterate_index(c).select("archive_uri", "line_no", "url", "seq")


def source_uris(spark: SparkSession, d: str) -> DataFrame:
    """Each configured source list split into archive URIs with their priority."""
    return asof.source_uris(_t(spark, d, "source_lists")).select("list_id", "pos", "uri")


def union_archives(spark: SparkSession, d: str) -> DataFrame:
    """The captures of each source list's archives as one index, tagged with each archive's priority."""
    src = asof.source_uris(_t(spark, d, "source_lists"))
    c = captures_of(spark, d).select("archive_uri", "line_no")
    return cap.union_archives(src, c).select("list_id", "archive_pos", "archive_uri", "line_no")


def approx_distinct_urls(spark: SparkSession, d: str) -> DataFrame:
    """Approximate distinct URLs per spider and month (HyperLogLog), to plan crawl capacity."""
    colls = _t(spark, d, "collections")
    roots = rules.storage_roots(colls)
    c = captures_of(spark, d)
    return stats.approx_distinct_urls(c, rules.spider_of(F.col("archive_uri"), roots))


def capture_timeline(spark: SparkSession, d: str) -> DataFrame:
    """Usable captures, distinct URLs and archives per host and month: archive coverage over time."""
    return stats.capture_timeline(captures_of(spark, d))


# --------------------------------------------------------------------- rules

def _ruled_captures(spark: SparkSession, d: str) -> DataFrame:
    colls = _t(spark, d, "collections")
    return rules.capture_rules(captures_of(spark, d), colls, rules.storage_roots(colls))


def capture_rules(spark: SparkSession, d: str) -> DataFrame:
    """The spider's off-site, pattern and blacklist rules evaluated for every capture."""
    return _ruled_captures(spark, d).select("archive_uri", "line_no", "host", "off_site", "filtered", "blacklisted")


def _classified_captures(spark: SparkSession, d: str) -> DataFrame:
    ruled = cap.drop_revisits(_ruled_captures(spark, d))
    return ruled.withColumn("outcome", rules.classify_captures(ruled))


def classify_captures(spark: SparkSession, d: str) -> DataFrame:
    """The index-crawl outcome of every non-revisit capture: off_site, filtered, blacklisted or start_request."""
    return _classified_captures(spark, d).select("archive_uri", "line_no", "outcome")


def request_for_capture(spark: SparkSession, d: str) -> DataFrame:
    """Crawl requests built from start-request captures, each carrying its capture."""
    starts = _classified_captures(spark, d).where(F.col("outcome") == "start_request")
    return rules.request_for_capture(starts)


def crawl_stats(spark: SparkSession, d: str) -> DataFrame:
    """Index-crawl counters per spider of the crawling spiders."""
    classified = _classified_captures(spark, d).where(F.coalesce(F.col("crawl_from_index"), F.lit(False)))
    return stats.crawl_stats(classified)


def url_host(spark: SparkSession, d: str) -> DataFrame:
    """The lower-case host of every crawl request URL."""
    return _t(spark, d, "crawl_requests").select("request_id", urls.url_host(F.col("url")).alias("host"))


def request_skip(spark: SparkSession, d: str) -> DataFrame:
    """Whether each crawl request carries the flag that keeps it from being answered from archives."""
    return _t(spark, d, "crawl_requests").select("request_id", rules.crawl_skip(F.col("flags")).alias("skip"))


def classify_requests(spark: SparkSession, d: str) -> DataFrame:
    """The admission outcome of every crawl request: crawl_skip, off_site, blacklisted or pass."""
    req = _t(spark, d, "crawl_requests").select("request_id", "spider", "url", "flags")
    return rules.classify_requests(req, _t(spark, d, "collections")).select("request_id", "outcome")


# ------------------------------------------------------------------- records

def parsed_records(spark: SparkSession, d: str) -> DataFrame:
    """The records table reduced to narrow facts (type, replayable, status, protocol, body digest); no payload."""
    return rec.parse_records(_t(spark, d, "warc_records"))


def warc_ingest(spark: SparkSession, d: str) -> DataFrame:
    """Write the typed records table (payload kept byte for byte) and return its parsed columns."""
    out = work_dir(spark, "warc_ingest")
    records = _t(spark, d, "warc_records")
    parsed = rec.parse_records(records, extra=("warc_version", "concurrent_to", "warc_headers", "payload"))
    parsed.write.mode("overwrite").parquet(f"{out}/records")
    return spark.read.parquet(f"{out}/records").select(
        "warc_file", "offset", "warc_type", "target_uri", "warc_date", "record_id",
        "replayable", "protocol", "status", "body_length", "body_sha256",
    )


def http_split(spark: SparkSession, d: str) -> DataFrame:
    """Head and body sizes and body digest of every HTTP payload, split at the first blank line byte for byte."""
    return rec.split_payloads(_t(spark, d, "warc_records"))


def http_status_line(spark: SparkSession, d: str) -> DataFrame:
    """Protocol, status and reason of every response and revisit payload, and whether the line is recognised."""
    return rec.status_lines(_t(spark, d, "warc_records"))


def http_headers(spark: SparkSession, d: str) -> DataFrame:
    """The response headers of every HTTP payload as name/value rows, a repeated name keeping its last value."""
    return rec.header_rows(_t(spark, d, "warc_records"))


def response_class(spark: SparkSession, d: str) -> DataFrame:
    """Media type and response kind (html, xml, text, binary) of every replayable record."""
    return rec.response_classes(_t(spark, d, "warc_records"))


def payload_digest(spark: SparkSession, d: str) -> DataFrame:
    """Size and sha256/md5 digests of every record payload, as manifests list them."""
    return rec.payload_digests(_t(spark, d, "warc_records"))


def resource_name(spark: SparkSession, d: str) -> DataFrame:
    """Manifest resource names of the files a package holds."""
    files = _t(spark, d, "warc_records").select(F.concat(F.lit("archive/"), F.col("warc_file")).alias("path"))
    paths = files.unionByName(spark.range(1).select(F.lit("indexes/index.cdxj").alias("path"))).distinct()
    return paths.select("path", F.lower(F.try_element_at(F.split("path", "/"), F.lit(-1))).alias("name"))


def warc_offsets(spark: SparkSession, d: str) -> DataFrame:
    """Where each record starts when a file's records are appended in offset order."""
    from arcspark.operators.offsets import running_offsets
    r = _t(spark, d, "warc_records").select("warc_file", "offset", "length")
    return running_offsets(r, "warc_file", "offset", "length", "new_offset").select("warc_file", "offset", "new_offset")


def main_page(spark: SparkSession, d: str) -> DataFrame:
    """Per archive its main page: the first request record in file order."""
    from arcspark.operators.package import main_page as mp
    return mp(_t(spark, d, "warc_records"))


# ---------------------------------------------------------------- lookups

def _requests(spark: SparkSession, d: str) -> DataFrame:
    return _t(spark, d, "crawl_requests").select("request_id", "spider", "url", "method", "flags")


def lookup(spark: SparkSession, d: str) -> DataFrame:
    """Each crawl request answered by exact URL from the archive with the most captures; misses kept."""
    c = captures_of(spark, d).select("archive_uri", "line_no", "url", "mime", "filename", "offset")
    req = _requests(spark, d).select("request_id", "url")
    return lk.lookup(req, c, lk.busiest_archive(c)).select("request_id", "url", "line_no", "filename", "offset")


def lookup_multi(spark: SparkSession, d: str) -> DataFrame:
    """Each crawl request answered from the archives in priority order: the first whose latest capture has its record."""
    req = _requests(spark, d).select("request_id", "url")
    c = captures_of(spark, d).select("archive_uri", "line_no", "url", "mime", "filename", "offset").join(req.select("url"), "url", "left_semi")
    recs = _t(spark, d, "warc_records")
    return lk.lookup_multi(req, c, recs).select("request_id", "archive_uri", "line_no", "n_candidates")


def fetch_by_capture(spark: SparkSession, d: str) -> DataFrame:
    """Every capture with the record its index entry points to, or marked as missing."""
    c = captures_of(spark, d).select("archive_uri", "line_no", "filename", "offset")
    recs = _t(spark, d, "warc_records").select("archive_uri", "warc_file", "offset", "warc_type", "record_id")
    return lk.fetch_by_capture(c, recs).select("archive_uri", "line_no", "record_found", "warc_type", "record_id")


def missing_records_audit(spark: SparkSession, d: str) -> DataFrame:
    """Per archive the index entries that cannot be replayed: bad offsets, missing records, invalid lines."""
    lines = index_lines(spark, d)
    parsed = index.parse_lines(lines).drop("data")
    c = parsed.where(F.col("reason").isNull()).select("archive_uri", "line_no", "filename", "offset")
    recs = _t(spark, d, "warc_records").select("archive_uri", "warc_file", "offset", "warc_type", "record_id")
    found = lk.fetch_by_capture(c, recs)
    per_archive = found.groupBy("archive_uri").agg(
        F.count(F.lit(1)).alias("n_captures"),
        F.count(F.when(F.col("offset").isNull(), 1)).alias("n_bad_offset"),
        F.count(F.when(F.col("offset").isNotNull() & ~F.col("record_found"), 1)).alias("n_missing"),
    )
    invalid = parsed.where(F.col("reason").isNotNull()).groupBy("archive_uri").agg(
        F.count(F.lit(1)).alias("n_invalid_lines")
    )
    return per_archive.join(invalid, "archive_uri", "left").select(
        "archive_uri", "n_captures", "n_bad_offset", "n_missing",
        F.coalesce(F.col("n_invalid_lines"), F.lit(0)).cast("bigint").alias("n_invalid_lines"),
    )


# ------------------------------------------------------------------- replay

REPLAY_COLUMNS = ("request_id", "outcome", "status", "protocol", "body_sha256", "record_id", "wacz_uri")


def replayed(spark: SparkSession, d: str, digests: bool = True) -> DataFrame:
    """Replay of all crawl requests (narrow: no bytes); counters can do without body ``digests``."""
    c = captures_of(spark, d).select("archive_uri", "line_no", "url", "mime", "filename", "offset")
    records = parsed_records(spark, d)
    if not digests:
        records = records.withColumn("body_sha256", F.lit(None).cast("string"))
    return rp.replay_requests(_requests(spark, d), _t(spark, d, "collections"), c, records)


def replay_requests(spark: SparkSession, d: str) -> DataFrame:
    """Replay, write the replayed table (with bodies and provenance) and its counters; return outcomes."""
    out = work_dir(spark, "replay")
    narrow = replayed(spark, d)
    narrow.write.mode("overwrite").parquet(f"{out}/replayed_narrow")
    done = spark.read.parquet(f"{out}/replayed_narrow")
    rp.attach_bodies(done, _t(spark, d, "warc_records")).write.mode("overwrite").parquet(f"{out}/replayed")
    stats.replay_stats(done).write.mode("overwrite").parquet(f"{out}/replay_stats")
    return done.select(*REPLAY_COLUMNS)


def replay_stats(spark: SparkSession, d: str) -> DataFrame:
    """Replayed requests per spider and outcome."""
    return stats.replay_stats(replayed(spark, d, digests=False))


def replay_by_host(spark: SparkSession, d: str) -> DataFrame:
    """Replay outcomes per request host with the hit ratio, to find sites the archives cover poorly."""
    return rp.replay_by_host(replayed(spark, d, digests=False))


def provenance(spark: SparkSession, d: str) -> DataFrame:
    """Where each replayed hit came from: action 'read', record id and archive."""
    hits = replayed(spark, d, digests=False).where(F.col("outcome") == "hit")
    return hits.select("request_id", "provenance.action", "provenance.record_id", "provenance.wacz_uri")


def index_crawl(spark: SparkSession, d: str) -> DataFrame:
    """Index crawl: replay start requests of crawling spiders, write pages and counters."""
    out = work_dir(spark, "index_crawl")
    colls = _t(spark, d, "collections")
    c = captures_of(spark, d).select("archive_uri", "line_no", "url", "mime", "filename", "offset", "method")
    # the index lines are parsed and ruled once; numbering, replay and counters read that table
    rules.capture_rules(c, colls, rules.storage_roots(colls)).write.mode("overwrite").parquet(f"{out}/ruled")
    ruled_all = spark.read.parquet(f"{out}/ruled")
    ruled = cap.drop_revisits(ruled_all)
    seq = cap.iterate_index(ruled_all.select("archive_uri", "line_no", "url", "mime"))
    crawled = rp.index_crawl(ruled, parsed_records(spark, d), seq)
    crawled.write.mode("overwrite").parquet(f"{out}/pages")
    classified = ruled.withColumn("outcome", rules.classify_captures(ruled)).where(
        F.coalesce(F.col("crawl_from_index"), F.lit(False))
    )
    stats.crawl_stats(classified).write.mode("overwrite").parquet(f"{out}/crawl_stats")
    return spark.read.parquet(f"{out}/pages").select(
        "archive_uri", "line_no", "url", "seq", "outcome", "status", "body_sha256"
    )


# -------------------------------------------------------------- archive files

def list_archives(spark: SparkSession, d: str) -> DataFrame:
    """Per spider the stored archive files whose path matches its export template."""
    return asof.list_archives(_t(spark, d, "archive_listing"), _t(spark, d, "collections"))


def order_files(spark: SparkSession, d: str) -> DataFrame:
    """Each spider's archive files ranked by modification time, ties in listing order."""
    return asof.order_files(list_archives(spark, d))


def archive_exists(spark: SparkSession, d: str) -> DataFrame:
    """Source archives checked against storage; lists left without a usable archive are written as errors."""
    out = work_dir(spark, "archive_exists")
    lists = _t(spark, d, "source_lists")
    asof.archive_exists(asof.source_uris(lists), _t(spark, d, "archive_listing")) \
        .write.mode("overwrite").parquet(f"{out}/checked")
    checked = spark.read.parquet(f"{out}/checked")
    asof.lists_without_archive(checked, lists).withColumn("error", F.lit("no usable archive")) \
        .write.mode("overwrite").parquet(f"{out}/errors")
    return checked


def parse_target(spark: SparkSession, d: str) -> DataFrame:
    """Each configured lookup time parsed from ISO-8601 text (status ok, none or invalid)."""
    t = asof.parsed_targets(_t(spark, d, "lookup_targets"))
    return t.select("target_id", "target_ts", F.col("target_status").alias("status"))


def _ok_targets(spark: SparkSession, d: str) -> DataFrame:
    t = asof.parsed_targets(_t(spark, d, "lookup_targets"))
    return t.where(F.col("target_status") == "ok").select("target_id", "spider", "target_ts")


def asof_before(spark: SparkSession, d: str) -> DataFrame:
    """Per lookup target the spider's archive file last modified at or before the target time."""
    return asof.asof_before(list_archives(spark, d), _ok_targets(spark, d))


def asof_after(spark: SparkSession, d: str) -> DataFrame:
    """Per lookup target the spider's archive file first modified at or after the target time."""
    return asof.asof_after(list_archives(spark, d), _ok_targets(spark, d))


def asof_join(spark: SparkSession, d: str) -> DataFrame:
    """Each lookup target resolved with its named strategy; unknown strategies and bad times are reported."""
    return asof.asof_join(list_archives(spark, d), _t(spark, d, "lookup_targets"), _t(spark, d, "collections"))


def resolve_archives(spark: SparkSession, d: str) -> DataFrame:
    """Per lookup target the archive a replay crawl reads: a fixed file, or the as-of choice."""
    return asof.resolve_archives(list_archives(spark, d), _t(spark, d, "lookup_targets"), _t(spark, d, "collections"))


def strategy_registry(spark: SparkSession, d: str) -> DataFrame:
    """Targets resolved by the built-in strategies and a user-defined 'nearest'."""
    strategies = asof.STRATEGIES | {"nearest": asof.nearest_strategy}
    files = list_archives(spark, d)
    targets = asof.targets_with_strategy(_t(spark, d, "lookup_targets"), _t(spark, d, "collections"))
    return asof.resolve_targets(files, targets, strategies)


# -------------------------------------------------------------- URI templates

def template_base(spark: SparkSession, d: str) -> DataFrame:
    """The fixed prefix of each export template, before its first placeholder."""
    return _t(spark, d, "collections").select("collection", urls.template_base(F.col("export_uri")).alias("base"))


def template_regex(spark: SparkSession, d: str) -> DataFrame:
    """The pattern archive paths must fully match for each export template with placeholders."""
    c = _t(spark, d, "collections").where(urls.has_placeholder(F.col("export_uri")))
    return c.select("collection", urls.template_regex(F.col("export_uri"), F.col("spider")).alias("pattern"))


def is_uri_directory(spark: SparkSession, d: str) -> DataFrame:
    """Whether each export template and stored URI names a directory or a file."""
    a = _t(spark, d, "collections").select(F.col("export_uri").alias("uri"))
    b = _t(spark, d, "archive_listing").select("uri")
    u = a.unionByName(b).distinct()
    return u.select("uri", urls.is_uri_directory(F.col("uri")).alias("is_directory"))


def uri_scheme(spark: SparkSession, d: str) -> DataFrame:
    """The scheme of each archive URI and whether its storage is supported."""
    a = asof.source_uris(_t(spark, d, "source_lists")).select("uri")
    b = _t(spark, d, "archive_listing").select("uri")
    u = a.unionByName(b).distinct()
    scheme = urls.uri_scheme(F.col("uri"))
    return u.select("uri", scheme.alias("scheme"), urls.is_supported_scheme(scheme).alias("supported"))


def _spider_collection(spark: SparkSession, d: str) -> DataFrame:
    colls = rules.per_spider(_t(spark, d, "collections"))
    return colls.select("spider", "collection", "export_uri", "robots")


def expand_uri_template(spark: SparkSession, d: str) -> DataFrame:
    """Each collection's export template filled for every event time: destination folder and file name."""
    ev = _t(spark, d, "fetch_events").select("spider", "event_ts").distinct()
    j = ev.join(_spider_collection(spark, d), "spider")
    name = F.concat(F.col("collection"), F.lit("-"), times.format_compact(F.col("event_ts")), F.lit(".wacz"))
    place = urls.archive_address(F.col("export_uri"), F.col("spider"), F.col("event_ts"), name)
    return j.select("spider", "event_ts", place["dir"].alias("dir"), place["file_name"].alias("file_name"))


def _starts(spark: SparkSession, d: str) -> DataFrame:
    ev = _t(spark, d, "fetch_events")
    return ev.groupBy("spider").agg(F.min("event_ts").alias("start")).join(_spider_collection(spark, d), "spider", "left")


def warc_filename(spark: SparkSession, d: str) -> DataFrame:
    """The WARC file name each spider writes for its crawl, from the crawl start."""
    from arcspark.functions.warc import warc_filename as name
    s = _starts(spark, d)
    return s.select("spider", "start", name(F.col("collection"), F.col("start")).alias("name"))


def wacz_filename(spark: SparkSession, d: str) -> DataFrame:
    """The WACZ package name of each spider's crawl, from the crawl start."""
    from arcspark.functions.warc import wacz_filename as name
    s = _starts(spark, d)
    return s.select("spider", "start", name(F.col("collection"), F.col("start")).alias("name"))


def format_utc(spark: SparkSession, d: str) -> DataFrame:
    """Event times in the two UTC text forms archive headers and names use."""
    ev = _t(spark, d, "fetch_events").select("event_ts").distinct()
    return ev.select("event_ts", times.format_iso(F.col("event_ts")).alias("iso"),
                     times.format_compact(F.col("event_ts")).alias("compact"))


def manifest_defaults(spark: SparkSession, d: str) -> DataFrame:
    """Each collection's package title and description, defaults filled in."""
    from arcspark.operators.package import manifest_defaults as md
    return md(_t(spark, d, "collections"))


def export_stats(spark: SparkSession, d: str) -> DataFrame:
    """What the exporter writes, counted per spider: responses, requests and responses per status."""
    from arcspark.operators.export import distinct_events
    return stats.export_stats(distinct_events(_t(spark, d, "fetch_events")))


# ------------------------------------------------------------ captures table

def captures_sink(spark: SparkSession, d: str) -> DataFrame:
    """Write the captures table partitioned by spider and UTC capture date, and read it back."""
    from arcspark.sinks import captures as sink
    out = work_dir(spark, "captures_sink")
    colls = _t(spark, d, "collections")
    c = captures_of(spark, d)
    partitioned = sink.with_partitions(c, rules.spider_of(F.col("archive_uri"), rules.storage_roots(colls)))
    sink.write_captures(partitioned, f"{out}/captures")
    back = sink.read_captures(spark, f"{out}/captures", c.schema)
    return back.select("archive_uri", "line_no", "spider", "year", "month", "day")


# ------------------------------------------------------- pages and following

def extract_items(spark: SparkSession, d: str) -> DataFrame:
    """Quote items of every replayed HTML page; writes the items table with provenance."""
    from arcspark.operators import extract
    out = work_dir(spark, "extract_items")
    items = extract.quote_items(extract.html_pages(_t(spark, d, "warc_records")))
    items.write.mode("overwrite").parquet(f"{out}/items")
    return spark.read.parquet(f"{out}/items").select("warc_file", "offset", "item_no", "text", "author", "tags")


def extract_links(spark: SparkSession, d: str) -> DataFrame:
    """The next-page link of every replayed HTML page, resolved to an absolute URL."""
    from arcspark.operators import extract
    links = extract.next_links(extract.html_pages(_t(spark, d, "warc_records")))
    return links.select("warc_file", "offset", "href", "next_url")


def iterative_crawl(spark: SparkSession, d: str) -> DataFrame:
    """Crawl from the requested URLs by following next-page links until no new URL appears.

    Round 0 is each distinct requested URL with the spider and flags of its
    first request (smallest request_id). The per-URL answers and the links of
    all pages are computed and written once; each round then only joins.
    """
    from arcspark.operators import crawl, extract
    out = work_dir(spark, "iterative_crawl")
    c = captures_of(spark, d).select("archive_uri", "line_no", "url", "mime", "filename", "offset")
    rp.answers_by_url(c, parsed_records(spark, d)).write.mode("overwrite").parquet(f"{out}/answers")
    extract.next_links(extract.html_pages(_t(spark, d, "warc_records"))).write.mode("overwrite").parquet(f"{out}/links")
    first = F.min_by(F.struct("spider", "flags"), "request_id").alias("_first")
    start = _requests(spark, d).groupBy("url").agg(first).select("url", "_first.spider", "_first.flags")
    reached = crawl.follow_links(
        spark, start, _t(spark, d, "collections"),
        spark.read.parquet(f"{out}/answers"), spark.read.parquet(f"{out}/links"), out,
    )
    return reached.select("url", "depth", "outcome")


def items_by_author(spark: SparkSession, d: str) -> DataFrame:
    """Quote items and distinct tags per author over all replayed pages: which authors the archives cover."""
    from arcspark.operators import extract
    return extract.items_by_author(extract.quote_items(extract.html_pages(_t(spark, d, "warc_records"))))


def uncaptured_links(spark: SparkSession, d: str) -> DataFrame:
    """Links on archived pages that no archive can answer, with the pages that hold them: what to crawl next."""
    from arcspark.operators import extract
    return extract.uncaptured_links(extract.html_pages(_t(spark, d, "warc_records")), captures_of(spark, d))


def follow_redirects(spark: SparkSession, d: str) -> DataFrame:
    """The page each crawl request finally receives after archived redirects, and how many it took."""
    from arcspark.operators import crawl
    out = work_dir(spark, "follow_redirects")
    c = captures_of(spark, d).select("archive_uri", "line_no", "url", "mime", "filename", "offset")
    rp.answers_by_url(c, parsed_records(spark, d)).write.parquet(f"{out}/answers")
    answers = spark.read.parquet(f"{out}/answers")
    crawl.redirects(answers, _t(spark, d, "warc_records")).write.parquet(f"{out}/redirects")
    return crawl.follow_redirects(spark, _requests(spark, d), _t(spark, d, "collections"), answers, spark.read.parquet(f"{out}/redirects"), out)


# ------------------------------------------------------------ planning recrawls

def revisit_chains(spark: SparkSession, d: str) -> DataFrame:
    """Each revisit of the repeated crawls with the earlier capture that holds its payload, so that it can be replayed."""
    return history.revisit_origins(index.captures(_t(spark, d, "recrawl_lines")))


def page_changes(spark: SparkSession, d: str) -> DataFrame:
    """How often each page's content changed between the repeated crawls, to set recrawl intervals."""
    return history.page_changes(index.captures(_t(spark, d, "recrawl_lines")))


def stale_archives(spark: SparkSession, d: str, as_of: dt.datetime = dt.datetime(2027, 1, 1, tzinfo=dt.timezone.utc),
                   age: dt.timedelta = dt.timedelta(days=365)) -> DataFrame:
    """Archives whose newest capture is older than ``age`` at ``as_of``, with their spider, to plan recrawls."""
    spider = rules.spider_of(F.col("archive_uri"), rules.storage_roots(_t(spark, d, "collections")))
    return history.stale_archives(captures_of(spark, d), spider, as_of, age)


def current_captures(spark: SparkSession, d: str, deliveries: int = 3) -> DataFrame:
    """The newest usable capture of every URL, kept in a stored table while archives arrive in ``deliveries``."""
    table = f"{work_dir(spark, 'current_captures')}/table"
    lines = _t(spark, d, "recrawl_lines")
    for k in range(deliveries):
        arrived = lines.where(F.pmod(F.crc32("archive_uri"), F.lit(deliveries)) == k)
        current.merge_captures(index.captures(arrived), table)
    return current.read_current(spark, table).select("url", *current.COLUMNS)


def changed_pages(spark: SparkSession, d: str) -> DataFrame:
    """The pages that are new, changed or gone since the spider's previous crawl, so that only those are scraped again."""
    spider = rules.spider_of(F.col("archive_uri"), rules.storage_roots(_t(spark, d, "collections")))
    return history.changed_pages(index.captures(_t(spark, d, "recrawl_lines")), spider)


def merged_index(spark: SparkSession, d: str) -> DataFrame:
    """One sorted index over all archives; its parts, and which keys each holds, are stored for look-ups by key prefix."""
    return merged.write_merged(index_lines(spark, d), work_dir(spark, "merged_index"))
