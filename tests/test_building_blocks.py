"""Building blocks on small rows built here, including the awkward cases.

All index lines, payloads and pages below are made up for these tests.
"""

from __future__ import annotations

import gzip
import hashlib
import os

import pytest
from pyspark.sql import functions as F

from arcspark.functions import http, urls
from arcspark.sinks import captures as captures_sink
from arcspark.sources import index


def _lines(spark, lines):
    rows = [("a.wacz", "indexes/index.cdxj", i, line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "archive_uri string, index_path string, line_no bigint, line string")


def test_index_line_reasons_and_fields(spark):
    lines = [
        'com,example)/ 20240101000000 {"url": "https://example.com/", "mime": "text/html", "status": "200", '
        '"offset": "12", "length": "34", "filename": "f.warc.gz"}',
        "  com,example)/a?b=1 20240101000000123 {\"url\": \"https://example.com/a?b=1\", \"offset\": \"x1\"}\r\t",
        "",
        "   ",
        "urn:pageinfo:https://example.com/ 20240101000000 {}",
        "com,example)/ 2024010100 {\"url\": \"u\"}",
        'com,example)/ 20240101000000 {"url": "u"',
        'com,example)/ 20240101000000 {"mime": "text/html"}',
        'com,example)/ 20241301000000 {"url": "u\\u00e9", "method": "POST", "offset": 7}',
        "com,example)/ 20240101000000 {not json}",
        'com,example)/ 20240101000000 ["url"]',
    ]
    parsed = {r["line_no"]: r for r in index.parse_lines(_lines(spark, lines)).collect()}
    reasons = [parsed[i]["reason"] for i in range(len(lines))]
    assert reasons == [None, None, "empty", "empty", "no_match", "no_match", "no_match", "no_url", None, "bad_json", "no_match"]
    first = parsed[0]
    assert (first["host"], first["path"], first["query"], first["offset"], first["length"]) == ("com,example", "/", "", 12, 34)
    second = parsed[1]
    assert (second["path"], second["query"], second["offset"]) == ("/a", "b=1", None)
    assert second["capture_ts"].microsecond == 123000
    odd = parsed[8]
    assert odd["capture_ts"] is None and odd["url"] == "ué" and odd["method"] == "POST" and odd["offset"] == 7
    assert parsed[0]["method"] == "GET"


def _payload_df(spark, payloads):
    return spark.createDataFrame([(i, p) for i, p in enumerate(payloads)], "id int, payload binary")


def test_http_split_is_byte_exact(spark):
    body = b"\xff\xfe<html>\r\n\r\nstill body</html>"
    payloads = [
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\n\r\n" + body,
        b"HTTP/1.1 404\r\nX: y",
        b"garbage",
    ]
    df = _payload_df(spark, payloads).select(
        "id", http.body_bytes(F.col("payload")).alias("body"), *[c.alias(n) for n, c in http.status_fields(F.col("payload")).items()]
    )
    rows = {r["id"]: r for r in df.collect()}
    assert bytes(rows[0]["body"]) == body
    assert (rows[0]["protocol"], rows[0]["status"], rows[0]["reason"]) == ("HTTP/1.1", 200, "OK")
    assert rows[1]["body"] is None and (rows[1]["status"], rows[1]["reason"]) == (404, "")
    assert rows[2]["status"] is None and rows[2]["recognised"] is False


def test_headers_last_value_and_missing_colon(spark):
    payloads = [
        b"HTTP/1.1 200 OK\r\nSet-Cookie: a\r\nset-cookie: b\r\nSet-Cookie:  c\r\n\r\n",
        b"HTTP/1.1 200 OK\r\nGood: 1\r\nno colon here\r\n\r\n",
    ]
    df = _payload_df(spark, payloads).select("id", http.headers_map(F.col("payload")).alias("h"))
    rows = {r["id"]: r["h"] for r in df.collect()}
    assert rows[0] == {"Set-Cookie": "c", "set-cookie": "b"}
    assert rows[1] is None


@pytest.mark.parametrize(
    "url, host",
    [
        ("https://User:pw@WWW.Example.COM:8080/x", "www.example.com"),
        ("http://[::1]:80/", "::1"),
        (" https://example.com/", None),
        ("example.com/path", None),
        ("not a url", None),
        ("https:///nohost", None),
        ("ftp://files.example/a", "files.example"),
    ],
)
def test_url_host(spark, url, host):
    assert spark.range(1).select(urls.url_host(F.lit(url)).alias("h")).first()["h"] == host


def test_read_cdxj_numbers_lines_across_parts(spark, tmp_path):
    folder = tmp_path / "indexes" / "archive=a"
    folder.mkdir(parents=True)
    (folder / "part-00000.txt").write_text("l0\nl1\nl2\n")
    (folder / "part-00001.txt").write_text("l3\nl4\n")
    other = tmp_path / "indexes" / "archive=b"
    other.mkdir()
    with gzip.open(other / "part-00000.txt.gz", "wt") as f:
        f.write("m0\nm1\n")
    df = index.read_cdxj(spark, str(tmp_path / "indexes"),
                         archive_of=lambda p: F.regexp_extract(p, r"archive=([^/]+)/", 1))
    got = sorted((r["archive_uri"], r["line_no"], r["line"]) for r in df.collect())
    assert got == [("a", 0, "l0"), ("a", 1, "l1"), ("a", 2, "l2"), ("a", 3, "l3"), ("a", 4, "l4"),
                   ("b", 0, "m0"), ("b", 1, "m1")]


def test_captures_table_overwrites_only_written_partitions(spark, tmp_path):
    path = str(tmp_path / "captures")
    schema = "archive_uri string, line_no bigint, capture_ts timestamp"
    first = spark.createDataFrame(
        [("s3://x/alpha/a.wacz", 0, None), ("s3://x/alpha/a.wacz", 1, None), ("s3://x/beta/b.wacz", 0, None)], schema
    ).withColumn("capture_ts", F.to_timestamp(F.lit("2024-05-06 07:08:09")))
    spider = F.regexp_extract("archive_uri", r"^s3://x/([^/]+)/", 1)
    captures_sink.write_captures(captures_sink.with_partitions(first, spider), path)
    again = spark.createDataFrame([("s3://x/beta/b.wacz", 5, None)], schema).withColumn("capture_ts", F.lit(None).cast("timestamp"))
    captures_sink.write_captures(captures_sink.with_partitions(again, spider), path)
    back = captures_sink.read_captures(spark, path, first.schema)
    got = sorted((r["spider"], r["line_no"], r["year"], r["month"], r["day"]) for r in back.collect())
    assert got == [("alpha", 0, 2024, 5, 6), ("alpha", 1, 2024, 5, 6), ("beta", 0, 2024, 5, 6), ("beta", 5, None, None, None)]
    assert os.path.isdir(os.path.join(path, "spider=alpha", "year=2024", "month=5", "day=6"))


def test_gzip_members_are_deterministic(spark):
    from arcspark.sinks.warc import compress

    df = spark.createDataFrame([(b"WARC/1.1\r\n\r\nabc",)], "record binary")
    a = compress(df).first()["gz"]
    b = compress(df).first()["gz"]
    assert a == b and gzip.decompress(a) == b"WARC/1.1\r\n\r\nabc"
    assert hashlib.sha256(a).hexdigest() == hashlib.sha256(b).hexdigest()


def test_headers_map_needs_no_last_win_policy(spark):
    key = "spark.sql.mapKeyDedupPolicy"
    before = spark.conf.get(key)
    spark.conf.set(key, "EXCEPTION")
    try:
        df = _payload_df(spark, [b"HTTP/1.1 200 OK\r\nA: 1\r\nB: 2\r\nA: 3\r\n\r\n"])
        assert df.select(http.headers_map(F.col("payload")).alias("h")).first()["h"] == {"A": "3", "B": "2"}
    finally:
        spark.conf.set(key, before)


def test_two_collections_of_one_spider_do_not_multiply_rows(spark):
    from arcspark.operators import rules

    # made-up settings: two collections name the same spider
    collections = spark.createDataFrame(
        [("b_coll", "s", ["a.example"], None, "x", True), ("a_coll", "s", ["b.example"], None, None, True)],
        "collection string, spider string, allowed_domains array<string>, archive_regexp string, "
        "blacklist_regexp string, crawl_from_index boolean",
    )
    requests = spark.createDataFrame(
        [(1, "s", "https://b.example/x", None), (2, "s", "https://a.example/", None)],
        "request_id bigint, spider string, url string, flags array<string>",
    )
    got = sorted((r["request_id"], r["outcome"]) for r in rules.classify_requests(requests, collections).collect())
    assert got == [(1, "pass"), (2, "off_site")]


def test_captures_table_prunes_partitions(spark, tmp_path):
    path = str(tmp_path / "captures")
    schema = "archive_uri string, line_no bigint, capture_ts timestamp"
    rows = spark.createDataFrame(
        [("s3://x/alpha/a.wacz", 0, None), ("s3://x/beta/b.wacz", 1, None)], schema
    ).withColumn("capture_ts", F.to_timestamp(F.lit("2024-05-06 07:08:09")))
    spider = F.regexp_extract("archive_uri", r"^s3://x/([^/]+)/", 1)
    captures_sink.write_captures(captures_sink.with_partitions(rows, spider), path)
    back = captures_sink.read_captures(spark, path, rows.schema)
    picked = back.where((F.col("spider") == "alpha") & (F.col("year") == 2024))
    plan = picked._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(spider" in plan and "(spider#" in plan
    assert [r["line_no"] for r in picked.collect()] == [0]


def test_ranged_reads_of_a_handmade_warc_file(spark, tmp_path):
    from arcspark.sources import warc_files

    def record(uri: str, block: bytes, version: str = "WARC/1.1") -> bytes:
        # made-up records for the test
        head = (f"{version}\r\nWARC-Type: response\r\nWARC-Target-URI: {uri}\r\n"
                f"WARC-Record-ID: <urn:uuid:{uri[-1] * 8}-0000-3000-8000-000000000000>\r\n"
                f"Content-Type: application/http; msgtype=response\r\nContent-Length: {len(block)}\r\n\r\n")
        return gzip.compress(head.encode() + block + b"\r\n\r\n", mtime=0)

    first = record("https://ex.example/1", b"HTTP/1.1 200 OK\r\n\r\nbody one")
    second = record("https://ex.example/2", b"HTTP/1.1 404\r\n\r\n")
    odd = record("https://ex.example/3", b"x", version="WARC/0.9")
    path = tmp_path / "f.warc.gz"
    path.write_bytes(first + second + odd)
    entries = spark.createDataFrame(
        [(1, str(path), 0, len(first)), (2, str(path), len(first), len(second)), (3, str(path), 5, 40),
         (4, str(path), len(first) + len(second), len(odd)), (5, str(tmp_path / "missing.warc.gz"), 0, 10)],
        "id int, path string, offset bigint, length bigint",
    )
    got = {r["id"]: r for r in warc_files.fetch_records(entries, "path", "offset", "length").collect()}
    assert got[1]["target_uri"] == "https://ex.example/1" and bytes(got[1]["payload"]).endswith(b"body one")
    assert got[2]["target_uri"] == "https://ex.example/2" and got[2]["warc_type"] == "response"
    for bad in (3, 4, 5):
        assert got[bad]["payload"] is None and got[bad]["target_uri"] is None


def test_scan_reports_records_it_does_not_accept(spark, tmp_path):
    from arcspark.sources import warc_files

    def member(text: bytes) -> bytes:
        return gzip.compress(text, mtime=0)

    # made-up members: a good record, an unsupported version, junk, another good record
    good = b"WARC/1.0\r\nWARC-Type: request\r\nContent-Length: 2\r\n\r\nab\r\n\r\n"
    path = tmp_path / "s.warc.gz"
    path.write_bytes(member(good) + member(b"WARC/2.0\r\nContent-Length: 0\r\n\r\n\r\n\r\n")
                     + member(b"not a record") + member(good.replace(b"request", b"response")))
    files = spark.createDataFrame([(str(path),)], "path string")
    got = sorted((r["seq"], r["warc_type"], r["payload"] and bytes(r["payload"]), r["fault"]) for r in warc_files.read_warc(files).collect())
    assert got == [(0, "request", b"ab", None), (1, None, None, "the version 'WARC/2.0' is not known"),
                   (2, None, None, "no record begins here"), (3, "response", b"ab", None)]
