"""Loading packages of every form, publishing crawls, and salvaging damaged files, on small rows made for the tests."""

from __future__ import annotations

import datetime as dt
import gzip
import json
import os
import zipfile

import pytest
from pyspark.sql import functions as F

from arcspark.plans import archive_io


def _record(k: int, text: str = "page") -> bytes:
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\n\r\n{text} {k}".encode()
    return (f"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:made-up:{k}>\r\nWARC-Target-URI: http://a.example/{k}\r\n"
            f"WARC-Date: 2024-01-01T00:00:0{k}Z\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: {len(block)}\r\n\r\n").encode() + block + b"\r\n\r\n"


def _line(k: int, name: str, offset: int, length: int) -> str:
    data = {"url": f"http://a.example/{k}", "mime": "text/html", "status": "200", "offset": str(offset), "length": str(length), "filename": name}
    return f"example,a)/{k} 2024010100000{k} {json.dumps(data)}\n"


def _package(path, index: str, deflated: bool, plain: bool) -> None:
    """Three records, the last of them in a gzip member with a fourth that has no index line."""
    records = [_record(k) for k in range(4)]
    members = records if plain else [*map(gzip.compress, records[:2]), gzip.compress(records[2] + records[3])]
    name = "a.warc" if plain else "a.warc.gz"
    text = "".join(_line(k, name, sum(map(len, members[:k])), len(members[k])) for k in range(3)) + "no entry\n"
    with zipfile.ZipFile(path, "w", zipfile.ZIP_DEFLATED if deflated else zipfile.ZIP_STORED) as package:
        package.writestr("archive/", b"")
        package.writestr(f"archive/{name}", b"".join(members))
        package.writestr(f"indexes/{index}", gzip.compress(text.encode()) if index.endswith(".gz") else text)


@pytest.fixture(scope="module")
def packages(spark, tmp_path_factory):
    """Packages of all forms, a damaged one, one without an index, and two that can't be opened."""
    folder = tmp_path_factory.mktemp("packages")
    forms = [(i, d, p) for i in ("index.cdxj", "index.cdxj.gz", "index.cdx", "index.cdx.gz") for d in (True, False) for p in (True, False)]
    for k, form in enumerate(forms):
        _package(folder / f"form{k:02}", *form)
    with zipfile.ZipFile(folder / "hurt", "w") as package:
        members = [gzip.compress(_record(k, "x" * 500)) for k in range(3)]
        members[1] = members[1][:60] + bytes(len(members[1]) - 60)
        package.writestr("archive/a.warc.gz", b"".join(members))
        package.writestr("indexes/index.cdxj.gz", gzip.compress(b"".join(os.urandom(9).hex().encode() + b"\n" for _ in range(99)))[:-200])
    with zipfile.ZipFile(folder / "bare", "w") as package:
        package.writestr("archive/a.warc", _record(7))
    (folder / "text").write_bytes(b"no zip")
    rows = [(f"s3://made-up/{p}", str(folder / p)) for p in [*(f"form{k:02}" for k in range(len(forms))), "hurt", "bare", "text", "absent"]]
    return spark.createDataFrame(rows, "archive_uri string, wacz_path string")


def test_requests_are_answered_from_every_form(spark, packages, tmp_path):
    requests = spark.createDataFrame([(k, "s", f"http://a.example/{k}", None) for k in range(4)], "request_id long, spider string, url string, flags array<string>")
    collections = spark.createDataFrame([("c", "s")], "collection string, spider string").selectExpr(
        "*", "cast(null as array<string>) allowed_domains", "cast(null as string) archive_regexp", "cast(null as string) blacklist_regexp",
        "true crawl_from_index", "'obey' robots", "cast(null as string) export_uri", "cast(null as array<string>) hosts", "cast(null as string) title",
        "cast(null as string) description", "cast(null as string) lookup_strategy")
    for k in (0, 3, 5, 14):  # deflated and stored, plain and gzipped
        one = packages.where(F.col("archive_uri").endswith(f"form{k:02}"))
        got = archive_io.replay_from(spark, one, requests, collections, f"{tmp_path}/{k}").orderBy("request_id").collect()
        assert [(r["outcome"], r["record_id"]) for r in got[:3]] == [("hit", f"<urn:made-up:{i}>") for i in range(3)], k
        assert got[3]["outcome"] != "hit"


def _events(spark, texts):
    start = dt.datetime(2024, 3, 5, 7, 8, 9)
    rows = [(k, s, start + dt.timedelta(hours=k), f"http://a.example/{k}", "GET", [], None, f"http://a.example/{k}", 200, "HTTP/1.1", [], t.encode()) for k, (s, t) in enumerate(texts)]
    headers = "array<struct<name: string, value: string>>"
    return spark.createDataFrame(rows + rows[:1], f"event_id long, spider string, event_ts timestamp, url string, method string, request_headers {headers}, request_body binary, response_url string, status int, protocol string, response_headers {headers}, response_body binary")


def _files(root) -> dict[str, int]:
    return {os.path.relpath(os.path.join(at, f), root): os.path.getsize(os.path.join(at, f)) for at, _, names in os.walk(root) for f in names if not f.endswith(".crc")}
