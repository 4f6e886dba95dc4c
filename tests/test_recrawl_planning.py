"""Links, redirects, revisits and changes on small tables written for the test."""

from __future__ import annotations

import datetime as dt

from arcspark.operators import history
from arcspark.operators.records import parse_records

CAPTURE = "archive_uri string, line_no long, url string, digest string, capture_ts timestamp, mime string, filename string, offset long"
RECORD = ("archive_uri string, warc_file string, offset long, length long, warc_type string, target_uri string, "
          "warc_date timestamp, record_id string, content_type string, payload binary")


def day(n):
    return dt.datetime(2025, 1, n)


def response(offset, url, head, body=b""):
    return ("a", "f", offset, 1, "response", url, day(1), f"r{offset}", "application/http", head + b"\r\n\r\n" + body)


def test_revisits_and_changes(spark):
    rows = [
        ("a", 0, "u", "x", day(1), "text/html", "f", 0), ("b", 0, "u", "x", day(1), None, "g", 5),
        ("a", 1, "u", "x", day(2), "warc/revisit", "f", 9), ("a", 2, "u", "y", day(3), "text/html", "f", 12),
        ("a", 3, "u", "x", day(4), "warc/revisit", "f", 15), ("a", 4, "u", "y", day(3), "warc/revisit", "f", 18),
        ("a", 5, "u", None, day(5), "warc/revisit", "f", 21), ("a", 6, None, "x", day(5), "warc/revisit", "f", 24),
    ]
    captures = spark.createDataFrame(rows, CAPTURE)
    origins = {r.line_no: (r.ref_archive_uri, r.ref_line_no) for r in history.revisit_origins(captures).collect()}
    assert origins == {1: ("a", 0), 3: ("a", 0), 4: (None, None), 5: (None, None), 6: (None, None)}
    changes = {r.url: (r.n_captures, r.n_versions, r.n_changes, r.last_change_ts) for r in history.page_changes(captures).collect()}
    assert changes == {"u": (6, 2, 2, day(4)), None: (1, 1, 0, None)}


def test_one_url_over_many_pieces(spark):
    rows = [("a", i, "u", "x" if i == 0 else "y", dt.datetime(2025, 1, 1) + dt.timedelta(seconds=i),
             "text/html" if i < 2 else "warc/revisit", "f", i) for i in range(2000)]
    captures = spark.createDataFrame(rows, CAPTURE)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        assert history.revisit_origins(captures).where("ref_line_no = 1").count() == 1998
        assert history.page_changes(captures).first().n_changes == 1
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
