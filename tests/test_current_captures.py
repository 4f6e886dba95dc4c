"""The stored table of newest captures: any order of deliveries, repeated ones, and failed ones."""

from __future__ import annotations

import datetime as dt
import itertools
import os

import pytest

from arcspark.sinks import current

CAPTURE = "archive_uri string, line_no long, url string, mime string, capture_ts timestamp, filename string, offset long"


def day(n):
    return dt.datetime(2025, 1, n)


ARCHIVES = {
    "a": [("a", 0, "u", None, day(9), "f", 0), ("a", 1, "u", None, day(2), "f", 1), ("a", 2, "v", "text/html", None, "f", 2)],
    "b": [("b", 0, "u", None, day(2), "g", 0), ("b", 1, "v", "warc/revisit", day(8), "g", 1), ("b", 2, None, None, day(8), "g", 2)],
    "c": [("c", 0, "u", None, day(1), "h", 0), ("c", 1, "v", None, None, "h", 1), ("c", 2, "w", None, day(3), "h", 2)],
}
#: The last line of an archive counts there, then the newest time, then the greatest archive.
WANT = {("u", "b", 0), ("v", "c", 1), ("w", "c", 2)}


def _rows(df):
    return {(r["url"], r["archive_uri"], r["line_no"]) for r in df.collect()}


@pytest.mark.parametrize("order", [*itertools.permutations("abc")][::2] + [("a", "c", "a", "b", "c")])
def test_every_order_of_deliveries_gives_the_same_table(spark, tmp_path, order):
    for name in order:
        table = current.merge_captures(spark.createDataFrame(ARCHIVES[name], CAPTURE), f"{tmp_path}/t")
    assert _rows(table) == WANT


def test_a_failed_delivery_changes_nothing(spark, tmp_path):
    table = f"{tmp_path}/t"
    current.merge_captures(spark.createDataFrame(ARCHIVES["a"], CAPTURE), table)
    before = _rows(current.read_current(spark, table))
    os.makedirs(f"{table}/version=2")  # what a merge that was ended half way leaves
    assert _rows(current.read_current(spark, table)) == before
    current.merge_captures(spark.createDataFrame(ARCHIVES["b"] + ARCHIVES["c"], CAPTURE), table)
    assert _rows(current.read_current(spark, table)) == WANT
