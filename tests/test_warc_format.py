"""The ``warc`` data source: what is written comes back, filters are pushed, failed writes leave nothing."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F
from pyspark.sql.datasource import EqualTo

from arcspark.plans import archive_io
from arcspark.sources import warc_files, warc_format
from conftest import duck


@pytest.fixture()
def records(spark):
    """Made-up records of three types, one of them empty."""
    warc_format.register(spark)
    rows = [("WARC/1.1", [("WARC-Type", kind), ("Content-Length", str(len(block)))], bytearray(block))
            for kind, block in [("warcinfo", b""), ("response", b"a" * 5000), ("request", b"\x00\xff"), ("response", b"\r\n\r\n")]]
    return spark.createDataFrame(rows, "warc_version string, warc_headers array<struct<name: string, value: string>>, payload binary")


def test_written_records_come_back_and_filters_are_pushed(spark, records, tmp_path):
    out = str(tmp_path / "out")
    records.repartition(2).write.format("warc").mode("append").option("maxFileBytes", 1).save(out)
    assert len(list((tmp_path / "out").iterdir())) == 4, "each record fills a file, and no staging folder is left"
    back = spark.read.format("warc").load(out)
    columns = ["warc_version", "warc_headers", "payload"]
    assert sorted(back.select(columns).collect(), key=str) == sorted(records.collect(), key=str)
    same = warc_files.read_warc(warc_files.list_files(spark, out)).select(columns)
    assert sorted(same.collect(), key=str) == sorted(records.collect(), key=str)
    responses = back.where("warc_type = 'response' and length(payload) > 4")
    assert [len(r["payload"]) for r in responses.collect()] == [5000]
    assert not list(warc_format.WarcReader(out).pushFilters([EqualTo(("warc_type",), "response")]))


def test_an_empty_archive(spark, records, tmp_path):
    records.limit(0).write.format("warc").mode("append").save(str(tmp_path / "none"))
    assert spark.read.format("warc").load(str(tmp_path / "none")).collect() == []


def test_a_failed_write_leaves_no_files(spark, records, tmp_path):
    with pytest.raises(Exception, match="leave out rows with a fault"):
        records.withColumn("warc_version", F.when(F.length("payload") != 2, F.col("warc_version"))).write.format("warc").mode("append").save(str(tmp_path / "out"))
    assert not [p for p in tmp_path.rglob("*") if p.is_file()]


def test_only_responses_are_copied(spark, sf_dir):
    want = duck(sf_dir).sql("select record_id, payload from warc_records where warc_type = 'response'").fetchall()
    got = archive_io.response_archives(spark, sf_dir).collect()
    assert all(r["fault"] is None and r["warc_type"] == "response" for r in got)
    assert sorted((r["record_id"], r["payload_sha256"]) for r in got) == sorted((i, hashlib.sha256(p).hexdigest()) for i, p in want)
