"""Archive input as it turns up in practice: many records per member, plain files, junk after JSON, nested elements."""

from __future__ import annotations

import gzip

from pyspark.sql import functions as F

from arcspark import session
from arcspark.functions import cdxj
from arcspark.sources import warc_files


def _record(k: int, block: bytes) -> bytes:
    return f"WARC/1.1\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:made-up:{k}>\r\nContent-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n"


def test_every_record_of_plain_and_gzip_files(spark, tmp_path):
    blocks = [b"one", b"", b"two\r\n\r\nWARC/1.1 is text here", b"x" * 3_000_000]
    records = [_record(k, b) for k, b in enumerate(blocks)]
    (tmp_path / "plain.warc").write_bytes(b"".join(records))
    (tmp_path / "one-member.warc.gz").write_bytes(gzip.compress(b"".join(records)))
    (tmp_path / "members.warc.gz").write_bytes(b"".join(map(gzip.compress, records)))
    files = spark.createDataFrame([(str(p),) for p in sorted(tmp_path.iterdir())], "path string")
    got = warc_files.read_warc(files).select("path", "seq", "payload").orderBy("path", "seq").collect()
    assert [(r["seq"], bytes(r["payload"])) for r in got] == list(enumerate(blocks)) * 3


def test_missing_files_and_bad_bytes_give_null_records(spark, tmp_path):
    good = gzip.compress(_record(1, b"here"))
    (tmp_path / "a.warc.gz").write_bytes(good)
    entries = spark.createDataFrame(
        [(1, str(tmp_path / "a.warc.gz"), 0, len(good)), (2, str(tmp_path / "a.warc.gz"), 3, 9), (3, str(tmp_path / "none.warc.gz"), 0, 9)],
        "id int, path string, at long, size long",
    )
    got = {r["id"]: r["payload"] for r in warc_files.fetch_records(entries, "path", "at", "size").select("id", "payload").collect()}
    assert (bytes(got[1]), got[2], got[3]) == (b"here", None, None)


def test_index_data_is_exactly_one_object(spark):
    texts = ['{"url":"a"}', '{"url":"a"} {"b":1}', '{"url":"a"}} }', '{"url":"a"},{"b":1}', "{}"]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string").select("i", cdxj.data_map(F.col("t")).alias("m")).orderBy("i").collect()
    assert [r["m"] for r in rows] == [{"url": "a"}, None, None, None, {}]


def test_urls_without_a_host_have_a_key_the_grammar_accepts(spark):
    rows = spark.createDataFrame([("dns:example.com",), ("urn:x:(1) 2",)], "u string")
    line = F.concat(cdxj.surt_key(F.col("u")), F.lit(' 20240101000000 {"url":"x"}'))
    assert all(r[0] for r in rows.select(cdxj.matches(line)).collect())


def test_s3a_is_s3(monkeypatch):
    asked = []
    monkeypatch.setattr(session, "_from_uri", asked.append)
    session.filesystem("s3a://bucket/key")
    assert asked == ["s3://bucket/key"]


def test_iso_forms_of_lookup_times(spark):
    import datetime as dt

    from pyspark.sql import functions as F

    from arcspark.functions.times import parse_target

    good = ["2024-01-01", "20240101", "20240101T101112", "2024-W01-1", "2024W017", "2024-W52", "2020-W53-7", "2024-01-01T12",
            "2024-01-01 12:30", "2024-01-01T12:30:15.25+05:30", "20240101T1230-0100", "2024-01-01T00:00:00,123456789Z", "2024-01-01T12+02"]
    bad = ["2024-13-01", "2024-W54-1", "2023-W53-1", "2024-1-1", " 2024-01-01", "2024-01-01T", "2024-01-01T25:00", "2024-01-01T12.5", "now", "2024-01-01T12:3"]
    rows = spark.createDataFrame([(t,) for t in good + bad], "t string").select("t", parse_target(F.col("t")).cast("string").alias("ts")).collect()

    def utc(text):
        time = dt.datetime.fromisoformat(text)
        return time.astimezone(dt.timezone.utc).replace(tzinfo=None) if time.tzinfo else time

    assert {r.t: r.ts and dt.datetime.fromisoformat(r.ts) for r in rows} == {t: utc(t) for t in good} | dict.fromkeys(bad)


def test_spider_names_that_paths_escape_keep_their_index(spark, small_dir, tmp_path):
    from pyspark.sql import functions as F

    from arcspark.plans import archive_io

    for table in ("fetch_events", "collections"):
        renamed = spark.read.parquet(f"{small_dir}/{table}.parquet").withColumn("spider", F.concat("spider", F.lit(":=%41")))
        renamed.write.parquet(f"{tmp_path}/{table}.parquet")
    archive_io.export_to(spark, str(tmp_path), f"{tmp_path}/out").count()
    indexes = spark.read.parquet(f"{tmp_path}/out/resources").where("path like 'indexes/%'").collect()
    assert indexes and all(r["bytes"] > 0 for r in indexes)


def test_index_numbers_keep_their_text(spark):
    """A made-up index line: numbers inside strings, nested values and long integers must not change either."""
    from arcspark.sources import index

    data = r'{"url":"http://a/1.50?x=\"2.5\" 3","n":1.50,"e":1E5,"z":-0,"o":{"k":[1.0,"2.0"]},"s":"7.0","x":null}'
    line = spark.createDataFrame([("a", "i", 0, f"com,a)/ 20200101000000 {data}")], "archive_uri string, index_path string, line_no long, line string")
    assert {r["key"]: r["value"] for r in index.data_rows(line).collect()} == {
        "url": 'http://a/1.50?x="2.5" 3', "n": "1.50", "e": "1E5", "z": "-0", "o": '{"k":[1.0,"2.0"]}', "s": "7.0", "x": None}
