"""Tables stored as folders of many files, and plans that keep large data off the driver."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from arcspark.operators.offsets import running_offsets
from arcspark.plans import archive_io, archive_jobs, stream_jobs
from arcspark.sinks import warc
from arcspark.sources import index
from conftest import ARCHIVE_TABLES, rows_of


@pytest.fixture(scope="module")
def parts_dir(spark, small_dir, tmp_path_factory):
    """The smallest tables, each a folder of three files."""
    folder = tmp_path_factory.mktemp("parts")
    for name in ARCHIVE_TABLES:
        spark.read.parquet(os.path.join(small_dir, f"{name}.parquet")).repartition(3).write.parquet(str(folder / f"{name}.parquet"))
    return str(folder)


def test_export_stream_reads_a_table_of_many_files(spark, small_dir, parts_dir):
    columns = ["spider", "seq", "warc_type", "target_uri", "status", "indexed"]
    assert rows_of(stream_jobs.export_stream(spark, parts_dir), columns) == rows_of(archive_io.export_archive(spark, small_dir), columns)


def test_index_ingest_stream_reads_a_table_of_many_files(spark, small_dir, parts_dir):
    columns = ["archive_uri", "line_no", "url", "capture_ts", "mime", "offset"]
    assert rows_of(stream_jobs.index_ingest_stream(spark, parts_dir), columns) == rows_of(archive_jobs.index_ingest(spark, small_dir), columns)


def test_replay_stream_reads_a_table_of_many_files(spark, small_dir, parts_dir):
    columns = list(archive_jobs.REPLAY_COLUMNS)
    assert rows_of(stream_jobs.replay_stream(spark, parts_dir), columns) == rows_of(archive_jobs.replay_requests(spark, small_dir), columns)


def _plan(df) -> str:
    return df._jdf.queryExecution().sparkPlan().toString()


def test_records_of_packages_are_joined_with_nothing(spark, small_dir):
    above, reader, _ = _plan(archive_io.read_wacz_records(spark, small_dir)).partition("MapInArrow")
    assert reader and "Join" not in above


def test_lengths_of_records_are_not_broadcast(spark):
    """Offsets are right for files that cross partitions, and only the files' earlier bytes are broadcast."""
    sizes = spark.createDataFrame([(f"file-{k % 3}", k, k % 5 + 1) for k in range(300)], "warc_file string, seq long, gz_length long")
    placed = running_offsets(sizes.repartition(4), "warc_file", "seq", "gz_length")
    assert "LeftOuter, BuildRight" in _plan(placed)
    want = [(f"file-{k % 3}", k, sum(j % 5 + 1 for j in range(k % 3, k, 3))) for k in range(300)]
    assert rows_of(placed, ["warc_file", "seq", "new_offset"]) == sorted(want)


def test_places_of_records_are_not_broadcast(spark, tmp_path):
    records = spark.createDataFrame([("a.warc.gz", k, bytearray(b"made up")) for k in range(9)], "warc_file string, seq long, record binary")
    written = warc.write_records(records, str(tmp_path))
    assert "SortMergeJoin [_row" in _plan(written)
    ends = [(r["new_offset"], r["new_offset"] + r["gz_length"]) for r in written.orderBy("seq").collect()]
    assert [start for start, _ in ends] == [0, *(end for _, end in ends[:-1])]


def test_index_lines_are_numbered_where_they_are_read(spark, tmp_path):
    """The lines of large indexes are not shuffled to join the few counts that they are numbered by."""
    spark.range(0, 40, numPartitions=4).selectExpr("'line ' || id").write.text(str(tmp_path / "index"))
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        lines = index.read_cdxj(spark, str(tmp_path / "index"), archive_of=lambda path: F.regexp_extract(path, "^(.*)/", 1))
        assert "BroadcastHashJoin" in _plan(lines) and "SortMergeJoin" not in _plan(lines)
        assert rows_of(lines, ["line_no", "line"]) == [(k, f"line {k}") for k in range(40)]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
