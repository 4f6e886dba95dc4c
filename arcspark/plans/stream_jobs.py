"""Streaming jobs over a folder of tables: the table file is read as a file stream.

Each job runs its query with an ``availableNow`` trigger (all input that is
there, then stop), keeps its checkpoint in the session's shared work folder,
and returns the final table it wrote. Rerunning with the same ``out`` and
checkpoint resumes instead of writing rows again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arcspark.operators import replay as rp
from arcspark.plans.archive_jobs import REPLAY_COLUMNS, _t, captures_of, parsed_records
from arcspark.session import work_dir
from arcspark.streaming import streams


def _stream_of(spark: SparkSession, d: str, name: str, max_files: int | None = None) -> DataFrame:
    schema = _t(spark, d, name).schema
    # a table is one file or a folder of files: a pattern may match either, while a plain path must be a folder
    return streams.file_stream(spark, f"{d.rstrip('/')}/{name}.parque[t]", schema, max_files=max_files)


def replay_stream(spark: SparkSession, d: str, out: str | None = None) -> DataFrame:
    """Crawl requests read as a stream and answered from the archives, batch by batch."""
    out = out or work_dir(spark, "replay_stream")
    c = captures_of(spark, d).select("archive_uri", "line_no", "url", "mime", "filename", "offset")
    answers = rp.answers_by_url(c, parsed_records(spark, d))
    answers.write.mode("overwrite").parquet(f"{out}/answers")
    requests = _stream_of(spark, d, "crawl_requests").select("request_id", "spider", "url", "method", "flags")
    q = streams.replay_stream(requests, _t(spark, d, "collections"), spark.read.parquet(f"{out}/answers"),
                              f"{out}/replayed", f"{out}/_checkpoint")
    streams.run_available(q)
    return spark.read.parquet(f"{out}/replayed").select(*REPLAY_COLUMNS)


def index_ingest_stream(spark: SparkSession, d: str, out: str | None = None) -> DataFrame:
    """Index lines read as a stream and ingested into the captures and quarantine tables."""
    out = out or work_dir(spark, "index_ingest_stream")
    lines = _stream_of(spark, d, "index_lines")
    streams.run_available(streams.index_ingest_stream(lines, out, f"{out}/_checkpoint"))
    return spark.read.parquet(f"{out}/captures").select("archive_uri", "line_no", "url", "capture_ts", "mime", "offset")


def export_stream(spark: SparkSession, d: str, out: str | None = None) -> DataFrame:
    """Fetch events read as a stream and archived; indexed and packaged when the stream ends."""
    out = out or work_dir(spark, "export_stream")
    events = _stream_of(spark, d, "fetch_events")
    colls = _t(spark, d, "collections")
    streams.run_available(streams.export_stream(events, colls, out, f"{out}/_checkpoint"))
    written = streams.finish_export(spark, out, colls)
    return written.select(
        "spider", "seq", "warc_type", "target_uri", F.col("event_ts").alias("warc_date"), "status", "indexed"
    )
