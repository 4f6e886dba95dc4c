"""Structured Streaming forms of replay, index ingest and export.

Every stream reads Parquet files as they arrive, writes through sinks that
are idempotent per micro-batch, and keeps its progress in a checkpoint
folder, so a stopped query restarts where it left off without writing any
row twice:

* replay: each batch is joined to the answers of its own URLs (stateless)
  and written under its own ``batch_id`` folder (a replayed batch
  overwrites its own folder);
* index ingest: each batch is parsed once and written to the captures and
  quarantine tables under its own ``batch_id`` folder (a replayed batch
  overwrites its own folder);
* export: redelivered events are dropped by comparing each batch with the
  events that earlier batches have written, so no state grows with the stream
  and copies are caught however late; each batch writes its own WARC files per spider,
  named by the batch id; indexing and packaging run once, when the stream
  has ended, over the committed batches only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arcspark.functions import warc
from arcspark.operators import export, replay as rp
from arcspark.operators.rules import per_spider
from arcspark.sinks import cdxj as cdxj_sink
from arcspark.sinks import warc as warc_sink
from arcspark.sources import index


def file_stream(spark: SparkSession, folder: str, schema, glob: str | None = None, max_files: int | None = None) -> DataFrame:
    """Parquet files of ``folder`` (optionally only those matching ``glob``) as a stream."""
    reader = spark.readStream.schema(schema)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    return reader.parquet(folder)


def run_available(query) -> None:
    """Wait for an ``availableNow`` query to finish; re-raise its error."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def replay_stream(requests: DataFrame, collections: DataFrame, answers: DataFrame, out: str, checkpoint: str):
    """Start the replay of a request stream into Parquet at ``out``; returns the streaming query.

    Each micro-batch first picks the answers of its own URLs. The batch is written to its own ``batch_id`` folder;
    a batch replayed after a failure overwrites its folder.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        urls = batch.select("url").distinct()
        needed = answers.join(urls, "url", "left_semi")
        rp.replay_against(batch, collections, needed).write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")

    return (
        requests.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
        .trigger(availableNow=True).start()
    )


def index_ingest_stream(lines: DataFrame, out: str, checkpoint: str):
    """Start ingesting a stream of index lines into ``out/captures`` and ``out/quarantine``."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        parsed = index.parse_lines(batch).drop("data").persist()
        try:
            parsed.where(F.col("reason").isNull()).select(*index.CAPTURE_COLUMNS) \
                .write.mode("overwrite").parquet(f"{out}/captures/batch_id={batch_id}")
            parsed.where(F.col("reason").isNotNull()).select("archive_uri", "line_no", "reason") \
                .write.mode("overwrite").parquet(f"{out}/quarantine/batch_id={batch_id}")
        finally:
            parsed.unpersist()

    return (
        lines.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
        .trigger(availableNow=True).start()
    )


MEMBER_COLUMNS = ("spider", "event_id", "event_ts", "type_order", "warc_type", "target_uri", "status", "record_id",
                  "warc_file", "new_offset", "gz_length", "surt", "ts14", "json", "indexed")


def unwritten(batch: DataFrame, batch_id: int, out: str) -> DataFrame:
    """The batch's events that no earlier batch has written to ``out``, each once.

    A copy carries the time of its event, so only what was written for the
    batch's own span of times is read. A batch that runs again after a failure is
    compared with the batches before it alone.
    """
    events = batch.dropDuplicates(["event_id"])
    if batch_id == 0:
        return events
    first, last = batch.agg(F.min("event_ts"), F.max("event_ts")).first()
    written = batch.sparkSession.read.parquet(f"{out}/members").where(
        (F.col("batch_id") < batch_id) & (F.col("event_ts").between(F.lit(first), F.lit(last)) | F.col("event_ts").isNull()))
    return events.join(written.select("event_id"), "event_id", "left_anti").select(*batch.columns)


def export_stream(events: DataFrame, collections: DataFrame, out: str, checkpoint: str, host: str | None = None,
                  max_file_bytes: int = warc_sink.MAX_FILE_BYTES):
    """Start archiving a stream of fetch events: WARC files of about ``max_file_bytes`` per spider and batch.

    Redelivered events are dropped exactly, however late they come
    (:func:`unwritten`).
    """
    host = host or warc.short_hostname()
    conf = per_spider(collections).select("spider", "collection", "robots")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        name = F.concat(
            F.concat_ws("-", F.coalesce(F.col("collection"), F.col("spider")), F.lit(f"{batch_id + 1:05d}"), F.lit(host)),
            F.lit(".warc.gz"),
        )
        recs = (
            export.event_records(unwritten(batch, batch_id, out)).join(conf, "spider", "left")
            .withColumn("warc_file", name)
            .withColumn("_order", F.struct("event_ts", "event_id", "type_order"))
        )
        part = f"/batch_id={batch_id}"
        recs = cdxj_sink.with_index_fields(recs.withColumnRenamed("block", "payload")).drop("payload")
        members = warc_sink.write_records(recs, out, "_order", max_file_bytes, part).withColumn("indexed", F.col("warc_type") == "response")
        entries = cdxj_sink.index_rows(members.withColumnRenamed("event_ts", "warc_date")).select("warc_file", "new_offset", "surt", "ts14", "json")
        members.join(entries, ["warc_file", "new_offset"], "left").select(*MEMBER_COLUMNS) \
            .write.mode("overwrite").parquet(f"{out}/members{part}")

    return (
        events.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
        .trigger(availableNow=True).start()
    )


def finish_export(spark: SparkSession, out: str, collections: DataFrame, host: str | None = None) -> DataFrame:
    """After the stream: warcinfo file per spider, CDXJ index and WACZ per spider over committed batches.

    Returns one row per written record with ``seq`` per spider (warcinfo
    first, then events in time order), whatever the batch split was.
    """
    from arcspark.operators.sequence import sequence
    from arcspark.plans.archive_io import package_spiders

    host = host or warc.short_hostname()
    members = spark.read.parquet(f"{out}/members")
    files = export.spider_files(members.where(F.col("event_id").isNotNull()), collections, host).withColumn(
        "warc_file",
        F.concat(F.concat_ws("-", F.col("collection"), F.lit("00000"), F.lit(host)), F.lit(".warc.gz")),
    )
    # one more part of the batches' layout, so ``{out}/files`` reads as one table
    info = warc_sink.write_records(export.warcinfo_records(files).drop("block"), out, "type_order", part="/batch_id=info")
    cols = ["spider", "event_id", "event_ts", "type_order", "warc_type", "target_uri", "status", "warc_file"]
    rows = members.select(*cols, "indexed").unionByName(
        info.select(*cols).withColumn("indexed", F.lit(False))
    )
    numbered = sequence(rows, [F.col("spider"), F.col("type_order") > 0, F.col("event_ts"), F.col("event_id"),
                               F.col("type_order")], name="_g")
    first = numbered.groupBy("spider").agg(F.min("_g").alias("_first"))
    result = numbered.join(first, "spider").withColumn("seq", (F.col("_g") - F.col("_first")).cast("bigint"))
    result.drop("_g", "_first").write.mode("overwrite").parquet(f"{out}/records")
    written = spark.read.parquet(f"{out}/records")
    entries = members.where(F.col("indexed"))
    cdxj_sink.write_index(entries, f"{out}/indexes", "spider")
    package_spiders(spark, out, written, collections, files.withColumn("wacz_path", F.concat(F.lit(f"{out}/packages/"), "wacz_file")))
    return written
