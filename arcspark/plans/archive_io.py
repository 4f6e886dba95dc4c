"""Jobs that write and read archive files: WARC, CDXJ, WACZ and the export of fetch events.

Every job writes below a fresh folder of the session's shared work folder,
materialises each stage once (written files or Parquet tables), and reads
back what it wrote, so the returned DataFrame proves the round trip.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arcspark.functions import times, warc
from arcspark.operators import export, package, records as rec, replay as rp, rules
from arcspark.operators.captures import drop_revisits
from arcspark.plans.archive_jobs import REPLAY_COLUMNS, _t
from arcspark.session import work_dir
from arcspark.sinks import cdxj as cdxj_sink
from arcspark.sinks import wacz as wacz_sink
from arcspark.sinks import warc as warc_sink
from arcspark.sources import index
from arcspark.sources import wacz as wacz_source
from arcspark.sources import warc_files, warc_format


def basename(path):
    """The file name of a path column."""
    return F.try_element_at(F.split(path, "/"), F.lit(-1))


# ------------------------------------------------------------ stored records

def write_source_warcs(spark: SparkSession, d: str, out: str, types: tuple[str, ...] | None = None) -> DataFrame:
    """Write warc_records back as gzip WARC files (one member per record, file order = offset order).

    Returns the member table: source keys, record metadata, index fields, new
    location (new_offset, gz_length). The WARC files land in ``{out}/warc``.
    """
    records = _t(spark, d, "warc_records")
    if types:
        records = records.where(F.col("warc_type").isin(*types))
    rendered = cdxj_sink.with_index_fields(export.source_records(records)).select(
        "archive_uri", "warc_file", "offset", "warc_type", "target_uri", "record_id", "warc_date",
        "index_mime", "index_status", "index_digest", "record",
    )
    warc_sink.write_records(rendered, out, "offset").write.mode("overwrite").parquet(f"{out}/members")
    return spark.read.parquet(f"{out}/members")


def warc_roundtrip(spark: SparkSession, d: str) -> DataFrame:
    """Write every WARC file back as gzip members in offset order and read the records again."""
    out = work_dir(spark, "warc_roundtrip")
    write_source_warcs(spark, d, out)
    back = warc_files.read_warc(warc_files.list_files(spark, f"{out}/warc"))
    return back.select(
        basename(F.col("path")).alias("warc_file"), "seq", "warc_type", "target_uri", "record_id", "warc_date",
        F.sha2("payload", 256).alias("payload_sha256"),
        F.col("member_offset").alias("new_offset"), F.col("member_length").alias("new_length"),
    )


def response_archives(spark: SparkSession, d: str) -> DataFrame:
    """Copy the archived responses, without requests and revisits, to WARC files of their own through the ``warc`` format."""
    warc_format.register(spark)
    out = work_dir(spark, "response_archives")
    stored = _t(spark, d, "warc_records")
    stored.select("warc_version", "warc_headers", "payload").write.format("warc").mode("append").save(f"{out}/all")
    responses = spark.read.format("warc").load(f"{out}/all").where("warc_type = 'response'")
    responses.write.format("warc").mode("append").save(f"{out}/responses")
    back = warc_files.typed_records(spark.read.format("warc").load(f"{out}/responses").drop("warc_type"))
    return back.select("record_id", "warc_type", "target_uri", "warc_date", F.sha2("payload", 256).alias("payload_sha256"), "fault")


def _write_index(spark: SparkSession, members: DataFrame, out: str) -> DataFrame:
    """CDXJ index per archive of the written members; returns its lines read back."""
    cdxj_sink.write_index(cdxj_sink.index_rows(members), f"{out}/indexes", "archive_uri")
    return index.read_cdxj(spark, f"{out}/indexes", archive_of=lambda path: F.regexp_extract(path, r"^(.*)/[^/]*$", 1))


def write_cdxj(spark: SparkSession, d: str) -> DataFrame:
    """Write WARC files of the response and revisit records, index them as CDXJ and parse the index back."""
    out = work_dir(spark, "write_cdxj")
    members = write_source_warcs(spark, d, out, ("response", "revisit"))
    caps = index.captures(_write_index(spark, members, out))
    return caps.select("url", "capture_ts", "mime", "status", "filename", "offset")


def fetch_records(spark: SparkSession, d: str) -> DataFrame:
    """Write the records as WARC files, index them, and read each indexed record alone by offset and length."""
    out = work_dir(spark, "fetch_records")
    members = write_source_warcs(spark, d, out)
    caps = index.captures(_write_index(spark, members, out))
    entries = caps.select("filename", "offset", "length", F.concat(F.lit(f"{out}/warc/"), F.col("filename")).alias("_p"))
    got = warc_files.fetch_records(entries, "_p", "offset", "length")
    return got.select("filename", "offset", "target_uri", F.sha2("payload", 256).alias("payload_sha256"))


# ------------------------------------------------------------------ packages

def _collections_by_archive(spark: SparkSession, d: str, archives: DataFrame) -> DataFrame:
    colls = _t(spark, d, "collections")
    roots = rules.storage_roots(colls)
    defaults = package.manifest_defaults(rules.per_spider(colls)).join(colls.select("collection", "spider"), "collection")
    return archives.withColumn("spider", rules.spider_of(F.col("archive_uri"), roots)).join(
        defaults, "spider", "left"
    )


def _is_indexed():
    """Whether a record has a line in its archive's index."""
    return F.col("warc_type").isin("response", "revisit") & F.col("target_uri").isNotNull()


def build_packages(spark: SparkSession, d: str, out: str) -> DataFrame:
    """WARC files, per-archive index and one WACZ per archive; returns the resource rows."""
    members = write_source_warcs(spark, d, out)
    return package_archives(spark, d, out, members, package.main_page(_t(spark, d, "warc_records")))


def package_archives(spark: SparkSession, d: str, out: str, members: DataFrame, main: DataFrame, page_lists: str | None = None) -> DataFrame:
    """Index the written records of each archive and pack it into one WACZ; returns the resource rows.

    ``members`` are the records of the WARC files that ``{out}/files`` lists; ``main`` has each archive's
    main page, and the folder ``page_lists`` its page list, if packages are to hold one.
    """
    cdxj_sink.write_index(cdxj_sink.index_rows(members), f"{out}/indexes", "archive_uri")
    files = spark.read.parquet(f"{out}/files")
    per_archive = members.groupBy("archive_uri", "warc_file").agg(F.max(_is_indexed()).alias("indexed"))
    warcs = per_archive.join(files.select("warc_file", "path"), "warc_file").groupBy("archive_uri").agg(
        F.sort_array(F.collect_list(F.struct("warc_file", "path"))).alias("w"), F.max("indexed").alias("indexed")
    )
    created = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    if page_lists:
        warcs = cdxj_sink.with_index_files(warcs, page_lists, "archive_uri", F.lit(False)).withColumnRenamed("index_files", "page_files")
    pk = cdxj_sink.with_index_files(warcs, f"{out}/indexes", "archive_uri", F.col("indexed")).join(main, "archive_uri", "left")
    pk = _collections_by_archive(spark, d, pk).select(
        "archive_uri",
        F.concat(F.lit(f"{out}/packages/"), cdxj_sink.folder(F.col("archive_uri")), F.lit(".wacz")).alias("wacz_path"),
        "index_files",
        *(["page_files"] if page_lists else []),
        F.transform("w", lambda x: x["warc_file"]).alias("warc_names"),
        F.transform("w", lambda x: x["path"]).alias("warc_paths"),
        F.coalesce(F.col("title"), F.col("archive_uri")).alias("title"),
        F.coalesce(F.col("description"), package.default_description(F.col("archive_uri"))).alias("description"),
        F.lit(created).alias("created"),
        F.lit(warc.SOFTWARE).alias("software"),
        "main_page_url",
        times.format_iso(F.col("main_page_date")).alias("main_page_date"),
    )
    wacz_sink.write_packages(pk).write.mode("overwrite").parquet(f"{out}/resources")
    return spark.read.parquet(f"{out}/resources")


def package_resources(spark: SparkSession, d: str) -> DataFrame:
    """Per archive the files of its WACZ package with their names, sizes and digests."""
    out = work_dir(spark, "package_resources")
    return build_packages(spark, d, out).select("archive_uri", "path", "name", "bytes", "hash")


MANIFEST_SCHEMA = (
    "profile string, title string, description string, created string, modified string, wacz_version string, "
    "software string, mainPageUrl string, mainPageDate string, "
    "resources array<struct<name:string,path:string,hash:string,bytes:bigint>>"
)


def datapackage(spark: SparkSession, d: str) -> DataFrame:
    """Manifest of each written package, read back from the package itself."""
    out = work_dir(spark, "datapackage")
    res = build_packages(spark, d, out)
    manifests = res.select("archive_uri", "manifest").distinct().select(
        "archive_uri", F.from_json("manifest", MANIFEST_SCHEMA).alias("m")
    )
    return manifests.select(
        "archive_uri",
        F.col("m.profile").alias("profile"),
        F.col("m.wacz_version").alias("wacz_version"),
        F.col("m.title").alias("title"),
        F.col("m.mainPageUrl").alias("main_page_url"),
        F.size("m.resources").cast("bigint").alias("n_resources"),
    )


def wacz_entries(spark: SparkSession, d: str) -> DataFrame:
    """The zip entries of each written package with offsets and sizes for ranged reads."""
    out = work_dir(spark, "wacz_entries")
    res = build_packages(spark, d, out)
    pk = res.select("archive_uri", "wacz_path").distinct()
    ent = wacz_source.wacz_entries(pk)
    return ent.join(pk, "wacz_path").select("archive_uri", "name", "header_offset", "data_offset", "compressed_size")


def read_wacz_records(spark: SparkSession, d: str) -> DataFrame:
    """Every record of the WARC files inside the written packages, read without their index."""
    out = work_dir(spark, "read_wacz_records")
    res = build_packages(spark, d, out)
    pk = res.select("archive_uri", "wacz_path").distinct()
    # the few entries take the archive's name, not the records read from them
    entries = wacz_source.wacz_entries(pk).join(pk, "wacz_path")
    return wacz_source.read_records(entries).select("archive_uri", "warc_file", "seq", "warc_type", "record_id")


def located(captures: DataFrame, entries: DataFrame, how: str = "inner") -> DataFrame:
    """Captures (``wacz_path, filename, offset``) with the place ``_at`` of their record in the package.

    Captures whose file the package lacks are dropped, or have no place if ``how`` is 'left'.

    ``_deflated`` names the entry where a WARC file is deflated; the place then
    counts in the inflated file.
    """
    stored = F.col("compress_type") == 0
    files = wacz_source.warc_entries(entries).select(
        "wacz_path", F.col("warc_file").alias("filename"),
        F.when(stored, F.col("data_offset")).otherwise(0).alias("_base"), F.when(~stored, F.col("name")).alias("_deflated"),
    )
    # Spark takes what is read from packages to be as small as their list, and would broadcast it
    return captures.hint("merge").join(files, ["wacz_path", "filename"], how).withColumn("_at", F.col("_base") + F.col("offset")).drop("_base")


def wacz_roundtrip(spark: SparkSession, d: str) -> DataFrame:
    """Package each archive, read the index inside each package and fetch every indexed response through it."""
    out = work_dir(spark, "wacz_roundtrip")
    res = build_packages(spark, d, out)
    pk = res.select("archive_uri", "wacz_path").distinct()
    ent = wacz_source.wacz_entries(pk)
    ent.write.mode("overwrite").parquet(f"{out}/entries")
    ent = spark.read.parquet(f"{out}/entries")
    lines = wacz_source.index_lines(ent).withColumnRenamed("wacz_path", "archive_uri")
    caps = index.captures(lines).where(~F.coalesce(F.col("mime") == "warc/revisit", F.lit(False)))
    places = located(caps.withColumnRenamed("archive_uri", "wacz_path"), ent)
    got = warc_files.fetch_records(places, "wacz_path", "_at", "length", "_deflated").withColumnRenamed("wacz_path", "archive_uri")
    parsed = rec.parse_records(
        got.select(F.col("archive_uri").alias("_pkg"), F.col("filename").alias("warc_file"), "offset",
                   F.col("length"), "warc_type", "target_uri", "warc_date", "record_id", "content_type", "payload",
                   F.lit(None).cast("string").alias("archive_uri"))
    )
    members = spark.read.parquet(f"{out}/members").select(
        "archive_uri", "warc_file", F.col("offset").alias("source_offset"), F.col("new_offset").alias("offset")
    )
    return parsed.drop("archive_uri").hint("merge").join(members, ["warc_file", "offset"]).select(
        "archive_uri", "warc_file", F.col("source_offset").alias("offset"), "target_uri", "status", "body_sha256"
    )


def replay_from(spark: SparkSession, packages: DataFrame, requests: DataFrame, collections: DataFrame, out: str) -> DataFrame:
    """Requests answered from WACZ files alone: ``packages`` has ``archive_uri`` and ``wacz_path``.

    Packages are asked in ``archive_uri`` order; each answers with its latest
    response of the URL, found in its index and read by range. Packages that
    cannot be used are written with the reason to ``{out}/unusable``.
    """
    wacz_source.unusable_packages(packages).write.parquet(f"{out}/unusable")
    usable = packages.join(spark.read.parquet(f"{out}/unusable"), "wacz_path", "left_anti")
    wacz_source.wacz_entries(usable).write.parquet(f"{out}/usable_entries")
    entries = spark.read.parquet(f"{out}/usable_entries")
    lines = wacz_source.index_lines(entries).withColumnRenamed("wacz_path", "archive_uri")
    caps = drop_revisits(index.captures(lines)).join(requests.select("url"), "url", "left_semi").withColumnRenamed("archive_uri", "wacz_path")
    latest = caps.groupBy("url", "wacz_path").agg(
        F.max_by(F.struct("filename", "offset", "length"), F.struct("capture_ts", "filename", "offset")).alias("r")
    )
    first = latest.hint("merge").join(usable, "wacz_path").groupBy("url").agg(F.min_by(F.struct("archive_uri", "wacz_path", "r"), "archive_uri").alias("a"))
    places = located(first.select("url", "a.archive_uri", "a.wacz_path", "a.r.*"), entries)
    got = warc_files.fetch_records(places, "wacz_path", "_at", "length", "_deflated").withColumnRenamed("filename", "warc_file")
    read = rec.parse_records(got, extra=("url",))
    read.select(
        "url", "archive_uri", F.col("warc_file").alias("filename"), "offset",
        F.col("archive_uri").alias("_ra"), *[F.col(c).alias(f"_r_{c}") for c in rp.RECORD_FACTS],
    ).write.parquet(f"{out}/answers")
    return rp.replay_against(requests, collections, spark.read.parquet(f"{out}/answers"))


def replay_packages(spark: SparkSession, d: str) -> DataFrame:
    """Package each archive, then answer the crawl requests straight from the packages."""
    out = work_dir(spark, "replay_packages")
    packages = build_packages(spark, d, out).select("archive_uri", "wacz_path").distinct()
    requests = _t(spark, d, "crawl_requests").select("request_id", "spider", "url", "flags")
    return replay_from(spark, packages, requests, _t(spark, d, "collections"), out).select(*REPLAY_COLUMNS)


# -------------------------------------------------------------------- export

def _events(spark: SparkSession, d: str) -> DataFrame:
    return export.distinct_events(_t(spark, d, "fetch_events"))


def response_record(spark: SparkSession, d: str) -> DataFrame:
    """Each fetch event rendered as a WARC response record."""
    recs = export.event_records(_events(spark, d)).where(F.col("warc_type") == "response")
    return recs.select(
        "event_id", "target_uri", times.format_iso(F.col("event_ts")).alias("warc_date"),
        F.col("http_line").alias("status_line"), "body_sha256", "record_id",
    )


def request_record(spark: SparkSession, d: str) -> DataFrame:
    """Each fetch event's request rendered as a WARC request record pointing at its response."""
    recs = export.event_records(_events(spark, d)).where(F.col("warc_type") == "request")
    return recs.select("event_id", F.col("http_line").alias("request_line"), "concurrent_to")


def warcinfo_record(spark: SparkSession, d: str) -> DataFrame:
    """The warcinfo record that opens each spider's WARC output."""
    files = export.spider_files(_events(spark, d), _t(spark, d, "collections"))
    return files.select(
        "spider", F.col("collection").alias("is_part_of"), "robots", F.lit(warc.WARC_FORMAT).alias("format")
    )


def record_ids(spark: SparkSession, d: str) -> DataFrame:
    """Every record the exporter writes with its retry-stable id."""
    rows = export.export_rows(_t(spark, d, "fetch_events"), _t(spark, d, "collections"))
    return rows.select("spider", "seq", "warc_type", "event_id", "record_id")


def export_archive(spark: SparkSession, d: str) -> DataFrame:
    """Fetch events -> WARC files per spider -> CDXJ of responses -> WACZ per spider; returns the records written."""
    return export_to(spark, d, work_dir(spark, "export_archive"))


def export_to(spark: SparkSession, d: str, out: str, max_file_bytes: int = warc_sink.MAX_FILE_BYTES) -> DataFrame:
    """The export into folder ``out``; a spider's WARC output rolls over to a new file every ``max_file_bytes``."""
    events, colls = _t(spark, d, "fetch_events"), _t(spark, d, "collections")
    written = write_events(spark, events, colls, out, max_file_bytes)
    files = export.spider_files(export.distinct_events(events), colls)
    package_spiders(spark, out, written, colls, files.withColumn("wacz_path", F.concat(F.lit(f"{out}/packages/"), "wacz_file")))
    return written.select(
        "spider", "seq", "warc_type", "target_uri", F.col("event_ts").alias("warc_date"), "status",
        (F.col("warc_type") == "response").alias("indexed"),
    )


def write_events(spark: SparkSession, events: DataFrame, collections: DataFrame, out: str, max_file_bytes: int = warc_sink.MAX_FILE_BYTES) -> DataFrame:
    """Write fetch events as WARC files and an index per spider below ``out``; returns the records written."""
    rows = export.export_rows(events, collections, warc.short_hostname())
    rows = cdxj_sink.with_index_fields(rows.withColumnRenamed("block", "payload")).select(
        "spider", "seq", "warc_type", "target_uri", "event_ts", "status", "warc_file",
        "index_mime", "index_status", "index_digest", "record",
    )
    warc_sink.write_records(rows, out, "seq", max_file_bytes).write.mode("overwrite").parquet(f"{out}/members")
    written = spark.read.parquet(f"{out}/members")
    cdxj_sink.write_index(cdxj_sink.index_rows(written.withColumnRenamed("event_ts", "warc_date")), f"{out}/indexes", "spider")
    return written


def package_spiders(spark: SparkSession, out: str, written: DataFrame, collections: DataFrame, files: DataFrame) -> None:
    """One WACZ per spider from its WARC files (``{out}/files``) and index (``{out}/indexes``).

    ``written`` has one row per record (spider, seq, warc_type, target_uri,
    event_ts, warc_file); ``files`` says where to write (spider, collection, wacz_path).
    """
    paths = spark.read.parquet(f"{out}/files").select("warc_file", "path")
    per = written.groupBy("spider", "warc_file").agg(F.max(_is_indexed()).alias("indexed")).join(paths, "warc_file").groupBy("spider").agg(
        F.sort_array(F.collect_list(F.struct("warc_file", "path"))).alias("w"), F.max("indexed").alias("indexed")
    )
    defaults = package.manifest_defaults(collections)
    main = written.where(F.col("warc_type") == "request").groupBy("spider").agg(
        F.min_by(F.struct("target_uri", "event_ts"), F.col("seq")).alias("m")
    )
    created = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    pk = (
        cdxj_sink.with_index_files(per, f"{out}/indexes", "spider", F.col("indexed"))
        .join(files.select("spider", "collection", "wacz_path"), "spider")
        .join(defaults, "collection", "left")
        .join(main, "spider", "left")
    )
    pk = pk.select(
        F.col("spider").alias("archive_uri"),
        "wacz_path",
        "index_files",
        F.transform("w", lambda x: x["warc_file"]).alias("warc_names"),
        F.transform("w", lambda x: x["path"]).alias("warc_paths"),
        F.coalesce(F.col("title"), F.col("collection")).alias("title"),
        F.coalesce(F.col("description"), package.default_description(F.col("collection"))).alias("description"),
        F.lit(created).alias("created"),
        F.lit(warc.SOFTWARE).alias("software"),
        F.col("m.target_uri").alias("main_page_url"),
        times.format_iso(F.col("m.event_ts")).alias("main_page_date"),
    )
    wacz_sink.write_packages(pk).write.mode("overwrite").parquet(f"{out}/resources")
