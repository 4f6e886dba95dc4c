"""Reading WARC files: whole-file scans and ranged reads of single records.

Files are opened on executors through ``pyarrow.fs`` (local, HDFS, S3 and
other Hadoop-style URIs alike). The Python here only cuts bytes into records
(:mod:`arcspark.sources.warc_records`); every interpretation of the fields
(dates, HTTP parsing, digests) happens afterwards in Spark expressions.
"""

from __future__ import annotations

import zipfile
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from arcspark.session import filesystem
from arcspark.sources.warc_records import Record, Source, parse_record, read_records

#: Batches of records that leave a task hold about this many bytes, or one record.
BATCH_BYTES = 8 << 20
BATCH_ROWS = 1000
#: Records that lie this close together are read from storage at once.
GAP_BYTES = 64 << 10

HEADER_TYPE = T.ArrayType(T.StructType([T.StructField("name", T.StringType()), T.StructField("value", T.StringType())]))
RECORD_FIELDS = [
    T.StructField("warc_version", T.StringType()),
    T.StructField("warc_headers", HEADER_TYPE),
    T.StructField("payload", T.BinaryType()),
]
PLACE_FIELDS = [
    T.StructField("seq", T.LongType()),
    T.StructField("member_offset", T.LongType()),
    T.StructField("member_length", T.LongType()),
]
_RECORD = {"warc_version": pa.string(), "warc_headers": pa.list_(pa.struct([("name", pa.string()), ("value", pa.string())])), "payload": pa.binary()}
_SCANNED = {"seq": pa.int64(), "member_offset": pa.int64(), "member_length": pa.int64(), **_RECORD, "fault": pa.string()}


def open_input(path: str):
    """Random-access input file for a URI or local path."""
    filesystem_, inner = filesystem(path)
    return filesystem_.open_input_file(inner)


def open_source(file, start: int | None = None, end: int | None = None, deflated_entry: str | None = None) -> Source:
    """A WARC file that is an open file, a byte range of it, or a deflated entry of the package it is."""
    if deflated_entry is None:
        return Source(file, start or 0, file.size() if end is None else end)
    package = zipfile.ZipFile(file)
    return Source(package.open(deflated_entry), 0, package.getinfo(deflated_entry).file_size)


def _headers(record: Record) -> list[dict[str, str]] | None:
    return None if record.headers is None else [{"name": n, "value": v} for n, v in record.headers]


def _with_columns(given: pa.RecordBatch, rows: list[tuple], types: dict[str, pa.DataType]) -> pa.RecordBatch:
    """``given`` with one more column for each field of ``rows``."""
    added = [pa.array(column, kind) for column, kind in zip(zip(*rows), types.values())]
    return pa.RecordBatch.from_arrays([*given.columns, *added], names=[*given.schema.names, *types])


def scan_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All records of the files that the rows name by ``path``, in batches of bounded size."""
    for batch in batches:
        for k, file_row in enumerate(batch.to_pylist()):
            given = lambda n: batch.take(pa.array([k] * n))
            rows, held = [], 0
            with open_input(file_row["path"]) as file:
                entry = file_row["entry"] if file_row.get("deflated") else None
                for seq, r in enumerate(read_records(open_source(file, file_row.get("start"), file_row.get("end"), entry))):
                    rows.append((seq, r.offset, r.length, r.version, _headers(r), r.block, r.fault))
                    held += len(r.block or b"")
                    if held >= BATCH_BYTES or len(rows) >= BATCH_ROWS:
                        yield _with_columns(given(len(rows)), rows, _SCANNED)
                        rows, held = [], 0
            if rows:
                yield _with_columns(given(len(rows)), rows, _SCANNED)


def header_value(name: str):
    """Value of the first WARC header field ``name`` (case-insensitive)."""
    return F.try_element_at(
        F.transform(F.filter(F.col("warc_headers"), lambda h: F.lower(h["name"]) == name.lower()), lambda h: h["value"]),
        F.lit(1),
    )


def warc_date(text):
    """Timestamp of a WARC-Date value (``yyyy-MM-ddTHH:mm:ss[.fraction]Z``)."""
    return F.try_to_timestamp(F.regexp_replace(text, "Z$", ""), F.lit("yyyy-MM-dd'T'HH:mm:ss[.SSSSSSSSS]"))


def typed_records(raw: DataFrame) -> DataFrame:
    """Promote the common WARC header fields of scanned records to columns."""
    return raw.select(
        "*",
        header_value("WARC-Type").alias("warc_type"),
        header_value("WARC-Record-ID").alias("record_id"),
        header_value("WARC-Target-URI").alias("target_uri"),
        warc_date(header_value("WARC-Date")).alias("warc_date"),
        header_value("Content-Type").alias("content_type"),
        header_value("WARC-Concurrent-To").alias("concurrent_to"),
    )


def read_warc(files: DataFrame) -> DataFrame:
    """All records of WARC files in any form, damaged places included: one task per file.

    ``files`` has a ``path`` column and optional ``start``/``end`` byte
    bounds (a WARC stored inside a package); ``entry`` names the package entry,
    which is inflated if ``deflated`` is true.

    Output: the columns of ``files``, seq (the position in the file), member offset and
    length (relative to ``start``; the length is null for one of several records in a
    gzip member), version, header fields, payload, plus the promoted header columns.
    Where a record can't be read, ``fault`` says why and the other fields are null.
    """
    n = max(int(files.sparkSession.conf.get("spark.sql.shuffle.partitions", "8")), 1)
    schema = T.StructType([*files.schema.fields, *PLACE_FIELDS, *RECORD_FIELDS, T.StructField("fault", T.StringType())])
    own = [c for c in ("path", "start") if c in files.columns]
    return typed_records(files.repartition(n, *own).mapInArrow(scan_files, schema))


def list_files(spark: SparkSession, folder: str, glob: str = "*.warc.gz") -> DataFrame:
    """Paths of files below ``folder`` matching ``glob`` (file contents are not read)."""
    return (
        spark.read.format("binaryFile").option("pathGlobFilter", glob).option("recursiveFileLookup", "true")
        .load(folder).select("path", "length", "modificationTime")
    )


def read_ranges(source: Source, places: list[tuple[int, int]]) -> Iterator[bytes]:
    """The bytes at each ``(offset, length)``, which ascend; near ones come from one read."""
    held, held_at = b"", 0
    for k, (at, size) in enumerate(places):
        if at < held_at or at + size > held_at + len(held):
            end = at + size
            for next_at, next_size in places[k + 1:]:
                if next_at < at or next_at > end + GAP_BYTES or next_at + next_size - at > BATCH_BYTES:
                    break
                end = max(end, next_at + next_size)
            source.seek(at)
            held, held_at = source.read(end - at), at
        yield held[at - held_at:at - held_at + size]


def _fetch(path: str, offset: str, length: str, entry: str | None):
    """Add each row's record; rows come sorted by place, so a file is open once and read forward."""

    def records(batch: pa.RecordBatch, opened: dict) -> Iterator[Record | None]:
        columns = [batch.column(c).to_pylist() if c else [None] * len(batch) for c in (path, entry, offset, length)]
        rows = list(zip(*columns))
        start = 0
        while start < len(rows):
            key = rows[start][:2]
            stop = next((k for k in range(start, len(rows)) if rows[k][:2] != key), len(rows))
            if opened.get("key") != key:
                if opened.get("file"):
                    opened["file"].close()
                opened.update(key=key, file=None, source=None)
                try:
                    opened["file"] = open_input(key[0]) if key[0] is not None else None
                except FileNotFoundError:
                    pass
                if opened["file"]:
                    opened["source"] = open_source(opened["file"], deflated_entry=key[1])
            places = [(at, size) for *_, at, size in rows[start:stop] if at is not None and size is not None]
            found = map(parse_record, read_ranges(opened["source"], places)) if opened["source"] else None
            for *_, at, size in rows[start:stop]:
                yield next(found) if found and at is not None and size is not None else None
            start = stop

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        opened: dict = {}
        for batch in batches:
            rows, held, done = [], 0, 0
            for r in records(batch, opened):
                rows.append((r.version, _headers(r), r.block) if r else (None, None, None))
                held += len(rows[-1][2] or b"")
                if held >= BATCH_BYTES or done + len(rows) == len(batch):
                    yield _with_columns(batch.slice(done, len(rows)), rows, _RECORD)
                    done += len(rows)
                    rows, held = [], 0
        if opened.get("file"):
            opened["file"].close()

    return fetch


def fetch_records(entries: DataFrame, path_col: str, offset_col: str, length_col: str, entry_col: str | None = None) -> DataFrame:
    """``entries`` with the record at each one's (path, offset, length); null fields where there is none.

    Entries are range-partitioned by place and sorted, so each task reads forward
    through a contiguous stretch of a file, and a file with many records is spread
    over many tasks. Records join their entries as they are read: payloads
    are not shuffled. ``entry_col`` names the package entry to inflate where a
    WARC file is deflated; offsets then count in the inflated file, which a task
    inflates once, up to its last record. A file that does not exist and
    bytes that are no record give null fields; any other input error fails the
    task, which is then tried again.
    """
    place = [path_col, *([entry_col] if entry_col else []), offset_col]
    n = max(int(entries.sparkSession.conf.get("spark.sql.shuffle.partitions", "8")), 1)
    schema = T.StructType(entries.schema.fields + RECORD_FIELDS)
    return typed_records(entries.repartitionByRange(n, *place).sortWithinPartitions(*place).mapInArrow(_fetch(path_col, offset_col, length_col, entry_col), schema))
