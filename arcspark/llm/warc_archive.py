"""Write pages as WARC files, and read WARC files in byte ranges.

Every record is written as a gzip member of its own, so a reader can start anywhere: a task
scans its byte range for the gzip magic number, takes a candidate for real once
it decodes to a WARC header, and from then on goes from member to member. It owns
the members that start inside its range, wherever they end, with all records in
them. Large files are thus read by many tasks without an index; only a member of
many records is read by one.

A page may itself be a gzipped WARC file, so that a range which begins in the middle of
it finds members that are its content. A first pass therefore notes where the members of
each range end, and records are read only from where the members of earlier ranges have ended.
"""

from __future__ import annotations

import datetime as dt
import uuid
import zlib
from collections.abc import Generator, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from arcspark.llm.text_arrays import bound_batches
from arcspark.session import filesystem, open_output, work_dir

MAGIC = b"\x1f\x8b\x08"
RANGE_BYTES = 8 << 20
#: Most tasks that read archives; beyond them each task reads several ranges.
MOST_TASKS = 20_000
#: Payloads of fewer bytes are stored again rather than referred to.
LEAST_REVISIT = 100
_READ = 1 << 20
_BATCH = 8 << 20
_ID = "urn:record:"
RECORDS = "path string, offset long, type string, record_id string, refers_to string, uri string, payload_digest string, payload_length long, payload binary"


def _member(headers: list[tuple[str, str | None]], block: bytes) -> bytes:
    lines = "".join(f"{name}: {value}\r\n" for name, value in headers if value is not None)
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(f"WARC/1.1\r\n{lines}Content-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n") + packer.flush()


def _record(key: str | None, url: str | None, payload: bytes, digest: str, refers_to: str | None, date: str) -> bytes:
    """A response, or a revisit with the head of the response and no payload."""
    head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    revisit = refers_to is not None
    headers = [
        ("WARC-Type", "revisit" if revisit else "response"), ("WARC-Record-ID", f"<{_ID}{key or ''}>"), ("WARC-Date", date),
        ("WARC-Target-URI", None if url is None else "".join(url.splitlines())), ("WARC-Payload-Digest", f"sha256:{digest}"),
        ("WARC-Refers-To", f"<{_ID}{refers_to}>" if revisit else None),
        ("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest" if revisit else None),
        ("Content-Type", "application/http;msgtype=response"),
    ]
    return _member(headers, head if revisit else head + payload)


def write_pages(pages: DataFrame, folder: str, key: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """Write one record per page below ``folder``; returns the files written (``path, bytes``).

    Of pages with equal payloads of ``LEAST_REVISIT`` bytes or more, the one with
    the smallest key is stored and the others refer to it (rows that repeat that
    key are stored too). Null html is an empty payload. Each task writes one
    file under a name of its own attempt, so a lost task leaves no half a file
    among those returned.
    """
    bound_batches(pages.sparkSession, rows=500)
    payload = F.coalesce(F.col(html), F.lit(""))
    rows = pages.select(F.col(key).alias("key"), F.col(url).alias("url"), payload.alias("payload"), F.sha2(payload, 256).alias("digest"))
    rows = rows.withColumn("shared", F.when(F.octet_length("payload") >= LEAST_REVISIT, F.col("digest")))
    first = rows.where("shared is not null").groupBy("shared").agg(F.min("key").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").select("shared", "first")
    refers_to = F.when(F.col("key") != F.col("first"), F.col("first")).cast("string")
    dealt = rows.join(first, "shared", "left").select(F.col("key").cast("string"), "url", F.col("payload").cast("binary"), "digest", refers_to.alias("refers_to"))
    date = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size, out = 0, None
        uri = f"{folder.rstrip('/')}/{uuid.uuid4().hex}.warc.gz"
        for batch in batches:
            for row in zip(*(column.to_pylist() for column in batch.columns)):
                if out is None:
                    system, path = open_output(uri)
                    out = system.open_output_stream(path, compression=None)
                member = _record(*row, date)
                out.write(member)
                size += len(member)
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pydict({"path": [uri], "bytes": [size]})

    return dealt.mapInArrow(write, "path string, bytes long").checkpoint()


def _starts_record(data: bytes) -> bool:
    """Whether a gzip member begins here and decodes to a WARC header."""
    try:
        return zlib.decompressobj(31).decompress(data, 5) == b"WARC/"
    except zlib.error:
        return False


def _next_member(file, start: int, stop: int, size: int) -> int | None:
    """Offset of the first record that starts in ``[start, stop)``."""
    while start < stop:
        file.seek(start)
        window = file.read(min(_READ, size - start))
        at = window.find(MAGIC)
        while at >= 0 and start + at < stop:
            file.seek(start + at)
            if _starts_record(file.read(4096)):
                return start + at
            at = window.find(MAGIC, at + 1)
        if len(window) < _READ:
            return None
        start += len(window) - len(MAGIC) + 1
    return None


def _record_end(data: bytearray) -> int | None:
    """Where the record at the start of ``data`` ends; None if its head is cut off or states no length."""
    head = data.find(b"\r\n\r\n")
    length = _fields(bytes(data[:head])).get("content-length") if head >= 0 else None
    return None if length is None else head + 4 + int(length)


def _member_records(file, offset: int) -> Generator[tuple[int, bytes], None, int]:
    """All decoded records of the member at ``offset``, each with that offset; returns where the member ends.

    Records are given out as they are decoded, so a file that is one member is never held whole.
    """
    file.seek(offset)
    unpack, data, read, inside = zlib.decompressobj(31), bytearray(), 0, True
    while not unpack.eof:
        packed = file.read(1 << 16)
        if not packed:
            raise EOFError(f"the gzip member at {offset} is cut off")
        data += unpack.decompress(packed)
        read += len(packed)
        while True:
            if not inside:
                start = data.find(b"\nWARC/1.") + 1
                if not start:
                    del data[:-7]
                    break
                del data[:start]
                inside = True
            end = _record_end(data)
            if end is None or len(data) < end:
                break
            yield offset, bytes(data[:end])
            del data[:end]
            inside = False
    if inside:
        yield offset, bytes(data)
    return offset + read - len(unpack.unused_data)


def _range_records(file, start: int, stop: int, size: int) -> Iterator[tuple[int, bytes]]:
    """The records of all members that start in ``[start, stop)``."""
    at = _next_member(file, start, stop, size)
    while at is not None:
        end = yield from _member_records(file, at)
        at = _next_member(file, end, stop, size)


def _members_end(file, start: int, stop: int, size: int) -> int:
    """Where the last member that starts in ``[start, stop)`` ends; ``start`` if there is none.

    What only looks like a member, and can't be unpacked, is passed over.
    """
    last, at = start, _next_member(file, start, stop, size)
    while at is not None:
        file.seek(at)
        unpack, read = zlib.decompressobj(31), 0
        try:
            while not unpack.eof and (packed := file.read(1 << 16)):
                unpack.decompress(packed)
                read += len(packed)
        except zlib.error:
            pass
        if not unpack.eof:
            at = _next_member(file, at + 1, stop, size)
            continue
        last = at + read - len(unpack.unused_data)
        at = _next_member(file, last, stop, size)
    return last


def _fields(head: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def parse_record(record: bytes) -> tuple:
    """``type, record_id, refers_to, uri, payload_digest, payload_length, payload`` of a decoded record.

    The payload is what follows the HTTP head, if there is one; a revisit has none
    and gives the length that its HTTP head states.
    """
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = _fields(head)
    block = rest[:int(fields.get("content-length", len(rest)))]
    http, blank, payload = block.partition(b"\r\n\r\n") if block.startswith(b"HTTP/") else (b"", b"", block)
    length = len(payload)
    if fields.get("warc-type") == "revisit":
        payload, length = None, int(_fields(http).get("content-length", 0))
    digest = fields.get("warc-payload-digest", "").removeprefix("sha256:") or None
    name = lambda field: fields[field].strip("<>") if field in fields else None
    return fields.get("warc-type"), name("warc-record-id"), name("warc-refers-to"), fields.get("warc-target-uri"), digest, length, payload


def read_records(files: DataFrame, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """All records of the given gzip WARC files (``path, bytes``), one row each, read in byte ranges.

    ``offset`` is that of the gzip member, which may hold several records. Bytes between
    records that are no WARC member are passed over; a member that is cut off fails the job.
    """
    bound_batches(files.sparkSession)
    starts = F.explode(F.sequence(F.lit(0).cast("long"), F.greatest(F.col("bytes") - 1, F.lit(0)), F.lit(range_bytes).cast("long")))
    ranges = files.select("path", "bytes", starts.alias("start"))
    tasks = int(min(max(files.agg(F.sum(F.ceil(F.col("bytes") / range_bytes))).first()[0] or 1, 1), MOST_TASKS))

    def ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for path, size, start in zip(*(column.to_pylist() for column in batch.columns)):
                system, local = filesystem(path)
                with system.open_input_file(local) as file:
                    found.append(_members_end(file, start, min(start + range_bytes, size), size))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.int64())], names=["path", "bytes", "start", "end"])

    earlier = Window.partitionBy("path").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    ended = ranges.repartition(tasks, "path", "start").mapInArrow(ends, "path string, bytes long, start long, end long")
    begins = F.greatest("start", F.coalesce(F.max("end").over(earlier), F.lit(0)))
    left = ended.select("path", "bytes", "start", begins.alias("begin")).where(F.col("begin") < F.col("start") + range_bytes)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [c.split()[0] for c in RECORDS.split(", ")]
        schema = pa.schema(list(zip(names, (pa.string(), pa.int64(), *[pa.string()] * 5, pa.int64(), pa.binary()))))
        rows, held = [], 0
        for batch in batches:
            for path, size, start, begin in zip(*(column.to_pylist() for column in batch.columns)):
                system, local = filesystem(path)
                with system.open_input_file(local) as file:
                    for at, record in _range_records(file, begin, min(start + range_bytes, size), size):
                        rows.append((path, at, *parse_record(record)))
                        held += len(record)
                        if held >= _BATCH:
                            yield pa.RecordBatch.from_pydict(dict(zip(names, zip(*rows))), schema)
                            rows, held = [], 0
        if rows:
            yield pa.RecordBatch.from_pydict(dict(zip(names, zip(*rows))), schema)

    return left.repartition(tasks, "path", "start").mapInArrow(read, RECORDS)


def archived_pages(spark, tables_dir: str) -> DataFrame:
    """Archive every page, read the archives back in byte ranges, and report each page's record.

    ``payload_digest`` is computed from the payload read; a revisit gives that of the payload it repeats.
    """
    files = write_pages(spark.read.parquet(f"{tables_dir}/pages.parquet"), work_dir(spark, "page-archives"))
    number = lambda c: F.expr(f"try_cast(substring({c}, {len(_ID) + 1}) as bigint)")
    digest = F.when(F.col("payload").isNull(), F.col("payload_digest")).otherwise(F.sha2("payload", 256))
    return read_records(files).select(
        number("record_id").alias("page_id"), F.col("payload_length").alias("payload_bytes"), digest.alias("payload_digest"),
        F.col("type").alias("record_type"), number("refers_to").alias("refers_to"),
    )
