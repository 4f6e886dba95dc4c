"""WARC record rendering and archive file names as Column expressions.

Records are WARC/1.1: a version line, named header fields, a blank line, the
block, and two CRLFs. HTTP blocks use HTTP/1.0 lines: ``HTTP/1.0 {status}``
for responses (no reason phrase) and ``{METHOD} {path} HTTP/1.0`` for
requests (path only; the query is not written).

Record ids are name-based UUIDs of a record's identity (spider, event, type),
so a retried task or restarted stream writes the same ids again.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from arcspark.functions import times, urls

WARC_VERSION = "WARC/1.1"
CRLF = "\r\n"
RESPONSE_TYPE = "application/http; msgtype=response"
REQUEST_TYPE = "application/http; msgtype=request"
WARCINFO_TYPE = "application/warc-fields"
SOFTWARE = "arcspark (Apache Spark)"
# The warcinfo format line and specification URL of WARC 1.1.
WARC_FORMAT = "WARC File Format 1.1"
WARC_CONFORMS_TO = "https://iipc.github.io/warc-specifications/specifications/warc-format/warc-1.1/"
SERIAL = "00000"


def record_id(*parts: Column) -> Column:
    """``<urn:uuid:…>`` derived from the md5 of the parts (version 3 layout)."""
    h = F.md5(F.concat_ws("\u001f", *[p.cast("string") for p in parts]))
    variant = F.substring(h, 17, 1)
    v = F.substring(F.lit("89ab"), (F.conv(variant, 16, 10).cast("int") % 4) + 1, 1)
    uuid = F.concat(
        F.substring(h, 1, 8), F.lit("-"), F.substring(h, 9, 4), F.lit("-3"), F.substring(h, 14, 3), F.lit("-"),
        v, F.substring(h, 18, 3), F.lit("-"), F.substring(h, 21, 12),
    )
    return F.concat(F.lit("<urn:uuid:"), uuid, F.lit(">"))


def header_lines(headers: Column) -> Column:
    """``Name: value`` CRLF lines, one per header name (last value, order of first appearance)."""
    names = F.array_distinct(F.transform(headers, lambda h: h["name"]))
    lines = F.transform(
        names,
        lambda n: F.concat(
            n, F.lit(": "),
            F.try_element_at(F.transform(F.filter(headers, lambda h: h["name"] == n), lambda h: h["value"]), F.lit(-1)),
            F.lit(CRLF),
        ),
    )
    return F.coalesce(F.array_join(lines, ""), F.lit(""))


def http_response_head(status: Column, headers: Column) -> Column:
    return F.concat(F.lit("HTTP/1.0 "), status.cast("string"), F.lit(CRLF), header_lines(headers), F.lit(CRLF))


def request_line(method: Column, url: Column) -> Column:
    return F.concat(method, F.lit(" "), urls.url_path(url), F.lit(" HTTP/1.0"))


def http_request_head(method: Column, url: Column, headers: Column) -> Column:
    return F.concat(request_line(method, url), F.lit(CRLF), header_lines(headers), F.lit(CRLF))


def block(head: Column, body: Column) -> Column:
    """HTTP head text (UTF-8 bytes) followed by the body bytes (null body = empty)."""
    return F.concat(F.encode(head, "UTF-8"), F.coalesce(body, F.lit(b"").cast("binary")))


def warc_record(fields: list[tuple[str, Column]], content_type: Column, payload: Column) -> Column:
    """Bytes of one WARC record: version, fields, Content-Type, Content-Length, blank line, block, CRLF CRLF."""
    parts = [F.lit(WARC_VERSION + CRLF)]
    for name, value in fields:
        parts.append(F.when(value.isNotNull(), F.concat(F.lit(f"{name}: "), value, F.lit(CRLF))).otherwise(F.lit("")))
    parts.append(F.concat(F.lit("Content-Type: "), content_type, F.lit(CRLF)))
    parts.append(F.concat(F.lit("Content-Length: "), F.octet_length(payload).cast("string"), F.lit(CRLF + CRLF)))
    head = F.encode(F.concat(*parts), "UTF-8")
    return F.concat(head, payload, F.lit(CRLF + CRLF).cast("binary"))


def stored_record(version: Column, headers: Column, payload: Column) -> Column:
    """Bytes of a record that was read before, with its own header fields."""
    lines = F.array_join(F.transform(headers, lambda h: F.concat(h["name"], F.lit(": "), h["value"], F.lit(CRLF))), "")
    return F.concat(F.encode(F.concat(version, F.lit(CRLF), lines, F.lit(CRLF)), "UTF-8"), payload, F.lit(CRLF + CRLF).cast("binary"))


def warcinfo_fields(collection: Column, robots: Column) -> Column:
    """warcinfo block text: software, format, conformsTo, isPartOf, robots."""
    return F.concat(
        F.lit(f"software: {SOFTWARE}{CRLF}format: {WARC_FORMAT}{CRLF}conformsTo: {WARC_CONFORMS_TO}{CRLF}isPartOf: "),
        collection, F.lit(f"{CRLF}robots: "), robots, F.lit(CRLF),
    )


def warc_filename(prefix: Column, start: Column, host: Column | None = None, serial: Column | None = None) -> Column:
    """``{prefix}-{yyyyMMddHHmmss}-{serial}-{host}.warc.gz`` (UTC time)."""
    host = host if host is not None else F.lit(short_hostname())
    serial = serial if serial is not None else F.lit(SERIAL)
    return F.concat(F.concat_ws("-", prefix, times.format_compact(start), serial, host), F.lit(".warc.gz"))


def wacz_filename(collection: Column, start: Column) -> Column:
    """``{collection}-{yyyyMMddHHmmss}.wacz`` (UTC time)."""
    return F.concat(collection, F.lit("-"), times.format_compact(start), F.lit(".wacz"))


def short_hostname() -> str:
    """First label of this machine's host name."""
    import socket

    return socket.gethostname().split(".")[0] or "localhost"
