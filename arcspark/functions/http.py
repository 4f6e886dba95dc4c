"""HTTP messages stored in WARC payloads, as Column expressions.

Payloads are BINARY. Positions are found on the ISO-8859-1 decoding of the
bytes (one character per byte, so character and byte positions agree) and
the body is cut from the binary value, which keeps invalid UTF-8 and later
CRLFCRLF sequences intact.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CRLF = "\r\n"
SEPARATOR = "\r\n\r\n"
# ASCII white space as ``bytes.split()`` / ``bytes.lstrip()`` see it.
ASCII_WS = r"[ \t\n\r\x0B\f]"


def tail(arr: Column, start: int) -> Column:
    """Elements of ``arr`` from 1-based position ``start`` to the end."""
    return F.slice(arr, start, F.greatest(F.size(arr) - start + 1, F.lit(0)))


def latin1(payload: Column) -> Column:
    return F.decode(payload, "ISO-8859-1")


def separator_pos(payload: Column) -> Column:
    """1-based position of the first CRLFCRLF in the payload; 0 when absent."""
    return F.instr(latin1(payload), SEPARATOR)


def head_bytes(payload: Column) -> Column:
    """Bytes before the first CRLFCRLF; the whole payload when there is none."""
    pos = separator_pos(payload)
    return F.when(pos > 0, F.substring(payload, 1, pos - 1)).otherwise(payload)


def body_bytes(payload: Column) -> Column:
    """Bytes after the first CRLFCRLF; null when there is none."""
    pos = separator_pos(payload)
    return F.when(pos > 0, F.substring(payload, pos + 4, 2147483647))


def with_separator(payload: Column) -> Column:
    """The payload up to the end of its first CRLFCRLF: all that its status line and headers depend on."""
    pos = separator_pos(payload)
    return F.when(pos > 0, F.substring(payload, 1, pos + 3)).otherwise(payload)


def head_text(payload: Column) -> Column:
    return latin1(head_bytes(payload))


def status_line(payload: Column) -> Column:
    """First line of the payload (up to CR LF) as ISO-8859-1 text."""
    return F.substring_index(head_text(payload), CRLF, 1)


def status_parts(payload: Column) -> Column:
    """The status line split on runs of ASCII white space (leading/trailing blanks ignored)."""
    line = F.regexp_replace(status_line(payload), rf"^{ASCII_WS}+|{ASCII_WS}+$", "")
    return F.when(line == "", F.array().cast("array<string>")).otherwise(F.split(line, rf"{ASCII_WS}+"))


def status_fields(payload: Column) -> dict[str, Column]:
    """protocol, status (INT), reason and recognised of an HTTP response payload.

    recognised needs a protocol and an integer status; otherwise the three
    fields are null.
    """
    parts = status_parts(payload)
    status = F.get(parts, 1).try_cast("int")
    ok = status.isNotNull()
    reason = F.array_join(tail(parts, 3), " ")
    return {
        "protocol": F.when(ok, F.get(parts, 0)),
        "status": F.when(ok, status),
        "reason": F.when(ok, F.coalesce(reason, F.lit(""))),
        "recognised": ok,
    }


def _header_lines(payload: Column) -> Column:
    """ARRAY<STRUCT<pos, name, value, ok>> of the header lines; ``ok`` if the line has a ':'."""
    return F.transform(
        tail(F.split(head_text(payload), CRLF), 2),
        lambda line, i: F.struct(
            i.alias("pos"),
            F.substring_index(line, ":", 1).alias("name"),
            F.regexp_replace(
                F.substring(line, F.instr(line, ":") + 1, F.length(line)), rf"^{ASCII_WS}+", ""
            ).alias("value"),
            (F.instr(line, ":") > 0).alias("ok"),
        ),
    )


def header_entries(payload: Column) -> Column:
    """ARRAY<STRUCT<pos, name, value>> of the header lines, or null when a line has no ':'.

    Lines after the status line, split at the first ':'; leading blanks of the
    value removed. Null when the payload has no CRLFCRLF.
    """
    entries = _header_lines(payload)
    all_ok = F.forall(entries, lambda e: e["ok"])
    has_sep = separator_pos(payload) > 0
    return F.when(has_sep & all_ok, F.transform(entries, lambda e: F.struct(e["pos"], e["name"], e["value"])))


def headers_map(payload: Column) -> Column:
    """MAP<STRING,STRING> of the headers, a repeated name keeping its last value.

    Earlier entries of a repeated name are dropped first, so the map never
    holds duplicate keys, whatever the session's map-key policy.
    """
    # one pass over the entries; the merge function only sees its own
    # arguments, so the payload is parsed once per record, not per header
    empty = F.array().cast("array<struct<pos:int,name:string,value:string>>")
    entries = F.aggregate(
        header_entries(payload), empty,
        lambda acc, e: F.concat(F.filter(acc, lambda x: x["name"] != e["name"]), F.array(e)),
    )
    return F.map_from_arrays(
        F.transform(entries, lambda e: e["name"]), F.transform(entries, lambda e: e["value"])
    )


def last_header(payload: Column, name: str) -> Column:
    """Value of the last header whose name equals ``name`` case-insensitively; null as :func:`header_entries` is."""
    lines = tail(F.split(head_text(payload), CRLF), 2)
    # only the line that is asked for is taken apart
    named = F.try_element_at(F.filter(lines, lambda line: F.lower(F.substring_index(line, ":", 1)) == name.lower()), F.lit(-1))
    well_formed = (separator_pos(payload) > 0) & F.forall(lines, lambda line: F.instr(line, ":") > 0)
    return F.when(well_formed, F.regexp_replace(named, rf"^[^:]*:{ASCII_WS}*", ""))


def stated_type(payload: Column) -> Column:
    """Value of the last Content-Type header in any case; header lines without ':' are passed over."""
    entries = F.filter(_header_lines(payload), lambda e: e["ok"] & (F.lower(e["name"]) == "content-type"))
    return F.when(separator_pos(payload) > 0, F.try_element_at(F.transform(entries, lambda e: e["value"]), F.lit(-1)))


def media_type(content_type: Column) -> Column:
    """Content type before ';', trimmed and lower-cased."""
    return F.lower(F.trim(F.substring_index(content_type, ";", 1)))


def response_class(media: Column) -> Column:
    """Response kind of a media type: html, xml, text or binary."""
    return (
        F.when(media.isNull(), F.lit("binary"))
        .when(media.isin("text/html", "application/xhtml+xml"), F.lit("html"))
        .when(media.rlike(r"(^|[/+])xml$"), F.lit("xml"))
        .when(media.startswith("text/") | media.isin("application/json", "application/javascript"), F.lit("text"))
        .otherwise(F.lit("binary"))
    )


def is_replayable(warc_type: Column, content_type: Column) -> Column:
    """A record can be replayed when it is a response of content type application/http."""
    return F.coalesce((warc_type == "response") & (media_type(content_type) == "application/http"), F.lit(False))
