"""CDXJ index lines as Column expressions.

A CDXJ line is ``surt time {json}``: the SURT key (``host)path?query``), a
14-digit capture time optionally followed by 3 millisecond digits, and a JSON
object of capture data. Everything here is a built-in expression, so parsing
stays inside whole-stage code generation.

Regex flags: ``(?U)`` makes ``\\s`` and ``\\d`` Unicode-aware and ``(?d)``
makes ``.`` stop at ``\\n`` only, so the Java regex engine reads lines the way
the line grammar intends (Unicode white space and digits).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space, including the information separators U+001C..U+001F
# that count as blanks when lines are stripped.
_WS = r"[\s\x{1c}-\x{1f}]"

# The grammar of one stripped line: surt (host, path, query), datetime, JSON data.
LINE_PATTERN = (
    r"(?Ud)^(([^)\s]+)\)([^?\s]+)?(?:\?(\S+))?)"
    r"\s(\d{14}(?:\d{3})?)"
    r"\s(\{.*\})$"
)

JSON_OPTIONS = {"allowSingleQuotes": "false", "mode": "PERMISSIVE"}

# Index keys promoted to typed columns; the data map keeps every key.
DATA_KEYS = ("url", "mime", "status", "digest", "filename", "method", "offset", "length")


def stripped(line: Column) -> Column:
    """The line without Unicode white space at either end."""
    return F.regexp_replace(line, rf"(?U)^{_WS}+|{_WS}+$", "")


def matches(text: Column) -> Column:
    """True when a stripped line has the shape of an index entry."""
    return F.coalesce(text.rlike(LINE_PATTERN), F.lit(False))


def fields(text: Column) -> Column:
    """``[surt, datetime, JSON data]`` of a line that has the grammar: only the data may hold blanks."""
    return F.split(text, r"(?U)\s", 3)


def surt_parts(surt: Column) -> dict[str, Column]:
    """host, path and query of a SURT key ``host)path?query``; '' for an absent part."""
    host = F.substring_index(surt, ")", 1)
    rest = F.substring(surt, F.length(host) + 2, F.length(surt))
    path = F.substring_index(rest, "?", 1)
    return {"host": host, "path": path, "query": F.substring(rest, F.length(path) + 2, F.length(rest))}


def data_map(json_text: Column) -> Column:
    """JSON object text -> MAP<STRING,STRING>; null when it is not exactly one JSON object.

    The text is read as the only element of an array, since a JSON reader stops
    after the first object and would not see text that follows it.

    Strings are decoded; numbers, booleans, objects and arrays stay JSON text;
    a key given twice keeps its last value.
    """
    read = F.from_json(F.concat(F.lit("["), json_text, F.lit("]")), "array<map<string,string>>", JSON_OPTIONS)
    return F.map_from_entries(F.map_entries(F.when(F.size(read) == 1, read[0])))


# Numbers that a JSON reader would write in another way: with a fraction, an exponent or a negative zero.
_REWRITTEN = r"[:\[,]\s*-?(?:\d+[.eE]|0\s*[,}\]])"
# From the end of the last match: whole strings and anything else that holds no number, then a number.
_NEXT_NUMBER = r'\G((?:"(?:[^"\\]|\\.)*+"|[^"\d-])*+)(-?\d[\d.eE+-]*+)'
_MARK = "number as written:"


def exact_data_map(json_text: Column) -> Column:
    """As :func:`data_map`, with every number as it stands in the text (``1.50`` stays ``1.50``).

    Numbers are read as marked strings and lose the mark afterwards. ``json_text`` is a valid object.
    """
    marked = data_map(F.regexp_replace(json_text, _NEXT_NUMBER, rf'$1"{_MARK}$2"'))
    nested = lambda value: F.regexp_replace(value, rf'"{_MARK}([^"]*)"', "$1")
    plain = F.transform_values(marked, lambda _, value: F.when(value.startswith(_MARK), F.substring(value, len(_MARK) + 1, 2**31 - 1)).otherwise(nested(value)))
    return F.when(json_text.rlike(_REWRITTEN), plain).otherwise(data_map(json_text))


def capture_ts(datetime_digits: Column) -> Column:
    """UTC timestamp of ``yyyyMMddHHmmss[SSS]`` text; null for impossible calendar times."""
    base = F.try_to_timestamp(F.substring(datetime_digits, 1, 14), F.lit("yyyyMMddHHmmss"))
    millis = F.when(F.length(datetime_digits) == 17, F.substring(datetime_digits, 15, 3).cast("int")).otherwise(0)
    return F.timestamp_micros(F.unix_micros(base) + millis.cast("long") * 1000)


def integer_text(value: Column) -> Column:
    """BIGINT of a value that is integer text, else null (``'12x'``, ``'1.5'`` -> null)."""
    return F.when(value.rlike(r"^[+-]?[0-9]+$"), value.try_cast("bigint"))


def calendar_parts(datetime_digits: Column) -> dict[str, Column]:
    """year .. second as text, digit groups 1-4, 5-6, 7-8, 9-10, 11-12, 13-14."""
    spans = {"year": (1, 4), "month": (5, 2), "day": (7, 2), "hour": (9, 2), "minute": (11, 2), "second": (13, 2)}
    return {name: F.substring(datetime_digits, start, n) for name, (start, n) in spans.items()}


def surt_key(url: Column) -> Column:
    """SURT key of a URL: host labels reversed and comma-joined, ``)``, then path and query.

    Lower-cased; a leading ``www.`` and default ports are dropped, as index
    writers usually do. Lookups never use the SURT, only sorting does.
    """
    lowered = F.lower(url)
    host = F.regexp_extract(lowered, r"^[a-z][a-z0-9+.\-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1)
    host = F.regexp_replace(host, r"^www\d*\.", "")
    rest = F.regexp_extract(lowered, r"^[a-z][a-z0-9+.\-]*://[^/?#]*([^#]*)", 1)
    rest = F.when(rest == "", F.lit("/")).otherwise(rest)
    rest = F.regexp_replace(rest, r"\?$", "")
    # white space would end the key field of the line: percent-encode it
    rest = F.regexp_replace(F.regexp_replace(rest, "%", "%25"), r"(?U)\s", "%20")
    # dns: and urn: records have no host; the whole URL is their key
    host = F.when(host == "", F.regexp_replace(lowered, r"\)", "%29")).otherwise(host)
    host = F.regexp_replace(host, r"(?U)\s", "%20")
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), ","), F.lit(")"), rest)
