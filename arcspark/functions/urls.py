"""URLs, archive URIs and export URI templates as Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SCHEME = r"[A-Za-z][A-Za-z0-9+.\-]*"
SUPPORTED_SCHEMES = ("file", "s3")

# Placeholders of export URI templates and the patterns archive paths must
# match in their place; {spider} takes the spider name itself.
PLACEHOLDER_PATTERNS = {
    "{year}": r"\d{4}",
    "{month}": r"\d{2}",
    "{day}": r"\d{2}",
    "{timestamp}": r"\d+",
    "{filename}": r"[^/\\]+\.wacz$",
}


def url_host(url: Column) -> Column:
    """Lower-case host name of a URL; null without ``scheme://host`` at the very start.

    User info, port and IPv6 brackets are removed; no trimming is done.
    """
    netloc = F.regexp_extract(url, rf"^{SCHEME}://([^/?#]*)", 1)
    has_authority = url.rlike(rf"^{SCHEME}://")
    hostport = F.regexp_replace(netloc, r"^.*@", "")
    host = F.when(
        hostport.startswith("["), F.regexp_extract(hostport, r"^\[([^\]]*)\]", 1)
    ).otherwise(F.substring_index(hostport, ":", 1))
    host = F.lower(host)
    return F.when(has_authority & (host != ""), host)


def uri_scheme(uri: Column) -> Column:
    """'file' for absolute paths, else the lower-case URI scheme, else ''."""
    scheme = F.regexp_extract(uri, rf"^({SCHEME}):", 1)
    return F.when(uri.startswith("/"), F.lit("file")).otherwise(F.lower(scheme))


def is_supported_scheme(scheme: Column) -> Column:
    return scheme.isin(*SUPPORTED_SCHEMES)


def is_uri_directory(uri: Column) -> Column:
    """True when the text ends with '/', false when its last segment has a '.', else true."""
    last = F.try_element_at(F.split(uri, "/"), F.lit(-1))
    return F.when(uri.endswith("/"), F.lit(True)).when(F.instr(last, ".") > 0, F.lit(False)).otherwise(F.lit(True))


def has_placeholder(template: Column) -> Column:
    return F.instr(template, "{") > 0


def template_base(template: Column) -> Column:
    """Text before the first '{'; the whole text when there is none."""
    return F.substring_index(template, "{", 1)


def file_template(template: Column) -> Column:
    """A directory template gets ``{filename}`` appended."""
    return F.when(is_uri_directory(template), F.concat(template, F.lit("{filename}"))).otherwise(template)


def template_regex(template: Column, spider: Column) -> Column:
    """Pattern that the part of an archive path after the base must fully match.

    Taken from the first '{' of the file template; placeholders replaced,
    literal text kept as a regular expression.
    """
    tpl = file_template(template)
    pattern = F.substring(tpl, F.instr(tpl, "{"), 2147483647)
    for placeholder, regex in PLACEHOLDER_PATTERNS.items():
        pattern = F.replace(pattern, F.lit(placeholder), F.lit(regex))
    return F.replace(pattern, F.lit("{spider}"), spider)


def expand_template(template: Column, spider: Column, ts: Column) -> Column:
    """Fill ``{spider} {year} {month} {day} {timestamp}`` from a UTC timestamp."""
    out = F.replace(template, F.lit("{spider}"), spider)
    for placeholder, fmt in (("{year}", "yyyy"), ("{month}", "MM"), ("{day}", "dd"), ("{timestamp}", "yyyyMMddHHmmss")):
        out = F.replace(out, F.lit(placeholder), F.date_format(ts, fmt))
    return out


def archive_address(template: Column, spider: Column, ts: Column, default_name: Column) -> Column:
    """Struct of ``dir`` and ``file_name`` that a filled template names; a directory takes the default name."""
    text = expand_template(template, spider, ts)
    parent = F.regexp_extract(text, r"^(.*/)", 1)
    is_dir = is_uri_directory(text)
    return F.struct(
        F.when(is_dir, text).otherwise(parent).alias("dir"),
        F.when(is_dir, default_name).otherwise(F.substring(text, F.length(parent) + 1, F.length(text))).alias("file_name"),
    )


def split_sources(text: Column) -> Column:
    """Comma-separated source URIs split at each comma with the white space around it."""
    return F.when(text == "", F.array().cast("array<string>")).otherwise(F.split(text, r"(?U)\s*,\s*"))


def url_path(url: Column) -> Column:
    """Path of a URL without query and fragment; '/' when empty."""
    rest = F.regexp_extract(url, rf"^(?:{SCHEME}:)?(?://[^/?#]*)?([^?#]*)", 1)
    return F.when(rest == "", F.lit("/")).otherwise(rest)
