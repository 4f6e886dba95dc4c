"""What the archive jobs return, stated as plain SQL (DuckDB dialect) over the raw tables.

Each constant is a complete statement over the base tables registered under
their names (``index_lines``, ``warc_records``, ``collections``, ...). The
tests run them in DuckDB and compare the rows with the Spark jobs of
:mod:`arcspark.plans.archive_jobs`; they are written independently of the
Spark code (different engine, different regex dialect), so they catch
mistakes of either. Times are returned as UTC ``TIMESTAMP`` values.

The shared parts (captures, record parse, crawl rules) are common table
expressions joined into each statement.
"""

from __future__ import annotations

# Unicode white space (the White_Space property), and the same plus the
# information separators U+001C..U+001F, which also count as blanks when a
# whole line is stripped.
_WS = r"\t\n\x{0b}\x{0c}\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}"
_STRIP = r"[" + _WS + r"\x{1c}-\x{1f}]"

# One index line: surt (host ')' path '?' query), time digits, JSON data.
_LINE = (
    r"^(([^)" + _WS + r"]+)\)([^?" + _WS + r"]+)?(?:\?([^" + _WS + r"]+))?)"
    r"[" + _WS + r"]([0-9]{14}(?:[0-9]{3})?)[" + _WS + r"](\{.*\})$"
)


def _json_text(key: str) -> str:
    """A JSON key's value as text: strings decoded, other values as JSON text, JSON null as NULL."""
    return (
        f"CASE json_type(data, '$.\"{key}\"') WHEN 'VARCHAR' THEN json_extract_string(data, '$.\"{key}\"') "
        f"WHEN 'NULL' THEN NULL ELSE CAST(json_extract(data, '$.\"{key}\"') AS VARCHAR) END"
    )


def _int_text(expr: str) -> str:
    return f"CASE WHEN regexp_full_match({expr}, '[+-]?[0-9]+') THEN TRY_CAST({expr} AS BIGINT) END"


_PARSED_LINES = f"""
stripped_lines AS (
  SELECT archive_uri, line_no, regexp_replace(line, '^{_STRIP}+|{_STRIP}+$', '', 'g') AS t
  FROM index_lines
),
matched_lines AS (
  SELECT archive_uri, line_no, t, regexp_full_match(t, '{_LINE}') AS ok,
         regexp_extract(t, '{_LINE}', 6) AS data
  FROM stripped_lines
),
checked_lines AS (
  SELECT *,
    CASE WHEN t = '' THEN 'empty'
         WHEN NOT ok THEN 'no_match'
         WHEN NOT (json_valid(data) AND json_type(data) = 'OBJECT') THEN 'bad_json'
         WHEN NOT list_contains(json_keys(data), 'url') THEN 'no_url'
    END AS reason
  FROM matched_lines
),
entries AS (
  SELECT archive_uri, line_no, data, reason,
    regexp_extract(t, '{_LINE}', 1) AS surt,
    regexp_extract(t, '{_LINE}', 2) AS host,
    regexp_extract(t, '{_LINE}', 3) AS path,
    regexp_extract(t, '{_LINE}', 4) AS query,
    regexp_extract(t, '{_LINE}', 5) AS datetime
  FROM checked_lines
  WHERE reason IS NULL OR reason = 'no_url'
),
timed_entries AS (
  SELECT *,
    try_strptime(substr(datetime, 1, 14), '%Y%m%d%H%M%S')
      + CASE WHEN length(datetime) = 17 THEN to_milliseconds(CAST(substr(datetime, 15, 3) AS INTEGER))
             ELSE INTERVAL 0 SECOND END AS capture_ts
  FROM entries
),
captures AS (
  SELECT archive_uri, line_no, surt, host, path, query, datetime, capture_ts,
    {_json_text('url')} AS url,
    {_json_text('mime')} AS mime,
    {_json_text('status')} AS status,
    {_json_text('digest')} AS digest,
    {_json_text('filename')} AS filename,
    coalesce({_json_text('method')}, 'GET') AS method,
    {_int_text(_json_text('offset'))} AS "offset",
    {_int_text(_json_text('length'))} AS length
  FROM timed_entries
  WHERE reason IS NULL
),
usable AS (
  SELECT * FROM captures WHERE mime IS DISTINCT FROM 'warc/revisit'
)"""

_WITH_CAPTURES = "WITH" + _PARSED_LINES

# The host of a URL: after 'scheme://', without user info, port or brackets, lower-cased.
_SCHEME = r"[A-Za-z][A-Za-z0-9+.\-]*"


def _host(url: str) -> str:
    hostport = f"regexp_replace(regexp_extract({url}, '^{_SCHEME}://([^/?#]*)', 1), '^.*@', '')"
    host = (
        f"lower(CASE WHEN starts_with({hostport}, '[') THEN regexp_extract({hostport}, '^\\[([^\\]]*)\\]', 1) "
        f"ELSE split_part({hostport}, ':', 1) END)"
    )
    return f"CASE WHEN regexp_matches({url}, '^{_SCHEME}://') AND {host} <> '' THEN {host} END"


# Storage roots: the text of an export template before '{spider}' or before the
# spider's own folder; the first folder of an archive URI below a root is its spider.
_SPIDERS = """
roots AS (
  SELECT DISTINCT CASE WHEN contains(export_uri, '{spider}') THEN split_part(export_uri, '{spider}', 1)
                       ELSE split_part(export_uri, '/' || spider || '/', 1) || '/' END AS root
  FROM collections
  WHERE contains(export_uri, '{spider}') OR contains(export_uri, '/' || spider || '/')
),
archive_spiders AS (
  SELECT archive_uri, spider FROM (
    SELECT a.archive_uri,
      CASE WHEN contains(substr(a.archive_uri, length(r.root) + 1), '/')
           THEN split_part(substr(a.archive_uri, length(r.root) + 1), '/', 1) END AS spider,
      row_number() OVER (PARTITION BY a.archive_uri ORDER BY length(r.root) DESC) AS k
    FROM (SELECT DISTINCT archive_uri FROM index_lines) a
    JOIN roots r ON starts_with(a.archive_uri, r.root)
  ) WHERE k = 1 AND spider <> ''
)"""


def _off_site(alias: str, host: str) -> str:
    """Allowed domains given and the host not exactly one of them (a null host is off-site)."""
    return (f"(coalesce(len({alias}.allowed_domains) > 0, false) "
            f"AND NOT coalesce(list_contains({alias}.allowed_domains, {host}), false))")


def _filtered(alias: str, url: str) -> str:
    return f"coalesce({alias}.archive_regexp <> '' AND NOT regexp_matches({url}, {alias}.archive_regexp), false)"


def _blacklisted(alias: str, url: str) -> str:
    return f"coalesce({alias}.blacklist_regexp <> '' AND regexp_matches({url}, {alias}.blacklist_regexp), false)"


_RULED_CAPTURES = f"""
ruled_captures AS (
  SELECT c.*, s.spider, k.crawl_from_index, {_host('c.url')} AS url_host,
    c.url IS NULL OR {_off_site('k', _host('c.url'))} AS off_site,
    {_filtered('k', 'c.url')} AS filtered,
    {_blacklisted('k', 'c.url')} AS blacklisted
  FROM captures c
  LEFT JOIN archive_spiders s USING (archive_uri)
  LEFT JOIN collections k ON k.spider = s.spider
),
classified_captures AS (
  SELECT *, CASE WHEN off_site THEN 'off_site' WHEN filtered THEN 'filtered'
                 WHEN blacklisted THEN 'blacklisted' ELSE 'start_request' END AS outcome
  FROM ruled_captures WHERE mime IS DISTINCT FROM 'warc/revisit'
)"""

# HTTP payloads, byte-exact: the first CRLFCRLF is found on the hex text at an even position.
_RECORDS = r"""
hexed_records AS (
  SELECT *, hex(payload) AS h FROM warc_records
),
split_records AS (
  SELECT *,
    regexp_matches(h, '^(?:..)*?0D0A0D0A') AS has_sep,
    length(regexp_extract(h, '^((?:..)*?)0D0A0D0A', 1)) // 2 AS head_len
  FROM hexed_records
),
parsed_records AS (
  SELECT warc_file, archive_uri, "offset", length, warc_type, record_id, target_uri,
    CAST(warc_date AT TIME ZONE 'UTC' AS TIMESTAMP) AS warc_date,
    content_type,
    coalesce(warc_type = 'response'
      AND lower(trim(split_part(content_type, ';', 1))) = 'application/http', false) AS replayable,
    warc_type IN ('response', 'revisit') AS is_http,
    CASE WHEN has_sep THEN unhex(substr(h, head_len * 2 + 9)) END AS body,
    CASE WHEN has_sep THEN unhex(substr(h, 1, head_len * 2)) ELSE payload END AS head,
    payload
  FROM split_records
),
first_lines AS (
  SELECT *, CASE WHEN regexp_matches(hex(head), '^(?:..)*?0D0A') THEN regexp_extract(hex(head), '^((?:..)*?)0D0A', 1)
                 ELSE hex(head) END AS line_hex
  FROM parsed_records
),
status_lines AS (
  SELECT *,
    list_filter(string_split_regex(
      array_to_string(list_transform(range(0, length(line_hex) // 2),
                                     lambda i: chr(CAST('0x' || substr(line_hex, i * 2 + 1, 2) AS INTEGER))), ''),
      '[\t\n\x{0b}\x{0c}\r ]+'), lambda x: x <> '') AS parts
  FROM first_lines
),
records AS (
  SELECT warc_file, archive_uri, "offset", warc_type, record_id, target_uri, warc_date, replayable,
    CASE WHEN is_http AND len(parts) >= 2 AND regexp_full_match(parts[2], '[+-]?[0-9]+')
              AND TRY_CAST(parts[2] AS INTEGER) IS NOT NULL THEN parts[1] END AS protocol,
    CASE WHEN is_http AND len(parts) >= 2 AND regexp_full_match(parts[2], '[+-]?[0-9]+')
         THEN TRY_CAST(parts[2] AS INTEGER) END AS status,
    CASE WHEN is_http THEN octet_length(body) END AS body_length,
    CASE WHEN is_http THEN sha256(body) END AS body_sha256
  FROM status_lines
)"""

INDEX_INGEST_SQL = _WITH_CAPTURES + """
SELECT archive_uri, line_no, surt, host, path, query, datetime, capture_ts, url, mime, status, digest,
       filename, method, "offset", length
FROM captures"""

INVALID_INDEX_LINES_SQL = _WITH_CAPTURES + """
SELECT archive_uri, line_no, reason FROM checked_lines WHERE reason IS NOT NULL"""

CDXJ_FIELDS_SQL = _WITH_CAPTURES + """
SELECT archive_uri, line_no, host, path, query,
       substr(datetime, 1, 4) AS year, substr(datetime, 5, 2) AS month, substr(datetime, 7, 2) AS day,
       substr(datetime, 9, 2) AS hour, substr(datetime, 11, 2) AS minute, substr(datetime, 13, 2) AS second
FROM entries"""

CAPTURE_TIME_SQL = _WITH_CAPTURES + """
SELECT archive_uri, line_no, datetime, capture_ts, length(datetime) = 17 AS has_millis
FROM timed_entries"""

DROP_REVISITS_SQL = _WITH_CAPTURES + """
SELECT archive_uri, line_no, url, mime FROM usable"""

LATEST_CAPTURE_SQL = _WITH_CAPTURES + """
SELECT archive_uri, url, line_no, capture_ts, filename, "offset", length, mime, status
FROM usable
QUALIFY row_number() OVER (PARTITION BY archive_uri, url ORDER BY line_no DESC) = 1"""

INDEX_BY_URL_SQL = _WITH_CAPTURES + """
SELECT archive_uri, url, count(*) AS n_captures,
       count(*) FILTER (WHERE mime = 'warc/revisit') AS n_revisits,
       min(line_no) AS first_line_no, max(line_no) AS last_line_no,
       min(capture_ts) AS first_ts, max(capture_ts) AS last_ts
FROM captures GROUP BY archive_uri, url"""

ITERATE_INDEX_SQL = _WITH_CAPTURES + """
SELECT archive_uri, line_no, url, row_number() OVER (ORDER BY archive_uri, first_line_no, line_no) AS seq
FROM (SELECT *, min(line_no) OVER (PARTITION BY archive_uri, url) AS first_line_no FROM usable)"""

_SOURCE_URIS = r"""
source_uris AS (
  SELECT list_id, spider, CAST(generate_subscripts(parts, 1) - 1 AS BIGINT) AS pos, unnest(parts) AS uri
  FROM (SELECT list_id, spider,
               regexp_split_to_array(sources, '[""" + _WS + r"""]*,[""" + _WS + r"""]*') AS parts
        FROM source_lists WHERE sources <> '')
)"""

SOURCE_URIS_SQL = "WITH" + _SOURCE_URIS + """
SELECT list_id, pos, uri FROM source_uris"""

UNION_ARCHIVES_SQL = _WITH_CAPTURES + "," + _SOURCE_URIS + """
SELECT s.list_id, s.pos AS archive_pos, c.archive_uri, c.line_no
FROM source_uris s JOIN captures c ON c.archive_uri = s.uri"""

CAPTURE_TIMELINE_SQL = _WITH_CAPTURES + f"""
SELECT {_host('url')} AS host, date_trunc('month', capture_ts) AS month,
       count(*) AS n_captures, count(DISTINCT url) AS n_urls, count(DISTINCT archive_uri) AS n_archives
FROM usable GROUP BY ALL"""

URL_HOST_SQL = f"""
SELECT request_id, {_host('url')} AS host FROM crawl_requests"""

REQUEST_SKIP_SQL = """
SELECT request_id, coalesce(list_contains(flags, 'wacz_crawl_skip'), false) AS skip FROM crawl_requests"""

_CLASSIFIED_REQUESTS = f"""
classified_requests AS (
  SELECT r.*,
    CASE WHEN coalesce(list_contains(r.flags, 'wacz_crawl_skip'), false) THEN 'crawl_skip'
         WHEN off_site THEN 'off_site' WHEN blacklisted THEN 'blacklisted' ELSE 'pass' END AS outcome
  FROM crawl_requests r
  LEFT JOIN (
    SELECT r2.request_id, {_off_site('k', _host('r2.url'))} AS off_site,
           {_blacklisted('k', 'r2.url')} AS blacklisted
    FROM crawl_requests r2 LEFT JOIN collections k ON k.spider = r2.spider
  ) USING (request_id)
)"""

CLASSIFY_REQUESTS_SQL = "WITH" + _CLASSIFIED_REQUESTS + """
SELECT request_id, outcome FROM classified_requests"""

CAPTURE_RULES_SQL = _WITH_CAPTURES + "," + _SPIDERS + "," + _RULED_CAPTURES + """
SELECT archive_uri, line_no, url_host AS host, off_site, filtered, blacklisted FROM ruled_captures"""

CLASSIFY_CAPTURES_SQL = _WITH_CAPTURES + "," + _SPIDERS + "," + _RULED_CAPTURES + """
SELECT archive_uri, line_no, outcome FROM classified_captures"""

REQUEST_FOR_CAPTURE_SQL = _WITH_CAPTURES + "," + _SPIDERS + "," + _RULED_CAPTURES + """
SELECT archive_uri, line_no, url, method, ['wacz_start_request'] AS flags, true AS dont_filter
FROM classified_captures WHERE outcome = 'start_request'"""

CRAWL_STATS_SQL = _WITH_CAPTURES + "," + _SPIDERS + "," + _RULED_CAPTURES + """
SELECT spider,
       CASE outcome WHEN 'start_request' THEN 'start_request_count' ELSE 'crawl_skip/' || outcome END AS counter,
       count(*) AS n
FROM classified_captures WHERE crawl_from_index GROUP BY ALL"""

_FOUND = """
found AS (
  SELECT c.*, r.warc_type AS r_warc_type, r.record_id AS r_record_id, r.warc_file IS NOT NULL AS record_found
  FROM captures c
  LEFT JOIN (SELECT DISTINCT archive_uri, warc_file, "offset", warc_type, record_id FROM warc_records) r
    ON r.archive_uri = c.archive_uri AND r.warc_file = c.filename AND r."offset" = c."offset"
)"""

FETCH_BY_CAPTURE_SQL = _WITH_CAPTURES + "," + _FOUND + """
SELECT archive_uri, line_no, record_found, r_warc_type AS warc_type, r_record_id AS record_id FROM found"""

MISSING_RECORDS_AUDIT_SQL = _WITH_CAPTURES + "," + _FOUND + """
SELECT f.archive_uri, count(*) AS n_captures,
       count(*) FILTER (WHERE "offset" IS NULL) AS n_bad_offset,
       count(*) FILTER (WHERE "offset" IS NOT NULL AND NOT record_found) AS n_missing,
       coalesce(max(q.n), 0) AS n_invalid_lines
FROM found f
LEFT JOIN (SELECT archive_uri, count(*) AS n FROM checked_lines WHERE reason IS NOT NULL GROUP BY 1) q
  USING (archive_uri)
GROUP BY f.archive_uri"""

_LATEST_FOUND = """
latest AS (
  SELECT * FROM usable QUALIFY row_number() OVER (PARTITION BY archive_uri, url ORDER BY line_no DESC) = 1
),
latest_found AS (
  SELECT l.*, EXISTS (SELECT 1 FROM warc_records r
                      WHERE r.archive_uri = l.archive_uri AND r.warc_file = l.filename AND r."offset" = l."offset")
         AS record_found
  FROM latest l
),
best AS (
  SELECT url, count(*) AS n_candidates,
         arg_min(archive_uri, archive_uri) FILTER (WHERE record_found) AS archive_uri
  FROM latest_found GROUP BY url
),
answers AS (
  SELECT b.url, b.n_candidates, b.archive_uri, l.line_no, l.filename, l."offset"
  FROM best b LEFT JOIN latest_found l
    ON l.archive_uri = b.archive_uri AND l.url IS NOT DISTINCT FROM b.url
)"""

LOOKUP_MULTI_SQL = _WITH_CAPTURES + "," + _LATEST_FOUND + """
SELECT q.request_id, a.archive_uri, a.line_no, coalesce(a.n_candidates, 0) AS n_candidates
FROM crawl_requests q LEFT JOIN answers a ON a.url = q.url"""

LOOKUP_SQL = _WITH_CAPTURES + """,
busiest AS (
  SELECT archive_uri FROM captures GROUP BY archive_uri ORDER BY count(*) DESC, archive_uri LIMIT 1
),
latest AS (
  SELECT * FROM usable WHERE archive_uri = (SELECT archive_uri FROM busiest)
  QUALIFY row_number() OVER (PARTITION BY url ORDER BY line_no DESC) = 1
)
SELECT q.request_id, q.url, l.line_no, l.filename, l."offset"
FROM crawl_requests q LEFT JOIN latest l ON l.url = q.url"""

_REPLAYED = "," + _LATEST_FOUND + "," + _RECORDS + "," + _CLASSIFIED_REQUESTS + """,
replayed AS (
  SELECT q.request_id, q.spider, q.url,
    CASE WHEN q.outcome <> 'pass' THEN q.outcome
         WHEN rec.warc_file IS NULL THEN 'response_not_found'
         WHEN NOT rec.replayable OR rec.status IS NULL THEN 'response_not_recognized'
         ELSE 'hit' END AS outcome,
    rec.status AS r_status, rec.protocol AS r_protocol, rec.body_sha256 AS r_sha, rec.record_id AS r_id,
    a.archive_uri AS r_archive, q.outcome = 'pass' AND rec.warc_file IS NULL AS not_found
  FROM classified_requests q
  LEFT JOIN answers a ON a.url = q.url AND q.outcome = 'pass'
  LEFT JOIN records rec ON rec.archive_uri = a.archive_uri AND rec.warc_file = a.filename
                       AND rec."offset" = a."offset"
)"""

REPLAY_REQUESTS_SQL = _WITH_CAPTURES + _REPLAYED + """
SELECT request_id, outcome,
       CASE WHEN not_found THEN 404 ELSE r_status END AS status,
       r_protocol AS protocol,
       CASE WHEN outcome = 'hit' THEN r_sha END AS body_sha256,
       CASE WHEN outcome = 'hit' THEN r_id END AS record_id,
       CASE WHEN outcome = 'hit' THEN r_archive END AS wacz_uri
FROM replayed"""

REPLAY_STATS_SQL = _WITH_CAPTURES + _REPLAYED + """
SELECT spider, outcome, count(*) AS n FROM replayed GROUP BY ALL"""

REPLAY_BY_HOST_SQL = _WITH_CAPTURES + _REPLAYED + f"""
SELECT {_host('url')} AS host, count(*) AS n_requests,
       count(*) FILTER (WHERE outcome = 'hit') AS n_hit,
       count(*) FILTER (WHERE outcome = 'response_not_found') AS n_not_found,
       count(*) FILTER (WHERE outcome = 'response_not_recognized') AS n_not_recognized,
       count(*) FILTER (WHERE outcome IN ('crawl_skip', 'off_site', 'blacklisted')) AS n_rejected,
       count(*) FILTER (WHERE outcome = 'hit') / count(*) AS hit_ratio
FROM replayed GROUP BY 1"""

PROVENANCE_SQL = _WITH_CAPTURES + _REPLAYED + """
SELECT request_id, 'read' AS action, r_id AS record_id, r_archive AS wacz_uri FROM replayed WHERE outcome = 'hit'"""

INDEX_CRAWL_SQL = _WITH_CAPTURES + "," + _SPIDERS + "," + _RULED_CAPTURES + "," + _RECORDS + """,
sequenced AS (
  SELECT archive_uri, line_no, row_number() OVER (ORDER BY archive_uri, first_line_no, line_no) AS seq
  FROM (SELECT *, min(line_no) OVER (PARTITION BY archive_uri, url) AS first_line_no FROM usable)
)
SELECT c.archive_uri, c.line_no, c.url, s.seq,
       CASE WHEN r.warc_file IS NULL THEN 'response_not_found'
            WHEN NOT r.replayable OR r.status IS NULL THEN 'response_not_recognized' ELSE 'hit' END AS outcome,
       CASE WHEN r.warc_file IS NULL THEN 404 ELSE r.status END AS status,
       CASE WHEN r.replayable AND r.status IS NOT NULL THEN r.body_sha256 END AS body_sha256
FROM classified_captures c
JOIN sequenced s USING (archive_uri, line_no)
LEFT JOIN records r ON r.archive_uri = c.archive_uri AND r.warc_file = c.filename AND r."offset" = c."offset"
WHERE c.outcome = 'start_request' AND c.crawl_from_index"""

WARC_INGEST_SQL = "WITH" + _RECORDS + """
SELECT warc_file, "offset", warc_type, target_uri, warc_date, record_id, replayable, protocol, status,
       body_length, body_sha256
FROM records"""

HTTP_SPLIT_SQL = "WITH" + _RECORDS + """
SELECT warc_file, "offset", octet_length(head) AS head_length, octet_length(body) AS body_length,
       sha256(body) AS body_sha256
FROM parsed_records WHERE warc_type IN ('response', 'revisit', 'request')"""

PAYLOAD_DIGEST_SQL = """
SELECT warc_file, "offset", octet_length(payload) AS bytes, 'sha256:' || sha256(payload) AS sha256,
       'md5:' || md5(payload) AS md5
FROM warc_records"""

RESOURCE_NAME_SQL = """
SELECT path, lower(regexp_extract(path, '[^/]*$')) AS name
FROM (SELECT DISTINCT 'archive/' || warc_file AS path FROM warc_records UNION SELECT 'indexes/index.cdxj')"""

WARC_OFFSETS_SQL = """
SELECT warc_file, "offset",
       coalesce(sum(length) OVER (PARTITION BY warc_file ORDER BY "offset"
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS new_offset
FROM warc_records"""

MAIN_PAGE_SQL = """
SELECT archive_uri, arg_min(target_uri, (warc_file, "offset")) AS main_page_url,
       CAST(arg_min(warc_date, (warc_file, "offset")) AT TIME ZONE 'UTC' AS TIMESTAMP) AS main_page_date
FROM warc_records WHERE warc_type = 'request' GROUP BY archive_uri"""

# Export templates: base before the first '{'; the pattern from the first '{' of the
# file template (a directory gets '{filename}'), with placeholders replaced.
_IS_DIR = "(ends_with({u}, '/') OR NOT contains(regexp_extract({u}, '[^/]*$'), '.'))"

_TEMPLATES = """
templates AS (
  SELECT collection, spider, export_uri, split_part(export_uri, '{', 1) AS base,
         CASE WHEN """ + _IS_DIR.format(u="export_uri") + """ THEN export_uri || '{filename}'
              ELSE export_uri END AS file_template
  FROM collections
),
patterns AS (
  SELECT *, replace(replace(replace(replace(replace(replace(
           substr(file_template, strpos(file_template, '{')),
           '{year}', '\\d{4}'), '{month}', '\\d{2}'), '{day}', '\\d{2}'), '{timestamp}', '\\d+'),
           '{filename}', '[^/\\\\]+\\.wacz$'), '{spider}', spider) AS pattern
  FROM templates WHERE contains(export_uri, '{')
)"""

TEMPLATE_BASE_SQL = "WITH" + _TEMPLATES + """
SELECT collection, base FROM templates"""

TEMPLATE_REGEX_SQL = "WITH" + _TEMPLATES + """
SELECT collection, pattern FROM patterns"""

IS_URI_DIRECTORY_SQL = """
SELECT uri, """ + _IS_DIR.format(u="uri") + """ AS is_directory
FROM (SELECT export_uri AS uri FROM collections UNION SELECT uri FROM archive_listing)"""

_SCHEME_OF = (
    "CASE WHEN starts_with({u}, '/') THEN 'file' "
    "ELSE lower(regexp_extract({u}, '^(" + _SCHEME + "):', 1)) END"
)

URI_SCHEME_SQL = "WITH" + _SOURCE_URIS + """
SELECT uri, """ + _SCHEME_OF.format(u="uri") + """ AS scheme,
       """ + _SCHEME_OF.format(u="uri") + """ IN ('file', 's3') AS supported
FROM (SELECT uri FROM source_uris UNION SELECT uri FROM archive_listing)"""

_FILES = "WITH" + _TEMPLATES + """,
listing AS (
  SELECT DISTINCT uri, CAST(last_modified AT TIME ZONE 'UTC' AS TIMESTAMP) AS last_modified FROM archive_listing
),
files AS (
  SELECT p.spider, l.uri, l.last_modified,
         row_number() OVER (PARTITION BY p.spider ORDER BY l.uri) - 1 AS listing_pos
  FROM patterns p JOIN listing l
    ON starts_with(l.uri, p.base) AND NOT ends_with(l.uri, '/')
   AND regexp_full_match(substr(l.uri, length(p.base) + 1), p.pattern)
)"""

LIST_ARCHIVES_SQL = _FILES + """
SELECT spider, uri, last_modified, listing_pos FROM files"""

ORDER_FILES_SQL = _FILES + """
SELECT spider, uri,
       row_number() OVER (PARTITION BY spider ORDER BY last_modified ASC NULLS LAST, listing_pos) AS rank
FROM files"""

ARCHIVE_EXISTS_SQL = "WITH" + _SOURCE_URIS + """,
flagged AS (
  SELECT s.list_id, s.pos, s.uri,
         s.uri IN (SELECT uri FROM archive_listing) AS "exists",
         """ + _SCHEME_OF.format(u="s.uri") + """ IN ('file', 's3') AS supported
  FROM source_uris s
)
SELECT list_id, pos, uri, "exists", supported,
       CASE WHEN "exists" AND supported
            THEN row_number() OVER (PARTITION BY list_id, "exists" AND supported ORDER BY pos) - 1 END AS usable_pos
FROM flagged"""

FORMAT_UTC_SQL = """
SELECT DISTINCT CAST(event_ts AT TIME ZONE 'UTC' AS TIMESTAMP) AS event_ts,
       strftime(event_ts AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%SZ') AS iso,
       strftime(event_ts AT TIME ZONE 'UTC', '%Y%m%d%H%M%S') AS compact
FROM fetch_events"""

WACZ_FILENAME_SQL = """
SELECT e.spider, CAST(min(e.event_ts) AT TIME ZONE 'UTC' AS TIMESTAMP) AS start,
       any_value(c.collection) || '-' || strftime(min(e.event_ts) AT TIME ZONE 'UTC', '%Y%m%d%H%M%S') || '.wacz' AS name
FROM fetch_events e LEFT JOIN collections c USING (spider) GROUP BY e.spider"""

EXPORT_STATS_SQL = """
WITH events AS (SELECT DISTINCT ON (event_id) * FROM fetch_events)
SELECT spider, 'exporter/response_written' AS counter, count(*) AS n FROM events GROUP BY spider
UNION ALL
SELECT spider, 'exporter/request_written', count(*) FROM events GROUP BY spider
UNION ALL
SELECT spider, 'exporter/writer_status_count/' || status, count(*) FROM events GROUP BY spider, status"""

_WITH_RECRAWLS = _WITH_CAPTURES.replace("FROM index_lines", "FROM recrawl_lines")

REVISIT_CHAINS_SQL = _WITH_RECRAWLS + """,
found AS (
  SELECT r.archive_uri, r.line_no, arg_min(o, (-epoch_us(o.capture_ts), o.archive_uri, o.line_no)) AS o
  FROM captures r JOIN usable o ON o.url = r.url AND o.digest = r.digest AND o.capture_ts < r.capture_ts
  WHERE r.mime = 'warc/revisit' GROUP BY ALL
)
SELECT r.archive_uri, r.line_no, r.url, o.archive_uri AS ref_archive_uri, o.line_no AS ref_line_no,
       o.capture_ts AS ref_ts, o.filename AS ref_filename, o."offset" AS ref_offset
FROM captures r LEFT JOIN found USING (archive_uri, line_no) WHERE r.mime = 'warc/revisit'"""

PAGE_CHANGES_SQL = _WITH_RECRAWLS + """,
steps AS (
  SELECT url, digest, capture_ts, lag(digest) OVER (PARTITION BY url ORDER BY capture_ts, archive_uri, line_no) AS previous
  FROM captures WHERE digest IS NOT NULL AND capture_ts IS NOT NULL
)
SELECT url, count(*) AS n_captures, count(DISTINCT digest) AS n_versions,
       count(*) FILTER (digest <> previous) AS n_changes, min(capture_ts) AS first_ts, max(capture_ts) AS last_ts,
       max(capture_ts) FILTER (digest <> previous) AS last_change_ts
FROM steps GROUP BY url"""

CURRENT_CAPTURES_SQL = _WITH_RECRAWLS + """,
offers AS (
  SELECT * FROM captures WHERE url IS NOT NULL AND mime IS DISTINCT FROM 'warc/revisit'
  QUALIFY row_number() OVER (PARTITION BY archive_uri, url ORDER BY line_no DESC) = 1
)
SELECT url, archive_uri, line_no, capture_ts, filename, "offset" FROM offers
QUALIFY row_number() OVER (PARTITION BY url ORDER BY capture_ts DESC NULLS LAST, archive_uri DESC) = 1"""

STALE_ARCHIVES_SQL = _WITH_CAPTURES + "," + _SPIDERS + """
SELECT spider, archive_uri, max(capture_ts) AS newest_ts,
       date_sub('day', max(capture_ts), TIMESTAMP '2027-01-01') AS age_days
FROM captures LEFT JOIN archive_spiders USING (archive_uri) GROUP BY spider, archive_uri
HAVING max(capture_ts) < TIMESTAMP '2026-01-01'"""

CHANGED_PAGES_SQL = _WITH_RECRAWLS + "," + _SPIDERS.replace("FROM index_lines", "FROM recrawl_lines") + """,
contents AS (
  SELECT archive_uri, url, digest FROM captures
  WHERE url IS NOT NULL AND digest IS NOT NULL AND capture_ts IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY archive_uri, url ORDER BY capture_ts DESC, line_no DESC) = 1
),
crawls AS (
  SELECT archive_uri, lag(archive_uri) OVER (PARTITION BY spider ORDER BY start, archive_uri) AS previous
  FROM (SELECT archive_uri, min(capture_ts) AS start FROM captures
        WHERE url IS NOT NULL AND digest IS NOT NULL AND capture_ts IS NOT NULL GROUP BY archive_uri)
  LEFT JOIN archive_spiders USING (archive_uri)
),
this_crawl AS (SELECT archive_uri, url, digest FROM contents),
last_crawl AS (SELECT c.archive_uri, o.url, o.digest AS old_digest FROM crawls c JOIN contents o ON o.archive_uri = c.previous)
SELECT archive_uri, url,
       CASE WHEN old_digest IS NULL THEN 'new' WHEN digest IS NULL THEN 'gone' ELSE 'changed' END AS change, digest, old_digest
FROM this_crawl FULL JOIN last_crawl USING (archive_uri, url) WHERE digest IS DISTINCT FROM old_digest"""

DEDUPLICATE_CRAWLS_SQL = _WITH_RECRAWLS + """,
pages AS (
  SELECT archive_uri, line_no, url, digest,
         first_value(archive_uri) OVER same AS first_uri, first_value(line_no) OVER same AS first_line
  FROM captures WHERE url IS NOT NULL AND digest IS NOT NULL AND capture_ts IS NOT NULL
  WINDOW same AS (PARTITION BY url, digest ORDER BY capture_ts, archive_uri, line_no)
),
marked AS (SELECT *, (archive_uri, line_no) = (first_uri, first_line) AS is_first FROM pages)
SELECT archive_uri, line_no, url, CASE WHEN is_first THEN 'response' ELSE 'revisit' END AS warc_type,
       CASE WHEN NOT is_first THEN first_uri END AS ref_archive_uri, CASE WHEN NOT is_first THEN first_line END AS ref_line_no,
       sha256(digest) AS body_sha256
FROM marked"""

MERGED_INDEX_SQL = _WITH_CAPTURES + """
SELECT archive_uri, line_no, surt, datetime, url,
       row_number() OVER (ORDER BY surt, datetime, archive_uri, line_no) - 1 AS pos
FROM captures"""

REPLAY_PACKAGES_SQL = "WITH" + _RECORDS + "," + _CLASSIFIED_REQUESTS + """,
answers AS (
  SELECT * FROM records WHERE warc_type = 'response' AND target_uri IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY target_uri
    ORDER BY archive_uri, date_trunc('second', warc_date) DESC, warc_file DESC, "offset" DESC) = 1
),
outcomes AS (
  SELECT q.request_id, a.*, CASE WHEN q.outcome <> 'pass' THEN q.outcome WHEN a.target_uri IS NULL THEN 'response_not_found'
    WHEN NOT a.replayable OR a.status IS NULL THEN 'response_not_recognized' ELSE 'hit' END AS outcome
  FROM classified_requests q LEFT JOIN answers a ON a.target_uri = q.url AND q.outcome = 'pass'
)
SELECT request_id, outcome, CASE outcome WHEN 'response_not_found' THEN 404 ELSE status END AS status, protocol,
  CASE outcome WHEN 'hit' THEN body_sha256 END AS body_sha256, CASE outcome WHEN 'hit' THEN record_id END AS record_id,
  CASE outcome WHEN 'hit' THEN archive_uri END AS wacz_uri
FROM outcomes"""

# Query name -> statement, for every job whose result the SQL above states.
STATEMENTS = {
    "index_ingest": INDEX_INGEST_SQL,
    "invalid_index_lines": INVALID_INDEX_LINES_SQL,
    "cdxj_fields": CDXJ_FIELDS_SQL,
    "capture_time": CAPTURE_TIME_SQL,
    "drop_revisits": DROP_REVISITS_SQL,
    "latest_capture": LATEST_CAPTURE_SQL,
    "index_by_url": INDEX_BY_URL_SQL,
    "iterate_index": ITERATE_INDEX_SQL,
    "source_uris": SOURCE_URIS_SQL,
    "union_archives": UNION_ARCHIVES_SQL,
    "capture_timeline": CAPTURE_TIMELINE_SQL,
    "url_host": URL_HOST_SQL,
    "request_skip": REQUEST_SKIP_SQL,
    "classify_requests": CLASSIFY_REQUESTS_SQL,
    "capture_rules": CAPTURE_RULES_SQL,
    "classify_captures": CLASSIFY_CAPTURES_SQL,
    "request_for_capture": REQUEST_FOR_CAPTURE_SQL,
    "crawl_stats": CRAWL_STATS_SQL,
    "fetch_by_capture": FETCH_BY_CAPTURE_SQL,
    "missing_records_audit": MISSING_RECORDS_AUDIT_SQL,
    "lookup_multi": LOOKUP_MULTI_SQL,
    "lookup": LOOKUP_SQL,
    "replay_requests": REPLAY_REQUESTS_SQL,
    "replay_stats": REPLAY_STATS_SQL,
    "replay_by_host": REPLAY_BY_HOST_SQL,
    "provenance": PROVENANCE_SQL,
    "index_crawl": INDEX_CRAWL_SQL,
    "warc_ingest": WARC_INGEST_SQL,
    "http_split": HTTP_SPLIT_SQL,
    "payload_digest": PAYLOAD_DIGEST_SQL,
    "resource_name": RESOURCE_NAME_SQL,
    "warc_offsets": WARC_OFFSETS_SQL,
    "main_page": MAIN_PAGE_SQL,
    "template_base": TEMPLATE_BASE_SQL,
    "template_regex": TEMPLATE_REGEX_SQL,
    "is_uri_directory": IS_URI_DIRECTORY_SQL,
    "uri_scheme": URI_SCHEME_SQL,
    "list_archives": LIST_ARCHIVES_SQL,
    "order_files": ORDER_FILES_SQL,
    "archive_exists": ARCHIVE_EXISTS_SQL,
    "format_utc": FORMAT_UTC_SQL,
    "wacz_filename": WACZ_FILENAME_SQL,
    "export_stats": EXPORT_STATS_SQL,
    "revisit_chains": REVISIT_CHAINS_SQL,
    "page_changes": PAGE_CHANGES_SQL,
    "current_captures": CURRENT_CAPTURES_SQL,
    "stale_archives": STALE_ARCHIVES_SQL,
    "changed_pages": CHANGED_PAGES_SQL,
    "merged_index": MERGED_INDEX_SQL,
}
