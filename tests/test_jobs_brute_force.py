"""Jobs whose result SQL cannot state well, checked against plain Python over the raw rows.

Each test recomputes the job's result row by row in Python (bytes, json,
datetime, urllib) from the parquet tables and compares whole results.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import html as htmllib
import json
import re
from urllib.parse import urljoin

import pytest

from arcspark.plans import archive_jobs as jobs
from arcspark.plans import archive_sql
from conftest import assert_same_rows, duck, rows_of, sql_rows



@pytest.fixture(scope="module", params=["sf", "odd"])
def folder(request, sf_dir, odd_dir):
    return sf_dir if request.param == "sf" else odd_dir


@pytest.fixture(scope="module")
def con(folder):
    return duck(folder)


def _records(con):
    cols = ["warc_file", "archive_uri", "offset", "warc_type", "record_id", "target_uri", "content_type", "payload"]
    return [dict(zip(cols, r)) for r in con.sql(f"SELECT {', '.join(repr(c).replace(chr(39), chr(34)) for c in cols)} FROM warc_records").fetchall()]


def _split(payload: bytes):
    i = payload.find(b"\r\n\r\n")
    return (payload, None) if i < 0 else (payload[:i], payload[i + 4:])


def _status(payload: bytes):
    head, _ = _split(payload)
    line = head.split(b"\r\n", 1)[0].decode("latin-1")
    parts = [p for p in re.split(r"[ \t\n\r\x0b\x0c]+", line) if p]
    if len(parts) >= 2 and re.fullmatch(r"[+-]?[0-9]+", parts[1]) and -2**31 <= int(parts[1]) < 2**31:
        return parts[0], int(parts[1]), " ".join(parts[2:])
    return None, None, None


def _replayable(rec) -> bool:
    ct = rec["content_type"] or ""
    return rec["warc_type"] == "response" and ct.split(";")[0].strip().lower() == "application/http"


def _headers(payload: bytes):
    head, body = _split(payload)
    if body is None:
        return None
    lines = head.decode("latin-1").split("\r\n")[1:]
    out = []
    for line in lines:
        if ":" not in line:
            return None
        name, value = line.split(":", 1)
        out.append((name, value.lstrip(" \t\r\n\x0b\x0c")))
    return out


def test_http_status_line(spark, folder, con):
    want = []
    for r in _records(con):
        if r["warc_type"] in ("response", "revisit"):
            p, s, reason = _status(bytes(r["payload"]))
            want.append((r["warc_file"], r["offset"], p, s, reason, s is not None))
    cols = ["warc_file", "offset", "protocol", "status", "reason", "recognised"]
    got = sorted(rows_of(jobs.http_status_line(spark, folder), cols), key=repr)
    assert got == sorted(want, key=repr)


def test_http_headers(spark, folder, con):
    want = []
    for r in _records(con):
        if r["warc_type"] in ("response", "revisit"):
            hs = _headers(bytes(r["payload"]))
            for name, value in dict(hs or []).items():
                want.append((r["warc_file"], r["offset"], name, value))
    cols = ["warc_file", "offset", "name", "value"]
    assert sorted(rows_of(jobs.http_headers(spark, folder), cols), key=repr) == sorted(want, key=repr)


def test_response_class(spark, folder, con):
    want = []
    for r in _records(con):
        if not _replayable(r):
            continue
        head, body = _split(bytes(r["payload"]))
        lines = [] if body is None else head.decode("latin-1").split("\r\n")[1:]
        values = [v for n, colon, v in (line.partition(":") for line in lines) if colon and n.lower() == "content-type"]
        media = values[-1].split(";")[0].strip().lower() if values else None
        want.append((r["warc_file"], r["offset"], media, "html" if media == "text/html" else None))
    got = rows_of(jobs.response_class(spark, folder), ["warc_file", "offset", "content_type", "response_class"])
    # only 'html' is fixed; other classes are the library's choice
    got = [(f, o, m, c if c == "html" else None) for f, o, m, c in got]
    assert sorted(got, key=repr) == sorted(want, key=repr)


def _entry_rows(con):
    """(archive_uri, line_no, data) of lines with the index grammar and a JSON object."""
    return con.sql(
        "WITH" + archive_sql._PARSED_LINES + " SELECT archive_uri, line_no, data FROM entries"
    ).fetchall()


def _json_value(v):
    """Canonical text of a value: strings as they are, other JSON values as sorted compact JSON."""
    if v is None or isinstance(v, str):
        return v
    return json.dumps(v, sort_keys=True, separators=(",", ":"))


def test_cdxj_data(spark, folder, con):
    want = []
    for a, n, data in _entry_rows(con):
        for k, v in json.loads(data).items():
            want.append((a, n, k, _json_value(v)))
    got = []
    for a, n, k, v in rows_of(jobs.cdxj_data(spark, folder), ["archive_uri", "line_no", "key", "value"]):
        if v is not None and v[:1] in "[{":
            v = _json_value(json.loads(v))
        got.append((a, n, k, v))
    assert sorted(got, key=repr) == sorted(want, key=repr)


def _parse_target(text):
    if text is None or text == "":
        return None, "none"
    m = re.fullmatch(r"(\d{4})-(\d{2})-(\d{2})(?:[T ](\d{2}):(\d{2})(?::(\d{2})(?:[.,](\d{1,6}))?)?(Z|[+-]\d{2}:?\d{2})?)?", text)
    if not m:
        return None, "invalid"
    y, mo, d, h, mi, s, frac, off = m.groups()
    try:
        t = dt.datetime(int(y), int(mo), int(d), int(h or 0), int(mi or 0), int(s or 0),
                        int((frac or "0").ljust(6, "0")))
    except ValueError:
        return None, "invalid"
    if off and off != "Z":
        sign = 1 if off[0] == "+" else -1
        hh, mm = int(off[1:3]), int(off[-2:])
        t = t - sign * dt.timedelta(hours=hh, minutes=mm)
    return t, "ok"


def test_parse_target(spark, folder, con):
    want = [(tid, *_parse_target(text)) for tid, text in con.sql("SELECT target_id, target FROM lookup_targets").fetchall()]
    got = rows_of(jobs.parse_target(spark, folder), ["target_id", "target_ts", "status"])
    assert sorted(got, key=repr) == sorted(want, key=repr)


def _files(con):
    return sql_rows(con, archive_sql.LIST_ARCHIVES_SQL, ["spider", "uri", "last_modified", "listing_pos"])


def _asof(files, spider, ts, before: bool):
    cands = [f for f in files if f[0] == spider and f[2] is not None and (f[2] <= ts if before else f[2] >= ts)]
    if not cands:
        return None
    best_t = max(f[2] for f in cands) if before else min(f[2] for f in cands)
    return min((f for f in cands if f[2] == best_t), key=lambda f: f[3])[1]


def _targets(con):
    rows = con.sql(
        "SELECT t.target_id, t.spider, t.target, t.strategy, c.lookup_strategy, c.export_uri "
        "FROM lookup_targets t LEFT JOIN collections c USING (spider)"
    ).fetchall()
    out = []
    for tid, spider, text, strategy, default, export_uri in rows:
        ts, status = _parse_target(text)
        out.append(dict(tid=tid, spider=spider, ts=ts, status=status,
                        strategy=strategy or default or "after", export_uri=export_uri))
    return out


@pytest.mark.parametrize("before", [True, False])
def test_asof_lookups(spark, folder, con, before):
    files = _files(con)
    want = [(t["tid"], _asof(files, t["spider"], t["ts"], before)) for t in _targets(con) if t["status"] == "ok"]
    job = jobs.asof_before if before else jobs.asof_after
    assert sorted(rows_of(job(spark, folder), ["target_id", "uri"]), key=repr) == sorted(want, key=repr)


def _joined(files, t):
    status = {"invalid": "invalid_time", "none": "no_time"}.get(t["status"])
    if status is None:
        status = "ok" if t["strategy"] in ("before", "after") else "unknown_strategy"
    uri = _asof(files, t["spider"], t["ts"], t["strategy"] == "before") if status == "ok" else None
    return status, uri


def test_asof_join(spark, folder, con):
    files = _files(con)
    want = [(t["tid"], t["strategy"], *_joined(files, t)) for t in _targets(con)]
    got = rows_of(jobs.asof_join(spark, folder), ["target_id", "strategy_used", "status", "uri"])
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_resolve_archives(spark, folder, con):
    files = _files(con)
    want = []
    for t in _targets(con):
        if t["export_uri"] is not None and "{" not in t["export_uri"]:
            want.append((t["tid"], "fixed", "ok", t["export_uri"]))
        else:
            want.append((t["tid"], "asof", *_joined(files, t)))
    got = rows_of(jobs.resolve_archives(spark, folder), ["target_id", "method", "status", "uri"])
    assert sorted(got, key=repr) == sorted(want, key=repr)


def _html_pages(con):
    """(record, body) of replayable responses that are HTML: by Content-Type, or untyped with an HTML start."""
    out = []
    for r in _records(con):
        if not _replayable(r):
            continue
        payload = bytes(r["payload"])
        values = [v for n, v in (_headers(payload) or []) if n.lower() == "content-type"]
        media = values[-1].split(";")[0].strip().lower() if values else None
        _, body = _split(payload)
        untyped = media is None or media == "application/octet-stream"
        if body is not None and (media in ("text/html", "application/xhtml+xml") or untyped):
            out.append((r, body.decode("utf-8", errors="replace")))
    return out


def _quote_items(text: str):
    """Items of the quote markup the pages use, found with regular expressions."""
    items = []
    for chunk in text.split('<div class="quote">')[1:]:
        chunk = chunk.split('<div class="quote">')[0]
        t = re.search(r'<span class="text">(.*?)</span>', chunk, re.S)
        a = re.search(r'<small class="author">(.*?)</small>', chunk, re.S)
        tags_block = re.search(r'<div class="tags">(.*?)</div>', chunk, re.S)
        tags = re.findall(r'<a class="tag"[^>]*>(.*?)</a>', tags_block.group(1), re.S) if tags_block else []
        items.append((
            htmllib.unescape(t.group(1)) if t else None,
            htmllib.unescape(a.group(1)) if a else None,
            tuple(htmllib.unescape(x) for x in tags),
        ))
    return items


def test_extract_items(spark, folder, con):
    want = []
    for r, text in _html_pages(con):
        for no, (t, a, tags) in enumerate(_quote_items(text)):
            want.append((r["warc_file"], r["offset"], no, t, a, tags))
    cols = ["warc_file", "offset", "item_no", "text", "author", "tags"]
    got = rows_of(jobs.extract_items(spark, folder), cols)
    assert sorted(got, key=repr) == sorted(want, key=repr)
    assert want, "the pages hold quote items"


def _next_href(text: str):
    m = re.search(r'<li class="next">\s*<a href="([^"]*)"', text)
    return htmllib.unescape(m.group(1)) if m else None


def test_extract_links(spark, folder, con):
    want = []
    for r, text in _html_pages(con):
        href = _next_href(text)
        if href is not None:
            want.append((r["warc_file"], r["offset"], href, urljoin(r["target_uri"], href)))
    cols = ["warc_file", "offset", "href", "next_url"]
    got = rows_of(jobs.extract_links(spark, folder), cols)
    assert sorted(got, key=repr) == sorted(want, key=repr)
    assert want


def test_iterative_crawl(spark, folder, con):
    """Breadth-first crawl in Python; each round replayed by the replay SQL over that round's requests."""
    links = {}
    for r, text in _html_pages(con):
        href = _next_href(text)
        if href is not None:
            links[r["record_id"]] = urljoin(r["target_uri"], href)
    # spider and flags of the first request of each url, taken together (null flags included)
    first = con.sql(
        "SELECT url, arg_min({'s': spider, 'f': flags}, request_id) FROM crawl_requests GROUP BY url"
    ).fetchall()
    frontier = [(u, sf["s"], sf["f"]) for u, sf in first]
    seen, want, depth = set(), [], 0
    round_con = duck_with_requests(con)
    while frontier:
        seen.update(u for u, _, _ in frontier)
        round_con.execute("DELETE FROM round_requests")
        round_con.executemany(
            "INSERT INTO round_requests VALUES (?, ?, ?, 'GET', ?, TIMESTAMP '2024-01-01')",
            [(i, s, u, f) for i, (u, s, f) in enumerate(frontier)],
        )
        replayed = round_con.sql(
            archive_sql.REPLAY_REQUESTS_SQL.replace("crawl_requests", "round_requests")
        ).fetchall()
        by_id = {row[0]: row for row in replayed}
        nxt = {}
        for i, (u, s, _) in enumerate(frontier):
            outcome, record_id = by_id[i][1], by_id[i][5]
            want.append((u, depth, outcome))
            if outcome == "hit" and record_id in links:
                target = links[record_id]
                if target not in seen:
                    nxt.setdefault(target, []).append((u, s))
        frontier = [(t, min(parents)[1], None) for t, parents in nxt.items()]
        depth += 1
    got = rows_of(jobs.iterative_crawl(spark, folder), ["url", "depth", "outcome"])
    assert sorted(got, key=repr) == sorted(want, key=repr)
    assert depth > 1, "links lead to new pages"


def duck_with_requests(con):
    con.execute(
        "CREATE TEMP TABLE IF NOT EXISTS round_requests (request_id BIGINT, spider VARCHAR, url VARCHAR, "
        "method VARCHAR, flags VARCHAR[], requested_at TIMESTAMP)"
    )
    return con


def test_captures_sink(spark, folder, con):
    sql = (
        "WITH" + archive_sql._PARSED_LINES + "," + archive_sql._SPIDERS
        + " SELECT c.archive_uri, c.line_no, s.spider, year(capture_ts) AS year, month(capture_ts) AS month,"
        + " day(capture_ts) AS day FROM captures c LEFT JOIN archive_spiders s USING (archive_uri)"
    )
    cols = ["archive_uri", "line_no", "spider", "year", "month", "day"]
    assert_same_rows(rows_of(jobs.captures_sink(spark, folder), cols), sql_rows(con, sql, cols), cols)


def test_payload_digest_matches_hashlib(spark, folder, con):
    want = []
    for r in _records(con):
        p = bytes(r["payload"])
        want.append((r["warc_file"], r["offset"], len(p), "sha256:" + hashlib.sha256(p).hexdigest(),
                     "md5:" + hashlib.md5(p).hexdigest()))
    cols = ["warc_file", "offset", "bytes", "sha256", "md5"]
    assert sorted(rows_of(jobs.payload_digest(spark, folder), cols), key=repr) == sorted(want, key=repr)


def test_approx_distinct_urls_within_five_percent(spark, folder, con):
    sql = (
        "WITH" + archive_sql._PARSED_LINES + "," + archive_sql._SPIDERS
        + " SELECT s.spider, date_trunc('month', capture_ts) AS month, count(DISTINCT url) AS n"
        + " FROM captures c LEFT JOIN archive_spiders s USING (archive_uri) GROUP BY ALL"
    )
    exact = {(s, m): n for s, m, n in sql_rows(con, sql, ["spider", "month", "n"])}
    got = {(s, m): n for s, m, n in rows_of(jobs.approx_distinct_urls(spark, folder), ["spider", "month", "n_urls"])}
    assert set(got) == set(exact)
    for key, n in exact.items():
        assert abs(got[key] - n) <= 0.05 * n, (key, got[key], n)


def _is_directory(text: str) -> bool:
    return text.endswith("/") or "." not in text.rsplit("/", 1)[-1]


def test_expand_uri_template(spark, folder, con):
    colls = con.sql("SELECT collection, spider, export_uri FROM collections").fetchall()
    stamps = con.sql(
        "SELECT DISTINCT spider, CAST(event_ts AT TIME ZONE 'UTC' AS TIMESTAMP) FROM fetch_events"
    ).fetchall()
    want = []
    for collection, spider, tpl in colls:
        for s, ts in stamps:
            if s != spider:
                continue
            text = (tpl.replace("{spider}", spider).replace("{year}", ts.strftime("%Y"))
                    .replace("{month}", ts.strftime("%m")).replace("{day}", ts.strftime("%d"))
                    .replace("{timestamp}", ts.strftime("%Y%m%d%H%M%S")))
            if _is_directory(text):
                want.append((spider, ts, text, f"{collection}-{ts.strftime('%Y%m%d%H%M%S')}.wacz"))
            else:
                cut = text.rfind("/") + 1
                want.append((spider, ts, text[:cut], text[cut:]))
    cols = ["spider", "event_ts", "dir", "file_name"]
    assert sorted(rows_of(jobs.expand_uri_template(spark, folder), cols), key=repr) == sorted(want, key=repr)


def test_warc_filename(spark, folder, con):
    rows = con.sql(
        "SELECT e.spider, CAST(min(e.event_ts) AT TIME ZONE 'UTC' AS TIMESTAMP), any_value(c.collection) "
        "FROM fetch_events e LEFT JOIN collections c USING (spider) GROUP BY e.spider"
    ).fetchall()
    got = {r[0]: r for r in rows_of(jobs.warc_filename(spark, folder), ["spider", "start", "name"])}
    assert set(got) == {r[0] for r in rows}
    for spider, start, collection in rows:
        name = got[spider][2]
        prefix = f"{collection}-{start.strftime('%Y%m%d%H%M%S')}-00000-"
        assert got[spider][1] == start and name.startswith(prefix) and name.endswith(".warc.gz")
        assert len(name) > len(prefix) + len(".warc.gz")


def test_manifest_defaults(spark, folder, con):
    rows = con.sql("SELECT collection, title, description FROM collections").fetchall()
    got = {r[0]: r for r in rows_of(jobs.manifest_defaults(spark, folder),
                                    ["collection", "title", "description", "used_default"])}
    for collection, title, description in rows:
        _, t, d, used = got[collection]
        assert t == (title if title else collection)
        if description:
            assert (d, used) == (description, False)
        else:
            assert used is True and collection in d
