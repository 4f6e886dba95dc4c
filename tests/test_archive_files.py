"""Writers and readers of WARC, CDXJ and WACZ files, the exporter and the streaming jobs.

Round trips are checked against the source rows: what is written and read
back must equal what went in. The exporter is checked against the event
order recomputed in Python; each streaming job must end with the same
table as its batch form.
"""

from __future__ import annotations

import hashlib
import re

import pytest

from arcspark.plans import archive_io as io_jobs
from arcspark.plans import archive_jobs as jobs
from arcspark.plans import stream_jobs
from conftest import assert_same_rows, duck, rows_of


@pytest.fixture(scope="module", params=["sf", "odd"])
def folder(request, sf_dir, odd_dir):
    return sf_dir if request.param == "sf" else odd_dir


@pytest.fixture(scope="module")
def con(folder):
    return duck(folder)


def _source(con):
    rows = con.sql(
        'SELECT archive_uri, warc_file, "offset", warc_type, target_uri, record_id, '
        "CAST(warc_date AT TIME ZONE 'UTC' AS TIMESTAMP), payload FROM warc_records"
    ).fetchall()
    return [dict(archive_uri=a, warc_file=f, offset=o, warc_type=t, target_uri=u, record_id=i, warc_date=d,
                 payload=bytes(p)) for a, f, o, t, u, i, d, p in rows]


def _body_sha(payload: bytes):
    i = payload.find(b"\r\n\r\n")
    return None if i < 0 else hashlib.sha256(payload[i + 4:]).hexdigest()


def _status(payload: bytes):
    i = payload.find(b"\r\n\r\n")
    head = payload if i < 0 else payload[:i]
    parts = [p for p in re.split(r"[ \t\n\r\x0b\x0c]+", head.split(b"\r\n", 1)[0].decode("latin-1")) if p]
    if len(parts) >= 2 and re.fullmatch(r"[+-]?[0-9]+", parts[1]):
        return int(parts[1])
    return None


def test_warc_roundtrip(spark, folder, con):
    want = []
    by_file = {}
    for r in _source(con):
        by_file.setdefault(r["warc_file"], []).append(r)
    for f, recs in by_file.items():
        for seq, r in enumerate(sorted(recs, key=lambda r: r["offset"])):
            want.append((f, seq, r["warc_type"], r["target_uri"], r["record_id"], r["warc_date"],
                         hashlib.sha256(r["payload"]).hexdigest()))
    cols = ["warc_file", "seq", "warc_type", "target_uri", "record_id", "warc_date", "payload_sha256"]
    got = io_jobs.warc_roundtrip(spark, folder)
    assert_same_rows(rows_of(got, cols), rows_of_sorted(want), cols)
    located = rows_of(got, ["warc_file", "new_offset", "new_length"])
    per_file = {}
    for f, off, n in located:
        per_file.setdefault(f, []).append((off, n))
    for f, spans in per_file.items():
        spans.sort()
        assert spans[0][0] == 0
        assert all(a[0] + a[1] == b[0] for a, b in zip(spans, spans[1:])), "members are back to back"


def rows_of_sorted(rows):
    from conftest import _key, _norm
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=_key)


def test_write_cdxj(spark, folder, con):
    # records without a target URI have no index key and are not indexed
    recs = [r for r in _source(con) if r["warc_type"] in ("response", "revisit") and r["target_uri"] is not None]
    want = sorted(
        ((r["target_uri"], r["warc_date"].replace(microsecond=0),
          "warc/revisit" if r["warc_type"] == "revisit" else None,
          None if _status(r["payload"]) is None else str(_status(r["payload"])))
         for r in recs), key=repr
    )
    got = rows_of(io_jobs.write_cdxj(spark, folder), ["url", "capture_ts", "mime", "status", "filename", "offset"])
    assert len({(f, o) for *_, f, o in got}) == len(got), "one line per written record"
    got_cmp = sorted(((u, t, m if m == "warc/revisit" else None, s) for u, t, m, s, _, _ in got), key=repr)
    assert got_cmp == want


def test_fetch_records(spark, folder, con):
    source = {r["record_id"]: r for r in _source(con)}
    got = rows_of(io_jobs.fetch_records(spark, folder), ["filename", "offset", "target_uri", "payload_sha256"])
    assert got
    by_sha = {}
    for r in source.values():
        by_sha.setdefault(hashlib.sha256(r["payload"]).hexdigest(), set()).add(r["target_uri"])
    for _, _, uri, sha in got:
        assert sha in by_sha and uri in by_sha[sha]
    indexed = [r for r in source.values() if r["warc_type"] in ("response", "revisit") and r["target_uri"] is not None]
    assert len(got) == len(indexed) == len({(f, o) for f, o, _, _ in got})


def test_wacz_roundtrip(spark, folder, con):
    want = []
    for r in _source(con):
        if r["warc_type"] == "response":
            want.append((r["archive_uri"], r["warc_file"], r["offset"], r["target_uri"], _status(r["payload"]),
                         _body_sha(r["payload"])))
    cols = ["archive_uri", "warc_file", "offset", "target_uri", "status", "body_sha256"]
    got = rows_of(io_jobs.wacz_roundtrip(spark, folder), cols)
    want_by_key = {w[:3]: w for w in want}
    assert got and len(got) == len({g[:3] for g in got})
    for g in got:
        assert want_by_key[g[:3]] == g
    # every response that has a URL is indexed and comes back through its package
    assert {g[:3] for g in got} == {w[:3] for w in want if w[3] is not None}


def test_read_wacz_records(spark, folder, con):
    want = []
    by_file = {}
    for r in _source(con):
        by_file.setdefault((r["archive_uri"], r["warc_file"]), []).append(r)
    for (a, f), recs in by_file.items():
        for seq, r in enumerate(sorted(recs, key=lambda r: r["offset"])):
            want.append((a, f, seq, r["warc_type"], r["record_id"]))
    cols = ["archive_uri", "warc_file", "seq", "warc_type", "record_id"]
    assert_same_rows(rows_of(io_jobs.read_wacz_records(spark, folder), cols), rows_of_sorted(want), cols)


def test_package_resources_and_manifest(spark, folder, con):
    res = rows_of(io_jobs.package_resources(spark, folder), ["archive_uri", "path", "name", "bytes", "hash"])
    files = {(r["archive_uri"], "archive/" + r["warc_file"]) for r in _source(con)}
    archives = {a for a, _ in files}
    expected_paths = files | {(a, "indexes/index.cdxj") for a in archives}
    assert {(a, p) for a, p, *_ in res} == expected_paths
    for a, p, name, n, h in res:
        assert name == p.rsplit("/", 1)[-1].lower()
        assert n > 0 and re.fullmatch(r"sha256:[0-9a-f]{64}", h)
    manifest = rows_of(io_jobs.datapackage(spark, folder),
                       ["archive_uri", "profile", "wacz_version", "title", "main_page_url", "n_resources"])
    counts = {}
    for a, *_ in res:
        counts[a] = counts.get(a, 0) + 1
    pages = dict(rows_of(jobs.main_page(spark, folder), ["archive_uri", "main_page_url"]))
    assert {m[0] for m in manifest} == archives
    for a, profile, version, title, page, n in manifest:
        assert (profile, version, n, page) == ("data-package", "1.1.1", counts[a], pages.get(a))
        assert title


def test_wacz_entries_point_at_entry_bytes(spark, folder):
    rows = rows_of(io_jobs.wacz_entries(spark, folder),
                   ["archive_uri", "name", "header_offset", "data_offset", "compressed_size"])
    assert rows
    for a, name, header, data, size in rows:
        assert data > header >= 0 and size >= 0
    names = {(a, n) for a, n, *_ in rows}
    for a in {a for a, *_ in rows}:
        assert (a, "datapackage.json") in names and (a, "indexes/index.cdxj") in names


def _events(con):
    rows = con.sql(
        "SELECT DISTINCT ON (event_id) event_id, spider, CAST(event_ts AT TIME ZONE 'UTC' AS TIMESTAMP), url, status "
        "FROM fetch_events"
    ).fetchall()
    return rows


def _export_rows(con):
    by_spider = {}
    for eid, spider, ts, url, status in _events(con):
        by_spider.setdefault(spider, []).append((ts, eid, url, status))
    want = []
    for spider, evs in by_spider.items():
        seq = 0
        want.append((spider, seq, "warcinfo", None, min(e[0] for e in evs), None, False))
        for ts, eid, url, status in sorted(evs):
            want.append((spider, seq + 1, "response", url, ts, status, True))
            want.append((spider, seq + 2, "request", url, ts, None, False))
            seq += 2
    return want


EXPORT_COLUMNS = ["spider", "seq", "warc_type", "target_uri", "warc_date", "status", "indexed"]


def _without_warcinfo_date(rows):
    # the warcinfo record's date is the writer's choice
    return [r[:4] + ((None,) if r[2] == "warcinfo" else (r[4],)) + r[5:] for r in rows]


def test_export_archive(spark, folder, con):
    got = rows_of(io_jobs.export_archive(spark, folder), EXPORT_COLUMNS)
    assert sorted(_without_warcinfo_date(got), key=repr) == sorted(_without_warcinfo_date(_export_rows(con)), key=repr)


def test_record_ids_unique_and_linked(spark, folder, con):
    responses = rows_of(io_jobs.response_record(spark, folder),
                        ["event_id", "target_uri", "warc_date", "status_line", "record_id"])
    requests = rows_of(io_jobs.request_record(spark, folder), ["event_id", "request_line", "concurrent_to"])
    events = {e[0]: e for e in _events(con)}
    assert {r[0] for r in responses} == set(events) == {r[0] for r in requests}
    ids = [r[4] for r in responses]
    assert len(set(ids)) == len(ids) and all(re.fullmatch(r"<urn:uuid:[0-9a-f-]{36}>", i) for i in ids)
    by_event = {r[0]: r for r in responses}
    for eid, line, concurrent in requests:
        assert concurrent == by_event[eid][4]
        assert line.endswith(" HTTP/1.0")
    for eid, uri, date, status_line, _ in responses:
        assert uri == events[eid][3]
        assert status_line == f"HTTP/1.0 {events[eid][4]}"
        assert date == events[eid][2].strftime("%Y-%m-%dT%H:%M:%SZ")
    written = rows_of(io_jobs.record_ids(spark, folder), ["spider", "seq", "record_id"])
    assert len({r[2] for r in written}) == len(written), "every written record has its own id"
    again = rows_of(io_jobs.record_ids(spark, folder), ["spider", "seq", "record_id"])
    assert again == written, "a rerun gives the same ids"


def test_warcinfo_record(spark, folder, con):
    spiders = {e[1] for e in _events(con)}
    colls = dict(con.sql("SELECT spider, collection FROM collections").fetchall())
    robots = dict(con.sql("SELECT spider, robots FROM collections").fetchall())
    got = rows_of(io_jobs.warcinfo_record(spark, folder), ["spider", "is_part_of", "robots", "format"])
    assert sorted(got, key=repr) == sorted(
        ((s, colls.get(s), robots.get(s), "WARC File Format 1.1") for s in spiders), key=repr
    )


def test_replay_stream_equals_batch(spark, sf_dir):
    cols = list(jobs.REPLAY_COLUMNS)
    assert rows_of(stream_jobs.replay_stream(spark, sf_dir), cols) == rows_of(jobs.replay_requests(spark, sf_dir), cols)


def test_index_ingest_stream_equals_batch(spark, sf_dir):
    cols = ["archive_uri", "line_no", "url", "capture_ts", "mime", "offset"]
    assert rows_of(stream_jobs.index_ingest_stream(spark, sf_dir), cols) == rows_of(jobs.index_ingest(spark, sf_dir), cols)


def test_export_stream_equals_batch(spark, sf_dir):
    stream = rows_of(stream_jobs.export_stream(spark, sf_dir), EXPORT_COLUMNS)
    batch = rows_of(io_jobs.export_archive(spark, sf_dir), EXPORT_COLUMNS)
    assert _without_warcinfo_date(stream) == _without_warcinfo_date(batch)


def test_export_rolls_large_files_and_index_points_at_records(spark, sf_dir, tmp_path):
    from pyspark.sql import functions as F

    from arcspark.sources import index, warc_files

    out = str(tmp_path / "export")
    rolled = rows_of(io_jobs.export_to(spark, sf_dir, out, max_file_bytes=20_000), EXPORT_COLUMNS)
    assert _without_warcinfo_date(rolled) == _without_warcinfo_date(rows_of(io_jobs.export_archive(spark, sf_dir), EXPORT_COLUMNS))
    names = [p.name for p in (tmp_path / "export" / "warc").iterdir() if p.name.endswith(".warc.gz")]
    assert len(names) > len({n.split("-")[0] for n in names}), "some spider's crawl spans several files"
    lines = index.read_cdxj(spark, f"{out}/indexes", archive_of=lambda p: F.regexp_extract(p, r"^(.*)/[^/]*$", 1))
    caps = index.captures(lines).select("url", "filename", "offset", "length",
                                        F.concat(F.lit(f"{out}/warc/"), F.col("filename")).alias("_p"))
    got = warc_files.fetch_records(caps, "_p", "offset", "length").select(
        F.col("url"), F.col("target_uri"), F.col("warc_type")
    ).collect()
    assert got and all(r["warc_type"] == "response" and r["target_uri"] == r["url"] for r in got)


def test_export_stream_survives_batch_splits_and_restart(spark, sf_dir, tmp_path):
    """Events arrive in several files; the stream stops after the first ones and resumes with the rest."""
    import pyarrow.parquet as pq
    from pyspark.sql import functions as F

    from arcspark.streaming import streams

    events = spark.read.parquet(f"{sf_dir}/fetch_events.parquet")
    colls = spark.read.parquet(f"{sf_dir}/collections.parquet")
    ids = sorted(r["event_id"] for r in events.select("event_id").distinct().collect())
    cut1, cut2 = ids[len(ids) // 3], ids[2 * len(ids) // 3]
    incoming = tmp_path / "incoming"
    parts = [
        events.where(F.col("event_id") < cut1),
        events.where((F.col("event_id") >= cut1) & (F.col("event_id") < cut2)),
        # the rest, plus copies of early events delivered again
        events.where(F.col("event_id") >= cut2).unionByName(events.where(F.col("event_id") < cut1).limit(25)),
    ]
    out, checkpoint = str(tmp_path / "out"), str(tmp_path / "checkpoint")

    def run():
        stream = streams.file_stream(spark, str(incoming), events.schema, max_files=1)
        streams.run_available(streams.export_stream(stream, colls, out, checkpoint))

    incoming.mkdir()

    def arrive(part, name):
        pq.write_table(part.toArrow(), str(incoming / f"{name}.parquet"))

    arrive(parts[0], "part0")
    arrive(parts[1], "part1")
    run()
    arrive(parts[2], "part2")
    run()
    written = streams.finish_export(spark, out, colls)
    got = rows_of(written.withColumnRenamed("event_ts", "warc_date"), EXPORT_COLUMNS)
    want = rows_of(io_jobs.export_archive(spark, sf_dir), EXPORT_COLUMNS)
    assert _without_warcinfo_date(got) == _without_warcinfo_date(want)


def _arrive_in_parts(spark, table, key, n_parts, incoming):
    """Split a table into ``n_parts`` files by ``key`` ranges; returns a function writing part i."""
    import pyarrow.parquet as pq
    from pyspark.sql import functions as F

    keys = sorted(r[0] for r in table.select(key).distinct().collect())
    cuts = [keys[len(keys) * i // n_parts] for i in range(1, n_parts)]
    bounds = [None, *cuts, None]
    incoming.mkdir()

    def arrive(i):
        part = table
        if bounds[i] is not None:
            part = part.where(F.col(key) >= bounds[i])
        if bounds[i + 1] is not None:
            part = part.where(F.col(key) < bounds[i + 1])
        pq.write_table(part.toArrow(), str(incoming / f"part{i}.parquet"))

    return arrive


def test_index_ingest_stream_survives_restart(spark, sf_dir, tmp_path):
    from arcspark.streaming import streams

    lines = spark.read.parquet(f"{sf_dir}/index_lines.parquet")
    arrive = _arrive_in_parts(spark, lines, "archive_uri", 3, tmp_path / "incoming")
    out, checkpoint = str(tmp_path / "out"), str(tmp_path / "checkpoint")

    def run():
        stream = streams.file_stream(spark, str(tmp_path / "incoming"), lines.schema, max_files=1)
        streams.run_available(streams.index_ingest_stream(stream, out, checkpoint))

    arrive(0)
    run()
    arrive(1)
    arrive(2)
    run()
    cols = ["archive_uri", "line_no", "url", "capture_ts", "mime", "offset"]
    assert rows_of(spark.read.parquet(f"{out}/captures"), cols) == rows_of(jobs.index_ingest(spark, sf_dir), cols)
    quarantine = ["archive_uri", "line_no", "reason"]
    assert rows_of(spark.read.parquet(f"{out}/quarantine"), quarantine) == rows_of(jobs.invalid_index_lines(spark, sf_dir), quarantine)


def test_written_packages_hold_what_their_manifest_lists(spark, sf_dir, tmp_path):
    import json
    import zipfile

    resources = io_jobs.build_packages(spark, sf_dir, str(tmp_path / "pk")).collect()
    by_package = {}
    for r in resources:
        by_package.setdefault(r["wacz_path"], []).append(r)
    assert by_package
    for path, rows in by_package.items():
        with zipfile.ZipFile(path) as zf:
            names = zf.namelist()
            assert names[0] == "indexes/index.cdxj" and names[-1] == "datapackage.json"
            assert all(n.startswith("archive/") for n in names[1:-1])
            manifest = json.loads(zf.read("datapackage.json"))
            assert manifest["profile"] == "data-package" and manifest["wacz_version"] == "1.1.1"
            listed = {res["path"]: res for res in manifest["resources"]}
            assert set(listed) == set(names[:-1]) == {r["path"] for r in rows}
            for name in names[:-1]:
                data = zf.read(name)
                assert listed[name]["bytes"] == len(data)
                assert listed[name]["hash"] == "sha256:" + hashlib.sha256(data).hexdigest()


def _members(data: bytes):
    """The gzip members of a file, decompressed one by one."""
    import zlib

    pos = 0
    while pos < len(data):
        d = zlib.decompressobj(31)
        out = d.decompress(data[pos:])
        used = len(data) - pos - len(d.unused_data)
        yield pos, used, out
        pos += used


def test_exported_warc_files_are_well_formed(spark, sf_dir, tmp_path):
    out = tmp_path / "export"
    io_jobs.export_to(spark, sf_dir, str(out), max_file_bytes=50_000).count()
    ids, concurrent, types = set(), [], []
    files = sorted((out / "warc").glob("*.warc.gz"))
    assert files
    for path in files:
        for _, _, record in _members(path.read_bytes()):
            head, _, rest = record.partition(b"\r\n\r\n")
            lines = head.decode("utf-8").split("\r\n")
            assert lines[0] == "WARC/1.1"
            fields = dict(line.split(": ", 1) for line in lines[1:])
            length = int(fields["Content-Length"])
            assert len(rest) == length + 4 and rest.endswith(b"\r\n\r\n"), "one record per member"
            assert fields["WARC-Record-ID"] not in ids
            ids.add(fields["WARC-Record-ID"])
            types.append(fields["WARC-Type"])
            if "WARC-Concurrent-To" in fields:
                concurrent.append(fields["WARC-Concurrent-To"])
    assert all(c in ids for c in concurrent) and len(concurrent) == types.count("request")
    assert types.count("response") == types.count("request") > 0


def test_request_lines(spark, folder, con):
    from urllib.parse import urlsplit

    events = con.sql("SELECT DISTINCT ON (event_id) event_id, method, url FROM fetch_events").fetchall()
    want = [(eid, f"{method} {urlsplit(url).path or '/'} HTTP/1.0") for eid, method, url in events]
    got = rows_of(io_jobs.request_record(spark, folder), ["event_id", "request_line"])
    assert sorted(got) == sorted(want)


def test_replay_packages(spark, folder, con):
    from arcspark.plans.archive_sql import REPLAY_PACKAGES_SQL
    from conftest import sql_rows

    got = io_jobs.replay_packages(spark, folder)
    assert_same_rows(rows_of(got, got.columns), sql_rows(con, REPLAY_PACKAGES_SQL, got.columns), got.columns)
