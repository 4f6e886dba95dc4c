"""arcspark: web archives (WARC records, CDXJ indexes, WACZ packages) as Spark tables.

The library reads archive indexes and records into DataFrames of captures and
records, filters captures by crawl rules, picks the newest usable capture of a
URL, answers crawl requests from one or many archives in priority order, looks
archives up by time, rebuilds HTTP responses, extracts items and links from
replayed pages, counts outcomes, and writes new WARC, CDXJ and WACZ archives.

Layout:

* ``functions``  -- pure Column expressions (CDXJ grammar, HTTP payloads, URLs, times, digests)
* ``sources``    -- readers: index lines, WARC files, WACZ packages, storage listings
* ``sinks``      -- writers: WARC files, CDXJ indexes, WACZ packages, partitioned captures
* ``operators``  -- DataFrame operators: capture selection, rules, lookups, replay, as-of, stats, extraction
* ``plans``      -- end-to-end jobs over a folder of tables, one function per job
* ``streaming``  -- Structured Streaming forms of export, replay and index ingest
"""

from arcspark.session import configure, build_session, work_dir

__all__ = ["configure", "build_session", "work_dir"]
