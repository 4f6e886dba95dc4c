"""Archives that hold archives: every range size gives the records of the outer one alone."""

from __future__ import annotations

import gzip
import random

import pytest

from arcspark.llm import warc_archive


def _record(name: str, block: bytes) -> bytes:
    return f"WARC/1.1\r\nWARC-Type: resource\r\nWARC-Record-ID: <{name}>\r\nContent-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n"


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    """Made-up records; the second and fourth are gzipped WARC files, which compression leaves as they are."""
    chance = random.Random(8)
    inner = [b"".join(gzip.compress(_record(f"inner{k}", chance.randbytes(size))) for k in range(n)) for n, size in ((40, 700), (6, 90_000))]
    blocks = [b"one", inner[0], b"three", inner[1], b"five"]
    path = tmp_path_factory.mktemp("nested") / "outer.warc.gz"
    path.write_bytes(b"".join(gzip.compress(_record(f"outer{k}", block)) for k, block in enumerate(blocks)))
    return spark.createDataFrame([(str(path), path.stat().st_size)], "path string, bytes long"), blocks


@pytest.mark.parametrize("range_bytes", [2_000, 5_003, 70_000, 1 << 20])
def test_only_outer_records(archive, range_bytes):
    files, blocks = archive
    got = {r["record_id"]: bytes(r["payload"]) for r in warc_archive.read_records(files, range_bytes).collect()}
    assert got == {f"outer{k}": block for k, block in enumerate(blocks)}
