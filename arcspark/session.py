"""Session settings the library relies on, and the shared work folder.

* ``spark.sql.session.timeZone=UTC``: archive times (CDXJ digits, WARC-Date,
  file names) are UTC; formatting and calendar parts must not depend on the
  machine zone.
* ``spark.sql.mapKeyDedupPolicy=LAST_WIN``: HTTP headers and CDXJ JSON may
  repeat a key; the last value wins, as in the archive formats' readers.
* AQE on, so joins of a small side become broadcasts at run time and skewed
  shuffle partitions are split.

Intermediate files (written WARC files, packages, streaming checkpoints) go
below ``spark.checkpoint.dir``, the folder a cluster shares between executors.
Only when the session has none (local runs, tests) a fresh local folder is
made and set.
"""

from __future__ import annotations

import os
import re
import tempfile
import uuid

from pyspark.sql import SparkSession

RUNTIME_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.mapKeyDedupPolicy": "LAST_WIN",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings above to an existing session."""
    for key, value in RUNTIME_CONF.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def build_session(master: str | None = None, app: str = "arcspark", **conf: str) -> SparkSession:
    """Create (or get) a session with the library's settings."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    settings = dict(RUNTIME_CONF)
    settings.setdefault("spark.ui.enabled", "false")
    settings.setdefault("spark.ui.showConsoleProgress", "false")
    settings.update(conf)
    for key, value in settings.items():
        builder = builder.config(key, value)
    return configure(builder.getOrCreate())


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Only a local session (``local[...]`` master) without one gets a fresh
    local folder; on a cluster a machine-local folder would not be seen by
    the executors, so ``spark.checkpoint.dir`` must name a shared one.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder shared by all executors")
        root = tempfile.mkdtemp(prefix="arcspark-ckpt-")
    if not sc.getCheckpointDir():
        # DataFrame.checkpoint() writes below the context's folder
        sc.setCheckpointDir(root)
    return sc.getCheckpointDir() or root


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder below the checkpoint root for one run of a job."""
    root = checkpoint_root(spark)
    path = f"{root.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"
    if path.startswith("file:"):
        os.makedirs(path[len("file:"):], exist_ok=True)
    elif "://" not in path:
        os.makedirs(path, exist_ok=True)
    return path


def filesystem(uri: str):
    """``(pyarrow FileSystem, path)`` for a URI, a ``file:`` URI in any form, or a plain path."""
    from pyarrow import fs

    if uri.startswith("file:"):
        rest = uri[len("file:"):]
        while rest.startswith("//"):
            rest = rest[1:]
        return fs.LocalFileSystem(), rest
    if "://" not in uri:
        return fs.LocalFileSystem(), uri
    # Hadoop's names for S3
    return _from_uri(re.sub("^s3[an]:", "s3:", uri))


def _from_uri(uri: str):
    from pyarrow import fs

    return fs.FileSystem.from_uri(uri)


def open_output(uri: str):
    """``(FileSystem, path)`` of an output file whose parent folder exists."""
    filesystem_, path = filesystem(uri)
    parent = path.rsplit("/", 1)[0]
    if parent:
        filesystem_.create_dir(parent, recursive=True)
    return filesystem_, path
