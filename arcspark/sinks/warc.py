"""Writing WARC files: one gzip member per record, offsets that match the bytes.

1. Records are rendered to bytes by Spark expressions (:mod:`arcspark.functions.warc`).
2. Each record is compressed on its own (a vectorised pandas UDF; gzip header
   time fixed to 0 so a retry produces identical bytes).
3. The members are stored once. Their offsets are the distributed running sum of
   member lengths in file order (:func:`arcspark.operators.offsets.running_offsets`),
   computed on lengths only: no record bytes take part.
4. Files are written by executor tasks, clustered by file and sorted by
   sequence; each file is written under a temporary name and renamed when
   complete, so a retried or speculative task never leaves a partial file.
   The task also digests the file as it streams (size and SHA-256).
"""

from __future__ import annotations

import gzip
import uuid

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from arcspark.operators.offsets import running_offsets


@pandas_udf(T.BinaryType())
def gzip_member(data: pd.Series) -> pd.Series:
    """Each value compressed as one gzip member (header mtime 0: deterministic bytes)."""
    return data.map(lambda b: None if b is None else gzip.compress(bytes(b), compresslevel=6, mtime=0))


def compress(df: DataFrame, record_col: str = "record") -> DataFrame:
    """Add ``gz`` (the gzip member of ``record_col``) and ``gz_length``."""
    return df.withColumn("gz", gzip_member(F.col(record_col))).withColumn("gz_length", F.octet_length("gz").cast("bigint"))


def with_offsets(df: DataFrame, file_col: str = "warc_file", seq_col: str | list[str] = "seq") -> DataFrame:
    """Add ``new_offset``: where each member starts in its file."""
    return running_offsets(df, file_col, seq_col, "gz_length", "new_offset")


# WARC files are rolled over at this size, as crawlers do (about 1 GB per file).
MAX_FILE_BYTES = 1 << 30


def _serial_name(name, serial):
    """The file name with its 5-digit serial (``{prefix}-{yyyyMMddHHmmss}-{serial}-{host}.warc.gz``) set."""
    digits = F.lpad(serial.cast("string"), 5, "0")
    pattern = r"^(.*-[0-9]{14})-[0-9]{5}-"
    return F.when(
        name.rlike(pattern), F.regexp_replace(name, F.lit(pattern), F.concat(F.lit("$1-"), digits, F.lit("-")))
    ).otherwise(F.regexp_replace(name, F.lit(r"(\.warc\.gz)?$"), F.concat(F.lit("-"), digits, F.lit("$1"))))


def roll_files(members: DataFrame, max_bytes: int = MAX_FILE_BYTES, file_col: str = "warc_file") -> DataFrame:
    """Split each file's members (with ``new_offset``) into serial files of about ``max_bytes``.

    A member goes to serial ``new_offset // max_bytes`` and its offset
    restarts from the first member of that serial; serial 0 keeps the name
    and offsets. Each serial file is then written by its own task, so one
    large logical file (a spider's whole crawl) is written in parallel.
    """
    serial = F.floor(F.col("new_offset") / F.lit(max_bytes)).cast("int")
    m = members.withColumn("_serial", serial)
    starts = m.groupBy(file_col, "_serial").agg(F.min("new_offset").alias("_start"))
    rolled = m.join(starts, [file_col, "_serial"])
    return rolled.withColumn(
        file_col, F.when(F.col("_serial") == 0, F.col(file_col)).otherwise(_serial_name(F.col(file_col), F.col("_serial")))
    ).withColumn("new_offset", (F.col("new_offset") - F.col("_start")).cast("bigint")).drop("_serial", "_start")


WRITE_SCHEMA = T.StructType([
    T.StructField("warc_file", T.StringType()),
    T.StructField("path", T.StringType()),
    T.StructField("bytes", T.LongType()),
    T.StructField("sha256", T.StringType()),
    T.StructField("n_records", T.LongType()),
])


def _output(path: str):
    from arcspark.session import open_output

    return open_output(path)


def _writer(out_dir: str, file_col: str):
    def write(batches):
        import hashlib

        state = {"file": None}

        def finish():
            if state["file"] is None:
                return None
            state["stream"].close()
            state["fs"].move(state["tmp"], state["final"])
            row = (state["file"], state["uri"], state["bytes"], "sha256:" + state["hash"].hexdigest(), state["n"])
            state["file"] = None
            return row

        done = []
        for pdf in batches:
            for name, gz in zip(pdf[file_col], pdf["gz"]):
                if name != state["file"]:
                    row = finish()
                    if row:
                        done.append(row)
                    uri = f"{out_dir.rstrip('/')}/{name}"
                    filesystem, inner = _output(uri)
                    tmp = f"{inner}.tmp-{uuid.uuid4().hex}"
                    state.update(file=name, uri=uri, fs=filesystem, final=inner, tmp=tmp,
                                 stream=filesystem.open_output_stream(tmp, compression=None), bytes=0, n=0, hash=hashlib.sha256())
                data = bytes(gz)
                state["stream"].write(data)
                state["hash"].update(data)
                state["bytes"] += len(data)
                state["n"] += 1
            if done:
                yield pd.DataFrame(done, columns=WRITE_SCHEMA.fieldNames())
                done = []
        row = finish()
        if row:
            yield pd.DataFrame([row], columns=WRITE_SCHEMA.fieldNames())

    return write


def write_files(members: DataFrame, out_dir: str, file_col: str = "warc_file", seq_col: str | list[str] = "seq") -> DataFrame:
    """Write each file's members in the order of ``seq_col``, one or more columns; returns one row per file (path, bytes, sha256)."""
    order = [seq_col] if isinstance(seq_col, str) else seq_col
    ordered = (
        members.select(file_col, *order, "gz")
        .repartition(file_col)
        .sortWithinPartitions(file_col, *order)
        .select(file_col, "gz")
    )
    written = ordered.mapInPandas(_writer(out_dir, file_col), WRITE_SCHEMA)
    if file_col != "warc_file":
        written = written.withColumnRenamed("warc_file", file_col)
    return written


def write_records(records: DataFrame, out: str, seq_col: str = "seq", max_file_bytes: int | None = None, part: str = "") -> DataFrame:
    """Write rendered ``record`` bytes as WARC files below ``{out}/warc``, in ``seq_col`` order per ``warc_file``.

    Files are rolled over at ``max_file_bytes`` if it is given. ``{out}/files``
    gets one row per file. ``part`` (such as ``/batch_id=7``) names a part of
    both that this call writes. Returns the records without their bytes, with
    the file, ``new_offset`` and ``gz_length`` of each.
    """
    spark = records.sparkSession
    compress(records).drop("record").withColumn("_row", F.monotonically_increasing_id()) \
        .write.mode("overwrite").parquet(f"{out}/compressed{part}")
    stored = spark.read.parquet(f"{out}/compressed{part}")
    # the row number settles ties, so that offsets and files follow one order
    order = [seq_col, "_row"]
    places = with_offsets(stored.select("warc_file", *order, "gz_length"), "warc_file", order)
    if max_file_bytes:
        places = roll_files(places, max_file_bytes)
        members, order = stored.select("_row", "gz").join(places.select("_row", "warc_file", "new_offset"), "_row"), ["new_offset"]
    else:
        members = stored.where("warc_file is not null")
    places = places.select("_row", "warc_file", "new_offset")
    write_files(members, f"{out}/warc{part}", "warc_file", order).write.mode("overwrite").parquet(f"{out}/files{part}")
    # Spark would take the places to be few and broadcast them
    return stored.drop("gz", "warc_file").join(places.hint("merge"), "_row").drop("_row")
