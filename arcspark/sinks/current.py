"""A stored table of the newest usable capture of every URL, kept up to date as archives arrive.

A delivery of archives is merged with the table alone: index lines of earlier
deliveries are not read again. Each merge writes a whole new version beside
the last one, which counts once it is complete, so a failed merge changes nothing and
readers of an older version are not disturbed. The table has one narrow row per URL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arcspark.operators.captures import latest_capture
from arcspark.session import filesystem

COLUMNS = ("archive_uri", "line_no", "capture_ts", "filename", "offset")


def newest(offers: DataFrame) -> DataFrame:
    """Per URL the capture with the greatest time; no time is the oldest, ties go to the greatest ``archive_uri``."""
    best = F.max_by(F.struct(*COLUMNS), F.struct("capture_ts", "archive_uri", "line_no"))
    return offers.groupBy("url").agg(best.alias("b")).select("url", "b.*")


def versions(table: str) -> dict[int, bool]:
    """The numbers of the table's versions, each with whether it is complete."""
    from pyarrow import fs

    system, path = filesystem(table)
    folders = system.get_file_info(fs.FileSelector(path, allow_not_found=True))
    named = {int(f.base_name.removeprefix("version=")): f.path for f in folders if f.base_name.startswith("version=")}
    return {k: system.get_file_info(f"{folder}/_SUCCESS").type == fs.FileType.File for k, folder in named.items()}


def read_current(spark: SparkSession, table: str) -> DataFrame:
    """The newest complete version of the table."""
    return spark.read.parquet(f"{table}/version={max(k for k, complete in versions(table).items() if complete)}")


def merge_captures(captures: DataFrame, table: str) -> DataFrame:
    """Merge the captures of newly arrived archives into the table; returns its new version.

    Each archive offers the last usable capture of each URL in its index. The result
    is the same for every order of deliveries, and if an archive comes twice.
    """
    spark = captures.sparkSession
    offers = latest_capture(captures.where("url is not null"), columns=COLUMNS[1:]).select("url", *COLUMNS)
    found = versions(table)
    rows = offers.unionByName(read_current(spark, table)) if any(found.values()) else offers
    newest(rows).write.parquet(f"{table}/version={max(found, default=0) + 1}")
    return read_current(spark, table)
