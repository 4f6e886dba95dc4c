"""Loading the archive tables from a folder of Parquet files.

Every job reads its inputs through :func:`load`, so column pruning and
predicate pushdown reach the Parquet scan (only the columns a job selects are
read; filters on plain columns appear as ``PushedFilters``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "collections",
    "archive_listing",
    "index_lines",
    "warc_records",
    "crawl_requests",
    "fetch_events",
    "lookup_targets",
    "source_lists",
    "recrawl_lines",
)


def load(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``{base_dir}/{name}.parquet``."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")
