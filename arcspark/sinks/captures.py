"""The captures table on storage, partitioned by spider and UTC capture date.

Layout: ``{path}/spider=S/year=Y/month=M/day=D/part-*.parquet``. Readers
that filter on spider or date read only those folders (partition pruning).

Writes use dynamic partition overwrite: a run replaces exactly the
partitions it has rows for and leaves all others in place, so a day can be
re-ingested without touching the rest of the table. Rows are range-
partitioned on (spider, date, archive, line) before writing: each task
holds a contiguous stretch, so it writes files into one or two partition
folders instead of one per day it happens to hold (index lines come sorted
by URL, so every input task holds nearly every day), and a day holding a
large share of the captures is split over many tasks by the range sample.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

PARTITION_COLUMNS = ("spider", "year", "month", "day")


def with_partitions(captures: DataFrame, spider: Column) -> DataFrame:
    """Captures with spider and the UTC year, month and day of capture_ts."""
    ts = F.col("capture_ts")
    return captures.select(
        "*",
        spider.alias("spider"),
        F.year(ts).alias("year"),
        F.month(ts).alias("month"),
        F.dayofmonth(ts).alias("day"),
    )


def write_captures(partitioned: DataFrame, path: str) -> None:
    """Write captures (with the partition columns) below ``path``, replacing only the partitions written."""
    order = [*PARTITION_COLUMNS, "archive_uri", "line_no"]
    (
        partitioned.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*PARTITION_COLUMNS)
        .parquet(path)
    )


def read_captures(spark: SparkSession, path: str, data_schema: StructType) -> DataFrame:
    """Read the partitioned captures table back; partition values keep their types (a null date stays null)."""
    schema = StructType(
        list(data_schema.fields)
        + [StructField("spider", StringType())]
        + [StructField(c, IntegerType()) for c in ("year", "month", "day")]
    )
    return spark.read.schema(schema).parquet(path)
