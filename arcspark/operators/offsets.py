"""Byte offsets of records appended to files: a distributed running sum.

``new_offset`` of a record = sum of the sizes of the records before it in
its file. A window ``PARTITION BY file`` would put a whole file in one task,
and one file may hold a large share of all records. Instead:

1. range-partition and sort by (file, order) over many tasks; checkpoint so
   both passes below see the same partitions;
2. per (task partition, file) the size total (one small row each) and, by a
   window over those totals, the bytes of the same file in earlier partitions;
3. inside each partition a vectorised cumulative sum (pandas, Arrow batches);
4. offset = bytes in earlier partitions + cumulative sum before the row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from arcspark.session import checkpoint_root


def running_offsets(df: DataFrame, file_col: str, order_col: str | list[str], size_col: str, out_col: str = "new_offset") -> DataFrame:
    """``df`` plus ``out_col``: exclusive running sum of ``size_col`` per file in the order of one or more columns."""
    order = [order_col] if isinstance(order_col, str) else order_col
    spark = df.sparkSession
    checkpoint_root(spark)
    sorted_df = (
        df.where(F.col(file_col).isNotNull())
        .repartitionByRange(file_col, *order)
        .sortWithinPartitions(file_col, *order)
        .withColumn("_part", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    totals = sorted_df.groupBy("_part", file_col).agg(F.sum(size_col).alias("_total"))
    w = Window.partitionBy(file_col).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    # only a partition's first file can have begun before it: one row per partition at most
    earlier = totals.select("_part", file_col, F.sum("_total").over(w).alias("_base")).where("_base > 0")

    local_schema = T.StructType(sorted_df.schema.fields + [T.StructField("_local", T.LongType())])

    def local_prefix(batches):
        import pandas as pd

        carry_file, carry = None, 0
        for pdf in batches:
            if pdf.empty:
                yield pdf.assign(_local=pd.Series([], dtype="int64"))
                continue
            sizes = pdf[size_col].fillna(0).astype("int64")
            cum = sizes.groupby(pdf[file_col], sort=False).cumsum() - sizes
            # a file continuing from the previous batch of this partition
            first_file = pdf[file_col].iloc[0]
            if first_file == carry_file:
                cum = cum + (pdf[file_col] == first_file).astype("int64") * carry
            last_file = pdf[file_col].iloc[-1]
            last_rows = pdf[file_col] == last_file
            carry = int((cum[last_rows] + sizes[last_rows]).iloc[-1])
            carry_file = last_file
            yield pdf.assign(_local=cum.astype("int64"))

    local = sorted_df.mapInPandas(local_prefix, local_schema)
    return (
        local.join(F.broadcast(earlier), ["_part", file_col], "left")
        .withColumn(out_col, (F.coalesce("_base", F.lit(0)) + F.col("_local")).cast("bigint"))
        .drop("_part", "_local", "_base")
    )
