"""CDXJ index lines -> typed captures and a quarantine of rejected lines.

Input rows are ``(archive_uri, index_path, line_no, line)``; ``line_no`` is
the position of the line in its index, which defines "latest" (index order,
not capture time). :func:`read_cdxj` builds such rows from CDXJ text files.

All parsing is done by built-in expressions in one narrow projection: no
shuffle, fully pipelined with the scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from arcspark.functions import cdxj

CAPTURE_COLUMNS = (
    "archive_uri", "line_no", "surt", "host", "path", "query", "datetime", "capture_ts",
    "url", "mime", "status", "digest", "filename", "method", "offset", "length",
)


def _split_lines(lines: DataFrame) -> DataFrame:
    """``lines`` with the ``reason`` for rejecting each, its ``_fields`` and its JSON ``data``."""
    split = lines.withColumn("_text", cdxj.stripped(F.col("line")))
    split = split.withColumn("_match", cdxj.matches(F.col("_text")))
    split = split.withColumn("_fields", F.when(F.col("_match"), cdxj.fields(F.col("_text"))))
    split = split.withColumn("data", cdxj.data_map(F.col("_fields")[2]))
    reason = (
        F.when(F.col("line").isNull(), F.lit("unreadable"))
        .when(F.col("_text") == "", F.lit("empty"))
        .when(~F.col("_match"), F.lit("no_match"))
        .when(F.col("data").isNull(), F.lit("bad_json"))
        .when(~F.map_contains_key("data", F.lit("url")), F.lit("no_url"))
    )
    return split.select(*lines.columns, reason.alias("reason"), "_fields", "data")


def _capture_fields(split: DataFrame, *others: str) -> DataFrame:
    """The columns ``others`` and all capture fields of split lines."""
    data = F.col("data")
    named = split.withColumn("surt", F.coalesce(F.col("_fields")[0], F.lit(""))).withColumn("datetime", F.coalesce(F.col("_fields")[1], F.lit("")))
    return named.select(
        *others,
        "surt",
        *[part.alias(name) for name, part in cdxj.surt_parts(F.col("surt")).items()],
        "datetime",
        cdxj.capture_ts(F.col("datetime")).alias("capture_ts"),
        data["url"].alias("url"),
        data["mime"].alias("mime"),
        data["status"].alias("status"),
        data["digest"].alias("digest"),
        data["filename"].alias("filename"),
        F.coalesce(data["method"], F.lit("GET")).alias("method"),
        cdxj.integer_text(data["offset"]).alias("offset"),
        cdxj.integer_text(data["length"]).alias("length"),
        "data",
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Every input line with its parse: validity, reason and all capture fields.

    reason: 'unreadable' (null, where an index file is damaged), 'empty' (nothing left
    after stripping), 'no_match' (not the line grammar), 'bad_json' (data is not a JSON
    object), 'no_url' (object without url), null for valid lines. The first failing check
    gives the reason.
    """
    return _capture_fields(_split_lines(lines), *lines.columns, "reason")


def is_entry(parsed: DataFrame) -> Column:
    """Lines with the grammar and a JSON object, with or without url."""
    return F.col("reason").isNull() | (F.col("reason") == "no_url")


def captures(lines: DataFrame, keep_data: bool = False, keep_json: bool = False) -> DataFrame:
    """Typed captures: one row per valid line (repeated lines stay repeated).

    ``data`` (a map) and ``json`` (the text as it stands in the line) are added on request.
    """
    # a filter would move below the split and repeat it; rows made from arrays stay above
    valid = F.when(F.col("reason").isNull(), F.array(F.struct("_fields", "data")))
    split = _split_lines(lines).select(*lines.columns, F.inline(valid)).withColumn("json", F.col("_fields")[2])
    return _capture_fields(split, "archive_uri", "line_no", "json").select(
        *CAPTURE_COLUMNS, *(["data"] if keep_data else []), *(["json"] if keep_json else []))


def entries(lines: DataFrame) -> DataFrame:
    """Lines that have the grammar and a JSON object, whether or not it has url."""
    parsed = parse_lines(lines)
    return parsed.where(is_entry(parsed))


def quarantine(lines: DataFrame) -> DataFrame:
    """Rejected lines with ``archive_uri, line_no, reason``."""
    return parse_lines(lines).where(F.col("reason").isNotNull()).select("archive_uri", "line_no", "reason")


def data_rows(lines: DataFrame) -> DataFrame:
    """One row per entry line and top-level JSON key (unknown keys kept); numbers as they are written."""
    split = _split_lines(lines)
    data = F.when(is_entry(split), cdxj.exact_data_map(F.col("_fields")[2]))
    return split.select("archive_uri", "line_no", F.explode(data).alias("key", "value"))


def read_cdxj(spark: SparkSession, paths: list[str] | str, archive_of=None) -> DataFrame:
    """Read CDXJ text files (plain or ``.gz``) into index-line rows.

    ``archive_of`` maps the file path column to the archive the file
    belongs to (default: the file itself); an archive may be split over
    several files, which follow each other in path order. ``line_no`` is the
    0-based line position in the archive. Lines are split at ``\\n`` only.

    Line numbers are computed without gathering an archive in one task: each
    input split counts its lines (one small row per split), a window over
    those counts gives the lines of the archive before the split, and a
    line's position inside its split comes from its row id.
    """
    archive_of = archive_of or (lambda path: path)
    df = (
        spark.read.option("lineSep", "\n").text(paths)
        .select(
            F.col("_metadata.file_path").alias("_file"),
            F.col("_metadata.file_block_start").alias("_block"),
            F.monotonically_increasing_id().alias("_id"),
            F.col("value").alias("line"),
        )
        .withColumn("archive_uri", archive_of(F.col("_file")))
    )
    splits = df.groupBy("archive_uri", "_file", "_block").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_id").alias("_first")
    )
    w = Window.partitionBy("archive_uri").orderBy("_file", "_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = splits.select(
        "archive_uri", "_file", "_block", "_first", F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_before")
    )
    # lines stay where they are read: there is a count for each input split, of which Spark's driver holds the list anyway
    return df.join(F.broadcast(starts.drop("archive_uri")), ["_file", "_block"]).select(
        "archive_uri",
        F.lit("").alias("index_path"),
        (F.col("_before") + F.col("_id") - F.col("_first")).cast("bigint").alias("line_no"),
        "line",
    )
