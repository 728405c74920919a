"""Raw CSV export files without an order column, read into records numbered in export order.

Files are read in splits, also inside a large file, so a quoted value with line breaks may
begin in one split and end in the next. Whether a line begins a record follows from
the number of quotes before it: sums per split, added up over the splits before it, tell
every split how it starts. The same sums over record counts number the records, so the
numbers depend only on file names and positions, never on how Spark deals out the work.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.session import new_run_dir

_SPLIT = ("file", "block")
#: Quotes inside values are doubled; blanks around values belong to them.
_CSV = {"escape": '"', "multiLine": "true", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "maxCharsPerColumn": "-1"}


class HeaderError(ValueError):
    """Raised when the files' header lines differ or don't name the expected columns."""


def numbered_records(spark: SparkSession, path: str | Sequence[str]) -> DataFrame:
    """``record`` (text, line breaks inside quotes included), its ``number`` from 1 in export order, and ``is_header``.

    Files follow each other by path. The first record of each file is its header
    and has no number of its own.
    """
    folder = new_run_dir(spark, "csv_export")

    def stored(name: str, table: DataFrame) -> DataFrame:
        table.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    text = spark.read.option("lineSep", "\n").text(path)
    lines = text.select(
        "value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("place"), F.length(F.regexp_replace("value", '[^"]', "")).alias("quotes"),
    )
    lines = stored("lines", lines)
    before = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    splits = lines.groupBy(*_SPLIT).agg(F.sum("quotes").alias("quotes"))
    splits = splits.select(*_SPLIT, F.coalesce(F.sum("quotes").over(before), F.lit(0)).alias("quotes_before"))
    within = Window.partitionBy(*_SPLIT).orderBy("place")
    open_quotes = F.col("quotes_before") + F.sum("quotes").over(within) - F.col("quotes")
    marked = lines.join(splits, [*_SPLIT]).withColumn("begins", open_quotes % 2 == 0)
    marked = stored("marked", marked.select("value", *_SPLIT, "place", "begins", F.count_if("begins").over(within).alias("count")))
    counts = marked.groupBy(*_SPLIT).agg(F.count_if("begins").alias("records"))
    # One row for each split of the files, so this window over all of them stays small.
    in_order = Window.orderBy(*_SPLIT)
    counts = counts.select(
        *_SPLIT, (F.sum("records").over(in_order) - F.col("records")).alias("offset"), F.dense_rank().over(Window.orderBy("file")).alias("files")
    )
    counts = counts.withColumn("header", F.min("offset").over(Window.partitionBy("file")) + 1)
    placed = marked.join(counts, [*_SPLIT]).withColumn("at", F.col("offset") + F.col("count"))
    columns = ("at", "header", "files", "value")
    broken = placed.filter(~F.col("begins")).select("at").distinct()
    whole = placed.join(broken, "at", "left_anti").select(*columns)
    parts = placed.join(broken, "at", "left_semi").groupBy("at").agg(
        F.first("header").alias("header"), F.first("files").alias("files"), F.sort_array(F.collect_list(F.struct("block", "place", "value"))).alias("parts")
    )
    joined = parts.select("at", "header", "files", F.array_join(F.transform("parts", lambda part: part["value"]), "\n").alias("value"))
    records = whole.unionByName(joined)
    return records.select(
        F.regexp_replace("value", "\r$", "").alias("record"), (F.col("at") - F.col("files")).alias("number"), (F.col("at") == F.col("header")).alias("is_header")
    )


def read_csv_export(spark: SparkSession, path: str | Sequence[str], columns: Sequence[str], order_column: str = "line_no") -> DataFrame:
    """The rows of CSV files as text ``columns`` after ``order_column``, which has their export order.

    Every file has a header line with these columns, in any order but the same one
    in all files. An empty field is NULL. Blank lines are left out.
    """
    folder = new_run_dir(spark, "csv_export")
    numbered_records(spark, path).write.parquet(f"{folder}/records")
    records = spark.read.parquet(f"{folder}/records")
    headers = [r[0] for r in records.filter("is_header").select(F.ltrim("record", F.lit("﻿"))).distinct().limit(2).collect()]
    names = [name.strip().strip('"') for name in headers[0].split(",")] if headers else list(columns)
    if len(headers) > 1 or sorted(names) != sorted(columns):
        raise HeaderError(f"expected one header with the columns {', '.join(columns)}; found {headers}")
    parsed = F.from_csv("record", ", ".join(f"`{name}` string" for name in names), _CSV)
    rows = records.filter(~F.col("is_header") & (F.trim("record") != "")).select("number", parsed.alias("row"))
    return rows.select(F.col("number").alias(order_column), *[F.nullif(F.col("row")[c], F.lit("")).alias(c) for c in columns])
