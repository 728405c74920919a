"""Writing tables: Parquet, BI-ready CSV, bundles and the JSON run summary.

Every write replaces the whole target folder (``mode("overwrite")``), so a
rerun after a stop never leaves rows of an earlier attempt behind.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.functions.money import round_half_even

BOM = "\ufeff"


def write_parquet(df: DataFrame, path: str) -> str:
    df.write.mode("overwrite").option("compression", "zstd").parquet(path)
    return path


def read_back(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def bi_csv_frame(df: DataFrame) -> DataFrame:
    """The table as CSV text fields: booleans 1/0, doubles with two decimals, dates ISO.

    The first column's header carries a byte-order mark, so spreadsheet tools
    detect UTF-8.
    """
    cols = []
    for i, field in enumerate(df.schema.fields):
        c = F.col(field.name)
        t = field.dataType
        if isinstance(t, T.BooleanType):
            c = c.cast("int").cast("string")
        elif isinstance(t, (T.DoubleType, T.FloatType)):
            c = F.when(~F.isnan(c), round_half_even(c).cast("decimal(38,2)").cast("string"))
        elif isinstance(t, T.DateType):
            c = F.date_format(c, "yyyy-MM-dd")
        elif isinstance(t, (T.TimestampType, T.TimestampNTZType)):
            c = F.date_format(c, "yyyy-MM-dd HH:mm:ss")
        elif not isinstance(t, T.StringType):
            c = c.cast("string")
        header = (BOM + field.name) if i == 0 else field.name
        cols.append(c.alias(header))
    return df.select(*cols)


def write_bi_csv(df: DataFrame, path: str) -> str:
    """Write ``df`` as UTF-8 CSV with a header; NULL is an empty field, strings are not trimmed."""
    (
        bi_csv_frame(df)
        .write.mode("overwrite")
        .option("header", True)
        .option("encoding", "UTF-8")
        .option("nullValue", "")
        .option("emptyValue", '""')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("quoteAll", False)
        .option("escape", '"')
        .csv(path)
    )
    return path


def read_bi_csv(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Read a BI CSV back as text, header names without the byte-order mark."""
    schema = T.StructType([T.StructField(c, T.StringType()) for c in columns])
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("encoding", "UTF-8")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("escape", '"')
        .option("multiLine", True)
        .csv(path)
    )


def export_bundle(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    destination: str,
    csv_copies: bool = False,
) -> DataFrame:
    """Write each table whole as Parquet (and optionally CSV read from that Parquet).

    Returns one row per table and format with the number of data rows written.
    """
    rows = []
    for name, df in tables.items():
        pq = write_parquet(df, f"{destination}/{name}")
        written = read_back(spark, pq)
        n = written.count()
        rows.append((name, "parquet", n))
        if csv_copies:
            write_bi_csv(written, f"{destination}/csv/{name}")
            rows.append((name, "csv", n))
    return spark.createDataFrame(rows, "table_name string, format string, row_count bigint")


def write_summary_json(summary: DataFrame, path: str) -> str:
    """Write the one-row run summary as a JSON record."""
    summary.coalesce(1).write.mode("overwrite").json(path)
    return path
