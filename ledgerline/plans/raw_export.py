"""A full audit run that starts from raw CSV export files, as the source system delivers them."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from ledgerline import rules as R
from ledgerline.plans.run import AuditRun
from ledgerline.session import new_run_dir
from ledgerline.sources.csv_export import read_csv_export
from ledgerline.sources.sinks import read_back, write_parquet
from ledgerline.sources.tables import Inputs
from ledgerline.sources.typed_ingest import rejected_lines, typed_lines


def audit_csv_export(
    spark: SparkSession, path: str, rule_tables: Inputs, output_root: str | None = None, country_dimension: DataFrame | None = None
) -> DataFrame:
    """Type the CSV files under ``path``, set aside rows that can't be typed, and run the whole audit on the rest.

    Writes every mart and QA table as Parquet and as CSV, and a JSON summary that names
    the files and the output folder. Returns a row for each table written, with the
    rows of its CSV copy where it has one.
    """
    output_root = output_root or new_run_dir(spark, "raw_export")
    text = read_back(spark, write_parquet(read_csv_export(spark, path, R.RAW_COLUMNS), f"{output_root}/raw/text_lines"))
    typed = read_back(spark, write_parquet(typed_lines(text), f"{output_root}/raw/typed_lines"))
    rejected = read_back(spark, write_parquet(rejected_lines(text), f"{output_root}/raw/rejected_lines"))
    lines = typed.withColumnRenamed("line_no", R.ORDER_COLUMN)
    run = AuditRun(spark, replace(rule_tables, lines=lines), output_root, country_dimension, csv_copies=True)
    run.source = path
    raw = [("typed_lines", "raw", typed.count(), None), ("rejected_lines", "raw", rejected.count(), None)]
    columns = "table_name string, layer string, row_count bigint, csv_row_count bigint"
    return spark.createDataFrame(raw, columns).unionByName(run.run().select("table_name", "layer", "row_count", "csv_row_count"))
