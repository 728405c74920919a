"""Raw CSV exports: record numbers that don't depend on how files are split, and a run with a caller's own countries."""

import csv

import pytest
from pyspark.sql import functions as F

from ledgerline.operators.calendar import MissingCountryError
from ledgerline.plans.run import AuditRun
from ledgerline.sources.csv_export import HeaderError, read_csv_export
from ledgerline.sources.sinks import read_bi_csv
from ledgerline.sources.tables import read_if_exists

# Made-up values with all that CSV has to protect.
ROWS = [
    ["a", "x,y", 'say "hi"'], ["b", "two\nlines", "z"], ["c", 'cr\r\nlf\n\n"q"\n', " pad "], ["d", "", ""],
    ["e", "5", "é"], ["f", '"', "\n"], ["g", ",\n,", '""'],
] * 3


def _write(folder, name, rows, header=("k", "v", "w"), end="\n", mark=""):
    with open(folder / name, "w", newline="", encoding="utf-8") as file:
        file.write(mark)
        out = csv.writer(file, lineterminator=end)
        out.writerows([header, *rows])


@pytest.mark.parametrize("split", ["128m", "64b", "9b"])
def test_records_keep_their_order_however_files_are_split(spark, tmp_path, split):
    _write(tmp_path, "part1.csv", ROWS[:9], end="\r\n")
    _write(tmp_path, "part2.csv", [])
    _write(tmp_path, "part3.csv", ROWS[9:], mark="﻿")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", split)
    try:
        rows = read_csv_export(spark, str(tmp_path), ["k", "v", "w"], "at").orderBy("at").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert [tuple(r) for r in rows] == [(i, *[v or None for v in r]) for i, r in enumerate(ROWS, 1)]


def test_columns_follow_the_header(spark, tmp_path):
    _write(tmp_path, "a.csv", [["1", "2", "3"]], header=("w", "k", "v"))
    assert tuple(read_csv_export(spark, str(tmp_path), ["k", "v", "w"]).first()) == (1, "2", "3", "1")
    _write(tmp_path, "b.csv", [["1", "2", "3"]])
    with pytest.raises(HeaderError):
        read_csv_export(spark, str(tmp_path), ["k", "v", "w"])


def test_own_country_dimension_is_checked_before_any_mart(spark, data_dir, tmp_path):
    countries = spark.createDataFrame([("France", "Western Europe", False)], "country_name string, region string, is_uk boolean")
    run = AuditRun(spark, f"{data_dir}/sf0.001", str(tmp_path / "short"), countries)
    with pytest.raises(MissingCountryError, match="United Kingdom"):
        run.run()
    assert read_if_exists(spark, run.path("processed", "dim_product")) is None


def test_full_run_writes_csv_copies(spark, data_dir, tmp_path):
    run = AuditRun(spark, f"{data_dir}/sf0.001", str(tmp_path / "out"), csv_copies=True)
    report = {r.table_name: r for r in run.run().collect()}
    assert len(report) == 29
    for r in report.values():
        assert r.csv_row_count == (r.row_count if r.layer in ("processed", "qa") else None), r
        assert r.column_count == len(spark.read.parquet(run.path(r.layer, r.table_name)).columns)
    mart = run.mart("dim_product")
    copy = read_bi_csv(spark, run.path("csv", "processed/dim_product"), mart.columns)
    names = lambda table: sorted(r[0] for r in table.select(F.coalesce("product_name_canonical", F.lit(""))).collect())
    assert names(copy) == names(mart)
