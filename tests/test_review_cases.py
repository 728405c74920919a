"""Cases that earlier versions got wrong: long lists, long chains, strict typing, cancelled lines, part files."""

import json
import shutil
from pathlib import Path

import pytest

from ledgerline.operators.calendar import MissingCountryError, check_countries
from ledgerline.operators.components import connected_components, star_links
from ledgerline.operators.reports import cancellation_share_by_country
from ledgerline.plans import jobs
from ledgerline.plans.run import AuditRun
from ledgerline.sources.typed_ingest import typed_columns


def test_every_missing_country_is_named(spark):
    lines = spark.range(1500).selectExpr("format_string('Land %04d', id) AS country_norm")
    with pytest.raises(MissingCountryError) as error:
        check_countries(lines, spark.createDataFrame([("France",)], "country_name string"))
    assert all(f"Land {i:04d}" in str(error.value) for i in range(1500))


def test_a_long_chain_is_one_component(spark):
    edges = [(i, i + 1) for i in range(300)] + [(1000, 1001), (1001, 1002), (5, 5), (None, 3)]
    found = dict(map(tuple, connected_components(spark.createDataFrame(edges, "a long, b long")).collect()))
    assert found == {i: 0 for i in range(301)} | {i: 1000 for i in (1000, 1001, 1002)}


def test_stars_found_before_take_new_edges(spark):
    edges = lambda rows: spark.createDataFrame(rows, "a long, b long")
    stars = star_links(edges([(i, i + 1) for i in range(5, 30)] + [(40, 41)]))
    assert sorted(map(tuple, stars.collect())) == [(i, 5) for i in range(6, 31)] + [(41, 40)]
    found = star_links(stars.unionByName(edges([(30, 41), (2, 17)])))
    assert sorted(map(tuple, found.collect())) == [(i, 2) for i in (*range(5, 31), 40, 41)]


def test_typed_ingest_takes_whole_values_only(spark):
    # Made-up export text.
    rows = [("1", "2024", "1.5", "True"), ("2", "2024-02-03 04:05:06.7", "12d", ""), ("3", "2024-02-30 00:00:00", "1", None), ("4", "", "2,55", " ")]
    text = spark.createDataFrame(rows, "line_no string, invoice_date string, price string, rnd string")
    text = text.selectExpr("*", "'1' AS quantity", "'' AS customer_id")
    found = {r["line_no"]: r for r in typed_columns(text).collect()}
    assert [found[k]["reject_reason"] for k in "1234"] == ["invoice_date", None, "invoice_date", "rnd"]
    assert [found[k]["__price"] for k in "1234"] == [1.5, None, 1.0, None]


def test_a_country_with_only_worthless_cancellations_is_listed(spark):
    columns = "country_name string, line_amount double, line_type string"
    sales = spark.createDataFrame([("France", 10.0, "sale")], columns)
    service = spark.createDataFrame([("Germany", -5.0, "cancelled_sale"), ("France", 30.0, "cancelled_sale"), ("Italy", 1.0, "shipping")], columns)
    dim = spark.createDataFrame([("France", "Western Europe")], "country_name string, region string")
    found = sorted(tuple(r) for r in cancellation_share_by_country(sales, service, dim).collect())
    assert found == [("France", "Western Europe", 10.0, 30.0, 1, 75.0), ("Germany", "Other", 0.0, 0.0, 0, 0.0)]


def test_streams_read_a_folder_of_part_files(spark, data_dir, tmp_path):
    for table in Path(data_dir, "sf0.001").glob("*.parquet"):
        if table.name != "invoice_lines.parquet":
            shutil.copy(table, tmp_path)
    source = spark.read.parquet(f"{data_dir}/sf0.001/invoice_lines.parquet").filter("NOT coalesce(rnd, false)")
    source.repartition(3).write.parquet(str(tmp_path / "invoice_lines.parquet"))
    assert jobs.stream_quarantine_split_job(spark, str(tmp_path)).count() == 0
    assert jobs.stream_deduplicated_lines_job(spark, str(tmp_path)).count() > 0


def test_summary_record_names_source_and_written_tables(spark, data_dir):
    run = AuditRun(spark, f"{data_dir}/sf0.001")
    run.run_summary()
    record = json.loads(spark.read.text(run.path("reports", "run_summary_json")).first()[0])
    assert record["source"] == f"{data_dir}/sf0.001"
    tables = record["tables"].split(",")
    assert "interim/audited_lines" in tables and "processed/dim_product" not in tables
