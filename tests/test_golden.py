"""The 20-line golden export through the whole audit."""

import pytest
from pyspark.sql import functions as F

import golden
from ledgerline.plans.audit import audited_lines, interactive_audit_lines
from ledgerline.plans.run import AuditRun


@pytest.fixture(scope="module")
def run(spark, rule_tables):
    return AuditRun(spark, golden.inputs(spark, rule_tables))


def test_line_types(run):
    got = {r["source_order"]: r["line_type"] for r in run.audited.collect()}
    assert got == golden.EXPECTED_TYPES


def test_audited_columns_and_record_ids(run):
    rows = {r["source_order"]: r for r in run.audited.collect()}
    assert len(run.audited.columns) == 33
    # Record ids number the 19 clean lines before the repeat (row 2) is dropped.
    assert rows[1]["raw_record_id"] == 1 and rows[3]["raw_record_id"] == 3 and rows[19]["raw_record_id"] == 19
    assert rows[1]["product_name_canonical"] == "RED MUG"
    assert rows[7]["is_description_placeholder"] and rows[7]["product_name_canonical"] == "T-LIGHT HOLDER"
    assert rows[4]["country_norm"] == "Ireland" and rows[17]["country_norm"] == "Unknown"
    assert rows[8]["customer_id_norm"] == "ANONYMOUS" and rows[8]["channel_norm"] == "unknown"


def test_reconciliation(run):
    got = [tuple(r) for r in run.qa("raw_processed_reconciliation").collect()]
    assert got == [
        ("raw_rows", 20),
        ("after_rnd_filter", 19),
        ("deduped_rows", 18),
        ("fact_sales_lines", 5),
        ("fact_return_lines", 3),
        ("fact_service_lines", 10),
        ("processed_total", 18),
    ]


def test_invoice_totals_per_fact(run):
    sales = run.mart("fact_sales_lines").filter(F.col("invoice_id") == "1003").collect()
    service = run.mart("fact_service_lines").filter(F.col("invoice_id") == "1003").collect()
    assert {(r["invoice_total"], r["invoice_item_count"]) for r in sales} == {(22.5, 2)}
    assert {(r["invoice_total"], r["invoice_item_count"]) for r in service} == {(18.0, 1)}


def test_dim_product(run):
    dim = {r["stock_code_norm"]: r for r in run.mart("dim_product").collect()}
    assert len(dim) == 12
    assert dim["100A"]["product_category"] == "Kitchen & Dining"
    assert dim["200"]["product_category"] == "Lighting" and dim["200"]["description_variant_count"] == 2
    assert dim["300"]["product_category"] == "Other"
    assert dim["400"]["product_category"] == "Christmas & Seasonal"
    assert dim["500"]["product_name_canonical"] == "UNKNOWN PRODUCT" and dim["500"]["product_category"] == "Other"
    assert sum(1 for r in dim.values() if r["is_service_code"]) == 7


def test_dim_country(run):
    got = {tuple(r) for r in run.mart("dim_country").collect()}
    assert got == {
        ("Atlantis", "Other", False),
        ("Ireland", "Western Europe", False),
        ("United Kingdom", "UK", True),
        ("Unknown", "Other", False),
    }


def test_dim_date(run):
    rows = run.mart("dim_date").collect()
    assert len(rows) == 25 and all(r["is_last_incomplete_month"] for r in rows)
    assert rows[0]["month_name"] == "October"


def test_dim_customer(run):
    got = {
        r["customer_id"]: (
            r["channel"], r["invoice_count"], r["total_revenue"], r["total_quantity"], r["order_count"],
            r["avg_order_value"], r["customer_tier"], r["primary_country"], r["has_returns"],
        )
        for r in run.mart("dim_customer").collect()
    }
    assert got == {
        "1": ("web", 4, 0.0, 0, 0, 0.0, "Low", "United Kingdom", 0),
        "2": ("store", 2, 22.5, 14, 1, 22.5, "Top", "Ireland", 1),
        "3": ("web", 4, 12.0, 6, 2, 6.0, "Medium", "Atlantis", 1),
        "ANONYMOUS": ("unknown", 6, 4.0, 1, 1, 4.0, "Anonymous", "UNKNOWN", 1),
    }


def test_dim_category_metrics(run):
    got = {tuple(r) for r in run.mart("dim_category_metrics").collect()}
    assert got == {
        ("Christmas & Seasonal", 12.0, 6.0, 1, 50.0),
        ("Kitchen & Dining", 10.0, 0.0, 0, 0.0),
        ("Lighting", 12.5, 2.5, 1, 20.0),
        ("Other", 4.0, 4.0, 1, 100.0),
    }


def test_daily_summary(run):
    summary = run.mart("fact_daily_summary")
    assert summary.count() == 8
    days = {r["invoice_date"].day for r in summary.collect()}
    assert not days & {8, 9, 27}
    totals = summary.agg(
        *[F.round(F.sum(c), 2).alias(c) for c in (
            "sales_amount", "returns_amount_abs", "shipping_amount", "discounts_amount_abs", "cancelled_sales_amount"
        )]
    ).first()
    assert tuple(totals) == (38.5, 12.5, 18.0, 1.5, 5.0)


def test_interactive_view_has_no_pairing(spark, rule_tables, rules):
    view = interactive_audit_lines(golden.raw_frame(spark), rules)
    types = {r["source_order"]: r["line_type"] for r in view.collect()}
    assert len(types) == 20
    assert types[1] == "sale" and types[3] == "return" and "cancelled_sale" not in types.values()
    dup = {r["source_order"]: r["is_duplicate"] for r in view.collect()}
    assert dup[2] and not dup[1]


def test_result_does_not_depend_on_partitioning(spark, rule_tables, rules):
    raw = golden.raw_frame(spark)
    a = {tuple(r) for r in audited_lines(raw.repartition(1), rules).collect()}
    b = {tuple(r) for r in audited_lines(raw.repartition(7, "invoice"), rules).collect()}
    assert a == b
