"""The daily summary reconciles with the line facts, day by day."""

import pytest
from pyspark.sql import functions as F

from ledgerline.operators.reports import RECONCILED_MEASURES, daily_summary_reconciliation
from ledgerline.plans.run import FACT_NAMES, AuditRun


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def run(request, spark, data_dir):
    return AuditRun(spark, f"{data_dir}/{request.param}")


def test_every_day_and_measure_matches(run):
    summary = run.mart("fact_daily_summary")
    out = daily_summary_reconciliation(summary, {n: run.mart(n) for n in FACT_NAMES})
    days = summary.select("invoice_date")
    for n in FACT_NAMES:
        days = days.unionByName(run.mart(n).select("invoice_date"))
    days = days.distinct().count()
    assert out.count() == days * len(RECONCILED_MEASURES)
    assert out.filter(~F.col("matches")).count() == 0


def test_a_lost_summary_row_is_reported(run):
    summary = run.mart("fact_daily_summary")
    lost = summary.filter(F.col("sales_amount") > 0).orderBy("invoice_date", "country_name", "channel",
                                                              "product_category").limit(1)
    day, amount = lost.select("invoice_date", "sales_amount").first()
    out = daily_summary_reconciliation(summary.exceptAll(lost), {n: run.mart(n) for n in FACT_NAMES})
    bad = out.filter(~F.col("matches")).collect()
    sales = [r for r in bad if r["measure"] == "sales_amount"]
    assert len(sales) == 1 and sales[0]["invoice_date"] == day
    assert sales[0]["difference"] == pytest.approx(-amount)
