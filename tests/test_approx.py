"""Approximate variants stay within their stated error of the exact tables."""

import pytest
from pyspark.sql import functions as F

from ledgerline.operators.approx import approx_daily_counts
from ledgerline.operators import profiling as P
from ledgerline.plans import jobs
from ledgerline.plans.run import FACT_NAMES, AuditRun


@pytest.fixture(scope="module")
def root(data_dir):
    return f"{data_dir}/sf0.01"


@pytest.fixture(scope="module")
def run(spark, root):
    return AuditRun(spark, root)


def test_daily_counts_close_to_exact(run):
    exact = run.mart("fact_daily_summary")
    est = approx_daily_counts([run.mart(n) for n in FACT_NAMES], run.mart("dim_product"))
    keys = ["invoice_date", "country_name", "channel", "product_category"]
    joined = exact.join(est, [exact[k].eqNullSafe(est[k]) for k in keys], "full")
    assert joined.count() == exact.count() == est.count()
    worst = joined.select(
        F.max(F.abs(F.col("sales_orders_est") - F.col("sales_orders")) / F.greatest(F.col("sales_orders"), F.lit(1))),
        F.max(F.abs(F.col("sales_customers_est") - F.col("sales_customers")) / F.greatest(F.col("sales_customers"), F.lit(1))),
        F.max(F.abs(exact["sales_amount"] - est["sales_amount"])),
    ).first()
    assert worst[0] <= 0.05 and worst[1] <= 0.05
    assert worst[2] == 0.0


def test_approx_tiers_agree_with_exact_for_nearly_all(spark, root, run):
    approx = jobs.approx_customer_tiers_job(spark, root).select("customer_id", F.col("customer_tier").alias("a"))
    exact = run.mart("dim_customer").select("customer_id", F.col("customer_tier").alias("e"))
    joined = exact.join(approx, "customer_id")
    assert joined.count() == approx.count() == exact.filter(F.col("e") != "Anonymous").count()
    # Only customers within the rank error of a quartile may change tier.
    assert joined.filter(F.col("a") != F.col("e")).count() <= max(2, int(0.01 * joined.count()))


def test_approx_profile_counts_close_to_exact(run):
    exact = {r["metric"]: r["value"] for r in P.raw_profile(run.raw).collect()}
    approx = {r["metric"]: r["value"] for r in P.raw_profile(run.raw, approximate=True).collect()}
    assert exact.keys() == approx.keys()
    for k, v in exact.items():
        try:
            a, b = float(v), float(approx[k])
        except (TypeError, ValueError):
            assert v == approx[k]
            continue
        assert abs(a - b) <= 0.05 * max(a, 1.0), k
