"""Slice-by-slice, streaming and graph jobs against the full batch run."""

import pytest
from pyspark.sql import functions as F

from frames import diff
from ledgerline.operators.identity import product_identity_components
from ledgerline.operators.keys import first_occurrence_flags
from ledgerline import rules as R
from ledgerline.operators.lines import clean_rows
from ledgerline.plans import jobs
from ledgerline.plans.run import AuditRun


@pytest.fixture(scope="module")
def root(data_dir):
    return f"{data_dir}/sf0.001"


@pytest.fixture(scope="module")
def run(spark, root):
    return AuditRun(spark, root)


def _same(a, b):
    problem = diff([tuple(r) for r in a.collect()], [tuple(r) for r in b.collect()])
    assert not problem, problem


def test_incremental_append_equals_full_recompute(spark, root, run):
    inc = jobs.incremental_audit_append_job(spark, root)
    _same(inc, run.audited.select(*inc.columns))


def test_customer_upsert_equals_full_dimension(spark, root, run):
    upserted = jobs.customer_dim_upsert_job(spark, root)
    full = run.mart("dim_customer")
    _same(upserted, full.select(*upserted.columns))


def test_stream_quarantine_equals_batch(spark, root, run):
    streamed = jobs.stream_quarantine_split_job(spark, root)
    _same(streamed.select(R.ORDER_COLUMN), run.raw.filter(F.coalesce("rnd", F.lit(False))).select(R.ORDER_COLUMN))


def test_stream_deduplication_equals_batch(spark, root, run):
    streamed = jobs.stream_deduplicated_lines_job(spark, root)
    flagged = first_occurrence_flags(clean_rows(run.raw), R.RAW_COLUMNS, R.BUSINESS_KEY, R.ORDER_COLUMN)
    _same(streamed.select(R.ORDER_COLUMN), flagged.filter(~F.col("is_duplicate")).select(R.ORDER_COLUMN))


def test_stream_daily_summary_equals_batch(spark, root, run):
    streamed = jobs.stream_daily_summary_job(spark, root)
    full = run.mart("fact_daily_summary")
    _same(streamed, full.select(*streamed.columns))


def _union_find_components(pairs, codes):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for code, descr in pairs:
        a, b = find(("c", code)), find(("d", descr))
        if a != b:
            parent[a] = b
    members = {}
    for code in codes:
        members.setdefault(find(("c", code)), []).append(code)
    descs = {}
    for _, descr in pairs:
        descs.setdefault(find(("d", descr)), set()).add(descr)
    out = set()
    for root_node, group in members.items():
        for code in group:
            out.add((code, min(group), len(group), len(descs.get(root_node, ()))))
    return out


def test_product_components_match_union_find(run):
    audited = run.audited
    rows = audited.select("stock_code_norm", "description_norm", "is_description_placeholder").collect()
    codes = {r[0] for r in rows if r[0] is not None}
    pairs = {(r[0], r[1]) for r in rows if r[0] is not None and r[1] not in (None, "") and not r[2]}
    got = {tuple(r) for r in product_identity_components(audited).collect()}
    assert got == _union_find_components(pairs, codes)
