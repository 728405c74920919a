"""The audit chain and marts on the small tables with NULLs, repeated rows and
repeated keys, against the same DuckDB statements as the scaled tables."""

import pytest

from frames import diff, duckdb_rows
from ledgerline.operators import facts as FX
from ledgerline.operators import profiling as P
from ledgerline.operators.products import canonical_product_names, product_categories
from ledgerline.plans import jobs
from ledgerline.plans.duckdb_statements import ORACLE_SQL
from ledgerline.plans.run import FACT_NAMES, AuditRun


@pytest.fixture(scope="module")
def root(data_dir):
    return f"{data_dir}/odd"


@pytest.fixture(scope="module")
def run(spark, root):
    return AuditRun(spark, root)


def _result(run, root, name):
    if name == "audited_lines":
        return run.audited
    if name == "line_type_summary":
        return P.line_type_summary(run.audited)
    if name == "canonical_product_names":
        return canonical_product_names(run.audited)
    if name == "product_categories":
        return product_categories(canonical_product_names(run.audited), run.rules)
    if name == "invoice_totals":
        return FX.fact_invoice_totals({n: run.fact_lines(n) for n in FACT_NAMES})
    if name == "rule_change_impact":
        return jobs.rule_change_impact_job(run.spark, root)
    if name == "reissued_month_audit":
        return jobs.reissued_month_audit_job(run.spark, root)
    if name == "combined_export_audit":
        return jobs.combined_export_audit_job(run.spark, root)
    return run.mart(name)


@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_odd_tables_match_duckdb_statements(run, root, name):
    df = _result(run, root, name)
    cols, expected = duckdb_rows(ORACLE_SQL[name], root)
    assert cols == df.columns
    problem = diff([tuple(r) for r in df.collect()], expected)
    assert not problem, problem
