"""Analyses of the source flag against plain counts over all lines."""

from collections import Counter

import pytest

from golden import ROWS, raw_frame
from ledgerline.plans import jobs
from ledgerline.plans.audit import interactive_audit_lines
from ledgerline.rules import RAW_COLUMNS
from ledgerline.sources.tables import RULE_SCHEMAS, load_inputs


@pytest.fixture(params=["sf0.001", "odd"])
def lines(request, spark, data_dir):
    """A folder of tables and its raw lines, each with its line type."""
    root = f"{data_dir}/{request.param}"
    inputs = load_inputs(spark, root)
    types = {r["source_order"]: r["line_type"] for r in interactive_audit_lines(inputs.lines, inputs.rules).collect()}
    return root, [(r, types[r["source_order"]]) for r in inputs.lines.collect()]


def test_crosstab_counts_every_line(spark, lines):
    root, rows = lines
    copies = Counter(tuple(r[c] for c in RAW_COLUMNS) for r, _ in rows)
    text = lambda x: str(bool(x)).lower()
    want = Counter()
    for r, line_type in rows:
        if r["rnd"] is None:
            continue
        price = r["price"]
        conditions = {
            "exact_duplicate": text(copies[tuple(r[c] for c in RAW_COLUMNS)] > 1),
            "negative_price": text(price is not None and price < 0), "zero_price": text(price == 0),
            "missing_description": text(r["description"] is None), "missing_customer": text(r["customer_id"] is None),
            "line_type": line_type,
        }
        for name, found in conditions.items():
            want.update((name, a, b) for a in (text(r["rnd"]), "All") for b in (found, "All"))
    assert {tuple(r)[:3]: r[3] for r in jobs.flag_crosstab_job(spark, root).collect()} == dict(want)


def test_attribution_counts_every_line(spark, lines):
    root, rows = lines
    anomalies = {
        "zero_price": lambda r, t: r["price"] == 0, "missing_description": lambda r, t: r["description"] is None,
        "negative_price": lambda r, t: (r["price"] or 0) < 0, "unknown_line_type": lambda r, t: t == "unknown",
        "all_rows": lambda r, t: True,
    }
    found = {r["anomaly"]: tuple(r)[1:] for r in jobs.anomaly_attribution_job(spark, root).collect()}
    for name, holds in anomalies.items():
        flags = [r["rnd"] for r, t in rows if holds(r, t)]
        known = [f for f in flags if f is not None]
        assert found.pop(name) == (len(flags), sum(known), pytest.approx(100 * sum(known) / len(known)) if known else None)
    assert not found


def test_no_lines_give_no_counts_and_no_scores(spark, rule_tables, tmp_path):
    raw_frame(spark, ROWS[:0]).write.parquet(f"{tmp_path}/invoice_lines.parquet")
    for name in RULE_SCHEMAS:
        rule_tables[name].write.parquet(f"{tmp_path}/{name}.parquet")
    assert jobs.flag_crosstab_job(spark, str(tmp_path)).count() == 0
    scores = jobs.rnd_flag_model_job(spark, str(tmp_path))
    assert scores.columns == ["source_order", "rnd", "rnd_probability", "rnd_predicted", "holdout_auc"] and scores.count() == 0
