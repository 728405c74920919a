"""Codes, labels and keys given to an audit, on rows made up for the tests."""

from dataclasses import replace

from golden import ROWS, inputs, raw_frame
from ledgerline.operators.lines import clean_rows, normalize_lines
from ledgerline.operators.profiling import business_duplicate_rows, line_type_summary, service_code_candidates
from ledgerline.operators.rule_changes import line_type_changes
from ledgerline.plans.run import AuditRun
from ledgerline.rules import RAW_COLUMNS, LineRules

USUAL = LineRules()


def moved(spark, rules, proposed, rows=ROWS):
    lines = normalize_lines(clean_rows(raw_frame(spark, rows)).select(*RAW_COLUMNS).distinct(), rules)
    return {(r[0], r[1]): (r[2], r[3]) for r in line_type_changes(lines, USUAL, proposed).collect()}


def test_equal_rule_sets_move_nothing_and_count_every_line(spark, rules, rule_tables):
    found = moved(spark, rules, USUAL)
    summary = line_type_summary(AuditRun(spark, inputs(spark, rule_tables)).audited).collect()
    assert {a: n for (a, b), (n, _) in found.items() if a == b} == {r["line_type"]: r["row_count"] for r in summary}
    assert all(a == b for a, b in found)
    assert moved(spark, rules, USUAL, ROWS[:0]) == {}


def test_a_changed_code_changes_pairs_too(spark, rules):
    """Without shipping codes, postage is a sale; without a code of its own, the red mug of the cancelled order is a service."""
    found = moved(spark, rules, replace(USUAL, shipping_codes=(), test_codes=("100A",)))
    assert found["shipping", "sale"] == (1, 18.0)
    assert found["cancelled_sale", "test"] == (2, 0.0)
    assert found["sale", "test"] == (1, 10.0)
    assert found["test", "sale"] == (1, 4.5)


def test_labels_codes_and_key_reach_the_marts(spark, rule_tables):
    own = replace(USUAL, anonymous_customer="NOBODY", unknown_channel="none", shipping_codes=("POST", "200"), business_key=("invoice",))
    run = AuditRun(spark, inputs(spark, rule_tables, line_rules=own))
    audited = {r["source_order"]: r for r in run.audited.collect()}
    assert (audited[8]["customer_id_norm"], audited[8]["channel_norm"]) == ("NOBODY", "none")
    assert audited[4]["line_type"] == "shipping" and audited[5]["is_business_duplicate"]
    customers = {r["customer_id"]: r["customer_tier"] for r in run.mart("dim_customer").collect()}
    assert customers.pop("NOBODY") == "Anonymous" and "Anonymous" not in customers.values() and "ANONYMOUS" not in customers
    assert {r["source_order"] for r in service_code_candidates(run.raw, own).collect()} >= {4, 6, 7}
    assert {r["source_order"] for r in business_duplicate_rows(run.raw, own).collect()} == {1, 2, 4, 5, 6}
