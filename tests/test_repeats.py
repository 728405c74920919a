"""Which lines are kept and which cancel each other, on lines made up for the tests."""

import re
from dataclasses import replace

import pytest

from ledgerline.operators.ordering import number_marked_rows
from ledgerline.operators.profiling import duplicate_rows
from ledgerline.operators.repeats import kept_lines
from ledgerline.plans.audit import classified_lines, lines_before_names, with_duplicate_flags
from ledgerline.rules import LineRules
from test_edge_cases import frame, line

ROWS = [
    line(1), line(2), line(3, rnd=None), line(4, desc=None, country="RED MUG"), line(5, desc="RED MUG", country=None),
    line(6, "C1", qty=-1), line(7, "2", code="200", price=float("nan")), line(8, "2", code="200", price=float("nan")),
]


@pytest.mark.parametrize("key, repeats", [(LineRules().business_key, {3}), (("stock_code",), {3, 4, 5, 6})])
def test_first_copies_are_kept_with_repeats_by_key(spark, rules, key, repeats):
    found = kept_lines(classified_lines(frame(spark, ROWS), rules), replace(LineRules(), business_key=key)).collect()
    assert sorted(r["source_order"] for r in found) == [1, 3, 4, 5, 6, 7]
    assert {r["source_order"] for r in found if r["is_business_duplicate"]} == repeats
    # Four sales of the day stand against one return.
    assert not any(r["is_cancelled"] for r in found)


def test_only_first_copies_count_in_a_cancelled_order(spark, rules):
    rows = [line(1), line(2), line(3, "C1", qty=-1), line(4, "C1", qty=-1)]
    found = {r["source_order"]: r["is_cancelled"] for r in kept_lines(classified_lines(frame(spark, rows), rules)).collect()}
    assert found == {1: True, 3: True}


def test_marked_rows_keep_the_number_they_have_among_all(spark):
    rows = spark.range(0, 9000, 3).selectExpr("id AS source_order", "id * 2 AS twice")
    marks = rows.filter("source_order % 2 = 0").selectExpr("source_order", "source_order % 4 = 0 AS even")
    found = number_marked_rows(rows, marks).collect()
    assert len(found) == 1500
    assert all((r["raw_record_id"], r["twice"], r["even"]) == (o // 3 + 1, 2 * o, o % 4 == 0) for r in found for o in [r["source_order"]])


def test_texts_of_lines_are_shuffled_once(spark, rules, capsys):
    lines_before_names(frame(spark, ROWS), rules).explain("formatted")
    shuffled = re.findall(r"\) Exchange\s+Input \[\d+\]: \[(.*)\]", capsys.readouterr().out)
    assert shuffled and sum("description" in columns for columns in shuffled) == 1


def test_repeated_rows_are_found_without_shuffling_their_texts_twice(spark, capsys):
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = duplicate_rows(frame(spark, ROWS))
        assert sorted(r["source_order"] for r in found.collect()) == [1, 2, 7, 8]
        duplicate_rows(frame(spark, ROWS)).explain("formatted")
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    shuffled = re.findall(r"\) Exchange\s+Input \[\d+\]: \[(.*)\]", capsys.readouterr().out)
    assert len(shuffled) == 2 and sum("description" in columns for columns in shuffled) == 1


def test_duplicate_flags_shuffle_no_texts(spark, capsys):
    with_duplicate_flags(frame(spark, ROWS)).select("source_order", "is_duplicate", "is_business_duplicate").explain("formatted")
    shuffled = re.findall(r"\) Exchange\s+Input \[\d+\]: \[(.*)\]", capsys.readouterr().out)
    assert shuffled and not any("description" in columns for columns in shuffled)
