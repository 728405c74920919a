"""What a change of the line rules moves from one line type to another, before it is made.

Both rule sets label the same lines in one pass. Lines are then counted per
cancellation key and pair of types, so that which sales and returns cancel each other
is decided on these counts, for both sets at once, and no line is joined to another.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.money import EXACT_DECIMAL, round_half_even
from ledgerline.operators.cancellations import MATCH_KEY, match_key, takes_part
from ledgerline.operators.lines import business_flags, first_line_type
from ledgerline.rules import LineRules

SIDES = ("current_type", "proposed_type")


def line_type_changes(lines: DataFrame, current: LineRules, proposed: LineRules) -> DataFrame:
    """Lines and money per combination of line types under two rule sets, equal types included.

    ``lines`` are normalized and free of exact repeats. ``line_amount_sum`` skips missing
    amounts and is rounded to two places. No lines give no rows.
    """
    typed = lines.withColumns({side: first_line_type(business_flags(rules)) for side, rules in zip(SIDES, (current, proposed))})
    part = takes_part(F.col(SIDES[0])) | takes_part(F.col(SIDES[1]))
    # Lines that no set pairs share one empty key: a few rows after the first aggregation.
    keyed = typed.select(*SIDES, "line_amount", *(F.when(part, c).alias(name) for name, c in match_key(part).items()))
    groups = keyed.groupBy(*MATCH_KEY, *SIDES).agg(F.count("*").alias("lines"), F.sum(F.col("line_amount").cast(EXACT_DECIMAL)).alias("amount"))
    same_key = Window.partitionBy(*MATCH_KEY)

    def paired(side: str):
        of_type = lambda name: F.coalesce(F.sum(F.when(F.col(side) == name, F.col("lines"))).over(same_key), F.lit(0))
        cancelled = F.col("__m_part") & F.col(side).isin("sale", "return") & (of_type("sale") > 0) & (of_type("sale") == of_type("return"))
        return F.when(cancelled, F.lit("cancelled_sale")).otherwise(F.col(side)).alias(side)

    amount = F.coalesce(F.sum("amount").cast("double"), F.lit(0.0))
    moved = groups.select(*map(paired, SIDES), "lines", "amount").groupBy(*SIDES)
    return moved.agg(F.sum("lines").alias("line_count"), round_half_even(amount).alias("line_amount_sum"))
