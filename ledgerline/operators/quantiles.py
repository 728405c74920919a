"""Global quantiles as scalar subqueries, exact or approximate.

The exact form interpolates linearly between the order statistics at
``p * (n - 1)``, as the customer tiers require. A sketch gives a bracket that is sure
to hold them; values below it are only counted, so no task sees more than the
bracket's values. The approximate form is the sketch alone, with a stated rank error.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


#: The sketch behind an exact quantile is off by at most one in so many ranks.
SKETCH_RANKS = 10_000
#: Half the width of a bracket as a share of all values, several times the sketch's error.
MARGIN = 5 / SKETCH_RANKS


def exact_quantiles(df: DataFrame, col: str, probs: Sequence[float]) -> list[Column]:
    """One scalar Column per probability; NULL when ``df`` has no non-NULL values.

    ``df`` is read twice, whatever the number of probabilities.
    """
    values = df.select(F.col(col).cast("double").alias("v")).filter("v IS NOT NULL")
    # Up to this size a rank more or less may leave the bracket, so the bracket holds everything.
    few = F.count("v") < 2 * SKETCH_RANKS

    def bracket(p: float) -> Column:
        near = F.percentile_approx("v", [max(p - MARGIN, 0.0), min(p + MARGIN, 1.0)], SKETCH_RANKS)
        low, high = F.when(few, F.min("v")).otherwise(near[0]), F.when(few, F.max("v")).otherwise(near[1])
        return F.struct(F.lit(float(p)).alias("p"), low.alias("low"), high.alias("high"), F.count("v").alias("n"))

    brackets = values.agg(F.array(*map(bracket, probs))).scalar()
    rows = values.select("v", F.explode(brackets).alias("b")).filter("v <= b.high")
    # All values below a bracket make one row without a value, which comes first.
    counts = rows.groupBy("b", F.when(F.col("v") >= F.col("b.low"), F.col("v")).alias("v")).agg(F.count("*").alias("rows"))
    reached = F.sum("rows").over(Window.partitionBy("b").orderBy(F.asc_nulls_first("v")))
    place = (F.col("b.n") - 1) * F.col("b.p")
    ranked = counts.select("b", "v", reached.alias("reached"), place.alias("place"))
    at = lambda rank: F.min(F.when(F.col("reached") > rank, F.col("v")))
    found = ranked.groupBy("b", "place").agg(at(F.floor("place")).alias("lower"), at(F.ceil("place")).alias("higher"))
    between = (F.ceil("place") - F.col("place")) * F.col("lower") + (F.col("place") - F.floor("place")) * F.col("higher")
    value = F.when(F.col("lower") == F.col("higher"), F.col("lower")).otherwise(between)
    quantiles = found.agg(F.map_from_entries(F.collect_set(F.struct("b.p", value)))).scalar()
    return [F.try_element_at(quantiles, F.lit(float(p))) for p in probs]


def approx_accuracy(relative_rank_error: float) -> int:
    """Sketch accuracy for ``percentile_approx`` giving at most this rank error (as a fraction of n)."""
    return max(1, int(round(1.0 / relative_rank_error)))


def approx_quantiles(
    df: DataFrame, col: str, probs: Sequence[float], relative_rank_error: float = 0.001
) -> list[Column]:
    """Approximate quantiles: each returned value is an input value whose rank lies
    within ``relative_rank_error * n`` of the exact position."""
    acc = approx_accuracy(relative_rank_error)
    return [df.select(F.percentile_approx(F.col(col), float(p), acc)).scalar() for p in probs]
