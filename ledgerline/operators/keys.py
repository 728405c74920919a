"""Keyed operators that must stay correct when one key holds a large share of rows.

Group-level facts (first occurrence, group size, pair counts) are computed
with ``groupBy().agg`` so Spark combines map-side before shuffling, and then
joined back to the lines. Adaptive execution splits a hot key's partition on
the line side of that join; a window over the same key would instead put the
whole group in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _key_aliases(keys: Sequence[str]) -> list[str]:
    return [f"__k{i}" for i in range(len(keys))]


def told_apart(columns: Sequence[str | Column]) -> list[Column]:
    """The columns and where they are NULL, which hashes pass over."""
    given = [F.col(c) if isinstance(c, str) else c for c in columns]
    return given + [c.isNull() for c in given]


def join_on_keys(
    lines: DataFrame,
    groups: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    broadcast: bool = False,
) -> DataFrame:
    """Join a per-key table back to lines on ``keys``, NULL matching NULL.

    ``groups`` holds ``keys`` plus the columns to attach; the key copies from
    ``groups`` are dropped again. ``broadcast`` ships ``groups`` whole to
    every task; pass it only for a table whose size has been checked.
    """
    aliases = _key_aliases(keys)
    right = groups.select(
        *[F.col(k).alias(a) for k, a in zip(keys, aliases)],
        *[c for c in groups.columns if c not in keys],
    )
    if broadcast:
        right = F.broadcast(right)
    cond = [lines[k].eqNullSafe(right[a]) for k, a in zip(keys, aliases)]
    return lines.join(right, on=cond, how=how).drop(*aliases)


def first_occurrence_flags(
    df: DataFrame,
    full_key: Sequence[str],
    business_key: Sequence[str],
    order_col: str = "source_order",
    full_flag: str = "is_duplicate",
    business_flag: str = "is_business_duplicate",
) -> DataFrame:
    """Flag every row after the first (by ``order_col``) of its group, for two nested keys.

    ``business_key`` must be a subset of ``full_key``. The smallest order per
    full key is aggregated once; the smallest per business key is taken over
    those aggregates, whose groups are small (one per value of the extra
    columns). One join attaches both. Keys are compared by hashes of 96 bits or
    more, so their texts are not shuffled.
    """
    extra = [k for k in business_key if k not in full_key]
    if extra:
        raise ValueError(f"business key columns {extra} are not in the full key")
    business = told_apart(business_key)
    rest = told_apart([k for k in full_key if k not in business_key])
    keyed = df.withColumns(
        {"__line": F.xxhash64(*business), "__check": F.hash(*business), "__rest": F.xxhash64(F.lit(0), *rest)}
    )
    firsts = keyed.groupBy("__line", "__check", "__rest").agg(F.min(order_col).alias("__first_full"))
    firsts = firsts.withColumn(
        "__first_business", F.min("__first_full").over(Window.partitionBy("__line", "__check"))
    )
    joined = keyed.join(firsts, ["__line", "__check", "__rest"])
    return joined.withColumns(
        {
            full_flag: F.col(order_col) > F.col("__first_full"),
            business_flag: F.col(order_col) > F.col("__first_business"),
        }
    ).drop("__first_full", "__first_business", "__line", "__check", "__rest")


def group_size(df: DataFrame, keys: Sequence[str], name: str = "group_rows") -> DataFrame:
    """Attach the number of rows sharing ``keys`` (NULLs equal) to every row."""
    sizes = df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))
    return join_on_keys(df, sizes, keys)


def rows_in_repeated_groups(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows whose ``keys`` values (NULLs equal) occur on at least one other row.

    Keys are compared by hashes of 96 bits, so their texts are shuffled only with the rows.
    """
    values = told_apart(keys)
    keyed = df.withColumns({"__key": F.xxhash64(*values), "__check": F.hash(*values)})
    repeated = keyed.groupBy("__key", "__check").agg(F.count(F.lit(1)).alias("__n")).filter(F.col("__n") > 1).drop("__n")
    return keyed.join(repeated, ["__key", "__check"], "left_semi").select(df.columns)


def mode_of(value_col: Column, count_col: Column) -> Column:
    """Aggregate: the value with the highest count, ties to the smallest value.

    Use over rows pre-aggregated to one row per (group, value); NULL values
    are ignored.
    """
    return F.min(F.when(value_col.isNotNull(), F.struct((F.lit(0) - count_col).alias("n"), value_col.alias("v"))))[
        "v"
    ]


def lookup_join(lines: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "left") -> DataFrame:
    """NULL-safe join of a dimension onto lines; adaptive execution broadcasts it if its measured size is small."""
    return join_on_keys(lines, table, keys, how=how, broadcast=False)
