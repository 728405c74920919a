"""Dense record numbers in export order without a single-partition window.

Lines are cut into buckets of fixed width on the (unique) order column, so a
bucket can never hold more than ``bucket_width`` rows. Each bucket numbers its
rows in one task; a global running sum over the small table of bucket counts
gives each bucket its offset. By default the width is chosen from the range
of the order column so that there are a few buckets per core, and never more
than ``MAX_BUCKET_WIDTH`` rows in one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MAX_BUCKET_WIDTH = 1 << 20
MIN_BUCKET_WIDTH = 1 << 10


def auto_bucket_width(base: DataFrame, order_col: str, buckets_per_core: int = 4) -> int:
    """A width giving about ``buckets_per_core`` buckets per core, within the bounds."""
    lo, hi = base.agg(F.min(order_col), F.max(order_col)).first()
    if lo is None:
        return MIN_BUCKET_WIDTH
    cores = base.sparkSession.sparkContext.defaultParallelism
    width = (int(hi) - int(lo) + 1) // max(1, cores * buckets_per_core) + 1
    return int(min(MAX_BUCKET_WIDTH, max(MIN_BUCKET_WIDTH, width)))


def bucket_of(order_col: str, width: int) -> Column:
    return F.floor(F.col(order_col) / F.lit(width)).cast("long")


def bucket_offsets(base: DataFrame, order_col: str, width: int) -> DataFrame:
    """Per ``__bucket``, how many rows of ``base`` lie in earlier buckets, as ``__offset``."""
    counts = base.select(bucket_of(order_col, width).alias("__bucket")).groupBy("__bucket").agg(F.count(F.lit(1)).alias("__rows"))
    before = F.sum("__rows").over(Window.orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1))
    return counts.select("__bucket", F.coalesce(before, F.lit(0)).alias("__offset"))


def dense_record_ids(
    df: DataFrame,
    order_col: str = "source_order",
    id_col: str = "raw_record_id",
    bucket_width: int | None = None,
    counts_from: DataFrame | None = None,
) -> DataFrame:
    """Add ``id_col`` = 1..n in ascending ``order_col`` (which must be unique).

    ``counts_from`` may name a cheaper plan with exactly the same rows (for
    example the scan ``df`` was derived from by row-preserving joins); bucket
    sizes are counted there instead of recomputing ``df``.
    """
    base = df if counts_from is None else counts_from
    if bucket_width is None:
        bucket_width = auto_bucket_width(base, order_col)
    keyed = df.withColumn("__bucket", bucket_of(order_col, bucket_width))
    numbered = keyed.withColumn(
        "__pos", F.row_number().over(Window.partitionBy("__bucket").orderBy(order_col))
    )
    return (
        numbered.join(bucket_offsets(base, order_col, bucket_width), "__bucket")
        .withColumn(id_col, (F.col("__offset") + F.col("__pos")).cast("long"))
        .drop("__bucket", "__offset", "__pos")
    )


def rows_with_marks(df: DataFrame, marks: DataFrame, keys: Sequence[str], width: int) -> DataFrame:
    """Every row of ``df`` with the columns that ``marks`` has for it.

    ``keys``, the last of which is the order column, tell the rows of both tables apart. Marks travel to the
    bucket of their row and stand right before it there, so each row is shuffled once. ``__marked`` says whether
    it has a mark, and ``__pos`` is its place among the rows of its ``__bucket``.
    """
    *parts, order_col = keys
    given = [c for c in marks.columns if c not in keys]
    both = df.withColumn("__row", F.lit(True)).unionByName(marks.withColumn("__row", F.lit(False)), allowMissingColumns=True)
    in_order = Window.partitionBy(*parts, "__bucket").orderBy(order_col, "__row")
    marked = (F.lag(order_col).over(in_order) == F.col(order_col)) & ~F.lag("__row").over(in_order)
    placed = both.withColumn("__bucket", bucket_of(order_col, width)).withColumns(
        {
            "__pos": F.count_if("__row").over(in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)),
            "__marked": F.coalesce(marked, F.lit(False)),
            **{c: F.lag(c).over(in_order) for c in given},
        }
    )
    return placed.filter("__row").drop("__row")


def number_marked_rows(df: DataFrame, marks: DataFrame, order_col: str = "source_order", id_col: str = "raw_record_id") -> DataFrame:
    """The rows of ``df`` that ``marks`` names, with its other columns, numbered as :func:`dense_record_ids` numbers all of ``df``.

    ``order_col`` must be unique in both tables. Each row is shuffled once for its number and its marks.
    """
    width = auto_bucket_width(df, order_col)
    return (
        rows_with_marks(df, marks, [order_col], width)
        .filter("__marked")
        .join(bucket_offsets(df, order_col, width), "__bucket")
        .withColumn(id_col, (F.col("__offset") + F.col("__pos")).cast("long"))
        .drop("__bucket", "__offset", "__pos", "__marked")
    )
