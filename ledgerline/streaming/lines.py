"""Continuous quarantine, deduplication and daily-summary upkeep with Structured Streaming.

Export lines arrive as Parquet files in a folder. Each job is a streaming
query whose ``foreachBatch`` writes that micro-batch's rows into a
``batch_id=N`` partition with dynamic partition overwrite. Spark retries an
uncommitted batch with the same id and the same input, so a replay rewrites
the same partition instead of adding rows twice; progress lives in the
query's checkpoint folder, and a restart resumes at the next batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerline import rules as R
from ledgerline.operators.keys import join_on_keys
from ledgerline.operators.lines import clean_rows, quarantined_rows
from ledgerline.sources.tables import RAW_LINE_SCHEMA, Inputs, read_if_exists

BATCH_COLUMN = "batch_id"


def line_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw export lines as a stream over the Parquet files at ``path``, a folder that they arrive in or one file."""
    reader = spark.readStream.schema(RAW_LINE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # As a pattern that only this path matches, since a stream takes a plain path for a folder.
    path = path.rstrip("/")
    return reader.parquet(f"{path[:-1]}[{path[-1]}]")


def _write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    (
        df.withColumn(BATCH_COLUMN, F.lit(batch_id).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(BATCH_COLUMN)
        .parquet(path)
    )


def read_batches(spark: SparkSession, path: str, before: int | None = None) -> DataFrame | None:
    """Rows written by earlier batches (all of them when ``before`` is None); None if none."""
    df = read_if_exists(spark, path)
    if df is None or before is None:
        return df
    return df.filter(F.col(BATCH_COLUMN) < before)


def _run(query_builder, available_now: bool) -> StreamingQuery:
    if available_now:
        query_builder = query_builder.trigger(availableNow=True)
    return query_builder.start()


# Quarantine -------------------------------------------------------------------------


def start_quarantine_split(
    lines: DataFrame, quarantine_path: str, clean_path: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Route each arriving line to the quarantine table or the clean table, exactly once."""

    def process(batch: DataFrame, batch_id: int) -> None:
        _write_batch(quarantined_rows(batch), quarantine_path, batch_id)
        _write_batch(clean_rows(batch), clean_path, batch_id)

    builder = lines.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    return _run(builder, available_now)


# Deduplication ------------------------------------------------------------------------


def first_copies(batch: DataFrame, keys=R.RAW_COLUMNS, order_col: str = R.ORDER_COLUMN) -> DataFrame:
    """One row per key within a batch: the copy with the smallest order value.

    The key columns are the whole line apart from its position, so the
    grouped result already is the surviving line.
    """
    return batch.groupBy(*keys).agg(F.min(order_col).alias(order_col)).select(order_col, *keys)


def start_deduplicated_lines(
    lines: DataFrame, output_path: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Append the first copy of each clean line; drop repeats however late they arrive.

    A batch's first copies are anti-joined with every line kept by earlier
    batches (NULL equal to NULL), so the seen-line state is the output table
    itself and survives restarts with it.
    """
    spark = lines.sparkSession

    def process(batch: DataFrame, batch_id: int) -> None:
        firsts = first_copies(clean_rows(batch))
        seen = read_batches(spark, output_path, before=batch_id)
        if seen is not None:
            firsts = join_on_keys(firsts, seen.select(*R.RAW_COLUMNS), R.RAW_COLUMNS, how="left_anti")
        _write_batch(firsts, output_path, batch_id)

    builder = lines.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    return _run(builder, available_now)


# Daily summary ---------------------------------------------------------------------------


def start_daily_summary(
    lines: DataFrame, inputs: Inputs, root: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Keep the daily summary mart under ``root`` current as lines arrive.

    Each batch is a slice of an audited layer that accepts changes, so it rebuilds only
    the months that its lines are dated in, and a batch that Spark repeats changes
    nothing. Of the summary table, which is partitioned by day, only days whose rows changed
    are written. ``inputs`` has the rule tables; its own lines aren't read.
    """
    from ledgerline.plans.history import SLICE, AuditHistory
    from ledgerline.plans.run import AuditRun

    spark = lines.sparkSession
    history = AuditHistory(spark, inputs.rules, f"{root}/history")

    def process(batch: DataFrame, batch_id: int) -> None:
        history.apply(batch, batch_id)
        run = AuditRun(spark, inputs, f"{root}/work/batch-{batch_id}")
        run.audited = run.materialize("interim", "audited_lines", history.audited().drop(SLICE))
        upsert_days(spark, run.mart("fact_daily_summary"), f"{root}/summary", f"{root}/work/batch-{batch_id}/changed_days")

    builder = lines.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    return _run(builder, available_now)


def upsert_days(spark: SparkSession, fresh: DataFrame, summary_path: str, scratch: str) -> None:
    """Replace the summary rows of every day whose rows differ from ``fresh``.

    The rows to write are staged under ``scratch`` first, since the summary
    table is read to find the changed days.
    """
    day = F.coalesce(F.col("invoice_date").cast("string"), F.lit("none"))
    current = read_if_exists(spark, summary_path)
    if current is None:
        rows = fresh
    else:
        current = current.select(*fresh.columns)
        changed = (
            fresh.exceptAll(current).select("invoice_date")
            .unionByName(current.exceptAll(fresh).select("invoice_date"))
            .distinct()
        )
        rows = join_on_keys(fresh, changed, ["invoice_date"], how="left_semi")
    rows.write.mode("overwrite").parquet(scratch)
    (
        spark.read.parquet(scratch)
        .withColumn("day", day)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("day")
        .parquet(summary_path)
    )


def read_summary(spark: SparkSession, root: str) -> DataFrame | None:
    """The summary table, or None before the first batch."""
    summary = read_if_exists(spark, f"{root}/summary")
    return None if summary is None else summary.drop("day")
