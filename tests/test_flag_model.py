"""The learned quarantine flag: every line scored once, better than chance on held-out rows."""

from pyspark.sql import functions as F

from ledgerline.plans import jobs
from ledgerline.sources.tables import read_invoice_lines, table_path


def test_scores_every_line_and_beats_chance(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    scored = jobs.rnd_flag_model_job(spark, root)
    raw = read_invoice_lines(spark, table_path(root, "invoice_lines"))
    row = scored.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_distinct("source_order").alias("orders"),
        F.min("rnd_probability").alias("lo"),
        F.max("rnd_probability").alias("hi"),
        F.first("holdout_auc").alias("auc"),
    ).first()
    assert row["n"] == row["orders"] == raw.count()
    assert 0.0 <= row["lo"] <= row["hi"] <= 1.0
    assert row["auc"] > 0.55
