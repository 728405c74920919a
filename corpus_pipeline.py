"""Prepare a table of documents for training: identify, clean, deduplicate, decontaminate and pack it.

Each stage takes the session, the documents that the stage before kept, and the
folder of the other tables. Its result is written to the shared folder and read
again, so a lost executor repeats no earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import decontamination, language, line_dedup, near_duplicates, packing
from ledgerline.llm.jobs import tokenizer_path
from ledgerline.session import new_run_dir


def keep_clear_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose language is clear."""
    return language.accepted(docs, language.dictionaries(docs))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take out passages that an earlier document has; a document of which nothing is left goes."""
    cleaned = line_dedup.remove_repeats(docs)
    left = (F.col("lines_removed") == 0) | (F.trim("text", F.lit(" \t\r\n")) != "")
    size = F.when(F.col("lines_removed") == 0, F.col("n_chars")).otherwise(F.length("text"))
    return cleaned.filter(left).withColumn("n_chars", size.cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of every class of near duplicates."""
    return near_duplicates.one_of_each(docs)


def drop_leaked_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents in which no benchmark passage is found."""
    return decontamination.without_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Give every piece of a document its place in a training sequence."""
    return packing.pack(docs, tokenizer_path())


STAGES = [
    ("language", keep_clear_language),
    ("repeated lines", drop_repeated_lines),
    ("near duplicates", keep_one_of_near_duplicates),
    ("benchmark leaks", drop_leaked_benchmarks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table of ``sf_dir``."""
    folder = new_run_dir(spark, "corpus_pipeline")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
