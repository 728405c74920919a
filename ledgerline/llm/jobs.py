"""Ready-made jobs: each applies one operator to whole tables of a folder.

A job takes a session and a folder of Parquet tables and returns a DataFrame.
Tokenizer files are looked up in the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import (
    alignment,
    archives,
    decontamination,
    language,
    language_model,
    line_dedup,
    near_duplicates,
    packing,
    phrases,
    quality,
    toxicity,
    vector_search,
)
from ledgerline.session import new_run_dir


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _fold(count: int) -> Column:
    """The fold of a document in held-out tests, the same in every run."""
    return F.crc32(F.col("doc_id").cast("string")) % count


def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def leaked_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages found in documents, with their place."""
    return decontamination.leaks(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Language-model scores of all documents, with a tenth of them held out of training."""
    docs = _table(spark, folder, "documents")
    scores = language_model.score_documents(docs, _fold(10) != 0)
    return scores.select("doc_id", (_fold(10) == 0).alias("held_out"), *scores.columns[1:])


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text without the passages that an earlier document has."""
    return line_dedup.remove_repeats(_table(spark, folder, "documents")).select("doc_id", "text", "lines_removed")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of every document lies in sequences of 2048 tokens."""
    return packing.pack(_table(spark, folder, "documents"), tokenizer_path())


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near duplicates of every document."""
    return near_duplicates.duplicate_classes(_table(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from two thirds of the labelled ones."""
    docs = _table(spark, folder, "documents")
    held_out = _fold(3) == 1
    models = language.dictionaries(docs.filter(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), language.language(F.col("text"), models).alias("found"))
    score = F.col("found.score")
    return found.select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), score.alias("score"),
        (score >= language.LEAST_SCORE).alias("accepted"),
    )


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score of every document, learned from four fifths of the labelled ones."""
    docs = _table(spark, folder, "documents")
    held_out = _fold(5) == 0
    model = toxicity.fitted(docs, _table(spark, folder, "labels").filter(~held_out))
    scores = docs.select("doc_id", held_out.alias("held_out"), toxicity.toxicity(F.col("text"), model).alias("score"))
    return scores.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one."""
    vectors = _table(spark, folder, "embeddings")
    return vector_search.nearest(vectors, vectors.filter(F.col("vec_id") % 100 == 0), 10)


def archived_captures(spark: SparkSession, folder: str) -> DataFrame:
    """All pages written as WARC records, read back and put in order of URL key and time."""
    archive = new_run_dir(spark, "archives")
    archives.write_archives(_table(spark, folder, "pages"), archive)
    return archives.capture_histories(archives.runs(spark, archive))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures of every document and whether it is kept, learned from documents labelled good."""
    return quality.quality(_table(spark, folder, "documents"), _table(spark, folder, "labels").filter("quality = 1"))


def tokenizer_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of a byte-level and a sentence-piece tokenizer overlap in every document."""
    pieces = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return alignment.alignment_measures(_table(spark, folder, "documents"), tokenizer_path(), pieces)


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of each language whose words attract each other most."""
    return phrases.collocations(_table(spark, folder, "documents"))
