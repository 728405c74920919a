"""Language identification by compression.

A text compresses best with a dictionary of its own language. For every language
a raw-content dictionary is made of pieces of labelled documents; a text is
encoded in blocks with each dictionary, and the language with the smallest total
wins. The decision is rejected when another language comes within a few bytes.
"""

from __future__ import annotations

from functools import lru_cache

import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Labelled documents used per language, and characters taken from each.
SAMPLED_DOCS, PIECE = 256, 400
#: Level of compression; lower ones overlook short matches, higher ones adapt to the text itself.
LEVEL = 6
#: Bytes of text encoded at once, so that a long text leans on the dictionary throughout.
BLOCK = 4096
#: Least score of an accepted decision; 0.75 is a lead of about a byte and a half.
LEAST_SCORE = 0.75
UNKNOWN = "und"


def dictionaries(labelled: DataFrame) -> dict[str, bytes]:
    """One dictionary per value of ``lang``, from ``doc_id``, ``text`` and ``lang`` of labelled documents.

    At most ``SAMPLED_DOCS`` documents of each language are read, picked by a hash
    of their id, and from each one piece of at most ``PIECE`` characters. Rows
    without a text or a language are left out.
    """
    rows = labelled.filter(F.col("lang").isNotNull() & (F.length("text") > 0))
    pick = F.xxhash64("doc_id", F.length("text"))
    start = F.pmod(pick, F.greatest(F.length("text") - PIECE, F.lit(1))).cast("int") + 1
    order = Window.partitionBy("lang").orderBy("pick", "piece")
    sample = (
        rows.select("lang", pick.alias("pick"), F.substring("text", start, F.lit(PIECE)).alias("piece"))
        .withColumn("place", F.row_number().over(order))
        .filter(F.col("place") <= SAMPLED_DOCS)
        .select("lang", "piece")
        .collect()
    )
    pieces: dict[str, dict[str, None]] = {}
    for row in sorted(sample):
        pieces.setdefault(row["lang"], {})[row["piece"].lower()] = None
    return {lang: "\n".join(texts).encode() for lang, texts in pieces.items()}


@lru_cache(maxsize=2)
def _encoders(items: tuple[tuple[str, bytes], ...]) -> list[tuple[str, zstandard.ZstdCompressor]]:
    out = []
    for lang, content in items:
        data = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        data.precompute_compress(level=LEVEL)
        out.append((lang, zstandard.ZstdCompressor(level=LEVEL, dict_data=data)))
    return out


def classify(text: str | None, models: tuple[tuple[str, bytes], ...]) -> tuple[str, float]:
    """The language of one text and a score: its share when each byte more halves a language's weight."""
    if not text or not models or not any(map(str.isalpha, text)):
        return UNKNOWN, 0.0
    data = text.lower().encode("utf-8", "replace")
    blocks = [data[i : i + BLOCK] for i in range(0, len(data), BLOCK)]
    sizes = {lang: sum(len(c.compress(b)) for b in blocks) for lang, c in _encoders(models)}
    best = min(sizes, key=lambda lang: (sizes[lang], lang))
    return best, 1 / sum(2.0 ** max(sizes[best] - n, -60) for n in sizes.values())


def language(text: Column, models: dict[str, bytes]) -> Column:
    """A struct of ``lang`` and ``score`` for each text.

    A null text, one without any letter, and every text when there are no
    dictionaries, has language ``und`` and score 0.
    """
    items = tuple(sorted(models.items()))

    @F.pandas_udf("lang string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([classify(t, items) for t in texts], columns=["lang", "score"])

    return predict(text)


def accepted(docs: DataFrame, models: dict[str, bytes], least_score: float = LEAST_SCORE) -> DataFrame:
    """The documents whose language is clear, with their columns as they came; the others are left out.

    Null and empty texts and those without a letter have no language, so they are left out too.
    """
    found = language(F.col("text"), models)
    return docs.filter(found["score"] >= least_score)
