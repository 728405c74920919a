"""Quality rules for documents: plain limits, and how much a text's words resemble trusted text.

Words and pairs of neighbouring words are hashed into a fixed number of buckets. Each
bucket has the logarithm of its share in trusted documents over its share in the whole
corpus. A text's score is the sum of these over its words and pairs, divided by its number of
words; texts under a fixed score go. Everything runs on built-in DataFrame functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKETS = 1 << 16
#: Trusted documents that the rule learns from, at most; picked by a hash of their id.
TRUSTED_DOCS = 20_000
#: Least score of a text that is kept: its words are on average this much rarer, as a logarithm, in trusted text.
LEAST_SCORE = -0.32
#: Plain limits: least number of words, and largest share of words in repeated windows of three, in percent.
LEAST_WORDS, MOST_REPEATED = 50, 50
SYMBOLS = "#*$%&|<>"
_SPACE = " \t\n\x0b\x0c\r"


def _named(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` applied to ``value``, which is worked out once however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _words(text: Column) -> Column:
    return F.filter(F.split(F.coalesce(text, F.lit("")), f"[{_SPACE}]+"), lambda word: word != "")


def _buckets(words: Column) -> Column:
    """The buckets of all words, then those of all pairs of neighbours."""
    following = lambda i: F.get(words, i + 1)
    single = F.transform(words, lambda word: F.pmod(F.xxhash64(word), F.lit(BUCKETS)))
    pairs = F.transform(F.slice(words, 1, F.greatest(F.size(words) - 1, F.lit(0))), lambda word, i: F.pmod(F.xxhash64(word, following(i)), F.lit(BUCKETS)))
    return F.concat(single, pairs)


def log_ratios(docs: DataFrame, trusted: DataFrame) -> Column:
    """An array with each bucket's log ratio, counted over all ``docs`` and those whose ``doc_id`` is in ``trusted``.

    Trusted counts are smoothed with the corpus shares, so without trusted documents
    all ratios are 0. The array has a fixed size and becomes a part of the plan.
    """
    ids = trusted.select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRUSTED_DOCS)
    marked = docs.select("doc_id", "text").join(F.broadcast(ids.withColumn("trusted", F.lit(True))), "doc_id", "left")
    found = marked.select("trusted", F.explode(_named(_words(F.col("text")), _buckets)).alias("id"))
    counts = found.groupBy("id").agg(F.count("*").alias("every"), F.count("trusted").alias("good"))
    buckets = docs.sparkSession.range(BUCKETS).join(counts, "id", "left").select(
        "id", (F.coalesce("every", F.lit(0)) + 1).alias("every"), F.coalesce("good", F.lit(0)).alias("good")
    )
    whole = buckets.agg(
        F.sort_array(F.collect_list(F.struct("id", "every", "good"))).alias("buckets"), F.sum("every").alias("every"), F.sum("good").alias("good")
    )

    def ratio(bucket: Column) -> Column:
        share = bucket["every"] / F.col("every")
        return F.log((bucket["good"] + BUCKETS * share) / (F.col("good") + BUCKETS) / share).cast("float").cast("string")

    return F.split(F.lit(whole.select(F.array_join(F.transform("buckets", ratio), ",")).first()[0]), ",").cast("array<float>")


def _repeated_words(words: Column) -> Column:
    """How many words lie in a window of three words that the text has twice or more."""

    def covered(at: Column) -> Column:
        reach = F.transform(at, lambda place, i: F.least(F.lit(3), F.coalesce(F.get(at, i + 1) - place, F.lit(3))))
        return F.aggregate(reach, F.lit(0), lambda total, size: total + size)

    def repeated(windows: Column) -> Column:
        # Sorted by hash, equal windows are neighbours.
        same = lambda window, i: (F.get(windows, i - 1)["hash"] == window["hash"]) | (F.get(windows, i + 1)["hash"] == window["hash"])
        return F.sort_array(F.transform(F.filter(windows, same), lambda window: window["at"]))

    starts = F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0)))
    window = lambda word, i: F.struct(F.xxhash64(word, F.get(words, i + 1), F.get(words, i + 2)).alias("hash"), i.alias("at"))
    return _named(_named(F.sort_array(F.transform(starts, window)), repeated), covered)


def _score(words: Column, ratios: Column) -> Column:
    total = F.aggregate(_buckets(words), F.lit(0.0), lambda total, bucket: total + F.get(ratios, bucket.cast("int")))
    return F.coalesce(F.try_divide(total, F.size(words)), F.lit(0.0))


def quality(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """Counts, ``score`` and the verdict ``kept`` for every row of ``docs``, which has ``doc_id`` and ``text``.

    ``trusted`` has the ``doc_id`` of documents known to be good. ``word_chars`` counts the characters in words,
    ``n_symbols`` those that markup and junk are full of, ``n_dup_lines`` lines with a word that equal an
    earlier line, and ``n_repeat_words`` words in repeated windows of three. ``base_failed`` marks texts that are too
    short or repeat themselves; they and those under the least score aren't kept. A null text has no words.
    """
    ratios = log_ratios(docs, trusted)
    text = F.coalesce("text", F.lit(""))
    without = lambda chars: F.length(F.translate(text, chars, ""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.translate(line, _SPACE, "") != "")
    measures = lambda words: F.struct(
        F.size(words).cast("long").alias("n_words"), _repeated_words(words).cast("long").alias("n_repeat_words"), _score(words, ratios).alias("score")
    )
    rows = docs.select(
        "doc_id",
        without(_SPACE).cast("long").alias("word_chars"),
        (F.length(text) - without(SYMBOLS)).cast("long").alias("n_symbols"),
        _named(lines, lambda kept: F.size(kept) - F.size(F.array_distinct(kept))).cast("long").alias("n_dup_lines"),
        _named(_words(text), measures).alias("found"),
    ).select("*", "found.*")
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    rows = rows.withColumn("base_failed", failed)
    return rows.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & (F.col("score") >= LEAST_SCORE)).alias("kept"), "score",
    )
