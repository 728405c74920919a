"""Phrases of two to five words that stand together more often than chance, by Toivonen's sampling method.

A sample of the documents proposes phrases. One pass over all documents then counts
these and their negative border: every phrase that occurs and whose two parts
without the first or last word were proposed. A phrase of the border that turns out
frequent is a failure: longer phrases around it weren't counted. An expansion pass counts all
phrases that hold a failure and otherwise frequent words. Any phrase still missing would
hold one too, so this pass closes the search. The counts are exact, and no frequent phrase is missed.

Proposed phrases and failures are passed on as bitmaps of fixed size. Phrases that meet in a
bit by chance are counted too, which costs time but changes no result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.codepoints import SpanHashes, gathered, mixed, runs
from ledgerline.session import new_run_dir

LONGEST = 5
#: Least number of occurrences of a phrase.
FREQUENT = 100
#: One document in so many is sampled; a phrase is proposed from this share of its expected count on.
SAMPLED, LOWERED = 10, 0.3
#: The bitmap of proposed phrases has two to this power bits (8 MB).
BITMAP = 26
#: Phrases reported for each language.
REPORTED = 2000
#: Bytes of text handled at once; one longer text is handled alone.
BATCH_BYTES = 1_000_000

_WORD, _SPACE, _BREAK = 0, 1, 2
_KINDS = np.full(256, _WORD, dtype=np.uint8)
_KINDS[list(b" \t")] = _SPACE
_KINDS[list(b".,;:!?\n\x0b\x0c\r")] = _BREAK
_COUNTS = pa.schema([("lang", pa.string()), ("phrase", pa.string()), ("count", pa.int64())])


class Words:
    """The words of several UTF-8 texts, lower-cased, with hashes of any run of them that stays within a piece."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, salts: np.ndarray):
        """``salts`` has a number for each text that tells equal phrases of different languages apart."""
        kinds = _KINDS[data]
        self.data = np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint8)
        self.starts, ends = runs(kinds == _WORD, offsets)
        self.sizes = ends - self.starts
        self.text = np.searchsorted(offsets, self.starts, side="right") - 1
        piece = np.cumsum(kinds == _BREAK)[self.starts] + self.text if len(self.starts) else self.starts
        #: How many words are left in the piece from each word on.
        self.left = np.searchsorted(piece, piece, side="right") - np.arange(len(piece))
        self._words = SpanHashes(self.data).of(self.starts, ends)
        self._hashes = [mixed(self._words + salts[self.text])]

    def __len__(self) -> int:
        return len(self.starts)

    def hashes(self, length: int) -> np.ndarray:
        """The hash of the phrase of ``length`` words from each word on; it means nothing where fewer are left."""
        while len(self._hashes) < length:
            following = np.zeros(len(self), dtype=np.uint64)
            added = len(self._hashes)
            following[: max(len(self) - added, 0)] = self._words[added:]
            self._hashes.append(mixed(self._hashes[-1] * np.uint64(31) + following))
        return self._hashes[length - 1]

    def within(self, bitmap: np.ndarray, length: int) -> np.ndarray:
        """Whether the phrase of ``length`` words from each word on is in ``bitmap``."""
        place = self.hashes(length) >> np.uint64(64 - BITMAP)
        return ((bitmap[place >> np.uint64(6)] >> (place & np.uint64(63))) & np.uint64(1) != 0) & (self.left >= length)

    def whole(self, texts: int) -> np.ndarray:
        """The place in the bitmap of each of as many texts, all of them phrases; -1 for an empty one."""
        first = np.flatnonzero(np.append(True, self.text[1:] != self.text[:-1])) if len(self) else self.starts
        places = np.full(texts, -1, dtype=np.int64)
        for length in np.unique(self.left[first]).tolist():
            at = first[self.left[first] == length]
            places[self.text[at]] = self.hashes(length)[at] >> np.uint64(64 - BITMAP)
        return places

    def spelled(self, at: np.ndarray, length: int) -> pa.Array:
        """The phrases that begin ``at`` these words, joined by spaces."""
        words = (at[:, None] + np.arange(length)).ravel()
        sizes = self.sizes[words] + 1
        # One byte more than each word has is taken, and then made the space after it.
        letters = self.data[np.minimum(gathered(self.starts[words], sizes), len(self.data) - 1)]
        ends = np.cumsum(sizes)
        letters[ends - 1] = 32
        ends = np.append(0, ends[length - 1 :: length])
        keep = np.ones(len(letters), dtype=bool)
        keep[ends[1:] - 1] = False
        bounds = (ends - np.arange(len(ends))).astype(np.int32)
        return pa.Array.from_buffers(pa.string(), len(at), [None, pa.py_buffer(bounds), pa.py_buffer(letters[keep])])


def _salts(langs: pa.Array) -> np.ndarray:
    coded = langs.dictionary_encode()
    values = [int.from_bytes(hashlib.blake2b(v.encode(), digest_size=8).digest(), "little") for v in coded.dictionary.to_pylist()]
    return np.array(values, dtype=np.uint64)[coded.indices.to_numpy()]


def _texts(frame: pa.RecordBatch, column: str) -> Iterator[tuple[Words, pa.Array]]:
    """The words of the texts of ``column`` and the languages of the texts, a bounded number of bytes at a time."""
    texts, langs = frame[column].cast(pa.large_string()), frame["lang"]
    _, ends, data = texts.buffers()
    ends = np.frombuffer(ends, np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    salts, lo = _salts(langs), 0
    while lo < len(texts):
        hi = max(int(np.searchsorted(ends, ends[lo] + BATCH_BYTES, side="right")) - 1, lo + 1)
        yield Words(data[ends[lo] : ends[hi]], ends[lo : hi + 1] - ends[lo], salts[lo:hi]), langs.slice(lo, hi - lo)
        lo = hi


def _shifted(marks: np.ndarray, by: int) -> np.ndarray:
    return np.append(marks[by:], np.zeros(min(by, len(marks)), dtype=bool))


def _border(words: Words, proposed: np.ndarray, length: int) -> np.ndarray:
    """For each word, whether both shorter parts of the phrase of ``length`` words from it on were proposed."""
    known = words.within(proposed, length - 1)
    return known & _shifted(known, 1)


def _around(words: Words, failures: np.ndarray, frequent: np.ndarray, length: int) -> np.ndarray:
    """For each word, whether the phrase of ``length`` words from it on has only frequent ones and holds a failure."""
    known, holds = words.within(frequent, 1), np.zeros(len(words), dtype=bool)
    every = np.logical_and.reduce([_shifted(known, i) for i in range(length)])
    for part in range(1, length):
        failed = words.within(failures, part)
        holds |= np.logical_or.reduce([_shifted(failed, i) for i in range(length - part + 1)])
    return every & holds


def phrase_counts(docs: DataFrame, longest: int, proposed=None, failures=None, frequent=None) -> DataFrame:
    """``lang``, ``phrase`` and ``count``, partly summed; the empty phrase counts all words.

    Without further arguments, which are broadcast bitmaps, every phrase is counted. With ``proposed``, phrases of several
    words are counted only if both their shorter parts are in it. With ``failures`` and the ``frequent``
    words too, all others that hold a failure are counted instead.
    """

    def count(frames: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for frame in frames:
            for words, langs in _texts(frame, "text"):
                if failures is None:
                    sizes = np.bincount(words.text, minlength=len(langs))
                    yield pa.RecordBatch.from_arrays([langs, pa.array([""] * len(langs)), pa.array(sizes)], schema=_COUNTS)
                for length in range(1 if failures is None else 2, longest + 1):
                    wanted = words.left >= length
                    if proposed is not None and length > 1:
                        border = _border(words, proposed.value, length)
                        wanted &= border if failures is None else ~border & _around(words, failures.value, frequent.value, length)
                    at = np.flatnonzero(wanted)
                    _, first, times = np.unique(words.hashes(length)[at], return_index=True, return_counts=True)
                    at = at[first]
                    columns = [langs.take(pa.array(words.text[at])), words.spelled(at, length), pa.array(times)]
                    yield pa.RecordBatch.from_arrays(columns, schema=_COUNTS)

    rows = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    return rows.mapInArrow(count, "lang string, phrase string, count long")


def _places(phrases: DataFrame) -> DataFrame:
    """``phrases`` with the ``place`` of each in the bitmap; the empty phrase has -1."""

    @F.pandas_udf("long")
    def place(lang: pd.Series, phrase: pd.Series) -> pd.Series:
        frame = pa.RecordBatch.from_arrays([pa.array(lang, pa.string()), pa.array(phrase, pa.string())], ["lang", "phrase"])
        return pd.Series([p for words, langs in _texts(frame, "phrase") for p in words.whole(len(langs)).tolist()], dtype="int64")

    return phrases.withColumn("place", place("lang", "phrase"))


def _bitmap(phrases: DataFrame) -> np.ndarray:
    """The bitmap in which the places of these phrases are set; the driver gets at most its size."""
    bit = F.expr("shiftleft(1L, cast(place & 63 AS int))")
    words = phrases.groupBy(F.shiftright("place", 6).alias("word")).agg(F.bit_or(bit).alias("bits")).toArrow()
    out = np.zeros(1 << (BITMAP - 6), dtype=np.uint64)
    out[words["word"].to_numpy()] = words["bits"].to_numpy().view(np.uint64)
    return out


def frequent_phrases(docs: DataFrame, least: int = FREQUENT, longest: int = LONGEST) -> DataFrame:
    """``lang``, ``phrase`` and exact ``count`` of all phrases of up to ``longest`` words that occur ``least`` times.

    The empty phrase has the number of all words of its language.
    """
    spark = docs.sparkSession
    folder = new_run_dir(spark, "phrases")

    def counts(name: str, rows: DataFrame, least: float) -> DataFrame:
        sums = rows.groupBy("lang", "phrase").agg(F.sum("count").alias("count"))
        _places(sums.filter((F.col("count") >= least) | (F.col("phrase") == ""))).write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    some = docs.filter(F.pmod(F.xxhash64("doc_id"), F.lit(SAMPLED)) == 0)
    sample = counts("sample", phrase_counts(some, longest - 1), max(2, LOWERED * least / SAMPLED)).filter("place >= 0")
    proposed = _bitmap(sample)
    sent = spark.sparkContext.broadcast(proposed)
    found = counts("counted", phrase_counts(docs, longest, sent), least)
    short = found.filter((F.col("place") >= 0) & (F.size(F.split("phrase", " ")) < longest))
    failures = _bitmap(short.join(sample.select("place").distinct(), "place", "left_anti"))
    if failures.any():
        frequent = _bitmap(short.filter(~F.contains("phrase", F.lit(" "))))
        more = phrase_counts(docs, longest, sent, spark.sparkContext.broadcast(failures), spark.sparkContext.broadcast(frequent))
        found = found.unionByName(counts("expansion", more, least))
    return found.select("lang", "phrase", "count")


def score(a: Column, n: Column, left: Column, right: Column) -> Column:
    """``1000 * a * n / (left * right)``, rounded down, without loss for products of up to 38 digits."""
    exact = lambda count: count.cast("decimal(19,0)")
    top = F.lit(1000).cast("decimal(4,0)") * (exact(a) * exact(n)).cast("decimal(34,0)")
    return F.call_function("div", top, exact(left) * exact(right))


def collocations(docs: DataFrame, least: int = FREQUENT, reported: int = REPORTED) -> DataFrame:
    """The ``reported`` phrases of each ``lang`` whose words attract each other most, with their ``rank`` from 1.

    ``docs`` has ``doc_id``, ``text`` and ``lang``; a null text is empty and a null language is ``und``.
    Sentence marks and line ends part phrases. A phrase that occurs ``a`` times among ``n`` words is cut in two
    parts that occur ``l`` and ``r`` times; ``score`` is the least ``1000 * a * n / (l * r)``, rounded
    down, over all cuts. A phrase that never occurs outside one longer phrase is left out for it.
    """
    spark = docs.sparkSession
    folder = new_run_dir(spark, "collocations")
    frequent_phrases(docs, least).write.parquet(f"{folder}/frequent")
    frequent = spark.read.parquet(f"{folder}/frequent")
    words = frequent.filter("phrase != ''").withColumn("words", F.split("phrase", " "))
    candidates = words.filter(F.size("words") > 1)
    # If a phrase occurs only within a longer one, then so it does within one that is longer by a single word.
    shorter = [F.array_join(F.expr(f"slice(words, {start}, size(words) - 1)"), " ") for start in (1, 2)]
    longer = candidates.filter(F.size("words") > 2).select("lang", F.explode(F.array(*shorter)).alias("phrase"), F.col("count").alias("above"))
    longer = longer.groupBy("lang", "phrase").agg(F.max("above").alias("above"))
    kept = candidates.join(longer, ["lang", "phrase"], "left").filter("above IS NULL OR above < count")
    cuts = kept.select("lang", "phrase", F.col("count").alias("a"), "words", F.explode(F.expr("sequence(1, size(words) - 1)")).alias("cut"))
    cuts = cuts.select(
        "lang", "phrase", "a", "cut",
        F.array_join(F.expr("slice(words, 1, cut)"), " ").alias("left"),
        F.array_join(F.expr("slice(words, cut + 1, size(words))"), " ").alias("right"),
    )
    single = words.select("lang", "phrase", "count")
    cuts = cuts.join(single.select("lang", F.col("phrase").alias("left"), F.col("count").alias("l")), ["lang", "left"])
    cuts = cuts.join(single.select("lang", F.col("phrase").alias("right"), F.col("count").alias("r")), ["lang", "right"])
    cuts = cuts.join(frequent.filter("phrase = ''").select("lang", F.col("count").alias("n")), "lang")
    cuts = cuts.withColumn("score", score(F.col("a"), F.col("n"), F.col("l"), F.col("r")))
    best = cuts.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "cut", "l", "r")).alias("best"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = best.select("lang", "phrase", "a", "best.l", "best.r", "n", "best.score").withColumn("rank", F.row_number().over(order).cast("long"))
    return ranked.filter(F.col("rank") <= reported).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
