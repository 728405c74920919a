"""Packing documents into fixed-length token sequences by cutting-stock column generation.

Documents are encoded and cut into full sequences plus one shorter rest each.
How the rests share sequences is a cutting-stock problem over the histogram of
their lengths, whose size depends on the sequence length and not on the corpus:
a linear program chooses how often to use each pattern of lengths, and a
knapsack by dynamic programming finds the next pattern worth adding. Patterns
are used a whole number of times; what rounding leaves over is fitted greedily.
Each piece then takes the place in a pattern that its rank among the pieces of
its length names, by joins and windows over piece rows without text.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.codepoints import batches
from ledgerline.llm.pretokens import encoder
from ledgerline.session import new_run_dir

PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"
_PIECES = pa.schema([(c.split()[0], pa.int64()) for c in PIECES.split(", ")])
#: Groups in which the pieces of one length are ranked side by side.
RANK_GROUPS = 1024


def token_pieces(docs: DataFrame, tokenizer_path: str, size: int = 2048, end_id: int = 1) -> DataFrame:
    """The pieces of at most ``size`` ids of every document: where each starts, and a checksum of its ids.

    ``docs`` has ``doc_id`` and ``text``. A document's ids end with ``end_id``, so
    a document of null or empty text is one piece of one id. The CRC-32 is taken
    over the ids as little-endian unsigned 32-bit integers.
    """

    def encode(frames: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode_texts = encoder(tokenizer_path).encode
        for frame in frames:
            texts, keys = frame["text"].fill_null("").to_pylist(), frame["doc_id"].to_pylist()
            for lo, hi in batches(texts):
                ids, offsets = encode_texts(texts[lo:hi])
                rows = []
                for key, a, b in zip(keys[lo:hi], offsets[:-1].tolist(), offsets[1:].tolist()):
                    own = np.append(ids[a:b], end_id).astype("<u4")
                    for at in range(0, len(own), size):
                        piece = own[at : at + size]
                        rows.append((key, at, len(piece), zlib.crc32(piece.tobytes()), len(own)))
                yield pa.RecordBatch.from_arrays([pa.array(column, pa.int64()) for column in zip(*rows)], schema=_PIECES)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, PIECES)


def best_pattern(values: np.ndarray, widths: np.ndarray, capacity: int) -> tuple[float, np.ndarray]:
    """The most valuable multiset of widths that fits the capacity, by dynamic programming."""
    best = np.zeros(capacity + 1)
    choice = np.full(capacity + 1, -1)
    ordered = np.argsort(widths, kind="stable")
    sizes, worth = widths[ordered], values[ordered]
    fitting = np.searchsorted(sizes, np.arange(capacity + 1), side="right")
    for room in range(1, capacity + 1):
        best[room] = best[room - 1]
        if k := fitting[room]:
            total = best[room - sizes[:k]] + worth[:k]
            if total[i := int(total.argmax())] > best[room] + 1e-12:
                best[room], choice[room] = total[i], ordered[i]
    pattern, room = np.zeros(len(widths)), capacity
    while room > 0:
        if choice[room] < 0:
            room -= 1
        else:
            pattern[choice[room]] += 1
            room -= widths[choice[room]]
    return float(best[capacity]), pattern


def solve_patterns(widths: np.ndarray, demand: np.ndarray, capacity: int, gap: float = 0.003):
    """Patterns and how often to use them, fractional, so that every width is covered as often as demanded.

    A revised simplex over one basic pattern per width. It ends once no pattern is
    worth over 1 + ``gap`` sequences, when the number of sequences is within that
    share of the least possible.
    """
    fits = capacity // widths
    basis = np.diag(fits.astype(float))
    inverse = np.diag(1.0 / fits)
    amounts = demand / fits
    for _ in range(50 * len(widths) + 100):
        value, pattern = best_pattern(inverse.sum(axis=0), widths, capacity)
        if value <= 1 + gap:
            break
        step = inverse @ pattern
        ratios = np.where(step > 1e-9, amounts / np.where(step > 1e-9, step, 1), np.inf)
        out = int(ratios.argmin())
        amounts = np.maximum(amounts - ratios[out] * step, 0)
        amounts[out] = ratios[out]
        inverse[out] /= step[out]
        factors = step.copy()
        factors[out] = 0
        inverse -= np.outer(factors, inverse[out])
        basis[:, out] = pattern
    return basis.T.astype(int), amounts


def plan_sequences(histogram: dict[int, int], capacity: int) -> list[tuple[int, dict[int, int]]]:
    """How many sequences to fill with each pattern {width: pieces}, so that every piece has a place."""
    if not histogram:
        return []
    widths = np.array(sorted(histogram))
    left = np.array([histogram[w] for w in widths.tolist()])
    patterns, amounts = solve_patterns(widths, left.astype(float), capacity)
    plan = []
    for pattern, amount in zip(patterns, np.floor(amounts + 1e-6).astype(int).tolist()):
        used = np.flatnonzero(pattern)
        amount = min(amount, int((left[used] // pattern[used]).min())) if len(used) else 0
        if amount > 0:
            left[used] -= amount * pattern[used]
            plan.append((amount, {int(widths[i]): int(pattern[i]) for i in used}))
    while left.any():
        room, pattern = capacity, {}
        for i in range(len(widths) - 1, -1, -1):
            if take := min(int(left[i]), room // int(widths[i])):
                pattern[int(widths[i])] = take
                room -= take * int(widths[i])
        times = min(int(left[np.searchsorted(widths, w)]) // n for w, n in pattern.items())
        for w, n in pattern.items():
            left[np.searchsorted(widths, w)] -= times * n
        plan.append((times, pattern))
    return plan


def ranked(pieces: DataFrame) -> DataFrame:
    """Number the pieces of each ``width`` from 0 in ``rank``; a very common width is ranked in many groups."""
    group = F.pmod(F.xxhash64("doc_id", "start"), F.lit(RANK_GROUPS)).alias("rank_group")
    pieces = pieces.select("*", group)
    counts = pieces.groupBy("width", "rank_group").count()
    before = Window.partitionBy("width").orderBy("rank_group").rowsBetween(Window.unboundedPreceding, -1)
    bases = counts.select("width", "rank_group", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("base"))
    within = Window.partitionBy("width", "rank_group").orderBy("doc_id", "start", "ids_crc32")
    return (
        pieces.withColumn("rank", F.row_number().over(within) - 1)
        .join(bases, ["width", "rank_group"])
        .withColumn("rank", F.col("rank") + F.col("base"))
        .drop("base", "rank_group")
    )


def pack(docs: DataFrame, tokenizer_path: str, size: int = 2048, step: int = 8) -> DataFrame:
    """Every piece of ``docs`` with its ``sequence_id`` and its ``offset`` in that sequence.

    The pieces of a sequence lie one after the other from offset 0 and hold at most
    ``size`` ids together. ``step`` is the width of the length histogram's bins: a
    piece takes up to ``step`` - 1 places more in the plan than it has ids. Repeated
    rows are packed as often as they occur. An empty table gives no pieces.
    """
    spark = docs.sparkSession
    folder = new_run_dir(spark, "packing")
    token_pieces(docs, tokenizer_path, size).write.parquet(folder)
    pieces = spark.read.parquet(folder).withColumn("width", F.ceil(F.col("length") / step))
    capacity = size // step
    histogram = {r["width"]: r["count"] for r in pieces.groupBy("width").count().collect()}
    places, sequence = [], 0
    for number, (times, pattern) in enumerate(plan_sequences(histogram, capacity)):
        for width, count in pattern.items():
            places.append((width, count, sequence, times * count))
        sequence += times
    frame = pd.DataFrame(places, columns=["width", "each", "first_sequence", "taken"], dtype="int64")
    frame["until"] = frame.groupby("width")["taken"].cumsum()
    frame["since"] = frame["until"] - frame["taken"]
    slots = spark.createDataFrame(frame, "width long, each long, first_sequence long, taken long, until long, since long")
    inside = (F.col("rank") >= F.col("since")) & (F.col("rank") < F.col("until"))
    placed = (
        ranked(pieces)
        .join(F.broadcast(slots.withColumnRenamed("width", "slot_width")), (F.col("width") == F.col("slot_width")) & inside)
        .withColumn("sequence_id", F.col("first_sequence") + F.floor((F.col("rank") - F.col("since")) / F.col("each")))
    )
    order = Window.partitionBy("sequence_id").orderBy(F.desc("length"), "doc_id", "start", "rank")
    before = F.sum("length").over(order.rowsBetween(Window.unboundedPreceding, -1))
    return placed.select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id",
        F.coalesce(before, F.lit(0)).cast("long").alias("offset"),
    )
