"""Near-duplicate documents by Order MinHash and banded alignment.

A document's k-mers are its runs of five words, each labelled with how often it
occurred before. A sketch takes the few k-mers with the smallest hashes and keeps
them in text order, so it agrees for texts that share words in the same order.
Documents with a sketch in common are candidates; an alignment of their words
decides. Exact copies are joined first, and two documents that already are in one
class are not aligned again, so a group of thousands costs about one alignment each.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.codepoints import SpanHashes, batches, joined, mixed, word_spans
from ledgerline.operators.components import star_links
from ledgerline.session import new_run_dir

WORDS = 5
#: Least share of words that an alignment leaves as they are.
SIMILARITY = 0.8
SKETCHES, TAKEN = 28, 3
#: How often texts are compared with drawn centres before the rest is compared with all candidates.
TURNS = 1
_LAST = np.uint64(2**64 - 1)


def _words(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all words, lower-cased, and the position in them at which each text starts, plus the end."""
    _, codes, offsets = joined([t.lower() for t in texts])
    starts, ends = word_spans(codes, offsets)
    return SpanHashes(codes).of(starts, ends), np.searchsorted(starts, offsets)


def labelled(kmers: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """The k-mers of several texts, each hashed with how often it occurred before in its own text."""
    own = kmers + owner.astype(np.uint64)
    order = np.argsort(own, kind="stable")
    new = np.ones(len(order), dtype=bool)
    new[1:] = own[order][1:] != own[order][:-1]
    run = np.flatnonzero(new)
    occurrence = np.empty(len(order), dtype=np.uint64)
    occurrence[order] = np.arange(len(order)) - np.repeat(run, np.diff(np.append(run, len(order))))
    return mixed(kmers + occurrence * np.uint64(0x632BE59BD9B4E019))


def sketches(texts: list[str]) -> pd.DataFrame:
    """For each text its number of words, a 128-bit key of them, and its sketches; a text without words has none."""
    words, bounds = _words(texts)
    begin, end = bounds[:-1], bounds[1:]
    whole = SpanHashes(words)
    out = pd.DataFrame({"words": (end - begin).astype(np.int32)})
    out["key1"] = whole.of(begin, end).view(np.int64)
    out["key2"] = SpanHashes(mixed(words + np.uint64(1))).of(begin, end).view(np.int64)
    counts = end - begin - WORDS + 1
    rich = np.flatnonzero(counts >= TAKEN)
    buckets = np.repeat(mixed(out["key1"].to_numpy().view(np.uint64))[:, None], SKETCHES, axis=1) + np.arange(SKETCHES, dtype=np.uint64)
    if len(rich):
        sizes = counts[rich]
        first = np.cumsum(sizes) - sizes
        at = np.repeat(begin[rich] - first, sizes) + np.arange(sizes.sum())
        owner = np.repeat(np.arange(len(rich)), sizes)
        kmers = whole.of(at, at + WORDS)
        kmers = labelled(kmers, owner)
        for s in range(SKETCHES):
            rank = kmers * np.uint64(2 * int(mixed(np.array([s + 1], np.uint64))[0] >> np.uint64(1)) + 1)
            picked = np.empty((len(rich), TAKEN), dtype=np.int64)
            for k in range(TAKEN):
                least = np.minimum.reduceat(rank, first)
                hits = np.flatnonzero(rank == least[owner])
                picked[:, k] = hits[np.searchsorted(hits, first)]
                rank[hits] = _LAST
            chosen = kmers[np.sort(picked, axis=1)]
            value = np.full(len(rich), s + 1, dtype=np.uint64)
            for k in range(TAKEN):
                value = mixed(value * np.uint64(31) + chosen[:, k])
            buckets[rich, s] = value
    out["buckets"] = [b if n else [] for b, n in zip(buckets.view(np.int64), out["words"])]
    return out


def word_edits(a: np.ndarray, b: np.ndarray, budget: int) -> int | None:
    """Fewest words inserted, deleted or replaced to turn ``a`` into ``b``, or None if over ``budget``.

    Keeps, for every diagonal of a band that grows with the edits, how far an
    alignment reaches; equal words are followed many at a time.
    """
    n, m, look = len(a), len(b), 32
    if abs(n - m) > budget:
        return None
    a = np.concatenate([a.astype(np.int64), np.full(look + 1, -1)])
    b = np.concatenate([b.astype(np.int64), np.full(look + 1, -2)])
    ahead = np.arange(look)
    diagonals = np.arange(-budget - 1, budget + 2)
    reach = np.full(len(diagonals), -2 * (n + m) - 9)
    centre, goal = budget + 1, budget + 1 + m - n
    reach[centre] = 0
    for edits in range(budget + 1):
        lo, hi = max(centre - edits, 1), min(centre + edits, len(diagonals) - 2) + 1
        if edits:
            best = np.maximum(np.maximum(reach[lo:hi], reach[lo + 1 : hi + 1]) + 1, reach[lo - 1 : hi - 1])
            reach[lo:hi] = np.minimum(best, np.minimum(n, m - diagonals[lo:hi]))
        moving = np.arange(lo, hi)
        moving = moving[(reach[moving] >= 0) & (reach[moving] + diagonals[moving] >= 0)]
        while len(moving):
            i = reach[moving]
            same = a[np.minimum(i[:, None] + ahead, n + look)] == b[np.minimum((i + diagonals[moving])[:, None] + ahead, m + look)]
            step = np.where(same.all(axis=1), look, same.argmin(axis=1))
            reach[moving] = i + step
            moving = moving[step == look]
        if reach[goal] >= n:
            return edits
    return None


def common_words(a: np.ndarray, b: np.ndarray) -> int:
    """How many words two texts share, in any order; the rest of the longer one takes at least an edit each."""
    words, counts = np.unique(a, return_counts=True)
    others, other_counts = np.unique(b, return_counts=True)
    _, i, j = np.intersect1d(words, others, assume_unique=True, return_indices=True)
    return int(np.minimum(counts[i], other_counts[j]).sum())


def _linked(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs ``a``, ``b`` whose words agree in at least ``SIMILARITY`` of their places."""

    @F.pandas_udf("boolean")
    def similar(left: pd.Series, right: pd.Series) -> pd.Series:
        out = []
        for x, y in zip(left, right):
            a, b = np.frombuffer(x, np.uint32), np.frombuffer(y, np.uint32)
            size = max(len(a), len(b))
            budget = int((1 - SIMILARITY) * size + 1e-9)
            out.append(size - common_words(a, b) <= budget and word_edits(a, b, budget) is not None)
        return pd.Series(out, dtype=bool)

    left = texts.select(F.col("id").alias("a"), F.col("content").alias("left"))
    right = texts.select(F.col("id").alias("b"), F.col("content").alias("right"))
    return pairs.join(left, "a").join(right, "b").filter(similar("left", "right")).select("a", "b")


def _in_several_classes(rows: DataFrame, key: str) -> DataFrame:
    """The ``rows`` whose ``key`` occurs in more than one ``class``."""
    of_key = Window.partitionBy(key)
    span = {"least": F.min("class").over(of_key), "most": F.max("class").over(of_key)}
    return rows.withColumns(span).filter("least < most").drop("least", "most")


def _rare_kmers(texts: DataFrame) -> DataFrame:
    """The rarest k-mers of each text, as many as two texts with 80% of their k-mers in common need to meet in one.

    ``texts`` has ``id``, ``class`` and ``content``. A text may miss a fifth of its k-mers in the other
    one, so of a fifth and one more, one at least is shared. A passage that many texts quote
    brings them together only where it fills most of them.
    """

    @F.pandas_udf("array<long>")
    def kmers(contents: pd.Series) -> pd.Series:
        out = []
        for content in contents:
            words = np.frombuffer(content, np.uint32)
            at = np.arange(max(len(words) - WORDS + 1, 0))
            out.append(labelled(SpanHashes(words).of(at, at + WORDS), np.zeros(len(at))).view(np.int64))
        return pd.Series(out, dtype=object)

    held = texts.select("id", "class", kmers("content").alias("kmers"))
    rows = held.select("id", "class", F.size("kmers").alias("size"), F.explode("kmers").alias("kmer"))
    rows = _in_several_classes(rows.withColumn("texts", F.count("*").over(Window.partitionBy("kmer"))), "kmer")
    # K-mers that only one class has are the rarest of all; they come first and need no row.
    of_text = Window.partitionBy("id")
    rows = rows.withColumn("place", F.col("size") - F.count("*").over(of_text) + F.row_number().over(of_text.orderBy("texts", "kmer")))
    rare = F.col("place") <= F.floor((1 - SIMILARITY) * F.col("size") + 1e-9) + 1
    return rows.filter(rare).select("kmer", "id", "size")


def _nearest_centre(members: DataFrame, key: str) -> DataFrame:
    """Each ``id`` as ``a`` with the ``centre`` that most of its rows name as ``b``."""
    # Dealt by text first, so that both steps need one shuffle.
    near = members.filter("id != centre").select("id", "centre", key).repartition("id").groupBy("id", "centre").agg(F.count(key).alias("count"))
    return near.groupBy("id").agg(F.max_by("centre", F.struct("count", "centre")).alias("b")).select(F.col("id").alias("a"), "b")


def _placed(rows: DataFrame, stars: DataFrame) -> DataFrame:
    """``rows`` with the ``class`` of each text ``id``; one without a link in ``stars`` is its own."""
    return rows.join(stars, rows["id"] == stars["a"], "left").select(*(rows[c] for c in rows.columns), F.coalesce("b", "id").alias("class"))


def _centred(rare: DataFrame, stars: DataFrame, turn: int) -> DataFrame:
    """Pairs of a text and a centre of another class, one for each k-mer that they share, drawn anew in each ``turn``.

    A group's texts have many k-mers, and so many centres. What one centre is too far from, another one reaches, with no more
    rows than the k-mers have. Few texts are then left to compare with all others.
    """
    centre = F.min_by(F.struct("id", "class", "size"), F.xxhash64(F.lit(turn), "kmer", "id"))
    rows = _placed(rare, stars).withColumn("centre", centre.over(Window.partitionBy("kmer")))
    alike = F.least("size", "centre.size") >= SIMILARITY * F.greatest("size", "centre.size") - 1e-9
    rows = rows.filter((F.col("class") != F.col("centre.class")) & alike)
    return rows.select(F.least("id", "centre.id").alias("a"), F.greatest("id", "centre.id").alias("b")).distinct()


def _apart(rare: DataFrame, stars: DataFrame) -> DataFrame:
    """The pairs ``a``, ``b`` that share a rare k-mer, are of like size and still in different classes."""
    placed = _in_several_classes(_placed(rare, stars), "kmer")
    left = placed.select("kmer", F.col("id").alias("a"), F.col("class").alias("x"), F.col("size").alias("m"))
    right = placed.select("kmer", F.col("id").alias("b"), F.col("class").alias("y"), F.col("size").alias("n"))
    alike = (F.col("x") < F.col("y")) & (F.least("m", "n") >= SIMILARITY * F.greatest("m", "n") - 1e-9)
    return left.join(right, "kmer").filter(alike).select("a", "b").distinct()


def duplicate_classes(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``class_id``, the least id among its near duplicates, for every distinct id of ``docs``.

    A class holds the documents that links connect; a link is an alignment that
    keeps at least 80% of the words. It is looked for between each candidate and the centre of its
    group, and between all candidates that share 80% of their k-mers. Letter case and punctuation don't count. A
    null text or one without words is alone in its class. Shorter texts than seven words match
    only if all their words are equal. Documents without an id are left out. If an
    id occurs with several texts, its class joins those of all of them.
    """
    spark = docs.sparkSession
    folder = new_run_dir(spark, "near_duplicates")

    def stored(name: str, table: DataFrame) -> DataFrame:
        table.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    @F.pandas_udf("words int, key1 long, key2 long, buckets array<long>")
    def sketch(texts: pd.Series) -> pd.DataFrame:
        values = texts.fillna("").tolist()
        parts = [sketches(values[lo:hi]) for lo, hi in batches(values)]
        return pd.concat(parts) if parts else sketches([])

    @F.pandas_udf("binary")
    def content(texts: pd.Series) -> pd.Series:
        out = []
        for lo, hi in batches(values := texts.tolist()):
            words, bounds = _words(values[lo:hi])
            out += [part.astype(np.uint32).tobytes() for part in np.split(words, bounds[1:-1])]
        return pd.Series(out, dtype=object)

    docs = docs.filter("doc_id IS NOT NULL").select("doc_id", "text")
    all_ = stored("sketches", docs.select("doc_id", sketch("text").alias("s")).select("doc_id", "s.*"))
    worded = all_.filter("words > 0")
    distinct = stored(
        "distinct",
        worded.groupBy("key1", "key2").agg(F.min("doc_id").alias("id"), F.first("words").alias("words"), F.first("buckets").alias("buckets")),
    )
    members = distinct.select(F.explode("buckets").alias("bucket"), "id", "words")
    shared = members.groupBy("bucket").agg(F.min("id").alias("least"), F.max("id").alias("most")).filter("least < most")
    # Buckets take the smallest or the largest id as their centre, by turns, so that one odd document cannot hide a group.
    centre = F.when(F.col("bucket") % 2 == 0, F.col("least")).otherwise(F.col("most")).alias("centre")
    members = stored("members", members.join(shared.select("bucket", centre), "bucket"))
    first = _nearest_centre(members, "bucket")
    ids = members.select("id").distinct()
    texts = stored("texts", docs.join(ids, docs["doc_id"] == ids["id"], "left_semi").groupBy("doc_id").agg(F.min("text").alias("text")).select(F.col("doc_id").alias("id"), content("text").alias("content")))
    links = stored("links", _linked(first, texts))
    stars = star_links(links)
    # What one link each leaves apart: candidates of one bucket whose classes differ.
    open_ = _in_several_classes(_placed(members.select("bucket", "id"), stars), "bucket").select("id", "class").distinct()
    rare = stored("rare", _rare_kmers(texts.join(open_, "id")))
    # The shortest text that has a k-mer is its centre: little besides a shared passage sets it apart from the others.
    shortest = F.min_by("id", F.struct("size", "id")).over(Window.partitionBy("kmer"))
    second = stored("second", _nearest_centre(rare.withColumn("centre", shortest), "kmer"))
    stars = star_links(stars.unionByName(stored("second_links", _linked(second, texts))))
    tried = first.unionByName(second)
    tried = tried.unionByName(tried.select(F.col("b").alias("a"), F.col("a").alias("b")))
    for turn in range(TURNS):
        near = stored(f"near{turn}", _centred(rare, stars, turn).join(tried, ["a", "b"], "left_anti"))
        stars = star_links(stars.unionByName(stored(f"near_links{turn}", _linked(near, texts))))
        tried = tried.unionByName(near).unionByName(near.select(F.col("b").alias("a"), F.col("a").alias("b")))
    rest = stored("rest", _apart(rare, stars).join(tried, ["a", "b"], "left_anti"))
    more = stored("more_links", _linked(rest, texts))
    keys = worded.join(distinct.select("key1", "key2", "id"), ["key1", "key2"]).select("doc_id", "id")
    several = keys.groupBy("doc_id").agg(F.min("id").alias("a"), F.max("id").alias("b")).filter("a < b").select("a", "b")
    stars = star_links(stars.unionByName(more).unionByName(several))
    found = _placed(keys, stars).groupBy("doc_id").agg(F.min("class").alias("class_id"))
    alone = all_.filter("words = 0").select("doc_id").distinct().join(found, "doc_id", "left_anti").select("doc_id", F.col("doc_id").alias("class_id"))
    return found.unionByName(alone)


def one_of_each(docs: DataFrame) -> DataFrame:
    """The first document, by id, of every class, with the columns as they came; rows without an id stay."""
    firsts = duplicate_classes(docs).filter("doc_id != class_id").select(F.col("doc_id").alias("__copy"))
    return docs.join(firsts, docs["doc_id"] == firsts["__copy"], "left_anti")
