"""Language-model scores of documents from a hierarchical Pitman-Yor model of their words.

Every word is the context of a restaurant whose customers are the words that
follow it, and all these restaurants share one parent, whose customers are their
tables. Customers are seated by Gibbs sampling: in each sweep every dish's customers
leave and are seated anew, given the tables of the sweep before, and the tables are
averaged over the sweeps. A dish with one customer always has one table and needs
no sampling. The parent's share for new words is the probability of any unknown word.

Counts, tables and probabilities of word pairs stay in distributed tables, so they
grow with the text. Texts are read once: each chunk of documents lists its distinct
pairs with the documents they are in, and is joined to the probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.codepoints import SpanHashes, batches, joined, mixed, runs
from ledgerline.session import new_run_dir

DISCOUNT, STRENGTH = 0.75, 1.0
#: Sweeps of the sampler, and how many of them come before the averages.
SWEEPS, SETTLING = 6, 2
#: The token after a document's last word.
END = 1
#: Tokens gathered before a task passes them on, and rows passed on at once.
GATHERED_TOKENS, ROWS = 3_000_000, 100_000

_CHUNKS = pa.schema([("chunk", pa.int64()), ("context", pa.int64()), ("dish", pa.int64()), ("count", pa.int64()), ("places", pa.binary())])
_SCORES = pa.schema([("doc_id", pa.int64()), ("n_tokens", pa.int64()), ("n_known", pa.int64()), ("base_score", pa.float64()), ("score", pa.float64())])


def tokens(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The hashed words of each text followed by its end, and the position of each text's first token, plus the end."""
    _, codes, offsets = joined(texts)
    codes = np.where((codes >= 65) & (codes <= 90), codes + 32, codes)
    starts, ends = runs((codes != 32) & ((codes < 9) | (codes > 13)), offsets)
    words = SpanHashes(codes).of(starts, ends).view(np.int64)
    bounds = np.searchsorted(starts, offsets) + np.arange(len(texts) + 1)
    out = np.full(len(words) + len(texts), END, dtype=np.int64)
    out[np.delete(np.arange(len(out)), bounds[1:] - 1)] = words
    return out, bounds


def _chunk_rows(chunk: int, heads: list[np.ndarray], held: list[np.ndarray], places: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """A row without a context that lists the documents, and one for each distinct pair with the place of each occurrence."""
    head, dish, place = np.concatenate(heads, axis=1), np.concatenate(held), np.concatenate(places)
    # Every text ends with END, which so comes before the first word of the next one.
    context = np.concatenate([[END], dish[:-1]])
    key = mixed(context.view(np.uint64) + mixed(dish.view(np.uint64) + np.uint64(1)))
    order = np.argsort(key)
    key = key[order]
    first = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]]))
    place, chosen = place[order], order[first]
    count = np.add.reduceat(head[3][place], first)
    yield pa.RecordBatch.from_arrays([pa.array([x], t) for x, t in zip((chunk, None, None, None, head.tobytes()), _CHUNKS.types)], schema=_CHUNKS)
    ends = (4 * np.append(first, len(place))).astype(np.int32)
    lists = pa.Array.from_buffers(pa.binary(), len(first), [None, pa.py_buffer(ends), pa.py_buffer(place)])
    columns = [pa.array(x) for x in (np.full(len(first), chunk), context[chosen], dish[chosen], count)]
    rows = pa.RecordBatch.from_arrays([*columns, lists], schema=_CHUNKS)
    for at in range(0, len(first), ROWS):
        yield rows.slice(at, ROWS)


def _chunks(frames: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    chunk = TaskContext.get().partitionId() << 32
    heads, held, places, size, documents = [], [], [], 0, 0
    for frame in frames:
        texts = frame["text"].fill_null("").to_pylist()
        ids = frame["doc_id"].fill_null(0).to_numpy(zero_copy_only=False)
        named = frame["doc_id"].is_valid().to_numpy(zero_copy_only=False)
        taught = frame["taught"].to_numpy(zero_copy_only=False)
        for lo, hi in batches(texts):
            found, bounds = tokens(texts[lo:hi])
            heads.append(np.array([ids[lo:hi], named[lo:hi], np.diff(bounds), taught[lo:hi]], dtype=np.int64))
            held.append(found)
            places.append((np.repeat(np.arange(hi - lo), np.diff(bounds)) + documents).astype(np.uint32))
            size, documents = size + len(found), documents + hi - lo
            if size > GATHERED_TOKENS:
                yield from _chunk_rows(chunk, heads, held, places)
                heads, held, places, size, documents, chunk = [], [], [], 0, 0, chunk + 1
    if heads:
        yield from _chunk_rows(chunk, heads, held, places)


def seated(counts: np.ndarray, prior: np.ndarray, others: np.ndarray, random: np.random.Generator):
    """Seat the customers of many dishes one after another: tables of each dish, and the log weight of the seating.

    ``others`` counts the tables of the restaurant's other dishes. From the sixteenth
    customer on, an eighth more are seated at a time. The weight is what a
    Metropolis-Hastings step needs to accept or refuse the seating.
    """
    tables = np.ones(len(counts))
    weight = np.log((STRENGTH + DISCOUNT * others) * prior)
    live, done = np.arange(len(counts)), 1
    while len(live := live[counts[live] > done]):
        size = np.minimum(max(1, done // 8 if done >= 16 else 1), counts[live] - done)
        new = (STRENGTH + DISCOUNT * (others[live] + tables[live])) * prior[live]
        total = new + done - DISCOUNT * tables[live]
        tables[live] += random.binomial(size, new / total)
        weight[live] += size * np.log(total)
        done += max(1, done // 8 if done >= 16 else 1)
    return tables, weight


def _sweep(sweep: int):
    """One sweep over dishes with several customers, given their parent's probability and their restaurant's tables."""

    def step(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        random = np.random.default_rng([sweep, TaskContext.get().partitionId()])
        for frame in frames:
            old = frame["tables"].to_numpy()
            tables, weight = seated(frame["count"].to_numpy(), frame.pop("prior").to_numpy(), frame.pop("laid").to_numpy() - old, random)
            moved = (sweep == 0) | (np.log(random.random(len(frame))) < weight - frame["weight"])
            frame["tables"], frame["weight"] = np.where(moved, tables, old), np.where(moved, weight, frame["weight"])
            if sweep >= SETTLING:
                frame["mean"] += frame["tables"] / (SWEEPS - SETTLING)
            yield frame

    return step


def _laid(single: DataFrame, state: DataFrame, key: str, tables: str) -> DataFrame:
    """``single`` with ``laid``, all tables of each ``key``: one for each pair seen once, and those of ``state``."""
    more = state.groupBy(key).agg(F.sum(tables).alias("more"))
    return single.join(more, key, "left").withColumn("laid", F.col("once") + F.coalesce("more", F.lit(0.0))).drop("more")


def _parent(words: DataFrame, folder: str) -> DataFrame:
    """``words`` with ``prior``, the probability of each in the parent; words without a table share what is left for new ones."""
    words.write.parquet(folder)
    words = words.sparkSession.read.parquet(folder)
    size = F.round("laid")
    total, kinds, once, twice = words.agg(
        F.coalesce(F.sum("laid"), F.lit(0.0)), F.count_if(F.col("laid") > 0), F.count_if(size == 1), F.count_if(size == 2)
    ).first()
    # The usual estimate of the discount from words with one and two tables.
    discount = min(max(once / max(once + 2 * twice, 1), 0.1), 0.95)
    own = F.when(F.col("laid") > 0, F.col("laid") - discount).otherwise(STRENGTH + discount * kinds)
    return words.withColumn("prior", own / (STRENGTH + total))


def pair_scores(pairs: DataFrame, words: DataFrame, folder: str) -> DataFrame:
    """The log10 probability ``score`` of each ``dish`` after its ``context``, and ``seen``, the dish's count in training.

    ``pairs`` has ``context``, ``dish`` and the training ``count``, which is 0 for pairs to be scored only.
    """
    spark = pairs.sparkSession
    rooms = pairs.groupBy("context").agg(F.sum("count").alias("customers"), F.count_if(F.col("count") == 1).alias("once"))
    rooms.write.parquet(f"{folder}/rooms")
    rooms = spark.read.parquet(f"{folder}/rooms")
    state = pairs.filter("count > 1").withColumns({"tables": F.lit(1.0), "weight": F.lit(0.0), "mean": F.lit(0.0)})
    for sweep in range(SWEEPS):
        parent = _parent(_laid(words, state, "dish", "tables"), f"{folder}/parent{sweep}").select("dish", "prior")
        given = state.join(parent.hint("shuffle_hash"), "dish")
        given = given.join(_laid(rooms, state, "context", "tables").select("context", "laid").hint("shuffle_hash"), "context")
        given.select(*state.columns, "prior", "laid").mapInPandas(_sweep(sweep), state.schema).write.parquet(f"{folder}/sweep{sweep}")
        state = spark.read.parquet(f"{folder}/sweep{sweep}")
    parent = _parent(_laid(words, state, "dish", "mean"), f"{folder}/parent").select("dish", "prior", F.col("count").alias("seen"))
    rooms = _laid(rooms, state, "context", "mean").select("context", "customers", "laid")
    single = pairs.filter("count < 2").select("context", "dish", "count", F.col("count").cast("double").alias("mean"))
    every = single.unionByName(state.select("context", "dish", "count", "mean"))
    every = every.join(parent.hint("shuffle_hash"), "dish").join(rooms.hint("shuffle_hash"), "context")
    own = F.col("count") - DISCOUNT * F.col("mean")
    shared = STRENGTH + DISCOUNT * F.col("laid")
    score = F.log10((own + shared * F.col("prior")) / (STRENGTH + F.col("customers")))
    return every.select("context", "dish", score.alias("score"), "seen")


def score_documents(docs: DataFrame, training: Column) -> DataFrame:
    """Score the text of every document with a model of the texts for which ``training`` holds.

    Returns ``doc_id``, ``n_tokens`` (words and one end), ``n_known`` (those that
    training text has), ``train_tokens``, ``base_score`` (log10 probability by smoothed
    word counts), ``score`` (log10 probability by the model) and ``perplexity``. A null text is
    empty. Rows that repeat an id are scored one by one. Words are known by a 64-bit hash.
    Seating is random, so ``score`` varies a little between runs.
    """
    spark = docs.sparkSession
    folder = new_run_dir(spark, "language_model")

    def stored(name: str, table: DataFrame) -> DataFrame:
        table.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    rows = docs.select("doc_id", "text", F.coalesce(training, F.lit(False)).alias("taught"))
    chunks = stored("chunks", rows.mapInArrow(_chunks, "chunk long, context long, dish long, count long, places binary"))
    listed = chunks.filter("context IS NOT NULL")
    pairs = stored("pairs", listed.groupBy("context", "dish").agg(F.sum("count").alias("count")))
    words = stored("words", pairs.groupBy("dish").agg(F.sum("count").alias("count"), F.count_if(F.col("count") == 1).alias("once")))
    total, distinct = words.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count_if(F.col("count") > 0)).first()

    def finish(table: pa.Table) -> pa.Table:
        top = pc.is_null(table["seen"])
        ids, named, sizes, _ = np.frombuffer(table.filter(top)["places"][0].as_py(), np.int64).reshape(4, -1)
        rest = table.filter(pc.invert(top))
        sums = np.zeros((3, len(ids)))
        for part in rest.to_batches():
            lists, seen = part["places"], part["seen"].to_numpy()
            place = np.frombuffer(b"".join(lists.to_pylist()), np.uint32)
            times = pc.binary_length(lists).to_numpy() // 4
            base = np.log10((seen + 0.1) / (total + 0.1 * (distinct + 1)))
            for sum_, value in zip(sums, (seen > 0, base, part["score"].to_numpy())):
                sum_ += np.bincount(place, np.repeat(value.astype(float), times), len(ids))
        known = np.round(sums[0]).astype(np.int64)
        return pa.Table.from_arrays([pa.array(ids, mask=named == 0), *map(pa.array, (sizes, known, sums[1], sums[2]))], schema=_SCORES)

    scores = pair_scores(pairs, words, folder)
    found = listed.select("chunk", "context", "dish", "places").join(scores.hint("shuffle_hash"), ["context", "dish"])
    heads = chunks.filter("context IS NULL").select("chunk", F.lit(None).cast("double").alias("score"), F.lit(None).cast("long").alias("seen"), "places")
    columns = "doc_id long, n_tokens long, n_known long, base_score double, score double"
    scored = found.select("chunk", "score", "seen", "places").unionByName(heads).groupBy("chunk").applyInArrow(finish, columns)
    return scored.select(
        "doc_id", "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"), "base_score", "score",
        F.pow(F.lit(10.0), -F.col("score") / F.col("n_tokens")).alias("perplexity"),
    )
