"""Approximate nearest neighbours by robust-pruned graphs.

The vectors are dealt to shards of bounded size. Each shard builds a directed
graph: a greedy search from a central vector proposes neighbours for every vector,
and pruning with relaxed distances keeps near ones that lie in different
directions. Every query runs a beam search on each shard, and the best of all
shards are its neighbours. Searches of many vectors advance together, step by step.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Distinct vectors in a shard, on average.
SHARD_ROWS = 4096
DEGREE, BEAM, RELAXED = 24, 48, 1.2
#: Vectors searched together.
TOGETHER = 512


def _distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Squared distances between ``left`` (n, d) and ``right`` (n, k, d)."""
    products = np.matmul(right, left[:, :, None])[:, :, 0]
    return np.einsum("nkd,nkd->nk", right, right) + np.einsum("nd,nd->n", left, left)[:, None] - 2 * products


class Graph:
    """A directed graph over the rows of ``vectors``, for beam search."""

    def __init__(self, vectors: np.ndarray, degree: int = DEGREE, beam: int = BEAM, seed: int = 5):
        self.vectors, self.degree, self.beam = vectors, min(degree, max(len(vectors) - 1, 1)), beam
        random = np.random.default_rng(seed)
        self.edges = random.integers(0, len(vectors), (len(vectors), self.degree))
        centre = vectors.mean(axis=0)
        self.entry = int(((vectors - centre) ** 2).sum(axis=1).argmin())
        for relaxed in (1.0, RELAXED) if len(vectors) > 1 else ():
            order = random.permutation(len(vectors))
            for k in range(0, len(order), TOGETHER):
                self._insert(order[k : k + TOGETHER], relaxed)

    def search(self, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``beam`` nearest rows met by a greedy search for each query, nearest first, with squared distances.

        Places that no row fills hold the number of rows, at an infinite distance.
        """
        count, rows = len(self.vectors), np.arange(len(queries))
        near = np.full((len(queries), beam), count)
        far = np.full((len(queries), beam), np.inf)
        near[:, 0], far[:, 0] = self.entry, ((self.vectors[self.entry] - queries) ** 2).sum(axis=1)
        open_, active = np.zeros_like(near, dtype=bool), rows
        open_[:, 0] = True
        while len(active):
            step = open_[active].argmax(axis=1)
            node = near[active, step]
            open_[active, step] = False
            found = self.edges[node]
            distance = _distances(queries[active], self.vectors[found])
            known = (found[:, :, None] == near[active][:, None, :]).any(axis=2)
            distance[known] = np.inf
            ids = np.concatenate([near[active], found], axis=1)
            all_ = np.concatenate([far[active], distance], axis=1)
            fresh = np.concatenate([open_[active], ~known], axis=1)
            order = np.argsort(all_, axis=1, kind="stable")
            ids, all_, fresh = (np.take_along_axis(x, order, axis=1) for x in (ids, all_, fresh))
            # A row proposed twice in one step stands side by side.
            fresh[:, 1:][ids[:, 1:] == ids[:, :-1]] = False
            all_[:, 1:][ids[:, 1:] == ids[:, :-1]] = np.inf
            ids[~np.isfinite(all_)] = count
            near[active], far[active] = ids[:, :beam], all_[:, :beam]
            open_[active] = fresh[:, :beam] & np.isfinite(all_[:, :beam])
            active = active[open_[active].any(axis=1)]
        order = np.argsort(far, axis=1, kind="stable")
        return np.take_along_axis(near, order, axis=1), np.take_along_axis(far, order, axis=1)

    def _prune(self, rows: np.ndarray, candidates: np.ndarray, relaxed: float) -> np.ndarray:
        """For each row the candidates that no chosen one lies ``relaxed`` times nearer to; a row fills gaps itself."""
        count = len(self.vectors)
        own = candidates == rows[:, None]
        safe = np.where((candidates == count) | own, rows[:, None], candidates)
        points = self.vectors[safe]
        distance = _distances(self.vectors[rows], points)
        distance[(candidates == count) | own] = np.inf
        chosen = np.repeat(rows[:, None], self.degree, axis=1)
        norms = np.einsum("nkd,nkd->nk", points, points)
        between = norms[:, :, None] + norms[:, None, :] - 2 * np.matmul(points, points.transpose(0, 2, 1))
        for k in range(self.degree):
            best = distance.argmin(axis=1)
            live = np.isfinite(distance[np.arange(len(rows)), best])
            if not live.any():
                break
            chosen[live, k] = safe[live, best[live]]
            distance[relaxed**2 * between[np.arange(len(rows)), best] <= distance] = np.inf
            distance[np.arange(len(rows)), best] = np.inf
        return chosen

    def _insert(self, rows: np.ndarray, relaxed: float) -> None:
        near, _ = self.search(self.vectors[rows], self.beam)
        self.edges[rows] = self._prune(rows, np.concatenate([near, self.edges[rows]], axis=1), relaxed)
        # Each chosen neighbour is offered the way back; those offered several keep the best by pruning.
        targets, sources = self.edges[rows].ravel(), np.repeat(rows, self.degree)
        keep = targets != sources
        order = np.argsort(targets[keep], kind="stable")
        targets, sources = targets[keep][order], sources[keep][order]
        which, first, counts = np.unique(targets, return_index=True, return_counts=True)
        place = np.arange(len(targets)) - np.repeat(first, counts)
        for lo in range(0, int(counts.max(initial=0)), self.degree):
            offered = np.full((len(which), self.degree), len(self.vectors))
            now = (place >= lo) & (place < lo + self.degree)
            offered[np.repeat(np.arange(len(which)), counts)[now], place[now] - lo] = sources[now]
            some = (offered < len(self.vectors)).any(axis=1)
            self.edges[which[some]] = self._prune(
                which[some], np.concatenate([self.edges[which[some]], offered[some]], axis=1), relaxed
            )


def usable(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``embedding`` as doubles, of the vectors that have a direction and only finite components."""
    components = F.col("embedding").cast("array<double>")
    finite = F.forall(components, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.filter("vec_id IS NOT NULL AND embedding IS NOT NULL").select("vec_id", components.alias("embedding"))
    return rows.filter(finite & F.exists("embedding", lambda x: x != 0))


def nearest(vectors: DataFrame, queries: DataFrame, neighbours: int = 10, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """The nearest ``vectors`` of each of the ``queries`` by Euclidean distance, but for the query's own row.

    Both tables have ``vec_id`` and ``embedding``, and their usable vectors must
    have one length. The result has ``query_id``, ``rank`` from 1, ``vec_id`` and
    ``score``, the distance; ties go to the smaller id. Copies of a vector are one
    node of a graph, which stands for its smallest ids, as many as a query can need.
    """
    rows = usable(vectors).distinct()
    copies = Window.partitionBy("copy", "copy2").orderBy("vec_id")
    placed = (
        rows.select("*", F.xxhash64("embedding").alias("copy"), F.hash("embedding").alias("copy2"))
        .withColumn("place", F.row_number().over(copies))
        .filter(F.col("place") <= neighbours + 1)
    )
    shards = max(1, round(rows.count() / shard_rows))
    members = placed.select(F.pmod("copy", F.lit(shards)).cast("int").alias("shard"), "vec_id", "embedding")
    asked = usable(queries).distinct().select(F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"), "vec_id", "embedding")

    def search(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        found = list(_search_shard(left, right, neighbours)) if len(left) and len(right) else []
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    found = members.groupBy("shard").cogroup(asked.groupBy("shard")).applyInPandas(search, "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (
        found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= neighbours)
        .select("query_id", "rank", "vec_id", "score")
    )


def _search_shard(members: pd.DataFrame, asked: pd.DataFrame, neighbours: int) -> Iterator[pd.DataFrame]:
    """The best candidates of one shard for each query, with exact distances."""
    exact = np.stack(members["embedding"].to_numpy())
    ids = members["vec_id"].to_numpy()
    nodes, node_of = np.unique(exact, axis=0, return_inverse=True)
    node_of = node_of.ravel()
    order = np.lexsort((ids, node_of))
    sizes = np.bincount(node_of, minlength=len(nodes))
    first = np.cumsum(sizes) - sizes
    graph = Graph(nodes.astype(np.float32))
    beam = max(2 * BEAM, neighbours + 1)
    for k in range(0, len(asked), TOGETHER):
        part = asked.iloc[k : k + TOGETHER]
        queries = np.stack(part["embedding"].to_numpy())
        near, _ = graph.search(queries.astype(np.float32), beam)
        row, column = np.nonzero(near < len(nodes))
        node = near[row, column]
        take = sizes[node]
        at = np.repeat(first[node] - (np.cumsum(take) - take), take) + np.arange(take.sum())
        query, member = np.repeat(row, take), order[at]
        score = np.sqrt(((exact[member] - queries[query]) ** 2).sum(axis=1))
        out = pd.DataFrame({"query_id": part["vec_id"].to_numpy()[query], "vec_id": ids[member], "score": score})
        out = out[out["query_id"] != out["vec_id"]].sort_values(["query_id", "score", "vec_id"])
        yield out.groupby("query_id").head(neighbours)
