"""Toxicity scores from a factorization machine over hashed terms.

A text's terms are its words and the beginnings of longer words, hashed. Besides
a weight for every term, each has a small vector, and the product of two vectors
weighs the two terms together, so that a pair such as an insult with the
mention of a group counts for more than its parts. The model is fitted to a
bounded sample of labelled documents and scores whole texts.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.codepoints import SpanHashes, batches, joined, word_spans

#: Labelled documents that the model is fitted to, at most; picked by a hash of their id.
FITTED_DOCS = 10_000
BITS = 18
PREFIXES = (4, 5, 7)
#: Terms are weighed by how far their rates in the two classes lie apart; closer ones are left out.
RATE_ADDED, LEAST_RATIO = 0.03, 0.3


def terms(texts: Sequence[str]) -> list[np.ndarray]:
    """The distinct hashed terms of each text."""
    out = []
    for lo, hi in batches(texts):
        _, codes, offsets = joined([t.lower() for t in texts[lo:hi]])
        starts, ends = word_spans(codes, offsets)
        hashes = SpanHashes(codes)
        owner = np.searchsorted(offsets, starts, side="right") - 1
        keys = [(owner << BITS) | (hashes.of(starts, ends) >> np.uint64(64 - BITS)).astype(np.int64)]
        for size in PREFIXES:
            long = np.flatnonzero(ends - starts > size)
            prefix = hashes.of(starts[long], starts[long] + size) >> np.uint64(64 - BITS)
            keys.append((owner[long] << BITS) | prefix.astype(np.int64))
        found = np.unique(np.concatenate(keys))
        cuts = np.searchsorted(found, np.arange(1, hi - lo) << BITS)
        out += np.split((found & ((1 << BITS) - 1)).astype(np.int32), cuts)
    return out


class FactorizationMachine:
    """Weights and interaction vectors of terms, each term scaled by how well it tells the classes apart."""

    def __init__(self, factors: int = 4, seed: int = 7):
        self.bias = 0.0
        self.scale = np.zeros(1 << BITS, dtype=np.float32)
        self.weights = np.zeros(1 << BITS, dtype=np.float32)
        self.vectors = np.random.default_rng(seed).normal(0, 0.02, (1 << BITS, factors)).astype(np.float32)

    def _sums(self, rows: list[np.ndarray]):
        """For the terms of several rows: term, value, row sizes, vectors times values, their sums, and raw scores."""
        rows = [kept if len(kept := row[self.scale[row] > 0]) else np.zeros(1, np.int32) for row in rows]
        sizes = np.array([len(row) for row in rows])
        index, at = np.concatenate(rows), np.cumsum(sizes) - sizes
        value = self.scale[index]
        value = value / np.repeat(np.sqrt(np.add.reduceat(value**2, at)) + 1e-9, sizes).astype(np.float32)
        scaled = self.vectors[index] * value[:, None]
        sums = np.add.reduceat(scaled, at)
        pairs = 0.5 * (sums**2 - np.add.reduceat(scaled**2, at)).sum(axis=1)
        raw = self.bias + np.add.reduceat(self.weights[index] * value, at) + pairs
        return index, value, sizes, scaled, sums, np.clip(raw, -30, 30)

    def scores(self, rows: list[np.ndarray]) -> np.ndarray:
        """The probability of the label for each row of terms."""
        return 1 / (1 + np.exp(-self._sums(rows)[-1].astype(float))) if rows else np.zeros(0)

    def _weigh_terms(self, rows: list[np.ndarray], labels: np.ndarray) -> None:
        rates = []
        for label in (0, 1):
            own = [row for row, found in zip(rows, labels) if found == label]
            counts = np.bincount(np.concatenate([*own, np.zeros(0, np.int32)]), minlength=1 << BITS)
            rates.append(counts / max(len(own), 1) + RATE_ADDED)
        ratio = np.abs(np.log(rates[1] / rates[0]))
        self.scale = np.where(ratio >= LEAST_RATIO, ratio, 0).astype(np.float32)
        self.scale[0] = 0  # stands for the terms of rows that have none

    def fit(self, rows: list[np.ndarray], labels: np.ndarray, passes: int = 10, rate: float = 0.2) -> None:
        """Stochastic gradient descent with a step of its own for every weight."""
        self._weigh_terms(rows, labels)
        squares, vector_squares = np.full_like(self.weights, 1e-6), np.full_like(self.vectors, 1e-4)
        self.bias = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
        random = np.random.default_rng(11)
        for _ in range(passes):
            order = random.permutation(len(rows))
            for k in range(0, len(rows), 32):
                part = order[k : k + 32]
                index, value, sizes, scaled, sums, raw = self._sums([rows[i] for i in part])
                error = np.repeat(1 / (1 + np.exp(-raw)) - labels[part], sizes).astype(np.float32) * value
                which, inverse = np.unique(index, return_inverse=True)
                slope = np.bincount(inverse, error, len(which))
                squares[which] += slope**2
                self.weights[which] -= rate * slope / np.sqrt(squares[which])
                slopes = error[:, None] * (np.repeat(sums, sizes, axis=0) - scaled)
                for f in range(slopes.shape[1]):
                    slope = np.bincount(inverse, slopes[:, f], len(which))
                    vector_squares[which, f] += slope**2
                    self.vectors[which, f] -= 0.1 * rate * slope / np.sqrt(vector_squares[which, f])


def fitted(docs: DataFrame, labels: DataFrame) -> FactorizationMachine:
    """A model of ``toxic`` (0 or 1) from ``labels``, fitted to the texts of ``docs`` with the same ``doc_id``.

    Rows without an id, a text or a label are left out; without any, every score is one half.
    """
    sample = (
        labels.filter("doc_id IS NOT NULL AND toxic IS NOT NULL").select("doc_id", "toxic")
        .orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(FITTED_DOCS)
    )

    @F.pandas_udf("array<int>")
    def hashed(texts: pd.Series) -> pd.Series:
        return pd.Series(terms(texts.tolist()))

    rows = docs.filter("text IS NOT NULL").select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    found = rows.select("doc_id", "toxic", hashed("text").alias("terms")).toPandas().sort_values("doc_id", kind="stable")
    model = FactorizationMachine()
    if len(found):
        rows = [np.array(row, dtype=np.int32) for row in found["terms"]]
        model.fit(rows, (found["toxic"].to_numpy() > 0).astype(np.float32))
    return model


def toxicity(text: Column, model: FactorizationMachine) -> Column:
    """The probability, from 0 to 1, that a text is toxic; a null text counts as empty."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        values = texts.fillna("").tolist()
        return pd.Series([s for lo, hi in batches(values) for s in model.scores(terms(values[lo:hi]))], dtype=float)

    return score(text)
