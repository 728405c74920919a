"""Finding benchmark items inside training documents, small edits included.

By the q-gram lemma, a region of a document within e edits of an item of m
characters shares at least m + 1 - q - q * e of its q-grams, and their positions lie on
neighbouring diagonals (document position minus item position). Shared q-grams
are counted in overlapping bands of diagonals; only bands that reach the bound
are aligned, in a band as wide as the edit budget.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.codepoints import LETTER, NUMBER, SpanHashes, batches, char_classes, gathered, joined

Q = 9
#: Edits allowed, as a share of a passage's letters and digits.
EDIT_SHARE = 0.08
#: A longer item is searched in passages of about this many letters and digits, so that a leaked part is found.
PASSAGE = 200
#: Items with fewer letters and digits turn up by chance and are not searched.
LEAST = 40
#: Letters of benchmark text searched in one pass over the documents; a larger benchmark takes several passes.
PASS_CHARS = 4_000_000
_BITS = 24
LEAKS = "array<struct<item_id:long,start:long,end:long,edits:int>>"


def _plain(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Letters and digits of the lower-cased texts, their places in the joined texts, and both sets of offsets."""
    lowered = [low if len(low := t.lower()) == len(t) else "".join(c.lower()[0] for c in t) for t in texts]
    _, codes, offsets = joined(lowered)
    kinds = char_classes()[codes]
    places = np.flatnonzero((kinds == LETTER) | (kinds == NUMBER))
    return codes[places], places, np.searchsorted(places, offsets), offsets


def edits_within(passage: np.ndarray, region: np.ndarray, budget: int) -> tuple[int, int, int] | None:
    """Fewest edits that turn some part of ``region`` into ``passage``, with the part's start and end.

    The region starts ``budget`` before the earliest possible start, so only cells
    on its first ``len(region) - len(passage) + 1`` diagonals, give or take the
    budget, are filled. None if more than ``budget`` edits are needed.
    """
    m, n = len(passage), len(region)
    exact = region.tobytes().find(passage.tobytes())
    if exact >= 0 and exact % region.itemsize == 0:
        return 0, exact // region.itemsize, exact // region.itemsize + m
    width = max(n - m, 0) + budget + 1
    shift = np.arange(-budget, width)
    far = m + n
    cost = np.where((shift >= 0) & (shift <= n), 0, far)
    start = shift.copy()
    for i in range(1, m + 1):
        at = shift + i
        inside = (at >= 1) & (at <= n)
        same = np.zeros(len(shift), dtype=bool)
        same[inside] = region[at[inside] - 1] == passage[i - 1]
        best, origin = np.where(inside, cost + ~same, far), start
        above = np.append(cost[1:], far) + 1
        up = above < best
        best, origin = np.where(up, above, best), np.where(up, np.append(start[1:], 0), origin)
        best = np.where((at >= 0) & (at <= n), best, far)
        ramp = best - np.arange(len(shift))
        lowest = np.minimum.accumulate(ramp)
        source = np.maximum.accumulate(np.where(ramp == lowest, np.arange(len(shift)), 0))
        cost, start = lowest + np.arange(len(shift)), origin[source]
        if cost.min() > budget:
            return None
    end = int(cost.argmin())
    return int(cost[end]), int(start[end]), int(shift[end]) + m


class Benchmark:
    """An index of the q-grams of benchmark passages."""

    def __init__(self, items: list[tuple[int, str]]):
        self.ids, self.passages = [], []
        for item_id, text in items:
            letters = _plain([text or ""])[0]
            if len(letters) >= LEAST:
                parts = np.array_split(letters, max(1, len(letters) // PASSAGE))
                self.ids += [item_id] * len(parts)
                self.passages += parts
        self.budgets = np.array([int(EDIT_SHARE * len(p)) for p in self.passages], dtype=np.int64)
        lengths = np.array([len(p) for p in self.passages], dtype=np.int64)
        self.bounds = np.maximum(lengths + 1 - Q - Q * self.budgets, 1)
        #: Twice the largest budget, so that neighbouring bands share the diagonals of any one match.
        self.band = 2 * int(self.budgets.max(initial=0)) + 1
        hashes = [SpanHashes(p).of(np.arange(len(p) - Q + 1), np.arange(Q, len(p) + 1)) for p in self.passages]
        self.grams = np.concatenate(hashes) if hashes else np.zeros(0, np.uint64)
        counts = lengths - Q + 1
        order = np.argsort(self.grams, kind="stable")
        self.grams = self.grams[order]
        self.owner = np.repeat(np.arange(len(counts)), counts)[order]
        self.place = gathered(np.zeros(len(counts), np.int64), counts)[order] if len(counts) else counts
        self.seen = np.zeros(1 << _BITS, dtype=bool)
        self.seen[self.grams >> np.uint64(64 - _BITS)] = True

    def leaks(self, texts: list[str]) -> list[list[dict]]:
        """For each text, its leaked passages: item, range of characters, and edits."""
        found: list[list[dict]] = [[] for _ in texts]
        letters, places, bounds, offsets = _plain(texts)
        if len(letters) < Q or not len(self.grams):
            return found
        starts = np.arange(len(letters) - Q + 1)
        hashes = SpanHashes(letters).of(starts, starts + Q)
        at = np.flatnonzero(self.seen[hashes >> np.uint64(64 - _BITS)])
        low = np.searchsorted(self.grams, hashes[at], side="left")
        many = np.searchsorted(self.grams, hashes[at], side="right") - low
        hits, place = gathered(low, many), np.repeat(at, many)
        # A band belongs to one text: q-grams that cross into the next text are few and only add candidates.
        diagonal = place - self.place[hits] + len(letters)
        owner, half = self.owner[hits], self.band
        span = 2 * len(letters) // half + 3
        bands = np.concatenate([owner * span + diagonal // half, owner * span + diagonal // half + 1])
        keys, counts = np.unique(bands, return_counts=True)
        enough = counts >= self.bounds[keys // span]
        done: set[tuple[int, int]] = set()
        for key in keys[enough].tolist():
            which, band = divmod(key, span)
            passage, budget = self.passages[which], int(self.budgets[which])
            first = max(0, (band - 1) * half - len(letters) - budget)
            last = min(len(letters), (band + 1) * half - len(letters) + len(passage) + budget)
            for text in range(*np.clip(np.searchsorted(bounds, [first, last], side="right") - [1, 0], 0, len(texts)).tolist()):
                a, b = max(first, int(bounds[text])), min(last, int(bounds[text + 1]))
                if b - a < len(passage) - budget or (match := edits_within(passage, letters[a:b], budget)) is None:
                    continue
                edits, start, end = match
                if (which, a + start) not in done and end > start:
                    done.add((which, a + start))
                    begin, stop = (int(places[i] - offsets[text]) for i in (a + start, a + end - 1))
                    found[text].append({"item_id": self.ids[which], "start": begin, "end": stop + 1, "edits": edits})
        return found


def _passes(benchmark: DataFrame) -> list[list[tuple[int, str]]]:
    """The benchmark's items in groups of at most about ``PASS_CHARS`` characters, each fetched on its own."""
    items = benchmark.filter("item_id IS NOT NULL AND text IS NOT NULL").select("item_id", "text")
    total = items.agg(F.sum(F.length("text"))).first()[0] or 0
    groups = total // PASS_CHARS + 1
    group = F.pmod(F.xxhash64("item_id"), F.lit(groups))
    return [sorted({(r["item_id"], r["text"]) for r in items.filter(group == g).toLocalIterator()}) for g in range(groups)]


def _leaks(text: Column, items: list[tuple[int, str]]) -> Column:
    @F.pandas_udf(LEAKS)
    def search(texts: pd.Series) -> pd.Series:
        index, values = _index(tuple(items)), texts.fillna("").tolist()
        return pd.Series([found for lo, hi in batches(values) for found in index.leaks(values[lo:hi])])

    return search(text)


_INDEXES: dict[tuple, Benchmark] = {}


def _index(items: tuple) -> Benchmark:
    """The index of these items, built once in each Python worker."""
    if items not in _INDEXES:
        _INDEXES.clear()
        _INDEXES[items] = Benchmark(list(items))
    return _INDEXES[items]


def leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per benchmark passage found in a document: ``doc_id``, ``item_id``, the range of characters and edits.

    Case, spaces and punctuation are ignored. Null and empty texts hold no leak, and
    null items, as well as those under ``LEAST`` letters and digits, are not searched.
    """
    found = None
    for items in _passes(benchmark):
        part = docs.select("doc_id", F.explode(_leaks(F.col("text"), items)).alias("leak")).select("doc_id", "leak.*")
        found = part if found is None else found.unionByName(part)
    return found


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents in which no benchmark passage is found, with their columns as they came."""
    for items in _passes(benchmark):
        docs = docs.filter(F.size(_leaks(F.col("text"), items)) == 0)
    return docs
