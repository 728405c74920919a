"""Byte-level BPE over whole batches: split texts with array operations, encode each distinct piece once.

A byte-level BPE tokenizer first splits a text into pre-tokens and encodes each
one on its own, so the ids of a text are those of its pre-tokens in a row. The
split is found for a whole batch at once; only pre-tokens not met before are
given to the tokenizer.
"""

from __future__ import annotations

import os
from collections.abc import Sequence
from functools import lru_cache

import numpy as np
import pandas as pd

from ledgerline.llm.codepoints import SPACE, SpanHashes, char_classes, gathered, joined

#: The split pattern that such tokenizers declare, for splitting a short piece of text.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Distinct pre-tokens whose ids a Python worker keeps; beyond it, it starts anew.
KEPT = 1_000_000


def split(codes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Start of every pre-token of the texts that begin at ``offsets``, plus the end of the last one."""
    n = len(codes)
    if not n:
        return np.zeros(1, dtype=np.int64)
    kinds = char_classes()[codes]
    begins = np.zeros(n + 1, dtype=bool)
    begins[offsets] = True
    begins[n] = True
    runs = begins.copy()
    runs[1:n] |= kinds[1:] != kinds[:-1]
    starts = runs.copy()
    # The last white-space character before a word stands alone, or leads the word if it is a plain space.
    after = np.flatnonzero(runs[1:n] & ~begins[1:n] & (kinds[1:] != SPACE) & (kinds[:-1] == SPACE)) + 1
    starts[after - 1] = True
    starts[after[codes[after - 1] == 32]] = False
    _contractions(codes, begins, runs, starts)
    return np.flatnonzero(starts)


def _contractions(codes: np.ndarray, begins: np.ndarray, runs: np.ndarray, starts: np.ndarray) -> None:
    """Endings such as 's and 'll are pre-tokens of their own when an apostrophe opens them."""
    n = len(codes)
    marks = np.flatnonzero((codes == 39) & starts[:n] & runs[:n])
    if not len(marks):
        return
    padded = np.concatenate([codes, np.zeros(3, dtype=codes.dtype)])
    closed = np.concatenate([begins, np.ones(3, dtype=bool)])
    one, two = padded[marks + 1], padded[marks + 2]
    in_text, long_in_text = ~closed[marks + 1], ~closed[marks + 1] & ~closed[marks + 2]
    short = in_text & np.isin(one, [ord(c) for c in "stmd"])
    pairs = np.zeros(len(marks), dtype=bool)
    for a, b in ("re", "ve", "ll"):
        pairs |= (one == ord(a)) & (two == ord(b))
    pairs &= long_in_text
    found, ends = marks[short | pairs], (marks + np.where(short, 2, 3))[short | pairs]
    starts[found + 1] = False
    starts[ends] = True


@lru_cache(maxsize=2)
def encoder(path: str) -> "Encoder":
    """The worker's encoder for one tokenizer file."""
    return Encoder(path)


class Encoder:
    """Encodes texts with the tokenizer of one file, remembering the ids of pre-tokens."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.encode_special_tokens = True
        self._forget()

    def _forget(self) -> None:
        self._known: dict[int, int] = {}
        self._ids, self._starts, self._sizes = np.zeros(0, np.uint32), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def _slots(self, whole: str, hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Where the ids of each pre-token lie; new pre-tokens are encoded."""
        which, distinct = pd.factorize(hashes)
        if len(self._known) + len(distinct) > KEPT:
            self._forget()
        keys = distinct.tolist()
        slots = np.array([self._known.get(k, -1) for k in keys], dtype=np.int64)
        new = np.flatnonzero(slots < 0)
        if len(new):
            first = np.zeros(len(distinct), dtype=np.int64)
            first[which[::-1]] = np.arange(len(which) - 1, -1, -1)
            at = first[new]
            pieces = [whole[a:b] for a, b in zip(starts[at].tolist(), ends[at].tolist())]
            ids = [x.ids for x in self._tokenizer.encode_batch_fast(pieces, add_special_tokens=False)]
            sizes = np.array([len(x) for x in ids], dtype=np.int64)
            slots[new] = len(self._sizes) + np.arange(len(new))
            self._known.update(zip((keys[i] for i in new.tolist()), slots[new].tolist()))
            self._starts = np.concatenate([self._starts, len(self._ids) + np.cumsum(sizes) - sizes])
            self._sizes = np.concatenate([self._sizes, sizes])
            self._ids = np.concatenate([self._ids, np.array([i for x in ids for i in x], dtype=np.uint32)])
        return slots[which]

    def pretokens(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Offsets of the texts, starts of their pre-tokens with the end, and the slot and id count of each."""
        whole, codes, offsets = joined(texts)
        bounds = split(codes, offsets)
        starts, ends = bounds[:-1], bounds[1:]
        slots = self._slots(whole, SpanHashes(codes).of(starts, ends), starts, ends) if len(starts) else starts
        return offsets, bounds, slots, self._sizes[slots] if len(slots) else slots

    def encode(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and the position in them at which each text starts, plus the end."""
        offsets, bounds, slots, sizes = self.pretokens(texts)
        before = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)
        ids = self._ids[gathered(self._starts[slots], sizes)] if len(slots) else np.zeros(0, np.uint32)
        return ids, before[np.searchsorted(bounds, offsets)]

    def counts(self, pieces: Sequence[str]) -> list[int]:
        """Number of ids of each pre-token given as text."""
        return [len(x.ids) for x in self._tokenizer.encode_batch_fast(list(pieces), add_special_tokens=False)]
