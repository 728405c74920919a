"""Texts as arrays of code points, with a hash of any span in constant time.

Operators that look at every character of a corpus work on a few large arrays
per batch instead of one Python object per word.
"""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np

#: Characters handled at once; bounds the memory of a task. One longer text is handled alone.
BATCH_CHARS = 1_000_000

OTHER, LETTER, NUMBER, SPACE = 0, 1, 2, 3
#: The code points of Unicode's White_Space property.
WHITE_SPACE = (9, 10, 11, 12, 13, 32, 133, 160, 5760, *range(8192, 8203), 8232, 8233, 8239, 8287, 12288)

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))


@lru_cache(maxsize=1)
def char_classes() -> np.ndarray:
    """The class of every code point: letter, number, white space or other."""
    table = np.zeros(sys.maxunicode + 1, dtype=np.uint8)
    initial = {"L": LETTER, "N": NUMBER}
    for code in range(sys.maxunicode + 1):
        table[code] = initial.get(unicodedata.category(chr(code))[0], OTHER)
    table[list(WHITE_SPACE)] = SPACE
    return table


def batches(texts: Sequence[str], limit: int = BATCH_CHARS) -> Iterator[tuple[int, int]]:
    """Ranges of texts that together hold at most ``limit`` characters, or one longer text."""
    start = chars = 0
    for i, text in enumerate(texts):
        if chars and chars + len(text) > limit:
            yield start, i
            start, chars = i, 0
        chars += len(text)
    if start < len(texts):
        yield start, len(texts)


def joined(texts: Sequence[str]) -> tuple[str, np.ndarray, np.ndarray]:
    """The texts as one string, its code points, and the offset of each text and of the end."""
    whole = "".join(texts)
    codes = np.frombuffer(whole.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    offsets = np.zeros(len(texts) + 1, dtype=np.int64)
    np.cumsum([len(t) for t in texts], out=offsets[1:])
    return whole, codes, offsets


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = (np.full(size, x, dtype=np.uint64) for x in (_BASE, _INVERSE))
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


class SpanHashes:
    """64-bit hashes of spans of one array of codes; equal spans have equal hashes."""

    def __init__(self, codes: np.ndarray):
        size = 1 << max(20, len(codes).bit_length())
        up, self._down = _powers(size)
        self._sums = np.zeros(len(codes) + 1, dtype=np.uint64)
        np.cumsum((codes.astype(np.uint64) + np.uint64(1)) * up[: len(codes)], out=self._sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        value = (self._sums[ends] - self._sums[starts]) * self._down[starts]
        return mixed(value)


def mixed(value: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    value = value ^ (value >> np.uint64(30))
    value = value * np.uint64(0xBF58476D1CE4E5B9)
    value = value ^ (value >> np.uint64(27))
    value = value * np.uint64(0x94D049BB133111EB)
    return value ^ (value >> np.uint64(31))


def runs(inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each run of marked characters; no run crosses from one text into the next."""
    inside = np.append(inside, False)
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    cuts = offsets[(offsets > 0) & (offsets < len(inside) - 1)]
    first[cuts] = inside[cuts]
    stops = ~inside
    stops[cuts] = True
    starts, ends = np.flatnonzero(first), np.flatnonzero(stops)
    return starts, ends[np.searchsorted(ends, starts, side="right")]


def word_spans(codes: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each run of letters and numbers."""
    kinds = char_classes()[codes]
    return runs((kinds == LETTER) | (kinds == NUMBER), offsets)


def gathered(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions of many spans, one span after the other."""
    before = np.cumsum(lengths) - lengths
    return np.repeat(starts - before, lengths) + np.arange(int(lengths.sum()), dtype=np.int64)
