"""Token counts that follow edits without encoding the whole text again.

A document's pre-tokens, with the number of ids of each, are kept as the leaves of a
tree of sums. After an edit only the pre-tokens it touches, and those beside it
whose split may change, are encoded again; their leaves and the sums above them are updated.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.codepoints import batches
from ledgerline.llm.pretokens import PATTERN, Encoder, encoder

_SPLIT = regex.compile(PATTERN)
COUNTS = "doc_id long, tokens_before long, tokens_after long, pretokens long, encoded_again long"
_COUNTS = pa.schema([(c.split()[0], pa.int64()) for c in COUNTS.split(", ")])


class CountTree:
    """The pre-tokens of one text: where each starts, and a segment tree of their token counts."""

    def __init__(self, text: str, starts: np.ndarray, counts: np.ndarray):
        if not len(starts):
            starts, counts = np.zeros(1, np.int64), np.zeros(1, np.int64)
        self.text, self.starts = text, starts
        self.width = 1 << (len(starts) - 1).bit_length()
        self.sums = np.zeros(2 * self.width, dtype=np.int64)
        self.sums[self.width : self.width + len(starts)] = counts
        level = self.width
        while level > 1:
            self.sums[level // 2 : level] = self.sums[level : 2 * level].reshape(-1, 2).sum(axis=1)
            level //= 2

    @property
    def total(self) -> int:
        return int(self.sums[1])

    def _set(self, leaf: int, count: int) -> None:
        node = leaf + self.width
        change = count - int(self.sums[node])
        while node and change:
            self.sums[node] += change
            node //= 2

    def edit(self, edits: Sequence[tuple[int, int, str]], encode: Encoder) -> int:
        """Replace ranges of characters by texts and update the counts; the number of pre-tokens encoded again.

        Ranges are places in the text as it was, in order and apart. A changed
        stretch leaves its count in its first leaf; its other leaves become empty.
        """
        parts, at = [], 0
        for start, end, new in edits:
            parts += [self.text[at:start], new]
            at = end
        text = "".join(parts) + self.text[at:]
        starts, ends = self.starts, np.append(self.starts[1:], len(self.text))
        moved, last, shift, k, encoded = starts.copy(), 0, 0, 0, 0
        while k < len(edits):
            start, end, new = edits[k]
            # Up to two characters after a pre-token decide where it ends.
            first = max(int(np.searchsorted(ends, start - 1)), last)
            place, after, pieces = int(starts[first]) + shift, shift + len(new) - (end - start), []
            while True:
                if place == len(text):
                    after, k, last = len(text) - len(self.text), len(edits) - 1, len(starts)
                    break
                old = place - after
                if old >= end and k + 1 < len(edits) and old > edits[k + 1][0]:
                    k += 1
                    start, end, new = edits[k]
                    after += len(new) - (end - start)
                    continue
                last = int(np.searchsorted(starts, old))
                if old >= end and first < last < len(starts) and starts[last] == old:
                    break
                pieces.append(_SPLIT.match(text, place)[0])
                place += len(pieces[-1])
            encoded += len(pieces)
            self._set(first, sum(encode.counts(pieces)))
            for leaf in range(first + 1, last):
                self._set(leaf, 0)
            moved[first + 1 : last], moved[last:] = place, starts[last:] + after
            shift, k = after, k + 1
        self.text, self.starts = text, moved
        return encoded


def trees(texts: Sequence[str], encode: Encoder) -> Iterator[CountTree]:
    """A tree for each text; all texts are encoded together."""
    for lo, hi in batches(texts):
        offsets, bounds, _, counts = encode.pretokens(texts[lo:hi])
        cuts = np.searchsorted(bounds, offsets)
        for i, text in enumerate(texts[lo:hi]):
            own = slice(cuts[i], cuts[i + 1])
            yield CountTree(text, bounds[:-1][own] - offsets[i], counts[own])


def recount(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Token counts of each document before and after its edits, encoding only what the edits touch again.

    ``docs`` has ``doc_id``, ``text`` and ``edits``, an array of structs ``start``,
    ``end`` and ``text`` that replace characters from ``start`` up to ``end``. Null
    texts are empty and null edits are none. Edits are taken in order of place and cut to
    the text; one that starts inside the edit before it is left out.
    """

    def count(frames: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer_path)
        for frame in frames:
            texts, rows = frame["text"].fill_null("").to_pylist(), []
            ids, *changes = (frame[c].to_pylist() for c in ("doc_id", "starts", "ends", "texts"))
            for doc_id, tree, *edits in zip(ids, trees(texts, encode), *changes):
                before, size, kept, at = tree.total, len(tree.starts) if tree.text else 0, [], 0
                for start, end, new in sorted(zip(*edits)) if edits[0] is not None else ():
                    start, end = min(start, len(tree.text)), min(end, len(tree.text))
                    if at <= start <= end:
                        kept.append((int(start), int(end), new))
                        at = end
                again = tree.edit(kept, encode)
                rows.append((doc_id, before, tree.total, size, again))
            columns = zip(*rows) if rows else [()] * len(_COUNTS)
            yield pa.RecordBatch.from_arrays([pa.array(column, pa.int64()) for column in columns], schema=_COUNTS)

    edits = F.filter("edits", lambda e: e["start"].isNotNull() & e["end"].isNotNull())
    rows = docs.select(
        F.col("doc_id").cast("long"), "text",
        F.transform(edits, lambda e: e["start"].cast("long")).alias("starts"),
        F.transform(edits, lambda e: e["end"].cast("long")).alias("ends"),
        F.transform(edits, lambda e: F.coalesce(e["text"], F.lit(""))).alias("texts"),
    )
    return rows.mapInArrow(count, COUNTS)
