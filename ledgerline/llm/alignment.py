"""How two tokenizers cut the same texts: aligned token groups, and how often tokens of both overlap.

Copies of a text are found first, by a shuffle on the full text, and each
distinct text is tokenized and aligned once; its pairs of overlapping tokens count
as often as the text occurs. Both tokenizers begin a new token at a space after a
word, so a text is handled as such stretches, and each stretch that a worker
has met before is known to it.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.codepoints import SPACE, SpanHashes, batches, char_classes, gathered, joined
from ledgerline.session import new_run_dir

#: Overlaps of distinct stretches that a Python worker remembers; beyond it, it starts anew.
KEPT = 2_500_000
#: Distinct token pairs that are broadcast at most (24 bytes each); a larger table is joined by a shuffle.
BROADCAST_PAIRS = 1_000_000
_SHIFT = 20

MEASURES = ("n_a", "n_b", "n_groups", "n_links")
_ALIGNED = pa.schema(
    [("key1", pa.int64()), ("key2", pa.int64()), ("copies", pa.int64())]
    + [(m, pa.int64()) for m in MEASURES]
    + [("groups_sha256", pa.string()), ("pairs", pa.list_(pa.int64())), ("times", pa.list_(pa.int32()))]
)


def byte_level(token: str) -> bytes:
    """The bytes of a byte-level token: printable Latin-1 characters are themselves, the other bytes follow from U+0100 on."""
    return bytes(_byte_letters()[c] for c in token)


@lru_cache(maxsize=1)
def _byte_letters() -> dict[str, int]:
    plain = [b for b in range(256) if chr(b).isprintable() and b != 32]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


@lru_cache(maxsize=1)
def aligner(byte_path: str, piece_path: str) -> "Aligner":
    """The worker's aligner of two tokenizer files."""
    return Aligner(byte_path, piece_path)


class Aligner:
    """Aligns a byte-level BPE tokenizer with a sentence-piece one, remembering stretches of text."""

    def __init__(self, byte_path: str, piece_path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self._a = Tokenizer.from_file(byte_path)
        self._a.encode_special_tokens = True
        self._b = SentencePieceProcessor(model_file=piece_path)
        # Added special tokens have no byte-level spelling, and none of them is ever encoded.
        special = set(self._a.get_added_tokens_decoder())
        size = self._a.get_vocab_size()
        self._a_bytes = [b"" if i in special else byte_level(self._a.id_to_token(i)) for i in range(size)]
        self._b_bytes = [self._piece(i) for i in range(self._b.vocab_size())]
        self._space = self._b.piece_to_id("▁")
        self._forget()

    def _piece(self, i: int) -> bytes:
        piece = self._b.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if self._b.is_byte(i) else piece.replace("▁", " ").encode()

    def _forget(self) -> None:
        self._known: dict[int, int] = {}
        self._spelled: list[bytes] = []
        #: Number of ids of both tokenizers, groups and links of each stretch, and whether it can't be aligned.
        self._counts = np.zeros((0, 5), np.int64)
        self._pairs, self._ends = np.zeros(0, np.int64), np.zeros(1, np.int64)

    def _align(self, stretch: str, a: list[int], b: list[int]) -> tuple[bytes, tuple[int, ...], list[int]]:
        """The groups as text, the counts, and the pairs of one stretch, which begins with a space."""
        a_bytes, b_bytes = [self._a_bytes[i] for i in a], [self._b_bytes[i] for i in b]
        if not b"".join(a_bytes) == b"".join(b_bytes) == stretch.encode("utf-8", "surrogatepass"):
            return b"", (0, 0, 0, 0, 1), []
        groups, pairs, i, j = [], [], 0, 0
        a_end, b_end, a_ids, b_ids = len(a_bytes[0]), len(b_bytes[0]), str(a[0]), str(b[0])
        while True:
            pairs.append(a[i] << _SHIFT | b[j])
            if a_end == b_end:
                groups.append(f"{a_ids}|{b_ids}")
                i, j = i + 1, j + 1
                if i == len(a):
                    break
                a_end, b_end, a_ids, b_ids = a_end + len(a_bytes[i]), b_end + len(b_bytes[j]), str(a[i]), str(b[j])
            elif a_end < b_end:
                i += 1
                a_end, a_ids = a_end + len(a_bytes[i]), f"{a_ids},{a[i]}"
            else:
                j += 1
                b_end, b_ids = b_end + len(b_bytes[j]), f"{b_ids},{b[j]}"
        return ";".join(groups).encode(), (len(a), len(b), len(groups), len(pairs), 0), pairs

    def _slots(self, whole: str, starts: np.ndarray, ends: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        """Where each stretch is remembered; new ones are encoded and aligned."""
        which, distinct = pd.factorize(hashes)
        if len(self._pairs) > KEPT:
            self._forget()
        keys = distinct.tolist()
        slots = np.array([self._known.get(k, -1) for k in keys], dtype=np.int64)
        new = np.flatnonzero(slots < 0)
        if len(new):
            first = np.zeros(len(distinct), dtype=np.int64)
            first[which[::-1]] = np.arange(len(which) - 1, -1, -1)
            at = first[new]
            texts = [whole[s:e] for s, e in zip(starts[at].tolist(), ends[at].tolist())]
            a = [x.ids for x in self._a.encode_batch_fast(texts, add_special_tokens=False)]
            # The second tokenizer adds the first space by itself, but to nothing for an empty text.
            b = [ids or [self._space] for ids in self._b.encode([t[1:] for t in texts], num_threads=1)]
            found = [self._align(*x) for x in zip(texts, a, b)]
            slots[new] = len(self._spelled) + np.arange(len(new))
            self._known.update(zip((keys[i] for i in new.tolist()), slots[new].tolist()))
            self._spelled += [x[0] for x in found]
            self._counts = np.concatenate([self._counts, np.array([x[1] for x in found])])
            self._pairs = np.concatenate([self._pairs, np.array([p for x in found for p in x[2]], dtype=np.int64)])
            self._ends = np.concatenate([self._ends, self._ends[-1] + np.cumsum([x[1][3] for x in found])])
        return slots[which]

    def align(self, texts: Sequence[str]) -> tuple[np.ndarray, list[str], pa.Array, pa.Array]:
        """For each text its four measures and the digest of its groups, and its distinct pairs with how often each occurs.

        Texts must not be empty. One that either tokenizer does not give back byte for byte has no tokens.
        """
        whole, codes, offsets = joined([" " + t for t in texts])
        # Control characters count as white space here, which only makes a stretch longer.
        word = (char_classes()[codes] != SPACE) & (codes > 32)
        begins = codes == 32
        begins[1:] &= word[:-1]
        begins[offsets[:-1]] = True
        starts = np.flatnonzero(begins)
        ends = np.append(starts[1:], len(codes))
        slots = self._slots(whole, starts, ends, SpanHashes(codes).of(starts, ends))
        cuts = np.searchsorted(starts, offsets)
        counts = np.add.reduceat(self._counts[slots], cuts[:-1])
        good = counts[:, 4] == 0
        counts[~good] = 0
        names, order = slots.tolist(), cuts.tolist()
        digests = [
            hashlib.sha256(b";".join([self._spelled[s] for s in names[lo:hi]])).hexdigest() if fine else ""
            for lo, hi, fine in zip(order, order[1:], good.tolist())
        ]
        owner = np.repeat(np.arange(len(texts)), np.diff(cuts))
        used = good[owner]
        owner, slots = owner[used], slots[used]
        sizes = self._counts[slots, 3]
        pairs = self._pairs[gathered(self._ends[slots], sizes)]
        # Pairs get small numbers, so that they sort together with their text.
        numbers, distinct = pd.factorize(pairs)
        keyed, times = np.unique(np.repeat(owner, sizes) * max(len(distinct), 1) + numbers, return_counts=True)
        owner, numbers = np.divmod(keyed, max(len(distinct), 1))
        bounds = pa.array(np.searchsorted(owner, np.arange(len(texts) + 1)).astype(np.int32))
        lists = [pa.ListArray.from_arrays(bounds, pa.array(x)) for x in (distinct[numbers], times.astype(np.int32))]
        return counts[:, :4], digests, *lists


def _key(text: Column) -> list[Column]:
    return [F.xxhash64(text).alias("key1"), F.xxhash64(F.lit("second"), text).alias("key2")]


def aligned_texts(texts: DataFrame, byte_path: str, piece_path: str) -> DataFrame:
    """The alignment of every row of ``texts``, which has ``key1``, ``key2``, ``copies`` and a ``text`` that isn't empty."""

    def align(frames: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = aligner(byte_path, piece_path)
        for frame in frames:
            values = frame["text"].to_pylist()
            for lo, hi in batches(values):
                counts, digests, pairs, times = own.align(values[lo:hi])
                keys = [frame[c].slice(lo, hi - lo) for c in ("key1", "key2", "copies")]
                columns = [*keys, *map(pa.array, counts.T.copy()), pa.array(digests), pairs, times]
                yield pa.RecordBatch.from_arrays(columns, schema=_ALIGNED)

    columns = ", ".join(f"{m} long" for m in ("key1", "key2", "copies", *MEASURES))
    return texts.mapInArrow(align, columns + ", groups_sha256 string, pairs array<long>, times array<int>")


def pair_counts(aligned: DataFrame) -> DataFrame:
    """How often the tokens ``a`` and ``b`` of each ``pair`` overlap in all texts, copies included, and whether ``b`` has no better partner."""
    links = aligned.select("copies", F.explode(F.arrays_zip("pairs", "times")).alias("link"))
    counts = links.groupBy(F.col("link.pairs").alias("pair")).agg(F.sum(F.col("copies") * F.col("link.times")).alias("count"))
    counts = counts.withColumns({"a": F.shiftright("pair", _SHIFT), "b": F.col("pair").bitwiseAND((1 << _SHIFT) - 1)})
    best = counts.groupBy("b").agg(F.max("count").alias("most"))
    return counts.join(best, "b").select("pair", "a", "b", "count", (F.col("count") == F.col("most")).alias("best"))


def alignment_measures(docs: DataFrame, byte_path: str, piece_path: str) -> DataFrame:
    """Every row's ``doc_id`` with measures of how the tokens of both tokenizers overlap in its text.

    ``n_a`` and ``n_b`` count tokens, ``n_groups`` the stretches between places where
    tokens of both end, ``n_links`` overlapping pairs, ``n_best`` those whose pair is the
    most frequent one of its second token in the whole corpus, and ``count_sum`` adds up
    the pairs' corpus counts. ``groups_sha256`` is the digest of the groups' ids. Null and
    empty texts, and those that a tokenizer does not give back byte for byte, have zeros and an empty digest.
    Repeated rows each get a row.
    """
    spark = docs.sparkSession
    folder = new_run_dir(spark, "alignment")

    def stored(name: str, table: DataFrame) -> DataFrame:
        table.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    texts = docs.filter("text != ''").groupBy("text").agg(F.count("*").alias("copies"))
    aligned = stored("aligned", aligned_texts(texts.select(*_key(F.col("text")), "copies", "text"), byte_path, piece_path))
    counts = stored("counts", pair_counts(aligned)).select("pair", "count", "best")
    if counts.count() <= BROADCAST_PAIRS:
        counts = F.broadcast(counts)
    links = aligned.select("key1", "key2", F.explode(F.arrays_zip("pairs", "times")).alias("link"))
    links = links.select("key1", "key2", F.col("link.pairs").alias("pair"), F.col("link.times").cast("long").alias("times"))
    sums = links.join(counts, "pair").groupBy("key1", "key2").agg(
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"), F.sum(F.col("times") * F.col("count")).alias("count_sum")
    )
    measures = aligned.drop("copies", "pairs", "times").join(sums, ["key1", "key2"], "left")
    numbers = [F.coalesce(c, F.lit(0)).alias(c) for c in (*MEASURES, "n_best", "count_sum")]
    found = docs.select("doc_id", *_key(F.col("text"))).join(measures, ["key1", "key2"], "left")
    return found.select("doc_id", *numbers, F.coalesce("groups_sha256", F.lit("")).alias("groups_sha256"))
