"""Quality rules, tokenizer alignment and phrase mining against plain programs over small made-up texts."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ledgerline.llm import alignment, phrases, quality

SCHEMA = "doc_id long, text string, lang string, score int"
#: Odd texts, made up for the tests: missing, empty, blank, repeated, without spaces, and with characters that tokenizers treat in their own way.
ODD = [
    None, "", " ", "\n\n \t", "one", "one", "a  b   c ", "x\n  y\r\n\tz", "wörter ½ 𝒳 naïve", "<s> <|endoftext|> </s>",
    "a▁b c", " nbsp  end ", "!!! ??? ...", "w" * 3000, "tab\tand  spaces \x00 \x1c odd", " lead and trail  ",
]


def _texts(count: int, seed: int) -> list[str]:
    """Made-up sentences of few words, so that phrases repeat."""
    random.seed(seed)
    words = ["The", "the", "cat", "sat", "on", "a", "mat", "New", "York", "City", "of", "light"]
    return ["".join(random.choice(words) + random.choice([" ", " ", " ", "  ", ". ", "\n", "\t"]) for _ in range(random.randint(1, 60))) for _ in range(count)]


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    texts = ODD + _texts(300, 1)
    return [(i, t, [None, "en", "de"][i % 3], i) for i, t in enumerate(texts)] + [(5, "one", "en", 1), (None, "the cat sat on a mat", "de", 2)]


def _quality_counts(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words = re.findall("[^ \t-\r]+", text)
    windows = Counter(zip(words, words[1:], words[2:]))
    repeated = {i + k for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if re.search("[^ \t-\r]", line)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


def test_quality_counts_and_verdicts(spark, rows):
    junk = ["###the &&&cat $$$sat " * 2 + " ".join(f"%%%{w}{i}" for w in range(60)) for i in range(40)]
    random.seed(2)
    clean = [" ".join(random.choice(["the", "cat", "sat", "on", "mat", "of", "light", "city"]) + random.choice(["", "s", "ly", "er", "ing"]) for _ in range(600)) for _ in range(120)]
    more = [(1000 + i, t, "en", 0) for i, t in enumerate(clean + junk)]
    docs = spark.createDataFrame(rows + more, SCHEMA)
    found = quality.quality(docs, docs.filter("doc_id >= 1000 AND doc_id < 1060").select("doc_id", "score")).collect()
    want = Counter((i, *_quality_counts(t)) for i, t, *_ in rows + more)
    assert Counter((r.doc_id, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in found) == want
    for r in found:
        assert r.base_failed == (r.n_words < 50 or 100 * r.n_repeat_words > 50 * r.n_words)
        assert not (r.base_failed and r.kept)
    judged = {r.doc_id: r for r in found if r.doc_id is not None and r.doc_id >= 1000 and not r.base_failed}
    assert all(r.kept == (i < 1120) for i, r in judged.items()) and len(judged) > 100


def test_quality_without_trusted_documents(spark):
    docs = spark.createDataFrame([(1, " ".join(map(str, range(60)))), (2, None)], "doc_id long, text string")
    found = {r.doc_id: r for r in quality.quality(docs, docs.limit(0)).collect()}
    assert found[1].kept and found[1].score == pytest.approx(0) and not found[2].kept
    assert quality.quality(docs.limit(0), docs).count() == 0


def _tokens(text: str, tokenizer, pieces) -> tuple[list, list]:
    """Each tokenizer's ids with the end of each in bytes."""
    a = tokenizer.encode(" " + text, add_special_tokens=False).ids
    b = pieces.encode(text)
    a_bytes = [alignment.byte_level(tokenizer.id_to_token(i)) for i in a]
    b_bytes = [bytes([int(p[3:5], 16)]) if pieces.is_byte(i) else p.replace("▁", " ").encode() for i, p in zip(b, map(pieces.id_to_piece, b))]
    if not b"".join(a_bytes) == b"".join(b_bytes) == (" " + text).encode():
        return [], []
    ends = lambda parts: [sum(map(len, parts[: i + 1])) for i in range(len(parts))]
    return list(zip(a, ends(a_bytes))), list(zip(b, ends(b_bytes)))


@pytest.mark.parametrize("broadcast", [0, 1_000_000])
def test_alignment_equals_plain_overlaps(spark, rows, broadcast, monkeypatch):
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    monkeypatch.setattr(alignment, "BROADCAST_PAIRS", broadcast)
    paths = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    tokenizer, pieces = Tokenizer.from_file(paths[0]), SentencePieceProcessor(model_file=paths[1])
    tokenizer.encode_special_tokens = True
    rows = rows[:80] + rows[-2:]
    linked, counts, ids = [], Counter(), []
    for _, text, *_ in rows:
        a, b = _tokens(text, tokenizer, pieces) if text else ([], [])
        begin = lambda ends, i: ends[i - 1][1] if i else 0
        pairs = [(x[0], y[0]) for i, x in enumerate(a) for j, y in enumerate(b) if begin(a, i) < y[1] and begin(b, j) < x[1]]
        counts.update(pairs)
        both = sorted({e for _, e in a} & {e for _, e in b})
        group = lambda tokens, lo, hi: ",".join(str(i) for i, e in tokens if lo < e <= hi)
        ids.append(";".join(f"{group(a, lo, hi)}|{group(b, lo, hi)}" for lo, hi in zip([0] + both, both)))
        linked.append((len(a), len(b), len(both), pairs))
    best = Counter()
    for (_, b), n in counts.items():
        best[b] = max(best[b], n)
    want = Counter(
        (row[0], n_a, n_b, groups, len(pairs), sum(counts[p] == best[p[1]] for p in pairs), sum(counts[p] for p in pairs), hashlib.sha256(text.encode()).hexdigest() if text else "")
        for row, (n_a, n_b, groups, pairs), text in zip(rows, linked, ids)
    )
    found = alignment.alignment_measures(spark.createDataFrame(rows, SCHEMA), *paths)
    assert Counter(map(tuple, found.collect())) == want


def _plain_collocations(rows: list[tuple], least: int, reported: int) -> set[tuple]:
    counts, n, out = {}, Counter(), set()
    for _, text, lang, _ in rows:
        lang = lang or "und"
        for piece in re.split("[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall("[^ \t]+", piece)
            n[lang] += len(words)
            counts.setdefault(lang, Counter()).update(" ".join(words[i : i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    for lang, found in counts.items():
        found = {p: a for p, a in found.items() if a >= least}
        inside = {q for p, a in found.items() for q in found if q != p and f" {q} " in f" {p} " and a >= found[q]}
        ranked = []
        for phrase, a in found.items():
            words = phrase.split(" ")
            cuts = [(" ".join(words[:k]), " ".join(words[k:])) for k in range(1, len(words))]
            if cuts and phrase not in inside:
                score, k = min((1000 * a * n[lang] // (found[x] * found[y]), k) for k, (x, y) in enumerate(cuts))
                ranked.append((-score, -a, phrase.encode(), found[cuts[k][0]], found[cuts[k][1]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(ranked)[:reported], 1):
            out.add((lang, rank, phrase.decode(), -a, left, right, n[lang], -score))
    return out


@pytest.mark.parametrize("sampled", [2, 1_000_000])
def test_collocations_are_exact_whatever_the_sample_proposes(spark, rows, sampled, monkeypatch):
    """With a sample of next to nothing, all frequent phrases are failures that the expansion has to find."""
    monkeypatch.setattr(phrases, "SAMPLED", sampled)
    found = phrases.collocations(spark.createDataFrame(rows, SCHEMA), least=12, reported=150)
    assert {tuple(r) for r in found.collect()} == _plain_collocations(rows, 12, 150)


def test_collocations_of_nothing(spark):
    docs = spark.createDataFrame([(1, None, None, 1), (2, "", "en", 1)], SCHEMA)
    assert phrases.collocations(docs).count() == 0
    assert phrases.collocations(docs.limit(0)).count() == 0


def test_scores_beyond_64_bits(spark):
    """Counts of a very large corpus: the product of three of them has over 19 digits."""
    a, n, left, right = 3 * 10**11, 7 * 10**16, 4 * 10**11, 5 * 10**11
    row = spark.range(1).select(phrases.score(*(F.lit(x) for x in (a, n, left, right))).alias("s")).first()
    assert row.s == 1000 * a * n // (left * right)
