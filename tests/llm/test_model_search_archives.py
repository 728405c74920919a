"""Language model, vector search and archives on rows made up for the tests, against brute force."""

import gzip
import hashlib
import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerline.llm import archives, language_model, vector_search


def test_language_model_counts_and_beats_word_counts(spark):
    rng = random.Random(1)
    follows = {w: rng.sample(range(30), 3) for w in range(30)}

    def text(size):
        word, out = 0, []
        for _ in range(size):
            word = rng.choice(follows[word])
            out.append(f"W{word}")
        return " ".join(out + [f"x{rng.randrange(10**6)}"])

    rows = [(i, text(rng.randrange(5, 60))) for i in range(400)] + [(1000, None), (1001, ""), (1002, "\t"), (7, "w1 w1"), (None, "w1")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = language_model.score_documents(docs, F.coalesce(F.col("doc_id") % 4 != 0, F.lit(True))).toPandas()
    tokens = lambda t: re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower()) + [None]
    counts = Counter(w for i, t in rows if i is None or i % 4 for w in tokens(t))
    total, kinds = sum(counts.values()), len(counts)
    base = lambda t: sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (kinds + 1))) for w in tokens(t))
    want = sorted((-1 if i is None else i, len(tokens(t)), sum(counts[w] > 0 for w in tokens(t)), round(base(t), 6)) for i, t in rows)
    got = found.fillna({"doc_id": -1})
    got = sorted(zip(got["doc_id"].astype(int), got["n_tokens"], got["n_known"], got["base_score"]))
    assert [g[:3] for g in got] == [w[:3] for w in want]
    assert np.allclose([g[3] for g in got], [w[3] for w in want])
    held = found[found["doc_id"] % 4 == 0]
    assert held["score"].sum() > held["base_score"].sum() * 0.8
    assert language_model.score_documents(docs.limit(0), F.lit(True)).count() == 0


def test_language_model_learns_pairs_of_words_however_rare(spark):
    """Each of 3000 first words is always followed by its own second word, four times in all."""
    pair = lambda i, j: f"first{i} second{j}"
    rows = [(n, " ".join(pair(i, i) for i in range(n % 750, 3000, 750))) for n in range(3000)]
    rows += [(10_000 + i, pair(i, i)) for i in range(50)] + [(20_000 + i, pair(i, i + 1)) for i in range(50)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = language_model.score_documents(docs, F.col("doc_id") < 10_000).toPandas().set_index("doc_id")
    together, apart = found.loc[10_000:10_049].sort_index(), found.loc[20_000:20_049].sort_index()
    assert (together["n_known"] == 3).all() and (apart["n_known"] == 3).all()
    assert (together["score"].to_numpy() > apart["score"].to_numpy() + 2).all()


def test_nearest_vectors_against_brute_force(spark):
    rng = np.random.default_rng(2)
    points = rng.normal(size=(1500, 16)).astype(np.float32)
    points[100:300] = points[100]
    rows = [(i, p.tolist(), 0) for i, p in enumerate(points)]
    odd = [(5000, None, 0), (5001, [0.0] * 16, 0), (5002, [float("nan")] * 16, 0), (5003, [None] * 16, 0), (None, [1.0] * 16, 0)]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, score int")
    found = vector_search.nearest(vectors, vectors.filter("vec_id % 50 = 0"), 10, shard_rows=400).toPandas()
    hits = 0
    for query, own in found.groupby("query_id"):
        distance = np.sqrt(((points.astype(float) - points[query].astype(float)) ** 2).sum(axis=1))
        order = [i for i in np.lexsort((np.arange(len(points)), distance)) if i != query][:10]
        own = own.sort_values("rank")
        assert own["rank"].tolist() == list(range(1, 11)) and np.allclose(own["score"], distance[own["vec_id"]])
        hits += len(set(order) & set(own["vec_id"]))
        if 100 <= query < 300:
            assert own["vec_id"].tolist() == order
    assert found["query_id"].nunique() == 30 and hits / 300 > 0.95
    assert vector_search.nearest(vectors.limit(0), vectors, 10).count() == 0


def test_archives_round_trip(spark, tmp_path):
    page = "<html>é\r\n\r\nWARC/1.1 " + "x" * 1000
    rows = [(1, "http://www.a.org/x", page), (2, "http://b.org/", page), (3, "http://b.org/", page), (4, None, None), (5, "bad url\n", ""), (6, "http://a.org/x?q=1", "short"), (7, "http://a.org/x", "short"), (None, "http://[", page)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    archives.write_archives(pages.repartition(3), str(tmp_path / "warc"))
    found = archives.capture_histories(archives.runs(spark, str(tmp_path / "warc"))).collect()
    assert len(found) == len(rows)
    by_id = {r["page_id"]: r for r in found}
    for page_id, _, html in rows:
        data = (html or "").encode()
        assert (by_id[page_id]["payload_bytes"], by_id[page_id]["payload_digest"]) == (len(data), hashlib.sha1(data).hexdigest())
    assert {k: r["refers_to"] for k, r in by_id.items() if r["record_type"] == "revisit"} == {1: 3, 2: 3}
    order = [(r["url_key"], r["captured_at"]) for r in found]
    assert order == sorted(order)


def test_archives_keep_large_ids_and_notice_damaged_payloads(spark, tmp_path):
    page, big = "y" * 1000, 2**60
    rows = [(big + 1, "http://a.org/", page), (big + 3, "http://b.org/", page), (None, "http://c.org/", "z")]
    archives.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(1), str(tmp_path / "warc"))
    found = archives.capture_histories(archives.runs(spark, str(tmp_path / "warc"))).collect()
    assert {(r["page_id"], r["refers_to"]) for r in found} == {(big + 1, big + 3), (big + 3, None), (None, None)}
    # One byte of a stored payload is changed, as on a faulty disk; the headers keep the old digest.
    (tmp_path / "damaged").mkdir()
    for path in (tmp_path / "warc").glob("*.gz"):
        (tmp_path / "damaged" / path.name).write_bytes(gzip.compress(gzip.decompress(path.read_bytes()).replace(b"yyy", b"yxy", 1)))
    read = archives.runs(spark, str(tmp_path / "damaged")).filter(F.col("page_id") == big + 3).first()
    assert read["payload_digest"] == hashlib.sha1(b"yxy" + b"y" * 997).hexdigest()


def test_loser_tree_merges_runs():
    rng = random.Random(3)
    for count in range(9):
        runs = [sorted((rng.choice("abc"), str(rng.randrange(3)), rng.randrange(9)) for _ in range(rng.randrange(5))) for _ in range(count)]
        assert list(archives.merged(runs)) == sorted(row for run in runs for row in run)
