"""Corpus operators on small texts made up for the tests, against brute-force versions."""

import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerline.llm import decontamination, language, line_dedup, near_duplicates, packing, token_counts, toxicity
from ledgerline.llm.pretokens import encoder

DOCS = "doc_id long, text string, lang string, removed string"
WORDS = "river stone lamp quiet orange carry seven window paper field cloud under metal garden often bright".split()


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def prose(seed, size):
    return " ".join(random.Random(seed).choices([a + b for a in WORDS for b in WORDS], k=size))


@pytest.fixture(scope="module")
def odd(spark):
    """Nulls, empty and very long texts, and repeated rows."""
    long = prose(9, 30_000)
    rows = [(None, "no id", None, "x"), (1, None, "en", None), (2, "", "en", None), (3, "one two", None, None), (3, "one two", None, None), (4, long, "en", "y"), (5, " \n\t\n", None, None)]
    return spark.createDataFrame(rows, DOCS)


def test_batch_encoder_equals_the_tokenizer(tokenizer):
    from tokenizers import Tokenizer

    plain, rng = Tokenizer.from_file(tokenizer), random.Random(1)
    parts = [*"ab st é漢1½!? \n\t\r'", "'ll", "'s", "  ", " word"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(25))) for _ in range(3000)]
    ids, at = encoder(tokenizer).encode(texts)
    for i, text in enumerate(texts):
        assert ids[at[i] : at[i + 1]].tolist() == plain.encode(text, add_special_tokens=False).ids


def test_counts_after_edits_equal_a_new_count(tokenizer):
    encode, rng = encoder(tokenizer), random.Random(2)
    parts = [*"ab s1!\n '", "'s", "  ", "word"]
    text = lambda n: "".join(rng.choices(parts, k=rng.randrange(n)))
    for _ in range(500):
        tree = next(token_counts.trees([text(40)], encode))
        for _ in range(2):
            at = sorted(rng.randrange(len(tree.text) + 1) for _ in range(2 * rng.randrange(4)))
            tree.edit([(a, b, text(6)) for a, b in zip(at[::2], at[1::2])], encode)
            assert tree.total == next(token_counts.trees([tree.text], encode)).total


def test_recount_handles_odd_rows(spark, odd, tokenizer):
    edit = "array(named_struct('start', 0, 'end', 3, 'text', 'new'), named_struct('start', 1, 'end', 2, 'text', 'x'))"
    rows = odd.withColumn("edits", F.expr(f"CASE WHEN doc_id = 3 THEN {edit} END"))
    found = token_counts.recount(rows, tokenizer).collect()
    assert len(found) == 7
    assert {r["tokens_after"] for r in found if r["doc_id"] == 3} == {2}
    assert all(r["tokens_before"] == r["tokens_after"] for r in found if r["doc_id"] != 3)


def test_large_ids_stay_as_they_are_beside_rows_without_one(spark, tokenizer):
    rows = [(2**60 + 1, "one two", None), (None, "three", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, edits array<struct<start:int,end:int,text:string>>").coalesce(1)
    assert {r["doc_id"] for r in packing.pack(docs, tokenizer).collect()} == {2**60 + 1, None}
    assert {r["doc_id"] for r in token_counts.recount(docs, tokenizer).collect()} == {2**60 + 1, None}


def test_number_signs_are_no_letters():
    assert all(language.classify(text, (("en", b"some text"),)) == ("und", 0.0) for text in ("½ ²", "12 _", "Ⅷ", ""))
    assert language.classify("ª", (("en", b"some text"),))[0] == "en"


def test_packing_places_every_token_once(spark, odd, tokenizer):
    docs = odd.unionByName(spark.createDataFrame([(i, prose(i, 5 * i % 900), None, None) for i in range(10, 150)], DOCS))
    found = packing.pack(docs, tokenizer).toPandas()
    spans = found.sort_values(["sequence_id", "offset"])
    assert (spans.groupby("sequence_id")["length"].cumsum() - spans["length"] == spans["offset"]).all()
    sizes = spans.groupby("sequence_id")["length"].sum()
    assert sizes.max() <= 2048 and sizes.sum() / 2048 / len(sizes) > 0.97
    one = found[found["doc_id"] == 4].sort_values("start")
    assert (one["length"].cumsum() - one["length"]).tolist() == one["start"].tolist()
    assert one["length"].sum() == one["doc_tokens"].iloc[0]
    assert packing.pack(docs.limit(0), tokenizer).count() == 0


def test_later_windows_of_lines_go(spark, odd):
    shared = "alpha one\nbeta two\ngamma three"
    long = "w " * 150
    rows = [(10, f"start\n{shared}\nend", None, None), (11, f"{shared}\nown line", None, None), (12, "alpha one\nbeta two\nother", None, None), (13, f"a\n{long}", None, None), (14, f"{long}\nb", None, None)]
    docs = odd.unionByName(spark.createDataFrame(rows, DOCS))
    found = line_dedup.remove_repeats(docs)
    assert found.columns == [*docs.columns, "lines_removed"]
    texts = {r["doc_id"]: r["text"] for r in found.collect()}
    assert found.count() == docs.count()
    assert texts[11] == "own line" and texts[14] == "b"
    before = {r["doc_id"]: r["text"] for r in docs.collect()}
    assert all(texts[k] == before[k] for k in texts if k not in (11, 14))


def test_short_lines_of_a_long_repeated_passage_go(spark):
    long, end = "w " * 150, "short one\nshort two"
    rows = [(1, f"{long}\n{end}\nfirst end"), (2, f"{long}\n{end}\nother end"), (3, f"{long}\nshort one\nthird end")]
    found = line_dedup.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["text"] for r in found} == {1: rows[0][1], 2: "other end", 3: "third end"}


def test_a_repeated_line_of_many_short_words_goes(spark):
    line = " ".join("abc"[i % 3] for i in range(51))
    rows = [(1, f"one\n{line}\ntwo"), (2, f"three\n{line}\nfour"), (3, f"five\n{line[2:]}\nsix"), (4, f"seven\n{line[2:]}\neight")]
    found = line_dedup.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["text"] for r in found} == dict(rows) | {2: "three\nfour"}


def edited(text, share, seed):
    rng, words = random.Random(seed), text.split()
    for i in rng.sample(range(len(words)), int(share * len(words))):
        words[i] = "changed" + str(rng.randrange(99))
    return " ".join(words)


def test_near_duplicates_are_found_and_others_left_alone(spark, odd):
    rows = [(1000 + i, prose(i, 300), None, None) for i in range(60)]
    rows += [(2000 + i, edited(prose(i, 300), 0.02, i), None, None) for i in range(20)]
    rows += [(3000 + i, edited(prose(0, 300), 0.02, 100 + i), None, None) for i in range(40)]
    rows += [(4000, prose(5, 300).upper() + "!", None, None)]
    docs = odd.unionByName(spark.createDataFrame(rows, DOCS))
    found = {r["doc_id"]: r["class_id"] for r in near_duplicates.duplicate_classes(docs).collect()}
    want = {i: i for i in (1, 2, 3, 4, 5)} | {1000 + i: 1000 + i for i in range(60)} | {2000 + i: 1000 + i for i in range(20)}
    assert found == want | {3000 + i: 1000 for i in range(40)} | {4000: 1005}
    kept = near_duplicates.one_of_each(docs)
    assert kept.columns == docs.columns and kept.filter("doc_id >= 1000").count() == 60 and kept.filter("doc_id IS NULL").count() == 1


def test_short_and_widely_edited_near_duplicates_are_found(spark):
    """Texts of eight words with a ninth one added, and copies with edits spread over the whole text."""
    rows = [(i, prose(i, 8)) for i in range(40)] + [(100 + i, prose(i, 8) + " added") for i in range(40)]
    rows += [(200 + i, prose(200 + i, 300)) for i in range(40)] + [(300 + i, edited(prose(200 + i, 300), 0.08, i)) for i in range(40)]
    classes = near_duplicates.duplicate_classes(spark.createDataFrame(rows, "doc_id long, text string"))
    found = {r["doc_id"]: r["class_id"] for r in classes.collect()}
    assert all(found[100 + i] == i for i in range(40))
    assert sum(found[300 + i] == 200 + i for i in range(40)) >= 36


def test_texts_that_quote_one_passage_are_compared_by_the_rest(spark):
    passage = prose("quoted", 400)
    rows = [(i, f"{prose(i, 10 + i)} {passage} {prose(-1 - i, 10 + i)}", None, None) for i in range(30)]
    rows += [(100 + i, f"{passage} {prose(100 + i, 300)}", None, None) for i in range(30)]
    rows += [(200 + i, f"{passage} {edited(prose(100 + i, 300), 0.02, i)}", None, None) for i in range(10)]
    classes = near_duplicates.duplicate_classes(spark.createDataFrame(rows, DOCS))
    found = {r["doc_id"]: r["class_id"] for r in classes.collect()}
    assert found == {i: 0 for i in range(30)} | {100 + i: 100 + i for i in range(30)} | {200 + i: 100 + i for i in range(10)}


def test_word_edits_equal_the_full_table():
    rng = random.Random(3)
    for _ in range(500):
        a = [rng.randrange(4) for _ in range(rng.randrange(30))]
        b = [x for x in a if rng.random() < 0.9] + [rng.randrange(4) for _ in range(rng.randrange(3))]
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            last, row[0] = row[0], i
            for j, y in enumerate(b, 1):
                last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
        budget = rng.randrange(8)
        found = near_duplicates.word_edits(np.array(a, np.uint32), np.array(b, np.uint32), budget)
        assert found == (row[-1] if row[-1] <= budget else None)


def test_leaks_with_edits_are_found(spark, odd):
    items = [(i, prose(500 + i, 25)) for i in range(8)] + [(90, None), (91, "short"), (None, prose(1, 40))]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    rng = random.Random(4)

    def typed(text):
        chars = list(text)
        for _ in range(len(re.sub(r"\W", "", text)) // 20):
            chars[rng.randrange(len(chars))] = rng.choice("xyz")
        return "".join(chars)

    rows = [(100 + i, f"{prose(i, 50)}. {typed(items[i][1]).title()}! {prose(i + 50, 50)}", None, None) for i in range(8)]
    docs = odd.unionByName(spark.createDataFrame(rows + [(200 + i, prose(900 + i, 200), None, None) for i in range(20)], DOCS))
    found = decontamination.leaks(docs, benchmark).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == {(100 + i, i) for i in range(8)}
    kept = decontamination.without_leaks(docs, benchmark)
    assert kept.columns == docs.columns and kept.count() == docs.count() - 8
    assert decontamination.leaks(docs, benchmark.limit(0)).count() == 0


def test_language_by_compression(spark, odd):
    speech = {"a": "the weather in the northern hills will be cold and windy through the morning", "b": "vandaag wordt het koud en winderig weer op de noordelijke heuvels van het land"}
    mix = lambda lang, seed: " ".join(random.Random(seed).choices(speech[lang].split(), k=40))
    rows = [(i, mix("ab"[i % 2], i), "ab"[i % 2], None) for i in range(100, 200)]
    models = language.dictionaries(odd.unionByName(spark.createDataFrame(rows, DOCS)))
    new = spark.createDataFrame([(i, mix("ab"[i % 2], 1000 + i), "ab"[i % 2], None) for i in range(40)], DOCS)
    found = new.select("lang", language.language(F.col("text"), {k: models[k] for k in "ab"}).alias("p")).collect()
    assert all(r["p"]["lang"] == r["lang"] and r["p"]["score"] > 0.75 for r in found)
    blank = odd.select("text", language.language(F.col("text"), models).alias("p")).collect()
    assert all(r["p"]["lang"] == "und" and r["p"]["score"] == 0 for r in blank if not (r["text"] or "").strip())
    assert language.accepted(odd.limit(0), {}).count() == 0


def test_toxicity_learns_a_pair_of_terms(spark, odd):
    """Neither made-up word is toxic alone; both together are."""
    rng, rows, labels = random.Random(6), [], []
    for i in range(2000):
        extra = [w for w in ("glorp", "zindle") if rng.random() < 0.5]
        words = rng.choices(WORDS, k=12) + extra
        rng.shuffle(words)
        rows.append((i, " ".join(words), None, None))
        labels.append((i, 0, int(len(extra) == 2)))
    docs = spark.createDataFrame(rows, DOCS)
    truth = spark.createDataFrame(labels + [(None, 0, 1), (5000, None, None)], "doc_id long, quality int, toxic int")
    model = toxicity.fitted(docs, truth.filter("doc_id IS NULL OR doc_id < 1500"))
    held = docs.join(truth, "doc_id").filter("doc_id >= 1500").select("toxic", toxicity.toxicity(F.col("text"), model).alias("s")).toPandas()
    assert ((held["s"] >= 0.5) == (held["toxic"] == 1)).mean() > 0.95
    scores = [r[0] for r in odd.select(toxicity.toxicity(F.col("text"), model)).collect()]
    assert len(scores) == 7 and all(0 <= s <= 1 for s in scores)


def _plain_line_dedup(rows):
    """Windows of three lines in order of id and place; a later one that doesn't overlap the first goes."""
    first, removed = {}, {}
    for doc_id, text in sorted(rows):
        lines = [(i, line.strip(" \t\r")) for i, line in enumerate(text.split("\n")) if line.strip(" \t\r")]
        for at in range(len(lines) - 2):
            window = lines[at : at + 3]
            origin = first.setdefault(tuple(line for _, line in window), (doc_id, window[-1][0]))
            if origin[0] != doc_id or window[0][0] > origin[1]:
                removed.setdefault(doc_id, set()).update(range(window[0][0], window[-1][0] + 1))
    return {doc_id: "\n".join(line for i, line in enumerate(text.split("\n")) if i not in removed.get(doc_id, ())) for doc_id, text in rows}


def test_line_dedup_equals_a_plain_program_with_repeats_inside_texts(spark):
    rng = random.Random(5)
    rows = [(i, "\n".join(rng.choices(["a", "b", "c", " ", "d "], k=rng.randrange(1, 14)))) for i in range(60)]
    rows += [(100, "x\nx\nx\nx"), (101, "y\nz\ny\nz\ny\nz"), (102, "\n".join("uvw" * 2)), (103, "\n".join(str(i % 70_000) for i in range(80_000)))]
    found = line_dedup.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    want = _plain_line_dedup(rows)
    assert {r.doc_id: r.text for r in found} == want
    assert want[100] == "x\nx\nx\nx" and want[101] == "y\nz\ny\nz\ny\nz" and want[102] == "u\nv\nw"


def test_kmers_of_a_large_group_are_counted_without_a_join(spark):
    content = np.arange(40, dtype=np.uint32).tobytes()
    texts = spark.createDataFrame([(i, i % 2, content) for i in range(6)] + [(9, 9, content[::-1])], "id long, class long, content binary")
    rare = near_duplicates._rare_kmers(texts)
    assert "Join" not in rare._jdf.queryExecution().optimizedPlan().toString()
    # A fifth of 36 k-mers and one more, of each text that shares them with another class.
    assert {r["id"]: r["count"] for r in rare.groupBy("id").count().collect()} == {i: 8 for i in range(6)}


def test_near_copies_that_differ_from_each_other_join_one_class(spark):
    """Each copy has 4% other words, so that two copies are further apart than each from the original."""
    rng, base = random.Random(6), prose(77, 200).split()
    edited = lambda: " ".join(rng.choice(WORDS) + "x" if rng.random() < 0.04 else w for w in base)
    rows = [(i, edited()) for i in range(150)] + [(500, " ".join(base)), (501, prose(78, 200)), (502, None)]
    found = {r.doc_id: r.class_id for r in near_duplicates.duplicate_classes(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert {found[i] for i in [*range(150), 500]} == {0} and (found[501], found[502]) == (501, 502)
