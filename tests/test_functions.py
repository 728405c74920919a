from pyspark.sql import functions as F

from ledgerline.functions.money import round_half_even, sum_rounded
from ledgerline.functions.text import has_ws_run, normalize_text, strip_ws, whole_word_pattern


def test_round_half_even_matches_numpy(spark):
    import numpy as np

    values = [0.125, 0.545, 0.575, 1.015, 2.675, -0.125, 0.005, 1234.565]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r[0] for r in df.select(round_half_even(F.col("x"))).collect()]
    assert got == [float(np.round(v, 2)) for v in values]
    assert got[:4] == [0.12, 0.55, 0.57, 1.01]


def test_sum_rounded_is_exact(spark):
    df = spark.createDataFrame([(0.1,), (0.2,), (None,)], "x double").repartition(3)
    assert df.agg(sum_rounded(F.col("x"))).first()[0] == 0.3
    empty = spark.createDataFrame([(None,)], "x double")
    assert empty.agg(sum_rounded(F.col("x"))).first()[0] == 0.0


def test_white_space_is_unicode_aware(spark):
    # Tab, no-break space, ideographic space and the ASCII separators U+001C-U+001F.
    rows = [("\ta  b　",), ("\x1cx\x1fy\x1d",), (None,), ("  ",), ("a b",)]
    df = spark.createDataFrame(rows, "s string")
    out = df.select(normalize_text(F.col("s")), strip_ws(F.col("s")), has_ws_run(F.col("s"))).collect()
    assert [r[0] for r in out] == ["a b", "x y", None, "", "a b"]
    assert [r[1] for r in out] == ["a  b", "x\x1fy", None, "", "a b"]
    assert [r[2] for r in out] == [True, False, None, True, False]


def test_plain_and_uneven_texts_are_normalized_alike(spark):
    spaces = [chr(c) for c in range(0x3001) if chr(c).isspace()]
    texts = [f"{a}x{b}y z{a}" for a in ["", " ", *spaces] for b in (" ", "  ", a)] + ["Ä b", "a\u200bb ", " a", "a ", "~!", "\x7f "]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    found = df.select("s", normalize_text(F.col("s")), strip_ws(F.col("s"))).collect()
    assert [tuple(r) for r in found] == [(t, " ".join(t.split()), t.strip()) for t in texts]


def test_whole_word_pattern(spark):
    pat = whole_word_pattern(["LIGHT", "T-LIGHT", "POT"])
    names = ["DELIGHT SET", "T-LIGHT HOLDER", "FLOWER POT", "POTTERY", "LIGHT_BOX", "NIGHT LIGHT"]
    df = spark.createDataFrame([(n,) for n in names], "n string")
    got = [r[0] for r in df.select(F.col("n").rlike(pat)).collect()]
    assert got == [False, True, True, False, False, True]
