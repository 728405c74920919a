"""Exact quantiles against NumPy, on numbers drawn for the test."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerline.operators.quantiles import exact_quantiles

PROBS = (0.0, 0.25, 0.5, 0.75, 1.0)


@pytest.mark.parametrize("size", [1, 2, 3, 10, 19_999, 20_000, 300_000])
def test_equals_linear_interpolation(spark, size):
    rng = np.random.default_rng(size)
    # Half of the numbers repeat a few values, as revenues of small customers do.
    numbers = np.where(rng.random(size) < 0.5, rng.integers(-3, 4, size), np.round(rng.normal(0, 1000, size), 2))
    frame = spark.createDataFrame([(x,) for x in numbers.tolist()] + [(None,)], "x double").repartition(7)
    found = spark.range(1).select(*(q.alias(f"q{i}") for i, q in enumerate(exact_quantiles(frame, "x", PROBS)))).first()
    assert np.allclose(found, np.quantile(numbers, PROBS), rtol=0, atol=1e-9)


def test_no_values_have_no_quantile(spark):
    frame = spark.createDataFrame([(None,)], "x double")
    for rows in (frame, frame.limit(0)):
        assert spark.range(1).select(*exact_quantiles(rows, "x", (0.25, 0.75))).first()[:] == (None, None)


def test_equals_the_built_in_percentile_of_a_million_values(spark):
    frame = spark.range(1_000_000).select(F.hash("id").cast("double").alias("x"))
    expected = frame.agg(F.percentile("x", F.lit(0.75))).first()[0]
    assert spark.range(1).select(*exact_quantiles(frame, "x", (0.75,))).first()[0] == expected
