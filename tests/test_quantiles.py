"""Quantiles by radix selection equal those of the sorted values."""

import math
import random

import numpy as np
import pytest

from playlens.functions import stats
from playlens.functions.stats import exact_quantiles

QS = [0.0, 0.25, 1 / 3, 0.5, 0.66, 0.999, 1.0]


def columns():
    rng = random.Random(9)
    n = 4000
    return {
        "spread": [rng.uniform(-1, 1) * 10.0 ** rng.randint(-300, 300) for _ in range(n)],
        "close": [1000.0 + rng.random() * 1e-9 for _ in range(n)],
        "ties": [float(rng.choice([1, 2, 2, 3])) for _ in range(n)],
        "one_value": [7.25] * n,
        "gaps": [None if rng.random() < 0.6 else rng.gauss(0, 5) for _ in range(n)],
        "single": [None] * (n - 1) + [3.5],
        "nothing": [None] * n,
        "zeros": [rng.choice([0.0, -0.0, -1e-320, 1e-320]) for _ in range(n)],
    }


def test_equals_sorted_values(spark):
    data = columns()
    frame = spark.createDataFrame(list(zip(*data.values())), ", ".join(f"{name} double" for name in data)).repartition(7)
    found = exact_quantiles(frame, list(data), QS)
    for name, values in data.items():
        kept = [value for value in values if value is not None]
        for q in QS:
            if not kept:
                assert found[name][q] is None
            else:
                assert found[name][q] == pytest.approx(float(np.quantile(kept, q)), rel=1e-12, abs=0.0), (name, q)


def test_no_rows_and_whole_numbers(spark):
    frame = spark.createDataFrame([(k,) for k in range(11)], "n long")
    assert exact_quantiles(frame, ["n"], [0.5, 0.25]) == {"n": {0.5: 5.0, 0.25: 2.5}}
    assert exact_quantiles(frame.where("n < 0"), ["n"], [0.5]) == {"n": {0.5: None}}


def test_bits_keep_the_order(spark):
    values = sorted([-math.inf, -1e300, -2.0, -1.0, -1e-310, 0.0, 1e-310, 1.0, 1.5, math.inf])
    frame = spark.createDataFrame([(v,) for v in values], "v double")
    keys = [row["k"] for row in frame.select("v", stats.ordered_bits(frame["v"]).alias("k")).orderBy("v").collect()]
    assert keys == sorted(set(keys))
