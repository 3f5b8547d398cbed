"""Exact quantiles against a plain sort."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np

from lakeworks.operators.quantiles import exact_quantiles


def test_quantiles_equal_a_plain_sort(spark):
    rng = random.Random(1)
    rows = [(rng.choice(["a", "a", "b", None]), rng.choice([rng.random(), 0.5, -2.0, None])) for _ in range(5000)] + [("one", 3.0), ("none", None)]
    groups = defaultdict(list)
    for g, v in rows:
        if v is not None:
            groups[g].append(v)
    shares = {"low": 0.0, "q1": 0.25, "median": 0.5, "odd": 0.777, "top": 1.0}
    found = exact_quantiles(spark.createDataFrame(rows, "g string, v double"), ["g"], "v", shares).collect()
    assert {r["g"] for r in found} == groups.keys()
    for r in found:
        assert np.allclose([r[name] for name in shares], np.quantile(groups[r["g"]], list(shares.values())), rtol=0, atol=1e-12)
