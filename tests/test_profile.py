import math

import numpy as np
import pytest
from pricetide.operators.ranking import values_at_places


def test_values_at_places_match_a_full_sort(spark):
    rng = np.random.default_rng(6)
    sizes = {(g, int(k)): int(rng.integers(1, 9)) for g in "ab" for k in rng.choice(10**6, 2000, replace=False)}
    counted = spark.createDataFrame([(g, k, n) for (g, k), n in sizes.items()], "g string, k long, rows long")
    wanted = {"a": [(0, 3), (4000, 4040)], "b": [(10**7, 10**7 + 5)]}
    spans = spark.createDataFrame(list(wanted.items()), "g string, spans array<struct<first: long, last: long>>")
    expected, before = [], 0
    for k in sorted(k for g, k in sizes if g == "a"):
        rows = sizes["a", k]
        if any(first < before + rows and last >= before for first, last in wanted["a"]):
            expected.append(("a", k, rows, before))
        before += rows
    assert sorted(tuple(r) for r in values_at_places(counted, "g", "k", spans).collect()) == expected
