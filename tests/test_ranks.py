"""Quantiles by rank against NumPy."""

import numpy as np
import pytest

from demandlens.operators.ranks import exact_quantiles

PROBABILITIES = [0.0, 0.25, 0.5, 0.75, 0.9, 1.0]


@pytest.mark.parametrize("partitions", [1, 7])
def test_quantiles_equal_numpy(spark, partitions):
    rng = np.random.default_rng(5)
    groups = {("big", 1): rng.normal(size=4000).round(3), ("ties", 1): rng.integers(0, 3, 500), ("one", None): [7],
              ("two", 2): [1, 2], (None, None): [3, 3, 9], ("big", 2): np.arange(50)}
    rows = [(*key, float(v), 1) for key, values in groups.items() for v in values]
    rows += [("one", None, None, 5), ("none", 0, None, 2), ("two", 2, 2.0, 3)]
    counts = spark.createDataFrame(rows, "name string, part int, value double, n int")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        got = {(r.name, r.part): r.quantiles for r in exact_quantiles(counts, ["name", "part"], PROBABILITIES).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    groups["two", 2] = [1, 2, 2, 2, 2]
    assert got.keys() == groups.keys()
    for key, values in groups.items():
        assert np.allclose(got[key], np.quantile(values, PROBABILITIES), atol=1e-12)
