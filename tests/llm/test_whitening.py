"""Incremental eigendecomposition against a full one."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from demandlens.llm.whitening import Spectrum, whiten

SCHEMA = "vec_id long, embedding array<float>, component string"


def _whole(rows):
    return np.floor(1024 * np.array(rows, dtype=np.float32).astype(float)).astype(np.int64) + 100_000


@given(st.lists(st.lists(st.integers(-3, 3), min_size=4, max_size=4), min_size=2, max_size=30), st.integers(0, 30))
@settings(max_examples=200, deadline=None)
def test_spectrum_of_parts_equals_that_of_the_whole(rows, cut):
    x = np.array(rows, dtype=np.int64)
    whole = Spectrum(np.zeros(4))
    rest = Spectrum(np.zeros(4))
    for row in x[:cut]:
        whole.add_vector(row)
    for row in x[cut:]:
        rest.add_vector(row)
    whole.add_spectrum(rest)
    apart = x - x.mean(axis=0)
    assert whole.n == len(x) and (whole.total == x.sum(axis=0)).all()
    assert np.allclose(whole.basis * whole.values @ whole.basis.T, apart.T @ apart, atol=1e-9)
    assert np.allclose(whole.basis.T @ whole.basis, np.eye(4), atol=1e-12)


def test_whitened_values_equal_a_full_decomposition(spark):
    rng = np.random.default_rng(3)
    made = (rng.normal(size=(400, 12)) @ np.diag(np.linspace(0.1, 1, 12)) + 5).astype(np.float32)
    made[350:] = made[0]
    table = spark.createDataFrame([(i, v.tolist(), "x") for i, v in enumerate(made)], SCHEMA).repartition(20)
    got = whiten(table).orderBy("vec_id", "component").toPandas()
    x = _whole(made)
    values, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    order = np.argsort(-values)[:8]
    want = (x - x.mean(axis=0)) @ axes[:, order] / np.sqrt(values[order])
    assert np.allclose(np.abs(got.whitened.to_numpy().reshape(-1, 8)), np.abs(want), atol=1e-9)
    assert np.allclose(got.explained[:8], values[order] / values.sum())
    n = len(x)
    assert got.deviation[::8].tolist() == ((n * x - x.sum(axis=0)) ** 2).sum(axis=1).tolist()
    assert got.identity_error.max() < 1e-9 and (got.n == n).all()


@pytest.mark.parametrize("rows, vectors, components", [
    ([], 0, 0),
    ([None, [], [None, 1.0], [float("nan"), 1.0], [float("inf"), 0.0]], 0, 0),
    ([[1.0, 2.0]] * 3, 0, 0),
    ([[1.0, 2.0], [2.0, 4.0], [9.0], None, [2.0, 4.0]], 3, 1),
])
def test_odd_vectors(spark, rows, vectors, components):
    table = spark.createDataFrame([(i, v, "x") for i, v in enumerate(rows)], SCHEMA)
    got = whiten(table).collect()
    assert len(got) == vectors * components and all(r.n == vectors for r in got)
